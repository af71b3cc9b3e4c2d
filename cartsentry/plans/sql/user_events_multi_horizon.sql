WITH e AS (SELECT row_number() OVER () AS _row, * FROM events)
SELECT x.event_id, x.user_id, x.ts,
  count(CASE WHEN y.ts >= x.ts - INTERVAL 7 DAY THEN 1 END) AS num_events_7_days,
  count(CASE WHEN y.ts >= x.ts - INTERVAL 28 DAY THEN 1 END) AS num_events_28_days,
  count(y.ts) AS num_events_84_days,
  avg(CASE WHEN y.ts >= x.ts - INTERVAL 7 DAY THEN y.value END) AS avg_value_7_days,
  avg(CASE WHEN y.ts >= x.ts - INTERVAL 28 DAY THEN y.value END) AS avg_value_28_days,
  avg(y.value) AS avg_value_84_days
FROM e x
LEFT JOIN events y ON x.user_id = y.user_id
  AND y.ts BETWEEN x.ts - INTERVAL 84 DAY AND x.ts - INTERVAL 1 MINUTE
GROUP BY x._row, x.event_id, x.user_id, x.ts
