WITH labels AS (
    SELECT order_delivery_id, (min(label_created_at_datetime_pt) AT TIME ZONE 'America/Los_Angeles') AT TIME ZONE 'UTC' AS labelled
    FROM fraud_labels
    WHERE data_source = 'sizing_hist' AND is_fraud = 1 AND fraud_vector IN (
        'time_and_distance', 'distance_abuse', 'pre_checkout_unassign_full', 'pre_checkout_unassign_partial',
        'post_checkout_unassign_full', 'post_checkout_unassign_partial', 'overspend', 'oos_partial', 'oos_full',
        'oos_cancellation_abuse', 'earnings_abuse_bumps')
    GROUP BY ALL),
known AS (FROM labels WHERE labelled < DATE '2025-01-01'),
cohorts AS (
    SELECT order_delivery_id, date_trunc('month', min(delivery_created_date_time_utc))::DATE AS cohort_month
    FROM deliveries WHERE whitelabel_id = 1 GROUP BY ALL),
placed AS (
    SELECT cohort_month, date_diff('month', cohort_month, DATE '2025-01-01') - 1 AS age,
           CASE WHEN labelled IS NOT NULL THEN greatest(0, date_diff('month', cohort_month, labelled::DATE)) END AS lag
    FROM cohorts LEFT JOIN known USING (order_delivery_id)
    WHERE cohort_month >= DATE '2023-07-01' AND cohort_month < DATE '2025-01-01'),
n AS (
    SELECT cohort_month, age, j, count(*) AS deliveries, count(*) FILTER (lag <= j) AS fraud
    FROM placed, range(18) r(j)
    GROUP BY ALL),
growth AS (
    SELECT a.j, coalesce(sum(b.fraud) / nullif(sum(a.fraud), 0), 1) AS f
    FROM n a JOIN n b ON a.cohort_month = b.cohort_month AND b.j = a.j + 1 WHERE a.age > a.j GROUP BY a.j)
SELECT *, projected_fraud / deliveries AS projected_rate
FROM (SELECT cohort_month, age::INT AS age, deliveries, fraud AS reported_fraud,
             fraud * coalesce((SELECT product(f) FROM growth g WHERE g.j BETWEEN n.age AND 16), 1) AS projected_fraud
      FROM n WHERE j = age)
