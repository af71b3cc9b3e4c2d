WITH facts AS (
  SELECT order_delivery_id, TRUE AS has_delivery, bool_or(whitelabel_id = 1) AS tenant,
    bool_or(whitelabel_id = 1 AND delivery_created_date_time_utc >= (SELECT cutoff FROM {{run_cutoff}})) AS recent
  FROM deliveries GROUP BY order_delivery_id
),
flags AS (
  SELECT l.order_delivery_id, l.is_fraud,
    COALESCE(l.data_source = 'sizing_hist', FALSE) AS s2,
    COALESCE(l.is_fraud IN (0, 1), FALSE) AS s3,
    COALESCE(l.fraud_vector IN ('time_and_distance', 'distance_abuse', 'pre_checkout_unassign_full',
      'pre_checkout_unassign_partial', 'post_checkout_unassign_full', 'post_checkout_unassign_partial',
      'overspend', 'oos_partial', 'oos_full', 'oos_cancellation_abuse', 'earnings_abuse_bumps', 'non-fraud'), FALSE) AS s4,
    COALESCE(f.has_delivery, FALSE) AS s5, COALESCE(f.tenant, FALSE) AS s6, COALESCE(f.recent, FALSE) AS s7
  FROM fraud_labels l LEFT JOIN facts f ON l.order_delivery_id = f.order_delivery_id
),
steps AS (
  SELECT * FROM (VALUES (1, 'all_labels'), (2, 'sizing_source'), (3, 'is_fraud_0_or_1'), (4, 'vector_admitted'),
                        (5, 'has_delivery'), (6, 'whitelabel_1'), (7, 'recent')) AS v(step_order, step)
),
kept AS (
  SELECT s.step_order, s.step, f.*
  FROM steps s JOIN flags f ON
    (s.step_order <= 1 OR f.s2) AND (s.step_order <= 2 OR f.s3) AND (s.step_order <= 3 OR f.s4)
    AND (s.step_order <= 4 OR f.s5) AND (s.step_order <= 5 OR f.s6) AND (s.step_order <= 6 OR f.s7)
)
SELECT s.step_order, s.step, count(k.order_delivery_id) AS label_rows,
  count(CASE WHEN k.is_fraud = 1 THEN 1 END) AS fraud_label_rows,
  count(DISTINCT k.order_delivery_id) AS deliveries
FROM steps s LEFT JOIN kept k ON s.step_order = k.step_order
GROUP BY s.step_order, s.step
