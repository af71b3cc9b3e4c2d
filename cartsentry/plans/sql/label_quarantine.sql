SELECT l.order_delivery_id, l.is_fraud, l.data_source, l.fraud_vector, l.label_created_at_datetime_pt,
  CASE
    WHEN l.data_source IS DISTINCT FROM 'sizing_hist' THEN 'wrong_source'
    WHEN l.is_fraud IS NULL OR l.is_fraud NOT IN (0, 1) THEN 'bad_is_fraud'
    WHEN l.fraud_vector IS NULL OR l.fraud_vector NOT IN ('time_and_distance', 'distance_abuse',
      'pre_checkout_unassign_full', 'pre_checkout_unassign_partial', 'post_checkout_unassign_full',
      'post_checkout_unassign_partial', 'overspend', 'oos_partial', 'oos_full', 'oos_cancellation_abuse',
      'earnings_abuse_bumps', 'non-fraud') THEN 'vector_not_admitted'
    WHEN l.order_delivery_id NOT IN (SELECT order_delivery_id FROM deliveries) THEN 'unknown_delivery'
    ELSE 'admitted'
  END AS reason
FROM fraud_labels AS l
