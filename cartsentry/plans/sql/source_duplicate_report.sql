WITH p AS (
  SELECT 'deliveries' AS table_name,
    (SELECT count(*) FROM deliveries) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries)) AS distinct_rows,
    'order_delivery_id' AS key_column,
    (SELECT count(*) FROM (SELECT order_delivery_id FROM deliveries WHERE order_delivery_id IS NOT NULL GROUP BY order_delivery_id HAVING count(*) > 1)) AS repeated_keys,
    (SELECT count(*) FROM (SELECT order_delivery_id FROM (SELECT DISTINCT * FROM deliveries) WHERE order_delivery_id IS NOT NULL GROUP BY order_delivery_id HAVING count(*) >= 2)) AS conflicting_keys,
    (SELECT count(*) FROM deliveries WHERE order_delivery_id IS NULL) AS null_keys
  UNION ALL SELECT 'fraud_labels' AS table_name,
    (SELECT count(*) FROM fraud_labels) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM fraud_labels)) AS distinct_rows,
    'order_delivery_id' AS key_column,
    (SELECT count(*) FROM (SELECT order_delivery_id FROM fraud_labels WHERE order_delivery_id IS NOT NULL GROUP BY order_delivery_id HAVING count(*) > 1)) AS repeated_keys,
    (SELECT count(*) FROM (SELECT order_delivery_id FROM (SELECT DISTINCT * FROM fraud_labels) WHERE order_delivery_id IS NOT NULL GROUP BY order_delivery_id HAVING count(*) >= 2)) AS conflicting_keys,
    (SELECT count(*) FROM fraud_labels WHERE order_delivery_id IS NULL) AS null_keys
  UNION ALL SELECT 'batches' AS table_name,
    (SELECT count(*) FROM batches) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM batches)) AS distinct_rows,
    'batch_id' AS key_column,
    (SELECT count(*) FROM (SELECT batch_id FROM batches WHERE batch_id IS NOT NULL GROUP BY batch_id HAVING count(*) > 1)) AS repeated_keys,
    (SELECT count(*) FROM (SELECT batch_id FROM (SELECT DISTINCT * FROM batches) WHERE batch_id IS NOT NULL GROUP BY batch_id HAVING count(*) >= 2)) AS conflicting_keys,
    (SELECT count(*) FROM batches WHERE batch_id IS NULL) AS null_keys
  UNION ALL SELECT 'picking_sets' AS table_name,
    (SELECT count(*) FROM picking_sets) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM picking_sets)) AS distinct_rows,
    'id' AS key_column,
    (SELECT count(*) FROM (SELECT id FROM picking_sets WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys,
    (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM picking_sets) WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)) AS conflicting_keys,
    (SELECT count(*) FROM picking_sets WHERE id IS NULL) AS null_keys
  UNION ALL SELECT 'order_items' AS table_name,
    (SELECT count(*) FROM order_items) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS distinct_rows,
    'order_item_id' AS key_column,
    (SELECT count(*) FROM (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1)) AS repeated_keys,
    (SELECT count(*) FROM (SELECT order_item_id FROM (SELECT DISTINCT * FROM order_items) WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) >= 2)) AS conflicting_keys,
    (SELECT count(*) FROM order_items WHERE order_item_id IS NULL) AS null_keys
  UNION ALL SELECT 'anomaly_features' AS table_name,
    (SELECT count(*) FROM anomaly_features) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM anomaly_features)) AS distinct_rows,
    'order_delivery_id' AS key_column,
    (SELECT count(*) FROM (SELECT order_delivery_id FROM anomaly_features WHERE order_delivery_id IS NOT NULL GROUP BY order_delivery_id HAVING count(*) > 1)) AS repeated_keys,
    (SELECT count(*) FROM (SELECT order_delivery_id FROM (SELECT DISTINCT * FROM anomaly_features) WHERE order_delivery_id IS NOT NULL GROUP BY order_delivery_id HAVING count(*) >= 2)) AS conflicting_keys,
    (SELECT count(*) FROM anomaly_features WHERE order_delivery_id IS NULL) AS null_keys
  UNION ALL SELECT 'pos_swipes' AS table_name,
    (SELECT count(*) FROM pos_swipes) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_swipes)) AS distinct_rows,
    'order_delivery_id' AS key_column,
    (SELECT count(*) FROM (SELECT order_delivery_id FROM pos_swipes WHERE order_delivery_id IS NOT NULL GROUP BY order_delivery_id HAVING count(*) > 1)) AS repeated_keys,
    (SELECT count(*) FROM (SELECT order_delivery_id FROM (SELECT DISTINCT * FROM pos_swipes) WHERE order_delivery_id IS NOT NULL GROUP BY order_delivery_id HAVING count(*) >= 2)) AS conflicting_keys,
    (SELECT count(*) FROM pos_swipes WHERE order_delivery_id IS NULL) AS null_keys
  UNION ALL SELECT 'drivers' AS table_name,
    (SELECT count(*) FROM drivers) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers)) AS distinct_rows,
    'id' AS key_column,
    (SELECT count(*) FROM (SELECT id FROM drivers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys,
    (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM drivers) WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)) AS conflicting_keys,
    (SELECT count(*) FROM drivers WHERE id IS NULL) AS null_keys
  UNION ALL SELECT 'wages' AS table_name,
    (SELECT count(*) FROM wages) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM wages)) AS distinct_rows,
    'wage_line_id' AS key_column,
    (SELECT count(*) FROM (SELECT wage_line_id FROM wages WHERE wage_line_id IS NOT NULL GROUP BY wage_line_id HAVING count(*) > 1)) AS repeated_keys,
    (SELECT count(*) FROM (SELECT wage_line_id FROM (SELECT DISTINCT * FROM wages) WHERE wage_line_id IS NOT NULL GROUP BY wage_line_id HAVING count(*) >= 2)) AS conflicting_keys,
    (SELECT count(*) FROM wages WHERE wage_line_id IS NULL) AS null_keys
)
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows, key_column, repeated_keys, conflicting_keys, null_keys FROM p
