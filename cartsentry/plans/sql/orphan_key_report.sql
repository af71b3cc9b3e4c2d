SELECT 'fraud_labels.order_delivery_id->deliveries.order_delivery_id' AS relation, count(*) AS child_rows,
    count(*) - count(c.order_delivery_id) AS null_keys,
    count(CASE WHEN c.order_delivery_id IS NOT NULL AND c.order_delivery_id NOT IN (SELECT order_delivery_id FROM deliveries WHERE order_delivery_id IS NOT NULL) THEN 1 END) AS orphan_rows,
    count(DISTINCT CASE WHEN c.order_delivery_id IS NOT NULL AND c.order_delivery_id NOT IN (SELECT order_delivery_id FROM deliveries WHERE order_delivery_id IS NOT NULL) THEN c.order_delivery_id END) AS orphan_keys
  FROM fraud_labels AS c
UNION ALL
SELECT 'order_items.order_delivery_id->deliveries.order_delivery_id' AS relation, count(*) AS child_rows,
    count(*) - count(c.order_delivery_id) AS null_keys,
    count(CASE WHEN c.order_delivery_id IS NOT NULL AND c.order_delivery_id NOT IN (SELECT order_delivery_id FROM deliveries WHERE order_delivery_id IS NOT NULL) THEN 1 END) AS orphan_rows,
    count(DISTINCT CASE WHEN c.order_delivery_id IS NOT NULL AND c.order_delivery_id NOT IN (SELECT order_delivery_id FROM deliveries WHERE order_delivery_id IS NOT NULL) THEN c.order_delivery_id END) AS orphan_keys
  FROM order_items AS c
UNION ALL
SELECT 'anomaly_features.order_delivery_id->deliveries.order_delivery_id' AS relation, count(*) AS child_rows,
    count(*) - count(c.order_delivery_id) AS null_keys,
    count(CASE WHEN c.order_delivery_id IS NOT NULL AND c.order_delivery_id NOT IN (SELECT order_delivery_id FROM deliveries WHERE order_delivery_id IS NOT NULL) THEN 1 END) AS orphan_rows,
    count(DISTINCT CASE WHEN c.order_delivery_id IS NOT NULL AND c.order_delivery_id NOT IN (SELECT order_delivery_id FROM deliveries WHERE order_delivery_id IS NOT NULL) THEN c.order_delivery_id END) AS orphan_keys
  FROM anomaly_features AS c
UNION ALL
SELECT 'pos_swipes.order_delivery_id->deliveries.order_delivery_id' AS relation, count(*) AS child_rows,
    count(*) - count(c.order_delivery_id) AS null_keys,
    count(CASE WHEN c.order_delivery_id IS NOT NULL AND c.order_delivery_id NOT IN (SELECT order_delivery_id FROM deliveries WHERE order_delivery_id IS NOT NULL) THEN 1 END) AS orphan_rows,
    count(DISTINCT CASE WHEN c.order_delivery_id IS NOT NULL AND c.order_delivery_id NOT IN (SELECT order_delivery_id FROM deliveries WHERE order_delivery_id IS NOT NULL) THEN c.order_delivery_id END) AS orphan_keys
  FROM pos_swipes AS c
UNION ALL
SELECT 'wages.order_delivery_id->deliveries.order_delivery_id' AS relation, count(*) AS child_rows,
    count(*) - count(c.order_delivery_id) AS null_keys,
    count(CASE WHEN c.order_delivery_id IS NOT NULL AND c.order_delivery_id NOT IN (SELECT order_delivery_id FROM deliveries WHERE order_delivery_id IS NOT NULL) THEN 1 END) AS orphan_rows,
    count(DISTINCT CASE WHEN c.order_delivery_id IS NOT NULL AND c.order_delivery_id NOT IN (SELECT order_delivery_id FROM deliveries WHERE order_delivery_id IS NOT NULL) THEN c.order_delivery_id END) AS orphan_keys
  FROM wages AS c
UNION ALL
SELECT 'deliveries.batch_id->batches.batch_id' AS relation, count(*) AS child_rows,
    count(*) - count(c.batch_id) AS null_keys,
    count(CASE WHEN c.batch_id IS NOT NULL AND c.batch_id NOT IN (SELECT batch_id FROM batches WHERE batch_id IS NOT NULL) THEN 1 END) AS orphan_rows,
    count(DISTINCT CASE WHEN c.batch_id IS NOT NULL AND c.batch_id NOT IN (SELECT batch_id FROM batches WHERE batch_id IS NOT NULL) THEN c.batch_id END) AS orphan_keys
  FROM deliveries AS c
UNION ALL
SELECT 'pos_swipes.batch_id->batches.batch_id' AS relation, count(*) AS child_rows,
    count(*) - count(c.batch_id) AS null_keys,
    count(CASE WHEN c.batch_id IS NOT NULL AND c.batch_id NOT IN (SELECT batch_id FROM batches WHERE batch_id IS NOT NULL) THEN 1 END) AS orphan_rows,
    count(DISTINCT CASE WHEN c.batch_id IS NOT NULL AND c.batch_id NOT IN (SELECT batch_id FROM batches WHERE batch_id IS NOT NULL) THEN c.batch_id END) AS orphan_keys
  FROM pos_swipes AS c
UNION ALL
SELECT 'batches.batch_id->picking_sets.id' AS relation, count(*) AS child_rows,
    count(*) - count(c.batch_id) AS null_keys,
    count(CASE WHEN c.batch_id IS NOT NULL AND c.batch_id NOT IN (SELECT id FROM picking_sets WHERE id IS NOT NULL) THEN 1 END) AS orphan_rows,
    count(DISTINCT CASE WHEN c.batch_id IS NOT NULL AND c.batch_id NOT IN (SELECT id FROM picking_sets WHERE id IS NOT NULL) THEN c.batch_id END) AS orphan_keys
  FROM batches AS c
UNION ALL
SELECT 'anomaly_features.shopper_id->drivers.id' AS relation, count(*) AS child_rows,
    count(*) - count(c.shopper_id) AS null_keys,
    count(CASE WHEN c.shopper_id IS NOT NULL AND c.shopper_id NOT IN (SELECT id FROM drivers WHERE id IS NOT NULL) THEN 1 END) AS orphan_rows,
    count(DISTINCT CASE WHEN c.shopper_id IS NOT NULL AND c.shopper_id NOT IN (SELECT id FROM drivers WHERE id IS NOT NULL) THEN c.shopper_id END) AS orphan_keys
  FROM anomaly_features AS c
UNION ALL
SELECT 'pos_swipes.shopper_id->drivers.id' AS relation, count(*) AS child_rows,
    count(*) - count(c.shopper_id) AS null_keys,
    count(CASE WHEN c.shopper_id IS NOT NULL AND c.shopper_id NOT IN (SELECT id FROM drivers WHERE id IS NOT NULL) THEN 1 END) AS orphan_rows,
    count(DISTINCT CASE WHEN c.shopper_id IS NOT NULL AND c.shopper_id NOT IN (SELECT id FROM drivers WHERE id IS NOT NULL) THEN c.shopper_id END) AS orphan_keys
  FROM pos_swipes AS c
