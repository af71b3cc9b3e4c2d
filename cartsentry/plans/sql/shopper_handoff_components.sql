-- Connected components through the transitive closure of "named on the same delivery".
WITH RECURSIVE pairs AS (
  SELECT DISTINCT order_delivery_id, shopper_id FROM (
    SELECT order_delivery_id, shopper_id FROM anomaly_features
    UNION ALL SELECT order_delivery_id, shopper_id FROM pos_swipes)
  WHERE shopper_id IS NOT NULL AND order_delivery_id IS NOT NULL
),
edges AS (
  SELECT DISTINCT a.shopper_id AS a, b.shopper_id AS b
  FROM pairs a JOIN pairs b ON a.order_delivery_id = b.order_delivery_id AND a.shopper_id != b.shopper_id
),
closure(a, b) AS (
  SELECT a, a FROM edges
  UNION
  SELECT c.a, e.b FROM closure c JOIN edges e ON c.b = e.a
)
SELECT a AS shopper_id, min(b) AS component_id, count(DISTINCT b) AS component_size
FROM closure GROUP BY a HAVING count(DISTINCT b) >= 2
