WITH a AS (SELECT order_delivery_id,
             list_sort(list(DISTINCT shopper_id) FILTER (WHERE shopper_id IS NOT NULL)) AS s
           FROM anomaly_features GROUP BY order_delivery_id),
p AS (SELECT order_delivery_id,
             list_sort(list(DISTINCT shopper_id) FILTER (WHERE shopper_id IS NOT NULL)) AS s
      FROM pos_swipes GROUP BY order_delivery_id),
j AS (SELECT COALESCE(a.order_delivery_id, p.order_delivery_id) AS order_delivery_id,
        COALESCE(a.s, []::BIGINT[]) AS anomaly_shoppers, COALESCE(p.s, []::BIGINT[]) AS swipe_shoppers
      FROM a FULL JOIN p ON a.order_delivery_id = p.order_delivery_id)
SELECT *, CASE WHEN len(swipe_shoppers) = 0 THEN 'no_swipe'
               WHEN len(anomaly_shoppers) = 0 THEN 'no_anomaly'
               WHEN len(swipe_shoppers) >= 2 THEN 'handoff' ELSE 'different' END AS kind
FROM j WHERE anomaly_shoppers != swipe_shoppers
