WITH visits AS (
    SELECT DISTINCT i.order_item_id, i.order_delivery_id, i.product_id, i.item_status, s.shopper_id,
                    p.warehouse_location_id, p.picking_started_at
    FROM order_items i
    JOIN pos_swipes s USING (order_delivery_id)
    JOIN deliveries d USING (order_delivery_id)
    JOIN picking_sets p ON p.id = d.batch_id
    WHERE s.shopper_id IS NOT NULL AND p.warehouse_location_id IS NOT NULL AND p.picking_started_at IS NOT NULL)
SELECT c.*, count(DISTINCT f.order_item_id) AS found_by_others
FROM visits c
LEFT JOIN visits f ON f.item_status = 'found' AND f.product_id = c.product_id
    AND f.warehouse_location_id = c.warehouse_location_id AND f.order_delivery_id != c.order_delivery_id
    AND f.shopper_id != c.shopper_id
    AND f.picking_started_at BETWEEN c.picking_started_at - INTERVAL 24 HOUR AND c.picking_started_at + INTERVAL 24 HOUR
WHERE c.item_status IN ('refunded', 'not_found')
GROUP BY ALL
