SELECT DISTINCT order_delivery_id, num_items, num_refunded_items, num_delivered_items,
  num_refunded_items / NULLIF(num_items, 0) AS refunded_item_ratio,
  (num_refunded_items / NULLIF(num_items, 0)) * (final_charge_amt / NULLIF(num_items, 0)) AS refund_impact
FROM deliveries
