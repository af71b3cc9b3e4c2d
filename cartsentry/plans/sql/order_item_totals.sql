SELECT order_delivery_id, sum(price) AS total_price FROM order_items GROUP BY order_delivery_id
