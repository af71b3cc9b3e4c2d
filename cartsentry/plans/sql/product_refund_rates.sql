SELECT product_id, count(*) AS lines,
  count(CASE WHEN item_status = 'refunded' THEN 1 END) AS refunded,
  count(CASE WHEN item_status = 'not_found' THEN 1 END) AS not_found,
  count(CASE WHEN item_status IS NULL THEN 1 END) AS unknown_status,
  (count(CASE WHEN item_status = 'refunded' THEN 1 END) + count(CASE WHEN item_status = 'not_found' THEN 1 END))
    / count(*) AS missing_share,
  sum(price) AS total_price
FROM order_items GROUP BY product_id
