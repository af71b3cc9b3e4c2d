SELECT shopper_id, CAST(first_swipe_datetime_pt AS DATE) AS day,
  count(DISTINCT order_delivery_id) AS deliveries,
  sum(num_swipes) AS swipes, sum(num_successful_swipes) AS successful_swipes,
  sum(num_declined_swipes) AS declined_swipes,
  sum(amt_successful_swipe_total) AS successful_amount, sum(amt_declined_swipe_total) AS declined_amount
FROM (SELECT DISTINCT * FROM pos_swipes) AS s
WHERE shopper_id IS NOT NULL AND first_swipe_datetime_pt IS NOT NULL
GROUP BY ALL
