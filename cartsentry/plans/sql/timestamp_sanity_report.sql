WITH pairs AS (
  SELECT 'deliveries.planned_delivery_start_date_time_utc->planned_delivery_end_date_time_utc' AS "check",
         planned_delivery_start_date_time_utc AS s, planned_delivery_end_date_time_utc AS e FROM deliveries
  UNION ALL SELECT 'deliveries.delivery_started_date_time_utc->delivered_date_time_utc',
         delivery_started_date_time_utc, delivered_date_time_utc FROM deliveries
  UNION ALL SELECT 'deliveries.window_starts_date_time_utc->window_ends_date_time_utc',
         window_starts_date_time_utc, window_ends_date_time_utc FROM deliveries
  UNION ALL SELECT 'deliveries.order_placed_date_time_utc->delivery_created_date_time_utc',
         order_placed_date_time_utc, delivery_created_date_time_utc FROM deliveries
  UNION ALL SELECT 'picking_sets.picking_started_at->picking_completed_at', picking_started_at, picking_completed_at FROM picking_sets
  UNION ALL SELECT 'picking_sets.delivery_started_at->delivery_completed_at', delivery_started_at, delivery_completed_at FROM picking_sets
  UNION ALL SELECT 'picking_sets.created_at->delivery_acknowledged_at', created_at, delivery_acknowledged_at FROM picking_sets
  UNION ALL SELECT 'pos_swipes.first_swipe_datetime_pt->latest_swipe_datetime_pt',
         first_swipe_datetime_pt, latest_swipe_datetime_pt FROM pos_swipes
)
SELECT "check",
  count(CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN 1 END) AS rows_checked,
  count(CASE WHEN e < s THEN 1 END) AS backwards,
  count(CASE WHEN e >= s AND e < s + INTERVAL 60 SECOND THEN 1 END) AS under_a_minute,
  count(CASE WHEN e >= s + INTERVAL 60 SECOND THEN 1 END) AS in_order
FROM pairs GROUP BY "check"
