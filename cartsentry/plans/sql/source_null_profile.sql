WITH p AS (
  SELECT 'deliveries' AS table_name, 'order_delivery_id' AS column_name, count(*) AS row_count, count(*) - count("order_delivery_id") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'batch_id' AS column_name, count(*) AS row_count, count(*) - count("batch_id") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'region_id' AS column_name, count(*) AS row_count, count(*) - count("region_id") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'whitelabel_id' AS column_name, count(*) AS row_count, count(*) - count("whitelabel_id") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'delivery_created_date_time_utc' AS column_name, count(*) AS row_count, count(*) - count("delivery_created_date_time_utc") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'order_placed_date_time_utc' AS column_name, count(*) AS row_count, count(*) - count("order_placed_date_time_utc") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'planned_delivery_start_date_time_utc' AS column_name, count(*) AS row_count, count(*) - count("planned_delivery_start_date_time_utc") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'planned_delivery_end_date_time_utc' AS column_name, count(*) AS row_count, count(*) - count("planned_delivery_end_date_time_utc") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'delivery_started_date_time_utc' AS column_name, count(*) AS row_count, count(*) - count("delivery_started_date_time_utc") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'delivered_date_time_utc' AS column_name, count(*) AS row_count, count(*) - count("delivered_date_time_utc") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'delivery_canceled_date_time_utc' AS column_name, count(*) AS row_count, count(*) - count("delivery_canceled_date_time_utc") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'window_starts_date_time_utc' AS column_name, count(*) AS row_count, count(*) - count("window_starts_date_time_utc") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'window_ends_date_time_utc' AS column_name, count(*) AS row_count, count(*) - count("window_ends_date_time_utc") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'distance_from_home' AS column_name, count(*) AS row_count, count(*) - count("distance_from_home") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'initial_charge_amt' AS column_name, count(*) AS row_count, count(*) - count("initial_charge_amt") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'final_charge_amt' AS column_name, count(*) AS row_count, count(*) - count("final_charge_amt") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'total_charged_amt' AS column_name, count(*) AS row_count, count(*) - count("total_charged_amt") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'final_retailer_total_amt' AS column_name, count(*) AS row_count, count(*) - count("final_retailer_total_amt") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'admin_refund_amt' AS column_name, count(*) AS row_count, count(*) - count("admin_refund_amt") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'cpg_delivery_promotion_discount_amt' AS column_name, count(*) AS row_count, count(*) - count("cpg_delivery_promotion_discount_amt") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'delivery_promotion_discount_amt' AS column_name, count(*) AS row_count, count(*) - count("delivery_promotion_discount_amt") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'deal_discount_amt' AS column_name, count(*) AS row_count, count(*) - count("deal_discount_amt") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'initial_tip_amt' AS column_name, count(*) AS row_count, count(*) - count("initial_tip_amt") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'tip_amt' AS column_name, count(*) AS row_count, count(*) - count("tip_amt") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'num_items' AS column_name, count(*) AS row_count, count(*) - count("num_items") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'num_refunded_items' AS column_name, count(*) AS row_count, count(*) - count("num_refunded_items") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'num_delivered_items' AS column_name, count(*) AS row_count, count(*) - count("num_delivered_items") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'delivery_type' AS column_name, count(*) AS row_count, count(*) - count("delivery_type") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'delivery_state' AS column_name, count(*) AS row_count, count(*) - count("delivery_state") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'fulfillment_method' AS column_name, count(*) AS row_count, count(*) - count("fulfillment_method") AS null_count FROM deliveries
  UNION ALL SELECT 'deliveries' AS table_name, 'is_unattended' AS column_name, count(*) AS row_count, count(*) - count("is_unattended") AS null_count FROM deliveries
  UNION ALL SELECT 'fraud_labels' AS table_name, 'order_delivery_id' AS column_name, count(*) AS row_count, count(*) - count("order_delivery_id") AS null_count FROM fraud_labels
  UNION ALL SELECT 'fraud_labels' AS table_name, 'is_fraud' AS column_name, count(*) AS row_count, count(*) - count("is_fraud") AS null_count FROM fraud_labels
  UNION ALL SELECT 'fraud_labels' AS table_name, 'data_source' AS column_name, count(*) AS row_count, count(*) - count("data_source") AS null_count FROM fraud_labels
  UNION ALL SELECT 'fraud_labels' AS table_name, 'fraud_vector' AS column_name, count(*) AS row_count, count(*) - count("fraud_vector") AS null_count FROM fraud_labels
  UNION ALL SELECT 'fraud_labels' AS table_name, 'label_created_at_datetime_pt' AS column_name, count(*) AS row_count, count(*) - count("label_created_at_datetime_pt") AS null_count FROM fraud_labels
  UNION ALL SELECT 'batches' AS table_name, 'batch_id' AS column_name, count(*) AS row_count, count(*) - count("batch_id") AS null_count FROM batches
  UNION ALL SELECT 'batches' AS table_name, 'batch_type' AS column_name, count(*) AS row_count, count(*) - count("batch_type") AS null_count FROM batches
  UNION ALL SELECT 'batches' AS table_name, 'estimated_wage_cents' AS column_name, count(*) AS row_count, count(*) - count("estimated_wage_cents") AS null_count FROM batches
  UNION ALL SELECT 'batches' AS table_name, 'delivery_actual_distance' AS column_name, count(*) AS row_count, count(*) - count("delivery_actual_distance") AS null_count FROM batches
  UNION ALL SELECT 'batches' AS table_name, 'delivery_offered_distance_miles' AS column_name, count(*) AS row_count, count(*) - count("delivery_offered_distance_miles") AS null_count FROM batches
  UNION ALL SELECT 'batches' AS table_name, 'driving_actual_distance' AS column_name, count(*) AS row_count, count(*) - count("driving_actual_distance") AS null_count FROM batches
  UNION ALL SELECT 'batches' AS table_name, 'driving_offered_distance_miles' AS column_name, count(*) AS row_count, count(*) - count("driving_offered_distance_miles") AS null_count FROM batches
  UNION ALL SELECT 'batches' AS table_name, 'picking_time_buffer' AS column_name, count(*) AS row_count, count(*) - count("picking_time_buffer") AS null_count FROM batches
  UNION ALL SELECT 'batches' AS table_name, 'picking_effort_mpi' AS column_name, count(*) AS row_count, count(*) - count("picking_effort_mpi") AS null_count FROM batches
  UNION ALL SELECT 'picking_sets' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count("id") AS null_count FROM picking_sets
  UNION ALL SELECT 'picking_sets' AS table_name, 'warehouse_location_id' AS column_name, count(*) AS row_count, count(*) - count("warehouse_location_id") AS null_count FROM picking_sets
  UNION ALL SELECT 'picking_sets' AS table_name, 'suggested_warehouse_location_id' AS column_name, count(*) AS row_count, count(*) - count("suggested_warehouse_location_id") AS null_count FROM picking_sets
  UNION ALL SELECT 'picking_sets' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) - count("created_at") AS null_count FROM picking_sets
  UNION ALL SELECT 'picking_sets' AS table_name, 'delivery_acknowledged_at' AS column_name, count(*) AS row_count, count(*) - count("delivery_acknowledged_at") AS null_count FROM picking_sets
  UNION ALL SELECT 'picking_sets' AS table_name, 'planned_picking_started_at' AS column_name, count(*) AS row_count, count(*) - count("planned_picking_started_at") AS null_count FROM picking_sets
  UNION ALL SELECT 'picking_sets' AS table_name, 'picking_started_at' AS column_name, count(*) AS row_count, count(*) - count("picking_started_at") AS null_count FROM picking_sets
  UNION ALL SELECT 'picking_sets' AS table_name, 'picking_completed_at' AS column_name, count(*) AS row_count, count(*) - count("picking_completed_at") AS null_count FROM picking_sets
  UNION ALL SELECT 'picking_sets' AS table_name, 'planned_delivery_started_at' AS column_name, count(*) AS row_count, count(*) - count("planned_delivery_started_at") AS null_count FROM picking_sets
  UNION ALL SELECT 'picking_sets' AS table_name, 'planned_delivery_completed_at' AS column_name, count(*) AS row_count, count(*) - count("planned_delivery_completed_at") AS null_count FROM picking_sets
  UNION ALL SELECT 'picking_sets' AS table_name, 'delivery_started_at' AS column_name, count(*) AS row_count, count(*) - count("delivery_started_at") AS null_count FROM picking_sets
  UNION ALL SELECT 'picking_sets' AS table_name, 'delivery_completed_at' AS column_name, count(*) AS row_count, count(*) - count("delivery_completed_at") AS null_count FROM picking_sets
  UNION ALL SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) AS row_count, count(*) - count("order_item_id") AS null_count FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'order_delivery_id' AS column_name, count(*) AS row_count, count(*) - count("order_delivery_id") AS null_count FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) - count("product_id") AS null_count FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'quantity' AS column_name, count(*) AS row_count, count(*) - count("quantity") AS null_count FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) AS row_count, count(*) - count("price") AS null_count FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'item_status' AS column_name, count(*) AS row_count, count(*) - count("item_status") AS null_count FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'shopper_note' AS column_name, count(*) AS row_count, count(*) - count("shopper_note") AS null_count FROM order_items
  UNION ALL SELECT 'anomaly_features' AS table_name, 'order_delivery_id' AS column_name, count(*) AS row_count, count(*) - count("order_delivery_id") AS null_count FROM anomaly_features
  UNION ALL SELECT 'anomaly_features' AS table_name, 'shopper_id' AS column_name, count(*) AS row_count, count(*) - count("shopper_id") AS null_count FROM anomaly_features
  UNION ALL SELECT 'anomaly_features' AS table_name, 'delta_actual_vs_predicted_mileage' AS column_name, count(*) AS row_count, count(*) - count("delta_actual_vs_predicted_mileage") AS null_count FROM anomaly_features
  UNION ALL SELECT 'anomaly_features' AS table_name, 'picking_time_per_item_seconds' AS column_name, count(*) AS row_count, count(*) - count("picking_time_per_item_seconds") AS null_count FROM anomaly_features
  UNION ALL SELECT 'anomaly_features' AS table_name, 'tip_delta' AS column_name, count(*) AS row_count, count(*) - count("tip_delta") AS null_count FROM anomaly_features
  UNION ALL SELECT 'anomaly_features' AS table_name, 'delivery_time_seconds' AS column_name, count(*) AS row_count, count(*) - count("delivery_time_seconds") AS null_count FROM anomaly_features
  UNION ALL SELECT 'anomaly_features' AS table_name, 'found_item_ratio' AS column_name, count(*) AS row_count, count(*) - count("found_item_ratio") AS null_count FROM anomaly_features
  UNION ALL SELECT 'anomaly_features' AS table_name, 'replaced_item_ratio' AS column_name, count(*) AS row_count, count(*) - count("replaced_item_ratio") AS null_count FROM anomaly_features
  UNION ALL SELECT 'anomaly_features' AS table_name, 'driving_distance_miles' AS column_name, count(*) AS row_count, count(*) - count("driving_distance_miles") AS null_count FROM anomaly_features
  UNION ALL SELECT 'anomaly_features' AS table_name, 'batch_actual_mileage' AS column_name, count(*) AS row_count, count(*) - count("batch_actual_mileage") AS null_count FROM anomaly_features
  UNION ALL SELECT 'pos_swipes' AS table_name, 'order_delivery_id' AS column_name, count(*) AS row_count, count(*) - count("order_delivery_id") AS null_count FROM pos_swipes
  UNION ALL SELECT 'pos_swipes' AS table_name, 'shopper_id' AS column_name, count(*) AS row_count, count(*) - count("shopper_id") AS null_count FROM pos_swipes
  UNION ALL SELECT 'pos_swipes' AS table_name, 'batch_id' AS column_name, count(*) AS row_count, count(*) - count("batch_id") AS null_count FROM pos_swipes
  UNION ALL SELECT 'pos_swipes' AS table_name, 'num_swipes' AS column_name, count(*) AS row_count, count(*) - count("num_swipes") AS null_count FROM pos_swipes
  UNION ALL SELECT 'pos_swipes' AS table_name, 'num_successful_swipes' AS column_name, count(*) AS row_count, count(*) - count("num_successful_swipes") AS null_count FROM pos_swipes
  UNION ALL SELECT 'pos_swipes' AS table_name, 'num_declined_swipes' AS column_name, count(*) AS row_count, count(*) - count("num_declined_swipes") AS null_count FROM pos_swipes
  UNION ALL SELECT 'pos_swipes' AS table_name, 'latest_swipe_amount' AS column_name, count(*) AS row_count, count(*) - count("latest_swipe_amount") AS null_count FROM pos_swipes
  UNION ALL SELECT 'pos_swipes' AS table_name, 'amt_successful_swipe_total' AS column_name, count(*) AS row_count, count(*) - count("amt_successful_swipe_total") AS null_count FROM pos_swipes
  UNION ALL SELECT 'pos_swipes' AS table_name, 'amt_declined_swipe_total' AS column_name, count(*) AS row_count, count(*) - count("amt_declined_swipe_total") AS null_count FROM pos_swipes
  UNION ALL SELECT 'pos_swipes' AS table_name, 'first_swipe_datetime_pt' AS column_name, count(*) AS row_count, count(*) - count("first_swipe_datetime_pt") AS null_count FROM pos_swipes
  UNION ALL SELECT 'pos_swipes' AS table_name, 'latest_swipe_datetime_pt' AS column_name, count(*) AS row_count, count(*) - count("latest_swipe_datetime_pt") AS null_count FROM pos_swipes
  UNION ALL SELECT 'drivers' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count("id") AS null_count FROM drivers
  UNION ALL SELECT 'drivers' AS table_name, 'reliability_score' AS column_name, count(*) AS row_count, count(*) - count("reliability_score") AS null_count FROM drivers
  UNION ALL SELECT 'drivers' AS table_name, 'experienced_shopper' AS column_name, count(*) AS row_count, count(*) - count("experienced_shopper") AS null_count FROM drivers
  UNION ALL SELECT 'drivers' AS table_name, 'driver_delivery_multiple' AS column_name, count(*) AS row_count, count(*) - count("driver_delivery_multiple") AS null_count FROM drivers
  UNION ALL SELECT 'drivers' AS table_name, 'has_vehicle' AS column_name, count(*) AS row_count, count(*) - count("has_vehicle") AS null_count FROM drivers
  UNION ALL SELECT 'drivers' AS table_name, 'has_active_card' AS column_name, count(*) AS row_count, count(*) - count("has_active_card") AS null_count FROM drivers
  UNION ALL SELECT 'drivers' AS table_name, 'percentile_rank' AS column_name, count(*) AS row_count, count(*) - count("percentile_rank") AS null_count FROM drivers
  UNION ALL SELECT 'wages' AS table_name, 'wage_line_id' AS column_name, count(*) AS row_count, count(*) - count("wage_line_id") AS null_count FROM wages
  UNION ALL SELECT 'wages' AS table_name, 'order_delivery_id' AS column_name, count(*) AS row_count, count(*) - count("order_delivery_id") AS null_count FROM wages
  UNION ALL SELECT 'wages' AS table_name, 'wage_type' AS column_name, count(*) AS row_count, count(*) - count("wage_type") AS null_count FROM wages
  UNION ALL SELECT 'wages' AS table_name, 'amt_wages_total' AS column_name, count(*) AS row_count, count(*) - count("amt_wages_total") AS null_count FROM wages
  UNION ALL SELECT 'wages' AS table_name, 'amt_delivered_wages_total' AS column_name, count(*) AS row_count, count(*) - count("amt_delivered_wages_total") AS null_count FROM wages
  UNION ALL SELECT 'wages' AS table_name, 'amt_deactivated_wages_total' AS column_name, count(*) AS row_count, count(*) - count("amt_deactivated_wages_total") AS null_count FROM wages
  UNION ALL SELECT 'wages' AS table_name, 'amt_wages_shopper_bump' AS column_name, count(*) AS row_count, count(*) - count("amt_wages_shopper_bump") AS null_count FROM wages
  UNION ALL SELECT 'wages' AS table_name, 'amt_wages_tip' AS column_name, count(*) AS row_count, count(*) - count("amt_wages_tip") AS null_count FROM wages
  UNION ALL SELECT 'wages' AS table_name, 'amt_wages_other' AS column_name, count(*) AS row_count, count(*) - count("amt_wages_other") AS null_count FROM wages
  UNION ALL SELECT 'wages' AS table_name, 'has_return_bump' AS column_name, count(*) AS row_count, count(*) - count("has_return_bump") AS null_count FROM wages
)
SELECT *, CASE WHEN row_count = 0 THEN 0.0 ELSE null_count / row_count END AS null_share FROM p
