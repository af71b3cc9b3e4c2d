"""Feature blocks from the side sources: batches, items, anomalies, swipes, drivers, wages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsentry.functions import KM_PER_MILE, minutes_between, safe_divide, zero_if_null

BATCH_COLUMNS = ["batch_id", "delivery_actual_distance", "delivery_offered_distance_miles",
                 "driving_actual_distance", "driving_offered_distance_miles", "estimated_wage_cents",
                 "picking_effort_mpi", "batch_type", "picking_time_buffer"]
PICKING_COLUMNS = ["id", "delivery_started_at", "planned_delivery_started_at", "picking_started_at",
                   "picking_completed_at", "delivery_completed_at", "planned_delivery_completed_at",
                   "delivery_acknowledged_at", "created_at", "planned_picking_started_at",
                   "suggested_warehouse_location_id", "warehouse_location_id"]


def batch_features(batches: DataFrame, picking_sets: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per batch row: distance ratios, speed, picking and delivery timings (15 columns).

    Each batch row meets every picking-set row of its id and then every delivery of that
    batch, so repeated batch or picking rows multiply the item total; that is the defined
    meaning. Instead of joining item rows, deliveries are first reduced to one item total per
    batch (a partial aggregate), then joined once. Each (batch row, picking row) pair is kept
    with a count of its copies so the item total scales exactly as the row-level join would.
    """
    items = (deliveries.where(F.col("batch_id").isNotNull())
             .groupBy("batch_id").agg(F.sum("num_items").alias("_items"),
                                      F.count(F.lit(1)).alias("_deliveries")))
    # Copies of the same (batch row, picking row) pair form one group of the row-level query.
    pairs = (batches.select(*BATCH_COLUMNS)
             .join(picking_sets.select(*PICKING_COLUMNS), F.col("batch_id") == F.col("id"), "left"))
    group_cols = BATCH_COLUMNS + PICKING_COLUMNS
    grouped = pairs.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_copies"))
    items = items.select(F.col("batch_id").alias("_item_batch"), "_items")
    g = grouped.join(items, F.col("id") == F.col("_item_batch"), "left")
    n_items = F.col("_items") * F.col("_copies")

    p = minutes_between("picking_started_at", "picking_completed_at")
    d = minutes_between("delivery_started_at", "delivery_completed_at")
    out = g.select(
        "batch_id",
        zero_if_null(safe_divide("delivery_actual_distance", "delivery_offered_distance_miles"))
        .alias("batch_delivery_distance_ratio"),
        zero_if_null(safe_divide("driving_actual_distance", "driving_offered_distance_miles"))
        .alias("batch_driving_distance_ratio"),
        zero_if_null(safe_divide(F.col("driving_actual_distance") * KM_PER_MILE, d))
        .alias("batch_average_delivery_speed"),
        "batch_type", "picking_time_buffer",
        safe_divide(p, n_items).alias("batch_avg_picking_time_per_item"),
        d.alias("batch_actual_delivery_time"),
        minutes_between("planned_delivery_started_at", "delivery_started_at").alias("batch_delay_starting_delivery"),
        minutes_between("picking_completed_at", "delivery_started_at").alias("batch_idle_time_before_delivery"),
        minutes_between("created_at", "delivery_acknowledged_at").alias("batch_acknowledgement_time"),
        minutes_between("created_at", "delivery_completed_at").alias("batch_total_order_duration"),
        (d - minutes_between("planned_delivery_started_at", "planned_delivery_completed_at"))
        .alias("batch_delivery_time_deviation"),
        zero_if_null(safe_divide(p, d)).alias("batch_picking_to_delivery_ratio"),
        safe_divide(p, minutes_between("planned_picking_started_at", "planned_delivery_started_at"))
        .alias("batch_picking_time_ratio"),
        F.when(F.col("suggested_warehouse_location_id") == F.col("warehouse_location_id"), F.lit(1))
         .otherwise(F.lit(0)).alias("is_warehouse_location_similar"),
    )
    return out.distinct()


def order_item_totals(order_items: DataFrame) -> DataFrame:
    """Sum of line prices per delivery (quantity not applied; NULL prices skipped)."""
    return order_items.groupBy("order_delivery_id").agg(F.sum("price").alias("total_price"))


def anomaly_signal_features(anomaly: DataFrame) -> DataFrame:
    return anomaly.select(
        "order_delivery_id", "shopper_id", "delta_actual_vs_predicted_mileage",
        (F.col("picking_time_per_item_seconds") / 60.0).alias("picking_time_per_item_minutes"),
        "tip_delta",
        (F.col("delivery_time_seconds") / 60.0).alias("delivery_time_minutes"),
        "found_item_ratio", "replaced_item_ratio", "driving_distance_miles", "batch_actual_mileage",
    ).distinct()


def swipe_features(pos_swipes: DataFrame) -> DataFrame:
    return pos_swipes.select(
        "order_delivery_id", "shopper_id", "batch_id",
        safe_divide("num_successful_swipes", "num_swipes").alias("successful_swipe_ratio"),
        safe_divide("num_declined_swipes", "num_swipes").alias("declined_swipe_ratio"),
        (F.col("latest_swipe_amount") - F.col("amt_successful_swipe_total")).alias("delta_swipe_amount"),
        safe_divide("amt_declined_swipe_total", "amt_successful_swipe_total").alias("amt_declined_ratio"),
        minutes_between("first_swipe_datetime_pt", "latest_swipe_datetime_pt").alias("swipe_time_diff_minutes"),
    ).distinct()


DRIVER_COLUMNS = ["id", "reliability_score", "experienced_shopper", "driver_delivery_multiple",
                  "has_vehicle", "has_active_card", "percentile_rank"]


def driver_attributes(drivers: DataFrame) -> DataFrame:
    """Current shopper attributes; there is no history, so they serve every delivery date."""
    return drivers.select(*DRIVER_COLUMNS).distinct()


def wage_features(wages: DataFrame) -> DataFrame:
    """Wage composition per delivery from the sums of its wage lines."""
    s = {c: F.sum(c) for c in ["amt_delivered_wages_total", "amt_wages_total", "amt_wages_shopper_bump",
                                "amt_deactivated_wages_total", "amt_wages_tip", "amt_wages_other"]}
    sums = wages.groupBy("order_delivery_id").agg(*[v.alias(k) for k, v in s.items()],
                                                   F.max("has_return_bump").alias("has_return_bump"))
    return sums.select(
        "order_delivery_id",
        safe_divide("amt_delivered_wages_total", "amt_wages_total").alias("delivered_to_total_wages_ratio"),
        safe_divide("amt_wages_shopper_bump", "amt_wages_total").alias("adjusted_bonus_ratio"),
        F.col("amt_deactivated_wages_total").alias("total_amt_deactivated_wages_total"),
        safe_divide("amt_deactivated_wages_total",
                    F.col("amt_deactivated_wages_total") + F.col("amt_delivered_wages_total"))
        .alias("cancellation_to_completion_ratio"),
        safe_divide("amt_wages_tip", "amt_wages_other").alias("tip_to_other_wage_ratio"),
        F.col("has_return_bump").cast("int").alias("has_return_bump"),
    )
