"""Per-delivery features computed from the delivery export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsentry.functions import cutoff_midnight, minutes_between, safe_divide

CREATED = "delivery_created_date_time_utc"


def _m(a: str, b: str) -> Column:
    return minutes_between(f"{a}_date_time_utc", f"{b}_date_time_utc")


def time_columns() -> list[Column]:
    planned = _m("planned_delivery_start", "planned_delivery_end")
    actual = _m("delivery_started", "delivered")
    return [
        F.col("order_delivery_id"), F.col("batch_id"), F.col(CREATED),
        planned.alias("planned_delivery_time"),
        actual.alias("actual_delivery_time"),
        (actual - planned).alias("delivery_time_deviation"),
        safe_divide(actual, planned).alias("delivery_time_ratio"),
        _m("order_placed", "delivery_started").alias("order_to_delivery_start_time"),
        _m("window_starts", "window_ends").alias("delivery_window_duration"),
        _m("order_placed", "delivered").alias("total_order_delivery_time"),
        F.when(F.col("delivery_canceled_date_time_utc").isNull(), F.lit(0).cast("long"))
         .otherwise(_m("delivery_started", "delivery_canceled")).alias("delivery_canceled_time"),
        F.col("distance_from_home"),
    ]


def charge_columns() -> list[Column]:
    i, f = F.col("initial_charge_amt"), F.col("final_charge_amt")
    # The export stores the CPG promotion as a negative amount; features use it as a positive one.
    cpg = -F.col("cpg_delivery_promotion_discount_amt")
    total_discount = cpg + F.col("delivery_promotion_discount_amt") + F.col("deal_discount_amt")
    change = f - i
    return [
        safe_divide(f, "num_items").alias("average_spend_per_item"),
        F.when(f == i, F.lit(0.0)).otherwise(safe_divide(change, i)).alias("overspend_ratio"),
        cpg.alias("cpg_delivery_promotion_discount_amt"),
        F.col("delivery_promotion_discount_amt"),
        F.col("deal_discount_amt"),
        total_discount.alias("total_discount_amt"),
        F.when(change == 0, F.lit(0.0)).otherwise(safe_divide(total_discount, change))
         .alias("discount_effectiveness_ratio"),
        safe_divide(f, "total_charged_amt").alias("final_to_total_charged_ratio"),
        safe_divide("admin_refund_amt", f).alias("admin_refund_ratio"),
        safe_divide(f, "final_retailer_total_amt").alias("charge_to_retailer_ratio"),
    ]


def tip_columns() -> list[Column]:
    return [
        F.col("tip_amt"),
        safe_divide(F.col("tip_amt") - F.col("initial_tip_amt"), "initial_tip_amt").alias("tip_change_ratio"),
        safe_divide("tip_amt", "final_charge_amt").alias("tip_percentage"),
    ]


def item_columns() -> list[Column]:
    ratio = safe_divide("num_refunded_items", "num_items")
    return [
        F.col("num_items"), F.col("num_refunded_items"), F.col("num_delivered_items"),
        ratio.alias("refunded_item_ratio"),
        (ratio * safe_divide("final_charge_amt", "num_items")).alias("refund_impact"),
    ]


DETAIL_COLUMNS = ["delivery_type", "delivery_state", "is_unattended", "fulfillment_method", "region_id"]


def delivery_time_features(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(*time_columns()).distinct()


def delivery_charge_features(deliveries: DataFrame) -> DataFrame:
    return deliveries.select("order_delivery_id", *charge_columns()).distinct()


def delivery_tip_features(deliveries: DataFrame) -> DataFrame:
    return deliveries.select("order_delivery_id", *tip_columns()).distinct()


def delivery_item_features(deliveries: DataFrame) -> DataFrame:
    return deliveries.select("order_delivery_id", *item_columns()).distinct()


def delivery_feature_columns() -> list[Column]:
    """The 35 delivery columns of the labelled feature table, in output order."""
    return time_columns() + charge_columns() + tip_columns() + item_columns() + [F.col(c) for c in DETAIL_COLUMNS]


def recent_whitelabel_deliveries(deliveries: DataFrame, as_of, months: int = 18,
                                 whitelabel_id: int = 1) -> DataFrame:
    """Deliveries of one tenant created at or after midnight of ``as_of`` minus ``months``.

    There is no upper bound, and rows are kept as a multiset. Both predicates are simple
    comparisons against constants, so they reach the Parquet scan as pushed filters.
    """
    return deliveries.where((F.col("whitelabel_id") == whitelabel_id)
                            & (F.col(CREATED) >= cutoff_midnight(as_of, months)))


def labelled_deliveries(deliveries: DataFrame, label_rows: DataFrame, as_of, months: int = 18,
                        whitelabel_id: int = 1) -> DataFrame:
    """Recent tenant deliveries paired with their admitted labels: 37 columns, whole-row distinct.

    ``label_rows`` are raw label rows (sampled or not); the vector allow-list applies here, after
    any sampling, and ``fraud_vector`` in the output is the training class.
    """
    from cartsentry.plans.labels import fraud_class, vector_admitted

    labels = (label_rows.where(vector_admitted())
              .select(F.col("order_delivery_id").alias("_label_delivery_id"),
                      "label_created_at_datetime_pt",
                      fraud_class().alias("fraud_vector")))
    recent = recent_whitelabel_deliveries(deliveries, as_of, months, whitelabel_id)
    # Delivery columns are computed before the join; repeated rows on either side collapse in
    # the final distinct, which aggregates map-side on the join's partitioning.
    delivery_side = recent.select(*delivery_feature_columns())
    paired = delivery_side.join(labels, delivery_side["order_delivery_id"] == labels["_label_delivery_id"], "inner")
    return paired.drop("_label_delivery_id").distinct()
