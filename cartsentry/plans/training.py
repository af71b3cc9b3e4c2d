"""The labelled per-delivery feature table and its unlabelled scoring variant."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsentry.functions import fingerprint
from cartsentry.plans.config import FeatureConfig
from cartsentry.plans.deliveries import delivery_feature_columns, labelled_deliveries, recent_whitelabel_deliveries
from cartsentry.plans.labels import sampled_fraud_labels
from cartsentry.plans.side_tables import (anomaly_signal_features, batch_features, driver_attributes,
                                          order_item_totals, swipe_features, wage_features)
from cartsentry.session import cut_lineage
from cartsentry.sources import Sources

BATCH_FEATURES = [
    "batch_delivery_distance_ratio", "batch_driving_distance_ratio", "batch_average_delivery_speed",
    "batch_type", "picking_time_buffer", "batch_avg_picking_time_per_item", "batch_actual_delivery_time",
    "batch_delay_starting_delivery", "batch_idle_time_before_delivery", "batch_acknowledgement_time",
    "batch_total_order_duration", "batch_delivery_time_deviation", "batch_picking_to_delivery_ratio",
    "batch_picking_time_ratio", "is_warehouse_location_similar",
]
ANOMALY_FEATURES = [
    "delta_actual_vs_predicted_mileage", "picking_time_per_item_minutes", "tip_delta",
    "delivery_time_minutes", "found_item_ratio", "replaced_item_ratio", "driving_distance_miles",
    "batch_actual_mileage",
]
WAGE_FEATURES = [
    "delivered_to_total_wages_ratio", "adjusted_bonus_ratio", "total_amt_deactivated_wages_total",
    "cancellation_to_completion_ratio", "tip_to_other_wage_ratio", "has_return_bump",
]
SWIPE_FEATURES = ["shopper_id", "successful_swipe_ratio", "declined_swipe_ratio", "delta_swipe_amount",
                  "amt_declined_ratio", "swipe_time_diff_minutes"]
DRIVER_FEATURES = ["reliability_score", "experienced_shopper", "driver_delivery_multiple", "has_vehicle",
                   "has_active_card", "percentile_rank"]
LABEL_FEATURES = ["label_created_at_datetime_pt", "fraud_vector"]


NULL_KEY_SPREAD = 1 << 12


def _left_join_non_null(base: DataFrame, side: DataFrame, base_key: str, side_key: str) -> DataFrame:
    """Left join on a nullable key whose NULL rows are spread over many tasks.

    Rows with a NULL key match nothing, but a plain join would hash them all to one task. The
    join uses a second key: 0 on the side table and for keyed rows, and a hash-derived salt in
    1..4096 for NULL-key rows, which therefore spread out and still match nothing.
    """
    salt = F.when(F.col(base_key).isNull(), 1 + F.pmod(F.xxhash64(*base.columns), F.lit(NULL_KEY_SPREAD))).otherwise(0)
    left = base.withColumn("_jk", F.coalesce(F.col(base_key), F.lit(0).cast("long"))).withColumn("_js", salt)
    # pmod(key, 1) is 0 for every key but, unlike a literal, is not folded away as a join key.
    right = side.withColumn("_js2", F.pmod(F.col(side_key), F.lit(1)).cast("int"))
    joined = left.join(right, (F.col("_jk") == F.col(side_key)) & (F.col("_js") == F.col("_js2")), "left")
    return joined.drop("_jk", "_js", "_js2")


ODID = "order_delivery_id"
DELIVERIES_PER_TASK = 20_000


def _task_count(src: Sources, base: DataFrame | None) -> int:
    """How many tasks share the side rows so that each sorts those of about ``DELIVERIES_PER_TASK`` deliveries.

    A few labelled or changed deliveries need few tasks, as most side rows are dropped before they are sorted.
    """
    deliveries = src.deliveries.count()
    if base is not None:
        deliveries = min(deliveries, 20 * base.count())
    return deliveries // DELIVERIES_PER_TASK


def _spread(rows: DataFrame, key: str, tasks: int) -> DataFrame:
    """For large tables the number of tasks is stated; small ones are left to Spark's own choice."""
    return rows.repartition(tasks, key) if tasks > 8 else rows.repartition(key)


def side_blocks(src: Sources, base: DataFrame | None = None) -> dict[str, tuple[DataFrame, str]]:
    """The side feature blocks by name, each with distinct rows, and the column that joins them.

    With ``base`` (stored delivery rows), side rows of other deliveries and batches are dropped before
    anything is aggregated. Spark broadcasts the ids if they are few, so that only rows of use are shuffled.

    Every sort and aggregate of a task holds memory of its own until the task ends, however few its rows. Blocks of
    large tables are therefore stored one by one: otherwise one task would reduce and join all of them.
    """
    tasks = _task_count(src, base)

    def spread(rows: DataFrame, key: str) -> DataFrame:
        return _spread(rows, key, tasks)

    def stored(rows: DataFrame) -> DataFrame:
        return cut_lineage(rows) if tasks > 8 else rows

    def near(side: DataFrame, key: str, of: str = ODID) -> DataFrame:
        if base is None:
            return side
        keys = base.where(F.col(of).isNotNull()).select(F.col(of).alias("_key"))
        return side.join(spread(keys, "_key"), F.col(key) == F.col("_key"), "left_semi")

    anomaly = anomaly_signal_features(spread(near(src.anomaly_features, ODID), ODID))
    swipes = swipe_features(spread(near(src.pos_swipes, ODID), ODID))
    batch = batch_features(spread(near(src.batches, "batch_id", "batch_id"), "batch_id"),
                           near(src.picking_sets, "id", "batch_id"), near(src.deliveries, "batch_id", "batch_id"))
    return {
        "wages": (stored(wage_features(near(src.wages, ODID))), ODID),
        "items": (stored(order_item_totals(near(src.order_items, ODID))), ODID),
        "anomaly": (stored(anomaly.select(ODID, *ANOMALY_FEATURES).distinct()), ODID),
        "swipes": (stored(swipes.select(ODID, *SWIPE_FEATURES).distinct()), ODID),
        "batch": (stored(batch.select("batch_id", *BATCH_FEATURES)), "batch_id"),
        "drivers": (driver_attributes(src.drivers), "id"),
    }


def enrich(base: DataFrame, blocks: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Left-joins the side feature blocks to distinct per-delivery rows.

    The four blocks keyed by delivery id are joined first: each is hash-partitioned on the
    delivery id before its own de-duplication, so de-duplication and join share one shuffle, and
    a base that is already partitioned by delivery id is not shuffled again. The batch block and the
    driver block follow, each partitioned on its own key; rows with a NULL batch or shopper are spread
    out instead of meeting in one task. All sides are distinct and the result has all their columns, so it is
    distinct without comparing whole rows.
    """
    out = base
    for name in ("wages", "items", "anomaly", "swipes"):
        out = out.join(blocks[name][0].withColumnRenamed(ODID, "_id"), F.col(ODID) == F.col("_id"), "left").drop("_id")
    out = _left_join_non_null(out, blocks["batch"][0].withColumnRenamed("batch_id", "_b_batch"), "batch_id", "_b_batch")
    out = _left_join_non_null(out, blocks["drivers"][0].withColumnRenamed("id", "_d_id"), "shopper_id", "_d_id")
    return out.select(*base.columns, *BATCH_FEATURES, *ANOMALY_FEATURES, "total_price", *WAGE_FEATURES,
                      *SWIPE_FEATURES, *DRIVER_FEATURES)


def feature_index(base: DataFrame, blocks: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per block and key, a fingerprint of the rows that a stored feature table was built from."""
    parts = [rows.groupBy(F.lit(name).alias("block"), F.col(key).alias("key")).agg(fingerprint(rows.columns).alias("fingerprint"))
             for name, (rows, key) in {"deliveries": (base, ODID), **blocks}.items()]
    return reduce(DataFrame.unionByName, parts)


def outdated_deliveries(index: DataFrame, before: DataFrame | None, base: DataFrame, swipes: DataFrame) -> DataFrame:
    """Ids of the deliveries whose feature rows differ from those built when the index was ``before``.

    Changed batches and shoppers lead to their deliveries through ``base`` and ``swipes``.
    """
    if before is None:
        return base.select(ODID).distinct()
    state = index.withColumn("_w", F.lit(1)).unionByName(before.withColumn("_w", F.lit(-1)))
    changed = cut_lineage(state.groupBy("block", "key", "fingerprint").agg(F.sum("_w").alias("_w"))
                          .where("_w != 0").select("block", "key").distinct())
    batches, shoppers = [changed.where(F.col("block") == b).select("key") for b in ("batch", "drivers")]
    own = changed.where(~F.col("block").isin("batch", "drivers")).select(F.col("key").alias(ODID))
    return (own.unionByName(base.join(batches, F.col("batch_id") == F.col("key"), "left_semi").select(ODID))
            .unionByName(swipes.join(shoppers, F.col("shopper_id") == F.col("key"), "left_semi").select(ODID)).distinct())


def labelled_base(src: Sources, cfg: FeatureConfig) -> DataFrame:
    """Labelled deliveries without side features, stored because the side tables are reduced to them.

    Labels are sampled first (every fraud label, at most ``cfg.negative_cap`` non-fraud label
    rows, or all of them when the cap is None); the recency, tenant and vector filters apply after the sample.
    """
    labels = sampled_fraud_labels(src.fraud_labels, cfg.negative_cap, cfg.seed, cfg.data_source)
    return cut_lineage(labelled_deliveries(src.deliveries, labels, cfg.as_of, cfg.months, cfg.whitelabel_id))


def build_feature_table(src: Sources, cfg: FeatureConfig) -> DataFrame:
    """The 79-column labelled feature table."""
    base = labelled_base(src, cfg)
    return enrich(_spread(base, ODID, _task_count(src, base)), side_blocks(src, base))


def fraud_training_table_full(src: Sources, cfg: FeatureConfig) -> DataFrame:
    return build_feature_table(src, cfg.uncapped())


def fraud_training_table(src: Sources, cfg: FeatureConfig) -> DataFrame:
    return build_feature_table(src, cfg)


def delivery_scoring_features(src: Sources, cfg: FeatureConfig) -> DataFrame:
    """The 77 non-label features for every recent tenant delivery, labelled or not."""
    recent = recent_whitelabel_deliveries(src.deliveries, cfg.as_of, cfg.months, cfg.whitelabel_id)
    # Nearly every side row belongs to one of these deliveries, so the side tables are not reduced first.
    deliveries = _spread(recent.select(*delivery_feature_columns()), ODID, _task_count(src, None)).distinct()
    return enrich(deliveries, side_blocks(src))
