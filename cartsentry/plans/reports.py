"""Reports over the feature tables and sources: class balance, rates, audits and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsentry.functions import wallclock_micros
from cartsentry.plans.config import HISTORY_MEASURES, NON_FRAUD
from cartsentry.plans.history import is_fraud_class
from cartsentry.plans.training import ANOMALY_FEATURES, BATCH_FEATURES, SWIPE_FEATURES

CREATED = "delivery_created_date_time_utc"


def month_of(ts: str) -> Column:
    return F.trunc(F.to_date(ts), "month")


def fraud_class_balance(table: DataFrame) -> DataFrame:
    """Rows, deliveries and shoppers per class, and each class's share of all rows."""
    per_class = table.groupBy("fraud_vector").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_delivery_id").alias("deliveries"),
        F.count_distinct("shopper_id").alias("shoppers"))
    total = table.count()
    return per_class.select("fraud_vector", "rows", "deliveries", "shoppers",
                            F.try_divide(F.col("rows").cast("double"), F.lit(float(total))).alias("share"))


def region_month_fraud_rates(labelled: DataFrame) -> DataFrame:
    """Per region and creation month: labelled deliveries, fraud deliveries and their ratio."""
    return (labelled.select("region_id", month_of(CREATED).alias("month"), "order_delivery_id",
                            is_fraud_class().alias("_fraud"))
            .groupBy("region_id", "month")
            .agg(F.count_distinct("order_delivery_id").alias("labelled_deliveries"),
                 F.count_distinct(F.when(F.col("_fraud"), F.col("order_delivery_id"))).alias("fraud_deliveries"))
            .withColumn("fraud_rate", F.col("fraud_deliveries").cast("double") / F.col("labelled_deliveries")))


def shopper_daily_swipe_activity(pos_swipes: DataFrame) -> DataFrame:
    """Per shopper and Pacific day of the first swipe: card-paid deliveries and swipe totals."""
    rows = (pos_swipes.distinct()
            .where(F.col("shopper_id").isNotNull() & F.col("first_swipe_datetime_pt").isNotNull()))
    return (rows.groupBy("shopper_id", F.to_date("first_swipe_datetime_pt").alias("day"))
            .agg(F.count_distinct("order_delivery_id").alias("deliveries"),
                 F.sum("num_swipes").alias("swipes"),
                 F.sum("num_successful_swipes").alias("successful_swipes"),
                 F.sum("num_declined_swipes").alias("declined_swipes"),
                 F.sum("amt_successful_swipe_total").alias("successful_amount"),
                 F.sum("amt_declined_swipe_total").alias("declined_amount")))


def shopper_fraud_case_summary(table: DataFrame) -> DataFrame:
    """Per shopper: labelled and fraud deliveries, first and last dates and fraud classes."""
    fraud = is_fraud_class()
    return (table.where(F.col("shopper_id").isNotNull())
            .groupBy("shopper_id")
            .agg(F.count_distinct("order_delivery_id").alias("deliveries"),
                 F.count_distinct(F.when(fraud, F.col("order_delivery_id"))).alias("fraud_deliveries"),
                 F.min(CREATED).alias("first_delivery_at"),
                 F.max(CREATED).alias("last_delivery_at"),
                 F.min(F.when(fraud, F.col(CREATED))).alias("first_fraud_delivery_at"),
                 F.array_sort(F.collect_set(F.when(fraud, F.col("fraud_vector")))).alias("classes")))


def swipe_shopper_mismatch(anomaly: DataFrame, pos_swipes: DataFrame) -> DataFrame:
    """Deliveries whose anomaly rows and payment rows name different sets of shoppers."""
    def shoppers(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("order_delivery_id").agg(F.array_sort(F.collect_set("shopper_id")).alias(name))

    a, s = shoppers(anomaly, "anomaly_shoppers"), shoppers(pos_swipes, "swipe_shoppers")
    empty = F.array().cast("array<bigint>")
    both = a.join(s, "order_delivery_id", "full").select(
        "order_delivery_id",
        F.coalesce("anomaly_shoppers", empty).alias("anomaly_shoppers"),
        F.coalesce("swipe_shoppers", empty).alias("swipe_shoppers"))
    kind = (F.when(F.size("swipe_shoppers") == 0, "no_swipe")
            .when(F.size("anomaly_shoppers") == 0, "no_anomaly")
            .when(F.size("swipe_shoppers") >= 2, "handoff")
            .otherwise("different"))
    return both.where(F.col("anomaly_shoppers") != F.col("swipe_shoppers")).withColumn("kind", kind)


def feature_null_rates(table: DataFrame) -> DataFrame:
    """NULL share of every column, per class (NULL its own class) and over all rows ('ALL')."""
    cols = table.columns
    per_class = table.groupBy("fraud_vector").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{i}") for i, c in enumerate(cols)])
    overall = per_class.agg(F.sum("_rows").alias("_rows"),
                            *[F.sum(f"_n_{i}").alias(f"_n_{i}") for i in range(len(cols))])
    both = per_class.unionByName(overall.withColumn("fraud_vector", F.lit("ALL")))
    long = both.select("fraud_vector", "_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{i}").alias("nulls")) for i, c in enumerate(cols)
    ])).alias("_c"))
    return long.select(F.col("_c.column_name").alias("column_name"), "fraud_vector",
                       F.col("_rows").alias("rows"), F.col("_c.nulls").alias("nulls"),
                       (F.col("_c.nulls") / F.col("_rows")).alias("null_share"))


def product_refund_rates(order_items: DataFrame) -> DataFrame:
    """Per product: lines, refunded and not-found lines, unknown status and total price."""
    status = F.col("item_status")
    return (order_items.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(status == "refunded").alias("refunded"),
                 F.count_if(status == "not_found").alias("not_found"),
                 F.count_if(status.isNull()).alias("unknown_status"),
                 F.sum("price").alias("total_price"))
            .select("product_id", "lines", "refunded", "not_found", "unknown_status",
                    ((F.col("refunded") + F.col("not_found")) / F.col("lines")).alias("missing_share"),
                    "total_price"))


DELIVERY_COLUMN_COUNT = 35


def duplicate_delivery_audit(table: DataFrame) -> DataFrame:
    """Deliveries with two or more rows, and how many variants each source block shows.

    Only deliveries that repeat are examined: they are found with a count per delivery and
    kept with a semi join before the distinct counts.
    """
    repeated = (table.groupBy("order_delivery_id").agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") >= 2))
    rows = table.join(repeated.select("order_delivery_id"), "order_delivery_id", "left_semi")
    delivery_cols = table.columns[:DELIVERY_COLUMN_COUNT]

    def variants(cols) -> Column:
        return F.count_distinct(F.struct(*cols))

    counts = rows.groupBy("order_delivery_id").agg(
        variants(["label_created_at_datetime_pt", "fraud_vector"]).alias("label_variants"),
        variants(delivery_cols).alias("delivery_variants"),
        variants(BATCH_FEATURES).alias("batch_variants"),
        variants(ANOMALY_FEATURES).alias("anomaly_variants"),
        variants(SWIPE_FEATURES).alias("swipe_variants"))
    return repeated.join(counts, "order_delivery_id").select(
        "order_delivery_id", "rows", "label_variants", "delivery_variants", "batch_variants",
        "anomaly_variants", "swipe_variants")


def monthly_feature_means(table: DataFrame, measures=HISTORY_MEASURES) -> DataFrame:
    """Per creation month and measure: non-NULL count and mean."""
    per_month = table.groupBy(month_of(CREATED).alias("month")).agg(
        *[F.count(m).alias(f"_n_{i}") for i, m in enumerate(measures)],
        *[F.avg(m).alias(f"_m_{i}") for i, m in enumerate(measures)])
    long = per_month.select("month", F.explode(F.array(*[
        F.struct(F.lit(m).alias("feature"), F.col(f"_n_{i}").alias("n"), F.col(f"_m_{i}").alias("mean"))
        for i, m in enumerate(measures)])).alias("_f"))
    return long.select("month", "_f.feature", "_f.n", "_f.mean")


def driver_attribute_fraud_rates(table: DataFrame) -> DataFrame:
    """Fraud share of labelled rows by experience, vehicle and active-card status."""
    keys = ["experienced_shopper", "has_vehicle", "has_active_card"]
    return (table.where(F.col("fraud_vector").isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("fraud_vector") != NON_FRAUD).alias("fraud_rows"),
                 F.count_distinct("shopper_id").alias("shoppers"))
            .select(*keys, "rows", "fraud_rows",
                    (F.col("fraud_rows") / F.col("rows")).alias("fraud_share"), "shoppers"))


def approx_feature_quantiles_by_class(table: DataFrame, measures=HISTORY_MEASURES,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate 5/25/50/75/95th percentiles of each measure per class.

    ``percentile_approx`` keeps a mergeable sketch per group, so a dominant class is reduced
    map-side like any other aggregate. Its rank error is at most 1/accuracy of n.
    """
    long = table.select("fraud_vector", F.explode(F.array(*[
        F.struct(F.lit(m).alias("feature"), F.col(m).cast("double").alias("value")) for m in measures
    ])).alias("_f")).select("fraud_vector", "_f.feature", "_f.value")
    valid = F.col("value").isNotNull() & ~F.isnan("value")
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    agg = long.groupBy("fraud_vector", "feature").agg(
        F.count_if(valid).alias("n"),
        F.percentile_approx(F.when(valid, F.col("value")), probs, accuracy).alias("_q"))
    return agg.select("fraud_vector", "feature", "n",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(["q05", "q25", "q50", "q75", "q95"])])


def approx_distinct_shoppers_by_region_month(deliveries: DataFrame, pos_swipes: DataFrame,
                                             rsd: float = 0.01) -> DataFrame:
    """Per region and month: exact distinct deliveries and an approximate distinct shopper count.

    The two are counted apart: in one aggregate, Spark would keep a sketch of shoppers for each delivery.
    """
    paired = deliveries.select("order_delivery_id", "region_id", month_of(CREATED).alias("month")).join(
        pos_swipes.select("order_delivery_id", "shopper_id"), "order_delivery_id", "inner")
    none = F.lit(0).cast("long")
    deliveries = paired.select("region_id", "month", "order_delivery_id").distinct().select(
        "region_id", "month", F.lit(1).cast("long").alias("deliveries"), none.alias("shoppers"))
    shoppers = paired.groupBy("region_id", "month").agg(F.approx_count_distinct("shopper_id", rsd).alias("shoppers")).select(
        "region_id", "month", none.alias("deliveries"), "shoppers")
    return deliveries.unionByName(shoppers).groupBy("region_id", "month").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("shoppers").alias("shoppers"))


def approx_heavy_hitter_products(order_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all item lines, with their line counts.

    Counting per product with a partial aggregate is exact and linear, so it meets any error
    bound a sketch would; the threshold compares against the total line count.
    """
    total = order_items.count()
    counts = order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.where(F.col("est_lines") >= F.lit(share * total))


# Paired timestamps checked before minute features are trusted: (table, start, end).
TIMESTAMP_PAIRS = [
    ("deliveries", "planned_delivery_start_date_time_utc", "planned_delivery_end_date_time_utc"),
    ("deliveries", "delivery_started_date_time_utc", "delivered_date_time_utc"),
    ("deliveries", "window_starts_date_time_utc", "window_ends_date_time_utc"),
    ("deliveries", "order_placed_date_time_utc", "delivery_created_date_time_utc"),
    ("picking_sets", "picking_started_at", "picking_completed_at"),
    ("picking_sets", "delivery_started_at", "delivery_completed_at"),
    ("picking_sets", "created_at", "delivery_acknowledged_at"),
    ("pos_swipes", "first_swipe_datetime_pt", "latest_swipe_datetime_pt"),
]


def timestamp_sanity_report(frames: dict[str, DataFrame]) -> DataFrame:
    """Per timestamp pair: rows checked, backwards, under a minute and in order."""
    parts = []
    for table in dict.fromkeys(t for t, _, _ in TIMESTAMP_PAIRS):
        pairs = [(s, e) for t, s, e in TIMESTAMP_PAIRS if t == table]
        aggs = []
        for i, (s, e) in enumerate(pairs):
            both = F.col(s).isNotNull() & F.col(e).isNotNull()
            delta = wallclock_micros(e) - wallclock_micros(s)
            aggs += [F.count_if(both).alias(f"_r{i}"), F.count_if(both & (delta < 0)).alias(f"_b{i}"),
                     F.count_if(both & (delta >= 0) & (delta < 60_000_000)).alias(f"_u{i}")]
        agg = frames[table].agg(*aggs)
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(f"{table}.{s}->{e}").alias("check"), F.col(f"_r{i}").alias("rows_checked"),
                     F.col(f"_b{i}").alias("backwards"), F.col(f"_u{i}").alias("under_a_minute"))
            for i, (s, e) in enumerate(pairs)])).alias("_p")).select("_p.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("in_order", F.col("rows_checked") - F.col("backwards") - F.col("under_a_minute"))


def handoff_edges(anomaly: DataFrame, pos_swipes: DataFrame) -> DataFrame:
    """Links between shoppers named on the same delivery, as a star per delivery.

    Each shopper of a delivery is linked to the delivery's smallest shopper id, which keeps
    every component intact with one edge per (delivery, shopper) instead of all pairs.
    """
    pairs = (anomaly.select("order_delivery_id", "shopper_id")
             .unionByName(pos_swipes.select("order_delivery_id", "shopper_id"))
             .where(F.col("shopper_id").isNotNull() & F.col("order_delivery_id").isNotNull())
             .distinct())
    hubs = pairs.groupBy("order_delivery_id").agg(F.min("shopper_id").alias("hub"))
    return (pairs.join(hubs, "order_delivery_id").where(F.col("shopper_id") != F.col("hub"))
            .select(F.col("shopper_id").alias("src"), F.col("hub").alias("dst")).distinct())


def shopper_handoff_components(anomaly: DataFrame, pos_swipes: DataFrame) -> DataFrame:
    """Shoppers in hand-off groups of two or more, with the group's smallest id and size."""
    from cartsentry.operators.graph import connected_components

    comps = connected_components(handoff_edges(anomaly, pos_swipes))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("shopper_id"), F.col("component").alias("component_id"), "component_size"))


def fraud_ring_risk(anomaly: DataFrame, pos_swipes: DataFrame, labels: DataFrame, deliveries: DataFrame,
                    alpha: float = 0.5, rounds: int = 10) -> DataFrame:
    """Propagates confirmed fraud over shared deliveries to score linked shoppers.

    Evidence: a shopper's seed is the share of its admitted, labelled deliveries whose class is
    fraud. The graph is bipartite (shopper - delivery) over deliveries named by two or more
    shoppers, so no shopper pairs are ever materialized. Each round a delivery takes the mean
    score of its shoppers and a shopper's score becomes ``alpha * seed + (1 - alpha) * mean of
    its shared deliveries' scores``; rounds are lineage cuts. Output: one row per shopper on a
    shared delivery, with its seed, propagated score and the number of its shared deliveries
    that also name another shopper with fraud evidence.
    """
    from cartsentry.plans.labels import fraud_label_classes
    from cartsentry.session import cut_lineage

    pairs = (anomaly.select("order_delivery_id", "shopper_id")
             .unionByName(pos_swipes.select("order_delivery_id", "shopper_id"))
             .where(F.col("shopper_id").isNotNull() & F.col("order_delivery_id").isNotNull()).distinct())
    shared = (pairs.groupBy("order_delivery_id").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
              .select("order_delivery_id"))
    links = cut_lineage(pairs.join(shared, "order_delivery_id", "left_semi"))
    known = deliveries.select("order_delivery_id").distinct()
    admitted = fraud_label_classes(labels).join(known, "order_delivery_id", "left_semi")
    per_delivery = admitted.groupBy("order_delivery_id").agg(
        F.max(is_fraud_class("fraud_class").cast("int")).alias("_fraud"))
    seeds = (pairs.join(per_delivery, "order_delivery_id")
             .groupBy("shopper_id").agg(F.avg("_fraud").alias("seed_score")))
    nodes = links.select("shopper_id").distinct().join(seeds, "shopper_id", "left").fillna(0.0, ["seed_score"])
    nodes = cut_lineage(nodes)
    score = nodes.select("shopper_id", F.col("seed_score").alias("score"))
    for _ in range(rounds):
        delivery_score = links.join(score, "shopper_id").groupBy("order_delivery_id").agg(F.avg("score").alias("_d"))
        neighbour = links.join(delivery_score, "order_delivery_id").groupBy("shopper_id").agg(F.avg("_d").alias("_m"))
        score = cut_lineage(nodes.join(neighbour, "shopper_id", "left").select(
            "shopper_id", (alpha * F.col("seed_score") + (1 - alpha) * F.coalesce("_m", F.lit(0.0))).alias("score")))
    # Deliveries shared with at least one other fraud-seeded shopper, counted without pairs.
    flags = links.join(nodes.select("shopper_id", (F.col("seed_score") > 0).cast("int").alias("_f")), "shopper_id")
    per_delivery_f = flags.groupBy("order_delivery_id").agg(F.sum("_f").alias("_df"))
    flagged = (flags.join(per_delivery_f, "order_delivery_id")
               .groupBy("shopper_id").agg(F.count_if(F.col("_df") - F.col("_f") > 0).alias("fraud_shared_deliveries")))
    return (nodes.join(score, "shopper_id").join(flagged, "shopper_id", "left")
            .select("shopper_id", "seed_score", F.col("score").alias("risk_score"),
                    F.coalesce("fraud_shared_deliveries", F.lit(0)).alias("fraud_shared_deliveries")))
