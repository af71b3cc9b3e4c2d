"""Fraud labels: admission, classes, the capped sample and label diagnostics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsentry.functions import pacific_to_utc, wallclock_micros
from cartsentry.operators.sampling import capped_sample
from cartsentry.plans.config import FRAUD_VECTOR_CLASSES, NON_FRAUD, SIZING_SOURCE

LABEL_COLUMNS = ["order_delivery_id", "is_fraud", "data_source", "fraud_vector",
                 "label_created_at_datetime_pt"]
ADMITTED_VECTORS = list(FRAUD_VECTOR_CLASSES)


def is_candidate(data_source: str = SIZING_SOURCE) -> Column:
    """Label rows from the sizing source with a 0/1 fraud flag (NULL fails)."""
    return (F.col("data_source") == data_source) & F.col("is_fraud").isin(0, 1)


def vector_admitted() -> Column:
    """The raw vector is one of the admitted ones, compared exactly (case and blanks matter)."""
    return F.col("fraud_vector").isin(ADMITTED_VECTORS)


def fraud_class(is_fraud: str = "is_fraud", vector: str = "fraud_vector") -> Column:
    """Training class of an admitted label: the first matching rule wins."""
    expr = F.when(F.col(is_fraud) == 0, F.lit(NON_FRAUD))
    by_class: dict[str, list[str]] = {}
    for raw, cls in FRAUD_VECTOR_CLASSES.items():
        if cls is not None:
            by_class.setdefault(cls, []).append(raw)
    for cls, raws in by_class.items():
        expr = expr.when(F.col(vector).isin(raws), F.lit(cls))
    return expr.otherwise(F.lit(None).cast("string"))


def fraud_label_classes(labels: DataFrame, data_source: str = SIZING_SOURCE) -> DataFrame:
    """Admitted labels with their training class; whole-row distinct."""
    return (labels.where(is_candidate(data_source) & vector_admitted())
            .select("order_delivery_id", "is_fraud", "fraud_vector", "label_created_at_datetime_pt",
                    fraud_class().alias("fraud_class"))
            .distinct())


def sampled_fraud_labels(labels: DataFrame, negative_cap: int | None = 20000, seed: int = 42,
                         data_source: str = SIZING_SOURCE) -> DataFrame:
    """Every fraud label and exactly ``min(n, negative_cap)`` seeded-random non-fraud labels.

    The cap counts label rows and applies before any vector, tenant or date filter. With
    ``negative_cap=None`` nothing is capped.
    """
    candidates = labels.where(is_candidate(data_source)).select(*LABEL_COLUMNS)
    if negative_cap is None:
        return candidates
    return capped_sample(candidates, "is_fraud", {0: negative_cap}, seed, LABEL_COLUMNS)


def quarantine_reason(known_delivery: Column | None = None, data_source: str = SIZING_SOURCE) -> Column:
    """The first admission rule a raw label breaks, or 'admitted'."""
    expr = (F.when(~F.coalesce(F.col("data_source") == data_source, F.lit(False)), "wrong_source")
            .when(~F.coalesce(F.col("is_fraud").isin(0, 1), F.lit(False)), "bad_is_fraud")
            .when(~F.coalesce(vector_admitted(), F.lit(False)), "vector_not_admitted"))
    if known_delivery is not None:
        expr = expr.when(~known_delivery, "unknown_delivery")
    return expr.otherwise("admitted")


def label_quarantine(labels: DataFrame, deliveries: DataFrame, data_source: str = SIZING_SOURCE) -> DataFrame:
    """Every raw label row with the first rule it breaks ('admitted' when none).

    Delivery existence is a left semi-style lookup on the distinct delivery ids, so each label
    row appears exactly once whatever the number of delivery rows.
    """
    known = deliveries.select("order_delivery_id").distinct().withColumn("_known", F.lit(True))
    return (labels.select(*LABEL_COLUMNS)
            .join(known, "order_delivery_id", "left")
            .select(*LABEL_COLUMNS,
                    quarantine_reason(F.coalesce(F.col("_known"), F.lit(False)), data_source).alias("reason")))


def label_conflicts(classes: DataFrame) -> DataFrame:
    """Deliveries whose admitted labels carry two or more class values (NULL is a value)."""
    return (classes.groupBy("order_delivery_id")
            .agg(F.count(F.lit(1)).alias("label_rows"),
                 F.array_sort(F.collect_set("fraud_class")).alias("classes"),
                 F.max(F.col("fraud_class").isNull()).alias("has_null_class"),
                 F.min("label_created_at_datetime_pt").alias("first_label_at"),
                 F.max("label_created_at_datetime_pt").alias("last_label_at"))
            .where(F.size("classes") + F.col("has_null_class").cast("int") >= 2))


def label_latency_by_class(classes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Days from delivery creation to label creation (Pacific read as UTC instant), per class."""
    created = deliveries.select("order_delivery_id", "delivery_created_date_time_utc").distinct()
    pairs = classes.join(created, "order_delivery_id", "inner")
    latency = ((wallclock_micros(pacific_to_utc("label_created_at_datetime_pt"))
                - wallclock_micros("delivery_created_date_time_utc")).cast("double") / 86_400_000_000.0)
    return (pairs.select("fraud_class", latency.alias("d"))
            .groupBy("fraud_class")
            .agg(F.count(F.lit(1)).alias("pairs"), F.min("d").alias("min_days"),
                 F.avg("d").alias("mean_days"), F.max("d").alias("max_days"),
                 (F.count(F.when(F.col("d") > 30, 1)) / F.count(F.lit(1))).alias("share_over_30_days")))


FUNNEL_STEPS = ["all_labels", "sizing_source", "is_fraud_0_or_1", "vector_admitted", "has_delivery",
                "whitelabel_1", "recent"]


def label_filter_funnel(labels: DataFrame, deliveries: DataFrame, as_of, months: int = 18,
                        whitelabel_id: int = 1, data_source: str = SIZING_SOURCE) -> DataFrame:
    """Label rows, fraud label rows and deliveries surviving each cumulative filter step.

    Each label row gets the number of consecutive steps it passes; per-delivery facts come from
    one aggregate over deliveries. Counts per level are then accumulated from the last step
    back, so the whole funnel costs two small aggregates instead of one pass per step.
    """
    from cartsentry.functions import cutoff_midnight

    tenant = F.col("whitelabel_id") == whitelabel_id
    recent = tenant & (F.col("delivery_created_date_time_utc") >= cutoff_midnight(as_of, months))
    facts = deliveries.groupBy("order_delivery_id").agg(
        F.lit(True).alias("_has"),
        F.max(F.coalesce(tenant, F.lit(False))).alias("_tenant"),
        F.max(F.coalesce(recent, F.lit(False))).alias("_recent"))
    steps = [
        F.coalesce(F.col("data_source") == data_source, F.lit(False)),
        F.coalesce(F.col("is_fraud").isin(0, 1), F.lit(False)),
        F.coalesce(vector_admitted(), F.lit(False)),
        F.coalesce(F.col("_has"), F.lit(False)),
        F.coalesce(F.col("_tenant"), F.lit(False)),
        F.coalesce(F.col("_recent"), F.lit(False)),
    ]
    level = F.lit(1)
    passed = F.lit(True)
    for s in steps:
        passed = passed & s
        level = level + passed.cast("int")
    rows = labels.join(facts, "order_delivery_id", "left").select(
        "order_delivery_id", F.col("is_fraud"), level.alias("_level"))
    spark = labels.sparkSession
    step_names = spark.createDataFrame(list(enumerate(FUNNEL_STEPS, start=1)), "step_order int, step string")
    by_level = rows.groupBy("_level").agg(F.count(F.lit(1)).alias("_rows"),
                                          F.count_if(F.col("is_fraud") == 1).alias("_fraud"))
    by_delivery = (rows.groupBy("order_delivery_id").agg(F.max("_level").alias("_level"))
                   .groupBy("_level").agg(F.count(F.lit(1)).alias("_deliveries")))
    per_level = by_level.join(by_delivery, "_level", "full")
    # A row at level L survives steps 1..L: sum the counts of all levels >= step.
    expanded = per_level.select(F.explode(F.sequence(F.lit(1), F.col("_level"))).alias("step_order"),
                                "_rows", "_fraud", "_deliveries")
    totals = expanded.groupBy("step_order").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("label_rows"),
        F.coalesce(F.sum("_fraud"), F.lit(0)).cast("long").alias("fraud_label_rows"),
        F.coalesce(F.sum("_deliveries"), F.lit(0)).cast("long").alias("deliveries"))
    return (step_names.join(totals, "step_order", "left")
            .select("step_order", "step",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ["label_rows", "fraud_label_rows", "deliveries"]]))
