"""Source quality checks run before features are built: nulls, repeats and orphan keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsentry.sources import SOURCE_TABLES


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_null_profile(frames: dict[str, DataFrame], tables=SOURCE_TABLES) -> DataFrame:
    """Per source column: rows, NULLs (NaN and empty strings are values) and NULL share.

    One aggregate pass per table computes every column's NULL count at once.
    """
    parts = []
    for table in tables:
        df = frames[table]
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col("_rows").alias("row_count"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(cols)])).alias("_p")).select("_p.*"))
    return _union(parts).withColumn(
        "null_share", F.when(F.col("row_count") == 0, F.lit(0.0))
        .otherwise(F.col("null_count") / F.col("row_count")))


def source_duplicate_report(frames: dict[str, DataFrame], tables=SOURCE_TABLES) -> DataFrame:
    """Per source: exact repeated rows, and repeated or conflicting values of its key column.

    Rows are first reduced to distinct rows with their multiplicity (NULLs compare equal),
    then to one row per key value, so a hot key never sits whole in one task.
    """
    parts = []
    for table in tables:
        df = frames[table]
        key = df.columns[0]
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = (rows.groupBy(key).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants")))
        summary = per_key.agg(
            F.sum("_rows").alias("row_count"),
            F.sum("_variants").alias("distinct_rows"),
            F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("repeated_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("_variants") >= 2)).alias("conflicting_keys"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).alias("null_keys"))
        parts.append(summary.select(
            F.lit(table).alias("table_name"),
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
            F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
            (F.coalesce("row_count", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("long").alias("repeated_rows"),
            F.lit(key).alias("key_column"), "repeated_keys", "conflicting_keys",
            F.col("null_keys").cast("long").alias("null_keys")))
    return _union(parts)


# Referential checks: (child table, child column, parent table, parent column).
REFERENCES = [
    ("fraud_labels", "order_delivery_id", "deliveries", "order_delivery_id"),
    ("order_items", "order_delivery_id", "deliveries", "order_delivery_id"),
    ("anomaly_features", "order_delivery_id", "deliveries", "order_delivery_id"),
    ("pos_swipes", "order_delivery_id", "deliveries", "order_delivery_id"),
    ("wages", "order_delivery_id", "deliveries", "order_delivery_id"),
    ("deliveries", "batch_id", "batches", "batch_id"),
    ("pos_swipes", "batch_id", "batches", "batch_id"),
    ("batches", "batch_id", "picking_sets", "id"),
    ("anomaly_features", "shopper_id", "drivers", "id"),
    ("pos_swipes", "shopper_id", "drivers", "id"),
]


def orphan_key_report(frames: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Per reference: child rows, NULL keys, and rows and keys whose parent is missing.

    Child rows are first counted per key value, so the lookup joins one row per key and a hot
    key (a busy shopper or product) cannot skew it.
    """
    parts = []
    for child, ccol, parent, pcol in references:
        per_key = frames[child].groupBy(F.col(ccol).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        parents = frames[parent].select(F.col(pcol).alias("_key")).where(F.col("_key").isNotNull()).distinct()
        looked = per_key.join(parents.withColumn("_found", F.lit(True)), "_key", "left")
        orphan = F.col("_key").isNotNull() & F.col("_found").isNull()
        parts.append(looked.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_keys"),
        ).select(F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("relation"), "*"))
    return _union(parts)
