"""Trailing shopper order counts kept current as feature-table rows stream in.

Rows may arrive late and in any time order. Each micro-batch (foreachBatch, idempotent per
batch id) appends its rows' delivery, shopper and time to a log partitioned by a hash of the shopper, then reads only
the buckets of its shoppers and recomputes only what the new rows can change:
the groups of the same shoppers created from the earliest new row up to 18 calendar months
(plus a day) after the latest one. The recomputation is the batch trailing operator over the
shoppers' logged rows in the reachable time range, so a hot shopper is still split by day.
Results go to an append-only change log; the current table is the newest row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsentry.operators.trailing import HORIZONS, attach_trailing, trailing_aggregates
from cartsentry.plans.history import GROUP, KEY, TS, order_count_spec
from cartsentry.session import cut_lineage
from cartsentry.streaming.common import latest_per_key, run_available

COUNT_COLUMNS = [f"num_orders_{h.suffix}" for h in HORIZONS]


def _day_bound(ts, months: int, days: int):
    """Midnight of (date of ``ts`` + ``months`` months + ``days`` days), a safe outer bound."""
    return F.to_timestamp_ntz(F.date_format(F.date_add(F.add_months(F.to_date(ts), months), days), "yyyy-MM-dd"))


LOG_BUCKETS = 64


def shopper_bucket() -> Column:
    return F.pmod(F.xxhash64(F.col(KEY)), F.lit(LOG_BUCKETS))


def recompute_batch(spark: SparkSession, new_rows: DataFrame, log_path: str, batch_id: int) -> DataFrame:
    """Counts for every group the rows of ``new_rows`` can affect, from the logged input.

    The log is partitioned by a hash of the shopper, so only the buckets of the batch's
    shoppers are read (at most 64 bucket values are collected to build the filter). The groups and their
    history are stored, as the trailing operator reads both several times.
    """
    buckets = [r[0] for r in new_rows.select(shopper_bucket().alias("b")).distinct().collect()]
    wanted = F.col("shopper_bucket").isin([b for b in buckets if b is not None])
    if None in buckets:
        wanted = wanted | F.col("shopper_bucket").isNull()
    rows = (spark.read.parquet(log_path).where(wanted & (F.col("batch") <= batch_id))
            .select(*GROUP))
    spans = (new_rows.where(F.col(KEY).isNotNull() & F.col(TS).isNotNull())
             .groupBy(KEY).agg(F.min(TS).alias("_first"), F.max(TS).alias("_last")))
    touched = new_rows.select("order_delivery_id").distinct().withColumn("_touched", F.lit(True))
    marked = rows.join(spans, KEY, "left").join(touched, "order_delivery_id", "left")
    # A row at c can only change groups created in (c, c + 18 months]; 5 days cover clamping.
    in_span = (F.col(TS) >= F.col("_first")) & (F.col(TS) <= _day_bound("_last", 18, 5))
    groups = cut_lineage(marked.where(F.coalesce(in_span, F.lit(False)) | F.col("_touched").isNotNull())
                         .groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_k")))
    history = cut_lineage(marked.where(F.col("_first").isNotNull() & (F.col(TS) >= _day_bound("_first", -18, -5)))
                          .select(*GROUP))
    feats = trailing_aggregates(history, groups, KEY, TS, HORIZONS, counts=order_count_spec())
    out = attach_trailing(groups, feats, KEY, TS, COUNT_COLUMNS, multiplier=F.col("_k"))
    return out.select(*GROUP, *COUNT_COLUMNS)


def start_history_counts(spark: SparkSession, source: str, schema, output: str, checkpoints: str,
                         available_now: bool = True, max_files: int | None = None):
    log_path = f"{output}/input"
    changes = f"{output}/changes"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("order_delivery_id").isNotNull()).select(*GROUP)
        # One file per bucket, however many tasks read the batch.
        (batch.withColumn("shopper_bucket", shopper_bucket()).repartition("shopper_bucket")
         .write.mode("overwrite").partitionBy("shopper_bucket").parquet(f"{log_path}/batch={batch_id}"))
        if batch.isEmpty():
            return
        result = recompute_batch(spark, batch, log_path, batch_id)
        result.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    # A first, empty change gives the result its columns before any row has arrived.
    (spark.createDataFrame([], schema).select(*GROUP, *[F.lit(0).cast("long").alias(c) for c in COUNT_COLUMNS])
     .write.mode("ignore").parquet(f"{changes}/batch_id=-1"))
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = (reader.parquet(source).writeStream.foreachBatch(process)
              .option("checkpointLocation", f"{checkpoints}/history_counts"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_history_counts(spark: SparkSession, output: str) -> DataFrame:
    changes = spark.read.parquet(f"{output}/changes")
    return latest_per_key(changes, GROUP).select(*GROUP, *COUNT_COLUMNS)


def stream_history_counts(spark: SparkSession, source: str, schema, output: str, checkpoints: str,
                          max_files: int | None = None) -> DataFrame:
    run_available(start_history_counts(spark, source, schema, output, checkpoints, True, max_files))
    return current_history_counts(spark, output)
