"""Per-shopper daily card-payment totals kept current as payment records stream in.

No watermark is set, so a record is never dropped for lateness: a late record updates its
(shopper, day) totals whenever it arrives. Two queries keep the state bounded per key:

* totals: exact repeats are removed (state keyed by the whole row), then swipe counts and
  amounts are summed per (shopper, day);
* deliveries: (shopper, day, delivery) triples are deduplicated and counted per (shopper, day).

Each query emits only changed keys per micro-batch into an append-only change log; the current
table is the newest change per key, joined across the two logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsentry.streaming.common import idempotent_batch_writer, latest_per_key, read_stream, run_available

KEYS = ["shopper_id", "day"]


def _valid(stream: DataFrame) -> DataFrame:
    return (stream.dropDuplicates()
            .where(F.col("shopper_id").isNotNull() & F.col("first_swipe_datetime_pt").isNotNull())
            .withColumn("day", F.to_date("first_swipe_datetime_pt")))


def swipe_totals(stream: DataFrame) -> DataFrame:
    return _valid(stream).groupBy(*KEYS).agg(
        F.sum("num_swipes").alias("swipes"), F.sum("num_successful_swipes").alias("successful_swipes"),
        F.sum("num_declined_swipes").alias("declined_swipes"),
        F.sum("amt_successful_swipe_total").alias("successful_amount"),
        F.sum("amt_declined_swipe_total").alias("declined_amount"))


def swipe_delivery_counts(stream: DataFrame) -> DataFrame:
    return (_valid(stream).select(*KEYS, "order_delivery_id").dropDuplicates()
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("deliveries")))


def start_swipe_totals(spark: SparkSession, source: str, output: str, checkpoints: str,
                       available_now: bool = True, max_files: int | None = None):
    stream = read_stream(spark, "pos_swipes", source, max_files)
    queries = []
    for name, frame in (("totals", swipe_totals(stream)), ("deliveries", swipe_delivery_counts(stream))):
        writer = (frame.writeStream.outputMode("update")
                  .foreachBatch(idempotent_batch_writer(f"{output}/{name}"))
                  .option("checkpointLocation", f"{checkpoints}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def current_swipe_totals(spark: SparkSession, output: str) -> DataFrame:
    totals = latest_per_key(spark.read.parquet(f"{output}/totals"), KEYS)
    deliveries = latest_per_key(spark.read.parquet(f"{output}/deliveries"), KEYS)
    return totals.join(deliveries, KEYS).select(
        "shopper_id", "day", "deliveries", "swipes", "successful_swipes", "declined_swipes",
        "successful_amount", "declined_amount")


def stream_swipe_totals(spark: SparkSession, source: str, output: str, checkpoints: str,
                        max_files: int | None = None) -> DataFrame:
    for q in start_swipe_totals(spark, source, output, checkpoints, True, max_files):
        run_available(q)
    return current_swipe_totals(spark, output)
