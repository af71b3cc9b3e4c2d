"""Continuous admission and classification of fraud labels.

Two queries share the label file stream. Admitted rows get their class and pass a streaming
deduplication (state keyed by the whole output row), so a repeat in a later file adds
nothing; they are appended to a Parquet table whose commit log makes the append exactly-once.
Rejected rows are appended to a quarantine table with the first rule they break. Both resume
from their checkpoints after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsentry.plans.labels import fraud_class, is_candidate, quarantine_reason, vector_admitted
from cartsentry.streaming.common import read_stream, run_available

ADMITTED_COLUMNS = ["order_delivery_id", "is_fraud", "fraud_vector", "label_created_at_datetime_pt"]


def admitted_labels(stream: DataFrame) -> DataFrame:
    admitted = F.coalesce(is_candidate() & vector_admitted(), F.lit(False))
    return (stream.where(admitted)
            .select(*ADMITTED_COLUMNS, fraud_class().alias("fraud_class"))
            .dropDuplicates())


def quarantined_labels(stream: DataFrame) -> DataFrame:
    return (stream.withColumn("reason", quarantine_reason())
            .where(F.col("reason") != "admitted"))


def start_label_ingest(spark: SparkSession, source: str, output: str, checkpoints: str,
                       available_now: bool = True, max_files: int | None = None):
    """Starts both queries; returns them. ``output`` receives ``admitted`` and ``quarantine``."""
    stream = read_stream(spark, "fraud_labels", source, max_files)
    queries = []
    for name, frame in (("admitted", admitted_labels(stream)), ("quarantine", quarantined_labels(stream))):
        writer = (frame.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoints}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start(f"{output}/{name}"))
    return queries


def ingest_labels(spark: SparkSession, source: str, output: str, checkpoints: str,
                  max_files: int | None = None) -> DataFrame:
    """Processes every file available now, then returns the admitted-label table."""
    for q in start_label_ingest(spark, source, output, checkpoints, True, max_files):
        run_available(q)
    return spark.read.parquet(f"{output}/admitted")
