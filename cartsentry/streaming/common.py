"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartsentry.sources.schemas import SOURCE_SCHEMAS


def source_schema(table: str) -> StructType:
    return StructType.fromDDL(", ".join(f"{c} {t}" for c, t in SOURCE_SCHEMAS[table]))


def read_stream(spark: SparkSession, table: str, location: str, max_files: int | None = None) -> DataFrame:
    """A file stream of one source. ``location`` is a folder or glob of Parquet files."""
    reader = spark.readStream.schema(source_schema(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(location)


def idempotent_batch_writer(path: str, partition: str = "batch_id"):
    """A foreachBatch function that writes each micro-batch to its own sub-folder.

    A replayed batch (after a failure) rewrites the same folder with the same rows, so the
    folder set is exactly-once even though foreachBatch itself is at-least-once.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/{partition}={batch_id}")
    return write


def latest_per_key(changes: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """The newest change row per key of an append-only change log."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return changes.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", order)


def run_available(query) -> None:
    """Waits for an ``availableNow`` query and re-raises its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
