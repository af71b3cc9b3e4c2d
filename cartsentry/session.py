"""Session helpers: checkpoint folder resolution and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It is read from ``spark.checkpoint.dir`` (or the context's current setting). Only a local
    session with none configured gets a fresh private folder; a cluster session without one is
    an error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartsentry-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Writes ``df`` once as Parquet under the shared checkpoint folder and reads it back.

    Used where one expensive intermediate feeds several branches of a plan: each branch reads
    the stored rows instead of recomputing them, and a lost executor only re-reads files. (A
    plain ``checkpoint()`` would compute the plan twice: once to count, once to save.)
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/cartsentry-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
