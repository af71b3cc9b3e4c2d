"""Prepares a training corpus: quality rules, near duplicates, secrets, source mix, packed batches.

Each stage takes the documents that the previous one kept, and each but the last returns their columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsentry.llm.mixing import training_order
from cartsentry.llm.near_duplicates import keep_one_of_each
from cartsentry.llm.packing import pack_batches
from cartsentry.llm.quality import keep_good
from cartsentry.llm.secrets import redact_secrets
from cartsentry.session import cut_lineage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a placeholder for each secret."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them, in training order."""
    return training_order(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document with its text, batch and slot."""
    return pack_batches(docs, keep=("text", "source"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
