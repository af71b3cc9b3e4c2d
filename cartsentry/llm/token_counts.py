"""Token counts of whole texts, with a cache of counts by content.

A count depends on the text and the tokenizer alone. So each text is known by the SHA-256 digest of its
normalised content and each tokenizer by that of its file and library version. Digests join the stored
counts; of the texts that have none yet, each distinct one is encoded once, however many rows repeat it,
and its count is appended to the cache. The next run, over the same texts or others, finds it there.

Copies of a text are merged before texts are shuffled, so that a text that fills a third of all rows
reaches a task once per input partition. Where the stored counts are few enough to broadcast, Spark
removes the texts that have one before that shuffle. An append becomes visible as a whole or not at
all; runs that append at the same time may store a count twice, which changes nothing.

Results for unusual rows: a NULL text counts as an empty one, without tokens; repeated rows and NULL ids
each get their own row; an empty table gives no rows. Only the id and the text are read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from hashlib import sha256
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsentry.llm.words import bound_arrow_batches
from cartsentry.session import checkpoint_dir, cut_lineage

TOKEN_LIMIT = 4096
_CACHE = "digest binary, n_tokens long, tokenizer string"


def _library(path: str) -> str:
    return {".json": "tokenizers", ".model": "sentencepiece"}[os.path.splitext(path)[1]]


def _counter(library: str, file: bytes) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of texts, without those that only mark their begin or end."""
    if library == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=file)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(tokenizer.encode(t, add_special_tokens=False)) for t in texts]


def _encode(library: str, file: bytes):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(library, file)
        for batch in batches:
            counts = pa.array(count(batch.column(1).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], names=["digest", "n_tokens"])
    return encoded


def count_tokens(rows: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text",
                 normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """One row per input row: the id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the path of a ``tokenizers`` (.json) or SentencePiece (.model) file, which only the
    driver reads. ``cache`` is a shared folder that holds the counts of earlier runs; it is made if
    missing. ``normalise`` may undo differences that the tokenizer ignores anyway, such as letter case
    for one that lower-cases, so that such texts share a count.
    """
    spark = rows.sparkSession
    bound_arrow_batches(spark)
    with open(tokenizer, "rb") as f:
        file = f.read()
    library = _library(tokenizer)
    name = sha256(file + f"{library} {version(library)}".encode()).hexdigest()

    text = F.coalesce(F.col(text_col), F.lit(""))
    content = normalise(text)
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    spark.createDataFrame([], _CACHE).write.mode("append").partitionBy("tokenizer").parquet(cache)

    def stored() -> DataFrame:
        return spark.read.schema(_CACHE).parquet(cache).where(F.col("tokenizer") == name).drop("tokenizer")

    distinct = rows.select(digest, content.alias("text")).groupBy("digest").agg(F.first("text").alias("text"))
    (distinct.join(stored(), "digest", "left_anti").mapInArrow(_encode(library, file), "digest binary, n_tokens long")
     .withColumn("tokenizer", F.lit(name)).write.mode("append").partitionBy("tokenizer").parquet(cache))

    # Stored, so that the join below reads both sides plainly and can split the rows of a frequent text.
    counts = cut_lineage(stored().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    keyed = rows.select(F.col(id_col).alias("id"), digest, F.octet_length(text).cast("long").alias("n_bytes"))
    return keyed.join(counts, "digest", "left").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")


def token_count_report(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, cache: str | None = None) -> DataFrame:
    """Token counts of all documents, and whether they exceed a context of ``TOKEN_LIMIT`` tokens.

    Without a ``cache`` the counts go to a new folder under the checkpoint folder.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    folder = cache or f"{checkpoint_dir(spark).rstrip('/')}/cartsentry-tokens-{uuid.uuid4().hex}"
    counts = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, folder)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
