"""Packing documents into padded batches whose length buckets waste the least padding.

A global histogram of lengths is gathered first. Dynamic programming over it picks the bucket
bounds with the smallest total padding; inside each bucket, documents fill batches up to a budget of
padded words. A document longer than the budget is a batch of its own: nothing is cut or left out.

Lengths below 512 have a cell each in the histogram and longer ones share cells 1/256 of their size
wide, so that it has at most a few thousand cells however long the texts are.

Results for unusual rows: a NULL or empty text has length 0 and is packed with the shortest; repeated
rows are packed one by one; an empty table has no batches. Other columns are kept whatever their names.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cartsentry.llm.words import word_count

BUCKETS = 16
BATCH_WORDS = 65_536
_EXACT = 512
_ROWS_PER_GROUP = 20_000


def _cell(length: Column) -> Column:
    """The upper end of the histogram cell that holds ``length``."""
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)))) - 8))
    return F.when(length < _EXACT, length).otherwise((F.ceil(length / step) * step).cast("long"))


def best_bounds(cells: list[tuple[int, int]], buckets: int = BUCKETS) -> list[int]:
    """The at most ``buckets`` upper bounds with the least padding for (length, count) cells.

    The cost of a bucket is its bound times its count; the documents' own words are the same for
    every choice. ``best[j]`` is the lowest cost of the first j cells with the buckets used so far.
    """
    if not cells:
        return []
    length, count = (np.array(x, dtype=np.float64) for x in zip(*sorted(cells)))
    total = np.concatenate([[0.0], np.cumsum(count)])
    n = len(length)
    best, cuts = np.full(n + 1, np.inf), []
    best[0] = 0
    for _ in range(min(buckets, n)):
        following, cut = best.copy(), np.full(n + 1, -1)
        for j in range(1, n + 1):
            cost = best[:j] + length[j - 1] * (total[j] - total[:j])
            i = int(np.argmin(cost))
            if cost[i] < following[j]:
                following[j], cut[j] = cost[i], i
        best = following
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        if cut[j] >= 0:
            bounds.append(int(length[j - 1]))
            j = int(cut[j])
    return bounds[::-1]


def pack_batches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS,
                 batch_words: int = BATCH_WORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: the id, the columns in ``keep``, ``length``, the ``padded_length`` of its
    bucket, the ``batch`` it belongs to and its ``slot`` there.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in keep]).alias("row"),
                       word_count(F.col(text_col)).alias("length"))
    rows = rows.withColumn("cell", _cell(F.col("length")))
    # At most a few thousand cells, so they fit the driver.
    cells = [(r["cell"], r["n"]) for r in rows.groupBy("cell").agg(F.count("*").alias("n")).collect()]
    bounds = best_bounds(cells, buckets)
    sizes = {b: sum(n for c, n in cells if low < c <= b) for low, b in zip([-1, *bounds], bounds)}
    bound = F.lit(None).cast("long")
    groups = F.lit(1)
    for b in reversed(bounds):
        bound = F.when(F.col("cell") <= b, F.lit(b)).otherwise(bound)
        groups = F.when(F.col("cell") <= b, F.lit(1 + sizes[b] // _ROWS_PER_GROUP)).otherwise(groups)
    # A large bucket is filled in groups of a bounded number of rows; each group has its own batches.
    spread = F.xxhash64("id", "length")
    placed = rows.select("id", "row", "length", bound.alias("padded_length"),
                         F.pmod(spread, groups).alias("group"))
    turn = F.row_number().over(W.partitionBy("padded_length", "group").orderBy("length", "id")) - 1
    fit = F.greatest(F.lit(1), F.floor(F.lit(batch_words) / F.greatest(F.col("padded_length"), F.lit(1))))
    return (placed.withColumn("_turn", turn)
            .select(F.col("id").alias(id_col), *[F.col(f"row.`{c}`") for c in keep], "length", "padded_length",
                    F.concat_ws("-", "padded_length", "group", F.floor(F.col("_turn") / fit)).alias("batch"),
                    (F.col("_turn") % fit).cast("int").alias("slot")))


def packing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The batch and slot of every document."""
    return pack_batches(spark.read.parquet(f"{sf_dir}/documents.parquet"))
