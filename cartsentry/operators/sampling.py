"""Seeded random ranking and exact-size class caps.

A plain ``row_number() OVER (PARTITION BY class ORDER BY rand())`` sends every row of a class
to one task, and a class may hold most of the table. Here each distinct row gets a seeded
64-bit hash; rows are spread over ``buckets`` hash buckets per class. Bucket sizes are counted with a
partial aggregate, turned into per-bucket offsets by a window over the (small) count table, and
only the rows of each bucket are sorted together. The rank is offset + position in bucket, a
uniformly random permutation of 1..n per class that depends only on the seed and row values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsentry.functions import seeded_hash

DEFAULT_BUCKETS = 1 << 14


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


EXPAND_CHUNK = 100_000


def random_rank(df: DataFrame, by: Sequence[str], seed: int, order_cols: Sequence[str],
                rank_col: str = "rank", buckets: int = DEFAULT_BUCKETS,
                max_rank: Column | None = None) -> DataFrame:
    """Adds ``rank_col``: a seeded random permutation 1..n within each ``by`` group.

    NULL group values form their own group. ``order_cols`` feed the hash and break ties, so the
    ranking is the same whatever the partitioning, file order or cluster size. Exact copies of a
    row are counted and numbered, and each is ranked by a hash of its own, as often drawn as any
    other row. They are numbered in chunks of at most 100,000 spread over tasks, so even a row
    repeated millions of times never sits in one task. ``max_rank`` (an
    expression over the ``by`` columns) lets callers that only need the first ranks skip whole
    buckets before anything is sorted and emit only ranks up to it.
    """
    by = list(by)
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    chunks = (counted.withColumn("_chunk", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.floor((F.col("_c") - 1) / EXPAND_CHUNK).cast("long"))))
              .repartition("_chunk", *cols))
    lo = F.col("_chunk") * EXPAND_CHUNK + 1
    copies = chunks.select(*cols, F.explode(F.sequence(lo, F.least(F.col("_c"), lo + EXPAND_CHUNK - 1))).alias("_copy"))
    keyed = (copies.withColumn("_h", seeded_hash(seed, *order_cols, "_copy"))
             .withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets))))
    counts = keyed.groupBy(*by, "_b").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    if max_rank is not None:
        offsets = offsets.where(F.col("_off") < max_rank)
    offsets = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in by], F.col("_b").alias("_o_b"), "_off")
    cond = F.col("_b") == F.col("_o_b")
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    within = Window.partitionBy(*by, "_b").orderBy("_h", *order_cols, "_copy")
    ranked = keyed.join(offsets, cond).withColumn(rank_col, F.col("_off") + F.row_number().over(within))
    if max_rank is not None:
        ranked = ranked.where(F.col(rank_col) <= max_rank)
    return ranked.select(*cols, rank_col)


#: Up to this many drawn rows, their hashes are sent to every task.
BROADCAST_ROWS = 1_000_000


def capped_sample(df: DataFrame, class_col: str, caps: dict, seed: int,
                  order_cols: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Keeps classes not in ``caps`` whole and exactly ``min(n, cap)`` random rows of each capped
    class, without replacement. The unit is the row: exact repeats are separate candidates.

    The draw is made on 64-bit hashes of the rows, of which only the lowest are ranked. The drawn hashes, at
    most as many as the caps, then filter the rows where they are read: whole rows are shuffled only
    if they were drawn. Rows that share a hash are told apart at the end, so sizes are exact.
    """
    keys = list(caps)
    cls = F.col(class_col)
    cap_of = F.coalesce(*[F.when(cls == F.lit(k), F.lit(int(v))) for k, v in caps.items()])
    capped = df.where(cls.isin(keys)).withColumn("_hash", seeded_hash(seed, *order_cols))
    rest = df.where(~cls.isin(keys) | cls.isNull())
    drawn = random_rank(capped.select(class_col, "_hash"), [class_col], seed, ["_hash"], "_rank", buckets, max_rank=cap_of)
    drawn = drawn.groupBy(class_col, "_hash").agg(F.count("*").alias("_drawn"))
    if sum(caps.values()) <= BROADCAST_ROWS:
        drawn = F.broadcast(drawn)
    rows = capped.join(drawn, [class_col, "_hash"]).groupBy(*df.columns, "_hash", "_drawn").agg(F.count("*").alias("_copies"))
    before = (Window.partitionBy(class_col, "_hash").orderBy(*order_cols, "_copies")
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("_drawn") - F.coalesce(F.sum("_copies").over(before), F.lit(0))
    kept = (rows.withColumn("_take", F.least("_copies", left)).where("_take > 0")
            .select(*df.columns, F.explode(F.sequence(F.lit(1).cast("long"), "_take")).alias("_copy")).drop("_copy"))
    return rest.unionByName(kept)
