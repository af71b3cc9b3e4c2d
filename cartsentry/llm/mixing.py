"""Mixing sources to target weights along a curriculum.

Each source gets a token target. Its weight schedule says how densely its documents lie along the
training run; the integral of the schedule is the source's cumulative token demand, and a document
is trained on where that demand reaches the tokens that precede it. Documents are ordered by that
position.

The order within a source is a seeded hash of the document id. A source is cut into slices of that
order, and only the slices' token sums are gathered: documents are never ranked one by one, so a
source that holds most rows is spread over all tasks. Whole slices take part in the last, partial
pass over a source, and one slice is then added or left out if that comes closer to the target; a
slice of a small source is a single document.

Results for unusual rows: a NULL text has size 0 and is taken as often as its neighbours; documents
without a source form one last source; repeated rows are taken alike; in an empty table, or one
without words, nothing is taken. Other columns are kept whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cartsentry.llm.words import word_count
from cartsentry.session import cut_lineage

SLICES = 1024
MAX_REPEATS = 3

#: (weight, schedule at the start, schedule at the end), given in turn to sources by name.
CURRICULUM = ((5, 1.5, 0.5), (2, 1.0, 1.0), (1, 0.5, 1.5))


def source_targets(totals: DataFrame, curriculum=CURRICULUM, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target``, ``begin`` and ``finish`` to one row per source (``source``, ``source_size``).

    The targets share the sum of all sizes by weight. None exceeds ``max_repeats`` times its
    source's size; the excess goes to the others by weight.
    """
    by_name = W.orderBy(F.col("source").isNull(), "source")
    turn = F.array(*[F.struct(F.lit(w).cast("long").alias("weight"), F.lit(float(a)).alias("begin"),
                              F.lit(float(b)).alias("finish")) for w, a, b in curriculum])
    weighted = (totals.withColumn("_turn", F.get(turn, (F.row_number().over(by_name) - 1) % len(curriculum)))
                .select("source", "source_size", "_turn.*"))
    # Sources reach their cap in the order of size per weight. With those before a source at their
    # caps, the rest is worth ``_level`` per unit of weight; the highest such level is the final one.
    everything = W.partitionBy()
    before = (W.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
              .rowsBetween(W.unboundedPreceding, -1))
    size_before = F.coalesce(F.sum("source_size").over(before), F.lit(0))
    weight_before = F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = ((F.sum("source_size").over(everything) - max_repeats * size_before)
             / (F.sum("weight").over(everything) - weight_before))
    return (weighted.withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(max_repeats * F.col("source_size").cast("double"),
                                          F.col("weight") * F.col("_level")))
            .drop("_level", "weight"))


def _when_reached(share: Column, begin: Column, finish: Column) -> Column:
    """The point of the run, 0 to 1, by which a schedule that runs evenly from ``begin`` to ``finish``
    has asked for ``share`` of its tokens."""
    rise = finish - begin
    reached = (F.sqrt(begin * begin + rise * (begin + finish) * share) - begin) / rise
    return F.when(rise == 0, share).otherwise(reached)


def mix_sources(docs: DataFrame, seed: int = 42, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", size: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row with the columns in ``keep`` as the struct ``row``, its ``size`` (by default
    the words of its text), ``source_size``, ``target``, how many times it is taken (``copies``) and the
    ``positions`` of those copies in the run, from 0 to 1.
    """
    order = F.xxhash64(F.col(id_col), F.lit(seed))
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), (word_count(F.col(text_col)) if size is None else size).alias("size"),
        F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.pmod(order, F.lit(SLICES)).cast("int").alias("slice"),
        (F.pmod(F.floor(order / SLICES), F.lit(1 << 20)) / float(1 << 20)).alias("within"))
    slices = cut_lineage(rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")))
    earlier = W.partitionBy("source").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    start = F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    owed = F.col("target") - F.col("passes") * F.col("source_size")
    source = W.partitionBy("source")
    sized = F.when(F.col("part"), -1).otherwise(1) * F.col("slice_size")  # what adding or dropping a slice changes
    plan = (slices.withColumn("slice_start", start)
            .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("passes", passes)
            .withColumn("part", F.col("slice_start") + F.col("slice_size") / 2 < owed)
            .withColumn("left", owed - F.sum(F.when(F.col("part"), F.col("slice_size")).otherwise(0)).over(source))
            .withColumn("near", F.min(F.struct(F.abs(F.col("left") - sized), F.col("slice"))).over(source))
            .withColumn("swap", (F.col("near.slice") == F.col("slice")) & (F.col("near.col1") < F.abs("left"))
                        & (F.col("passes") < MAX_REPEATS))
            .withColumn("copies", (F.col("passes") + (F.col("part") != F.col("swap")).cast("int")).cast("int"))
            .select(F.col("_source").alias("p_source"), F.col("slice").alias("p_slice"), "slice_size", "slice_start",
                    "source_size", "target", "begin", "finish", "copies"))
    mixed = rows.join(plan, F.col("source").eqNullSafe(F.col("p_source")) & (F.col("slice") == F.col("p_slice")))
    preceding = F.col("slice_start") + F.col("within") * F.col("slice_size")

    def position(copy: Column) -> Column:
        share = F.least((copy * F.col("source_size") + preceding) / F.col("target"), F.lit(1.0))
        return _when_reached(share, F.col("begin"), F.col("finish"))

    positions = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), position))
    return mixed.select("id", "row", "size", "source_size", "target", "copies",
                        F.coalesce(positions, F.array().cast("array<double>")).alias("positions"))


def training_order(docs: DataFrame, seed: int = 42, **columns: str) -> DataFrame:
    """The mixed documents in training order: a row per copy taken, with the columns of ``docs``."""
    mixed = mix_sources(docs, seed, keep=tuple(docs.columns), **columns)
    placed = mixed.select("id", "row", F.explode("positions").alias("position"))
    ranged = placed.repartitionByRange("position", "id").sortWithinPartitions("position", "id")
    return ranged.select(*[F.col(f"row.`{c}`") for c in docs.columns])


def mixture_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the mix takes of every document, in the order in which training first meets them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    mixed = mix_sources(sized, size=F.col("size"))
    first = F.get("positions", F.lit(0))
    return (mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                         (F.col("copies") * F.col("size")).alias("taken"), first.alias("first_position"))
            .repartitionByRange(F.col("first_position").asc_nulls_last(), "doc_id")
            .sortWithinPartitions(F.col("first_position").asc_nulls_last(), "doc_id"))
