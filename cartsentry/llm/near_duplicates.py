"""Set-similarity join of documents on their word shingles, by way of typical sets.

A document's set holds its distinct runs of five lower-cased words. Two documents link when their
sets overlap by at least three quarters of their union; linked documents form components.

1. Documents with equal sets become one. A sketch of each set (its 64 smallest shingle hashes) drops
   sets that share too little with all others together to have a partner. Sets of up to 64 shingles
   are sketched whole. For larger ones, the chance to lose a linked pair here is below 1e-11.
2. The remaining sets are indexed by their rarest shingles, just enough of them that two linked sets
   must meet in a list.
3. Every list has a leader: the set whose shingles occur most often elsewhere, so that in a group of near
   copies it is close to what all have in common. Each set is compared with the leaders of its lists, which
   already links most near copies, without a pair for every two of them.
4. What is left are sets that a leader is not linked to. Sets are described by how they differ from the leader:
   its shingles they lack and those they have besides. A set can only link to such an outlier if they share
   more than about half of the set's own differences, so only sets that share rare differences are compared.

Shingles are 64-bit hashes. Results for unusual rows: a NULL text, or one without words, has an
empty set and links with nothing; with fewer than five words, the whole sequence is the only shingle;
rows with the same id share a component; a NULL id is reported with its component. Other columns are
never read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cartsentry.llm.words import bound_arrow_batches, hashed_words, mix
from cartsentry.operators.graph import connected_components
from cartsentry.session import cut_lineage

WORDS = 5
SKETCH = 64
#: Of a sketch, the share that must also occur elsewhere. Linked sets share three quarters of their
#: union, so that a sketch of 64 falls below 24 with a chance under 1e-11.
SKETCH_SHARE = 0.375


def _shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, sorted distinct shingles of each row one after another, their ends)."""
    for first, words, per_row in hashed_words(texts):
        rows = np.repeat(np.arange(len(per_row)), per_row)
        whole = max(0, len(words) - WORDS + 1)
        value = np.zeros(whole, dtype=np.uint64)
        for i in range(WORDS):
            value = mix(value + words[i:i + whole])
        inside = rows[:whole] == rows[WORDS - 1:] if whole else np.zeros(0, dtype=bool)
        value, owner = value[inside], rows[:whole][inside]
        short = np.flatnonzero((per_row > 0) & (per_row < WORDS))
        starts = np.cumsum(per_row) - per_row
        brief = np.zeros(len(short), dtype=np.uint64)
        for i in range(WORDS - 1):
            has = per_row[short] > i
            brief[has] = mix(brief[has] + words[starts[short[has]] + i] + np.uint64(1))
        value = np.concatenate([value, brief]).view(np.int64)
        owner = np.concatenate([owner, short])
        order = np.lexsort((value, owner))
        value, owner = value[order], owner[order]
        new = np.ones(len(value), dtype=bool)
        new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
        value, owner = value[new], owner[new]
        yield first, value, np.searchsorted(owner, np.arange(len(per_row)), side="right")


def _lists(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """An Arrow list array of ``values[begin:end]``."""
    sizes = ends - begins
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    picked = np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], sizes)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[picked]))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, value, ends in _shingles(batch.column(1)):
            begins = np.concatenate([[0], ends[:-1]])
            total = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(np.stack(
                [mix(value.view(np.uint64)), mix(value.view(np.uint64) + np.uint64(1))], axis=1), axis=0)])
            key = (total[ends] - total[begins]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(ends)), pa.array((ends - begins).astype(np.int64)),
                 pa.array(key[:, 0]), pa.array(key[:, 1]),
                 _lists(value, begins, np.minimum(ends, begins + SKETCH))],
                names=["id", "n", "key", "key2", "sketch"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, value, ends in _shingles(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(ends)), _lists(value, np.concatenate([[0], ends[:-1]]), ends)],
                names=["id", "shingles"])


def _pairwise(batches: Iterator[pa.RecordBatch], measure: Callable[[np.ndarray, np.ndarray], object],
              kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch.column(2), batch.column(3)
        found = [measure(left[i].values.to_numpy(), right[i].values.to_numpy()) for i in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, kind)], names=["a", "b", "found"])


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _pairwise(batches, lambda x, y: len(np.intersect1d(x, y, assume_unique=True)), pa.int64())


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _pairwise(batches, lambda x, y: np.setxor1d(x, y, assume_unique=True), pa.list_(pa.int64()))


def _compare(pairs: DataFrame, sets: DataFrame, differences: bool = False) -> DataFrame:
    """The pairs (a, b) with the exact size of their sets' intersection, or the shingles only one of them has."""
    id_type = sets.schema["id"].dataType.simpleString()
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", "left", "right"))
    if differences:
        return both.mapInArrow(_differences, f"a {id_type}, b {id_type}, found array<long>")
    return both.mapInArrow(_overlaps, f"a {id_type}, b {id_type}, found long").withColumnRenamed("found", "shared")


def _similar(shared: Column, n: Column, m: Column) -> Column:
    return 100 * shared >= 75 * (n + m - shared)


def _candidates(distinct: DataFrame) -> DataFrame:
    """Ids of the sets that share enough of their sketch with others to have a partner."""
    postings = distinct.select("id", F.size("sketch").alias("k"), F.explode("sketch").alias("shingle"))
    common = postings.groupBy("shingle").count().where("count > 1").select("shingle")
    return (postings.join(common, "shingle").groupBy("id", "k").count()
            .where(F.col("count") >= SKETCH_SHARE * F.col("k")).select("id"))


def _index(sets: DataFrame) -> DataFrame:
    """The index lists: (shingle, id, n, weight) for the rarest shingles of each set that occur elsewhere.

    ``weight`` tells how often the shingles of the set occur in others, on average.
    """
    postings = sets.select("id", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    common = postings.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    own = W.partitionBy("id")
    # The shingles that occur nowhere else come first: nothing is rarer.
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("df", "shingle"))
    needed = F.ceil(F.lit(75) * F.col("n") / 100)
    return (postings.join(common, "shingle").withColumn("weight", F.sum("df").over(own) / F.col("n"))
            .withColumn("place", place).where(F.col("place") <= F.col("n") - needed + 1)
            .select("shingle", "id", "n", "weight"))


def _leader_answers(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """What each indexed set shares with the leaders of its lists: (id, leader, n, m, shared), m being the leader's size."""
    first = lists.groupBy("shingle").agg(F.max_by(F.struct(F.col("id").alias("leader"), F.col("n").alias("m")),
                                                  F.struct("weight", "id")).alias("first"))
    met = cut_lineage(lists.join(first, "shingle").select("id", "n", "first.*").where("id != leader").distinct())
    shared = _compare(met.select(F.col("id").alias("a"), F.col("leader").alias("b")), sets).toDF("id", "leader", "shared")
    return met.join(shared, ["id", "leader"])


def _open_pairs(answers: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs in different components that can link, given what they share with the leader of a common list.

    Two linked sets meet in a list. Unless both are linked to its leader, one is an outlier there. Write ``lacks``
    and ``adds`` for the numbers of shingles by which a set differs from the leader. From the sizes follows that a
    set linked to an outlier shares more than (4 * lacks + 3 * adds) / 7 of its own differences with it, so they
    meet in one of its rarest differences. An outlier that shares less than half of the union with the leader
    has no partner among those linked to the leader, as Jaccard distances obey the triangle inequality.
    """
    mixed = (answers.groupBy("leader").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                           F.first("leader_component").alias("own"))
             .where("low != high or low != own").select("leader"))
    known = answers.join(mixed, "leader").select(
        "id", "leader", "component", "n", "m", (F.col("m") - F.col("shared")).alias("lacks"),
        (F.col("n") - F.col("shared")).alias("adds"), (~_similar(F.col("shared"), F.col("n"), F.col("m"))).alias("outlier"),
        (3 * F.col("shared") >= F.col("n") + F.col("m")).alias("near"))
    differ = _compare(known.select(F.col("id").alias("a"), F.col("leader").alias("b")), sets, differences=True)
    postings = cut_lineage(differ.select(F.col("a").alias("id"), F.col("b").alias("leader"), F.explode("found").alias("shingle")))
    repeated = postings.groupBy("leader", "shingle").agg(F.count("*").alias("df")).where("df > 1")
    own = W.partitionBy("leader", "id")
    size = F.col("lacks") + F.col("adds")
    place = size - F.col("common") + F.row_number().over(own.orderBy("df", "shingle"))
    rare = F.col("place") <= size - F.floor((4 * F.col("lacks") + 3 * F.col("adds")) / 7)
    lists = cut_lineage(postings.join(repeated, ["leader", "shingle"]).withColumn("common", F.count("*").over(own))
                        .join(known, ["leader", "id"]).withColumn("place", place).withColumn("rare", rare)
                        .where("rare or (outlier and near)").drop("place", "df"))

    def beside(df: DataFrame, name: str) -> DataFrame:
        return df.select("leader", "shingle", *[F.col(c).alias(f"{name}_{c}") for c in df.columns if c not in ("leader", "shingle")])

    # How many differences two sets must share to be linked follows from their sizes.
    enough = (7 * F.least("a_common", "b_common")
              >= 3 * (F.col("a_n") + F.col("b_n")) + 7 * (F.col("a_lacks") + F.col("b_lacks") - F.col("a_m")))
    return (beside(lists.where("outlier"), "a").join(beside(lists.where("rare"), "b"), ["leader", "shingle"])
            .where((F.col("a_component") != F.col("b_component")) & enough
                   & (F.col("a_rare") & (F.col("a_id") < F.col("b_id")) | ~F.col("b_outlier")))
            .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_shingles`` and ``component_id``, the smallest linked id."""
    bound_arrow_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    rows = cut_lineage(texts.mapInArrow(
        _sketch, f"id {id_type}, n long, key long, key2 long, sketch array<long>"))
    same = ["n", "key", "key2"]
    distinct = cut_lineage(rows.where("n > 0").groupBy(*same).agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")))
    chosen = cut_lineage(_candidates(distinct))
    sets = cut_lineage(texts.join(chosen, "id", "left_semi").mapInArrow(
        _whole_sets, f"id {id_type}, shingles array<long>").groupBy("id").agg(F.first("shingles").alias("shingles")))
    lists = cut_lineage(_index(sets))
    answers = cut_lineage(_leader_answers(lists, sets))
    links = cut_lineage(answers.where(_similar(F.col("shared"), F.col("n"), F.col("m")))
                        .select(F.col("id").alias("src"), F.col("leader").alias("dst")))
    groups = connected_components(links)
    placed = (answers.join(groups.toDF("id", "component"), "id", "left")
              .join(groups.toDF("leader", "leader_component"), "leader", "left")
              .withColumn("component", F.coalesce("component", "id"))
              .withColumn("leader_component", F.coalesce("leader_component", "leader")))
    pairs = cut_lineage(_open_pairs(cut_lineage(placed), sets))
    sizes = sets.select("id", F.size("shingles").cast("long").alias("n"))
    more = (_compare(pairs, sets).join(sizes.toDF("a", "n"), "a").join(sizes.toDF("b", "m"), "b")
            .where(_similar(F.col("shared"), F.col("n"), F.col("m"))).select(F.col("a").alias("src"), F.col("b").alias("dst")))
    groups = connected_components(links.unionByName(more)).select(F.col("node").alias("id"), "component")
    named = (distinct.select(*same, "id").join(groups, "id", "left")
             .select(*same, F.coalesce("component", "id").alias("component")))
    return rows.drop("sketch").join(named, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those near-duplicate to one with a smaller id; repeated rows count once."""
    others = near_duplicates(docs, id_col, text_col).where(F.col("component_id") != F.col(id_col)).select(id_col)
    return docs.join(others.distinct(), id_col, "left_anti").dropDuplicates([id_col, text_col]).select(*docs.columns)


def duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set size and component of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
