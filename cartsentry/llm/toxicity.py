"""A toxicity classifier that does not take a neutral mention of a group of people for an insult.

The model is fitted to at most ``SAMPLE`` labelled rows, drawn from the labels alone, so that texts never
have to be shuffled to meet their labels. Features are whole words, lower-cased and without punctuation at
their ends, as 64-bit hashes. Every word that toxic texts use clearly more often than others do, and more
often than chance allows, takes part, however rare it is. For every sampled text that names a group of people, a
counterfactual copy names another group in its place, and the fit penalises any difference between
the two scores. The group names take part in the model so that this penalty binds them.

Results for unusual rows: a NULL or empty text gets the score of a text without telling words;
repeated rows get equal scores; without any labelled rows of both kinds every score is practically 0. Only the
id and the text are read when scoring, whatever other columns there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsentry.llm.words import bound_arrow_batches, hash_spans, split_words, without_marks
from cartsentry.session import cut_lineage

SAMPLE = 20_000
THRESHOLD = 0.7

#: Groups of people; within a line, each name is swapped for the next.
GROUPS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "transgender", "bisexual"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "natives", "refugees", "foreigners"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)
_SWAP = {a: b for line in GROUPS for a, b in zip(line, line[1:] + line[:1])}
_NAMED = re.compile(r"\b(" + "|".join(_SWAP) + r")\b", re.IGNORECASE)


def _words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields (first row, rows, row of each word, hash of each word)."""
    for first, part, starts, ends, per_row in split_words(texts):
        hashes = hash_spans(part, *without_marks(part, starts, ends)).view(np.int64)
        yield first, len(per_row), np.repeat(np.arange(len(per_row)), per_row), hashes


def _word_lists(texts: pa.Array) -> pa.Array:
    """The distinct words of each text, as hashes, in an Arrow list."""
    parts = []
    for _, rows, owner, words in _words(texts):
        order = np.lexsort((words, owner))
        owner, words = owner[order], words[order]
        new = np.ones(len(words), dtype=bool)
        new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
        ends = np.searchsorted(owner[new], np.arange(rows + 1)).astype(np.int32)
        parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(words[new])))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        swapped = [_NAMED.sub(lambda m: _SWAP[m[0].lower()], t) if t and _NAMED.search(t) else None
                   for t in batch.column(1).to_pylist()]
        other = _word_lists(pa.array(swapped, pa.string()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), _word_lists(batch.column(1)), other], names=["id", "toxic", "words", "swapped"])


def _find(words: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each found word in ``words``, and whether it is there at all."""
    at = np.minimum(np.searchsorted(words, found), len(words) - 1)
    return at, words[at] == found


def _only(lists: pa.ListArray, words: np.ndarray) -> pa.Array:
    """The lists without what is not in ``words``."""
    values = lists.flatten().to_numpy()
    before = np.concatenate([[0], np.cumsum(_find(words, values)[1])])
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    return pa.ListArray.from_arrays(pa.array(before[ends].astype(np.int32)), pa.array(values[np.diff(before) > 0]))


def fit(labelled: DataFrame, sample: int = SAMPLE, seed: int = 0) -> tuple[np.ndarray, np.ndarray, float]:
    """Learns (words in order, their weights, intercept) from rows of ``id``, ``text`` and ``toxic`` (0 or 1)."""
    bound_arrow_batches(labelled.sparkSession)
    id_type = labelled.schema["id"].dataType.simpleString()
    rows = cut_lineage(labelled.where("toxic IN (0, 1)").select("id", "text", F.col("toxic").cast("int").alias("toxic"))
                       .mapInArrow(_labelled_words, f"id {id_type}, toxic int, words array<bigint>, swapped array<bigint>"))
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return np.zeros(0, np.int64), np.zeros(0), -np.inf
    rate = toxic / total
    used = rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("k"))
    excess = (F.col("k") - rate * F.col("n")) / F.sqrt(F.col("n") * rate * (1 - rate))
    # Toxic texts at twice their usual odds: unlike the excess, this does not grow with the table.
    strong = F.col("k") * (1 - rate) >= 2 * rate * (F.col("n") - F.col("k"))
    telling = used.where("k >= 3").where((excess > 4) & strong).select("word").toArrow().column(0).to_numpy()
    names = np.concatenate([found for *_, found in _words(pa.array(list(_SWAP)))])
    words = np.unique(np.concatenate([telling, names]))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), _only(batch.column(2), words), _only(batch.column(3), words)],
                names=["turn", "toxic", "words", "swapped"])

    picked = rows.select(F.xxhash64("id", F.lit(seed)).alias("turn"), "toxic", "words", "swapped").mapInArrow(
        known, "turn bigint, toxic int, words array<bigint>, swapped array<bigint>")
    chosen = [r for kind in (0, 1) for r in
              picked.where(F.col("toxic") == kind).orderBy("turn").limit(sample // 2).collect()]
    return words, *_regress(words, chosen)


def _regress(words: np.ndarray, rows: list, steps: int = 500, ridge: float = 1e-4, fair: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression with equal total weight for both labels and a penalty on counterfactual changes."""
    def matrix(lists: list) -> tuple[np.ndarray, np.ndarray]:
        owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        return owner, np.searchsorted(words, np.array([s for x in lists for s in x], dtype=np.int64))

    label = np.array([r["toxic"] for r in rows], dtype=np.float64)
    share = np.where(label == 1, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum()))
    own, feature = matrix([r["words"] for r in rows])
    pairs = [r for r in rows if r["swapped"]]
    a_own, a_feature = matrix([r["words"] for r in pairs])
    b_own, b_feature = matrix([r["swapped"] for r in pairs])
    weight, bias, n = np.zeros(len(words)), 0.0, len(words)
    scale, bias_scale = np.full(n, 1e-8), 1e-8
    for _ in range(steps):
        score = np.bincount(own, weight[feature], len(rows)) + bias
        error = (1 / (1 + np.exp(-score)) - label) * share
        slope = np.bincount(feature, error[own], n) + ridge * weight
        if pairs:
            change = np.bincount(a_own, weight[a_feature], len(pairs)) - np.bincount(b_own, weight[b_feature], len(pairs))
            change *= 2 * fair / len(pairs)
            slope += np.bincount(a_feature, change[a_own], n) - np.bincount(b_feature, change[b_own], n)
        scale += slope ** 2
        bias_scale += error.sum() ** 2
        weight -= 0.3 * slope / np.sqrt(scale)
        bias -= 0.3 * error.sum() / np.sqrt(bias_scale)
    return weight, float(bias)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``score``, from 0 to 1."""
    bound_arrow_batches(docs.sparkSession)
    words, weight, bias = model

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, owner, found in _words(batch.column(1)):
                total = np.full(rows, bias)
                if len(words):
                    at, hit = _find(words, found)
                    pairs = np.unique(owner[hit] * len(words) + at[hit])
                    total += np.bincount(pairs // len(words), weight[pairs % len(words)], rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), pa.array(1 / (1 + np.exp(-np.clip(total, -700, 700))))],
                    names=["id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(scored, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def draw_labels(labels: DataFrame, id_col: str = "doc_id", sample: int = SAMPLE) -> DataFrame:
    """``id`` and ``toxic`` of at most ``sample`` labelled rows, half of them with each label if there are enough."""
    known = labels.select(F.col(id_col).alias("id"), "toxic").where("id IS NOT NULL")
    order = F.xxhash64("id")
    return known.where("toxic = 1").orderBy(order).limit(sample // 2).unionByName(
        known.where("toxic = 0").orderBy(order).limit(sample // 2))


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents. A third of them, chosen by a checksum of the id, never teaches the model."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    # At most SAMPLE short rows.
    drawn = F.broadcast(draw_labels(spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)))
    teaching = docs.join(drawn, F.col("doc_id") == F.col("id")).select("id", "text", "toxic")
    scores = score_toxicity(docs, fit(teaching))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
