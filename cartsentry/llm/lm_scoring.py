"""Language-model scores of whole texts: the likelihood of all segmentations into subword pieces.

The pieces are those of an existing vocabulary. Their probabilities come from the words of the
training documents, segmented by that vocabulary's own tokenizer. A word's probability is the sum
over every way to spell it with pieces, by a forward recursion in log space; pieces never span two
words, so a text's probability is the product over its words and one end symbol. Characters outside
the vocabulary are spelled in bytes, so that every text has a probability. A word of the training
documents is a piece of its own as well. Spelled words get the share of probability that training
words seen only once have; the whole words divide the rest by their counts.

Each distinct word is segmented and summed once, not once per occurrence. Counts and likelihoods of
the ``HOT_WORDS`` most frequent words travel to all tasks (a bounded table); the other words of each
document meet theirs in a join.

Results for unusual rows: a NULL or empty text is the end symbol alone; repeated rows are scored one by
one; an empty table gives no rows. Other columns are never read, whatever their names.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from math import exp, log, log1p, log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsentry.llm.words import bound_arrow_batches
from cartsentry.session import cut_lineage

HOT_WORDS = 50_000
_HOT_BYTES = 64
_FLUSH = 300_000
_SPACE = "▁"


def _words(text: str | None) -> list[bytes]:
    """The words of a text, lower-cased for A-Z. Bytes split and fold exactly the ASCII characters."""
    return (text or "").encode().lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word in training rows and in all rows, summed over many rows at a time."""
    def out() -> pa.RecordBatch:
        words = list(seen.keys())
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array([taught[w] for w in words], pa.int64()),
             pa.array(list(seen.values()), pa.int64())], names=["word", "c", "uses"])

    taught, seen = Counter(), Counter()
    for batch in batches:
        for text, teaches in zip(batch.column(0), batch.column(1).to_pylist()):
            words = _words(text.as_py())
            seen.update(words)
            if teaches:
                taught.update(words)
            if len(seen) > _FLUSH:
                yield out()
                taught, seen = Counter(), Counter()
    yield out()


def _pieces_of(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def _count_pieces(path: str):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = _pieces_of(path), Counter()
        for batch in batches:
            words = [w.decode() for w in batch.column(0).to_pylist()]
            for pieces, times in zip(model.encode(words, num_threads=1), batch.column(1).to_pylist()):
                for piece in pieces:
                    total[piece] += times
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())],
                                         names=["piece", "n"])
    return counted


def piece_scores(path: str, counts: dict[int, int], ends: int) -> tuple[dict[str, float], list[float], float]:
    """Natural-log probabilities: of each piece, of each byte, and of the end symbol.

    Every piece gets half a count beforehand, so that none is impossible.
    """
    model = _pieces_of(path)
    size = model.get_piece_size()
    total = log(sum(counts.values()) + ends + 0.5 * (size + 1))
    pieces, singles = {}, [0.0] * 256
    for i in range(size):
        score = log(counts.get(i, 0) + 0.5) - total
        if model.is_byte(i):
            singles[int(model.id_to_piece(i)[3:5], 16)] = score
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[model.id_to_piece(i)] = score
    return pieces, singles, log(ends + 0.5) - total


def with_endings(pieces: dict[str, float]) -> dict[str, float | None]:
    """The pieces and all their endings; those that are no piece themselves map to None."""
    arcs: dict[str, float | None] = {p[i:]: None for p in pieces for i in range(1, len(p))}
    return arcs | pieces


def marginals(words: Iterable[str], arcs: dict[str, float | None], singles: list[float]) -> Iterator[float]:
    """Natural logs of the summed probability of all ways to spell each word with pieces.

    ``reach[j]`` is that sum for the first j characters. Words that follow each other in order begin
    alike, so the sums of the common beginning are kept. A character that is no piece is spelled in bytes.
    """
    before, reach = "", [0.0]
    for word in words:
        text = _SPACE + word
        same = 0
        for x, y in zip(before, text):
            if x != y:
                break
            same += 1
        del reach[same + 1:]
        for j in range(same + 1, len(text) + 1):
            ways = []
            for i in range(j - 1, -1, -1):
                score = arcs.get(text[i:j], 0)
                if score == 0:  # no piece ends like this
                    break
                if score is not None:
                    ways.append(reach[i] + score)
            if arcs.get(text[j - 1]) is None:
                ways.append(reach[j - 1] + sum(singles[b] for b in text[j - 1].encode()))
            top = max(ways)
            reach.append(top if len(ways) == 1 else top + log(sum([exp(x - top) for x in ways])))
        before = text
        yield reach[-1]


def _likelihoods(model: tuple, total: int, once: int):
    """Adds the log10 probability of each word, of which ``once`` occurred a single time in training."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arcs = with_endings(model[0])
        new = (once + 0.5) / (total + 1)
        for batch in batches:
            spelled = marginals((w.decode() for w in batch.column(0).to_pylist()), arcs, model[1])
            values = []
            for score, count in zip(spelled, batch.column(1).to_pylist()):
                score += log(new)
                if count:
                    whole = log((1 - new) * count / total)
                    score = max(whole, score) + log1p(exp(-abs(whole - score)))
                values.append(score / log(10))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.float64())],
                                             names=["word", "c", "uses", "likelihood"])
    return summed


def _look_up(hot, base_of):
    """Per document: sums over its hot words, then one row for each of its other words."""
    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = hot.value
        for batch in batches:
            at, word, times, n, known, base, score = [], [], [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                words, sums, rest = Counter(_words(text.as_py())), [0, 0.0, 0.0], []
                for w, k in words.items():
                    entry = table.get(w)
                    if entry is None:
                        rest.append((w, k))
                    else:
                        sums[0] += k if entry[0] else 0
                        sums[1] += k * base_of(entry[0])
                        sums[2] += k * entry[1]
                # A document without other words still gets a row; no word holds a space, so it joins nothing.
                rest = rest or [(b" %d" % i, 0)]
                at += [i] * len(rest)
                word += [w for w, _ in rest]
                times += [k for _, k in rest]
                for column, value in ((n, words.total()), (known, sums[0]), (base, sums[1]), (score, sums[2])):
                    column += [value] + [0] * (len(rest) - 1)
                if len(at) > _FLUSH or i == batch.num_rows - 1:
                    rows = pa.array(at, pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), batch.column(2).take(rows), pa.array(word, pa.binary()),
                         pa.array(times, pa.int64()), pa.array(n, pa.int64()), pa.array(known, pa.int64()),
                         pa.array(base, pa.float64()), pa.array(score, pa.float64())],
                        names=["id", "row", "word", "times", "n", "known", "base", "score"])
                    at, word, times, n, known, base, score = [], [], [], [], [], [], []
    return looked_up


def score_texts(docs: DataFrame, teaches: Column, vocabulary: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (smoothed word counts) and ``score`` (all segmentations), both as the
    log10 probability of the text. ``teaches`` says which rows to learn from; ``vocabulary`` is the path
    of a SentencePiece model that all executors can read.
    """
    spark = docs.sparkSession
    bound_arrow_batches(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(teaches, F.lit(False)).alias("teaches"))
    counts = cut_lineage(rows.select("text", "teaches").mapInArrow(_count_words, "word binary, c long, uses long")
                         .groupBy("word").agg(F.sum("c").alias("c"), F.sum("uses").alias("uses")))
    ends = rows.where("teaches").count()
    words, distinct, once = counts.where("c > 0").agg(
        F.coalesce(F.sum("c"), F.lit(0)), F.count("*"), F.count_if(F.col("c") == 1)).first()
    total, distinct = words + ends, distinct + (ends > 0)

    # Bounded by the size of the vocabulary.
    used = (counts.where("c > 0").select("word", "c").mapInArrow(_count_pieces(vocabulary), "piece long, n long")
            .groupBy("piece").agg(F.sum("n")).collect())
    model = piece_scores(vocabulary, dict(map(tuple, used)), ends)
    words = cut_lineage(counts.sortWithinPartitions("word").mapInArrow(
        _likelihoods(model, total, once), "word binary, c long, uses long, likelihood double"))
    top = words.where(F.length("word") <= _HOT_BYTES).orderBy(F.col("uses").desc(), "word").limit(HOT_WORDS)
    hot = spark.sparkContext.broadcast({bytes(r["word"]): (r["c"], r["likelihood"]) for r in top.collect()})

    floor = log10(total + 0.1 * (distinct + 1))

    def base_of(count: int) -> float:
        return log10(count + 0.1) - floor

    id_type = rows.schema["id"].dataType.simpleString()
    parts = rows.select("id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        _look_up(hot, base_of),
        f"id {id_type}, row long, word binary, times long, n long, known long, base double, score double")
    count = F.coalesce("c", F.lit(0))
    joined = parts.join(words.select("word", "c", "likelihood"), "word", "left")
    sums = joined.groupBy("row").agg(
        F.first("id").alias("id"), F.sum("n").alias("n"),
        F.sum(F.col("known") + F.when(count > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("base") + F.col("times") * (F.log10(count + 0.1) - F.lit(floor))).alias("base"),
        F.sum(F.col("score") + F.col("times") * F.coalesce("likelihood", F.lit(0.0))).alias("score"))
    return sums.select(
        F.col("id").alias(id_col), (F.col("n") + 1).alias("n_tokens"), (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + base_of(ends)).alias("base_score"),
        (F.col("score") + model[2] / log(10)).alias("score"))


def likelihood_report(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Scores of all documents. A tenth of them, chosen by a checksum of the id, is held out of training."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out, path)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
