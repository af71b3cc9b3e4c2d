"""Quality rules as a ledger: each rule is evaluated once per document and leaves one failure bit.

``quality_ledger`` stores the measurements and the bits. A policy is a named, versioned mask over
those bits, so that a new policy or an ablation never reads a text again.

Results for unusual rows: a NULL or empty text has no words and fails ``too_short``; repeated rows
are judged one by one; other columns of the input are never read, whatever their names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsentry.llm.words import WORD, word_array

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Rule name -> condition under which a document fails, in the order of the bits.
RULES = {
    "too_short": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * word_chars",
    "repeated_lines": "n_lines >= 4 AND 100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
}

#: Policy version -> rules that reject a document.
POLICIES = {
    "base": ("too_short", "repeated_windows"),
    "v1": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def fails(policy: str, bits: Column | None = None) -> Column:
    """Whether the failure bits hold any rule of ``policy``."""
    return (F.col("failed_bits") if bits is None else bits).bitwiseAND(F.lit(policy_mask(policy))) != 0


def _with_measures(docs: DataFrame, text_col: str) -> DataFrame:
    """Adds the measures. Each step is a column of its own, so that none is computed per element."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = docs.withColumn("_words", word_array(F.col(text_col)))
    df = df.withColumn("_n", F.size("_words"))
    df = df.withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)))
    df = df.withColumn("_windows", F.expr(
        "if(_n < 3, array(), transform(sequence(0, _n - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])))"))
    # Windows whose hash occurs again, as (hash, position) sorted by hash: equal ones are neighbours.
    df = df.withColumn("_sorted", F.expr(
        "if(size(array_distinct(_windows)) = size(_windows), NULL,"
        " sort_array(transform(_windows, (h, i) -> struct(h, i))))"))
    df = df.withColumn("_starts", F.expr(
        "array_sort(transform(filter(transform(_sorted, (x, i) -> struct(x.i AS at,"
        " (i > 0 AND x.h = _sorted[greatest(i - 1, 0)].h) OR"
        " (i < size(_sorted) - 1 AND x.h = _sorted[least(i + 1, size(_sorted) - 1)].h) AS again)),"
        " y -> y.again), y -> y.at))"))
    # A window covers three words, fewer where the next repeated window begins inside it.
    df = df.withColumn("n_repeat_words", F.expr(
        "coalesce(aggregate(transform(_starts, (p, i) ->"
        " if(i = size(_starts) - 1, 3, least(3, _starts[least(i + 1, size(_starts) - 1)] - p))),"
        " 0L, (a, x) -> a + x), 0L)"))
    return (df.withColumn("n_words", F.col("_n").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")))


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, the measures and ``failed_bits``."""
    measured = _with_measures(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_text")
    bits = reduce(lambda a, b: a.bitwiseOR(b),
                  [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())])
    # The explode of one value keeps filters on the bits above it. Pushed below, they would be merged with
    # the measures into one expression that is evaluated anew for every word.
    return measured.select(F.col("_id").alias(id_col), *MEASURES, F.explode(F.array(bits)).alias("failed_bits"))


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only it rejects.

    The ledger is first counted by its bits, of which there are at most 2 to the number of rules.
    """
    counts = ledger.groupBy("failed_bits").agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << i).alias("bit"))
                      for i, r in enumerate(RULES) if r in POLICIES[policy]])
    hit = F.col("failed_bits").bitwiseAND(F.lit(policy_mask(policy)))
    return (counts.select(hit.alias("hit"), "n", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("hit").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("hit") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_alone")))


def keep_good(docs: DataFrame, policy: str = "v1", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with their columns unchanged."""
    columns = docs.columns
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"))
    ledger = quality_ledger(row.withColumn("_body", F.col(f"_row.`{text_col}`")), "_row", "_body")
    return ledger.where(~fails(policy)).select("_row.*")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base rules and of the current policy."""
    ledger = quality_ledger(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails("base").alias("base_failed"), (~fails("v1")).alias("kept"), "n_lines", "failed_bits")
