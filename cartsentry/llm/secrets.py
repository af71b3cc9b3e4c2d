"""Secret scanning: one Aho-Corasick pass finds keyword hits, anchored patterns run only there.

Four kinds of secret are reported, each as a span of code points with an exclusive end:

* ``assign``: a credential name, a colon or equals sign and a value of six characters or more;
* ``access``: an access key id of twenty characters or more that begins with ``AKIA``;
* ``hex``: a run of 24 or more lower-case hexadecimal digits;
* ``checked``: a prefixed platform token whose last six characters are the base-62 CRC32 of its
  body, so that look-alikes are ruled out by the checksum embedded in the token.

Hexadecimal runs have no keyword of their own. Every group of four hexadecimal digits serves as
one, and the first group of a run is where the pattern is anchored.

Results for unusual rows: a NULL or empty text has no spans, repeated rows are scanned one by
one, and other columns of the input are never read, whatever their names.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartsentry.llm.words import bound_arrow_batches

KINDS = ("assign", "access", "hex", "checked")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
TOKEN_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_PATTERNS = (
    re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               re.IGNORECASE | re.ASCII),
    re.compile(r"AKIA[A-Z0-9]+"),
    re.compile(r"[0-9a-f]+"),
    re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]+"),
)
_SPAN = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType())]))
_SPAN_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    words = [(w, 0) for w in NAMES] + [("akia", 1)] + [(w, 3) for w in TOKEN_PREFIXES]
    words += [("".join(x), 2) for x in product("0123456789abcdef", repeat=4)]
    for word, kind in words:
        found.add_word(word, (kind, len(word) - 1))
    found.make_automaton()
    return found


def token_checksum(body: str) -> str:
    """The six base-62 digits of the CRC32 of ``body``."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _holds(kind: int, match: re.Match) -> bool:
    text = match[0]
    if kind == 0:
        return len(match[2]) >= 6
    if kind == 1:
        return len(text) >= 20
    if kind == 2:
        return len(text) >= 24
    return len(text) == 40 and token_checksum(text[4:34]) == text[34:]


def secret_spans(text: str | None) -> list[tuple[int, int, int]]:
    """The secrets of one text as (start, number of the kind, end), in order."""
    if not text:
        return []
    low = text.lower()
    if len(low) != len(text):  # one letter has a lower-case form of two code points
        low = "".join(c.lower()[0] for c in text)
    spans, done = [], [0] * len(KINDS)
    for last, (kind, back) in _keywords().iter(low):
        start = last - back
        if start < done[kind]:
            continue
        match = _PATTERNS[kind].match(text, start)
        if match:
            done[kind] = match.end()
            if _holds(kind, match):
                spans.append((start, kind, match.end()))
    return sorted(spans)


@F.arrow_udf(_SPAN)
def _scan(texts: pa.Array) -> pa.Array:
    return pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in secret_spans(t.as_py())]
                     for t in texts], type=_SPAN_ARROW)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``spans``, an array of (kind, start, end)."""
    bound_arrow_batches(docs.sparkSession)
    return docs.select(F.col(id_col), _scan(F.col(text_col)).alias("spans"))


@F.arrow_udf(T.StringType())
def _redact(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts.to_pylist():
        parts, at = [], 0
        for start, kind, end in secret_spans(text):
            if end > at:
                parts += [text[at:max(at, start)], f"<{KINDS[kind]}>" if start >= at else ""]
                at = end
        out.append(text if not at else "".join(parts) + text[at:])
    return pa.array(out, type=pa.string())


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input with every secret of the text replaced by its kind in angle brackets.

    Overlapping secrets become one placeholder. Every row and every other column stays.
    """
    bound_arrow_batches(docs.sparkSession)
    return docs.withColumn(text_col, _redact(F.col(text_col)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, spans and a fingerprint of the pattern-only spans for each document."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_joined(F.filter(spans, lambda s: s["kind"] != "checked")), 256).alias("base_sha256"),
        _joined(spans).alias("spans"), count("checked"))
