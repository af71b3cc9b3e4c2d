"""Shared word handling: the word pattern for SQL, and vectorised word hashes for Arrow batches."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"

_CHUNK = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15


def word_array(text: Column) -> Column:
    """The words of ``text`` in order; empty for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for NULL."""
    return F.size(word_array(text)).cast("long")


def bound_arrow_batches(spark: SparkSession) -> None:
    """Limits Arrow batches to 16 MB, so that very long texts cannot fill a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per byte value: its lower-case form (A-Z only), whether it is a gap, and a 64-bit code."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    gap = np.zeros(256, dtype=bool)
    gap[[9, 10, 11, 12, 13, 32]] = True
    return lower, gap, mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _mark_table() -> np.ndarray:
    """Whether a byte is ASCII punctuation."""
    return np.isin(np.arange(256), np.frombuffer(string.punctuation.encode(), np.uint8))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=1)
def _chunk_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_MULTIPLIER, 2 * _CHUNK), _powers(pow(_MULTIPLIER, -1, 1 << 64), 2 * _CHUNK)


def split_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, word starts, word ends, words per row) for rows of about a megabyte.

    A-Z are lower-cased. NULL counts as an empty text.
    """
    lower, gap, _ = _byte_tables()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _CHUNK, side="right")) - 1)
        lo, hi = int(offsets[row]), int(offsets[last])
        part = lower[data[lo:hi]]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = ~gap[part]
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        # A word also starts at the first byte of a row, and ends where its row ends.
        cuts = offsets[row:last + 1] - lo
        filled = cuts[:-1] < cuts[1:]
        begins[cuts[:-1][filled]] = inside[1:-1][cuts[:-1][filled]]
        ends[cuts[1:][filled] - 1] = inside[1:-1][cuts[1:][filled] - 1]
        starts = np.flatnonzero(begins)
        yield row, part, starts, np.flatnonzero(ends) + 1, np.diff(np.searchsorted(starts, cuts))
        row = last


def hash_spans(part: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``part[start:end]``; equal bytes have equal hashes wherever they stand."""
    n = len(part)
    power, inverse = _chunk_powers() if n <= 2 * _CHUNK else (
        _powers(_MULTIPLIER, n), _powers(pow(_MULTIPLIER, -1, 1 << 64), n))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_byte_tables()[2][part] * power[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, 64-bit word hashes, words per row) for rows of about a megabyte."""
    for row, part, starts, ends, per_row in split_words(texts):
        yield row, hash_spans(part, starts, ends), per_row


def without_marks(part: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words without punctuation at their ends; a word of nothing else stays whole."""
    mark = _mark_table()[part]
    two = (part[:-1] == 0xC2) & np.isin(part[1:], (0xA1, 0xAB, 0xB7, 0xBB, 0xBF))  # ¡ « · » ¿
    three = (part[:-2] == 0xE2) & (part[1:-1] == 0x80)  # U+2000 to U+203F: dashes, quotes, dots
    for width, found in ((2, two), (3, three)):
        for i in range(width if len(found) else 0):
            mark[i:i + len(found)] |= found
    inner = np.append(np.flatnonzero(~mark), len(part))
    before = np.concatenate([[0], np.cumsum(~mark)])
    blank = before[starts] == before[ends]
    return np.where(blank, starts, inner[before[starts]]), np.where(blank, ends, inner[before[ends] - 1] + 1)
