"""Token counts against the libraries' own, and what the cache saves."""

import os

import pytest
from pyspark.sql import functions as F

from cartsentry.llm.token_counts import count_tokens

TEXTS = ["", None, " ", "one  two\tthree\n", "Café 👍🏽 naïve İ", "<s> <|endoftext|> </s>", "word " * 60_000, "a\u0000b", "▁x"] + ["a copy"] * 40


def plain_counts(path):
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return [len(model.encode(t or "")) for t in TEXTS]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in TEXTS]


def stored(spark, cache):
    return spark.read.parquet(cache).groupBy("tokenizer", "digest").count().groupBy("tokenizer").agg(
        F.count("*").alias("texts"), F.max("count").alias("copies")).collect()


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, n_tokens int, digest string")


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_librarys(spark, rows, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    found = sorted(map(tuple, count_tokens(rows.repartition(4), path, str(tmp_path / "cache")).collect()))
    assert found == [(i, len((t or "").encode()), n) for i, (t, n) in enumerate(zip(TEXTS, plain_counts(path)))]


def test_each_distinct_text_is_encoded_once_per_tokenizer(spark, rows, tmp_path):
    cache = str(tmp_path / "cache")
    models = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("piece_bpe_32k.model", "byte_bpe_50k.json")]
    first = sorted(count_tokens(rows.repartition(4), models[0], cache).collect())
    distinct = len({t or "" for t in TEXTS})
    assert [tuple(r)[1:] for r in stored(spark, cache)] == [(distinct, 1)]
    # The same texts again, repeated, add nothing.
    assert sorted(count_tokens(rows.union(rows), models[0], cache).distinct().collect()) == first
    assert [tuple(r)[1:] for r in stored(spark, cache)] == [(distinct, 1)]
    count_tokens(rows.limit(4), models[1], cache)
    assert sorted(r["texts"] for r in stored(spark, cache)) == [3, distinct]


def test_normalised_texts_share_a_count(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = spark.createDataFrame([(1, "Some Words"), (2, "some words"), (2, "SOME WORDS")], "doc_id int, text string")
    counts = count_tokens(rows, path, str(tmp_path / "cache"), normalise=F.lower)
    assert {r["n_tokens"] for r in counts.collect()} == {2}
    assert spark.read.parquet(str(tmp_path / "cache")).count() == 1
    assert count_tokens(rows.limit(0), path, str(tmp_path / "none")).collect() == []
