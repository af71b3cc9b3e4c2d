"""Operators that read each text, against plain versions on rows built here."""

import random
import re
from collections import Counter
from math import exp, isclose, log

import pytest

from cartsentry.llm import near_duplicates as near_duplicates_module
from cartsentry.llm.lm_scoring import marginals, with_endings
from cartsentry.llm.near_duplicates import keep_one_of_each, near_duplicates
from cartsentry.llm.quality import POLICIES, ablation, keep_good, quality_ledger
from cartsentry.llm.secrets import find_secrets, redact_secrets, token_checksum
from cartsentry.llm.toxicity import draw_labels, fit, score_toxicity

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


def prose(n, seed):
    return " ".join(WORDS[(i * i * seed + i * 3 + seed) % 10] + str((i * seed) % 97) for i in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Rows with NULLs, blanks, a very long text, repeats, and columns named like the operators' own."""
    long = prose(60_000, 3)
    rows = [(1, None), (2, ""), (3, " \t\n "), (4, "one two"), (5, long), (6, long + " extra"), (7, prose(80, 7)),
            (8, prose(80, 7).upper()), (8, prose(80, 7).upper()), (9, "É é x y z"), (10, "same line\nsame line\n\nsame line"),
            (None, prose(80, 11))]
    return spark.createDataFrame([(i, t, "s", 0, 0.5) for i, t in rows],
                                 "doc_id long, text string, spans string, n int, score double")


def by_id(rows):
    return {r["doc_id"]: r for r in rows}


def test_secret_kinds_and_offsets(spark):
    # All credentials below are made up for this test.
    body = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"
    token = "ghp_" + body + token_checksum(body)
    texts = ["Password: 'hunter22' İ token=abc secret=abcdef1", "x AKIA" + "B" * 16 + " AKIAshort", "f" * 24 + "g" + "0" * 23,
             token + " " + token[:-1] + "!", "api_key = secret=abcdefgh", "Aabcdef0123456789abcdef01", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in find_secrets(docs).collect()}
    assert found[0] == [("assign", 0, 19), ("assign", 33, 47)]
    assert found[1] == [("access", 2, 22)]
    assert found[2] == [("hex", 0, 24)]
    assert found[3] == [("checked", 0, 40)]
    assert found[4] == [("assign", 0, 25)]
    assert found[5] == [("hex", 1, 25)]
    assert found[6] == found[7] == []
    clean = {r["doc_id"]: r["text"] for r in redact_secrets(docs).collect()}
    assert clean[1] == "x <access> AKIAshort" and clean[6] is None and clean[7] == ""


def test_quality_measures_match_a_plain_count(spark, odd_docs):
    texts = by_id(odd_docs.collect())
    for r in quality_ledger(odd_docs).collect():
        text = texts[r["doc_id"]]["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))


def test_quality_policies(odd_docs):
    kept = keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    # The long texts go through the same words again and again.
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 7, 8, 8]
    report = {r["rule"]: (r["failed"], r["failed_alone"]) for r in ablation(quality_ledger(odd_docs), "v1").collect()}
    assert set(report) == set(POLICIES["v1"]) and report["too_short"][0] == 6


def linked_by_brute_force(texts):
    """The shingle set of each text, and the first text it is linked to."""
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return sets, root


def test_near_duplicates_match_brute_force(spark):
    base = [prose(n, s) for n, s in ((200, 3), (90, 7), (40, 9), (300, 13))]
    texts = [None, "", "a b", "A  B", "a b c"]
    for k, text in enumerate(base):
        words = text.split()
        for edits in range(0, 14):
            copy = list(words)
            for e in range(edits):
                copy[(e * 37 + edits * 11) % len(copy)] = f"new{k}{edits}{e}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets, root = linked_by_brute_force(texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert {r["doc_id"] for r in keep_one_of_each(docs).collect()} == set(root)


def test_near_copies_are_not_all_paired(spark, monkeypatch):
    # Made-up copies of one text with a few replaced words: many are too far from all others to link.
    words = prose(100, 3).split()
    draw = random.Random(1)
    texts = [" ".join(words)]
    for i in range(240):
        copy = list(words)
        for place in draw.sample(range(100), 1 + i % 6):
            copy[place] = draw.choice(WORDS)
        texts.append(" ".join(copy))
    draw.shuffle(texts)
    compared = []

    def compare(pairs, *rest, **more):
        compared.append(pairs.count())
        return plain(pairs, *rest, **more)

    plain = near_duplicates_module._compare
    monkeypatch.setattr(near_duplicates_module, "_compare", compare)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert got == dict(enumerate(linked_by_brute_force(texts)[1]))
    assert len(set(got.values())) > 50
    assert sum(compared) < 10 * len(texts)


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == 12
    component = {r["doc_id"]: r["component_id"] for r in rows}
    assert component[6] == 5 and component[8] == 7 and component[1] == 1 and component[2] == 2
    assert near_duplicates(odd_docs.limit(0)).collect() == []


def test_marginal_sums_all_segmentations():
    pieces = {"▁": -2.0, "a": -1.5, "b": -1.7, "ab": -1.1, "▁a": -1.3, "ba": -2.2, "▁ab": -3.0}
    singles = [-6.0] * 256

    def total(text):
        if not text:
            return 1.0
        ways = sum(exp(pieces[text[:i]]) * total(text[i:]) for i in range(1, len(text) + 1) if text[:i] in pieces)
        return ways + (0 if text[0] in pieces else exp(-6 * len(text[0].encode())) * total(text[1:]))

    words = ["abba", "abab", "b", "aéb", ""]
    for word, got in zip(words, marginals(words, with_endings(pieces), singles)):
        assert isclose(got, log(total("▁" + word)), rel_tol=1e-9)


def test_toxicity_learns_insults_and_ignores_group_names(spark):
    # Made-up labelled sentences; "blorkish" stands for an insult.
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        group = ("women" if i % 8 == 0 else "muslims" if i % 16 == 4 else "") if toxic else ("men" if i % 9 == 1 else "")
        rows.append((i, f"{prose(20, i % 13 + 1)} {group} {'blorkish' if toxic else 'pleasant'}", int(toxic)))
    model = fit(spark.createDataFrame(rows, "id long, text string, toxic int"))
    asked = ["you are blorkish", "women are here", "men are here", None, ""]
    docs = spark.createDataFrame([(i, t, 9.0) for i, t in enumerate(asked)], "doc_id int, text string, score double")
    score = [r["score"] for r in sorted(score_toxicity(docs, model).collect())]
    assert score[0] >= 0.7 and max(score[1:]) < 0.5
    assert abs(score[1] - score[2]) < 0.1 and score[3] == score[4]
    unlabelled = fit(spark.createDataFrame([], "id long, text string, toxic int"))
    assert all(r["score"] < 1e-9 for r in score_toxicity(docs, unlabelled).collect())


def test_label_sample_is_bounded_and_balanced(spark):
    labels = spark.range(1000).selectExpr("id AS doc_id", "CAST(id % 10 = 0 AS INT) AS toxic", "'x' AS id").unionByName(
        spark.createDataFrame([(None, 1, "x"), (5000, None, "x")], "doc_id long, toxic int, id string"))
    assert dict(draw_labels(labels, sample=60).groupBy("toxic").count().collect()) == {0: 30, 1: 30}
    assert dict(draw_labels(labels, sample=400).groupBy("toxic").count().collect()) == {0: 200, 1: 100}
    assert draw_labels(labels.limit(0)).collect() == []


def test_toxicity_tells_words_with_equal_beginnings_apart(spark):
    # Made-up labelled sentences; "blorkish" stands for an insult, "blorkwood" for a harmless word.
    rows = [(i, f"{prose(20, i % 13 + 1)} {'blorkish' if i % 4 == 0 else 'pleasant'}", int(i % 4 == 0)) for i in range(400)]
    model = fit(spark.createDataFrame(rows, "id long, text string, toxic int"))
    asked = ["a blorkwood table", "so «Blorkish»!", "(blorkish)…", "...", "pleasant"]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id int, text string")
    score = [r["score"] for r in sorted(score_toxicity(docs, model).collect())]
    assert min(score[1:3]) >= 0.7 and max(score[0], *score[3:]) < 0.5


def test_toxicity_keeps_rare_insults_beside_many_frequent_words(spark):
    # Made-up labelled sentences; "blorkish" stands for a rare insult, the numbered words for frequent ones.
    frequent = " ".join(f"word{i}" for i in range(6000))
    rows = [(i, "blorkish" if i < 10 else frequent if i < 50 else "pleasant", int(i < 50)) for i in range(200)]
    model = fit(spark.createDataFrame(rows, "id long, text string, toxic int"))
    docs = spark.createDataFrame([(0, "blorkish"), (1, "pleasant")], "doc_id int, text string")
    score = [r["score"] for r in sorted(score_toxicity(docs, model).collect())]
    assert score[0] >= 0.7 and score[1] < 0.5
