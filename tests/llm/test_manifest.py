"""The Merkle manifest against one built step by step in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cartsentry.llm.manifest import build_manifest, folded_root, proof_digest, row_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes, fanout):
    """The root of a list of nodes, and for each node the list of its siblings on the way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        for i, place in enumerate(at):
            run = runs[place // fanout]
            proofs[i] += run[:place % fanout] + run[place % fanout + 1:]
        nodes, at = [digest(*run) for run in runs], [place // fanout for place in at]
    return nodes[0], proofs


def plain_manifest(rows, fanout):
    groups = {}
    for grp, i, text in rows:
        groups.setdefault(grp, []).append((i is not None, i or 0, digest(field(i), field(grp), field(text))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([leaf for *_, leaf in sorted(groups[g])], fanout) for g in names]
    root, tops = climb([t[0] for t in trees], fanout)
    return sorted((leaf, tree[0], root, digest(*proof, *top)) for name, tree, top in zip(names, trees, tops)
                  for (*_, leaf), proof in zip(sorted(groups[name]), tree[1]))


SCHEMA = "lang string, doc_id long, text string, digest string, place int, tree int"


@pytest.mark.parametrize("fanout", [2, 3, 5])
def test_manifest_matches_a_plain_one(spark, fanout):
    rows = [("en", i * 7 % 101, f"text {i % 5}") for i in range(37)] + [("de", i, "ä" * i) for i in range(8)]
    rows += [(None, 1, None), (None, None, ""), ("é", 5, "alone"), ("Z", -3, "x" * 200_000)]
    rows += [("fr", 4, "again")] * 5 + [("fr", 4, "other"), ("fr", None, None)]
    docs = spark.createDataFrame([(*r, "clash", 1, 2) for r in rows], SCHEMA).repartition(5)
    manifest = build_manifest(docs, ["doc_id", "lang", "text"], "doc_id", "lang", fanout).withColumn("all", proof_digest())
    found = manifest.select("leaf", "subroot", "root", "all", folded_root("leaf").alias("folded")).collect()
    assert sorted(tuple(r)[:4] for r in found) == plain_manifest(rows, fanout)
    assert all(r["folded"] == r["root"] for r in found)


def test_a_changed_copy_leads_to_another_root(spark):
    docs = spark.createDataFrame([("en", i, f"text {i}") for i in range(11)], "lang string, doc_id long, text string")
    # The changes to the texts are made up for this test.
    changed = row_digest("doc_id", F.when(F.col("doc_id") % 3 == 0, F.lit("changed")).otherwise(F.col("text")))
    found = build_manifest(docs, ["doc_id", "text"], "doc_id", "lang", received=changed)
    same = {r["doc_id"]: r["same"] for r in found.select("doc_id", (folded_root("received") == F.col("root")).alias("same")).collect()}
    assert same == {i: i % 3 != 0 for i in range(11)}


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(None, None, None)], "lang string, doc_id long, text string")
    row = build_manifest(one, ["text"], "doc_id", "lang").first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("-") and row["proof"] == []
    assert build_manifest(one.limit(0), ["text"], "doc_id", "lang").collect() == []
