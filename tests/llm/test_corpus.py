"""Operators on whole collections: mixing, packing, scoring, extraction, neighbours and tool calls."""

import json
import os
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from cartsentry.llm import neighbours
from cartsentry.llm.extraction import extract_text
from cartsentry.llm.lm_scoring import score_texts
from cartsentry.llm.mixing import mix_sources, source_targets, training_order
from cartsentry.llm.neighbours import nearest, neighbour_graph
from cartsentry.llm.packing import best_bounds, pack_batches
from cartsentry.llm.tool_calls import format_tool_calls


def test_targets_share_all_sizes_up_to_three_passes(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 0)], "source string, source_size long")
    target = {r["source"]: r["target"] for r in source_targets(totals).collect()}
    assert target["a"] == 30 and target[None] == 0
    assert abs(target["b"] - 1480 * 2 / 3) < 1e-6 and abs(sum(target.values()) - 1510) < 1e-6


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 50)), f"s{i % 7 if i % 3 else 0}", "x") for i in range(3000)]
    docs = spark.createDataFrame(rows + [(None, None, None, "x")], "doc_id long, text string, source string, target string")
    mixed = mix_sources(docs)
    assert mixed.count() == len(rows) + 1
    for r in mixed.groupBy("source_size", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) <= 25
    assert mixed.where("copies > 3 OR exists(positions, p -> p < 0 OR p > 1)").count() == 0
    first, again = (training_order(docs).collect() for _ in range(2))
    assert first == again and training_order(docs).columns == docs.columns
    assert training_order(docs.limit(0)).count() == 0


def test_bucket_bounds_waste_least():
    cells = [(1, 5), (2, 9), (4, 1), (7, 3), (8, 8), (15, 2), (16, 1)]
    lengths = [c for c, _ in cells]

    def cost(bounds):
        return sum(n * min(b for b in bounds if b >= c) for c, n in cells)

    for k in (1, 2, 3, 9):
        best = min(cost((*chosen, 16)) for r in range(min(k, 7)) for chosen in combinations(lengths[:-1], r))
        assert cost(best_bounds(cells, k)) == best and len(best_bounds(cells, k)) <= k
    assert best_bounds([], 4) == []


def test_batches_hold_every_row_within_budget(spark):
    rows = [(i % 90 or None, " ".join(["w"] * (i * 7 % 600)) or None, "b") for i in range(500)] + [(900, "w " * 5000, "b")]
    packed = pack_batches(spark.createDataFrame(rows, "doc_id long, text string, batch string"), batch_words=2000)
    assert packed.count() == len(rows)
    batches = packed.groupBy("batch").agg(F.count("*").alias("n"), F.max("padded_length").alias("p"), F.max("length").alias("m"),
                                          F.countDistinct("slot").alias("slots")).collect()
    assert all((b["n"] * b["p"] <= 2000 or b["n"] == 1) and b["m"] <= b["p"] and b["slots"] == b["n"] for b in batches)


def test_scores_of_odd_texts(spark):
    texts = ["the cat sat", "The cat", None, "", "日本 \u0000x", "the " * 3000, "zzzzqq"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, c int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") != 6, path).collect()}
    assert [got[i]["n_tokens"] for i in range(7)] == [4, 3, 1, 1, 3, 3001, 2]
    assert got[6]["n_known"] == 1 and got[0]["train_tokens"] == 3013
    assert got[2]["score"] == got[3]["score"] and all(r["score"] < 0 for r in got.values())
    assert got[6]["score"] < got[1]["score"]


# Made-up pages, each layout on a host of its own.
LAYOUTS = {
    "equal siblings": ("<div>The article, part {0}.</div><p>Middle {0}</p><div><a href=x>Menu</a> <a href=y>Links</a></div>",
                       "The article, part {0}. Middle {0}"),
    "table": ("<article><table><tr><td>one {0}<td>two</tr><tr><td>three<td>four</tr></table></article>", "one {0} two three four"),
    "nested list": ("<article><ul><li>a<ul><li>b {0}<li>c</ul></li><li>d</ul></article>", "a b {0} c d"),
    "page in a form": ("<form><div><h1>Title</h1><p>Text {0} of a page in a form.</p></div></form>", "Title Text {0} of a page in a form."),
    "article in a form": ("<form><article><p>Text {0}</p></article><nav>Menu</nav></form>", "Text {0}"),
}


def test_no_layout_loses_article_text(spark):
    # One page with each layout alone on its host, and five together on another.
    rows = [(f"{name} {n} {i}", f"http://h{k}-{n}.example/{i}", layout.format(i), text.format(i))
            for k, (name, (layout, text)) in enumerate(LAYOUTS.items()) for n in (1, 5) for i in range(n)]
    pages = spark.createDataFrame(rows, "page_id string, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    assert got == {name: text for name, _, _, text in rows}


def test_wrappers_find_the_article(spark):
    # Made-up pages of one site, with broken markup.
    page = ("<html><head><title>t</title><script>var a='</p><p>no';</script></head><body><nav><ul><li><a href=/>{0}</a><li>"
            "<a href=/>b</a></ul></nav><div class='cookie-notice'>ok?</div><article><h1>Head {0}</h1><p>One &amp; <b>tw</b>o\n {0}"
            "<p>Three{1}</article><div id='comments'><p>first!</p></div><footer>end</footer>")
    rows = [(i, "http://a.example/x", page.format(i, "<ul><li>x<li>y</ul>" if i % 2 else "")) for i in range(6)]
    rows += [(6, None, None), (7, "http://b.example", ""), (8, "http://b.example", "<p>plain <i>text")]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[0] == "Head 0 One & two 0 Three" and got[1] == "Head 1 One & two 1 Three x y"
    assert got[6] == got[7] == "" and got[8] == "plain text"


def test_names_of_layouts_do_not_hide_the_article(spark):
    # Made-up pages; each host has its own layout.
    pages = ["<body class='has-sidebar'><article><p>Text</article><div class=sidebar>no</div>",
             "<body class='social'><div class='content with-sidebar'><p>Text</div><div class='related-posts'>no</div>",
             "<body><div id=banner><main class='comments'><p>Text</main></div><div class='ad-banner'>no</div>",
             "<body><div class='navbar-fixed'><p>Text</div><div id='comments'><p>no</div>"]
    rows = [(i, f"http://{i}.example/", page) for i, page in enumerate(pages)]
    got = extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == dict.fromkeys(range(4), "Text")


def test_deep_nesting_keeps_the_article_and_leaves_out_adverts(spark):
    # Made-up pages; the second nests deeper than Python can recurse.
    page = "<body><div><article><p>One</p>{}<div class=ad>no</div><p>two</p>{}<p>three</p></article></div><footer>end</footer>"
    rows = [(i, f"http://{n}.example/", page.format("<div>" * n, "</div>" * n)) for i, n in enumerate((70, 20_000, 70))]
    got = extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == dict.fromkeys(range(3), "One two three")


def test_neighbours_reach_recall_and_skip_unusable_vectors(spark):
    vectors = np.random.default_rng(5).normal(size=(1500, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(2000, None, 1), (2020, [0.0] * 24, 1), (2040, [float("nan")] * 24, 1), (2060, [None] * 24, 1)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int"), lambda i: i % 20 == 0, k=10)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(got) == set(range(0, 1500, 20))
    hits = 0
    for q, ids in got.items():
        score = (vectors @ vectors[q]).round(12)
        score[q] = -9
        hits += len(set(ids) & set(np.argsort(-score, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 10 * len(got)
    assert got[120] == list(range(100, 110))


def test_vectors_meet_across_a_shard_whose_size_is_divisible_by_seven(spark):
    vectors = np.random.default_rng(5).normal(size=(1400, 48)).astype(np.float16)
    nodes = spark.createDataFrame([(i, 0, v.tobytes()) for i, v in enumerate(vectors)], "node long, shard int, unit binary")
    seats = {r["node"]: i for i, r in enumerate(nodes.select("node").orderBy(F.xxhash64("node")).collect())}
    edges = neighbour_graph(nodes, rounds=1).collect()
    apart = np.bincount([(seats[e["node"]] - seats[e["other"]]) % 7 for e in edges], minlength=7)
    assert np.count_nonzero(apart) >= 5 and apart.max() < len(edges) / 2


def test_a_search_task_holds_a_bounded_number_of_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 40)
    vectors = np.random.default_rng(6).normal(size=(300, 8))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest(rows, lambda i: i >= 0, k=3)
    assert "FlatMapCoGroupsInArrow" in found._jdf.queryExecution().executedPlan().toString()
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found.collect()}
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1)[:, :3]
    assert len(got) == 900 and sum(got[i, j + 1] == best[i, j] for i in range(300) for j in range(3)) >= 0.9 * 900


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # A made-up conversation with tool calls.
    rows = [(1, 0, "user", "hi", None, None, None),
            (1, 1, "assistant", "", "b", "add", '{"y": "$a", "x": 1}'), (1, 1, "assistant", "", "a", "add", '{"x":2, "y":3}'),
            (1, 2, "tool", "5", "a", None, None), (1, 3, "tool", "late", "a", None, None), (1, 2, "tool", "?", "zz", None, None),
            (1, 4, "assistant", "", "c", "add", '{"x": "two", "y": 1}'), (1, 4, "assistant", "", "d", "add", "nonsense"),
            (1, 5, "assistant", "", "e", "add", '{"x": "$f", "y": 1}'), (1, 5, "assistant", "", "f", "add", '{"x": "$e", "y": 1}'),
            (None, None, None, None, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, call_id string, tool string, arguments string")
    tools = spark.sql("SELECT 'add' AS tool, array(struct('x' AS name, 'number' AS type, true AS required),"
                      " struct('y' AS name, 'number' AS type, true AS required)) AS parameters")
    out = format_tool_calls(messages, tools).collect()
    calls = {r["call_id"]: r for r in out if '"tool":' in r["line"]}
    assert [r["call_id"] for r in out if r["turn"] == 1] == ["a", "b"]
    assert (calls["a"]["level"], calls["b"]["level"], calls["e"]["level"]) == (0, 1, None)
    assert json.loads(calls["a"]["line"])["result"] == "5" and calls["b"]["line"].startswith('{"arguments":{"x":1,"y":"$a"}')
    assert (calls["b"]["fault"], calls["c"]["fault"], calls["d"]["fault"]) == (None, "wrong type", "not an object")
    assert sorted(r["line"] for r in out if not r["linked"] and r["call_id"] in ("a", "zz")) == [
        '{"id":"a","role":"tool","text":"late"}', '{"id":"zz","role":"tool","text":"?"}']


def test_pipeline_packs_what_its_stages_keep(spark, data_dir):
    out = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert out.count() > 50 and out.where("text RLIKE 'AKIA[A-Z0-9]{16}'").count() == 0
