"""Approximate nearest neighbours by inner product over a graph built by NN-descent.

Equal vectors share one node. Nodes are dealt into shards of a bounded size. Every node starts with
arbitrary neighbours of its shard; in each round a node's neighbours, in both directions, are joined
with their vectors and introduced to one another, and each keeps the best it has met. A query walks the
finished graph of every shard greedily: it expands the nearest nodes seen so far until the nearest
``BEAM`` are all expanded. The best nodes of all shards, scored again on the original vectors in double
precision, are its result. A task holds one shard and at most about ``BLOCK`` queries, however many there are.

Results for unusual rows: vectors that are NULL, empty, zero, or hold a NULL or non-finite component take
no part, nor do those whose length differs from the usual one; copies of a vector are told apart by id
only, ties going to the smaller id; rows that repeat an id count once; an empty table gives no rows.
Other columns are never read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cartsentry.session import cut_lineage

DEGREE = 16
ROUNDS = 5
PARTNERS = 6
SHARD = 8_000
BEAM = 320
BLOCK = 8_000
QUERIES_AT_ONCE = 512
_PAIR = np.dtype([("id", "<i8"), ("score", "<f4")])


def _matrix(column: pa.Array, kind=np.float32) -> np.ndarray:
    """Equally long binary vectors as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1).astype(np.float32)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vec as doubles) of the rows that take part."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vec")).where(
        F.col("id").isNotNull() & (F.size("vec") > 0)
        & F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vec", lambda x: x != 0))
    usual = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vec") == (usual["n"] if usual else 0))


def _pack(kind) -> object:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))
            unit = values / np.linalg.norm(values, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v.tobytes() for v in values.astype(np.float32)], pa.binary()),
                 pa.array([v.tobytes() for v in unit.astype(kind)], pa.binary())], names=["node", "vec", "unit"])
    return packed


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row holds the neighbours of one node; every neighbour gets its best partners among the others."""
    for batch in batches:
        who, best = [], []
        for members in batch.column(0):
            ids = members.values.field(0).to_numpy()
            unit = _matrix(members.values.field(1), np.float16)
            ids, first = np.unique(ids, return_index=True)
            if len(ids) < 2:
                continue
            score = unit[first] @ unit[first].T
            np.fill_diagonal(score, -np.inf)
            k = min(PARTNERS, len(ids) - 1)
            top = np.argpartition(-score, k - 1, axis=1)[:, :k]
            pairs = np.empty(top.shape, dtype=_PAIR)
            pairs["id"], pairs["score"] = ids[top], np.take_along_axis(score, top, axis=1)
            who.append(ids)
            best += [p.tobytes() for p in pairs]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(who) if who else np.zeros(0, np.int64)), pa.array(best, pa.binary())], names=["node", "met"])


def _keep_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``DEGREE`` best distinct nodes that each node has met."""
    for batch in batches:
        kept = []
        for met in batch.column(1).to_pylist():
            pairs = np.frombuffer(b"".join(met), dtype=_PAIR)
            pairs = pairs[np.unique(pairs["id"], return_index=True)[1]]
            kept.append(pairs[np.argsort(-pairs["score"], kind="stable")[:DEGREE]].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary())], names=["node", "met"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row (node, other) per edge."""
    for batch in batches:
        pairs = [np.frombuffer(m, dtype=_PAIR)["id"] for m in batch.column(1).to_pylist()]
        nodes = np.repeat(batch.column(0).to_numpy(), [len(p) for p in pairs])
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes), pa.array(np.concatenate(pairs) if pairs else np.zeros(0, np.int64))], names=["node", "other"])


def _both_ways(graph: DataFrame) -> DataFrame:
    """The edges of the graph and at most ``DEGREE`` reverse ones per node.

    Which ones differs by node, as otherwise the same few nodes would be left out everywhere and never be found.
    """
    edges = graph.mapInArrow(_unpack, "node long, other long")
    back = W.partitionBy("other").orderBy(F.xxhash64("node", "other"))
    reverse = edges.withColumn("turn", F.row_number().over(back)).where(F.col("turn") <= DEGREE)
    return edges.unionByName(reverse.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()


def neighbour_graph(nodes: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(node, other) edges among rows of (node, shard, unit)."""
    place = W.partitionBy("shard")
    seats = cut_lineage(nodes.select("node", "shard", (F.row_number().over(place.orderBy(F.xxhash64("node"))) - 1).alias("seat"),
                                     F.count("*").over(place).alias("size")))
    # Arbitrary first neighbours: the nodes at growing distances along the hashed order. The distances 1 and 2 are
    # among them, so that nodes meet all others whatever divides the size of the shard.
    step = F.explode(F.array(*[F.lit(1 + i ** 3) for i in range(DEGREE)]))
    wanted = seats.select("node", "shard", "seat", "size", step.alias("step")).select(
        "node", "shard", ((F.col("seat") + F.col("step")) % F.col("size")).alias("seat"))
    edges = wanted.join(seats.select("shard", "seat", F.col("node").alias("other")), ["shard", "seat"]).where(
        "node != other").select("node", "other").distinct()
    vectors = nodes.select(F.col("node").alias("other"), "unit")
    graph = None
    for _ in range(rounds):
        beside = edges.join(vectors, "other").groupBy("node").agg(F.collect_list(F.struct("other", "unit")).alias("all"))
        met = beside.select("all").mapInArrow(_introduce, "node long, met binary")
        if graph is not None:
            met = met.unionByName(graph)
        graph = cut_lineage(met.groupBy("node").agg(F.collect_list("met").alias("met")).mapInArrow(
            _keep_best, "node long, met binary"))
        edges = _both_ways(graph)
    return edges


def greedy_search(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, beam: int, wide: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The positions and scores of the ``beam`` nearest vectors found for each query, best first.

    ``links`` holds the neighbours of each vector, padded with -1. All queries walk at the same time;
    in a step each expands the ``wide`` best of its beam that it has not expanded yet.
    """
    n, q = len(vectors), len(queries)
    rows = np.arange(q)[:, None]
    start = np.unique(np.linspace(0, n - 1, min(n, beam // 4 + 1)).astype(np.int64))
    seen = np.zeros((q, n + 1), dtype=bool)
    seen[:, n] = True  # where the padding points
    seen[:, start] = True
    best = np.full((q, beam), n)
    score = np.full((q, beam), -np.inf, dtype=np.float32)
    best[:, :len(start)], score[:, :len(start)] = start, queries @ vectors[start].T
    done = best == n
    links = np.concatenate([np.where(links < 0, n, links), np.full((1, links.shape[1]), n)])
    while True:
        order = np.argsort(np.where(done, np.inf, -score), axis=1)[:, :wide]
        open_ = ~np.take_along_axis(done, order, axis=1)
        active = np.flatnonzero(open_.any(axis=1))
        if not len(active):
            break
        np.put_along_axis(done, order, True, axis=1)
        chosen = np.where(open_, np.take_along_axis(best, order, axis=1), n)[active]
        near = np.sort(links[chosen].reshape(len(active), -1), axis=1)
        fresh = ~seen[active[:, None], near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[active[:, None], near] = True
        owner, at = np.nonzero(fresh)
        found = np.full(near.shape, -np.inf, dtype=np.float32)
        found[owner, at] = np.einsum("ij,ij->i", queries[active[owner]], vectors[near[owner, at]])
        all_best = np.concatenate([best[active], near], axis=1)
        all_score = np.concatenate([score[active], found], axis=1)
        all_done = np.concatenate([done[active], ~fresh], axis=1)
        top = np.argpartition(-all_score, beam - 1, axis=1)[:, :beam]
        best[active] = np.take_along_axis(all_best, top, axis=1)
        score[active] = np.take_along_axis(all_score, top, axis=1)
        done[active] = np.take_along_axis(all_done, top, axis=1)
    order = np.argsort(-score, axis=1, kind="stable")
    return best[rows, order], score[rows, order]


def _walk(k: int):
    """Finds the ``k`` nearest nodes of one shard for each query of one block."""
    def walked(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        ids, lists = nodes["node"].to_numpy(), nodes["links"].combine_chunks()
        names = queries["node"].to_numpy()
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        if len(ids) and len(names):
            order = np.argsort(ids)
            sizes = np.diff(lists.offsets.to_numpy())
            links = np.full((len(ids), max(1, sizes.max())), -1)
            links[np.repeat(np.arange(len(ids)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = \
                order[np.searchsorted(ids[order], lists.flatten().to_numpy())]
            vectors, asked = _matrix(nodes["vec"]), _matrix(queries["vec"])
            for i in range(0, len(names), QUERIES_AT_ONCE):
                best, score = (x[:, :k] for x in greedy_search(asked[i:i + QUERIES_AT_ONCE], vectors, links, max(BEAM, k)))
                found = np.isfinite(score)
                parts.append((np.repeat(names[i:i + QUERIES_AT_ONCE], found.sum(axis=1)), ids[best[found]], score[found]))
        return pa.table(dict(zip(("query_id", "node", "near"), map(np.concatenate, zip(*parts)))))
    return walked


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (batch.column(i).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) if batch.num_rows
                else np.zeros((0, 1)) for i in (2, 3))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array((a * b).sum(axis=1))],
                                         names=["query_id", "node", "score"])


def nearest(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest other rows found for each row where ``is_query`` holds."""
    rows = cut_lineage(_usable(vectors, id_col, vector_col).withColumn("asks", is_query(F.col("id"))))
    # The k + 1 smallest ids of each distinct vector are all that a result can hold. Copies are first
    # thinned in groups, so that a very frequent vector is spread over tasks.
    part = W.partitionBy("vec", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy("id")
    few = rows.select("id", "vec").distinct().withColumn("turn", F.row_number().over(part)).where(F.col("turn") <= k + 1)
    groups = cut_lineage(few.groupBy("vec").agg(F.slice(F.sort_array(F.collect_list("id")), 1, k + 1).alias("ids"))
                         .select(F.col("ids")[0].alias("node"), "vec", "ids"))
    count = groups.count()
    shards = max(1, -(-count // SHARD))
    nodes = cut_lineage(groups.select("node", "vec").mapInArrow(_pack(np.float16), "node long, vec binary, unit binary")
                        .withColumn("shard", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(shards)).cast("int")))
    links = neighbour_graph(nodes).groupBy("node").agg(F.collect_list("other").alias("links"))
    graph = nodes.join(links, "node", "left").select("shard", "node", "vec", F.coalesce("links", F.array().cast("array<bigint>")).alias("links"))

    # Copies of a query's vector have the same answers, so each distinct vector asks once.
    asking = rows.where("asks").select("id", "vec").distinct().join(groups.select("vec", "node"), "vec")
    asked = cut_lineage(asking.select("id", "node"))
    walkers = cut_lineage(asked.select("node").distinct().join(nodes.select("node", "vec"), "node"))
    blocks = 1 + walkers.count() // BLOCK
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name) for n, name in ((blocks, "block"), (shards, "shard"))]
    queries = walkers.select("node", "vec", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int").alias("block"), every[1])
    found = (graph.select("*", every[0]).groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
             .applyInArrow(_walk(k + 1), "query_id long, node long, near float"))
    # Of the nodes found in all shards, only the nearest are scored exactly; twice as many as needed leave room for rounding.
    nearest_first = W.partitionBy("query_id").orderBy(F.desc("near"), "node")
    found = found.withColumn("turn", F.row_number().over(nearest_first)).where(F.col("turn") <= 2 * (k + 1)).select("query_id", "node")
    both = (found.unionByName(asked.select(F.col("node").alias("query_id"), "node")).distinct()
            .join(groups.select("node", F.col("vec").alias("b")), "node")
            .join(groups.select(F.col("node").alias("query_id"), F.col("vec").alias("a")), "query_id"))
    scored = both.select("query_id", "node", "a", "b").mapInArrow(_exact, "query_id long, node long, score double")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "node")
    scored = scored.withColumn("turn", F.row_number().over(best)).where(F.col("turn") <= k + 1)
    answers = (asked.toDF("id", "query_id").join(scored, "query_id").join(groups.select("node", "ids"), "node")
               .select(F.col("id").alias("query_id"), F.explode("ids").alias("id"), "score").where("id != query_id"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (answers.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def neighbour_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty nearest neighbours found for every twentieth vector by id."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), lambda i: i % 20 == 0)
