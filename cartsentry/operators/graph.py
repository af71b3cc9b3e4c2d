"""Connected components of a large undirected graph as iterated DataFrame joins.

Rounds alternate between two rewrites of the edge list, neither of which changes the components.
The first links every node's larger neighbours to its smallest neighbour; the second does the same
for its smaller neighbours and itself. The smallest node of a component thus gathers the others
even along a chain, in a number of rounds that grows with the logarithm of the component's size.
Rounds repeat until the edges stay the same: every component is then a star around its smallest node.

Each round's edges are written to the shared checkpoint folder, so the plan never grows and a lost
executor only re-reads one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsentry.session import cut_lineage


def _relink(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Links the ``b`` of each ``a`` to the smallest of them or ``a``; with ``larger_only``, only those
    above ``a``, and otherwise ``a`` as well."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = pairs.join(least, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Returns (node, component) for every node with an edge to another; the component is its smallest node."""
    a, b = F.col(src), F.col(dst)
    links = cut_lineage(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before, state = None, _state(links)
    while state != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = cut_lineage(_relink(both, larger_only=True).distinct())
        links = cut_lineage(_relink(large, larger_only=False).distinct())
        before, state = state, _state(links)
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
