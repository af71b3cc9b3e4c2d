"""A Merkle manifest of a table: one digest for the whole, one for each group, and a proof for each row.

Every row is a leaf. Within its group (say, its language) the rows are numbered by id, and each run of
``fanout`` consecutive nodes becomes one node of the next level, until one node is left: the group's
root. The groups' roots, ordered by group, form a tree of the same kind on top, whose root stands for
the whole table. Whoever holds that root can check a single row with the siblings on its way up,
without reading the rest.

Each level is one equijoin of its nodes with themselves, on the group and the computed number of the
sibling (the number with its last bit flipped, for runs of two); the nodes that come first in their runs
then emit the parents. The levels halve, so all of them together cost about as much as the first.
Proofs are put together from the top down: nodes join their parents' proofs, level by level. Every level
is stored, so that a lost executor costs one level at most. Row numbers come from a range sort; no task
needs a whole group.

Results for unusual rows: a NULL field is hashed as ``-``, an empty one as ``0:``. Rows with a NULL id or
group come first. Rows with equal ids are ordered by their digests, so that repeated rows have the same
place in every run. An empty table gives no rows. Only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsentry.functions import col
from cartsentry.session import cut_lineage

_NODE = ["tree", "place"]


def row_digest(*fields: str | Column) -> Column:
    """SHA-256, in lower-case hex, of the fields: each as its UTF-8 length, a colon and its text, or ``-`` for NULL."""
    texts = [col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _parent(*digests: Column) -> Column:
    """The stored digest of a node whose children have these stored digests."""
    return F.unhex(F.sha2(F.concat(*map(_hex, digests)), 256))


def _number(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``place``: 0, 1, 2 and so on in the given order. Only one number per partition leaves the tasks."""
    placed = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    counts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return (placed.join(F.broadcast(starts), part == F.col("part"))
            .withColumn("place", F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("at", "part", "start"))


def _siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Per node, the digests of the others of its run, from left to right in one binary value."""
    if fanout == 2:
        return nodes.select("tree", F.col("place").bitwiseXOR(1).alias("place"), F.col("digest").alias("siblings"))
    slot = F.col("place") % fanout
    others = nodes.select("tree", slot.alias("slot"), "digest", F.explode(F.array(*[
        F.col("place") - slot + (slot + offset) % fanout for offset in range(1, fanout)])).alias("place"))
    # At most one run less one node.
    run = F.array_sort(F.collect_list(F.struct("slot", "digest")))
    return others.groupBy(*_NODE).agg(F.aggregate(run, F.lit(b""), lambda a, x: F.concat(a, x["digest"])).alias("siblings"))


def _grow(leaves: DataFrame, largest: int, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Builds trees from nodes (tree, place, digest, size), where ``size`` is their tree's number of nodes.

    Returns the levels, whose nodes have siblings, and the roots as (tree, level, digest).
    """
    levels, nodes = [], leaves
    roots = leaves.where("size = 1").select("tree", F.lit(0).alias("level"), "digest")
    while largest > 1:
        open_nodes = nodes.where("size > 1")
        level = cut_lineage(open_nodes.join(_siblings(open_nodes, fanout), _NODE, "left")
                            .withColumn("siblings", F.coalesce("siblings", F.lit(b""))))
        levels.append(level)
        nodes = level.where(F.col("place") % fanout == 0).select(
            "tree", F.expr(f"place div {fanout}").alias("place"), _parent(F.col("digest"), F.col("siblings")).alias("digest"),
            F.expr(f"(size + {fanout - 1}) div {fanout}").alias("size"))
        roots = roots.unionByName(nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("level"), "digest"))
        largest = -(-largest // fanout)
    return levels, roots


def _prove(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """Adds ``proof``, the siblings of each level, and ``slots``, the node's slot in each run, to the leaves.

    ``roots`` has (tree, level, proof, slots) and further columns, which all nodes of the tree inherit.
    """
    passed_on = [c for c in roots.columns if c not in ("tree", "level", "proof", "slots")]
    above = None
    for i in reversed(range(len(levels))):
        tops = roots.where(F.col("level") == i + 1).select("tree", F.lit(0).cast("long").alias("place"), "proof", "slots", *passed_on)
        parents = (tops if above is None else tops.unionByName(above)).withColumnRenamed("place", "parent")
        nodes = levels[i].withColumn("parent", F.expr(f"place div {fanout}")).join(parents, ["tree", "parent"])
        own = [c for c in leaves.columns if i == 0 and c not in _NODE]
        above = nodes.select(*_NODE, *own, F.concat(F.array("siblings"), "proof").alias("proof"),
                             F.concat(F.array((F.col("place") % fanout).cast("int")), "slots").alias("slots"), *passed_on)
        above = cut_lineage(above) if i else above
    lone = leaves.where("size = 1").join(roots.where("level = 0").drop("level"), "tree").select(
        *leaves.columns, "proof", "slots", *passed_on)
    return lone if above is None else lone.unionByName(above)


def build_manifest(rows: DataFrame, fields: list[str], id_col: str, group_col: str, fanout: int = 2,
                   received: Column | None = None) -> DataFrame:
    """One row per input row: the id, ``leaf``, ``subroot`` (of its group), ``root`` (all in hex), ``proof`` and ``slots``.

    ``received`` is kept beside them if given, say the digest of a copy of the row that is to be checked.
    """
    if fanout < 2:
        raise ValueError("a run needs at least two nodes")
    hashed = cut_lineage(rows.select(
        F.col(group_col).alias("grp"), F.col(id_col).alias("id"), F.unhex(row_digest(*fields)).alias("digest"),
        (F.lit(None).cast("string") if received is None else received).alias("received")))
    placed = cut_lineage(_number(hashed, "grp", "id", "digest"))
    # A group is named by the place of its first row, which also orders the groups.
    groups = placed.groupBy("grp").agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    groups = cut_lineage(groups)
    leaves = (placed.join(groups, placed["grp"].eqNullSafe(groups["grp"]))
              .select("tree", (F.col("place") - F.col("tree")).alias("place"), "digest", "size", "id", "received"))
    largest, trees = groups.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    levels, roots = _grow(leaves, largest, fanout)

    tops = (_number(roots.withColumnRenamed("tree", "grown"), "grown")
            .select(F.lit(0).alias("tree"), "place", "digest", F.lit(trees).alias("size"), "grown", F.col("level").alias("height")))
    upper, summit = _grow(tops, trees, fanout)
    summit = summit.select("tree", "level", F.array().cast("array<binary>").alias("proof"), F.array().cast("array<int>").alias("slots"),
                           F.col("digest").alias("root"))
    grown = cut_lineage(_prove(tops, upper, summit, fanout).select(
        F.col("grown").alias("tree"), F.col("height").alias("level"), "proof", "slots", F.col("digest").alias("subroot"), "root"))
    return _prove(leaves, levels, grown, fanout).select(
        F.col("id").alias(id_col), _hex(F.col("digest")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"),
        _hex(F.col("root")).alias("root"), "proof", "slots", "received")


def proof_digest(proof: str | Column = "proof") -> Column:
    """SHA-256, in hex, of all siblings of a proof."""
    return F.sha2(F.aggregate(proof, F.lit(""), lambda all_, s: F.concat(all_, _hex(s))), 256)


def folded_root(leaf: str | Column, proof: str | Column = "proof", slots: str | Column = "slots") -> Column:
    """The root that follows from a leaf and a proof; it equals the manifest's if the row is unchanged."""
    steps = F.arrays_zip(col(proof).alias("proof"), col(slots).alias("slots"))

    def climb(node: Column, step: Column) -> Column:
        at = step["slots"] * 64
        siblings = _hex(step["proof"])
        return F.sha2(F.concat(F.substring(siblings, F.lit(1), at), node, F.substring(siblings, at + 1, F.length(siblings))), 256)

    return F.aggregate(steps, col(leaf), climb)
