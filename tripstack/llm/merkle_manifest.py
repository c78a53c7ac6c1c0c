"""Merkle manifest of a dataset: one root digest for all rows, and for each row the siblings that prove it.

The rows of each source form a tree, and the roots of these trees form one more. Where a node sits follows from
its rank alone, and ranks come from a range partitioning and one count per partition and source, so no task sees
a whole source. Levels are built from runs of ``3**5`` nodes, five levels a pass.

Proofs come from pointer jumping. At first each node holds the siblings on its way to its parent. Joining the
nodes with themselves doubles that way, and the next join doubles it again, until every row's way ends at the
root: for a trillion rows that takes five joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstack.llm.components import LARGE_GROUPS, join_groups, stored

#: Consecutive nodes that share a parent, and levels built in one pass.
ARITY, LEVELS = 3, 5
#: The tree over the roots of all sources; those of the sources have ids from 0.
TOP = -1

_NODE = "tree long, level int, place long"
_STEP = "struct<left:binary,right:binary>"


def record_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values: ``-`` for null, else length in UTF-8 bytes, colon and value."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in text)), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to when it is hashed with its siblings, level by level."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(_hex(step["left"]), node, _hex(step["right"])), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(_hex(step["left"]), _hex(step["right"]))), ""), 256)


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with their ``place`` in their group, its ``size``, and in ``tree`` a number that rises with the group."""
    in_order = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = stored(in_order.withColumn("row", F.monotonically_increasing_id()), "ranked").withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col(group).alias("of"),
        F.col("part").alias("in"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
        F.min("first").over(whole).alias("tree"),
    )
    placed = rows.join(starts, F.col(group).eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "of", "in", "shift")


def _build(levels: int):
    """A function over runs of nodes: the siblings of all nodes up to ``levels`` above a run, and the last one's digest."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for tree, level, place, size, nodes in zip(*(batch[c] for c in ("tree", "level", "place", "size", "run"))):
                top = level + levels
                while size > 1 and level < top:
                    parents = []
                    for i in range(0, len(nodes), ARITY):
                        near = list(nodes[i : i + ARITY])
                        for j in range(len(near)):
                            out.append((tree, level, place + i + j, None, b"".join(near[:j]), b"".join(near[j + 1 :]), None))
                        parents.append(hashlib.sha256(b"".join(near).hex().encode()).digest())
                    nodes, level, place, size = parents, level + 1, place // ARITY, -(-size // ARITY)
                out.append((tree, level, place, size, None, None, nodes[0]))
            yield pd.DataFrame(out, columns=["tree", "level", "place", "size", "left", "right", "digest"]).astype({"size": "Int64"})

    return run


def _grown(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From ``tree, level, place, size, digest`` of leaves: the way from each node to its parent, and all roots."""
    ways, roots = [], []
    while True:
        span = ARITY**LEVELS
        runs = leaves.groupBy("tree", "level", "size", F.expr(f"place div {span} * {span}").alias("place")).agg(
            F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), "digest")))["digest"].alias("run")
        )
        built = stored(runs.mapInPandas(_build(LEVELS), f"{_NODE}, size long, left binary, right binary, digest binary"), "levels")
        ways.append(built.where("digest is null"))
        roots.append(built.where("size = 1"))
        leaves = built.where("size > 1").select("tree", "level", "place", "size", "digest")
        if leaves.isEmpty():
            break
    union = lambda tables: tables[0] if len(tables) == 1 else tables[0].unionByName(union(tables[1:]))
    up = F.struct("tree", (F.col("level") + 1).alias("level"), F.expr(f"place div {ARITY}").alias("place"))
    way = F.array(F.struct("left", "right")).alias("way")
    return union(ways).select(F.struct("tree", "level", "place").alias("node"), up.alias("up"), way), union(roots)


def _jump(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows with their way continued by that of the node where it ended."""
    ahead = nodes.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("way").alias("on"))
    # at distance d at most 3**d rows end at the same node, so where nodes are too many to send, no group is large
    ahead = F.broadcast(ahead) if nodes.count() <= LARGE_GROUPS else ahead
    longer = F.concat("way", F.coalesce("on", F.array().cast(f"array<{_STEP}>")))
    return rows.join(ahead, "up", "left").withColumns({"up": F.col("next"), "way": longer}).drop("next", "on")


def merkle_proofs(leaves: DataFrame, id_col: str = "doc_id", source_col: str = "source", leaf_col: str = "leaf") -> DataFrame:
    """The leaves with ``subroot``, ``root`` and ``proof`` added: digests as hex text, siblings as bytes by level.

    ``leaf_col`` holds each row's digest (see ``record_digest``). The leaves of a source stand in the order of
    their ids, rows without a source in a source of their own, which comes first. While a level has several
    nodes, each three consecutive ones become the digest of their concatenated hex texts, as do one or two left
    over at the end. A source's last node is its ``subroot``; the subroots in the order of their sources lead to
    the ``root`` likewise. ``folded(leaf, proof)`` gives the root for an unchanged leaf. Null ids come first, rows
    that share an id stand in the order of their digests. An empty table gives no rows. Any other columns of
    ``leaves`` are kept.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = leaves.select(
        F.struct(*kept).alias("record"), F.col(source_col).alias("source"), F.col(id_col).alias("id"), F.unhex(leaf_col).alias("digest")
    )
    rows = stored(_placed(stored(rows, "leaves"), "source", ["id", "digest"]).drop("source", "id"), "placed")
    level = F.lit(0).alias("level")
    ways, subroots = _grown(rows.select("tree", level, "place", "size", "digest"))

    below = subroots.select(F.struct("tree", "level", "place").alias("node"), F.col("tree").alias("below"), "digest")
    below = stored(_placed(below.withColumn("all", F.lit(0)), "all", ["below"]).drop("tree", "all"), "subroots")
    top, roots = _grown(below.select(F.lit(TOP).cast("long").alias("tree"), level, "place", "size", "digest"))
    root = roots.select("tree", "level", _hex(F.col("digest")).alias("digest")).first()
    # a subroot goes by its place in its source's tree, also on its way further up
    lowest = top.where("node.level = 0").withColumn("place", F.col("node.place")).drop("node")
    lowest = lowest.join(below.select("place", "node"), "place").drop("place")
    nodes = ways.unionByName(top.where("node.level > 0")).unionByName(lowest)
    last = below.first()["node"] if root and root.level == 0 else root
    if last:
        at_root = (F.col("up.tree") == last.tree) & (F.col("up.level") == last.level)
        nodes = nodes.withColumn("up", F.when(~at_root, F.col("up")))

    found = rows.select("record", "tree", F.struct("tree", level, "place").alias("up"), F.array().cast(f"array<{_STEP}>").alias("way"))
    nodes, distance = stored(nodes, "nodes"), 1
    found = stored(_jump(found, nodes), "ways")
    while not found.where("up is not null").isEmpty():
        nodes = nodes.where("node.level > 0")
        found = stored(_jump(found, nodes), "ways")
        distance *= 2
        starts = nodes.where((F.col("node.tree") == TOP) | (F.col("node.level") % distance == 0))
        nodes = stored(_jump(starts, nodes), "nodes")

    sources = below.select(F.col("below").alias("tree"), _hex(F.col("digest")).alias("subroot"))
    sources = sources.join(rows.select("tree", F.col("size").alias("n")).distinct(), "tree")
    result = join_groups(found, sources, "tree").withColumn("root", F.lit(root.digest if root else None).cast("string"))
    return result.select("record.*", "subroot", "root", F.col("way").alias("proof"))
