"""What several corpus operators share: connected components, samples, and joins that no large group slows down."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.workspace import fresh_dir

#: So many groups at most are too large for one task and are joined by broadcast instead.
LARGE_GROUPS = 10_000
#: Up to so many ids, a list of ids to keep or drop is sent to every executor (about 50 MB there).
BROADCAST_IDS = 1_000_000


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable index for each of ``n`` nodes, with links between ``a[i]`` and ``b[i]``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        apart = new[a] != new[b]
        a, b, root = a[apart], b[apart], new
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link, from links ``(a, b)``.

    The component is the smallest node id reachable. Each pass ties the larger neighbours of a node
    to its smallest one, then its smaller neighbours likewise, until every node points at its
    component; the number of passes grows with the logarithm of the longest path. Each pass is
    checkpointed, so neither a long lineage nor a lost executor repeats earlier ones. Self-links,
    repeated links and nulls are ignored; no links give an empty table.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, seen = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")).first()
        if state == seen or not state.n:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        seen = state
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        low = low.select("a", F.least("a", "low").alias("low"), "n")
        up = join_groups(both, low, "a", 2 * state.n).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = up.distinct().checkpoint()
        low = up.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        down = join_groups(up, low, "a", state.n).where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = down.union(low.select("a", "low")).distinct().checkpoint()


def row_text(text: Column) -> Column:
    """What tells rows of one id apart: a hash of their text, which also differs for null and empty texts."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def without_rows(rows: DataFrame, verdicts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows that ``verdicts`` keep. Columns stay as they are.

    ``verdicts`` holds ``id``, ``row_text`` and ``kept`` for every row. Ids may repeat: rows are told apart by
    id and text, and of rows that agree on both, one stays if any of them is kept.
    """
    same = lambda table: F.col(f"{table}.id").eqNullSafe(F.col(f"rows.{id_col}")) & (F.col(f"{table}.row_text") == row_text(F.col(f"rows.{text_col}")))
    dropped = verdicts.where("not kept").select("id", "row_text").distinct().checkpoint()
    match = (F.col("a.id").eqNullSafe(F.col("b.id"))) & (F.col("a.row_text") == F.col("b.row_text"))
    few = dropped.count() <= BROADCAST_IDS
    sent = F.broadcast(dropped) if few else dropped
    again = verdicts.where("kept").alias("a").join(sent.alias("b"), match, "left_semi").select("id", "row_text").checkpoint()
    left = rows.alias("rows").join(sent.alias("dropped"), same("dropped"), "left_anti").select(*rows.columns)
    if again.isEmpty():
        return left
    again = F.broadcast(again) if few else again
    repeated = rows.alias("rows").join(again.alias("again"), same("again"), "left_semi").select(*rows.columns)
    once = repeated.withColumn("_row_text", row_text(F.col(text_col))).dropDuplicates([id_col, "_row_text"])
    return left.unionByName(once.select(*rows.columns))


def mark_ids(rows: DataFrame, ids: DataFrame, id_col: str, mark: str) -> DataFrame:
    """The rows with a column ``mark`` that is true where the id is in ``ids``, else null."""
    ids = ids.select(id_col).distinct().withColumn(mark, F.lit(True))
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return rows.join(ids, id_col, "left")


def hashed_sample(rows: DataFrame, key: str, n: int) -> DataFrame:
    """Up to ``n`` rows, one for each value of ``key``: those whose keys have the smallest hashes.

    Only rows under a limit that leaves about twice as many are compared, so that no task gathers ``n`` rows from
    each of the others. Where most rows repeat the key of another, fewer than ``n`` may be left. Null keys are left out.
    """
    place = F.xxhash64(key)
    share = (2 * n + 100) / max(1, rows.count())
    some = rows.where(F.col(key).isNotNull())
    if share < 1:
        some = some.where(place < int(share * 2**64) - 2**63)
    return some.dropDuplicates([key]).orderBy(place, key).limit(n)


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table as written to a new folder that all executors share, so that nothing is computed twice.

    A compact alternative to ``checkpoint`` for large tables: Parquet keeps columns small and reads only those asked for.
    """
    path = fresh_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int | None = None) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``groups``, with the other columns of ``groups``.

    ``groups`` has one row per key, and in ``n`` how many rows share it. Groups with more than 1 in
    ``LARGE_GROUPS`` of all rows, of which there can't be more than that, are joined by broadcast, so that their
    rows stay where they are; the others are small enough to be shuffled by key. Both inputs are read twice.
    ``total`` is the number of all rows, where it is known.
    """
    if total is None:
        total = groups.agg(F.sum("n")).first()[0] or 0
    large = F.col("n") > total // LARGE_GROUPS
    sent = F.broadcast(groups.where(large).drop("n"))
    small = rows.join(sent.select(key), key, "left_anti").join(groups.where(~large).drop("n"), key)
    return rows.join(sent, key).unionByName(small)
