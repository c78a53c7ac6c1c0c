"""All pairs of vectors whose cosine reaches a threshold, by cover trees that are traversed in pairs.

Unit vectors lie at distance ``sqrt(2 - 2 * cosine)``. A cover tree keeps nested levels of centres, each
level with half the radius of the one above, and the true distance from every centre to the farthest
vector below it. Two nodes can only hold a link if their centres lie no farther apart than both
distances and the threshold together; all others are pruned. Vectors are dealt to blocks around shared
top centres, pairs of blocks are pruned by the same bound, and each pair that remains is one task's work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.components import connected_components, hashed_sample, local_roots

#: Vectors in a block at most, about; two blocks meet in one task.
BLOCK_ROWS = 4096
#: Top centres are picked from so many vectors, those with the smallest hashes of their ids.
SAMPLE_ROWS = 4096
#: Blocks' worth of vectors for each top centre.
CELL_BLOCKS = 4
#: Slack of the pruning bounds, whose distances are computed in single precision.
SLACK = 1e-3
#: Node pairs whose cosines are held at a time.
_PAIRS = 1 << 20


def cover_paths(points: np.ndarray, smallest: float) -> np.ndarray:
    """For each unit vector its node on every level of a cover tree, from the root down.

    Radii halve from 1 to ``smallest``. The first vector of a node, by row, is its centre; it is also the
    centre of one node on each level below.
    """
    near = points @ points.T
    paths, radius = [np.zeros(len(points), dtype=np.int32)], 1.0
    while radius >= smallest:
        order = np.argsort(paths[-1], kind="stable")
        level, nodes = np.empty(len(points), dtype=np.int32), 0
        for rows in np.split(order, np.flatnonzero(np.diff(paths[-1][order])) + 1):
            inside = (near if len(rows) == len(near) else near[np.ix_(rows, rows)]) >= 1 - radius**2 / 2
            home = np.full(len(rows), -1, dtype=np.int32)
            for at in range(len(rows)):
                if home[at] < 0:
                    home[inside[at] & (home < 0)] = nodes
                    home[at] = nodes
                    nodes += 1
            level[rows] = home
        paths.append(level)
        radius /= 2
    return np.stack(paths, axis=1)


@dataclass
class CoverTree:
    """Unit vectors in tree order; per level the first row of each node, its centre's reach and its children."""

    rows: np.ndarray
    points: np.ndarray
    starts: list[np.ndarray]
    reach: list[np.ndarray]
    centres: list[np.ndarray]
    children: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, paths: np.ndarray) -> CoverTree:
        rows = np.lexsort([np.arange(len(paths)), *paths.T[::-1]])
        points, paths = points[rows], paths[rows]
        starts, reach = [], []
        for level in range(paths.shape[1]):
            start = np.flatnonzero(np.diff(paths[:, level], prepend=-1))
            size = np.diff(start, append=len(points))
            starts.append(start)
            away = np.linalg.norm(points - np.repeat(points[start], size, axis=0), axis=1)
            reach.append(np.maximum.reduceat(away, start).astype(np.float32))
        starts.append(np.arange(len(points)))
        reach.append(np.zeros(len(points), dtype=np.float32))
        centres = [*(points[start].astype(np.float32) for start in starts[:-1]), points]
        children = [np.searchsorted(low, [*high, len(points)]) for high, low in zip(starts, starts[1:])]
        return cls(rows, points, starts, reach, centres, children)


def linked_rows(left: CoverTree, right: CoverTree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of a left and a right vector with at least this cosine, as row numbers, in parts."""
    reach = np.sqrt(2 - 2 * cosine) + SLACK
    last = len(left.starts) - 1
    todo = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]

    def near(level: int, a: np.ndarray | slice, b: np.ndarray | slice, alike: np.ndarray, wide: bool) -> np.ndarray:
        if level == last:
            return alike >= cosine
        x, y = left.reach[level][a], right.reach[level][b]
        far = np.add.outer(x, y) + reach if wide else x + y + reach
        return alike >= 1 - far**2 / 2

    while todo:
        level, a, b = todo.pop()
        x, y = left.children[level], right.children[level]
        level += 1
        high, wide = x[a + 1] - x[a], y[b + 1] - y[b]
        found = []
        for i in np.flatnonzero(high * wide >= 512).tolist():  # many children on both sides: one product of matrices
            cols = slice(y[b[i]], y[b[i] + 1])
            step = max(1, _PAIRS // int(wide[i]))
            for at in range(x[a[i]], x[a[i] + 1], step):
                rows = slice(at, min(at + step, x[a[i] + 1]))
                alike = left.centres[level][rows] @ right.centres[level][cols].T
                p, q = near(level, rows, cols, alike, True).nonzero()
                found.append((p + at, q + cols.start))
        few = np.flatnonzero(high * wide < 512)
        for at in range(0, len(few), _PAIRS // 512):
            i = few[at : at + _PAIRS // 512]
            size = high[i] * wide[i]
            pair = np.repeat(i, size)
            step = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
            p, q = x[a[pair]] + step // wide[pair], y[b[pair]] + step % wide[pair]
            alike = np.einsum("ij,ij->i", left.centres[level][p], right.centres[level][q])
            hit = near(level, p, q, alike, False)
            found.append((p[hit], q[hit]))
        for p, q in found:
            if level == last:
                yield left.rows[p], right.rows[q]
            elif len(p):
                todo.append((level, p, q))


def _unit(values: object) -> np.ndarray | None:
    """A vector at length 1 in double precision; none for null, zero or with null or non-finite parts."""
    if values is None or not len(values):
        return None
    vector = np.array(values, dtype=np.float64)
    largest = np.abs(vector).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    vector /= largest
    return vector / np.linalg.norm(vector)


def _prepared(batches: Iterator[pd.DataFrame], centres: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        units = [_unit(v) for v in batch["vector"]]
        cells, away = [], []
        for unit in units:
            if unit is None or len(unit) != centres.shape[1]:
                cells.append(-1 if unit is None else -1 - len(unit))
                away.append(2.0)
            else:
                cell = int((centres @ unit).argmax())
                cells.append(cell)
                away.append(float(np.linalg.norm(centres[cell] - unit)))
        packed = [None if unit is None else unit.tobytes() for unit in units]
        yield pd.DataFrame({"id": batch["id"], "unit": packed, "cell": cells, "away": away})


def _with_paths(block: pd.DataFrame, smallest: float) -> pd.DataFrame:
    points = np.frombuffer(b"".join(block["unit"])).reshape(len(block), -1).astype(np.float32)
    return block.assign(path=[p.tobytes() for p in cover_paths(points, smallest)])


def _compared(blocks: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links of each vector of two blocks (or one with itself), and a vector it is connected to."""
    blocks = blocks.reset_index(drop=True)
    low = blocks["block"] == blocks["block"].min()
    sides = [np.flatnonzero(low), np.flatnonzero(~low)] if not low.all() else [np.arange(len(blocks))] * 2
    points = np.frombuffer(b"".join(blocks["unit"])).reshape(len(blocks), -1)
    paths = np.frombuffer(b"".join(blocks["path"]), dtype=np.int32).reshape(len(blocks), -1)
    left = CoverTree.build(points[sides[0]], paths[sides[0]])
    right = left if low.all() else CoverTree.build(points[sides[1]], paths[sides[1]])
    links, root = np.zeros(len(blocks), dtype=np.int64), np.arange(len(blocks))
    for p, q in linked_rows(left, right, cosine):
        p, q = sides[0][p], sides[1][q]
        if low.all():
            p, q = p[p != q], q[p != q]
        else:
            links += np.bincount(q, minlength=len(links))
        links += np.bincount(p, minlength=len(links))
        root = local_roots(len(root), root[p], root[q])[root]
    ids, some = blocks["id"].to_numpy(), links > 0
    return pd.DataFrame({"id": ids[some], "links": links[some], "root": ids[root[some]]})


def vector_links(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors whose cosine with it is at least ``cosine``, and ``component_id``
    is the smallest id reachable over such links; the vector with that id is ``kept``. Vectors that
    are null, empty, zero, or hold null or non-finite parts have no link, nor have vectors of different
    lengths. Where vectors lie far apart, no bound on distances can prune, and the work grows with the
    square of their number, in even parts. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    sample = hashed_sample(rows.dropna(), "id", SAMPLE_ROWS).toPandas()["vector"]
    units = [unit for unit in map(_unit, sample) if unit is not None]
    cells = -(-rows.count() // (BLOCK_ROWS * CELL_BLOCKS))
    same = np.array([u for u in units if len(u) == len(units[0])]).reshape(-1, len(units[0]) if units else 1)
    centres = same[np.unique(cover_paths(same, 1.0)[:, -1], return_index=True)[1]][:cells] if len(same) else np.zeros((1, 1))
    placed = rows.mapInPandas(
        lambda batches: _prepared(batches, centres), "id long, unit binary, cell int, away double"
    ).checkpoint()

    # every cell's vectors are spread over blocks of bounded size; cells too far apart are not compared
    sizes = placed.where("unit is not null").groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("away"))
    sizes = sizes.orderBy("cell").toPandas()
    parts = np.maximum(1, -(-sizes["n"] // BLOCK_ROWS)).to_numpy()
    first = np.cumsum(parts) - parts
    reach, pairs = np.sqrt(2 - 2 * cosine) + SLACK, []
    for i, a in enumerate(sizes.itertuples()):
        for j, b in enumerate(sizes.itertuples()):
            regular = a.cell >= 0 and b.cell >= 0
            if i == j or regular and np.linalg.norm(centres[a.cell] - centres[b.cell]) <= a.away + b.away + reach:
                pairs.append((int(a.cell), int(first[i]), int(parts[i]), int(first[j]), int(first[j] + parts[j] - 1)))
    near = vectors.sparkSession.createDataFrame(pairs, "cell int, first int, parts int, other int, last int")
    block = (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).cast("int").alias("block")
    layout = near.select("cell", "first", "parts").distinct()
    treed = (
        placed.where("unit is not null").join(layout, "cell").select("id", "unit", "cell", block)
        .groupBy("block")
        .applyInPandas(lambda b: _with_paths(b, reach / 2), "id long, unit binary, cell int, block int, path binary")
        .checkpoint()
    )
    found = (
        treed.join(near.select("cell", "other", "last"), "cell")
        .select("id", "unit", "path", "block", F.explode(F.sequence("other", "last")).alias("other"))
        .groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .applyInPandas(lambda b: _compared(b, cosine), "id long, links long, root long")
        .checkpoint()
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    joined = placed.select("id").join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
