"""Whitening of embeddings: projections on the leading principal components, scaled to unit variance.

Spark finds the distinct vectors, their sums and their covariance; only the covariance, whose size is that of a
vector squared, reaches the driver. There its leading eigenvalues are found by spectrum slicing. An LDL'
factorisation of the covariance less a shift has as many negative pivots as there are eigenvalues below the
shift. Such counts narrow an interval down until it holds one eigenvalue, Rayleigh quotient iteration converges
to it cubically, and the interval certifies which one it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.components import stored

#: Vector entries are rounded down to multiples of 1 in so many.
SCALE = 256
#: Components whose variance is below this share of the total can't be told from rounding and are left out.
LEAST_SHARE = 1e-12


def grid_vector(vector: Column) -> Column:
    """The vector on a grid of ``1 / SCALE`` as whole numbers; null if it is null, empty or holds null or non-finite entries."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    entries = F.transform(vector, lambda c: c.cast("double"))
    whole = F.transform(entries, lambda c: F.floor(c * SCALE).cast("long"))
    return F.when((F.size(vector) > 0) & F.forall(entries, lambda c: F.coalesce(finite(c), F.lit(False))), whole)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.astype(float).copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if not v.any():
            continue
        v /= np.linalg.norm(v)
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_below(form: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues are below ``shift``: the negative pivots of the LDL' factorisation of the shifted matrix."""
    diagonal, beside = form
    least = np.finfo(float).tiny ** 0.5
    count, pivot = 0, 1.0
    for d, b in zip(diagonal, np.append(0.0, beside)):
        pivot = d - shift - b * b / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot < 0
    return count


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    size, form = len(matrix), tridiagonal(matrix)
    reach = np.abs(matrix).sum(axis=1).max()
    close = 4 * np.finfo(float).eps * reach
    margin = size * close  # eigenvalues nearer than this can't be told apart in double precision
    values, vectors = [], np.empty((0, size))
    for rank in range(min(wanted, size)):
        below = size - rank - 1  # so many eigenvalues are smaller than the one sought
        low, high = -reach - margin, reach + margin
        while True:
            middle = (low + high) / 2
            low, high = (low, middle) if count_below(form, middle) > below else (middle, high)
            if high - low <= margin or count_below(form, high) - count_below(form, low) == 1:
                value, vector = _rayleigh(matrix, (low + high) / 2, vectors, close)
                certain = count_below(form, value - margin) <= below < count_below(form, value + margin)
                if certain or high - low <= margin:  # else it went to a neighbour: narrow the interval further
                    break
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, close: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the eigenvector nearest to ``shift``, at right angles to those ``found``."""
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    value = shift
    for step in range(12):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + close) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector -= found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        if step >= 2:  # the first steps keep the shift, which brings the vector near the one sought
            value = vector @ matrix @ vector
            if np.linalg.norm(matrix @ vector - value * vector) <= close:
                break
    return float(value), vector


@dataclass(frozen=True)
class Whitening:
    """What was learned from the distinct vectors: their number, sums, total variance and leading components."""

    n: int
    sums: np.ndarray
    total: float
    values: np.ndarray
    vectors: np.ndarray

    def project(self, grid: np.ndarray) -> np.ndarray:
        """The vectors, one a row, on each component, with unit variance over the distinct vectors."""
        return (grid - self.sums / self.n) @ self.vectors.T / np.sqrt(self.values)


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and exact sums of the vectors in column ``x``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                grid = np.stack(batch["x"])
                yield pd.DataFrame({"at": range(-1, grid.shape[1]), "total": np.append(len(grid), grid.sum(axis=0))})

    rows = vectors.select("x").mapInPandas(run, "at int, total long").groupBy("at").agg(F.sum("total")).orderBy("at").collect()
    sums = np.array([r[1] for r in rows], np.int64)
    return (int(sums[0]), sums[1:]) if len(sums) else (0, sums)


def _covariance(vectors: DataFrame, n: int, centred) -> np.ndarray:
    """Covariance of what ``centred`` makes of the vectors in column ``x``, which must have mean zero; the divisor is ``n``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                rows = centred(np.stack(batch["x"]))
                total += rows.T @ rows
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pd.DataFrame({"i": i, "j": j, "total": total[i, j]})

    cells = vectors.select("x").mapInPandas(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    cells = cells.toPandas()
    upper = np.zeros((cells["i"].max() + 1,) * 2)
    upper[cells["i"], cells["j"]] = cells["total"] / n
    return upper + np.triu(upper, 1).T


def whitened_vectors(
    rows: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per vector and component: the id, ``component``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Entries are rounded down to multiples of ``1 / SCALE``, and ``n`` is the number of distinct vectors after that;
    copies don't weigh more. ``whitened`` is the vector's projection on the component with unit variance,
    ``explained`` the component's share of the total variance, ``deviation`` the exact squared distance to the mean
    in units of ``1 / (n * SCALE)``, and ``identity_error`` how far the covariance of all ``whitened`` is from the
    identity at most. Vectors that are null, empty, or hold null or non-finite entries give no rows, nor do
    components without variance: copies of a single vector have none. Vectors of different lengths raise an error,
    and so does a deviation beyond 64 bits. Other columns are ignored.
    """
    grid = stored(rows.select(F.col(id_col).alias("id"), grid_vector(F.col(vector_col)).alias("x")).where("x is not null"), "grid")
    distinct = stored(grid.select("x").distinct(), "distinct")
    n, sums = _totals(distinct)
    model, error = None, 0.0
    if n > 1:
        covariance = _covariance(distinct, n, lambda x: x - sums / n)
        values, vectors = leading_eigenpairs(covariance, components)
        real = values > LEAST_SHARE * np.trace(covariance)
        model = Whitening(n, sums, float(np.trace(covariance)), values[real], vectors[real])
        error = float(np.abs(_covariance(distinct, n, model.project) - np.eye(real.sum())).max())

    if not model:
        model = Whitening(n, sums, 1.0, np.empty(0), np.empty((0, len(sums))))

    @F.pandas_udf("deviation long, whitened array<double>")
    def scores(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"deviation": [], "whitened": []})
        x = np.stack(vectors)
        if (np.square(n * x.astype(float) - sums).sum(axis=1) > 2.0**62).any():
            raise OverflowError("the squared distance of a vector to the mean needs more than 64 bits")
        return pd.DataFrame({"deviation": np.square(n * x - sums).sum(axis=1), "whitened": list(model.project(x))})

    shares = F.array(*(F.lit(float(v / model.total)) for v in model.values)).cast("array<double>")
    return grid.select("id", scores("x").alias("s")).select("id", "s.deviation", F.posexplode("s.whitened").alias("k", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("k") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("k")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
