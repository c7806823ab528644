"""Whiten vectors: project them on their principal components, each scaled to unit variance.

Tasks reduce the centred vectors to small triangles by QR, block by block, and triangles are
joined until one is left, so no product of the data with itself is ever formed.  Householder
reflections make the last triangle bidiagonal, the differential quotient-difference algorithm
with shifts (dqds) [1] finds its singular values to full precision, and a twisted factorisation gives
each value's direction [2].  Those last steps see a square of the vectors' dimension only.

[1] K. Fernando, B. Parlett, Accurate singular values and differential qd algorithms, 1994.
[2] I. Dhillon, B. Parlett, Multiple representations to compute orthogonal eigenvectors, 2004.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.session import ensure_checkpoint_dir

JOINED = 32  # triangles that reach the driver at most
EPSILON = float(np.finfo(float).eps)
NOTHING = 1e-60  # stands for zero in a scaled matrix, so that quotients exist


def bidiagonal(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor of a bidiagonal form of ``square``, by reflections."""
    a = square.astype(float).copy()
    size = len(a)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(u)
        return u / length if length else u

    for k in range(size):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k + 2 < size:
            u = reflector(a[k, k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ u, u)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential quotient-difference transform, and its diagonal pivots."""
    d = q[0] - shift
    new_q, new_e, pivots = [], [], [d]
    for i, off in enumerate(e):
        total = d + off
        ratio = q[i + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(off * ratio)
        d = d * ratio - shift
        pivots.append(d)
    return [*new_q, d], new_e, pivots


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first.

    Each shift is Newton's lower bound for the smallest value, from the trace of the
    inverse, so shifted matrices stay positive.  Where an entry above the diagonal
    vanishes, the two parts are solved on their own.
    """
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not scale:
        return np.zeros(len(diagonal))
    waiting = [(
        np.maximum((diagonal / scale) ** 2, NOTHING).tolist(),
        np.maximum((above / scale) ** 2, NOTHING).tolist(), 0.0,
    )]
    found = []
    while waiting:
        q, e, moved = waiting.pop()
        if len(q) == 1:
            found.append(moved + q[0])
            continue
        cut = next((i for i in reversed(range(len(e))) if e[i] <= EPSILON**2 * (moved + min(q[i], q[i + 1]))), None)
        if cut is not None:
            waiting += [(q[: cut + 1], e[:cut], moved), (q[cut + 1 :], e[cut + 1 :], moved)]
            continue
        plain_q, plain_e, pivots = _qd_step(q, e, 0.0)
        shift = (1 - 8 * len(q) * EPSILON) / sum(1 / max(p, NOTHING) for p in pivots)
        if shift > EPSILON * moved:
            shifted_q, shifted_e, pivots = _qd_step(q, e, shift)
            if min(pivots) > 0:
                waiting.append((shifted_q, shifted_e, moved + shift))
                continue
        waiting.append((plain_q, plain_e, moved))
    return np.sort(found)[::-1] * scale**2


def twisted_direction(diagonal: np.ndarray, above: np.ndarray, value: float, known: list[np.ndarray]) -> np.ndarray:
    """Right singular vector of a bidiagonal matrix for the squared singular value ``value``.

    The factorisations from the top and from the bottom meet where their pivot is
    smallest.  If the result repeats a vector in ``known``, as it may for equal values, inverse
    iteration finds another one at right angles to them.
    """
    size = len(diagonal)
    q, e, product = diagonal**2, above**2, diagonal[: size - 1] * above
    tiny = NOTHING * (value or 1.0)
    down, up = np.zeros(size), np.zeros(size)
    lower, upper = np.zeros(size - 1), np.zeros(size - 1)
    pivots = np.zeros(size)
    down[0], up[-1] = -value, q[-1] - value
    for i in range(size - 1):
        pivots[i] = down[i] + q[i] or tiny
        lower[i] = product[i] / pivots[i]
        down[i + 1] = e[i] * down[i] / pivots[i] - value
    pivots[-1] = down[-1] + q[-1] or tiny
    for i in reversed(range(size - 1)):
        pivot = e[i] + up[i + 1] or tiny
        upper[i] = product[i] / pivot
        up[i] = q[i] * up[i + 1] / pivot - value
    twist = int(np.argmin(np.abs(down + up + value)))
    z = np.zeros(size)
    z[twist] = 1
    for i in reversed(range(twist)):
        z[i] = -lower[i] * z[i + 1]
    for i in range(twist, size - 1):
        z[i + 1] = -upper[i] * z[i]
    z /= np.linalg.norm(z)

    def apart(x: np.ndarray) -> np.ndarray:
        for other in [*known, *known]:
            x = x - (x @ other) * other
        return x

    left = apart(z)
    if np.linalg.norm(left) > 0.5:
        return left / np.linalg.norm(left)
    z = apart(np.cos(np.arange(size) + 1.0))
    for _ in range(5):
        z = z / np.linalg.norm(z)
        for i in range(size - 1):
            z[i + 1] -= lower[i] * z[i]
        z = z / np.where(np.abs(pivots) > EPSILON * value, pivots, EPSILON * value)
        for i in reversed(range(size - 1)):
            z[i] -= lower[i] * z[i + 1]
        z = apart(z / np.abs(z).max())
    return z / np.linalg.norm(z)


def blockwise_triangle(vectors: DataFrame, matrix: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The triangle R of a QR factorisation of ``matrix(rows)`` over all rows of ``vector``.

    A task keeps one triangle.  At most ``JOINED`` of them, already joined in groups, reach the driver.
    """

    def reduced(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
        triangle = None
        for block in blocks:
            triangle = np.linalg.qr(block if triangle is None else np.concatenate([triangle, block]), "r")
        return triangle

    def rows(triangle: np.ndarray | None, part: int) -> pd.DataFrame:
        found = [] if triangle is None else [(part, triangle.ravel().tolist(), triangle.shape[1])]
        return pd.DataFrame(found, columns=["part", "triangle", "width"])

    def reduce_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = (matrix(np.stack(batch["vector"].to_numpy())) for batch in batches if len(batch))
        yield rows(reduced(blocks), TaskContext.get().partitionId() % JOINED)

    def unfolded(found: pd.DataFrame) -> Iterator[np.ndarray]:
        return (np.reshape(t, (-1, w)) for t, w in zip(found["triangle"], found["width"], strict=True))

    schema = "part int, triangle array<double>, width int"
    triangles = vectors.select("vector").mapInPandas(reduce_task, schema)
    joined = triangles.groupBy("part").applyInPandas(lambda t: rows(reduced(unfolded(t)), t["part"].iloc[0]), schema)
    last = reduced(unfolded(joined.toPandas().sort_values("part")))
    return np.zeros((0, 0)) if last is None else last


@dataclass
class Whitening:
    """How to whiten vectors of whole numbers.  ``sums`` and ``count`` describe the distinct ones it was fitted on."""

    count: int
    sums: np.ndarray
    directions: np.ndarray  # one column for each component, of unit length
    variances: np.ndarray
    explained: np.ndarray  # share of all variance
    identity_error: float = 0.0  # largest difference of the whitened vectors' covariance from the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distance from the mean; the whole part is taken off exactly."""
        return (x - self.sums // self.count).astype(float) - (self.sums % self.count) / self.count

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Exact sum of squares of ``count * x - sums``, or None beyond 64 bits."""
        limit = (1 << 63) - 1
        largest = max(self.count * int(np.abs(x).max(initial=0)), self.count) + int(np.abs(self.sums).max(initial=0))
        if x.shape[1] * largest**2 <= limit:
            return ((self.count * x - self.sums) ** 2).sum(1).tolist()
        exact = ((self.count * x.astype(object) - self.sums.astype(object)) ** 2).sum(1)
        return [int(d) if d <= limit else None for d in exact]


def fit_whitening(rows: DataFrame, components: int, vector: str = "vector") -> Whitening | None:
    """Fit on each distinct vector once; None if there is none.

    ``vector`` holds arrays of whole numbers, all of one length.  Directions without
    variance are left out, so fewer components than asked for may come back.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    distinct = rows.select(F.col(vector).alias("vector")).distinct().checkpoint()

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, sums = 0, np.zeros(0, np.int64)
        for batch in batches:
            if len(batch):
                x = np.stack(batch["vector"].to_numpy())
                count, sums = count + len(x), x.sum(0) + (sums if count else 0)
        yield pd.DataFrame({"place": np.arange(len(sums)), "count": count, "total": sums})

    added = distinct.mapInPandas(add, "place int, count long, total long")
    totals = added.groupBy("place").agg(F.sum("count").alias("count"), F.sum("total").alias("total")).toPandas().sort_values("place")
    if not len(totals):
        return None
    fitted = Whitening(int(totals["count"].iloc[0]), totals["total"].to_numpy(np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    triangle = blockwise_triangle(distinct, fitted.centred)
    size = triangle.shape[1]
    square = np.zeros((size, size))
    square[: len(triangle)] = triangle
    diagonal, above, right = bidiagonal(square)
    values = squared_singular_values(diagonal, above)
    kept = [v for v in values[:components] if v > values[0] * (size * EPSILON) ** 2 * 100]
    known: list[np.ndarray] = []
    for value in kept:
        known.append(twisted_direction(diagonal, above, value, known))
    fitted.directions = right @ np.array(known).T if known else np.zeros((size, 0))
    fitted.variances = np.array(kept) / fitted.count
    fitted.explained = np.array(kept) / values.sum() if known else np.zeros(0)
    if known:  # with a column of ones before them, the other columns are centred by the factorisation itself
        check = blockwise_triangle(distinct, lambda x: np.column_stack([np.ones(len(x)), fitted.whiten(x)]))[1:, 1:]
        fitted.identity_error = float(np.abs(check.T @ check / fitted.count - np.eye(len(known))).max())
    return fitted


def with_whitened(rows: DataFrame, fitted: Whitening, vector: str = "vector") -> DataFrame:
    """Every row with ``whitened``, one number for each component, and its exact ``deviation`` from the mean.

    Columns that have one of these names are replaced.
    """

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"deviation": pd.array([], "Int64"), "whitened": []})
        x = np.stack(vectors.to_numpy())
        return pd.DataFrame({"deviation": pd.array(fitted.deviation(x), "Int64"), "whitened": list(fitted.whiten(x))})

    found = rows.withColumn("_found", project(F.col(vector)))
    return found.withColumns({"deviation": F.col("_found.deviation"), "whitened": F.col("_found.whitened")}).drop("_found")
