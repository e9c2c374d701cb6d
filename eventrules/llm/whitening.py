"""Whitening of vectors by their leading principal components, which contour integrals find.

The components with the largest variances are eigenvectors of the covariance at the upper end of its spectrum. Inertia,
the signs of the pivots in a symmetric elimination, tells how many eigenvalues lie above any number, so the end is cut
into intervals with a few eigenvalues each. A quadrature of (z - V)^-1 along a circle through an interval's ends projects
random vectors onto its eigenvectors (the FEAST method), and a Rayleigh-Ritz step takes these out. An interval is done
when it has as many of them as inertia counts.

Counts, sums and products over all vectors are added up on the cluster. Only the covariance comes to the driver: its size
is the square of a vector's length, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrules.functions.workspace import saved
from eventrules.llm.texts import list_array

NODES = 8
#: Intervals with more eigenvalues are halved.
MOST_IN_INTERVAL = 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are above ``shift``."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        others = np.abs(rest - np.diag(np.diag(rest)))
        largest = diagonal.argmax()
        if diagonal[largest] >= 0.64 * others.max():
            pivot = [largest]
            if not diagonal[largest]:
                break
            above += int(rest[largest, largest] > 0)
        else:  # two rows at once; such a block has one positive and one negative eigenvalue
            pivot = list(np.unravel_index(others.argmax(), others.shape))
            above += 1
        kept = np.setdiff1d(np.arange(len(rest)), pivot)
        side = rest[np.ix_(kept, pivot)]
        rest = rest[np.ix_(kept, kept)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
        rest = (rest + rest.T) / 2
    return above


def rayleigh_ritz(matrix: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``matrix`` within the space that ``basis`` spans."""
    q = np.linalg.qr(basis)[0]
    small = q.T @ matrix @ q
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    return values, q @ vectors


def interval_vectors(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors whose eigenvalues lie above ``low`` and up to ``high``."""
    size = len(matrix)
    angles, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(-0.5j * np.pi * (angles - 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    width = min(size, 2 * count + 4)
    random = np.random.default_rng(11)
    basis = random.standard_normal((size, width))
    best = np.inf
    while True:
        projected = np.zeros_like(basis)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis)
            projected += weight / 2 * (radius * turn * solved).real
        values, vectors = rayleigh_ritz(matrix, projected if width < size else basis)
        inside = (values > low) & (values <= high)
        error = np.abs(matrix @ vectors[:, inside] - vectors[:, inside] * values[inside]).max(initial=0)
        if width == size:  # the whole space: take as many as inertia counts, nearest to the interval
            return vectors[:, np.argsort(np.abs(values - centre), kind="stable")[:count]]
        if inside.sum() == count and error >= best / 2:  # no step makes it better any more
            return vectors[:, inside]
        if inside.sum() == count:
            best, basis = min(best, error), vectors
        else:
            width = min(size, 2 * width)
            basis, best = random.standard_normal((size, width)), np.inf


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; none for variances of nothing."""
    norm = np.abs(matrix).sum(axis=1).max(initial=0)
    least = norm * len(matrix) * np.finfo(float).eps
    count = min(count, count_above(matrix, least)) if norm else 0
    found: list[np.ndarray] = []
    waiting = [(least, norm * 1.01, count_above(matrix, least))] if count else []
    while waiting and sum(v.shape[1] for v in found) < count:
        low, high, inside = waiting.pop()
        if inside > MOST_IN_INTERVAL and high - low > least:
            middle = (low + high) / 2
            upper = count_above(matrix, middle) - count_above(matrix, high)
            waiting += [(low, middle, inside - upper), (middle, high, upper)]
        elif inside:
            found.append(interval_vectors(matrix, low, high, inside))
    if not found:
        return np.empty(0), np.empty((len(matrix), 0))
    values, vectors = rayleigh_ritz(matrix, np.hstack(found))
    return values[::-1][:count], vectors[:, ::-1][:, :count]


def rows_of(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def added_up(vectors: DataFrame, width: int, compute: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``compute`` over all blocks of vectors, number by number."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = compute(rows_of(batch.column(0), width)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "part"])

    sums = vectors.mapInArrow(task, f"place long, part {kind}").groupBy("place").agg(F.sum("part").alias("part")).toArrow()
    return sums.sort_by("place")["part"].to_numpy()


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """One row for each vector and component: ``whitened`` has variance 1 and no correlation with other components.

    Vectors are lists of whole numbers (scale floats first), so that sums are exact and don't depend on the order of
    rows. Those that are NULL, hold a NULL or differ in length from most take no part. The model is fitted on each
    distinct vector once. Components are numbered from 1 by falling variance; there are fewer than ``components`` when
    the vectors span fewer dimensions, and none, so no rows, when at most one vector is left. Repeated rows and rows
    without an id get their results like others; other columns are left out.

    ``n`` is the number of distinct vectors and ``explained`` the component's share of the variance. ``deviation`` is the
    squared distance between n times the vector and the sum of all, exactly. ``identity_error`` is the largest
    difference between the covariance of the whitened distinct vectors and the identity.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[id_col].dataType.simpleString()
    whole = F.coalesce(F.forall("x", lambda e: e.isNotNull()), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector).cast("array<long>").alias("x")).where(whole)
    fit = saved(rows.select("x").distinct(), "distinct-vectors")
    usual = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    out = (
        f"`{id_col}` {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
        "identity_error double"
    )
    if usual is None or not usual["width"]:
        return spark.createDataFrame([], out)
    width, n = usual["width"], usual["count"]
    fit, rows = fit.where(F.size("x") == width), rows.where(F.size("x") == width)

    sums = [int(s) for s in added_up(fit, width, lambda x: x.sum(axis=0), "long")]
    middle = np.array([round(s / n) for s in sums])
    left = [s - n * int(m) for s, m in zip(sums, middle)]  # sums of the centred vectors, at most about n / 2
    shift = np.array([r / n for r in left])

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - middle).astype(float)  # small whole numbers: their products add up without rounding
        return y.T @ y

    covariance = added_up(fit, width, products, "double").reshape(width, width) / n - np.outer(shift, shift)
    values, directions = leading_components(covariance, components)
    if not len(values):
        return spark.createDataFrame([], out)
    scaled = directions / np.sqrt(values)

    def project(x: np.ndarray) -> np.ndarray:
        return (x - middle - shift) @ scaled

    def moments(x: np.ndarray) -> np.ndarray:
        w = project(x)
        return np.vstack([w.sum(axis=0), w.T @ w])

    k = len(values)
    found = added_up(fit, width, moments, "double").reshape(k + 1, k) / n
    error = float(np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(k)).max())
    offsets = np.array(left, dtype=object)

    def deviations(x: np.ndarray) -> pa.Array:
        y = x - middle
        if width * (n * (float(np.abs(y).max()) + 1)) ** 2 < 2**63:
            return pa.array(((n * y - offsets.astype(np.int64)) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
        exact = ((n * y.astype(object) - offsets) ** 2).sum(axis=1)
        return pa.array([Decimal(int(d)) for d in exact], pa.decimal128(38, 0))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = rows_of(batch.column(1), width)
                columns = [batch.column(0), deviations(x), list_array(list(project(x)), pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "deviation", "whitened"])

    projected = rows.mapInArrow(task, f"id {id_type}, deviation decimal(38,0), whitened array<double>")
    explained = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)])
    spread_out = projected.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return spread_out.select(
        F.col("id").alias(id_col), (F.col("place") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"),
        "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
