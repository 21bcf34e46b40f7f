"""Whitening of embeddings: leading principal components, each scaled to variance one.

Vectors are whole numbers, so counts and sums are exact.  Repeated vectors would tilt the covariance towards
whatever was copied most; it is fitted on each distinct vector once.  Every task centres its
vectors first and only then multiplies them, which keeps all digits even where the mean is large
against the spread.  What leaves a task is one matrix, whatever the number of its vectors.

The covariance has as many rows as a vector has entries, so one machine holds it.  Householder
reflections bring it to tridiagonal form, where counting the sign changes of a Sturm sequence tells
how many eigenvalues lie below any value; bisection then finds just the leading ones.  Inverse
iteration gives their vectors, made orthogonal within clusters of close eigenvalues.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.workspace import stored_once

# Entries beyond this size would overflow the sums of large tables.
LARGEST = float(1 << 40)
_EPS = np.finfo(np.float64).eps


def fixed_point(vector: str, steps: int, offset: int) -> Column:
    """Entries rounded down to ``1 / steps`` and shifted by ``offset``, as whole numbers.

    Null for a null vector and for one with a null, infinite, not-a-number or huge entry.
    """
    scaled = F.transform(vector, lambda c: c.cast("double") * steps)
    usable = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda c: F.floor(c) + offset))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, 0
    for batch in batches:
        n, total = n + batch.num_rows, total + _matrix(batch).sum(axis=0)
    if n:
        yield pa.RecordBatch.from_pydict({"n": [n] * len(total), "place": np.arange(len(total)), "total": total})


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean; the difference is taken between whole numbers, so no digit is lost."""
    return (n * x - sums) / n


def _product_batches(
    batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, projection: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        y = _centred(_matrix(batch), n, sums)
        y = y if projection is None else y @ projection
        total = total + y.T @ y
    if not np.isscalar(total):
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "products": total.tolist()})


def _added_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for place, products in zip(batch.column("place").to_pylist(), batch.column("products")):
            totals[place] = totals.get(place, 0) + products.values.to_numpy()
    if totals:
        yield pa.RecordBatch.from_pydict({"place": list(totals), "products": [t.tolist() for t in totals.values()]})


def covariance(fit: DataFrame, n: int, sums: np.ndarray, projection: np.ndarray | None = None) -> np.ndarray:
    """Covariance (divisor ``n``) of the vectors ``x`` in ``fit``, or of their projections."""
    schema = "place long, products array<double>"
    parts = fit.select("x").mapInArrow(partial(_product_batches, n=n, sums=sums, projection=projection), schema)
    rows = parts.repartition("place").mapInArrow(_added_batches, schema).collect()
    return np.array([r.products for r in sorted(rows, key=lambda r: r.place)]) / n


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors of a symmetric matrix."""
    a = matrix.copy()
    mirrors = []
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        mirror = mirror / length if length else mirror
        # Reflect from both sides; the column beside the rest becomes zero below its first entry.
        a[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ mirror, mirror)
        mirrors.append(mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each of ``values``."""
    tiny = _EPS * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(np.float64).tiny
    pivot = diagonal[0] - values
    below = (pivot < 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        pivot = d - values - b * b / np.where(np.abs(pivot) < tiny * _EPS, -tiny * _EPS, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each bisected as far as numbers go."""
    around = np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))
    low = np.full(count, (diagonal - around).min())
    high = np.full(count, (diagonal + around).max() * (1 + _EPS) + np.finfo(np.float64).tiny)
    wanted = len(diagonal) - np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, beside, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) of a tridiagonal matrix for ``values``, which fall."""
    size = len(diagonal)
    matrix = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    scale = np.abs(matrix).sum(axis=0).max()
    rng = np.random.default_rng(0)
    out = np.zeros((size, len(values)))
    cluster = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * scale:
            cluster = i
        # Equal values get slightly different shifts, so that no system is exactly singular.
        shifted = matrix - (value + (1 + i - cluster) * 4 * _EPS * scale) * np.eye(size)
        vector = rng.standard_normal(size)
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector /= np.linalg.norm(vector)
                vector -= out[:, cluster:i] @ (out[:, cluster:i].T @ vector)
        out[:, i] = vector / np.linalg.norm(vector)
    return out


def principal_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    Directions without variance, up to rounding, are left out.
    """
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, min(count, len(diagonal)))
    values = values[values > len(diagonal) * 8 * _EPS * max(values[0], 0)]
    vectors = eigenvectors(diagonal, beside, values) if len(values) else np.zeros((len(diagonal), 0))
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[k + 1 :] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1 :])
    return values, vectors


def _whole_or_null(numbers: np.ndarray) -> pa.Array:
    return pa.array([int(v) if v < 1 << 63 else None for v in numbers], pa.int64())


def _projected_batches(
    batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, projection: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _matrix(batch)
        apart = n * x - sums
        if float(np.abs(apart).max()) ** 2 * len(sums) >= 1 << 62:
            apart = apart.astype(object)
        white = (apart / n).astype(np.float64) @ projection
        ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), _whole_or_null((apart * apart).sum(axis=1)), pa.ListArray.from_arrays(ends, pa.array(white.ravel()))],
            names=["key", "deviation", "white"],
        )


def whiten(vectors: DataFrame, key: str, x: Column, components: int = 16) -> DataFrame:
    """One row for each vector and component: its whitened coordinate and what it was fitted on.

    ``x`` gives a row's vector of whole numbers; rows where it is null are left out, and so are
    those whose length is not the most frequent one among distinct vectors (of equally frequent ones,
    the greatest).  Repeated rows and null keys come back as they are.  Components without
    variance have no rows, so an empty table, a single distinct vector or empty vectors give none.

    Columns: ``key`` under its own name, ``component`` (1 has the largest variance), ``n``
    (distinct vectors), ``deviation`` (squared distance from the mean, times ``n`` squared; null
    beyond 64 bits), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from the identity).
    """
    usable = vectors.select(F.col(key).alias("key"), x.alias("x")).where(F.size("x") > 0)
    spark = vectors.sparkSession
    fit = stored_once(usable.select("x").distinct(), "distinct_vectors")
    lengths = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 1
    alike = F.size("x") == length
    fit = fit.where(alike)
    totals = fit.mapInArrow(_sum_batches, "n long, place long, total long")
    totals = totals.groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect()
    n, sums = (totals[0]["n"], np.array([r["total"] for r in totals])) if totals else (1, np.zeros(length, dtype=np.int64))
    spread = covariance(fit, n, sums) if totals else np.zeros((length, length))
    values, axes = principal_components(spread, components)
    schema = f"{key} {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not len(values):
        return spark.createDataFrame([], schema)
    projection = axes / np.sqrt(values)
    error = float(np.abs(covariance(fit, n, sums, projection) - np.eye(len(values))).max())
    shares = F.array(*[F.lit(float(v)) for v in values / np.trace(spread)])
    white = usable.where(alike).mapInArrow(
        partial(_projected_batches, n=n, sums=sums, projection=projection),
        f"key {vectors.schema[key].dataType.simpleString()}, deviation long, white array<double>",
    )
    return white.select("key", "deviation", F.posexplode("white").alias("place", "whitened")).select(
        F.col("key").alias(key),
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
