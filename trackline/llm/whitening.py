"""Whitening of embeddings from exact, bit-sliced scatter sums.

Vectors are read as integers on a fixed grid, so their sums and cross-products can be exact at
any number of rows. In every task the values of a dimension, shifted to start at zero, are cut
into bit planes that are packed across rows into 64-bit words. The cross-product of two
dimensions is then the sum over pairs of their planes of ``2**(a + b)`` times the number of rows
that have both bits, which an AND and a bit count give for 64 rows at once. Spark adds up the
tasks' sums, and they are centred as integers, so nothing cancels when they become a covariance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackline.operators.joins import store

# An entry c is read as the whole number floor(GRID * c) + ORIGIN.
GRID, ORIGIN = 64, 1_000_000
COMPONENTS = 16
_LONG_MAX = (1 << 63) - 1
# Sums of products travel in parts of this many bits, which fit a long in every task.
_PART_BITS = 60
_MAX_DECIMAL = 10**38


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` distinct vectors with per-dimension ``sums``: unit eigenvectors (columns) and their eigenvalues."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    trace: float

    def scales(self) -> np.ndarray:
        """Square roots of the eigenvalues; NaN where a component has no variance beyond rounding."""
        floor = len(self.sums) * np.finfo(float).eps * self.values.max(initial=0.0)
        return np.sqrt(np.where(self.values > floor, self.values, np.nan))


def on_grid(entry: Column) -> Column:
    """The whole number that an entry is read as; beyond the range of a long, the nearest long."""
    return F.least(F.floor(entry.cast("double") * GRID), F.lit(_LONG_MAX - ORIGIN)) + ORIGIN


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """``embeddings`` (vec_id, embedding) as (vec_id, x: array of longs).

    Rows go whose vector is NULL or empty, or holds a NULL, NaN or infinite entry. So do vectors
    of another length than most have (of equally common lengths, the longest counts).
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    vectors = embeddings.select("vec_id", "embedding").where(usable & (F.size("embedding") > 0))
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    return vectors.where(F.size("embedding") == length).select("vec_id", F.transform("embedding", on_grid).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` for a matrix of 64-bit integers, in exact (Python) integers."""
    rows, dims = x.shape
    low = x.min(axis=0)
    shifted = (x - low).view(np.uint64)  # the difference of two longs fits 64 bits without a sign
    planes, owners, places = [], [], []
    for dim in range(dims):
        values = np.zeros(-(-rows // 64) * 64, np.uint64)
        values[:rows] = shifted[:, dim]
        for place in range(max(1, int(values.max()).bit_length())):
            planes.append(np.packbits(((values >> np.uint64(place)) & np.uint64(1)).astype(bool)).view(np.uint64))
            owners.append(dim)
            places.append(place)
    sliced = np.stack(planes)
    both = np.stack([np.bitwise_count(sliced & plane).sum(axis=1, dtype=np.int64) for plane in sliced])
    fits = 2 * max(places) + 2 + int(rows).bit_length() < 63
    weights = np.array([1 << place for place in places], dtype=np.int64 if fits else object)
    starts = np.searchsorted(owners, np.arange(dims))
    products = np.add.reduceat(both * weights, starts, axis=1)
    products = np.add.reduceat(products * weights[:, None], starts, axis=0).astype(object)
    sums = np.add.reduceat(np.diagonal(both) * weights, starts).astype(object)
    low = low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _scatter(vectors: DataFrame) -> np.ndarray:
    """Exact sums over all ``vectors`` (x) of the products of every two dimensions.

    A last dimension that is always 1 adds the sums of the dimensions and the number of rows.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                products = exact_products(np.column_stack([x, np.ones(len(x), np.int64)]))
                total = products if total is None else total + products
        if total is not None:
            i, j = np.triu_indices(len(total))
            values, mask = total[i, j].tolist(), (1 << _PART_BITS) - 1
            parts = [[v & mask for v in values], [v >> _PART_BITS & mask for v in values], [v >> 2 * _PART_BITS for v in values]]
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *(pa.array(p, pa.int64()) for p in parts)], names=["i", "j", "p0", "p1", "p2"])

    sums = [F.sum(F.col(f"p{k}").cast("decimal(20,0)")).cast("decimal(38,0)").alias(f"p{k}") for k in range(3)]
    rows = vectors.select("x").mapInArrow(multiply, "i int, j int, p0 long, p1 long, p2 long").groupBy("i", "j").agg(*sums).collect()
    size = max((r["j"] for r in rows), default=-1) + 1
    scatter = np.zeros((size, size), dtype=object)
    for r in rows:
        scatter[r["i"], r["j"]] = scatter[r["j"], r["i"]] = sum(int(r[f"p{k}"]) << k * _PART_BITS for k in range(3))
    return scatter


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Principal components of ``vectors`` (x), by falling eigenvalue; None without rows.

    The covariance is exact until its entries become doubles. Of the two unit eigenvectors of a
    component, the one whose largest entry is positive is taken.
    """
    scatter = _scatter(vectors)
    if not len(scatter):
        return None
    n, sums = int(scatter[-1, -1]), scatter[:-1, -1]
    centred = n * scatter[:-1, :-1] - np.outer(sums, sums)
    covariance = np.array([[entry / (n * n) for entry in row] for row in centred.tolist()], dtype=float)
    values, basis = np.linalg.eigh(covariance)
    values, basis = values[::-1][:components], basis[:, ::-1][:, :components]
    basis = basis * np.sign(basis[np.abs(basis).argmax(axis=0), np.arange(basis.shape[1])])
    return Whitening(n, [int(s) for s in sums], basis, values, float(np.trace(covariance)))


def _around_mean(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray, list[int], np.ndarray]:
    """``x`` as whole distances from whole numbers near the mean, and what is left: n * (x - pivot) - rest = n * x - sums."""
    pivot = np.array([s // model.n for s in model.sums], dtype=np.int64)
    rest = [s % model.n for s in model.sums]
    return x - pivot, np.array([r / model.n for r in rest]), rest, pivot


def _whiten(x: np.ndarray, model: Whitening) -> np.ndarray:
    steps, rest, _, _ = _around_mean(x, model)
    return (steps - rest) @ model.vectors / model.scales()


def _deviations(x: np.ndarray, model: Whitening) -> list[int]:
    """Per row, the exact sum over dimensions of ``(n * x - sums)**2``."""
    steps, _, rest, _ = _around_mean(x, model)
    wide = max(int(np.abs(steps).max(initial=0)), 1) * max(*rest, int(np.abs(steps).max(initial=0)), 1) * len(rest) >= 1 << 62
    steps, rest_array = (steps.astype(object), np.array(rest, dtype=object)) if wide else (steps, np.array(rest, dtype=np.int64))
    squares, crossed, n = (steps * steps).sum(axis=1).tolist(), (steps * rest_array).sum(axis=1).tolist(), model.n
    constant = sum(r * r for r in rest)
    return [n * n * a - 2 * n * b + constant for a, b in zip(squares, crossed)]


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened ``vectors``' covariance minus the identity, over components with variance."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                z = _whiten(_matrix(batch.column("x")), model)
                means = z.mean(axis=0)
                around = (z - means).T @ (z - means)
                i, j = np.triu_indices(len(means))
                columns = [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(np.full(len(i), len(z)), pa.int64()), *map(pa.array, (means[i], means[j], around[i, j]))]
                yield pa.RecordBatch.from_arrays(columns, names=["i", "j", "n", "mean_i", "mean_j", "around"])

    parts = vectors.select("x").mapInArrow(spread, "i int, j int, n long, mean_i double, mean_j double, around double")
    n = F.sum("n")
    covariance = F.sum(F.col("around") + F.col("n") * F.col("mean_i") * F.col("mean_j")) / n - F.sum(F.col("n") * F.col("mean_i")) / n * (F.sum(F.col("n") * F.col("mean_j")) / n)
    found = parts.groupBy("i", "j").agg(covariance.alias("covariance")).where(~F.isnan("covariance"))
    return found.agg(F.max(F.abs(F.col("covariance") - (F.col("i") == F.col("j")).cast("int")))).first()[0]


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of ``embeddings`` (vec_id, embedding), one row per vector and component.

    The components are fitted on every distinct grid vector once, so copies carry no extra
    weight. Columns: vec_id, component (from 1), n (distinct vectors), deviation (exact sum over
    dimensions of ``(n * x - sums)**2``; NULL beyond 38 digits), whitened, explained (share of
    the total variance), identity_error (the same in every row).

    ``grid_vectors`` tells which rows go. Repeated rows each give their rows. A component
    without variance has NULL as ``whitened``; where nothing varies, ``explained`` is NULL too.
    Further columns are ignored, and an empty table gives an empty result.
    """
    vectors = grid_vectors(embeddings)
    schema = f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double"
    distinct = store(vectors.select("x").distinct(), "distinct-vectors").frame
    model = fit_whitening(distinct, components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], f"{schema}, identity_error double")
    numbers = np.arange(1, len(model.values) + 1, dtype=np.int32)
    explained = model.values / model.trace if model.trace else np.full(len(numbers), np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                deviations = pa.array([Decimal(d) if d < _MAX_DECIMAL else None for d in _deviations(x, model)], pa.decimal128(38, 0))
                rows = np.repeat(np.arange(len(x)), len(numbers))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(rows)), pa.array(np.tile(numbers, len(x))), pa.array(np.full(len(rows), model.n)), deviations.take(pa.array(rows)),
                     pa.array(_whiten(x, model).ravel(), from_pandas=True), pa.array(np.tile(explained, len(x)), from_pandas=True)],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained"],
                )

    return vectors.mapInArrow(project, schema).withColumn("identity_error", F.lit(identity_error(distinct, model)).cast("double"))
