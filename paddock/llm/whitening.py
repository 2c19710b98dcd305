"""Whitening of embeddings on the strongest directions of their covariance.

Entries are first brought to whole numbers (``floor(256 * c)``), so equal vectors are
exactly equal and sums are exact.  Means and covariance are taken over the distinct
vectors by Spark; only ``dimensions²`` numbers reach the driver, however many rows there
are.  There the covariance is taken apart by spectral divide and conquer: the orthogonal
polar factor of the covariance less a shift is +1 on the directions of greater variance
and -1 on the others, which gives projectors on both, and each part is split again until
single directions are left.  The projection on the strongest ones is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import spark_type, stored, table

#: Whole steps that an entry of 1.0 is divided into.
STEPS = 256

COMPONENTS = 4

EPS = np.finfo(float).eps

WHITENED = pa.struct([("deviation", pa.int64()), ("values", pa.list_(pa.float64()))])


class Whitening(NamedTuple):
    """What whitening needs; its size depends on the number of dimensions alone."""

    vectors: int  # distinct vectors that it was learnt from
    sums: list[int]  # exact sum of their entries for each dimension
    projection: np.ndarray  # a column for each component, divided by its deviation
    shares: list[float]  # each component's share of the whole variance


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by the dynamically weighted Halley iteration."""
    size = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), EPS / 8
    for _ in range(12):
        ratio = (4 * (1 - low**2) / low**4) ** (1 / 3)
        root = math.sqrt(1 + ratio)
        a = root + math.sqrt(8 - 4 * ratio + 8 * (2 - low**2) / (low**2 * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * x, np.eye(size)]))
        following = b / c * x + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        following = (following + following.T) / 2
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
        moved, x = np.linalg.norm(following - x), following
        if moved < 1e-12 * size:
            break
    return x


def split_directions(part: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the directions above and below a shift; None if all variances are equal but for ``least``."""
    size = len(part)
    centre = np.trace(part) / size
    spread = np.linalg.norm(part - centre * np.eye(size))
    if spread <= least:
        return None
    # The mean always lies between the variances. Another shift helps if it hits one of them.
    for off in (0.0, 0.11, -0.13, 0.29, -0.31):
        sign = polar_factor(part - (centre + off * spread / size) * np.eye(size))
        above = (sign + np.eye(size)) / 2
        many = round(np.trace(above))
        if 0 < many < size and np.linalg.norm(above @ above - above) < 1e-10 * size:
            start = np.linalg.qr(above @ np.random.default_rng(size).standard_normal((size, many)))[0]
            basis = np.linalg.qr(above @ start, mode="complete")[0]
            return basis[:, :many], basis[:, many:]
    return None


def directions(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances in falling order, and their unit directions as columns."""
    size = len(covariance)
    least = size * EPS * np.linalg.norm(covariance)
    found, open_parts = [], [np.eye(size)]
    while open_parts:
        basis = open_parts.pop()
        part = basis.T @ covariance @ basis
        halves = split_directions((part + part.T) / 2, least) if len(part) > 1 else None
        if halves:
            open_parts.extend(basis @ half for half in halves)
        else:
            found.extend(zip(np.diag(part).tolist(), basis.T, strict=True))
    found.sort(key=lambda pair: -pair[0])
    vectors = np.array([v / np.linalg.norm(v) * (1 if v[np.abs(v).argmax()] > 0 else -1) for _, v in found])
    return np.array([variance for variance, _ in found]), vectors.T


def is_whole(vector: Column) -> Column:
    """Whether a vector is there and has finite entries only."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))), F.lit(False))


def whole_steps(vector: Column, size: int) -> Column:
    """The entries as whole numbers of steps; a vector shorter than ``size`` goes on with zeros."""
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("bigint"))
    return F.concat(steps, F.array_repeat(F.lit(0).cast("bigint"), F.lit(size) - F.size(vector)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sums(fit: DataFrame, size: int) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many, high, low = 0, np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            x = _matrix(batch.column(0), size)
            many, high, low = many + len(x), high + (x >> 32).sum(axis=0), low + (x & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"place": range(size), "many": [many] * size, "high": high, "low": low})

    parts = fit.mapInArrow(add, "place bigint, many bigint, high bigint, low bigint")
    rows = parts.groupBy("place").agg(*(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("many", "high", "low")))
    found = sorted(rows.collect())
    return int(found[0].many), [(int(r.high) << 32) + int(r.low) for r in found]


def _covariance(fit: DataFrame, many: int, sums: list[int]) -> np.ndarray:
    size, mean = len(sums), np.array([s / many for s in sums])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch.column(0), size) - mean
            products += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"i": range(size), "products": products.tolist()})

    rows = fit.mapInArrow(multiply, "i bigint, products array<double>").select("i", F.posexplode("products").alias("j", "part"))
    out = np.zeros((size, size))
    for i, j, total in rows.groupBy("i", "j").agg(F.sum("part")).collect():
        out[i, j] = total / many
    return (out + out.T) / 2


def learn_whitening(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> tuple[Whitening, float]:
    """The whitening of ``rows``, and the largest error of the whitened covariance.

    Every distinct vector counts once.  Vectors that are null or hold a null or
    non-finite entry don't count.  Directions without variance can't be whitened; their
    column of the projection is NaN and they don't count for the error.
    """
    usable = rows.where(is_whole(F.col(vector)))
    size = usable.agg(F.max(F.size(vector))).first()[0] or 0
    if not size:
        return Whitening(0, [], np.zeros((0, 0)), []), 0.0
    fit = stored(usable.select(whole_steps(F.col(vector), size).alias("x")).distinct(), "distinct-vectors")
    many, sums = _sums(fit, size)
    covariance = _covariance(fit, many, sums)
    variances, vectors = directions(covariance)
    whole = float(np.trace(covariance))
    variances, vectors = variances[:components], vectors[:, :components]
    deviations = np.where(variances > size * EPS * whole, np.sqrt(np.maximum(variances, 0)), np.nan)
    found = Whitening(many, sums, vectors / deviations, [float(e) / whole if whole > 0 else 0.0 for e in variances])
    kept = [i for i, d in enumerate(deviations) if d > 0]
    if not kept:
        return found, 0.0
    values = fit.select(_project(found)(F.col("x"))["values"].alias("w"))
    pairs = [(i, j) for i in kept for j in kept if i <= j]
    measured = values.agg(*(F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs)).first()
    return found, max(abs(value - (i == j)) for value, (i, j) in zip(measured, pairs, strict=True))


def squared_deviations(x: np.ndarray, many: int, sums: list[int]) -> list[int | None]:
    """Exact sums of ``(many * x - sums)²`` over each row of ``x``; None where 64 bits don't hold one."""
    greatest = many * max(abs(int(x.max())), abs(int(x.min()))) + max(map(abs, sums))
    if len(sums) * greatest**2 < 2**63:
        return ((many * x - np.array(sums)) ** 2).sum(axis=1).tolist()
    totals = ((many * x.astype(object) - np.array(sums, dtype=object)) ** 2).sum(axis=1)
    return [t if t < 2**63 else None for t in totals]


def _project(whitening: Whitening):
    size, mean = len(whitening.sums), np.array([s / whitening.vectors for s in whitening.sums])

    @F.arrow_udf(spark_type(WHITENED))
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            there = batch.is_valid().to_numpy(zero_copy_only=False)
            x = _matrix(batch.drop_null(), size)
            values = np.full((len(batch), whitening.projection.shape[1]), np.nan)
            values[there] = (x - mean) @ whitening.projection
            deviations = np.full(len(batch), None, dtype=object)
            deviations[there] = squared_deviations(x, whitening.vectors, whitening.sums) if len(x) else []
            ends = np.arange(len(batch) + 1, dtype=np.int32) * values.shape[1]
            parts = [pa.array(deviations, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(values.ravel(), from_pandas=True))]
            yield pa.StructArray.from_arrays(parts, fields=list(WHITENED), mask=pa.array(~there))

    return run


def whiten(rows: DataFrame, whitening: Whitening, vector: str = "embedding", name: str = "whitened") -> DataFrame:
    """``rows`` with the whitened values of their vectors in a new column ``name``.

    It replaces a column of that name and holds ``values``, one for each component (null
    for one without variance), and ``deviation``, the exact squared distance of
    ``vectors * x`` from the sums.  It is null for vectors that are null, hold a null or
    non-finite entry, or have more entries than the whitening was learnt from.
    """
    size = len(whitening.sums)
    if not size:
        return rows.withColumn(name, F.lit(None).cast(spark_type(WHITENED)))
    usable = is_whole(F.col(vector)) & (F.size(vector) <= size)
    return rows.withColumn(name, _project(whitening)(F.when(usable, whole_steps(F.col(vector), size))))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable embedding on the four strongest components, one row for each component."""
    rows = table(spark, base_dir, "embeddings").select("vec_id", "embedding").where(is_whole(F.col("embedding")))
    whitening, error = learn_whitening(rows)
    shares = F.array(*map(F.lit, whitening.shares)).cast("array<double>")
    found = whiten(rows, whitening).select("vec_id", "whitened.deviation", F.posexplode("whitened.values").alias("place", "value"))
    return found.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(whitening.vectors).cast("bigint").alias("n"),
                        "deviation", F.col("value").alias("whitened"), shares[F.col("place")].alias("explained"),
                        F.lit(error).alias("identity_error"))
