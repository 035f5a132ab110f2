"""Whitening of embeddings by covariances recovered from sums of two dimensions.

For every dimension and every sum of two dimensions, Spark adds up the
squares of the centred values. The variance of a sum exceeds the variances of
its parts by twice their covariance, so differences of these totals give all
covariances. The values are integers and every total is exact; only the
finished matrix, whose size depends on the dimensions alone, is turned into
floating point numbers and decomposed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.llm.tables import read

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 32
#: Eigenvalues below this share of the largest are rounding noise; their components have no variance.
NOISE = 1e-12


def as_integers(vector: Column, scale: int, offset: int = 0) -> Column:
    """floor(scale * c) + offset of every entry; null for a vector without entries or with one that is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    integers = F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))).cast("long") + F.lit(offset))
    return F.when((F.size(vector) > 0) & finite, integers)


def rows_of(lists: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of an array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


class Moments(NamedTuple):
    """Number of vectors, and the exact sum of each dimension."""

    n: int
    sums: list[int]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the whole part of the mean; Python integers if squares could overflow."""
        y = x - np.array([s // self.n for s in self.sums])
        peak = int(np.abs(y).max(initial=0))
        return y if 4 * peak * peak * max(y.shape) < 1 << 63 else y.astype(object)

    def rests(self) -> list[int]:
        """What the whole parts leave of n times each mean."""
        return [s % self.n for s in self.sums]

    def deviations(self, y: np.ndarray) -> list[int]:
        """Exact sum of (n * x - sum)^2 over the dimensions, for each row of centred values."""
        n, rests = self.n, np.array(self.rests())
        fits = int(np.abs(y).max(initial=0)) * n * y.shape[1] < 1 << 63
        cross = (y if fits else y.astype(object)) @ (rests if fits else rests.astype(object))
        fixed = sum(r * r for r in self.rests())
        return [n * n * a - 2 * n * b + fixed for a, b in zip((y * y).sum(1).tolist(), cross.tolist())]


class Whitening(NamedTuple):
    """A fitted whitening: ``axes`` has a unit eigenvector per column, by falling ``variances``."""

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def moments(vectors: DataFrame) -> Moments | None:
    """Count and sums of the integer vectors in column ``x``; None if there are none."""
    each = vectors.select(F.posexplode("x").alias("dimension", "value"))
    sums = each.groupBy("dimension").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("s"))
    rows = sorted(sums.collect())  # one row per dimension
    if len({r.n for r in rows}) > 1:
        raise ValueError("vectors of different lengths cannot be whitened together")
    return Moments(rows[0].n, [int(r.s) for r in rows]) if rows else None


def squared_sums(vectors: DataFrame, known: Moments) -> dict[tuple[int, int], int]:
    """Exact sum of squares of each centred dimension (i, i) and each sum of two (i, j)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d = len(known.sums)
        totals = np.zeros((d, d), object)
        for batch in batches:
            if batch.num_rows:
                y = known.centred(rows_of(batch.column(0)))
                for i in range(d):
                    pairs = y[:, i:] + y[:, i : i + 1]
                    pairs[:, 0] = y[:, i]
                    totals[i, i:] += (pairs * pairs).sum(0).astype(object)
        i, j = np.triu_indices(d)
        squares = pa.array(totals[i, j].tolist(), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), squares], ["i", "j", "squares"])

    parts = vectors.select("x").mapInArrow(run, "i long, j long, squares decimal(38,0)")
    return {(r.i, r.j): int(r.s) for r in parts.groupBy("i", "j").agg(F.sum("squares").alias("s")).collect()}


def covariances(known: Moments, squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix, divisor n.

    The fraction r/n that the whole part of a mean leaves out shifts all
    values alike, and takes r * r / n off their sum of squares.
    """
    n, rest = known.n, known.rests()

    def spread(i: int, j: int) -> int:
        r = rest[i] if i == j else rest[i] + rest[j]
        return n * squares[i, j] - r * r  # n * n times the variance

    d = len(rest)
    v = np.empty((d, d))
    for i in range(d):
        v[i, i] = spread(i, i) / (n * n)
        for j in range(i + 1, d):
            v[i, j] = v[j, i] = (spread(i, j) - spread(i, i) - spread(j, j)) / (2 * n * n)
    return v


def fit(vectors: DataFrame) -> Whitening | None:
    """Whitening fitted to all integer vectors in column ``x``; None if there are none."""
    known = moments(vectors)
    if known is None:
        return None
    v = covariances(known, squared_sums(vectors, known))
    values, axes = np.linalg.eigh(v)
    values, axes = np.maximum(values[::-1], 0), axes[:, ::-1]
    return Whitening(known, axes, values, values / (np.trace(v) or 1))


def whiten(vectors: DataFrame, model: Whitening, components: int = COMPONENTS) -> DataFrame:
    """Adds ``deviation`` and ``whitened`` to rows with a vector ``x``, which goes.

    ``deviation`` is the exact sum of (n * x - sum)^2 over the dimensions;
    ``whitened`` has the first components, null where there is no variance.
    """
    shift = np.array(model.moments.rests()) / model.moments.n
    live = model.variances[:components] > NOISE * model.variances[0]
    scale = np.where(live, 1 / np.sqrt(np.where(live, model.variances[:components], 1)), np.nan)
    axes = model.axes[:, :components] * scale

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            y = model.moments.centred(rows_of(batch.column("x")))
            deviation = pa.array(model.moments.deviations(y), pa.decimal128(38, 0))
            z = (y.astype(float) - shift) @ axes
            flat = pa.array(z.ravel(), from_pandas=True)
            offsets = np.arange(0, z.size + 1, z.shape[1], dtype=np.int32)
            kept = [c for c in batch.schema.names if c != "x"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], deviation, pa.ListArray.from_arrays(offsets, flat)],
                [*kept, "deviation", "whitened"],
            )

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema if f.name != "x"]
    return vectors.mapInArrow(run, ", ".join([*schema, "deviation decimal(38,0)", "whitened array<double>"]))


def identity_error(whitened: DataFrame, n: int) -> float | None:
    """Largest distance of the covariances of column ``whitened`` from the identity matrix; components without variance are left out."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                z = rows_of(batch.column(0))
                total = total + z.T @ z
        if np.ndim(total):
            i, j = np.indices(total.shape)
            columns = [pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["i", "j", "products"])

    products = whitened.select("whitened").mapInArrow(run, "i long, j long, products double")
    products = products.where(~F.isnan("products")).groupBy("i", "j").agg(F.sum("products").alias("s"))
    same = F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0)
    return products.agg(F.max(F.abs(F.col("s") / F.lit(n) - same))).first()[0]


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per usable vector and component, with how exact the whitening is.

    Vectors that are null or empty, or hold a null or non-finite entry, are
    left out. Repeated vectors count each time. ``whitened`` is null for a component without
    variance; a table without usable vectors gives no rows.
    """
    rows = read(spark, sf_dir, "embeddings")
    vectors = rows.select("vec_id", as_integers(F.col("embedding"), SCALE, OFFSET).alias("x")).where("x IS NOT NULL")
    model = fit(vectors)
    if model is None:
        return spark.createDataFrame(
            [],
            "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double",
        )
    white = whiten(vectors, model)
    error = identity_error(white, model.moments.n)
    explained = F.array(*[F.lit(float(e)) for e in model.explained[:COMPONENTS]])
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.moments.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
