"""Whitened embeddings: principal components of unit variance, fitted on vectors with their multiplicity.

Equal vectors are grouped first.  The covariance is then a sum over distinct vectors,
each weighted with its number of rows: every task centres its vectors and multiplies
them as one matrix, and only these small products are added up.  Each distinct vector
is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import stored

MAX_COMPONENTS = 32
SCALE = 64
OFFSET = 1_000_000
LARGEST = 1 << 40  # scaled entries are held within this, so that sums fit a long
NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """A fitted transformation: rows fitted on, sums per dimension, components as columns, their variances."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable(vector: Column) -> Column:
    """True for vectors with only finite entries; NULL, NaN and infinite entries make one unusable."""
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def to_grid(vector: Column) -> Column:
    """Entries as whole numbers, floor(64 c) + 1,000,000, so that equal vectors group exactly."""
    return F.transform(vector, lambda c: F.floor(
        F.least(F.greatest(c.cast("double") * SCALE, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))) + OFFSET)


def distinct_vectors(rows: DataFrame, weighted: bool = True) -> DataFrame:
    """(key, x, weight): every vector of ``rows`` (key, x) once, weighted with its rows or with one."""
    return rows.groupBy("key", "x").agg((F.count(F.lit(1)) if weighted else F.lit(1)).cast("long").alias("weight"))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _gram(vectors: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Weighted covariance of an array column around ``mean``: one matrix product per batch, one result per task."""
    size = len(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch.column(0)) - mean
                total += centred.T @ (centred * batch.column(1).to_numpy()[:, None])
        yield pa.RecordBatch.from_pydict({"place": np.arange(size * size), "value": total.ravel()})

    parts = vectors.select(column, "weight").mapInArrow(multiply, "place long, value double")
    cells = parts.groupBy("place").agg(F.sum("value").alias("value")).collect()  # as many as dimensions squared
    covariance = np.zeros(size * size)
    for cell in cells:
        covariance[cell.place] = cell.value / n
    return covariance.reshape(size, size)


def fit(vectors: DataFrame, max_components: int = MAX_COMPONENTS) -> Whitening | None:
    """Components of the weighted covariance of ``vectors`` (x, weight), largest variance first; None without rows."""
    sums = vectors.select(F.posexplode("x").alias("place", "entry"), "weight").groupBy("place").agg(
        F.sum(F.col("entry") * F.col("weight")).alias("total"), F.sum("weight").alias("n")).orderBy("place").collect()
    if not sums:
        return None
    n, totals = sums[0].n, np.array([r.total for r in sums], np.int64)
    covariance = _gram(vectors, "x", totals / n, n)
    variances, components = np.linalg.eigh((covariance + covariance.T) / 2)
    return Whitening(n, totals, components[:, ::-1][:, :max_components], variances[::-1][:max_components], float(np.trace(covariance)))


def transform(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vectors`` (key, x, weight) as (key, weight, deviation, whitened).

    ``deviation`` is the exact sum of (n x - sums)^2, NULL beyond a long.  Components without
    variance have the whitened value 0.
    """
    n, sums, mean = fitted.n, fitted.sums, fitted.sums / fitted.n
    flat = fitted.variances <= NO_VARIANCE * max(fitted.total_variance, NO_VARIANCE)
    scaled = np.where(flat, 0, fitted.components / np.sqrt(np.where(flat, 1, fitted.variances)))

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            away = x * n - sums
            large = (away.astype(float) ** 2).sum(axis=1) > 2.0 ** 62
            exact = [sum(int(a) ** 2 for a in row) if is_large else int(square)
                     for row, is_large, square in zip(away, large, (away ** 2).sum(axis=1))]
            whitened = (x - mean) @ scaled
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array([d if d < 1 << 63 else None for d in exact], pa.int64()),
                pa.array(list(whitened), pa.list_(pa.float64()))], names=["key", "weight", "deviation", "whitened"])

    return vectors.select("key", "x", "weight").mapInArrow(
        whiten, "key binary, weight long, deviation long, whitened array<double>")


def whiten_embeddings(vectors: DataFrame, max_components: int = MAX_COMPONENTS, weighted: bool = True) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) per usable row and component.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length.  Rows with an unusable vector
    are left out; repeated rows each come back; an empty table gives no rows.  ``explained`` is the
    component's share of the variance, and ``identity_error`` the largest difference between the
    covariance of the whitened vectors and the identity, over components that have variance.
    """
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", to_grid(F.col("embedding")).alias("x"))
    rows = rows.select("vec_id", F.unhex(F.md5(F.array_join("x", ",").cast("binary"))).alias("key"), "x")
    distinct = stored(distinct_vectors(rows, weighted), "distinct-vectors")
    fitted = fit(distinct, max_components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                                        "whitened double, explained double, identity_error double")
    whitened = stored(transform(distinct, fitted), "whitened-vectors")
    varied = fitted.variances > NO_VARIANCE * max(fitted.total_variance, NO_VARIANCE)
    covariance = _gram(whitened, "whitened", np.zeros(len(varied)), fitted.n)
    error = float(np.abs(covariance - np.diag(varied.astype(float))).max())
    shares = F.array(*[F.lit(float(v / fitted.total_variance) if fitted.total_variance else 0.0) for v in fitted.variances])
    joined = rows.select("vec_id", "key").join(whitened, "key")
    return joined.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
