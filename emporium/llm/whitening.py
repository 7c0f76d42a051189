"""Whitening of embeddings: uncorrelated components of equal variance.

Equal vectors are grouped first.  The covariance is fitted on the distinct vectors, each
weighted by its number of copies or by one, each distinct vector is whitened once, and a join
brings the result back to all rows.  Tasks add up weighted products of centred vectors; only
these sums, a matrix as wide as the vectors, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import stored

#: Entries of this size and beyond can't be told apart as doubles.
LARGEST = 1 << 52
#: Components with a smaller share of all variance are rounding errors.
NOISE = 1e-12


def on_grid(entries: str, steps: int, offset: int = 0):
    """A vector column as whole numbers, ``steps`` to a unit; null if an entry is null, not finite or too large."""
    entry = lambda c: F.floor(steps * c.cast("double")) + offset
    fits = lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST // (2 * steps), F.lit(False))
    return F.when(F.forall(entries, fits), F.transform(entries, entry))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(vectors: DataFrame, width: int, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The matrix that ``sums(vectors, weights)`` gives for all rows together; tasks add it up row by row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = sums(_matrix(batch.column(0), width), batch.column(1).to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())],
                                             names=["i", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                row = row.values.to_numpy()
                total[i] = total[i] + row if i in total else row
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tolist() for x in total.values()])],
                                             names=["i", "sums"])

    kind = "bigint" if sums is _weighted_sum else "double"
    rows = (vectors.mapInArrow(add, f"i int, sums array<{kind}>").repartition("i")
            .mapInArrow(merge, f"i int, sums array<{kind}>"))
    return np.array([r["sums"] for r in sorted(rows.collect())])  # a row for each dimension at most


def _weighted_sum(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights[None] @ vectors


def _covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    def products(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = rows - mean
        return (centred * weights[:, None]).T @ centred

    return _summed(vectors, len(mean), products) / n


def _deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """``sum((n * x - sums) ** 2)`` of each vector without rounding."""
    reach = max(abs(int(f(vectors))) for f in (np.min, np.max)) * n + int(np.abs(sums).max())
    if len(sums) * reach ** 2 >= 1 << 63:  # beyond 64 bits, count in Python's whole numbers
        vectors, n, sums = vectors.astype(object), int(n), sums.astype(object)
        return pa.array([int(x) for x in ((n * vectors - sums) ** 2).sum(axis=1)], pa.decimal128(38, 0))
    return pa.array(((n * vectors - sums) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))


def whiten(rows: DataFrame, vector: str = "vector", row_id: str = "vec_id", most: int = 32, weigh_copies: bool = True
           ) -> DataFrame:
    """The first components of each vector after whitening, a row for each component.

    ``vector`` holds whole numbers (see :func:`on_grid`).  Components are numbered from 1 by
    falling variance, and there are at most ``most``; those without variance are left out, so
    equal vectors, or a single one, give no rows.  With ``weigh_copies`` each row counts in the
    fit, otherwise each distinct vector.

    Returns ``row_id, component``; ``n``, the number of vectors in the fit; ``deviation``, the
    exact sum of ``(n * x - sum of x) ** 2`` over all dimensions; ``whitened``; ``explained``, the
    component's share of all variance; and ``identity_error``, the largest difference between
    the measured covariance of the whitened vectors and the identity.

    Null and empty vectors are left out, as are vectors that don't have the length that most
    have.  Null and repeated ids are kept, a set of components for each row.  Other columns
    are ignored.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(row_id).alias("id"), F.col(vector).cast("array<bigint>").alias("x")).where(F.size("x") > 0)
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = usual["width"] if usual else 1
    rows = rows.where(F.size("x") == width)
    digest = F.unhex(F.sha2(F.array_join("x", " "), 256)).alias("digest")
    distinct = stored(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    fit = distinct.select("x", F.col("copies") if weigh_copies else F.lit(1).cast("bigint").alias("copies"))

    n = fit.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    sums = _summed(fit, width, _weighted_sum)[0] if n else np.zeros(width, np.int64)
    mean = sums / max(n, 1)
    covariance = _covariance(fit, mean, n) if n else np.zeros((width, width))
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    kept = values > NOISE * max(np.trace(covariance), NOISE)
    values, to_white = values[kept], vectors[:, kept] / np.sqrt(values[kept])
    n_kept = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), width)
            white = (x - mean) @ to_white
            bounds = pa.array(np.arange(len(x) + 1) * n_kept, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), _deviations(x, n, sums) if len(x) else pa.array([], pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(bounds, pa.array(white.ravel()))], names=["x", "copies", "deviation", "whitened"])

    white = stored(fit.mapInArrow(project, "x array<bigint>, copies bigint, deviation decimal(38,0), whitened array<double>")
                   .select(digest, "copies", "deviation", "whitened"), "whitened-vectors")
    error = 0.0
    if n_kept:
        measured = _covariance(white.select("whitened", "copies"), np.zeros(n_kept), n)
        error = float(np.abs(measured - np.eye(n_kept)).max())
    shares = spark.createDataFrame([(i, float(v / np.trace(covariance))) for i, v in enumerate(values)],
                                   "place int, explained double")
    return (rows.select("id", digest).join(white, "digest")
            .select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .join(F.broadcast(shares), "place")  # a row for each component
            .select(F.col("id").alias(row_id), (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"),
                    "deviation", "whitened", "explained", F.lit(error).alias("identity_error")))
