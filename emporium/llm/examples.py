"""Bounded samples of labelled rows and sums over rows, shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample(examples: DataFrame, most: int, kind: str, seed: int = 0) -> DataFrame:
    """``text``, ``label`` (cast to ``kind``) and ``place`` of at most ``most`` labelled rows, the same on every run.

    Rows are taken in the order of ``place``, a seeded hash of the columns beside text and label,
    such as an id, or of the text where there are none.  Only the hashes are sorted, and texts
    beyond the sample are neither shuffled nor collected.  Rows that share a hash at the end of
    the sample are left out.
    """
    keys = [c for c in examples.columns if c not in ("text", "label")] or ["text"]
    rows = examples.where("label IS NOT NULL").select(
        "text", F.col("label").cast(kind).alias("label"), F.xxhash64(F.lit(seed), *keys).alias("place"))
    first = rows.select("place").orderBy("place").limit(most + 1)
    n, end = first.agg(F.count("place"), F.max("place")).first()
    return rows.where(F.col("place") < end) if n > most else rows


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds in ``rows``; an empty row has 0."""
    totals = np.zeros((len(rows) - 1, *values.shape[1:]), np.float64)
    some = np.flatnonzero(np.diff(rows))
    if len(some):
        totals[some] = np.add.reduceat(values, rows[some], axis=0)
    return totals


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
