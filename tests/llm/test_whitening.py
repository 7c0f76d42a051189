"""Whitened embeddings against NumPy and exact whole numbers; all vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm.whitening import on_grid, whiten


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], "vec_id int, vector array<double>, n string")


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_components_equal_numpy(spark, weigh_copies):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(40, 6)) @ rng.normal(size=(6, 6))).tolist()
    vectors += [vectors[0]] * 25 + [vectors[3]] * 2
    odd = [None, [], [None] + [0.5] * 5, [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6, [1.0]]
    rows = table(spark, vectors + odd).select("vec_id", on_grid("vector", 64, 1_000_000).alias("vector"), "n")
    found = whiten(rows, most=4, weigh_copies=weigh_copies).collect()
    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    fit = x if weigh_copies else np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (x - fit.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 4 * len(vectors)
    signs = {}
    for r in found:
        want = white[r.vec_id, r.component - 1]
        assert abs(abs(r.whitened) - abs(want)) < 1e-8
        signs.setdefault(r.component, set()).add(np.sign(want * r.whitened))
        assert r.deviation == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], fit.sum(axis=0)))
        assert r.n == len(fit) and r.identity_error < 1e-8
        assert abs(r.explained - values[::-1][r.component - 1] / values.sum()) < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_sums_beyond_64_bits_are_exact(spark):
    rows = spark.createDataFrame([(i, [i << 40, 1 << 41]) for i in range(3)], "vec_id int, vector array<bigint>")
    assert {r.vec_id: int(r.deviation) for r in whiten(rows).collect()} == {0: (3 << 40) ** 2, 1: 0, 2: (3 << 40) ** 2}


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [None]])
def test_nothing_to_whiten(spark, vectors):
    assert whiten(table(spark, vectors)).count() == 0


def test_components_without_variance_are_left_out(spark):
    rows = table(spark, [[float(i), 2.0 * i, 7.0] for i in range(9)])
    assert whiten(rows).agg(F.max("component")).first()[0] == 1
