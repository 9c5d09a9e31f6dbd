"""Nearest vectors against a full comparison."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cellgauge.llm.nearest_vectors import nearest_vectors


def test_recall_and_odd_rows(spark):
    values = np.random.default_rng(2).normal(size=(1500, 24)).astype(np.float32)
    values[100:600] = values[100]  # a third of the vectors are equal
    rows = [(i, vector.tolist()) for i, vector in enumerate(values)]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (None, rows[0][1]), (2080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    scores = values[::20].astype(float) @ values.astype(float).T
    hits = 0
    for query in range(0, 1500, 20):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [rank for rank, _, _ in own] == list(range(1, 21)) and query not in [i for _, i, _ in own]
        row = np.where(np.arange(1500) == query, -np.inf, scores[query // 20])
        hits += len({i for _, i, _ in own} & set(np.argsort(-row, kind="stable")[:20].tolist()))
    assert hits >= 0.9 * 20 * 75 and {r.query_id for r in found} == set(range(0, 1500, 20))


def test_few_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest_vectors(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0])], schema)
    rows = nearest_vectors(table, F.col("vec_id") == 0).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in rows) == [(1, 1, 2.0), (2, 2, 2.0)]
