"""Nearest vectors against a full sort of small random tables."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from notice_lake.llm import nearest


def test_against_full_sort(spark, monkeypatch):
    monkeypatch.setattr(nearest, "ROW_BLOCK", 64)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 8)
    rng = np.random.default_rng(4)
    good = [(n, rng.normal(size=8).astype(np.float32).tolist()) for n in range(300)]
    good += [(n, good[1][1]) for n in range(300, 360)]
    odd = [(400, None), (420, [0.0] * 8), (440, [math.nan] + [1.0] * 7), (460, [None] + [1.0] * 7), (480, [math.inf] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([(a, b, 1) for a, b in good + odd], "vec_id long, embedding array<float>, score int").repartition(3)
    got = nearest.nearest_rows(table, F.col("vec_id") % 20 == 0).collect()
    matrix = np.array([v for _, v in good])
    for query in range(0, 360, 20):
        scores = (matrix * matrix[query]).sum(axis=1)
        want = sorted((-s, n) for n, s in enumerate(scores) if n != query)[:20]
        mine = sorted((r["rank"], r.id, r.score) for r in got if r.query_id == query)
        assert [n for _, n, _ in mine] == [n for _, n in want]
        assert np.allclose([s for *_, s in mine], [-s for s, _ in want], atol=1e-12)
    assert len(got) == 18 * 20


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 1.0])], "vec_id long, embedding array<float>")
    every = F.col("vec_id") % 20 == 0
    assert [tuple(r) for r in nearest.nearest_rows(table, every).collect()] == [(0, 1, 1, 5.0)]
    assert nearest.nearest_rows(table.limit(0), every).count() == 0
