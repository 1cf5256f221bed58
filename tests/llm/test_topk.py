"""Exact top-k search against scoring every pair."""

import random
from math import floor

import numpy as np
from pyspark.sql import functions as F

from barworks.llm import topk
from barworks.llm.topk import ImpactIndex, exact_top_k

SCHEMA = "vec_id long, embedding array<float>"


def plain_top(rows, k):
    whole = [(i, [floor(256 * x) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for n, (i, q) in enumerate(whole):
        if i % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(q, v)), j) for m, (j, v) in enumerate(whole) if m != n]
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 100)
    rng = random.Random(3)
    vector = lambda: [float(np.float32(rng.gauss(0, 1))) for _ in range(12)]
    rows = [(i, vector()) for i in range(500)]
    rows += [(500 + i, rows[3][1]) for i in range(60)]
    rows += [rows[20], rows[20], (40, vector()), (600, [0.0] * 12), (610, None), (620, [None] + [1.0] * 11),
             (630, [float("nan")] * 12), (640, [float("inf")] * 12), (None, vector()), (650, []), (651, [2.0])]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4).withColumn("score", F.lit("own"))
    got = exact_top_k(docs, F.col("vec_id") % 10 == 0).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == plain_top(rows, 5)


def test_fewer_vectors_than_asked(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], SCHEMA)
    assert [tuple(r) for r in exact_top_k(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 131072)]
    assert exact_top_k(few.limit(1), F.lit(True)).collect() == []
    assert exact_top_k(few.limit(0), F.lit(True)).collect() == []


def test_components_beyond_32_bits(spark):
    rows = [(0, [1.0, 2.0]), (1, [1e7, 0.0]), (2, [-1e7, 1e9]), (3, [3.0, 4.0])]
    got = exact_top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == plain_top(rows, 5)


def test_reading_stops_early_only_on_proof():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-300, 300, (3000, 16))
    index = ImpactIndex(vectors)
    for query in vectors[:20]:
        at, score = index.search(query, 5)
        assert np.sort(score)[-5:].tolist() == np.sort(vectors @ query)[-5:].tolist()
