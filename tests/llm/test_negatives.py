"""Hard negatives against scoring every pair."""

import random
from math import floor

import numpy as np
from pyspark.sql import functions as F

from barworks.llm import negatives
from barworks.llm.negatives import hard_negatives, hilbert_keys

SCHEMA = "vec_id long, label int, embedding array<float>"


def plain_negatives(rows, k, positives):
    whole = [(i, label, [floor(256 * x) for x in v]) for i, label, v in rows
             if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for n, (anchor, label, q) in enumerate(whole):
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i, other) for m, (i, other, v) in enumerate(whole) if m != n)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(s, i) for s, i, other in scored if other != label and -80 * p <= -100 * s <= -100 * p][:k]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


def test_negatives(spark, monkeypatch):
    monkeypatch.setattr(negatives, "RUN_VECTORS", 150)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(5)]
    vector = lambda c: [float(np.float32(x + rng.gauss(0, 0.4))) for x in centres[c]]
    rows = [(i, rng.randrange(4), vector(i % 5)) for i in range(700)]
    rows += [(700 + i, i % 3, rows[3][2]) for i in range(60)]
    rows += [rows[20], rows[20], (40, 1, vector(2)), (800, 0, [0.0] * 12), (810, 0, None), (820, 1, [None] + [1.0] * 11),
             (830, 1, [float("nan")] * 12), (840, None, vector(1)), (None, 1, vector(1)), (850, 2, []), (851, 2, [2.0]), (860, 9, vector(1))]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4).withColumn("score", F.lit("own"))
    got = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in got) == plain_negatives(rows, 5, 5)


def test_small_tables(spark):
    few = spark.createDataFrame([(0, 1, [1.0]), (1, 1, [1.0]), (2, 0, [0.9])], SCHEMA)
    assert [tuple(r) for r in hard_negatives(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    for rows in (few.limit(0), few.where("label = 1"), few.limit(1)):
        assert hard_negatives(rows, F.lit(True)).collect() == []


def test_curve_visits_neighbouring_cells():
    for axes, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
