"""Source mixing: budgets, exact fitting of lengths, and whole results."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from barworks.llm import mixing
from barworks.llm.mixing import Source, fit_lengths, mix_sources, share_targets


def test_full_sources_leave_their_share_to_others():
    got = share_targets([Source("a", 10, 3), Source("b", 100, 1), Source("c", 100, 2)], 300, 2)
    assert got == {"a": 20, "b": pytest.approx(280 / 3), "c": pytest.approx(560 / 3)}
    assert share_targets([], 0, 2) == {}


def test_lengths_fill_the_budget_as_well_as_any_choice():
    rng = random.Random(4)
    for _ in range(60):
        counts = {n: rng.randrange(1, 4) for n in rng.sample(range(1, 30), 4)}
        budget = rng.randrange(0, 80)
        taken = fit_lengths(counts, budget, 1)
        assert all(0 <= taken.get(n, 0) <= c for n, c in counts.items())
        sums = (sum(n * k for n, k in zip(counts, ks)) for ks in product(*(range(c + 1) for c in counts.values())))
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= budget)


def test_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANKED_ROWS", 50)
    rng = random.Random(6)
    rows = [(i, rng.choice(["big"] * 6 + ["small", "mid", "", None]), "w " * rng.randrange(40)) for i in range(1500)]
    rows += [(7, "big", "w w"), (7, "big", "w w"), (None, "mid", None), (2000, None, "w " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    docs = docs.withColumn("n", F.lit("own")).withColumn("taken", F.lit("old"))
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and {r.n for r in got} == {"own"}
    again = mix_sources(docs.repartition(3)).collect()
    key = lambda r: (str(r.doc_id), r["size"], r.taken)
    assert sorted(map(key, got)) == sorted(map(key, again))
    sizes = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    named = sorted((s for s in sizes if s is not None)) + [None]
    sources = [Source(s, sizes[s], (3, 1, 2)[i % 3]) for i, s in enumerate(named)]
    targets = share_targets(sources, 1.5 * sum(sizes.values()), 2)
    for s in named:
        own = [r for r in got if r.source == s]
        assert {r.source_size for r in own} == {sizes[s]} and own[0].target == pytest.approx(targets[s])
        assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in own)
        if s is not None:
            assert abs(sum(r.taken for r in own) - targets[s]) <= 1


def test_empty_and_wordless_tables(spark):
    schema = "doc_id long, source string, text string"
    assert mix_sources(spark.createDataFrame([], schema)).collect() == []
    assert mix_sources(spark.createDataFrame([(1, "a", ""), (2, None, None)], schema)).agg(F.sum("taken")).first()[0] == 0
