"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np

from barworks.llm import lexical
from barworks.llm.lexical import ImpactLists, ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranks(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    number, words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            middle = 50 + 50 * c.total() * number // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * middle))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def test_ranks(spark, corpus, as_frame, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_POSTINGS", 2000)
    rng = random.Random(2)
    docs = corpus + [(1000 + i, "W1-w2 É9 É9" + " w3" * i) for i in range(30)] + [(2000 + i, "same words") for i in range(20)]
    items = [(i, " ".join(rng.choices([f"w{n}" for n in range(400)] + ["É9", "É9.", "nowhere"], k=rng.randrange(1, 40)))) for i in range(20)]
    items += [(20, None), (21, ""), (22, "SAME"), (22, "SAME"), (None, "w1 w1 w1"), (23, "... "), (24, "é9")]
    found = spark.createDataFrame(items, "item_id long, text string").withColumnRenamed("text", "question")
    got = ranked_search(as_frame(docs), found, k=7, item_text="question").collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_ranks(docs, items, 7)


def test_empty_tables(spark, as_frame):
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ranked_search(none, some).collect() == []
    assert ranked_search(as_frame([(1, "a b")]), some.limit(0)).collect() == []


def test_reading_stops_early_and_finds_the_best():
    rng = np.random.default_rng(3)
    docs, lists = 20_000, 4
    doc = np.repeat(np.arange(docs), lists)
    term = np.tile(np.arange(lists), docs)
    impact = (rng.pareto(2, docs * lists) * 1000).astype(np.int64) + 1
    weights = np.array([5, 3, 2, 1])
    found, score, depth = ImpactLists(term, doc, impact, docs).search(np.arange(lists), weights, 10)
    every = impact.reshape(docs, lists) @ weights
    assert sorted(score)[-10:] == sorted(every)[-10:]
    assert depth < docs / 4
