"""The classifier chain on held-out rows. The insults are made-up words."""

import random

import pytest
from pyspark.sql import functions as F

from barworks.llm.toxicity import fit_chain, score_toxicity

MILD, RUDE = [f"calm{i}" for i in range(60)], ["grobble", "snarkel", "vlimp"]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        toxic, junk = i % 4 == 0, i % 3 == 0
        words = rng.choices(MILD, k=rng.randrange(20, 80)) + (rng.choices(RUDE, k=6) if toxic else [])
        words += ["$$$", "buy"] * 8 if junk else []
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(junk), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, junk int, toxic int")


def test_held_out_documents(labelled):
    model = fit_chain(labelled, labelled.where("doc_id < 400").drop("text"), ["junk", "toxic"])
    scored = score_toxicity(labelled.where("doc_id >= 400"), model).collect()
    right = [(r.p_toxic >= 0.5) == bool(r.toxic) for r in scored]
    assert len(right) == 200 and sum(right) >= 196


def test_odd_rows(spark, labelled):
    more = spark.createDataFrame([(None, None, None, 1), (700, None, 0, 0), (701, "", 0, None)], labelled.schema)
    model = fit_chain(labelled.union(more), labelled.union(more).drop("text"), ["junk", "toxic"])
    odd = more.withColumn("p_toxic", F.lit("old")).withColumn("stems", F.lit("own"))
    rows = score_toxicity(odd, model).collect()
    assert len(rows) == 3 and len({r.p_toxic for r in rows}) == 1 and {r.stems for r in rows} == {"own"}
    assert score_toxicity(odd.limit(0), model).collect() == []
    one_class = fit_chain(labelled, labelled.where("toxic = 0"), ["toxic"])
    assert all(r.p_toxic < 0.1 for r in score_toxicity(labelled.where("toxic = 0"), one_class).collect())
    with pytest.raises(ValueError):
        fit_chain(labelled, labelled.limit(0), ["toxic"])
