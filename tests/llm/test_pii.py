"""Personal data by patterns and by the random field. All names, numbers and keys are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from barworks.llm import pii
from barworks.llm.pii import best_entities, find_personal_data, fit_personal_data, mask_personal_data, pattern_spans

CARD, BAD_CARD = "4111 1111 1111 1111", "4111 1111 1111 1112"
TEXTS = [
    f"Write to jo.doe+x@mail.example.org or call +44 20 7946 0958. Card {CARD}.", f"no card: {BAD_CARD}", None, "",
    "hosts 10.0.0.1, 256.1.1.1 and 1.2.3.4.5.6.7.8", "a@b, a@b.c, @@ x@y.z.", "+1 (555) 010-9999 +12 +1234567890123456",
    "api_key = 9f8A7b6C5d4E3f2A1b0C9d8E", "token: abcdEFGH1234ijklMNOP5678", "1" * 3000, "12" * 9 + " é 😀 10.10.10.10",
]


def test_patterns():
    found = lambda t: [(k, t[a:b]) for k, a, b in pattern_spans(t)]
    assert found(TEXTS[0]) == [("email", "jo.doe+x@mail.example.org"), ("phone", "+44 20 7946 0958"), ("card", CARD)]
    assert found(TEXTS[1]) == []
    assert found(TEXTS[4]) == [("ip", "10.0.0.1"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert found(TEXTS[5]) == [("email", "a@b.c"), ("email", "x@y.z")]
    assert found("000.001.02.3 and 0000.0.0.0") == [("ip", "000.001.02.3"), ("ip", "0000.0.0.0")]


def test_addresses_equal_a_plain_search():
    rng = random.Random(3)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(4000):
        text = "".join(rng.choices("ab1.@_- ", (3, 1, 3, 4, 3, 1, 1, 1), k=rng.randrange(40)))
        found = pattern_spans(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        small = [m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s[1:] for s in found if s[0] == "ip"] == small


def test_long_runs_take_linear_time():
    run = "a" * 500_000
    assert pattern_spans(f"{run} x@y.z {'1' * 500_000}") == [("email", 500_001, 500_006)]
    assert pattern_spans(f"{'0' * 5000}.0.0.1") == [("ip", 0, 5006)]


def test_long_stretches_are_solved_in_blocks(docs, monkeypatch):
    weights = fit_personal_data(docs).weights
    text = " ".join(["10.0.0.1", "x1@y2", "9f8A7b6C5d4E3f2A1b0C9d8E", "+44 20 79"] * 30)
    whole = best_entities(text, 0, len(text), weights)
    monkeypatch.setattr(pii, "BLOCK_TOKENS", 7)
    assert whole and best_entities(text, 0, len(text), weights) == whole


@pytest.fixture(scope="module")
def docs(as_frame):
    return as_frame([(i, t) for i, t in enumerate(TEXTS * 12)] + [(None, TEXTS[0])])


def test_pattern_spans_stay_and_others_are_added(docs):
    model = fit_personal_data(docs)
    rows = find_personal_data(docs.withColumn("all_spans", F.lit("old")), model, keep_text=True).collect()
    assert len(rows) == 12 * len(TEXTS) + 1
    added = set()
    for r in rows:
        base, every = ([(s.kind, s.start, s.end) for s in spans] for spans in (r.base_spans, r.all_spans))
        assert base == pattern_spans(r.text or "") and set(base) <= set(every)
        added |= {(r.text or "")[a:b] for k, a, b in every if k == "secret"}
    assert "9f8A7b6C5d4E3f2A1b0C9d8E" in added


def test_masking(docs):
    rows = mask_personal_data(docs, fit_personal_data(docs)).collect()
    masked = {r.doc_id: r.text for r in rows}
    assert masked[0] == "Write to [EMAIL] or call [PHONE]. Card [CARD]." and masked[2] is None
    assert not any(re.search(r"jo\.doe|10\.0\.0\.1", t or "") for t in masked.values())


def test_nothing_to_learn_from(as_frame):
    plain = as_frame([(1, "no numbers here"), (2, None)])
    model = fit_personal_data(plain)
    assert [r.all_spans for r in find_personal_data(plain, model).collect()] == [[], []]
    assert mask_personal_data(plain.limit(0), fit_personal_data(plain.limit(0))).collect() == []
