"""Quality measures against plain counting, and the cascade's independence of the order."""

import re
from collections import Counter

from pyspark.sql import functions as F

from barworks.llm.quality import RULES, Rule, cascade, judge_quality, measured, measures, rank_rules


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    inside = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measures(as_frame, corpus):
    rows = corpus + [(900, "a b\na b\n\nc\na b \n" * 3), (901, "#*$ %&| <> x"), (902, "q " * 5), (903, "q " * 6)]
    got = judge_quality(as_frame(rows)).collect()
    plain = Counter((doc_id, *plain_measures(t)) for doc_id, t in rows)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == plain
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed and r.failed_rule is None)


def test_order_changes_no_verdict(as_frame, corpus):
    table = measures(as_frame(corpus))
    both = table.select(cascade(RULES).isNull().alias("a"), cascade(RULES[::-1]).isNull().alias("b"))
    assert both.where("a <> b").count() == 0
    ranked = rank_rules(table)
    assert {s.rule for s in ranked} == set(RULES)
    assert [s.worth for s in ranked] == sorted((s.worth for s in ranked), reverse=True)


def test_costly_rules_come_after_cheap_ones_that_reject_as_many(as_frame):
    """In the same order in every run, though their names would have it the other way round."""
    table = measures(as_frame([(i, "river boat " * 2000) for i in range(60)]))
    costly = Rule("a", lambda m: F.regexp_count(m("text"), F.lit("(r|b)[a-z]*(r|t) ")) < 10)
    cheap = Rule("b", lambda m: m("n_words") < 10)
    for _ in range(2):
        assert [s.rule.name for s in rank_rules(table, (costly, cheap))] == ["b", "a"]


def test_plain_prose_passes_and_junk_fails(as_frame):
    prose = "The river runs past the old mill, where a few boats wait for the morning tide to turn again."
    junk = "$$$ win *** now ### free %%% cash &&& click ||| here <<< fast >>> bonus $$$ prize"
    kept = {r.doc_id: r.kept for r in judge_quality(as_frame([(1, prose), (2, junk), (3, None)])).collect()}
    assert kept == {1: True, 2: False, 3: False}


def test_clashing_columns_and_empty_table(as_frame):
    docs = as_frame([(1, "a b")]).withColumn("kept", F.lit("old")).withColumn("n_lines", F.lit("own"))
    assert [(r.kept, r.n_lines) for r in judge_quality(docs).collect()] == [(False, "own")]
    assert judge_quality(as_frame([])).collect() == []
    assert measures(docs).select(measured("n_words")).first()[0] == 2
