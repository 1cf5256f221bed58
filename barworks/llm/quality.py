"""Quality rules as a short-circuit cascade of column expressions.

Every rule is a condition that a good document meets. Rules are timed and counted on a sample,
then ordered by rejections per second, so most bad documents leave after the cheapest telling
rule. The order changes the cost, never the verdict: a document is kept if it meets all rules.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

SPACE = " \t\n\u000b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated.
WINDOW = 5
#: Documents on which rules are timed and counted, and how often each is judged for the timing.
SAMPLE_ROWS, REPEATS = 500, 32
#: Shortest time that tells rules apart; what takes less is free.
LEAST_SECONDS = 0.1


@dataclass(frozen=True)
class Rule:
    """``passes`` gets a function from a measure's name to its column and never returns null."""

    name: str
    passes: Callable[[Callable[[str], Column]], Column]


@dataclass(frozen=True)
class RuleStats:
    rule: Rule
    seconds: float
    rejected: float

    @property
    def worth(self) -> float:
        """Rejections per second."""
        return self.rejected / max(self.seconds, 1e-6)


#: Limits that hold for prose in any language written with spaces.
RULES = (
    Rule("few_symbols", lambda m: m("n_symbols") * 10 <= m("n_words")),
    Rule("word_length", lambda m: m("word_chars").between(2 * m("n_words"), 15 * m("n_words"))),
    Rule("few_repeated_lines", lambda m: m("n_dup_lines") * 10 <= m("n_lines") * 3),
    Rule("few_shouted_words", lambda m: F.regexp_count(m("text"), F.lit(r"!!")) * 10 <= m("n_words")),
    Rule("mostly_letters", lambda m: F.regexp_count(m("text"), F.lit(r"\p{L}")) * 10 >= m("word_chars") * 7),
)


def _without(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur twice or more in one text.

    Only texts with a repeated window hash pay for finding where: hashes are sorted with their
    positions, and neighbours with equal hashes mark repeated windows.
    """
    n = F.size(words)
    at = lambda i, k: F.get(words, i + k)
    hashes = F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*(at(i, k) for k in range(WINDOW))))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def covered(placed: Column) -> Column:
            same = lambda x, j: x["h"] == F.get(placed, j)["h"]
            twice = F.filter(placed, lambda x, j: F.coalesce(same(x, j - 1), F.lit(False)) | F.coalesce(same(x, j + 1), F.lit(False)))
            starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
            # Each repeated window adds the words up to the next one's start.
            return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, i: F.struct(
                (s["n"] + i + WINDOW - F.greatest(i, s["end"])).alias("n"), (i + WINDOW).alias("end")), lambda s: s["n"])

        return _let(placed, covered)

    some = lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), count(hashes)).otherwise(0)
    return F.when(n > WINDOW, _let(hashes, some)).otherwise(0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``_m``: the text (null: empty) and the counts that rules use."""
    t = F.coalesce(F.col(text).cast("string"), F.lit(""))
    first = docs.withColumn("_t", t).withColumn("_words", F.regexp_extract_all("_t", F.lit(WORD), F.lit(0)))
    first = first.withColumn("_lines", F.filter(F.split("_t", "\n", -1), lambda line: F.translate(line, SPACE, "") != ""))
    return first.withColumn("_m", F.struct(
        F.col("_t").alias("text"),
        F.size("_words").cast("long").alias("n_words"),
        _without(F.col("_t"), SYMBOLS).cast("long").alias("n_symbols"),
        F.length(F.translate("_t", SPACE, "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
    )).drop("_t", "_words", "_lines")


def measured(name: str) -> Column:
    return F.col("_m")[name]


def _cost(seconds: float, idle: float) -> float:
    """A rule's time without the job's own, as a power of two, so that small differences between runs don't count."""
    return 2.0 ** round(math.log2(max(seconds - idle, LEAST_SECONDS)))


def rank_rules(sample: DataFrame, rules: Sequence[Rule] = RULES) -> list[RuleStats]:
    """Rules by rejections per second on ``sample``, a table that ``measures`` made; ties by name.

    The sample is judged many times over, so that a rule's own work outweighs what any job takes.
    """
    sample = sample.select("_m").persist()
    try:
        many = sample.withColumn("_time", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

        def timed(fails: Column) -> tuple[float, float]:
            began = time.perf_counter()
            share = many.agg(F.avg(fails.cast("double"))).first()[0]
            return time.perf_counter() - began, share or 0.0

        # The first job also fills the cache and warms up; the second is what a job takes without a rule.
        idle = [timed(F.col("_time") < 0)[0] for _ in range(2)][1]
        found = [(rule, *timed(~rule.passes(measured))) for rule in rules]
        stats = [RuleStats(rule, _cost(seconds, idle), share) for rule, seconds, share in found]
        return sorted(stats, key=lambda s: (-s.worth, s.rule.name))
    finally:
        sample.unpersist()


def cascade(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that a document fails, null if it meets all; later rules aren't run."""
    failed = F.lit(None).cast("string")
    for rule in reversed(rules):
        failed = F.when(~rule.passes(measured), F.lit(rule.name)).otherwise(failed)
    return failed


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS,
                  text: str = "text") -> DataFrame:
    """All rows of ``docs`` without the text, with the measures, base_failed, failed_rule and kept.

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated windows. Other
    documents are kept if they meet every rule; ``failed_rule`` names the first that they fail in
    this run's order. Null texts count as empty and fail. Repeated rows get equal results, an empty
    table an empty one. Columns named like the results are replaced.
    """
    own = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "failed_rule", "kept")
    table = measures(docs.drop(*own), text)
    order = [s.rule for s in rank_rules(measures(docs.select(text).limit(sample_rows), text), rules)]
    base = (measured("n_words") < 10) | (100 * measured("n_repeat_words") > 20 * measured("n_words"))
    return (
        table.drop(text)
        .withColumns({name: measured(name) for name in own[:5]} | {"base_failed": base})
        .withColumn("failed_rule", F.when(~F.col("base_failed"), cascade(order)))
        .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
        .drop("_m")
    )
