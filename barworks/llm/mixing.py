"""Mixing sources to target weights by fitting a word budget as a subset sum.

Each source has a word budget. Whole passes over the source fill most of it. What remains is a
subset-sum problem over document lengths: documents are counted by exact length, a seeded draw
takes an even share of every length, and a bounded-knapsack dynamic programme picks the lengths
that fill the last words. Which documents of a length are taken is a seeded choice.
"""

from __future__ import annotations

import random
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from barworks.session import written

#: Words left to the dynamic programme after the even draw, if the lengths allow.
EXACT_WORDS = 1 << 16
#: Documents of one source and length that are ranked together.
RANKED_ROWS = 100_000

WORDS = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Source:
    name: str | None
    size: int
    weight: float


def share_targets(sources: Iterable[Source], total: float, most: float) -> dict[str | None, float]:
    """Words for each source: ``total`` by weight, none above ``most`` times its size.

    What a full source leaves is shared again by weight until no source is above its limit.
    """
    targets, open_ = {}, sorted(sources, key=lambda s: most * s.size / s.weight)
    weights = sum(s.weight for s in open_)
    for s in open_:
        targets[s.name] = min(most * s.size, total * s.weight / weights) if weights > 0 else 0.0
        total -= targets[s.name]
        weights -= s.weight
    return targets


def fit_lengths(counts: dict[int, int], budget: int, seed: int) -> dict[int, int]:
    """How many documents of each length to take so that their words come nearest below ``budget``."""
    counts = {n: c for n, c in counts.items() if n > 0}
    size = sum(n * c for n, c in counts.items())
    if budget >= size:
        return counts
    even = budget > EXACT_WORDS
    taken = {n: even * budget * c // size for n, c in counts.items()}
    left = budget - sum(n * c for n, c in taken.items())
    order = sorted(counts)
    random.Random(seed).shuffle(order)
    for n in order:
        if left - n >= EXACT_WORDS and taken[n] < counts[n]:
            taken[n] += 1
            left -= n
    # Bit i of ``reach`` is set if i words can be made from the lengths seen so far.
    reach, steps, within = 1, [], (1 << (left + 1)) - 1
    for n in order:
        spare, times = min(counts[n] - taken[n], left // n), 1
        while spare > 0 and not reach >> left & 1:
            times = min(times, spare)
            steps.append((n, times, reach))
            reach |= (reach << (n * times)) & within
            spare -= times
            times *= 2
    at = reach.bit_length() - 1
    for n, times, before in reversed(steps):
        if not before >> at & 1:
            taken[n] += times
            at -= n * times
    return taken


def _plan(seed: int):
    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        size, target = int(rows["source_size"].iloc[0]), rows["target"].iloc[0]
        passes = int(target // size) if size else 0
        lengths = dict(zip(rows["size"].tolist(), rows["n"].tolist()))
        extra = fit_lengths(lengths, round(target - passes * size), seed)
        return rows.assign(passes=passes, extra=[extra.get(n, 0) for n in rows["size"]])

    return plan


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
                seed: int = 42, text: str = "text", doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """All rows of ``docs`` without the text, with size, source_size, target, copies and taken.

    ``size`` is the document's words (null text: 0), ``copies`` how often the mix takes it and
    ``taken`` the words that makes. Sources in code-point order, null last, get ``weights`` in
    turn. The mix has ``share`` times all words, and no document or source counts more than
    ``most`` times. Every rerun takes the same documents; among rows equal in id and size it may
    take either. Documents without words have no copies. Columns named like the results are
    replaced, and an empty table gives an empty result.

    The driver sees one row for each source, and a task one row for each length of a source.
    """
    own = ("size", "source_size", "target", "copies", "taken")
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")
    # The documents' own columns travel in a struct, where their names can't clash.
    sized = written(docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in (text, *own))).alias("_doc"), size.alias("size"),
        F.coalesce(F.concat(F.lit("s"), F.col(source)), F.lit("t")).alias("_source")))
    own_id = F.col("_doc")[doc_id]
    lengths = sized.groupBy("_source", "size").agg(F.count("*").alias("n"))
    found = lengths.groupBy("_source").agg(F.sum(F.col("size") * F.col("n"))).orderBy("_source").collect()
    sources = [Source(name, words, weights[i % len(weights)]) for i, (name, words) in enumerate(found)]
    targets = share_targets(sources, share * sum(s.size for s in sources), most)
    table = docs.sparkSession.createDataFrame(
        [(s.name, s.size, float(targets[s.name])) for s in sources], "_source string, source_size long, target double")
    plan = written(lengths.join(table, "_source").groupBy("_source").applyInPandas(
        _plan(seed), "_source string, size long, n long, source_size long, target double, passes long, extra long"))

    planned = sized.join(plan, ["_source", "size"]).withColumn("_draw", F.xxhash64(F.lit(seed), own_id))
    # Documents are ranked by their draw. Large groups are cut by ranges of the draw, and each
    # range starts where the ones before it end, so no task ranks a whole hot group.
    cuts = F.ceil(F.col("n") / RANKED_ROWS)
    part = F.when((F.col("extra") > 0) & (F.col("extra") < F.col("n")), F.pmod(F.shiftrightunsigned("_draw", 8), cuts))
    partial_ = planned.withColumn("_part", part)
    some = partial_.where("_part is not null")
    key = ["_source", "size"]
    counts = some.groupBy(*key, "_part").agg(F.count("*").alias("_in_part"))
    before = F.sum("_in_part").over(Window.partitionBy(*key).orderBy("_part")) - F.col("_in_part")
    ranked = (
        some.join(counts.withColumn("_before", before).drop("_in_part"), [*key, "_part"])
        .withColumn("_rank", F.col("_before") + F.row_number().over(Window.partitionBy(*key, "_part").orderBy("_draw", own_id)))
    )
    copies = F.col("passes") + (F.col("_rank") <= F.col("extra")).cast("long")
    rest = partial_.where("_part is null").withColumn("copies", F.col("passes") + (F.col("extra") > 0).cast("long"))
    results = ["_doc.*", "size", "source_size", "target", "copies"]
    both = ranked.withColumn("copies", copies).select(results).union(rest.select(results))
    return both.withColumn("taken", F.col("copies") * F.col("size"))
