"""Symbols whose daily returns move together.

Any two symbols are compared, so the work grows with the square of their number. Symbols are dealt
to blocks as large as a task can hold, since a series is sent once for each block. A task gets two
blocks of return series and compares them part by part, by matrix products.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, product
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.session import written

#: Returns in a block, of 12 bytes each. A task holds two blocks.
BLOCK_RETURNS = 4_000_000
#: Symbols in a part of a block. Matrices hold one number for each symbol and day of a part.
PART_SYMBOLS = 512

# Below this share of the squared returns a variance has lost digits and is computed again.
_LOST_DIGITS = 1e-4


def correlated_symbols(core: DataFrame, min_days: int = 60, peers: int = 5, part_symbols: int = PART_SYMBOLS,
                       block_returns: int = BLOCK_RETURNS) -> DataFrame:
    """For each symbol, the ``peers`` symbols with the highest correlation of log returns.

    A pair is compared on the days that both have. It has no correlation with fewer than
    ``min_days`` of them, or if one of the series is constant on them. Equal correlations, to nine
    places, are ranked by the peer's name.
    """
    returns = core.where(F.col("log_return").isNotNull() & F.col("symbol").isNotNull())
    series = written(returns.groupBy("symbol").agg(
        F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), "log_return")).alias("_r")
    ).where(F.size("_r") >= min_days).select("symbol", F.col("_r.day").alias("days"), F.col("_r.log_return").alias("returns")))
    symbols, total = series.agg(F.count("*"), F.coalesce(F.sum(F.size("days")), F.lit(0))).first()
    blocks = block_count(symbols, total, core.sparkSession.sparkContext.defaultParallelism, part_symbols, block_returns)
    placed = series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    pairs = pairs.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def closest(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        low, high = (k.as_py() for k in key)
        held = _Series(rows)
        best = _Best(len(held.names), peers)
        one, two = (held.parts(block, part_symbols) for block in (low, high))
        for a, b in combinations_with_replacement(one, 2) if low == high else product(one, two):
            days = np.intersect1d(held.days_of(a), held.days_of(b), assume_unique=True)
            if len(days) < min_days:
                continue
            common, r = _correlations(held.matrix(a, days), held.matrix(b, days), min_days)
            r[a[:, None] == b] = np.nan
            best.add(a, b, common, r)
            if a is not b:
                best.add(b, a, common.T, r.T)
        return best.table(held.names)

    dealt = pairs.repartition(2 * blocks * (blocks + 1), "low", "high")
    near = dealt.groupBy("low", "high").applyInArrow(closest, "symbol string, peer string, common_days bigint, correlation double")
    order = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= peers)
    return ranked.select("symbol", "rank", "peer", "common_days", "correlation")


def block_count(symbols: int, returns: int, cores: int, part_symbols: int = PART_SYMBOLS, block_returns: int = BLOCK_RETURNS) -> int:
    """Enough blocks for their pairs to keep all cores busy, and more only where blocks would get too large."""
    return max(1, ceil(returns / block_returns), min(ceil(symbols / part_symbols), ceil(2 * sqrt(cores))))


class _Series:
    """Return series of some symbols, numbered in the order of their names."""

    def __init__(self, rows: pa.Table):
        rows = rows.select(["symbol", "block", "days", "returns"]).sort_by("symbol").combine_chunks()
        self.names = rows["symbol"].combine_chunks()
        self.block = rows["block"].to_numpy()
        days = rows["days"].combine_chunks()
        self.ends = np.concatenate([[0], np.cumsum(days.value_lengths().to_numpy())])
        self.days, self.returns = days.flatten().to_numpy(), rows["returns"].combine_chunks().flatten().to_numpy()

    def parts(self, block: int, size: int) -> list[np.ndarray]:
        """The symbols of a block in parts, by their first day: series that never meet mostly lie in different ones."""
        own = np.flatnonzero(self.block == block)
        first = np.minimum.reduceat(self.days, self.ends[:-1])[own]
        own = own[np.argsort(first, kind="stable")]
        return [np.sort(own[i:i + size]) for i in range(0, len(own), size)]

    def _places(self, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row in the part, and place among all returns, of each of a part's returns."""
        sizes = self.ends[part + 1] - self.ends[part]
        row = np.repeat(np.arange(len(part)), sizes)
        return row, np.arange(len(row)) + (self.ends[part] - np.cumsum(sizes) + sizes)[row]

    def days_of(self, part: np.ndarray) -> np.ndarray:
        return np.unique(self.days[self._places(part)[1]])

    def matrix(self, part: np.ndarray, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Returns of a part's symbols on ``days``, zero where one is missing, and whether it's there."""
        row, at = self._places(part)
        day = np.searchsorted(days, self.days[at])
        known = days[np.minimum(day, len(days) - 1)] == self.days[at]
        values = np.zeros((len(part), len(days)))
        has = np.zeros_like(values)
        values[row[known], day[known]], has[row[known], day[known]] = self.returns[at[known]], 1.0
        return values, has


class _Best:
    """The closest peers of each symbol among those seen so far, by number; equal ones by name."""

    def __init__(self, symbols: int, peers: int):
        self.r = np.full((symbols, peers), -np.inf)
        self.peer, self.common = np.zeros((2, symbols, peers), np.int64)

    def add(self, own: np.ndarray, other: np.ndarray, common: np.ndarray, r: np.ndarray) -> None:
        i, j = np.nonzero(r >= self.r[own, -1:])
        touched = np.unique(own[i])
        known = np.repeat(touched, self.r.shape[1])
        symbol, peer = np.concatenate([known, own[i]]), np.concatenate([self.peer[touched].ravel(), other[j]])
        value, days = np.concatenate([self.r[touched].ravel(), r[i, j]]), np.concatenate([self.common[touched].ravel(), common[i, j]])
        order = np.lexsort((peer, -value, symbol))
        symbol = symbol[order]
        rank = np.arange(len(symbol)) - np.searchsorted(symbol, symbol)
        kept = rank < self.r.shape[1]
        place, order = (symbol[kept], rank[kept]), order[kept]
        self.r[place], self.peer[place], self.common[place] = value[order], peer[order], days[order]

    def table(self, names: pa.Array) -> pa.Table:
        symbol, rank = np.nonzero(self.r > -np.inf)
        return pa.table({"symbol": names.take(pa.array(symbol)), "peer": names.take(pa.array(self.peer[symbol, rank])),
                         "common_days": self.common[symbol, rank], "correlation": self.r[symbol, rank]})


def _correlations(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray], min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of each pair; NaN where a pair has none."""
    (a, has_a), (b, has_b) = one, two
    common = has_a @ has_b.T
    sum_one, sum_two = a @ has_b.T, has_a @ b.T
    square_one, square_two = common * (a**2 @ has_b.T), common * (has_a @ (b**2).T)
    spread_one, spread_two = square_one - sum_one**2, square_two - sum_two**2
    with np.errstate(divide="ignore", invalid="ignore"):
        r = (common * (a @ b.T) - sum_one * sum_two) / np.sqrt(spread_one * spread_two)
    unsure = (spread_one <= _LOST_DIGITS * square_one) | (spread_two <= _LOST_DIGITS * square_two)
    for i, j in zip(*np.nonzero(unsure & (common >= min_days))):
        both = (has_a[i] * has_b[j]) > 0
        r[i, j] = _correlation(a[i, both], b[j, both])
    r[common < min_days] = np.nan
    return common, np.clip(np.round(r, 9), -1, 1) + 0.0


def _correlation(a: np.ndarray, b: np.ndarray) -> float:
    if a.min() == a.max() or b.min() == b.max():
        return np.nan
    a, b = a - a.mean(), b - b.mean()
    return (a @ b) / np.sqrt((a @ a) * (b @ b))
