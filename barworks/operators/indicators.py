"""The core and business layers: validated daily bars with per-symbol indicators.

Windows are partitioned by symbol and ordered by trade date. After deduplication a symbol holds
at most one row per calendar date, so a window partition is bounded by the length of the
calendar (about 250 rows a year), however many times its quotes were delivered; the heavy,
skew-prone reduction of re-deliveries happens earlier, in keyed aggregations that combine
map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks import schemas
from barworks.functions import indicators as ind
from barworks.functions.calendar import calendar_parts
from barworks.operators.cleaning import is_valid_bar

DEFAULT_LENGTH = 20
DEFAULT_WIDTH = 2.0


def typed_daily_bars(daily: DataFrame, adj_close_source: str = "close") -> DataFrame:
    """Per-date bars with the adjusted close replaced by ``adj_close_source`` (the close)."""
    return daily.select(
        "symbol",
        F.col("trade_date").cast("date").alias("trade_date"),
        "open", "high", "low", "close",
        F.col(adj_close_source).alias("adj_close"),
        "volume",
        "ts",
    )


def validate_daily(daily: DataFrame) -> DataFrame:
    """Drops dates whose chosen bar lacks a date or has a missing or negative value."""
    return daily.where(F.col("trade_date").isNotNull() & is_valid_bar())


_BAR = ["symbol", "trade_date", "open", "high", "low", "close", "adj_close", "volume"]


def add_indicators(bars: DataFrame, length: int = DEFAULT_LENGTH, width: float = DEFAULT_WIDTH,
                   earlier: DataFrame | None = None) -> DataFrame:
    """Adds the derived columns to one-bar-per-date rows and returns the core column order.

    Frames count bars, not days, with no warm-up: the first ``length - 1`` bars of a symbol use
    shorter frames. If ``bars`` continue known core rows, ``earlier`` holds each symbol's last
    ``length - 1`` of those; they give the frames and the running log return to go on from, and
    aren't returned.
    """
    if earlier is None:
        return _with_indicators(bars, length, width, F.col("log_return"))
    own = bars.select(*_BAR, F.lit(False).alias("_earlier"), F.lit(None).cast("double").alias("_carried"))
    both = own.unionByName(earlier.select(*_BAR, F.lit(True).alias("_earlier"), F.col("cum_log_return").alias("_carried")))
    last = ~F.lead("_earlier", 1, False).over(Window.partitionBy("symbol").orderBy("trade_date"))
    both = both.withColumn("_carried", F.when(last, F.col("_carried")))
    term = F.when(F.col("_earlier"), F.col("_carried")).otherwise(F.col("log_return"))
    return _with_indicators(both, length, width, term, ("_earlier",)).where("not _earlier").drop("_earlier")


def _with_indicators(bars: DataFrame, length: int, width: float, term: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """The derived columns, with ``term`` as what each bar adds to the running log return."""
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    rolling = by_date.rowsBetween(-(length - 1), Window.currentRow)
    running = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    price = F.col("adj_close")

    step1 = bars.select(
        *_BAR, *[c for c in bars.columns if c.startswith("_")],
        F.lag(price).over(by_date).alias("prev_close"),
        F.try_divide(
            F.sum(price * F.col("volume")).over(rolling), F.sum("volume").over(rolling)
        ).alias("vwap"),
        F.avg(price).over(rolling).alias("ma20"),
        F.stddev_samp(price).over(rolling).alias("std20"),
    )
    prev = F.col("prev_close")
    step2 = step1.select(
        "*",
        ind.opening_gap(F.col("open"), prev).alias("gap"),
        ind.daily_return(price, prev).alias("return_pct"),
        ind.log_return(price, prev).alias("log_return"),
        ind.band(F.col("ma20"), F.col("std20"), width, 1).alias("upper_band"),
        ind.band(F.col("ma20"), F.col("std20"), width, -1).alias("lower_band"),
        *calendar_parts(F.col("trade_date")),
    )
    step3 = step2.select(
        "*",
        ind.gap_percent(F.col("gap"), prev).alias("gap_pct"),
        F.sum(term).over(running).alias("cum_log_return"),
    )
    out = step3.withColumn("cum_return", ind.cumulative_return(F.col("cum_log_return")))
    return out.select(*schemas.CORE_COLUMNS, *keep)


def core_layer(daily: DataFrame, length: int = DEFAULT_LENGTH, width: float = DEFAULT_WIDTH) -> DataFrame:
    """Core bars from per-date chosen bars: adjusted close := close, validate, indicators."""
    return add_indicators(validate_daily(typed_daily_bars(daily)), length, width)


def complete_bars(core: DataFrame) -> DataFrame:
    """Business gate: date, open, close and adjusted close all present."""
    return core.where(
        F.col("trade_date").isNotNull()
        & F.col("open").isNotNull()
        & F.col("close").isNotNull()
        & F.col("adj_close").isNotNull()
    )


def business_layer(core: DataFrame, length: int = DEFAULT_LENGTH, width: float = DEFAULT_WIDTH) -> DataFrame:
    """Gated core bars with every derived column recomputed; equal to core on core's output."""
    return add_indicators(complete_bars(core).select(*_BAR), length, width)
