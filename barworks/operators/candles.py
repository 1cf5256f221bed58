"""Candles of longer periods from daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.indicators import daily_return

PERIODS = ("week", "month", "quarter", "year")


def price_candles(core: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """One row for each symbol, period and period start that has a bar; weeks start on Monday.

    A candle's return compares its close with that of the symbol's candle before it. All periods come
    from one aggregation, which combines a task's bars before the exchange.
    """
    starts = F.array(*(F.struct(F.lit(p).alias("period"), F.date_trunc(p, "trade_date").cast("date").alias("period_start")) for p in periods))
    bars = core.select("symbol", "trade_date", "open", "high", "low", "close", "volume", F.inline(starts))
    candles = bars.groupBy("symbol", "period", "period_start").agg(
        F.min_by("open", "trade_date").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"), F.sum("volume").alias("volume"), F.count("*").alias("bars"))
    before = F.lag("close").over(Window.partitionBy("symbol", "period").orderBy("period_start"))
    return candles.withColumn("return_pct", daily_return(F.col("close"), before))
