"""Figures across symbols: the market's day, and each symbol's risk against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_market_summary(core: DataFrame) -> DataFrame:
    """One row for each trading day: how many symbols rose and fell, traded value and an index.

    The index starts at 100 and moves by the symbols' mean log return; a day without one keeps the
    level. Only the daily totals, one row a day, go through a single task.
    """
    close, before = F.col("close"), F.col("prev_close")
    days = core.groupBy("trade_date").agg(
        F.count("*").alias("symbols"),
        F.count_if(close > before).alias("advancers"),
        F.count_if(close < before).alias("decliners"),
        F.count_if(close == before).alias("unchanged"),
        F.sum(close * F.col("volume")).alias("traded_value"),
        F.avg("log_return").alias("mean_log_return"),
    )
    so_far = F.sum("mean_log_return").over(Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("index_level", 100 * F.exp(F.coalesce(so_far, F.lit(0.0))))


def symbol_risk_profile(core: DataFrame, market: DataFrame) -> DataFrame:
    """For each symbol: volatility, beta against the market's mean return, and the deepest fall from a peak.

    ``market`` is the daily summary. A fall counts from the highest close so far to the day's
    close; the dates are those of the peak, of the lowest point and of the first close back at the peak.
    """
    joined = core.select("symbol", "trade_date", "close", "log_return").join(
        market.select("trade_date", "mean_log_return"), "trade_date")
    own, mean = F.col("log_return"), F.when(F.col("log_return").isNotNull(), F.col("mean_log_return"))

    # Days count down, so of equal closes the earliest is the largest.
    day = -F.unix_date("trade_date")
    priced = F.col("close") > 0
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    peak = F.max(F.when(priced, F.struct("close", day.alias("day")))).over(by_date.rowsBetween(Window.unboundedPreceding, 0))
    falls = joined.withColumn("_peak", peak).withColumn("_fall", F.when(priced, 1 - F.col("close") / F.col("_peak.close")))
    # A close back at the highest so far ends every fall before it. Read backwards, the next one is the last seen.
    later = Window.partitionBy("symbol").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    back = F.min(F.when(F.col("_fall") == 0, F.col("trade_date"))).over(later)
    profile = falls.withColumn("_d", F.when(priced, F.struct(
        F.col("_fall").alias("fall"), day.alias("day"), F.col("_peak.day").alias("peak"), back.alias("back"))))
    out = profile.groupBy("symbol").agg(
        F.count(own).alias("returns"),
        F.stddev_samp(own).alias("volatility"),
        F.when((F.count(own) > 1) & (F.max(mean) > F.min(mean)), F.covar_samp(own, mean) / F.var_samp(mean)).alias("beta"),
        F.max("_d").alias("_d"),
    )
    date = lambda c: F.when(F.col("_d.fall") > 0, F.date_from_unix_date(-F.col(f"_d.{c}")))
    return out.select(
        "symbol", "returns", "volatility", "beta", F.col("_d.fall").alias("max_drawdown"), date("peak").alias("peak_date"),
        date("day").alias("trough_date"), F.when(F.col("_d.fall") > 0, F.col("_d.back")).alias("recovered_date"),
    )
