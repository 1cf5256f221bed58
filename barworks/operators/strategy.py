"""Backtesting the band rule: buy after a close below the lower band, sell once back at the mean.

A trade is a chain of events, found with windows: every bar knows the next bar that closes at or
above its mean. Signals with the same next one belong to one trade, which the earliest starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def band_strategy_backtest(core: DataFrame) -> DataFrame:
    """One row for each trade that could be entered, filled at the open after its signals.

    A trade that can't be sold yet has null exit values. ``bars_held`` counts bars from the entry up to
    the exit, or up to the symbol's newest bar.
    """
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    bars = core.select("symbol", "trade_date", "open", "close", "ma20", "lower_band").select(
        "*", F.row_number().over(by_date).alias("bar"), F.lead("trade_date").over(by_date).alias("date"),
        F.lead("open").over(by_date).alias("price"))
    event = F.struct("bar", "date", "price")
    # Read backwards, the smallest bar number so far is the next one in time.
    later = Window.partitionBy("symbol").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    signals = bars.select(
        "symbol", event.alias("entry"), (F.col("close") < F.col("lower_band")).alias("_signal"),
        F.min(F.when(F.col("close") >= F.col("ma20"), event)).over(later).alias("exit"),
        F.max("bar").over(Window.partitionBy("symbol")).alias("last"),
    ).where("_signal")
    trades = signals.groupBy("symbol", "exit", "last").agg(F.min("entry").alias("entry")).where("entry.date is not null")
    return trades.select(
        "symbol", F.col("entry.date").alias("entry_date"), F.col("entry.price").alias("entry_price"),
        F.col("exit.date").alias("exit_date"), F.col("exit.price").alias("exit_price"),
        (F.coalesce("exit.bar", "last") - F.col("entry.bar")).cast("int").alias("bars_held"),
        (F.try_divide("exit.price", "entry.price") - 1).alias("trade_return"),
    )
