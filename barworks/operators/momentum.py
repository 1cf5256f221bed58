"""Momentum and range indicators whose every value builds on the one before.

Windows can't express such averages, so a symbol's bars, at most one a day, go through one function.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values that start the averages of gains, losses and ranges.
FIRST = 14


def _average(values: pd.Series, weight: float) -> pd.Series:
    return values.ewm(alpha=weight, adjust=False).mean()


def _started(values: pd.Series) -> pd.Series:
    """Starts as the mean of the first values, then moves by a fourteenth of the difference; null before."""
    if len(values) < FIRST:
        return pd.Series(np.nan, values.index)
    rest = values.iloc[FIRST - 1:].copy()
    rest.iloc[0] = values.iloc[:FIRST].mean()
    return _average(rest, 1 / FIRST).reindex(values.index)


def _indicators(bars: pd.DataFrame) -> pd.DataFrame:
    bars = bars.sort_values("trade_date", ignore_index=True)
    close, before = bars["close"], bars["close"].shift()
    fast, slow = _average(close, 2 / 13), _average(close, 2 / 27)
    change = (close - before).iloc[1:]
    gain, loss = _started(change.clip(lower=0)), _started((-change).clip(lower=0))
    both = gain + loss
    ranges = pd.concat([(bars["high"] - bars["low"]).abs(), (bars["high"] - before).abs(), (bars["low"] - before).abs()], axis=1)
    macd = fast - slow
    return pd.DataFrame({
        "symbol": bars["symbol"], "trade_date": bars["trade_date"], "ema12": fast, "ema26": slow, "macd": macd,
        "macd_signal": _average(macd, 1 / 5), "rsi14": (100 * gain / both.where(both != 0)).reindex(bars.index), "atr14": _started(ranges.max(axis=1))})


INDICATORS = ("ema12", "ema26", "macd", "macd_signal", "rsi14", "atr14")


def momentum_indicators(core: DataFrame) -> DataFrame:
    """For each core bar, exponential averages, MACD with its signal, RSI and average true range.

    RSI needs 15 bars and the true range 14; both are null before, and RSI where nothing moved.
    """
    found = core.select("symbol", "trade_date", "high", "low", "close").groupBy("symbol").applyInPandas(
        _indicators, "symbol string, trade_date date, " + ", ".join(f"{i} double" for i in INDICATORS))
    return found.select("symbol", "trade_date", *(F.nanvl(i, F.lit(None).cast("double")).alias(i) for i in INDICATORS))
