"""Jobs that look across symbols, sources and publication dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.jobs.bars import DEFAULT_CUTOFF
from barworks.jobs.messages import topic_bars
from barworks.operators import candles, consolidation, correlation, market, momentum, restatements, strategy, versions
from barworks.plans.inputs import Tables
from barworks.plans.layout import layout_for
from barworks.sources.wide import flatten_quotes
from barworks.streaming import alerts
from barworks.streaming.batches import table_glob


def daily_market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole market per trading day: rising and falling symbols, traded value and an equal-weighted index."""
    return market.daily_market_summary(Tables(spark, tables_dir).core())


def symbol_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's volatility, beta and deepest fall from a peak, with its dates."""
    core = Tables(spark, tables_dir).core()
    return market.symbol_risk_profile(core, market.daily_market_summary(core))


def band_strategy_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades of the band rule: bought after a close below the lower band, sold once back at the mean."""
    return strategy.band_strategy_backtest(Tables(spark, tables_dir).core())


def mart_restatements(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Monthly figures published by ``cutoff`` that files landed since have changed."""
    t = Tables(spark, tables_dir)
    return restatements.mart_restatements(t.history(), t.cast(), cutoff)


def consolidated_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily history from landed files, topic messages and downloads, with their disagreements."""
    t = Tables(spark, tables_dir)
    return consolidation.consolidated_history({
        "files": t.core(),
        "topic": topic_bars(spark, tables_dir),
        "download": consolidation.latest_downloads(flatten_quotes(t.raw("wide_quotes"))),
    })


def stream_band_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for newly published closes outside the bands known from the symbol's earlier bars."""
    layout = layout_for(spark, tables_dir, ["bar_history", "bar_topic", "landed_bars"])
    return alerts.stream_band_alerts(spark, layout, Tables(spark, tables_dir).core(), table_glob(tables_dir, "bar_topic"))


def price_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly, monthly, quarterly and yearly candles of every symbol."""
    return candles.price_candles(Tables(spark, tables_dir).core())


def bar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every bar with the time span in which it was the known one."""
    t = Tables(spark, tables_dir)
    return versions.bar_versions(t.history(), t.cast())


def momentum_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponential averages, MACD, RSI and average true range beside each kept bar."""
    return momentum.momentum_indicators(Tables(spark, tables_dir).core())


def correlated_symbols(spark: SparkSession, tables_dir: str, min_days: int = 60, peers: int = 5) -> DataFrame:
    """For each symbol, the symbols whose daily returns move most closely with its own."""
    return correlation.correlated_symbols(Tables(spark, tables_dir).core(), min_days, peers)
