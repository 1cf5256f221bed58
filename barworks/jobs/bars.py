"""Jobs over daily bars: parsing, merging, indicators and the monthly rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks import schemas
from barworks.functions.parsing import normalize_symbol, parse_timestamp_text
from barworks.operators import cleaning, merge
from barworks.operators.indicators import complete_bars as gate
from barworks.operators.indicators import typed_daily_bars
from barworks.operators.mart import monthly_rollup
from barworks.plans.inputs import Tables
from barworks.sinks.messages import json_messages
from barworks.sources import landed as landed_src

#: Default cutoff of the point-in-time history.
DEFAULT_CUTOFF = "2024-01-01 00:00:00"


def ingest_bars(spark: SparkSession, tables_dir: str, symbols=None) -> DataFrame:
    """Landed lines of the requested symbols (default all), failing when none exist."""
    return landed_src.ingest_bars(Tables(spark, tables_dir).landed(), symbols)


def cast_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line with its text parsed into a timestamp and doubles."""
    return Tables(spark, tables_dir).cast()


def valid_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed landed lines with a date and non-negative prices and volume."""
    return cleaning.valid_bars(Tables(spark, tables_dir).cast())


def dedup_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed landed line per (symbol, ts): the last to arrive."""
    return cleaning.dedup_keep_last(Tables(spark, tables_dir).cast())


def upsert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history with every landed file merged in, newest arrival winning whole."""
    return Tables(spark, tables_dir).merged()


def history_as_of(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The merged history as it stood at ``cutoff``: only files landed by then take part."""
    t = Tables(spark, tables_dir)
    return merge.upsert_history(t.history(), t.cast(), cutoff=cutoff)


def dedup_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One unvalidated bar per (symbol, calendar date): the latest timestamp of the date."""
    return merge.dedup_by_date(Tables(spark, tables_dir).merged())


def core_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The core layer planned from the input tables, without writing it."""
    return Tables(spark, tables_dir).core()


def _core_columns(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return Tables(spark, tables_dir).core().select("symbol", "trade_date", *cols)


def prev_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept bar with the close of the symbol's previous kept bar."""
    return _core_columns(spark, tables_dir, "close", "prev_close")


def opening_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open minus the previous kept close, in price units."""
    return _core_columns(spark, tables_dir, "open", "prev_close", "gap")


def gap_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening gap as a percentage of the previous close."""
    return _core_columns(spark, tables_dir, "gap", "prev_close", "gap_pct")


def daily_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple daily return in percent."""
    return _core_columns(spark, tables_dir, "close", "prev_close", "return_pct")


def log_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural-log daily return."""
    return _core_columns(spark, tables_dir, "close", "prev_close", "log_return")


def cum_log_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sum of log returns per symbol."""
    return _core_columns(spark, tables_dir, "log_return", "cum_log_return")


def cumulative_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative return since the first kept bar, from summed log returns."""
    return _core_columns(spark, tables_dir, "cum_log_return", "cum_return")


def rolling_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average close over the last 20 kept bars."""
    return _core_columns(spark, tables_dir, "close", "volume", "vwap")


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean close over the last 20 kept bars."""
    return _core_columns(spark, tables_dir, "close", "ma20")


def rolling_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample deviation of close over the last 20 kept bars."""
    return _core_columns(spark, tables_dir, "close", "std20")


def bollinger_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bar mean close plus and minus two sample deviations."""
    return _core_columns(spark, tables_dir, "ma20", "std20", "upper_band", "lower_band")


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar year, month, day and ISO week of each kept bar."""
    return _core_columns(spark, tables_dir, "year", "month", "day", "week")


def _mart_measures(spark: SparkSession, tables_dir: str, *measures: str) -> DataFrame:
    return monthly_rollup(Tables(spark, tables_dir).core(), list(measures))


def monthly_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and month, the unweighted means of prices and indicators."""
    return _mart_measures(
        spark, tables_dir, "avg_open", "avg_adj_close", "avg_vwap", "avg_ma20", "avg_std20",
        "avg_return_pct", "avg_gap_pct", "avg_cum_return",
    )


def monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total traded volume per symbol and month."""
    return _mart_measures(spark, tables_dir, "total_volume")


def monthly_band_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest upper band and lowest lower band per symbol and month."""
    return _mart_measures(spark, tables_dir, "max_upper_band", "min_lower_band")


def monthly_last_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last traded date per symbol and month."""
    return _mart_measures(spark, tables_dir, "last_date")


def mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly mart planned from the input tables, without writing it."""
    return Tables(spark, tables_dir).mart()


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed line's date text beside the timestamp it parses to (null when unparsable)."""
    landed = Tables(spark, tables_dir).landed()
    return landed.select(
        "batch_id", "line_no", normalize_symbol("symbol").alias("symbol"),
        landed["ts"].alias("ts_text"), parse_timestamp_text("ts").alias("ts"),
    )


def drop_null_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed landed lines that carry a timestamp."""
    return Tables(spark, tables_dir).cast().where("ts IS NOT NULL")


def adjusted_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-date bars with the adjusted close replaced by the close, before validation."""
    return typed_daily_bars(Tables(spark, tables_dir).daily()).drop("ts")


def complete_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core bars passing the business gate: date, open, close and adjusted close present."""
    return gate(Tables(spark, tables_dir).core())


def union_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history with every typed landed line appended, aligned by column name."""
    t = Tables(spark, tables_dir)
    return merge.union_history(t.history(), t.cast().drop("batch_id", "line_no", "landed_at"))


def sort_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged history in (symbol, ts) order, as the history is stored."""
    return Tables(spark, tables_dir).merged().orderBy("symbol", "ts")


def json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every core bar as a (key, JSON value) record: nulls kept, dates as YYYY-MM-DD."""
    return json_messages(Tables(spark, tables_dir).core().select(*schemas.CORE_COLUMNS))
