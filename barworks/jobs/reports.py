"""Monitoring and reporting jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks import schemas
from barworks.operators import forecast_log as flog
from barworks.operators import reports as rep
from barworks.plans.inputs import Tables


def landing_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, line counts by outcome: bad date, bad number, negative, accepted."""
    return rep.landing_quality_report(Tables(spark, tables_dir).cast())


def quarantine_bad_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct landed line that cannot become a valid bar, with its raw text and reason."""
    return rep.quarantine_bad_bars(Tables(spark, tables_dir).landed())


def late_bar_report(spark: SparkSession, tables_dir: str, max_days: int = 3) -> DataFrame:
    """Bars first delivered more than ``max_days`` after their trade date."""
    return rep.late_bar_report(Tables(spark, tables_dir).cast(), max_days)


def bar_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars that changed a previously delivered value."""
    return rep.bar_corrections(Tables(spark, tables_dir).cast())


def duplicate_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose lines arrived more than once."""
    return rep.duplicate_file_report(Tables(spark, tables_dir).landed())


def ohlc_consistency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted landed bars whose prices contradict each other."""
    return rep.ohlc_consistency_report(Tables(spark, tables_dir).cast())


def history_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing trading days inside each symbol's kept history."""
    return rep.history_coverage_gaps(Tables(spark, tables_dir).core())


def latest_bar_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's most recent kept bar with return and bands."""
    return rep.latest_bar_snapshot(Tables(spark, tables_dir).core())


def stale_symbols(spark: SparkSession, tables_dir: str, as_of: str = "2027-01-08", max_age_days: int = 7) -> DataFrame:
    """Symbols whose newest kept bar is older than ``max_age_days`` before ``as_of``."""
    return rep.stale_symbols(Tables(spark, tables_dir).core(), as_of, max_age_days)


def band_breakouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes outside the Bollinger bands."""
    return rep.band_breakouts(Tables(spark, tables_dir).core())


def monthly_volume_leaders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top symbols by monthly traded volume."""
    return rep.monthly_volume_leaders(Tables(spark, tables_dir).mart(), k)


def largest_opening_gaps(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Largest opening gaps of each month across symbols."""
    return rep.largest_opening_gaps(Tables(spark, tables_dir).core(), k)


def symbol_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: kept date range, bars, mart months and model rows."""
    return rep.symbol_coverage_summary(Tables(spark, tables_dir).core())


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily-return percentiles per month."""
    return rep.approx_return_quantiles(Tables(spark, tables_dir).core())


def approx_daily_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and approximate distinct symbols landed per day."""
    return rep.approx_daily_symbols(Tables(spark, tables_dir).landed())


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FORECAST_LOG).parquet(Tables(spark, tables_dir).path("forecast_log"))


def forecast_log_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest logged forecast per symbol and forecast month."""
    return flog.forecast_log_latest(_log(spark, tables_dir))


def forecast_change_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged forecast's price and percent change recomputed from its inputs."""
    return flog.forecast_change_pct(_log(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest logged forecasts against the realised monthly average close."""
    return flog.forecast_backtest(
        flog.forecast_log_latest(_log(spark, tables_dir)), Tables(spark, tables_dir).mart()
    )
