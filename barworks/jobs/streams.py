"""Streaming jobs run over the files available now, each in its run folder with a checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.plans.inputs import Tables
from barworks.plans.layout import layout_for
from barworks.streaming import monitors, refresh, topic_bars
from barworks.streaming.batches import table_glob


def incremental_refresh(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Folds landed files into history as they arrive and returns the current monthly mart."""
    layout = layout_for(spark, tables_dir, ["bar_history", "landed_bars"])
    return refresh.incremental_refresh(
        spark, layout, Tables(spark, tables_dir).history(), table_glob(tables_dir, "landed_bars"),
        max_files_per_trigger,
    )


def stream_topic_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumes the bar topic into a bars table keyed by (symbol, trade_date)."""
    layout = layout_for(spark, tables_dir, ["bar_topic"])
    return topic_bars.stream_topic_bars(spark, layout, table_glob(tables_dir, "bar_topic"))


def stream_landing_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: files, lines, rejected lines and symbols, kept current as files land."""
    layout = layout_for(spark, tables_dir, ["landed_bars"])
    return monitors.stream_landing_monitor(spark, layout, table_glob(tables_dir, "landed_bars"))


def stream_latest_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's newest accepted landed bar, kept in streaming state."""
    layout = layout_for(spark, tables_dir, ["landed_bars"])
    return monitors.stream_latest_bar(spark, layout, table_glob(tables_dir, "landed_bars"))


def stream_publish_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted landed bar as one keyed JSON message, forwarded as its file lands."""
    layout = layout_for(spark, tables_dir, ["landed_bars"])
    return monitors.stream_publish_bars(spark, layout, table_glob(tables_dir, "landed_bars"))
