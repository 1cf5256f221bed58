"""Merging landed lines into the stored history: newest arrival of each bar wins whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks import schemas
from barworks.operators.cleaning import ARRIVAL, keep_last_by
from barworks.sources.history import clean_history

_VALUES = schemas.HISTORY_COLUMNS[2:]
# The per-date bar drops the stored adjusted close: the close replaces it downstream.
_DAILY_VALUES = ["open", "high", "low", "close", "volume"]


def arrivals(history: DataFrame, cast: DataFrame, cutoff=None) -> DataFrame:
    """History and typed landed lines as one table with an arrival order.

    Every history row comes before every landed line (``_side`` 0 against 1); landed lines
    arrive by (landed_at, batch_id, line_no). Rows without a timestamp take no part. With a
    ``cutoff``, only lines landed at or before it are used.
    """
    hist = clean_history(history).select(
        "symbol", "ts", F.lit(0).alias("_side"),
        F.lit(None).cast("timestamp_ntz").alias("landed_at"),
        F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(None).cast("bigint").alias("line_no"),
        *_VALUES,
    )
    landed = cast.where(F.col("ts").isNotNull())
    if cutoff is not None:
        landed = landed.where(F.col("landed_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    landed = landed.select("symbol", "ts", F.lit(1).alias("_side"), *ARRIVAL, *_VALUES)
    return hist.unionByName(landed)


_ORDER = ["_side", *ARRIVAL]


def upsert_history(history: DataFrame, cast: DataFrame, cutoff=None) -> DataFrame:
    """One row per (symbol, ts): the last arrival wins whole, nulls included; nothing deleted."""
    merged = keep_last_by(arrivals(history, cast, cutoff), ["symbol", "ts"], _ORDER, _VALUES)
    return merged.select(*schemas.HISTORY_COLUMNS)


def dedup_by_date(merged: DataFrame) -> DataFrame:
    """One bar per (symbol, calendar date): the one with the latest timestamp, unvalidated.

    ``merged`` has no re-deliveries any more, so its rows are dealt by symbol at once. The indicators
    that follow then need no further shuffle or sort.
    """
    dated = merged.repartition("symbol").withColumn("trade_date", F.to_date("ts"))
    out = keep_last_by(dated, ["symbol", "trade_date"], ["ts"], ["ts", *_VALUES])
    return out.select("symbol", "trade_date", "ts", *_DAILY_VALUES)


def daily_bars_from_sources(history: DataFrame, cast: DataFrame) -> DataFrame:
    """The merge and the per-date choice in one aggregation.

    The bar a date keeps is the latest timestamp of that date, and for that timestamp the last
    arrival. Ordering by (ts, arrival) inside one ``(symbol, trade_date)`` group gives the same
    row as merging first and choosing per date afterwards, with one shuffle instead of two.
    """
    return daily_bars_from_arrivals(arrivals(history, cast))


def daily_bars_from_arrivals(arrived: DataFrame) -> DataFrame:
    """Per-date bars from rows already in the ``arrivals`` layout (side and arrival columns)."""
    dated = arrived.withColumn("trade_date", F.to_date("ts"))
    out = keep_last_by(dated, ["symbol", "trade_date"], ["ts", *_ORDER], ["ts", *_DAILY_VALUES])
    return out.select("symbol", "trade_date", "ts", *_DAILY_VALUES)


def landing_day_deltas(cast: DataFrame) -> DataFrame:
    """Each landing day's contribution: per (day, symbol, ts), that day's last-arriving line.

    A day's delta holds exactly the rows that day's fold changes, with their arrival order kept,
    so the history after any day is the base folded with the deltas of that day and earlier.
    """
    dated = cast.where(F.col("ts").isNotNull()).withColumn("landing_day", F.to_date("landed_at"))
    out = keep_last_by(dated, ["landing_day", "symbol", "ts"], list(ARRIVAL), [*ARRIVAL, *_VALUES])
    return out.select("landing_day", "symbol", "ts", *ARRIVAL, *_VALUES)


def fold_deltas(history: DataFrame, deltas: DataFrame, through_day=None) -> DataFrame:
    """The history after folding in every landing day up to ``through_day`` (default all)."""
    if through_day is not None:
        deltas = deltas.where(F.col("landing_day") <= F.lit(through_day).cast("date"))
    hist = clean_history(history).select(
        "symbol", "ts", F.lit(0).alias("_side"), F.lit(None).cast("date").alias("landing_day"),
        F.lit(None).cast("timestamp_ntz").alias("landed_at"),
        F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast("bigint").alias("line_no"), *_VALUES,
    )
    days = deltas.select("symbol", "ts", F.lit(1).alias("_side"), "landing_day", *ARRIVAL, *_VALUES)
    merged = keep_last_by(
        hist.unionByName(days), ["symbol", "ts"], ["_side", "landing_day", *ARRIVAL], _VALUES
    )
    return merged.select(*schemas.HISTORY_COLUMNS)


def union_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """History with a batch appended, columns aligned by name; columns a side lacks are null."""
    return history.unionByName(batch, allowMissingColumns=True)
