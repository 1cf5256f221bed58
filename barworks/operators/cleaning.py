"""Validation and arrival-order deduplication of typed landed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks import schemas
from barworks.functions.parsing import CHECKED_FIELDS

#: Arrival order of landed lines: landing time, then file, then line within the file.
ARRIVAL = ("landed_at", "batch_id", "line_no")

OUTCOMES = ("bad_date", "bad_number", "negative", "accepted")


def line_outcome(typed: dict[str, Column] | None = None) -> Column:
    """First problem of a typed line: bad_date, bad_number, negative, or accepted.

    ``typed`` maps ts and the checked fields to typed expressions (default: the columns of those
    names). adj_close is not checked; it is replaced by close downstream.
    """
    typed = typed or {}

    def col(name: str) -> Column:
        return typed.get(name, F.col(name))

    any_null = F.lit(False)
    any_negative = F.lit(False)
    for c in CHECKED_FIELDS:
        any_null = any_null | col(c).isNull()
        any_negative = any_negative | (col(c) < 0)
    return (
        F.when(col("ts").isNull(), "bad_date")
        .when(any_null, "bad_number")
        .when(any_negative, "negative")
        .otherwise("accepted")
    )


def is_valid_bar() -> Column:
    """Date present, and open, high, low, close and volume present and non-negative."""
    cond = F.col("ts").isNotNull()
    for c in CHECKED_FIELDS:
        cond = cond & F.col(c).isNotNull() & (F.col(c) >= 0)
    return cond


def valid_bars(cast: DataFrame) -> DataFrame:
    """Typed lines that can become bars: zero passes, null and negatives fail."""
    return cast.where(is_valid_bar())


def keep_last_by(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One whole row per key: the one largest in ``order`` (ties resolved by the values).

    Expressed as ``max`` over a struct led by the order columns, so Spark combines rows map-side
    before the shuffle: a key that arrives thousands of times is reduced in every task first and
    never gathers its copies in one place, unlike a ``row_number`` window. A value that is also an
    order column is sent once.
    """
    places = {c: f"_o{i}" for i, c in enumerate(order)}
    packed = F.struct(
        *[F.col(c).alias(place) for c, place in places.items()],
        *[F.col(c) for c in values if c not in places],
    )
    return df.groupBy(*keys).agg(F.max(packed).alias("_w")).select(
        *keys, *[F.col(f"_w.{places.get(c, c)}").alias(c) for c in values]
    )


def dedup_keep_last(cast: DataFrame) -> DataFrame:
    """One typed line per (symbol, ts), the last to arrive, kept whole with its nulls."""
    values = [c for c in schemas.CAST_BAR_COLUMNS if c not in ("symbol", "ts")]
    out = keep_last_by(
        cast.where(F.col("ts").isNotNull()),
        ["symbol", "ts"],
        list(ARRIVAL),
        values,
    )
    return out.select(*schemas.CAST_BAR_COLUMNS)
