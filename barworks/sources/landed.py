"""Landed quote files: reading them with a declared schema and typing their text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks import schemas
from barworks.functions.parsing import (
    PRICE_FIELDS,
    normalize_symbol,
    parse_number_text,
    parse_timestamp_text,
)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines with the declared schema; Parquet binds the columns by name."""
    return spark.read.schema(schemas.LANDED_BARS).parquet(path)


def ingest_bars(landed: DataFrame, symbols: Iterable[str] | None = None) -> DataFrame:
    """Landed lines of the requested symbols, text kept as landed, symbol normalised.

    Matching ignores case and surrounding blanks on both sides. With ``symbols`` given and no
    matching line, raises instead of returning an empty table.
    """
    out = landed.withColumn("symbol", normalize_symbol("symbol")).select(*schemas.CAST_BAR_COLUMNS)
    wanted = None
    if symbols is not None:
        wanted = sorted({s.strip().upper() for s in symbols})
        out = out.where(F.col("symbol").isin(wanted))
    if out.isEmpty():
        raise ValueError(f"no landed bars for symbols {wanted if wanted is not None else 'any'}")
    return out


def cast_bars(landed: DataFrame) -> DataFrame:
    """Landed lines typed: normalised symbol, naive timestamp and doubles; junk becomes null."""
    return landed.select(
        normalize_symbol("symbol").alias("symbol"),
        parse_timestamp_text("ts").alias("ts"),
        *[parse_number_text(c).alias(c) for c in PRICE_FIELDS],
        "batch_id",
        "line_no",
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
    )
