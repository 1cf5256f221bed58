"""Monthly rollup of business bars: one row per symbol and calendar month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks import schemas

#: Mean columns of the mart and the business column each averages.
MONTHLY_MEANS = (
    ("avg_open", "open"),
    ("avg_adj_close", "adj_close"),
    ("avg_vwap", "vwap"),
    ("avg_ma20", "ma20"),
    ("avg_std20", "std20"),
    ("avg_return_pct", "return_pct"),
    ("avg_gap_pct", "gap_pct"),
    ("avg_cum_return", "cum_return"),
)


def require_columns(df: DataFrame, names, what: str = "input") -> DataFrame:
    """Raises naming every missing column; extra columns pass. Runs no job."""
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Raises when the table is empty (a cheap job that stops at the first row)."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty")
    return df


def _month_keys() -> list[Column]:
    return [
        F.year("trade_date").cast("int").alias("year"),
        F.month("trade_date").cast("int").alias("month"),
    ]


def monthly_aggregates() -> dict[str, Column]:
    """Every mart measure, by name, as an aggregate over a month's bars."""
    aggs = {name: F.avg(src) for name, src in MONTHLY_MEANS}
    aggs["total_volume"] = F.sum("volume")
    aggs["max_upper_band"] = F.max("upper_band")
    aggs["min_lower_band"] = F.min("lower_band")
    aggs["last_date"] = F.max("trade_date")
    return aggs


def monthly_rollup(business: DataFrame, measures: list[str]) -> DataFrame:
    """The requested mart measures per (symbol, year, month), with the keys first."""
    aggs = monthly_aggregates()
    return business.groupBy("symbol", *_month_keys()).agg(*[aggs[m].alias(m) for m in measures])


def monthly_mart(business: DataFrame) -> DataFrame:
    """The full monthly mart; fails naming any required column the input lacks."""
    require_columns(business, ["symbol", "trade_date", *schemas.MART_INPUTS], "business layer")
    return monthly_rollup(business, schemas.MART_COLUMNS[3:])
