"""Comparing a Spark result with a DuckDB expected result, row by row with a tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

INPUT_TABLES = ("landed_bars", "bar_history", "bar_topic", "wide_quotes", "forecast_log")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    """Runs ``sql`` in an in-process DuckDB with each input table as a view of its Parquet file."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir.rstrip('/')}/{name}.parquet')"
        )
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    pdf = pdf[cols].astype(object).where(pdf[cols].notna(), None)
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]

    def key(r):
        return tuple((v is None, str(type(v)), v if v is not None and not isinstance(v, tuple) else 0) for v in r)

    return sorted(rows, key=key)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (
            isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
            and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
        )
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and type(a) is not type(b):
        # One side is a date and the other a datetime (pandas widens DuckDB dates).
        def as_date(v):
            return v.date() if isinstance(v, datetime.datetime) else v

        return as_date(a) == as_date(b)
    return a == b


def mismatches(spark_df: DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9,
               limit: int = 5) -> list[str]:
    """Differences between the two tables (columns by name, rows in sorted order)."""
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return [f"expected result lacks columns {missing}"]
    got = _rows(spark_df.toPandas(), cols)
    want = _rows(expected, cols)
    if len(got) != len(want):
        return [f"row count {len(got)} != {len(want)}"]
    out = []
    for g, w in zip(got, want):
        bad = [c for c, a, b in zip(cols, g, w) if not _close(a, b, rel, abs_)]
        if bad:
            out.append(f"{bad}: got {g} want {w}")
            if len(out) >= limit:
                break
    return out
