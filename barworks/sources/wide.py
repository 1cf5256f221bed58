"""Wide watch-list downloads: one column per field and ticker, turned into long bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.functions.parsing import PRICE_FIELDS, nan_to_null

#: Watch-list tickers by the lower-case root used in wide column names (field_root).
WATCH_LIST = {
    "kvr": "KVR.XA",
    "blq": "BLQ.XA",
    "zmt": "ZMT.XB",
    "wop": "WOP.XA",
    "jux": "JUX.XC",
    "feh": "FEH.XB",
}


def roots_present(wide: DataFrame, watch_list: dict[str, str]) -> list[str]:
    """Roots that have at least one field column in the table, in watch-list order."""
    cols = set(wide.columns)
    return [r for r in watch_list if any(f"{f}_{r}" in cols for f in PRICE_FIELDS)]


def flatten_quotes(wide: DataFrame, watch_list: dict[str, str] | None = None) -> DataFrame:
    """One row per download row and ticker with at least one numeric field; NaN becomes null.

    Each row is expanded into one struct per ticker with ``inline``, a narrow transformation:
    no shuffle, and the output grows only with the number of tickers.
    """
    watch_list = watch_list or WATCH_LIST
    cols = set(wide.columns)

    def field(f: str, root: str):
        name = f"{f}_{root}"
        return nan_to_null(F.col(name)).alias(f) if name in cols else F.lit(None).cast("double").alias(f)

    per_ticker = [
        F.struct(F.lit(watch_list[r]).alias("symbol"), *[field(f, r) for f in PRICE_FIELDS])
        for r in roots_present(wide, watch_list)
    ]
    long = wide.select(
        "batch_id", F.col("ts").cast("timestamp_ntz").alias("ts"),
        F.col("downloaded_at").cast("timestamp_ntz").alias("downloaded_at"),
        F.inline(F.array(*per_ticker)),
    )
    any_value = F.lit(False)
    for f in PRICE_FIELDS:
        any_value = any_value | F.col(f).isNotNull()
    return long.where(any_value)


def reconcile_with_core(flat: DataFrame, core: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Latest downloaded close per (symbol, date) against the core close of the same day.

    The join is left to the optimizer: with adaptive execution a small side is broadcast once its
    real size is known, otherwise both sides are shuffled on (symbol, trade_date).
    """
    latest = flat.where(F.col("close").isNotNull()).groupBy(
        "symbol", F.to_date("ts").alias("trade_date")
    ).agg(F.max(F.struct("downloaded_at", "batch_id", "close")).alias("_w")).select(
        "symbol", "trade_date", F.col("_w.close").alias("wide_close")
    )
    closes = core.select("symbol", "trade_date", F.col("close").alias("core_close"))
    joined = latest.join(closes, ["symbol", "trade_date"], "left")
    w, c = F.col("wide_close"), F.col("core_close")
    status = (
        F.when(c.isNull(), "missing_in_core")
        .when(F.abs(w - c) <= F.lit(rel_tol) * F.greatest(F.abs(w), F.abs(c)), "match")
        .otherwise("mismatch")
    )
    return joined.select("symbol", "trade_date", "wide_close", "core_close", status.alias("status"))
