"""One daily history from several feeds, each filling the gaps of the ones before it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUES = ("open", "high", "low", "close", "volume")
TOLERANCE = 1e-9


def latest_downloads(flat: DataFrame) -> DataFrame:
    """Per (symbol, trade_date), the newest downloaded row, whole."""
    newest = F.max(F.struct("downloaded_at", "batch_id", "ts", *VALUES)).alias("_n")
    return flat.groupBy("symbol", F.to_date("ts").alias("trade_date")).agg(newest).select(
        "symbol", "trade_date", *(F.col(f"_n.{v}").alias(v) for v in VALUES))


def consolidated_history(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per (symbol, trade_date) from the first source in order that has a valid bar for it.

    Each source has at most one bar a day. A bar is valid if all its values are there and none is
    negative; values of different sources are never mixed. ``offers`` counts the valid bars and
    ``agree`` says whether all their closes equal the chosen one. All in one aggregation.
    """
    valid = reduce(lambda a, b: a & b, (F.coalesce(F.col(v) >= 0, F.lit(False)) for v in VALUES))
    offers = reduce(DataFrame.unionByName, (
        bars.where(valid).select("symbol", "trade_date", F.struct(F.lit(rank).alias("rank"), F.lit(name).alias("source"), *VALUES).alias("offer"))
        for rank, (name, bars) in enumerate(sources.items())))
    chosen = offers.groupBy("symbol", "trade_date").agg(
        F.min("offer").alias("c"), F.count("*").cast("int").alias("offers"), F.min("offer.close").alias("low"), F.max("offer.close").alias("high"))
    # If the closes furthest from the chosen one are near enough, so are all others.
    near = lambda other: F.abs(other - F.col("c.close")) <= TOLERANCE * F.greatest(other, F.col("c.close"))
    return chosen.select("symbol", "trade_date", *(F.col(f"c.{v}").alias(v) for v in VALUES), F.col("c.source").alias("source"), "offers",
                         (near(F.col("low")) & near(F.col("high"))).alias("agree"))
