"""Monthly figures that changed after they were published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks import schemas
from barworks.operators.indicators import core_layer
from barworks.operators.mart import monthly_mart
from barworks.operators.merge import arrivals, daily_bars_from_arrivals

KEYS = ["symbol", "year", "month"]
TOLERANCE = 1e-9


def _differs(name: str, is_date: bool) -> Column:
    old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
    if is_date:
        return ~old.eqNullSafe(new)
    apart = F.abs(new - old) > TOLERANCE * F.greatest(F.lit(1.0), F.abs(old), F.abs(new))
    return (old.isNull() != new.isNull()) | F.coalesce((old != new) & apart, F.lit(False))


def mart_restatements(history: DataFrame, cast: DataFrame, cutoff: str) -> DataFrame:
    """Months over at ``cutoff`` whose mart row was added, removed or changed by files landed since.

    Only symbols with lines landed after the cutoff can have such months, so both marts are
    built for these alone.
    """
    moment = F.lit(cutoff).cast("timestamp_ntz")
    touched = cast.where((F.col("landed_at") > moment) & F.col("ts").isNotNull()).select("symbol").distinct()
    arrived = arrivals(history, cast).join(touched, "symbol", "left_semi")
    known = F.col("landed_at").isNull() | (F.col("landed_at") <= moment)

    def mart(rows: DataFrame) -> DataFrame:
        over = F.add_months(F.make_date("year", "month", F.lit(1)), 1).cast("timestamp_ntz") <= moment
        return monthly_mart(core_layer(daily_bars_from_arrivals(rows))).where(over)

    figures = [c for c in schemas.MART_COLUMNS if c not in KEYS]
    side = lambda rows, name: mart(rows).select(*KEYS, F.struct(*figures).alias(name))
    both = side(arrived.where(known), "old").join(side(arrived, "new"), KEYS, "full")
    changed = F.array_compact(F.array(*(F.when(_differs(c, c == "last_date"), F.lit(c)) for c in figures)))
    status = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(changed) > 0, "changed")
    shown = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("avg_adj_close", "total_volume") for side in ("old", "new")]
    return both.select(
        *KEYS, status.alias("status"), F.when(status == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"), *shown,
    ).where("status is not null")
