"""Every version of every bar with the time in which it was the known one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks import schemas
from barworks.operators.cleaning import ARRIVAL, keep_last_by
from barworks.operators.merge import arrivals

VALUES = schemas.HISTORY_COLUMNS[2:]


def bar_versions(history: DataFrame, cast: DataFrame) -> DataFrame:
    """One row for each version of a (symbol, ts), numbered from 1, with ``valid_from`` and ``valid_to``.

    A stored bar is known from the outset (null). A landed line starts a new version if a value
    differs from the version before; of lines landed at one time the last counts. They are
    reduced to one for each landing time first, so a bar that is delivered over and over doesn't gather.
    """
    landings = keep_last_by(arrivals(history, cast), ["symbol", "ts", "_side", "landed_at"], list(ARRIVAL[1:]), VALUES)
    in_order = Window.partitionBy("symbol", "ts").orderBy("_side", "landed_at")
    values = F.struct(*VALUES)
    changed = landings.withColumn("_new", (F.row_number().over(in_order) == 1) | ~values.eqNullSafe(F.lag(values).over(in_order)))
    return changed.where("_new").select(
        "symbol", "ts", F.row_number().over(in_order).alias("version"), F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_order).alias("valid_to"), *VALUES)


def known_at(versions: DataFrame, moment: str) -> DataFrame:
    """The history as it was known at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    since, until = F.col("valid_from"), F.col("valid_to")
    return versions.where((since.isNull() | (since <= at)) & (until.isNull() | (until > at))).select(*schemas.HISTORY_COLUMNS)
