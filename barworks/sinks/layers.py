"""Writing and reading Parquet layers, with a row-count audit taken during the write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barworks.sources.history import path_exists


@dataclass
class LayerAudit:
    """Figures observed while a layer was written."""

    rows: int
    null_dates: int
    latest_date: object


def write_layer(df: DataFrame, path: str, date_col: str | None = None, partition_by: list[str] | None = None) -> LayerAudit:
    """Replaces the layer at ``path`` and returns its row count, null dates and latest date.

    The figures come from an ``Observation`` collected by the write itself, so auditing costs
    no second pass over the data.
    """
    obs = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")]
    if date_col is not None:
        metrics += [
            F.count_if(F.col(date_col).isNull()).alias("null_dates"),
            F.max(F.to_date(F.col(date_col))).alias("latest_date"),
        ]
    writer = df.observe(obs, *metrics).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    got = obs.get
    return LayerAudit(int(got.get("rows", 0)), int(got.get("null_dates", 0) or 0), got.get("latest_date"))


def read_layer(spark: SparkSession, path: str, what: str = "layer") -> DataFrame:
    """A written layer; a missing path is an error, never an empty table."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"{what} not found at {path}")
    return spark.read.parquet(path)
