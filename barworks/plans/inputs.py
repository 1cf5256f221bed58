"""Loading the input tables from a folder of Parquet tables and deriving the shared layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.operators.indicators import business_layer, core_layer
from barworks.operators.mart import monthly_mart
from barworks.operators.merge import daily_bars_from_sources, upsert_history
from barworks.session import table_path
from barworks.sources.history import read_history_file
from barworks.sources.landed import cast_bars, read_landed


class Tables:
    """The input tables of one folder, and lazily planned layers derived from them.

    Nothing is computed here: each method returns a DataFrame plan that Spark optimises as a
    whole with whatever the caller adds on top.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def landed(self) -> DataFrame:
        return read_landed(self.spark, self.path("landed_bars"))

    def history(self) -> DataFrame:
        return read_history_file(self.spark, self.path("bar_history"))

    def cast(self) -> DataFrame:
        return cast_bars(self.landed())

    def merged(self) -> DataFrame:
        return upsert_history(self.history(), self.cast())

    def daily(self) -> DataFrame:
        return daily_bars_from_sources(self.history(), self.cast())

    def core(self) -> DataFrame:
        return core_layer(self.daily())

    def business(self) -> DataFrame:
        return business_layer(self.core())

    def mart(self) -> DataFrame:
        # business equals core on core's output, so the mart is rolled up from core directly;
        # the business job still recomputes and checks it when it is run as a layer.
        return monthly_mart(self.core())
