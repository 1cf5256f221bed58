"""Continuous consumption of the bar topic into a bars table keyed by (symbol, trade_date)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks import schemas
from barworks.plans.layout import Layout
from barworks.sources.topic import BAR_FIELDS, decode_topic
from barworks.streaming.batches import (
    current_generation,
    landed_stream,
    mark_ready,
    read_batches,
    run_available,
    write_batch,
)

_BAR_DDL = ("symbol string, trade_date date, timestamp timestamp_ntz, partition int, offset bigint, "
            "open double, high double, low double, close double, volume double")


class TopicTables:
    """Folders of the topic consumer: per-batch winners and quarantine, in generations."""

    def __init__(self, layout: Layout, spark: SparkSession | None = None):
        self.root = layout.sub("topic_stream")
        self.checkpoint = f"{self.root}/checkpoint"
        self.quarantine = f"{self.root}/quarantine"
        self.use_generation(current_generation(spark, self.root) if spark is not None else 0)

    def use_generation(self, generation: int) -> None:
        self.generation = generation
        self.bars = f"{self.root}/gen={generation}/bars_log"
        self.ready = f"{self.root}/gen={generation}/_READY"


def _winners(decoded: DataFrame) -> DataFrame:
    """Per (symbol, trade_date), the ok message latest by (timestamp, partition, offset)."""
    packed = F.struct("timestamp", "partition", "offset", *BAR_FIELDS)
    return decoded.where(F.col("status") == "ok").groupBy("symbol", "trade_date").agg(
        F.max(packed).alias("_n")
    ).select("symbol", "trade_date", "_n.*")


def bars_table(spark: SparkSession, tables: TopicTables) -> DataFrame:
    """The current bars table: the winning message of each key over every batch so far."""
    logged = read_batches(spark, tables.bars, _BAR_DDL)
    return _winners(logged.withColumn("status", F.lit("ok"))).select(
        "symbol", "trade_date", *BAR_FIELDS, "partition", "offset"
    )


def compact(spark: SparkSession, layout: Layout) -> int:
    """Folds the current generation's batch folders into the winning row per key, stored as one
    folder of the next generation under the newest batch id. Run it while the stream is
    stopped; the older generation is left in place. Returns the new generation number."""
    tables = TopicTables(layout, spark)
    logged = read_batches(spark, tables.bars, _BAR_DDL)
    if logged.isEmpty():
        return tables.generation
    last = logged.agg(F.max("batch")).first()[0]
    winners = _winners(logged.drop("batch").withColumn("status", F.lit("ok")))
    target = TopicTables(layout)
    target.use_generation(tables.generation + 1)
    write_batch(winners, target.bars, last)
    mark_ready(spark, target.ready)
    return target.generation


def stream_topic_bars(spark: SparkSession, layout: Layout, topic_path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Consumes every available topic record; bad ones are quarantined with their raw value."""
    tables = TopicTables(layout, spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_topic(batch)
        write_batch(
            decoded.where(F.col("status") == "bad").select("partition", "offset", "timestamp", "raw_value"),
            tables.quarantine, batch_id,
        )
        write_batch(_winners(decoded), tables.bars, batch_id)

    run_available(landed_stream(spark, topic_path, schemas.BAR_TOPIC, max_files_per_trigger),
                  tables.checkpoint, handle)
    return bars_table(spark, tables)
