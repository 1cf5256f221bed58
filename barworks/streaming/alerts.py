"""Alerts for closes on the bar topic that leave the bands known from the symbol's earlier bars.

A run first stores the current core bars, sorted by symbol and dealt into buckets. Each micro-batch
then reads only the buckets of the symbols it holds, and meets every message with the last bar
before its date. Alerts go to a folder for each batch, so a batch that is replayed replaces its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks import schemas
from barworks.plans.layout import Layout
from barworks.sinks.layers import write_layer
from barworks.sources.topic import decode_topic
from barworks.streaming.batches import landed_stream, read_batches, run_available, write_batch

#: Core bars in a bucket.
BUCKET_BARS = 2_000_000

ALERTS = ("symbol string, trade_date date, close double, side string, reference_date date, upper_band double, lower_band double")


def band_alerts(messages: DataFrame, bars: DataFrame) -> DataFrame:
    """Alerts for messages (symbol, trade_date, close) whose close is outside the bands of the last earlier bar."""
    known = bars.select("symbol", "trade_date", F.lit(None).cast("double").alias("close"), F.struct(
        F.col("trade_date").alias("reference_date"), "upper_band", "lower_band").alias("bar"))
    asked = messages.where("close is not null").select("symbol", "trade_date", "close").distinct()
    both = known.unionByName(asked, allowMissingColumns=True)
    # Whole days before the message's own.
    earlier = Window.partitionBy("symbol").orderBy(F.unix_date("trade_date")).rangeBetween(Window.unboundedPreceding, -1)
    met = both.withColumn("_bar", F.max("bar").over(earlier)).where("close is not null").select("symbol", "trade_date", "close", "_bar.*")
    side = F.when(F.col("close") > F.col("upper_band"), "above").when(F.col("close") < F.col("lower_band"), "below")
    return met.withColumn("side", side).where("side is not null").select(
        "symbol", "trade_date", "close", "side", "reference_date", "upper_band", "lower_band")


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int")


def store_bars(core: DataFrame, path: str, bucket_bars: int = BUCKET_BARS) -> int:
    """Stores what alerts need of the core bars, in buckets of symbols; returns the number of buckets."""
    bars = core.select("symbol", "trade_date", "upper_band", "lower_band")
    write_layer(bars, f"{path}/all")
    stored = core.sparkSession.read.parquet(f"{path}/all")
    buckets = max(1, -(-stored.count() // bucket_bars))
    dealt = stored.withColumn("bucket", _bucket(buckets))
    dealt.repartition(buckets, "bucket").sortWithinPartitions("bucket", "symbol", "trade_date").write.partitionBy("bucket").parquet(f"{path}/buckets")
    return buckets


def stream_band_alerts(spark: SparkSession, layout: Layout, core: DataFrame, topic_path: str,
                       max_files_per_trigger: int | None = None, bucket_bars: int = BUCKET_BARS) -> DataFrame:
    """Reads every new topic message and returns all alerts so far, one for each symbol, date and close."""
    root = layout.sub("band_alerts")
    path = f"{root}/bars/{uuid.uuid4().hex}"
    buckets = store_bars(core, path, bucket_bars)

    def handle(batch: DataFrame, batch_id: int) -> None:
        messages = decode_topic(batch).where("status = 'ok' and close is not null").select("symbol", "trade_date", "close").distinct().persist()
        try:
            # A number for each bucket at most.
            held = [r[0] for r in messages.select(_bucket(buckets)).distinct().collect()]
            bars = spark.read.parquet(f"{path}/buckets").where(F.col("bucket").isin(held))
            bars = bars.join(messages.select("symbol").distinct(), "symbol", "left_semi")
            write_batch(band_alerts(messages, bars), f"{root}/alerts", batch_id)
        finally:
            messages.unpersist()

    run_available(landed_stream(spark, topic_path, schemas.BAR_TOPIC, max_files_per_trigger), f"{root}/checkpoint", handle)
    # A message that comes again keeps its first alert.
    first = F.min_by(F.struct("side", "reference_date", "upper_band", "lower_band"), "batch").alias("_a")
    return read_batches(spark, f"{root}/alerts", ALERTS).groupBy("symbol", "trade_date", "close").agg(first).select(
        "symbol", "trade_date", "close", "_a.*")
