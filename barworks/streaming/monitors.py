"""Streaming monitors of the landing area: per-day counts, each symbol's newest bar, forwarding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks import schemas
from barworks.operators.cleaning import line_outcome
from barworks.plans.layout import Layout
from barworks.sinks.messages import json_value, publish
from barworks.sources.landed import cast_bars
from barworks.streaming.batches import (
    landed_stream,
    read_batches,
    read_by_month,
    run_available,
    write_batch,
    write_by_month,
)

_COUNT_DDL = "landing_day date, batch_id bigint, symbol string, lines bigint, rejected bigint, batch int"
_LATEST_DDL = ("symbol string, ts timestamp_ntz, landed_at timestamp_ntz, batch_id bigint, "
               "line_no bigint, close double, volume double")


def _summarise_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("landing_day").agg(
        F.count_distinct("batch_id").alias("files"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("rejected").cast("bigint").alias("rejected"),
        F.count_distinct("symbol").alias("symbols"),
    )


def stream_landing_monitor(spark: SparkSession, layout: Layout, landing_path: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per landing day: files, lines, rejected lines and distinct symbols, kept current.

    Each batch stores partial counts per (day, file, symbol) by landing month. After it,
    only the months that it holds are summed up again in the monitor table. A file seen in several
    batches counts once, and repeated lines count every time.
    """
    root = layout.sub("landing_monitor")
    counts_root, table = f"{root}/counts", f"{root}/table"

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = cast_bars(batch).withColumn("outcome", line_outcome())
        counts = typed.groupBy(F.to_date("landed_at").alias("landing_day"), "batch_id", "symbol").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("outcome") != "accepted").cast("bigint").alias("rejected"),
        )
        counts = counts.persist()
        try:
            write_by_month(counts, counts_root, batch_id)
            write_by_month(_summarise_counts(read_by_month(spark, counts_root, _COUNT_DDL, like=counts)), table)
        finally:
            counts.unpersist()

    run_available(landed_stream(spark, landing_path, schemas.LANDED_BARS, max_files_per_trigger),
                  f"{root}/checkpoint", handle)
    ddl = "landing_day date, files bigint, lines bigint, rejected bigint, symbols bigint"
    return read_by_month(spark, table, ddl).drop("landing_month")


def _accepted(batch: DataFrame) -> DataFrame:
    return cast_bars(batch).where(line_outcome() == "accepted")


def stream_latest_bar(spark: SparkSession, layout: Layout, landing_path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Each symbol's newest accepted bar: largest ts, then latest arrival, kept in stream state.

    The per-symbol maximum is a stateful streaming aggregation: Spark keeps one row per symbol
    in its checkpointed state store, and every batch emits only the symbols it changed.
    """
    root = layout.sub("latest_bar")
    packed = F.struct("ts", "landed_at", "batch_id", "line_no", "close", "volume")
    stream = landed_stream(spark, landing_path, schemas.LANDED_BARS, max_files_per_trigger)
    newest = _accepted(stream).groupBy("symbol").agg(F.max(packed).alias("_n")).select("symbol", "_n.*")

    def handle(updates: DataFrame, batch_id: int) -> None:
        write_batch(updates, f"{root}/updates", batch_id)

    writer = newest.writeStream.outputMode("update").foreachBatch(handle).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    updates = read_batches(spark, f"{root}/updates", _LATEST_DDL)
    return updates.groupBy("symbol").agg(F.max(packed).alias("_n")).select(
        "symbol", "_n.ts", "_n.close", "_n.volume", "_n.batch_id", "_n.landed_at"
    )


def bar_messages(accepted: DataFrame) -> DataFrame:
    """Keyed JSON messages of accepted lines: symbol, trade date and the five values."""
    bar = accepted.select(
        "symbol", F.to_date("ts").alias("trade_date"), "open", "high", "low", "close", "volume"
    )
    return bar.select(F.col("symbol").alias("key"), json_value(bar.columns).alias("value"))


def stream_publish_bars(spark: SparkSession, layout: Layout, landing_path: str, topic: str = "daily-bars",
                        servers: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Forwards every accepted landed line once as a keyed JSON message, however late it lands.

    Copies of a line share (batch_id, line_no) and landing time. The keys sent so far are stored
    by landing month, and a batch is compared with those of its own months only. They are stored after
    the messages are sent, so a stopped batch is sent again rather than lost. Messages
    are also kept in the run folder, and sent to a topic if ``servers`` is given; the result is the set of messages sent.
    """
    root = layout.sub("publish_bars")
    keys = f"{root}/keys"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = _accepted(batch).withColumn("landing_day", F.to_date("landed_at"))
        lines = lines.dropDuplicates(["batch_id", "line_no"]).persist()
        try:
            sent = read_by_month(spark, keys, "batch_id bigint, line_no bigint, batch int", like=lines)
            sent = sent.where(F.col("batch") < batch_id).select("batch_id", "line_no")
            same = lines["batch_id"].eqNullSafe(sent["batch_id"]) & lines["line_no"].eqNullSafe(sent["line_no"])
            messages = bar_messages(lines.join(sent, same, "left_anti"))
            write_batch(messages, f"{root}/sent", batch_id)
            if servers:
                publish(spark.read.parquet(f"{root}/sent/batch={batch_id}"), topic, servers)
            write_by_month(lines.select("landing_day", "batch_id", "line_no"), keys, batch_id)
        finally:
            lines.unpersist()

    run_available(landed_stream(spark, landing_path, schemas.LANDED_BARS, max_files_per_trigger),
                  f"{root}/checkpoint", handle)
    return read_batches(spark, f"{root}/sent", "key string, value string").select("key", "value").distinct()
