"""Incremental refresh: fold newly landed files into history and keep the layers current.

The refresh keeps a log of merged lines, bucketed by a hash of the symbol. It starts with the
stored history (batch -1); then every micro-batch

1. reduces its typed lines to the last arrival per (symbol, ts) and appends them to the log as
   the batch's own folder, split by bucket;
2. finds each symbol's earliest changed date and recomputes core, business and the monthly mart
   from there on. They go on from a small table with each symbol's last bars, so a day's files cost
   a day's work, not a rebuild. Stored core rows are read only for symbols with a change further back;
3. records the symbols and dates last. Until then readers see the state before the batch.

A layer's row is current until a later batch recomputes its symbol from its date or an earlier
one. A correction of any age is applied in the same way. The result does not depend on how files
were grouped into batches, since every logged line keeps its arrival order, and a replayed batch
rewrites its own folders with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks import schemas
from barworks.operators.cleaning import ARRIVAL, keep_last_by
from barworks.operators.indicators import (
    DEFAULT_LENGTH,
    add_indicators,
    complete_bars,
    typed_daily_bars,
    validate_daily,
)
from barworks.operators.mart import monthly_mart
from barworks.operators.merge import arrivals, daily_bars_from_arrivals
from barworks.plans.layout import Layout
from barworks.sources.history import path_exists
from barworks.sources.landed import cast_bars
from barworks.streaming.batches import (
    current_generation,
    landed_stream,
    mark_ready,
    read_batches,
    run_available,
    write_batch,
)

BASE_BATCH = -1
#: Number of symbol buckets in the line log; a batch reads only the buckets it touches.
BUCKETS = 16
#: Bars that a recomputation goes on from: those of the longest frame, and of the month that it starts in.
LAST_BARS = max(DEFAULT_LENGTH - 1, 31)
_ORDER = ["_side", *ARRIVAL]
_VALUES = schemas.HISTORY_COLUMNS[2:]


def symbol_bucket(col: str = "symbol"):
    return F.pmod(F.xxhash64(col), F.lit(BUCKETS)).cast("int").alias("bucket")


class RefreshTables:
    """Folders of one refresh job inside a run layout, in its current generation.

    Batch folders accumulate in a generation until ``compact`` folds them into the next one;
    readers and writers always use the newest complete generation.
    """

    def __init__(self, layout: Layout, spark: SparkSession | None = None):
        self.root = layout.sub("refresh")
        self.checkpoint = f"{self.root}/checkpoint"
        self.generation = current_generation(spark, self.root) if spark is not None else 0
        self.use_generation(self.generation)

    def use_generation(self, generation: int) -> None:
        self.generation = generation
        base = f"{self.root}/gen={generation}"
        self.lines = f"{base}/history_log"
        self.touched = f"{base}/touched"
        self.last_bars = f"{base}/last_bars"
        self.core = f"{base}/core_log"
        self.business = f"{base}/business_log"
        self.mart = f"{base}/mart_log"
        self.ready = f"{base}/_READY"


def _log_lines(arrived: DataFrame, tables: RefreshTables, batch_id: int) -> bool:
    """Appends the batch's last arrival per (symbol, ts) to the line log, split by bucket.

    Returns False, writing nothing, when the batch holds no line with a timestamp.
    """
    reduced = keep_last_by(arrived, ["symbol", "ts"], _ORDER, [*_ORDER, *_VALUES])
    if reduced.isEmpty():
        return False
    (
        # In time order, so that readers of recent days skip the rest of a file. Each task of the
        # reduction writes a file for each bucket; another shuffle would only make them fewer.
        reduced.select("symbol", "ts", *_ORDER, *_VALUES, symbol_bucket())
        .sortWithinPartitions("bucket", "ts")
        .write.mode("overwrite").partitionBy("bucket").parquet(f"{tables.lines}/batch={batch_id}")
    )
    return True


def _changed(lines: DataFrame) -> DataFrame:
    """Each symbol's earliest date among logged lines."""
    return lines.groupBy("symbol", "bucket").agg(F.min(F.to_date("ts")).alias("from_date"))


def logged_bars(lines: DataFrame) -> DataFrame:
    """Valid daily bars of logged lines, dealt by symbol as the indicators need them.

    The log holds a bar once for each batch at most, so a symbol's lines can meet at once.
    """
    return validate_daily(typed_daily_bars(daily_bars_from_arrivals(lines.repartition("symbol"))))


def _refresh_layers(spark: SparkSession, tables: RefreshTables, batch_id: int) -> None:
    """Recomputes every layer from the dates on that the batch changed, and stores it under its id.

    The first batch builds the layers of all symbols, so those of the stored history aren't built
    once alone and then again.
    """
    log = spark.read.option("basePath", tables.lines).parquet(f"{tables.lines}/batch=*").where(F.col("batch") <= batch_id)
    first = _touched(spark, tables, batch_id).isEmpty()
    changed, before = _changed(log if first else log.where(F.col("batch") == batch_id)).persist(), None
    try:
        # The bucket ids are bounded by BUCKETS, so the list is small whatever the batch size.
        start, buckets = changed.agg(F.min("from_date"), F.collect_set("bucket")).first()
        lines = (
            log.where(F.col("bucket").isin(buckets) & (F.col("ts") >= F.lit(start).cast("timestamp_ntz")))
            .join(changed, ["symbol", "bucket"]).where(F.to_date("ts") >= F.col("from_date"))
        )
        bars = logged_bars(lines)
        spans = changed.select("symbol", "from_date")
        if first:
            write_batch(add_indicators(bars), tables.core, batch_id)
            write_batch(_newest(_stored(spark, tables.core, batch_id)), tables.last_bars, batch_id)
        else:
            last = _stored(spark, tables.last_bars, _touched(spark, tables, batch_id).agg(F.max("batch")).first()[0])
            before = _bars_before(spark, tables, spans, last, batch_id).persist()
            write_batch(add_indicators(bars, earlier=_newest(before, DEFAULT_LENGTH - 1)), tables.core, batch_id)
            changed_bars = before.drop("from_date").unionByName(_stored(spark, tables.core, batch_id))
            others = last.join(spans, "symbol", "left_anti")
            write_batch(_newest(changed_bars).unionByName(others), tables.last_bars, batch_id)
        # Core bars are complete already, and their indicators are those of the business layer.
        write_batch(complete_bars(_stored(spark, tables.core, batch_id)), tables.business, batch_id)
        business = _stored(spark, tables.business, batch_id)
        if not first:
            # The month of the first changed date also holds earlier bars.
            older = before.where(F.col("trade_date") >= F.trunc("from_date", "month"))
            business = business.unionByName(older.select(*business.columns))
        write_batch(monthly_mart(business), tables.mart, batch_id)
        write_batch(spans, tables.touched, batch_id)
    finally:
        changed.unpersist()
        if before is not None:
            before.unpersist()


def _newest(core: DataFrame, bars: int = LAST_BARS) -> DataFrame:
    """Each symbol's last bars."""
    by_age = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    return core.withColumn("_age", F.row_number().over(by_age)).where(F.col("_age") <= bars).select(*schemas.CORE_COLUMNS)


def _bars_before(spark: SparkSession, tables: RefreshTables, spans: DataFrame, last: DataFrame, batch_id: int) -> DataFrame:
    """The last core bars before each symbol's first changed date, with that date.

    ``last`` holds every symbol's last bars. It is all that symbols with new days only need.
    """
    ends = last.groupBy("symbol").agg(F.max("trade_date").alias("_end"))
    dated = spans.join(ends, "symbol")
    known = last.join(dated.where("from_date > _end").drop("_end"), "symbol")
    corrected = dated.where("from_date <= _end").drop("_end")
    if corrected.isEmpty():
        return known
    stored = _view(spark, tables, "core", schemas.CORE_COLUMNS, batch_id).join(corrected, "symbol")
    return known.unionByName(_newest(stored.where("trade_date < from_date")).join(corrected, "symbol"))


def _stored(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(f"{root}/batch={batch_id}")


def _touched(spark: SparkSession, tables: RefreshTables, before: int | None = None) -> DataFrame:
    """Symbols and first recomputed dates of each finished batch (of those before ``before``)."""
    touched = read_batches(spark, tables.touched, "symbol string, from_date date")
    return touched if before is None else touched.where(F.col("batch") < before)


def _view(spark: SparkSession, tables: RefreshTables, which: str, columns: list[str],
          before: int | None = None) -> DataFrame:
    """A layer's current rows, or those that were current before a batch."""
    later = Window.partitionBy("symbol").orderBy("batch").rowsBetween(1, Window.unboundedFollowing)
    touched = _touched(spark, tables, before)
    until = touched.select("symbol", "batch", F.min("from_date").over(later).alias("_until"))
    rows = read_batches(spark, getattr(tables, which), ", ".join(f"{c} string" for c in columns))
    same = F.col("trade_date") < F.col("_until")
    if which == "mart":
        same = F.make_date("year", "month", F.lit(1)) < F.trunc("_until", "month")
    return rows.join(until, ["symbol", "batch"]).where(F.col("_until").isNull() | same).select(*columns)


def compact(spark: SparkSession, layout: Layout) -> int:
    """Folds every batch folder of the current generation into one folder of the next.

    Lines are reduced to the last arrival per (symbol, ts), and each layer keeps only its
    current rows, all stored under the newest batch id so later batches still supersede them.
    Run it while the stream is stopped. The older generation is left in place for retention
    tooling to remove; nothing reads it once the new generation is marked ready. Returns the
    new generation number.
    """
    tables = RefreshTables(layout, spark)
    touched = _touched(spark, tables)
    if touched.isEmpty():
        return tables.generation
    last = touched.agg(F.max("batch")).first()[0]
    lines = spark.read.option("basePath", tables.lines).parquet(f"{tables.lines}/batch=*")
    merged = keep_last_by(lines, ["symbol", "ts"], _ORDER, [*_ORDER, *_VALUES, "bucket"])
    views = {
        "touched": touched.groupBy("symbol").agg(F.min("from_date").alias("from_date")),
        "last_bars": _stored(spark, tables.last_bars, last),
        "core": current(spark, tables, "core", schemas.CORE_COLUMNS),
        "business": current(spark, tables, "business", schemas.CORE_COLUMNS),
        "mart": current(spark, tables, "mart", schemas.MART_COLUMNS),
    }
    target = RefreshTables(layout)
    target.use_generation(tables.generation + 1)
    merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{target.lines}/batch={last}")
    for name, df in reversed(views.items()):
        write_batch(df, getattr(target, name), last)
    mark_ready(spark, target.ready)
    return target.generation


def current(spark: SparkSession, tables: RefreshTables, which: str, columns: list[str]) -> DataFrame:
    """The layer's rows after every finished batch."""
    return _view(spark, tables, which, columns)


def incremental_refresh(spark: SparkSession, layout: Layout, base_history: DataFrame, landing_path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the refresh over every file available under ``landing_path`` and returns the mart."""
    tables = RefreshTables(layout, spark)
    no_lines = cast_bars(spark.createDataFrame([], schemas.LANDED_BARS))
    base = f"{tables.lines}/batch={BASE_BATCH}/_SUCCESS"
    if tables.generation == 0 and not path_exists(spark, base):
        _log_lines(arrivals(base_history, no_lines), tables, BASE_BATCH)

    def handle(batch: DataFrame, batch_id: int) -> None:
        empty_history = spark.createDataFrame([], schemas.BAR_HISTORY)
        if _log_lines(arrivals(empty_history, cast_bars(batch)), tables, batch_id):
            _refresh_layers(spark, tables, batch_id)

    stream = landed_stream(spark, landing_path, schemas.LANDED_BARS, max_files_per_trigger)
    run_available(stream, tables.checkpoint, handle)
    if path_exists(spark, base) and _touched(spark, tables).isEmpty():
        _refresh_layers(spark, tables, BASE_BATCH)
    return current(spark, tables, "mart", schemas.MART_COLUMNS)


def current_core(spark: SparkSession, layout: Layout) -> DataFrame:
    return current(spark, RefreshTables(layout, spark), "core", schemas.CORE_COLUMNS)
