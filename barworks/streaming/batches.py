"""Helpers shared by the streaming jobs: per-batch folders and running a stream to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barworks.sources.history import hadoop_fs, path_exists


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Writes one micro-batch's rows to ``root/batch=<id>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema_ddl: str) -> DataFrame:
    """All batch folders under ``root`` with a ``batch`` column; empty when none was written."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], f"{schema_ddl}, batch int")
    return spark.read.option("basePath", root).parquet(f"{root}/batch=*")


def _month() -> Column:
    return F.trunc("landing_day", "month")


def write_by_month(df: DataFrame, root: str, batch_id: int | None = None) -> None:
    """Stores rows by the month of their ``landing_day``, replacing what the months held.

    With ``batch_id``, only the rows of the same micro-batch are replaced, as when it is replayed.
    """
    parts = {"landing_month": _month()} | ({} if batch_id is None else {"batch": F.lit(batch_id)})
    (
        # Large months are split over tasks, by their size, and small ones share one.
        df.withColumns(parts).hint("rebalance", F.col("landing_month")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(root)
    )


def read_by_month(spark: SparkSession, root: str, schema_ddl: str, like: DataFrame | None = None) -> DataFrame:
    """Rows that ``write_by_month`` stored; with ``like``, only those of the months that it holds."""
    schema = f"{schema_ddl}, landing_month date"
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(root)
    if like is None:
        return rows
    # The list grows with the calendar only.
    months = [r[0] for r in like.select(_month()).distinct().collect()]
    among = F.col("landing_month").isin([m for m in months if m is not None])
    return rows.where(among | F.col("landing_month").isNull() if None in months else among)


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                  name: str | None = None) -> None:
    """Processes every file available now in micro-batches, then stops.

    The checkpoint records processed files and the last committed batch, so a stopped run
    resumes where it left off and a batch that failed midway is replayed with the same id.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def landed_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_glob(tables_dir: str, name: str) -> str:
    """A glob matching exactly the files of one table, usable as a file-stream source.

    A stream source must name a directory or a glob; the one-letter character class makes the
    glob match ``<name>.parquet`` whether it is a single file or a folder of files.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def current_generation(spark: SparkSession, root: str) -> int:
    """Newest generation whose compaction finished (generation 0 needs none)."""
    newest = 0
    if path_exists(spark, root):
        fs, jpath = hadoop_fs(spark, root)
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name.startswith("gen=") and fs.exists(status.getPath().suffix("/_READY")):
                newest = max(newest, int(name[4:]))
    return newest


def mark_ready(spark: SparkSession, marker: str) -> None:
    """Marks a compacted generation complete; readers switch to it only after this."""
    spark.createDataFrame([], "done boolean").write.mode("overwrite").parquet(marker)
