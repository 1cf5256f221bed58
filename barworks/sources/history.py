"""The stored bar history, kept as numbered versions so a merge never overwrites its input."""

from __future__ import annotations

import re

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs as pafs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks import schemas
from barworks.functions.parsing import nan_to_null

_VERSION = re.compile(r"^v=(\d+)$")


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def arrow_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The store of a path as Spark names it, and the path inside the store, for use inside tasks."""
    scheme, colon, rest = uri.partition(":")
    if not colon or scheme == "file":
        return pafs.LocalFileSystem(), "/" + (rest if colon else uri).lstrip("/")
    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def listed(spark: SparkSession, folder: str) -> DataFrame:
    """The paths of a folder's visible files and folders, spread over tasks that open them with ``arrow_store``."""
    store, root = arrow_store(folder)
    names = [i.path for i in store.get_file_info(pafs.FileSelector(root)) if i.base_name[0] not in "._"]
    tasks = max(1, min(len(names), 4 * spark.sparkContext.defaultParallelism))
    return spark.createDataFrame(pa.table({"file": pa.array(names, pa.string())})).repartition(tasks)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.BAR_HISTORY)


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and holds a non-empty file, looking one folder level deep only.

    A recursive size summary would list every file of a large table; one listing of the top
    level is enough to tell an empty or zero-byte location from one with data.
    """
    if not path_exists(spark, path):
        return False
    fs, jpath = hadoop_fs(spark, path)
    status = fs.getFileStatus(jpath)
    if status.isFile():
        return status.getLen() > 0
    for child in fs.listStatus(jpath):
        name = child.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if child.isDirectory() or child.getLen() > 0:
            return True
    return False


def read_history_file(spark: SparkSession, path: str) -> DataFrame:
    """History at ``path``. Missing or zero-byte history is empty; unreadable history raises."""
    if not holds_data(spark, path):
        return empty_history(spark)
    try:
        df = spark.read.parquet(path)
    except (AnalysisException, Py4JJavaError) as err:
        raise ValueError(f"history at {path} is unreadable: {err}") from err
    return df.select(
        *[F.col(c).cast(schemas.BAR_HISTORY[c].dataType).alias(c) for c in schemas.HISTORY_COLUMNS]
    )


def clean_history(history: DataFrame) -> DataFrame:
    """History rows with NaN as null and without rows lacking a timestamp."""
    return history.select(
        "symbol",
        F.col("ts").cast("timestamp_ntz").alias("ts"),
        *[nan_to_null(c).alias(c) for c in schemas.HISTORY_COLUMNS[2:]],
    ).where(F.col("ts").isNotNull())


def version_numbers(spark: SparkSession, root: str) -> list[int]:
    """Completed versions under ``root`` (folders ``v=N`` holding a _SUCCESS marker)."""
    if not path_exists(spark, root):
        return []
    fs, jpath = hadoop_fs(spark, root)
    out = []
    for status in fs.listStatus(jpath):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    versions = version_numbers(spark, root)
    return f"{root}/v={versions[-1]}" if versions else None


def next_version_path(spark: SparkSession, root: str, version: int | None = None) -> str:
    """Folder for a new version: the given number, or one past the newest."""
    if version is None:
        versions = version_numbers(spark, root)
        version = versions[-1] + 1 if versions else 0
    return f"{root}/v={version}"
