"""History as CSV text: date-sorted files with a header, one folder per symbol, read by header.

A large history has hundreds of thousands of small files. Tasks write and list them on their own, so
none of them costs Spark a task or an entry in the driver's list of files.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks import schemas
from barworks.functions.parsing import parse_timestamp_text
from barworks.session import written
from barworks.sources.history import arrow_store, hadoop_fs, holds_data, listed

CSV_COLUMNS = ["ts", "open", "high", "low", "close", "adj_close", "volume"]

#: Characters that Spark writes as %XX in the name of a partition folder, and its name for null.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_NULL = "__HIVE_DEFAULT_PARTITION__"
#: Characters of a file that a task reads at once.
_READ_CHARS = 1 << 22


def write_history_csv(merged: DataFrame, path: str, partitions: int | None = None) -> None:
    """Replaces the export at ``path``: a ``symbol=...`` folder per symbol, rows ascending by ts.

    Range partitioning on (symbol, ts) splits a long history over several files whose names
    follow the order of their ranges, so files stay sorted and no task holds a whole symbol. The
    folder must be reachable from every task under the same name; its ``_SUCCESS`` file comes last.
    """
    spark = merged.sparkSession
    unfinished = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.createDataFrame([], "line string").write.mode("overwrite").options(**unfinished).text(path)
    line = F.to_csv(F.struct(*CSV_COLUMNS), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"})
    rows = merged.repartitionByRange(*([partitions] if partitions else []), "symbol", "ts").sortWithinPartitions("symbol", "ts")
    rows.select("symbol", F.concat(line, F.lit("\n")).alias("line")).mapInArrow(_writer(path), "files long").agg(F.sum("files")).collect()
    store, root = hadoop_fs(spark, path)
    store.create(root.suffix("/_SUCCESS")).close()


def _writer(folder: str):
    """Writes a task's sorted lines to one file for each symbol."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = arrow_store(folder)
        task = TaskContext.get()
        part, out, current, files = f"{root}/_attempt-{task.taskAttemptId()}", None, None, 0

        def finish() -> None:
            # Another attempt at this task writes the same file; whichever is last replaces it whole.
            out.close()
            own = f"{root}/symbol={_ESCAPED.sub(lambda c: f'%{ord(c[0]):02X}', current) if current else _NULL}"
            store.create_dir(own)
            store.move(part, f"{own}/part-{task.partitionId():05d}.csv")

        for batch in batches:
            # In sorted rows each symbol is one run.
            found, start = batch["symbol"].dictionary_encode(null_encoding="encode"), 0
            codes = found.indices.to_numpy()
            ends = [*((codes[1:] != codes[:-1]).nonzero()[0] + 1), len(codes)]
            for symbol, end in zip(found.dictionary.to_pylist(), ends):
                if out is None or symbol != current:
                    if out is not None:
                        finish()
                    out, current, files = store.open_output_stream(part), symbol, files + 1
                    out.write((",".join(CSV_COLUMNS) + "\n").encode())
                out.write("".join(batch["line"][start:end].to_pylist()).encode())
                start = end
        if out is not None:
            finish()
        yield pa.RecordBatch.from_pydict({"files": [files]})

    return write


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.BAR_HISTORY)


def _files(spark: SparkSession, path: str) -> DataFrame:
    """(file, symbol, header) of each file that isn't empty. The driver lists the topmost folder only."""
    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = arrow_store(path)
        for batch in batches:
            found = []
            for top in store.get_file_info(batch["file"].to_pylist()):
                inside = [top] if top.is_file else store.get_file_info(pafs.FileSelector(top.path, recursive=True))
                for file in inside:
                    parts = file.path[len(root):].strip("/").split("/")
                    if file.is_file and file.size and not any(p[0] in "._" for p in parts):
                        symbol = next((p[len("symbol="):] for p in parts[:-1] if p.startswith("symbol=")), _NULL)
                        with _text(store, file.path) as text:
                            header = text.readline().rstrip("\n")
                        found.append((file.path, None if symbol == _NULL else unquote(symbol, "latin-1"), header))
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=["file", "symbol", "header"])

    return listed(spark, path).mapInArrow(headers, "file string, symbol string, header string")


def _text(store: pafs.FileSystem, file: str) -> io.TextIOWrapper:
    return io.TextIOWrapper(store.open_input_stream(file), "utf-8", "replace")


def _lines(path: str):
    """The lines of each file after its header, read in pieces."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = arrow_store(path)
        for batch in batches:
            for file, symbol in zip(batch["file"].to_pylist(), batch["symbol"].to_pylist()):
                with _text(store, file) as text:
                    text.readline()
                    while some := text.readlines(_READ_CHARS):
                        own = pa.repeat(pa.scalar(symbol, pa.string()), len(some))
                        yield pa.RecordBatch.from_arrays([own, pa.array(some, pa.string())], names=["symbol", "line"])

    return lines


def _bound(header: str) -> list[str]:
    """Names of a header's columns as the history calls them; case, blanks and quotes don't count."""
    names = next(csv.reader([header.removeprefix("\ufeff")]), [])
    names = [re.sub(r"\s+", "_", n.strip().lower()) for n in names]
    return ["ts" if n == "date" else n for n in names]


def read_history_csv(spark: SparkSession, path: str, optional: tuple[str, ...] = ()) -> DataFrame:
    """Reads history files with a folder for each symbol, binding columns by their header names.

    A missing path and zero-byte files give no rows. Files may differ in the order of their
    columns: each order is a scan of its own. Downloads with the columns ``Date`` and ``Adj Close``
    are read as well. A file that lacks a column, other than those in ``optional``, is an error that
    names both. A file is read by one task, in pieces.
    """
    if not holds_data(spark, path):
        return _empty(spark)
    found = written(_files(spark, path))
    parts = []
    for header, example in found.groupBy("header").agg(F.min("file").alias("file")).orderBy("header").collect():
        columns = _bound(header)
        missing = [c for c in CSV_COLUMNS if c not in columns and c not in optional]
        if missing:
            raise ValueError(f"history file {example} lacks the columns {', '.join(missing)}")
        # Columns that the history doesn't know are read by place and left out.
        places = [c if c in CSV_COLUMNS and c not in columns[:i] else f"_{i}" for i, c in enumerate(columns)]
        lines = found.where(F.col("header") == header).mapInArrow(_lines(path), "symbol string, line string")
        rows = lines.where(F.trim("line", F.lit(" \t\n")) != "").select(
            "symbol", F.from_csv("line", ", ".join(f"`{c}` string" for c in places), {"mode": "PERMISSIVE"}).alias("row"))
        value = lambda c: F.col(f"row.{c}").try_cast("double") if c in places else F.lit(None).cast("double")
        parts.append(rows.select("symbol", parse_timestamp_text("row.ts").alias("ts"), *[value(c).alias(c) for c in CSV_COLUMNS[1:]]))
    return reduce(DataFrame.unionByName, parts) if parts else _empty(spark)
