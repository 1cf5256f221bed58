"""A warehouse of downloaded quote files: one CSV file for each ticker and run, named after both."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from itertools import islice, zip_longest
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from barworks import schemas
from barworks.sources.history import arrow_store, listed
from barworks.sources.landed import cast_bars

#: File names: ticker, run date. Characters that a file name can't hold are written as %XX.
FILE_NAME = re.compile(r"(?P<ticker>.*)_(?P<run>[0-9]{4}-[0-9]{2}-[0-9]{2})\.csv", re.DOTALL)

#: Columns of the files by header name, and what the history calls them.
COLUMNS = {"Date": "ts", "Open": "open", "High": "high", "Low": "low", "Close": "close", "Adj Close": "adj_close", "Volume": "volume"}
OPTIONAL = ("Adj Close",)

_ROWS = 10_000
_LINES = ", ".join(f"{f.name} {'string' if f.name == 'landed_at' else f.dataType.simpleString()}" for f in schemas.LANDED_BARS)


def read_csv_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines of all files in ``folder``, a file's run date as their landing time.

    Columns are bound by header name, whatever their order. Empty files have no lines. A file whose
    name isn't a ticker and a date, or whose header lacks a column other than the adjusted close,
    fails the read with an error that names it. Files are read whole.
    """
    files = listed(spark, folder).where(F.col("file").endswith(".csv"))
    return cast_bars(files.mapInArrow(_lines(folder), _LINES))


def _lines(folder: str):
    names = schemas.LANDED_BARS.fieldNames()
    types = [pa.int64() if n in ("batch_id", "line_no") else pa.string() for n in names]

    def gathered(columns: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = arrow_store(folder)
        columns = [[] for _ in names]
        for batch in batches:
            for path in batch["file"].to_pylist():
                with store.open_input_file(path) as file:
                    content = file.read()
                for some in _file_lines(path, content):
                    for column, values in zip(columns, some):
                        column += values
                    if len(columns[0]) >= _ROWS:
                        yield gathered(columns)
                        columns = [[] for _ in names]
        yield gathered(columns)

    return lines


def _file_lines(path: str, content: bytes) -> Iterator[list]:
    """The columns of a file's lines, for some lines at a time."""
    name = FILE_NAME.fullmatch(path.rpartition("/")[2])
    if name is None:
        raise ValueError(f"{path} isn't named after a ticker and a date")
    if not content:
        return
    csv.field_size_limit(len(content) + 1)
    lines = csv.reader(io.StringIO(content.decode("utf-8-sig", errors="replace"), newline=""))
    header = [h.strip() for h in next(lines, [])]
    missing = [c for c in COLUMNS if c not in header and c not in OPTIONAL]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    places = [header.index(c) if c in header else None for c in COLUMNS]
    ticker, run = unquote(name["ticker"]), name["run"]
    numbered = ((number, line) for number, line in enumerate(lines, 1) if line)
    while some := list(islice(numbered, _ROWS)):
        numbers, rows = zip(*some)
        # Short lines end in nulls.
        found, n = list(zip_longest(*rows)), len(rows)
        values = [found[p] if p is not None and p < len(found) else [None] * n for p in places]
        yield [[ticker] * n, *values, [0] * n, numbers, [run] * n]
