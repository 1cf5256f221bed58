"""Small helpers for functions that run over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

#: Rows handed to one pass over a batch, so a worker's temporary arrays stay small.
CHUNK_ROWS = 256


def chunks(batches: Iterator[pa.RecordBatch], rows: int = CHUNK_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_columns(batch: pa.RecordBatch, drop: tuple[str, ...], **columns) -> pa.RecordBatch:
    """``batch`` without ``drop`` and with ``columns`` (name to array) at its end."""
    kept = [n for n in batch.schema.names if n not in drop]
    return pa.RecordBatch.from_arrays(
        [batch.column(n) for n in kept] + list(columns.values()), names=kept + list(columns)
    )


def schema_with(df: DataFrame, drop: tuple[str, ...], added: str) -> StructType:
    """Schema of ``df`` without ``drop`` plus the columns of the DDL string ``added``."""
    fields = [f for f in df.schema.fields if f.name not in drop]
    return StructType(fields + StructType.fromDDL(added).fields)


def text_bytes(column: str = "text"):
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")
