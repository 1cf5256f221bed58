"""Letting every row of a query set meet every block of a table, without joining row by row.

A task holds one block of the table and gets the queries. The table goes through one exchange; only
the queries are copied, once to each block. A very large query set is dealt out to several rounds,
so a task's memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

#: Queries that a task takes at a time.
ASKED_AT_ONCE = 1 << 16


def meet(rows: DataFrame, blocks: int, asked: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
         schema: str) -> DataFrame:
    """``search(block, queries)`` for each block of ``rows`` (their column ``_block``, below ``blocks``).

    Both tables have a column ``_row`` that numbers their rows.
    """
    blocks, rounds = max(1, blocks), max(1, -(-asked.count() // ASKED_AT_ONCE))
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("_round", upto(rounds) if rounds > 1 else F.lit(0))
    right = asked.withColumn("_round", F.pmod(F.xxhash64("_row"), F.lit(rounds)).cast("int")).withColumn("_block", upto(blocks))
    key = ["_block", "_round"]
    left, right = (side.withColumn("_block", F.col("_block").cast("int")).repartition(blocks * rounds, *key).groupBy(*key)
                   for side in (left, right))
    return left.cogroup(right).applyInArrow(search, schema)


def block_of(rows: DataFrame, size: int) -> tuple[Column, int]:
    """An even deal of ``rows`` (numbered by ``_row``) into blocks of about ``size``, and their number."""
    blocks = max(1, -(-rows.count() // size))
    # Row numbers count up within a partition only, so their hash is dealt out.
    return F.pmod(F.xxhash64("_row"), F.lit(blocks)).cast("int"), blocks


def whole_vector(vector: str = "embedding") -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def integers(vector: str = "embedding", scale: int = 256) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def matrix(lists: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """Integer vectors as rows of a matrix; shorter ones are filled up with zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    out = np.zeros((len(lists), dims), dtype=np.int64)
    size = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(size)), size)
    column = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    out[row, column] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def whole_range(vectors: DataFrame, column: str = "_v") -> tuple[int, type]:
    """The longest vector's length, and the number type in which all inner products are exact."""
    largest = F.array_max(F.transform(column, lambda x: F.abs(x)))
    dims, most = vectors.agg(F.max(F.size(column)), F.max(largest)).first()
    return dims or 1, np.float64 if (dims or 1) * (most or 0) ** 2 < 1 << 53 else np.int64


def best_of(group: np.ndarray, score: np.ndarray, row_id: np.ndarray, k: int) -> np.ndarray:
    """Places of each group's ``k`` best entries: highest score first, then smallest id."""
    order = np.lexsort((row_id, -score, group))
    new = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0]) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(new, np.diff(np.r_[new, len(order)]))
    return order[rank < k]
