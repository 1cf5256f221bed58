"""Exact top-k inner-product search over an impact-ordered, score-at-a-time index.

Each block of vectors holds, for every dimension, posting segments of the vectors whose component
has the same quantised impact. A query reads all segments by descending contribution to its score
and stops only when the contributions still to come can't lift any other vector into its best k.
The vectors that might belong there are then scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from barworks.llm.meeting import block_of, integers, matrix, meet, whole_range, whole_vector
from barworks.session import written

BLOCK_VECTORS = 16_384
#: Impact levels of a dimension.
LEVELS = 32
#: Segments read between two looks at the stopping rule.
STRIDE = 256
#: Possible members at which exact scoring is cheaper than reading on.
FEW = 256


class ImpactIndex:
    """Posting segments over integer vectors (rows x dimensions)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        self.step = np.maximum(1, -(-(high - low + 1) // LEVELS))
        level = (vectors - low) // self.step
        self.base = low + np.arange(LEVELS)[:, None] * self.step
        order = np.argsort(level, axis=0, kind="stable").T
        ends = np.stack([(level <= k).sum(axis=0) for k in range(LEVELS)], axis=1)
        starts = np.c_[np.zeros(len(ends), int), ends[:, :-1]]
        self.segments = [order[d, a:b] for k in range(LEVELS) for d, (a, b) in enumerate(zip(starts[:, k], ends[:, k]))]
        self.sizes = (ends - starts).T
        self.fullest = self.sizes.argmax(axis=0)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of all vectors that may be among the best ``k``, ties included."""
        n, dims = self.vectors.shape
        every = np.arange(n)
        if n <= k:
            return every, self.vectors @ query
        # Lowest score that a component of each level adds; its vectors add up to ``slack`` more.
        adds = np.minimum(query * self.base, query * (self.base + self.step - 1))
        # All vectors start as if they were in each dimension's fullest segment, which is never
        # read; an impact is what another segment's vectors differ by.
        usual = adds[self.fullest, np.arange(dims)]
        impact = np.where(self.sizes > 0, adds - usual, 0).ravel()
        order = np.argsort(-np.abs(impact), kind="stable")
        order = order[impact[order] != 0]
        sizes = self.sizes.ravel()[order]
        unread = int(sizes.sum())
        score = np.full(n, float(usual.sum()))
        # Sums of very large components are rounded, which the last term makes up for.
        slack = float((np.abs(query) * (self.step - 1)).sum()) + 2.0 ** -40 * float(np.abs(adds).max(axis=0).sum())
        least = -np.inf
        possible = every
        for at in range(0, len(order), STRIDE):
            some = order[at:at + STRIDE]
            unread -= int(sizes[at:at + STRIDE].sum())
            score += np.bincount(np.concatenate([self.segments[s] for s in some.tolist()]),
                                 np.repeat(impact[some], sizes[at:at + STRIDE]), n)
            # No dimension adds more than its strongest unread segment.
            ahead, rest = np.zeros(dims), order[at + STRIDE:]
            np.maximum.at(ahead, rest % dims, impact[rest])
            # The leaders' exact scores tell what the best k have at least.
            leaders = np.argpartition(score, n - min(n, 4 * k))[-4 * k:]
            least = max(least, np.sort(self.vectors[leaders] @ query)[-k])
            possible = np.flatnonzero(score + (ahead.sum() + slack) >= least)
            if len(possible) * dims <= max(unread, FEW * dims):
                break
        return possible, self.vectors[possible] @ query


def _searched(k: int, dims: int):
    """The best ``k`` of a block's rows for each query, without the query's own row."""

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(block):
            rows, ids, index = block["_row"].to_numpy(), block["_id"].to_numpy(), ImpactIndex(matrix(block["_v"], dims))
            for own, query in zip(asked["_row"].to_numpy(), matrix(asked["_v"], dims)):
                at, score = index.search(query, k + 1)
                other = rows[at] != own
                at, score = at[other], score[other]
                best = np.lexsort((ids[at], -score))[:k]
                found.append((np.full(len(best), own), ids[at][best], score[best]))
        return pa.table(dict(zip(("_query", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return search


def exact_top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row that meets ``is_query``, the ``k`` other rows with the highest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``. Components count as floor(scale * x). Vectors that
    are null, or hold null or non-finite components, take no part; a shorter vector counts as
    filled up with zeros. Ties go to the smaller id. A repeated row is a candidate for its copies
    and, as a query, has its own result rows. Returns query_id, rank (from 1), vec_id and score.

    The vectors are dealt out once; each block of them gets the queries.
    """
    rows = written(vectors.where(whole_vector() & F.col("vec_id").isNotNull()).select(
        F.monotonically_increasing_id().alias("_row"), F.col("vec_id").cast("long").alias("_id"),
        integers(scale=scale).alias("_v"), F.coalesce(is_query, F.lit(False)).alias("_asks")))
    dims, _ = whole_range(rows)
    block, blocks = block_of(rows, BLOCK_VECTORS)
    asked = rows.where("_asks")
    found = meet(rows.select("_row", "_id", "_v", block.alias("_block")), blocks, asked.select("_row", "_v"),
                 _searched(k, dims), "_query long, vec_id long, score long")
    best = Window.partitionBy("_query").orderBy(F.desc("score"), "vec_id")
    top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return top.join(asked.select(F.col("_row").alias("_query"), F.col("_id").alias("query_id")), "_query").select(
        "query_id", "rank", "vec_id", "score")
