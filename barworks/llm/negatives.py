"""Mining hard negatives from labelled vectors over Hilbert-ordered blocks with zone maps.

Vectors are sorted along a Hilbert curve and stored as Parquet, one row for each block of
neighbours with the smallest and largest value of every dimension (its zone map). From a zone map,
interval arithmetic gives the lowest and the highest score that any vector of the block can have
with an anchor. A block's vectors are read only for the anchors whose windows of wanted scores
meet that range.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from barworks.llm.meeting import best_of, integers, matrix, meet, whole_range, whole_vector
from barworks.session import work_dir, written

#: Vectors in a block, and in the run of blocks that one task holds.
BLOCK_VECTORS, RUN_VECTORS = 256, 8192
#: Axes of the curve and bits for each; together at most 63.
AXES, BITS = 9, 7

#: Below any score.
NONE = -(1 << 62)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points (rows) whose coordinates have ``bits`` bits.

    From the highest bit on, each axis in turn reflects or swaps the lower bits, so that the curve
    enters every cell where it left the one before. The Gray code of the result counts the cells.
    """
    x, axes = points.astype(np.int64).T.copy(), points.shape[1]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(axes):
            high = (x[axis] >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high, low, swapped)
            x[axis] ^= swapped
    key = np.zeros(len(points), np.int64)
    last = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(axes):
            # A bit of the key is the parity of all Gray bits so far.
            last ^= x[axis] >> bit & 1
            key = key << 1 | last
    return key


def _keyed(dims: int):
    # A fixed draw of directions, so that the curve covers all dimensions of a vector.
    directions = np.random.default_rng(0).standard_normal((dims, AXES))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["_v"], dims).astype(np.float64)
            length = np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
            spread = 1 / (1 + np.exp(-1.7 * (vectors @ directions) / np.maximum(length, 1e-300)))
            cells = np.minimum((spread * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(cells, BITS))], names=[*batch.schema.names, "_key"])

    return key


def _packed(dims: int):
    """Sorted rows as blocks with their zone maps."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[pa.Table]:
            waiting = []
            for batch in batches:
                waiting.append(batch)
                if sum(map(len, waiting)) >= BLOCK_VECTORS:
                    whole = pa.Table.from_batches(waiting)
                    full = len(whole) // BLOCK_VECTORS * BLOCK_VECTORS
                    yield from (whole.slice(at, BLOCK_VECTORS) for at in range(0, full, BLOCK_VECTORS))
                    waiting = whole.slice(full).to_batches()
            if sum(map(len, waiting)):
                yield pa.Table.from_batches(waiting)

        for block in blocks():
            vectors = matrix(block["_v"], dims)
            parts = {c: block[c].to_numpy().astype(np.int64) for c in ("_row", "_id", "_label")}
            parts |= {"vectors": vectors, "low": vectors.min(axis=0), "high": vectors.max(axis=0)}
            yield pa.RecordBatch.from_pydict({"_run": [block["_run"][0].as_py()]} | {n: [v.tobytes()] for n, v in parts.items()})

    return pack


def _read(number: type, dims: int, k: int, same_label: bool):
    """The ``k`` best rows of a run of blocks for each window of each anchor.

    An anchor has ``floors`` and ``tops``, the ends of its windows. ``same_label`` tells whether
    rows of its own label are wanted, or all others.
    """

    def search(blocks: pa.Table, anchors: pa.Table) -> pa.Table:
        whole = lambda c, of=anchors: of[c].to_numpy().astype(np.int64)
        asked = matrix(anchors["_v"], dims).astype(number)
        own, label = whole("_row"), whole("_label")
        floor, top = (matrix(anchors[c], max(1, len(anchors["floors"][0]) if len(anchors) else 1)) for c in ("floors", "tops"))
        up, down = np.maximum(asked, 0), np.minimum(asked, 0)
        found = [np.zeros((5, 0), np.int64)]
        ints = lambda value: np.frombuffer(value, np.int64)
        zones = list(zip(*(blocks[c].to_pylist() for c in ("low", "high", "_row", "_id", "_label", "vectors"))))
        for low, high, rows, ids, labels, vectors in zones:
            least, most = (up @ ints(a).astype(number) + down @ ints(b).astype(number) for a, b in ((low, high), (high, low)))
            needed = np.flatnonzero(((floor <= most[:, None]) & (top >= least[:, None])).any(axis=1))
            if not len(needed):
                continue
            vectors = ints(vectors).reshape(-1, dims).astype(number)
            score = (asked[needed] @ vectors.T).astype(np.int64)
            wanted = (ints(labels) == label[needed, None]) == same_label
            wanted &= ints(rows) != own[needed, None]
            for window in range(floor.shape[1]):
                a, b = np.nonzero(wanted & (score >= floor[needed, window, None]) & (score <= top[needed, window, None]))
                new = np.stack([needed[a], np.full(len(a), window), ints(ids)[b], score[a, b], ints(rows)[b]])
                best = best_of(new[0], new[3], new[2], k)
                found.append(new[:, best])
                # With k rows found, only better or equal ones are still wanted.
                anchor, count = np.unique(new[0, best], return_counts=True)
                kth = new[3, best][np.cumsum(count) - 1]
                full = count == k
                floor[anchor[full], window] = np.maximum(floor[anchor[full], window], kth[full])
        out = np.concatenate(found, axis=1)
        out = out[:, best_of(out[0] * (floor.shape[1] or 1) + out[1], out[3], out[2], k)]
        return pa.table({"_anchor": own[out[0]], "window": out[1], "_found": out[2], "score": out[3]})

    return search


FOUND = "_anchor long, window long, _found long, score long"


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("_anchor", "window").orderBy(F.desc("score"), "_found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor, k: int = 5, positives: int = 5, least: int = 80, most: int = 100,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the ``k`` best rows of other labels that score nearly as high.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; anchors are the rows that meet
    ``is_anchor``. Scores are inner products with the anchor, of components floor(scale * x). An
    anchor's positives are its ``positives`` best rows of the same label. A negative's score is
    between ``least`` and ``most`` percent of the positive's. Ties go to the smaller id. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without an id or label, and vectors that are null or hold null or non-finite components,
    take no part; a shorter vector counts as filled up with zeros. A repeated row is a candidate
    for its copies, and each copy of an anchor has its own result rows. An anchor without
    positives, or a positive without negatives, has no rows.
    """
    spark = vectors.sparkSession
    rows = written(vectors.where(whole_vector() & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.monotonically_increasing_id().alias("_row"), F.col("vec_id").cast("long").alias("_id"), F.col("label").cast("long").alias("_label"),
        integers(scale=scale).alias("_v"), F.coalesce(is_anchor, F.lit(False)).alias("_asks")))
    dims, number = whole_range(rows)
    runs = max(1, -(-rows.count() // RUN_VECTORS))
    # Equal vectors share a key; their row numbers spread them over runs.
    plain = "_row long, _id long, _label long, _v array<long>"
    keyed = written(rows.drop("_asks").mapInArrow(_keyed(dims), f"{plain}, _key long"))
    ordered = keyed.repartitionByRange(runs, "_key", "_row").sortWithinPartitions("_key", "_row").withColumn("_run", F.spark_partition_id())
    path = f"{work_dir(spark)}/vector-blocks-{uuid.uuid4().hex}"
    ordered.mapInArrow(_packed(dims), "_run long, _row binary, _id binary, _label binary, vectors binary, low binary, high binary").write.parquet(path)
    blocks = spark.read.parquet(path).withColumn("_block", F.pmod("_run", F.lit(runs))).drop("_run")

    anchors = rows.where("_asks").drop("_asks")
    every = lambda value: F.array(F.lit(value).cast("long"))
    found = meet(blocks, runs, anchors.withColumn("floors", every(NONE)).withColumn("tops", every(-NONE)),
                 _read(number, dims, positives, same_label=True), FOUND)
    chosen = written(_best(found, positives).select("_anchor", F.struct(
        (F.col("rank") - 1).alias("window"), F.col("_found").alias("positive_id"), F.col("score").alias("positive_score")).alias("_p")))
    # Each anchor has as many windows as positives; missing ones are empty.
    windows = chosen.groupBy("_anchor").agg(F.array_sort(F.collect_list("_p")).alias("_p"))
    score = lambda i: F.get(F.col("_p.positive_score"), F.lit(i))
    ends = lambda end, none: F.array(*(F.coalesce(end(score(i)), F.lit(none)).cast("long") for i in range(positives)))
    # The least whole score that is at least the given share, and the largest that is at most the other.
    asked = anchors.join(windows, anchors["_row"] == windows["_anchor"]).select(
        "_row", "_label", "_v", ends(lambda s: -F.floor(-s * least / 100.0), -NONE).alias("floors"),
        ends(lambda s: F.floor(s * most / 100.0), NONE).alias("tops"))
    found = meet(blocks, runs, written(asked), _read(number, dims, k, same_label=False), FOUND)
    named = chosen.select("_anchor", "_p.*").join(anchors.select(F.col("_row").alias("_anchor"), F.col("_id").alias("anchor_id")), "_anchor")
    return _best(found, k).join(named, ["_anchor", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("_found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
