"""Near-duplicate grouping by SimHash fingerprints and a Gray-ordered hierarchical index.

Each text gets a 64-bit fingerprint of its word shingles. Fingerprints that differ in few bits
link their documents; a group is everything reachable over such links.

Finding the links:

* Equal fingerprints are first reduced to one, whatever the number of documents behind them.
* The 64 bits are cut into blocks. Two fingerprints within ``max_bits`` differences agree on all
  but ``max_bits`` of the blocks, so each is dealt out under every choice of agreeing blocks and
  linked pairs meet in at least one bucket.
* Within a task, fingerprints are sorted by bucket and Gray rank, which puts similar codes side by
  side. Upper nodes hold the bit pattern their members share. Comparing two nodes' shared bits
  gives a lower bound of every difference below them, so whole groups are pruned at once.
* Links leave a task as stars around the smallest member, never as all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from barworks.llm.batches import chunks, schema_with, text_bytes, with_columns
from barworks.llm.components import components
from barworks.session import written

BITS = 64
#: Blocks the fingerprint is cut into for dealing out.
BLOCKS = 4
FANOUT = 8
#: Node pairs compared at a time, which bounds a task's memory.
FRONTIER = 1 << 18


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: majority of the bits of its shingles' XXH64 hashes.

    Only A-Z are lower-cased; words are separated by ASCII white space. A text shorter than a
    shingle counts as one; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], seed) for a, b in zip(starts, ends[min(shingle, len(ends)) - 1:])], dtype=">u8"
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 8192):
        part = hashes[i:i + 8192]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        values = [fingerprint(t.as_py(), shingle) for t in batch.column("_text")]
        yield with_columns(batch, ("_text",), _fp=pa.array(np.array(values, dtype=np.uint64).view(np.int64)))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over distinct fingerprints that lie in buckets.

    ``levels[0]`` are the fingerprints, each higher level joins up to FANOUT neighbours of one
    bucket. A node is (shared bits, their values, first child, end of children).
    """

    def __init__(self, bucket: np.ndarray, codes: np.ndarray):
        order = np.lexsort((gray_rank(codes), bucket))
        bucket, self.codes = bucket[order], codes[order]
        n = len(codes)
        mask, value = np.full(n, ~np.uint64(0)), self.codes
        self.levels = [(mask, value, None, None)]
        while len(bucket) and (bucket[1:] == bucket[:-1]).any():
            new = np.r_[True, bucket[1:] != bucket[:-1]]
            first = np.flatnonzero(new)
            within = np.arange(len(bucket)) - first[np.cumsum(new) - 1]
            start = np.flatnonzero(within % FANOUT == 0)
            end = np.r_[start[1:], len(bucket)]
            both = np.bitwise_and.reduceat(value & mask, start)
            either = np.bitwise_or.reduceat(value | ~mask, start)
            # A bit is shared where all members know it and all have the same value.
            mask = np.bitwise_and.reduceat(mask, start) & (both | ~either)
            value, bucket = both & mask, bucket[start]
            self.levels.append((mask, value, start, end))

    def pairs(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions (in ``codes``) of all pairs of one bucket within ``most`` differing bits."""
        roots = np.arange(len(self.levels[-1][0]))
        stack = [(len(self.levels) - 1, roots, roots)]
        while stack:
            level, a, b = stack.pop()
            if len(a) > FRONTIER:
                half = len(a) // 2
                stack += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            mask, value, start, end = self.levels[level]
            near = np.bitwise_count((value[a] ^ value[b]) & mask[a] & mask[b]) <= most
            a, b = a[near], b[near]
            if not level:
                yield a[a < b], b[a < b]
                continue
            na, nb = end[a] - start[a], end[b] - start[b]
            each = na * nb
            pair = np.repeat(np.arange(len(a)), each)
            k = np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each)
            ca, cb = start[a][pair] + k // nb[pair], start[b][pair] + k % nb[pair]
            stack.append((level - 1, ca[ca <= cb], cb[ca <= cb]))


def _stars(n: int, found: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n items the smallest position it is linked with, directly or not."""
    root = np.arange(n)
    for a, b in found:
        while True:
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                break
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root[root] != root).any():
                root = root[root]
    return root


def _links(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Star links of each bucket; a task's rows come sorted by bucket."""
    left: pa.Table | None = None

    def solve(table: pa.Table) -> pa.RecordBatch:
        index = GrayIndex(table["bucket"].to_numpy(), table["fp"].to_numpy().view(np.uint64))
        root = _stars(len(index.codes), index.pairs(most))
        moved = np.flatnonzero(root != np.arange(len(root)))
        codes = index.codes.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(codes[moved]), pa.array(codes[root[moved]])], names=["a", "b"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if left is None else pa.concat_tables([left, table])
        keys = table["bucket"].to_numpy()
        whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if whole:
            yield solve(table.slice(0, whole))
        left = table.slice(whole)
    if left is not None and left.num_rows:
        yield solve(left)


def similar_fingerprints(codes: DataFrame, most: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` (long) that differ in 1 to ``most`` bits."""
    width = BITS // BLOCKS
    blocks = [((1 << width) - 1) << (width * i) for i in range(BLOCKS)]
    keys = []
    for i, agreeing in enumerate(combinations(blocks, max(1, BLOCKS - most))):
        mask = sum(agreeing)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(signed))))
    dealt = codes.select("fp", F.explode(F.array(*keys)).alias("bucket"))
    return (
        dealt.repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(partial(_links, most=most), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """All rows of ``docs`` without the text, with ``fingerprint``, ``component_id`` and ``component``.

    ``fingerprint`` has 16 hex digits. ``component_id`` is the smallest document id reachable over
    links of at most ``max_bits`` (0 to 3) differing bits. ``component`` is a number of the group's
    own, which tells groups apart even if they share an id. Null and wordless texts share fingerprint zero and link like any
    other. Repeated rows stay repeated. A null id never names a group unless all ids of the group
    are null. An empty table gives an empty result. Columns named like the results are replaced.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be between 0 and {BLOCKS - 1}")
    rows = docs.drop("fingerprint", "component_id", "component").withColumn("_text", text_bytes(text)).drop(text)
    prints = written(rows.mapInArrow(partial(_fingerprints, shingle=shingle), schema_with(rows, ("_text",), "_fp long")))
    least = prints.groupBy(F.col("_fp").alias("fp")).agg(F.min(doc_id).alias("least"))
    roots = components(similar_fingerprints(least.select("fp"), max_bits))
    placed = least.join(roots, least.fp == roots.node, "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    groups = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(groups, "root").select(F.col("fp").alias("_fp"), "component_id", F.col("root").alias("component"))
    return prints.join(named, "_fp").withColumn("fingerprint", F.lower(F.lpad(F.hex("_fp"), 16, "0"))).drop("_fp")
