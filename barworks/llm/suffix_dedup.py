"""Removing byte strings that an earlier document has, with sorted runs of sampled suffixes.

A 50-byte window's anchor is the 20-byte string in it with the smallest hash. Where contexts of one
anchor differ, the suffixes that start at the anchors are sorted: each block sends a sorted run,
front-coded (every suffix leaves out the prefix it shares with the one before), and a loser tree
merges the runs. The tree remembers how much each run's next suffix shares with the last one
written, so characters known to be equal are never compared again. The merged order and its common
prefixes show which windows are equal to the right of the anchor; the bytes to its left refine that.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from barworks.llm.batches import text_bytes
from barworks.llm.windows import Contexts, Prefixes, repeated_windows, runs

ANCHOR_BYTES = 20


def common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known."""
    n = min(len(a), len(b))
    if a[known:n] == b[known:n]:
        return n
    while a[known] == b[known]:
        known += 1
    return known


def merge_runs(sorted_runs: Sequence[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merges sorted runs of (prefix shared with the run's previous string, string).

    Yields (run, prefix shared with the previous output, string) in order, ties by run.
    """
    end = (0, None)
    k = 1
    while k < len(sorted_runs):
        k *= 2
    iters = [iter(r) for r in sorted_runs] + [iter(()) for _ in range(k - len(sorted_runs))]
    shared, head = map(list, zip(*(next(r, end) for r in iters)))
    shared = [0] * k
    tree = [0] * k

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's shared prefix becomes the one with the winner."""
        x, y = head[a], head[b]
        if x is None or y is None:
            return (b, a) if x is None and (y is not None or b < a) else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = common(x, y, shared[a])
        if n == len(x) == len(y):
            first = a < b
        else:
            first = n == len(x) or n < len(y) and x[n] < y[n]
        winner, loser = (a, b) if first else (b, a)
        shared[loser] = n
        return winner, loser

    winners = list(range(k))
    for level in range(k.bit_length() - 1):
        pairs = [play(winners[i], winners[i + 1]) for i in range(0, len(winners), 2)]
        node = len(winners) // 2
        for i, (_, loser) in enumerate(pairs):
            tree[node + i] = loser
        winners = [w for w, _ in pairs]
    top = winners[0]
    while head[top] is not None:
        yield top, shared[top], head[top]
        shared[top], head[top] = next(iters[top], end)
        node = (top + k) // 2
        while node:
            top, tree[node] = play(top, tree[node])
            node //= 2


@dataclass(frozen=True)
class ByteWindows:
    """Windows of bytes that repeat if a document with a smaller id has them."""

    length: int = 50
    only_smaller_ids: bool = True
    slice_units: int = 1 << 20

    def units(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts], np.int64)

    def contexts(self, units: np.ndarray, sizes: np.ndarray) -> Contexts:
        n, anchor = len(units), min(ANCHOR_BYTES, self.length)
        sums = Prefixes(_BYTE_VALUES[units])
        none = np.array([], np.int64)
        if n < self.length:
            return runs(none, none, none.view(np.uint64), sums, self.length)
        at = np.arange(n - anchor + 1)
        names = sums.hashes(at, at + anchor)
        # The smallest hash of each window, with its place in the low bits: leftmost of equals.
        least = (names & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        width, span = self.length - anchor + 1, 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
        end = np.repeat(np.cumsum(sizes), sizes)
        starts = np.flatnonzero(np.arange(len(least)) + self.length <= end[:len(least)])
        place = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        return runs(starts, place, names[place], sums, self.length)

    def details(self, units: np.ndarray, contexts: Contexts, ids: np.ndarray) -> bytes:
        """A front-coded sorted run: for each suffix its place, id, windows, lead and new bytes."""
        data = units.tobytes() if len(units) < 64 else memoryview(units)
        anchor = (contexts.start + contexts.lead).tolist()
        end = (contexts.start + contexts.windows - 1 + self.length).tolist()
        start = contexts.start.tolist()
        suffixes = [bytes(data[a:b]) for a, b in zip(anchor, end)]
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        before, shared, fresh, left = b"", [], [], []
        for i in order:
            n = common(before, suffixes[i], 0) if before else 0
            before = suffixes[i]
            shared.append(n)
            fresh.append(before[n:])
            left.append(bytes(data[start[i]:anchor[i]]))
        count = len(order)
        numbers = np.concatenate([[count], order, ids[order], contexts.windows[order], shared,
                                  [len(f) for f in fresh], contexts.lead[order]]).astype(np.int64)
        return pa.compress(numbers.tobytes() + b"".join(fresh) + b"".join(left), codec="zstd", asbytes=True) + np.int64(
            8 * len(numbers) + sum(map(len, fresh)) + sum(map(len, left))).tobytes()

    def compare(self, payloads: Sequence[bytes]) -> list[np.ndarray]:
        order, ids, windows, lead, sizes, tails, readers = [], [], [], [], [], [], []

        def suffixes(shared: list[int], lengths: list[int], data: bytes) -> Iterator[tuple[int, bytes]]:
            before, at = b"", 0
            for n, more in zip(shared, lengths):
                before = before[:n] + data[at:at + more]
                at += more
                yield n, before

        for p in payloads:
            data = pa.decompress(p[:-8], decompressed_size=int(np.frombuffer(p[-8:], np.int64)[0]), codec="zstd", asbytes=True)
            count = int(np.frombuffer(data[:8], np.int64)[0])
            columns = np.frombuffer(data[8:8 + 48 * count], np.int64).reshape(6, count)
            text = data[8 + 48 * count:]
            for out, column in zip((order, ids, windows, lead), (columns[0], columns[1], columns[2], columns[5])):
                out.append(column)
            new = int(columns[4].sum())
            readers.append(suffixes(columns[3].tolist(), columns[4].tolist(), text[:new]))
            tails.append(text[new:])
            sizes.append(count)
        base = np.cumsum([0, *sizes[:-1]]).tolist()
        taken = [0] * len(payloads)
        place, shared = [], []
        for run, n, _ in merge_runs(readers):
            place.append(base[run] + taken[run])
            taken[run] += 1
            shared.append(n)
        place, shared = np.array(place, np.int64), np.array(shared, np.int64)
        bits = np.zeros(len(place), np.uint64)
        # Left parts lie one after another in the order that the blocks sent them.
        left, left_end = np.frombuffer(b"".join(tails), np.uint8), np.cumsum(np.concatenate(lead))[place]
        ids, windows, lead = (np.concatenate(c)[place] for c in (ids, windows, lead))
        # Windows that begin ``back`` bytes before the anchor are equal if their right parts share
        # enough bytes in the sorted order and their left parts have been equal byte by byte.
        same_left = np.zeros(len(place), np.int64)
        for back in range(int(lead.max(initial=0)) + 1):
            alive = np.flatnonzero(lead >= back)
            if back:
                byte = left[left_end[alive] - back].astype(np.int64)
                same_left[alive] = np.unique(same_left[alive] * 256 + byte, return_inverse=True)[1]
            segment = np.cumsum(shared < self.length - back)
            active = alive[back > lead[alive] - windows[alive]]
            if len(active) < 2:
                continue
            key = segment[active] * (len(place) + 1) + same_left[active]
            by = np.lexsort((ids[active], key))
            k, owner = key[by], ids[active][by]
            new = np.r_[True, k[1:] != k[:-1]]
            least = owner[np.flatnonzero(new)][np.cumsum(new) - 1]
            hit = active[by[owner > least]]
            bits[hit] |= np.uint64(1) << (lead[hit] - back).astype(np.uint64)
        merged = np.empty_like(bits)
        merged[place] = bits
        out = []
        for part, at in zip(np.split(merged, np.cumsum(sizes)[:-1]), order):
            answer = np.empty_like(part)
            answer[at] = part
            out.append(answer)
        return out


_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _cut(text: bytes, units: np.ndarray, covered: np.ndarray) -> dict:
    edges = np.flatnonzero(np.diff(np.r_[False, covered, False])).reshape(-1, 2)
    return {"n_bytes": len(text), "kept": units[~covered].tobytes(),
            "removed": [{"start": a, "end": b} for a, b in edges.tolist()]}


def remove_repeated_bytes(docs: DataFrame, length: int = 50, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """All rows of ``docs`` without the text, with ``n_bytes``, ``kept`` (binary) and ``removed`` spans.

    A byte is removed if a ``length``-byte string (20 to 64) covers it that also starts in a document with a
    smaller id. Strings are judged on the input and never cross documents. Null texts count as
    empty. Rows that share an id don't count as earlier than each other, and null ids come last.
    Columns named like the results are replaced; an empty table gives an empty result.
    """
    if not ANCHOR_BYTES <= length <= 64:
        raise ValueError(f"length must be between {ANCHOR_BYTES} and 64")
    rows = docs.drop("n_bytes", "kept", "removed").withColumn("_text", text_bytes(text)).drop(text)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    results = pa.schema([("n_bytes", pa.int64()), ("kept", pa.binary()), ("removed", span)])
    return repeated_windows(rows, doc_id, ByteWindows(length), _cut, results,
                            "n_bytes long, kept binary, removed array<struct<start: long, end: long>>")
