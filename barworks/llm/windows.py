"""Finding fixed-length windows that repeat across a corpus, by anchors instead of by position.

A window is a run of ``length`` units (bytes or words). Each window has one anchor inside it that
depends on nothing but the window's content, so equal windows have equal anchors at equal places.
Neighbouring windows mostly share an anchor; such a run of windows is a *context*.

1. Documents are dealt out in blocks by a hash of the row or, where smaller ids matter, by ranges of
   their ids. An id whose rows exceed a block has a range of its own, cut into blocks by the hash. A block sends one fingerprint (anchor
   and context) for each different context, packed by the anchor's bucket.
2. A bucket answers which contexts other blocks have too. All windows of those repeat.
3. Contexts that share an anchor but differ elsewhere may still share some windows. One copy of
   each is sent in detail, and the bucket tells which of its windows repeat.
4. Blocks put the answers together.

A passage that a third of all documents hold is one fingerprint for each block. At its edges every
document has contexts of its own under the same few anchors. Where an anchor has many contexts, a
block names only the anchor, and the windows are dealt out singly by their own hashes, equal ones
once for each block. So hot passages and their edges don't gather in a task. Only the documents' first exchange moves
text; the later steps reuse it.

Contexts are told apart by 128 bits: a hash of the anchor and one of the whole context.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import AtomicType, VariantType

BLOCK_BYTES = 4 << 20
LEAST_BLOCK_BYTES = 1 << 18

#: Contexts of one anchor that a block lists, and that one task compares; of more, windows go singly.
LISTED, TOGETHER = 64, 4096

EARLIER, LATER, MIXED, CROWDED = 1, 2, 4, 8
#: A block's number is its range of ids, then this many bits for its place in the range.
RANGE_BITS = 32
#: Stands for a missing id.
LAST_ID = (1 << 63) - 1
PACKED = "bucket long, block long, kind int, payload binary"

_ODD = 0x9E3779B97F4A7C15
_MULTIPLY, _S32, _S29 = np.uint64(0xD6E8FEB86659FD93), np.uint64(32), np.uint64(29)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    h = (h ^ (h >> _S32)) * _MULTIPLY
    h = (h ^ (h >> _S29)) * _MULTIPLY
    return h ^ (h >> _S32)


class Prefixes:
    """Hashes of any stretch of a sequence from one running sum (a polynomial in 64 bits)."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if len(Prefixes._up) < n:
            inverse = pow(_ODD, -1, 1 << 64)
            Prefixes._up, Prefixes._down = (
                np.cumprod(np.r_[np.uint64(1), np.full(n, b, np.uint64)]) for b in (_ODD, inverse))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * self._down[:n - 1], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self._up[start])


@dataclass
class Contexts:
    """Runs of windows with one anchor; positions count units from the start of the block."""

    name: np.ndarray
    context: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    #: Units between the first window's start and the anchor.
    lead: np.ndarray

    def at(self, some: np.ndarray | slice) -> Contexts:
        return Contexts(self.name[some], self.context[some], self.start[some], self.windows[some], self.lead[some])

    @staticmethod
    def joined(parts: Sequence[Contexts]) -> Contexts:
        columns = [[getattr(p, f) for p in parts] for f in ("name", "context", "start", "windows", "lead")]
        return Contexts(*(np.concatenate(c) for c in columns))


def runs(starts: np.ndarray, anchor: np.ndarray, name: np.ndarray, sums: Prefixes, length: int) -> Contexts:
    """Contexts from each window's start, anchor position and anchor name, all in order."""
    if not len(starts):
        none = np.array([], np.int64)
        return Contexts(none.view(np.uint64), none.view(np.uint64), none, none, none)
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (name[1:] != name[:-1]) | (starts[1:] != starts[:-1] + 1)])
    a, b = starts[first], starts[np.r_[first[1:], len(starts)] - 1]
    lead = anchor[first] - a
    return Contexts(name[first], mix(sums.hashes(a, b + length) + lead.astype(np.uint64)), a, b - a + 1, lead)


class Scheme(Protocol):
    """What a kind of window needs: its units, its anchors, and how details are compared."""

    length: int
    #: Whether a window repeats only if it also stands in a document with a smaller id.
    only_smaller_ids: bool
    #: Units worked on at a time inside a block.
    slice_units: int

    def units(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Units of all texts one after another, and each text's number of units."""

    def contexts(self, units: np.ndarray, sizes: np.ndarray) -> Contexts: ...

    def details(self, units: np.ndarray, contexts: Contexts, ids: np.ndarray) -> bytes: ...

    def compare(self, payloads: Sequence[bytes]) -> list[np.ndarray]:
        """For each detailed context a bit for each window that repeats."""


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row of sorted columns differs from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of hashes, so whatever is in order of its hash is in order of its bucket."""
    return ((hashes >> _S32) * np.uint64(buckets) >> _S32).astype(np.int64)


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket and where it stands in ``buckets``, which are in order."""
    edges = np.flatnonzero(_starts(buckets)).tolist()
    for a, b in zip(edges, [*edges[1:], len(buckets)]):
        yield int(buckets[a]), slice(a, b)


class Block:
    """The documents of one block with their contexts, always in the same order."""

    def __init__(self, rows: pa.Table, scheme: Scheme, buckets: int):
        ids = rows["_id"].to_pylist()
        texts = rows["_text"].to_pylist()
        self.order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.ids = np.array([ids[i] for i in self.order], dtype=np.int64)
        self.texts = [texts[i] for i in self.order]
        self.units, self.sizes = scheme.units(self.texts)
        self.ends = np.cumsum(self.sizes)
        parts, at, n = [], 0, len(self.units)
        starts = self.ends - self.sizes
        step = scheme.slice_units
        while at < n:
            # Slices overlap, so that each window lies in the slice that holds its start.
            end = min(n, at + step + scheme.length - 1)
            edges = np.clip(self.ends, at, end) - np.clip(starts, at, end)
            part = scheme.contexts(self.units[at:end], edges)
            part.start = part.start + at
            parts.append(part)
            at += step
        self.all = Contexts.joined(parts) if parts else runs(*[np.array([], np.int64)] * 3, None, 0)
        spread = mix(self.all.name)
        context = self.all.context
        owner = self.ids[np.searchsorted(self.ends, self.all.start, side="right")] if len(context) else np.array([], np.int64)
        order = np.lexsort((owner, context, spread))
        new = _starts(spread[order], context[order])
        #: Of each different context: one with the smallest id, its fingerprint and bucket.
        self.chosen = order[new]
        self.names, self.keys = spread[self.chosen], context[self.chosen]
        self.buckets = _bucket(self.names, buckets)
        first = _starts(self.names)
        anchor = np.cumsum(first) - 1
        crowded = np.bincount(anchor)[anchor] > LISTED
        # An anchor with many contexts is sent once, with 0 for the context.
        self.keys[crowded] = 0
        #: Fingerprints to send, and for each different context the one that stands for it.
        self.sent = np.flatnonzero(first | ~crowded)
        self.stands = np.cumsum(first | ~crowded) - 1
        self.which = np.empty(len(context), np.int64)
        self.which[order] = np.cumsum(new) - 1
        self.owner = owner
        least = owner[self.chosen][self.which]
        if scheme.only_smaller_ids:
            self.known = owner > least
        else:
            self.known = np.bincount(self.which, minlength=len(self.chosen))[self.which] > 1

    def asked(self, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``chosen`` of contexts to send in detail: whole ones, and those to send as windows."""
        open_ = (flags & MIXED > 0) & (flags & EARLIER == 0)
        return np.flatnonzero(open_ & (flags & CROWDED == 0)), np.flatnonzero(open_ & (flags & CROWDED > 0))


class Singles:
    """The windows of some of a block's contexts one by one, equal ones sent once with the smallest id."""

    def __init__(self, block: Block, among: np.ndarray, scheme: Scheme, buckets: int):
        chosen = block.chosen[among]
        n = block.all.windows[chosen]
        self.first = np.cumsum(n) - n
        self.offset = np.arange(n.sum()) - np.repeat(self.first, n)
        start = np.repeat(block.all.start[chosen], n) + self.offset
        owner = np.repeat(block.owner[chosen], n)
        hashes = np.zeros(len(start), np.uint64)
        for k in range(scheme.length):
            hashes = (hashes ^ block.units[start + k]) * _MULTIPLY
            hashes ^= hashes >> _S32
        order = np.lexsort((owner, hashes))
        new = _starts(hashes[order])
        sent = order[new]
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(new) - 1
        self.owner = owner[sent]
        # Numbers after those of the anchors' buckets.
        self.buckets = buckets + _bucket(hashes[sent], buckets)
        none, one = np.zeros(len(sent), np.int64), np.ones(len(sent), np.int64)
        self.contexts = Contexts(none.view(np.uint64), none.view(np.uint64), start[sent], one, none)
        if scheme.only_smaller_ids:
            self.known = owner > self.owner[self.which]
        else:
            self.known = np.bincount(self.which, minlength=len(sent))[self.which] > 1

    def bits(self, told: np.ndarray) -> np.ndarray:
        """For each context a bit for each window that repeats, by what was told of the windows sent."""
        repeats = (self.known | (told[self.which] > 0)).astype(np.uint64)
        return np.bitwise_or.reduceat(repeats << self.offset.astype(np.uint64), self.first)


def _packed(rows: list[tuple[int, int, int, bytes]]) -> pa.Table:
    columns = list(zip(*rows)) or [(), (), (), ()]
    types = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["bucket", "block", "kind", "payload"])


def _answers(rows: pa.Table, kind: int) -> dict[int, bytes]:
    return {r["bucket"]: r["payload"] for r in rows.to_pylist() if r["kind"] == kind}


def _fill(buckets: np.ndarray, answers: dict[int, bytes], dtype) -> np.ndarray:
    out = np.zeros(len(buckets), dtype)
    for bucket, at in _by_bucket(buckets):
        out[at] = np.frombuffer(answers[bucket], dtype)
    return out


#: Kinds of payload: fingerprints and their answers, details and their answers, answers passed on.
PRINTS, DETAILS, KEPT = 0, 1, 2


def _compare_prints(rows: pa.Table, only_smaller_ids: bool) -> pa.Table:
    pieces = sorted(rows.to_pylist(), key=lambda r: r["block"])
    parts = [np.frombuffer(r["payload"], np.uint64).reshape(2, -1) for r in pieces]
    sizes = [p.shape[1] for p in parts]
    name, context = np.concatenate(parts, axis=1)
    order = np.lexsort((context, name))
    name, context = name[order], context[order]
    listed = context > 0
    same = ~_starts(name, context)[1:] & listed[1:]
    flags = np.zeros(len(name), np.uint8)
    # Blocks of one range hold one id only, so none of them is earlier than another.
    place = np.array([r["block"] >> RANGE_BITS for r in pieces]) if only_smaller_ids else np.arange(len(pieces))
    place = np.repeat(place, sizes)[order]
    least = place[np.maximum.accumulate(np.where(np.r_[True, ~same], np.arange(len(name)), 0))]
    flags |= (place > least) * np.uint8(EARLIER)
    flags[:-1] |= same * np.uint8(LATER)
    group = np.cumsum(_starts(name)) - 1
    different = np.bincount(group[1:], (~same) & (name[1:] == name[:-1]), minlength=group[-1] + 1)
    crowded = (np.bincount(group, ~listed) > 0) | (different >= TOGETHER)
    flags |= ((different > 0) | crowded)[group] * np.uint8(MIXED)
    flags |= crowded[group] * np.uint8(CROWDED)
    out = np.empty_like(flags)
    out[order] = flags
    parts = np.split(out, np.cumsum(sizes)[:-1])
    return _packed([(r["bucket"], r["block"], PRINTS, p.tobytes()) for r, p in zip(pieces, parts)])


def _dealt_by_id(rows: DataFrame, row: Column, size: int, blocks: int) -> DataFrame:
    """``rows`` with the number of their block: ranges of ids, so that a later block has larger ids."""
    least, most = rows.agg(F.min("_id"), F.max("_id")).first()
    bounds = rows.approxQuantile("_id", [i / blocks for i in range(1, blocks)], 0.1 / blocks) if blocks > 1 and least != most else []
    # At most one id for each block.
    large = {r["_id"]: -(-r["n"] // size) for r in rows.groupBy("_id").agg(F.sum(F.octet_length("_text")).alias("n"))
             .where(F.col("n") > size).collect()} if blocks > 1 else {}
    bounds = sorted({min(int(b), LAST_ID) for b in bounds} | {b for i in large for b in (max(i - 1, -LAST_ID - 1), i)})
    # Binary search of the id among the blocks' borders, the largest step first.
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    borders = F.lit(bounds or [0])
    found = F.aggregate(F.lit(steps or [1]), F.lit(0), lambda at, step: F.when(
        F.get(borders, at + step - 1).cast("long") < F.col("_id"), at + step).otherwise(at)) if bounds else F.lit(0)
    number = F.shiftleft(found.cast("long"), RANGE_BITS)
    if large:
        parts = [1] * (len(bounds) + 1)
        for i, n in large.items():
            parts[bisect_left(bounds, i)] = n
        count = F.get(F.lit(parts), found).cast("long")
        number += F.when(count > 1, F.pmod(row, count)).otherwise(0)
    return rows.withColumn("_block", number)


def repeated_windows(docs: DataFrame, order: str, scheme: Scheme,
                     finish: Callable[[bytes, np.ndarray, np.ndarray], dict], results: pa.Schema, ddl: str) -> DataFrame:
    """Rows (columns of ``docs`` without the text, plus ``finish``'s results) for each document.

    ``docs`` has ``order`` (a long id) and ``_text`` (UTF-8 bytes, never null). ``finish`` gets a
    document's text, its units and a mask of the units that repeated windows cover.
    """
    fields = [f for f in docs.schema.fields if f.name != "_text"]
    rest = [f.name for f in fields]
    rows = docs.withColumn("_id", F.coalesce(F.col(order).cast("long"), F.lit(LAST_ID)))
    total = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = min(BLOCK_BYTES, max(LEAST_BLOCK_BYTES, total // (2 * partitions)))
    blocks = max(1, -(-total // size))
    hashed = [f.name for f in fields if isinstance(f.dataType, AtomicType) and not isinstance(f.dataType, VariantType)]
    row = F.xxhash64("_text", *(F.col(f"`{c}`") for c in hashed))
    if scheme.only_smaller_ids:
        dealt = _dealt_by_id(rows, row, size, blocks)
    else:
        dealt = rows.withColumn("_block", F.shiftleft(F.pmod(row, F.lit(blocks)), RANGE_BITS))
    grouped = lambda: dealt.groupBy("_block")
    buckets = blocks

    def prints(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block = Block(table, scheme, buckets)
        number = key[0].as_py()
        names, keys = block.names[block.sent], block.keys[block.sent]
        return _packed([(bucket, number, PRINTS, names[at].tobytes() + keys[at].tobytes())
                        for bucket, at in _by_bucket(block.buckets[block.sent])])

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _compare_prints(table, scheme.only_smaller_ids)

    def detail(key: tuple[pa.Scalar, ...], table: pa.Table, told: pa.Table) -> pa.Table:
        number = key[0].as_py()
        if not len(table):
            return _packed([])
        block = Block(table, scheme, buckets)
        flags = _fill(block.buckets[block.sent], _answers(told, PRINTS), np.uint8)[block.stands]
        out = [(-1 - number, number, KEPT, flags.tobytes())]
        whole, crowded = block.asked(flags)
        chosen = block.chosen[whole]
        singles = Singles(block, crowded, scheme, buckets)
        for places, contexts, owner in ((block.buckets[whole], block.all.at(chosen), block.owner[chosen]),
                                          (singles.buckets, singles.contexts, singles.owner)):
            out += [(bucket, number, DETAILS, scheme.details(block.units, contexts.at(at), owner[at]))
                    for bucket, at in _by_bucket(places)]
        return _packed(out)

    def resolve(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return table
        pieces = sorted(table.to_pylist(), key=lambda r: r["block"])
        bits = scheme.compare([r["payload"] for r in pieces])
        return _packed([(r["bucket"], r["block"], DETAILS, b.tobytes()) for r, b in zip(pieces, bits)])

    def complete(key: tuple[pa.Scalar, ...], table: pa.Table, told: pa.Table) -> pa.Table:
        block = Block(table, scheme, buckets)
        kept = [r["payload"] for r in told.to_pylist() if r["kind"] == KEPT]
        flags = np.frombuffer(kept[0], np.uint8) if kept else np.zeros(0, np.uint8)
        asked, crowded = block.asked(flags)
        answers = _answers(told, DETAILS)
        bits = np.zeros(len(block.chosen), np.uint64)
        bits[asked] = _fill(block.buckets[asked], answers, np.uint64)
        if len(crowded):
            singles = Singles(block, crowded, scheme, buckets)
            bits[crowded] = singles.bits(_fill(singles.buckets, answers, np.uint64))
        elsewhere = EARLIER if scheme.only_smaller_ids else EARLIER | LATER
        c = block.all
        whole = block.known | (flags[block.which] & elsewhere > 0)
        edge = np.zeros(len(block.units) + 1, np.int64)
        edge += np.bincount(c.start[whole], minlength=len(edge))
        edge -= np.bincount((c.start + c.windows - 1 + scheme.length)[whole], minlength=len(edge))
        some = np.flatnonzero(~whole & (bits[block.which] > 0))
        start, told_bits = c.start[some], bits[block.which[some]]
        for k in range(int(c.windows[some].max(initial=0))):
            at = start[told_bits >> np.uint64(k) & np.uint64(1) > 0] + k
            edge += np.bincount(at, minlength=len(edge))
            edge -= np.bincount(at + scheme.length, minlength=len(edge))
        covered = np.cumsum(edge[:-1]) > 0
        made = [finish(t, block.units[e - n:e], covered[e - n:e])
                for t, e, n in zip(block.texts, block.ends.tolist(), block.sizes.tolist())]
        out = table.select(rest).take(pa.array(block.order, pa.int64()))
        for field in results:
            out = out.append_column(field, pa.array([m[field.name] for m in made], field.type))
        return out

    told = grouped().applyInArrow(prints, PACKED).groupBy("bucket").applyInArrow(compare, PACKED)
    asked = grouped().cogroup(told.groupBy("block")).applyInArrow(detail, PACKED)
    answered = asked.groupBy("bucket").applyInArrow(resolve, PACKED)
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return grouped().cogroup(answered.groupBy("block")).applyInArrow(complete, f"{shape}, {ddl}")
