"""Removing passages whose words repeat anywhere, by recompression.

A text's words are rewritten in rounds. A round gives every run of equal symbols one name, then
every neighbouring pair whose first symbol falls on the left side of a hash and whose second falls
on the right. Names are hashes of what they stand for, so all tasks name equal runs and pairs alike
without a shared dictionary, and equal passages get equal symbols except near their ends.

For every symbol the rounds keep the stretch of words that decided it. A window of words is
anchored at a symbol of the highest level whose stretch lies inside the window, so equal windows
share that symbol. Spark then gathers the symbols of all blocks, and shared symbols lead to the
repeated passages, which are verified over all their words (see ``windows``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barworks.llm.batches import text_bytes
from barworks.llm.windows import Contexts, Prefixes, mix, repeated_windows, runs

ROUNDS = 3
HASHED_BYTES = 1 << 20

_VALUES = np.random.default_rng(35).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_PAIR, _RUN = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
_S58, _S6 = np.uint64(58), np.uint64(6)
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts one after another, and each text's number of words."""
    hashes, sizes, at = [np.array([], np.uint64)], [np.array([], np.int64)], 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) < HASHED_BYTES):
            size += len(texts[end]) + 1
            end += 1
        data = np.frombuffer(b" " + b" ".join(texts[at:end]) + b" ", np.uint8)
        space = _SPACE[data]
        start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        stop = np.flatnonzero(~space[:-1] & space[1:]) + 1
        hashes.append(Prefixes(_VALUES[data]).hashes(start, stop))
        borders = np.cumsum([1, *(len(t) + 1 for t in texts[at:end])])
        sizes.append(np.diff(np.searchsorted(start, borders)))
        at = end
    return np.concatenate(hashes), np.concatenate(sizes)


@dataclass
class Symbols:
    """One level of the rewritten texts: names, first words, ends, deciding stretches, texts."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    text: np.ndarray

    def _beside(self) -> tuple[np.ndarray, np.ndarray]:
        """Lowest word that decides the symbol before each, and highest for the one after.

        At a text's border it is a word outside the text, which no window holds.
        """
        inner = self.text[1:] == self.text[:-1]
        before, after = self.start - 1, self.end + 1
        before[1:] = np.where(inner, self.low[:-1], before[1:])
        after[:-1] = np.where(inner, self.high[1:], after[:-1])
        return before, after

    def named_runs(self) -> Symbols:
        """Each run of equal symbols as one; what stands beside a run decides where it ends."""
        before, after = self._beside()
        new = np.r_[True, (self.name[1:] != self.name[:-1]) | (self.text[1:] != self.text[:-1])]
        a = np.flatnonzero(new)
        b = np.r_[a[1:], len(new)] - 1
        count = (b - a + 1).astype(np.uint64)
        name = np.where(count > 1, mix(self.name[a] * _RUN + count), self.name[a])
        return Symbols(name, self.start[a], self.end[b], before[a], after[b], self.text[a])

    def named_pairs(self) -> Symbols:
        """Each pair of a left-side and a right-side symbol as one."""
        before, after = self._beside()
        left = mix(self.name ^ _PAIR) & np.uint64(1) > 0
        joined = np.r_[left[:-1] & ~left[1:] & (self.text[1:] == self.text[:-1]), False]
        keep = np.flatnonzero(~np.r_[False, joined[:-1]])
        both = joined[keep]
        last = keep + both
        name = np.where(both, mix(self.name[keep] * _PAIR + self.name[last]), self.name[keep])
        low = np.where(left[keep], self.low[keep], before[keep])
        high = np.where(both, self.high[last], np.where(left[keep], after[keep], self.high[keep]))
        return Symbols(name, self.start[keep], self.end[last], low, high, self.text[keep])


@dataclass(frozen=True)
class WordWindows:
    """Windows of words that repeat if they start anywhere else, the same text included."""

    length: int = 35
    only_smaller_ids: bool = False
    slice_units: int = 1 << 18

    def units(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return word_hashes(texts)

    def contexts(self, units: np.ndarray, sizes: np.ndarray) -> Contexts:
        n, sums = len(units), Prefixes(units)
        at = np.arange(n)
        level = Symbols(units, at, at + 1, at, at + 1, np.repeat(np.arange(len(sizes)), sizes))
        levels = [level]
        for _ in range(ROUNDS if n else 0):
            levels.append(levels[-1].named_runs().named_pairs())
        end = np.repeat(np.cumsum(sizes), sizes)
        starts = np.flatnonzero(at + self.length <= end)
        place, name = np.full(len(starts), -1), np.zeros(len(starts), np.uint64)
        for level in reversed(levels):
            open_ = np.flatnonzero(place < 0)
            if not len(open_):
                break
            # Symbols decided inside a window lie side by side. Its anchor is the one that stands for
            # most words, as such symbols are rare, and of equal sizes the one with the smallest hash.
            first = np.searchsorted(level.low, starts[open_], side="left")
            last = np.searchsorted(level.high, starts[open_] + self.length, side="right")
            count = last - first
            short = np.uint64(63) - np.minimum(level.end - level.start, 63).astype(np.uint64)
            least = (short << _S58) | (mix(level.name) >> _S6 & _HIGH) | np.arange(len(level.name), dtype=np.uint64)
            span = 1
            while len(least) and span <= self.length:
                some = (count >= span) & (count < 2 * span)
                found = np.minimum(least[first[some]], least[last[some] - span])
                symbol = (found & _LOW).astype(np.int64)
                place[open_[some]], name[open_[some]] = level.start[symbol], level.name[symbol]
                least = np.minimum(least[:-span], least[span:]) if len(least) > span else least[:0]
                span *= 2
        return runs(starts, place, name, sums, self.length)

    def details(self, units: np.ndarray, contexts: Contexts, ids: np.ndarray) -> bytes:
        """Hashes of all words of each window, after the numbers of windows."""
        n = contexts.windows
        start = np.repeat(contexts.start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        # Only the words that the windows cover are hashed, context by context.
        size = n + self.length - 1
        word = np.repeat(contexts.start, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        moved = np.repeat(np.cumsum(size) - size - contexts.start, n)
        sums = Prefixes(units[word])
        hashes = sums.hashes(start + moved, start + moved + self.length)
        return np.uint32(len(n)).tobytes() + n.astype(np.uint8).tobytes() + hashes.tobytes()

    def compare(self, payloads: Sequence[bytes]) -> list[np.ndarray]:
        sizes = [int(np.frombuffer(p[:4], np.uint32)[0]) for p in payloads]
        n = np.concatenate([np.frombuffer(p[4:4 + k], np.uint8) for p, k in zip(payloads, sizes)]).astype(np.int64)
        hashes = np.frombuffer(b"".join(p[4 + k:] for p, k in zip(payloads, sizes)), np.uint64)
        _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
        offset = np.arange(len(hashes)) - np.repeat(np.cumsum(n) - n, n)
        bit = (count[which] > 1).astype(np.uint64) << offset.astype(np.uint64)
        bits = np.bitwise_or.reduceat(bit, np.cumsum(n) - n) if len(n) else np.array([], np.uint64)
        return np.split(bits, np.cumsum(sizes)[:-1])


def _cut(text: bytes, units: np.ndarray, covered: np.ndarray) -> dict:
    words = text.split()
    kept = b" ".join([w for w, gone in zip(words, covered.tolist()) if not gone]) if covered.any() else b" ".join(words)
    return {"n_words": len(words), "n_removed": int(covered.sum()), "kept": kept.decode("utf-8", "replace")}


def remove_repeated_passages(docs: DataFrame, length: int = 35, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """All rows of ``docs`` without the text, with ``n_words``, ``n_removed`` and ``kept``.

    A word is removed if ``length`` (2 to 64) consecutive words of its text cover it whose sequence
    also starts anywhere else, in the same text or another. Passages are judged on the input, so
    every copy goes. ``kept`` holds the other words joined by one space. Null texts have no words,
    repeated rows are copies of each other, ids may repeat or be null, and an empty table gives an
    empty result. Columns named like the results are replaced.
    """
    if not 2 <= length <= 64:
        raise ValueError("length must be between 2 and 64")
    rows = docs.drop("n_words", "n_removed", "kept").withColumn("_text", text_bytes(text)).drop(text)
    results = pa.schema([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
    return repeated_windows(rows, doc_id, WordWindows(length), _cut, results, "n_words long, n_removed long, kept string")
