"""Personal data by exact patterns plus a semi-Markov conditional random field.

The patterns find well-formed e-mail addresses, IP addresses, card and phone numbers. The random
field then looks at the stretches of text around digits and at signs. It scores whole candidate
spans (their shape, digit count, checksum, surroundings), and a dynamic programme with a bounded
entity length chooses borders and kinds together. It learns from a bounded sample in which the
patterns, and quoted values assigned to names like "token", stand in for labels, and adds what has
the same look but not the exact form. Pattern spans always stay as found.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from heapq import nsmallest
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from barworks.llm.batches import chunks, schema_with, with_columns

#: Kinds in the order that breaks ties; the patterns know the first four.
KINDS = ("email", "ip", "card", "phone", "secret")
#: An address is looked for from its at sign, as a long run of letters would else be read from each of them.
LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
SECRET = re.compile(r"(?i)\b(?:token|secret|password|api[_-]?key)\b\s*[=:]\s*[\"']?([A-Za-z0-9_-]{16,})")
MARK = re.compile(r"[0-9@]")
TOKEN = re.compile(r"[^\W_]+|.", re.DOTALL)
#: Tokens in an entity, at most.
MAX_TOKENS = 14
#: Stretches that the field is fitted on, at most.
SAMPLE_STRETCHES = 400
#: Characters of a sampled stretch that the field learns from.
SAMPLE_CHARACTERS = 360
SLOTS = 1 << 12
#: Tokens whose segments are scored at a time, which bounds memory on long stretches.
BLOCK_TOKENS = 2048
EPOCHS = 8

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    turn = [int(d) for d in reversed(digits)]
    return sum(turn[::2] + [d * 2 - 9 * (d > 4) for d in turn[1::2]]) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    digits = re.sub(r"[^0-9]", "", found) if kind in ("card", "phone") else ""
    return {
        "ip": lambda: all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in found.split("."))),
        "card": lambda: 12 <= len(digits) <= 19 and _luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def _addresses(text: str) -> Iterator[Span]:
    end = 0
    for m in HOST.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            yield "email", start, end


def pattern_spans(text: str) -> list[Span]:
    """Well-formed spans of the first four kinds: leftmost, without overlaps inside a kind."""
    spans = list(_addresses(text))
    for kind, pattern in PATTERNS.items():
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if _holds(kind, m[0])]
    return in_order(spans)


def in_order(spans: Sequence[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def joined(spans: Sequence[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring words that hold a digit or an at sign."""
    start = end = -1
    for m in MARK.finditer(text):
        at = m.start()
        if at < end:
            continue
        a = at
        while a > 0 and not text[a - 1].isspace() and a > end:
            a -= 1
        b = at + 1
        while b < len(text) and not text[b].isspace():
            b += 1
        if start >= 0 and a - end <= 1:
            end = b
        else:
            if start >= 0:
                yield start, end
            start, end = a, b
    if start >= 0:
        yield start, end


def _span_features(text: str, a: int, b: int) -> list[int]:
    """Slots of a whole span's features."""
    span = text[a:b]
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", span))
    digits = sum(c.isdigit() for c in span)
    number = re.sub(r"[\x20-]", "", span)
    named = re.search(r"([^\W\d_]+)\W*$", text[max(0, a - 24):a])
    features = (
        "bias", f"shape {shape[:24]}", f"kinds {''.join(sorted(set(shape)))}",
        f"digits {min(digits, 20)}", f"length {min(len(span) // 4, 12)}",
        f"before {text[a - 1:a] if a else '^'}", f"after {text[b:b + 1] or '$'}",
        f"name {named[1].lower() if named else ''}",
        f"luhn {len(number) > 11 and number.isascii() and number.isdigit() and _luhn(number)}",
        f"mixed {digits > 3 and len(span) > 15 and span.isalnum() and not span.isdigit()}",
    )
    return [crc32(f.encode()) % SLOTS for f in features]


class Lattice:
    """Candidate segments of a stretch, cut at ``borders``, that start at tokens ``first`` to ``last``."""

    def __init__(self, text: str, borders: Sequence[int], first: int = 0, last: int | None = None):
        self.borders, n = borders, len(borders) - 1
        segments = []
        for i in range(first, n if last is None else min(last, n)):
            for j in range(i + 1, min(i + MAX_TOKENS, n) + 1):
                left, right = text[borders[i]], text[borders[j] - 1]
                whole = (left.isalnum() or left in "+(") and right.isalnum()
                if j == i + 1 or whole:
                    segments.append((i, j))
        self.start, self.end = np.array(segments).T
        self.features = np.array([_span_features(text, borders[i], borders[j]) for i, j in segments])
        self.first = np.searchsorted(self.start, np.arange(len(borders)))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Segments x labels; label 0 is "no entity" and only takes single tokens."""
        s = weights[self.features].sum(axis=1)
        s[self.end - self.start > 1, 0] = -np.inf
        return s

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """Probability of each segment and label over all segmentations (forward and backward sums)."""
        score = self.scores(weights)
        total = np.logaddexp.reduce(score, axis=1)
        n = len(self.borders) - 1
        ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = behind[n] = 0
        for i in range(n):
            for k in range(self.first[i], self.first[i + 1]):
                ahead[self.end[k]] = np.logaddexp(ahead[self.end[k]], ahead[i] + total[k])
        for i in range(n - 1, -1, -1):
            k = slice(self.first[i], self.first[i + 1])
            behind[i] = np.logaddexp.reduce(total[k] + behind[self.end[k]])
        return np.exp(ahead[self.start][:, None] + score + behind[self.end][:, None] - ahead[n])

    def labelled(self, spans: Sequence[Span]) -> np.ndarray | None:
        """The segmentation that holds ``spans``, or None if borders don't fit."""
        gold = np.zeros((len(self.start), len(KINDS) + 1))
        place = {b: i for i, b in enumerate(self.borders)}
        known = {(i, j): k for k, (i, j) in enumerate(zip(self.start.tolist(), self.end.tolist()))}
        at = 0
        for kind, a, b in spans:
            k = known.get((place.get(a, -1), place.get(b, -1)))
            if k is None or place[a] < at:
                return None
            for i in range(at, place[a]):
                gold[known[i, i + 1], 0] = 1
            gold[k, KINDS.index(kind) + 1] = 1
            at = place[b]
        for i in range(at, len(self.borders) - 1):
            gold[known[i, i + 1], 0] = 1
        return gold


def token_borders(text: str, a: int, b: int) -> list[int]:
    return [a, *(m.end() for m in TOKEN.finditer(text, a, b))]


def best_entities(text: str, a: int, b: int, weights: np.ndarray) -> list[Span]:
    """The entities of the best segmentation of a stretch, whatever its length."""
    borders = token_borders(text, a, b)
    n = len(borders) - 1
    best, back, kind = [0.0] + [-np.inf] * n, [0] * (n + 1), [0] * (n + 1)
    for first in range(0, n, BLOCK_TOKENS):
        block = Lattice(text, borders, first, first + BLOCK_TOKENS)
        score = block.scores(weights)
        columns = (block.start, block.end, score.argmax(axis=1), score.max(axis=1))
        for i, j, label, top in zip(*(c.tolist() for c in columns)):
            if best[i] + top > best[j]:
                best[j], back[j], kind[j] = best[i] + top, i, label
    spans = []
    while n:
        if kind[n]:
            spans.append((KINDS[kind[n] - 1], borders[back[n]], borders[n]))
        n = back[n]
    return spans[::-1]


class Covered:
    """The parts of a text that spans cover, for looking up overlaps."""

    def __init__(self, spans: Sequence[Span]):
        self.starts, self.ends = [], []
        for _, a, b in spans:
            if self.ends and a <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], b)
            else:
                self.starts.append(a)
                self.ends.append(b)

    def meets(self, a: int, b: int) -> bool:
        i = bisect_left(self.starts, b) - 1
        return i >= 0 and self.ends[i] > a

    def holds(self, a: int, b: int) -> bool:
        i = bisect_left(self.starts, b) - 1
        return i >= 0 and self.starts[i] <= a and b <= self.ends[i]


@dataclass
class PersonalDataModel:
    """Weights of the random field; None finds pattern spans only."""

    weights: np.ndarray | None

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """(pattern spans, all spans) of a text, in order."""
        base = pattern_spans(text)
        if self.weights is None:
            return base, base
        known, added = Covered(base), []
        for a, b in stretches(text):
            if not known.holds(a, b):
                added += [s for s in best_entities(text, a, b, self.weights) if not known.meets(s[1], s[2])]
        return base, in_order(base + added)


def _samples(batches: Iterator[pa.RecordBatch], most: int, characters: int) -> Iterator[pa.RecordBatch]:
    """A task's ``most`` different stretches with the smallest hashes, with their surroundings."""
    kept: list[tuple[int, str]] = []
    for batch in chunks(batches):
        found = {text[max(0, a - 40):min(b + 10, a + characters)] for text in batch.column("_text").to_pylist() for a, b in stretches(text)}
        kept = nsmallest(most, {*kept, *((xxhash.xxh64_intdigest(t.encode()) >> 1, t) for t in found)})
    yield pa.RecordBatch.from_arrays(
        [pa.array([h for h, _ in kept], pa.int64()), pa.array([t for _, t in kept], pa.string())], names=["hash", "around"])


def fit_personal_data(docs: DataFrame, text: str = "text", stretches_: int = SAMPLE_STRETCHES,
                      characters: int = SAMPLE_CHARACTERS) -> PersonalDataModel:
    """Fits the random field on up to ``stretches_`` different stretches, chosen by a hash.

    Of each one, up to ``characters`` characters are learned from; finding reads all of every text.
    Without stretches, as in an empty table, only patterns are searched for.
    """
    marked = docs.where(F.col(text).rlike("[0-9@]")).select(F.col(text).cast("string").alias("_text"))
    around = marked.mapInArrow(partial(_samples, most=stretches_, characters=characters), "hash long, around string").distinct()
    rows = [r["around"] for r in around.orderBy("hash", "around").limit(stretches_).collect()]
    weights, cases = np.zeros((SLOTS, len(KINDS) + 1)), []
    for row in rows:
        labels: list[Span] = []
        for span in in_order(pattern_spans(row) + [("secret", m.start(1), m.end(1)) for m in SECRET.finditer(row)]):
            if not labels or span[1] >= labels[-1][2]:
                labels.append(span)
        for a, b in stretches(row):
            lattice = Lattice(row, token_borders(row, a, b))
            gold = lattice.labelled([s for s in labels if a <= s[1] and s[2] <= b])
            if gold is not None:
                cases.append((lattice, gold))
    squares = np.full_like(weights, 1e-6)
    for _ in range(EPOCHS):
        for lattice, gold in cases:
            slope = np.zeros_like(weights)
            np.add.at(slope, lattice.features, (gold - lattice.expected(weights))[:, None, :])
            touched = np.unique(lattice.features)
            g = slope[touched] - 1e-3 * weights[touched]
            squares[touched] += g * g
            weights[touched] += 0.3 * g / np.sqrt(squares[touched])
    return PersonalDataModel(weights if cases else None)


def _find(batches: Iterator[pa.RecordBatch], model: PersonalDataModel) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    as_rows = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]
    for batch in chunks(batches):
        found = [model.spans(t) for t in batch.column("_text").to_pylist()]
        yield with_columns(batch, ("_text",), base_spans=pa.array([as_rows(b) for b, _ in found], span),
                           all_spans=pa.array([as_rows(a) for _, a in found], span))


SPANS = "array<struct<kind: string, start: long, end: long>>"


def find_personal_data(docs: DataFrame, model: PersonalDataModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """All rows of ``docs`` with ``base_spans`` and ``all_spans`` (kind, start, end in code points).

    Ends are exclusive. Null and empty texts have no spans, repeated rows get equal ones, and
    columns named like the results are replaced. The text is dropped unless ``keep_text``.
    """
    rows = docs.drop("base_spans", "all_spans").withColumn("_text", F.coalesce(F.col(text).cast("string"), F.lit("")))
    rows = rows if keep_text else rows.drop(text)
    return rows.mapInArrow(partial(_find, model=model), schema_with(rows, ("_text",), f"base_spans {SPANS}, all_spans {SPANS}"))


def masked(text: str, spans: Sequence[Span]) -> str:
    """``text`` with each span replaced by its kind in capitals; of overlapping spans the first counts."""
    out, at = [], 0
    for kind, a, b in spans:
        if a >= at:
            out += [text[at:a], f"[{kind.upper()}]"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, model: PersonalDataModel, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` masked; null texts stay null, columns keep their order."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = [None if t is None else masked(t, model.spans(t)[1]) for t in batch.column(text).to_pylist()]
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)
