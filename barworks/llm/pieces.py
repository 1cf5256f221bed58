"""SentencePiece encoding and decoding with an Aho-Corasick automaton over the pieces.

One pass over a text finds, at each position, every piece that ends there by following the
automaton's output links, and relaxes the best way to reach that position:

* unigram models: the highest sum of scores (Viterbi);
* BPE models: the piece that the merges would leave last. A sequence is what the merges produce
  exactly if every two neighbours are, so one look at the piece before decides.

Pieces never span two words in models that mark word starts, so each distinct word is encoded once
and remembered. The installed library only reads the model file and normalises text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from pyspark.sql import DataFrame, functions as F

from barworks.llm.batches import chunks, schema_with, text_bytes, with_columns

SPACE = "▁"
#: Characters that most models keep apart from a word before them.
PUNCTUATION = "\n.,;:!?%$#&*|"
#: Remembered words and piece pairs of one task, at most.
CACHED = 800_000
#: How much worse than the worst piece an unknown character scores, as SentencePiece has it.
UNKNOWN_PENALTY = 10.0


class PieceEncoder:
    """A model's pieces with their scores, and the automaton over them."""

    def __init__(self, pieces: list[tuple[str, int, float]], bpe: bool, unknown: int = 0,
                 byte_ids: list[int] | None = None):
        self.ids = {p: i for p, i, _ in pieces}
        self.scores = {p: s for p, _, s in pieces}
        self.bpe, self.unknown, self.byte_ids = bpe, unknown, byte_ids
        self.worst = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        # Each piece comes with what is known of the pieces before it (see _stays).
        self._known: list[dict[str, bool]] = []
        for p in self.ids:
            self._known.append({})
            self.automaton.add_word(p, (p, len(p), self._known[-1]))
        self.automaton.make_automaton()
        self._checks = 0
        self._merges: dict[str, list[tuple[float, str, str]]] = {}
        self._words: dict[str, bytes] = {}
        # A text falls apart where no piece joins two characters: before word marks, and before
        # punctuation that pieces only begin with.
        joins = {pair for p in self.ids for pair in zip(p, p[1:])}
        inside = {b for a, b in joins if a != SPACE and a not in PUNCTUATION}
        cut = re.escape("".join(c for c in PUNCTUATION if c not in inside)) or "\\n"
        crossing = any(a != SPACE and b == SPACE for a, b in joins) or "\n" in inside
        unit = f"{SPACE}*[{cut}]*[^{SPACE}{cut}]+|{SPACE}*[{cut}]+|{SPACE}+"
        self._parts = re.compile(r"(?s).+" if crossing else unit)

    def _merged(self, parts: list[str], seen: list[tuple[float, str, str]]) -> list[str]:
        """Merges the best-scored neighbours until none form a piece.

        ``seen`` gets each merge's score with the first and last part before it.
        """
        scores = self.scores
        near = [scores.get(a + b) for a, b in zip(parts, parts[1:])]
        while True:
            best = max((s for s in near if s is not None), default=None)
            if best is None:
                return parts
            seen.append((best, parts[0], parts[-1]))
            at = near.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            near[at:at + 1] = []
            if at:
                near[at - 1] = scores.get(parts[at - 1] + parts[at])
            if at < len(near):
                near[at] = scores.get(parts[at] + parts[at + 1])

    def _merges_of(self, piece: str) -> list[tuple[float, str, str]]:
        """The merges that make the piece, then its end state; empty if merging gives other pieces."""
        merges = self._merges.get(piece)
        if merges is None:
            merges = []
            whole = self._merged(list(piece), merges) == [piece]
            merges = self._merges[piece] = [*merges, (float("-inf"), piece, piece)] if whole else []
        return merges

    def _stays(self, left: str, right: str, known: dict[str, bool]) -> bool:
        """Whether merging leaves ``right`` after ``left`` (which may be empty); noted in ``known``."""
        self._checks += 1
        if self._checks % CACHED == 0:
            for pairs in self._known:
                pairs.clear()
        stays = known[left] = self._checked(left, right)
        return stays

    def _checked(self, left: str, right: str) -> bool:
        ours = self._merges_of(right)
        if not left or not ours:
            return bool(ours)
        # Both sides merge on their own, best score first, unless a merge across the border is due.
        theirs, i, j = self._merges_of(left), 0, 0
        while True:
            (next_left, _, end), (next_right, start, _) = theirs[i], ours[j]
            across = self.scores.get(end + start)
            if across is not None and across > next_left and across >= next_right:
                return False
            if i == len(theirs) - 1 and j == len(ours) - 1:
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def pieces(self, text: str) -> list[str]:
        """Pieces of normalised text; characters without a piece stand alone."""
        last = self._last_merged(text) if self.bpe else self._last_scored(text)
        n, out = len(text), []
        while n:
            out.append(last[n] or text[n - 1])
            n -= len(out[-1])
        return out[::-1]

    def _last_merged(self, text: str) -> list[str]:
        """The piece that merging leaves last in the text up to each position; empty: unknown."""
        last = [""]
        for end, (piece, size, known) in self.automaton.iter(text):
            done = len(last)
            if done > end + 1:
                continue
            if done <= end:
                last += [""] * (end + 1 - done)
            before = last[end + 1 - size]
            stays = known.get(before)
            if self._stays(before, piece, known) if stays is None else stays:
                last.append(piece)
        return last + [""] * (len(text) + 1 - len(last))

    def _last_scored(self, text: str) -> list[str]:
        """The last piece of the best-scored way to each position; empty: unknown."""
        last, best = [""] * (len(text) + 1), [0.0] + [float("-inf")] * len(text)
        done = 0

        def close(upto: int) -> None:
            # An unknown character reaches positions that no piece reaches better.
            nonlocal done
            for i in range(done + 1, upto + 1):
                if text[i - 1] not in self.ids and best[i - 1] + self.worst > best[i]:
                    last[i], best[i] = "", best[i - 1] + self.worst
            done = max(done, upto)

        for end, (piece, size, _) in self.automaton.iter(text):
            close(end)
            score = best[end + 1 - size] + self.scores[piece]
            if score > best[end + 1]:
                last[end + 1], best[end + 1] = piece, score
        close(len(text))
        return last

    def _word_ids(self, word: str) -> bytes:
        ids: list[int] = []
        for p in self.pieces(word):
            if p in self.ids:
                ids.append(self.ids[p])
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in p.encode())
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return array("i", ids).tobytes()

    def encode(self, normalised: str) -> np.ndarray:
        """Ids of a normalised text."""
        words, out = self._words, []
        for word in self._parts.findall(normalised):
            ids = words.get(word)
            if ids is None:
                if len(words) >= CACHED:
                    words.clear()
                ids = words[word] = self._word_ids(word)
            out.append(ids)
        return np.frombuffer(b"".join(out), dtype=np.int32)


def is_bpe(model: bytes) -> bool:
    """Whether a model file says that its scores are merge ranks; other models choose the best-scored pieces."""
    file = sentencepiece_model_pb2.ModelProto.FromString(model)
    return file.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE


class PieceModel:
    """A SentencePiece model file's encoder and decoder."""

    def __init__(self, path_or_bytes: str | bytes):
        if isinstance(path_or_bytes, str):
            with open(path_or_bytes, "rb") as f:
                path_or_bytes = f.read()
        self.file = sentencepiece.SentencePieceProcessor(model_proto=path_or_bytes)
        bpe = is_bpe(path_or_bytes)
        every = range(len(self.file))
        special = lambda i: self.file.is_control(i) or self.file.is_unknown(i) or self.file.is_byte(i) or self.file.is_unused(i)
        byte_ids = [i for i in every if self.file.is_byte(i)]
        names = self.file.id_to_piece(list(every))
        self.encoder = PieceEncoder(
            [(names[i], i, self.file.get_score(i)) for i in every if not special(i)], bpe, self.file.unk_id(), byte_ids or None)
        first = {i: int(names[i][3:5], 16).to_bytes(1, "big") for i in byte_ids}
        hidden = {i for i in every if self.file.is_control(i)}
        self.bytes = [first.get(i, b"" if i in hidden else names[i].replace(SPACE, " ").encode()) for i in every]
        self.bytes[self.file.unk_id()] = " ⁇ ".encode()

    def encode(self, text: str) -> np.ndarray:
        return self.encoder.encode(self.file.normalize(text)) if text else np.array([], dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text behind ``ids``, without the space that encoding puts before the first word."""
        table = self.bytes
        return b"".join([table[i] for i in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> PieceModel:
    """The model, kept for a worker's later tasks with all words that it has met."""
    return PieceModel(model)


def _encode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    pieces = _loaded(model)
    for batch in chunks(batches):
        ids, same = [], []
        for value in batch.column("_text"):
            text = value.as_py().decode("utf-8", "replace")
            ids.append(pieces.encode(text))
            same.append(pieces.decode(ids[-1]) == text)
        sizes = np.array([0, *map(len, ids)], dtype=np.int32).cumsum(dtype=np.int32)
        flat = np.concatenate(ids) if ids else np.array([], dtype=np.int32)
        yield with_columns(batch, ("_text",), ids=pa.ListArray.from_arrays(sizes, flat), round_trip=pa.array(same))


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """All rows of ``docs`` without the text, with ``n_pieces``, ``ids`` and ``round_trip``.

    ``round_trip`` says whether decoding the ids gives the text back; a model's normalisation or a
    literal word mark in the text can prevent that. Null and empty texts have no ids. Repeated rows
    get equal results, and columns named like the results are replaced. An empty table gives an
    empty result. ``model_path`` is read on the driver and says how its pieces are chosen; a model of a few megabytes at most travels with the tasks.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    rows = docs.drop("n_pieces", "ids", "round_trip").withColumn("_text", text_bytes(text)).drop(text)
    out = rows.mapInArrow(partial(_encode, model=model), schema_with(rows, ("_text",), "ids array<int>, round_trip boolean"))
    return out.withColumn("n_pieces", F.size("ids").cast("long"))


def decode_pieces(encoded: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``encoded`` with its ``ids`` (null: none) replaced by the ``text`` they stand for."""
    with open(model_path, "rb") as f:
        model = f.read()
    rows = encoded.drop(text)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(model)
        for batch in chunks(batches):
            texts = [pieces.decode(np.array(ids.as_py() or [], dtype=np.int32)) for ids in batch.column("ids")]
            yield with_columns(batch, ("ids",), **{text: pa.array(texts, pa.string())})

    return rows.mapInArrow(decode, schema_with(rows, ("ids",), f"`{text}` string"))
