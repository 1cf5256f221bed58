"""Digests of formatted conversations, read back from their segments."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from barworks.llm.chat import ChatTemplate

DIGEST = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, in_order boolean"
)

ROWS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_()),
])


class _Reader:
    """Running digests of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.in_order = conv_id, True
        self.turns = self.loss_chars = self.chars = 0
        self.turn_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()

    def add(self, segments: list[dict], in_order: bool, template: ChatTemplate) -> None:
        formatted = "".join(s["text"] for s in segments)
        self.chars += len(formatted)
        self.in_order &= in_order
        for role, text in template.read_turns(formatted):
            self.turns += 1
            self.turn_hash.update(f"{role}\n{text}\n".encode())
        for s in segments:
            if s["loss"]:
                plain = template.unescape(s["text"])
                self.loss_chars += len(plain)
                self.loss_hash.update(plain.encode())

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.turn_hash.hexdigest(),
            "loss_chars": self.loss_chars, "loss_sha256": self.loss_hash.hexdigest(),
            "formatted_chars": self.chars, "in_order": self.in_order,
        }


def _digest(batches: Iterable[pa.RecordBatch], template: ChatTemplate) -> Iterator[pa.RecordBatch]:
    reader = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if reader is None or reader.conv_id != row["conv_id"]:
                if reader:
                    done.append(reader.row())
                reader = _Reader(row["conv_id"])
            reader.add(row["segments"], row["in_order"], template)
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=ROWS)
    if reader:
        yield pa.RecordBatch.from_pylist([reader.row()], schema=ROWS)


def digest_chats(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row for each conversation of ``format_chats``' result, which must come in its order.

    ``turns_sha256`` covers the turns parsed out of the formatted text (role, line break, text,
    line break), ``loss_sha256`` and ``loss_chars`` the unescaped text that carries loss.
    """
    return formatted.mapInArrow(partial(_digest, template=template or ChatTemplate()), DIGEST)
