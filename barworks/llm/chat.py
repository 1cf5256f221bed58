"""Chat formatting: a state machine over roles, a declarative template, and loss flags by segment.

The formatted text of a conversation is the concatenation of its segments. Control strings inside
texts and role names are escaped reversibly, so nothing a participant writes can open or close a
turn, and ``read_turns`` gets every turn back from the formatted text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

FORMATTED = (
    "conv_id long, position long, role string, in_order boolean, "
    "segments array<struct<text: string, loss: boolean>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles are trained on, and which role may follow which.

    A turn reads ``opening + role + naming + text + closing``. ``follows`` maps a state (the
    previous role, or "start") to the roles allowed next.
    """

    opening: str = "### "
    naming: str = ": "
    closing: str = " </turn>\n"
    trained: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "start": frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })

    @cached_property
    def _codes(self) -> dict[int, str]:
        """Escapes of the backslash and of the first visible character of each control string."""
        marks = dict.fromkeys("\\" + "".join(s.strip()[0] for s in (self.opening, self.naming, self.closing)))
        return {ord(c): f"\\{i}" for i, c in enumerate(marks)}

    @cached_property
    def _plain(self) -> dict[str, str]:
        return {code: chr(c) for c, code in self._codes.items()}

    @cached_property
    def _turn(self) -> re.Pattern:
        parts = [re.escape(s) for s in (self.opening, self.naming, self.closing)]
        return re.compile("{}(.*?){}(.*?){}".format(*parts), re.DOTALL)

    def escape(self, text: str) -> str:
        return text.translate(self._codes)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\\d", lambda m: self._plain[m[0]], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The (text, loss) segments of one turn."""
        return [
            (self.opening + self.escape(role) + self.naming, False),
            (self.escape(text), role in self.trained),
            (self.closing, False),
        ]

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """(role, text) of each turn of a formatted text."""
        for m in self._turn.finditer(formatted):
            yield self.unescape(m[1]), self.unescape(m[2])


def _format(batches: Iterable[pa.RecordBatch], template: ChatTemplate) -> Iterator[pa.RecordBatch]:
    """Streams over turns sorted by conversation; only the current state is kept."""
    current, state, position = object(), "start", 0
    for batch in batches:
        rows = []
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if conv != current:
                current, state, position = conv, "start", 0
            role, text = role or "", text or ""
            rows.append({
                "conv_id": conv, "position": position, "role": role,
                "in_order": role in template.follows.get(state, ()),
                "segments": [{"text": t, "loss": loss} for t, loss in template.segments(role, text)],
            })
            state, position = role, position + 1
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("in_order", pa.bool_()),
            ("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))),
        ]))


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row for each turn of ``turns`` (conv_id, turn, role, text), with its formatted segments.

    Rows of a conversation come together and in order: by turn (null first), then role and text,
    so repeated turns have a defined order and all stay. ``position`` counts from 0. ``in_order``
    says whether the role may stand here; wrong turns are flagged, not dropped. Null roles and
    texts count as empty. Rows without a conversation id form one conversation. Other columns are
    left out, and an empty table gives an empty result.

    A conversation is read as a stream, so its length doesn't matter for memory.
    """
    dealt = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    ordered = dealt.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(partial(_format, template=template or ChatTemplate()), FORMATTED)
