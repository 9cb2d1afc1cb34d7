"""Format conversations as training text with a loss flag for every segment.

A template names the roles, which role may follow which, and the marks around
turns.  A finite-state machine walks the turns of each conversation in order
and emits segments.  Marks inside texts are escaped, so the formatted text can
be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, the roles that may follow each role, and the roles to learn from."""

    opening: str = "### "
    after_role: str = ": "
    closing: str = "</turn>\n"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    learned: tuple[str, ...] = ("assistant",)

    def escape(self, text: str, *marks: str) -> str:
        """Put a backslash behind the first character of every mark in a text, and double backslashes."""
        found = "|".join(re.escape(m.strip()) for m in marks or (self.opening, self.closing))
        return re.sub(rf"\\|(?={found})[\s\S]", lambda m: m[0] + "\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)


SEGMENTS = "conv_id long, segment long, text string, loss boolean, in_order boolean"


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Segments of every conversation in order: ``conv_id, segment, text, loss, in_order``.

    ``turns`` has ``conv_id, turn, role, text``.  Every turn gives an opening,
    its escaped text and a closing; ``loss`` marks the texts to learn from.
    ``in_order`` turns false at the first turn whose role may not follow the
    one before; later turns are formatted all the same.  Null texts and roles
    are empty ones (an unknown role is never in order), null turns come first,
    rows that repeat a turn all stay, ordered by role and text, and rows
    without a ``conv_id`` are one conversation.  Rows stream through in order,
    so the length of a conversation costs no memory.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, in_order, number = object(), START, True, 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if conv_id != conversation:
                    conversation, state, in_order, number = conv_id, START, True, 0
                role = role or ""
                in_order = in_order and role in template.follows.get(state, ())
                state = role
                learn = role in template.learned
                for part, loss in ((template.opening + template.escape(role, template.after_role) + template.after_role, False),
                                   (template.escape(text or ""), learn), (template.closing, False)):
                    rows.append((conv_id, number, part, loss, in_order))
                    number += 1
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()))],
                ["conv_id", "segment", "text", "loss", "in_order"])

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(walk, SEGMENTS)


class _Reader:
    """Reads one conversation back from its formatted text, a piece at a time."""

    def __init__(self, template: ChatTemplate):
        self.template, self.rest = template, ""
        self.turns = self.loss_chars = self.chars = 0
        self.turns_hash, self.loss_hash, self.in_order = hashlib.sha256(), hashlib.sha256(), True

    def feed(self, text: str, loss: bool, in_order: bool) -> None:
        self.chars += len(text)
        self.in_order = self.in_order and in_order
        if loss:
            learned = self.template.unescape(text)
            self.loss_chars += len(learned)
            self.loss_hash.update(learned.encode())
        self.rest += text
        if text != self.template.closing:
            return
        t = self.template
        while (end := self.rest.find(t.closing)) >= 0:
            role, _, body = self.rest[len(t.opening):end].partition(t.after_role)
            self.turns_hash.update(f"{t.unescape(role)}\n{t.unescape(body)}\n".encode())
            self.turns += 1
            self.rest = self.rest[end + len(t.closing):]

    def row(self, conv_id) -> tuple:
        return (conv_id, self.turns, self.turns_hash.hexdigest(), self.loss_chars, self.loss_hash.hexdigest(), self.chars, self.in_order)


def read_back(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation with counts and digests of what its formatted text says.

    ``segments`` comes from ``format_conversations``, in any order of rows.  ``turns_sha256`` covers
    role and text of each turn (each followed by a line feed), ``loss_sha256``
    all text under the loss flags, both unescaped; ``loss_chars`` and
    ``formatted_chars`` count characters.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
    names = [c.split()[0] for c in schema.split(", ")]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, reader = None, None
        for batch in batches:
            done = []
            for conv_id, text, loss, in_order in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4))):
                if reader is None or conv_id != conversation:
                    if reader:
                        done.append(reader.row(conversation))
                    conversation, reader = conv_id, _Reader(template)
                reader.feed(text, loss, in_order)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
        if reader:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(reader.row(conversation), types)], names)

    ordered = segments.select("conv_id", "segment", "text", "loss", "in_order").repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return ordered.mapInArrow(digest, schema)
