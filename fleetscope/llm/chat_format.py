"""Rendering conversations as chat markup that always reads back to the same turns.

A turn becomes ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed.
Each rendered turn is parsed again.  If the parser does not recover the very role and text,
the content that misled it is escaped and the turn is rendered anew.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, END, MARK = "<|im_start|>", "<|im_end|>", "<|"
SEGMENTS = "conv_id long, turn long, segment string, loss_start long, loss_end long"
TURNS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Put one more backslash inside every ``<|``, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(\\|n)", lambda m: "\n" if m[1] == "n" else "\\", unescape(role))


def parse(markup: str) -> list[tuple[str, str, int, int]]:
    """Turns of a rendered text: role, text, and where the text stands.

    Raises ValueError where a control string is out of place.
    """
    turns, at = [], 0
    while at < len(markup):
        line = markup.find("\n", at)
        end = markup.find(MARK, max(line, at))
        if not markup.startswith(START, at) or line < 0 or MARK in markup[at + len(START):line] \
                or not markup.startswith(END + "\n", end):
            raise ValueError(f"control string out of place after character {at}")
        turns.append((unescape_role(markup[at + len(START):line]), unescape(markup[line + 1:end]), line + 1, end))
        at = end + len(END) + 1
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """The markup of one turn and where its text stands, escaped only as far as needed."""
    for shown_role, shown in ((role, text), (role, escape(text)), (escape_role(role), escape(text))):
        markup = f"{START}{shown_role}\n{shown}{END}\n"
        try:
            found = parse(markup)
        except ValueError:
            continue
        if [turn[:2] for turn in found] == [(role, text)]:
            return markup, found[0][2], found[0][3]
    raise ValueError("a turn does not read back")


def _render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [render(role or "", text or "") + (role == "assistant",)
                for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist())]
        yield pa.RecordBatch.from_arrays([
            batch["conv_id"].cast(pa.int64()), batch["turn"].cast(pa.int64()), pa.array([r[0] for r in rows], pa.string()),
            pa.array([r[1] if r[3] else None for r in rows], pa.int64()),
            pa.array([r[2] if r[3] else None for r in rows], pa.int64())],
            names=["conv_id", "turn", "segment", "loss_start", "loss_end"])


def format_turns(conversations: DataFrame) -> DataFrame:
    """Markup of every turn: `conv_id`, `turn`, `segment`, `loss_start`, `loss_end`.

    The segments of a conversation, joined by `turn`, are its training text.  The loss span
    (code points in the segment) covers an assistant's text and is null for other roles.  A
    null role or text is empty.  Repeated rows are repeated turns.  Other columns are not
    read, and an empty table gives an empty result.
    """
    return conversations.select("conv_id", "turn", "role", "text").mapInArrow(_render_batches, SEGMENTS)


class _Reader:
    """Digests of one conversation, fed turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, segment: str, loss_start: int | None, loss_end: int | None) -> None:
        self.chars += len(segment)
        for role, text, _, _ in parse(segment):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        if loss_start is not None:
            learned = unescape(segment[loss_start:loss_end])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in TURNS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def out(readers: list[_Reader]) -> pa.RecordBatch:
        columns = zip(*(r.row() for r in readers)) if readers else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    current = None
    for batch in batches:
        done = []
        for conv_id, *segment in zip(*(batch[c].to_pylist() for c in ("conv_id", "segment", "loss_start", "loss_end"))):
            if current is None or current.conv_id != conv_id:
                done += [current] if current else []
                current = _Reader(conv_id)
            current.add(*segment)
        yield out(done)
    if current:
        yield out([current])


def read_back(segments: DataFrame) -> DataFrame:
    """Parse the markup of each conversation and digest what it says.

    Rows stream through in turn order, so the longest conversation needs no more memory
    than one batch of turns.
    """
    return (segments.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "segment")
            .mapInArrow(_read_batches, TURNS))
