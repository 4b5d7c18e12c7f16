r"""Chat training text from event logs: final messages are folded out of streamed parts, edits and regenerations, then rendered.

Logs are partitioned by conversation and sorted by turn and sequence number, so a task folds a conversation of
any length while it holds one message. A turn looks like this::

    ### assistant
    the text
    </turn>

``###`` and ``</turn>`` inside a text get a backslash in front, and so do backslashes that already stand there, one each:
reading takes it away again, and any text comes back as it was. The loss mask covers the assistant's texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What an event does to its turn: add to the text, replace it, or drop it for a new one to follow.
ADD, EDIT, REGENERATE = "add", "edit", "regenerate"
TRAINED_ROLE = "assistant"

CONTROL = re.compile(r"(\\*)(###|</turn>)")
ESCAPED = re.compile(r"\\(\\*)(###|</turn>)")
TURN = re.compile(r"### ([^\n]*)\n(.*?)\n</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn as text, and where its loss mask starts and how long it is (in code points)."""
    head, body = f"### {quote(role)}\n", escape(text)
    return f"{head}{body}\n</turn>\n", len(head), len(body) if role == TRAINED_ROLE else 0


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted text."""
    return [(unquote(m[1]), unescape(m[2])) for m in TURN.finditer(formatted)]


def fold(events: Iterator[tuple]) -> Iterator[tuple]:
    """Final messages ``(conversation, turn, role, text)`` from events ``(conversation, turn, seq, kind, role, text)`` in that order.

    An edit or a regeneration also undoes what was said later in the conversation up to then.
    """
    at = role = None
    parts: list[str] = []
    undone = None                       # events up to this number don't count in this turn and the ones after it
    for conversation, turn, seq, kind, who, text in events:
        if at != (conversation, turn):
            if parts:
                yield *at, role or "", "".join(parts)
            if at is None or at[0] != conversation:
                undone = None
            at, role, parts = (conversation, turn), None, []
        if undone is not None and (seq is None or seq < undone):
            continue
        if kind in (EDIT, REGENERATE):
            undone, parts = seq, []
        role = role or who
        if kind != REGENERATE:
            parts.append(text or "")
    if parts:
        yield *at, role or "", "".join(parts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for b in batches:
        yield from zip(*(c.to_pylist() for c in b.columns))


#: Characters that a task gathers before it hands on a batch.
BATCH = 1 << 22


def format_conversations(events: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per final message, in order: ``id_col``, ``turn``, ``formatted``, ``loss_start`` and ``loss_length``.

    ``events`` has ``id_col``, ``turn``, ``seq`` (rising over a conversation), ``kind``, ``role`` and ``text``. A conversation's
    text is its ``formatted`` parts joined; the loss mask is given within each part. A null id is a conversation of its own,
    null turns come first, null roles and texts count as empty, a kind that is none of the three adds text, and events of one number
    follow by kind and text. Of a message that was dropped and never given anew, nothing is left.
    """
    kind = events.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        names = ["_id", "turn", "formatted", "loss_start", "loss_length"]
        types = None
        for b in _typed(batches):
            types = types or [b[0], pa.int64(), pa.string(), pa.int64(), pa.int64()]
            for conversation, turn, role, text in fold(_rows(b[1])):
                rows.append((conversation, turn, *render(role, text)))
                size += len(text)
                if size > BATCH:
                    yield _batch(rows, types, names)
                    rows, size = [], 0
        if rows:
            yield _batch(rows, types, names)

    ordered = (events.select(F.col(id_col).alias("_id"), F.col("turn").cast("long"), F.col("seq").cast("long"), "kind", "role", "text")
               .repartition("_id").sortWithinPartitions("_id", "turn", "seq", "kind", "text"))
    return ordered.mapInArrow(run, f"_id {kind}, turn long, formatted string, loss_start long, loss_length long").withColumnRenamed("_id", id_col)


def _typed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """All batches behind the type of their first column."""
    first = next(batches, None)
    if first is not None:
        def every():
            yield first
            yield from batches
        yield first.schema.field(0).type, every()


def _batch(rows: list[tuple], types: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def read_back(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What the formatted conversations say, read from their text alone: one row per conversation.

    Columns: ``id_col``, ``n_turns``, ``turns_sha256`` (of role, line feed, text and line feed per turn), ``loss_chars`` and
    ``loss_sha256`` (of all text under the mask) and ``formatted_chars``. Takes the rows of :func:`format_conversations` as
    they come: parts are hashed one after another, so no conversation is ever held whole.
    """
    kind = formatted.schema[id_col].dataType.simpleString()
    names = ["_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for id_type, some in _typed(batches):
            types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            done, at, state = [], None, None
            for conversation, text, start, length in _rows(some):
                if state is None or conversation != at:
                    if state:
                        done.append(_digest(at, state))
                    at, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                masked = unescape(text[start:start + length])
                state[2] += len(masked)
                state[3].update(masked.encode())
                state[4] += len(text)
                if len(done) == 10_000:
                    yield _batch(done, types, names)
                    done = []
            yield _batch([*done, _digest(at, state)], types, names)

    return (formatted.select(F.col(id_col).alias("_id"), "formatted", "loss_start", "loss_length")
            .mapInArrow(run, f"_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
            .withColumnRenamed("_id", id_col))


def _digest(conversation, state: list) -> tuple:
    turns, said, chars, masked, size = state
    return conversation, turns, said.hexdigest(), chars, masked.hexdigest(), size
