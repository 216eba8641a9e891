"""Rebuild chat messages from an event log and render them for training.

A message is written by events in the order of `seq`: `start` gives its role and
first text, `delta` appends text as it streams in, `edit` replaces the text, and
`regenerate` discards it for a new attempt.

Messages are rendered one by one, so a conversation of any length is never held in
memory: its text is that of its messages in order.  Control marks inside a text
are escaped by one more backslash after their `<`, which can be undone exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
LOG = "conv_id long, turn long, message long, seq int, event string, role string, text string"
MESSAGE = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)
BATCH = 1000


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(text: str, back: bool = False) -> str:
    """A role on one line: line feeds and per cent signs are written as codes."""
    for plain, code in (("%", "%25"), ("\n", "%0A"))[::-1 if back else 1]:
        text = text.replace(code, plain) if back else text.replace(plain, code)
    return text


def render(role: str, text: str, learnt: str = "assistant") -> tuple[str, int, int]:
    """A message in the template, and where its text lies if a model is to learn it (else 0, 0)."""
    head = f"{START}{escape(_role(role))}\n"
    body = escape(text)
    return f"{head}{body}{END}\n", *((len(head), len(head) + len(body)) if role == learnt else (0, 0))


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of one rendered message."""
    role, text = MESSAGE.fullmatch(formatted).groups()
    return _role(unescape(role), back=True), unescape(text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def rendered_messages(log: DataFrame) -> DataFrame:
    """One row (conv_id, turn, message, formatted, loss_start, loss_end) per message of an event log.

    `log` has the columns of LOG; others are ignored.  A conversation's text is its
    `formatted` in the order of turn and message.  The loss mask covers the texts of
    the assistant.  A null text adds nothing, a null role is empty, unknown events
    are skipped, and of events that are equal in `seq` the order is that of their text.
    """
    columns = ["conv_id", "turn", "message", "seq", "event", "role", "text"]
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("message", pa.int64()), ("formatted", pa.string()),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64())])

    def fold(rows: Iterator[tuple]) -> Iterator[tuple]:
        key, role, parts = None, "", []
        for *now, _, event, new_role, text in rows:
            if now != key:
                if key is not None:
                    yield (*key, *render(role, "".join(parts)))
                key, role, parts = now, "", []
            if event in ("start", "edit", "regenerate"):
                parts = []
            if event == "start":
                role = new_role or ""
            if event in ("start", "delta", "edit"):
                parts.append(text or "")
        if key is not None:
            yield (*key, *render(role, "".join(parts)))

    return (log.select(columns).repartition("conv_id", "turn", "message").sortWithinPartitions(*columns)
            .mapInArrow(lambda batches: _batches(fold(_rows(batches)), schema),
                        "conv_id long, turn long, message long, formatted string, loss_start long, loss_end long"))


def digests(messages: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its rendered messages.

    turns_sha256 digests role, line feed, text and line feed of each turn;
    loss_chars and loss_sha256 stand for all text under the loss mask, joined.
    A conversation streams through in order, whatever its length.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        held = None
        for conv, _, _, formatted, low, high in rows:
            if held is None or conv != held[0]:
                if held:
                    yield held[0], held[1], held[2].hexdigest(), held[3], held[4].hexdigest(), held[5]
                held = [conv, 0, sha256(), 0, sha256(), 0]
            role, text = parse(formatted)
            learnt = unescape(formatted[low:high])
            held[1] += 1
            held[2].update(f"{role}\n{text}\n".encode())
            held[3] += len(learnt)
            held[4].update(learnt.encode())
            held[5] += len(formatted)
        if held:
            yield held[0], held[1], held[2].hexdigest(), held[3], held[4].hexdigest(), held[5]

    return (messages.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "message", "formatted")
            .mapInArrow(lambda batches: _batches(read(_rows(batches)), schema),
                        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
