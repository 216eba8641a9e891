"""Repair conversations whose messages are missing, blank, repeated, cut short or out of turn.

A repaired conversation is empty, or an optional system message followed by pairs of a
user and an assistant message.  Each message is kept (cost 0), given the role that is due
(3) or deleted (4), and an empty message can be inserted anywhere (3).  Blank and repeated
messages must go, and a truncated one that stays adds 3.  The cheapest edits win, and of
equally cheap ones those whose letters (D, I, K, R) come first in the alphabet.

One integer weighs a way to repair the rest of a conversation: its high digits are the
cost, and its low digits the letters, each message having a place of its own for at most one
insertion and its edit, padded with zeros at the end.  No place's letters begin another's, so
the smaller integer is the better repair, and the letters are read back from it.  After BLOCK
messages the low digits give way to their rank, so integers stay short.

A conversation is read twice in order, backwards to weigh and forwards to edit, from sorts
that can spill.  So one of any length needs little memory, though only one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = [".", "!", "?"]
LETTERS = " DIKR"  # by number, 0 for none
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # costs
START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with so far
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
BLOCK = 64
PLACE = 6  # bits of a message's place: two letters

EDITS = ("conv_id long, step long, edit string, fault string, turn long, old_role string, role string, text string, cost int")
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def _moves(state: int, initial: str, fault: str | None) -> list[tuple[int, int, int]]:
    """(cost, letters, next state) of each way to deal with a message, with an insertion before it or without."""
    ways = []
    for inserted in (False, True):
        now, paid = (DUE[state], INSERT) if inserted else (state, 0)
        edits = [(DELETE, "D", now)]
        if fault not in ("blank", "duplicate"):
            left = TRUNCATED if fault == "truncated" else 0
            edits.append((REROLE + left, "R", DUE[now]))
            role = INITIALS.get(initial)
            if role == DUE[now] or (role == SYSTEM and now == START):
                edits.append((KEEP + left, "K", role))
        for cost, letter, then in edits:
            code = LETTERS.index(letter)
            ways.append((paid + cost, LETTERS.index("I") << 3 | code if inserted else code << 3, then))
    return ways


MOVES = {(initial, fault): [_moves(state, initial, fault) for state in range(4)]
         for initial in ("s", "u", "a", "") for fault in (None, "blank", "duplicate", "truncated")}


class Weights:
    """Least weights, by state, of repairing what follows; messages are added from the last to the first.

    Below the cost lie the places of up to `block` messages, and below those two bits for
    the rank of what follows them.
    """

    def __init__(self, block: int = BLOCK):
        self.cost, self.at, insertion = 2 + PLACE * (block + 1), 2 + PLACE, LETTERS.index("I")
        self.least = [0, 2 * INSERT << self.cost | (insertion << 3 | insertion) << 2, INSERT << self.cost | insertion << 5, 0]

    def add(self, initial: str, fault: str | None) -> int:
        """Put a message in front; returns its letters for each state, PLACE bits a state."""
        if self.at + PLACE > self.cost:
            low = [weight & (1 << self.cost) - 1 for weight in self.least]
            order = sorted(set(low))
            self.least = [weight >> self.cost << self.cost | order.index(letters) for weight, letters in zip(self.least, low)]
            self.at = 2
        at, after = self.at, self.least
        self.least = [min((cost << self.cost) + (letters << at) + after[then] for cost, letters, then in ways)
                      for ways in MOVES[initial if initial in INITIALS else "", fault]]
        self.at += PLACE
        return sum((weight >> at & (1 << PLACE) - 1) << PLACE * state for state, weight in enumerate(self.least))


def _weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the letters of each message to messages in reverse order; texts pass through untouched."""
    conv, weights = None, None
    for batch in batches:
        plan = []
        for key, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "initial", "fault"))):
            if weights is None or key != conv:
                conv, weights = key, Weights()
            plan.append(weights.add(initial, fault))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(plan, pa.int32())], names=[*batch.schema.names, "plan"])


def _insertions(state: int, until: int | None = None) -> list[int]:
    """States passed by inserting the messages that are due: one, or what a conversation lacks at its end."""
    passed = []
    while (state in (SYSTEM, USER)) if until is None else len(passed) < until:
        state = DUE[state]
        passed.append(state)
    return passed


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the letters through messages in order; one row per edit."""
    conv, state, step, begun = None, START, 0, False
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int32()]
    names = [column.split()[0] for column in EDITS.split(", ")]

    def insert(count: int | None) -> Iterator[tuple]:
        nonlocal state, step
        for state in _insertions(state, count):
            step += 1
            yield conv, step, "I", None, None, None, ROLES[state], "", INSERT

    def edits(batch: pa.RecordBatch) -> Iterator[tuple]:
        nonlocal conv, state, step, begun
        for key, turn, role, text, fault, plan in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "plan"))):
            if not begun or key != conv:
                if begun:
                    yield from insert(None)
                conv, state, step, begun = key, START, 0, True
            letters = plan >> PLACE * state & (1 << PLACE) - 1
            if letters & 7:
                yield from insert(1)
            edit = LETTERS[letters & 7 or letters >> 3]
            step += 1
            cost = TRUNCATED if fault == "truncated" else 0
            if edit == "D":
                yield key, step, edit, fault, turn, role, None, None, DELETE
            elif edit == "K":
                state = INITIALS[role[0]]
                yield key, step, edit, fault, turn, role, role, text, KEEP + cost
            else:
                state = DUE[state]
                yield key, step, edit, fault, turn, role, ROLES[state], text, REROLE + cost

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    for batch in batches:
        if rows := list(edits(batch)):
            yield made(rows)
    if begun and (rows := list(insert(None))):
        yield made(rows)


def repaired(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
             text_col: str = "text") -> DataFrame:
    """One row per edit, in order within each conversation: the message before and after it.

    `edit` is D, I, K or R; deleted messages have no role and text, inserted ones no turn
    and old_role.  `fault` is the first that holds: blank, duplicate (role and text seen
    earlier in the conversation) or truncated (doesn't end a sentence).  Messages are taken
    by turn, without a turn first, and within a turn by role and text.  A null role or text is
    empty, and rows without a conversation form one.  The repaired conversations are the
    rows with a role.
    """
    value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    messages = rows.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                           value(role_col).alias("role"), value(text_col).alias("text")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    said = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(said == "", "blank").when(F.col("seen") > 1, "duplicate")
             .when(~F.substring(said, -1, 1).isin(SENTENCE_ENDS), "truncated"))
    checked = messages.withColumn("seen", seen).withColumns({"fault": fault, "initial": F.substring("role", 1, 1)})
    order = ["conv_id", "turn", "role", "text", "seen"]
    schema = "conv_id long, turn long, role string, text string, seen int, fault string, initial string"
    weighed = (checked.sortWithinPartitions(*(F.desc(c) for c in order)).mapInArrow(_weighed, schema + ", plan int"))
    return weighed.sortWithinPartitions(*order).mapInArrow(_edited, EDITS)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, done = None, []
    types = [pa.int64()] * 7 + [pa.string()] * 2
    names = [column.split()[0] for column in SUMMARY.split(", ")]

    def close() -> None:
        if held:
            gaps = held["last"] - held["first"] + 1 - held["turns"] if held["turns"] else 0
            done.append((held["conv"], gaps, held["blank"], held["duplicate"], held["truncated"], held["illegal"], held["cost"],
                         "".join(held["audit"]), held["digest"].hexdigest()))

    def batch_of_done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)

    for batch in batches:
        for conv, step, edit, fault, turn, old_role, role, text, cost in zip(*(c.to_pylist() for c in batch.columns)):
            if step == 1:
                close()
                held = {"conv": conv, "turns": 0, "last": None, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0,
                        "audit": [], "digest": sha256(), "before": None, "written": False}
            held["audit"].append(edit)
            held["cost"] += cost
            if fault:
                held[fault] += 1
            if edit != "I":
                if held["before"] is not None and held["before"] + old_role[:1] not in ("su", "ua", "au"):
                    held["illegal"] += 1
                held["before"] = old_role[:1]
            if turn is not None and turn != held["last"]:
                held["first"] = turn if held["last"] is None else held["first"]
                held["last"], held["turns"] = turn, held["turns"] + 1
            if role is not None:
                held["digest"].update(f"{'\n' if held['written'] else ''}{role}:{text}".encode())
                held["written"] = True
        if done:
            yield batch_of_done()
            done.clear()
    close()
    if done:
        yield batch_of_done()


def repair_summaries(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                     text_col: str = "text") -> DataFrame:
    """Per conversation: missing turns, faults, the cost and letters of its repair, and a digest of the result.

    `gaps` counts the turns missing between the first and the last, `illegal` the neighbours
    whose roles can't follow each other, and the digest covers the lines `role:text`.
    """
    return repaired(rows, conv_col, turn_col, role_col, text_col).mapInArrow(_summed, SUMMARY)
