"""Repairs equal the best of all possible edit sequences (all messages made up for the test)."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

from starmart.llm.repairs import BLOCK, ROLES, USER, Weights, repair_summaries, repaired

WANTED = re.compile("(s?(ua)+)?")


def best_repair(messages):
    """Cheapest (cost, letters, roles with texts), trying every edit with up to two insertions around each message."""
    seen, faults = set(), []
    for role, text in messages:
        said = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    insertions = [()] + [(r,) for r in ("user", "assistant")] + [("user", "assistant"), ("assistant", "user")]
    states = {"": (0, "", ())}  # by the initials of the roles so far
    for i, (role, text) in enumerate([*messages, (None, None)]):
        after = {}
        for initials, (cost, letters, out) in states.items():
            for extra in insertions:
                base = (initials + "".join(r[0] for r in extra), cost + 3 * len(extra), letters + "I" * len(extra), out + tuple((r, "") for r in extra))
                ways = [(base[0], *base[1:])] if role is None else [(base[0], base[1] + 4, base[2] + "D", base[3])]
                if role is not None and faults[i] not in ("blank", "duplicate"):
                    more = 3 if faults[i] else 0
                    ways.append((base[0] + (role[:1] or "?"), base[1] + more, base[2] + "K", (*base[3], (role, text))))
                    ways += [(base[0] + r[0], base[1] + more + 3, base[2] + "R", (*base[3], (r, text))) for r in ("user", "assistant")]
                for key, *way in ways:
                    if WANTED.fullmatch(key) or WANTED.fullmatch(key + "a") or WANTED.fullmatch(key + "ua"):
                        if key not in after or tuple(way[:2]) < after[key][:2]:
                            after[key] = tuple(way)
        states = after
    return min((way for key, way in states.items() if WANTED.fullmatch(key)), key=lambda w: w[:2]), faults


def digest(messages):
    return sha256("\n".join(f"{r}:{t}" for r, t in messages).encode()).hexdigest()


def test_repairs_equal_the_best_of_all(spark):
    rng, rows, conversations = random.Random(5), [], {}
    for conv in range(400):
        messages = [(rng.choice(["user", "assistant", "system", "tool", ""]) if rng.random() < 0.4 else ["user", "assistant"][i % 2],
                     rng.choice(["a.", "b!", "c", " \n", "", "é?\t", f"only {i}."])) for i in range(rng.randint(1, 7))]
        conversations[conv] = messages
        rows += [(conv, 2 * i, role, text, "x") for i, (role, text) in enumerate(messages)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string")
    got = {r["conv_id"]: r for r in repair_summaries(table).collect()}
    assert set(got) == set(conversations)
    for conv, messages in conversations.items():
        (cost, letters, out), faults = best_repair(messages)
        row = got[conv]
        assert (row["cost"], row["audit"], row["repaired_sha256"]) == (cost, letters, digest(out)), messages
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(messages, messages[1:])]
        assert row["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs) and row["gaps"] == len(messages) - 1


def test_letters_do_not_depend_on_the_block_length():
    """A long conversation weighed in blocks has the letters that one integer over all of it gives."""
    rng = random.Random(8)
    messages = [(rng.choice("suax"), rng.choice([None, None, "blank", "truncated"])) for _ in range(5 * BLOCK)]

    def letters(block):
        weights = Weights(block)
        return [weights.add(*m) for m in messages], [w >> weights.cost for w in weights.least]

    assert letters(BLOCK) == letters(3) == letters(len(messages))


def test_odd_rows(spark):
    """Nulls, one turn twice, a very long conversation of one message, and no rows."""
    rows = [(None, None, None, None), (1, None, "user", "First."), (1, 3, "assistant", "Second."), (1, 3, "assistant", "Second."), (1, 9, "user", "Third.")]
    rows += [(2, i, "user", "Again and again.") for i in range(3000)]
    schema = "conv_id long, turn long, role string, text string"
    got = {r["conv_id"]: r.asDict() for r in repair_summaries(spark.createDataFrame(rows, schema)).collect()}
    assert (got[None]["audit"], got[None]["cost"], got[None]["gaps"], got[None]["repaired_sha256"]) == ("D", 4, 0, digest([]))
    assert (got[1]["audit"], got[1]["gaps"], got[1]["duplicate"], got[1]["illegal"]) == ("KKDKI", 5, 1, 1)
    assert got[1]["repaired_sha256"] == digest(
        [("user", "First."), ("assistant", "Second."), ("user", "Third."), ("assistant", "")])
    assert got[2]["duplicate"] == 2999 and got[2]["cost"] == 4 * 2999 + 3 and got[2]["illegal"] == 2999
    edits = [r for r in repaired(spark.createDataFrame(rows, schema)).where("conv_id = 2 and role is not null").collect()]
    assert sorted((r["role"], r["text"]) for r in edits) == [("assistant", ""), (ROLES[USER], "Again and again.")]
    assert repair_summaries(spark.createDataFrame([], schema)).count() == 0
