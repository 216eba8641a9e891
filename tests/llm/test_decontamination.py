"""Benchmark passages against a plain word-by-word search."""

from __future__ import annotations

import random
import re

from starmart.llm.decontamination import WINDOW, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items):
    held, hit, found = words(text), set(), set()
    for item, item_text in items:
        sought = words(item_text)
        size = min(WINDOW, len(sought))
        if item is None or not size:
            continue
        windows = {tuple(sought[i:i + size]) for i in range(len(sought) - size + 1)}
        for i in range(len(held) - size + 1):
            if tuple(held[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(held), len(hit), sorted(found)


def check(spark, docs, items):
    got = find_passages(spark.createDataFrame(docs, "doc_id long, text string, items int"),
                        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(((r["id"], r["n_words"], r["n_hit"], r["items"]) for r in got), key=str) == sorted(
        ((d, *expected(text, items)) for d, text, _ in docs), key=str)


def test_passages_equal_a_plain_search(spark):
    """Few different words, so that windows repeat and overlap by chance."""
    rng = random.Random(7)
    some = lambda n, k: " ".join(rng.choice("abcdefghijklmnop"[:k]) for _ in range(n))
    items = [(i, some(rng.randint(10, 30), 16)) for i in range(12)] + [(20, some(9, 16)), (21, "É a"), (22, "b"), (10, "a " * 25)]
    docs = [(i, some(rng.randint(0, 60), rng.choice([2, 16])), 1) for i in range(40)]
    for i in range(40):
        passage = rng.choice(items)[1].split()
        low = rng.randrange(len(passage))
        docs.append((100 + i, f"{some(rng.randint(0, 20), 16)} {' '.join(passage[low:low + rng.randint(8, 25)])}, {some(20, 16)}", 1))
    check(spark, docs, items)


def test_odd_rows(spark):
    passage = "One two THREE four five six seven eight nine ten eleven"
    docs = [(1, None, 1), (2, "", 2), (3, "...", 3), (4, passage.upper(), 4), (4, passage.upper(), 4), (None, passage, 5),
            (5, "x " * 50_000 + passage, 6), (6, passage.replace(" ", "\n-- "), 7)]
    check(spark, docs, [(1, passage), (1, passage), (2, None), (3, ""), (None, passage), (11, passage + " twelve")])


def test_empty_tables(spark):
    check(spark, [], [(1, "a b c")])
    check(spark, [(1, "a b c", 0)], [])
