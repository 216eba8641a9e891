"""Rankings equal those from scoring every document for every query (texts made up for the test)."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from starmart.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def all_scores(docs, items, top):
    counted = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    total, length = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(word for _, c in counted for word in c)
    best = {}
    for item, text in items:
        rows = []
        for doc, c in counted:
            m = 100 - 50 + (50 * c.total() * total) // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[w] + 1))) * (1000000000 * c[w] // (1000 * c[w] + 20 * m))
                        for w in set(terms(text)) if c[w])
            if score > 0:
                rows.append((-score, doc is None, doc or 0))
        best[item] = [(rank, None if none else doc, -score) for rank, (score, none, doc) in enumerate(sorted(rows)[:top], 1)]
    return best


def ranking(found):
    best = {}
    for r in found.collect():
        best.setdefault(r["item_id"], []).append((r["rank"], r["id"], r["score"]))
    return {item: sorted(rows, key=lambda r: r[0]) for item, rows in best.items()}


def test_rankings_equal_all_scores(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "Straße", "ÀB", "9", "_", "a_b", "x-Y", "\x7f", "İ", "🙂"]
    frequent = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, frequent, k=n))
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(1200)]
    docs += [(5000 - i, docs[7][1]) for i in range(300)] + [(6000, None), (6001, ""), (6002, "..."), (6003, text(50_000)), (None, docs[7][1])]
    items = [(i, text(rng.randint(1, 40))) for i in range(25)] + [(100, None), (101, "unheard"), (102, docs[7][1])]
    wanted = {item: rows for item, rows in all_scores(docs, items, 20).items() if rows}
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(3)
    assert ranking(search.ranked(table, spark.createDataFrame(items, "item_id long, text string"), top=20)) == wanted


def test_queries_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", 4)
    docs = [(i, f"common w{i % 7} w{i % 5}") for i in range(60)]
    items = [(f"q{i}", f"w{i} w{i + 1} Common") for i in range(11)] + [("q1", "w6")]
    found = ranking(search.ranked(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"), top=9))
    joined = {item: " ".join(t for i, t in items if i == item) for item, _ in items}
    assert found == all_scores(docs, list(joined.items()), 9)


def test_parts_of_the_tree_are_skipped(monkeypatch):
    """Once good documents are known, those that share only a frequent word aren't scored."""
    scored, offer = [], search.Best.offer
    monkeypatch.setattr(search.Best, "offer", lambda self, ids, scores: (scored.extend(ids), offer(self, ids, scores)))
    np = search.np
    queries, best = search.Queries([{0, 1}], {0: 2000, 1: 10}, 2000), search.Best(1, 5)
    for held in ([0, 1], [0]):
        size = np.full(1000, len(held))
        search.search_tree(queries, best, list(range(1000)), np.full(1000, 100), size, np.tile(held, 1000), np.ones(1000 * len(held), np.int64))
    assert len(scored) == 1000


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], s) for s in ("doc_id long, text string", "item_id long, text string"))
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert search.ranked(docs, some.toDF("item_id", "text")).count() == 0
    assert search.ranked(some, items).count() == 0
    assert search.ranked(docs, items).count() == 0
