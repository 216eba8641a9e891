"""The model against its definition, and its verdict on made-up junk in several scripts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import perplexity
from starmart.llm.perplexity import ORDER, PRIOR_CHARACTERS, judged, perplexities


def grams(text):
    padded = "\n" * (ORDER - 1) + (text or "")
    return [padded[k:k + ORDER] for k in range(len(text or ""))]


def chance(gram, tables):
    """Interpolated modified Kneser-Ney, written from its definition for one n-gram."""
    if not gram:
        return 1 / (1 + len(tables[1]))
    counts = tables[len(gram)]
    seen = [sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)]
    y = seen[0] / max(1, seen[0] + 2 * seen[1])
    levels = [0, *(min(k, max(0, k - (k + 1) * y * seen[k] / seen[k - 1])) if seen[k - 1] else k / 2 for k in (1, 2, 3))]
    discount = lambda n: levels[min(n, 3)]
    same = {g: n for g, n in counts.items() if g[:-1] == gram[:-1]}
    lower = chance(gram[1:], tables)
    if not same:
        return lower
    total = sum(same.values())
    return (counts.get(gram, 0) - discount(counts.get(gram, 0)) + sum(map(discount, same.values())) * lower) / total


@pytest.mark.parametrize("block", [1 << 22, 300])
def test_perplexity_equals_the_definition(spark, monkeypatch, block):
    monkeypatch.setattr(perplexity, "BLOCK", block)
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcd e\nF1é犬", k=rng.randint(0, 120), weights=range(11, 0, -1))) for _ in range(40)]
    texts += [None, "", "zß 猫猫"]
    tables = {ORDER: Counter(g for t in texts[:30] for g in grams(t))}
    for order in range(ORDER - 1, 0, -1):
        tables[order] = Counter(g[1:] for g in tables[order + 1])
    total = sum(-np.log(chance(g, tables)) * n for g, n in tables[ORDER].items())
    average = total / tables[ORDER].total()
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r["id"]: r["perplexity"] for r in perplexities(docs, spark.range(30)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        surprise = sum(-np.log(chance(g, tables)) for g in grams(text)) + PRIOR_CHARACTERS * average
        assert np.isclose(got[i], np.exp(surprise / (len(text or "") + PRIOR_CHARACTERS)))


def test_texts_travel_compressed_and_whole(monkeypatch):
    monkeypatch.setattr(perplexity, "PORTION", 500)
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["кошка", "sat", "猫猫", "mat"], k=k)) for k in (0, 400, 3, 0, 90, 250)]
    sizes = [len(t.encode()) for t in texts]
    batch = pa.RecordBatch.from_pydict({"text": [t.encode() for t in texts], "size": sizes})
    packed = pa.Table.from_batches(perplexity._packed([batch]))
    assert sum(map(len, packed["text"].to_pylist())) < sum(sizes) / 2
    portions = list(perplexity._portions(packed))
    assert len(portions) > 2 and np.concatenate([n for n, _ in portions]).tolist() == [len(t) for t in texts]
    assert np.concatenate([g for _, g in portions]).tolist() == [g for t in texts for g in perplexity.ngrams(t).tolist()]


def test_junk_is_dropped(spark):
    rng = random.Random(1)
    words = {"en": ["the", "cat", "sat", "on", "a", "mat"], "ru": ["кошка", "сидит", "на", "ковре", "дома"]}
    good = lambda lang: " ".join(rng.choices(words[lang], k=40))
    junk = lambda lang: "".join(rng.choices({"en": "XQZ!#%19 ", "ru": "кшсдтнвреомай "}[lang], k=150))
    langs = ["en", "ru"]
    docs = [(i, good(langs[i % 2]), langs[i % 2], 1.5) for i in range(400)] + [(i, junk(langs[i % 2]), langs[i % 2], 1.5) for i in range(400, 460)]
    docs += [(500, None, "fr", 1.5), (501, "", None, 1.5), (502, "the cat " * 50_000, "en", 1.5), (5, docs[5][1], "ru", 1.5), (None, good("en"), "en", 1.5)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, perplexity double")
    rows = judged(frame, spark.createDataFrame([(i,) for i in [*range(200), None]] * 2, "doc_id long")).collect()
    by_id = [(r["id"], r["kept"]) for r in rows if r["id"] is not None]
    assert len(rows) == len(docs) and not any(kept for i, kept in by_id if 400 <= i < 460)
    assert sum(kept for i, kept in by_id if i < 400) > 370 and all(kept for i, kept in by_id if i in (500, 501))
    assert all(r["kept"] for r in judged(frame, spark.createDataFrame([], "doc_id long")).collect())
    assert judged(frame.limit(0), spark.createDataFrame([(1,)], "doc_id long")).count() == 0
