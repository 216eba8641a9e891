"""Neighbours against a search of all examples, and scores of held-out texts."""

from __future__ import annotations

import random

import numpy as np

from starmart.llm import toxicity


def sentences(n, seed):
    """Made-up texts: label 1 holds insults, label 0 doesn't."""
    rng = random.Random(seed)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(n):
        words, toxic = rng.choices(plain, k=rng.randint(5, 80)), rng.random() < 0.2
        if toxic:
            words[:3] = rng.choices(["oaf", "Twit", "clod", "dunce"], k=3)
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_nearest_equal_a_full_search(spark):
    rng = random.Random(8)
    marks = [f"m{i}" for i in range(12)]
    rows = [(i, " ".join(rng.choices(marks[:6] if i % 3 else marks[6:], k=rng.randint(1, 7))), int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    index = toxicity.fit(docs.drop("label"), docs.drop("text"))
    assert len(index.texts) > 3 * toxicity.BLOCK
    dense = np.zeros((len(index.texts), len(index.words)))
    word = np.repeat(np.arange(len(index.words)), np.diff(index.cuts[::index.block_max.shape[1] + 1]))
    dense[index.example, word] = index.weight
    for _, text, _ in rows[:200]:
        words, counts = toxicity._vector(text, index.words)
        similar = dense[:, words] @ toxicity._unit(index.idf, words, counts)
        found, score = index.nearest(words, counts, 15)
        best = np.sort(similar)[::-1][:len(found)]
        assert np.allclose(score, best) and np.allclose(similar[found], score)
        assert index.texts[found].sum() >= 15 > index.texts[found[:-1]].sum()


def test_held_out_texts(spark):
    train, test = sentences(1500, 1), sentences(500, 2)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in train], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in train] + [(3, None), (4, 7), (99999, 1)], "doc_id long, label int")
    index = toxicity.fit(docs, labels)
    got = {r["id"]: r for r in toxicity.score(spark.createDataFrame([(i, t) for i, t, _ in test], "doc_id long, text string"), index).collect()}
    assert all((got[i]["score"] >= 0.5) == (y == 1) and 0 <= got[i]["score"] <= 1 for i, _, y in test)
    assert all(set(got[i]["evidence"]) <= {j for j, _, z in train if z} for i, _, y in test if y)


def test_odd_rows_and_no_examples(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "oaf " * 90_000)], "doc_id long, text string")
    none = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert [r["score"] for r in toxicity.score(docs, none).collect()] == [0.0] * 4
    assert toxicity.score(docs.limit(0), none).count() == 0
