"""Counts against splitting off the longest piece again and again."""

from __future__ import annotations

import os
import random

from starmart.llm.wordpieces import START, PieceCounts, token_counts, vocabulary


def plain_count(word, pieces):
    rest, count = START + word, 0
    while rest:
        size = next((n for n in range(len(rest), 0, -1) if rest[:n] in pieces), 0)
        if not size:
            return 1
        rest, count = rest[size:], count + 1
    return count


def test_counts_of_random_vocabularies():
    rng = random.Random(9)
    some = lambda most: "".join(rng.choices("abc", k=rng.randint(1, most)))
    for _ in range(300):
        pieces = {rng.choice([START, ""]) + some(5) for _ in range(rng.randint(0, 25))} | ({START} if rng.random() < 0.5 else set())
        counts = PieceCounts(pieces)
        for _ in range(40):
            word = some(12)
            assert counts[word] == plain_count(word, pieces), (word, pieces)


def test_texts(spark):
    pieces = set(vocabulary(os.environ["TOKENIZER_DIR"]))
    texts = [None, "", " \n", "The greedy tokeniser, unaffordably quick!", "é 中文 🙂 \x01", "antidisestablishmentarianism " * 9000, "a" * 100_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, n_tokens string")
    cache = {}
    wanted = [(i, len((t or "").split()), sum(cache.setdefault(w, plain_count(w, pieces) if len(w) < 1000 else PieceCounts(pieces)[w]) for w in (t or "").split()))
              for i, t in enumerate(texts)]
    assert sorted(map(tuple, token_counts(docs).collect())) == sorted(wanted * 2)
    assert token_counts(docs.limit(0)).count() == 0
