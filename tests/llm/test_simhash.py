"""Fingerprints against a bit-by-bit count, and groups against all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from starmart.llm.graph import connected_components, smallest_labels
from starmart.llm.simhash import close_pairs, near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_close_pairs_equal_all_pairs():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 90, dtype=np.uint64)
    prints = np.concatenate([base, base ^ np.uint64(5), base ^ np.uint64(7), base[:40], [np.uint64(0), ~np.uint64(0)]])
    for radius in (0, 1, 2, 3, 6):
        i, j = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= radius, 1))
        assert set(zip(*close_pairs(prints, radius))) == set(zip(i, j))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    docs = [(1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (4, "One", "x"), (5, "ONE", "x"), (6, "É b", "x"), (7, "é b", "x"), (8, "long " * 70_000, "x")]
    for i in range(60):
        words = [rng.choice("abcdefghij") * 3 for _ in range(300)]
        docs.append((100 + 2 * i, " ".join(words), "x"))
        words[rng.randrange(300)] = "changed"
        docs.append((101 + 2 * i, "  ".join(words), "x"))
    docs += docs[-2:]
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string, fingerprint string")).collect()
    prints = np.array([plain_fingerprint(text) for _, text, _ in docs], np.uint64)
    i, j = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2)
    group = smallest_labels(i, j, len(docs))
    smallest = {g: min(docs[k][0] for k in np.nonzero(group == g)[0]) for g in set(group)}
    assert sorted((r["id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got) == sorted(
        (d[0], int(p), smallest[g]) for d, p, g in zip(docs, prints, group))
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(50)] + [(5000, 5000), (7000, None), (9001, 9000), (9001, 9000)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {1000 + i: 1000 for i in range(50)} | {9000: 9000, 9001: 9000}
