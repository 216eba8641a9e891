"""Links and groups of vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from starmart.llm import embeddings
from starmart.llm.graph import smallest_labels


def some_vectors(size=16):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, size))
    near = [base[i % 60] + rng.normal(size=size) * rng.choice([0.02, 0.1, 0.16, 0.2]) for i in range(300)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate([*base, *near])]
    rows += [(400 + i, rows[3][1], 1) for i in range(20)] + [(430, (2 * np.array(rows[3][1])).tolist(), 1)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * size, [1.0, None], [nan] * size, [inf] + [0.0] * (size - 1)]
    rows += [(500 + i, v, 1) for i, v in enumerate(odd * 2)] + [(600, [1.0, 2.0], 1), (601, [2.0, 4.0], 1), (602, rows[3][1], None), (603, rows[3][1], None)]
    return rows


def usable(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)


@pytest.mark.parametrize("tile, kind", [(8192, "double"), (32, "float")])
def test_links_equal_all_pairs(spark, monkeypatch, tile, kind):
    monkeypatch.setattr(embeddings, "TILE", tile)
    rows = some_vectors()
    if kind == "float":
        rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    pairs = []
    for a, (_, v, x) in enumerate(rows):
        for b, (_, w, y) in enumerate(rows[:a]):
            if x is not None and x == y and usable(v) and usable(w) and len(v) == len(w):
                if np.dot(v, w) / (np.linalg.norm(v) * np.linalg.norm(w)) >= 0.98:
                    pairs.append((a, b))
    a, b = np.array(pairs).T
    links, group = np.bincount(np.append(a, b), minlength=len(rows)), smallest_labels(a, b, len(rows))
    got = embeddings.near_duplicates(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, label int")).collect()
    assert links.max() > 20 and {r["id"]: (r["n_links"], r["component_id"]) for r in got} == {
        r[0]: (n, rows[g][0]) for r, n, g in zip(rows, links, group)}


def test_empty_table(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
