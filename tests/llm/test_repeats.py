"""Removed bytes against a search of every passage, one after another."""

from __future__ import annotations

import random

import pytest

from starmart.llm import repeats


def expected(docs, length):
    seen, out = set(), {}
    for doc, text in sorted({(d, t) for d, t, _ in docs if d is not None}, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if (part := data[i:i + length]) in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(part)
        out[doc] = bytes(b for b, g in zip(data, gone) if not g), sum(gone)
    return out


def some_docs():
    rng = random.Random(6)
    letters = "abcdé "
    some = lambda n: "".join(rng.choice(letters) for _ in range(n))
    shared = [some(rng.randint(90, 400)) for _ in range(6)]
    docs = [(i, some(rng.randint(0, 150)) + rng.choice(shared)[rng.randint(0, 60):] + some(rng.randint(0, 90)) + rng.choice(shared), "x") for i in range(80)]
    docs += [(200, None, "x"), (201, "", "x"), (202, "z" * 5000, "x"), (203, "ab" * 3000, "x"), (204, "z" * 99, "x"), (205, "z" * 100, "x")]
    return docs + docs[:3] + [(300 + i, docs[5][1], "x") for i in range(30)] + [(500, docs[0][1] * 40, "x")]


@pytest.mark.parametrize("length, block", [(100, 4 << 20), (100, 3000), (40, 3000)])
def test_removed_bytes_equal_a_full_search(spark, length, block):
    """With small blocks, buckets span several of them."""
    docs = some_docs()
    rows = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string, at string"), length=length, block=block).collect()
    wanted = expected(docs, length)
    assert sorted(r["id"] for r in rows) == sorted(d for d, _, _ in docs)
    for r in rows:
        assert (bytes(r["kept"]), sum(end - start for start, end in r["removed"])) == wanted[r["id"]], r["id"]


def test_short_units_that_repeat_in_one_short_text(spark):
    """Each text writes its own unit of 1 to 80 bytes over and over, so no passage is found in another text."""
    rng = random.Random(4)
    docs = [(0, "a" * 150, "x")]
    for i in range(1, 400):
        unit = "".join(chr(rng.randint(0x21, 0x7E)) for _ in range(rng.randint(2, 80)))
        docs.append((i, (unit * 91)[:rng.randint(101, 180)], "x"))
    rows = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string, at string")).collect()
    wanted = expected(docs, 100)
    assert wanted[0] == (b"a", 149) and len(rows) == len(docs)
    assert {r["id"]: (bytes(r["kept"]), sum(end - start for start, end in r["removed"])) for r in rows} == wanted


def test_one_line_in_very_many_texts(spark, monkeypatch):
    """Each text is cut once, and of the line's inside only one copy is compared."""
    rng, compared = random.Random(9), []
    some = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    line = some(600)
    docs = [(i, some(150) + line + some(150), "x") for i in range(1500)]
    search = repeats._repeats
    monkeypatch.setattr(repeats, "_repeats", lambda passages, *a: (compared.append(passages.count()), search(passages, *a))[1])
    rows = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string, at string")).collect()
    assert sorted(len(r["removed"]) for r in rows) == [0] + [1] * 1499
    assert {r["id"]: (bytes(r["kept"]), sum(end - start for start, end in r["removed"])) for r in rows} == expected(docs, 100)
    assert compared[0] < 8 * len(docs)


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "q" * 300), (1, "r" * 20)], "doc_id long, text string")
    assert sorted(len(r["kept"]) for r in repeats.remove_repeats(docs).collect()) == [20, 300]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
