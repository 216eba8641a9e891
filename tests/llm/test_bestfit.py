"""Texts exchanged between sequences: every text is placed once, and few sequences are needed (texts made up for the test)."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from starmart.llm.bestfit import best_fit, pack_whole_documents, swapped


def fewest(lengths, capacity):
    """The smallest number of sequences, by trying all ways to fill them one text at a time."""
    best = len(lengths)

    def place(i, fills):
        nonlocal best
        if len(fills) >= best:
            return
        if i == len(lengths):
            best = len(fills)
            return
        for j, fill in enumerate(fills):
            if fill + lengths[i] <= capacity and fill not in fills[:j]:
                place(i + 1, [*fills[:j], fill + lengths[i], *fills[j + 1:]])
        place(i + 1, [*fills, lengths[i]])

    place(0, [])
    return best


def test_search_comes_close_to_the_fewest_sequences():
    rng, needed, found, before = random.Random(2), 0, 0, 0
    for _ in range(150):
        lengths = sorted((rng.randint(15, 60) for _ in range(rng.randint(1, 11))), reverse=True)
        packs = swapped(Counter(lengths), 100)
        assert all(sum(pack) <= 100 for pack in packs)
        assert Counter(text for pack in packs.elements() for text in pack) == Counter(lengths)
        needed, found, before = needed + fewest(lengths, 100), found + packs.total(), before + best_fit(Counter(lengths), 100).total()
    assert needed <= found <= before and found - needed <= 0.02 * needed


def test_exchanges_empty_sequences():
    """Thirds of a sequence that best fit pairs badly."""
    rng = random.Random(7)
    lengths = Counter(rng.randint(550, 800) for _ in range(3000))
    assert swapped(lengths, 2048).total() < 0.95 * best_fit(lengths, 2048).total()


def test_only_long_texts_are_cut(spark):
    rng = random.Random(1)
    docs = [(i, "word, " * rng.randint(0, 90), "x") for i in range(200)]
    docs += [(900, None, "x"), (901, "", "x"), (902, "a b\n" * 30_000, "x"), (903, "a" * 7 + "<|endoftext|>", "x"), (None, "no id", "x")] + [(1000, "same", "x")] * 30
    rows = pack_whole_documents(spark.createDataFrame(docs, "doc_id long, text string, piece string"), length=256).collect()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sequences, texts = {}, {}
    for r in rows:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        texts.setdefault(r["id"], []).append((r["piece"], r["start"], r["length"], bytes(r["ids"])))
    for places in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert ends[:-1] == [offset for offset, _ in sorted(places)] and ends[-1] <= 256
    assert len(texts[1000]) == 30
    for doc, text, _ in docs[:-30]:
        pieces = sorted(texts[doc])
        ids = np.frombuffer(b"".join(p[3] for p in pieces), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p[0] for p in pieces] == list(range(len(pieces))) and all(p[2] == 256 for p in pieces[1:])
        assert [p[1] for p in pieces] == [sum(q[2] for q in pieces[:i]) for i in range(len(pieces))]
    assert pack_whole_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
