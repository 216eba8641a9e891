"""Token pieces rebuild each text's ids, and every sequence is filled without gaps."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from starmart.llm.packing import WordIds, pack_documents, packing_patterns, slots


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_word_ids_equal_the_tokenizer():
    """White space in all positions, since words are looked up without their neighbours."""
    whole, words, rng = Tokenizer.from_file(vocabulary()), WordIds(os.environ["TOKENIZER_DIR"]), random.Random(4)
    parts = [" ", "  ", "\n", "\t", " ", " ", "\x1c", "a", "The", "don't", "é", "中文", "12", "...", "<|endoftext|>", "🙂", "\x00", "٣"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    for text in texts + ["a <|endoftext|> b", " " * 200_000, "a" + "\n" * 200_000 + " b", "a" * 200_000]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text[:50])


def test_patterns_hold_the_histogram():
    rng = random.Random(3)
    for _ in range(200):
        size = rng.choice([8, 64, 2048])
        histogram = {rng.randint(1, size): rng.choice([1, 2, 3, 50, 1000]) for _ in range(rng.randint(0, 40))}
        patterns, held = packing_patterns(histogram, size), {}
        for packs, pattern in patterns:
            assert packs > 0 and sum(length * each for length, each in pattern) <= size
            for length, each in pattern:
                held[length] = held.get(length, 0) + packs * each
        assert held == histogram and len(slots(patterns)) == sum(len(p) for _, p in patterns)


def test_packed_ids_are_the_texts(spark):
    rng = random.Random(1)
    docs = [(i, "word, " * rng.randint(0, 90), "x") for i in range(300)] + [(900, None, "x"), (901, "", "x"), (902, "a b\n" * 40_000, "x")]
    docs += [(1000, "same text", "x")] * 50
    rows = pack_documents(spark.createDataFrame(docs, "doc_id long, text string, start string"), length=256).collect()
    whole, sequences, texts = Tokenizer.from_file(vocabulary()), {}, {}
    for r in rows:
        assert 1 <= r["length"] <= 256 and len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        texts.setdefault(r["id"], []).append((r["start"], bytes(r["ids"]), r["doc_tokens"]))
    for pieces in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(pieces)]
        assert ends[:-1] == [offset for offset, _ in sorted(pieces)] and ends[-1] <= 256
    for doc, text, _ in docs[:-50]:
        ids = np.frombuffer(b"".join(p for _, p, _ in sorted(texts[doc])), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1] and len(ids) == texts[doc][0][2]
    assert len(texts[1000]) == 50
    assert sum(r["length"] for r in rows) > 0.97 * 256 * len(sequences)
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
