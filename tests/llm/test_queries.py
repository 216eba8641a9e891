"""The jobs over a folder of tables: their columns against plain Python (all rows made up for the test)."""

from __future__ import annotations

import os
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from starmart.llm import queries

LINE = "one shared line that is long enough to be found again in another text, since it has well over a hundred bytes. "
PASSAGE = "Ten words from a test that must not be seen anywhere"
TEXTS = {1: "A first text. " + LINE, 2: LINE + "Some other end.", 3: "A first text. " + LINE, 4: None, 5: "", 6: f"Before, {PASSAGE.upper()} after it.",
         7: "you oaf and clod", 8: "tiny"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    save("documents", [(*d, "en") for d in TEXTS.items()], "doc_id long, text string, lang string")
    save("labels", [(i, int(i != 8), int(i == 7)) for i in TEXTS], "doc_id long, quality int, toxic int")
    save("benchmark", [(10, PASSAGE), (9, "tiny"), (11, None)], "item_id long, text string")
    save("embeddings", [(1, [1.0, 0.0], 0), (2, [2.0, 0.1], 0), (3, [1.0, 0.0], 1), (4, None, 0)], "vec_id long, embedding array<float>, label int")
    return root


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_fingerprints(spark, folder):
    found = rows(queries.simhash_groups(spark, folder))
    for doc, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert found[doc]["fingerprint"] == f"{wanted:016x}"
    assert [found[i]["component_id"] for i in (1, 3, 4, 5)] == [1, 1, 4, 4]


def test_toxicity(spark, folder):
    found = rows(queries.toxicity_scores(spark, folder))
    assert {doc: r["held_out"] for doc, r in found.items()} == {doc: zlib.crc32(str(doc).encode()) % 5 == 0 for doc in TEXTS}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in found.values())


def test_passages_of_benchmark_items(spark, folder):
    found = rows(queries.benchmark_passages(spark, folder))
    digest = lambda *items: sha256(",".join(items).encode()).hexdigest()
    assert tuple(found[6])[1:] == (len(PASSAGE.split()) + 3, len(PASSAGE.split()), 1, digest("10"), True)
    assert tuple(found[8])[1:] == (1, 1, 1, digest("9"), True) and tuple(found[4])[1:] == (0, 0, 0, digest(), False)


def test_rankings(spark, folder):
    found = [tuple(r)[:3] for r in queries.benchmark_rankings(spark, folder).orderBy("item_id", "rank").collect()]
    assert (9, 1, 8) in found and (10, 1, 6) in found and not any(item == 11 for item, _, _ in found)


def test_repeated_passages(spark, folder):
    found = rows(queries.unrepeated_texts(spark, folder))
    kept = {**{doc: (text or "") for doc, text in TEXTS.items()}, 2: "Some other end.", 3: ""}
    for doc, text in TEXTS.items():
        size = len((text or "").encode())
        assert tuple(found[doc])[1:] == (size, size - len(kept[doc]), int(doc in (2, 3)), sha256(kept[doc].encode()).hexdigest())


@pytest.mark.parametrize("query, end", [(queries.packed_sequences, 1), (queries.whole_document_sequences, 0)])
def test_packed_pieces(spark, folder, query, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = query(spark, folder).collect()
    ids = {doc: tokenizer.encode(text or "", add_special_tokens=False).ids + [end] for doc, text in TEXTS.items()}
    assert {r["doc_id"]: (r["start"], r["length"], r["ids_crc32"]) for r in found} == {
        doc: (0, len(held), zlib.crc32(np.array(held, "<u4").tobytes())) for doc, held in ids.items()}
    places = sorted((r["offset"], r["length"]) for r in found)
    assert len({r["sequence_id"] for r in found}) == 1 and [o for o, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()


def test_linked_vectors(spark, folder):
    found = rows(queries.embedding_links(spark, folder), "vec_id")
    assert {v: tuple(r)[1:] for v, r in found.items()} == {1: (1, 1, True), 2: (1, 1, False), 3: (0, 3, True), 4: (0, 4, True)}


def test_quality_and_lengths_cover_all_documents(spark, folder):
    assert set(rows(queries.text_quality(spark, folder))) == set(rows(queries.word_piece_counts(spark, folder))) == set(TEXTS)
