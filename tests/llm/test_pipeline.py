"""The stages one after another on a few made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_decides(spark, scratch):
    plain = lambda k, n=60: " ".join(f"w{k}x{i}" for i in range(n))
    texts = {i: plain(i) for i in range(40)} | {i: f"{plain(i)} oaf clod {plain(-i)}" for i in range(40, 60)}
    texts |= {100: texts[0] + " ", 101: plain(101), 102: f"{plain(102)} {plain(101)} é", 103: f"{plain(103)} {plain(900, 12)}", 104: None, 105: "", 106: f"{plain(106)} oaf clod"}
    rows = [(d, t, "en", "x", len(t or "")) for d, t in texts.items()]
    write = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")
    write("documents", rows + rows[3:5] + [(None, plain(800), None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(i, 0, int(i >= 40)) for i in range(60)], "doc_id long, quality int, toxic int")
    write("benchmark", [(1, plain(900, 12)), (2, None)], "item_id long, text string")
    docs, ids = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.dtypes == docs.dtypes
        docs = corpus_pipeline.stored(out, "test")
        kept = {r["doc_id"]: r["text"] for r in docs.collect()}
        ids.append(set(kept))
        assert kept[None] == plain(800)
    clean = {*range(40), 101, 102, 103, 104, None}
    assert ids[0] == clean | {100, 105}
    assert ids[1] == ids[2] == clean and docs.count() == len(clean) - 1
    assert ids[3] == clean - {103}
    assert kept[102].startswith(plain(102)) and kept[102].endswith("é") and len(kept[102]) < 500
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} == ids[3]
