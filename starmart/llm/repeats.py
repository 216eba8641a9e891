"""Remove passages that repeat across or inside texts, down to a fixed number of bytes.

A passage of `length` bytes is a repeat if the same bytes also start earlier, in a
text with a smaller id or before it in the same text.  What is needed for this is
the order of all suffixes by their first `length` bytes, and that is built in blocks:

1. A cover sample is taken of all positions: the smallest hash of 20 bytes in every
   passage.  Equal passages hold the same sample at the same place, as with a
   difference cover, but about one position in 40 suffices, as content chooses it.
2. The sample is ranked first.  Suffixes whose sample occurs only once can't repeat
   and are dropped, which is most of them.  A short unit written many times repeats
   within one run of suffixes with the same sample, so such runs stay, too.
3. Runs with the same bytes are repeats of the first of them, whole, which their
   digests show without a look at the text.  This leaves one run of each content.
4. Where a sample has several of those, their suffixes are dealt to buckets by the
   sample and sorted one bounded block of buckets at a time.  The first of equal
   passages stays.

Whole copies of an earlier text are found by their digest and need none of this.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.stored import stored

SAMPLE = 20  # bytes of a sample
BLOCK = 1 << 20  # bytes of passages that are hashed or sorted at a time
ROWS = 500  # texts that become Python objects at a time
FACTOR = np.uint64(0x9E3779B97F4A7C15)
UNDO = np.uint64(pow(int(FACTOR), -1, 1 << 64))  # multiplied by FACTOR it gives 1


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of `size` bytes, put together from runs of doubling length."""
    part, whole, done, factor = data.astype(np.uint64) + np.uint64(1), None, 0, np.full(1, FACTOR)
    span = 1
    while True:
        if size & span:
            piece = part[done:] if done else part
            whole = piece if whole is None else whole[:len(piece)] * factor + piece[:len(whole)]
            done += span
        if 2 * span > size:
            break
        part, factor, span = part[:-span] * factor + part[span:], factor * factor, 2 * span
    return _mixed(whole[:len(data) - size + 1].copy())


def _mixed(whole: np.ndarray) -> np.ndarray:
    whole ^= whole >> np.uint64(29)
    whole *= np.uint64(0xBF58476D1CE4E5B9)
    return whole ^ whole >> np.uint64(32)


def _digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes [start, end), from running sums over all of them."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(np.full(len(data), FACTOR)), out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * np.cumprod(np.full(len(data) + 1, UNDO))[starts])


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every `size` consecutive values."""
    least, span, out = values, 1, len(values) - size + 1
    while 2 * span <= size:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    return np.minimum(least[:out], least[size - span:size - span + out])


def sampled_runs(data: np.ndarray, length: int, block: int = BLOCK) -> Iterator[tuple[np.ndarray, ...]]:
    """(sample, digest, start, passages, periodic): runs of successive passages with the same sample, at most as many as share one by chance.

    Passages of one run can be equal only where it is `periodic`: the text then repeats
    itself from the first of them past the start of the run's last passage, so the
    bytes there also occur earlier in the run.
    """
    most = length - SAMPLE + 1
    for low in range(0, len(data) - length + 1, block):
        part = data[low:low + block + length - 1]
        hashes = _hashes(part, SAMPLE)
        least = _least(hashes, most)
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        sizes = np.diff(np.append(starts, len(least)))
        if sizes.max() > most:
            starts = np.union1d(starts, np.arange(0, len(least), most))
            sizes = np.diff(np.append(starts, len(least)))
        as_last = hashes[:len(least)] == np.repeat(hashes[starts + sizes - 1], sizes)
        digest = _digests(part, starts, starts + sizes + length - 1)
        yield least[starts].view(np.int64), digest.view(np.int64), starts + low, sizes, np.add.reduceat(as_last, starts, dtype=np.int32) > 1


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(low, ROWS) for low in range(0, batch.num_rows, ROWS))


def _runs(docs: DataFrame, length: int, block: int) -> DataFrame:
    """The runs of all texts.  `run` is one number, (start * length + passages) * 2 + periodic, as there are very many of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            parts = [(sample, digest, np.full(len(sample), doc), (at * length + size) * 2 + periodic)
                     for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist())
                     if doc is not None and text is not None
                     for sample, digest, at, size, periodic in sampled_runs(np.frombuffer(text, np.uint8), length, block)]
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays(columns, names=["sample", "digest", "id", "run"])

    return docs.mapInArrow(run, "sample long, digest long, id long, run long")


def _passages(found: DataFrame, length: int, block: int) -> DataFrame:
    """The bytes of the runs in `found` (id, text, runs), by the bucket in which they are sorted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows, held = [], 0
            for doc, text, runs in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("runs").to_pylist()):
                for r in runs or ():
                    rows.append((r["sample"], doc, r["at"], text[r["at"]:r["at"] + r["size"] + length - 1]))
                    held += len(rows[-1][3])
                    if held > block:
                        yield _batch(rows)
                        rows, held = [], 0
            if rows:
                yield _batch(rows)

    return found.mapInArrow(run, "bucket long, id long, at long, part binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["bucket", "id", "at", "part"])


def _sorted_blocks(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(bucket, id, at, size, data) of about `block` bytes from rows sorted by bucket, id and start; equal rows once."""
    held, size, last = [], 0, None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:3] != last:
                held.append(row)
                size += len(row[3])
                last = row[:3]
            if size >= block:
                yield _arrays(held)
                held, size = [], 0
    if held:
        yield _arrays(held)


def _arrays(rows: list[tuple]) -> tuple[np.ndarray, ...]:
    bucket, ids, at, parts = zip(*rows)
    return (*(np.array(c, np.int64) for c in (bucket, ids, at, [len(p) for p in parts])), np.frombuffer(b"".join(parts), np.uint8))


def _repeats(passages: DataFrame, length: int, block: int) -> DataFrame:
    """Sort the passages of each bucket and return the spans (id, start, end) of all but the first of equal ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, open_bucket = np.empty(0, np.uint64), None
        for bucket, ids, at, size, data in _sorted_blocks(batches, block):
            count = size - length + 1
            row = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            rank = _hashes(data, length)[(np.cumsum(size) - size)[row] + place]
            order = np.argsort(rank, kind="stable")
            later = np.zeros(len(rank), bool)
            later[order[1:]] = rank[order[1:]] == rank[order[:-1]]
            if bucket[0] == open_bucket:
                later |= (bucket[row] == open_bucket) & np.isin(rank, seen)
            carried = seen if bucket[-1] == open_bucket else seen[:0]
            seen, open_bucket = np.union1d(carried, rank[bucket[row] == bucket[-1]]), bucket[-1]
            joined = later[1:] & later[:-1] & (row[1:] == row[:-1])
            first = np.flatnonzero(later & ~np.append(False, joined))
            final = np.flatnonzero(later & ~np.append(joined, False))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row[first]]), pa.array(at[row[first]] + place[first]), pa.array(at[row[final]] + place[final] + length)],
                names=["id", "start", "end"])

    return passages.repartition("bucket").sortWithinPartitions("bucket", "id", "at").mapInArrow(run, "id long, start long, end long")


def _merged(spans: list[dict] | None, text: bytes, whole_characters: bool) -> list[list[int]]:
    """The spans joined where they touch; with `whole_characters` no character is cut in two."""
    merged: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    if whole_characters:
        inside = lambda at: at < len(text) and text[at] & 0xC0 == 0x80
        for span in merged:
            while inside(span[0]):
                span[0] += 1
            while inside(span[1]):
                span[1] -= 1
    return merged


def _cut(docs: DataFrame, whole_characters: bool) -> DataFrame:
    """Cut the spans out of each text of `docs` (id, text, [row,] spans)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                text, at, parts = text or b"", 0, []
                removed.append(_merged(spans, text, whole_characters))
                for start, end in removed[-1]:
                    parts.append(text[at:start])
                    at = end
                kept.append(b"".join([*parts, text[at:]]))
            columns = {c: batch.column(c) for c in batch.schema.names if c in ("id", "row")}
            columns |= {"kept": pa.array(kept, pa.binary()), "removed": pa.array(removed, pa.list_(pa.list_(pa.int64())))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    rest = docs.select([c for c in docs.columns if c == "row"]).schema.fields
    schema = T.StructType([T.StructField("id", T.LongType()), *rest, T.StructField("kept", T.BinaryType()),
                           T.StructField("removed", T.ArrayType(T.ArrayType(T.LongType())))])
    return docs.mapInArrow(run, schema)


def _copies(texts: DataFrame, length: int) -> DataFrame:
    """Spans (id, start, end) that cover each text of at least `length` bytes that equals one with a smaller id."""
    held = texts.where("id is not null").select("id", F.octet_length("text").cast("long").alias("end"), F.sha2("text", 256).alias("digest")).where(F.col("end") >= length)
    first = held.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    return held.join(first, "digest").where("id != first").select("id", F.lit(0).cast("long").alias("start"), "end")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                   whole_characters: bool = False, carry: Sequence[str] = (), block: int = BLOCK) -> DataFrame:
    """One row (id, kept binary, removed) per row of `docs`: what is left of its UTF-8 bytes, and the [start, end) cut out.

    `length` is at least 20; `block` bounds memory and doesn't change the result.  Null
    texts count as empty, and texts shorter than `length` stay whole.  An id names one text: rows that repeat both are one text
    and get the same result.  Texts without an id stay whole and remove nothing.
    With `whole_characters`, the bytes of a character stay or go together.  Columns
    named in `carry` come back in a struct `row`.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    runs, copies = _runs(texts, length, block), _copies(texts, length)
    at, size = F.expr(f"run div {2 * length}"), F.expr(f"(run div 2) % {length}")
    often = runs.groupBy("sample").agg(F.sum(1 + F.col("run") % 2).alias("times")).where("times > 1")  # or a periodic one
    recurring = stored(runs.join(often.select("sample"), "sample").join(copies, "id", "left_anti"), "runs")
    first = recurring.groupBy("sample", "digest").agg(F.min(F.struct("id", "run")).alias("first")).select("sample", "first.*")
    whole = recurring.join(first.select("id", "run"), ["id", "run"], "left_anti").select("id", at.alias("start"), (at + size + length - 1).alias("end"))
    unlike = first.groupBy("sample").agg(F.sum(1 + F.col("run") % 2).alias("contents")).where("contents > 1")
    compared = first.join(unlike.select("sample"), "sample").groupBy("id").agg(
        F.collect_list(F.struct("sample", at.alias("at"), size.cast("int").alias("size"))).alias("runs"))
    # Both joins take the same columns, so Spark shuffles the texts once for the two.
    rows = texts if not carry else docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.struct(*carry).alias("row"))
    spans = (_repeats(_passages(rows.join(compared, "id", "left"), length, block), length, block)
             .union(whole).union(copies).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return _cut(rows.join(spans, "id", "left"), whole_characters)
