"""Near-duplicate texts by SimHash fingerprints compared as bit planes.

A text's fingerprint has 64 bits.  Each word shingle is hashed with XXH64, and a
bit is set if it is set in over half of the hashes.  Two texts are linked if
their fingerprints differ in at most `max_bits` bits; linked texts form groups.

Equal fingerprints are collapsed before anything is compared, so thousands of
copies count as one.  The 64 bits are cut into `max_bits + 2` bands: fingerprints
within the radius agree on at least two bands, so only rows that share two bands
are compared, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from starmart.llm.graph import connected_components, smallest_labels
from starmart.llm.stored import stored
from starmart.llm.tiles import tiled

SEED = 42
BLOCK = 1024  # fingerprints compared at a time
TILE = 16384  # largest number of fingerprints of one key in a task
HASHES = 1 << 16  # shingle hashes whose bits are counted at a time


def fingerprint(text: bytes | None, shingle: int = 3) -> bytes:
    """The eight bytes of a text's fingerprint, highest bit first.

    Only A-Z are lower-cased, and words end at ASCII white space.  A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return bytes(8)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    counts = sum(np.unpackbits(hashes[i:i + HASHES], axis=1).sum(axis=0, dtype=np.int64)
                 for i in range(0, len(hashes), HASHES))
    return np.packbits(2 * counts > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """One row (id, fingerprint long) per row of `docs`; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = b"".join(fingerprint(t, shingle) for t in batch.column(1).cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.frombuffer(prints, ">i8").astype("i8"))], names=["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, fingerprint long")


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of the fingerprints that differ in at most `radius` bits.

    The fingerprints are stored as 64 bit planes.  A comparison of one row of
    words adds 64 distances at once: carry-save counters hold the low bits of
    every distance, and a sticky bit marks those that are over the radius.  A
    group of rows is abandoned as soon as all its distances are marked.
    """
    n = len(prints)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-n // 64) * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    columns = np.arange(padded.shape[1])
    found = []
    for start in range(0, n, 64):
        rows = np.arange(start, min(start + 64, n))
        first = start // 64
        skip = (columns[None, first * 64:] <= rows[:, None]) | (columns[None, first * 64:] >= n)
        over = np.packbits(skip, axis=1, bitorder="little").view("<u8")
        counters = [np.zeros_like(over) for _ in range(radius.bit_length())]
        flip = np.where(bits[rows] == 1, ~np.uint64(0), np.uint64(0))
        for bit in range(64):
            carry = planes[bit, first:] ^ flip[:, bit, None]
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            over |= carry | _greater(counters, radius)
            if bit % 8 == 7 and not (~over).any():
                break
        else:
            i, j = np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little"))
            found.append((rows[i], j + first * 64))
    if not found:
        return np.empty(0, int), np.empty(0, int)
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _greater(counters: list[np.ndarray], radius: int) -> np.ndarray | np.uint64:
    """Bits of the distances whose counters hold more than `radius`."""
    more, equal = np.uint64(0), ~np.uint64(0)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal = equal & counters[k]
        else:
            more = more | equal & counters[k]
            equal = equal & ~counters[k]
    return more


def _bands(max_bits: int) -> list[tuple[int, int]]:
    """(shift, width) of max_bits + 2 bands that cover 64 bits."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the ids of close fingerprints; enough to connect every group."""
    bands = _bands(max_bits)
    cut = [F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << width) - 1) for low, width in bands]
    keys = F.array(*(F.struct(F.lit(k).alias("pair"), cut[i].alias("x"), cut[j].alias("y"))
                     for k, (i, j) in enumerate(combinations(range(len(bands)), 2))))
    keyed = distinct.select("id", "fingerprint", F.explode(keys).alias("key")).select("id", "fingerprint", "key.*")
    tile = ["pair", "x", "y", "tile_a", "tile_b"]
    dealt = tiled(keyed, ["pair", "x", "y"], "id", TILE // 2).select(*tile, "id", "fingerprint")

    def links(ids: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        i, j = close_pairs(prints, max_bits)
        label = smallest_labels(i, j, len(ids))
        linked = np.nonzero(label != np.arange(len(ids)))[0]
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare whole tiles, small ones together in blocks; a tile never spans two blocks."""
        held: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(np.stack([c.to_numpy(zero_copy_only=False).astype("i8") for c in batch.columns]))
            rows = np.concatenate(held, axis=1)
            starts = np.nonzero((rows[:5, 1:] != rows[:5, :-1]).any(axis=0))[0] + 1
            done = 0
            while (later := starts[starts >= done + BLOCK]).size:
                yield links(rows[5, done:later[0]], rows[6, done:later[0]].view("u8"))
                done = later[0]
            held = [rows[:, done:]]
        if held and held[0].shape[1]:
            rows = np.concatenate(held, axis=1)
            yield links(rows[5], rows[6].view("u8"))

    return dealt.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row (id, fingerprint, component_id) per row of `docs`.

    The component id is the smallest id that is reachable over links, the row's
    own included.  Null and empty texts have fingerprint zero and are linked
    like any other.  Repeated rows stay repeated.  Only the two named columns
    are read; rows without an id are not supported.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    component = connected_components(_links(distinct, max_bits))
    group = distinct.join(component, distinct["id"] == component["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(group, "fingerprint").select("id", "fingerprint", "component_id")
