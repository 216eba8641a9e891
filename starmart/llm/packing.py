"""Pack tokenised texts into training sequences of a fixed length with little padding.

Texts longer than a sequence are cut into full sequences and a rest.  The rests
are packed shortest pack first over the histogram of their lengths: lengths are
placed longest first, each into the pack with the most room left.  What is
tracked is not packs but packing patterns with their counts, so the work depends
on the sequence length and not on the number of texts.  Every piece then finds
its slot by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.stored import stored

VOCABULARY = "byte_bpe_50k"  # .tiktoken and .json in the tokenizer folder hold the same ids
# How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space inside or at the end of white space; everywhere else a word and the space before it are split off alone.
INNER_SPACE = re.compile(r"\s (?!\S)")
LONG_SPACE = re.compile(r"\s{1000}")  # the faster library's pattern search runs out of stack on much more
REMEMBERED = 1_000_000  # words whose ids a worker keeps
GROUP_ROWS = 2_000  # pieces of one length that one task numbers at a time


class WordIds(dict):
    """Token ids of words with the space before them, as little-endian 32-bit integers.

    They are worked out on first use.  The name of a special token inside a text
    stands for that token, as the vocabulary's tokenizer has it.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.robust = Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))
        self.special = [token.content for token in self.robust.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.plain(" " + word)
        return ids

    def plain(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        if LONG_SPACE.search(text) or any(token in text for token in self.special):
            return np.array(self.robust.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if INNER_SPACE.search(text):
            return self.plain(text)
        first, *words = text.split(" ")
        return self.plain(first) + b"".join(map(self.__getitem__, words))


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 2048,
                 end_id: int = 1, tokenizer_dir: str | None = None, keep_ids: bool = True,
                 short_first: bool = False) -> DataFrame:
    """Tokenise each text, end it with `end_id`, and cut it into pieces of at most `length` ids.

    One row per piece: id, start (ids before it in its text), length, ids_crc32 of
    its little-endian 32-bit ids, doc_tokens, and with `keep_ids` the ids
    themselves as binary.  A null text counts as empty: one piece with the end id.
    The last piece of a text is the short one, or the first with `short_first`.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(folder)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = words.encode(text or "") + end
                rest = len(ids) % (4 * length) if short_first else 0
                for at in range(rest - 4 * length if rest else 0, len(ids), 4 * length):
                    part, at = ids[max(at, 0):at + 4 * length], max(at, 0)
                    rows.append((doc, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4, part if keep_ids else None))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.binary()])]
            if columns:
                yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    pieces = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary")
    return pieces if keep_ids else pieces.drop("ids")


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Patterns (number of packs, ((piece length, pieces), ...)) that hold a histogram of lengths.

    A length that fits no open pack opens new ones, each filled with as many
    pieces of that length as it takes.
    """
    room: dict[int, list[tuple[int, tuple]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            most = max(room, default=0)
            packs, pattern = room[most].pop() if most >= length else (left, ())
            space = most if pattern else capacity
            if pattern and not room[most]:
                del room[most]
            each = min(space // length, -(-left // packs)) if pattern else min(space // length, left)
            used = min(packs, left // each)
            if pattern and packs > used:
                room.setdefault(space, []).append((packs - used, pattern))
            left -= used * each
            room.setdefault(space - each * length, []).append((used, (*pattern, (length, each))))
    return [pack for packs in room.values() for pack in packs]


def slots(patterns: list[tuple[int, tuple[tuple[int, int], ...]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset, pieces a sequence), sorted: where each rank of a length goes."""
    rows, ranks, sequence = [], {}, 0
    for packs, pattern in patterns:
        offset = 0
        for length, each in pattern:
            rows.append((length, ranks.get(length, 0), sequence, offset, each))
            ranks[length] = ranks.get(length, 0) + packs * each
            offset += length * each
        sequence += packs
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def ranked(pieces: DataFrame, histogram: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 (column `rank`), however many one length has.

    The histogram has one row per length, so it fits in every task.
    A length's pieces are dealt to groups of bounded size by a hash; the groups'
    running totals give each its first rank.
    """
    groups = F.ceil(F.col("pieces") / GROUP_ROWS)
    dealt = pieces.join(F.broadcast(histogram), "length").withColumn("group", F.pmod(F.xxhash64("id", "start"), groups)).drop("pieces")
    first = dealt.groupBy("length", "group").agg(F.count("*").alias("n")).select(
        "length", "group", (F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n")).alias("first"))
    order = [c for c, kind in pieces.dtypes if c != "length"]
    numbered = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("length", "group").orderBy(*order)) - 1)
    return numbered.join(first, ["length", "group"]).withColumn("rank", F.col("rank") + F.col("first")).drop("group", "first")


def packed(pieces: DataFrame, capacity: int = 2048, patterns: Callable[[dict[int, int], int], list] = packing_patterns) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces (id, start, length, ...) of 1 to `capacity` tokens.

    `patterns` decides which lengths share a sequence, from their histogram.

    Sequences are filled from offset 0 without gaps.  `pieces` is read several
    times, so pass a stored table.  The driver sees only the histogram, which
    has at most `capacity` rows.  Equal rows get different slots.
    """
    histogram = pieces.groupBy("length").agg(F.count("*").alias("pieces"))
    table = slots(patterns({r["length"]: r["pieces"] for r in histogram.collect()}, capacity))
    keys = table[:, 0] << 48 | table[:, 1]
    rows = ranked(pieces, histogram)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = table[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            pack, place = np.divmod(rank - slot[:, 1], np.maximum(slot[:, 4], 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(slot[:, 2] + pack), pa.array(slot[:, 3] + place * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    kept = [c for c in rows.columns if c != "rank"]
    schema = ", ".join(f"`{c}` {kind}" for c, kind in rows.select(kept).dtypes)
    return rows.select(*kept, F.col("rank").cast("long")).mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 2048,
                   tokenizer_dir: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Tokenise, cut and pack the texts of `docs`: one row per piece with its sequence and offset."""
    pieces = token_pieces(docs, id_col, text_col, length, tokenizer_dir=tokenizer_dir, keep_ids=keep_ids)
    return packed(stored(pieces, "pieces"), length)
