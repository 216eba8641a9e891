"""Rank all documents for each query by the words they share, with a tree of documents.

Of each document only the words that some query has are kept, the most frequent first.
Sorted by these words, documents form a tree: those that begin with the same words share
a path.  A node knows the largest counts of its words and the smallest length factor of
the documents below it, which bound every score below it.  The tree is walked depth first,
and a part is skipped once no query can still find one of its best documents there.

Each task builds trees of bounded size from its own documents and returns its best ones for
each query.  Queries are taken in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.stored import stored

# Bytes of words: digits, letters in lower case, and all beyond ASCII.  The rest separates words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
SCALE = 1_000_000_000
QUERIES = 1_000  # queries that are searched for at once
TREE = 4_096  # documents in a tree
LEAF = 32  # documents below a node that are scored without further branching


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a word that `holding` of all `documents` have: rare words count more."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def saturated(count: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """How much a word counts that a document has `count` times; grows with the count, falls with the length factor."""
    return SCALE * count // (1000 * count + 20 * factor)


class Queries:
    """The words of the queries, numbered from the most frequent, and which queries have each."""

    def __init__(self, queries: list[set[int]], holding: dict[int, int], documents: int):
        order = sorted(set().union(*queries), key=lambda word: (-holding.get(word, 0), word))
        self.rank = np.zeros(max(order, default=-1) + 1, np.int64)
        self.rank[order] = np.arange(len(order))
        pairs = sorted((int(self.rank[word]), query) for query, held in enumerate(queries) for word in held)
        ranks, self.query = np.array(pairs, np.int64).reshape(-1, 2).T
        self.weight = np.array([term_weight(documents, holding.get(word, 0)) for word in order], np.int64)
        self.first = np.searchsorted(ranks, np.arange(len(order) + 1))
        self.weights = self.weight[ranks]
        self.total = np.zeros(len(queries), np.int64)
        np.add.at(self.total, self.query, self.weights)

    def add(self, sums: np.ndarray, ranks: np.ndarray, values: np.ndarray, base: np.ndarray | int = 0) -> None:
        """Add each word's value to every query that has it; `base` shifts the places in `sums`."""
        first, held = self.first[ranks], self.first[ranks + 1] - self.first[ranks]
        at = np.arange(held.sum()) + np.repeat(first - np.cumsum(held) + held, held)
        np.add.at(sums, self.query[at] + (np.repeat(base, held) if isinstance(base, np.ndarray) else base), np.repeat(values, held))


class Best:
    """The best documents of each query so far, equal scores by ascending id."""

    def __init__(self, queries: int, top: int):
        self.top, self.found = top, [[] for _ in range(queries)]
        self.least = np.ones(queries, np.int64)  # what a document must score to come in

    def offer(self, ids: list[int | None], scores: np.ndarray) -> None:
        for row, query in np.argwhere(scores >= self.least).tolist():
            held = self.found[query]
            entry = (int(scores[row, query]), ids[row] is not None, -(ids[row] or 0))
            if len(held) < self.top:
                heappush(held, entry)
            elif entry > held[0]:
                heapreplace(held, entry)
            if len(held) == self.top:
                self.least[query] = held[0][0]


def search_tree(queries: Queries, best: Best, ids: list[int | None], factor: np.ndarray, size: np.ndarray,
                words: np.ndarray, counts: np.ndarray) -> None:
    """Walk the tree of some documents, whose `words` and `counts` lie one after the other, `size` for each."""
    ranks, row = queries.rank[words], np.repeat(np.arange(len(ids)), size)
    inside = np.lexsort((ranks, row))
    ranks, counts, start = ranks[inside], counts[inside], np.cumsum(size) - size
    path = ranks.astype(">u4").tobytes()
    order = sorted(range(len(ids)), key=lambda i: path[4 * start[i]:4 * (start[i] + size[i])])
    ids, factor, size, start = [ids[i] for i in order], factor[order], size[order], start[order]
    deepest = counts.copy()  # largest count of a word and those after it in its document
    for reach in 2 ** np.arange(int(size.max(initial=1)).bit_length()):
        same = np.arange(len(counts) - reach)
        same = same[row[same] == row[same + reach]]
        deepest[same] = np.maximum(deepest[same], deepest[same + reach])

    def score(low: int, high: int) -> None:
        held = size[low:high]
        at = np.arange(held.sum()) + np.repeat(start[low:high] - np.cumsum(held) + held, held)
        document = np.repeat(np.arange(high - low), held)
        sums = np.zeros((high - low) * len(best.found), np.int64)
        value = queries.weight[ranks[at]] * saturated(counts[at], factor[low:high][document])
        queries.add(sums, ranks[at], value, document * len(best.found))
        best.offer(ids[low:high], sums.reshape(high - low, -1))

    # A node: its documents, the length of its path, the bound of the path's words, the weight of later words, the last word.
    waiting = [(0, len(ids), 0, np.zeros_like(queries.total), queries.total, -1)]
    while waiting:
        low, high, depth, bound, rest, last = waiting.pop()
        ends = slice(start[low], start[low] + size[low]), slice(start[high - 1], start[high - 1] + size[high - 1])
        shared = min(size[low], size[high - 1])
        differ = np.flatnonzero(ranks[ends[0]][depth:shared] != ranks[ends[1]][depth:shared])
        length = depth + int(differ[0]) if len(differ) else int(shared)
        smallest = factor[low:high].min()
        if length > depth:
            along = np.arange(depth, length)
            most = counts[start[low:high, None] + along].max(axis=0)
            passed = ranks[start[low] + along]
            bound, rest = bound.copy(), rest.copy()
            queries.add(bound, passed, queries.weight[passed] * saturated(most, smallest))
            gone = slice(queries.first[last + 1], queries.first[passed[-1] + 1])
            np.subtract.at(rest, queries.query[gone], queries.weights[gone])
            last = passed[-1]
        further = low + np.flatnonzero(size[low:high] > length)
        below = deepest[start[further] + length].max() if len(further) else 0
        if not (bound + rest * saturated(below, smallest) >= best.least).any():
            continue
        if high - low <= LEAF or not len(further):
            for first in range(low, high, LEAF):
                score(first, min(first + LEAF, high))
            continue
        ended = further[0]
        for first in range(low, ended, LEAF):
            score(first, min(first + LEAF, ended))
        following = ranks[start[further] + length]
        edges = [ended, *(ended + 1 + np.flatnonzero(np.diff(following))).tolist(), high]
        waiting += [(a, b, length, bound, rest, last) for a, b in zip(edges, edges[1:])]


def _restricted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document with words: its length in words, and how often it has which of the numbered words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths, held, counts = [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = words(text.as_py())
                if found:
                    known = Counter(map(numbers.get, found))
                    known.pop(None, None)
                    ids.append(doc)
                    lengths.append(len(found))
                    held.append(list(known))
                    counts.append(list(known.values()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                names=["id", "n", "words", "counts"])

    return docs.mapInArrow(run, "id long, n long, words array<int>, counts array<int>")


def _block_ranking(docs: DataFrame, queries: list[set[bytes]], top: int) -> DataFrame:
    """(query, id, score) of each task's best documents for a block of queries."""
    numbers = {word: i for i, word in enumerate(sorted(set().union(*queries)))}
    vectors = stored(_restricted(docs, numbers), "query-words")
    documents, length = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = {r["word"]: r["count"] for r in vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    known = Queries([{numbers[word] for word in query} for query in queries], holding, documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries), top)
        for batch in batches:
            for at in range(0, batch.num_rows, TREE):
                ids, n, held, counts = batch.slice(at, TREE).columns
                factor = 100 - 50 + 50 * n.to_numpy() * documents // length
                search_tree(known, best, ids.to_pylist(), factor, np.diff(held.offsets.to_numpy()).astype(np.int64),
                            held.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64))
        rows = [(query, -doc if has_id else None, score) for query, found in enumerate(best.found) for score, has_id, doc in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64(), pa.int64()])], names=["query", "id", "score"])

    return vectors.mapInArrow(run, "query int, id long, score long")


def ranked(docs: DataFrame, queries: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The `top` best documents (`query_col`, rank, id, score) of each query, equal scores by ascending id.

    Only documents that share a word with a query are returned.  Null and empty texts
    have no words.  Queries that repeat an id count as one with the words of all.  Document
    rows that repeat an id are ranked one by one, and those without an id come last among
    equals.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    asked = queries.select(F.col(query_col).alias("query_id"), F.col(query_text_col).cast("string").alias("text"))
    blocks = max(1, -(-asked.select("query_id").distinct().count() // QUERIES))
    results = []
    for block in range(blocks):
        held: dict = {}
        for query, text in asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).collect():
            held.setdefault(query, set()).update(words(text))
        names = spark.createDataFrame([(i, query) for i, query in enumerate(held)], f"query int, query_id {asked.dtypes[0][1]}")
        results.append(_block_ranking(texts, list(held.values()), top).join(F.broadcast(names), "query").drop("query"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select(F.col("query_id").alias(query_col), "rank", "id", "score"))
