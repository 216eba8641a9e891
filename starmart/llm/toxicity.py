"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

The vocabulary holds the words whose share of texts differs clearly between the
two labels, so vectors are short and a text's length or language doesn't decide
its neighbours.  An inverted index keeps the largest weight of every word in each
block of examples.  Blocks are searched in the order of the highest similarity
that they could hold, until no other block can improve on the neighbours found.
The neighbours vote with their similarity as weight.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.stored import stored

WORD = re.compile(r"\w+")
MAX_EXAMPLES = 20_000  # labelled texts that the model is fitted on
MIN_TEXTS = 5  # texts that hold a word of the vocabulary, at least
MIN_RATIO = 3.0  # between a word's shares of texts under the two labels
MIN_CHI2 = 15.0
NEIGHBOURS = 15
BLOCK = 64
PRIOR_WEIGHT = 1.0  # weight of the overall share of the label among the votes


@dataclass
class NeighbourIndex:
    """Distinct example vectors with their number of texts, of positive ones, and one text's id."""

    words: dict[str, int]
    idf: np.ndarray
    texts: np.ndarray
    positive: np.ndarray
    ids: np.ndarray
    example: np.ndarray  # postings by word, then example
    weight: np.ndarray
    cuts: np.ndarray  # (word, block) -> first posting
    block_max: np.ndarray  # (word, block) -> largest weight
    plain: tuple[float, float]  # texts without a word of the vocabulary, and positive ones
    prior: float

    @classmethod
    def build(cls, words: list[str], texts_with: list[int], n_texts: int, vectors: list) -> "NeighbourIndex":
        """`vectors`: rows (words, counts, texts, positive, id) with distinct (words, counts)."""
        idf = np.log((1 + n_texts) / (1 + np.array(texts_with, float))) + 1
        plain = next(((v.texts, v.positive) for v in vectors if not v.words), (0, 0))
        vectors = sorted((v for v in vectors if v.words), key=lambda v: (v.words, v.counts))
        total, positive = sum(v.texts for v in vectors) + plain[0], sum(v.positive for v in vectors) + plain[1]
        postings = sorted((w, i, x) for i, v in enumerate(vectors) for w, x in zip(v.words, _unit(idf, v.words, v.counts)))
        word, example, weight = (np.array([p[k] for p in postings], t) for k, t in enumerate((int, int, float)))
        blocks = -(-len(vectors) // BLOCK)
        cuts = np.searchsorted(word * (blocks + 1) + example // BLOCK, np.arange(len(words) * (blocks + 1)))
        block_max = np.zeros((len(words), blocks))
        np.maximum.at(block_max, (word, example // BLOCK), weight)
        column = lambda name: np.array([getattr(v, name) for v in vectors])
        return cls({w: i for i, w in enumerate(words)}, idf, column("texts"), column("positive"), column("id"), example, weight,
                   np.append(cuts, len(postings)), block_max, plain, positive / total if total else 0.0)

    def nearest(self, words: list[int], counts: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Examples by falling similarity that hold at least `k` texts (all there are, if fewer), exactly."""
        query, blocks = _unit(self.idf, words, counts), self.block_max.shape[1]
        bound = query @ self.block_max[words]
        found, score = np.empty(0, int), np.empty(0)
        for block in np.argsort(-bound, kind="stable"):
            held = np.cumsum(self.texts[found])
            if bound[block] <= 0 or held.size and held[-1] >= k and score[-1] > bound[block] + 1e-12:
                break
            scores = np.zeros(BLOCK)
            for w, q in zip(words, query):
                low, high = self.cuts[w * (blocks + 1) + block], self.cuts[w * (blocks + 1) + block + 1]
                scores[self.example[low:high] - block * BLOCK] += q * self.weight[low:high]
            hits = np.nonzero(scores)[0]
            found, score = np.append(found, hits + block * BLOCK), np.append(score, scores[hits])
            order = np.lexsort((found, -score))
            order = order[:np.searchsorted(np.cumsum(self.texts[found[order]]), k) + 1]
            found, score = found[order], score[order]
        return found, score

    def vote(self, words: list[int], counts: list[int]) -> tuple[float, list[int]]:
        """The score, and the ids of the examples behind it, nearest first."""
        if not words:
            texts, positive = self.plain
            return (positive + PRIOR_WEIGHT * self.prior) / (texts + PRIOR_WEIGHT), []
        found, similar = self.nearest(words, counts, NEIGHBOURS)
        votes = similar * self.texts[found]
        share = self.positive[found] / self.texts[found]
        return (float(votes @ share) + PRIOR_WEIGHT * self.prior) / (votes.sum() + PRIOR_WEIGHT), self.ids[found].tolist()


def _unit(idf: np.ndarray, words: list[int], counts: list[int]) -> np.ndarray:
    weight = (1 + np.log(counts)) * idf[words]
    return weight / np.linalg.norm(weight)


def _vector(text: str | None, words: dict[str, int]) -> tuple[list[int], list[int]]:
    """Positions in the vocabulary, ascending, and how often the text holds each."""
    held = sorted(Counter(map(words.__getitem__, filter(words.__contains__, WORD.findall((text or "").lower())))).items())
    return [w for w, _ in held], [n for _, n in held]


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label",
        max_examples: int = MAX_EXAMPLES) -> NeighbourIndex:
    """Build the index from the texts that `labels` (id, 0 or 1) marks; other and null labels are ignored.

    At most `max_examples` ids are used, chosen by a hash; this bounds what the
    driver holds.  An id with both labels counts as 1.  Without examples every
    score is 0.
    """
    ids = (labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
           .where("label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
           .orderBy(F.xxhash64("id"), "id").limit(max_examples))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    chosen = stored(texts.join(F.broadcast(ids), "id").select("id", "text", "label"), "examples")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = {0: Counter(), 1: Counter()}
            for text, label in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                held[label].update(set(WORD.findall((text or "").lower())))
            words = list(held[0] | held[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), *(pa.array([held[k][w] for w in words], pa.int64()) for k in (0, 1))],
                names=["word", "clean", "toxic"])

    sizes = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    n = clean + toxic
    with_word = F.col("clean") + F.col("toxic")
    shares = (F.col("clean") + 0.5) / (clean + 1), (F.col("toxic") + 0.5) / (toxic + 1)
    chi2 = n * F.pow(F.col("toxic") * (clean - F.col("clean")) - F.col("clean") * (toxic - F.col("toxic")), F.lit(2.0)) / (
        F.lit(float(max(clean, 1) * max(toxic, 1))) * with_word * F.greatest(n - with_word, F.lit(1)))
    words = (chosen.mapInArrow(count, "word string, clean long, toxic long")
             .groupBy("word").agg(F.sum("clean").cast("double").alias("clean"), F.sum("toxic").cast("double").alias("toxic"))
             .where((with_word >= MIN_TEXTS) & (F.greatest(shares[0] / shares[1], shares[1] / shares[0]) >= MIN_RATIO) & (chi2 >= MIN_CHI2))
             .select("word", with_word.alias("texts"), chi2.alias("chi2"))
             .orderBy(F.desc("chi2"), "word").collect())
    known = {r["word"]: i for i, r in enumerate(words)}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [_vector(text, known) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v[k] for v in held], pa.list_(pa.int32())) for k in (0, 1)] + [batch.column(0), batch.column(2)],
                names=["words", "counts", "id", "label"])

    rows = (chosen.mapInArrow(vectors, "words array<int>, counts array<int>, id long, label int").groupBy("words", "counts")
            .agg(F.count("*").alias("texts"), F.sum("label").alias("positive"), F.min("id").alias("id")).collect())
    return NeighbourIndex.build([r["word"] for r in words], [r["texts"] for r in words], n, rows)


def score(docs: DataFrame, index: NeighbourIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, score 0 to 1, evidence) per row of `docs`; evidence holds the voters' ids, nearest first.

    A text without a word of the vocabulary, null and empty ones too, gets the
    share of the label among such examples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            votes = [model.vote(*_vector(text, model.words)) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v[0] for v in votes], pa.float64()), pa.array([v[1] for v in votes], pa.list_(pa.int64()))],
                names=["id", "score", "evidence"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, score double, evidence array<bigint>")


def without_toxic(docs: DataFrame, index: NeighbourIndex, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of `docs`, with all their columns, that score below `limit`."""
    shared, column = docs.sparkSession.sparkContext.broadcast(index), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            yield batch.filter(pa.array([model.vote(*_vector(t, model.words))[0] < limit for t in batch.column(column).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
