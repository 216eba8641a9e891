"""Token counts of greedy longest-match word pieces, in time linear in the text.

The vocabulary is a trie whose nodes have failure links.  When no edge fits the
next character, the automaton follows the failure link: it leads to the node for
what remains once the longest pieces have been split off the front, and the number
of those pieces was worked out when the trie was built.  So a word's length in
tokens comes from one pass over its characters, and no piece is ever built.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "piece_bpe_32k.model"
START = "▁"  # begins the pieces that start a word
REMEMBERED = 1_000_000  # words whose counts a worker keeps


class PieceCounts(dict):
    """Number of pieces of each word, worked out on first use; a word that can't be split counts as one.

    `pieces` are strings; those that start a word begin with START.
    """

    def __init__(self, pieces: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}]
        whole = {0}
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.edges[node]:
                    self.edges[node][c] = len(self.edges)
                    self.edges.append({})
                node = self.edges[node][c]
            whole.add(node)
        self.link, self.popped = [-1] * len(self.edges), [0] * len(self.edges)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for c, node in self.edges[parent].items():
                waiting.append(node)
                if node in whole:
                    self.link[node], self.popped[node] = 0, 1
                else:
                    at, count = self.link[parent], self.popped[parent]
                    while at >= 0 and c not in self.edges[at]:
                        at, count = self.link[at], count + self.popped[at]
                    if at >= 0:
                        self.link[node], self.popped[node] = self.edges[at][c], count

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self[word] = self.count(START + word)
        return count

    def count(self, marked: str) -> int:
        edges, link, popped, node, count = self.edges, self.link, self.popped, 0, 0
        for c in marked:
            while (following := edges[node].get(c)) is None:
                if link[node] < 0:
                    return 1
                count += popped[node]
                node = link[node]
            node = following
        while node:
            if link[node] < 0:
                return 1
            count += popped[node]
            node = link[node]
        return count


def vocabulary(folder: str) -> list[str]:
    """The pieces of the vocabulary file, without control and single-byte tokens."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder, VOCABULARY))
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """One row (id, n_words, n_tokens) per row of `docs`; words end at white space.

    Null and empty texts have no words.  A word with a character that no piece
    covers is one token.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(vocabulary(folder))
        for batch in batches:
            words = [(text or "").split() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, words), pa.int64()), pa.array([sum(map(counts.__getitem__, w)) for w in words], pa.int64())],
                names=["id", "n_words", "n_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, n_words long, n_tokens long")
