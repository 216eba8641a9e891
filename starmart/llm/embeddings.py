"""Near-duplicate vectors by product quantisation, with no link lost.

Each label's vectors are dealt to coarse inverted lists by their nearest centre.
What is left after the centre is stored as one code per subspace.  A vector probes
every list that could hold a partner, which the triangle inequality decides, so
the probes always suffice.  In a list, distances come from lookup tables between
the exact query and the codes, and pairs that the codes' own error can't rule out
are checked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.graph import connected_components, smallest_labels
from starmart.llm.stored import stored
from starmart.llm.tiles import tiled

MAX_SAMPLE = 16_384  # vectors that centres and codes are fitted on
MAX_LISTS = 4096  # a quarter of the root of the largest label's number of vectors, up to this
SUBSPACES = 8
CODES = 64
TILE = 8192  # rows of one list that meet in a task
QUERIES = 256  # rows compared with a tile at a time
SLACK = 1e-6  # for rounding, in distances between unit vectors


def _centres(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of at most `k` clusters, from evenly spread first guesses."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)]
    for _ in range(rounds):
        home = _squares(points, centres).argmin(axis=1)
        sizes = np.bincount(home, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, home, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


@dataclass
class Quantiser:
    """Centres of the lists, and per subspace the code words for what is left after the centre."""

    centres: np.ndarray
    codes: list[np.ndarray]

    @classmethod
    def fit(cls, unit: np.ndarray, lists: int) -> "Quantiser":
        centres = _centres(unit, lists)
        rest = unit - centres[_squares(unit, centres).argmin(axis=1)]
        return cls(centres, [_centres(part, CODES) for part in np.array_split(rest, min(SUBSPACES, unit.shape[1]), axis=1)])

    def split(self, rest: np.ndarray) -> list[np.ndarray]:
        return np.array_split(rest, len(self.codes), axis=1)

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One code per row and subspace, and each row's distance to what its codes stand for."""
        squares = [_squares(part, words) for part, words in zip(self.split(rest), self.codes)]
        return np.stack([s.argmin(axis=1) for s in squares], axis=1), np.sqrt(sum(s.min(axis=1) for s in squares))

    def probes(self, unit: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's own list, and (row, list) for the later lists that may hold points within `radius`.

        A point x of list c is no farther from c than from the row's own centre h.
        The difference of both squared distances changes by at most 2 |c - h| per
        unit of distance, so it is at most 2 radius |c - h| for the row.
        """
        squares = _squares(unit, self.centres)
        home = squares.argmin(axis=1)
        apart = np.sqrt(_squares(self.centres, self.centres))[home]
        near = squares - squares[np.arange(len(unit)), home][:, None] <= 2 * radius * apart + SLACK
        return home, *np.nonzero(near & (np.arange(len(self.centres)) > home[:, None]))

    def candidates(self, queries: np.ndarray, centre: np.ndarray, codes: np.ndarray, error: np.ndarray, radius: float) -> np.ndarray:
        """Which (query, coded row) pairs may lie within `radius`, by sums of looked-up squares."""
        squares = np.zeros((len(queries), len(codes)))
        for k, (part, words) in enumerate(zip(self.split(queries - centre), self.codes)):
            squares += _squares(part, words)[:, codes[:, k]]
        return np.sqrt(squares) <= radius + error + SLACK


def _usable(vector: str) -> F.Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", cosine: float = 0.98) -> DataFrame:
    """One row (id, n_links, component_id) per row of `vectors`.

    Two rows are linked if their labels are equal and not null, their vectors are
    as long, and the cosine is at least `cosine`.  Vectors that are null, empty,
    zero or hold null or non-finite numbers link with nothing.  `n_links` counts
    the linked rows, and the component id is the smallest id reachable over links.
    Equal vectors of a label are compared once and counted as often as they occur.
    """
    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast(kind).alias("vector"))
    alone = F.lit(None).cast(kind)
    rows = rows.withColumn("vector", F.when(_usable("vector") & F.col("label").isNotNull(), F.col("vector")).otherwise(alone))
    distinct = stored(rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    found = stored(_links(distinct, cosine), "links")
    component = connected_components(found.select("id", "other"), "id", "other")
    classes = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(component.withColumnRenamed("node", "id"), "id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return rows.join(classes, ["label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _links(distinct: DataFrame, cosine: float) -> DataFrame:
    """Rows (id, links, other): how many rows the id is linked with in a tile, and one id that it reaches there."""
    radius = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(MAX_SAMPLE).collect()
    by_size: dict[int, list] = {}
    for (vector,) in sample:
        by_size.setdefault(len(vector), []).append(vector)
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    lists = min(MAX_LISTS, 1 + int(largest ** 0.5 / 4))
    quantisers = {size: Quantiser.fit(_unit(np.array(held)), lists) for size, held in by_size.items()}

    def quantiser(size: int) -> Quantiser:
        """Sizes that the sample lacks get one list with its centre and codes at zero."""
        if size not in quantisers:
            quantisers[size] = Quantiser.fit(np.zeros((1, size)), 1)
        return quantisers[size]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["vector"])
            for size in pc.unique(sizes).to_pylist():
                held = batch.filter(pc.equal(sizes, size))
                home, row, probed = quantiser(size).probes(_unit(_matrix(held["vector"], size)), radius)
                dealt = held.take(pa.array(np.append(np.arange(len(home)), row)))
                yield pa.RecordBatch.from_arrays(
                    [*dealt.columns, pa.array(np.full(len(dealt), size), pa.int32()), pa.array(np.append(home, probed), pa.int32()),
                     pa.array(np.arange(len(dealt)) >= len(home))],
                    names=[*batch.schema.names, "size", "list", "probing"])

    kinds = dict(distinct.dtypes)
    keys = ["label", "size", "list"]
    dealt = tiled(distinct.select("id", "label", "copies", "vector").mapInArrow(
        deal, f"id long, label {kinds['label']}, copies long, vector {kinds['vector']}, size int, list int, probing boolean"), keys, "id", TILE // 2)

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        size, cell, low, high = (k.as_py() for k in key[1:])
        ids, copies, part = (table.column(c).to_numpy() for c in ("id", "copies", "part"))
        probing = table.column("probing").to_numpy(zero_copy_only=False)
        vectors = _matrix(table.column("vector"), size)
        links, a, b = np.zeros(len(ids), np.int64), [], []
        coder, unit = quantiser(size), _unit(vectors)
        member = np.flatnonzero(~probing)
        codes, error = coder.encode(unit[member] - coder.centres[cell])
        for start in range(0, len(ids), QUERIES):
            query = np.arange(start, min(start + QUERIES, len(ids)))
            once = probing[query][:, None] | (query[:, None] < member)  # two members meet twice, so one order counts
            apart = (part[query][:, None] != part[member]) if low != high else np.True_
            likely = once & apart & coder.candidates(unit[query], coder.centres[cell], codes, error, radius)
            for i, j in zip(*(np.array_split(x, -(-len(x) // 65_536) or 1) for x in np.nonzero(likely))):
                x, y = vectors[query[i]], vectors[member[j]]
                close = (x * y).sum(1) / (np.sqrt((x * x).sum(1)) * np.sqrt((y * y).sum(1))) >= cosine
                i, j = query[i[close]], member[j[close]]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                label = smallest_labels(i, j, len(ids))
                linked = np.flatnonzero(label != np.arange(len(ids)))
                a.append(linked)
                b.append(label[linked])
        label = smallest_labels(np.concatenate([*a, []]).astype(int), np.concatenate([*b, []]).astype(int), len(ids))
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "links": links[linked], "other": ids[label[linked]]})

    return dealt.groupBy(*keys, "tile_a", "tile_b").applyInArrow(compare, "id long, links long, other long")


def _matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    parts = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    return np.concatenate([part.flatten().to_numpy().astype(np.float64) for part in parts]).reshape(-1, size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(largest > 0, largest, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)
