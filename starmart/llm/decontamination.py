"""Find benchmark passages in training texts by winnowed word fingerprints.

Every text is cut into words.  From each run of ten consecutive words the smallest
hash of five words is kept, so a passage of at least ten words that two texts share
leaves the same fingerprint in both.  Documents meet benchmark items on these
fingerprints only.  A match is then extended to the windows around it, which must
agree in both of their halves.

All of it is built-in DataFrame functions, and the documents' texts are neither
shuffled nor read twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 5  # words of a hash
WINDOW = 2 * GRAM  # words of the shortest passage that is always found
SPAN = WINDOW - GRAM + 1  # hashes in a window
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # words are runs of a-z, 0-9 and characters beyond ASCII
BROADCAST_ROWS = 2_000_000  # benchmark fingerprints and windows of up to about 100 MB go to every task


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then(value)` with the value worked out once, however often `then` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for a null text."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def _starts(held: Column, size: int) -> Column:
    """Positions 0.. at which runs of `size` elements start; none if there are fewer."""
    return F.when(F.size(held) >= size, F.sequence(F.lit(0), F.size(held) - size)).otherwise(F.array().cast("array<int>"))


def _grams(held: Column) -> Column:
    return F.transform(_starts(held, GRAM), lambda i: F.xxhash64(*(F.get(held, i + k) for k in range(GRAM))))


def _winnowed(grams: Column) -> Column:
    """Runs of at most SPAN windows that share their smallest hash: (hash, at, near).

    `at` is the first window's start, and `near` holds the hashes from there on
    that the windows of the run need.
    """
    def runs(least: Column) -> Column:
        first = F.filter(_starts(grams, SPAN), lambda s: (s % SPAN == 0) | (F.get(least, s) != F.get(least, s - 1)))
        return F.transform(first, lambda s: F.struct(
            F.get(least, s).alias("hash"), s.alias("at"), F.slice(grams, s + 1, SPAN + GRAM).alias("near")))

    return _let(F.transform(_starts(grams, SPAN), lambda s: F.array_min(F.slice(grams, s + 1, SPAN))), runs)


def _windows(near: Column) -> Column:
    """(k, left, right) for each window k of a run: the hashes of its two halves."""
    return F.transform(F.slice(_starts(near, SPAN), 1, SPAN), lambda k: F.struct(
        k.alias("k"), F.get(near, k).alias("left"), F.get(near, k + GRAM).alias("right")))


def _small(df: DataFrame) -> DataFrame:
    """Send a table to every task if it has at most BROADCAST_ROWS rows; otherwise let its joins shuffle."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row (id, n_words, n_hit, items) per row of `docs`.

    A document word is hit if it lies in an occurrence of ten consecutive words
    of an item, or of a whole item that is shorter.  `items` lists the ids of the
    items behind the hits as ascending strings.  Null and empty texts have no
    words and are never hit; items without words or without an id are ignored.
    Repeated rows stay repeated.
    """
    source = items.where(F.col(item_id_col).isNotNull()).select(
        F.col(item_id_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("words"))
    runs = source.select("item", F.explode(_let(F.col("words"), lambda w: _let(_grams(w), _winnowed))).alias("run"))
    known = _small(runs.select("run.hash").distinct())
    passages = _small(runs.select("item", F.inline(_windows(F.col("run.near"))))
                      .groupBy("left", "right").agg(F.collect_set("item").alias("items")))

    text = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    found = text.select("id", "version", _let(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _let(_grams(w), _winnowed).alias("runs"))).alias("doc"))
    hits = (found.select("id", "version", "doc.n_words", F.posexplode_outer("doc.runs").alias("run_no", "run"))
            .select("id", "version", "n_words", "run_no", "run.*")
            .join(known.withColumn("known", F.lit(True)), "hash", "left")
            .where("known or run_no is null or run_no = 0")
            .select("id", "version", "n_words", F.coalesce("run_no", F.lit(0)).alias("run_no"), "at",
                    F.inline_outer(F.when(F.col("known"), _windows(F.col("near")))))
            .join(passages, ["left", "right"], "left")
            .select("id", "version", "n_words", ((F.col("run_no") == 0) & (F.coalesce("k", F.lit(0)) == 0)).alias("once"),
                    F.when(F.col("items").isNotNull(), F.struct((F.col("at") + F.col("k")).alias("at"), F.lit(WINDOW).alias("size"))).alias("hit"),
                    "items"))
    short = source.where(F.size("words").between(1, WINDOW - 1))
    for size in sorted(r[0] for r in short.select(F.size("words")).distinct().collect()):
        whole = _small(short.where(F.size("words") == size).groupBy("words").agg(F.collect_set("item").alias("items")))
        places = _let(words(F.col("text")), lambda w: F.transform(_starts(w, size), lambda i: F.struct(
            i.alias("at"), F.slice(w, i + 1, size).alias("words"))))
        hits = hits.unionByName(text.select("id", "version", F.inline(places)).join(whole, "words").select(
            "id", "version", F.lit(None).cast("long").alias("n_words"), F.lit(False).alias("once"),
            F.struct("at", F.lit(size).alias("size")).alias("hit"), "items"))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["size"] - 1))))
    return (hits.groupBy("id", "version")
            .agg(F.max("n_words").alias("n_words"), F.count_if("once").alias("copies"),
                 F.collect_set("hit").alias("hits"), F.collect_set("items").alias("items"))
            .select("id", "n_words", F.size(covered).cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
                    F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .drop("copy"))
