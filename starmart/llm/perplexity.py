"""Text quality as perplexity under an n-gram model of trusted texts.

The model predicts a character from the three before it, with interpolated modified
Kneser-Ney smoothing.  Characters are UTF-16 units, as they come: four of them fit in
one long, so every script is modelled in full and the model grows with the corpus.

N-grams are not shuffled text by text.  Texts are dealt to blocks, and each distinct
n-gram of a block is looked up in the sharded counts once.  The answers go back to the
block, where its texts are scored.  Texts travel compressed, as they make up most of what
is shuffled.

A text is kept if its perplexity is at most a quantile of the trusted texts of its
language.  The texts that set this limit are held out of the training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.stored import stored

ORDER = 4
BITS = 16  # of one character
QUANTILE = 0.995
HELD_OUT = 5  # one in so many trusted texts sets the limits instead of training the model
PRIOR_CHARACTERS = 20  # average ones added to each text, so that a few rare ones don't decide a short text
BLOCK = 1 << 24  # characters of text that look up the model together
PORTION = 1 << 22  # characters whose n-grams a task holds at once, or those of one text
NONE = np.zeros(0, np.int64)


def ngrams(text: str | None) -> np.ndarray:
    """The n-gram that ends at each character, as one long; line feeds stand before the text."""
    units = np.frombuffer(("\n" * (ORDER - 1) + (text or "")).encode("utf-16-le", "surrogatepass"), "<u2").astype(np.uint64)
    size = len(units) - ORDER + 1
    out = np.zeros(size, np.uint64)
    for k in range(ORDER):
        out = out << np.uint64(BITS) | units[k:k + size]
    return out.view(np.int64)


def _last(gram: str, order: int) -> Column:
    """The last `order` characters of an n-gram that may be longer."""
    return F.col(gram) if order == ORDER else F.col(gram).bitwiseAND(F.lit((1 << BITS * order) - 1))


def _context(gram: str) -> Column:
    return F.shiftrightunsigned(gram, BITS)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the column `text`."""
    for batch in batches:
        packed = [pa.compress(text, codec="zstd", asbytes=True) for text in batch["text"].to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(packed, pa.binary()))


def _portions(texts: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """How many n-grams each text has, and all of these n-grams, for some texts at a time."""
    grams, held = [], 0
    for text, size in zip(texts["text"].to_pylist(), texts["size"].to_pylist()):
        grams.append(ngrams(pa.decompress(text, size, codec="zstd", asbytes=True).decode()))
        held += len(grams[-1])
        if held >= PORTION:
            yield np.array([len(g) for g in grams]), np.concatenate(grams)
            grams, held = [], 0
    yield np.array([len(g) for g in grams], np.int64), np.concatenate([NONE, *grams])


def _seen(texts: DataFrame, trained: DataFrame) -> DataFrame:
    """(block, gram, n): every n-gram of a block once, and how often its texts for training hold it."""
    def gather(key: tuple, texts: pa.Table, trained: pa.Table) -> pa.Table:
        ids = set(trained["id"].to_pylist())
        taught, counts, done = np.array([i in ids for i in texts["id"].to_pylist()], bool), [], 0
        for sizes, grams in _portions(texts):
            place, every = pd.factorize(grams)
            n = np.bincount(place[np.repeat(taught[done:done + len(sizes)], sizes)], minlength=len(every))
            counts.append(pd.Series(n, every))
            done += len(sizes)
        n = pd.concat(counts).groupby(level=0).sum()
        return pa.table({"block": pa.array(np.full(len(n), key[0].as_py()), pa.int64()), "gram": n.index.to_numpy(), "n": n.to_numpy()})

    return texts.select("block", "id", "text", "size").groupBy("block").cogroup(trained.groupBy("block")).applyInArrow(
        gather, "block long, gram long, n long")


def _shares(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(gram, own): discounted shares of an order's n-grams; (context, left): what each context leaves to the lower order."""
    seen = counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
    y = seen[0] / max(1, seen[0] + 2 * seen[1])
    levels = [min(k, max(0.0, k - (k + 1) * y * seen[k] / seen[k - 1])) if seen[k - 1] else 0.5 * k for k in (1, 2, 3)]
    discount = F.when(F.col("n") == 1, levels[0]).when(F.col("n") == 2, levels[1]).otherwise(levels[2])
    taken = counts.select("gram", "n", _context("gram").alias("context"), discount.alias("taken"))
    contexts = taken.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("left"))
    own = taken.join(contexts, "context").select("gram", ((F.col("n") - F.col("taken")) / F.col("total")).alias("own"))
    return own, contexts.select("context", "left")


def chances(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(gram, chance) for each distinct n-gram of `wanted`, by a model of the counted ones (gram, n).

    Orders below the highest count the different characters before an n-gram.
    Characters never seen share the chance of one more character.
    """
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        levels.append(stored(levels[-1].groupBy(_last("gram", order).alias("gram")).agg(F.count("*").alias("n")), "ngrams"))
    lower = None
    for order, level in enumerate(reversed(levels), 1):
        own, left = _shares(level)
        asked = wanted.select(_last("gram", order).alias("gram")).distinct()
        found = asked.join(own, "gram", "left").withColumn("context", _context("gram")).join(left, "context", "left")
        if lower is None:
            found = found.withColumn("lower", F.lit(1 / (1 + level.count())))
        else:
            found = found.withColumn("rest", _last("gram", order - 1)).join(
                lower.select(F.col("gram").alias("rest"), F.col("chance").alias("lower")), "rest")
        chance = F.coalesce("own", F.lit(0.0)) + F.coalesce("left", F.lit(1.0)) * F.col("lower")
        lower = stored(found.select("gram", chance.alias("chance")), "chances")
    return lower


def perplexities(docs: DataFrame, trained_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row (id, lang, perplexity) per row of `docs`, by a model of the texts whose ids are in `trained_ids` (id).

    Null and empty texts get the average of the texts trained on.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    blocks = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK
    block = lambda key: F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")
    whole = F.coalesce("text", F.lit("")).cast("binary")
    texts = texts.select(block(F.coalesce("id", F.xxhash64("text"))), "id", "lang", whole.alias("text"), F.octet_length(whole).alias("size"))
    texts = texts.mapInArrow(_packed, texts.schema)
    seen = stored(_seen(texts, trained_ids.select("id", block(F.col("id")))), "ngrams")
    counts = stored(seen.where("n > 0").groupBy("gram").agg(F.sum("n").alias("n")), "ngrams")
    surprise = chances(counts, seen).select("gram", (-F.log("chance")).alias("surprise"))
    average = counts.join(surprise, "gram").agg(F.sum(F.col("n") * F.col("surprise")) / F.sum("n")).first()[0] or 0.0

    def score(texts: pa.Table, model: pa.Table) -> pa.Table:
        known, surprise, sizes, totals = pd.Index(model["gram"].to_numpy()), model["surprise"].to_numpy(), [], []
        for some, grams in _portions(texts):
            totals.append(np.bincount(np.repeat(np.arange(len(some)), some), surprise[known.get_indexer(grams)], minlength=len(some)))
            sizes.append(some)
        mean = (np.concatenate(totals) + PRIOR_CHARACTERS * average) / (np.concatenate(sizes) + PRIOR_CHARACTERS)
        return pa.table({"id": texts["id"], "lang": texts["lang"], "perplexity": pa.array(np.exp(mean), pa.float64())})

    answers = seen.select("block", "gram").join(surprise, "gram")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, "id long, lang string, perplexity double")


def judged(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
           quantile: float = QUANTILE) -> DataFrame:
    """One row (id, lang, perplexity, limit, kept) per row of `docs`, by a model of the texts whose ids are trusted.

    The limit is the quantile of the held-out trusted texts in the same language,
    null counting as one; a language without any takes that of all.  Without any
    held-out text, everything is kept.
    """
    ids = trusted_ids.select(F.col(id_col).cast("long").alias("id")).where("id is not null").distinct()
    held_out = F.crc32(F.col("id").cast("string")) % HELD_OUT == 0
    scored = stored(perplexities(docs, ids.where(~held_out), id_col, text_col, lang_col), "perplexities")
    trusted = scored.join(ids.where(held_out), "id", "left_semi")
    cut = lambda rows: rows.agg(F.percentile_approx("perplexity", quantile, 10_000).alias("limit"))
    overall = cut(trusted).first()["limit"]
    own = cut(trusted.groupBy("lang")).withColumnRenamed("lang", "own_lang")
    limit = F.coalesce("limit", F.lit(overall).cast("double"))
    return scored.join(own, F.col("lang").eqNullSafe(F.col("own_lang")), "left").select(
        "id", "lang", "perplexity", limit.alias("limit"), F.coalesce(F.col("perplexity") <= limit, F.lit(True)).alias("kept"))
