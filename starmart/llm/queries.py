"""The jobs of this package over a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bestfit, decontamination, embeddings, packing, perplexity, repeats, search, simhash, toxicity, wordpieces


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint (hex) and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), shingle=3, max_bits=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, scored by labelled examples; a fifth of the ids is held out of the fit."""
    docs, held_out = _table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, root, "labels").where(~held_out)
    scores = toxicity.score(docs, toxicity.fit(docs, labels, label_col="toxic"))
    return scores.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every tokenised document lies in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), keep_ids=False).withColumnRenamed("id", "doc_id")


def whole_document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every document lies in as few sequences of 2048 tokens as can be found; only longer ones are cut."""
    placed = bestfit.pack_whole_documents(_table(spark, root, "documents"), keep_ids=False)
    return placed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def benchmark_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that share most with every benchmark item, for finding what to read or leave out."""
    best = search.ranked(_table(spark, root, "documents"), _table(spark, root, "benchmark"), top=50)
    return best.withColumnRenamed("id", "doc_id")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = decontamination.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of every document repeat a passage of 100 bytes that starts earlier, and a digest of the rest."""
    found = repeats.remove_repeats(_table(spark, root, "documents"), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return found.select(F.col("id").alias("doc_id"), (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's number of near-duplicates of its label, its group, and whether it is the one to keep."""
    found = embeddings.near_duplicates(_table(spark, root, "embeddings"), cosine=0.98)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's perplexity under a model of the texts labelled good, and whether it is kept."""
    trusted = _table(spark, root, "labels").where("quality = 1")
    return perplexity.judged(_table(spark, root, "documents"), trusted).withColumnRenamed("id", "doc_id")


def word_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's length in words and in greedy word pieces."""
    return wordpieces.token_counts(_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")
