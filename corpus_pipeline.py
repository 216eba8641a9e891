"""Turn raw documents into packed training sequences, one stored stage after another.

``run(spark, folder)`` reads `documents`, `labels` and `benchmark` from the folder.
Each stage takes (spark, docs, folder) and works on what its predecessor kept.  All
but the last return the columns of `documents`.  Documents without a doc_id pass
every filter, and rows that repeat an id with the same text count as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, packing, repeats, simhash, toxicity
from starmart.llm.stored import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that labelled examples score as toxic (0.5 or more)."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.fit(docs, labels, label_col="toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose fingerprints differ in at most two bits."""
    copies = simhash.near_duplicates(docs, shingle=3, max_bits=2).where("id != component_id").select(F.col("id").alias("doc_id")).distinct()
    row = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns, row.alias("_row")).dropDuplicates(["doc_id", "_row"]).drop("_row")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that appeared before; a document of which nothing is left is dropped."""
    rest = [c for c in docs.columns if c != "text"]
    left = repeats.remove_repeats(docs.withColumn("_missing", F.col("text").isNull()), length=100, whole_characters=True, carry=[*rest, "_missing"])
    text = F.when(~F.col("row._missing"), F.col("kept").cast("string"))
    length = F.when(F.size("removed") > 0, F.char_length(text).cast("long")).otherwise(F.col("row.n_chars"))
    changed = {"text": text, "n_chars": length}
    return left.where((F.size("removed") == 0) | (F.octet_length("kept") > 0)).select(
        *(changed.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter one."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0").select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the pieces of every tokenised document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, length=2048, keep_ids=False).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
