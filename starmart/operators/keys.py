"""Dense surrogate keys in source order, and size-checked broadcasts.

An unpartitioned ``row_number()`` would sort a whole table in one task.  Here
rows are numbered per bucket, for instance a source file and a block of its
lines, and the buckets before it give each its first number.  Buckets and order
are pure functions of the data, so a retried task, a lost executor or a second
action gives the same keys, and nothing has to be stored in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import fresh_workspace

# Lines per bucket of a positional key.  One task sorts a bucket, spilling if it
# must, so this bounds its rows (times the copies of a reloaded file).
LINE_BLOCK = 100_000

# Codes that every task may hold when lines are counted by code: about 100 MB.
ODD_CODES = 2_000_000

# The block of a file's lines that a row belongs to, as one number.
BLOCK = "__sm_block"


def bucketed_key(df: DataFrame, buckets: list[Column], order_by: list[Column | str],
                 key_name: str, key_type: str = "bigint", row_column: str | None = None) -> DataFrame:
    """Add ``key_name`` = 1..N in the order ``order_by``, placed first.

    ``buckets`` must be monotone in the ordering: every row of an earlier
    bucket (ascending, nulls first) comes before every row of a later one.
    ``order_by`` must order rows totally except for identical rows.

    Only one row per value of the first bucket column meets in one task.  Where
    ``row_column`` already numbers the rows of each bucket, they stay where they are.
    """
    tagged = df.withColumn("__sm_bucket", F.struct(*[b.alias(f"b{i}") for i, b in enumerate(buckets)]))
    counts = tagged.groupBy("__sm_bucket").agg(F.count("*").alias("__sm_n")).withColumn(
        "__sm_outer", F.struct("__sm_bucket.b0"))
    outer = counts.groupBy("__sm_outer").agg(F.sum("__sm_n").alias("__sm_rows"))
    outer = outer.select("__sm_outer", (F.sum("__sm_rows").over(Window.orderBy("__sm_outer")) - F.col("__sm_rows")).alias("__sm_start"))
    inner = F.sum("__sm_n").over(Window.partitionBy("__sm_outer").orderBy("__sm_bucket")) - F.col("__sm_n")
    first = counts.withColumn("__sm_inner", inner).join(outer, "__sm_outer").select(
        "__sm_bucket", (F.col("__sm_start") + F.col("__sm_inner")).alias("__sm_first"))
    if row_column:
        first, within = F.broadcast(first), F.col(row_column)
    else:
        within = F.row_number().over(Window.partitionBy("__sm_bucket").orderBy(*order_by))
    key = (F.col("__sm_first") + within).cast(key_type).alias(key_name)
    return tagged.join(first, "__sm_bucket").select(key, *[c for c in df.columns if c != key_name])


def positional_key(df: DataFrame, key_name: str, ties: list[Column | str] | None = None,
                   file_col: str = "src_file", line_col: str = "src_line",
                   key_type: str = "bigint", block: int = LINE_BLOCK, row_column: str | None = None) -> DataFrame:
    """Dense key in source order: file (string order), then line, then ``ties``."""
    return bucketed_key(df, [F.col(file_col), F.floor(F.col(line_col) / F.lit(block))],
                        [line_col, *(ties or [])], key_name, key_type, row_column)


def with_block(lines: DataFrame) -> DataFrame:
    """Add ``BLOCK``, never null; two blocks may share a number."""
    return lines.withColumn(BLOCK, F.xxhash64("src_file", F.floor(F.col("src_line") / F.lit(LINE_BLOCK))))


def numbered_in_blocks(lines: DataFrame, ties: list[str], row_column: str) -> DataFrame:
    """Number the lines of each block for ``positional_key``; lines dealt by ``BLOCK`` are not shuffled again."""
    tagged = lines if BLOCK in lines.columns else with_block(lines)
    block = Window.partitionBy(BLOCK, "src_file", F.floor(F.col("src_line") / F.lit(LINE_BLOCK)))
    return tagged.withColumn(row_column, F.row_number().over(block.orderBy("src_line", *ties))).drop(BLOCK)


def found_by_block(lines: DataFrame, key: str, side: DataFrame, code: str) -> DataFrame:
    """The rows of a large table that each block of lines refers to, once per block.

    Lines then meet them within their block.  So only ids travel to the large table,
    and lines that share one id (the walk-in customer has a tenth of all) stay spread.
    """
    ids = lines.select(F.col(BLOCK).alias("__sm_at"), F.col(key).alias("__sm_id")).distinct()
    return ids.join(side, F.col("__sm_id").eqNullSafe(side[code])).drop("__sm_id")


def counted_by_code(rows: DataFrame, lines: DataFrame, key: str, side: DataFrame, code: str, most: int = ODD_CODES) -> DataFrame | None:
    """``rows`` as often as ``side`` holds their ``key``, without moving them; None if that takes too many codes.

    ``lines`` hold every key of ``rows``.  Most codes are held exactly once, so only the
    others are sent to the tasks: those held never (their rows drop) or several times.
    """
    held = side.groupBy(F.col(code).alias("__sm_held")).agg(F.count("*").alias("__sm_times"))
    asked = lines.select(F.col(key).alias("__sm_id")).distinct()
    found = asked.join(held, F.col("__sm_id").eqNullSafe(F.col("__sm_held")), "left")
    odd = written(found.select("__sm_id", F.coalesce("__sm_times", F.lit(0)).cast("int").alias("__sm_times")).where("__sm_times <> 1"), "odd-codes")
    codes, times = odd.agg(F.count("*"), F.max("__sm_times")).first()
    if codes > most:
        return None
    out = rows.join(F.broadcast(odd), rows[key].eqNullSafe(odd["__sm_id"]), "left").where("__sm_times is null or __sm_times > 0")
    if times:
        out = out.withColumn("__sm_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("__sm_times", F.lit(1))))).drop("__sm_copy")
    return out.drop("__sm_id", "__sm_times")


def missing_codes(lines: DataFrame, key: str, codes: DataFrame, most: int = ODD_CODES) -> DataFrame:
    """The values of ``key`` in ``lines`` that the one column of ``codes`` lacks, as ``__sm_missing``.

    They are few as a rule and then sent to the tasks, so that lines stay where they are.
    """
    asked = lines.select(F.col(key).alias("__sm_missing")).distinct()
    missing = written(asked.join(codes, F.col("__sm_missing") == codes[codes.columns[0]], "left_anti"), "missing-codes")
    return F.broadcast(missing) if missing.count() <= most else missing


def written(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the session's checkpoint folder and read it back.

    Later plans scan the written files (column pruning, no recomputation) and
    a lost executor costs a re-read, not a re-run of the lineage.
    """
    path = fresh_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_row_limit(df: DataFrame, row_bytes: int = 64) -> int:
    """Largest row count worth broadcasting, from the session's broadcast threshold."""
    raw = str(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    limit = None
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[: -len(suffix)].strip().lstrip("-").isdigit():
            limit = int(raw[: -len(suffix)]) * units[suffix]
            break
    if limit is None:
        limit = int(raw) if raw.lstrip("-").isdigit() else 10 << 20
    if limit <= 0:
        return 0
    return max(1, limit // max(1, row_bytes))


def small_side(dim: DataFrame, rows: int | None, row_bytes: int = 64) -> DataFrame:
    """Hint a broadcast only when the side's exact row count is known and small.

    Beyond the limit (or when the size is unknown) the plain side is returned
    and Spark plans a shuffled join, whose skewed partitions AQE splits.
    """
    if rows is not None and rows <= broadcast_row_limit(dim, row_bytes):
        return F.broadcast(dim)
    return dim
