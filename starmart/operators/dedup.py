"""First row per key and priority unions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import small_side, written


def priority_union(tables: list[DataFrame], priority_col: str = "__sm_priority") -> DataFrame:
    """Union by name, tagging each input with its list position (0 wins)."""
    out = None
    for i, t in enumerate(tables):
        tagged = t.withColumn(priority_col, F.lit(i))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("priority_union needs at least one table")
    return out


def first_per_key(df: DataFrame, keys: list[str], order_by: list[Column | str]) -> DataFrame:
    """Keep the first row per key in the order ``order_by``.

    Implemented as ``min_by`` over a struct of the ordering columns, so the
    aggregation is partial (map-side) and a hot key never gathers its rows in
    one task, unlike a ``row_number`` window.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[c.alias(f"__sm_o{i}") for i, c in enumerate(order_cols)])
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in payload]), ordering).alias("__sm_row"))
    return picked.select(*keys, *[F.col("__sm_row")[c].alias(c) for c in payload]).select(*df.columns)


# Bits of a source position that hold the line number; the file's number is above them.
LINE_BITS = 40


def numbered_files(lines: DataFrame) -> DataFrame:
    """The export files in string order with their numbers: one row per file, however many lines it has."""
    names = lines.select("src_file").distinct()
    files = written(names.withColumn("file_number", F.row_number().over(Window.orderBy("src_file")).cast("bigint")), "files")
    return small_side(files, files.count())


def with_position(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``position``, one number that orders lines by file and line.

    Its minimum takes a hash aggregate, where a minimum of texts sorts all lines.
    """
    return lines.join(files, "src_file").withColumn(
        "position", F.shiftleft("file_number", LINE_BITS) + F.col("src_line")).drop("file_number")


def from_position(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Replace ``position`` by ``src_file`` and ``src_line``."""
    line = F.col("position").bitwiseAND((1 << LINE_BITS) - 1)
    return (rows.withColumns({"file_number": F.shiftright("position", LINE_BITS), "src_line": line})
            .join(files, "file_number").drop("file_number", "position"))
