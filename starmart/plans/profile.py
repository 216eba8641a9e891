"""What arrived in a zone: rows, nulls and value range of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.tables import typed_lines


def _text(value: Column, kind: T.DataType) -> Column:
    """A value as text: timestamps without zone letters, instants in UTC."""
    if isinstance(kind, T.TimestampType):
        value = F.to_utc_timestamp(value, F.current_timezone())
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss")
    return value.cast("string")


def column_profile(name: str, table: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, and the smallest and largest value in its own type, as text."""
    stats = [F.count("*").alias("row_count")]
    for i, c in enumerate(table.columns):
        stats += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"low{i}"), F.max(c).alias(f"high{i}")]
    rows = F.array(*(F.struct(
        F.lit(f.name).alias("column_name"), (F.col("row_count") - F.col(f"n{i}")).alias("null_count"),
        _text(F.col(f"low{i}"), f.dataType).alias("min_value"), _text(F.col(f"high{i}"), f.dataType).alias("max_value"))
        for i, f in enumerate(table.schema.fields)))
    return table.agg(*stats).select("row_count", F.inline(rows)).select(
        F.lit(name).alias("table_name"), "column_name", "row_count", "null_count", "min_value", "max_value")


def bundle_profile(bundle: dict[str, DataFrame]) -> DataFrame:
    """The column profiles of all raw tables of a bundle."""
    typed = bundle | {"receipt_lines": typed_lines(bundle["receipt_lines"])}
    return reduce(DataFrame.unionByName, [column_profile(name, table) for name, table in typed.items()])
