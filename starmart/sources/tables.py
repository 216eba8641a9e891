"""Raw-zone tables: name-bound reads of the five landing tables.

Each table lives under a root location as ``<root>/<name>.<format>`` (a file
or a folder of part files).  Columns bind by name to the declared schema:
extra columns are dropped, a missing declared column fails, and types are
cast to the declared ones.  Scans stay lazy, so Spark prunes columns and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import parse_wall_clock
from starmart.schemas import RAW_SCHEMAS

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


class MissingColumnError(ValueError):
    """A declared column is absent from an input table."""


def bind(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns by name, cast to their declared types."""
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks declared column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        src = df[present[f.name.lower()]]
        cur = df.schema[present[f.name.lower()]].dataType
        cols.append((src if cur == f.dataType else src.cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table under ``root`` and bind it to its declared schema.

    The declared schema is handed to the reader, which resolves Parquet
    columns by name and skips schema inference (a job per table).  CSV is
    read as text and bound by header name.
    """
    schema = RAW_SCHEMAS[name]
    if fmt == "csv":
        # CSV exports bind by header name, with the usual null tokens.
        from starmart.sources.files import read_csv_table

        return read_csv_table(spark, table_path(root, name, fmt), schema)
    df = spark.read.format(fmt).schema(schema).load(table_path(root, name, fmt))
    return bind(df, schema, name)


def read_raw_bundle(spark: SparkSession, root: str, fmt: str = "parquet", calendar_root: str | None = None,
                    timestamp_format: str | None = None) -> dict[str, DataFrame]:
    """The five raw tables as a name-to-table bundle of lazy scans.

    The calendar may lie in a location of its own.  ``timestamp_format`` is the
    pattern of ``order_datetime`` where it isn't ISO text; text in another format
    fails the run.
    """
    bundle = {name: read_table(spark, root, name, fmt) for name in RAW_TABLES if name != "calendar_ref"}
    bundle["calendar_ref"] = read_table(spark, calendar_root or root, "calendar_ref", fmt)
    if timestamp_format:
        wall_clock = parse_wall_clock("order_datetime", timestamp_format).cast("string")
        bundle["receipt_lines"] = bundle["receipt_lines"].withColumn("order_datetime", F.translate(wall_clock, " ", "T"))
    return bundle


def bind_bundle(bundle: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Bind every raw table of a bundle by name; a missing table fails."""
    missing = [n for n in RAW_TABLES if n not in bundle]
    if missing:
        raise KeyError(f"bundle lacks table(s): {', '.join(missing)}")
    return {n: bind(bundle[n], RAW_SCHEMAS[n], n) for n in RAW_TABLES}


def typed_lines(lines: DataFrame) -> DataFrame:
    """Sale lines with ``order_datetime`` typed once as a zone-less timestamp."""
    return lines.withColumn("order_datetime", F.col("order_datetime").cast("timestamp_ntz"))
