"""CSV and Parquet readers and writers for the raw, staging and curated zones.

CSV is read as text and bound by header name: every field arrives as a
string, configured null tokens become null, and each declared column is cast
to its type (ANSI casts reject bad text).  Keys keep their leading zeros and
extra columns are ignored; a missing declared column fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.tables import MissingColumnError

# Text values read as null: the empty field and the usual spreadsheet and
# dataframe null spellings (case-sensitive, whole field).
DEFAULT_NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# The layout of timestamps in curated CSV files.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _csv_reader(spark: SparkSession, multi_line: bool):
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST").option("multiLine", multi_line)
            .option("encoding", "UTF-8"))


def _first_lines(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files of a CSV folder by their header line."""
    start = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at")).where("_metadata.file_block_start = 0")
    headers = start.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    return {r["header"]: r["files"] for r in headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   null_tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS,
                   multi_line: bool = False) -> DataFrame:
    """Read CSV with headers, binding declared columns by name in every file.

    Spark takes the column order of a folder from one file, so files are read
    together only if their headers are equal.  ``multi_line`` allows quoted line
    breaks but makes each file one split, so it is off by default.
    """
    # Strings only (no inference); an unquoted empty field reads as null and
    # the other tokens are mapped here.
    reader = _csv_reader(spark, multi_line).option("emptyValue", "")
    text = reader.csv(path)
    groups = _first_lines(spark, path) if len(text.inputFiles()) > 1 else {}
    parts = [reader.csv(files) for files in groups.values()] if len(groups) > 1 else [text]
    return reduce(DataFrame.unionByName, [_bound(part, path, schema, null_tokens) for part in parts])


def _bound(text: DataFrame, path: str, schema: T.StructType, null_tokens: tuple[str, ...]) -> DataFrame:
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise MissingColumnError(f"{path} lacks declared column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        raw = F.col(f"`{f.name}`")
        value = F.when(~raw.isin(list(null_tokens)), raw) if null_tokens else raw
        cols.append((value if isinstance(f.dataType, T.StringType) else value.cast(f.dataType)).alias(f.name))
    return text.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV folder with a header: quotes doubled, spaces kept, null as an empty field."""
    (df.write.mode(mode)
       .option("header", True).option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("nullValue", "").option("emptyValue", '""')
       .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
       .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
       .option("dateFormat", "yyyy-MM-dd")
       .option("encoding", "UTF-8")
       .csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def blank_as_null(df: DataFrame) -> DataFrame:
    """Empty strings as null, for comparisons where both mean 'no value'."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == "", F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _row_sums(df: DataFrame, schema: T.StructType) -> DataFrame:
    """One row: the number of rows, and two sums of their 64-bit hashes.

    The hash passes over nulls, so it also takes which columns are null.
    """
    values = [F.col(f"`{f.name}`").cast(f.dataType) for f in schema.fields]
    hashes = [F.xxhash64(F.lit(seed), *values, *[v.isNull() for v in values]).cast("decimal(20,0)") for seed in (1, 2)]
    return df.agg(F.struct(F.count("*"), *[F.sum(h) for h in hashes]).alias("sums"))


def same_multiset(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row, ``equal``: the two tables hold the same rows with the same counts.

    Whole rows are compared by sums of two hashes, which other rows share with a chance of
    about 1 in 2^128, so no row is shuffled.
    """
    sums = [_row_sums(df, left.schema).withColumnRenamed("sums", name) for df, name in ((left, "left"), (right, "right"))]
    return sums[0].crossJoin(sums[1]).select(F.col("left").eqNullSafe(F.col("right")).alias("equal"))


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table that may not exist yet; it is then empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
