"""Full refresh and publishing: raw zone in, gated star out to the curated zone.

Zones live under one root: ``raw`` (the five landing tables), ``staging``
(typed snapshots per run id) and ``curated`` (the five star tables, one
folder each).  A refresh validates timestamps, builds the star, runs the
nine-check gate and only then writes; a failing check raises one error and
writes nothing.  Keys are a pure function of the inputs, so a rerun (for
example after a stop part-way through publishing) rewrites every table with
identical rows and keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.quality_suite import star_quality_report_from_star, validate_timestamps
from starmart.operators.quality import ensure_quality
from starmart.plans.star import STAR_SQL, Star
from starmart.schemas import RAW_SCHEMAS, STAR_SCHEMAS, STAR_TABLES
from starmart.session import apply_recommended_conf, fresh_workspace
from starmart.sources.files import (
    blank_as_null, read_csv_table, read_parquet, same_multiset, write_csv, write_parquet,
)
from starmart.sources.tables import read_raw_bundle, typed_lines


@dataclass(frozen=True)
class LakePaths:
    """Zone locations under one root; each zone can be overridden."""

    root: str
    raw_zone: str | None = None
    staging_zone: str | None = None
    curated_zone: str | None = None

    @property
    def raw(self) -> str:
        return self.raw_zone or f"{self.root.rstrip('/')}/raw"

    @property
    def staging(self) -> str:
        return self.staging_zone or f"{self.root.rstrip('/')}/staging"

    @property
    def curated(self) -> str:
        return self.curated_zone or f"{self.root.rstrip('/')}/curated"


# -- publishing -------------------------------------------------------------------

def publish_tables(tables: dict[str, DataFrame], curated: str, fmt: str = "parquet") -> None:
    """Write each table to ``<curated>/<name>``, replacing earlier content."""
    for name in STAR_TABLES:
        path = f"{curated.rstrip('/')}/{name}"
        if fmt == "csv":
            write_csv(tables[name], path)
        elif fmt == "parquet":
            write_parquet(tables[name], path)
        else:
            raise ValueError(f"unknown format {fmt!r}")


def read_curated(spark: SparkSession, curated: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a published star table back by header name with its declared types."""
    path = f"{curated.rstrip('/')}/{name}"
    if fmt == "csv":
        return read_csv_table(spark, path, STAR_SCHEMAS[name], null_tokens=("",))
    return read_parquet(spark, path)


def published_counts(spark: SparkSession, curated: str, fmt: str = "parquet") -> DataFrame:
    """(table_name, row_count) of the five published tables, read back."""
    out = None
    for name in STAR_TABLES:
        row = read_curated(spark, curated, name, fmt).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        out = row if out is None else out.unionByName(row)
    return out


def round_trip_report(spark: SparkSession, tables: dict[str, DataFrame], curated: str,
                      fmt: str) -> DataFrame:
    """Per table: rows read back and whether they equal the written rows as a multiset.

    CSV has one spelling for an empty string and a null, so both sides count
    them as equal there; Parquet must also return the declared schema.
    """
    out = None
    for name in STAR_TABLES:
        back = read_curated(spark, curated, name, fmt)
        src = tables[name]
        if fmt == "csv":
            equal = same_multiset(blank_as_null(src), blank_as_null(back))
            schema_ok = True
        else:
            equal = same_multiset(src, back)
            schema_ok = [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in src.schema]
        counted = back.agg(F.count(F.lit(1)).alias("row_count")).withColumn("__sm_one", F.lit(1))
        row = counted.join(equal.withColumn("__sm_one", F.lit(1)), "__sm_one").select(
            F.lit(name).alias("table_name"), "row_count",
            (F.col("equal") & F.lit(schema_ok)).alias("round_trip_equal"))
        out = row if out is None else out.unionByName(row)
    return out


# -- the refresh job ------------------------------------------------------------------

def build_gated_star(bundle: dict[str, DataFrame]) -> Star:
    """Validate timestamps, join the fact once, and pass its stored rows through the nine-check gate, or raise."""
    star = Star(bundle)
    validate_timestamps(star.raw["receipt_lines"])
    star.store_fact()
    ensure_quality(star_quality_report_from_star(star))
    return star


def run_full_refresh(spark: SparkSession, root: str, raw_zone: str | None = None,
                     curated_zone: str | None = None, fmt: str = "parquet",
                     raw_format: str = "parquet", calendar_zone: str | None = None,
                     timestamp_format: str | None = None) -> DataFrame:
    """Read the raw zone, gate the star, publish five curated tables.

    The calendar may come from a zone of its own, and sale times in a format of
    their own.  Returns one row per published table with the row count read back.
    Nothing is published when validation or a check fails, and the run fails if the
    published fact holds another number of rows than the gate passed.
    """
    apply_recommended_conf(spark)
    paths = LakePaths(root, raw_zone=raw_zone, curated_zone=curated_zone)
    star = build_gated_star(read_raw_bundle(spark, paths.raw, raw_format, calendar_zone, timestamp_format))
    publish_tables(star.tables(), paths.curated, fmt)
    gated, published = star.resolved_fact.count(), read_curated(spark, paths.curated, "fact_sales", fmt).count()
    if gated != published:
        raise RuntimeError(f"the gate passed {gated} fact rows, but {published} were published")
    return published_counts(spark, paths.curated, fmt)


def star_full_refresh(spark: SparkSession, raw_root: str) -> DataFrame:
    """Full refresh of the raw tables under ``raw_root`` into a fresh lake root."""
    return run_full_refresh(spark, fresh_workspace(spark, "refresh"), raw_zone=raw_root)


def publish_round_trip(spark: SparkSession, raw_root: str, fmt: str) -> DataFrame:
    star = build_gated_star(read_raw_bundle(spark, raw_root))
    curated = LakePaths(fresh_workspace(spark, f"publish-{fmt}")).curated
    tables = star.tables()
    publish_tables(tables, curated, fmt)
    return round_trip_report(spark, tables, curated, fmt)


def curated_csv_publish(spark: SparkSession, raw_root: str) -> DataFrame:
    """Publish the star as CSV folders and check the read-back."""
    return publish_round_trip(spark, raw_root, "csv")


def curated_parquet_publish(spark: SparkSession, raw_root: str) -> DataFrame:
    """Publish the star as Parquet folders and check the read-back."""
    return publish_round_trip(spark, raw_root, "parquet")


# -- staging snapshots ---------------------------------------------------------------

DATE_TEXT_COLUMNS = {"customer_master": ["signup_date"], "store_master": ["opening_date"],
                     "calendar_ref": ["full_date"]}


def typed_raw(name: str, df: DataFrame) -> DataFrame:
    """A raw table with its timestamps and dates typed, other columns unchanged."""
    if name == "receipt_lines":
        return typed_lines(df)
    return df.withColumns({c: F.col(c).cast("date") for c in DATE_TEXT_COLUMNS.get(name, [])})


def write_staging_snapshot(spark: SparkSession, bundle: dict[str, DataFrame], staging: str,
                           run_id: str) -> DataFrame:
    """Write typed copies of the raw tables under ``<staging>/<run_id>/<name>``.

    Only that run id's folders are replaced; other snapshots stay untouched.
    Returns (run_id, table_name, row_count) read back.
    """
    if not run_id or "/" in run_id or run_id in (".", ".."):
        raise ValueError(f"invalid run id {run_id!r}")
    out = None
    for name in RAW_SCHEMAS:
        path = f"{staging.rstrip('/')}/{run_id}/{name}"
        write_parquet(typed_raw(name, bundle[name]), path)
        row = spark.read.parquet(path).agg(F.lit(run_id).alias("run_id"), F.lit(name).alias("table_name"),
                                           F.count(F.lit(1)).alias("row_count"))
        out = row if out is None else out.unionByName(row)
    return out


def staging_snapshot(spark: SparkSession, raw_root: str, run_id: str = "initial") -> DataFrame:
    """Snapshot the raw tables under ``raw_root`` into a fresh staging zone."""
    staging = LakePaths(fresh_workspace(spark, "staging")).staging
    return write_staging_snapshot(spark, read_raw_bundle(spark, raw_root), staging, run_id)


# -- date-partitioned fact -------------------------------------------------------------

def write_fact_by_month(fact: DataFrame, path: str) -> None:
    """Write the fact partitioned by year and month of the sale day.

    Date-bounded queries then read only the folders of their months
    (partition pruning).  Rows are first hash-partitioned on the month and a
    salt from ``sale_sk``, so a busy month is written by several tasks and
    each task writes files of one or few months.
    """
    spark = fact.sparkSession
    target = int(spark.conf.get("spark.sql.shuffle.partitions"))
    day = F.to_date(F.col("order_datetime"))
    dated = fact.withColumns({"order_year": F.year(day), "order_month": F.month(day)})
    salt = F.pmod(F.xxhash64("sale_sk"), F.lit(max(1, target // 8)))
    (dated.repartition(target, "order_year", "order_month", salt)
          .write.mode("overwrite").partitionBy("order_year", "order_month").parquet(path))


def month_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows and net amount per published month, read back from the partitioned fact."""
    back = spark.read.parquet(path)
    return back.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("net_amount").cast("decimal(22,2)").alias("net_amount"))


def fact_month_partitioned(spark: SparkSession, raw_root: str) -> DataFrame:
    """Publish the fact of ``raw_root`` partitioned by month and summarise it."""
    path = fresh_workspace(spark, "by-month") + "/fact_sales"
    write_fact_by_month(Star(read_raw_bundle(spark, raw_root)).store_fact().fact_sales, path)
    return month_row_counts(spark, path)


FACT_MONTH_PARTITIONED_SQL = STAR_SQL + """
select cast(year(order_datetime) as int) as order_year, cast(month(order_datetime) as int) as order_month,
       count(*) as row_count, cast(sum(net_amount) as decimal(22,2)) as net_amount
from fact_sales group by 1, 2
"""
