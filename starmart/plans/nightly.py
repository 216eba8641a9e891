"""The nightly load: new exports merged into the published star.

The customer export comes first, so that sales find customers who were registered late:
those of tonight's exports, and earlier ones that the fact had to leave out.  The merged
star must pass the nine checks before readers see any of it.  Published rows and keys stay,
and only new rows, the customers and new days are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import ODD_CODES
from starmart.operators.quality import ensure_quality
from starmart.plans.incremental import (
    FACT_CONTENT, keyed_after, largest_key, new_days, resolved_new_lines, unseen_lines, upsert_customers,
)
from starmart.plans.quality_suite import star_checks, validate_timestamps
from starmart.plans.refresh import build_gated_star
from starmart.plans.releases import add_folder, current_folders, publish_release, publish_tables, read_release
from starmart.plans.star import Dimensions, Star
from starmart.schemas import RAW_SCHEMAS, STAR_TABLES
from starmart.session import fresh_workspace
from starmart.sources.tables import bind, read_raw_bundle, table_path

REPORT = "table_name string, rows_before bigint, rows_added bigint, rows_recovered bigint, rows_changed bigint, rows_after bigint"


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> int:
    """Rows of ``before`` that have another value in ``after``; nulls are equal."""
    row = F.struct(*sorted(before.columns))
    joined = before.select(key, row.alias("old")).join(after.select(key, row.alias("new")), key)
    return joined.where(~F.col("old").eqNullSafe(F.col("new"))).count()


def recovered_lines(star: Star, dim_date: DataFrame, earlier_lines: DataFrame, new_customers: DataFrame) -> DataFrame:
    """Earlier lines that found no customer then and find one now, copies included."""
    codes = new_customers.select(F.col("customer_code").alias("customer_id"))
    side = F.broadcast(codes) if codes.count() <= ODD_CODES else codes
    return resolved_new_lines(star, dim_date, earlier_lines.join(side, "customer_id", "left_semi"))


def update_star(spark: SparkSession, root: str, earlier_lines: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge a customer export and sale exports into the star published under ``root``.

    ``earlier_lines`` are those that the star was built from.  Returns one row per star
    table.  If a check fails, the error names every failure and readers keep the old
    release; folders written by then stay unlisted.  A repeated load changes nothing.
    """
    validate_timestamps(lines)
    folders = current_folders(spark, root)[1]
    before = read_release(spark, root, folders)
    counts = {name: before[name].count() for name in STAR_TABLES}

    new = {"dim_customer": add_folder(upsert_customers(before["dim_customer"], customers), root, "dim_customer")}
    merged = read_release(spark, root, new)["dim_customer"]
    new_customers = merged.where(F.col("customer_sk") > largest_key(before["dim_customer"], "customer_sk"))
    new["dim_date"] = add_folder(new_days(before["dim_date"], lines), root, "dim_date")
    dim_date = read_release(spark, root, {"dim_date": folders["dim_date"] + new["dim_date"]})["dim_date"]

    rows = {"customer": merged.count(), "product": counts["dim_product"], "store": counts["dim_store"]}
    dimensions = Dimensions(merged, before["dim_product"], before["dim_store"], dim_date, rows)
    star = Star({**{name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()}, "receipt_lines": lines},
                dimensions_of=dimensions)
    recovered = recovered_lines(star, dim_date, earlier_lines, new_customers)
    fact = before["fact_sales"]
    known = fact.select(FACT_CONTENT).union(recovered.select(FACT_CONTENT))
    added = recovered.unionByName(unseen_lines(resolved_new_lines(star, dim_date, lines), known))
    new["fact_sales"] = add_folder(keyed_after(added, fact).drop("src_file"), root, "fact_sales")

    after = {**folders, "dim_customer": new["dim_customer"], "dim_date": folders["dim_date"] + new["dim_date"],
             "fact_sales": folders["fact_sales"] + new["fact_sales"]}
    tables = read_release(spark, root, after)
    ensure_quality(star_checks(*(tables[name] for name in STAR_TABLES)))
    changed = changed_rows(before["dim_customer"], merged, "customer_sk")
    grown = {name: tables[name].count() for name in STAR_TABLES}
    if changed or grown != counts:
        publish_release(spark, root, after)
    return spark.createDataFrame(
        [(name, counts[name], grown[name] - counts[name], recovered.count() if name == "fact_sales" else 0,
          changed if name == "dim_customer" else 0, grown[name]) for name in STAR_TABLES], REPORT)


def publish_star(spark: SparkSession, root: str, bundle: dict[str, DataFrame]) -> None:
    """Build the star from raw tables, check it, and publish it as a release under ``root``."""
    publish_tables(spark, root, build_gated_star(bundle).tables())


def nightly_star_update(spark: SparkSession, raw_root: str, root: str | None = None) -> DataFrame:
    """Publish the star of ``raw_root``, then merge its later customer and sale exports."""
    root = root or fresh_workspace(spark, "nightly")
    raw = read_raw_bundle(spark, raw_root)
    publish_star(spark, root, raw)
    later = {name: bind(spark.read.parquet(table_path(raw_root, f"{name}_new")), RAW_SCHEMAS[name], name)
             for name in ("customer_master", "receipt_lines")}
    return update_star(spark, root, raw["receipt_lines"], later["customer_master"], later["receipt_lines"])
