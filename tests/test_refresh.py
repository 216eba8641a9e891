"""Full refresh: gate before publishing, identical reruns, staging snapshots."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import functions as F

from tests.helpers import bundle, customer, product, sale, store
from starmart.plans.refresh import LakePaths, run_full_refresh, write_staging_snapshot
from starmart.schemas import RAW_SCHEMAS


def _raw_zone(spark, root, lines):
    raw = bundle(spark, customers=[customer("C1", 1), customer("C2", 2)], products=[product("P1", 1)],
                 stores=[store("S1", 1)], lines=lines)
    zone = LakePaths(root).raw
    for name, df in raw.items():
        df.write.parquet(f"{zone}/{name}.parquet")
    return zone


def test_refresh_publishes_five_tables_and_reruns_identically(spark, scratch):
    _raw_zone(spark, scratch, [sale(1), sale(2, cid="C2"), sale(3, cid="C404")])
    counts = {r.table_name: r.row_count for r in run_full_refresh(spark, scratch).collect()}
    assert counts == {"dim_customer": 2, "dim_product": 1, "dim_store": 1, "dim_date": 1, "fact_sales": 2}
    curated = LakePaths(scratch).curated
    first = sorted(tuple(r) for r in spark.read.parquet(f"{curated}/fact_sales").collect())
    run_full_refresh(spark, scratch)
    again = sorted(tuple(r) for r in spark.read.parquet(f"{curated}/fact_sales").collect())
    assert first == again and [r[0] for r in first] == [1, 2]


def test_staging_snapshot_keeps_other_runs(spark, scratch):
    raw = bundle(spark, customers=[customer("C1", 1)], lines=[sale(1)])
    staging = LakePaths(scratch).staging
    write_staging_snapshot(spark, raw, staging, "r1")
    raw2 = dict(raw)
    raw2["customer_master"] = raw["customer_master"].unionByName(raw["customer_master"])
    counts = {r.table_name: r.row_count for r in write_staging_snapshot(spark, raw2, staging, "r2").collect()}
    assert counts["customer_master"] == 2
    assert spark.read.parquet(f"{staging}/r1/customer_master").count() == 1
    typed = spark.read.parquet(f"{staging}/r1/receipt_lines").schema["order_datetime"].dataType
    assert typed.simpleString() == "timestamp_ntz"
    write_staging_snapshot(spark, raw, staging, "r2")
    assert spark.read.parquet(f"{staging}/r2/customer_master").count() == 1
    assert set(RAW_SCHEMAS) == set(os.listdir(f"{staging}/r1"))


def test_refresh_reads_a_csv_raw_zone_by_header_name(spark, scratch):
    from starmart.sources.files import write_csv

    raw = bundle(spark, customers=[customer("C007", 1)], products=[product("P1", 1)], stores=[store("S1", 1)],
                 lines=[sale(1, cid="C007"), sale(2, cid="C007", channel="NA")])
    zone = LakePaths(scratch).raw
    for name, df in raw.items():
        cols = list(reversed(df.columns))  # reordered on purpose: binding is by header name
        write_csv(df.select(*cols), f"{zone}/{name}.csv")
    counts = {r.table_name: r.row_count for r in run_full_refresh(spark, scratch, raw_format="csv").collect()}
    assert counts["fact_sales"] == 2 and counts["dim_customer"] == 1
    fact = spark.read.parquet(f"{LakePaths(scratch).curated}/fact_sales")
    assert sorted(r.channel or "" for r in fact.collect()) == ["", "Balcao"]


def test_month_partitioned_fact_prunes_by_month(spark, scratch):
    from starmart.plans.refresh import write_fact_by_month
    from starmart.plans.star import Star

    raw = bundle(spark, customers=[customer("C1", 1)], products=[product("P1", 1)], stores=[store("S1", 1)],
                 lines=[sale(1, ts="2024-03-01T10:00:00"), sale(2, ts="2024-04-02T10:00:00"),
                        sale(3, ts="2024-04-30T23:59:59")])
    path = f"{scratch}/fact_by_month"
    write_fact_by_month(Star(raw).fact_sales, path)
    assert sorted(os.listdir(f"{path}/order_year=2024")) == ["order_month=3", "order_month=4"]
    april = spark.read.parquet(path).where((F.col("order_year") == 2024) & (F.col("order_month") == 4))
    plan = april._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan
    assert april.count() == 2


def test_rerun_after_raw_files_change_sees_the_new_rows(spark, scratch):
    from starmart.schemas import RECEIPT_LINES

    _raw_zone(spark, scratch, [sale(1), sale(2)])
    assert {r.table_name: r.row_count for r in run_full_refresh(spark, scratch).collect()}["fact_sales"] == 2
    zone = LakePaths(scratch).raw
    spark.createDataFrame([sale(1), sale(2), sale(3, cid="C2")], RECEIPT_LINES).write.mode("overwrite") \
        .parquet(f"{zone}/receipt_lines.parquet")
    assert {r.table_name: r.row_count for r in run_full_refresh(spark, scratch).collect()}["fact_sales"] == 3
