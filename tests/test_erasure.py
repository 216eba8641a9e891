"""Erased customers leave no trace in the stored tables, and no sale changes (all rows made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import starmart.plans.erasure as erasure
from starmart.plans.erasure import erase_customers, with_new_code
from starmart.plans.refresh import build_gated_star, publish_tables, write_staging_snapshot
from starmart.plans.star import Star
from tests.helpers import bundle, customer, product, sale, store


def rows(spark, folder):
    return sorted((tuple(r) for r in spark.read.parquet(folder).collect()), key=repr)


@pytest.fixture
def lake(spark, scratch):
    """C1 and C3 are to go; c3 is another customer's own code, and E-00000009 looks like a new one."""
    raw = bundle(spark, customers=[customer("C1", 1), customer("C2", 2), customer("C3", 3), customer("c3", 4)],
                 products=[product("P1", 1)], stores=[store("S1", 1)],
                 lines=[sale(1), sale(2, cid="C2"), sale(3, cid=" c1"), sale(4, cid="c3"), sale(5, cid="C3 "), sale(6, cid="C3"),
                        sale(7, cid=None), sale(8, cid="e-00000009"), sale(9), sale(10, cid="gone ")])
    publish_tables(build_gated_star(raw).tables(), f"{scratch}/curated")
    write_staging_snapshot(spark, raw, f"{scratch}/staging", "r")
    requests = spark.createDataFrame([("C1",), ("C1",), ("C3",), ("GONE",), (None,)], "customer_id string")
    return scratch, lambda work: erase_customers(spark, f"{scratch}/curated", f"{scratch}/staging/r", requests, f"{scratch}/{work}")


def check(spark, scratch, report, fact):
    assert {tuple(r) for r in report.collect()} == {("dim_customer", 4, 2, 0), ("customer_master", 4, 2, 0), ("receipt_lines", 10, 6, 0)}
    lines = {r.src_line: r.customer_id for r in spark.read.parquet(f"{scratch}/staging/r/receipt_lines").collect()}
    assert lines == {1: "F-00000001", 2: "C2", 3: None, 4: "c3", 5: None, 6: "F-00000003", 7: None, 8: "e-00000009", 9: "F-00000001", 10: None}
    people = {r.customer_sk: (r.customer_code, r.full_name, r.email) for r in spark.read.parquet(f"{scratch}/curated/dim_customer").collect()}
    assert people == {1: ("F-00000001", "Cliente removido", None), 2: ("C2", "Ana Souza", "c2@example.test"),
                      3: ("F-00000003", "Cliente removido", None), 4: ("c3", "Ana Souza", "c3@example.test")}
    raw = {name: spark.read.parquet(f"{scratch}/staging/r/{name}") for name in
           ("customer_master", "product_catalog", "store_master", "calendar_ref", "receipt_lines")}
    for name, table in Star(raw).tables().items():
        assert sorted(map(tuple, table.collect()), key=repr) == rows(spark, f"{scratch}/curated/{name}"), name
    assert rows(spark, f"{scratch}/curated/fact_sales") == fact


def test_codes_names_and_spellings_go_and_sales_stay(spark, lake):
    scratch, erase = lake
    fact = rows(spark, f"{scratch}/curated/fact_sales")
    check(spark, scratch, erase("first"), fact)
    again = erase("second")
    assert again.agg(F.sum("rows_changed") + F.sum("rows_left")).first()[0] == 0


def test_a_stopped_run_is_finished_from_its_copies(spark, lake, monkeypatch):
    scratch, erase = lake
    fact = rows(spark, f"{scratch}/curated/fact_sales")
    write = erasure.write_parquet

    def stop_at_lines(table, path):
        if path == f"{scratch}/staging/r/receipt_lines":
            raise OSError("stopped")
        write(table, path)

    monkeypatch.setattr(erasure, "write_parquet", stop_at_lines)
    with pytest.raises(OSError, match="stopped"):
        erase("work")
    monkeypatch.undo()
    check(spark, scratch, erase("work"), fact)


def test_lines_stay_in_place_for_many_requests(spark):
    lines = spark.range(10).selectExpr("concat('C', id) as customer_id")
    codes = spark.createDataFrame([("C1", {"C1": "E-00000001"})], "folded string, codes map<string, string>")
    out = with_new_code(lines, "customer_id", codes, 400_000)
    assert "strategy=broadcast" in out._jdf.queryExecution().optimizedPlan().toString()
    assert out.where("customer_id = 'C1'").first()["__sm_new"] == "E-00000001"
