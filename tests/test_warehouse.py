"""Warehouse rules, loads, the view and the bucketed fact."""

from __future__ import annotations

from decimal import Decimal

from tests.helpers import bundle, customer, product, sale, store
from starmart.plans.star import Star
from starmart.plans.warehouse import (
    constraint_violations, load_warehouse, publish_catalog_tables, register_daily_channel_view,
    store_totals, write_bucketed_fact,
)


def _star(spark, stores=None, lines=None):
    return Star(bundle(spark, customers=[customer("C1", 1)], products=[product("P1", 1)],
                       stores=stores or [store("S1", 1)], lines=lines or [sale(1), sale(2)]))


def test_three_letter_state_and_null_discount_are_refused(spark, scratch):
    st = _star(spark, stores=[store("S1", 1, state="SPX")], lines=[sale(1), sale(2, disc=None)])
    tables = st.tables()
    rules = {(r.column_name, r.rule): (r.violations, r.example)
             for r in constraint_violations(tables["dim_store"], "dim_store").collect()}
    assert rules == {("state", "width"): (1, "SPX")}
    result = {r.table_name: r for r in load_warehouse(spark, tables, "wh_refuse", scratch + "/wh").collect()}
    assert not result["dim_store"].loaded and result["dim_store"].row_count == 0
    assert not result["fact_sales"].loaded and result["fact_sales"].violations == 1
    assert result["dim_customer"].loaded and result["dim_customer"].row_count == 1


def test_refused_table_keeps_its_previous_content(spark, scratch):
    good = _star(spark).tables()
    load_warehouse(spark, good, "wh_keep", scratch + "/wh")
    bad = _star(spark, lines=[sale(1, price=None)]).tables()
    result = {r.table_name: r for r in load_warehouse(spark, bad, "wh_keep", scratch + "/wh").collect()}
    assert not result["fact_sales"].loaded and result["fact_sales"].row_count == 2


def test_view_follows_republished_star(spark, scratch):
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS wh_view LOCATION '{scratch}/view'")
    publish_catalog_tables(_star(spark).tables(), "wh_view")
    view = register_daily_channel_view(spark, "wh_view")
    assert spark.table(view).first().transactions == 2
    register_daily_channel_view(spark, "wh_view")
    publish_catalog_tables(_star(spark, lines=[sale(1), sale(2), sale(3)]).tables(), "wh_view")
    assert spark.table(view).first().transactions == 3


def test_bucketed_fact_reads_back_and_groups_without_exchange(spark, scratch):
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS wh_bucket LOCATION '{scratch}/bucket'")
    st = _star(spark, stores=[store("S1", 1), store("S2", 2)],
               lines=[sale(1), sale(2, sid="S2", price="3.50"), sale(3, sid="S2")])
    write_bucketed_fact(st.fact_sales, "wh_bucket.fact", buckets=4)
    back = spark.table("wh_bucket.fact")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in st.fact_sales.collect())
    totals = store_totals(back)
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert {r.store_sk: r.total_net_amount for r in totals.collect()} == {1: Decimal("2.00"), 2: Decimal("5.50")}
