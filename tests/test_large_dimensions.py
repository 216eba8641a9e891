"""Lines meet dimensions that are too large to broadcast (all rows made up for the tests)."""

from __future__ import annotations

import re

import pytest

from starmart.operators.keys import BLOCK
from starmart.plans.reports import basket_summary_from_star, customer_sales_summary_from_star, discount_impact_monthly_from_star
from starmart.plans.star import Star
from starmart.schemas import RECEIPT_LINES
from starmart.streaming.silver import with_reasons
from tests.helpers import bundle, customer, product, sale, store

SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def nothing_small(spark):
    before = {name: spark.conf.get(name) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.fixture
def star(spark, nothing_small):
    """Two rows for C2 and for the null customer; C9 is unknown."""
    customers = [customer(c, i) for i, c in enumerate(["C1", "C2", "C2", None, None], 1)]
    lines = [sale(i, cid=c) for i, c in enumerate(["C1", "C1", "C2", None, "C9"], 1)]
    return Star(bundle(spark, customers, [product("P1", 1)], [store("S1", 1)], lines=lines))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_stay_in_place_when_a_large_dimension_gives_no_columns(star):
    lines = star.lines()
    assert "Exchange hashpartitioning" not in physical_plan(lines)
    assert sorted(r["src_line"] for r in lines.collect()) == [1, 2, 3, 3, 4, 4]
    assert [r["lines"] for r in discount_impact_monthly_from_star(star).collect()] == [6]


def test_too_many_odd_codes_take_the_shuffled_lookup(star, monkeypatch):
    monkeypatch.setattr("starmart.plans.star.counted_by_code", lambda *_: None)
    assert sorted(r["src_line"] for r in star.lines().collect()) == [1, 2, 3, 3, 4, 4]


def test_customers_meet_finished_sums(star):
    rows = {(r["customer_sk"], r["customer_code"]): r["lines"] for r in customer_sales_summary_from_star(star).collect()}
    assert rows == {(1, "C1"): 2, (2, "C2"): 1, (3, "C2"): 1, (4, None): 1, (5, None): 1}


def test_receipts_are_counted_in_tasks_of_bounded_size(star, monkeypatch):
    monkeypatch.setattr("starmart.plans.star.LINES_PER_TASK", 1)
    baskets = basket_summary_from_star(star)
    assert baskets.rdd.getNumPartitions() == 6  # five lines, one each, and one more task
    assert physical_plan(baskets).count("hashpartitioning(sale_id") == 1
    assert {r["sale_id"]: r["lines"] for r in baskets.collect()} == {"SO0001": 1, "SO0002": 1, "SO0003": 2, "SO0004": 2}


def test_fact_is_joined_in_tasks_of_bounded_size(star, monkeypatch):
    monkeypatch.setattr("starmart.plans.star.LINES_PER_TASK", 1)
    plan = star._resolved(by_block=True)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(rf"RepartitionByExpression \[{BLOCK}#\d+L?\], 6\b", plan)


def test_stored_fact_deals_lines_once(star, monkeypatch):
    """Fewer tasks than the session's shuffles have are no reason to deal the lines again for each join."""
    plans = []
    monkeypatch.setattr("starmart.plans.star.LINES_PER_TASK", 1)
    monkeypatch.setattr("starmart.plans.star.written", lambda df, _: plans.append(physical_plan(df)) or df)
    star.store_fact()
    assert [line for line in plans[-1].splitlines() if "Exchange" in line and f"hashpartitioning({BLOCK}" in line and "ENSURE_REQ" in line] == []


@pytest.fixture
def later(spark, nothing_small):
    """New lines, of which 1 comes twice and 3 is held already."""
    return spark.createDataFrame([sale(1), sale(1), sale(2, cid="C9"), sale(3, cid=None)], RECEIPT_LINES)


def test_lines_stay_in_place_to_find_unknown_codes(spark, later):
    masters = bundle(spark, [customer("C1", 1)], [product("P1", 1)], [store("S1", 1)])
    found = with_reasons(later, later, masters)
    assert "Exchange hashpartitioning" not in physical_plan(found)
    assert {r["src_line"]: r["reasons"] for r in found.collect()} == {1: [], 2: ["unknown customer_id"], 3: ["unknown customer_id"]}
