"""Physical plans: JVM-side expressions, pruned scans, no single-task steps on lines."""

from __future__ import annotations

import pytest

from tests.conftest import sf_dir
from starmart.plans import reports
from starmart.plans.star import Star, customer_dimension

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark):
    return Star.from_root(spark, sf_dir("sf0.001"))


@pytest.mark.parametrize("name", [n for n in dir(reports) if n.endswith("_from_star")])
def test_reports_run_without_python_udfs(star, name):
    plan = _plan(getattr(reports, name)(star))
    assert not any(node in plan for node in PYTHON_NODES)


def _scanned(df) -> dict[str, list[str]]:
    """Columns that each Parquet scan of a plan reads, by its file."""
    plan, found = df._jdf.queryExecution().sparkPlan(), {}
    leaves = plan.collectLeaves()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "FileSourceScanExec":
            name = leaf.relation().location().rootPaths().head().getName()
            found.setdefault(name, []).extend(leaf.requiredSchema().fieldNames())
    return found


def test_line_scan_reads_only_needed_columns(star):
    read = _scanned(reports.sales_daily_channel_from_star(star))["receipt_lines.parquet"]
    assert set(read) == {"order_datetime", "store_id", "product_id", "customer_id", "quantity", "unit_price", "discount", "channel"}


def test_dimensions_read_their_own_master_only(spark):
    assert set(_scanned(customer_dimension(spark, sf_dir("sf0.001")))) == {"customer_master.parquet"}


def test_small_dimensions_are_broadcast(star):
    plan = _plan(star.lines(customer=["customer_sk"], product=["product_sk"], store=["store_sk"], date=["date_sk"]))
    assert plan.count("BroadcastHashJoin") >= 4


def test_top_k_is_limited_per_task_before_the_shuffle(star):
    df = reports.top_products_per_category_from_star(star)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
