"""Checks, the report and the gate."""

from __future__ import annotations

import pytest

from tests.helpers import bundle, customer, product, sale, store
from starmart.plans.quality_suite import gate_failures, star_quality_report_from_star
from starmart.plans.star import Star


def test_reports_leave_nothing_cached(spark):
    for _ in range(3):
        star_quality_report_from_star(Star(_star_bundle(spark))).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def _star_bundle(spark, **kw):
    base = dict(customers=[customer("C1", 1)], products=[product("P1", 1)], stores=[store("S1", 1)],
                lines=[sale(1), sale(2)])
    base.update(kw)
    return bundle(spark, **base)


def test_clean_star_passes_all_nine_checks(spark):
    report = star_quality_report_from_star(Star(_star_bundle(spark))).orderBy("check_order").collect()
    assert [r.check_order for r in report] == list(range(1, 10))
    assert all(r.passed for r in report)
    assert report[4].name == "not_null:sale_id, date_sk, store_sk, product_sk, customer_sk, order_datetime"
    assert report[8].name == "fk:date_sk->date_sk"


def test_repeated_store_code_fails_the_gate(spark):
    raw = _star_bundle(spark, stores=[store("S1", 1), store("S1", 2)])
    failed, error = gate_failures(raw)
    rows = failed.collect()
    assert [(r.name, r.violations) for r in rows] == [("unique:store_code", 1)]
    assert str(error) == "unique:store_code: 1 duplicate rows"
