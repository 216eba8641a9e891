"""The demand forecast on made-up store days, and against the naive one on the test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.plans.forecast import forecast_quantities, store_demand_forecast
from tests.conftest import sf_dir

FIRST = dt.date(2024, 3, 4)  # a Monday


def test_weekday_average_ignores_later_days(spark):
    rows = [(1, FIRST - dt.timedelta(7 * k), 10 * k) for k in range(1, 5)] + [(2, FIRST, 5)]
    ahead = lambda rows: {(r[0], r[1]): r[2] for r in forecast_quantities(
        spark.createDataFrame(rows, "store_sk int, full_date date, quantity long"), FIRST, days=8, weeks=4).collect()}
    got = ahead(rows)
    assert len(got) == 16 and got[1, FIRST] == got[1, FIRST + dt.timedelta(7)] == 25 and sum(got.values()) == 50
    assert ahead(rows + [(1, FIRST, 999)]) == got


def test_forecast_beats_last_week(spark, scratch):
    rows = store_demand_forecast(spark, sf_dir("sf0.01"), f"{scratch}/ahead")
    miss = lambda name: F.sum((F.col(name) - F.col("actual_quantity")) ** 2)
    n, stores, ours, naive = rows.agg(F.count("*"), F.countDistinct("store_sk"), miss("forecast_quantity"), miss("naive_quantity")).first()
    print(n, ours, naive)
    assert n == 28 * stores and ours < naive
    assert spark.read.parquet(f"{scratch}/ahead").agg(F.count("forecast_quantity")).first()[0] == n
