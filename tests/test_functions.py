"""Column expressions: names, flags, money, dates and timestamp text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions.columns import (
    full_name, gross_amount, net_amount, premium_flag, premium_flag_double, round_half_even_double,
)
from starmart.functions.dates import (
    calendar_columns, date_at_offset, date_key, is_valid_iso_datetime, parse_wall_clock, to_day,
)


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("Ana", "Lima"), ("Ana", None), (None, "Lima"), ("", "")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ana Lima", None, None, " "]


def test_premium_flag_boundaries(spark):
    df = spark.createDataFrame([(Decimal("8.99"),), (Decimal("9.00"),), (None,)], "c decimal(10,2)")
    assert [r[0] for r in df.select(premium_flag("c")).collect()] == [False, True, False]
    dd = spark.createDataFrame([(8.99,), (9.0,), (None,), (float("nan"),)], "c double")
    assert [r[0] for r in dd.select(premium_flag_double("c")).collect()] == [False, True, False, False]


def test_amounts_are_exact_and_may_be_negative(spark):
    df = spark.createDataFrame(
        [(3, Decimal("4.10"), Decimal("0.25")), (1, Decimal("2.00"), Decimal("5.00")), (2, Decimal("1.00"), None),
         (0, Decimal("3.00"), Decimal("0.00")), (None, Decimal("1.00"), Decimal("0.00"))],
        "q int, p decimal(10,2), d decimal(10,2)")
    g = gross_amount("q", "p")
    out = [(r[0], r[1]) for r in df.select(g, net_amount(g, "d")).collect()]
    assert out == [(Decimal("12.30"), Decimal("12.05")), (Decimal("2.00"), Decimal("-3.00")),
                   (Decimal("2.00"), None), (Decimal("0.00"), Decimal("0.00")), (None, None)]
    assert df.select(g.alias("g")).schema["g"].dataType.simpleString() == "decimal(12,2)"


def test_double_rounding_ties_like_binary_floats(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,)], "x double")
    assert [r[0] for r in df.select(round_half_even_double("x")).collect()] == [0.12, 1.01, 0.55]


def test_calendar_columns(spark):
    days = ["2024-03-01", "2024-03-02", "2024-03-03", "2024-03-04", "2023-12-31"]
    df = spark.createDataFrame([(d,) for d in days], "t string").select(F.col("t").cast("date").alias("d"))
    rows = df.select(*calendar_columns("d")).collect()
    assert [r.is_weekend for r in rows] == [0, 1, 1, 0, 1]
    assert rows[0].month_name == "Março" and rows[4].month_name == "Dezembro"
    assert [r.quarter for r in rows] == [1, 1, 1, 1, 4]
    assert rows[4].date_key == 20231231


def test_wall_clock_day_ignores_session_zone(spark):
    df = spark.createDataFrame([("2023-12-31T23:59:59",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Tokyo", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(date_key(to_day(parse_wall_clock("t"))).alias("k")).first()
            assert r.k == 20231231
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_export_day_at_fixed_offset(spark):
    instants = [dt.datetime(2024, 1, 2, 2, 59, 59, tzinfo=dt.timezone.utc),
                dt.datetime(2024, 1, 2, 3, 0, 0, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(i,) for i in instants], "e timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = [r[0] for r in df.select(date_at_offset("e", -3 * 3600)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_iso_timestamp_validity(spark):
    texts = ["2024-02-29T10:00:00", "2023-02-29T10:00:00", "2024-01-01T24:00:00", "2024-01-01 10:00:00",
             "2024-1-01T10:00:00", "2024-01-01T10:00:00Z", None, "", "2024-01-01T23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_valid_iso_datetime("t")).collect()]
    assert got == [True, False, False, False, False, False, False, False, True]
