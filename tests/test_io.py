"""CSV binding by name, null tokens, and round trips."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from starmart.sources.files import blank_as_null, read_csv_table, same_multiset, write_csv
from starmart.sources.tables import MissingColumnError

SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("src_line", T.LongType()),
])


def _write(folder, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_binds_by_header_name_with_tokens_and_quotes(spark, scratch):
    folder = os.path.join(scratch, "in")
    # Made-up export: columns reordered, one extra column, a doubled quote.
    _write(folder, 'src_line,extra,name,customer_id\n'
                   '1,x,"Ana ""Nina"" Lima",007\n'
                   '2,y,NA,C2\n'
                   '3,z,,C3\n'
                   '4,w, padded ,C4\n'
                   '5,v,nan,None\n')
    rows = {r.src_line: r for r in read_csv_table(spark, folder, SCHEMA).collect()}
    assert rows[1].customer_id == "007" and rows[1].name == 'Ana "Nina" Lima'
    assert rows[2].name is None and rows[3].name is None
    assert rows[4].name == " padded "
    assert rows[5].name is None and rows[5].customer_id is None


def test_missing_declared_column_fails(spark, scratch):
    folder = os.path.join(scratch, "in2")
    _write(folder, "customer_id,src_line\nC1,1\n")
    with pytest.raises(MissingColumnError):
        read_csv_table(spark, folder, SCHEMA)


def test_bad_text_in_a_typed_column_fails(spark, scratch):
    folder = os.path.join(scratch, "in3")
    _write(folder, "customer_id,name,src_line\nC1,a,one\n")
    with pytest.raises(Exception):
        read_csv_table(spark, folder, SCHEMA).collect()


def test_csv_round_trip_keeps_text_and_types(spark, scratch):
    schema = T.StructType([
        T.StructField("t", T.StringType()), T.StructField("d", T.DecimalType(10, 2)),
        T.StructField("b", T.BooleanType()), T.StructField("ts", T.TimestampNTZType()),
        T.StructField("day", T.DateType()),
    ])
    rows = [(" lead, and trail ", Decimal("19.00"), True, dt.datetime(2023, 7, 1, 8, 35), dt.date(2023, 7, 1)),
            ('quote " inside', Decimal("-3.10"), False, dt.datetime(2024, 2, 29, 23, 59, 59), None),
            ("Março ção", None, None, None, dt.date(2024, 1, 1)),
            ("", Decimal("0.00"), True, dt.datetime(2024, 1, 1, 0, 0), dt.date(2024, 1, 2))]
    df = spark.createDataFrame(rows, schema)
    folder = os.path.join(scratch, "out")
    write_csv(df, folder)
    text = "".join(open(os.path.join(folder, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(folder)) if f.endswith(".csv"))
    assert "2023-07-01 08:35:00" in text and "19.00" in text and '"quote "" inside"' in text
    back = read_csv_table(spark, folder, schema, null_tokens=("",))
    assert same_multiset(blank_as_null(df), blank_as_null(back)).first().equal


def test_same_multiset_counts_copies(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "k int, v string")
    assert same_multiset(a, a).first().equal
    assert not same_multiset(a, b).first().equal


def test_csv_columns_bind_by_name_in_every_file(spark, scratch):
    schema = T.StructType([T.StructField("first", T.StringType()), T.StructField("last", T.StringType()), T.StructField("n", T.IntegerType())])
    for mode, order in (("overwrite", ["first", "last", "n"]), ("append", ["n", "last", "extra", "first"])):
        rows = spark.createDataFrame([("Ana", "Lima", 7, "x")], "first string, last string, n int, extra string").select(order)
        rows.write.mode(mode).option("header", True).csv(f"{scratch}/people")
    assert [tuple(r) for r in read_csv_table(spark, f"{scratch}/people", schema).collect()] == [("Ana", "Lima", 7)] * 2


def test_same_multiset_moves_no_rows_and_tells_nulls_apart(spark):
    a = spark.createDataFrame([("x", None), ("y", "z")], "a string, b string")
    b = spark.createDataFrame([(None, "x"), ("y", "z")], "a string, b string")
    assert not same_multiset(a, b).first().equal
    assert "hashpartitioning" not in same_multiset(a, b)._jdf.queryExecution().executedPlan().toString()
