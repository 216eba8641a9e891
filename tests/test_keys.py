"""Dense keys."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.keys import bucketed_key, positional_key
from starmart.plans.star import Star
from tests.helpers import bundle, customer, product, sale, store


def _positions(spark, n_files=7, lines_per_file=50, copies_every=9):
    rows = []
    for f in range(n_files):
        for line in range(1, lines_per_file + 1):
            rows.append((f"file_{f:02d}.csv", line, f"v{f}-{line}"))
            if line % copies_every == 0:
                rows.append((f"file_{f:02d}.csv", line, f"v{f}-{line}"))  # a reloaded copy
    return spark.createDataFrame(rows, "src_file string, src_line long, v string")


def test_positional_key_equals_row_number_for_any_partitioning(spark):
    df = _positions(spark)
    expected = {(r.src_file, r.src_line, r.v, r.k) for r in df.withColumn(
        "k", F.row_number().over(Window.orderBy("src_file", "src_line", "v"))).collect()}
    for parts in (1, 3, 11):
        shuffled = df.repartition(parts, F.rand(seed=parts))
        keyed = positional_key(shuffled, "k", ties=["v"], block=7)
        got = {(r.src_file, r.src_line, r.v, r.k) for r in keyed.collect()}
        assert got == expected


def test_keys_are_dense_and_first(spark):
    keyed = positional_key(_positions(spark, 3, 20), "line_sk", block=4)
    assert keyed.columns[0] == "line_sk"
    ks = sorted(r[0] for r in keyed.select("line_sk").collect())
    assert ks == list(range(1, len(ks) + 1))


def test_empty_input_gets_no_keys(spark):
    empty = spark.createDataFrame([], "src_file string, src_line long")
    keyed = positional_key(empty, "k")
    assert keyed.count() == 0


def test_bucketed_key_by_month(spark):
    days = spark.createDataFrame([(20240101 + i,) for i in range(20)] + [(20240301,), (20231231,)], "date_key int")
    keyed = bucketed_key(days, [F.floor(F.col("date_key") / 100)], ["date_key"], "date_sk", "int")
    got = [r.date_key for r in keyed.orderBy("date_sk").collect()]
    assert got == sorted(got)
    assert [r.date_sk for r in keyed.orderBy("date_sk").collect()] == list(range(1, 23))


def test_written_fact_keeps_every_row_past_shuffled_joins(spark, scratch):
    """Many copies of one line, every join shuffled, and partitions that are re-planned at run time."""
    lines = [sale(i, cid=f"C{i % 3}", file=f"f{i % 4}.csv") for i in range(300)] + [sale(7, cid="C1", file="f3.csv")] * 900
    raw = bundle(spark, customers=[customer(f"C{i}", i) for i in range(3)], products=[product("P1", 1)], stores=[store("S1", 1)], lines=lines)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        Star(raw).fact_sales.repartition(5, F.rand(seed=1)).write.parquet(f"{scratch}/fact")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
    keys = sorted(r[0] for r in spark.read.parquet(f"{scratch}/fact").select("sale_sk").collect())
    assert keys == list(range(1, len(lines) + 1))


def test_lines_of_one_customer_stay_spread(spark):
    """A customer with most of the lines, and a customer table that is not broadcast."""
    lines = [sale(i, cid="C1" if i % 10 else f"C{i}", file=f"f{i % 40:02d}.csv") for i in range(1, 801)]
    raw = bundle(spark, customers=[customer("C1", 1)] + [customer(f"C{i}", i) for i in range(10, 801, 10)],
                 products=[product("P1", 1)], stores=[store("S1", 1)], lines=lines)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = Star(raw).lines()
        per_task = [r["count"] for r in found.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
    assert sum(per_task) == 800 and max(per_task) < 400


def test_null_buckets_come_first(spark):
    rows = [(None, 5), ("a", None), ("a", 1), (None, None), ("", 2)]
    keyed = positional_key(spark.createDataFrame(rows, "src_file string, src_line long"), "k").orderBy("k").collect()
    assert [tuple(r) for r in keyed] == [(1, None, None), (2, None, 5), (3, "", 2), (4, "a", None), (5, "a", 1)]
