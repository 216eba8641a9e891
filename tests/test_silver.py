"""Streamed exports end up accepted, repeated or quarantined, whatever stops in between (all rows made up for the tests)."""

from __future__ import annotations

from collections import Counter

from starmart.plans.audits import receipt_line_dedup_from_lines
from starmart.schemas import RECEIPT_LINES
from starmart.sources.tables import typed_lines
from starmart.streaming.silver import load_batch, load_silver, read_balance, read_quarantine, read_silver
from tests.helpers import bundle, customer, product, sale, store

FIRST, SECOND = "pos_export_20240302_000.csv", "pos_export_20240303_000.csv"


def rows(df):
    return Counter(tuple(r) for r in df.select(RECEIPT_LINES.names).collect())


def test_lines_are_sorted_once_each(spark, scratch):
    first = [sale(1), sale(1), sale(2, price=None, pid="P9"), sale(3, ts="2024-02-30T10:00:00"), sale(4, cid=None), sale(5, sid="s1")]
    second = [sale(7, sale_id="SO0001", file=SECOND), sale(8, sale_id="SO0002", price=None, pid="P9", file=SECOND), sale(9, ts="2023-12-01T10:00:00", file=SECOND)]
    masters = bundle(spark, customers=[customer("C1", 1)], products=[product("P1", 1)], stores=[store("S1", 1)])
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    for wave in (first, second, first):  # the first file is delivered again
        spark.createDataFrame(wave, RECEIPT_LINES).coalesce(1).write.mode("append").parquet(landing)
        load_silver(spark, landing, scratch, checkpoint, masters).awaitTermination()
    load_silver(spark, landing, scratch, checkpoint, masters).awaitTermination()
    assert {r.src_file: tuple(r)[1:] for r in read_balance(spark, scratch).collect()} == {FIRST: (12, 1, 7, 4), SECOND: (3, 1, 2, 0)}
    reasons = {r.src_line: r.reasons for r in read_quarantine(spark, scratch).collect()}
    assert reasons == {2: ["unknown product_id", "missing unit_price"], 3: ["invalid order_datetime"], 4: ["unknown customer_id"], 5: ["unknown store_id"]}

    kept = receipt_line_dedup_from_lines(spark.createDataFrame(first + second, RECEIPT_LINES)).where("src_line not in (2, 3, 4, 5)")
    assert rows(read_silver(spark, scratch)) == rows(typed_lines(kept))
    before = read_balance(spark, scratch).collect(), rows(read_silver(spark, scratch))
    load_batch(spark.createDataFrame(second, RECEIPT_LINES), 1, scratch, masters)  # as after a stop in the second batch
    assert (read_balance(spark, scratch).collect(), rows(read_silver(spark, scratch))) == before
