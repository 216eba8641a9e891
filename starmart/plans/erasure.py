"""Erase departed customers' personal data, leaving every sales figure as it was.

A customer's code is replaced by one new code in the customer dimension, the customer
master and the sale lines, so surrogate keys and joins stay.  Sale lines also hold codes in
other spellings (lower case, spaces around them), which belong to no customer: those are
emptied.  Where such a spelling is another customer's own code, it stays.
"""

from __future__ import annotations

from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import full_name
from starmart.sources.files import read_if_written, write_parquet

ERASED_NAME = {"first_name": "Cliente", "last_name": "removido"}
CODE_COLUMNS = {"dim_customer": "customer_code", "customer_master": "customer_id", "receipt_lines": "customer_id"}
# Requests that every task may hold: about 100 MB.  With more, all lines of one card meet theirs in one place.
MOST_HELD = 500_000
REPORT = "table_name string, row_count bigint, rows_changed bigint"


def _folded(code: str) -> Column:
    return F.upper(F.trim(code))


def free_letter(customers: DataFrame, lines: DataFrame) -> str:
    """A letter that starts no code of the form of the new ones (``E-0000001A``)."""
    codes = customers.select("customer_code").union(lines.select("customer_id")).select(_folded("customer_code").alias("code"))
    used = codes.where(F.col("code").rlike("^[A-Z]-[0-9A-F]{8}$")).agg(F.collect_set(F.substring("code", 1, 1))).first()[0]
    return min(set(ascii_uppercase[4:]) - set(used))


def new_codes(customers: DataFrame, requests: DataFrame, letter: str) -> DataFrame:
    """(folded, codes): for each requested code without case and spaces, what the customers' codes of that spelling become.

    A new code numbers the customer's row in the dimension, so it is unique, says nothing
    about the old one, and is the same in every table and after a retry.
    """
    asked = requests.select(F.col("customer_id").alias("asked")).where("asked is not null").distinct()
    own = customers.groupBy("customer_code").agg(F.min("customer_sk").alias("sk")).withColumn("folded", _folded("customer_code"))
    new = F.concat(F.lit(f"{letter}-"), F.lpad(F.hex("sk"), 8, "0"))
    own = own.join(asked, F.col("customer_code") == F.col("asked"), "left").select(
        "folded", F.struct("customer_code", F.when(F.col("asked").isNotNull(), new).otherwise(F.col("customer_code"))).alias("entry"))
    return asked.select(_folded("asked").alias("folded")).distinct().join(own, "folded", "left").groupBy("folded").agg(
        F.map_from_entries(F.collect_list("entry")).alias("codes"))


def with_new_code(table: DataFrame, column: str, codes: DataFrame, requested: int) -> DataFrame:
    """Add ``__sm_new``, the code that each row shall hold."""
    side = codes.select(F.col("folded").alias("__sm_folded"), F.col("codes").alias("__sm_codes"))
    side = F.broadcast(side) if requested <= MOST_HELD else side
    new = F.when(F.col("__sm_folded").isNull(), F.col(column)).otherwise(F.try_element_at("__sm_codes", F.col(column)))
    return table.join(side, _folded(column) == F.col("__sm_folded"), "left").withColumn("__sm_new", new).drop("__sm_folded", "__sm_codes")


def _erased(table: DataFrame, column: str) -> DataFrame:
    """Rows with their new code; a changed customer loses name and email as well."""
    fixed = {name: F.lit(text) for name, text in ERASED_NAME.items()} | {"full_name": full_name(*map(F.lit, ERASED_NAME.values())),
                                                                         "email": F.lit(None).cast("string")}
    changed = ~F.col("__sm_new").eqNullSafe(F.col(column))
    personal = {name: F.when(changed, value).otherwise(F.col(name)) for name, value in fixed.items() if name in table.columns}
    return table.withColumns(personal | {column: F.col("__sm_new")}).drop("__sm_new")


def erase_customers(spark: SparkSession, curated: str, snapshot: str, requests: DataFrame, work: str) -> DataFrame:
    """Erase the customers whose ``customer_id`` is in ``requests`` from a published star and its staged raw tables.

    ``curated`` holds the star tables and ``snapshot`` the typed raw tables it was built
    from, each as a Parquet folder; the three that hold customer codes are overwritten.
    Whole copies without the erased data are first written to ``work``, a folder of the
    caller's for this one erasure.  If the run stops while tables are overwritten, call it
    again with the same ``work``.  Snapshots of other runs are not looked at.

    Returns (table_name, row_count, rows_changed, rows_left), where rows_left counts the
    rows that a repeated erasure would change: none.  Null requests are ignored.
    """
    paths = {"dim_customer": f"{curated}/dim_customer", "customer_master": f"{snapshot}/customer_master",
             "receipt_lines": f"{snapshot}/receipt_lines"}
    requested = requests.select("customer_id").distinct().count()

    def compared(codes: DataFrame) -> tuple[dict[str, DataFrame], list[tuple[str, int, int]]]:
        """Every table with its new codes, and how many rows these change."""
        tables = {name: with_new_code(spark.read.parquet(path), CODE_COLUMNS[name], codes, requested) for name, path in paths.items()}
        changed = lambda name: F.count_if(~F.col("__sm_new").eqNullSafe(F.col(CODE_COLUMNS[name])))
        return tables, [(name, *table.agg(F.count("*"), changed(name)).first()) for name, table in tables.items()]

    def codes_for(letter: str) -> DataFrame:
        return new_codes(spark.read.parquet(paths["dim_customer"]), requests, letter).persist()

    report = [tuple(row) for row in read_if_written(spark, f"{work}/report", REPORT).collect()]
    if not report:
        codes = codes_for(free_letter(*(spark.read.parquet(paths[name]) for name in ("dim_customer", "receipt_lines"))))
        tables, report = compared(codes)
        for name, _, changed in report:
            if changed:
                write_parquet(_erased(tables[name], CODE_COLUMNS[name]), f"{work}/{name}")
        codes.unpersist()
        write_parquet(spark.createDataFrame(report, REPORT).coalesce(1), f"{work}/report")
    for name, rows, changed in report:
        if changed:
            copy = spark.read.parquet(f"{work}/{name}")
            if copy.count() != rows:
                raise RuntimeError(f"the copy of {name} under {work} does not hold its {rows} rows")
            write_parquet(copy, paths[name])
    codes = codes_for("E")
    left = {name: changed for name, _, changed in compared(codes)[1]}
    codes.unpersist()
    return spark.createDataFrame([(*row, left[row[0]]) for row in report], f"{REPORT}, rows_left bigint")
