"""Typed warehouse tables in the Spark catalog, the daily view, and layouts.

The warehouse definitions fix text widths (in characters), not-null columns
and unique surrogate keys.  Spark's file tables accept ``VARCHAR(n)`` and
``NOT NULL`` but do not enforce ``NOT NULL``, and reject identity keys, so the
rules are checked here, per table, before any insert: a violating table is
refused whole and keeps its previous content, the others are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.reports import SALES_DAILY_CHANNEL_SQL, sales_daily_channel_from_star
from starmart.plans.star import STAR_SQL, Star
from starmart.schemas import STAR_SCHEMAS, STAR_TABLES
from starmart.session import fresh_workspace
from starmart.sources.tables import read_raw_bundle


@dataclass(frozen=True)
class TableRules:
    key: str
    widths: dict[str, int]
    not_null: list[str]
    nullable: list[str] = field(default_factory=list)


# The warehouse definitions of the five star tables.
WAREHOUSE_RULES: dict[str, TableRules] = {
    "dim_customer": TableRules(
        "customer_sk",
        {"customer_code": 10, "full_name": 120, "email": 150, "city": 60, "state": 2, "loyalty_tier": 20},
        ["customer_sk", "customer_code", "full_name"]),
    "dim_product": TableRules(
        "product_sk",
        {"product_code": 10, "product_name": 120, "category": 60, "sub_category": 60, "brand": 60},
        ["product_sk", "product_code", "product_name", "premium_flag"]),
    "dim_store": TableRules(
        "store_sk",
        {"store_code": 10, "store_name": 120, "city": 60, "state": 2, "region": 30, "store_format": 40},
        ["store_sk", "store_code", "store_name"]),
    "dim_date": TableRules(
        "date_sk", {"month_name": 20},
        ["date_sk", "date_key", "full_date", "day", "month", "month_name", "quarter", "year", "is_weekend"]),
    "fact_sales": TableRules(
        "sale_sk", {"payment_type": 40, "channel": 40},
        ["sale_sk", "date_sk", "store_sk", "product_sk", "customer_sk", "order_datetime", "quantity",
         "unit_price", "discount", "gross_amount", "net_amount"]),
}


def _sql_type(dt) -> str:
    return dt.simpleString().upper()


def table_ddl(schema_name: str, table: str) -> str:
    """``CREATE TABLE IF NOT EXISTS`` with widths and not-null, as Parquet."""
    rules = WAREHOUSE_RULES[table]
    cols = []
    for f in STAR_SCHEMAS[table].fields:
        typ = f"VARCHAR({rules.widths[f.name]})" if f.name in rules.widths else _sql_type(f.dataType)
        null = " NOT NULL" if f.name in rules.not_null else ""
        cols.append(f"`{f.name}` {typ}{null}")
    return f"CREATE TABLE IF NOT EXISTS `{schema_name}`.`{table}` ({', '.join(cols)}) USING parquet"


def create_warehouse(spark: SparkSession, schema_name: str, location: str | None = None) -> None:
    """Create the schema and the five typed tables if absent."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema_name}`{loc}")
    for table in STAR_TABLES:
        spark.sql(table_ddl(schema_name, table))


def violation_flags(df: DataFrame, table: str) -> list[tuple[str, str, object, object]]:
    """(column, rule, violating-row predicate, example value) for every rule of ``table``."""
    rules = WAREHOUSE_RULES[table]
    out = []
    for col, width in rules.widths.items():
        c = F.col(col)
        out.append((col, "width", F.coalesce(F.char_length(c) > width, F.lit(False)), c.cast("string")))
    for col in rules.not_null:
        out.append((col, "not_null", F.col(col).isNull(), F.lit(None).cast("string")))
    return out


def constraint_violations(df: DataFrame, table: str) -> DataFrame:
    """One row per (column, rule) with violating rows: count and smallest example.

    Width and not-null rules are evaluated in one aggregation pass; the unique
    rule counts rows whose key value repeats (a grouping on the key).
    """
    flags = violation_flags(df, table)
    aggs = []
    for i, (_, _, bad, example) in enumerate(flags):
        aggs.append(F.count_if(bad).alias(f"__sm_n{i}"))
        aggs.append(F.min(F.when(bad, example)).alias(f"__sm_e{i}"))
    per_rule = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"__sm_n{i}").alias("violations"), F.col(f"__sm_e{i}").alias("example"))
        for i, (col, rule, _, _) in enumerate(flags)]))
    simple = per_rule.select(rows.alias("r")).select("r.*")
    key = WAREHOUSE_RULES[table].key
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("__sm_n"))
                  .where((F.col("__sm_n") > 1) & F.col(key).isNotNull())
                  .agg(F.coalesce(F.sum("__sm_n"), F.lit(0)).alias("violations"),
                       F.min(F.col(key).cast("string")).alias("example"))
                  .select(F.lit(key).alias("column_name"), F.lit("unique").alias("rule"), "violations", "example"))
    both = simple.unionByName(repeated).where(F.col("violations") > 0)
    return both.select(F.lit(table).alias("table_name"), "column_name", "rule",
                       F.col("violations").cast("bigint").alias("violations"), "example")


def violating_rows(df: DataFrame, table: str) -> DataFrame:
    """One row: how many rows break any rule of ``table``."""
    flags = violation_flags(df, table)
    key = WAREHOUSE_RULES[table].key
    any_bad = F.lit(False)
    for _, _, bad, _ in flags:
        any_bad = any_bad | bad
    per_key = df.groupBy(key).agg(F.count("*").alias("__sm_rows"), F.count_if(any_bad).alias("__sm_bad"))
    repeated = (F.col("__sm_rows") > 1) & F.col(key).isNotNull()
    return per_key.agg(F.coalesce(F.sum(F.when(repeated, F.col("__sm_rows")).otherwise(F.col("__sm_bad"))), F.lit(0)).alias("violations"))


def star_constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in STAR_TABLES:
        part = constraint_violations(tables[name], name)
        out = part if out is None else out.unionByName(part)
    return out


def _rule_checks_sql() -> str:
    parts = []
    for table, rules in WAREHOUSE_RULES.items():
        for col, width in rules.widths.items():
            bad = f"length({col}) > {width}"
            parts.append(f"select '{table}' as table_name, '{col}' as column_name, 'width' as rule, "
                         f"count(*) filter (where {bad}) as violations, "
                         f"min({col}) filter (where {bad}) as example from {table}")
        for col in rules.not_null:
            parts.append(f"select '{table}', '{col}', 'not_null', count(*) filter (where {col} is null), "
                         f"cast(null as varchar) from {table}")
        parts.append(f"select '{table}', '{rules.key}', 'unique', coalesce(sum(n), 0), min(cast(k as varchar)) "
                     f"from (select {rules.key} as k, count(*) as n from {table} where {rules.key} is not null "
                     f"group by 1 having count(*) > 1)")
    return "\nunion all\n".join(parts)


WAREHOUSE_CONSTRAINT_VIOLATIONS_SQL = STAR_SQL + """
select table_name, column_name, rule, cast(violations as bigint) as violations, example from (
""" + _rule_checks_sql() + """
) where violations > 0
"""


def warehouse_constraint_violations(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rule violations of the star built from ``raw_root``, before any load."""
    return star_constraint_violations(Star(read_raw_bundle(spark, raw_root)).store_fact().tables())


def load_warehouse(spark: SparkSession, tables: dict[str, DataFrame], schema_name: str,
                   location: str | None = None) -> DataFrame:
    """Create the warehouse if absent and load each star table that passes its rules.

    Returns (table_name, loaded, row_count, violations): rows now held by the
    catalog table (its previous content when refused) and violating rows.
    """
    create_warehouse(spark, schema_name, location)
    results = []
    for name in STAR_TABLES:
        bad = violating_rows(tables[name], name).collect()[0]["violations"]
        target = f"`{schema_name}`.`{name}`"
        if bad == 0:
            cols = [f.name for f in STAR_SCHEMAS[name].fields]
            tables[name].select(*cols).write.insertInto(target, overwrite=True)
        held = spark.table(target).count()
        results.append((name, bad == 0, held, bad))
    return spark.createDataFrame(results, "table_name string, loaded boolean, row_count bigint, violations bigint")


def _fresh_schema(spark: SparkSession, label: str) -> tuple[str, str]:
    location = fresh_workspace(spark, label)
    return f"starmart_{location.rsplit('-', 1)[-1]}", location


def warehouse_load(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load the star of ``raw_root`` into a fresh warehouse schema."""
    schema_name, location = _fresh_schema(spark, "warehouse")
    return load_warehouse(spark, Star(read_raw_bundle(spark, raw_root)).store_fact().tables(), schema_name, location)


# -- published star as catalog tables, the view and layouts ---------------------------

VIEW_NAME = "vw_sales_daily_channel"


def publish_catalog_tables(tables: dict[str, DataFrame], schema_name: str) -> None:
    """Publish (replace) the star tables as catalog tables of ``schema_name``."""
    for name in STAR_TABLES:
        tables[name].write.mode("overwrite").format("parquet").saveAsTable(f"`{schema_name}`.`{name}`")


def register_daily_channel_view(spark: SparkSession, schema_name: str) -> str:
    """(Re)define the daily-sales-by-channel view over the published star.

    ``sale_sk`` is unique, so fact rows are counted; they are summed per date key
    before the dates are joined, so few rows are shuffled.
    """
    view = f"`{schema_name}`.`{VIEW_NAME}`"
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        WITH by_key AS (
          SELECT date_sk, channel, SUM(net_amount) AS net, SUM(quantity) AS pieces, COUNT(*) AS fact_rows
          FROM `{schema_name}`.`fact_sales` GROUP BY date_sk, channel)
        SELECT full_date, channel, CAST(SUM(net) AS DECIMAL(22,2)) AS total_net_amount,
               CAST(SUM(pieces) AS BIGINT) AS total_quantity, SUM(fact_rows) AS transactions
        FROM by_key JOIN `{schema_name}`.`dim_date` USING (date_sk)
        GROUP BY full_date, channel""")
    return view


def warehouse_daily_channel_view(spark: SparkSession, raw_root: str) -> DataFrame:
    """Publish the star to a fresh schema, register the view and query it."""
    schema_name, location = _fresh_schema(spark, "view")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema_name}` LOCATION '{location}'")
    publish_catalog_tables(Star(read_raw_bundle(spark, raw_root)).store_fact().tables(), schema_name)
    return spark.table(register_daily_channel_view(spark, schema_name))


WAREHOUSE_DAILY_CHANNEL_VIEW_SQL = SALES_DAILY_CHANNEL_SQL


def write_bucketed_fact(fact: DataFrame, table: str, buckets: int | None = None) -> None:
    """Write the fact bucketed by ``store_sk``, the warehouse distribution key.

    There are as many buckets as the session has shuffle partitions, unless given.

    Before the write, rows are range-partitioned on (bucket id, salt): the
    bucket id is the one Spark's bucketing computes, and the salt (from
    ``sale_sk``) splits a bucket over several tasks.  Each task then writes
    files for about one bucket, and a store holding a large share of all lines
    is spread over many tasks instead of one.
    """
    target = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = buckets or target
    per_bucket = max(1, -(-target // buckets))
    bucket_id = F.pmod(F.hash("store_sk"), F.lit(buckets))
    salt = F.pmod(F.xxhash64("sale_sk"), F.lit(per_bucket))
    spread = fact.repartitionByRange(buckets * per_bucket, bucket_id, salt)
    (spread.write.mode("overwrite").format("parquet")
           .bucketBy(buckets, "store_sk").sortBy("store_sk").saveAsTable(table))


def store_totals(fact: DataFrame) -> DataFrame:
    """Rows and net amount per store_sk (no exchange on a table bucketed by it)."""
    return fact.groupBy("store_sk").agg(F.count(F.lit(1)).alias("row_count"),
                                        F.sum("net_amount").cast("decimal(22,2)").alias("total_net_amount"))


def fact_store_bucketed(spark: SparkSession, raw_root: str, buckets: int | None = None) -> DataFrame:
    schema_name, location = _fresh_schema(spark, "bucketed")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema_name}` LOCATION '{location}'")
    table = f"`{schema_name}`.`fact_sales`"
    write_bucketed_fact(Star(read_raw_bundle(spark, raw_root)).store_fact().fact_sales, table, buckets)
    return store_totals(spark.table(table))


FACT_STORE_BUCKETED_SQL = STAR_SQL + """
select store_sk, count(*) as row_count, cast(sum(net_amount) as decimal(22,2)) as total_net_amount
from fact_sales group by store_sk
"""


def materialise_daily_channel(spark: SparkSession, star: Star, schema_name: str,
                              table: str = "daily_channel_sales") -> DataFrame:
    """Rewrite the daily-sales-by-channel table (never appended) and read it back."""
    target = f"`{schema_name}`.`{table}`"
    sales_daily_channel_from_star(star).write.mode("overwrite").format("parquet").saveAsTable(target)
    return spark.table(target)


def daily_channel_materialize(spark: SparkSession, raw_root: str) -> DataFrame:
    schema_name, location = _fresh_schema(spark, "daily")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema_name}` LOCATION '{location}'")
    return materialise_daily_channel(spark, Star(read_raw_bundle(spark, raw_root)), schema_name)


DAILY_CHANNEL_MATERIALIZE_SQL = SALES_DAILY_CHANNEL_SQL
