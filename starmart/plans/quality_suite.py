"""The star quality suite, raw-line checks, and the gated star transform.

The suite has nine checks, in this order: unique natural keys of the four
dimensions, not-null fact keys, and foreign keys from the fact to each
dimension.  ``transform_to_star_schema`` returns the five tables only after
the suite passes, raising one error that names every failed check otherwise.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import is_valid_iso_datetime
from starmart.operators.quality import (
    DataQualityError, check_foreign_key, check_not_null, check_range, check_unique,
    check_valid_text, ensure_quality, failed, numbered,
)
from starmart.plans.star import STAR_SQL, Star
from starmart.sources.tables import read_raw_bundle

LINE_COLUMNS = ["sale_id", "order_datetime", "store_id", "product_id", "customer_id",
                "quantity", "unit_price", "discount", "payment_type", "channel"]
FACT_NOT_NULL = ["sale_id", "date_sk", "store_sk", "product_sk", "customer_sk", "order_datetime"]


def star_checks(dim_customer: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
                dim_date: DataFrame, fact: DataFrame, customer_key: tuple[str, ...] = ("customer_code",)) -> DataFrame:
    """The nine-row report for a star given as five tables; each check is one pass over the columns it names."""
    return numbered([
        check_unique(dim_customer, list(customer_key)),
        check_unique(dim_product, ["product_code"]),
        check_unique(dim_store, ["store_code"]),
        check_unique(dim_date, ["date_key"]),
        check_not_null(fact, FACT_NOT_NULL),
        check_foreign_key(fact, dim_customer, "customer_sk", "customer_sk"),
        check_foreign_key(fact, dim_product, "product_sk", "product_sk"),
        check_foreign_key(fact, dim_store, "store_sk", "store_sk"),
        check_foreign_key(fact, dim_date, "date_sk", "date_sk"),
    ])


def star_quality_report_from_star(star: Star) -> DataFrame:
    """The nine checks over a star, as finished rows.

    The checked fact columns are kept while the checks run, so lines and
    dimensions are joined once, and are released afterwards.
    """
    fact = star.resolved_fact.select(FACT_NOT_NULL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = star_checks(star.dim_customer, star.dim_product, star.dim_store, star.dim_date, fact)
        return report.sparkSession.createDataFrame(report.collect(), report.schema)
    finally:
        fact.unpersist()


def star_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The nine checks over the star built from the raw tables under ``root``."""
    return star_quality_report_from_star(Star.from_root(spark, root).store_fact())


def timestamp_check(lines: DataFrame) -> DataFrame:
    """``timestamp:order_datetime``: null or not exact ISO text naming a real instant."""
    return check_valid_text(lines, "order_datetime", is_valid_iso_datetime("order_datetime"),
                            "timestamp:order_datetime")


def order_datetime_validation(spark: SparkSession, root: str) -> DataFrame:
    return timestamp_check(read_raw_bundle(spark, root)["receipt_lines"])


def line_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null counts over the sale line columns, in argument order."""
    return check_not_null(read_raw_bundle(spark, root)["receipt_lines"], LINE_COLUMNS)


def raw_unique_checks(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows of sale_id, of the line position, and of the customer id."""
    raw = read_raw_bundle(spark, root)
    return numbered(
        [check_unique(raw["receipt_lines"], ["sale_id"]),
         check_unique(raw["receipt_lines"], ["src_file", "src_line"]),
         check_unique(raw["customer_master"], ["customer_id"])],
        {"table_name": ["receipt_lines", "receipt_lines", "customer_master"]},
    ).select("check_order", "table_name", "name", "passed", "violations", "details")


def raw_foreign_key_checks(spark: SparkSession, root: str) -> DataFrame:
    """Line ids against master ids; the five smallest missing keys as details."""
    raw = read_raw_bundle(spark, root)
    lines = raw["receipt_lines"]
    return numbered([
        check_foreign_key(lines, raw["customer_master"], "customer_id", "customer_id"),
        check_foreign_key(lines, raw["product_catalog"], "product_id", "product_id"),
        check_foreign_key(lines, raw["store_master"], "store_id", "store_id"),
    ])


def price_quantity_limits(spark: SparkSession, root: str) -> DataFrame:
    """Inclusive range checks: quantity 1..100, price 0.01..500.00, discount 0..gross."""
    lines = read_raw_bundle(spark, root)["receipt_lines"]
    gross = F.col("quantity") * F.col("unit_price")
    report = numbered([
        check_range(lines, "quantity", F.lit(1), F.lit(100)),
        check_range(lines, "unit_price", F.lit("0.01").cast("decimal(10,2)"), F.lit("500.00").cast("decimal(10,2)")),
        check_range(lines, "discount", F.lit("0.00").cast("decimal(10,2)"), gross),
    ])
    return report.select("check_order", "name", "passed", "violations")


# -- the gated transform --------------------------------------------------------

def validate_timestamps(lines: DataFrame) -> None:
    """Raise before anything is built when a sale timestamp is null or invalid."""
    ensure_quality(timestamp_check(lines))


def transform_to_star_schema(bundle: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Raw bundle in, five gated star tables out; nothing is written.

    Columns bind by name (extras ignored, a missing one fails).  Timestamps are
    validated first, then the nine checks run; any failure raises one
    ``DataQualityError`` naming every failed check in check order.
    """
    star = Star(bundle)
    validate_timestamps(star.raw["receipt_lines"])
    ensure_quality(star_quality_report_from_star(star))
    return star.tables()


def gate_failures(bundle: dict[str, DataFrame]) -> tuple[DataFrame, DataQualityError | None]:
    """Run the gate over a star; return its failed report rows and the error raised."""
    star = Star(bundle)
    report = star_quality_report_from_star(star)
    try:
        ensure_quality(report)
    except DataQualityError as err:
        return failed(report), err
    return failed(report), None


def star_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per star table: row count and smallest and largest surrogate key."""
    keys = {"dim_customer": "customer_sk", "dim_product": "product_sk", "dim_store": "store_sk",
            "dim_date": "date_sk", "fact_sales": "sale_sk"}
    out = None
    for name, df in tables.items():
        row = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                     F.min(keys[name]).cast("bigint").alias("min_sk"),
                     F.max(keys[name]).cast("bigint").alias("max_sk"))
        out = row if out is None else out.unionByName(row)
    return out


def star_transform(spark: SparkSession, root: str) -> DataFrame:
    """Gate the star of the raw tables under ``root`` and summarise its tables."""
    return star_summary(transform_to_star_schema(read_raw_bundle(spark, root)))


# Reference SQL (DuckDB).  Each check is a select of (check_order, name, v,
# sample): v counts violations and sample is the details text when v > 0.

def _with(ctes: list[str]) -> str:
    return ("with " + ",\n".join(ctes)) if ctes else ""


def _star_ctes() -> list[str]:
    return [STAR_SQL.strip()[len("with"):].strip()]


def _report_sql(ctes: list[str], checks: list[str], with_order: bool = True) -> str:
    order = "cast(check_order as int) as check_order, " if with_order else ""
    return f"""{_with(ctes)}
select {order}name, v = 0 as passed, cast(v as bigint) as violations,
       case when v = 0 then null else sample end as details
from ({" union all ".join(checks)})
"""


def _unique_check_sql(order: int, table: str, cols: str) -> str:
    return (f"select {order} as check_order, 'unique:{cols}' as name, v, "
            f"cast(v as varchar) || ' duplicate rows' as sample "
            f"from (select coalesce(sum(n - 1), 0) as v from (select count(*) as n from {table} group by {cols}))")


def _not_null_check_sql(order: int, table: str, cols: list[str]) -> str:
    counts = ", ".join(f"count(*) filter (where {c} is null) as {c}" for c in cols)
    parts = ", ".join(f"case when {c} > 0 then '{c}=' || cast({c} as varchar) end" for c in cols)
    return (f"select {order} as check_order, 'not_null:{', '.join(cols)}' as name, "
            f"{' + '.join(cols)} as v, concat_ws(', ', {parts}) as sample from (select {counts} from {table})")


def _missing_cte(order: int, fact: str, fact_col: str, dim: str, dim_col: str) -> str:
    return (f"m{order} as (select distinct {fact_col} as k from {fact} where {fact_col} is null "
            f"or {fact_col} not in (select {dim_col} from {dim} where {dim_col} is not null))")


def _fk_check_sql(order: int, fact_col: str, dim_col: str) -> str:
    return (f"select {order} as check_order, 'fk:{fact_col}->{dim_col}' as name, "
            f"(select count(*) from m{order}) as v, "
            f"(select string_agg(coalesce(cast(k as varchar), 'null'), ', ' order by k asc nulls last) "
            f"from (select k from m{order} order by k asc nulls last limit 5)) as sample")


CHECK_NOT_NULL_SQL = _report_sql([], [_not_null_check_sql(1, "receipt_lines", LINE_COLUMNS)], with_order=False)

CHECK_UNIQUE_SQL = """
select r.check_order, t.table_name, r.name, r.passed, r.violations, r.details
from ({report}) r
join (values (1, 'receipt_lines'), (2, 'receipt_lines'), (3, 'customer_master')) t(check_order, table_name)
  on r.check_order = t.check_order
""".format(report=_report_sql([], [
    _unique_check_sql(1, "receipt_lines", "sale_id"),
    _unique_check_sql(2, "receipt_lines", "src_file, src_line"),
    _unique_check_sql(3, "customer_master", "customer_id"),
]))

CHECK_FOREIGN_KEY_SQL = _report_sql(
    [_missing_cte(1, "receipt_lines", "customer_id", "customer_master", "customer_id"),
     _missing_cte(2, "receipt_lines", "product_id", "product_catalog", "product_id"),
     _missing_cte(3, "receipt_lines", "store_id", "store_master", "store_id")],
    [_fk_check_sql(1, "customer_id", "customer_id"),
     _fk_check_sql(2, "product_id", "product_id"),
     _fk_check_sql(3, "store_id", "store_id")])

QUALITY_REPORT_SQL = _report_sql(
    _star_ctes() + [
        _missing_cte(6, "fact_sales", "customer_sk", "dim_customer", "customer_sk"),
        _missing_cte(7, "fact_sales", "product_sk", "dim_product", "product_sk"),
        _missing_cte(8, "fact_sales", "store_sk", "dim_store", "store_sk"),
        _missing_cte(9, "fact_sales", "date_sk", "dim_date", "date_sk")],
    [_unique_check_sql(1, "dim_customer", "customer_code"),
     _unique_check_sql(2, "dim_product", "product_code"),
     _unique_check_sql(3, "dim_store", "store_code"),
     _unique_check_sql(4, "dim_date", "date_key"),
     _not_null_check_sql(5, "fact_sales", FACT_NOT_NULL),
     _fk_check_sql(6, "customer_sk", "customer_sk"),
     _fk_check_sql(7, "product_sk", "product_sk"),
     _fk_check_sql(8, "store_sk", "store_sk"),
     _fk_check_sql(9, "date_sk", "date_sk")])

ORDER_DATETIME_VALIDATION_SQL = """
with bad as (
  select order_datetime as t from receipt_lines
  where order_datetime is null
     or not regexp_full_match(order_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
     or try_strptime(order_datetime, '%Y-%m-%dT%H:%M:%S') is null),
s as (select string_agg(coalesce(t, 'null'), ', ' order by t asc nulls last) as sample
      from (select distinct t from bad order by t asc nulls last limit 5))
select 'timestamp:order_datetime' as name, count(*) = 0 as passed, cast(count(*) as bigint) as violations,
       case when count(*) = 0 then null else (select sample from s) end as details
from bad
"""

PRICE_QUANTITY_LIMITS_SQL = """
select cast(check_order as int) as check_order, name, v = 0 as passed, cast(v as bigint) as violations from (
  select 1 as check_order, 'range:quantity' as name,
         count(*) filter (where quantity < 1 or quantity > 100) as v from receipt_lines
  union all
  select 2, 'range:unit_price', count(*) filter (where unit_price < 0.01 or unit_price > 500.00) from receipt_lines
  union all
  select 3, 'range:discount', count(*) filter (where quantity * unit_price is not null
                                         and (discount < 0 or discount > quantity * unit_price)) from receipt_lines)
"""
