"""Dimension builders: customer, product, store and date.

Every dimension is fully rebuilt from its source on each run.  Attributes are
copied as delivered (no cleaning, recasing or deduplication of master rows);
the surrogate key is dense (1..N) in source order, i.e. ``src_file`` then
``src_line``, or ``date_key`` for dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import full_name, premium_flag
from starmart.functions.dates import MONTH_NAMES_PT, calendar_columns, to_day
from starmart.operators.dedup import first_per_key, priority_union
from starmart.operators.keys import bucketed_key, positional_key

SOURCE_ORDER = ["src_file", "src_line"]


def customer_attributes(customers: DataFrame) -> DataFrame:
    """Customer dimension columns without the key, plus the source position."""
    return customers.select(
        F.col("customer_id").alias("customer_code"),
        full_name("first_name", "last_name").alias("full_name"),
        "email", "city", "state", "loyalty_tier",
        F.col("signup_date").cast("date").alias("signup_date"),
        *SOURCE_ORDER,
    )


def product_attributes(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("product_id").alias("product_code"),
        "product_name", "category", "sub_category", "brand", "unit_cost",
        premium_flag("unit_cost").alias("premium_flag"),
        *SOURCE_ORDER,
    )


def store_attributes(stores: DataFrame) -> DataFrame:
    return stores.select(
        F.col("store_id").alias("store_code"),
        "store_name", "city", "state", "region", "store_format",
        F.col("opening_date").cast("date").alias("opening_date"),
        *SOURCE_ORDER,
    )


def _keyed_by_source(attrs: DataFrame, key: str) -> DataFrame:
    return positional_key(attrs, key, key_type="int").drop(*SOURCE_ORDER)


def build_dim_customer(customers: DataFrame) -> DataFrame:
    """One row per customer master row: key, code, full name, copied attributes."""
    return _keyed_by_source(customer_attributes(customers), "customer_sk")


def build_dim_product(products: DataFrame) -> DataFrame:
    """One row per catalog row: key, code, copied attributes, premium flag."""
    return _keyed_by_source(product_attributes(products), "product_sk")


def build_dim_store(stores: DataFrame) -> DataFrame:
    """One row per store master row: key, code, copied attributes."""
    return _keyed_by_source(store_attributes(stores), "store_sk")


def sale_days(lines: DataFrame) -> DataFrame:
    """Distinct calendar days of the sale timestamps (wall clock, no zone shift).

    Deduplicating days before computing attributes keeps the work proportional
    to the number of days, not lines; the aggregation is partial per task.
    """
    return lines.select(to_day("order_datetime").alias("d")).where(F.col("d").isNotNull()).distinct()


def date_attributes(lines: DataFrame, month_names: tuple[str, ...] = MONTH_NAMES_PT) -> DataFrame:
    """Calendar rows derived from the distinct sale days (calendar quarter)."""
    return sale_days(lines).select(*calendar_columns("d", month_names))


DATE_COLUMNS = ["date_key", "full_date", "day", "month", "month_name", "quarter", "year", "is_weekend"]


def date_candidates(calendar: DataFrame, lines: DataFrame,
                    month_names: tuple[str, ...] = MONTH_NAMES_PT) -> DataFrame:
    """Supplied calendar rows first, then derived rows, with their precedence."""
    supplied = calendar.select(
        "date_key", F.col("full_date").cast("date").alias("full_date"), "day", "month",
        "month_name", "quarter", "year", "is_weekend", "src_file", "src_line")
    derived = date_attributes(lines, month_names)
    return priority_union([supplied, derived], "source_rank")


def date_rows(calendar: DataFrame, lines: DataFrame,
              month_names: tuple[str, ...] = MONTH_NAMES_PT) -> DataFrame:
    """One row per date_key: the supplied calendar wins, earliest calendar row first.

    Also returns ``source_rank`` (0 calendar, 1 derived) for audits.
    """
    candidates = date_candidates(calendar, lines, month_names)
    kept = first_per_key(candidates, ["date_key"], ["source_rank", "src_file", "src_line"])
    return kept.select(*DATE_COLUMNS, "source_rank")


def build_dim_date(calendar: DataFrame, lines: DataFrame,
                   month_names: tuple[str, ...] = MONTH_NAMES_PT) -> DataFrame:
    """Supplied calendar plus sale days it lacks, keyed 1..N by ascending date_key."""
    rows = date_rows(calendar, lines, month_names).drop("source_rank")
    return bucketed_key(rows, [F.floor(F.col("date_key") / F.lit(100))], ["date_key"], "date_sk", key_type="int")
