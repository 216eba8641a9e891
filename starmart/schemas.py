"""Declared schemas of the raw, curated and warehouse tables.

Raw tables are bound by column name (never by position) to these types;
extra input columns are dropped and a missing declared column fails.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw landing tables, in the order the exports list their columns.
CUSTOMER_MASTER = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("loyalty_tier", T.StringType()),
    T.StructField("signup_date", T.StringType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.LongType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("unit_cost", T.DecimalType(10, 2)),
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.LongType()),
])

STORE_MASTER = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("store_format", T.StringType()),
    T.StructField("opening_date", T.StringType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.LongType()),
])

CALENDAR_REF = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("full_date", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.LongType()),
])

RECEIPT_LINES = T.StructType([
    T.StructField("sale_id", T.StringType()),
    T.StructField("order_datetime", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("discount", T.DecimalType(10, 2)),
    T.StructField("payment_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "customer_master": CUSTOMER_MASTER,
    "product_catalog": PRODUCT_CATALOG,
    "store_master": STORE_MASTER,
    "calendar_ref": CALENDAR_REF,
    "receipt_lines": RECEIPT_LINES,
}

# The ten business columns of a sale line, sale_id through channel.
LINE_CONTENT_COLUMNS: tuple[str, ...] = (
    "sale_id", "order_datetime", "store_id", "product_id", "customer_id",
    "quantity", "unit_price", "discount", "payment_type", "channel",
)

# Curated star tables.
DIM_CUSTOMER = T.StructType([
    T.StructField("customer_sk", T.IntegerType()),
    T.StructField("customer_code", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("loyalty_tier", T.StringType()),
    T.StructField("signup_date", T.DateType()),
])

DIM_PRODUCT = T.StructType([
    T.StructField("product_sk", T.IntegerType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("unit_cost", T.DecimalType(10, 2)),
    T.StructField("premium_flag", T.BooleanType()),
])

DIM_STORE = T.StructType([
    T.StructField("store_sk", T.IntegerType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("store_format", T.StringType()),
    T.StructField("opening_date", T.DateType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_sk", T.IntegerType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("is_weekend", T.IntegerType()),
])

FACT_SALES = T.StructType([
    T.StructField("sale_sk", T.LongType()),
    T.StructField("sale_id", T.StringType()),
    T.StructField("date_sk", T.IntegerType()),
    T.StructField("store_sk", T.IntegerType()),
    T.StructField("product_sk", T.IntegerType()),
    T.StructField("customer_sk", T.IntegerType()),
    T.StructField("order_datetime", T.TimestampNTZType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("discount", T.DecimalType(10, 2)),
    T.StructField("gross_amount", T.DecimalType(12, 2)),
    T.StructField("net_amount", T.DecimalType(12, 2)),
    T.StructField("payment_type", T.StringType()),
    T.StructField("channel", T.StringType()),
])

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_store": DIM_STORE,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
}

# Publication order of the star tables.
STAR_TABLES: tuple[str, ...] = tuple(STAR_SCHEMAS)
