"""How customers come back, and which products they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.keys import written
from starmart.plans.star import STAR_SQL, Star


def cohort_retention_from_star(star: Star) -> DataFrame:
    """Per month of first purchase and whole months since: how many of those customers buy."""
    month = F.trunc(F.col("order_datetime").cast("date"), "MM")
    bought = star.lines(customer=["customer_sk"]).groupBy("customer_sk").agg(F.collect_set(month).alias("months"))
    cohort = F.array_min("months").alias("cohort_month")
    active = bought.select(cohort, F.explode("months").alias("month"))
    after = F.months_between("month", "cohort_month").cast("int").alias("months_after")
    counted = active.groupBy("cohort_month", after).agg(F.count("*").alias("customers"))
    everyone = F.max("customers").over(Window.partitionBy("cohort_month"))  # all of a cohort buy in its first month
    return counted.select("cohort_month", "months_after", "customers", everyone.alias("cohort_customers"),
                          (F.col("customers") / everyone).alias("retention"))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention_from_star(Star.from_root(spark, root))


CUSTOMER_COHORT_RETENTION_SQL = STAR_SQL + """,
active as (select distinct customer_sk, cast(date_trunc('month', order_datetime) as date) as month from fact_sales),
dated as (select *, min(month) over (partition by customer_sk) as cohort_month from active),
sized as (select cohort_month, count(distinct customer_sk) as cohort_customers from dated group by 1)
select cohort_month, cast(datediff('month', cohort_month, month) as int) as months_after, count(*) as customers,
       any_value(cohort_customers) as cohort_customers, count(*) / any_value(cohort_customers) as retention
from dated join sized using (cohort_month) group by 1, 2
"""


def products_bought_together_from_star(star: Star) -> DataFrame:
    """Pairs of products on the same receipt, and how much more often than by chance (lift).

    A receipt holds few products, so pairs are made per receipt and summed.
    """
    lines = star.lines(product=["product_code"])
    baskets = written(lines.groupBy("sale_id").agg(F.array_sort(F.collect_set("product_code")).alias("products")), "baskets")
    later = lambda code, i: F.transform(F.slice("products", i + 2, F.size("products")), lambda other: F.struct(code.alias("product_a"), other.alias("product_b")))
    pairs = (baskets.select(F.inline(F.flatten(F.transform("products", later))))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("receipts_both")))
    held = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("receipts"))
    all_receipts = F.lit(baskets.count())
    counted = pairs.join(held.toDF("product_a", "receipts_a"), "product_a").join(held.toDF("product_b", "receipts_b"), "product_b")
    lift = F.col("receipts_both").cast("double") * all_receipts / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return counted.select("product_a", "product_b", "receipts_both", "receipts_a", "receipts_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together_from_star(Star.from_root(spark, root))


PRODUCTS_BOUGHT_TOGETHER_SQL = STAR_SQL + """,
held as (select distinct sale_id, product_code from fact_sales join dim_product using (product_sk)),
per_product as (select product_code, count(*) as n from held group by 1)
select a.product_code as product_a, b.product_code as product_b, count(*) as receipts_both,
       any_value(x.n) as receipts_a, any_value(y.n) as receipts_b,
       cast(count(*) as double) * (select count(distinct sale_id) from held) / (cast(any_value(x.n) as double) * any_value(y.n)) as lift
from held a join held b on a.sale_id = b.sale_id and a.product_code < b.product_code
join per_product x on x.product_code = a.product_code join per_product y on y.product_code = b.product_code
group by 1, 2
"""
