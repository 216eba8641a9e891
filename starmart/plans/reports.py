"""Analytic reports over the star.

Each report is a grouped aggregation over resolved sale lines joined to only
the dimension columns it needs.  Text groups are exact (case and spaces
matter) and a null value is its own group.  Sums skip nulls and are null when
every value is null.  A fact-row count is ``count(*)``, equal to the distinct
count of ``sale_sk``, so no report needs the global fact numbering.

Every report has the signature ``(spark, root) -> DataFrame`` where ``root``
holds the five raw tables, plus a ``*_from_star`` form taking a ``Star``.
Reference SQL (DuckDB, over the raw tables) sits beside each report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.columns import share
from starmart.functions.dates import to_day
from starmart.plans.star import STAR_SQL, Star


def money_sum(c: str | Column, alias: str | None = None) -> Column:
    """Sum of a money column as DECIMAL(22,2), nulls skipped."""
    col = F.col(c) if isinstance(c, str) else c
    out = F.sum(col).cast("decimal(22,2)")
    return out.alias(alias or (c if isinstance(c, str) else "sum"))


def lines_count(alias: str = "lines") -> Column:
    return F.count(F.lit(1)).alias(alias)


def ratio(num: str, den: str) -> Column:
    return share(F.col(num), F.col(den))


# -- daily sales by channel --------------------------------------------------

def sales_daily_channel_from_star(star: Star) -> DataFrame:
    """Net amount, quantity and fact rows per (full_date, channel)."""
    lines = star.lines(date=["full_date"])
    return lines.groupBy("full_date", "channel").agg(
        money_sum("net_amount", "total_net_amount"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("transactions"),
    )


def sales_daily_channel(spark: SparkSession, root: str) -> DataFrame:
    return sales_daily_channel_from_star(Star.from_root(spark, root))


SALES_DAILY_CHANNEL_SQL = STAR_SQL + """
select d.full_date, f.channel,
       cast(sum(f.net_amount) as decimal(22,2)) as total_net_amount,
       cast(sum(f.quantity) as bigint) as total_quantity,
       count(distinct f.sale_sk) as transactions
from fact_sales f join dim_date d on f.date_sk = d.date_sk
group by d.full_date, f.channel
"""


# -- daily sales per store ---------------------------------------------------

def sales_daily_store_from_star(star: Star) -> DataFrame:
    lines = star.by_receipt(star.lines(store=["store_sk", "store_code"], date=["full_date"]))
    return lines.groupBy("full_date", "store_sk", "store_code").agg(
        money_sum("net_amount"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        lines_count(),
        F.count_distinct("sale_id").alias("receipts"),
    )


def sales_daily_store(spark: SparkSession, root: str) -> DataFrame:
    return sales_daily_store_from_star(Star.from_root(spark, root))


SALES_DAILY_STORE_SQL = STAR_SQL + """
select d.full_date, f.store_sk, s.store_code,
       cast(sum(f.net_amount) as decimal(22,2)) as net_amount,
       cast(sum(f.quantity) as bigint) as quantity,
       count(*) as lines, count(distinct f.sale_id) as receipts
from fact_sales f join dim_date d on f.date_sk = d.date_sk
join dim_store s on f.store_sk = s.store_sk
group by d.full_date, f.store_sk, s.store_code
"""


# -- monthly sales per region ------------------------------------------------

def sales_monthly_region_from_star(star: Star) -> DataFrame:
    lines = star.lines(store=["store_sk", "region"], date=["year", "month"])
    return lines.groupBy("year", "month", "region").agg(
        money_sum("net_amount"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        lines_count(),
        F.count_distinct("store_sk").alias("stores"),
    )


def sales_monthly_region(spark: SparkSession, root: str) -> DataFrame:
    return sales_monthly_region_from_star(Star.from_root(spark, root))


SALES_MONTHLY_REGION_SQL = STAR_SQL + """
select d.year, d.month, s.region,
       cast(sum(f.net_amount) as decimal(22,2)) as net_amount,
       cast(sum(f.quantity) as bigint) as quantity,
       count(*) as lines, count(distinct f.store_sk) as stores
from fact_sales f join dim_date d on f.date_sk = d.date_sk
join dim_store s on f.store_sk = s.store_sk
group by d.year, d.month, s.region
"""


# -- margin per product ------------------------------------------------------

def product_margin_from_star(star: Star) -> DataFrame:
    lines = star.lines(product=["product_sk", "product_code", "category", "unit_cost"])
    per = lines.groupBy("product_sk", "product_code", "category").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum("net_amount"),
        F.sum(F.col("quantity") * F.col("unit_cost")).cast("decimal(22,2)").alias("cost_amount"),
    )
    margin = (F.col("net_amount") - F.col("cost_amount")).cast("decimal(22,2)")
    return per.withColumn("margin_amount", margin).withColumn(
        "margin_pct", ratio("margin_amount", "net_amount"))


def product_margin(spark: SparkSession, root: str) -> DataFrame:
    return product_margin_from_star(Star.from_root(spark, root))


PRODUCT_MARGIN_SQL = STAR_SQL + """
select product_sk, product_code, category, quantity, net_amount, cost_amount,
       cast(net_amount - cost_amount as decimal(22,2)) as margin_amount,
       case when net_amount = 0 then null
            else cast(cast(net_amount - cost_amount as decimal(22,2)) as double) / cast(net_amount as double) end as margin_pct
from (
  select f.product_sk, p.product_code, p.category,
         cast(sum(f.quantity) as bigint) as quantity,
         cast(sum(f.net_amount) as decimal(22,2)) as net_amount,
         cast(sum(f.quantity * p.unit_cost) as decimal(22,2)) as cost_amount
  from fact_sales f join dim_product p on f.product_sk = p.product_sk
  group by f.product_sk, p.product_code, p.category)
"""


# -- premium share per channel -----------------------------------------------

def premium_share_by_channel_from_star(star: Star) -> DataFrame:
    lines = star.lines(product=["premium_flag"])
    zero = F.lit(0).cast("decimal(22,2)")
    return lines.groupBy("channel").agg(
        lines_count(),
        F.count_if(F.col("premium_flag")).alias("premium_lines"),
        F.coalesce(money_sum("net_amount"), zero).alias("total_net_amount"),
        F.coalesce(F.sum(F.when(F.col("premium_flag"), F.col("net_amount"))).cast("decimal(22,2)"),
                   zero).alias("premium_net_amount"),
    ).withColumn("premium_share", ratio("premium_net_amount", "total_net_amount"))


def premium_share_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return premium_share_by_channel_from_star(Star.from_root(spark, root))


PREMIUM_SHARE_BY_CHANNEL_SQL = STAR_SQL + """
select channel, lines, premium_lines, total_net_amount, premium_net_amount,
       case when total_net_amount = 0 then null
            else cast(premium_net_amount as double) / cast(total_net_amount as double) end as premium_share
from (
  select f.channel, count(*) as lines, count(*) filter (where p.premium_flag) as premium_lines,
         coalesce(cast(sum(f.net_amount) as decimal(22,2)), 0) as total_net_amount,
         coalesce(cast(sum(f.net_amount) filter (where p.premium_flag) as decimal(22,2)), 0) as premium_net_amount
  from fact_sales f join dim_product p on f.product_sk = p.product_sk
  group by f.channel)
"""


# -- sales per loyalty tier --------------------------------------------------

def loyalty_tier_sales_from_star(star: Star) -> DataFrame:
    lines = star.lines(customer=["customer_sk", "loyalty_tier"])
    return lines.groupBy("loyalty_tier").agg(
        F.count_distinct("customer_sk").alias("customers"),
        lines_count(),
        money_sum("net_amount"),
    ).withColumn("net_per_customer", ratio("net_amount", "customers"))


def loyalty_tier_sales(spark: SparkSession, root: str) -> DataFrame:
    return loyalty_tier_sales_from_star(Star.from_root(spark, root))


LOYALTY_TIER_SALES_SQL = STAR_SQL + """
select loyalty_tier, customers, lines, net_amount,
       cast(net_amount as double) / cast(customers as double) as net_per_customer
from (
  select c.loyalty_tier, count(distinct f.customer_sk) as customers, count(*) as lines,
         cast(sum(f.net_amount) as decimal(22,2)) as net_amount
  from fact_sales f join dim_customer c on f.customer_sk = c.customer_sk
  group by c.loyalty_tier)
"""


# -- monthly payment mix -----------------------------------------------------

def payment_mix_monthly_from_star(star: Star) -> DataFrame:
    lines = star.by_receipt(star.lines(date=["year", "month"]))
    per = lines.groupBy("year", "month", "payment_type").agg(
        lines_count(),
        F.count_distinct("sale_id").alias("receipts"),
        money_sum("net_amount"),
    )
    # The window runs over the aggregated rows (months x payment types).
    month = Window.partitionBy("year", "month")
    return per.withColumn("share", F.col("lines").cast("double") / F.sum("lines").over(month).cast("double"))


def payment_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    return payment_mix_monthly_from_star(Star.from_root(spark, root))


PAYMENT_MIX_MONTHLY_SQL = STAR_SQL + """
select year, month, payment_type, lines, receipts, net_amount,
       cast(lines as double) / cast(sum(lines) over (partition by year, month) as double) as share
from (
  select d.year, d.month, f.payment_type, count(*) as lines, count(distinct f.sale_id) as receipts,
         cast(sum(f.net_amount) as decimal(22,2)) as net_amount
  from fact_sales f join dim_date d on f.date_sk = d.date_sk
  group by d.year, d.month, f.payment_type)
"""


# -- weekend against weekday -------------------------------------------------

def weekend_weekday_sales_from_star(star: Star) -> DataFrame:
    lines = star.lines(date=["is_weekend"])
    return lines.groupBy("is_weekend", "channel").agg(
        F.count_distinct("date_key").alias("days"),
        lines_count(),
        money_sum("net_amount"),
    ).withColumn("net_per_day", ratio("net_amount", "days"))


def weekend_weekday_sales(spark: SparkSession, root: str) -> DataFrame:
    return weekend_weekday_sales_from_star(Star.from_root(spark, root))


WEEKEND_WEEKDAY_SALES_SQL = STAR_SQL + """
select is_weekend, channel, days, lines, net_amount,
       cast(net_amount as double) / cast(days as double) as net_per_day
from (
  select d.is_weekend, f.channel, count(distinct f.date_sk) as days, count(*) as lines,
         cast(sum(f.net_amount) as decimal(22,2)) as net_amount
  from fact_sales f join dim_date d on f.date_sk = d.date_sk
  group by d.is_weekend, f.channel)
"""


# -- sales per store format --------------------------------------------------

def store_format_sales_from_star(star: Star) -> DataFrame:
    lines = star.by_receipt(star.lines(store=["store_sk", "store_format"]))
    return lines.groupBy("store_format").agg(
        F.count_distinct("store_sk").alias("stores"),
        lines_count(),
        F.count_distinct("sale_id").alias("receipts"),
        money_sum("net_amount"),
    ).withColumn("avg_receipt_net", ratio("net_amount", "receipts"))


def store_format_sales(spark: SparkSession, root: str) -> DataFrame:
    return store_format_sales_from_star(Star.from_root(spark, root))


STORE_FORMAT_SALES_SQL = STAR_SQL + """
select store_format, stores, lines, receipts, net_amount,
       case when receipts = 0 then null
            else cast(net_amount as double) / cast(receipts as double) end as avg_receipt_net
from (
  select s.store_format, count(distinct f.store_sk) as stores, count(*) as lines,
         count(distinct f.sale_id) as receipts, cast(sum(f.net_amount) as decimal(22,2)) as net_amount
  from fact_sales f join dim_store s on f.store_sk = s.store_sk
  group by s.store_format)
"""


# -- top-k per group -----------------------------------------------------------

def top_per_group(per_member: DataFrame, group: str, value: str, tie: list[str], k: int) -> DataFrame:
    """The k highest ``value`` rows per ``group``, ties by ``tie`` ascending.

    ``row_number() <= k`` lets Spark apply a partial group limit in every task
    before the shuffle, so a large group sends at most k rows per task.
    """
    order = [F.col(value).desc()] + [F.col(t).asc() for t in tie]
    ranked = per_member.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def top_products_per_category_from_star(star: Star, k: int = 5) -> DataFrame:
    lines = star.lines(product=["product_sk", "product_code", "category"])
    per = (lines.groupBy("category", "product_sk", "product_code")
                .agg(money_sum("net_amount"))
                .where(F.col("net_amount").isNotNull()))
    top = top_per_group(per, "category", "net_amount", ["product_code", "product_sk"], k)
    return top.select("category", "rank", "product_sk", "product_code", "net_amount")


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return top_products_per_category_from_star(Star.from_root(spark, root))


TOP_PRODUCTS_PER_CATEGORY_SQL = STAR_SQL + """
select category, cast(rank as int) as rank, product_sk, product_code, net_amount from (
  select *, row_number() over (partition by category order by net_amount desc, product_code, product_sk) as rank
  from (
    select p.category, f.product_sk, p.product_code, cast(sum(f.net_amount) as decimal(22,2)) as net_amount
    from fact_sales f join dim_product p on f.product_sk = p.product_sk
    group by p.category, f.product_sk, p.product_code)
  where net_amount is not null)
where rank <= 5
"""


def top_stores_per_region_from_star(star: Star, k: int = 3) -> DataFrame:
    lines = star.lines(store=["store_sk", "store_code", "region"])
    per = (lines.groupBy("region", "store_sk", "store_code")
                .agg(money_sum("net_amount"))
                .where(F.col("net_amount").isNotNull()))
    top = top_per_group(per, "region", "net_amount", ["store_code", "store_sk"], k)
    return top.select("region", "rank", "store_sk", "store_code", "net_amount")


def top_stores_per_region(spark: SparkSession, root: str) -> DataFrame:
    return top_stores_per_region_from_star(Star.from_root(spark, root))


TOP_STORES_PER_REGION_SQL = STAR_SQL + """
select region, cast(rank as int) as rank, store_sk, store_code, net_amount from (
  select *, row_number() over (partition by region order by net_amount desc, store_code, store_sk) as rank
  from (
    select s.region, f.store_sk, s.store_code, cast(sum(f.net_amount) as decimal(22,2)) as net_amount
    from fact_sales f join dim_store s on f.store_sk = s.store_sk
    group by s.region, f.store_sk, s.store_code)
  where net_amount is not null)
where rank <= 3
"""


# -- per customer and per receipt --------------------------------------------

def customer_sales_summary_from_star(star: Star) -> DataFrame:
    # The walk-in card holds about a tenth of all lines; every aggregate here
    # is partial per task, so that card never gathers its rows in one task.
    # Customers are met by the finished sums, not by every line.
    bought = star.by_receipt(star.lines(unmatched=("customer",))).groupBy("customer_id").agg(
        lines_count(),
        F.count_distinct("sale_id").alias("receipts"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum("net_amount"),
        F.min("order_datetime").alias("first_order"),
        F.max("order_datetime").alias("last_order"),
    )
    customers = star.dim_customer.select("customer_sk", "customer_code")
    return customers.join(bought, F.col("customer_code").eqNullSafe(F.col("customer_id"))).drop("customer_id")


def customer_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return customer_sales_summary_from_star(Star.from_root(spark, root))


CUSTOMER_SALES_SUMMARY_SQL = STAR_SQL + """
select f.customer_sk, c.customer_code, count(*) as lines, count(distinct f.sale_id) as receipts,
       cast(sum(f.quantity) as bigint) as quantity, cast(sum(f.net_amount) as decimal(22,2)) as net_amount,
       min(f.order_datetime) as first_order, max(f.order_datetime) as last_order
from fact_sales f join dim_customer c on f.customer_sk = c.customer_sk
group by f.customer_sk, c.customer_code
"""


def basket_summary_from_star(star: Star) -> DataFrame:
    lines = star.by_receipt(star.lines(product=["product_sk"]))
    return lines.groupBy("sale_id").agg(
        lines_count(),
        F.count_distinct("product_sk").alias("distinct_products"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum("gross_amount"),
        money_sum("discount"),
        money_sum("net_amount"),
        F.min("order_datetime").alias("first_order"),
    )


def basket_summary(spark: SparkSession, root: str) -> DataFrame:
    return basket_summary_from_star(Star.from_root(spark, root))


BASKET_SUMMARY_SQL = STAR_SQL + """
select sale_id, count(*) as lines, count(distinct product_sk) as distinct_products,
       cast(sum(quantity) as bigint) as quantity, cast(sum(gross_amount) as decimal(22,2)) as gross_amount,
       cast(sum(discount) as decimal(22,2)) as discount, cast(sum(net_amount) as decimal(22,2)) as net_amount,
       min(order_datetime) as first_order
from fact_sales group by sale_id
"""


# -- time profiles -------------------------------------------------------------

def hourly_sales_profile_from_star(star: Star) -> DataFrame:
    lines = star.lines()
    return lines.groupBy("channel", F.hour("order_datetime").cast("int").alias("hour")).agg(
        lines_count(),
        money_sum("net_amount"),
        F.count_distinct(to_day("order_datetime")).alias("days"),
    )


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    return hourly_sales_profile_from_star(Star.from_root(spark, root))


HOURLY_SALES_PROFILE_SQL = STAR_SQL + """
select channel, cast(hour(order_datetime) as int) as hour, count(*) as lines,
       cast(sum(net_amount) as decimal(22,2)) as net_amount,
       count(distinct cast(order_datetime as date)) as days
from fact_sales group by channel, hour(order_datetime)
"""


def discount_impact_monthly_from_star(star: Star) -> DataFrame:
    lines = star.lines(date=["year", "month"])
    return lines.groupBy("year", "month", "channel").agg(
        lines_count(),
        money_sum("gross_amount"),
        money_sum("discount"),
        money_sum("net_amount"),
        F.count_if(F.col("discount") > 0).alias("discounted_lines"),
        F.count_if(F.col("net_amount") < 0).alias("negative_net_lines"),
    )


def discount_impact_monthly(spark: SparkSession, root: str) -> DataFrame:
    return discount_impact_monthly_from_star(Star.from_root(spark, root))


DISCOUNT_IMPACT_MONTHLY_SQL = STAR_SQL + """
select d.year, d.month, f.channel, count(*) as lines,
       cast(sum(f.gross_amount) as decimal(22,2)) as gross_amount,
       cast(sum(f.discount) as decimal(22,2)) as discount,
       cast(sum(f.net_amount) as decimal(22,2)) as net_amount,
       count(*) filter (where f.discount > 0) as discounted_lines,
       count(*) filter (where f.net_amount < 0) as negative_net_lines
from fact_sales f join dim_date d on f.date_sk = d.date_sk
group by d.year, d.month, f.channel
"""


def product_category_daily_from_star(star: Star) -> DataFrame:
    lines = star.lines(product=["category"], date=["full_date"])
    return lines.groupBy("full_date", "category").agg(
        lines_count(),
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum("net_amount"),
    )


def product_category_daily(spark: SparkSession, root: str) -> DataFrame:
    return product_category_daily_from_star(Star.from_root(spark, root))


PRODUCT_CATEGORY_DAILY_SQL = STAR_SQL + """
select d.full_date, p.category, count(*) as lines, cast(sum(f.quantity) as bigint) as quantity,
       cast(sum(f.net_amount) as decimal(22,2)) as net_amount
from fact_sales f join dim_date d on f.date_sk = d.date_sk
join dim_product p on f.product_sk = p.product_sk
group by d.full_date, p.category
"""


def sales_by_customer_state_from_star(star: Star) -> DataFrame:
    lines = star.lines(customer=["customer_sk", ("state", "customer_state")],
                       store=[("state", "store_state")])
    return lines.groupBy("customer_state", "store_state").agg(
        lines_count(),
        F.count_distinct("customer_sk").alias("customers"),
        money_sum("net_amount"),
    )


def sales_by_customer_state(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_customer_state_from_star(Star.from_root(spark, root))


SALES_BY_CUSTOMER_STATE_SQL = STAR_SQL + """
select c.state as customer_state, s.state as store_state, count(*) as lines,
       count(distinct f.customer_sk) as customers, cast(sum(f.net_amount) as decimal(22,2)) as net_amount
from fact_sales f join dim_customer c on f.customer_sk = c.customer_sk
join dim_store s on f.store_sk = s.store_sk
group by c.state, s.state
"""


# -- approximate reports -------------------------------------------------------

def daily_customers_approx_from_star(star: Star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers per day and channel (relative sd ``rsd``)."""
    lines = star.lines(customer=["customer_sk"], date=["full_date"])
    return lines.groupBy("full_date", "channel").agg(
        F.approx_count_distinct("customer_sk", rsd).alias("approx_customers"),
        lines_count(),
    )


def daily_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    return daily_customers_approx_from_star(Star.from_root(spark, root))


QUANTILES = (0.25, 0.5, 0.75, 0.95)


def net_amount_quantiles_from_star(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of line net amount per channel (rank error 1/accuracy)."""
    lines = star.lines()
    q = F.percentile_approx("net_amount", list(QUANTILES), accuracy)
    per = lines.groupBy("channel").agg(F.count("net_amount").alias("n"), q.alias("q"))
    names = ["p25", "p50", "p75", "p95"]
    return per.select("channel", "n", *[F.col("q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(names)])


def net_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return net_amount_quantiles_from_star(Star.from_root(spark, root))
