"""Audits of the raw line export and of what the star keeps or drops.

These answer questions the load raises: which lines the fact drops and why,
which ids are unknown, which export files were loaded twice, which lines
were re-sent, how late lines arrive, and where each date row came from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.columns import gross_amount, net_amount
from starmart.functions.dates import date_at_offset, date_key, to_day
from starmart.operators.dedup import LINE_BITS, from_position, numbered_files, with_position
from starmart.operators.keys import positional_key
from starmart.plans import dimensions as D
from starmart.plans.reports import sales_daily_channel_from_star
from starmart.plans.star import STAR_SQL, Star
from starmart.schemas import LINE_CONTENT_COLUMNS, RAW_SCHEMAS
from starmart.sources.tables import read_raw_bundle

# Masters and the line column that refers to each.
MASTER_IDS = (
    ("customer", "customer_id", "customer_master"),
    ("product", "product_id", "product_catalog"),
    ("store", "store_id", "store_master"),
)

# The export clock: UTC-03:00.
EXPORT_UTC_OFFSET_SECONDS = -3 * 3600


# -- null profile ---------------------------------------------------------------

def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: the table's row count and the column's null count.

    One aggregation pass per table; the result is unpivoted to rows.
    """
    counts = df.agg(F.count(F.lit(1)).alias("__sm_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"__sm_{i}") for i, c in enumerate(df.columns)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__sm_{i}").alias("null_count"))
             for i, c in enumerate(df.columns)]
    exploded = counts.select(F.col("__sm_rows").alias("row_count"), F.explode(F.array(*pairs)).alias("p"))
    return exploded.select(F.lit(table_name).alias("table_name"), F.col("p.column_name").alias("column_name"),
                           "row_count", F.col("p.null_count").alias("null_count"))


def raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null counts for every column of the five raw tables."""
    out = None
    for name, df in read_raw_bundle(spark, root).items():
        prof = null_profile(df, name)
        out = prof if out is None else out.unionByName(prof)
    return out


def _null_profile_sql(table: str, columns: list[str]) -> str:
    counts = ", ".join(f"count(*) filter (where {c} is null) as {c}" for c in columns)
    return (f"select '{table}' as table_name, column_name, row_count, null_count from "
            f"(unpivot (select count(*) as row_count, {counts} from {table}) "
            f"on {', '.join(columns)} into name column_name value null_count)")


RAW_NULL_PROFILE_SQL = (
    "select table_name, column_name, cast(row_count as bigint) as row_count, "
    "cast(null_count as bigint) as null_count from (\n"
    + "\nunion all\n".join(_null_profile_sql(t, s.fieldNames()) for t, s in RAW_SCHEMAS.items())
    + "\n)")


# -- unknown ids and dropped lines --------------------------------------------

def unknown_keys_from_raw(raw: dict[str, DataFrame]) -> DataFrame:
    """Distinct line ids with no exactly equal master id, with lines and first sale.

    One pass over the lines counts the ids of all three kinds (partial per task, so
    a hot id costs one row per task), and one anti-join drops those with a master.
    """
    keys = F.inline(F.array(*[F.struct(F.lit(kind).alias("key_type"), F.col(column).alias("key_value"))
                              for kind, column, _ in MASTER_IDS]))
    per_id = raw["receipt_lines"].select(F.col("order_datetime").cast("timestamp_ntz").alias("order_datetime"), keys).groupBy(
        "key_type", "key_value").agg(F.count(F.lit(1)).alias("lines"), F.min("order_datetime").alias("first_seen"))
    known = reduce(DataFrame.unionByName, [
        raw[master].select(F.lit(kind).alias("key_type"), F.col(column).alias("key_value")) for kind, column, master in MASTER_IDS])
    return per_id.join(known, ["key_type", "key_value"], "left_anti")


def unknown_keys(spark: SparkSession, root: str) -> DataFrame:
    return unknown_keys_from_raw(read_raw_bundle(spark, root))


UNKNOWN_KEYS_SQL = "\nunion all\n".join(
    f"""select '{kt}' as key_type, {c} as key_value, count(*) as lines,
       min(cast(order_datetime as timestamp)) as first_seen
from receipt_lines where {c} is null or {c} not in (select {c} from {m} where {c} is not null)
group by {c}"""
    for kt, c, m in MASTER_IDS)


def orphan_lines_from_raw(raw: dict[str, DataFrame]) -> DataFrame:
    """Every line (repeats included) that a customer, product or store lookup drops."""
    lines = raw["receipt_lines"]
    out = lines
    flags = []
    for key_type, column, master in MASTER_IDS:
        ids = raw[master].select(F.col(column).alias(f"__sm_{key_type}"), F.lit(True).alias(f"__sm_hit_{key_type}"))
        ids = ids.dropDuplicates([f"__sm_{key_type}"])
        out = out.join(ids, out[column] == ids[f"__sm_{key_type}"], "left")
        flags.append(F.col(f"__sm_hit_{key_type}").isNull().alias(f"missing_{key_type}"))
    flagged = out.select("src_file", "src_line", "sale_id", "customer_id", "product_id", "store_id", *flags)
    return flagged.where(F.col("missing_customer") | F.col("missing_product") | F.col("missing_store"))


def orphan_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    return orphan_lines_from_raw(read_raw_bundle(spark, root))


ORPHAN_SALE_LINES_SQL = """
select * from (
  select src_file, src_line, sale_id, customer_id, product_id, store_id,
         customer_id is null or customer_id not in (select customer_id from customer_master where customer_id is not null) as missing_customer,
         product_id is null or product_id not in (select product_id from product_catalog where product_id is not null) as missing_product,
         store_id is null or store_id not in (select store_id from store_master where store_id is not null) as missing_store
  from receipt_lines)
where missing_customer or missing_product or missing_store
"""


# -- reconciliation ---------------------------------------------------------------

def star_reconciliation_from_star(star: Star) -> DataFrame:
    """Raw lines, fact rows, dropped lines, and the daily view's totals against the fact.

    Three one-row aggregates, joined on a constant key (one row each).
    """
    raw = star.raw["receipt_lines"].agg(F.count(F.lit(1)).alias("raw_lines"))
    fact = star.lines().agg(F.count(F.lit(1)).alias("fact_rows"),
                            F.sum("net_amount").cast("decimal(22,2)").alias("fact_net_amount"),
                            F.sum("quantity").cast("bigint").alias("fact_quantity"))
    view = sales_daily_channel_from_star(star).agg(
        F.sum("total_net_amount").cast("decimal(22,2)").alias("view_net_amount"),
        F.sum("total_quantity").cast("bigint").alias("view_quantity"),
        F.sum("transactions").cast("bigint").alias("view_transactions"))
    one = F.lit(1).alias("__sm_one")
    joined = raw.select("*", one).join(fact.select("*", one), "__sm_one").join(view.select("*", one), "__sm_one")
    return joined.select("raw_lines", "fact_rows", (F.col("raw_lines") - F.col("fact_rows")).alias("dropped_lines"),
                         "fact_net_amount", "fact_quantity", "view_net_amount", "view_quantity", "view_transactions")


def star_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return star_reconciliation_from_star(Star.from_root(spark, root))


STAR_RECONCILIATION_SQL = STAR_SQL + """,
v as (select d.full_date, f.channel, sum(f.net_amount) as n, sum(f.quantity) as q, count(*) as t
      from fact_sales f join dim_date d on f.date_sk = d.date_sk group by 1, 2)
select (select count(*) from receipt_lines) as raw_lines,
       (select count(*) from fact_sales) as fact_rows,
       (select count(*) from receipt_lines) - (select count(*) from fact_sales) as dropped_lines,
       (select cast(sum(net_amount) as decimal(22,2)) from fact_sales) as fact_net_amount,
       (select cast(sum(quantity) as bigint) from fact_sales) as fact_quantity,
       (select cast(sum(n) as decimal(22,2)) from v) as view_net_amount,
       (select cast(sum(q) as bigint) from v) as view_quantity,
       (select cast(sum(t) as bigint) from v) as view_transactions
"""


# -- date dimension audit -----------------------------------------------------------

def date_dimension_audit_from_raw(raw: dict[str, DataFrame]) -> DataFrame:
    """Per dim_date row: its source, calendar listings and sale lines on that day.

    Every input here is bounded by the number of days, so the joins are small.
    """
    lines = raw["receipt_lines"]
    rows = D.date_rows(raw["calendar_ref"], lines)
    listed = raw["calendar_ref"].groupBy("date_key").agg(F.count(F.lit(1)).alias("calendar_rows"))
    sold = (lines.select(date_key(to_day("order_datetime")).alias("date_key"))
                 .groupBy("date_key").agg(F.count(F.lit(1)).alias("sale_lines")))
    audit = rows.join(listed, "date_key", "left").join(sold, "date_key", "left")
    return audit.select(
        "date_key", "full_date",
        F.when(F.col("source_rank") == 0, "calendar").otherwise("derived").alias("source"),
        F.coalesce("calendar_rows", F.lit(0)).cast("bigint").alias("calendar_rows"),
        F.coalesce("sale_lines", F.lit(0)).cast("bigint").alias("sale_lines"))


def date_dimension_audit(spark: SparkSession, root: str) -> DataFrame:
    return date_dimension_audit_from_raw(read_raw_bundle(spark, root))


DATE_DIMENSION_AUDIT_SQL = STAR_SQL + """,
listed as (select date_key, count(*) as n from calendar_ref group by date_key),
sold as (select cast(strftime(cast(cast(order_datetime as timestamp) as date), '%Y%m%d') as int) as date_key,
                count(*) as n from receipt_lines group by 1)
select d.date_key, d.full_date, case when d.source_rank = 0 then 'calendar' else 'derived' end as source,
       cast(coalesce(l.n, 0) as bigint) as calendar_rows, cast(coalesce(s.n, 0) as bigint) as sale_lines
from dim_date d left join listed l on d.date_key = l.date_key left join sold s on d.date_key = s.date_key
"""


# -- export files --------------------------------------------------------------------

def reloaded_export_files_from_lines(lines: DataFrame) -> DataFrame:
    """Files where some line position occurs on more than one row."""
    per = lines.groupBy("src_file").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_distinct("src_line").alias("distinct_lines"))
    per = per.withColumn("surplus_rows", F.col("rows") - F.col("distinct_lines"))
    return per.where(F.col("surplus_rows") > 0)


def reloaded_export_files(spark: SparkSession, root: str) -> DataFrame:
    return reloaded_export_files_from_lines(read_raw_bundle(spark, root)["receipt_lines"])


RELOADED_EXPORT_FILES_SQL = """
select src_file, count(*) as rows, count(distinct src_line) as distinct_lines,
       count(*) - count(distinct src_line) as surplus_rows
from receipt_lines group by src_file having count(*) > count(distinct src_line)
"""


def resent_lines_from_lines(lines: DataFrame) -> DataFrame:
    """Line contents found at two or more distinct positions.

    Content is the ten business columns, nulls equal; grouping on all of them
    keeps each group as small as its copies.
    """
    content, files = list(LINE_CONTENT_COLUMNS), numbered_files(lines)
    positions = with_position(lines, files).select(*content, "position").distinct()
    per = positions.groupBy(*content).agg(F.count("*").alias("positions"), F.min("position").alias("position"), F.max("position").alias("last"))
    first = from_position(per.where("positions >= 2"), files)
    last = files.select(F.col("src_file").alias("last_src_file"), "file_number")
    return first.join(last, F.shiftright("last", LINE_BITS) == F.col("file_number")).select(
        F.col("src_file").alias("first_src_file"), F.col("src_line").alias("first_src_line"),
        "sale_id", "product_id", "order_datetime", "positions", "last_src_file")


def resent_lines(spark: SparkSession, root: str) -> DataFrame:
    return resent_lines_from_lines(read_raw_bundle(spark, root)["receipt_lines"])


RESENT_LINES_SQL = """
select min_by(src_file, (src_file, src_line)) as first_src_file,
       min_by(src_line, (src_file, src_line)) as first_src_line,
       sale_id, product_id, order_datetime,
       count(distinct (src_file, src_line)) as positions, max(src_file) as last_src_file
from receipt_lines
group by sale_id, order_datetime, store_id, product_id, customer_id, quantity, unit_price, discount,
         payment_type, channel
having count(distinct (src_file, src_line)) >= 2
"""


def receipt_line_dedup_from_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line content, the first in source order winning."""
    files = numbered_files(lines)
    kept = with_position(lines, files).groupBy(*LINE_CONTENT_COLUMNS).agg(
        F.min_by("exported_at", "position").alias("exported_at"), F.min("position").alias("position"))
    return from_position(kept, files).select(lines.columns)


def receipt_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    return receipt_line_dedup_from_lines(read_raw_bundle(spark, root)["receipt_lines"])


RECEIPT_LINE_DEDUP_SQL = """
select sale_id, order_datetime, store_id, product_id, customer_id, quantity, unit_price, discount,
       payment_type, channel, src_file, src_line, exported_at
from (select *, row_number() over (
        partition by sale_id, order_datetime, store_id, product_id, customer_id, quantity, unit_price,
                     discount, payment_type, channel
        order by src_file, src_line) as rn
      from receipt_lines)
where rn = 1
"""


def late_arrival_report_from_lines(lines: DataFrame) -> DataFrame:
    """Lines per delay in days between the sale day and the export day (UTC-03:00)."""
    delay = F.datediff(date_at_offset("exported_at", EXPORT_UTC_OFFSET_SECONDS),
                       to_day("order_datetime")).cast("int")
    per = lines.groupBy(delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("lines"))
    # The window spans the aggregated rows, one per distinct delay.
    total = F.sum("lines").over(Window.partitionBy())
    return per.withColumn("share", F.col("lines").cast("double") / total.cast("double"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return late_arrival_report_from_lines(read_raw_bundle(spark, root)["receipt_lines"])


LATE_ARRIVAL_REPORT_SQL = """
select delay_days, lines, cast(lines as double) / cast(sum(lines) over () as double) as share from (
  select cast(date_diff('day', cast(cast(order_datetime as timestamp) as date),
                        cast((exported_at at time zone 'UTC') - interval 3 hour as date)) as int) as delay_days,
         count(*) as lines
  from receipt_lines group by 1)
"""


# -- line numbering and amounts ------------------------------------------------------

def surrogate_keys_from_lines(lines: DataFrame) -> DataFrame:
    """line_sk 1..N over every line in source order, independent of partitioning."""
    return positional_key(lines.select("src_file", "src_line", "sale_id"), "line_sk", ties=["sale_id"])


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    return surrogate_keys_from_lines(read_raw_bundle(spark, root)["receipt_lines"])


SURROGATE_KEYS_SQL = """
select row_number() over (order by src_file, src_line, sale_id) as line_sk, src_file, src_line, sale_id
from receipt_lines
"""


def sale_amounts_from_lines(lines: DataFrame) -> DataFrame:
    """Gross and net per line, before any lookup; nothing dropped."""
    gross = gross_amount("quantity", "unit_price")
    return lines.select("src_file", "src_line", "sale_id", "quantity", "unit_price", "discount",
                        gross.alias("gross_amount"), net_amount(gross, "discount").alias("net_amount"))


def sale_amounts(spark: SparkSession, root: str) -> DataFrame:
    return sale_amounts_from_lines(read_raw_bundle(spark, root)["receipt_lines"])


SALE_AMOUNTS_SQL = """
select src_file, src_line, sale_id, quantity, unit_price, discount,
       cast(quantity * unit_price as decimal(12,2)) as gross_amount,
       cast(cast(quantity * unit_price as decimal(12,2)) - discount as decimal(12,2)) as net_amount
from receipt_lines
"""


# -- channel text variants ------------------------------------------------------------

def channel_text_variants_from_lines(lines: DataFrame) -> DataFrame:
    """Raw channel spellings per channel, with the lines each spelling carries.

    Reports group channels by exact text, so ``Balcao``, ``balcao`` and
    ``Balcao `` are separate groups.  This audit shows, per channel folded to
    trimmed lower case (null stays null), every raw spelling, its lines, and
    how many spellings the channel has.
    """
    folded = F.lower(F.trim(F.col("channel")))
    per = lines.groupBy(folded.alias("channel_folded"), F.col("channel").alias("channel_text")).agg(
        F.count(F.lit(1)).alias("lines"))
    # The window spans the aggregated spellings of one channel.
    spellings = F.count(F.lit(1)).over(Window.partitionBy("channel_folded"))
    return per.withColumn("spellings", spellings)


def channel_text_variants(spark: SparkSession, root: str) -> DataFrame:
    return channel_text_variants_from_lines(read_raw_bundle(spark, root)["receipt_lines"])


CHANNEL_TEXT_VARIANTS_SQL = """
select channel_folded, channel_text, lines, count(*) over (partition by channel_folded) as spellings from (
  select lower(trim(channel)) as channel_folded, channel as channel_text, count(*) as lines
  from receipt_lines group by 1, 2)
"""
