"""The star: four dimensions and the sales fact, built lazily from a raw bundle.

``Star`` keeps the bound raw tables and builds each piece on first use:

* the keyed dimensions (``dim_customer`` ... ``dim_date``); the row counts of
  the master tables decide which of them are broadcast;
* ``lines(...)``: every sale line resolved against the dimensions, carrying
  only the dimension columns a report asks for, without ``sale_sk``.  Reports
  that only count fact rows (``count(*)`` equals the distinct count of
  ``sale_sk``, which is unique per row) skip the global numbering;
* ``fact_sales``: the published fact with ``sale_sk`` 1..M in source order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import gross_amount, net_amount
from starmart.functions.dates import MONTH_NAMES_PT, calendar_columns, date_key, to_day
from starmart.operators.dedup import first_per_key
from starmart.operators.keys import (
    BLOCK, broadcast_row_limit, counted_by_code, found_by_block, numbered_in_blocks, positional_key, small_side, with_block,
    written,
)
from starmart.plans import dimensions as D
from starmart.session import dealt_by_some_keys
from starmart.sources.tables import bind_bundle, read_raw_bundle, read_table, typed_lines

FACT_ORDER = ["src_file", "src_line", "customer_sk", "product_sk", "store_sk", "date_sk"]

# Lines that one task sorts or keeps in a hash table: some 250 to 500 MB.
LINES_PER_TASK = 500_000

# A stored fact row's number within its block of lines.
BLOCK_ROW = "block_row"

FACT_COLUMNS = [
    "sale_sk", "sale_id", "date_sk", "store_sk", "product_sk", "customer_sk",
    "order_datetime", "quantity", "unit_price", "discount", "gross_amount",
    "net_amount", "payment_type", "channel",
]

# Natural key of each dimension on the sale line and in the dimension.
LOOKUPS = {
    "customer": ("customer_id", "customer_code", "customer_sk"),
    "product": ("product_id", "product_code", "product_sk"),
    "store": ("store_id", "store_code", "store_sk"),
}


MASTERS = {"customer": "customer_master", "product": "product_catalog", "store": "store_master"}


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add gross and net amounts, exact decimals to the cent."""
    gross = gross_amount("quantity", "unit_price")
    return lines.withColumns({
        "gross_amount": gross,
        "net_amount": net_amount(gross, "discount"),
    })


Wanted = list[str | tuple[str, str]] | None


def _pairs(wanted: Wanted) -> list[tuple[str, str]]:
    return [(w, w) if isinstance(w, str) else (w[0], w[1]) for w in (wanted or [])]


@dataclass(frozen=True)
class Dimensions:
    """Dimension tables that lines are resolved against, instead of ones built from master exports."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    dim_date: DataFrame
    master_rows: dict[str, int]


class Star:
    """Lazily built star over a bundle of the five raw tables."""

    def __init__(self, bundle: dict[str, DataFrame], month_names: tuple[str, ...] = MONTH_NAMES_PT,
                 dimensions_of: "Star | Dimensions | None" = None):
        """``dimensions_of`` shares another star's keyed dimensions (for example
        to resolve a subset or a later batch of lines against the same keys)."""
        self.raw = bind_bundle(bundle)
        self.month_names = month_names
        self._shared = dimensions_of

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> "Star":
        return cls(read_raw_bundle(spark, root, fmt))

    # -- raw inputs --------------------------------------------------------
    @cached_property
    def typed_lines(self) -> DataFrame:
        return typed_lines(self.raw["receipt_lines"])

    # -- dimensions --------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._shared.dim_customer if self._shared else D.build_dim_customer(self.raw["customer_master"])

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._shared.dim_product if self._shared else D.build_dim_product(self.raw["product_catalog"])

    @cached_property
    def dim_store(self) -> DataFrame:
        return self._shared.dim_store if self._shared else D.build_dim_store(self.raw["store_master"])

    @cached_property
    def dim_date(self) -> DataFrame:
        """The date dimension, held by the driver: it has one row per day, whatever the sales."""
        if self._shared:
            return self._shared.dim_date
        built = D.build_dim_date(self.raw["calendar_ref"], self.typed_lines, self.month_names)
        return built.sparkSession.createDataFrame(built.toArrow(), built.schema)

    @cached_property
    def master_rows(self) -> dict[str, int]:
        """Rows of each master table, which decide what may be broadcast."""
        if self._shared:
            return self._shared.master_rows
        return {name: self.raw[table].count() for name, table in MASTERS.items()}

    def with_lines(self, lines: DataFrame) -> "Star":
        """A star over other sale lines that shares this star's dimensions."""
        return Star({**self.raw, "receipt_lines": lines}, self.month_names, dimensions_of=self)

    def _dimension(self, name: str, columns: list[str]) -> DataFrame:
        """The dimension side of a lookup: keyed only when its key is wanted."""
        if LOOKUPS[name][2] in columns:
            return getattr(self, f"dim_{name}")
        attributes = {"customer": D.customer_attributes, "product": D.product_attributes, "store": D.store_attributes}
        return attributes[name](self.raw[MASTERS[name]])

    # -- fact --------------------------------------------------------------
    def resolve(self, lines: DataFrame, customer: Wanted = None, product: Wanted = None,
                store: Wanted = None, by_block: bool = False, unmatched: tuple[str, ...] = ()) -> DataFrame:
        """Match typed sale lines to the customer, product and store dimensions.

        Exact text equality (null matches only null); unmatched lines drop
        and k matching dimension rows give k rows.  Works on streams too, as
        a stream-static join.  Dimensions in ``unmatched`` are left to the caller.

        Small dimensions are met first, so that fewer columns travel to large ones.
        A large dimension that gives no columns only decides how often a line counts:
        that takes the few codes it doesn't hold exactly once.  Others are looked up per
        block of lines.  With ``by_block`` the lines are then dealt by ``BLOCK``, a column
        that they keep.
        """
        out, large = lines, {}
        for name, wanted in (("customer", customer), ("product", product), ("store", store)):
            if name in unmatched:
                continue
            pairs = _pairs(wanted)
            key, code, _ = LOOKUPS[name]
            side = self._dimension(name, [n for n, _ in pairs]).select(
                F.col(code).alias("__sm_code"), *[F.col(n).alias(a) for n, a in pairs])
            row_bytes = 48 + 16 * len(pairs)
            if self.master_rows[name] <= broadcast_row_limit(side, row_bytes) or lines.isStreaming:
                side = small_side(side, self.master_rows[name], row_bytes)
                out = out.join(side, out[key].eqNullSafe(side["__sm_code"])).drop("__sm_code")
                continue
            counted = None if pairs else counted_by_code(out, lines, key, side, "__sm_code")
            if counted is None:
                large[key] = side
            else:
                out = counted
        if not large:
            return out
        lines, out = with_block(lines), with_block(out)
        tasks = self.line_tasks if by_block else None
        out = out.repartition(tasks, BLOCK) if by_block else out
        for key, side in large.items():
            side = found_by_block(lines, key, side, "__sm_code")
            side = side.repartition(tasks, "__sm_at") if by_block else side
            out = out.join(side, (out[BLOCK] == F.col("__sm_at")) & out[key].eqNullSafe(F.col("__sm_code"))).drop("__sm_code", "__sm_at")
        return out if by_block else out.drop(BLOCK)

    def lines(self, customer: Wanted = None, product: Wanted = None, store: Wanted = None, date: Wanted = None,
              by_block: bool = False, unmatched: tuple[str, ...] = ()) -> DataFrame:
        """Sale lines resolved as in the fact, with the requested dimension columns.

        Each line is matched by exact text to the customer, product and store
        codes (null matches only null) and by its day to the date dimension; a
        line without a match is dropped, and k matching rows give k rows.  The
        result keeps the line columns (typed ``order_datetime``), gross and net.
        Requested columns are names or ``(name, alias)`` pairs.  Dimensions in
        ``unmatched`` are not looked at: a report may match them after summing.
        """
        day = to_day("order_datetime")
        out = self.typed_lines.withColumn("date_key", date_key(day)).where(F.col("date_key").isNotNull())
        out = self.resolve(out, customer, product, store, by_block, unmatched)
        return with_amounts(self._with_date(out, [(n, a) for n, a in _pairs(date) if n != "date_key"], day))

    @cached_property
    def line_tasks(self) -> int:
        """Tasks that shuffled lines are dealt to, so that each has a bounded number whatever the table's size."""
        return 1 + self.raw["receipt_lines"].count() // LINES_PER_TASK

    def by_receipt(self, lines: DataFrame) -> DataFrame:
        """``lines`` with those of one receipt in one task, and few enough in each to count receipts in memory."""
        return lines.repartition(self.line_tasks, "sale_id")

    def _with_date(self, lines: DataFrame, wanted: list[tuple[str, str]], day: Column) -> DataFrame:
        """Add date columns: the calendar's where it lists the day, else derived from the day itself.

        Only ``date_sk`` needs the date dimension, which takes a pass over all lines.
        """
        if any(name == "date_sk" for name, _ in wanted):
            side = self.dim_date.select(F.col("date_key").alias("__sm_day"), *[F.col(n).alias(a) for n, a in wanted])
            return lines.join(F.broadcast(side), lines["date_key"] == side["__sm_day"]).drop("__sm_day")
        if not wanted:
            return lines
        calendar = self.raw["calendar_ref"].withColumn("full_date", F.col("full_date").cast("date"))
        kept = first_per_key(calendar.select(*D.DATE_COLUMNS, *D.SOURCE_ORDER), ["date_key"], D.SOURCE_ORDER)
        side = small_side(kept.select(F.col("date_key").alias("__sm_day"), F.struct(*D.DATE_COLUMNS).alias("__sm_listed")),
                          self.calendar_rows, row_bytes=128)
        derived = F.struct(*calendar_columns(day, self.month_names))
        joined = lines.withColumn("__sm_derived", derived).join(side, F.col("date_key") == F.col("__sm_day"), "left")
        value = lambda n: F.when(F.col("__sm_day").isNotNull(), F.col(f"__sm_listed.{n}")).otherwise(F.col(f"__sm_derived.{n}"))
        return joined.withColumns({a: value(n) for n, a in wanted}).drop("__sm_day", "__sm_listed", "__sm_derived")

    @cached_property
    def calendar_rows(self) -> int:
        return self._shared.calendar_rows if self._shared else self.raw["calendar_ref"].count()

    @cached_property
    def resolved_fact(self) -> DataFrame:
        """The fact without ``sale_sk``, with each row's source position."""
        return self._resolved()

    def _resolved(self, by_block: bool = False) -> DataFrame:
        resolved = self.lines(customer=["customer_sk"], product=["product_sk"],
                              store=["store_sk"], date=["date_sk"], by_block=by_block)
        dealt = [BLOCK] if BLOCK in resolved.columns else []
        return resolved.select(*[c for c in FACT_COLUMNS if c != "sale_sk"], "src_file", "src_line", *dealt)

    def store_fact(self) -> "Star":
        """Join lines and dimensions once: checks, numbering and publishing then read the stored rows.

        Rows are stored with their number within their block, so the key needs no second shuffle.
        """
        numbered = numbered_in_blocks(self._resolved(by_block=True), FACT_ORDER[2:], BLOCK_ROW)
        with dealt_by_some_keys(numbered.sparkSession, self.line_tasks):
            self.__dict__["resolved_fact"] = written(numbered, "fact")
        return self

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._keyed(self.resolved_fact)

    def fact_without(self, src_file: str) -> DataFrame:
        """The fact as it was before one export file came, with the keys it had then if that file is the last."""
        return self._keyed(self.resolved_fact.where(F.col("src_file") != src_file))

    def _keyed(self, resolved: DataFrame) -> DataFrame:
        numbered = BLOCK_ROW if BLOCK_ROW in resolved.columns else None
        return positional_key(resolved, "sale_sk", ties=FACT_ORDER[2:], row_column=numbered).select(*FACT_COLUMNS)

    def tables(self) -> dict[str, DataFrame]:
        """The five star tables in publication order."""
        return {
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_store": self.dim_store,
            "dim_date": self.dim_date,
            "fact_sales": self.fact_sales,
        }


# Reference SQL (DuckDB) for the star, as common table expressions over the
# five raw tables.  Reports append their own final SELECT to it.
STAR_SQL = """
with
dim_customer as (
  select cast(row_number() over (order by src_file, src_line) as int) as customer_sk,
         customer_id as customer_code, first_name || ' ' || last_name as full_name,
         email, city, state, loyalty_tier, cast(signup_date as date) as signup_date
  from customer_master),
dim_product as (
  select cast(row_number() over (order by src_file, src_line) as int) as product_sk,
         product_id as product_code, product_name, category, sub_category, brand, unit_cost,
         coalesce(unit_cost >= 9.00, false) as premium_flag
  from product_catalog),
dim_store as (
  select cast(row_number() over (order by src_file, src_line) as int) as store_sk,
         store_id as store_code, store_name, city, state, region, store_format,
         cast(opening_date as date) as opening_date
  from store_master),
sale_day as (
  select distinct cast(cast(order_datetime as timestamp) as date) as d from receipt_lines),
date_attributes as (
  select cast(year(d) * 10000 + month(d) * 100 + day(d) as int) as date_key, d as full_date,
         cast(day(d) as int) as day, cast(month(d) as int) as month,
         ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto',
          'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(d)] as month_name,
         cast(quarter(d) as int) as quarter, cast(year(d) as int) as year,
         cast(isodow(d) >= 6 as int) as is_weekend
  from sale_day),
date_candidate as (
  select date_key, cast(full_date as date) as full_date, day, month, month_name, quarter, year,
         is_weekend, 0 as source_rank, src_file, src_line
  from calendar_ref
  union all
  select date_key, full_date, day, month, month_name, quarter, year, is_weekend, 1, null, null
  from date_attributes),
date_kept as (
  select * from (
    select *, row_number() over (partition by date_key order by source_rank, src_file, src_line) as rn
    from date_candidate) where rn = 1),
dim_date as (
  select cast(row_number() over (order by date_key) as int) as date_sk, date_key, full_date, day,
         month, month_name, quarter, year, is_weekend, source_rank
  from date_kept),
resolved as (
  select l.*, c.customer_sk, p.product_sk, s.store_sk, d.date_sk,
         cast(l.quantity * l.unit_price as decimal(12,2)) as gross_amount
  from receipt_lines l
  join dim_customer c on l.customer_id is not distinct from c.customer_code
  join dim_product p on l.product_id is not distinct from p.product_code
  join dim_store s on l.store_id is not distinct from s.store_code
  join dim_date d on d.date_key = cast(strftime(cast(cast(l.order_datetime as timestamp) as date), '%Y%m%d') as int)),
fact_sales as (
  select cast(row_number() over (order by src_file, src_line, customer_sk, product_sk, store_sk, date_sk) as bigint) as sale_sk,
         sale_id, date_sk, store_sk, product_sk, customer_sk,
         cast(order_datetime as timestamp) as order_datetime, quantity, unit_price, discount,
         gross_amount, cast(gross_amount - discount as decimal(12,2)) as net_amount,
         payment_type, channel
  from resolved)
"""


# -- star tables as queries over a raw root -----------------------------------

def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """dim_customer built from the customer master under ``root``."""
    return D.build_dim_customer(read_table(spark, root, "customer_master"))


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return D.build_dim_product(read_table(spark, root, "product_catalog"))


def store_dimension(spark: SparkSession, root: str) -> DataFrame:
    return D.build_dim_store(read_table(spark, root, "store_master"))


def sale_day_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows derived from the distinct days of every sale line."""
    return D.date_attributes(Star.from_root(spark, root).typed_lines)


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Star.from_root(spark, root).dim_date


def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """fact_sales of the raw tables under ``root``, joined once and then numbered."""
    return Star.from_root(spark, root).store_fact().fact_sales


DIM_CUSTOMER_SQL = STAR_SQL + "select * from dim_customer"
DIM_PRODUCT_SQL = STAR_SQL + "select * from dim_product"
DIM_STORE_SQL = STAR_SQL + "select * from dim_store"
DATE_ATTRIBUTES_SQL = STAR_SQL + "select * from date_attributes"
DIM_DATE_SQL = STAR_SQL + """
select date_sk, date_key, full_date, day, month, month_name, quarter, year, is_weekend from dim_date"""
FACT_SALES_SQL = STAR_SQL + "select * from fact_sales"
