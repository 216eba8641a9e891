"""Daily quantity of every store for the four weeks to come, for stock and staffing.

A store sells on a weekday what it sold on average on that weekday lately, times the
season: how the whole chain's sales changed at the same point of the year before.  The
forecast is proved on the last four weeks known, which it may not look at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import to_day
from starmart.operators.keys import written
from starmart.plans.star import Star
from starmart.session import fresh_workspace

DAYS = 28
WEEKS = 8  # weeks that a weekday's average is taken over
YEAR = 364  # days, so that weekdays match


def _season(known: DataFrame, first: dt.date, days: int, weeks: int) -> float:
    """The chain's sales a day in last year's same days, against the weeks before those; 1 if not known."""
    start = first - dt.timedelta(YEAR)
    before = start - dt.timedelta(7 * weeks)
    within = lambda a, b: F.sum(F.when((F.col("full_date") >= F.lit(a)) & (F.col("full_date") < F.lit(b)), F.col("quantity")))
    earliest, sold, earlier = known.agg(F.min("full_date"), within(start, start + dt.timedelta(days)), within(before, start)).first()
    if earliest is None or earliest > before or min(sold or 0, earlier or 0) <= 0:
        return 1.0
    return (sold / days) / (earlier / (7 * weeks))


def forecast_quantities(daily: DataFrame, first: dt.date, days: int = DAYS, weeks: int = WEEKS) -> DataFrame:
    """(store_sk, full_date, forecast_quantity) for `days` days from `first`, learned from the days before it.

    `daily` holds one row (store_sk, full_date, quantity) per store and day with
    sales; other days count as zero.  Every store in it gets a forecast, which is
    zero for one without sales in those weeks.
    """
    known = daily.where(F.col("full_date") < F.lit(first))
    season = _season(known, first, days, weeks)
    recent = known.where(F.col("full_date") >= F.lit(first - dt.timedelta(7 * weeks)))
    level = recent.groupBy("store_sk", F.weekday("full_date").alias("weekday")).agg((F.sum("quantity") / weeks * season).alias("level"))
    ahead = F.explode(F.sequence(F.lit(first), F.lit(first + dt.timedelta(days - 1))))
    grid = daily.select("store_sk").distinct().select("store_sk", ahead.alias("full_date")).withColumn("weekday", F.weekday("full_date"))
    return grid.join(level, ["store_sk", "weekday"], "left").select(
        "store_sk", "full_date", F.coalesce("level", F.lit(0.0)).alias("forecast_quantity"))


def demand_forecast_from_star(star: Star, path: str, days: int = DAYS) -> DataFrame:
    """Write the forecast of the days to come as Parquet to `path`; return that of the last days known beside what was sold.

    `naive_quantity` is the store's quantity on the same weekday of the last week before.
    """
    daily = written(star.lines(store=["store_sk"]).groupBy("store_sk", to_day("order_datetime").alias("full_date")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity")), "store-days")
    last = daily.agg(F.max("full_date")).first()[0] or dt.date(1970, 1, 1)  # without sales there are no stores either
    forecast_quantities(daily, last + dt.timedelta(1), days).write.parquet(path)
    first = last - dt.timedelta(days - 1)
    week = daily.where(F.col("full_date").between(F.lit(first - dt.timedelta(7)), F.lit(first - dt.timedelta(1)))).select(
        "store_sk", F.weekday("full_date").alias("weekday"), F.col("quantity").alias("naive_quantity"))
    shown = forecast_quantities(daily, first, days).withColumn("weekday", F.weekday("full_date"))
    return (shown.join(daily.withColumnRenamed("quantity", "actual_quantity"), ["store_sk", "full_date"], "left")
            .join(week, ["store_sk", "weekday"], "left").fillna(0, ["actual_quantity", "naive_quantity"])
            .select("store_sk", "full_date", "actual_quantity", "naive_quantity", "forecast_quantity"))


def store_demand_forecast(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    return demand_forecast_from_star(Star.from_root(spark, root), path or fresh_workspace(spark, "forecast"))
