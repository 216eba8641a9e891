"""Structured Streaming over a landing folder of export files.

``ingest_lines`` appends every line, typed, to a staging table; the Parquet
file sink and its checkpoint give exactly-once output, so a stopped job
resumes from its saved progress without losing or repeating rows.

``daily_channel_totals`` keeps daily sales by channel current: lines are
resolved against the static dimensions (a stream-static join) and summed
per (full_date, channel) in state that never expires, so a line is counted
on its own day however late it arrives.  Each micro-batch replaces the
output table with the complete totals; the number of groups is bounded by
days times channels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import date_key, to_day
from starmart.operators.dedup import first_per_key
from starmart.operators.keys import small_side
from starmart.plans.star import Star, with_amounts
from starmart.schemas import RECEIPT_LINES
from starmart.sources.tables import typed_lines


def line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1,
                fmt: str = "parquet") -> DataFrame:
    """Sale lines arriving as files in ``landing``, ``files_per_batch`` per micro-batch."""
    return (spark.readStream.format(fmt).schema(RECEIPT_LINES)
                 .option("maxFilesPerTrigger", files_per_batch).load(landing))


def ingest_lines(spark: SparkSession, landing: str, staging: str, checkpoint: str,
                 files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start appending typed lines from ``landing`` to the staging table at ``staging``."""
    typed = typed_lines(line_stream(spark, landing, files_per_batch))
    writer = (typed.writeStream.format("parquet").outputMode("append")
                   .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start(staging)


def read_staging(spark: SparkSession, staging: str) -> DataFrame:
    """The committed staging rows (the sink's log excludes files of failed batches)."""
    return spark.read.parquet(staging)


def calendar_days(calendar: DataFrame) -> DataFrame:
    """The kept calendar row per date_key (earliest in source order): its full_date."""
    rows = calendar.select("date_key", F.col("full_date").cast("date").alias("full_date"), "src_file", "src_line")
    kept = first_per_key(rows, ["date_key"], ["src_file", "src_line"])
    return kept.select(F.col("date_key").alias("__sm_cal_key"), F.col("full_date").alias("__sm_cal_date"))


def resolved_stream(star: Star, lines: DataFrame) -> DataFrame:
    """Stream lines resolved as in the fact, with their date dimension full_date.

    The date dimension holds the calendar row where the calendar lists the
    day and the day itself otherwise, so the full_date is the kept calendar
    date when there is one, else the line's day.
    """
    typed = typed_lines(lines)
    day = to_day("order_datetime")
    typed = typed.withColumn("date_key", date_key(day)).withColumn("__sm_day", day)
    resolved = star.resolve(typed).where(F.col("date_key").isNotNull())
    cal = small_side(calendar_days(star.raw["calendar_ref"]), star.calendar_rows)
    joined = resolved.join(cal, resolved["date_key"] == cal["__sm_cal_key"], "left")
    joined = joined.withColumn("full_date", F.coalesce("__sm_cal_date", "__sm_day"))
    return with_amounts(joined)


def daily_channel_totals(star: Star, lines: DataFrame) -> DataFrame:
    """Running totals per (full_date, channel) over a line stream."""
    return resolved_stream(star, lines).groupBy("full_date", "channel").agg(
        F.sum("net_amount").cast("decimal(22,2)").alias("total_net_amount"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("transactions"))


def stream_daily_channel(spark: SparkSession, star: Star, landing: str, output: str,
                         checkpoint: str, files_per_batch: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Start keeping ``output`` (Parquet) equal to the totals of all lines seen so far."""
    totals = daily_channel_totals(star, line_stream(spark, landing, files_per_batch))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                    .foreachBatch(replace))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
