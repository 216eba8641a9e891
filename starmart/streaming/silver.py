"""A clean silver table from a stream of exports, with a balance for every export file.

A line whose content arrived before is dropped, however long ago that was.  What the star
can't hold is set aside unchanged, with every reason.  The tables themselves are the
memory: equal lines have equal sale times, so a batch is compared with the months of its
own sales only, and no streaming state grows with the history.

Each batch writes folders of its own and replaces them when it is repeated after a stop.
So the tables and the stream's checkpoint belong together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import ISO_DATETIME_FORMAT, is_valid_iso_datetime
from starmart.operators.keys import missing_codes
from starmart.plans.incremental import unseen_lines
from starmart.plans.star import LOOKUPS, MASTERS
from starmart.schemas import LINE_CONTENT_COLUMNS, RECEIPT_LINES
from starmart.sources.files import read_if_written
from starmart.sources.tables import typed_lines
from starmart.streaming.ingest import line_stream

REQUIRED = ["quantity", "unit_price", "discount"]
CONTENT = list(LINE_CONTENT_COLUMNS)
BALANCE = "src_file string, lines_read bigint, accepted bigint, repeated bigint, quarantined bigint, batch bigint"


def sale_month(order_datetime: Column | str) -> Column:
    """`yyyy-MM` of a valid sale time, else `none`."""
    return F.when(is_valid_iso_datetime(order_datetime), F.substring(order_datetime, 1, 7)).otherwise("none")


_LINE = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in RECEIPT_LINES.fields)
TYPED = _LINE.replace("order_datetime string", "order_datetime timestamp_ntz") + ", batch bigint, sale_month string"
UNCHANGED = _LINE + ", reasons array<string>, batch bigint, sale_month string"


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """The accepted lines, typed."""
    return read_if_written(spark, f"{root}/silver", TYPED)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The lines set aside, as they came, with the reasons."""
    return read_if_written(spark, f"{root}/quarantine", UNCHANGED)


def read_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: lines read, accepted, repeated and quarantined, over all its deliveries."""
    counts = ["lines_read", "accepted", "repeated", "quarantined"]
    return read_if_written(spark, f"{root}/balance", BALANCE).groupBy("src_file").agg(*[F.sum(c).alias(c) for c in counts])


def with_reasons(lines: DataFrame, arrived: DataFrame, masters: dict[str, DataFrame]) -> DataFrame:
    """Add ``reasons``: why the star can't hold a line, in a fixed order; empty if it can.

    ``arrived`` holds every code of ``lines``.
    """
    found = lines
    reasons = [F.when(~is_valid_iso_datetime("order_datetime"), "invalid order_datetime")]
    for name, (line_key, _, _) in LOOKUPS.items():
        missing = missing_codes(arrived, line_key, masters[MASTERS[name]].select(line_key)).withColumnRenamed("__sm_missing", f"__sm_{name}")
        found = found.join(missing, F.col(line_key) == F.col(f"__sm_{name}"), "left")
        reasons.append(F.when(F.col(line_key).isNull() | F.col(f"__sm_{name}").isNotNull(), f"unknown {line_key}"))
    reasons += [F.when(F.col(c).isNull(), f"missing {c}") for c in REQUIRED]
    return found.select(*lines.columns, F.array_compact(F.array(*reasons)).alias("reasons"))


def load_batch(lines: DataFrame, batch: int, root: str, masters: dict[str, DataFrame]) -> None:
    """Sort the lines of one batch into the tables under ``root``.

    The landed files are read again for each table, so no lines are stored in between.
    """
    spark = lines.sparkSession
    arrived = lines.select(RECEIPT_LINES.names).withColumn("sale_month", sale_month("order_datetime"))
    months = [r[0] for r in arrived.select("sale_month").distinct().collect()]
    earlier = (F.col("batch") < batch) & F.col("sale_month").isin(months)
    accepted_before = read_silver(spark, root).where(earlier).withColumn("order_datetime", F.date_format("order_datetime", ISO_DATETIME_FORMAT))
    held = accepted_before.select(CONTENT).union(read_quarantine(spark, root).where(earlier).select(CONTENT))
    first = with_reasons(unseen_lines(arrived, held, CONTENT), arrived, masters)
    fits = F.size("reasons") == 0
    typed_lines(first.where(fits)).drop("reasons").write.mode("overwrite").partitionBy("sale_month").parquet(f"{root}/silver/batch={batch}")
    first.where(~fits).write.mode("overwrite").partitionBy("sale_month").parquet(f"{root}/quarantine/batch={batch}")

    read = arrived.groupBy("src_file").agg(F.count("*").alias("lines_read"))
    kept = lambda table, name: table.where(F.col("batch") == batch).groupBy("src_file").agg(F.count("*").alias(name))
    balance = read.join(kept(read_silver(spark, root), "accepted"), "src_file", "left").join(
        kept(read_quarantine(spark, root), "quarantined"), "src_file", "left").fillna(0, ["accepted", "quarantined"])
    balance.withColumn("repeated", F.expr("lines_read - accepted - quarantined")).write.mode("overwrite").parquet(f"{root}/balance/batch={batch}")


def load_silver(spark: SparkSession, landing: str, root: str, checkpoint: str, masters: dict[str, DataFrame],
                files_per_batch: int = 1000) -> StreamingQuery:
    """Load what has arrived in ``landing`` since the last run, then stop.

    Of equal lines in one batch the first in source order counts.
    """
    return (line_stream(spark, landing, files_per_batch).writeStream.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).foreachBatch(lambda lines, batch: load_batch(lines, batch, root, masters)).start())
