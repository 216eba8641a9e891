"""Date and timestamp expressions for the day-grain date dimension.

Sale timestamps are wall-clock text without a zone, so they are typed as
``TIMESTAMP_NTZ`` and every day computation is independent of the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import col

# Month names in Brazilian Portuguese, January to December.
MONTH_NAMES_PT: tuple[str, ...] = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)

# The ISO wall-clock layout of sale timestamps.
ISO_DATETIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
ISO_DATETIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_wall_clock(text: Column | str, fmt: str | None = None) -> Column:
    """Parse timestamp text to ``TIMESTAMP_NTZ``; invalid text raises under ANSI.

    ISO text (``2023-07-01T08:35:00``) is accepted by default; pass ``fmt`` for
    other layouts.
    """
    if fmt is None:
        return col(text).cast("timestamp_ntz")
    return F.to_timestamp_ntz(col(text), F.lit(fmt))


def is_valid_iso_datetime(text: Column | str) -> Column:
    """True when text is exactly ``yyyy-MM-ddTHH:mm:ss`` naming a real instant.

    Null yields false.  The regular expression fixes the layout; the strict
    parser rejects impossible dates and times such as February 30 or hour 24.
    """
    t = col(text)
    parsed = F.try_to_timestamp(t, F.lit(ISO_DATETIME_FORMAT))
    return F.coalesce(t.rlike(ISO_DATETIME_REGEX) & parsed.isNotNull(), F.lit(False))


def to_day(ts: Column | str) -> Column:
    """Truncate a zone-less timestamp (or ISO text) to its calendar day."""
    return col(ts).cast("date")


def date_key(d: Column | str) -> Column:
    """Integer ``yyyymmdd`` key of a date."""
    day = col(d)
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def month_name(d: Column | str, names: tuple[str, ...] = MONTH_NAMES_PT) -> Column:
    """Month name by lookup in ``names`` (twelve entries, January first)."""
    if len(names) != 12:
        raise ValueError("month names need twelve entries")
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.month(col(d)))


def is_weekend(d: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0 (``weekday`` counts Monday as 0)."""
    return (F.weekday(col(d)) >= 5).cast("int")


def calendar_columns(d: Column | str, names: tuple[str, ...] = MONTH_NAMES_PT) -> list[Column]:
    """The eight calendar columns derived from a date, in dimension order."""
    day = col(d)
    return [
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        F.dayofmonth(day).cast("int").alias("day"),
        F.month(day).cast("int").alias("month"),
        month_name(day, names).alias("month_name"),
        F.quarter(day).cast("int").alias("quarter"),
        F.year(day).cast("int").alias("year"),
        is_weekend(day).alias("is_weekend"),
    ]


def date_at_offset(ts: Column | str, offset_seconds: int) -> Column:
    """Calendar date of an instant on the wall clock at a fixed UTC offset.

    Works on epoch seconds, so the session time zone plays no part.
    """
    secs = F.unix_seconds(col(ts)) + F.lit(offset_seconds)
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
