"""Name, flag and money expressions.  All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A unit cost of at least this amount marks a product as premium.
PREMIUM_COST_THRESHOLD = "9.00"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; null when either part is null.

    ``concat`` (not ``concat_ws``) keeps the null propagation.
    """
    return F.concat(col(first), F.lit(" "), col(last))


def premium_flag(unit_cost: Column | str, threshold: str = PREMIUM_COST_THRESHOLD) -> Column:
    """True when the cost is at least ``threshold``; false for lower, null or NaN."""
    cost = col(unit_cost)
    return F.coalesce(cost >= F.lit(threshold).cast("decimal(10,2)"), F.lit(False))


def premium_flag_double(unit_cost: Column | str, threshold: float = 9.0) -> Column:
    """Premium flag for floating costs: NaN counts as missing, hence not premium."""
    cost = col(unit_cost)
    cost = F.when(F.isnan(cost), F.lit(None)).otherwise(cost)
    return F.coalesce(cost >= F.lit(threshold), F.lit(False))


def gross_amount(quantity: Column | str, unit_price: Column | str,
                 precision: int = 12, scale: int = 2) -> Column:
    """Quantity times unit price, exact in decimals; null when an operand is null."""
    return (col(quantity) * col(unit_price)).cast(f"decimal({precision},{scale})")


def net_amount(gross: Column, discount: Column | str,
               precision: int = 12, scale: int = 2) -> Column:
    """Gross minus the per-line discount amount (not a rate); may be negative."""
    return (gross - col(discount)).cast(f"decimal({precision},{scale})")


def round_half_even(x: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals with ties to even.

    Decimal inputs use ``bround``.  For doubles use ``round_half_even_double``,
    which reproduces the binary-float behaviour of ``rint(x * 10^p) / 10^p``.
    """
    return F.bround(col(x), places)


def round_half_even_double(x: Column | str, places: int = 2) -> Column:
    """``rint(x * 10^p) / 10^p`` on doubles (0.125 -> 0.12, 1.015 -> 1.01)."""
    factor = float(10 ** places)
    return F.rint(col(x).cast("double") * F.lit(factor)) / F.lit(factor)


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double; null when whole is null or zero."""
    return F.when(whole == 0, F.lit(None)).otherwise(part.cast("double") / whole.cast("double"))
