"""Exact arithmetic for means, percentages and rounding.

Spark's ``round`` on a double can round a tie the wrong way, and ``avg`` of a
decimal keeps only a few digits. The helpers here work on integer numerators
and denominators (counts, or amounts in cents) and round half away from zero
with integer division, so a printed 2-place result is the exactly rounded
quotient whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_INT = "decimal(38,0)"


def flag_true(c: str | Column) -> Column:
    """A condition flag taken as true only when it is true: NULL counts as no."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(False))


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``), as bigint."""
    return F.call_function("div", a, b)


def round_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as double.

    ``num`` and ``den`` must hold whole numbers (counts, or amounts in cents).
    NULL when ``den`` is NULL or not positive, or ``num`` is NULL.
    """
    scale = 10**places
    n = num.cast(_WIDE_INT)
    d = den.cast(_WIDE_INT)
    safe_d = F.when(d > 0, d)
    q = int_div(F.abs(n) * F.lit(2 * scale) + safe_d, safe_d * F.lit(2))
    signed = F.when(n < 0, -q).otherwise(q)
    # Exact decimal division by the power of ten, then the nearest double via
    # the decimal's text (a long-to-double division can be off by one unit
    # in the last place for values above 2**53 / 10**places).
    exact = signed.cast(_WIDE_INT) / F.lit(scale).cast(_WIDE_INT)
    return exact.cast("string").cast("double")


def round_half_away(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number, as bigint."""
    n = num.cast(_WIDE_INT)
    d = den.cast(_WIDE_INT)
    safe_d = F.when(d > 0, d)
    q = int_div(F.abs(n) * F.lit(2) + safe_d, safe_d * F.lit(2))
    return F.when(n < 0, -q).otherwise(q).cast("bigint")


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL for an empty whole."""
    return round_ratio(part.cast(_WIDE_INT) * F.lit(100), whole, places)


def cents(amount: Column) -> Column:
    """A decimal(p,2) amount as a whole number of cents."""
    return (amount * F.lit(100)).cast(_WIDE_INT)


def exact_mean(total: Column, count: Column) -> Column:
    """Unrounded mean of a decimal sum over a count, as double; NULL for no values.

    Divides in decimal (18 fractional digits) before converting, so the double
    is the nearest to the exact mean rather than a sum of doubles.
    """
    return F.try_divide(total, F.when(count > 0, count).cast("decimal(20,0)")).cast("double")
