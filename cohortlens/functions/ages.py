"""Ages in 365-day years.

Ages are whole 365-day years lived, not calendar birthdays: the day count
between two dates divided by 365 and floored. A death recorded before the
birth date gives a negative age; a missing birth date gives NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(d: _dt.date | str | Column) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def days_to_years(days: Column) -> Column:
    """floor(days / 365) as int; exact, since day counts are far below 2**53."""
    return F.floor(days / F.lit(365)).cast("int")


def age_on(dob: str | Column, on: _dt.date | str | Column) -> Column:
    """Age on a given date (the date may be a column)."""
    return days_to_years(F.datediff(_date(on), _col(dob)))


def age_at_death(dob: str | Column = "dob", dod: str | Column = "dod") -> Column:
    """Age at death; NULL while alive or when the birth date is missing."""
    return days_to_years(F.datediff(_col(dod), _col(dob)))


def age_as_of(
    as_of: _dt.date | str | Column,
    dob: str | Column = "dob",
    dod: str | Column = "dod",
) -> Column:
    """Age at death for the deceased (even a death after ``as_of``), else age
    at ``as_of``; NULL when the birth date is missing."""
    return days_to_years(F.datediff(F.coalesce(_col(dod), _date(as_of)), _col(dob)))
