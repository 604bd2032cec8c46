"""Beneficiary table schema, condition names and argument checks.

Arguments are checked on the driver before any table is read, so a bad
parameter fails fast and never starts a Spark job.
"""

from __future__ import annotations

import datetime as _dt
import re
from decimal import Decimal, InvalidOperation

from pyspark.sql import types as T

# The twelve chronic-condition flag columns, in the order the reports list them.
CONDITIONS: tuple[str, ...] = (
    "end_stage_renal_disease",
    "alzheimers_related_senile",
    "heart_failure",
    "chronic_kidney",
    "cancer",
    "chronic_obstructive_pulmonary",
    "depression",
    "diabetes",
    "ischemic_heart",
    "osteoporosis",
    "rheumatoid_osteo_arthritis",
    "stroke_ischemic_attack",
)

# Yearly amount columns, all decimal(12,2).
MONEY_COLUMNS: tuple[str, ...] = (
    "inpatient_reimbursement",
    "outpatient_beneficiary_responsibility",
    "primary_payer_reimbursement",
)

# Category columns a report may group by.
GROUP_COLUMNS: tuple[str, ...] = ("sex", "race", "state")

MONEY = T.DecimalType(12, 2)

BENEFICIARY_SCHEMA = T.StructType(
    [
        T.StructField("bene_id", T.StringType(), False),
        T.StructField("sex", T.StringType(), True),
        T.StructField("race", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("dob", T.DateType(), True),
        T.StructField("dod", T.DateType(), True),
        T.StructField("part_a_coverage_months", T.IntegerType(), True),
        T.StructField("hmo_coverage_months", T.IntegerType(), True),
    ]
    + [T.StructField(c, MONEY, True) for c in MONEY_COLUMNS]
    + [T.StructField(c, T.BooleanType(), True) for c in CONDITIONS]
)

COLUMNS: tuple[str, ...] = tuple(f.name for f in BENEFICIARY_SCHEMA.fields)

# Default as-of date for ages of the living: the start of the 2010 table's year.
DEFAULT_AS_OF = _dt.date(2010, 1, 1)

_NON_WORD = re.compile(r"\W+")


def clean_condition(name: object) -> str:
    """Strip every character that is not a letter, digit or underscore and
    require the rest to be one of the twelve flag columns, case included.

    ``" dia-betes!"`` becomes ``diabetes``; ``"Diabetes"`` and
    ``"heart failure"`` are refused.
    """
    if not isinstance(name, str):
        raise ValueError(f"condition must be a string, got {name!r}")
    cleaned = _NON_WORD.sub("", name)
    if cleaned not in CONDITIONS:
        raise ValueError(f"column {cleaned!r} is not a condition flag")
    return cleaned


def _age_bound(value: object, what: str) -> int:
    if isinstance(value, bool) or isinstance(value, float):
        raise ValueError(f"{what} bound must be an integer, got {value!r}")
    if isinstance(value, int):
        number = value
    elif isinstance(value, str) and re.fullmatch(r"\s*[+-]?\d+\s*", value):
        number = int(value)
    else:
        raise ValueError(f"{what} bound must be an integer, got {value!r}")
    if not 0 <= number <= 101:
        raise ValueError(f"{what} bound {value!r} is outside 0 to 101")
    return number


def check_age_band(lower: object, upper: object) -> tuple[int, int]:
    """Validate a half-open age band ``[lower, upper)``.

    Bounds are integers or integer strings from 0 to 101 with
    ``lower <= upper``; floats, booleans and anything else are refused.
    """
    lo = _age_bound(lower, "lower")
    hi = _age_bound(upper, "upper")
    if lo > hi:
        raise ValueError(f"lower bound {lower!r} is greater than upper bound {upper!r}")
    return lo, hi


def check_choice(value: object, allowed: tuple[str, ...], what: str) -> str:
    """Require ``value`` to be exactly one of ``allowed``."""
    if not isinstance(value, str) or value not in allowed:
        raise ValueError(f"{what} must be one of {', '.join(allowed)}; got {value!r}")
    return value


def check_positive_int(value: object, what: str) -> int:
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{what} must be a positive integer, got {value!r}")
    return value


def check_percent(value: object, what: str = "percentage") -> Decimal:
    """An exact percentage above 0 and at most 100."""
    if not isinstance(value, (int, float, str, Decimal)) or isinstance(value, bool):
        raise ValueError(f"{what} must be a number, got {value!r}")
    try:
        number = Decimal(str(value))
    except InvalidOperation:
        raise ValueError(f"{what} must be a number, got {value!r}") from None
    if not 0 < number <= 100:
        raise ValueError(f"{what} must be above 0 and at most 100, got {value!r}")
    return number


def check_date(value: object, what: str = "as_of") -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    if isinstance(value, str):
        try:
            return _dt.date.fromisoformat(value)
        except ValueError:
            pass
    raise ValueError(f"{what} must be a date or an ISO date string, got {value!r}")


def condition_pairs(conditions: tuple[str, ...] = CONDITIONS) -> list[tuple[str, str]]:
    """Unordered pairs of distinct flags, ``a < b`` by name, sorted."""
    names = sorted(conditions)
    return [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
