"""Column expressions shared by the reports: ages, exact rounding and labels."""

from cohortlens.functions.ages import age_as_of, age_at_death, age_on, days_to_years
from cohortlens.functions.labels import key_text, labelled_key
from cohortlens.functions.numeric import (
    exact_mean,
    flag_true,
    int_div,
    percent,
    round_half_away,
    round_ratio,
)

__all__ = [
    "age_as_of",
    "age_at_death",
    "age_on",
    "days_to_years",
    "exact_mean",
    "flag_true",
    "int_div",
    "key_text",
    "labelled_key",
    "percent",
    "round_half_away",
    "round_ratio",
]
