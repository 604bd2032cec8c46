"""Condition prevalence and cohort profiles.

Prevalence reports need only counters, so they are one aggregation with
every condition's counts side by side, unpivoted afterwards into one row per
condition. The cost profile sums amounts per combination of flags first and
per condition afterwards. Either way the table is scanned once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.ages import age_as_of, age_at_death, age_on
from cohortlens.functions.numeric import exact_mean, flag_true, percent
from cohortlens.operators.unpivot import (
    combine_by_flags,
    explode_conditions,
    names_frame,
    sums_of,
    unpivot,
    wide_name,
    years_frame,
)
from cohortlens.schema import CONDITIONS, DEFAULT_AS_OF, MONEY_COLUMNS, check_date


def prevalence_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Partial aggregate: ``rows`` and per condition ``cases`` and
    ``unknown``. Rows merge by addition."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c)).alias(wide_name("cases", c)) for c in CONDITIONS],
        *[F.count_if(F.col(c).isNull()).alias(wide_name("unknown", c)) for c in CONDITIONS],
    )


def prevalence_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Finalize: ``condition, rows, cases, unknown, percent`` per ``by`` group."""
    long = unpivot(
        counts,
        [*by, "rows"],
        "condition",
        CONDITIONS,
        {
            "cases": lambda c: F.col(wide_name("cases", c)),
            "unknown": lambda c: F.col(wide_name("unknown", c)),
        },
    )
    return long.select(
        *by, "condition", "rows", "cases", "unknown", percent(F.col("cases"), F.col("rows")).alias("percent")
    )


def condition_prevalence(df: DataFrame) -> DataFrame:
    """The share of all rows carrying each condition flag (12 rows)."""
    return prevalence_from_counts(prevalence_counts(df)).orderBy("condition")


def yearly_condition_prevalence(years: DataFrame, which: Sequence[int]) -> DataFrame:
    """``year, condition, rows, cases, unknown, percent`` for each year of
    ``which``; zero counts for a year without rows."""
    counts = years_frame(years.sparkSession, which).join(prevalence_counts(years, ["year"]), "year", "left")
    counts = counts.na.fill(0)
    return prevalence_from_counts(counts, ["year"]).orderBy("year", "condition")


def condition_prevalence_by_state(df: DataFrame) -> DataFrame:
    """``state, condition, rows, cases, percent`` per state value and flag."""
    counts = df.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c)).alias(wide_name("cases", c)) for c in CONDITIONS]
    )
    long = unpivot(counts, ["state", "rows"], "condition", CONDITIONS, {"cases": lambda c: F.col(wide_name("cases", c))})
    return long.select(
        "state", "condition", "rows", "cases", percent(F.col("cases"), F.col("rows")).alias("percent")
    ).orderBy(F.col("state").asc_nulls_last(), "condition")


def cohort_cost_profile(df: DataFrame) -> DataFrame:
    """Per condition cohort: ``condition, members, deceased, avg_inpatient,
    avg_outpatient_resp, avg_primary_payer`` (unrounded means of non-null amounts)."""
    inp, outp, prim = MONEY_COLUMNS
    aggs = [F.count(F.lit(1)).alias("members"), F.count("dod").alias("deceased")]
    for m in MONEY_COLUMNS:
        aggs += [F.sum(m).alias("sum_" + m), F.count(m).alias("n_" + m)]
    combined = combine_by_flags(df, [], CONDITIONS, aggs)
    sums = [c for c in combined.columns if c not in CONDITIONS]
    rows = explode_conditions(combined, sums, CONDITIONS)
    per_condition = rows.groupBy("condition").agg(*sums_of(combined, sums))

    def mean_of(m: str):
        return exact_mean(F.col("sum_" + m), F.col("n_" + m))

    return (
        names_frame(df.sparkSession, CONDITIONS)
        .join(per_condition, "condition", "left")
        .select(
            "condition",
            F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members"),
            F.coalesce(F.col("deceased"), F.lit(0)).cast("bigint").alias("deceased"),
            mean_of(inp).alias("avg_inpatient"),
            mean_of(outp).alias("avg_outpatient_resp"),
            mean_of(prim).alias("avg_primary_payer"),
        )
        .orderBy("condition")
    )


def multimorbidity_distribution(df: DataFrame) -> DataFrame:
    """``conditions, rows, deceased, avg_inpatient`` by number of true flags."""
    n_true = sum((flag_true(c).cast("int") for c in CONDITIONS), F.lit(0))
    return (
        df.groupBy(n_true.alias("conditions"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("dod").alias("deceased"),
            F.sum("inpatient_reimbursement").alias("_sum"),
            F.count("inpatient_reimbursement").alias("_n"),
        )
        .select(
            F.col("conditions").cast("int"),
            "rows",
            "deceased",
            exact_mean(F.col("_sum"), F.col("_n")).alias("avg_inpatient"),
        )
        .orderBy("conditions")
    )


def death_rate_by_age_band(df: DataFrame, on: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """``band, rows, deaths, percent`` per ten-year band of age on ``on``
    (NULL band for a missing birth date)."""
    day = check_date(on, "on")
    band = (F.floor(age_on("dob", day) / 10) * 10).cast("int")
    return (
        df.groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count("dod").alias("deaths"))
        .select("band", "rows", "deaths", percent(F.col("deaths"), F.col("rows")).alias("percent"))
        .orderBy(F.col("band").asc_nulls_last())
    )


def beneficiary_ages(df: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per row: ``bene_id, dob, dod, age_at_death, age_as_of``."""
    day = check_date(as_of)
    return df.select("bene_id", "dob", "dod", age_at_death().alias("age_at_death"), age_as_of(day).alias("age_as_of"))
