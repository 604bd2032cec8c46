"""Cohort cost deviation: mean amount per group inside a condition cohort and
its gap from the cohort-wide mean.

The cohort baseline is the mean over the cohort's rows, computed from the
per-group sums and counts of the same aggregation, so the table is scanned
once. Means and gaps are rounded half away from zero to cents from exact
integer arithmetic on amounts in cents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numeric import cents, exact_mean, round_ratio
from cohortlens.operators.unpivot import combine_by_flags, explode_conditions, sums_of
from cohortlens.schema import CONDITIONS, GROUP_COLUMNS, MONEY_COLUMNS, check_choice, clean_condition

OUTPATIENT = "outpatient_beneficiary_responsibility"


def cohort_sums(
    df: DataFrame,
    conditions: Sequence[str],
    group: str = "race",
    measure: str = OUTPATIENT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Partial aggregate: per condition and group value present in the cohort,
    ``total`` (sum of non-null amounts), ``amounts`` (their number) and
    ``members`` (cohort rows). Rows merge by addition."""
    if len(conditions) == 1:
        (cond,) = conditions
        return (
            df.where(F.col(cond))
            .groupBy(*by, group)
            .agg(
                F.sum(measure).alias("total"),
                F.count(measure).alias("amounts"),
                F.count(F.lit(1)).alias("members"),
            )
            .select(*by, F.lit(cond).alias("condition"), group, "total", "amounts", "members")
        )
    sums = ["total", "amounts", "members"]
    combined = combine_by_flags(
        df,
        [*by, group],
        conditions,
        [F.sum(measure).alias("total"), F.count(measure).alias("amounts"), F.count(F.lit(1)).alias("members")],
    )
    rows = explode_conditions(combined, [*by, group, *sums], conditions)
    return rows.groupBy(*by, "condition", group).agg(*sums_of(combined, sums))


def deviation_from_sums(
    sums: DataFrame,
    group: str = "race",
    by: Sequence[str] = (),
    value_alias: str = "avg_outpt",
    group_alias: str | None = None,
) -> DataFrame:
    """Finalize: rounded group mean and its rounded gap from the cohort mean.

    The cohort mean is taken per ``by`` and condition over the few partial
    rows, so its window never sees raw rows.
    """
    keys = [*by, "condition"]
    cohort = Window.partitionBy(*keys)
    with_cohort = sums.withColumn("_cohort_total", F.sum("total").over(cohort)).withColumn(
        "_cohort_amounts", F.sum("amounts").over(cohort)
    )
    wide = "decimal(19,0)"  # products of two row counts outgrow a bigint
    s, c = cents(F.col("total")), F.col("amounts").cast(wide)
    cohort_total, cohort_amounts = F.col("_cohort_total"), F.col("_cohort_amounts").cast(wide)
    mean = round_ratio(s, c * F.lit(100))
    gap = round_ratio(s * cohort_amounts - cents(cohort_total) * c, c * cohort_amounts * F.lit(100))
    return with_cohort.select(
        *keys,
        F.col(group).alias(group_alias or group),
        mean.alias(value_alias),
        gap.alias("deviation"),
    )


def _ordered(df: DataFrame, keys: Sequence[str], value: str, group: str) -> DataFrame:
    return df.orderBy(
        *[F.col(k).asc_nulls_last() for k in keys],
        F.col(value).desc_nulls_first(),
        F.col(group).asc_nulls_last(),
    )


def cohort_cost_deviation(df: DataFrame, condition: str = "diabetes", by: Sequence[str] = ()) -> DataFrame:
    """Per race in the cohort: ``race, avg_outpt, deviation``, highest mean
    first (NULL first), ties by race."""
    cond = clean_condition(condition)
    out = deviation_from_sums(cohort_sums(df, [cond], "race", OUTPATIENT, by), "race", by)
    return _ordered(out.select(*by, "race", "avg_outpt", "deviation"), by, "avg_outpt", "race")


def cost_deviation_all_conditions(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The race report for all twelve conditions from one scan:
    ``condition, race, avg_outpt, deviation``."""
    out = deviation_from_sums(cohort_sums(df, CONDITIONS, "race", OUTPATIENT, by), "race", by)
    return _ordered(
        out.select(*by, "condition", "race", "avg_outpt", "deviation"), [*by, "condition"], "avg_outpt", "race"
    )


def cost_deviation_by_group(
    df: DataFrame,
    group: str = "state",
    measure: str = "inpatient_reimbursement",
    condition: str = "diabetes",
) -> DataFrame:
    """The deviation report with the group column, money column and condition
    chosen by the caller: ``group_value, avg_value, deviation``."""
    group = check_choice(group, GROUP_COLUMNS, "group column")
    measure = check_choice(measure, MONEY_COLUMNS, "measure")
    cond = clean_condition(condition)
    out = deviation_from_sums(cohort_sums(df, [cond], group, measure), group, (), "avg_value", "group_value")
    return _ordered(out.select("group_value", "avg_value", "deviation"), (), "avg_value", "group_value")


def outpatient_resp_by_race(df: DataFrame) -> DataFrame:
    """Unrounded mean outpatient amount owed per race over the whole table:
    ``race, amounts, avg_outpt``."""
    measure = OUTPATIENT
    return (
        df.groupBy("race")
        .agg(F.count(measure).alias("amounts"), F.sum(measure).alias("_total"))
        .select("race", "amounts", exact_mean(F.col("_total"), F.col("amounts")).alias("avg_outpt"))
        .orderBy(F.col("race").asc_nulls_last())
    )
