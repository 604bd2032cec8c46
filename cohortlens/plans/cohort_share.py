"""A condition cohort's share of spending per group, against the average share.

For each group value (state by default): the cohort's sum of an amount
column over the group's sum, in double precision. The threshold is the plain
mean of the groups' shares, each group weighing the same. One conditional
aggregation gives both sums, so the table is scanned once; the threshold is a
window over the few aggregated group rows.

Only non-NULL group values with at least one cohort row take part. A share is
NULL when either sum is NULL or the group's total is zero; NULL shares leave
both the threshold and the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numeric import flag_true
from cohortlens.operators.unpivot import ALL_ROWS, combine_by_flags, explode_conditions, sums_of, unpivot, wide_name
from cohortlens.schema import CONDITIONS, GROUP_COLUMNS, MONEY_COLUMNS, check_choice, clean_condition

INPATIENT = "inpatient_reimbursement"
_EXACT = "decimal(38,18)"


def share_sums_wide(
    df: DataFrame,
    conditions: Sequence[str] = ("osteoporosis",),
    measure: str = INPATIENT,
    group: str = "state",
    by: Sequence[str] = (),
) -> DataFrame:
    """Partial aggregate per (by, group): ``total`` and, per condition,
    ``cohort_total__<flag>`` (NULL when no cohort amount) and
    ``cases__<flag>``. Rows merge by addition."""
    aggs = [F.sum(measure).alias("total")]
    for c in conditions:
        aggs += [
            F.sum(F.when(flag_true(c), F.col(measure))).alias(wide_name("cohort_total", c)),
            F.count_if(flag_true(c)).alias(wide_name("cases", c)),
        ]
    return df.where(F.col(group).isNotNull()).groupBy(*by, group).agg(*aggs)


def share_sums_long(
    wide: DataFrame, conditions: Sequence[str] = ("osteoporosis",), group: str = "state", by: Sequence[str] = ()
) -> DataFrame:
    """One row per (by, group, condition) from the wide partial aggregate."""
    return unpivot(
        wide,
        [*by, group, "total"],
        "condition",
        list(conditions),
        {m: (lambda k, m=m: F.col(wide_name(m, k))) for m in ("cohort_total", "cases")},
    )


def share_sums(
    df: DataFrame,
    conditions: Sequence[str] = ("osteoporosis",),
    measure: str = INPATIENT,
    group: str = "state",
    by: Sequence[str] = (),
) -> DataFrame:
    """``by..., group, total, condition, cohort_total, cases`` in one scan.

    One condition takes a single conditional aggregation. Several combine
    rows by group and flags, explode those few rows into themselves (tagged
    ``ALL_ROWS``, for the group total) and one row per true flag, aggregate by
    (group, condition), and attach the group total with a window.
    """
    if len(conditions) == 1:
        return share_sums_long(share_sums_wide(df, conditions, measure, group, by), conditions, group, by)
    combined = combine_by_flags(
        df.where(F.col(group).isNotNull()),
        [*by, group],
        conditions,
        [F.sum(measure).alias("cohort_total"), F.count(F.lit(1)).alias("cases")],
    )
    partial = ["cohort_total", "cases"]
    rows = explode_conditions(combined, [*by, group, *partial], conditions, True)
    sums = rows.groupBy(*by, group, "condition").agg(*sums_of(combined, partial))
    per_group = Window.partitionBy(*by, group)
    everyone = F.col("condition") == F.lit(ALL_ROWS)
    total = F.max(F.when(everyone, F.col("cohort_total"))).over(per_group)
    return (
        sums.withColumn("total", total)
        .where(~everyone)
        .select(*by, group, "total", "condition", "cohort_total", "cases")
    )


def with_shares(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep groups with cases; add ``share``, the per-condition ``threshold``
    and ``above``: whether the share is greater. Both are compared as decimals,
    so equal shares are never above their mean, in whatever order they are added."""
    share = F.when(
        F.col("total") != 0, F.col("cohort_total").cast("double") / F.col("total").cast("double")
    )
    per_condition = Window.partitionBy(*by, "condition")
    return (
        sums.where(F.col("cases") > 0)
        .withColumn("share", share)
        .withColumn("_share", F.col("share").cast(_EXACT))
        .withColumn("_mean", F.avg("_share").over(per_condition).cast(_EXACT))
        .withColumn("threshold", F.col("_mean").cast("double"))
        .withColumn("above", F.coalesce(F.col("_share") > F.col("_mean"), F.lit(False)))
        .drop("_share", "_mean")
    )


def _above(df: DataFrame) -> DataFrame:
    return df.where("above")


def above_average_from_sums(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Finalize the osteoporosis report from long partial rows, unsorted."""
    out = _above(with_shares(sums, by))
    return out.select(*by, "state", F.col("share").alias("proportion_osteo_inpt_reimb"))


def above_average_cohort_share(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """States whose osteoporosis share of inpatient spending is strictly above
    the average state share: ``state, proportion_osteo_inpt_reimb``, lowest first."""
    return above_average_from_sums(share_sums(df, by=by), by).orderBy(*by, "proportion_osteo_inpt_reimb", "state")


def yearly_cohort_share(years: DataFrame) -> DataFrame:
    """The above-average share report per year, each with its own threshold."""
    return above_average_cohort_share(years, by=["year"])


def cohort_share_by_group(
    df: DataFrame, condition: str = "osteoporosis", measure: str = INPATIENT, group: str = "state"
) -> DataFrame:
    """The report with condition, amount column and group chosen by the
    caller: ``group_value, share``."""
    cond = clean_condition(condition)
    measure = check_choice(measure, MONEY_COLUMNS, "measure")
    group = check_choice(group, GROUP_COLUMNS, "group column")
    out = _above(with_shares(share_sums(df, [cond], measure, group)))
    return out.select(F.col(group).alias("group_value"), "share").orderBy("share", "group_value")


def cohort_share_all_conditions(df: DataFrame) -> DataFrame:
    """For every condition and state with a case: ``condition, state, share,
    threshold, above_average`` (false when the share is NULL)."""
    out = with_shares(share_sums(df, CONDITIONS))
    return out.select(
        "condition",
        "state",
        "share",
        "threshold",
        F.col("above").alias("above_average"),
    ).orderBy("condition", "state")


def state_inpatient_totals(df: DataFrame) -> DataFrame:
    """Per state with an osteoporosis case: ``state, osteo_inpt_reimb,
    total_inpt_reimb, proportion``, without any threshold."""
    out = with_shares(share_sums(df))
    return out.select(
        "state",
        F.col("cohort_total").alias("osteo_inpt_reimb"),
        F.col("total").alias("total_inpt_reimb"),
        F.col("share").alias("proportion"),
    ).orderBy("state")


def mean_state_share(df: DataFrame) -> DataFrame:
    """One row: ``avg_osteo_proportion`` over states with a non-NULL share, and ``states``."""
    out = share_sums(df).where(F.col("cases") > 0)
    share = F.when(F.col("total") != 0, F.col("cohort_total").cast("double") / F.col("total").cast("double"))
    return out.groupBy().agg(F.avg(share).alias("avg_osteo_proportion"), F.count(share).alias("states"))
