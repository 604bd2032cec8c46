"""Median ages of cohorts with below-average HMO cover, and other exact and
approximate age and amount quantiles.

The HMO threshold is the mean of non-null HMO months over every row, rounded
half away from zero to whole months. The exact reports need one scan: a
histogram of row counts by HMO months and age (and by condition, from rows
exploded over their true flags). The threshold comes from the histogram's
HMO column and the median from running counts over its ages (NULL ages
last), so no raw row is sorted and no group gathers in one task. The
approximate reports use mergeable KLL quantile sketches, also in one scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.ages import age_as_of
from cohortlens.functions.numeric import flag_true, percent, round_half_away
from cohortlens.operators.sketches import sketch_by_group, sketch_quantile
from cohortlens.operators.histograms import equal_count_tiles, lower_median, value_at_rank_by_buckets
from cohortlens.operators.unpivot import ALL_ROWS, explode_conditions, names_frame, unpivot, wide_name, years_frame
from cohortlens.schema import CONDITIONS, DEFAULT_AS_OF, check_date, check_positive_int, clean_condition
from cohortlens.session import shared_dir

HMO = "hmo_coverage_months"



def hmo_threshold(df: DataFrame) -> Column:
    """The rounded whole-table mean of HMO months, as a scalar subquery."""
    return df.agg(round_half_away(F.sum(HMO), F.count(HMO)).alias("threshold")).scalar()


def hmo_age_histogram(
    df: DataFrame,
    conditions: Sequence[str],
    as_of: _dt.date | Column = DEFAULT_AS_OF,
    by: Sequence[str] = (),
) -> DataFrame:
    """Partial aggregate per (by, HMO months, age): ``rows`` and one cohort
    count per condition (``cohort__<flag>``). Rows merge by addition."""
    return (
        df.withColumn("age", age_as_of(as_of))
        .groupBy(*by, HMO, "age")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(flag_true(c)).alias(wide_name("cohort", c)) for c in conditions],
        )
    )


def with_threshold(hist: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the rounded mean HMO months per ``by`` group to histogram rows."""
    known = F.col(HMO).isNotNull()
    whole = Window.partitionBy(*by)
    total = F.sum(F.when(known, F.col(HMO).cast("bigint") * F.col("rows"))).over(whole)
    count = F.sum(F.when(known, F.col("rows"))).over(whole)
    return hist.withColumn("threshold", round_half_away(total, count))


def _below(col: str) -> Column:
    return F.when(F.col(HMO) < F.col("threshold"), F.col(col)).otherwise(F.lit(0))


def median_from_histogram(hist: DataFrame, condition: str, by: Sequence[str] = ()) -> DataFrame:
    """Finalize: ``by..., n, median`` for one condition's cohort."""
    cohort = wide_name("cohort", condition)
    ages = with_threshold(hist, by).groupBy(*by, "age").agg(F.sum(_below(cohort)).alias("rows"))
    return lower_median(ages, "age", "rows", by, value_alias="median")


def cohort_median_age(
    df: DataFrame,
    condition: str = "depression",
    as_of: _dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """One row, ``median``: the lower median age of the cohort with the flag
    and HMO months below the rounded table mean."""
    cond = clean_condition(condition)
    day = check_date(as_of)
    out = median_from_histogram(hmo_age_histogram(df, [cond], day), cond)
    return out.select(F.col("median").cast("int"))


def yearly_median_age(years: DataFrame, which: Sequence[int], condition: str = "depression") -> DataFrame:
    """``year, median`` for each year of ``which``, with the year's own
    threshold and its January 1 as the as-of date; NULL for an empty cohort."""
    cond = clean_condition(condition)
    as_of = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    out = median_from_histogram(hmo_age_histogram(years, [cond], as_of, ["year"]), cond, ["year"])
    every = years_frame(years.sparkSession, which).join(out, "year", "left")
    return every.select("year", F.col("median").cast("int")).orderBy("year")


def median_age_by_condition(df: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """``condition, n, median`` for each condition's below-threshold cohort,
    from one scan.

    Each row counts once tagged ``ALL_ROWS`` (for the threshold) and once
    per true flag; the histogram of (HMO months, age, condition) is small.
    """
    day = check_date(as_of)
    rows = explode_conditions(df, [HMO, age_as_of(day).alias("age")], CONDITIONS, with_all_rows=True)
    hist = rows.groupBy(HMO, "age", "condition").agg(F.count(F.lit(1)).alias("rows"))
    everyone = (F.col("condition") == F.lit(ALL_ROWS)) & F.col(HMO).isNotNull()
    whole = Window.partitionBy()
    threshold = round_half_away(
        F.sum(F.when(everyone, F.col(HMO).cast("bigint") * F.col("rows"))).over(whole),
        F.sum(F.when(everyone, F.col("rows"))).over(whole),
    )
    cohort = hist.withColumn("threshold", threshold).where(
        (F.col("condition") != F.lit(ALL_ROWS)) & (F.col(HMO) < F.col("threshold"))
    )
    ages = cohort.groupBy("condition", "age").agg(F.sum("rows").alias("rows"))
    med = lower_median(ages, "age", "rows", ["condition"], value_alias="median")
    return (
        names_frame(df.sparkSession, CONDITIONS)
        .join(med, "condition", "left")
        .select(
            "condition",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            F.col("median").cast("int").alias("median"),
        )
        .orderBy("condition")
    )


def median_age_by_state(df: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """``state, n, median_age``: exact lower median age per state value."""
    day = check_date(as_of)
    hist = df.groupBy("state", age_as_of(day).alias("age")).agg(F.count(F.lit(1)).alias("rows"))
    out = lower_median(hist, "age", "rows", ["state"], value_alias="median_age")
    return out.select("state", "n", F.col("median_age").cast("int")).orderBy(F.col("state").asc_nulls_last())


def age_tiles(df: DataFrame, k: int = 4, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """``tile, rows, min_age, max_age, nulls`` for k equal-count tiles of age."""
    k = check_positive_int(k, "k")
    day = check_date(as_of)
    hist = df.groupBy(age_as_of(day).alias("age")).agg(F.count(F.lit(1)).alias("rows"))
    out = equal_count_tiles(hist, "age", k, "rows")
    return out.select(
        "tile",
        "rows",
        F.col("min_value").cast("int").alias("min_age"),
        F.col("max_value").cast("int").alias("max_age"),
        "nulls",
    ).orderBy("tile")


def hmo_below_average_share_by_condition(df: DataFrame) -> DataFrame:
    """Per condition: ``condition, threshold, members, below, percent``."""
    hist = df.groupBy(HMO).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(flag_true(c)).alias(wide_name("cohort", c)) for c in CONDITIONS]
    )
    hist = with_threshold(hist)
    totals = hist.groupBy().agg(
        F.max("threshold").alias("threshold"),
        *[F.sum(wide_name("cohort", c)).alias(wide_name("members", c)) for c in CONDITIONS],
        *[F.sum(_below(wide_name("cohort", c))).alias(wide_name("below", c)) for c in CONDITIONS],
    )
    long = unpivot(
        totals,
        ["threshold"],
        "condition",
        CONDITIONS,
        {
            "members": lambda c: F.coalesce(F.col(wide_name("members", c)), F.lit(0)).cast("bigint"),
            "below": lambda c: F.coalesce(F.col(wide_name("below", c)), F.lit(0)).cast("bigint"),
        },
    )
    return long.select(
        "condition",
        F.col("threshold").cast("int"),
        "members",
        "below",
        percent(F.col("below"), F.col("members")).alias("percent"),
    ).orderBy("condition")


def below_average_hmo_cohort(df: DataFrame) -> DataFrame:
    """Every row with HMO months strictly below the rounded table mean, all
    columns plus ``threshold``."""
    threshold = hmo_threshold(df)
    return df.where(F.col(HMO) < threshold).withColumn("threshold", threshold.cast("int"))


def median_inpatient_by_condition(df: DataFrame) -> DataFrame:
    """``condition, n, median_inpatient``: exact lower median of the yearly
    inpatient amount in each condition cohort (NULL amounts last).

    The histogram has one row per condition and distinct amount. It is built
    in one scan and checkpointed to the session's shared checkpoint folder,
    so the two-level rank search (amount magnitude buckets, then the values
    of one bucket) reads the small histogram twice instead of the table,
    and no task orders all distinct amounts of a condition. Calling this
    runs the histogram job.
    """
    amount = "inpatient_reimbursement"
    shared_dir(df.sparkSession)
    rows = explode_conditions(df, [amount], CONDITIONS)
    hist = rows.groupBy("condition", amount).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    med = value_at_rank_by_buckets(hist, amount, "rows", ["condition"], value_alias="median_inpatient")
    return (
        names_frame(df.sparkSession, CONDITIONS)
        .join(med, "condition", "left")
        .select("condition", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "median_inpatient")
        .orderBy("condition")
    )


def approx_cohort_median_age(
    df: DataFrame,
    condition: str = "depression",
    as_of: _dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """One row, ``median``: an approximate median of the cohort's non-NULL
    ages, from one scan.

    A mergeable KLL sketch of the cohort's ages is built per HMO month
    value, next to that value's row count. The rounded HMO threshold comes
    from those few rows, and the sketches of the values below it are merged
    and queried. Memory per group is bounded by the sketch size.
    """
    cond = clean_condition(condition)
    day = check_date(as_of)
    age = F.when(flag_true(cond), age_as_of(day))
    per_hmo = sketch_by_group(df, [HMO], age, {"rows": F.lit(1)})
    below = with_threshold(per_hmo).where(F.col(HMO) < F.col("threshold"))
    merged = below.groupBy().agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select(sketch_quantile(F.col("sketch"), 0.5).cast("int").alias("median"))


def approx_median_age_by_condition(df: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """``condition, m, median``: approximate median age of each condition's
    below-threshold cohort, from one scan: a KLL sketch per (HMO months,
    condition), merged over the HMO values below the threshold."""
    day = check_date(as_of)
    rows = explode_conditions(df, [HMO, age_as_of(day).alias("age")], CONDITIONS, with_all_rows=True)
    cohort = F.col("condition") != F.lit(ALL_ROWS)
    per = sketch_by_group(rows, [HMO, "condition"], F.when(cohort, F.col("age")), {"rows": F.lit(1)})
    everyone = (~cohort) & F.col(HMO).isNotNull()
    whole = Window.partitionBy()
    threshold = round_half_away(
        F.sum(F.when(everyone, F.col(HMO).cast("bigint") * F.col("rows"))).over(whole),
        F.sum(F.when(everyone, F.col("rows"))).over(whole),
    )
    below = per.withColumn("threshold", threshold).where(cohort & (F.col(HMO) < F.col("threshold")))
    merged = below.groupBy("condition").agg(F.sum("n").alias("m"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return (
        names_frame(df.sparkSession, CONDITIONS)
        .join(merged, "condition", "left")
        .select(
            "condition",
            F.coalesce(F.col("m"), F.lit(0)).cast("bigint").alias("m"),
            sketch_quantile(F.col("sketch"), 0.5).cast("int").alias("median"),
        )
        .orderBy("condition")
    )


def approx_age_quantiles_by_state(df: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """``state, n, q25, q50, q75``: approximate age quartiles per state value,
    all three read from one KLL sketch per state, so they never decrease."""
    day = check_date(as_of)
    per_state = sketch_by_group(df, ["state"], age_as_of(day))
    return (
        per_state.where(F.col("n") > 0)
        .select(
            "state",
            "n",
            *[
                sketch_quantile(F.col("sketch"), q).cast("int").alias(name)
                for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))
            ],
        )
        .orderBy(F.col("state").asc_nulls_last())
    )
