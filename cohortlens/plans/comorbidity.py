"""Comorbidity rates among the deceased, by band of age at death.

Age at death is whole 365-day years. Every rate is a conditional count over
one aggregation of the band's rows, as a percentage of the band's rows,
rounded half away from zero to 2 places from the exact quotient.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.ages import age_at_death
from cohortlens.functions.numeric import flag_true, percent
from cohortlens.operators.unpivot import combine_by_flags, literal_rows, unpivot, wide_name, years_frame
from cohortlens.schema import CONDITIONS, check_age_band, clean_condition, condition_pairs

HEART_FAILURE_PAIRS = {
    "perc_hf_ih": "ischemic_heart",
    "perc_hf_db": "diabetes",
    "perc_hf_stroke": "stroke_ischemic_attack",
}

# Labels of the three rates in the labelled result, as the report has always spelled them.
HEART_FAILURE_LABELS = {
    "perc_hf_ih": "heart fail & ischemic heart",
    "perc_hf_db": "heartfail & diabetes",
    "perc_hf_stroke": "heart_fail & stroke",
}


def _both(a: str, b: str) -> Column:
    return flag_true(a) & flag_true(b)


def deceased_with_age(df: DataFrame) -> DataFrame:
    """Rows with a recorded death, plus ``age`` at death."""
    return df.where(F.col("dod").isNotNull()).withColumn("age", age_at_death())


def _in_band(lower: int, upper: int) -> Column:
    return (F.col("age") >= F.lit(lower)) & (F.col("age") < F.lit(upper))


def heart_failure_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Partial aggregate: ``deceased`` and one comorbid count per rate."""
    grouped = rows.groupBy(*by) if by else rows.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("deceased"),
        *[F.count_if(_both("heart_failure", other)).alias(name) for name, other in HEART_FAILURE_PAIRS.items()],
    )


def heart_failure_rates(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Finalize: the three percentages, NULL when the band is empty."""
    return counts.select(
        *by, *[percent(F.col(name), F.col("deceased")).alias(name) for name in HEART_FAILURE_PAIRS]
    )


def comorbidity_rates(df: DataFrame, lower: object = 60, upper: object = 70) -> DataFrame:
    """One row: ``perc_hf_ih, perc_hf_db, perc_hf_stroke`` among the deceased
    aged ``lower <= age < upper``."""
    lo, hi = check_age_band(lower, upper)
    band = deceased_with_age(df).where(_in_band(lo, hi))
    return heart_failure_rates(heart_failure_counts(band))


def yearly_comorbidity_rates(
    years: DataFrame, which: Sequence[int], lower: object = 60, upper: object = 70
) -> DataFrame:
    """The three rates for each year of ``which``; NULLs for a year whose band is empty."""
    lo, hi = check_age_band(lower, upper)
    band = deceased_with_age(years).where(_in_band(lo, hi))
    counts = years_frame(years.sparkSession, which).join(heart_failure_counts(band, ["year"]), "year", "left")
    return heart_failure_rates(counts, ["year"]).orderBy("year")


def comorbidity_rates_by_decade(df: DataFrame) -> DataFrame:
    """The three rates and ``deceased`` for the bands [0,10) ... [90,100) and
    [100,101). Ages outside 0 to 100 fall in no band."""
    spark = df.sparkSession
    bands = literal_rows(spark, [(lo, lo + 10) for lo in range(0, 100, 10)] + [(100, 101)], "lower int, upper int")
    rows = deceased_with_age(df).where((F.col("age") >= 0) & (F.col("age") <= 100))
    rows = rows.withColumn(
        "lower", F.when(F.col("age") == 100, F.lit(100)).otherwise(F.floor(F.col("age") / 10) * 10).cast("int")
    )
    counts = heart_failure_counts(rows, ["lower"])
    joined = bands.join(F.broadcast(counts), "lower", "left").select(
        "lower",
        "upper",
        F.coalesce(F.col("deceased"), F.lit(0)).cast("bigint").alias("deceased"),
        *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in HEART_FAILURE_PAIRS],
    )
    return heart_failure_rates(joined, ["lower", "upper", "deceased"]).orderBy("lower")


def comorbidity_rates_by_anchor(
    df: DataFrame, anchor: str = "heart_failure", lower: object = 60, upper: object = 70
) -> DataFrame:
    """Per companion condition: ``companion, deceased, both, percent`` for the
    anchor together with the companion in the age band."""
    anchor = clean_condition(anchor)
    lo, hi = check_age_band(lower, upper)
    companions = [c for c in CONDITIONS if c != anchor]
    band = deceased_with_age(df).where(_in_band(lo, hi))
    counts = band.groupBy().agg(
        F.count(F.lit(1)).alias("deceased"),
        *[F.count_if(_both(anchor, c)).alias(wide_name("both", c)) for c in companions],
    )
    long = unpivot(counts, ["deceased"], "companion", companions, {"both": lambda c: F.col(wide_name("both", c))})
    return long.select(
        "companion", "deceased", "both", percent(F.col("both"), F.col("deceased")).alias("percent")
    ).orderBy("companion")


def deceased_comorbidity_pair_rates(df: DataFrame) -> DataFrame:
    """For all 66 condition pairs, the share of all deceased rows with both:
    ``condition_a, condition_b, both, deceased, percent``."""
    pairs = condition_pairs()
    combined = combine_by_flags(
        df.where(F.col("dod").isNotNull()), [], CONDITIONS, [F.count(F.lit(1)).alias("rows")]
    )

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0))

    counts = combined.groupBy().agg(
        total(F.col("rows")).alias("deceased"),
        *[total(F.when(_both(a, b), F.col("rows"))).alias(wide_name("both", (a, b))) for a, b in pairs],
    )
    long = unpivot(
        counts, ["deceased"], ("condition_a", "condition_b"), pairs, {"both": lambda p: F.col(wide_name("both", p))}
    )
    return long.select(
        "condition_a", "condition_b", "both", "deceased", percent(F.col("both"), F.col("deceased")).alias("percent")
    ).orderBy("condition_a", "condition_b")


def deceased_age_band_extract(df: DataFrame, lower: object = 60, upper: object = 70) -> DataFrame:
    """Every deceased row aged ``lower <= age < upper`` at death, all columns plus ``age``."""
    lo, hi = check_age_band(lower, upper)
    return deceased_with_age(df).where(_in_band(lo, hi))
