"""Month-by-month survival of condition cohorts.

Each person leaves follow-up in one month, by death or at the end of the last
year that has them. Persons with the same flags and last month are counted
together first, so the running counts work on a few hundred rows per cohort.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.unpivot import combine_by_flags, names_frame
from cohortlens.schema import CONDITIONS

EVERYONE = "all"


def follow_up(years: DataFrame, first: int) -> DataFrame:
    """One row per person of the first year's table: the flags of that year,
    ``last_month`` (counted from January of that year) and ``died``, whether a
    death ends the follow-up. Persons dead before that January are left out."""
    in_first = F.col("year") == first
    persons = years.groupBy("bene_id").agg(
        F.bool_or(in_first).alias("listed"),
        F.min("dod").alias("dod"),
        F.max("year").alias("last_year"),
        *[F.coalesce(F.bool_or(F.col(c) & in_first), F.lit(False)).alias(c) for c in CONDITIONS],
    )
    start = F.lit(_dt.date(first, 1, 1))
    month_of_death = (F.year("dod") - first) * 12 + F.month("dod") - 1
    return persons.where(F.col("listed") & (F.col("dod").isNull() | (F.col("dod") >= start))).select(
        *CONDITIONS,
        F.coalesce(month_of_death, (F.col("last_year") - first) * 12 + 11).alias("last_month"),
        F.col("dod").isNotNull().alias("died"),
    )


def survival_by_condition(years: DataFrame, which: Sequence[int]) -> DataFrame:
    """``condition, month, at_risk, deaths, survival`` for every condition of the
    first year's persons, and for ``all`` of them, and each month of the years.

    ``survival`` is the product-limit estimate: over this and all earlier
    months, the product of the shares of the persons at risk who did not die.
    """
    first, months = min(which), 12 * (max(which) - min(which) + 1)
    left = [F.count(F.lit(1)).alias("leaving"), F.count_if("died").alias("deaths")]
    combined = combine_by_flags(follow_up(years, first), ["last_month"], CONDITIONS, left)
    cohorts = F.array_compact(F.array(F.lit(EVERYONE), *[F.when(F.col(c), F.lit(c)) for c in CONDITIONS]))
    leaving = (
        combined.select("last_month", "leaving", "deaths", F.explode(cohorts).alias("cohort"))
        .groupBy("cohort", F.least("last_month", F.lit(months)).alias("at"))
        .agg(F.sum("leaving").alias("leaving"), F.sum("deaths").alias("deaths"))
    )
    # one month more than shown holds all who are followed beyond the last year
    grid = names_frame(years.sparkSession, [EVERYONE, *CONDITIONS]).select(
        "condition", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("m")
    )
    counts = grid.join(leaving, (F.col("condition") == F.col("cohort")) & (F.col("m") == F.col("at")), "left").select(
        "condition", "m", F.coalesce("leaving", F.lit(0)).alias("leaving"), F.coalesce("deaths", F.lit(0)).alias("deaths")
    )
    by_month = Window.partitionBy("condition").orderBy("m")
    still = F.sum("leaving").over(by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    at_risk = counts.withColumn("at_risk", still)
    stayed = F.when(F.col("at_risk") > 0, 1 - F.col("deaths") / F.col("at_risk")).otherwise(F.lit(1.0))
    return (
        at_risk.withColumn("survival", F.product(stayed).over(by_month))
        .where(F.col("m") < months)
        .select("condition", F.add_months(F.lit(_dt.date(first, 1, 1)), F.col("m")).alias("month"), "at_risk", "deaths", "survival")
        .orderBy("condition", "month")
    )
