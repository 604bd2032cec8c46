"""One record per person over all yearly tables.

Everything comes from one aggregation per person that combines on the map
side, so an id repeated in many rows costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.schema import CONDITIONS, MONEY_COLUMNS

#: Yearly amount column and the column that has its total over the years.
TOTALS = dict(zip(MONEY_COLUMNS, ("inpatient_total", "outpatient_total", "primary_payer_total")))


def latest_known(column: str) -> Column:
    """The column's value in the latest year that has one; of several values in
    that year, the smallest."""
    return F.min(F.when(F.col(column).isNotNull(), F.struct(-F.col("year"), F.col(column).alias("value"))))["value"]


def differs(column: str) -> Column:
    """Whether two different values are known."""
    return F.coalesce(F.min(column) != F.max(column), F.lit(False))


def yearly_total(column: str, which: Sequence[int]) -> Column:
    """The largest amount of each year, added up; NULL if no year has one."""
    largest = [F.max(F.when(F.col("year") == year, F.col(column))) for year in which]
    total = sum((F.coalesce(amount, F.lit(0)) for amount in largest), F.lit(0))
    return F.when(F.coalesce(*largest).isNotNull(), total).cast("decimal(22,2)")


def beneficiary_history(years: DataFrame, which: Sequence[int]) -> DataFrame:
    """One row per ``bene_id``: the years present, personal data as last known,
    the earliest date of death, ``dates_conflict`` where two different dates of
    birth or death are on record, total amounts, and per condition the first
    year in which it is flagged."""
    return years.groupBy("bene_id").agg(
        F.sort_array(F.collect_set(F.col("year").cast("int"))).alias("years"),
        *[latest_known(c).alias(c) for c in ("sex", "race", "state", "dob")],
        F.min("dod").alias("dod"),
        (differs("dob") | differs("dod")).alias("dates_conflict"),
        *[yearly_total(c, which).alias(total) for c, total in TOTALS.items()],
        *[F.min(F.when(F.col(c), F.col("year"))).cast("int").alias(f"{c}_since") for c in CONDITIONS],
    )
