"""How differently a yearly table's columns are distributed from the year before.

All columns go through one histogram of (year, column, value), in which
repeated values combine before any shuffle. Ordered columns are compared by
running counts, kept per coarse bucket of values first, so that no task orders
all distinct amounts of a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.histograms import magnitude_bucket
from cohortlens.operators.unpivot import literal_rows, unpivot, wide_name
from cohortlens.plans.profiles import prevalence_counts
from cohortlens.schema import COLUMNS, CONDITIONS, GROUP_COLUMNS

_COMPARED = [c for c in COLUMNS if c != "bene_id"]
_KEYS = ["year", "column_name"]


def _number(column: str) -> Column:
    """The column's value as a number. Dates count in days, and deaths from the
    start of their table's year, as they move on with it."""
    if column == "dob":
        return F.unix_date("dob")
    if column == "dod":
        return F.datediff("dod", F.make_date("year", F.lit(1), F.lit(1)))
    return F.col(column)


def value_counts(years: DataFrame) -> DataFrame:
    """``year, column_name, text, number, n``: how many rows of each year have
    each value, as text for categories and as a number for all others. Both
    are NULL for the rows without a value."""
    ordered = [c for c in _COMPARED if c not in CONDITIONS and c not in GROUP_COLUMNS]
    cells = unpivot(
        years,
        ["year"],
        "column_name",
        [*GROUP_COLUMNS, *ordered],
        {
            "text": lambda c: F.col(c) if c in GROUP_COLUMNS else F.lit(None).cast("string"),
            "number": lambda c: (F.lit(None) if c in GROUP_COLUMNS else _number(c)).cast("decimal(12,2)"),
        },
    )
    counted = cells.groupBy(*_KEYS, "text", "number").agg(F.count("*").alias("n"))
    flags = unpivot(
        prevalence_counts(years, ["year"]),
        ["year", "rows"],
        "column_name",
        CONDITIONS,
        {m: lambda c, m=m: F.col(wide_name(m, c)) for m in ("cases", "unknown")},
    )
    known = F.col("rows") - F.col("unknown")
    sides = [(1, F.col("cases")), (0, known - F.col("cases")), (None, F.col("unknown"))]
    entries = F.array(*[F.struct(F.lit(v).cast("decimal(12,2)").alias("number"), n.alias("n")) for v, n in sides])
    flags = flags.select(*_KEYS, F.lit(None).cast("string").alias("text"), F.inline(entries))
    return counted.union(flags)


def _largest_gap(values: DataFrame) -> DataFrame:
    """``year, column_name, distance``: the largest difference between the
    shares of rows at or below any number."""
    bucketed = values.withColumn("bucket", magnitude_bucket(F.col("number")))
    sides = ("later", "earlier")
    buckets = bucketed.groupBy(*_KEYS, "bucket").agg(*[F.sum(s).alias(s) for s in sides])
    before = Window.partitionBy(*_KEYS).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select(*_KEYS, "bucket", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in sides])
    inside = Window.partitionBy(*_KEYS, "bucket").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    later, earlier = ((F.sum(s).over(inside) + F.col(f"{s}_before")) / F.col(f"{s}_known") for s in sides)
    gaps = bucketed.join(starts, [*_KEYS, "bucket"]).select(*_KEYS, F.abs(later - earlier).alias("gap"))
    return gaps.groupBy(*_KEYS).agg(F.max("gap").alias("distance"))


def yearly_column_drift(years: DataFrame, which: Sequence[int]) -> DataFrame:
    """``year, column_name, null_change, distance`` for every year of ``which``
    after the first, compared with the year before it.

    ``null_change`` is the change in the share of rows without a value.
    ``distance`` compares the other rows, from 0 (the same shares) to 1: half the
    summed differences between the shares of each category or flag, and the
    largest difference between cumulative shares for dates, months and
    amounts. Either is NULL where a year has nothing to compare.
    """
    as_later = F.struct("year", F.col("n").alias("later"), F.lit(0).cast("bigint").alias("earlier"))
    as_earlier = F.struct((F.col("year") + 1).alias("year"), F.lit(0).cast("bigint").alias("later"), F.col("n").alias("earlier"))
    sided = value_counts(years).select("column_name", "text", "number", F.inline(F.array(as_later, as_earlier)))
    sides = ("later", "earlier")
    pairs = sided.groupBy(*_KEYS, "text", "number").agg(*[F.sum(s).alias(s) for s in sides])
    has_value = F.coalesce("text", F.col("number").cast("string")).isNotNull()
    totals = pairs.groupBy(*_KEYS).agg(
        *[F.sum(s).alias(f"{s}_rows") for s in sides], *[F.sum(F.when(has_value, F.col(s)).otherwise(0)).alias(f"{s}_known") for s in sides]
    )
    comparable = totals.where("later_known > 0 and earlier_known > 0").select(*_KEYS, *[f"{s}_known" for s in sides])
    values = pairs.where(has_value).join(comparable, _KEYS)
    difference = F.abs(F.col("later") / F.col("later_known") - F.col("earlier") / F.col("earlier_known"))
    categories = values.where(F.col("text").isNotNull()).groupBy(*_KEYS).agg((F.sum(difference) / 2).alias("distance"))
    distances = categories.union(_largest_gap(values.where(F.col("text").isNull())))
    missing = [(F.col(f"{s}_rows") - F.col(f"{s}_known")) / F.nullif(F.col(f"{s}_rows"), F.lit(0)) for s in sides]
    every = literal_rows(years.sparkSession, [(y, c) for y in which[1:] for c in _COMPARED], "year int, column_name string")
    return (
        every.join(totals, _KEYS, "left")
        .join(distances, _KEYS, "left")
        .select(*_KEYS, (missing[0] - missing[1]).alias("null_change"), "distance")
        .orderBy(*_KEYS)
    )
