"""Year-to-year persistence of condition flags.

For each condition and each yearly table that has a following year in the
data: the persons flagged in the year (the flag true on any of their rows),
and of those, how many are flagged again the next year, present but no
longer flagged, or absent from the next year's table.

Raw loads repeat persons, so each person and year is first reduced to one
row holding the twelve flags as bits (``bit_or``, which combines on the map
side, so an id repeated in a third of the rows costs one row per task).
Each person then has at most one row per year, and the next year's flags
come from a window over those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numeric import flag_true, percent
from cohortlens.operators.unpivot import ALL_ROWS
from cohortlens.schema import CONDITIONS

_BITS = {c: 1 << i for i, c in enumerate(CONDITIONS)}


def person_year_flags(years: DataFrame) -> DataFrame:
    """One row per (bene_id, year): ``flags``, bit ``i`` set when condition
    ``i`` is true on any of the person's rows that year."""
    bits = sum(
        (F.when(flag_true(c), F.lit(bit)).otherwise(F.lit(0)) for c, bit in _BITS.items()),
        F.lit(0),
    ).cast("bigint")
    return years.groupBy("bene_id", "year").agg(F.bit_or(bits).alias("flags"))


def _has(flags: str, bit: int):
    return F.col(flags).bitwiseAND(F.lit(bit)) != 0


def condition_persistence(years: DataFrame) -> DataFrame:
    """``year, next_year, condition, persons, persisted, cleared, absent,
    percent_persisted`` for each year followed by another year in the data.

    The next year's flags come from ``lead`` over each person's few
    person-year rows (a window on aggregated rows, one per person and year),
    and the years present come out of the same aggregation, so each yearly
    table is scanned once and nothing is joined.
    """
    person_year = person_year_flags(years)
    by_person = Window.partitionBy("bene_id").orderBy("year")
    with_next = person_year.select(
        "year",
        "flags",
        F.lead("year").over(by_person).alias("_next_year"),
        F.lead("flags").over(by_person).alias("_next_flags"),
    )
    next_flags = F.when(F.col("_next_year") == F.col("year") + 1, F.col("_next_flags"))
    tags = F.array(
        F.struct(F.lit(ALL_ROWS).alias("condition"), F.lit(0).alias("bit")),
        *[
            F.when(_has("flags", bit), F.struct(F.lit(c).alias("condition"), F.lit(bit).alias("bit")))
            for c, bit in _BITS.items()
        ],
    )
    per_condition = with_next.select(
        "year", next_flags.alias("next_flags"), F.explode(tags).alias("t")
    ).where(F.col("t").isNotNull())
    again = F.col("next_flags").bitwiseAND(F.col("t.bit")) != 0
    counts = per_condition.groupBy("year", F.col("t.condition").alias("condition")).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("next_flags").isNotNull() & again).alias("persisted"),
        F.count_if(F.col("next_flags").isNotNull() & ~again).alias("cleared"),
        F.count_if(F.col("next_flags").isNull()).alias("absent"),
    )
    everyone = F.col("condition") == F.lit(ALL_ROWS)
    present = F.collect_set(F.when(everyone, F.col("year"))).over(Window.partitionBy())
    followed = counts.withColumn("_present", present).where(
        ~everyone & F.array_contains(F.col("_present"), F.col("year") + 1)
    )
    return followed.select(
        F.col("year").cast("int").alias("year"),
        (F.col("year") + 1).cast("int").alias("next_year"),
        "condition",
        "persons",
        "persisted",
        "cleared",
        "absent",
        percent(F.col("persisted"), F.col("persons")).alias("percent_persisted"),
    ).orderBy("year", "condition")
