"""How the mean yearly amounts of a condition cohort change, for the same persons.

Raw loads repeat persons, so each person is first reduced to one row that holds
all years: a condition counts when any of the person's rows of that year has it,
and the largest known amount is the person's amount. Two years then stand side
by side, so each yearly table is read once and its rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import cents, flag_true, round_ratio
from cohortlens.operators.unpivot import combine_by_flags, explode_conditions, literal_rows, sums_of, unpivot, wide_name
from cohortlens.schema import CONDITIONS, MONEY_COLUMNS


def cohort_cost_change(years: DataFrame, which: Sequence[int]) -> DataFrame:
    """``year, condition, measure, members, compared, before, after, change``
    for each year of ``which`` that another one follows, condition and amount.

    ``members`` had the condition in the year. The means are over those of them
    (``compared``) with a known amount in both years, and NULL without any.
    """
    firsts = [int(y) for y in which if y + 1 in which]
    bits = {c: F.lit(1 << i) for i, c in enumerate(CONDITIONS)}
    flags = sum((F.when(flag_true(c), bit).otherwise(F.lit(0)) for c, bit in bits.items()), F.lit(0))
    by_year = [F.bit_or(F.when(F.col("year") == y, flags)).alias(wide_name("flags", y)) for y in firsts]
    for y in sorted({*firsts, *(y + 1 for y in firsts)}):
        by_year += [F.max(F.when(F.col("year") == y, F.col(m))).alias(wide_name(m, y)) for m in MONEY_COLUMNS]
    side_by_side = {"flags": lambda y: F.col(wide_name("flags", y))}
    for m in MONEY_COLUMNS:
        side_by_side[m] = lambda y, m=m: F.col(wide_name(m, y))
        side_by_side[wide_name("next", m)] = lambda y, m=m: F.col(wide_name(m, y + 1))
    pairs = unpivot(years.groupBy("bene_id").agg(*by_year), [], "year", firsts, side_by_side)
    pairs = pairs.withColumns({c: F.col("flags").bitwiseAND(bit) != 0 for c, bit in bits.items()})
    sums = [F.count(F.lit(1)).alias("members")]
    for m in MONEY_COLUMNS:
        now, later = F.col(m), F.col(wide_name("next", m))
        both = now.isNotNull() & later.isNotNull()
        sums += [
            F.count_if(both).alias(wide_name("compared", m)),
            F.sum(F.when(both, now)).alias(wide_name("before", m)),
            F.sum(F.when(both, later)).alias(wide_name("after", m)),
        ]
    combined = combine_by_flags(pairs, ["year"], CONDITIONS, sums)
    partial = [c for c in combined.columns if c not in ("year", *CONDITIONS)]
    cohorts = (
        explode_conditions(combined, ["year", *partial], CONDITIONS)
        .groupBy("year", "condition")
        .agg(*sums_of(combined, partial))
    )
    every = literal_rows(years.sparkSession, [(y, c) for y in firsts for c in CONDITIONS], "year int, condition string")
    long = unpivot(
        every.join(cohorts, ["year", "condition"], "left"),
        ["year", "condition", "members"],
        "measure",
        MONEY_COLUMNS,
        {v: (lambda m, v=v: F.col(wide_name(v, m))) for v in ("compared", "before", "after")},
    )
    hundredths = F.col("compared") * F.lit(100)
    before, after = cents(F.col("before")), cents(F.col("after"))
    return long.select(
        "year",
        "condition",
        "measure",
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        F.coalesce("compared", F.lit(0)).cast("bigint").alias("compared"),
        round_ratio(before, hundredths).alias("before"),
        round_ratio(after, hundredths).alias("after"),
        round_ratio(after - before, hundredths).alias("change"),
    ).orderBy("year", "condition", "measure")
