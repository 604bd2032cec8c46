"""What people with a condition cost beside comparable people without it.

Comparable people have the same sex, age band and number of other conditions.
Rows are first combined by sex, age band and the twelve flags, so only these
combinations are turned into one row per condition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.unpivot import literal_rows, wide_name
from cohortlens.schema import CONDITIONS, DEFAULT_AS_OF, MONEY_COLUMNS

_BITS = {c: 1 << i for i, c in enumerate(CONDITIONS)}
_DAYS_PER_BAND = 3650


def _mask(value: bool):
    """The flags that have this value, as bits."""
    return sum((F.when(F.col(c) == value, bit).otherwise(0) for c, bit in _BITS.items()), F.lit(0))


def _mean(total: str, count: str):
    return F.try_divide(F.col(total).cast("double"), F.col(count))


def matched_condition_cost(df: DataFrame, on: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """``condition, measure, members, matched, average, expected, ratio`` for
    every condition and yearly amount.

    ``matched`` members have comparable rows without the condition; ``average``
    is their mean amount, and ``expected`` the mean, over them, of what their
    comparable rows cost on average.
    """
    band = F.floor(F.datediff(F.lit(on), "dob") / _DAYS_PER_BAND)
    sums = [F.count(m).alias(wide_name("n", m)) for m in MONEY_COLUMNS] + [F.sum(m).alias(wide_name("sum", m)) for m in MONEY_COLUMNS]
    combined = df.groupBy("sex", band.alias("band"), _mask(True).alias("has"), _mask(False).alias("lacks")).agg(*sums)
    bits = F.array(*[F.struct(F.lit(c).alias("condition"), F.lit(bit).alias("bit")) for c, bit in _BITS.items()])
    flagged = combined.select("*", F.inline(bits)).withColumn("member", F.col("has").bitwiseAND(F.col("bit")) != 0)
    measures = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(wide_name("n", m)).alias("n"), F.col(wide_name("sum", m)).alias("sum")) for m in MONEY_COLUMNS]
    )
    known = flagged.where(F.col("member") | (F.col("lacks").bitwiseAND(F.col("bit")) != 0))
    strata = (
        known.select("sex", "band", "condition", "member", F.bit_count("has").alias("flags"), F.inline(measures))
        .groupBy("condition", "measure", "sex", "band", (F.col("flags") - F.col("member").cast("int")).alias("others"))
        .agg(
            F.sum(F.when(F.col("member"), F.col("n")).otherwise(0)).alias("members"),
            F.sum(F.when(F.col("member"), F.col("sum"))).alias("amount"),
            F.sum(F.when(~F.col("member"), F.col("n")).otherwise(0)).alias("others_n"),
            F.sum(F.when(~F.col("member"), F.col("sum"))).alias("others_amount"),
        )
    )
    has_match = F.col("others_n") > 0
    expected = F.col("members") * _mean("others_amount", "others_n")
    totals = strata.groupBy("condition", "measure").agg(
        F.sum("members").alias("members"),
        F.sum(F.when(has_match, F.col("members")).otherwise(0)).alias("matched"),
        F.sum(F.when(has_match, F.col("amount"))).alias("amount"),
        F.sum(F.when(has_match & (F.col("members") > 0), expected)).alias("expected"),
    )
    every = literal_rows(df.sparkSession, [(c, m) for c in CONDITIONS for m in MONEY_COLUMNS], "condition string, measure string")
    means = every.join(totals, ["condition", "measure"], "left").select(
        "condition",
        "measure",
        F.coalesce("members", F.lit(0)).alias("members"),
        F.coalesce("matched", F.lit(0)).alias("matched"),
        _mean("amount", "matched").alias("average"),
        F.try_divide("expected", "matched").alias("expected"),
    )
    return means.withColumn("ratio", F.try_divide("average", "expected")).orderBy("condition", "measure")
