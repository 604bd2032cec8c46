"""How much likelier people with one condition are to newly get another.

A flag has three states in a year: true on some row of the person, known but
never true, or unknown. Persons with the same states are counted together, so
the 132 ordered pairs are worked out on a few thousand combinations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.unpivot import literal_rows
from cohortlens.schema import CONDITIONS

_BITS = {c: 1 << i for i, c in enumerate(CONDITIONS)}


def _any(value: bool):
    """The flags that have this value on any row, as bits."""
    return F.bit_or(sum((F.when(F.col(c) == value, bit).otherwise(0) for c, bit in _BITS.items()), F.lit(0)))


def _in(bits: str, bit: str):
    return F.col(bits).bitwiseAND(F.col(bit)) != 0


def condition_progression(years: DataFrame) -> DataFrame:
    """``condition, next_condition, exposed, exposed_onsets, unexposed,
    unexposed_onsets, risk_ratio`` for every ordered pair of conditions, over
    persons in two consecutive years who lack the next condition in the first."""
    states = years.groupBy("bene_id", "year").agg(_any(True).alias("has"), _any(False).alias("false"))
    states = states.select("bene_id", "year", "has", F.col("false").bitwiseAND(F.bitwise_not("has")).alias("lacks"))
    by_year = Window.partitionBy("bene_id").orderBy("year")
    pairs = states.select(
        "has",
        "lacks",
        *[F.lead(c).over(by_year).alias(f"next_{c}") for c in ("has", "lacks")],
        (F.lead("year").over(by_year) == F.col("year") + 1).alias("follows"),
    ).where("follows")
    bits = F.array(*[F.struct(F.lit(c).alias("name"), F.lit(bit).alias("bit")) for c, bit in _BITS.items()])
    onsets = (
        pairs.select("*", F.inline(bits))
        .where(_in("lacks", "bit") & (_in("next_has", "bit") | _in("next_lacks", "bit")))
        .groupBy(F.col("name").alias("next_condition"), "has", "lacks")
        .agg(F.count(F.lit(1)).alias("persons"), F.count_if(_in("next_has", "bit")).alias("onsets"))
    )
    exposed, unexposed = _in("has", "bit"), _in("lacks", "bit")
    counts = (
        onsets.select("*", F.inline(bits))
        .where(F.col("name") != F.col("next_condition"))
        .groupBy(F.col("name").alias("condition"), "next_condition")
        .agg(
            F.sum(F.when(exposed, F.col("persons"))).alias("exposed"),
            F.sum(F.when(exposed, F.col("onsets"))).alias("exposed_onsets"),
            F.sum(F.when(unexposed, F.col("persons"))).alias("unexposed"),
            F.sum(F.when(unexposed, F.col("onsets"))).alias("unexposed_onsets"),
        )
    )
    ordered = [(a, b) for a in CONDITIONS for b in CONDITIONS if a != b]
    every = literal_rows(years.sparkSession, ordered, "condition string, next_condition string")
    filled = every.join(counts, ["condition", "next_condition"], "left").fillna(0)
    risk = F.try_divide("exposed_onsets", "exposed")
    ratio = F.try_divide(risk, F.try_divide("unexposed_onsets", "unexposed"))
    return filled.withColumn("risk_ratio", ratio).orderBy("condition", "next_condition")
