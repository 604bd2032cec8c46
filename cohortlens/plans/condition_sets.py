"""Sets of conditions that many persons have together.

Persons are counted per combination of flags, of which there are at most
4,096; every set's count is the sum over the combinations that contain it.
"""

from __future__ import annotations

from decimal import Decimal
from math import prod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numeric import percent
from cohortlens.plans.persistence import person_year_flags
from cohortlens.schema import CONDITIONS


def frequent_condition_sets(df: DataFrame, min_percent: Decimal) -> DataFrame:
    """``conditions, size, persons, percent, lift`` for each set of conditions
    that at least ``min_percent`` percent of all persons have in full. ``lift``
    is the set's share over the product of its conditions' shares."""
    combinations = person_year_flags(df.withColumn("year", F.lit(0))).groupBy("flags").agg(F.count("*").alias("n"))
    # the empty set is part of every combination, so its count is that of all persons
    parts = F.filter(F.sequence(F.lit(0), F.lit((1 << len(CONDITIONS)) - 1)), lambda part: part.bitwiseAND(F.col("flags")) == part)
    sets = combinations.select("n", F.explode(parts).alias("part")).groupBy("part").agg(F.sum("n").alias("persons"))
    counts = F.collect_list(F.when(F.bit_count("part") < 2, F.struct("part", "persons"))).over(Window.partitionBy())
    counted = sets.withColumn("single", F.map_from_entries(counts))
    bits = {c: 1 << i for i, c in enumerate(CONDITIONS)}
    whole = F.col("single")[F.lit(0)]
    chance = prod(
        (F.when(F.col("part").bitwiseAND(F.lit(bit)) != 0, F.col("single")[F.lit(bit)] / whole).otherwise(1.0) for bit in bits.values()),
        start=F.lit(1.0),
    )
    names = F.array_compact(F.array(*[F.when(F.col("part").bitwiseAND(F.lit(bits[c])) != 0, F.lit(c)) for c in sorted(bits)]))
    enough = F.col("persons") * 100 >= whole * F.lit(min_percent)
    return (
        counted.where(enough & (F.col("part") > 0))
        .select(
            F.array_join(names, ",").alias("conditions"),
            F.bit_count("part").alias("size"),
            "persons",
            percent(F.col("persons"), whole).alias("percent"),
            F.when(F.bit_count("part") == 1, 1.0).otherwise(F.col("persons") / whole / chance).alias("lift"),
        )
        .orderBy("size", F.desc("persons"), "conditions")
    )
