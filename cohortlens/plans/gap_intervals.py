"""How sure the cost deviation report is of each race's gap from the cohort mean.

The interval comes from resampling the cohort's persons. In a resample each
person counts a Poisson(1) number of times, independently of all others, which
for means stands for drawing with replacement. The counts of m persons with the
same amounts add up to one Poisson(m) number, so equal persons are counted
first and each distinct group of amounts is drawn once: the work grows with
the distinct amounts, not with the persons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numeric import cents
from cohortlens.plans.cost_deviation import OUTPATIENT, deviation_from_sums
from cohortlens.schema import clean_condition


def resampled_sums(groups: DataFrame, resamples: int) -> DataFrame:
    """Per race and resample: ``total`` in cents and number of ``amounts``.

    ``groups`` has one row per distinct list ``owed`` of (race, cents, amounts)
    with its number of ``persons`` and a ``seed`` made of its content, so the
    draws do not depend on where a row is processed.
    """

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sums: dict[str | None, np.ndarray] = {}
            for owed, persons, seed in zip(frame["owed"], frame["persons"], frame["seed"]):
                times = np.random.default_rng(seed & (1 << 63) - 1).poisson(persons, resamples)
                for part in owed:
                    held = sums.setdefault(part["race"], np.zeros((2, resamples), np.int64))
                    held[0] += times * part["cents"]
                    held[1] += times * part["amounts"]
            for race, (total, amounts) in sums.items():
                yield pd.DataFrame({"race": race, "resample": np.arange(resamples), "total": total, "amounts": amounts})

    drawn = groups.mapInPandas(draw, "race string, resample int, total long, amounts long")
    exact = [F.sum(F.col(c).cast("decimal(19,0)")).alias(c) for c in ("total", "amounts")]
    return drawn.groupBy("race", "resample").agg(*exact)


def cost_gap_intervals(df: DataFrame, condition: str = "diabetes", resamples: int = 2000) -> DataFrame:
    """Per race of the cost deviation report: ``race, persons, deviation, low,
    high``, where low and high bound the middle 95 % of the unrounded gaps over
    resamples of the cohort's persons.

    A person is a ``bene_id`` and brings all their cohort rows, whatever race
    each of them states. ``persons`` counts those with an amount; without any,
    the gap and its limits are NULL. A resample without amounts of a race does
    not count for it. The same rows always give the same limits.
    """
    cond = clean_condition(condition)
    people = (
        df.where(F.col(cond))
        .groupBy("bene_id", "race")
        .agg(F.sum(OUTPATIENT).alias("total"), F.count(OUTPATIENT).alias("amounts"), F.count(F.lit(1)).alias("members"))
    )
    sums = people.groupBy("race").agg(
        F.sum("total").alias("total"),
        F.sum("amounts").alias("amounts"),
        F.sum("members").alias("members"),
        F.count_if(F.col("amounts") > 0).alias("persons"),
    )
    report = deviation_from_sums(sums.withColumn("condition", F.lit(cond)))
    report = report.join(sums.select(F.col("race").alias("of"), "persons"), F.col("race").eqNullSafe(F.col("of")))

    part = F.struct("race", cents(F.col("total")).cast("long").alias("cents"), "amounts")
    owed = people.where("amounts > 0").groupBy("bene_id").agg(F.sort_array(F.collect_list(part)).alias("owed"))
    groups = owed.groupBy("owed").agg(F.count(F.lit(1)).alias("persons")).withColumn("seed", F.xxhash64("owed"))
    whole = Window.partitionBy("resample")
    mean = F.col("total").cast("double") / (100 * F.col("amounts")).cast("double")
    all_mean = F.sum("total").over(whole).cast("double") / (100 * F.sum("amounts").over(whole)).cast("double")
    gaps = resampled_sums(groups, resamples).withColumn("all_mean", F.when(F.sum("amounts").over(whole) > 0, all_mean))
    gaps = gaps.where("amounts > 0").select(F.col("race").alias("drawn"), (mean - F.col("all_mean")).alias("gap"))
    limits = gaps.groupBy("drawn").agg(
        F.expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY gap)").alias("low"),
        F.expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY gap)").alias("high"),
    )
    out = report.join(limits, F.col("race").eqNullSafe(F.col("drawn")), "left")
    return out.orderBy(F.col("avg_outpt").desc_nulls_first(), F.col("race").asc_nulls_last()).select(
        "race", "persons", "deviation", "low", "high"
    )
