"""State death rates as if all states had the same mix of ages and sexes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.ages import age_on
from cohortlens.operators.cleaning import known_text
from cohortlens.schema import DEFAULT_AS_OF


def standardised_death_rates(df: DataFrame, on: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """``state, rows, deaths, crude, adjusted, covered`` per cleaned state.

    ``adjusted`` weighs the state's death percentage in each stratum of sex and
    ten-year age band by the stratum's rows in the whole table, over the strata
    that the state has rows in; ``covered`` is the percentage of the whole
    table in these strata.
    """
    band = F.floor(age_on("dob", on) / 10)
    strata = df.groupBy(known_text("state").alias("state"), known_text("sex").alias("sex"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.count("dod").alias("deaths")
    )
    weighted = strata.select(
        "*", F.sum("n").over(Window.partitionBy("sex", "band")).alias("weight"), F.sum("n").over(Window.partitionBy()).alias("whole")
    )
    return (
        weighted.groupBy("state")
        .agg(
            F.sum("n").alias("rows"),
            F.sum("deaths").alias("deaths"),
            (100 * F.sum("deaths") / F.sum("n")).alias("crude"),
            (F.sum(100 * F.col("deaths") / F.col("n") * F.col("weight")) / F.sum("weight")).alias("adjusted"),
            (100 * F.sum("weight") / F.max("whole")).alias("covered"),
        )
        .orderBy(F.col("state").asc_nulls_last())
    )
