"""A copy of a yearly table in which nobody stands out.

Rows are released with sex, race, state and age band where at least ``k``
persons share them. The others go through further rounds that hide the state,
then also the race, then also the sex; what is still rare is withheld.

Only the first round counts all persons. What it leaves are groups of fewer
than ``k`` persons, so the later rounds work on a few rows for each
combination of values, whatever the table's size.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.ages import age_on
from cohortlens.operators.cleaning import known_text
from cohortlens.schema import COLUMNS, DEFAULT_AS_OF, GROUP_COLUMNS

SHOWN = (*GROUP_COLUMNS, "age_band")
#: The columns hidden in each round.
HIDDEN = ((), ("state",), ("state", "race"), ("state", "race", "sex"))
PERSONAL = ("bene_id", "dob", "dod")


def hidden_columns(rows: DataFrame, k: int) -> DataFrame:
    """``who, round`` for each combination of shown values that fewer than ``k``
    persons have: the round, from 1, in which its rows are released, or NULL if
    they never are. ``rows`` has ``bene_id`` and ``who``, a struct of the values."""
    persons = rows.select("bene_id", "who").distinct()
    rare = persons.groupBy("who").agg(F.count("*").alias("persons")).where(F.col("persons") < k).select("who")
    left = persons.join(rare, "who").withColumn("round", F.lit(None).cast("int"))
    for number, hidden in enumerate(HIDDEN[1:], 1):
        shown = [F.col(f"who.{c}") for c in SHOWN if c not in hidden]
        # rows released in an earlier round are grouped apart and stay as they are
        group = Window.partitionBy("round", *shown)
        enough = F.col("round").isNull() & (F.size(F.collect_set("bene_id").over(group)) >= k)
        left = left.withColumn("round", F.when(enough, number).otherwise(F.col("round")))
    return left.select("who", "round").distinct()


def beneficiary_release(df: DataFrame, k: int, on: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The rows fit for sharing: cleaned ``sex, race, state`` and the ten-year
    ``age_band`` on the day ``on``, each NULL where hidden, ``deceased``, and
    all other columns but the id and the dates. Every combination of the first
    four that is left comes from at least ``k`` persons."""
    band = (F.floor(age_on("dob", on) / 10) * 10).cast("int")
    who = F.struct(*[known_text(c).alias(c) for c in GROUP_COLUMNS], band.alias("age_band"))
    rows = df.withColumn("who", who)
    rare = hidden_columns(rows, k).withColumn("rare", F.lit(True))
    released = rows.join(rare, "who", "left").where("rare is null or round is not null")
    first_hidden = {c: min(i for i, hidden in enumerate(HIDDEN) if c in hidden) for c in GROUP_COLUMNS}
    visible = [F.when(F.coalesce("round", F.lit(0)) < first_hidden[c], F.col(f"who.{c}")).alias(c) for c in GROUP_COLUMNS]
    others = [c for c in COLUMNS if c not in GROUP_COLUMNS and c not in PERSONAL]
    return released.select(*visible, "who.age_band", F.col("dod").isNotNull().alias("deceased"), *others)
