"""How much of a year's spending falls on the costliest few percent of persons.

Persons are counted per amount, and amounts fall into coarse classes in order
of size. Running counts over the few classes, and within each class over its
amounts, tell how many persons cost more; no task ever orders all amounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.histograms import magnitude_bucket
from cohortlens.operators.unpivot import literal_rows
from cohortlens.schema import MONEY_COLUMNS


def amounts_in_order(df: DataFrame) -> DataFrame:
    """``measure, value, n, before``: the persons with each amount, and how many
    have a larger one. A person's amount is the largest among their rows."""
    persons = df.groupBy("bene_id").agg(*[F.max(m).alias(m) for m in MONEY_COLUMNS])
    each = persons.unpivot([], list(MONEY_COLUMNS), "measure", "value").where("value is not null")
    amounts = each.groupBy("measure", "value").agg(F.count("*").alias("n")).withColumn("class", magnitude_bucket(F.col("value")))
    larger = Window.rowsBetween(Window.unboundedPreceding, -1)
    classes = amounts.groupBy("measure", "class").agg(F.sum("n").alias("n"))
    classes = classes.select(
        "measure",
        "class",
        F.coalesce(F.sum("n").over(larger.partitionBy("measure").orderBy(F.desc("class"))), F.lit(0)).alias("in_larger"),
    )
    within = F.coalesce(F.sum("n").over(larger.partitionBy("measure", "class").orderBy(F.desc("value"))), F.lit(0))
    return amounts.withColumn("within", within).join(classes, ["measure", "class"]).select(
        "measure", "value", "n", (F.col("in_larger") + F.col("within")).alias("before")
    )


def spending_concentration(df: DataFrame, percents: Sequence[int]) -> DataFrame:
    """``measure, top_percent, persons, amount, lowest, share`` for each yearly
    amount and percentage: the costliest persons, what they cost together, the
    least of their amounts, and their share of all spending."""
    amounts = amounts_in_order(df)
    totals = amounts.groupBy("measure").agg(F.sum("n").alias("all"), F.sum(F.col("value") * F.col("n")).alias("total"))
    every = literal_rows(df.sparkSession, [(m, p) for m in MONEY_COLUMNS for p in percents], "measure string, top_percent int")
    asked = every.join(totals, "measure", "left").withColumn(
        "persons", F.coalesce(F.expr("(all * top_percent + 99) div 100"), F.lit(0))
    )
    taken = F.least(F.col("n"), F.col("persons") - F.col("before"))
    top = (
        amounts.join(F.broadcast(asked), "measure")
        .where(F.col("before") < F.col("persons"))
        .groupBy("measure", "top_percent")
        .agg(F.sum(F.col("value") * taken).cast("decimal(22,2)").alias("amount"), F.min("value").alias("lowest"))
    )
    return (
        asked.join(top, ["measure", "top_percent"], "left")
        .select("measure", "top_percent", "persons", "amount", "lowest", F.try_divide("amount", "total").cast("double").alias("share"))
        .orderBy("measure", "top_percent")
    )
