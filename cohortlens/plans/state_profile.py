"""Spending profile per state: size, persons, deaths, and the exact mean and
lower median of each yearly amount.

One scan builds a histogram of (state, amount column, amount) counts, which
is checkpointed to the shared folder; means come from its sums and medians
from the two-level rank search over it, so no task orders all of a large
state's amounts. Distinct persons take a second, narrow scan (state, id,
death date) whose aggregation combines repeated ids on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import exact_mean
from cohortlens.operators.histograms import value_at_rank_by_buckets
from cohortlens.schema import MONEY_COLUMNS
from cohortlens.session import shared_dir

# Output names of the three amount columns.
SHORT_NAMES = {
    "inpatient_reimbursement": "inpatient",
    "outpatient_beneficiary_responsibility": "outpatient_resp",
    "primary_payer_reimbursement": "primary_payer",
}


def state_spending_profile(df: DataFrame) -> DataFrame:
    """``state, rows, persons, deceased`` and, per amount column, ``avg_<name>``
    (unrounded mean of non-NULL amounts) and ``median_<name>`` (lower median,
    NULL amounts last). Runs the histogram job when called."""
    shared_dir(df.sparkSession)
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MONEY_COLUMNS])
    hist = (
        df.select("state", F.inline(cells))
        .groupBy("state", "measure", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .checkpoint()
    )
    medians = value_at_rank_by_buckets(hist, "value", "rows", ["state", "measure"], value_alias="median")
    sums = hist.groupBy("state", "measure").agg(
        # decimal(24,2) holds any total of these amounts and leaves the
        # division 16 fractional digits
        F.sum(F.col("value") * F.col("rows")).cast("decimal(24,2)").alias("total"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))).alias("amounts"),
    )
    per_measure = sums.alias("s").join(
        medians.alias("m"),
        F.col("s.state").eqNullSafe(F.col("m.state")) & (F.col("s.measure") == F.col("m.measure")),
    )
    wide = per_measure.groupBy(F.col("s.state").alias("state")).agg(
        F.max(F.col("m.n")).alias("rows"),
        *[
            agg
            for m, short in SHORT_NAMES.items()
            for agg in (
                F.max(F.when(F.col("s.measure") == m, exact_mean(F.col("total"), F.col("amounts")))).alias(f"avg_{short}"),
                F.max(F.when(F.col("s.measure") == m, F.col("median"))).alias(f"median_{short}"),
            )
        ],
    )
    people = df.groupBy("state").agg(
        F.count_distinct("bene_id").alias("persons"), F.count("dod").alias("deceased")
    )
    out = wide.alias("w").join(people.alias("p"), F.col("w.state").eqNullSafe(F.col("p.state")))
    return out.select(
        F.col("w.state").alias("state"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("persons").cast("bigint").alias("persons"),
        F.col("deceased").cast("bigint").alias("deceased"),
        *[c for short in SHORT_NAMES.values() for c in (f"avg_{short}", f"median_{short}")],
    ).orderBy(F.col("state").asc_nulls_last())
