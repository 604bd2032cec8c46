"""Top group by comorbid count, and the largest primary-payer amount per
Part A month count within it.

One scan builds a small partial aggregate per (sex, Part A months): the
largest primary-payer amount and the number of rows with both flags of the
pair (for all 66 pairs, counted from each row's own pairs of true flags).
The winner per pair (largest count, ties to the smallest sex value, NULL
last) comes from windows summing those counts over months, and the maxima
for the winner are already in the same partial rows: no second scan and no
join against raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numeric import flag_true
from cohortlens.operators.unpivot import ALL_ROWS, combine_by_flags, explode_pairs, spread_all_rows_to_pairs, unpivot, wide_name
from cohortlens.schema import CONDITIONS

DEFAULT_PAIR = ("rheumatoid_osteo_arthritis", "diabetes")
MONTHS = "part_a_coverage_months"
PRIMARY = "primary_payer_reimbursement"

Pair = tuple[str, str]


def _pair_hit(pair: Pair):
    a, b = pair
    return flag_true(a) & flag_true(b)


def sex_month_partial(df: DataFrame, pairs: Sequence[Pair] = (DEFAULT_PAIR,), by: Sequence[str] = ()) -> DataFrame:
    """Partial aggregate per (by, sex, months): ``max_primary`` and one
    comorbid count per pair. Rows merge by max and addition."""
    return df.groupBy(*by, "sex", MONTHS).agg(
        F.max(PRIMARY).alias("max_primary"),
        *[F.count_if(_pair_hit(p)).alias(wide_name("n", p)) for p in pairs],
    )


def winners(counts: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()) -> DataFrame:
    """Winning sex per pair from per-sex counts (``n__a__b`` columns):
    ``by..., condition_a, condition_b, sex, n_comorbid``."""
    long = unpivot(
        counts,
        [*by, "sex"],
        ("condition_a", "condition_b"),
        list(pairs),
        {"n_comorbid": lambda p: F.col(wide_name("n", p))},
    )
    rank = Window.partitionBy(*by, "condition_a", "condition_b").orderBy(
        F.col("n_comorbid").desc(), F.col("sex").asc_nulls_last()
    )
    best = long.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") == 1)
    return best.select(*by, "condition_a", "condition_b", "sex", "n_comorbid")


def max_for_winners(partial: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()) -> DataFrame:
    """Per pair, the largest primary-payer amount per Part A month count over
    every row of the winning sex: ``by..., condition_a, condition_b, sex,
    part_a_coverage_months, max_primary_reimb``. A NULL winner gives no rows.

    The winner is picked with windows over the partial rows themselves (per
    sex total, the pair's top total, then the smallest sex value reaching
    it), so the table is scanned once and nothing is joined.
    """
    long = unpivot(
        partial,
        [*by, "sex", MONTHS, "max_primary"],
        ("condition_a", "condition_b"),
        list(pairs),
        {"n": lambda p: F.col(wide_name("n", p))},
    )
    return _winner_rows(long, by)


def _winner_rows(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows of the winning sex per pair from ``by..., condition_a,
    condition_b, sex, months, n, max_primary`` rows."""
    keys = [*by, "condition_a", "condition_b"]
    per_pair = Window.partitionBy(*keys)
    ranked = (
        long.withColumn("_sex_n", F.sum("n").over(Window.partitionBy(*keys, "sex")))
        .withColumn("_top_n", F.max("_sex_n").over(per_pair))
        .withColumn("_winner", F.min(F.when(F.col("_sex_n") == F.col("_top_n"), F.col("sex"))).over(per_pair))
    )
    return ranked.where(F.col("sex") == F.col("_winner")).select(
        *by,
        "condition_a",
        "condition_b",
        "sex",
        F.col(MONTHS),
        F.col("max_primary").cast("double").alias("max_primary_reimb"),
    )


def _month_order(keys: Sequence[str]):
    return [
        *[F.col(k).asc_nulls_last() for k in keys],
        F.col("max_primary_reimb").desc_nulls_first(),
        F.col(MONTHS).asc_nulls_last(),
    ]


def top_group_max_reimbursement(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``part_a_coverage_months, max_primary_reimb`` over everyone of the sex
    with most arthritis-plus-diabetes rows; largest amount first."""
    out = max_for_winners(sex_month_partial(df, [DEFAULT_PAIR], by), [DEFAULT_PAIR], by)
    return out.select(*by, MONTHS, "max_primary_reimb").orderBy(*_month_order(by))


def yearly_top_group_max_reimbursement(years: DataFrame) -> DataFrame:
    """The report per year, with that year's winning sex."""
    out = max_for_winners(sex_month_partial(years, [DEFAULT_PAIR], ["year"]), [DEFAULT_PAIR], ["year"])
    return out.select("year", "sex", MONTHS, "max_primary_reimb").orderBy(*_month_order(["year"]))


def top_group_max_reimbursement_all_pairs(df: DataFrame) -> DataFrame:
    """The report for each of the 66 condition pairs, from one scan.

    Rows are combined by (sex, months, flags) first. Each combined row comes
    once as itself (tagged ``ALL_ROWS``, carrying the amount) and once per pair
    of its true flags, so that sums by (sex, months, pair) hold both the maxima
    and the pair counts. Spreading the all-rows entries over every pair feeds
    the same window-based winner choice as the single-pair report, without
    joins."""
    combined = combine_by_flags(
        df, ["sex", MONTHS], CONDITIONS, [F.count(F.lit(1)).alias("n"), F.max(PRIMARY).alias("max_primary")]
    )
    rows = explode_pairs(combined, ["sex", MONTHS, "n", "max_primary"], CONDITIONS, with_all_rows=True)
    everyone = F.col("condition_a") == F.lit(ALL_ROWS)
    tagged = rows.groupBy("sex", MONTHS, "condition_a", "condition_b").agg(
        F.sum("n").alias("n"), F.max(F.when(everyone, F.col("max_primary"))).alias("max_primary")
    )
    spread = spread_all_rows_to_pairs(tagged, CONDITIONS, "n")
    long = spread.groupBy("condition_a", "condition_b", "sex", MONTHS).agg(
        F.sum("n").alias("n"), F.max("max_primary").alias("max_primary")
    )
    out = _winner_rows(long, [])
    return out.orderBy(*_month_order(["condition_a", "condition_b"]))


def top_sex_by_comorbid_pair(df: DataFrame) -> DataFrame:
    """For each condition pair, the sex value with most rows having both:
    ``condition_a, condition_b, sex, n_comorbid``."""
    combined = combine_by_flags(df, ["sex"], CONDITIONS, [F.count(F.lit(1)).alias("n")])
    rows = explode_pairs(combined, ["sex", "n"], CONDITIONS, with_all_rows=True)
    tagged = rows.groupBy("sex", "condition_a", "condition_b").agg(F.sum("n").alias("n"))
    spread = spread_all_rows_to_pairs(tagged, CONDITIONS, "n")
    counts = spread.groupBy("condition_a", "condition_b", "sex").agg(F.sum("n").alias("n_comorbid"))
    rank = Window.partitionBy("condition_a", "condition_b").orderBy(
        F.col("n_comorbid").desc(), F.col("sex").asc_nulls_last()
    )
    best = counts.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") == 1)
    return best.select("condition_a", "condition_b", "sex", "n_comorbid").orderBy("condition_a", "condition_b")


def comorbid_count_by_sex(df: DataFrame) -> DataFrame:
    """Per sex value: ``sex, rows, n_comorbid`` (arthritis and diabetes)."""
    return (
        df.groupBy("sex")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(_pair_hit(DEFAULT_PAIR)).alias("n_comorbid"))
        .orderBy(F.col("sex").asc_nulls_last())
    )


def max_primary_reimb_by_sex_and_months(df: DataFrame) -> DataFrame:
    """Largest primary-payer amount per (sex, Part A months), kept in decimal."""
    return (
        df.groupBy("sex", MONTHS)
        .agg(F.max(PRIMARY).alias("max_primary_reimb"))
        .orderBy(F.col("sex").asc_nulls_last(), F.col(MONTHS).asc_nulls_last())
    )


def top_group_members(df: DataFrame) -> DataFrame:
    """Every row of the winning sex, comorbid or not, all columns unchanged.

    The winner is a single row, so it is broadcast to a left-semi join that
    keeps the scan of the table streaming without a shuffle.
    """
    counts = df.groupBy("sex").agg(F.count_if(_pair_hit(DEFAULT_PAIR)).alias(wide_name("n", DEFAULT_PAIR)))
    win = winners(counts, [DEFAULT_PAIR]).where(F.col("sex").isNotNull()).select("sex")
    return df.join(F.broadcast(win), "sex", "left_semi").select(*df.columns)
