"""Run the five cohort reports together and write their labelled results.

All five reports are planned over the same table and unioned into one small
DataFrame of ``(report, result)`` rows; Spark runs the five scans in one job
and writes one JSON text file per report (and per year for the yearly
bundle).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.unpivot import years_frame
from cohortlens.plans import labelled
from cohortlens.plans.comorbidity import comorbidity_rates, yearly_comorbidity_rates
from cohortlens.plans.cohort_share import above_average_from_sums, share_sums
from cohortlens.plans.cost_deviation import cohort_sums, deviation_from_sums
from cohortlens.plans.median_age import cohort_median_age, yearly_median_age
from cohortlens.plans.top_group import DEFAULT_PAIR, max_for_winners, sex_month_partial
from cohortlens.schema import DEFAULT_AS_OF, clean_condition


def _keyed_reports(df: DataFrame, condition: str, by: Sequence[str] = (), groups: DataFrame | None = None):
    """The three reports keyed by group, labelled. Their rows stay unsorted:
    the order of keys in a JSON object says nothing."""
    costs = deviation_from_sums(cohort_sums(df, [condition], by=by), by=by)
    top = max_for_winners(sex_month_partial(df, by=by), [DEFAULT_PAIR], by)
    shares = above_average_from_sums(share_sums(df, by=by), by)
    return {
        "cohort_cost_deviation": labelled.cost_deviation_json(costs, by, groups),
        "top_group_max_reimbursement": labelled.top_group_json(top, by, groups),
        "above_average_cohort_share": labelled.cohort_share_json(shares, by, groups),
    }


def _union(reports: dict[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    frames = [rows.select(*by, F.lit(name).alias("report"), "result") for name, rows in reports.items()]
    return reduce(DataFrame.unionByName, frames)


def report_rows(
    df: DataFrame,
    condition: str = "diabetes",
    lower: object = 60,
    upper: object = 70,
    as_of: _dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """``report, result`` for the five reports on one table."""
    return _union(
        _keyed_reports(df, clean_condition(condition))
        | {
            "comorbidity_rates": labelled.comorbidity_json(comorbidity_rates(df, lower, upper)),
            "cohort_median_age": labelled.median_age_json(cohort_median_age(df, as_of=as_of)),
        }
    )


def yearly_report_rows(
    years: DataFrame, which: Sequence[int], condition: str = "diabetes", lower: object = 60, upper: object = 70
) -> DataFrame:
    """``year, report, result`` for the five reports on each year of
    ``which``, rows or not, with January 1 of the year as the median's as-of
    date."""
    by = ["year"]
    reports = _keyed_reports(years, clean_condition(condition), by, years_frame(years.sparkSession, which))
    rates = yearly_comorbidity_rates(years, which, lower, upper)
    reports["comorbidity_rates"] = labelled.comorbidity_json(rates, by)
    reports["cohort_median_age"] = labelled.median_age_json(yearly_median_age(years, which), by)
    return _union(reports, by)


def write_bundle(rows: DataFrame, output_path: str, partition_by: tuple[str, ...] = ("report",)) -> None:
    """Write one JSON text file per partition value; existing partitions that
    are written again are replaced, others stay. Each partition value holds
    a single row, so each folder gets exactly one file, written in parallel."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .text(output_path)
    )


def read_bundle(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.text(output_path).withColumnRenamed("value", "result")
