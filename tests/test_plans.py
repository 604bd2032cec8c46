"""Plan shape: each report scans its table a fixed number of times, pushes
cohort filters into the Parquet scan, runs no Python, and computes windows
only over aggregated rows, never over raw rows."""

import re

import pytest

from cohortlens import jobs
from tests.conftest import sample

YEARLY = [
    "yearly_condition_prevalence",
    "yearly_cost_deviation",
    "yearly_top_group_max_reimbursement",
    "yearly_cohort_share",
    "yearly_median_age",
    "yearly_comorbidity_rates",
    "condition_persistence",
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def scans(df) -> int:
    return len(re.findall(r"Relation \[", optimized(df)))


@pytest.mark.parametrize("name", YEARLY)
def test_yearly_reports_scan_each_year_once(spark, name):
    df = getattr(jobs, f"{name}_job")(spark, sample("sf0.001"))
    assert scans(df) == 3


def test_cohort_filter_reaches_the_scan(spark):
    plan = physical(jobs.cohort_cost_deviation_job(spark, sample("sf0.001")))
    assert "PushedFilters: [IsNotNull(diabetes), EqualTo(diabetes,true)]" in plan
    assert "ReadSchema: struct<race:string,outpatient_beneficiary_responsibility:decimal(12,2),diabetes:boolean>" in plan


def _windows_over_raw_rows(plan: str) -> list[str]:
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for below in lines[i + 1 :]:
            d = len(below) - len(below.lstrip(" :+-"))
            if d <= depth:
                break
            if "Aggregate [" in below:
                break
            if "Relation [" in below:
                bad.append(line.strip())
                break
    return bad


def test_the_window_check_sees_a_window_over_raw_rows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = spark.read.parquet(jobs.table_path(sample("sf0.001")))
    df = raw.withColumn("t", F.ntile(2).over(Window.orderBy("dob")))
    assert _windows_over_raw_rows(optimized(df)) != []


def test_inpatient_median_reads_a_checkpointed_histogram(spark):
    df = jobs.median_inpatient_by_condition_job(spark, sample("sf0.001"))
    plan = optimized(df)
    assert "Relation [" not in plan
    assert "LogicalRDD" in plan
    assert _windows_over_raw_rows(plan) == []


def test_column_profile_reads_flags_apart_from_the_exploded_columns(spark):
    df = jobs.beneficiary_column_profile_job(spark, sample("sf0.001"))
    assert scans(df) == 2
    # the plan text may shorten a long schema, so read the types it shows
    schemas = re.findall(r"ReadSchema: (struct<\S*)", physical(df))
    flag_only = [s for s in schemas if "bene_id" not in s]
    assert len(flag_only) == 1 and set(re.findall(r":(\w+)", flag_only[0])) == {"boolean"}


def test_state_profile_reads_one_histogram_and_one_narrow_scan(spark):
    df = jobs.state_spending_profile_job(spark, sample("sf0.001"))
    plan = optimized(df)
    assert scans(df) == 1 and "LogicalRDD" in plan
    assert "ReadSchema: struct<state:string,bene_id:string,dod:date>" in physical(df) or re.search(
        r"ReadSchema: struct<bene_id:string,state:string,dod:date>", physical(df)
    )
    assert _windows_over_raw_rows(plan) == []
