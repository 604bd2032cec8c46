"""Yearly tables without rows, castable and lossy columns, merges in place, and
the same persons' costs over two years. All rows are made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.plans.cost_change import cohort_cost_change
from cohortlens.schema import CONDITIONS, MONEY_COLUMNS
from cohortlens.sources.parquet import SchemaMismatch, conform, stream_beneficiary
from tests.fixtures import golden


@pytest.fixture()
def folder(spark, scratch):
    """Three yearly tables, the middle one without rows."""
    for year in jobs.YEARS:
        rows = golden(spark) if year != 2009 else golden(spark).limit(0)
        rows.coalesce(1).write.parquet(jobs.table_path(scratch, f"bene_{year}"))
    return scratch


def test_every_year_has_its_rows_also_without_data(spark, folder):
    def of_2009(rows):
        return [r.asDict() for r in rows.where("year = 2009").collect()]

    rates = {"year": 2009, "perc_hf_ih": None, "perc_hf_db": None, "perc_hf_stroke": None}
    assert of_2009(jobs.yearly_comorbidity_rates_job(spark, folder)) == [rates]
    assert of_2009(jobs.yearly_median_age_job(spark, folder)) == [{"year": 2009, "median": None}]
    flags = of_2009(jobs.yearly_condition_prevalence_job(spark, folder))
    assert {r["condition"] for r in flags} == set(CONDITIONS)
    assert {(r["rows"], r["cases"], r["unknown"], r["percent"]) for r in flags} == {(0, 0, 0, None)}
    bundle = {r["report"]: json.loads(r["result"]) for r in of_2009(jobs.yearly_report_bundle_job(spark, folder))}
    assert len(bundle) == 5
    assert bundle["cohort_cost_deviation"] == {"average_outpatient_bene_resp": {}, "deviation": {}}
    assert bundle["cohort_median_age"] == {"median": {"age": None}}


def test_a_year_reloaded_without_rows_is_empty(spark, folder):
    out = os.path.join(folder, "loaded")
    golden(spark).write.parquet(f"{out}/year=2009")
    loaded = jobs.beneficiary_year_load_job(spark, folder, output=out)
    assert {r["year"]: r["count"] for r in loaded.groupBy("year").count().collect()} == {2008: 9, 2010: 9}


def test_castable_columns_keep_their_values(spark):
    rows = golden(spark)
    text = rows.select([F.col(c).cast("string").alias(c.upper()) for c in rows.columns])
    assert sorted(conform(text).collect()) == sorted(rows.collect())
    with pytest.raises(SchemaMismatch, match="sex occurs 2 times"):
        conform(rows.select("*", F.col("sex").alias("SEX")))


@pytest.mark.parametrize(
    "column, value",
    [
        ("part_a_coverage_months", "1.5D"),
        ("part_a_coverage_months", "'many'"),
        ("inpatient_reimbursement", "0.125D"),
        ("inpatient_reimbursement", "'0.125'"),
        ("dob", "TIMESTAMP '1930-01-01 12:00:00'"),
        ("diabetes", "2"),
    ],
)
def test_a_value_that_would_change_is_refused(spark, column, value):
    with pytest.raises(Exception, match=f"column {column} holds a value"):
        conform(golden(spark).withColumn(column, F.expr(value))).collect()


def test_streams_refuse_a_missing_column(spark, scratch):
    golden(spark).drop("diabetes").write.parquet(os.path.join(scratch, "arrived"))
    with pytest.raises(SchemaMismatch, match="missing column diabetes"):
        stream_beneficiary(spark, os.path.join(scratch, "arrived"))


def test_merge_in_place_by_a_given_sequence(spark, scratch):
    person, other = golden(spark, keep={1}), golden(spark, keep={2})
    versions = [person.withColumn("sex", F.lit(s)).withColumn("sent", F.lit(n)) for s, n in (("new", 2), ("old", 1))]
    versions[0].union(versions[1]).coalesce(1).write.parquet(jobs.table_path(scratch))
    current = os.path.join(scratch, "current")
    person.union(other).write.parquet(current)
    merged = jobs.beneficiary_upsert_merge_job(spark, scratch, current=current, output=current, sequence="sent")
    assert sorted(r["sex"] for r in merged.collect()) == ["female", "new"]
    assert spark.read.parquet(current).count() == 2
    with pytest.raises(ValueError, match="sequence column"):
        jobs.beneficiary_upsert_merge_job(spark, scratch, sequence="unknown")


def test_reports_write_their_labelled_result(spark, folder):
    out = os.path.join(folder, "labelled")
    jobs.cohort_median_age_job(spark, folder, output=out)
    assert list(json.loads(spark.read.text(out).first()[0])) == ["median"]
    jobs.cohort_cost_deviation_job(spark, folder, output=out)
    assert set(json.loads(spark.read.text(out).first()[0])) == {"average_outpatient_bene_resp", "deviation"}


def test_cost_change_compares_the_same_persons(spark):
    # 1 is sent twice, 2 lacks an amount the next year, 3 is absent then, 6 gained the flag later
    first = golden(spark, keep={1, 2, 3}).union(golden(spark, {1: {"inpatient_reimbursement": 10}}, {1}))
    later = golden(spark, {1: {"inpatient_reimbursement": 4000.01, "diabetes": False}, 2: {MONEY_COLUMNS[0]: None}}, {1, 2, 6})
    years = first.withColumn("year", F.lit(2008)).union(later.withColumn("year", F.lit(2009)))
    rows = cohort_cost_change(years, [2008, 2009, 2010]).collect()
    assert len(rows) == 72
    found = {(r["year"], r["condition"], r["measure"]): tuple(r)[3:] for r in rows}
    assert found[2008, "diabetes", "inpatient_reimbursement"] == (3, 1, 4000.0, 4000.01, 0.01)
    assert found[2008, "diabetes", "primary_payer_reimbursement"] == (3, 2, 250.0, 250.0, 0.0)
    assert found[2008, "cancer", "inpatient_reimbursement"] == (0, 0, None, None, None)
    assert found[2009, "diabetes", "inpatient_reimbursement"] == (2, 0, None, None, None)


def test_cost_change_shuffles_the_rows_once(spark):
    # 1 has a flag and its largest amount in different rows, the last row has no id and 3 has unknown flags
    unknown = dict.fromkeys(CONDITIONS)
    first = golden(spark, {1: {"inpatient_reimbursement": 10}, 3: unknown}, {1, 3}).union(golden(spark, {1: unknown}, {1}))
    first = first.union(first.where("diabetes").withColumn("bene_id", F.lit(None).cast("string")))
    years = first.withColumn("year", F.lit(2008)).union(golden(spark, keep={1, 3}).withColumn("year", F.lit(2009)))
    changes = cohort_cost_change(years, [2008, 2009])
    assert changes._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(bene_id") == 1
    found = {(r["condition"], r["measure"]): tuple(r)[3:] for r in changes.collect()}
    assert len(found) == 36
    assert found["diabetes", "inpatient_reimbursement"] == (2, 1, 4000.0, 4000.0, 0.0)
