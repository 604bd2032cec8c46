"""Labelled results, bundles, the yearly load and the upsert merge."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.plans import bundle, labelled
from cohortlens.plans.cohort_share import above_average_cohort_share
from cohortlens.plans.comorbidity import comorbidity_rates
from cohortlens.plans.cost_deviation import cohort_cost_deviation
from cohortlens.plans.median_age import cohort_median_age
from cohortlens.plans.quality import upsert_merge
from cohortlens.plans.top_group import top_group_max_reimbursement
from cohortlens.sources.parquet import SchemaMismatch
from cohortlens.sources.yearly import load_years
from tests.conftest import sample
from tests.fixtures import golden


def parsed(df):
    return {r["report"]: json.loads(r["result"]) for r in df.collect()}


def test_labelled_results_of_the_golden_rows(spark):
    out = parsed(bundle.report_rows(golden(spark)))
    assert out["cohort_cost_deviation"] == {
        "average_outpatient_bene_resp": {"black": 225.0, "white": 103.33},
        "deviation": {"black": 73.0, "white": -48.67},
    }
    assert out["top_group_max_reimbursement"] == {
        "max_primary_payer_reimbursements_per_hmo_mo": {
            "Part A hmo mo - 3": 2000.0,
            "Part A hmo mo - 12": 800.0,
            "Part A hmo mo - 0": 70.0,
        }
    }
    # No golden row died aged 60 to 69, so the default band is empty.
    assert out["comorbidity_rates"] == {
        "percent_comorbidities": {"heart fail & ischemic heart": None, "heartfail & diabetes": None, "heart_fail & stroke": None}
    }
    assert out["above_average_cohort_share"] == {"osteoporosis_inpatient_reimb_proportion": {"CA": 0.8, "FL": 1.0}}
    assert out["cohort_median_age"] == {"median": {"age": 70}}


def test_labelled_comorbidity_rates_in_a_filled_band(spark):
    out = json.loads(labelled.comorbidity_json(comorbidity_rates(golden(spark), 75, 90)).collect()[0]["result"])
    assert out == {
        "percent_comorbidities": {"heart fail & ischemic heart": 66.67, "heartfail & diabetes": 100.0, "heart_fail & stroke": 33.33}
    }


def test_labelled_results_of_an_empty_table(spark):
    out = parsed(bundle.report_rows(golden(spark, keep=set())))
    assert out["cohort_cost_deviation"] == {"average_outpatient_bene_resp": {}, "deviation": {}}
    assert out["top_group_max_reimbursement"] == {"max_primary_payer_reimbursements_per_hmo_mo": {}}
    assert out["above_average_cohort_share"] == {"osteoporosis_inpatient_reimb_proportion": {}}
    assert out["comorbidity_rates"] == {
        "percent_comorbidities": {"heart fail & ischemic heart": None, "heartfail & diabetes": None, "heart_fail & stroke": None}
    }
    assert out["cohort_median_age"] == {"median": {"age": None}}


def test_null_keys_are_written_as_none(spark):
    df = golden(spark, {6: {"race": None}, 1: {"part_a_coverage_months": None}})
    dev = json.loads(labelled.cost_deviation_json(cohort_cost_deviation(df)).collect()[0]["result"])
    assert dev["average_outpatient_bene_resp"]["None"] == 400.0
    top = json.loads(labelled.top_group_json(top_group_max_reimbursement(df)).collect()[0]["result"])
    assert "Part A hmo mo - None" in top["max_primary_payer_reimbursements_per_hmo_mo"]


def test_bundle_matches_each_report_and_rerun_replaces_files(spark, scratch):
    folder = sample("sf0.01")
    out = os.path.join(scratch, "bundle")
    first = parsed(jobs.report_bundle_job(spark, folder, output=out))
    second = parsed(jobs.report_bundle_job(spark, folder, output=out))
    assert first == second
    files = [f for _, _, fs in os.walk(out) for f in fs if f.endswith(".txt")]
    assert len(files) == 5
    df = spark.read.parquet(jobs.table_path(folder))
    rows = cohort_cost_deviation(df).collect()
    assert first["cohort_cost_deviation"]["deviation"] == {
        (r["race"] if r["race"] is not None else "None"): r["deviation"] for r in rows
    }
    share = {r["state"]: r["proportion_osteo_inpt_reimb"] for r in above_average_cohort_share(df).collect()}
    assert first["above_average_cohort_share"]["osteoporosis_inpatient_reimb_proportion"] == share
    assert first["cohort_median_age"]["median"]["age"] == cohort_median_age(df).collect()[0]["median"]
    rates = comorbidity_rates(df).collect()[0]
    assert first["comorbidity_rates"]["percent_comorbidities"]["heartfail & diabetes"] == rates["perc_hf_db"]


def test_yearly_bundle_has_five_reports_per_year(spark, scratch):
    out = jobs.yearly_report_bundle_job(spark, sample("sf0.001"), output=os.path.join(scratch, "yb"))
    got = out.groupBy("year").count().collect()
    assert sorted((r["year"], r["count"]) for r in got) == [(2008, 5), (2009, 5), (2010, 5)]


def test_year_load_keeps_every_row_and_replaces_partitions(spark, scratch):
    folder = sample("sf0.001")
    out = os.path.join(scratch, "years")
    first = jobs.beneficiary_year_load_job(spark, folder, output=out)
    counts = {r["year"]: r["count"] for r in first.groupBy("year").count().collect()}
    for year in (2008, 2009, 2010):
        assert counts[year] == spark.read.parquet(jobs.table_path(folder, f"bene_{year}")).count()
    again = jobs.beneficiary_year_load_job(spark, folder, output=out)
    assert again.count() == sum(counts.values())


def test_year_load_refuses_a_table_with_a_wrong_schema(spark, scratch):
    bad = os.path.join(scratch, "bad")
    spark.createDataFrame([("x", 1)], "bene_id string, sex int").write.parquet(bad)
    good = jobs.table_path(sample("sf0.001"), "bene_2010")
    out = os.path.join(scratch, "loaded")
    with pytest.raises(SchemaMismatch):
        load_years(spark, {2009: bad, 2010: good}, out)
    years = {r["year"] for r in spark.read.parquet(out).select("year").distinct().collect()}
    assert years == {2010}


def test_upsert_keeps_the_last_loaded_version(spark):
    # Made-up ids and amounts for the test.
    schema = "bene_id string, amount int, load_seq int"
    current = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "bene_id string, amount int")
    incoming = spark.createDataFrame([("B", 20, 1), ("B", 21, 5), ("D", 40, 2), ("D", 40, 3), ("B", 19, 4)], schema)
    merged = {r["bene_id"]: r["amount"] for r in upsert_merge(current, incoming).collect()}
    assert merged == {"A": 1, "B": 21, "C": 3, "D": 40}


def test_upsert_merge_job_gives_one_row_per_id(spark, scratch):
    folder = sample("odd")
    out = jobs.beneficiary_upsert_merge_job(spark, folder, output=os.path.join(scratch, "merged"))
    raw = spark.read.parquet(jobs.table_path(folder))
    assert out.count() == raw.select("bene_id").distinct().count()
    assert out.groupBy("bene_id").count().where(F.col("count") > 1).count() == 0
    assert out.columns == raw.columns
    # The last row of each id in load order is the version that must survive.
    indexed = raw.select("*", F.col("_metadata.row_index").alias("_pos")).toPandas()
    last = indexed.sort_values("_pos").groupby("bene_id").tail(1).drop(columns="_pos")
    want = {tuple(r) for r in last.astype(object).where(last.notna(), None).itertuples(index=False)}
    got_pd = out.toPandas()
    got = {tuple(r) for r in got_pd.astype(object).where(got_pd.notna(), None).itertuples(index=False)}
    assert got == want


def test_year_load_rerun_of_one_year_keeps_the_others(spark, scratch):
    folder = sample("sf0.001")
    out = os.path.join(scratch, "partial-years")
    paths = {y: jobs.table_path(folder, f"bene_{y}") for y in (2008, 2009, 2010)}
    load_years(spark, paths, out)
    before = spark.read.parquet(out).count()
    again = load_years(spark, {2010: paths[2010]}, out)
    assert again.count() == before
    assert {r["year"] for r in again.select("year").distinct().collect()} == {2008, 2009, 2010}


def test_shared_folder_comes_from_the_session(spark):
    from cohortlens.session import run_dir, shared_dir

    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    assert run_dir(spark, "x").startswith(os.path.join(base, "cohortlens", "x"))


def test_labelled_result_as_a_dict(spark):
    out = labelled.as_dict(labelled.median_age_json(cohort_median_age(golden(spark))))
    assert out == {"median": {"age": 70}}


def test_normalised_bundle_folds_spelling_variants(spark, scratch):
    from cohortlens.operators.cleaning import normalise_categories

    folder = sample("odd")
    out = parsed(jobs.normalised_report_bundle_job(spark, folder, output=os.path.join(scratch, "nb")))
    races = set(out["cohort_cost_deviation"]["deviation"])
    assert races and all(r == "None" or r == r.strip().lower() for r in races)
    states = set(out["above_average_cohort_share"]["osteoporosis_inpatient_reimb_proportion"])
    assert all(s == s.strip().upper() for s in states)
    df = normalise_categories(spark.read.parquet(jobs.table_path(folder)))
    assert out == parsed(bundle.report_rows(df))


def test_yearly_bundle_agrees_with_the_single_year_bundle(spark, scratch):
    folder = sample("sf0.01")
    yearly = jobs.yearly_report_bundle_job(spark, folder, output=os.path.join(scratch, "yb"))
    year_2010 = {r["report"]: json.loads(r["result"]) for r in yearly.where("year = 2010").collect()}
    single = parsed(jobs.report_bundle_job(spark, folder, output=os.path.join(scratch, "b")))
    assert year_2010 == single


@pytest.mark.parametrize(
    "yearly,single,drop",
    [
        ("yearly_cost_deviation", "cohort_cost_deviation", []),
        ("yearly_top_group_max_reimbursement", "top_group_max_reimbursement", ["sex"]),
        ("yearly_comorbidity_rates", "comorbidity_rates", []),
        ("yearly_cohort_share", "above_average_cohort_share", []),
        ("yearly_median_age", "cohort_median_age", []),
        ("yearly_condition_prevalence", "condition_prevalence", []),
    ],
)
def test_yearly_report_for_2010_equals_the_single_table_report(spark, yearly, single, drop):
    folder = sample("odd")
    per_year = getattr(jobs, f"{yearly}_job")(spark, folder).where("year = 2010").drop("year", *drop)
    alone = getattr(jobs, f"{single}_job")(spark, folder)
    assert per_year.columns == alone.columns
    assert sorted(map(tuple, per_year.collect()), key=repr) == sorted(map(tuple, alone.collect()), key=repr)
