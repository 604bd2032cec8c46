"""Results do not depend on how the input is split into partitions."""

import pytest

from cohortlens import jobs
from cohortlens.plans import cohort_share, comorbidity, cost_deviation, median_age, persistence, profiles, quality, top_group
from cohortlens.sources.parquet import read_beneficiary, read_years
from tests.conftest import sample
from tests.helpers import assert_same_rows

REPORTS = {
    "cost_deviation_all_conditions": cost_deviation.cost_deviation_all_conditions,
    "cohort_share_all_conditions": cohort_share.cohort_share_all_conditions,
    "median_age_by_condition": median_age.median_age_by_condition,
    "median_age_by_state": median_age.median_age_by_state,
    "age_tiles": lambda df: median_age.age_tiles(df, 7),
    "top_sex_by_comorbid_pair": top_group.top_sex_by_comorbid_pair,
    "top_group_max_reimbursement_all_pairs": top_group.top_group_max_reimbursement_all_pairs,
    "deceased_comorbidity_pair_rates": comorbidity.deceased_comorbidity_pair_rates,
    "condition_prevalence_by_state": profiles.condition_prevalence_by_state,
    "duplicate_beneficiary_rows": quality.duplicate_beneficiary_rows,
    "beneficiary_column_profile": quality.beneficiary_column_profile,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_ignores_partitioning(spark, name):
    df = read_beneficiary(spark, jobs.table_path(sample("odd")))
    one = [tuple(r) for r in REPORTS[name](df).collect()]
    many = [tuple(r) for r in REPORTS[name](df.repartition(13)).collect()]
    assert_same_rows(many, one, label=name)


def test_persistence_ignores_partitioning(spark):
    folder = sample("odd")
    years = read_years(spark, {y: jobs.table_path(folder, f"bene_{y}") for y in (2008, 2009, 2010)})
    one = [tuple(r) for r in persistence.condition_persistence(years).collect()]
    many = [tuple(r) for r in persistence.condition_persistence(years.repartition(11)).collect()]
    assert_same_rows(many, one, label="condition_persistence")
