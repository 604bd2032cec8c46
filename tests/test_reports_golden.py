"""The five cohort reports on nine hand-worked rows and their edge cases."""

import pytest

from cohortlens.plans.cohort_share import above_average_cohort_share
from cohortlens.plans.comorbidity import comorbidity_rates
from cohortlens.plans.cost_deviation import cohort_cost_deviation
from cohortlens.plans.median_age import cohort_median_age
from cohortlens.plans.top_group import top_group_max_reimbursement
from tests.fixtures import golden


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cost_deviation_uses_the_cohort_mean(spark):
    out = rows(cohort_cost_deviation(golden(spark), "diabetes"))
    assert out == [("black", 225.0, 73.0), ("white", 103.33, -48.67)]


def test_cost_deviation_empty_cohort_has_no_rows(spark):
    assert rows(cohort_cost_deviation(golden(spark), "chronic_kidney")) == []


def test_cost_deviation_null_race_is_its_own_group(spark):
    out = rows(cohort_cost_deviation(golden(spark, {6: {"race": None}}), "diabetes"))
    assert out == [(None, 400.0, 248.0), ("white", 103.33, -48.67), ("black", 50.0, -102.0)]


def test_cost_deviation_skips_null_amounts(spark):
    df = golden(spark, {3: {"outpatient_beneficiary_responsibility": None}, 6: {"outpatient_beneficiary_responsibility": None}})
    assert rows(cohort_cost_deviation(df, "diabetes")) == [("black", None, None), ("white", 103.33, 0.0)]


def test_cost_deviation_rounds_ties_away_from_zero(spark):
    df = golden(spark, {3: {"outpatient_beneficiary_responsibility": 1.00}, 6: {"outpatient_beneficiary_responsibility": 1.01}})
    out = dict((r[0], r[1]) for r in rows(cohort_cost_deviation(df, "diabetes")))
    assert out["black"] == 1.01


def test_cost_deviation_cleans_the_condition_name(spark):
    assert rows(cohort_cost_deviation(golden(spark), " dia-betes!")) == rows(cohort_cost_deviation(golden(spark)))


@pytest.mark.parametrize("bad", ["Diabetes", "heart failure", "race", "", None, 3])
def test_cost_deviation_refuses_bad_names(spark, bad):
    with pytest.raises(ValueError):
        cohort_cost_deviation(golden(spark), bad)


def test_top_group_covers_everyone_of_the_winning_sex(spark):
    out = rows(top_group_max_reimbursement(golden(spark)))
    assert out == [(3, 2000.0), (12, 800.0), (0, 70.0)]


def test_top_group_tie_goes_to_the_smaller_sex_value(spark):
    df = golden(spark, {6: {"rheumatoid_osteo_arthritis": True}})
    assert rows(top_group_max_reimbursement(df)) == [(3, 2000.0), (12, 800.0), (0, 70.0)]


def test_top_group_null_winner_gives_no_rows(spark):
    df = golden(spark, {1: {"sex": None}, 2: {"sex": None}})
    assert rows(top_group_max_reimbursement(df)) == []


def test_comorbidity_rates_band_is_half_open(spark):
    assert rows(comorbidity_rates(golden(spark), 75, 90)) == [(66.67, 100.0, 33.33)]
    assert rows(comorbidity_rates(golden(spark), "75", 90)) == [(66.67, 100.0, 33.33)]


def test_comorbidity_rates_empty_band_is_one_row_of_nulls(spark):
    assert rows(comorbidity_rates(golden(spark), 80, 80)) == [(None, None, None)]


@pytest.mark.parametrize("lower,upper", [(-1, 5), (0, 102), (70, 60), (60.0, 70), (True, 70), ("6o", 70), (None, 70)])
def test_comorbidity_rates_refuses_bad_bounds(spark, lower, upper):
    with pytest.raises(ValueError):
        comorbidity_rates(golden(spark), lower, upper)


def test_cohort_share_threshold_is_the_mean_state_share(spark):
    assert rows(above_average_cohort_share(golden(spark))) == [("CA", 0.8), ("FL", 1.0)]


def test_cohort_share_drops_null_states(spark):
    assert rows(above_average_cohort_share(golden(spark, {9: {"state": None}}))) == [("TX", 0.6), ("CA", 0.8)]


def test_cohort_share_zero_total_leaves_the_mean(spark):
    df = golden(spark, {9: {"inpatient_reimbursement": 0}})
    assert rows(above_average_cohort_share(df)) == [("TX", 0.6), ("CA", 0.8)]


def test_cohort_share_single_state_never_beats_itself(spark):
    assert rows(above_average_cohort_share(golden(spark, keep={1, 2}))) == []


def test_median_age_is_the_lower_median_of_365_day_ages(spark):
    assert rows(cohort_median_age(golden(spark))) == [(70,)]


def test_median_age_counts_null_ages_last(spark):
    df = golden(spark, {4: {"depression": True, "dob": None}})
    assert rows(cohort_median_age(df)) == [(75,)]


def test_empty_table(spark):
    df = golden(spark, keep=set())
    assert rows(cohort_cost_deviation(df)) == []
    assert rows(top_group_max_reimbursement(df)) == []
    assert rows(above_average_cohort_share(df)) == []
    assert rows(comorbidity_rates(df)) == [(None, None, None)]
    assert rows(cohort_median_age(df)) == [(None,)]


def test_repartitioning_changes_nothing(spark):
    df = golden(spark)
    spread = df.repartition(7)
    for build in (cohort_cost_deviation, top_group_max_reimbursement, above_average_cohort_share, cohort_median_age):
        assert rows(build(df)) == rows(build(spread))
