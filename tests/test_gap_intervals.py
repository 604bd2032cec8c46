"""Limits of the cost gaps against resamples drawn person by person."""

import numpy as np
import pytest

from cohortlens import jobs
from cohortlens.plans.cost_deviation import OUTPATIENT
from cohortlens.plans.gap_intervals import cost_gap_intervals
from cohortlens.sources.parquet import read_beneficiary
from tests.conftest import sample
from tests.test_persons import table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_limits_bound_the_middle_of_plain_resamples(spark, folder):
    rows = read_beneficiary(spark, jobs.table_path(sample(folder))).where("diabetes")
    rows = [(r[0], r[1], None if r[2] is None else float(r[2])) for r in rows.select("bene_id", "race", OUTPATIENT).collect()]
    number = {b: i for i, b in enumerate(dict.fromkeys(r[0] for r in rows))}
    person = np.array([number[r[0]] for r in rows])
    known = np.array([r[2] is not None for r in rows])
    amount = np.array([r[2] or 0.0 for r in rows])
    races = {race: np.array([r[1] == race for r in rows]) & known for race in {r[1] for r in rows}}
    gaps = {race: [] for race in races}
    draw = np.random.default_rng(3)
    for _ in range(3000):
        times = np.bincount(draw.integers(len(number), size=len(number)), minlength=len(number))[person]
        mean = (times * amount)[known].sum() / times[known].sum()
        for race, inside in races.items():
            if times[inside].any():
                gaps[race].append((times * amount)[inside].sum() / times[inside].sum() - mean)
    report = {r["race"]: r["deviation"] for r in jobs.cohort_cost_deviation_job(spark, sample(folder)).collect()}
    found = jobs.cost_gap_intervals_job(spark, sample(folder)).collect()
    assert {r["race"]: r["deviation"] for r in found} == report
    for r in found:
        inside, drawn = races[r["race"]], np.array(gaps[r["race"]])
        assert r["persons"] == len(set(person[inside]))
        if not r["persons"]:
            assert (r["low"], r["high"]) == (None, None)
            continue
        assert r["low"] <= r["high"]
        assert np.mean(drawn < r["low"] - 1e-9) <= 0.05 and np.mean(drawn <= r["low"] + 1e-9) >= 0.01
        assert np.mean(drawn > r["high"] + 1e-9) <= 0.05 and np.mean(drawn >= r["high"] - 1e-9) >= 0.01


def test_one_race_has_no_gap_and_a_race_without_amounts_no_limits(spark):
    rows = [{"bene_id": str(i), "race": "white", "cancer": True, OUTPATIENT: i * 10} for i in range(200)]
    rows += [{"bene_id": "x", "race": None, "cancer": True}, {"bene_id": "y", "race": "black", "cancer": None, OUTPATIENT: 5}]
    found = cost_gap_intervals(table(spark, rows), "cancer")
    first = found.collect()
    assert [tuple(r) for r in first] == [(None, 0, None, None, None), ("white", 200, 0.0, 0.0, 0.0)]
    assert cost_gap_intervals(table(spark, rows).where("race = 'black'"), "cancer").collect() == []
    assert cost_gap_intervals(table(spark, rows[::-1]).repartition(5), "cancer").collect() == first


def test_a_bad_condition_fails_before_any_read(spark):
    with pytest.raises(ValueError):
        jobs.cost_gap_intervals_job(spark, "no such folder", "no such condition")
