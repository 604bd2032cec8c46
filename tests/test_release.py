"""Releases, column drift and condition profiles on small tables made up for these tests."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from cohortlens import jobs
from cohortlens.plans.condition_profiles import condition_profiles, fit_profiles
from cohortlens.plans.drift import yearly_column_drift
from cohortlens.plans.release import beneficiary_release
from cohortlens.schema import CONDITIONS
from tests.conftest import sample
from tests.test_persons import table


def people(names, **values):
    return [{"bene_id": n, "dob": dt.date(1940, 1, 1), "sex": "male", "race": "white", "state": "CA", "year": 2010} | values for n in names]


def test_release_hides_only_what_is_rare(spark):
    rows = people("abc") + people("a", sex=" MALE ")  # shown in full
    rows += people("de", state="NV") + people("f", state="UT")  # only together
    rows += people("g", state="NV", race="black") + people("hi", state="UT", race=None)  # without state and race
    rows += people("jjj", sex="female") + people("k", sex=None) + people("l", sex="", state="TX")  # without sex
    rows += people("mmm", dob=None)  # one person, withheld
    found = beneficiary_release(table(spark, rows), 3)
    assert not {"bene_id", "dob", "dod"} & set(found.columns)
    counts = found.groupBy("sex", "race", "state", "age_band").count().collect()
    assert {tuple(r) for r in counts} == {
        ("male", "white", "CA", 70, 4),
        ("male", "white", None, 70, 3),
        ("male", None, None, 70, 3),
        (None, None, None, 70, 5),
    }


def test_every_released_combination_has_enough_persons(spark):
    """The same rows again, by adding up the persons behind each released combination."""
    rows = jobs.beneficiary_release_job(spark, sample("sf0.01"), k=25)
    sizes = rows.groupBy("sex", "race", "state", "age_band").count().collect()
    assert min(r["count"] for r in sizes) >= 25
    assert rows.count() > 0.99 * spark.read.parquet(f"{sample('sf0.01')}/bene_2010.parquet").count()


def test_drift_by_hand(spark):
    before = [{"bene_id": str(i), "year": 2008, "sex": "male", "hmo_coverage_months": i, "cancer": i < 1} for i in range(4)]
    after = [{"bene_id": str(i), "year": 2009, "sex": "m" if i else None, "hmo_coverage_months": i + 1, "cancer": i < 3} for i in range(4)]
    after[0]["dod"] = dt.date(2009, 2, 1)
    before[0]["dod"] = dt.date(2008, 2, 1)  # the same day of the year
    found = {(r["year"], r["column_name"]): r[2:] for r in yearly_column_drift(table(spark, before + after), (2008, 2009, 2010)).collect()}
    assert len(found) == 44
    assert found[2009, "sex"] == (0.25, 1.0)
    assert found[2009, "hmo_coverage_months"] == (0.0, 0.25)
    assert found[2009, "cancer"] == (0.0, 0.5)
    assert found[2009, "dod"] == (0.0, 0.0)
    assert found[2009, "dob"] == (0.0, None)
    assert {v for (year, _), v in found.items() if year == 2010} == {(None, None)}
    twice = yearly_column_drift(table(spark, before + after + after), (2008, 2009, 2010)).collect()
    assert {(r["year"], r["column_name"]): r[2:] for r in twice} == found


def one_start(has, persons, k, random):
    """Mean log-likelihood after a plain fit from one random start, written out by person."""
    shares, chances = np.full(k, 1 / k), random.uniform(0.05, 0.95, (k, has.shape[1]))
    for _ in range(1500):
        each = shares * np.prod(np.where(has[:, None, :] == 1, chances, 1 - chances), axis=2)
        belongs = each / each.sum(1, keepdims=True) * persons[:, None]
        shares = belongs.sum(0) / persons.sum()
        chances = np.clip(belongs.T @ has / belongs.sum(0)[:, None], 1e-9, 1 - 1e-9)
    return np.log(each.sum(1)) @ persons / persons.sum()


def mean_fit(has, persons, shares, chances):
    each = shares * np.prod(np.where(has[:, None, :] == 1, chances, 1 - chances), axis=2)
    return np.log(each.sum(1)) @ persons / persons.sum()


@pytest.mark.parametrize("k", [1, 3, 5])
def test_profiles_fit_as_well_as_any_start(spark, k):
    rows = spark.read.parquet(f"{sample('sf0.01')}/bene_2010.parquet").select("bene_id", *CONDITIONS).toPandas()
    by_person = rows.set_index("bene_id").eq(True).groupby(level=0).any().astype(float)
    counted = by_person.value_counts()
    has, persons = np.array(counted.index.to_list()), counted.to_numpy().astype(float)
    random = np.random.default_rng(1)
    best = max(one_start(has, persons, k, random) for _ in range(12))
    assert mean_fit(has, persons, *fit_profiles(has, persons, k)) > best - 0.0002


def test_profiles_of_plain_groups(spark):
    """Persons of two kinds; a condition on any row of a person counts."""
    rows = [{"bene_id": f"a{i}", "cancer": True, "diabetes": i % 2 == 0} for i in range(60)]
    rows += [{"bene_id": f"b{i}", "depression": True} for i in range(30)]
    rows += [{"bene_id": "b0"}, {"bene_id": "b1", "depression": None}]
    profiles, persons = condition_profiles(table(spark, rows), 2)
    found = defaultdict(dict)
    for profile, condition, share, probability in profiles.collect():
        found[profile, round(share, 3)][condition] = round(probability, 3)
    first, second = found[1, 0.667], found[2, 0.333]
    assert (first["cancer"], first["diabetes"], first["depression"]) == (1, 0.5, 0)
    assert (second["cancer"], second["diabetes"], second["depression"]) == (0, 0, 1)
    assigned = {r["bene_id"]: r["profile"] for r in persons.collect()}
    assert len(assigned) == persons.count() == 90
    assert all(profile == (1 if name[0] == "a" else 2) for name, profile in assigned.items())


def test_empty_tables(spark, scratch):
    empty = table(spark, [])
    assert beneficiary_release(empty, 11).count() == 0
    assert [t.count() for t in condition_profiles(empty, 3)] == [0, 0]
    assert {tuple(r[2:]) for r in yearly_column_drift(empty, (2008, 2009)).collect()} == {(None, None)}
