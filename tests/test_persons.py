"""Jobs over persons and years, on small tables made up for these tests, and the
risk scores on what happened in the next year."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.plans.history import beneficiary_history
from cohortlens.plans.survival import survival_by_condition
from cohortlens.schema import BENEFICIARY_SCHEMA, CONDITIONS, MONEY_COLUMNS
from cohortlens.sources.clean import load_clean
from tests.conftest import sample


def table(spark, rows):
    """Beneficiary rows with a year; columns that a row leaves out are NULL."""
    columns = [f.name for f in BENEFICIARY_SCHEMA.fields]
    schema = BENEFICIARY_SCHEMA.simpleString()[len("struct<") : -1] + ",year:int"
    exact = {c: Decimal for c in MONEY_COLUMNS}
    made = [tuple(exact.get(c, lambda v: v)(row[c]) if c in row else None for c in (*columns, "year")) for row in rows]
    return spark.createDataFrame(made, "struct<" + schema + ">")


def test_survival_by_hand(spark):
    """Ten persons; one dies in March 2008, one leaves after 2008, and one dies in 2009."""
    rows = [{"bene_id": str(i), "year": y, "cancer": i < 2} for i in range(10) for y in (2008, 2009) if (i, y) != (5, 2009)]
    rows[0]["dod"] = dt.date(2008, 3, 31)
    rows[-1]["dod"] = dt.date(2009, 2, 1)
    rows += [{"bene_id": "new", "year": 2009}, {"bene_id": "dead before", "year": 2008, "dod": dt.date(2007, 12, 31)}]
    found = {(r["condition"], r["month"]): r for r in survival_by_condition(table(spark, rows), (2008, 2009)).collect()}
    assert len(found) == 13 * 24
    everyone = [found["all", dt.date(2008 + m // 12, m % 12 + 1, 1)] for m in range(24)]
    assert [r["at_risk"] for r in everyone] == [10] * 3 + [9] * 9 + [8] * 2 + [7] * 10
    assert [m for m, r in enumerate(everyone) if r["deaths"]] == [2, 13]
    assert everyone[-1]["survival"] == pytest.approx(9 / 10 * 7 / 8)
    assert found["cancer", dt.date(2009, 12, 1)]["survival"] == pytest.approx(1 / 2)
    assert found["stroke_ischemic_attack", dt.date(2009, 12, 1)][2:] == (0, 0, 1.0)


def test_history_takes_each_column_from_its_latest_known_year(spark):
    rows = [
        {"bene_id": "a", "year": 2008, "sex": "female", "state": "CA", "dob": dt.date(1940, 1, 1), "cancer": True, "inpatient_reimbursement": 5},
        {"bene_id": "a", "year": 2009, "sex": "male", "dob": dt.date(1941, 1, 1), "cancer": False, "inpatient_reimbursement": 7},
        {"bene_id": "a", "year": 2009, "sex": "female", "inpatient_reimbursement": 9, "dod": dt.date(2009, 5, 5), "diabetes": True},
        {"bene_id": "b", "year": 2010},
    ]
    found = {r["bene_id"]: r for r in beneficiary_history(table(spark, rows * 2), (2008, 2009, 2010)).collect()}
    a, b = found["a"], found["b"]
    assert (a["years"], a["sex"], a["state"], a["race"], a["dob"]) == ([2008, 2009], "female", "CA", None, dt.date(1941, 1, 1))
    assert (a["dates_conflict"], a["inpatient_total"], a["outpatient_total"]) == (True, 14, None)
    assert (a["cancer_since"], a["diabetes_since"], a["stroke_ischemic_attack_since"]) == (2008, 2009, None)
    assert (b["years"], b["dates_conflict"], b["inpatient_total"]) == ([2010], False, None)


def test_clean_load_keeps_rejected_rows_apart_and_replaces_both(spark, scratch):
    born = dt.date(1940, 1, 1)
    good = {"bene_id": "a", "sex": "\u00a0Female ", "race": " ", "state": "ca\x85", "dob": born, "year": 2008}
    rows = [good, good | {"sex": "female"}, good | {"year": 2009}, {"bene_id": "b", "year": 2008}, good | {"bene_id": "c", "dod": dt.date(1939, 1, 1)}]
    for _ in range(2):
        clean, rejected = load_clean(table(spark, rows), f"{scratch}/out")
        assert sorted((r["bene_id"], r["sex"], r["race"], r["state"], r["year"]) for r in clean.collect()) == [
            ("a", "female", None, "CA", 2008),
            ("a", "female", None, "CA", 2009),
        ]
        assert sorted((r["bene_id"], r["year"], r["reason"]) for r in rejected.collect()) == [
            ("b", 2008, "missing_dob"),
            ("c", 2008, "death_before_birth"),
        ]
    again = load_clean(clean, f"{scratch}/again")
    assert (again[0].count(), again[1].count()) == (2, 0)
    none = load_clean(table(spark, []), f"{scratch}/out")
    assert (none[0].count(), none[1].count()) == (0, 0)


def test_risk_scores_rank_and_fit_the_next_year(spark):
    scores = jobs.inpatient_risk_scores_job(spark, sample("sf0.1"))
    later = spark.read.parquet(f"{sample('sf0.1')}/bene_2010.parquet").groupBy("bene_id")
    spent = later.agg((F.max("inpatient_reimbursement") > 0).alias("spent")).where("spent is not null")
    found = scores.join(spent, "bene_id").toPandas()
    assert scores.count() == spark.read.parquet(f"{sample('sf0.1')}/bene_2009.parquet").select("bene_id").distinct().count()
    ranks = found["risk"].rank().to_numpy()
    with_spending = found["spent"].to_numpy()
    n, m = with_spending.sum(), (~with_spending).sum()
    assert (ranks[with_spending].sum() - n * (n + 1) / 2) / (n * m) > 0.64
    assert np.isclose(found["risk"].mean(), with_spending.mean(), rtol=0.15)


@pytest.mark.parametrize("amounts, risk", [([], 0.5), ([5, 7], 1.0), ([0, 0], 0.0)])
def test_risk_without_two_outcomes_is_their_share(spark, scratch, amounts, risk):
    before = table(spark, [{"bene_id": str(i)} for i in range(3)]).drop("year")
    after = table(spark, [{"bene_id": str(i), "inpatient_reimbursement": a} for i, a in enumerate(amounts)] + [{"bene_id": "x"}]).drop("year")
    before.write.parquet(f"{scratch}/bene_2008.parquet")
    after.write.parquet(f"{scratch}/bene_2009.parquet")
    found = jobs.inpatient_risk_scores_job(spark, scratch).collect()
    assert {r["risk"] for r in found} == {risk} and len(found) == len(amounts) + 1


def test_reports_on_an_empty_table(spark, scratch):
    for year in jobs.YEARS:
        table(spark, []).drop("year").write.parquet(f"{scratch}/bene_{year}.parquet")
    assert jobs.condition_progression_job(spark, scratch).count() == 132
    assert jobs.matched_condition_cost_job(spark, scratch).count() == 36
    assert {r["survival"] for r in jobs.survival_by_condition_job(spark, scratch).collect()} == {1.0}
    assert {r[2:] for r in jobs.spending_concentration_job(spark, scratch).collect()} == {(0, None, None, None)}
    assert jobs.frequent_condition_sets_job(spark, scratch).collect() == []
    assert jobs.standardised_death_rates_job(spark, scratch).collect() == []
    assert jobs.beneficiary_history_job(spark, scratch).collect() == []


def test_bad_percentages_are_refused_before_any_read(spark):
    for value in (0, 101, "x", None, True):
        with pytest.raises(ValueError):
            jobs.frequent_condition_sets_job(spark, "/nowhere", min_percent=value)
    for percents in ((0,), (101,), (2.5,)):
        with pytest.raises(ValueError):
            jobs.spending_concentration_job(spark, "/nowhere", percents=percents)


def test_parts_of_a_frequent_set_are_frequent(spark):
    found = {frozenset(r["conditions"].split(",")): r for r in jobs.frequent_condition_sets_job(spark, sample("sf0.01"), "2.5").collect()}
    assert all(min(map(CONDITIONS.index, names)) >= 0 for names in found)
    for names, row in found.items():
        for part in names if len(names) > 1 else ():
            assert found[names - {part}]["persons"] >= row["persons"]
