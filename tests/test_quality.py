"""Data-quality reports on small hand-built loads with re-sent rows,
spelling variants, NULLs and impossible lifespans (all made up for the tests)."""

import datetime as dt

from cohortlens.plans.profiles import beneficiary_ages, death_rate_by_age_band, multimorbidity_distribution
from cohortlens.plans.quality import (
    beneficiary_column_profile,
    category_value_counts,
    duplicate_beneficiary_rows,
    invalid_lifespans,
)
from tests.fixtures import golden


def rows(df):
    return [tuple(r) for r in df.collect()]


def resent(spark):
    base = golden(spark)
    first = base.where("bene_id = '0000000000000001'")
    # an identical re-send of person 1, and a corrected re-send of person 2
    corrected = base.where("bene_id = '0000000000000002'").withColumn("hmo_coverage_months", base["hmo_coverage_months"] + 1)
    # person 3 twice with a NULL in the same column: still one version
    nulled = base.where("bene_id = '0000000000000003'").withColumn("race", base["race"].cast("string").substr(100, 1))
    return base.where("bene_id <> '0000000000000003'").unionByName(first).unionByName(corrected).unionByName(nulled).unionByName(nulled)


def test_duplicates_count_rows_and_versions(spark):
    out = sorted(rows(duplicate_beneficiary_rows(resent(spark))))
    assert out == [("0000000000000001", 2, 1), ("0000000000000002", 2, 2), ("0000000000000003", 2, 1)]


def test_invalid_lifespans(spark):
    df = golden(
        spark,
        {
            1: {"dob": None},
            2: {"dob": dt.date(2020, 5, 1), "dod": dt.date(2010, 3, 1)},
            3: {"dod": dt.date(1925, 3, 15)},  # death on the birth day is possible
            4: {"dob": None, "dod": None},
        },
    )
    out = sorted(rows(invalid_lifespans(df)))
    assert out == [
        ("0000000000000001", None, dt.date(2010, 6, 1), "missing_dob"),
        ("0000000000000002", dt.date(2020, 5, 1), dt.date(2010, 3, 1), "death_before_birth"),
        ("0000000000000004", None, None, "missing_dob"),
    ]


def test_category_values_are_compared_exactly(spark):
    df = golden(spark, {1: {"race": "White"}, 2: {"race": "white "}, 3: {"sex": None}, 4: {"state": " ny"}})
    counts = {(c, v): n for c, v, n in rows(category_value_counts(df))}
    # rows 5 and 8 keep "white"; rows 1 and 2 now carry two other spellings
    assert counts[("race", "white")] == 2 and counts[("race", "White")] == 1 and counts[("race", "white ")] == 1
    assert counts[("sex", None)] == 1
    assert counts[("state", " ny")] == 1 and counts[("state", "NY")] == 1
    assert sum(n for (c, _), n in counts.items() if c == "state") == 9


def test_column_profile(spark):
    df = golden(spark, {1: {"race": None}, 2: {"race": None}, 5: {"inpatient_reimbursement": None}})
    prof = {name: (n, nulls, distinct) for name, n, nulls, distinct in rows(beneficiary_column_profile(df))}
    assert len(prof) == 23
    assert prof["bene_id"] == (9, 0, 9)
    assert prof["race"] == (9, 2, 4)  # black, hispanic, white, others
    assert prof["inpatient_reimbursement"] == (9, 1, 7)  # 4000, 1000, 3000, 9000, 2000, 0, 500
    assert prof["dod"] == (9, 5, 4)
    assert prof["cancer"] == (9, 0, 2)
    assert prof["end_stage_renal_disease"] == (9, 0, 1)


def test_column_profile_of_an_empty_table(spark):
    prof = rows(beneficiary_column_profile(golden(spark, keep=set())))
    assert len(prof) == 23 and all(r[1:] == (0, 0, 0) for r in prof)


def test_ages_use_365_day_years(spark):
    df = golden(spark, {9: {"dob": dt.date(2020, 1, 1), "dod": dt.date(2010, 1, 1)}})
    ages = {r[0]: (r[3], r[4]) for r in rows(beneficiary_ages(df))}
    assert ages["0000000000000002"] == (None, 70)  # 25,559 days from 1940-01-10
    assert ages["0000000000000001"] == (80, 80)
    assert ages["0000000000000009"] == (-11, -11)  # death recorded before birth


def test_death_rate_bands(spark):
    df = golden(spark, {8: {"dob": None}})
    out = {band: (n, deaths, pct) for band, n, deaths, pct in rows(death_rate_by_age_band(df))}
    assert out[None] == (1, 0, 0.0)
    # ages at 2010-01-01: rows 1, 3, 6, 7 are 80, 84, 87, 89; rows 1, 3, 7 died
    assert out[80] == (4, 3, 75.0)
    assert sum(n for n, _, _ in out.values()) == 9


def test_multimorbidity_counts_true_flags_only(spark):
    df = golden(spark, {4: {"cancer": None}})
    out = {c: (n, deaths) for c, n, deaths, _ in rows(multimorbidity_distribution(df))}
    assert out[0] == (1, 0)  # row 4: all flags false or NULL
    assert out[6] == (2, 2)  # rows 1 and 5
    assert sum(n for n, _ in out.values()) == 9


def test_spelling_variants_fold_case_and_spaces(spark):
    from cohortlens.operators.cleaning import normalise_categories
    from cohortlens.plans.quality import category_spelling_variants

    # made-up spelling variants: upper case, a no-break space, a tab, a padded state code
    df = golden(spark, {1: {"race": "WHITE"}, 2: {"race": "white\u00a0"}, 5: {"race": "\twhite"}, 3: {"state": " ny"}})
    out = {(c, v): (n, r) for c, v, n, r in rows(category_spelling_variants(df))}
    assert out[("race", "white")] == (4, 4)
    assert out[("state", "NY")] == (2, 2)
    assert out[("sex", "female")] == (1, 5)
    clean = normalise_categories(df)
    assert {r["race"] for r in clean.collect()} == {"white", "black", "hispanic", "others"}
