"""Histogram operators against brute force on random values with ties and
NULLs; approximate quantiles against the rank tolerance they promise."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.functions.numeric import percent, round_half_away, round_ratio
from cohortlens.operators.histograms import equal_count_tiles, lower_median
from cohortlens.plans import median_age
from cohortlens.sources.parquet import read_beneficiary
from cohortlens.functions.ages import age_as_of
from tests.conftest import sample


def random_groups(seed, groups=6, max_rows=40):
    rng = random.Random(seed)
    data = []
    for g in range(groups):
        key = None if g == 0 else f"g{g}"
        for _ in range(rng.randint(1, max_rows)):
            v = None if rng.random() < 0.15 else rng.randint(-3, 12)
            data.append((key, v))
    return data


def brute_lower_median(values):
    ordered = sorted(values, key=lambda v: (v is None, v if v is not None else 0))
    n = len(ordered)
    return n, (ordered[(n + 1) // 2 - 1] if n else None)


@pytest.mark.parametrize("seed", range(5))
def test_lower_median_matches_sorting(spark, seed):
    data = random_groups(seed)
    df = spark.createDataFrame(data, "g string, v int")
    hist = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("rows"))
    got = {r["g"]: (r["n"], r["v"]) for r in lower_median(hist, "v", "rows", ["g"]).collect()}
    want = {}
    for key in {k for k, _ in data}:
        want[key] = brute_lower_median([v for k, v in data if k == key])
    assert got == want


def brute_tiles(values, k):
    ordered = sorted(values, key=lambda v: (v is None, v if v is not None else 0))
    n = len(ordered)
    q, r = divmod(n, k)
    out, pos = [], 0
    for t in range(1, k + 1):
        size = q + (1 if t <= r else 0)
        chunk = ordered[pos : pos + size]
        pos += size
        if not chunk:
            continue
        known = [v for v in chunk if v is not None]
        out.append((t, size, min(known) if known else None, max(known) if known else None, len(chunk) - len(known)))
    return out


@pytest.mark.parametrize("seed,k", [(0, 1), (1, 2), (2, 4), (3, 7), (4, 50)])
def test_tiles_match_ntile(spark, seed, k):
    data = [v for _, v in random_groups(seed, groups=1, max_rows=60)]
    df = spark.createDataFrame([(v,) for v in data], "v int")
    hist = df.groupBy("v").agg(F.count(F.lit(1)).alias("rows"))
    got = sorted(tuple(r) for r in equal_count_tiles(hist, "v", k).collect())
    assert got == brute_tiles(data, k)


def test_rounding_is_half_away_from_zero(spark):
    cases = [(1, 8, 0.13), (-1, 8, -0.13), (201, 200, 1.01), (1, 3, 0.33), (2, 3, 0.67), (5, 0, None), (0, 7, 0.0)]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [c[2] for c in cases]
    whole = spark.createDataFrame([(7, 2), (-7, 2), (5, 3), (0, 0)], "n long, d long")
    assert [r[0] for r in whole.select(round_half_away(F.col("n"), F.col("d"))).collect()] == [4, -4, 2, None]
    pct = spark.createDataFrame([(1, 3), (2, 3)], "n long, d long")
    assert [r[0] for r in pct.select(percent(F.col("n"), F.col("d"))).collect()] == [33.33, 66.67]


def _within(values, got, q, tol=0.01):
    ordered = sorted(values)
    m = len(ordered)
    target = math.ceil(q * m)
    positions = [i + 1 for i, v in enumerate(ordered) if v == got]
    return positions and min(abs(p - target) for p in positions) <= tol * m


def test_approx_cohort_median_within_rank_tolerance(spark):
    folder = sample("odd")
    df = read_beneficiary(spark, jobs.table_path(folder))
    got = jobs.approx_cohort_median_age_job(spark, folder).collect()[0]["median"]
    threshold = df.agg(round_half_away(F.sum("hmo_coverage_months"), F.count("hmo_coverage_months"))).collect()[0][0]
    ages = [
        r[0]
        for r in df.where(F.col("depression") & (F.col("hmo_coverage_months") < threshold))
        .select(age_as_of("2010-01-01"))
        .collect()
        if r[0] is not None
    ]
    assert _within(ages, got, 0.5)


def test_approx_quartiles_by_state_within_rank_tolerance(spark):
    folder = sample("odd")
    df = read_beneficiary(spark, jobs.table_path(folder)).select("state", age_as_of("2010-01-01").alias("age"))
    ages = {}
    for r in df.collect():
        if r["age"] is not None:
            ages.setdefault(r["state"], []).append(r["age"])
    out = jobs.approx_age_quantiles_by_state_job(spark, folder).collect()
    assert {r["state"] for r in out} == set(ages)
    for r in out:
        values = ages[r["state"]]
        assert r["n"] == len(values)
        assert r["q25"] <= r["q50"] <= r["q75"]
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _within(values, r[col], q), (r, q)


def test_approx_median_by_condition_counts_and_tolerance(spark):
    folder = sample("odd")
    exact = {r["condition"]: r for r in jobs.median_age_by_condition_job(spark, folder).collect()}
    approx = {r["condition"]: r for r in jobs.approx_median_age_by_condition_job(spark, folder).collect()}
    assert set(exact) == set(approx)
    df = read_beneficiary(spark, jobs.table_path(folder))
    threshold = median_age.hmo_threshold(df)
    for cond, row in approx.items():
        ages = [
            r[0]
            for r in df.where(F.col(cond) & (F.col("hmo_coverage_months") < threshold))
            .select(age_as_of("2010-01-01"))
            .collect()
            if r[0] is not None
        ]
        assert row["m"] == len(ages)
        assert _within(ages, row["median"], 0.5)


@pytest.mark.parametrize("seed", range(4))
def test_two_level_rank_matches_sorting(spark, seed):
    from decimal import Decimal

    from cohortlens.operators.histograms import value_at_rank_by_buckets

    rng = random.Random(seed)
    data = []
    for g in (None, "a", "b", "c"):
        for _ in range(rng.randint(0, 60)):
            roll = rng.random()
            if roll < 0.1:
                v = None
            elif roll < 0.4:
                v = Decimal(0)
            else:
                # heavy-tailed amounts with negatives, powers of ten and cents
                v = Decimal(rng.choice([-1, 1]) * rng.choice([1, 9, 10, 99, 100, 999, 1000, 1001, 10**6, 10**9 + 7])
                            * rng.randint(1, 9)) / rng.choice([1, 1, 100])
            data.append((g, v))
    df = spark.createDataFrame(data, "g string, v decimal(14,2)")
    hist = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("rows"))
    got = {r["g"]: (r["n"], r["v"]) for r in value_at_rank_by_buckets(hist, "v", "rows", ["g"]).collect()}
    want = {}
    for key in {k for k, _ in data}:
        want[key] = brute_lower_median([v for k, v in data if k == key])
    assert got == want
    whole = value_at_rank_by_buckets(hist, "v", "rows").collect()
    assert [(r["n"], r["v"]) for r in whole] == [brute_lower_median([v for _, v in data])]
