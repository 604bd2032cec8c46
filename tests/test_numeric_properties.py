"""Exact rounding and the order-preserving bucket key, checked against
Python's exact arithmetic on many generated values."""

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.functions.numeric import round_half_away, round_ratio
from cohortlens.operators.histograms import magnitude_bucket


def half_away(q: Fraction, places: int) -> Fraction:
    scaled = abs(q) * 10**places
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return Fraction(whole if q >= 0 else -whole, 10**places)


pairs = st.lists(
    st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**12)), min_size=1, max_size=200
)


@settings(max_examples=5, deadline=None)
@given(pairs)
def test_round_ratio_matches_exact_arithmetic(spark, values):
    df = spark.createDataFrame(values, "n long, d long")
    got = [
        (r[0], r[1])
        for r in df.select(round_ratio(F.col("n"), F.col("d"), 2), round_half_away(F.col("n"), F.col("d"))).collect()
    ]
    for (n, d), (two_places, whole) in zip(values, got):
        assert two_places == float(half_away(Fraction(n, d), 2))
        assert whole == int(half_away(Fraction(n, d), 0))


amounts = st.lists(
    st.decimals(min_value=Decimal("-9999999999.99"), max_value=Decimal("9999999999.99"), places=2),
    min_size=2,
    max_size=200,
)


@settings(max_examples=5, deadline=None)
@given(amounts)
def test_magnitude_bucket_preserves_order(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(12,2)")
    keyed = sorted((r[0], r[1]) for r in df.select("v", magnitude_bucket(F.col("v"))).collect())
    buckets = [b for _, b in keyed]
    assert buckets == sorted(buckets)
