"""Reports stay exact for very large counts, equal shares and clashing keys."""

from decimal import Decimal

from pyspark.sql import functions as F

from cohortlens.functions.labels import key_text
from cohortlens.plans.cohort_share import above_average_cohort_share
from cohortlens.plans.cost_deviation import deviation_from_sums
from tests.fixtures import golden


def test_groups_of_a_billion_rows(spark):
    n = 10**9
    rows = [("a", Decimal(3 * n), n), ("b", Decimal(5 * n), n)]
    sums = spark.createDataFrame(rows, "race string, total decimal(22,2), amounts long").withColumn("condition", F.lit("x"))
    found = {r["race"]: (r["avg_outpt"], r["deviation"]) for r in deviation_from_sums(sums).collect()}
    assert found == {"a": (3.0, -1.0), "b": (5.0, 1.0)}


def test_equal_shares_are_not_above_their_mean(spark):
    changes = {i: {"state": f"S{(i - 1) // 2}", "osteoporosis": i % 2 == 0, "inpatient_reimbursement": 9 if i % 2 else 1} for i in range(1, 9)}
    rows = golden(spark, changes, keep=set(changes))
    assert above_average_cohort_share(rows).collect() == []
    lower = rows.withColumn("inpatient_reimbursement", F.when(F.col("state") == "S0", 1).otherwise(F.col("inpatient_reimbursement")).cast("decimal(12,2)"))
    assert [r["state"] for r in above_average_cohort_share(lower).collect()] == ["S0"]


def test_a_missing_key_and_a_stored_none_stay_apart(spark):
    rows = spark.createDataFrame([(None,), ("None",), ("'None'",), ("white",)], "race string")
    keys = [r[0] for r in rows.select(key_text("race")).collect()]
    assert keys == ["None", "'None'", "''None''", "white"]
