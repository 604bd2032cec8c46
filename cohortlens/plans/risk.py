"""Who is likely to have inpatient spending next year.

A logistic regression is fitted on the persons of one year who are also in the
next one's table. Persons with the same features are counted together, and the
regression weighs these combinations, so all persons count while its passes
over the data stay short. Without a penalty the mean predicted risk equals the
share that the model has learned from, which keeps it calibrated.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.ages import age_on
from cohortlens.functions.numeric import flag_true
from cohortlens.operators.cleaning import canonical
from cohortlens.schema import CONDITIONS

#: Ages at which a new band starts; each band has a feature of its own.
AGE_BANDS = (50, 60, 65, 70, 75, 80, 85, 90)


def _bit(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("int")


def _person_features(df: DataFrame, year: int) -> DataFrame:
    """One row per person with whole-number features; missing values count as
    no, except that a missing age is a feature."""
    inpatient, outpatient = F.max("inpatient_reimbursement"), F.max("outpatient_beneficiary_responsibility")
    persons = df.groupBy("bene_id").agg(
        *[_bit(F.bool_or(flag_true(c))).alias(c) for c in CONDITIONS],
        _bit(inpatient > 0).alias("inpatient"),
        _bit(inpatient > 10_000).alias("high_inpatient"),
        F.coalesce(F.length(F.floor(F.greatest(outpatient, F.lit(0))).cast("string")), F.lit(1)).alias("outpatient_digits"),
        _bit(F.max("hmo_coverage_months") > 0).alias("hmo"),
        _bit(F.max("part_a_coverage_months") < 12).alias("part_year"),
        _bit(F.bool_or(canonical("sex") == "female")).alias("female"),
        age_on(F.min("dob"), _dt.date(year, 1, 1)).alias("age"),
    )
    bands = [_bit(F.col("age") >= start).alias(f"from_{start}") for start in AGE_BANDS]
    several = F.least(sum((F.col(c) for c in CONDITIONS), F.lit(0)), F.lit(8)).alias("conditions")
    return persons.select("*", *bands, F.col("age").isNull().cast("int").alias("no_age"), several).drop("age")


def inpatient_risk_scores(learn_on: DataFrame, outcome: DataFrame, score: DataFrame, learn_year: int, score_year: int) -> DataFrame:
    """``bene_id, risk`` for every person of ``score``: the estimated probability
    of inpatient spending in the year after ``score_year``, learned from the
    persons of ``learn_on`` and what they had in ``outcome``, a year later.

    If no one or everyone in ``outcome`` has spending, all get that share; if
    no one can be learned from, all get 0.5.
    """
    spent = outcome.groupBy("bene_id").agg(F.max("inpatient_reimbursement").alias("amount")).where("amount is not null")
    known = _person_features(learn_on, learn_year).join(spent, "bene_id")
    persons = _person_features(score, score_year)
    features = [c for c in persons.columns if c != "bene_id"]
    counted = known.groupBy(*features, (F.col("amount") > 0).cast("double").alias("label")).agg(F.count("*").cast("double").alias("persons"))
    persons_known, with_spending = counted.agg(F.sum("persons"), F.sum(F.col("persons") * F.col("label"))).first()
    share = with_spending / persons_known if persons_known else 0.5
    if not persons_known or share in (0.0, 1.0):
        return persons.select("bene_id", F.lit(share).alias("risk"))
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    regression = LogisticRegression(weightCol="persons", regParam=0.0, maxIter=100)
    model = regression.fit(assembler.transform(counted))
    scored = model.transform(assembler.transform(persons))
    return scored.select("bene_id", vector_to_array("probability")[1].alias("risk"))
