"""Typical combinations of conditions among persons.

The model is a mixture: each profile has a share of all persons and, for each
condition, the probability that one of its persons has it. Spark counts the
persons of each combination of flags; these are at most 4,096 rows at any
table size, which are all that fitting needs. It runs from many starting points
side by side, as a single one may end in a poorer solution.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.unpivot import literal_rows
from cohortlens.plans.persistence import person_year_flags
from cohortlens.schema import CONDITIONS

#: Starting points, and the gain in mean log-likelihood at which a fit ends.
STARTS, LEAST_GAIN, MOST_STEPS = 40, 1e-9, 5000


def _joint(has: np.ndarray, shares: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Logarithms of share x likelihood, by start, profile and combination."""
    safe = np.clip(chances, 1e-12, 1 - 1e-12)
    return np.log(np.maximum(shares, 1e-300))[..., None] + np.log(safe) @ has.T + np.log1p(-safe) @ (1 - has.T)


def fit_profiles(has: np.ndarray, persons: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The shares (k) and probabilities (k x conditions) that make the persons
    likeliest, by falling share. ``has`` has a row of zeros and ones for each
    combination, and ``persons`` its count."""
    weights = persons / persons.sum()
    random = np.random.default_rng(7)
    belongs = random.dirichlet(np.full(k, 0.3), (STARTS, len(has))).transpose(0, 2, 1)
    last = np.full(STARTS, -np.inf)
    for step in range(MOST_STEPS):
        mass = belongs * weights
        shares = mass.sum(2)
        chances = mass @ has / np.maximum(shares, 1e-300)[..., None]
        joint = _joint(has, shares, chances)
        top = joint.max(1, keepdims=True)
        parts = np.exp(joint - top)
        total = parts.sum(1, keepdims=True)
        belongs = parts / total
        fit = ((np.log(total) + top)[:, 0] * weights).sum(1)
        if step % 100 == 99:  # go on with the better half
            better = np.argsort(-fit)[: max(1, len(fit) // 2)]
            belongs, shares, chances, fit, last = belongs[better], shares[better], chances[better], fit[better], last[better]
        if (fit - last).max() < LEAST_GAIN:
            break
        last = fit
    best = fit.argmax()
    order = np.lexsort((*chances[best].T, -shares[best]))
    return shares[best][order], chances[best][order]


def condition_profiles(df: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Two tables: ``profile, condition, share, probability`` with the ``k``
    profiles numbered by falling share, and ``bene_id, profile`` with the likeliest
    profile of every person. A person has the conditions that are true on
    any of their rows. Without persons both tables are empty."""
    spark = df.sparkSession
    persons = person_year_flags(df.withColumn("year", F.lit(0))).select("bene_id", "flags")
    counted = persons.groupBy("flags").agg(F.count("*").alias("persons")).orderBy("flags").collect()
    if not counted:
        return spark.createDataFrame([], "profile int, condition string, share double, probability double"), persons.select(
            "bene_id", F.lit(None).cast("int").alias("profile")
        )
    flags = np.array([row["flags"] for row in counted])
    has = (flags[:, None] >> np.arange(len(CONDITIONS)) & 1).astype(float)
    shares, chances = fit_profiles(has, np.array([row["persons"] for row in counted], float), k)
    rows = [
        (i + 1, c, float(shares[i]), float(chances[i, j])) for i in range(k) for j, c in enumerate(CONDITIONS)
    ]
    likeliest = _joint(has, shares, chances).argmax(0) + 1
    profile_of = spark.createDataFrame(list(zip(flags.tolist(), likeliest.tolist())), "flags bigint, profile int")
    profiles = literal_rows(spark, rows, "profile int, condition string, share double, probability double")
    return profiles.orderBy("profile", "condition"), persons.join(F.broadcast(profile_of), "flags").select("bene_id", "profile")
