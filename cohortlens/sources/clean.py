"""Load yearly tables cleaned: uniform category text, repeats dropped, and rows
without a valid lifespan set apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cleaning import known_text
from cohortlens.schema import COLUMNS, GROUP_COLUMNS

CLEAN, REJECTED = "clean", "rejected"


def cleaned_rows(years: DataFrame) -> DataFrame:
    """The distinct rows of each year after cleaning, with ``reason``: why a row
    is rejected, or NULL. Text that is empty after cleaning becomes NULL."""
    cleaned = years.select(*[known_text(c).alias(c) if c in GROUP_COLUMNS else F.col(c) for c in COLUMNS], F.col("year").cast("int").alias("year"))
    reason = F.when(F.col("dob").isNull(), "missing_dob").when(F.col("dod") < F.col("dob"), "death_before_birth")
    return cleaned.distinct().withColumn("reason", reason)


def load_clean(years: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write both kinds of rows under ``output`` and return them: the clean rows
    (``rows=clean``), and the rejected ones with their ``reason``
    (``rows=rejected``). One write makes both, so they are replaced together
    and always come from the same run."""
    kind = F.when(F.col("reason").isNull(), CLEAN).otherwise(REJECTED)
    rows = cleaned_rows(years).withColumn("rows", kind)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("rows").parquet(output)
    written = years.sparkSession.read.schema(rows.schema).parquet(output)
    clean, rejected = (written.where(F.col("rows") == kind).drop("rows") for kind in (CLEAN, REJECTED))
    return clean.drop("reason"), rejected
