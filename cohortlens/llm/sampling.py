"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def id_remainder(id_column: str, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``: a fixed split of rows."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % divisor


def sample_per_class(rows: DataFrame, class_column: str, id_column: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class at most, chosen by a hash of the
    id, so the same rows come again in every run. Classes are few; their sizes
    are counted over all rows first and sent to all tasks, so no row is moved."""
    shares = (
        rows.groupBy(class_column)
        .count()
        .select(
            F.col(class_column).alias("__class"),
            F.least(F.lit(_PARTS), F.ceil(F.lit(per_class * _PARTS) / F.col("count"))).alias("__share"),
        )
    )
    chosen = F.pmod(F.xxhash64(F.col(id_column)), F.lit(_PARTS)) < F.col("__share")
    return rows.join(F.broadcast(shares), F.col(class_column) == F.col("__class")).where(chosen).drop("__class", "__share")
