"""Data-quality checks and clean-up for raw beneficiary loads.

Raw loads are not deduplicated, trimmed or validated: a person may come
twice (an identical re-send or a corrected version), category text carries
case and space variants, and a few lifespans are impossible. These jobs
surface those problems and merge re-sent rows, all as aggregations that
combine map-side before any shuffle, so a key repeated in a third of the
rows never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.cleaning import fold
from cohortlens.operators.unpivot import literal_rows, unpivot, wide_name
from cohortlens.schema import COLUMNS, GROUP_COLUMNS


def duplicate_beneficiary_rows(df: DataFrame) -> DataFrame:
    """``bene_id, rows, versions`` for ids on two or more rows; ``versions``
    counts distinct whole rows (NULL equal to NULL). The output is left
    unsorted: it grows with the number of re-sent ids."""
    whole = df.groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        whole.groupBy("bene_id")
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
        .select("bene_id", F.col("rows").cast("bigint"), F.col("versions").cast("bigint"))
    )


def invalid_lifespans(df: DataFrame) -> DataFrame:
    """``bene_id, dob, dod, reason`` for a missing birth date
    (``missing_dob``) or a death before birth (``death_before_birth``)."""
    reason = F.when(F.col("dob").isNull(), F.lit("missing_dob")).when(
        F.col("dod") < F.col("dob"), F.lit("death_before_birth")
    )
    return (
        df.where(F.col("dob").isNull() | (F.col("dod") < F.col("dob")))
        .select("bene_id", "dob", "dod", reason.alias("reason"))
    )


def category_value_counts(df: DataFrame, columns: Sequence[str] = GROUP_COLUMNS) -> DataFrame:
    """``column_name, value, rows`` for every stored value of each category
    column, compared exactly; NULL is its own value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("column_name", F.col("value").asc_nulls_last())
    )


def category_spelling_variants(df: DataFrame, columns: Sequence[str] = GROUP_COLUMNS) -> DataFrame:
    """``column_name, canonical, spellings, rows``: for each category column
    and canonical value (white space stripped, case-folded), how many stored spellings
    fold into it and how many rows they hold. NULL is its own value.

    One aggregation per stored (column, value) collapses the rows first;
    the fold to canonical values then runs over those few rows.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    stored = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    folded = stored.select("column_name", fold(F.col("column_name"), F.col("value")).alias("canonical"), "rows")
    return (
        folded.groupBy("column_name", "canonical")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("rows").cast("bigint").alias("rows"))
        .orderBy("column_name", F.col("canonical").asc_nulls_last())
    )


def _as_text(c: str) -> Column:
    return F.col(c).cast("string")


def beneficiary_column_profile(df: DataFrame) -> DataFrame:
    """``column_name, rows, nulls, distinct_values`` for all 23 columns.

    Condition flags have at most two values, so one small global aggregate
    counts their trues, falses and NULLs. The other columns' cells are
    compared as text: each becomes a (column, value) row, aggregated per
    value (combining on the map side before the shuffle) and then per
    column.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields}
    flags = [c for c in COLUMNS if isinstance(kinds[c], T.BooleanType)]
    others = [c for c in COLUMNS if c not in flags]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(c).alias("value")) for c in others])
    per_value = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").cast("bigint").alias("distinct_values"),
    )
    counts = df.groupBy().agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c)).alias(wide_name("true", c)) for c in flags],
        *[F.count_if(~F.col(c)).alias(wide_name("false", c)) for c in flags],
    )
    flag_profile = unpivot(
        counts,
        ["rows"],
        "column_name",
        flags,
        {
            "nulls": lambda c: F.col("rows") - F.col(wide_name("true", c)) - F.col(wide_name("false", c)),
            "distinct_values": lambda c: (F.col(wide_name("true", c)) > 0).cast("bigint")
            + (F.col(wide_name("false", c)) > 0).cast("bigint"),
        },
    ).select("column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"), "distinct_values")
    names = literal_rows(df.sparkSession, [(c, i) for i, c in enumerate(COLUMNS)], "column_name string, _pos int")
    return (
        names.join(profile.unionByName(flag_profile), "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
            F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def load_sequence(df: DataFrame, sequence: str | None = None) -> DataFrame:
    """Add ``load_seq``, which orders the rows of a load: by the column named
    ``sequence`` if there is one (NULL first), then by the file's time and path
    and the row's position in it. Works on a Parquet source read directly."""
    place = [
        F.col("_metadata.file_modification_time").alias("written"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ]
    given = [F.col(sequence).alias("given")] if sequence else []
    return df.withColumn("load_seq", F.struct(*given, *place))


def upsert_merge(
    current: DataFrame | None,
    incoming: DataFrame,
    key: str = "bene_id",
    sequence: str = "load_seq",
) -> DataFrame:
    """One row per ``key``: the last incoming version by ``sequence`` wins,
    else the current row is kept.

    Uses ``max_by`` in an aggregation, which combines partially on each map
    task, so a key re-sent many times costs one row per task in the shuffle.
    """
    cols = [c for c in incoming.columns if c != sequence]
    rank = F.struct(F.lit(1).alias("src"), F.col(sequence).alias("seq"))
    rows = incoming.select(*cols, rank.alias("_rank"))
    if current is not None:
        seq_type = incoming.schema[sequence].dataType
        base = F.struct(F.lit(0).alias("src"), F.lit(None).cast(seq_type).alias("seq"))
        rows = current.select(*cols, base.alias("_rank")).unionByName(rows)
    merged = rows.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("_rank")).alias("_row"))
    return merged.select("_row.*")
