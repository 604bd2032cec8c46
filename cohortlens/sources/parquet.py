"""Batch and streaming reads of beneficiary Parquet tables.

A read conforms the table to ``BENEFICIARY_SCHEMA``: every declared column
must exist with a type that can be cast to the declared one, and no value may
change by the cast. Columns that have their declared type are taken as they
are, so Catalyst prunes unused ones and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.schema import BENEFICIARY_SCHEMA


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds an unconvertible type."""


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)
_DAYS = (T.DateType, T.TimestampType, T.TimestampNTZType)


def _castable(src: T.DataType, dst: T.DataType) -> bool:
    if src == dst or isinstance(src, T.NullType):
        return True
    if isinstance(src, T.StringType):
        return True
    if isinstance(dst, T.StringType):
        return isinstance(src, (*_NUMERIC, *_DAYS, T.BooleanType))
    if isinstance(dst, T.DateType):
        return isinstance(src, _DAYS)
    return isinstance(src, (*_NUMERIC, T.BooleanType))


def _by_name(schema: T.StructType) -> dict[str, list[T.StructField]]:
    """The fields under their lower-case names: databases differ in case."""
    found: dict[str, list[T.StructField]] = {}
    for field in schema.fields:
        found.setdefault(field.name.lower(), []).append(field)
    return found


def check_schema(schema: T.StructType, expected: T.StructType = BENEFICIARY_SCHEMA) -> None:
    """Raise ``SchemaMismatch`` unless ``schema`` has every expected column
    once, in any case, with a type that can be cast to the expected one."""
    have = _by_name(schema)
    problems = []
    for field in expected.fields:
        found = have.get(field.name.lower(), [])
        if not found:
            problems.append(f"missing column {field.name}")
        elif len(found) > 1:
            problems.append(f"column {field.name} occurs {len(found)} times")
        elif not _castable(found[0].dataType, field.dataType):
            problems.append(
                f"column {field.name} is {found[0].dataType.simpleString()}, "
                f"not convertible to {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


def _unchanged(found: T.StructField, want: T.StructField) -> Column:
    """The column in the wanted type. A value that the type can't hold exactly,
    such as 1.5 as a whole number, fails the job that reads it."""
    value = F.col(f"`{found.name}`")
    if found.dataType == want.dataType:
        return value.alias(want.name)
    cast = value.try_cast(want.dataType)
    same = cast.isNotNull()
    if not isinstance(want.dataType, T.StringType):
        compare = found.dataType
        if isinstance(compare, T.StringType):
            compare = T.TimestampNTZType() if isinstance(want.dataType, T.DateType) else T.DecimalType(38, 18)
        if not (isinstance(found.dataType, T.StringType) and isinstance(want.dataType, T.BooleanType)):
            same = cast.try_cast(compare) == value.try_cast(compare)
    message = f"column {want.name} holds a value that does not fit {want.dataType.simpleString()}"
    return F.when(value.isNull() | same, cast).otherwise(F.raise_error(F.lit(message))).alias(want.name)


def conform(
    df: DataFrame, expected: T.StructType = BENEFICIARY_SCHEMA, extra: Sequence[str] = ()
) -> DataFrame:
    """Check the schema and project the declared columns with declared types,
    followed by the columns named in ``extra`` as they are."""
    check_schema(df.schema, expected)
    have = _by_name(df.schema)
    return df.select(*[_unchanged(have[f.name.lower()][0], f) for f in expected.fields], *extra)


def read_beneficiary(spark: SparkSession, path: str) -> DataFrame:
    """Read one beneficiary table (a Parquet file or folder) against the schema."""
    return conform(spark.read.parquet(path))


def read_years(spark: SparkSession, paths: dict[int, str]) -> DataFrame:
    """Union yearly tables into one DataFrame with an int ``year`` column.

    Every per-year report groups by ``year`` on this union, so all years run
    in the same Spark jobs rather than one job per year.
    """
    if not paths:
        raise ValueError("no yearly tables given")
    frames = [
        read_beneficiary(spark, path).withColumn("year", F.lit(int(year)))
        for year, path in sorted(paths.items())
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# Characters with a meaning in Hadoop file globs, escaped with a backslash.
_GLOB_SPECIAL = set("\\*?[]{},^")


def _glob_escape(text: str) -> str:
    return "".join("\\" + c if c in _GLOB_SPECIAL else c for c in text)


def _stream_glob(path: str) -> str:
    """A glob matching exactly one file, because the file stream source
    watches folders or globs but not a bare file path: the escaped path with
    its file name as a one-choice ``{...}`` group."""
    if os.path.isfile(path) or (not os.path.exists(path) and path.endswith(".parquet")):
        head, tail = os.path.split(path)
        return os.path.join(_glob_escape(head), "{" + _glob_escape(tail) + "}")
    return path


def yearly_tables(folder: str, years: Sequence[int]) -> str:
    """A glob matching the tables of these years in ``folder``, to stream them together."""
    return os.path.join(_glob_escape(folder), "bene_{" + ",".join(str(int(y)) for y in years) + "}.{parquet}")


def count_present(spark: SparkSession, path: str) -> int:
    """The rows of the files that a stream would find at ``path`` now."""
    try:
        return spark.read.parquet(_stream_glob(path)).count()
    except AnalysisException:  # nothing has arrived yet
        return 0


def stream_beneficiary(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Beneficiary rows arriving as Parquet files in a folder (or one file).

    Each new file is read once per micro-batch; ``max_files_per_trigger``
    bounds how many files one batch takes. Files count however old they are,
    so backfills and copies that keep their times are read too.

    Files present at the start are checked against the schema as a batch read
    checks them; a file that arrives later gives NULLs for a column it lacks.
    """
    try:
        present = spark.read.parquet(_stream_glob(path)).schema
    except AnalysisException:
        present = None  # nothing has arrived yet
    if present is not None:
        check_schema(present)
    reader = spark.readStream.schema(BENEFICIARY_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_stream_glob(path))
