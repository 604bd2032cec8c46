"""Parallel read of a beneficiary table from a relational database.

The read is split into ``num_partitions`` ranges of a numeric, date or
timestamp column chosen by the caller. Spark's JDBC source puts rows whose
column is NULL or below ``lower`` into the first range and rows at or above
``upper`` into the last, and each range is half-open, so every row is read
exactly once whatever the bounds. Credentials are passed through to the
connection only; nothing here stores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.parquet import conform


def read_beneficiary_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int | str,
    upper: int | str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries on ``column``."""
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", int(num_partitions))
        .option("fetchsize", int(fetch_size))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return conform(reader.load())


def land_jdbc_table(
    spark: SparkSession,
    output_path: str,
    url: str,
    table: str,
    column: str,
    lower: int | str,
    upper: int | str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read the table in parallel and write it as Parquet at ``output_path``."""
    df = read_beneficiary_jdbc(spark, url, table, column, lower, upper, num_partitions, properties)
    df.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)
