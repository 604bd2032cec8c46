"""Load yearly beneficiary tables into one table partitioned by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.parquet import SchemaMismatch, conform


def load_years(spark: SparkSession, sources: dict[int, str], output_path: str) -> DataFrame:
    """Write every row of each yearly table, unchanged, under ``year=<year>``.

    Each source is checked against the declared schema first; a source that
    fails writes nothing and the job raises after the valid years are
    written. A rerun replaces the years it loads, also by no rows, and leaves
    other years in place.
    """
    frames, failures = [], []
    for year, path in sorted(sources.items()):
        try:
            rows = conform(spark.read.parquet(path))
        except SchemaMismatch as err:
            failures.append(f"{year}: {err}")
            continue
        if rows.select("bene_id").isEmpty():
            # a dynamic overwrite replaces only partitions that get rows
            rows.write.mode("overwrite").parquet(f"{output_path}/year={int(year)}")
        else:
            frames.append(rows.withColumn("year", F.lit(int(year))))
    if frames:
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year")
            .parquet(output_path)
        )
    if failures:
        raise SchemaMismatch("tables not loaded: " + "; ".join(failures))
    return spark.read.parquet(output_path)
