"""Reading tables against the declared schema, and stream paths."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.schema import BENEFICIARY_SCHEMA
from cohortlens.sources.parquet import SchemaMismatch, check_schema, read_beneficiary, stream_beneficiary
from tests.fixtures import golden


def test_convertible_types_are_cast(spark, scratch):
    path = os.path.join(scratch, "wide-types")
    df = golden(spark).withColumn("part_a_coverage_months", F.col("part_a_coverage_months").cast("bigint"))
    df = df.withColumn("inpatient_reimbursement", F.col("inpatient_reimbursement").cast("double"))
    df.withColumn("extra", F.lit(1)).write.parquet(path)
    out = read_beneficiary(spark, path)
    assert out.schema == BENEFICIARY_SCHEMA or [f.dataType for f in out.schema] == [
        f.dataType for f in BENEFICIARY_SCHEMA
    ]
    assert out.columns == [f.name for f in BENEFICIARY_SCHEMA]
    assert out.count() == 9


def test_missing_or_unconvertible_columns_are_refused(spark):
    df = golden(spark)
    with pytest.raises(SchemaMismatch, match="missing column dod"):
        check_schema(df.drop("dod").schema)
    with pytest.raises(SchemaMismatch, match="diabetes"):
        check_schema(df.withColumn("diabetes", F.array("diabetes")).schema)


def test_a_single_file_with_glob_characters_streams(spark, scratch):
    folder = os.path.join(scratch, "src")
    golden(spark).coalesce(1).write.parquet(folder)
    part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    odd_name = os.path.join(scratch, "bene[2010]{x}.parquet")
    os.rename(os.path.join(folder, part), odd_name)
    stream = stream_beneficiary(spark, odd_name)
    query = stream.writeStream.format("memory").queryName("odd_name_rows").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.sql("SELECT COUNT(*) FROM odd_name_rows").first()[0] == 9


def test_jdbc_reader_refuses_no_partitions_before_connecting(spark):
    from cohortlens.sources.jdbc import read_beneficiary_jdbc

    # a made-up address: the check fails before any connection is tried
    with pytest.raises(ValueError, match="num_partitions"):
        read_beneficiary_jdbc(spark, "jdbc:example://nowhere/db", "bene_2010", "part_a_coverage_months", 0, 12, 0)
