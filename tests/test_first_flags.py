"""First flags as yearly files arrive: each person and condition once, over any batching."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from cohortlens import jobs
from cohortlens.schema import CONDITIONS
from cohortlens.streaming.first_flags import state_partitions
from cohortlens.streaming.reports import result_paths
from tests.conftest import sample
from tests.fixtures import golden


def expected(spark, folder):
    """The earliest year with a true flag, from the whole tables."""
    first = {}
    for year in jobs.YEARS:
        for row in spark.read.parquet(jobs.table_path(folder, f"bene_{year}")).select("bene_id", *CONDITIONS).collect():
            for condition in CONDITIONS:
                if row[condition]:
                    first.setdefault((row["bene_id"], condition), year)
    return first


def as_dict(rows):
    rows = rows.collect()
    found = {(r["bene_id"], r["condition"]): r["year"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_all_tables_in_one_batch(spark):
    for folder in (sample("sf0.001"), sample("odd")):
        assert as_dict(jobs.streaming_first_flags_job(spark, folder)) == expected(spark, folder)


def test_files_in_turn_with_a_restart_after_each_year(spark, tmp_path):
    incoming, out = tmp_path / "incoming", str(tmp_path / "out")
    incoming.mkdir()
    assert as_dict(jobs.streaming_first_flags_job(spark, "unused", f"{incoming}", out)) == {}
    whole, before = expected(spark, sample("sf0.001")), {}
    for year in jobs.YEARS:
        staged = str(tmp_path / f"staged{year}")
        spark.read.parquet(jobs.table_path(sample("sf0.001"), f"bene_{year}")).repartition(3).write.parquet(staged)
        for i, name in enumerate(sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))):
            os.rename(f"{staged}/{name}", incoming / f"bene_{year}-{i}.parquet")
        found = as_dict(jobs.streaming_first_flags_job(spark, "unused", f"{incoming}", out, max_files_per_trigger=1))
        assert found == {key: first for key, first in whole.items() if first <= year}
        assert before.items() <= found.items()
        before = found


def test_more_rows_are_dealt_to_more_tasks(spark, tmp_path):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.range(10 * usual + 1).write.parquet(f"{tmp_path}/bene_2008.parquet")
    assert state_partitions(spark, f"{tmp_path}/bene_2008.parquet", rows_each=5) == 2 * usual + 1
    assert state_partitions(spark, f"{tmp_path}/bene_2008.parquet") == usual
    assert state_partitions(spark, f"{tmp_path}/none") == usual


def test_one_state_entry_per_person(spark, scratch):
    # the rows are made up: 1 has three conditions over two years and comes twice, 2 has none, 3 only unknown ones
    flags = {1: {"diabetes": True, "cancer": True}, 2: {}, 3: dict.fromkeys(CONDITIONS)}
    none = dict.fromkeys(CONDITIONS, False)
    first = golden(spark, {k: none | v for k, v in flags.items()}, {1, 2, 3})
    later = golden(spark, {1: none | {"cancer": True, "depression": True}}, {1})
    first.union(first).coalesce(1).write.parquet(f"{scratch}/bene_2008.parquet")
    later.coalesce(1).write.parquet(f"{scratch}/bene_2009.parquet")
    out = f"{scratch}/out"
    person = first.orderBy("bene_id").first()["bene_id"]
    found = as_dict(jobs.streaming_first_flags_job(spark, scratch, output=out))
    assert found == {(person, "diabetes"): 2008, (person, "cancer"): 2008, (person, "depression"): 2009}
    _, checkpoint = result_paths(out)
    assert spark.read.format("statestore").load(checkpoint).count() == 1


def test_a_file_without_a_year_fails_also_without_flags(spark, scratch):
    golden(spark, {1: dict.fromkeys(CONDITIONS, False)}, {1}).coalesce(1).write.parquet(f"{scratch}/unnamed")
    with pytest.raises(StreamingQueryException, match="no year in the name"):
        jobs.streaming_first_flags_job(spark, "unused", f"{scratch}/unnamed")
