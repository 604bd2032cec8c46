"""Streaming reports equal the batch reports once every row has arrived,
whatever the batching, and survive a stop and restart."""

import os

import pytest

from cohortlens import jobs
from cohortlens.plans import cohort_share, comorbidity, cost_deviation, median_age, profiles, top_group
from cohortlens.sources.parquet import read_beneficiary
from cohortlens.streaming.reports import run_stream_report, streaming_condition_prevalence
from tests.conftest import sample
from tests.helpers import assert_same_rows

CASES = {
    "streaming_cost_deviation": lambda df: cost_deviation.cohort_cost_deviation(df, "diabetes"),
    "streaming_state_share": cohort_share.above_average_cohort_share,
    "streaming_comorbidity_rates": lambda df: comorbidity.comorbidity_rates(df, 60, 70),
    "streaming_condition_prevalence": profiles.condition_prevalence,
    "streaming_cohort_median_age": median_age.cohort_median_age,
    "streaming_top_group_max_reimbursement": top_group.top_group_max_reimbursement,
}


def split_table(spark, folder, target, parts, seed):
    """Write the table as ``parts`` files in shuffled row order."""
    df = read_beneficiary(spark, jobs.table_path(folder))
    paths = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=seed)):
        path = os.path.join(target, f"part-{i:03d}")
        piece.coalesce(1).write.parquet(path)
        paths.append(path)
    return df, paths


def land(paths, incoming, names):
    """Move finished Parquet files into the watched folder (atomic renames)."""
    for p in names:
        src = paths[p]
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.rename(os.path.join(src, f), os.path.join(incoming, f"{p:03d}-{f}"))


@pytest.fixture(scope="module")
def pieces(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("stream-src"))
    df, paths = split_table(spark, sample("sf0.01"), base, 5, seed=7)
    return df, paths


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_equals_batch_after_restart(spark, pieces, tmp_path, name):
    df, paths = pieces
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    staged = {i: str(tmp_path / f"stage{i}") for i in range(len(paths))}
    for i, p in enumerate(paths):
        # copy the piece so each test owns its files
        os.makedirs(staged[i])
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                with open(os.path.join(p, f), "rb") as src, open(os.path.join(staged[i], f), "wb") as dst:
                    dst.write(src.read())
    job = getattr(jobs, f"{name}_job")
    out = str(tmp_path / "out")
    land(staged, str(incoming), [0, 1])
    job(spark, "unused", source=str(incoming), output=out, max_files_per_trigger=1)
    land(staged, str(incoming), [2, 3, 4])
    result = job(spark, "unused", source=str(incoming), output=out, max_files_per_trigger=2)
    expected = CASES[name](df)
    assert result.columns == expected.columns
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in expected.collect()], ordered=True, label=name)


def test_running_stream_publishes_after_each_batch(spark, pieces, tmp_path):
    from cohortlens.streaming import run_stream_report, streaming_condition_prevalence
    from cohortlens.streaming.reports import read_result

    df, paths = pieces
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    staged = {}
    for i, p in enumerate(paths[:2]):
        staged[i] = str(tmp_path / f"stage{i}")
        os.makedirs(staged[i])
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                with open(os.path.join(p, f), "rb") as src, open(os.path.join(staged[i], f), "wb") as dst:
                    dst.write(src.read())
    sizes = [spark.read.parquet(staged[i]).count() for i in (0, 1)]
    report = streaming_condition_prevalence()
    result, checkpoint = str(tmp_path / "result"), str(tmp_path / "checkpoint")
    land(staged, str(incoming), [0])
    query = run_stream_report(spark, report, str(incoming), result, checkpoint, until_caught_up=False)
    try:
        query.processAllAvailable()
        first = {r["condition"]: r["rows"] for r in read_result(spark, report, result).collect()}
        land(staged, str(incoming), [1])
        query.processAllAvailable()
        second = {r["condition"]: r["rows"] for r in read_result(spark, report, result).collect()}
    finally:
        query.stop()
    assert set(first.values()) == {sizes[0]}
    assert set(second.values()) == {sizes[0] + sizes[1]}


def test_stream_with_no_files_yet_gives_the_empty_report(spark, tmp_path):
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    out = jobs.streaming_comorbidity_rates_job(spark, "unused", source=str(incoming), output=str(tmp_path / "out"))
    assert [tuple(r) for r in out.collect()] == [(None, None, None)]
    prevalence = jobs.streaming_condition_prevalence_job(
        spark, "unused", source=str(incoming), output=str(tmp_path / "out2")
    )
    assert {r["rows"] for r in prevalence.collect()} == {0}


def test_stream_start_leaves_the_session_settings(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    jobs.streaming_condition_prevalence_job(spark, "unused", source=str(incoming), output=str(tmp_path / "out"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_old_files_that_arrive_late_are_read(spark, pieces, tmp_path):
    df, _ = pieces
    incoming, day = tmp_path / "incoming", 86400
    incoming.mkdir()
    args = dict(result_path=str(tmp_path / "result"), checkpoint_path=str(tmp_path / "checkpoint"))
    for turn, age in enumerate((0, 30 * day)):
        df.coalesce(1).write.parquet(str(tmp_path / f"stage{turn}"))
        (file,) = (tmp_path / f"stage{turn}").glob("*.parquet")
        changed = file.stat().st_mtime - age
        os.utime(file, (changed, changed))
        file.rename(incoming / f"{turn}.parquet")
        result = run_stream_report(spark, streaming_condition_prevalence(), str(incoming), **args)
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in profiles.condition_prevalence(df.union(df)).collect()])
