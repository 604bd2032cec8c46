"""Streaming forms of the cohort reports.

Every report here has a mergeable partial aggregate (sums, counts, maxima or
a histogram, grouped by a few category values). Structured Streaming keeps
that aggregate as state in the checkpoint; after each micro-batch the
complete aggregate (a few hundred rows at most) is handed to
``foreachBatch``, which finalizes the report exactly as the batch job does
and publishes the result. The result therefore always covers
every row seen so far, whatever the batching. A stop and restart resumes
from the checkpoint's offsets and state; a replayed batch republishes the
same result, so no batch is lost or counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from cohortlens.plans import cohort_share, comorbidity, cost_deviation, median_age, profiles, top_group
from cohortlens.schema import BENEFICIARY_SCHEMA, DEFAULT_AS_OF, check_age_band, check_date, clean_condition
from cohortlens.session import session_with
from cohortlens.sources.parquet import stream_beneficiary


# Partitions of the streaming state (a few hundred rows per report).
STATE_PARTITIONS = 8


@dataclass(frozen=True)
class StreamReport:
    """A report as streaming state plus a finalize step."""

    state: Callable[[DataFrame], DataFrame]  # streaming rows -> aggregated state
    finalize: Callable[[DataFrame], DataFrame]  # complete state -> report rows
    order: tuple  # sort of the published rows


def run_stream_report(
    spark: SparkSession,
    report: StreamReport,
    source: str,
    result_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
    processing_time: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
):
    """Start the report over Parquet files arriving at ``source``.

    With ``until_caught_up`` the query processes everything available in as
    many batches as ``max_files_per_trigger`` allows, then stops and the
    published result is returned as a DataFrame (the report over no rows if
    nothing has arrived yet); otherwise the running query is returned.
    Results are published in two places by turns, each a single row with the
    batch's number and the report's few rows, so that a reader always finds the
    last whole result.

    The state is split over ``state_partitions`` partitions: it holds a few
    hundred rows whatever the input volume, so the session's shuffle
    partition count (sized for large shuffles) would only add state files.
    A restarted query keeps the count recorded in its checkpoint.
    """
    session = session_with(spark, {"spark.sql.shuffle.partitions": str(int(state_partitions))})
    state = report.state(stream_beneficiary(session, source, max_files_per_trigger))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        rows = report.finalize(batch)
        whole = rows.groupBy().agg(F.collect_list(F.struct(*rows.columns)).alias("rows"))
        place = f"{result_path}/place={epoch_id % 2}"
        whole.select(F.lit(epoch_id).alias("batch"), "rows").write.mode("overwrite").parquet(place)

    writer = (
        state.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    if until_caught_up:
        writer.trigger(availableNow=True).start().awaitTermination()
        try:
            return read_result(spark, report, result_path)
        except AnalysisException:
            # no batch has run yet: the report over no rows
            empty = report.state(spark.createDataFrame([], BENEFICIARY_SCHEMA))
            out = report.finalize(empty)
            return out.orderBy(*report.order) if report.order else out
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_result(spark: SparkSession, report: StreamReport, result_path: str) -> DataFrame:
    """The latest published result, in the report's order."""
    published = spark.read.option("ignoreMissingFiles", "true").parquet(result_path)
    out = published.orderBy(F.col("batch").desc()).limit(1).select(F.inline("rows"))
    return out.orderBy(*report.order) if report.order else out


def streaming_cost_deviation(condition: str = "diabetes") -> StreamReport:
    """Per-race outpatient cost deviation for one condition."""
    cond = clean_condition(condition)
    measure = cost_deviation.OUTPATIENT

    def state(rows: DataFrame) -> DataFrame:
        return (
            rows.where(F.col(cond))
            .groupBy("race")
            .agg(
                F.sum(measure).alias("total"),
                F.count(measure).alias("amounts"),
                F.count(F.lit(1)).alias("members"),
            )
        )

    def finalize(sums: DataFrame) -> DataFrame:
        out = cost_deviation.deviation_from_sums(sums.withColumn("condition", F.lit(cond)), "race")
        return out.select("race", "avg_outpt", "deviation")

    return StreamReport(
        state, finalize, (F.col("avg_outpt").desc_nulls_first(), F.col("race").asc_nulls_last())
    )


def streaming_state_share() -> StreamReport:
    """States above the average osteoporosis share of inpatient spending."""

    def finalize(wide: DataFrame) -> DataFrame:
        return cohort_share.above_average_from_sums(cohort_share.share_sums_long(wide))

    return StreamReport(
        lambda rows: cohort_share.share_sums_wide(rows),
        finalize,
        (F.col("proportion_osteo_inpt_reimb"), F.col("state")),
    )


def streaming_comorbidity_rates(lower: object = 60, upper: object = 70) -> StreamReport:
    """Heart-failure comorbidity percentages among the deceased in an age band."""
    lo, hi = check_age_band(lower, upper)

    def state(rows: DataFrame) -> DataFrame:
        band = comorbidity.deceased_with_age(rows)
        band = band.where((F.col("age") >= lo) & (F.col("age") < hi))
        return comorbidity.heart_failure_counts(band)

    return StreamReport(state, comorbidity.heart_failure_rates, ())


def streaming_condition_prevalence() -> StreamReport:
    """Running prevalence of each condition flag."""
    return StreamReport(profiles.prevalence_counts, profiles.prevalence_from_counts, (F.col("condition"),))


def streaming_cohort_median_age(condition: str = "depression", as_of=DEFAULT_AS_OF) -> StreamReport:
    """Lower median age of the flag's cohort below the running HMO threshold."""
    cond = clean_condition(condition)
    day = check_date(as_of)

    def finalize(hist: DataFrame) -> DataFrame:
        out = median_age.median_from_histogram(hist, cond)
        return out.select(F.col("median").cast("int"))

    return StreamReport(lambda rows: median_age.hmo_age_histogram(rows, [cond], day), finalize, ())


def streaming_top_group_max_reimbursement() -> StreamReport:
    """Largest primary-payer amount per Part A months for the running winner."""
    pairs = [top_group.DEFAULT_PAIR]

    def finalize(partial: DataFrame) -> DataFrame:
        out = top_group.max_for_winners(partial, pairs)
        return out.select(top_group.MONTHS, "max_primary_reimb")

    return StreamReport(
        lambda rows: top_group.sex_month_partial(rows, pairs),
        finalize,
        (F.col("max_primary_reimb").desc_nulls_first(), F.col(top_group.MONTHS).asc_nulls_last()),
    )


def result_paths(base: str) -> tuple[str, str]:
    """``(result, checkpoint)`` folders under one base folder."""
    return os.path.join(base, "published"), os.path.join(base, "checkpoint")
