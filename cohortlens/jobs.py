"""Job entry points: one function per report, each taking a session and the
folder that holds the beneficiary tables (``bene_2008.parquet``,
``bene_2009.parquet``, ``bene_2010.parquet``), plus the report's parameters.

Parameters are checked before any table is read. Jobs that write (extracts,
bundles, loads, streams) take an output folder; without one they write to a
new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import (
    bundle,
    cohort_share,
    comorbidity,
    concentration,
    condition_profiles,
    condition_sets,
    cost_change,
    cost_deviation,
    drift,
    gap_intervals,
    history,
    labelled,
    matched_cost,
    median_age,
    persistence,
    profiles,
    progression,
    quality,
    release,
    risk,
    standardised,
    state_profile,
    survival,
    top_group,
)
from cohortlens.schema import (
    DEFAULT_AS_OF,
    GROUP_COLUMNS,
    MONEY_COLUMNS,
    check_age_band,
    check_choice,
    check_date,
    check_percent,
    check_positive_int,
    clean_condition,
)
from cohortlens.operators.cleaning import normalise_categories
from cohortlens.session import run_dir
from cohortlens.sources.clean import load_clean
from cohortlens.sources.parquet import conform, read_beneficiary, read_years, yearly_tables
from cohortlens.sources.yearly import load_years
from cohortlens import streaming as st

YEARS = (2008, 2009, 2010)
DEFAULT_TABLE = "bene_2010"


def table_path(folder: str, table: str = DEFAULT_TABLE) -> str:
    """Path of a table in the data folder: ``<folder>/<table>.parquet``."""
    return os.path.join(folder, f"{table}.parquet")


def _table(spark: SparkSession, folder: str, table: str = DEFAULT_TABLE) -> DataFrame:
    return read_beneficiary(spark, table_path(folder, table))


def _years(spark: SparkSession, folder: str) -> DataFrame:
    return read_years(spark, {y: table_path(folder, f"bene_{y}") for y in YEARS})


def _labelled(rows: DataFrame, as_json: Callable[[DataFrame], DataFrame], output: str | None) -> DataFrame:
    """The report's rows; with ``output``, its labelled JSON is written there too."""
    if output:
        as_json(rows).write.mode("overwrite").text(output)
    return rows


def _check_table(table: str) -> str:
    return check_choice(table, tuple(f"bene_{y}" for y in YEARS), "table")


# ---- the table itself ----------------------------------------------------------


def beneficiary_scan_job(spark: SparkSession, folder: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Every row of a yearly table, checked and cast to the declared schema."""
    return _table(spark, folder, _check_table(table))


# ---- the five cohort reports -------------------------------------------------
# Each returns its rows; given an ``output`` folder, it also writes its labelled
# JSON object there.


def cohort_cost_deviation_job(
    spark: SparkSession, folder: str, condition: str = "diabetes", output: str | None = None
) -> DataFrame:
    """Mean outpatient amount owed per race in a condition cohort, and its gap from the cohort mean."""
    cond = clean_condition(condition)
    rows = cost_deviation.cohort_cost_deviation(_table(spark, folder), cond)
    return _labelled(rows, labelled.cost_deviation_json, output)


def top_group_max_reimbursement_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Largest primary-payer amount per Part A month count for the sex with most arthritis-plus-diabetes rows."""
    return _labelled(top_group.top_group_max_reimbursement(_table(spark, folder)), labelled.top_group_json, output)


def comorbidity_rates_job(
    spark: SparkSession, folder: str, lower: object = 60, upper: object = 70, output: str | None = None
) -> DataFrame:
    """Heart-failure comorbidity percentages among the deceased aged lower <= age < upper."""
    lo, hi = check_age_band(lower, upper)
    return _labelled(comorbidity.comorbidity_rates(_table(spark, folder), lo, hi), labelled.comorbidity_json, output)


def above_average_cohort_share_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """States whose osteoporosis share of inpatient spending beats the mean state share."""
    return _labelled(cohort_share.above_average_cohort_share(_table(spark, folder)), labelled.cohort_share_json, output)


def cohort_median_age_job(
    spark: SparkSession, folder: str, as_of: _dt.date | str = DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """Exact lower median age of the depression cohort with below-average HMO cover."""
    day = check_date(as_of)
    return _labelled(median_age.cohort_median_age(_table(spark, folder), as_of=day), labelled.median_age_json, output)


# ---- variants of the cost deviation report -------------------------------------


def outpatient_resp_by_race_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded mean outpatient amount owed per race over the whole table."""
    return cost_deviation.outpatient_resp_by_race(_table(spark, folder))


def cost_deviation_all_conditions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The per-race cost deviation report for all twelve conditions."""
    return cost_deviation.cost_deviation_all_conditions(_table(spark, folder))


def cost_deviation_by_group_job(
    spark: SparkSession,
    folder: str,
    group: str = "state",
    measure: str = "inpatient_reimbursement",
    condition: str = "diabetes",
) -> DataFrame:
    """Cost deviation with the group column, amount column and condition chosen by the caller."""
    check_choice(group, GROUP_COLUMNS, "group column")
    check_choice(measure, MONEY_COLUMNS, "measure")
    cond = clean_condition(condition)
    return cost_deviation.cost_deviation_by_group(_table(spark, folder), group, measure, cond)


def yearly_cost_deviation_job(spark: SparkSession, folder: str, condition: str = "diabetes") -> DataFrame:
    """The per-race cost deviation report on each yearly table."""
    cond = clean_condition(condition)
    return cost_deviation.cohort_cost_deviation(_years(spark, folder), cond, by=["year"])


# ---- variants of the top group report ------------------------------------------


def comorbid_count_by_sex_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per sex value, all rows and rows with both arthritis and diabetes."""
    return top_group.comorbid_count_by_sex(_table(spark, folder))


def max_primary_reimb_by_sex_and_months_job(spark: SparkSession, folder: str) -> DataFrame:
    """Largest primary-payer amount per sex value and Part A month count."""
    return top_group.max_primary_reimb_by_sex_and_months(_table(spark, folder))


def top_group_members_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the sex value with most arthritis-plus-diabetes rows."""
    return top_group.top_group_members(_table(spark, folder))


def top_sex_by_comorbid_pair_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of conditions, the sex value with most rows having both."""
    return top_group.top_sex_by_comorbid_pair(_table(spark, folder))


def top_group_max_reimbursement_all_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """The top-group maximum primary-payer report for every pair of conditions."""
    return top_group.top_group_max_reimbursement_all_pairs(_table(spark, folder))


def yearly_top_group_max_reimbursement_job(spark: SparkSession, folder: str) -> DataFrame:
    """The top-group maximum primary-payer report on each yearly table, with its winner."""
    return top_group.yearly_top_group_max_reimbursement(_years(spark, folder))


def condition_persistence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-year persistence of each condition flag per person."""
    return persistence.condition_persistence(_years(spark, folder))


def cohort_cost_change_job(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each condition cohort's mean yearly amounts from one year to the next."""
    return cost_change.cohort_cost_change(_years(spark, folder), YEARS)


# ---- variants of the comorbidity report ----------------------------------------


def comorbidity_rates_by_decade_job(spark: SparkSession, folder: str) -> DataFrame:
    """Heart-failure comorbidity percentages among the deceased for every ten-year age band."""
    return comorbidity.comorbidity_rates_by_decade(_table(spark, folder))


def comorbidity_rates_by_anchor_job(
    spark: SparkSession, folder: str, anchor: str = "heart_failure", lower: object = 60, upper: object = 70
) -> DataFrame:
    """Among the deceased in an age band, the share with an anchor condition and each other one."""
    anchor = clean_condition(anchor)
    lo, hi = check_age_band(lower, upper)
    return comorbidity.comorbidity_rates_by_anchor(_table(spark, folder), anchor, lo, hi)


def deceased_comorbidity_pair_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Among all deceased rows, the share having each pair of conditions."""
    return comorbidity.deceased_comorbidity_pair_rates(_table(spark, folder))


def yearly_comorbidity_rates_job(spark: SparkSession, folder: str, lower: object = 60, upper: object = 70) -> DataFrame:
    """The heart-failure comorbidity percentages on each yearly table."""
    lo, hi = check_age_band(lower, upper)
    return comorbidity.yearly_comorbidity_rates(_years(spark, folder), YEARS, lo, hi)


# ---- variants of the spending share report -------------------------------------


def state_inpatient_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, osteoporosis and total inpatient spending and their ratio."""
    return cohort_share.state_inpatient_totals(_table(spark, folder))


def mean_state_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean over states of the osteoporosis share of inpatient spending."""
    return cohort_share.mean_state_share(_table(spark, folder))


def cohort_share_all_conditions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every condition's share of each state's inpatient spending, with its threshold."""
    return cohort_share.cohort_share_all_conditions(_table(spark, folder))


def cohort_share_by_group_job(
    spark: SparkSession,
    folder: str,
    condition: str = "osteoporosis",
    measure: str = "inpatient_reimbursement",
    group: str = "state",
) -> DataFrame:
    """The above-average share report with condition, amount column and group chosen by the caller."""
    cond = clean_condition(condition)
    check_choice(measure, MONEY_COLUMNS, "measure")
    check_choice(group, GROUP_COLUMNS, "group column")
    return cohort_share.cohort_share_by_group(_table(spark, folder), cond, measure, group)


def yearly_cohort_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """The above-average osteoporosis share report on each yearly table."""
    return cohort_share.yearly_cohort_share(_years(spark, folder))


# ---- median ages and quantiles ---------------------------------------------------


def median_age_by_state_job(
    spark: SparkSession, folder: str, as_of: _dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Exact lower median age per state value."""
    day = check_date(as_of)
    return median_age.median_age_by_state(_table(spark, folder), as_of=day)


def median_age_by_condition_job(
    spark: SparkSession, folder: str, as_of: _dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Exact lower median age of each condition cohort with below-average HMO cover."""
    day = check_date(as_of)
    return median_age.median_age_by_condition(_table(spark, folder), as_of=day)


def age_tiles_job(
    spark: SparkSession, folder: str, k: int = 4, as_of: _dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Summaries of k equal-count tiles of age."""
    k = check_positive_int(k, "k")
    day = check_date(as_of)
    return median_age.age_tiles(_table(spark, folder), k, day)


def yearly_median_age_job(spark: SparkSession, folder: str) -> DataFrame:
    """The lower median age report on each yearly table, as of January 1 of its year."""
    return median_age.yearly_median_age(_years(spark, folder), YEARS)


def median_inpatient_by_condition_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower median of inpatient spending in each condition cohort."""
    return median_age.median_inpatient_by_condition(_table(spark, folder))


def hmo_below_average_share_by_condition_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per condition, how much of the cohort has HMO cover below the table average."""
    return median_age.hmo_below_average_share_by_condition(_table(spark, folder))


def approx_cohort_median_age_job(
    spark: SparkSession, folder: str, as_of: _dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Approximate median age of the depression cohort with below-average HMO cover."""
    day = check_date(as_of)
    return median_age.approx_cohort_median_age(_table(spark, folder), as_of=day)


def approx_median_age_by_condition_job(
    spark: SparkSession, folder: str, as_of: _dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Approximate median age of each condition cohort with below-average HMO cover."""
    day = check_date(as_of)
    return median_age.approx_median_age_by_condition(_table(spark, folder), as_of=day)


def approx_age_quantiles_by_state_job(
    spark: SparkSession, folder: str, as_of: _dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Approximate age quartiles per state value."""
    day = check_date(as_of)
    return median_age.approx_age_quantiles_by_state(_table(spark, folder), as_of=day)


# ---- prevalence and profiles -----------------------------------------------------


def state_spending_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: rows, persons, deaths, and the exact mean and lower median of each yearly amount."""
    return state_profile.state_spending_profile(_table(spark, folder))


def condition_prevalence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all rows carrying each condition flag."""
    return profiles.condition_prevalence(_table(spark, folder))


def yearly_condition_prevalence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows carrying each condition in each yearly table."""
    return profiles.yearly_condition_prevalence(_years(spark, folder), YEARS)


def condition_prevalence_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows carrying each condition, per state value."""
    return profiles.condition_prevalence_by_state(_table(spark, folder))


def cohort_cost_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Size, deaths and mean yearly amounts of each condition cohort."""
    return profiles.cohort_cost_profile(_table(spark, folder))


def multimorbidity_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, deaths and mean inpatient spending by number of true condition flags."""
    return profiles.multimorbidity_distribution(_table(spark, folder))


def death_rate_by_age_band_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows with a recorded death per ten-year band of age at 2010-01-01."""
    return profiles.death_rate_by_age_band(_table(spark, folder))


def beneficiary_ages_job(spark: SparkSession, folder: str, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Age at death and age at an as-of date for every row."""
    day = check_date(as_of)
    return profiles.beneficiary_ages(_table(spark, folder), day)


# ---- data quality ----------------------------------------------------------------


def duplicate_beneficiary_rows_job(spark: SparkSession, folder: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Ids on two or more rows of a yearly table, with their number of distinct versions."""
    return quality.duplicate_beneficiary_rows(_table(spark, folder, _check_table(table)))


def invalid_lifespans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose birth date is missing or whose death precedes birth."""
    return quality.invalid_lifespans(_table(spark, folder))


def category_value_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per stored value of sex, race and state, spelling variants and NULL included."""
    return quality.category_value_counts(_table(spark, folder))


def category_spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many stored spellings fold into each canonical sex, race and state value."""
    return quality.category_spelling_variants(_table(spark, folder))


def beneficiary_column_profile_job(spark: SparkSession, folder: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Rows, NULLs and distinct values of every column of a yearly table."""
    return quality.beneficiary_column_profile(_table(spark, folder, _check_table(table)))


def beneficiary_upsert_merge_job(
    spark: SparkSession,
    folder: str,
    current: str | None = None,
    output: str | None = None,
    sequence: str | None = None,
) -> DataFrame:
    """Merge the 2010 load into one row per beneficiary id, the last version of
    a re-sent person winning: the one with the largest value in the column
    named ``sequence``, or without one the last loaded.

    ``current`` optionally names an existing merged Parquet table the load is
    applied on top of. The result is written as Parquet to ``output``. That may
    be ``current`` itself: the merged rows are then first written to the shared
    folder, where they stay, so a failed overwrite loses nothing."""
    load = spark.read.parquet(table_path(folder))
    if sequence is not None:
        check_choice(sequence, tuple(load.columns), "sequence column")
    incoming = conform(quality.load_sequence(load, sequence), extra=["load_seq"])
    base = read_beneficiary(spark, current) if current else None
    merged = quality.upsert_merge(base, incoming)
    staged = run_dir(spark, "beneficiary_upsert_merge")
    if current and output and os.path.normpath(current) == os.path.normpath(output):
        return _write(_write(merged, staged), output)
    return _write(merged, output or staged)


# ---- persons over the years, and beside comparable persons -----------------------


def cost_gap_intervals_job(spark: SparkSession, folder: str, condition: str = "diabetes") -> DataFrame:
    """A 95 % interval around each race's gap from the cohort's mean outpatient cost."""
    cond = clean_condition(condition)
    return gap_intervals.cost_gap_intervals(_table(spark, folder), cond)


def survival_by_condition_job(spark: SparkSession, folder: str) -> DataFrame:
    """Month-by-month survival from 2008 to 2010 of the persons with each condition, and of everyone."""
    return survival.survival_by_condition(_years(spark, folder), YEARS)


def inpatient_risk_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of inpatient spending next year for every person of 2009, learned from 2008."""
    before, after = _table(spark, folder, "bene_2008"), _table(spark, folder, "bene_2009")
    return risk.inpatient_risk_scores(before, after, after, 2008, 2009)


def beneficiary_history_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write one record per person over all yearly tables."""
    records = history.beneficiary_history(_years(spark, folder), YEARS)
    return _write(records, output or run_dir(spark, "beneficiary_history"))


def matched_condition_cost_job(spark: SparkSession, folder: str) -> DataFrame:
    """What persons with each condition cost beside comparable persons without it."""
    return matched_cost.matched_condition_cost(_table(spark, folder))


def condition_progression_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each ordered pair of conditions, how much likelier the second newly follows the first."""
    return progression.condition_progression(_years(spark, folder))


def spending_concentration_job(
    spark: SparkSession, folder: str, table: str = DEFAULT_TABLE, percents: tuple[int, ...] = (1, 5, 10, 20, 50)
) -> DataFrame:
    """The share of a year's spending that falls on the costliest few percent of persons."""
    asked = [check_positive_int(p, "percentage") for p in percents]
    if max(asked, default=1) > 100:
        raise ValueError(f"percentages must be at most 100, got {max(asked)}")
    return concentration.spending_concentration(_table(spark, folder, _check_table(table)), sorted(set(asked)))


def frequent_condition_sets_job(spark: SparkSession, folder: str, min_percent: object = 1) -> DataFrame:
    """Every set of conditions that at least ``min_percent`` percent of persons have together."""
    least = check_percent(min_percent)
    return condition_sets.frequent_condition_sets(_table(spark, folder), least)


def standardised_death_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Death rates per state, crude and adjusted to the whole table's ages and sexes."""
    return standardised.standardised_death_rates(_table(spark, folder))


def condition_profiles_job(spark: SparkSession, folder: str, k: int = 3, output: str | None = None) -> DataFrame:
    """The ``k`` typical combinations of conditions. Writes every person with their likeliest profile."""
    profiles_found, persons = condition_profiles.condition_profiles(_table(spark, folder), check_positive_int(k, "k"))
    _write(persons, output or run_dir(spark, "condition_profiles"))
    return profiles_found


def yearly_column_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each column of a yearly table is distributed unlike the year before."""
    return drift.yearly_column_drift(_years(spark, folder), YEARS)


# ---- extracts, loads and bundles -------------------------------------------------


def _write(df: DataFrame, output: str) -> DataFrame:
    df.write.mode("overwrite").parquet(output)
    return df.sparkSession.read.parquet(output)


def condition_cohort_extract_job(
    spark: SparkSession, folder: str, condition: str = "osteoporosis", output: str | None = None
) -> DataFrame:
    """Write every row of one condition cohort, all columns, as Parquet."""
    cond = clean_condition(condition)
    df = _table(spark, folder)
    return _write(df.where(df[cond]), output or run_dir(spark, "condition_cohort_extract"))


def comorbid_cohort_extract_job(
    spark: SparkSession,
    folder: str,
    first: str = "rheumatoid_osteo_arthritis",
    second: str = "diabetes",
    output: str | None = None,
) -> DataFrame:
    """Write every row having both conditions, all columns, as Parquet."""
    a, b = clean_condition(first), clean_condition(second)
    df = _table(spark, folder)
    return _write(df.where(df[a] & df[b]), output or run_dir(spark, "comorbid_cohort_extract"))


def deceased_age_band_extract_job(
    spark: SparkSession, folder: str, lower: object = 60, upper: object = 70, output: str | None = None
) -> DataFrame:
    """Write the deceased rows of an age band at death, with ``age``, as Parquet."""
    lo, hi = check_age_band(lower, upper)
    rows = comorbidity.deceased_age_band_extract(_table(spark, folder), lo, hi)
    return _write(rows, output or run_dir(spark, "deceased_age_band_extract"))


def below_average_hmo_cohort_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with HMO months below the rounded table mean, with that threshold."""
    return median_age.below_average_hmo_cohort(_table(spark, folder))


def beneficiary_year_load_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the three yearly tables into one Parquet table partitioned by year."""
    out = output or run_dir(spark, "beneficiary_year_load")
    return load_years(spark, {y: table_path(folder, f"bene_{y}") for y in YEARS}, out)


def beneficiary_clean_load_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the cleaned rows of all years, and apart from them the rows without a
    valid lifespan. Returns the clean rows."""
    return load_clean(_years(spark, folder), output or run_dir(spark, "beneficiary_clean_load"))[0]


def beneficiary_release_job(
    spark: SparkSession, folder: str, table: str = DEFAULT_TABLE, k: int = 11, output: str | None = None
) -> DataFrame:
    """Write a copy of a yearly table in which at least ``k`` persons share each sex, race, state and age band."""
    least = check_positive_int(k, "k")
    rows = release.beneficiary_release(_table(spark, folder, _check_table(table)), least)
    return _write(rows, output or run_dir(spark, "beneficiary_release"))


def report_bundle_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    condition: str = "diabetes",
    lower: object = 60,
    upper: object = 70,
    as_of: _dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the five labelled reports, one JSON file per report."""
    cond = clean_condition(condition)
    lo, hi = check_age_band(lower, upper)
    day = check_date(as_of)
    out = output or run_dir(spark, "report_bundle")
    bundle.write_bundle(bundle.report_rows(_table(spark, folder), cond, lo, hi, day), out)
    return bundle.read_bundle(spark, out).select("report", "result")


def normalised_report_bundle_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    condition: str = "diabetes",
    lower: object = 60,
    upper: object = 70,
    as_of: _dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """The five labelled reports over canonical category text (white space
    stripped, case folded), one JSON file per report; compared with
    ``report_bundle`` it shows how much spelling variants move each result."""
    cond = clean_condition(condition)
    lo, hi = check_age_band(lower, upper)
    day = check_date(as_of)
    out = output or run_dir(spark, "normalised_report_bundle")
    rows = bundle.report_rows(normalise_categories(_table(spark, folder)), cond, lo, hi, day)
    bundle.write_bundle(rows, out)
    return bundle.read_bundle(spark, out).select("report", "result")


def yearly_report_bundle_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    condition: str = "diabetes",
    lower: object = 60,
    upper: object = 70,
) -> DataFrame:
    """Write the five labelled reports per year, one JSON file per year and report."""
    cond = clean_condition(condition)
    lo, hi = check_age_band(lower, upper)
    out = output or run_dir(spark, "yearly_report_bundle")
    rows = bundle.yearly_report_rows(_years(spark, folder), YEARS, cond, lo, hi)
    bundle.write_bundle(rows, out, ("year", "report"))
    return bundle.read_bundle(spark, out).select("year", "report", "result")


# ---- streaming ---------------------------------------------------------------------
# ``source`` is a folder (or one file) of Parquet files; without it the table
# in ``folder`` is read as a stream. ``output`` holds the published result and
# the checkpoint; rerunning with the same ``output`` resumes where it stopped.


def _stream(
    spark: SparkSession,
    report: st.StreamReport,
    name: str,
    source: str,
    output: str | None,
    max_files_per_trigger: int | None,
) -> DataFrame:
    base = output or run_dir(spark, name)
    result, checkpoint = st.reports.result_paths(base)
    return st.run_stream_report(spark, report, source, result, checkpoint, max_files_per_trigger)


def streaming_cost_deviation_job(
    spark: SparkSession,
    folder: str,
    condition: str = "diabetes",
    source: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the per-race cost deviation report up to date over files arriving at ``source``."""
    report = st.streaming_cost_deviation(condition)
    return _stream(
        spark, report, "streaming_cost_deviation", source or table_path(folder), output, max_files_per_trigger
    )


def streaming_state_share_job(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the above-average state share report up to date over files arriving at ``source``."""
    report = st.streaming_state_share()
    return _stream(spark, report, "streaming_state_share", source or table_path(folder), output, max_files_per_trigger)


def streaming_comorbidity_rates_job(
    spark: SparkSession,
    folder: str,
    lower: object = 60,
    upper: object = 70,
    source: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the heart-failure comorbidity percentages up to date over files arriving at ``source``."""
    report = st.streaming_comorbidity_rates(lower, upper)
    return _stream(
        spark, report, "streaming_comorbidity_rates", source or table_path(folder), output, max_files_per_trigger
    )


def streaming_condition_prevalence_job(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep condition prevalence up to date over files arriving at ``source``."""
    report = st.streaming_condition_prevalence()
    return _stream(
        spark, report, "streaming_condition_prevalence", source or table_path(folder), output, max_files_per_trigger
    )


def streaming_cohort_median_age_job(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the lower median age report up to date over files arriving at ``source``."""
    report = st.streaming_cohort_median_age()
    return _stream(
        spark, report, "streaming_cohort_median_age", source or table_path(folder), output, max_files_per_trigger
    )


def streaming_top_group_max_reimbursement_job(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the top-group maximum primary-payer report up to date over files arriving at ``source``."""
    report = st.streaming_top_group_max_reimbursement()
    return _stream(
        spark,
        report,
        "streaming_top_group_max_reimbursement",
        source or table_path(folder),
        output,
        max_files_per_trigger,
    )


def streaming_first_flags_job(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each person and condition once, when first flagged, over yearly files arriving at ``source``."""
    result, checkpoint = st.reports.result_paths(output or run_dir(spark, "streaming_first_flags"))
    return st.run_first_flags(spark, source or yearly_tables(folder, YEARS), result, checkpoint, max_files_per_trigger)
