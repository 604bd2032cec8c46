"""Cohort reports kept up to date over beneficiary rows arriving as a stream."""

from cohortlens.streaming.first_flags import run_first_flags
from cohortlens.streaming.reports import (
    StreamReport,
    run_stream_report,
    streaming_cohort_median_age,
    streaming_comorbidity_rates,
    streaming_condition_prevalence,
    streaming_cost_deviation,
    streaming_state_share,
    streaming_top_group_max_reimbursement,
)

__all__ = [
    "StreamReport",
    "run_first_flags",
    "run_stream_report",
    "streaming_cohort_median_age",
    "streaming_comorbidity_rates",
    "streaming_condition_prevalence",
    "streaming_cost_deviation",
    "streaming_state_share",
    "streaming_top_group_max_reimbursement",
]
