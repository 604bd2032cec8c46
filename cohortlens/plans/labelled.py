"""Labelled JSON forms of the five cohort reports.

Each report's rows become one JSON object: a title over a map of group key
to value, or a title over a record of fixed labels. A NULL group key is
written as the text ``None``; NULL values stay JSON null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.labels import key_text, labelled_key
from cohortlens.operators.labelled import keyed_json, record_json
from cohortlens.plans.comorbidity import HEART_FAILURE_LABELS

REPORTS = (
    "cohort_cost_deviation",
    "top_group_max_reimbursement",
    "comorbidity_rates",
    "above_average_cohort_share",
    "cohort_median_age",
)


def cost_deviation_json(rows: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None) -> DataFrame:
    return keyed_json(
        rows,
        key_text("race"),
        {"average_outpatient_bene_resp": F.col("avg_outpt"), "deviation": F.col("deviation")},
        by,
        groups,
    )


def top_group_json(rows: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None) -> DataFrame:
    return keyed_json(
        rows,
        labelled_key("Part A hmo mo - ", "part_a_coverage_months"),
        {"max_primary_payer_reimbursements_per_hmo_mo": F.col("max_primary_reimb")},
        by,
        groups,
    )


def comorbidity_json(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return record_json(
        rows, "percent_comorbidities", {label: F.col(name) for name, label in HEART_FAILURE_LABELS.items()}, by
    )


def cohort_share_json(rows: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None) -> DataFrame:
    return keyed_json(
        rows,
        key_text("state"),
        {"osteoporosis_inpatient_reimb_proportion": F.col("proportion_osteo_inpt_reimb")},
        by,
        groups,
    )


def median_age_json(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return record_json(rows, "median", {"age": F.col("median")}, by)


def as_dict(labelled: DataFrame) -> dict:
    """The labelled result of a report as a Python dict, e.g.
    ``{"median": {"age": 70}}``. ``labelled`` is one of the ``*_json``
    frames above (without ``by``): a single small row, the report's final
    output, so reading it on the driver moves only that row."""
    import json

    row = labelled.select("result").first()
    return json.loads(row["result"]) if row is not None else {}
