"""The command-line runner writes a report's rows."""

import os

from cohortlens.__main__ import main
from cohortlens.plans.comorbidity import comorbidity_rates
from cohortlens.sources.parquet import read_beneficiary
from cohortlens.jobs import table_path
from tests.conftest import sample


def test_cli_writes_the_report(spark, scratch):
    out = os.path.join(scratch, "rates")
    folder = sample("sf0.001")
    assert main(["comorbidity_rates", folder, "--param", "lower=75", "--param", "upper=90", "--out", out]) == 0
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    want = [tuple(r) for r in comorbidity_rates(read_beneficiary(spark, table_path(folder)), 75, 90).collect()]
    assert got == want
