"""Each report with a SQL statement of what it returns must match DuckDB
running that SQL over the same tables, on a regular sample and on the odd
sample (NULLs, repeated rows and keys, spelling variants)."""

import pytest

from cohortlens import jobs
from cohortlens.plans.oracles import oracle_queries
from tests.conftest import sample
from tests.helpers import assert_same_rows, duckdb_rows

ORACLES = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_report_matches_sql(spark, name, folder):
    path = sample(folder)
    job = getattr(jobs, f"{name}_job")
    df = job(spark, path)
    cols, expected = duckdb_rows(path, ORACLES[name])
    assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, label=name)
