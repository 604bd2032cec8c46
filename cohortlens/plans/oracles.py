"""DuckDB SQL that states what a report returns, for testing the Spark plans.

Each ``<report>.sql`` file beside the plans is an independent, plainly written SQL form of
the report with its default parameters, over views named after the tables
(``bene_2008``, ``bene_2009``, ``bene_2010``). Where the Spark plan uses a
rewrite (one scan instead of joins, a histogram instead of a sort), the SQL
keeps the direct form so the test checks the rewrite.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.dirname(__file__)


def oracle_queries() -> dict[str, str]:
    """Report name -> SQL text, for every report that has one."""
    out = {}
    for name in sorted(os.listdir(_SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(_SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
