"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("bene_2008", "bene_2009", "bene_2010")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.date, dt.datetime, str, float)):
        return v
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v).__name__), v)) for v in row)


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False, label: str = "") -> None:
    act = [tuple(_norm(v) for v in r) for r in actual]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(act) == len(exp), f"{label}: {len(act)} rows, expected {len(exp)}"
    if not ordered:
        act = sorted(act, key=_key)
        exp = sorted(exp, key=_key)
    for i, (a, e) in enumerate(zip(act, exp)):
        assert len(a) == len(e), f"{label}: row width differs at {i}: {a} vs {e}"
        assert all(same_value(x, y) for x, y in zip(a, e)), f"{label}: row {i} differs:\n  got      {a}\n  expected {e}"


def to_pandas_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def frame(rows, cols) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=cols)
