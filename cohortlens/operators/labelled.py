"""Labelled JSON results: a title over a map of group key to value, or a
title over a record of fixed labels.

The JSON is built by Spark from the (small) result rows with ``to_json``; no
rows pass through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEEP_NULLS = {"ignoreNullFields": "false"}


def keyed_json(
    df: DataFrame,
    key: Column,
    titles: dict[str, Column],
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """``{title: {key: value, ...}, ...}`` per group of ``by`` (one row when empty).

    ``key`` must already be text. ``groups`` lists the ``by`` values that must
    each get a row even when they have no result rows (empty inner objects).
    """
    grouped = df.groupBy(*by) if by else df.groupBy()
    aggs = [
        F.map_from_entries(
            F.collect_list(F.struct(key.alias("k"), value.cast("double").alias("v")))
        ).alias(title)
        for title, value in titles.items()
    ]
    out = grouped.agg(*aggs)
    if by and groups is not None:
        out = groups.select(*by).join(out, list(by), "left")
    empty = F.create_map().cast("map<string,double>")
    maps = [F.coalesce(F.col(t), empty).alias(t) for t in titles]
    return out.select(*by, F.to_json(F.struct(*maps), _KEEP_NULLS).alias("result"))


def record_json(df: DataFrame, title: str, fields: dict[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """``{title: {label: value, ...}}`` for each row of ``df``."""
    inner = F.struct(*[value.alias(label) for label, value in fields.items()])
    return df.select(*by, F.to_json(F.struct(inner.alias(title)), _KEEP_NULLS).alias("result"))
