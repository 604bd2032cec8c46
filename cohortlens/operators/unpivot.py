"""Per-condition metrics without one scan per condition.

Reports that need only counters aggregate every condition's metrics side by
side and unpivot the small result (``unpivot``). Reports over amounts, or over
all 66 pairs, first combine rows with the same keys and the same true flags
(``combine_by_flags``), then turn the combined rows into one row per true flag
or pair (``explode_conditions``, ``explode_pairs``). Medians and sketches need
each row's own value, so there the rows themselves are exploded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wide_name(metric: str, key: str | tuple[str, ...]) -> str:
    """Column name holding ``metric`` for one condition (or pair)."""
    if isinstance(key, tuple):
        key = "__".join(key)
    return f"{metric}__{key}"


def unpivot(
    df: DataFrame,
    keep: Sequence[str],
    labels: str | Sequence[str],
    keys: Sequence[str | tuple[str, ...]],
    metrics: dict[str, Callable[[str | tuple[str, ...]], Column]],
) -> DataFrame:
    """One output row per input row and key.

    ``labels`` names the column(s) that receive each key; ``metrics`` maps an
    output column to a function building its value for a key, usually
    ``lambda k: F.col(wide_name("cases", k))``.
    """
    label_names = [labels] if isinstance(labels, str) else list(labels)
    entries = []
    for key in keys:
        parts = key if isinstance(key, tuple) else (key,)
        entries.append(
            F.struct(
                *[F.lit(p).alias(name) for name, p in zip(label_names, parts)],
                *[build(key).alias(metric) for metric, build in metrics.items()],
            )
        )
    return df.select(*keep, F.inline(F.array(*entries)))


def combine_by_flags(
    df: DataFrame, keys: Sequence[str], conditions: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate per ``keys`` and combination of true flags (NULL counts as
    false): the keys, one boolean column per condition, and the aggregates.

    The flags travel as the bits of one integer, so rows combine on the map
    side into at most a few thousand rows per key, whatever the table's size.
    """
    flags = sum(
        (F.when(F.col(c), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(conditions)), F.lit(0)
    )
    combined = df.groupBy(*keys, flags.alias("_flags")).agg(*aggregates)
    unpacked = [(F.col("_flags").bitwiseAND(F.lit(1 << i)) != 0).alias(c) for i, c in enumerate(conditions)]
    values = [c for c in combined.columns if c not in keys and c != "_flags"]
    return combined.select(*keys, *unpacked, *values)


def sums_of(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Sums of partial sums and counts, each in its column's own type."""
    return [F.sum(c).cast(df.schema[c].dataType).alias(c) for c in columns]


# Condition tag of the entry that stands for the row itself (never a flag name).
ALL_ROWS = ""


def _tags(conditions: Sequence[str], with_all_rows: bool) -> list[Column]:
    tags = [F.when(F.coalesce(F.col(c), F.lit(False)), F.lit(c)) for c in conditions]
    return ([F.lit(ALL_ROWS)] if with_all_rows else []) + tags


def explode_conditions(
    df: DataFrame,
    keep: Sequence[str | Column],
    conditions: Sequence[str],
    with_all_rows: bool = False,
    alias: str = "condition",
) -> DataFrame:
    """One row per true flag of each row (NULL counts as false), tagged with
    the flag name in ``alias``.

    A per-condition aggregation over these rows costs a few small updates per
    input row (most rows carry two or three flags) instead of one conditional
    aggregate per condition, and the generator stays in generated code. With
    ``with_all_rows`` each row also comes once tagged ``ALL_ROWS``, so totals
    over all rows come out of the same aggregation.
    """
    tagged = df.select(*keep, F.explode(F.array(*_tags(conditions, with_all_rows))).alias(alias))
    return tagged.where(F.col(alias).isNotNull())


def explode_pairs(
    df: DataFrame, keep: Sequence[str | Column], conditions: Sequence[str], with_all_rows: bool = False
) -> DataFrame:
    """One row per pair of true flags of each row, as ``condition_a <
    condition_b``; a row emits only the pairs of its own flags. With
    ``with_all_rows`` each row also comes once with both names ``ALL_ROWS``."""
    names = sorted(conditions)
    flags = F.array(*_tags(names, False))
    firsts = df.select(
        *keep, F.explode(F.array(*_tags(names, with_all_rows))).alias("condition_a"), flags.alias("_flags")
    ).where(F.col("condition_a").isNotNull())
    is_all = F.col("condition_a") == F.lit(ALL_ROWS)
    kept = [c for c in firsts.columns if c not in ("condition_a", "_flags")]
    seconds = firsts.select(
        *kept,
        "condition_a",
        F.explode(F.when(is_all, F.array(F.lit(ALL_ROWS))).otherwise(F.col("_flags"))).alias("condition_b"),
    )
    return seconds.where(F.col("condition_b").isNotNull() & (is_all | (F.col("condition_b") > F.col("condition_a"))))


def spread_all_rows_to_pairs(df: DataFrame, conditions: Sequence[str], count: str) -> DataFrame:
    """On rows aggregated by (``condition_a``, ``condition_b``): keep pair
    rows, and turn each ``ALL_ROWS`` entry into one row per pair with
    ``count`` zero, so every group competes for every pair. Other columns
    are carried along."""
    names = F.array(*[F.lit(c) for c in sorted(conditions)])
    is_all = F.col("condition_a") == F.lit(ALL_ROWS)
    others = [c for c in df.columns if c not in ("condition_a", "condition_b", count)]
    firsts = df.select(
        *others,
        F.explode(F.when(is_all, names).otherwise(F.array(F.col("condition_a")))).alias("_a"),
        F.col("condition_b"),
        F.when(is_all, F.lit(0)).otherwise(F.col(count)).alias(count),
        is_all.alias("_all"),
    )
    seconds = firsts.select(
        *others,
        F.col("_a").alias("condition_a"),
        F.explode(F.when(F.col("_all"), names).otherwise(F.array(F.col("condition_b")))).alias("condition_b"),
        count,
        "_all",
    )
    return seconds.where(~F.col("_all") | (F.col("condition_b") > F.col("condition_a"))).drop("_all")


def literal_rows(spark, rows: Sequence[tuple], schema: str):
    """A small literal table built inside the JVM (no Python data transfer):
    one row exploded from an array of structs. ``schema`` is a DDL string."""
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    structs = [
        F.struct(*[F.lit(v).cast(t).alias(n) for (n, t), v in zip(fields, row)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def years_frame(spark, years: Sequence[int]):
    """A small literal table of years, to give every year a row."""
    return literal_rows(spark, [(int(y),) for y in years], "year int")


def names_frame(spark, names: Sequence[str], column: str = "condition"):
    """A small literal table of names, to give every name a row."""
    return literal_rows(spark, [(n,) for n in names], f"{column} string")
