"""Exact order statistics and equal-count tiles from value histograms.

A global ``ntile`` or ``percentile`` window over raw rows moves every row of a
group into one task. These operators instead take a histogram (one row per
group and distinct value, with a row count), which a partial aggregation
builds in one scan and whose size is bounded by the number of distinct values
rather than rows. Rank arithmetic over running counts then gives the exact
answer a full sort would give.

NULL values sort after every other value and count toward the total, as in an
``ORDER BY value ASC NULLS LAST``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numeric import int_div


def _running(hist: DataFrame, value: str, count: str, by: Sequence[str], keep_empty: bool = False) -> DataFrame:
    ordered = Window.partitionBy(*by).orderBy(F.col(value).asc_nulls_last())
    whole = Window.partitionBy(*by)
    rows = hist if keep_empty else hist.where(F.col(count) > 0)
    return rows.select(
        *by,
        value,
        count,
        F.sum(count).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_upto"),
        F.sum(count).over(whole).alias("_n"),
    )


def value_at_rank(
    hist: DataFrame,
    value: str,
    count: str = "rows",
    by: Sequence[str] = (),
    rank=lambda n: int_div(n + F.lit(1), F.lit(2)),
    n_alias: str = "n",
    value_alias: str | None = None,
) -> DataFrame:
    """The value at a 1-based position of each group's ascending order.

    ``rank`` maps the group's row count ``n`` to the position; the default is
    ``ceil(n / 2)``, the lower median. Returns one row per group present in
    ``hist`` (one row in total when ``by`` is empty, even for an empty
    histogram) with ``n`` and the value, NULL when the group is empty or when
    NULLs reach the position.
    """
    # Zero-count bins stay so that every group of ``hist`` (NULL keys
    # included) gets its row; such a bin can never hold the position.
    run = _running(hist, value, count, by, keep_empty=True)
    k = rank(F.col("_n"))
    hit = (F.col("_upto") - F.col(count) < k) & (k <= F.col("_upto"))
    grouped = run.groupBy(*by) if by else run.groupBy()
    out = grouped.agg(
        F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias(n_alias),
        F.max(F.when(hit, F.col(value))).alias(value_alias or value),
    )
    return out


def lower_median(hist: DataFrame, value: str, count: str = "rows", by: Sequence[str] = (), **kw) -> DataFrame:
    """Exact lower median: element ``ceil(n/2)`` in ascending order, never interpolated."""
    return value_at_rank(hist, value, count, by, **kw)


def equal_count_tiles(
    hist: DataFrame, value: str, k: int, count: str = "rows", by: Sequence[str] = ()
) -> DataFrame:
    """Summaries of ``k`` equal-count tiles over the ascending order of ``value``.

    Tile ``t`` holds ``floor(n/k)`` rows, one more for the first ``n mod k``
    tiles (the ``ntile`` rule). Each histogram bin covers a run of positions;
    the run is split over the tiles it crosses, so a bin contributes to at most
    the tiles it overlaps and the output has one row per non-empty tile:
    ``tile, rows, min_value, max_value, nulls``.
    """
    run = _running(hist, value, count, by)
    n, kk = F.col("_n"), F.lit(int(k))
    q = int_div(n, kk)
    r = n - q * kk
    big = r * (q + F.lit(1))  # positions held by the larger tiles

    def tile_of(p: Column) -> Column:
        return F.when(
            p <= big, int_div(p - F.lit(1), q + F.lit(1)) + F.lit(1)
        ).otherwise(r + int_div(p - big - F.lit(1), F.nullif(q, F.lit(0))) + F.lit(1))

    start = F.col("_upto") - F.col(count) + F.lit(1)
    end = F.col("_upto")
    spans = run.select(
        *by,
        value,
        start.alias("_start"),
        end.alias("_end"),
        q.alias("_q"),
        r.alias("_r"),
        F.explode(F.sequence(tile_of(start), tile_of(end))).alias("tile"),
    )
    t, qc, rc = F.col("tile"), F.col("_q"), F.col("_r")
    size = qc + F.when(t <= rc, F.lit(1)).otherwise(F.lit(0))
    tile_start = F.when(t <= rc, (t - F.lit(1)) * (qc + F.lit(1)) + F.lit(1)).otherwise(
        rc * (qc + F.lit(1)) + (t - rc - F.lit(1)) * qc + F.lit(1)
    )
    tile_end = tile_start + size - F.lit(1)
    overlap = F.least(F.col("_end"), tile_end) - F.greatest(F.col("_start"), tile_start) + F.lit(1)
    return (
        spans.groupBy(*by, "tile")
        .agg(
            F.max(size).cast("bigint").alias("rows"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(F.when(F.col(value).isNull(), overlap).otherwise(F.lit(0))).cast("bigint").alias("nulls"),
        )
        .withColumn("tile", F.col("tile").cast("int"))
    )


def magnitude_bucket(value: Column) -> Column:
    """An order-preserving coarse key for a decimal or integer value: the
    number of digits of the integer part and its leading three digits (the
    whole integer part below 1000), negated for negative values. Built from
    the integer part's text, so it is exact at powers of ten. A NULL value
    gives a NULL key. At most about 900 keys per digit count and sign."""
    whole = F.floor(F.abs(value)).cast("decimal(38,0)").cast("string")
    digits = F.length(whole)
    lead = F.when(digits <= 3, whole.cast("int")).otherwise(F.substring(whole, 1, 3).cast("int"))
    key = digits.cast("bigint") * F.lit(1000) + lead
    return F.when(value.isNull(), F.lit(None).cast("bigint")).when(value < 0, -key).otherwise(key)


def _same_groups(left: str, right: str, by: Sequence[str]) -> list[Column]:
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in by]


def value_at_rank_by_buckets(
    hist: DataFrame,
    value: str,
    count: str = "rows",
    by: Sequence[str] = (),
    bucket=magnitude_bucket,
    rank=lambda n: int_div(n + F.lit(1), F.lit(2)),
    n_alias: str = "n",
    value_alias: str | None = None,
) -> DataFrame:
    """``value_at_rank`` in two levels, for histograms with many distinct values.

    Level one counts rows per (group, coarse bucket) and finds, with running
    counts over those few bucket rows, the bucket holding the rank and the
    rank inside it. Level two orders only that bucket's distinct values. No
    task ever orders all distinct values of a group, and the answer is the
    same exact element. ``bucket`` must be non-decreasing in the value and
    NULL exactly for NULL values (the NULL bucket sorts last).

    Returns one row per group of ``hist`` (one row in total when ``by`` is
    empty) with ``n`` and the value.
    """
    out_value = value_alias or value
    keyed = hist.withColumn("_bucket", bucket(F.col(value)))
    per_bucket = keyed.groupBy(*by, "_bucket").agg(F.sum(count).alias("_bucket_rows"))
    ordered = Window.partitionBy(*by).orderBy(F.col("_bucket").asc_nulls_last())
    run = per_bucket.select(
        *by,
        "_bucket",
        "_bucket_rows",
        F.sum("_bucket_rows").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_upto"),
        F.sum("_bucket_rows").over(Window.partitionBy(*by)).alias("_n"),
    )
    k = rank(F.col("_n"))
    before = F.col("_upto") - F.col("_bucket_rows")
    # One row per group: its size, and the bucket and inner rank of the
    # position (no bucket when the group is empty).
    located = (run.groupBy(*by) if by else run.groupBy()).agg(
        F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias(n_alias),
        F.max(F.when((before < k) & (k <= F.col("_upto")), F.struct("_bucket", (k - before).alias("_inner"))))
        .alias("_at"),
    )
    # Level two: the values of the located bucket only. A NULL bucket holds
    # NULL values, so a position inside it has the answer NULL.
    inside = (
        keyed.alias("h")
        .join(
            located.where(F.col("_at._bucket").isNotNull()).alias("g"),
            [*_same_groups("h", "g", by), F.col("h._bucket") == F.col("g._at._bucket")],
        )
        .select(*[F.col(f"h.{c}").alias(c) for c in by], F.col(f"h.{value}").alias(value), F.col(f"h.{count}").alias(count), F.col("g._at._inner").alias("_inner"))
    )
    inner_ordered = Window.partitionBy(*by).orderBy(F.col(value).asc_nulls_last())
    upto = F.sum(count).over(inner_ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = inside.withColumn("_upto", upto)
    hit = (F.col("_upto") - F.col(count) < F.col("_inner")) & (F.col("_inner") <= F.col("_upto"))
    picked = (inner.groupBy(*by) if by else inner.groupBy()).agg(F.max(F.when(hit, F.col(value))).alias(out_value))
    if not by:
        # Both sides are single global-aggregate rows; a window-free merge of
        # two one-row results is a union followed by a global aggregate.
        both = located.select(F.col(n_alias), F.lit(None).cast(picked.schema[out_value].dataType).alias(out_value))
        both = both.unionByName(picked.select(F.lit(None).cast("bigint").alias(n_alias), out_value))
        return both.groupBy().agg(F.max(n_alias).alias(n_alias), F.max(out_value).alias(out_value))
    return (
        located.alias("g")
        .join(picked.alias("p"), _same_groups("g", "p", by), "left")
        .select(*[F.col(f"g.{c}").alias(c) for c in by], F.col(f"g.{n_alias}").alias(n_alias), F.col(f"p.{out_value}").alias(out_value))
    )
