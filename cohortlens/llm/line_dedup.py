"""Remove passages of three lines or more that came earlier in the corpus.

Every three consecutive lines of a document form a window. Windows that occur
more than once anywhere are found by a 128-bit digest; all lines covered by a
later occurrence go, and the first occurrence stays. Only built-in functions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COUNTS = ("n_lines", "n_removed")


def window_digests(lines: Column, size: int) -> Column:
    """Digests of every ``size`` consecutive lines, by the first line's index."""
    return F.when(
        F.size(lines) >= size,
        F.transform(
            F.sequence(F.lit(1), F.size(lines) - size + 1),
            lambda i: F.unhex(F.md5(F.array_join(F.slice(lines, i, size), "\n"))),
        ),
    )


def repeated_windows(documents: DataFrame, size: int = 3) -> DataFrame:
    """Per document id: ``starts``, the ascending indexes (from 0) of windows that
    already occurred in a smaller id or earlier in the same text."""
    # a column of its own, so that a text is split once and not for each window
    lines = documents.select("doc_id", F.split("text", "\n").alias("lines"))
    windows = lines.select("doc_id", F.posexplode(window_digests(F.col("lines"), size)).alias("at", "digest"))
    place = F.struct("doc_id", "at")
    first = windows.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return (
        windows.join(first, "digest").where(place > F.col("first")).groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("at")).alias("starts"))
    )


def remove_repeated_lines(
    documents: DataFrame, size: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The same rows and columns with repeated passages cut from the text, and
    ``n_lines`` and ``n_removed`` added (or replaced, if there are such).

    The occurrence with the smallest id, and the smallest position in it,
    stays. Texts of fewer than ``size`` lines never change; null stays null
    with 0 lines; a text that loses all lines becomes empty. Rows that share
    an id count as one document, also under a null id, so a repeated row
    keeps what its twin keeps.
    """
    row = F.struct(*[F.col(c) for c in documents.columns])
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"), row.alias("row"))
    repeated = repeated_windows(rows.select("doc_id", "text"), size).withColumnRenamed("doc_id", "id")
    joined = (
        rows.drop("text")
        .join(repeated, F.col("doc_id").eqNullSafe(F.col("id")), "left")
        .select("row", "starts", F.split(F.col("row")[text_column], "\n").alias("lines"))
    )

    def gap(i: Column) -> Column:
        """The lines between the repeated windows ``i - 1`` and ``i``."""
        start = F.coalesce(F.get("starts", i - 1) + size, F.lit(0))
        end = F.coalesce(F.get("starts", i), F.size("lines"))
        return F.slice("lines", start + 1, F.greatest(end - start, F.lit(0)))

    gaps = F.flatten(F.transform(F.sequence(F.lit(0), F.size("starts")), gap))
    left = joined.select("row", F.array_size("lines").alias("n"), F.when(F.col("starts").isNotNull(), gaps).alias("left"))
    text = F.coalesce(F.array_join("left", "\n"), F.col("row")[text_column].cast("string"))
    return left.select(
        *[text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in documents.columns if c not in _COUNTS],
        F.coalesce("n", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.col("n") - F.array_size("left"), F.lit(0)).cast("long").alias("n_removed"),
    )
