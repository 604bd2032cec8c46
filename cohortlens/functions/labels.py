"""Text keys for labelled results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(c: str | Column) -> Column:
    """A group key as map-key text; a NULL group becomes the text ``None``. A
    stored ``None`` is written in single quotes, so both groups stay apart."""
    col = F.col(c) if isinstance(c, str) else c
    stored = F.regexp_replace(col.cast("string"), r"^('*None'*)\z", "'$1'")
    return F.coalesce(stored, F.lit("None"))


def labelled_key(prefix: str, c: str | Column) -> Column:
    """``prefix`` followed by the key text, e.g. ``Part A hmo mo - 12``."""
    return F.concat(F.lit(prefix), key_text(c))
