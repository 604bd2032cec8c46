"""Canonical forms of category text.

Loads carry case and space variants of the same category (``FEMALE``,
``white ``, `` ca``). Reports group by the stored text on purpose; these
helpers give the canonical form for reports or checks that want the
variants together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Case each category column is folded to.
UPPER_CASE_COLUMNS = ("state",)

# Leading or trailing white space, including no-break and other Unicode spaces
# and the next-line character.
EDGE_SPACE = r"^[\s\p{Z}\x85]+|[\s\p{Z}\x85]+$"


def strip_spaces(value: Column) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(value, EDGE_SPACE, "")


def fold(column_name: Column | str, value: Column) -> Column:
    """Canonical text: spaces stripped, state codes upper case, other
    categories lower case; NULL stays NULL."""
    stripped = strip_spaces(value)
    if isinstance(column_name, str):
        return F.upper(stripped) if column_name in UPPER_CASE_COLUMNS else F.lower(stripped)
    return F.when(column_name.isin(*UPPER_CASE_COLUMNS), F.upper(stripped)).otherwise(F.lower(stripped))


def canonical(column: str) -> Column:
    """The column's canonical text (see ``fold``)."""
    return fold(column, F.col(column))


def known_text(column: str) -> Column:
    """The column's canonical text, or NULL where nothing is left of it."""
    return F.nullif(canonical(column), F.lit(""))


def normalise_categories(df: DataFrame, columns=("sex", "race", "state")) -> DataFrame:
    """``df`` with each category column replaced by its canonical form."""
    return df.withColumns({c: canonical(c) for c in columns})
