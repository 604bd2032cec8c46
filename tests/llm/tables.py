"""Small tables that the corpus tests build, with odd rows among them."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, texts: dict[int, str | None] | list[tuple]) -> DataFrame:
    """A documents table; ``texts`` maps ids to texts, or lists (id, text) rows."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [(i, t, "en", f"src{(i or 0) % 3}", len(t or "")) for i, t in pairs]
    return spark.createDataFrame(rows, COLUMNS)


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    """Invented words, a full stop and a line break now and then."""
    draw = random.Random(seed)
    made = []
    for _ in range(words):
        number = draw.randrange(vocabulary)
        word = "".join("bcdfghklmnprstvz"[(number >> s) % 16] + "aeiou"[(number >> s) % 5] for s in (0, 3, 6, 9))
        made.append(word + draw.choice([""] * 8 + [".", ".\n", ","]))
    return " ".join(made)


#: Rows that are easy to get wrong: nulls, empty and blank texts, one sign,
#: characters of several bytes, repeated rows and one long text.
ODD_ROWS: list[tuple] = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "x"),
    (5, "é 日本語 🙂 é"),
    (6, prose(6, 60)),
    (6, prose(6, 60)),
    (None, "a text without an id, long enough to have more than five words in it"),
    (None, None),
    (7, "\n\n\n\n\n\n"),
    (8, "don't <|endoftext|> 123 4567   \r\n  end "),
    (9, prose(9, 30000)),
    (10, prose(6, 60)),
    (11, "\x00\x01 null bytes \x7f"),
]
