"""Turn a table of raw documents into packed training sequences.

The stages run in order, each on all rows that the one before kept:

1. ``language_id`` drops documents without a clear main language, or only those
   without letters where no document has a language label;
2. ``line_dedup`` cuts passages of three lines or more that came earlier;
3. ``near_dedup`` keeps one document of each group of near duplicates;
4. ``passage_dedup`` cuts strings of 50 bytes that an earlier document has;
5. ``packing`` tokenises the documents and packs them into sequences.

``run`` writes every stage's result as Parquet to the session's shared folder
and reads it again for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import saved
from cohortlens.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from cohortlens.llm.line_dedup import remove_repeated_lines
from cohortlens.llm.near_dedup import near_duplicates
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.passage_dedup import remove_repeated_passages
from cohortlens.session import run_dir

#: A document stays if its main language makes up this share of it.
MAIN_LANGUAGE_SHARE = 0.5


def _with_text(documents: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` counted again."""
    return documents.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def keep_clear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a main language. Null texts and texts without letters go.
    Where no language can be learned, as without any labels in ``lang``, every
    text with a letter stays."""
    languages, probabilities = learn_languages(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, languages, probabilities, with_rows=True)
    clear = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MAIN_LANGUAGE_SHARE)
    return found.where(clear).select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of lines that came earlier."""
    return _with_text(remove_repeated_lines(docs), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    copies = near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("copy"), "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without long strings that an earlier document has."""
    cleaned = remove_repeated_passages(docs, with_rows=True)
    return _with_text(cleaned.select("row.*", F.col("kept_text").alias("text")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 4096, a row per piece. The
    vocabulary lies in the folder named by TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return pack_documents(docs, file.read(), end_id=2)


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("passage_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
