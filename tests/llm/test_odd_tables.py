"""Every corpus operator on empty tables and on tables of odd rows with extra
columns whose names clash with those that the operators use themselves."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.byte_bpe import decode_ids, encode_texts
from cohortlens.llm.exact_dedup import deduplicate_exact
from cohortlens.llm.fingerprints import compare_with_next, entropy_histogram, rarity_ranks
from cohortlens.llm.language_id import identify_languages, learn_languages
from cohortlens.llm.line_dedup import remove_repeated_lines
from cohortlens.llm.near_dedup import near_duplicates
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.passage_dedup import remove_repeated_passages
from cohortlens.llm.quality import learn_quality, score_quality
from cohortlens.llm.tokens import vocabulary_from_ranks
from cohortlens.llm.toxicity import learn_toxicity, score_toxicity

from .tables import ODD_ROWS, documents, tokenizer_file

CLASHING = (
    "row id digest n kept keep starts at band doc component n_lines n_removed lines covered spans open part "
    "anchor score label positive range extra head before copy ids length node a b size locator __class __share __toxic"
).split()


def packed(docs, folder):
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return pack_documents(docs, file.read(), end_id=2)


def encoded(docs, folder):
    vocabulary = vocabulary_from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return decode_ids(encode_texts(docs, vocabulary), vocabulary)


def exact(docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    return deduplicate_exact(docs.sparkSession, f"{folder}/documents.parquet")


def languages(docs, folder):
    return identify_languages(docs, *learn_languages(docs))


def toxicity(docs, folder):
    return score_toxicity(docs, learn_toxicity(docs, docs.where("doc_id = 6").select("doc_id"), 0.1))


def quality(docs, folder):
    labelled = docs.withColumn("label", F.when(F.col("doc_id") < 9, (F.col("doc_id") % 2).cast("int")))
    return score_quality(docs, learn_quality(labelled, ["source", "lang"]), ["source", "lang"])


def fingerprints(docs, folder):
    return compare_with_next(docs, rarity_ranks(entropy_histogram(docs)), 4)


OPERATORS = {
    "packing": packed,
    "encoding": encoded,
    "exact_dedup": exact,
    "line_dedup": lambda docs, folder: remove_repeated_lines(docs),
    "near_dedup": lambda docs, folder: near_duplicates(docs),
    "passage_dedup": lambda docs, folder: remove_repeated_passages(docs),
    "passage_dedup_with_rows": lambda docs, folder: remove_repeated_passages(docs, with_rows=True),
    "languages": languages,
    "languages_with_rows": lambda docs, folder: identify_languages(docs, ["en"], np.full((1 << 14, 1), 2.0**-14), with_rows=True),
    "toxicity": toxicity,
    "quality": quality,
    "fingerprints": fingerprints,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_no_rows(spark, scratch, name):
    assert OPERATORS[name](documents(spark, {}), scratch).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_each_have_a_result(spark, scratch, name):
    docs = documents(spark, ODD_ROWS).withColumns({c: F.lit("own") for c in CLASHING})
    docs = docs.withColumns({"lang": F.when(F.col("doc_id") > 3, F.col("lang")), "source": F.lit(None).cast("string")})
    rows = OPERATORS[name](docs, scratch).collect()
    expected = sorted((i is None, i or 0) for i, _ in ODD_ROWS)
    ids = [r["doc_id"] for r in rows if name != "packing" or r["start"] == 0]
    assert sorted((i is None, i or 0) for i in ids) == expected
