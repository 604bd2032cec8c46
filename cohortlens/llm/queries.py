"""Corpus jobs over the ``documents`` table of a data folder.

Each function takes (spark, folder) and applies one operator of this
subpackage to every row. Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names, unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer_file(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences of at most 4096: one row
    per piece, with a checksum of its ids."""
    from cohortlens.llm.packing import pack_documents

    with open(_tokenizer_file("word_bpe_49k.json", tokenizers), encoding="utf-8") as file:
        pieces = pack_documents(_documents(spark, folder), file.read(), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def byte_level_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded with a byte-level vocabulary and decoded again:
    token count and digests of the ids and of the decoded bytes."""
    from cohortlens.llm.byte_bpe import encode_texts
    from cohortlens.llm.tokens import vocabulary_from_ranks

    vocabulary = vocabulary_from_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    decoded = encode_texts(_documents(spark, folder), vocabulary, with_decoded=True)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    from cohortlens.llm.exact_dedup import deduplicate_exact

    return deduplicate_exact(spark, f"{folder}/documents.parquet").withColumnRenamed("digest", "text_sha256")


def line_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that came earlier in the corpus."""
    from cohortlens.llm.line_dedup import remove_repeated_lines

    cleaned = remove_repeated_lines(_documents(spark, folder))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document. A fixed third of the documents is
    held out from learning."""
    from cohortlens.llm.language_id import identify_languages, learn_languages
    from cohortlens.llm.sampling import id_remainder

    documents, held_out = _documents(spark, folder), id_remainder("doc_id", 3) == 1
    model = learn_languages(documents.where(~held_out))
    found = identify_languages(documents, *model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document. A fixed fifth of the labels is held out
    from learning."""
    from cohortlens.llm.sampling import id_remainder
    from cohortlens.llm.toxicity import learn_toxicity, score_toxicity

    documents, held_out = _documents(spark, folder), id_remainder("doc_id", 5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out & F.col("toxic").isNotNull())
    learning = documents.where(~held_out)
    labelled, toxic = labels.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    count = learning.count()
    # the labelled share of toxic texts holds for those without a label, too
    left = toxic / max(labelled, 1) * max(count - labelled, 0) / max(count - toxic, 1)
    model = learn_toxicity(learning, labels.where("toxic = 1"), left)
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, and whether it is good enough to keep. A
    fixed fifth of the labels is held out from learning."""
    from cohortlens.llm.quality import learn_quality, score_quality
    from cohortlens.llm.sampling import id_remainder

    metadata = ["source", "lang"]
    documents, held_out = _documents(spark, folder), id_remainder("doc_id", 5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(F.col("doc_id"), F.col("quality").alias("label"))
    model = learn_quality(documents.where(~held_out), metadata, labels)
    scored = score_quality(documents, model, metadata)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "content_score", "metadata_score", "score", (F.col("score") >= 0.5).alias("kept")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and its likeness to that of an
    edited copy and of the next document."""
    from cohortlens.llm.fingerprints import compare_with_next, entropy_histogram, rarity_ranks

    documents = _documents(spark, folder)
    ranks = rarity_ranks(entropy_histogram(documents))
    compared = compare_with_next(documents, ranks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    from cohortlens.llm.near_dedup import near_duplicates

    return near_duplicates(_documents(spark, folder))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 50 bytes that an earlier document
    has: sizes and a digest of what stays."""
    from cohortlens.llm.passage_dedup import remove_repeated_passages

    cleaned = remove_repeated_passages(_documents(spark, folder))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in each of their 120 orders, per
    language: A few words, B repeated words, C many capitals, D signs of code
    or tables, E copies of an earlier document."""
    from cohortlens.llm.components import saved
    from cohortlens.llm.filter_audit import audit_filters, count_texts, later_copies
    from cohortlens.session import run_dir

    counted = saved(count_texts(_documents(spark, folder), "#$%&*|", keep=["lang"]), run_dir(spark, "filter_interactions"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    labels = labels.agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    filters = {
        "A": F.col("n_words") < 200,
        "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 3 * F.col("n_chars"),
        "D": F.col("n_symbols") > 0,
        "E": F.col("is_copy"),
    }
    rows = later_copies(counted).join(labels, "doc_id", "left").withColumn("lang", F.coalesce("lang", F.lit("")))
    audit = audit_filters(rows, filters, "lang", {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return audit.select("part", "filter_order", "step", *counts)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    from cohortlens.llm.page_text import extract_text
    from cohortlens.session import run_dir

    texts = extract_text(spark.read.parquet(f"{folder}/pages.parquet"), run_dir(spark, "page_texts"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in every language."""
    from cohortlens.llm.collocations import find_collocations
    from cohortlens.session import run_dir

    return find_collocations(_documents(spark, folder), run_dir(spark, "collocations"))
