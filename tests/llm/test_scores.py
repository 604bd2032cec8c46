"""Language, toxicity and quality on documents that were held out of learning."""

import os
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cohortlens.llm import queries
from cohortlens.llm.language_id import BUCKETS, identify_languages, mixture
from cohortlens.llm.toxicity import learn_toxicity, non_negative_fit

from .tables import documents

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def ranking_accuracy(scores, labels):
    """The share of pairs of a positive and a negative that are in order."""
    scores, labels = np.array(scores), np.array(labels) == 1
    above = scores[labels][:, None] - scores[~labels][None, :]
    return float((above > 0).mean() + (above == 0).mean() / 2)


def test_held_out_languages(spark):
    found = queries.document_languages(spark, FOLDER)
    known = spark.read.parquet(f"{FOLDER}/documents.parquet").select("doc_id", "lang", "text")
    rows = found.join(known, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 200
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_a_text_in_two_languages_has_shares_of_both():
    draw = np.random.default_rng(2)
    likely = draw.dirichlet(np.full(400, 0.1), 4).T + 1e-6
    likely /= likely.sum(0)
    counts = draw.multinomial(3000, 0.7 * likely[:, 1] + 0.3 * likely[:, 3])
    used = np.flatnonzero(counts)
    shares = mixture(counts[used], likely[used])
    assert set(shares) == {1, 3}
    assert abs(shares[1] - 0.7) < 0.05


def test_texts_without_letters_have_no_language(spark):
    table = documents(spark, {1: None, 2: "", 3: "12 + 3 = 15\n", 4: "a"})
    model = ["xx", "yy"], np.column_stack([np.full(BUCKETS, 1 / BUCKETS)] * 2)
    rows = {r["doc_id"]: r for r in identify_languages(table, *model).collect()}
    assert [(rows[i]["lang_pred"], rows[i]["score"]) for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert rows[4]["lang_pred"] in ("xx", "yy")


def test_held_out_toxicity(spark):
    found = queries.toxicity_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet"))
    rows = found.join(labels, "doc_id").where("held_out and toxic is not null").collect()
    assert ranking_accuracy([r["score"] for r in rows], [r["toxic"] for r in rows]) > 0.95
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert np.mean(clean) < 0.03


def test_every_telling_word_counts(spark):
    telling = " ".join(map("".join, product("abcdefgh", repeat=3)))  # 512 words
    table = documents(spark, {i: telling if i < 60 else "other plain words" for i in range(300)})
    model = learn_toxicity(table, table.where("doc_id < 50").select("doc_id"), prior=10 / 250)
    assert len(model.buckets) > 500
    assert model.scores(pa.array([telling, "other plain words"])).round().tolist() == [1, 0]


def test_unlabelled_positives_do_not_count_as_negatives():
    draw = np.random.default_rng(4)
    positive = (draw.random((300, 5)) < [0.9, 0.9, 0.1, 0.1, 0.5]).astype(float)
    hidden = (draw.random((600, 5)) < [0.9, 0.9, 0.1, 0.1, 0.5]).astype(float)
    negative = (draw.random((1400, 5)) < [0.1, 0.1, 0.9, 0.9, 0.5]).astype(float)
    w = non_negative_fit(positive, np.vstack([hidden, negative]), prior=0.3)
    scores = [x @ w[:-1] + w[-1] > 0 for x in (hidden, negative)]
    assert scores[0].mean() > 0.9 and scores[1].mean() < 0.1


def test_held_out_quality(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.quality_scores(spark, folder).join(labels, "doc_id").where(F.col("held_out") & F.col("quality").isNotNull()).collect()
    assert ranking_accuracy([r["score"] for r in rows], [r["quality"] for r in rows]) > 0.9
    assert np.mean([r["kept"] for r in rows if r["quality"] == 1]) > 0.95


def test_texts_without_telling_words_score_low_when_most_texts_are_labelled(spark, scratch):
    """On texts made up for this test, of which one in ten is toxic."""
    texts = {i: f"rotten nasty w{i % 50}" if i % 10 == 0 else f"plain words w{i % 50} w{i % 37}" for i in range(2000)}
    documents(spark, texts | {2000: ""}).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i % 10 == 0)) for i in range(1900)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    scores = {r["doc_id"]: r["score"] for r in queries.toxicity_scores(spark, scratch).collect()}
    assert scores[2000] < 0.1
    assert all((scores[i] >= 0.5) == (i % 10 == 0) for i in range(2000))
