"""The corpus pipeline on the small sample, stage by stage."""

import os

from pyspark.sql import functions as F

import corpus_pipeline

from .tables import documents

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_keep_documents_and_columns(spark, scratch):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    columns, rows = docs.dtypes, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, FOLDER).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.dtypes == columns
        assert docs.where("n_chars <> length(text)").count() == 0
        rows.append(docs.count())
    assert rows[1] >= 0.9 * rows[0]  # only texts without a clear language go
    assert rows[2] == rows[1] and rows[4] == rows[3]  # cutting passages drops no document
    assert 0 < rows[3] < rows[2]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, FOLDER)
    assert packed.select("doc_id").distinct().count() == rows[4]


def test_an_empty_table_runs_through(spark, scratch):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, FOLDER).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.count() == 0


def test_without_language_labels_every_text_with_a_letter_stays(spark):
    texts = {1: "plain words", 2: "é", 3: "12 + 3 = 15", 4: "", 5: None, 6: "日本語"}
    docs = documents(spark, texts).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_clear_languages(spark, docs, FOLDER)
    assert kept.dtypes == docs.dtypes
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 6]
