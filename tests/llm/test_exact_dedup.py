"""Exact deduplication against a dictionary of normalised texts."""

import hashlib
import re

from pyspark.sql import functions as F

from cohortlens.llm.exact_dedup import deduplicate_exact, text_digest

from .tables import documents

ROWS = [(9, "a  b"), (3, "a\tb"), (5, "a b"), (4, "a b "), (1, None), (2, ""), (7, " "), (8, "\n\n"), (6, "a b"), (10, "A b")]


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    return {i: (min(ids), len(ids), i == min(ids), text) for text, ids in groups.items() for i in ids}


def found(spark, scratch, rows, digest):
    path = f"{scratch}/documents.parquet"
    documents(spark, rows).repartition(3).write.parquet(path)
    result = deduplicate_exact(spark, path, digest=digest, bytes_per_batch=1).collect()
    assert len(result) == len(rows)
    return {r["doc_id"]: r for r in result}


def test_rows_over_several_batches(spark, scratch):
    result = found(spark, scratch, ROWS, text_digest)
    for i, (keep, size, kept, text) in expected(ROWS).items():
        r = result[i]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, size, kept)
        assert r["digest"] == hashlib.sha256(text.encode()).hexdigest()


def test_texts_that_share_a_digest_are_told_apart_by_their_bytes(spark, scratch):
    result = found(spark, scratch, ROWS, lambda text: F.length(text).cast("string"))
    for i, (keep, size, kept, _) in expected(ROWS).items():
        assert (result[i]["keep_id"], result[i]["group_size"], result[i]["kept"]) == (keep, size, kept)


def test_one_of_fully_repeated_rows_stays(spark, scratch):
    path = f"{scratch}/documents.parquet"
    documents(spark, [(1, "same"), (1, "same"), (2, "same"), (None, "same")]).write.parquet(path)
    rows = deduplicate_exact(spark, path).collect()
    assert [r["group_size"] for r in rows] == [4] * 4
    assert [r["doc_id"] for r in rows if r["kept"]] == [1]
