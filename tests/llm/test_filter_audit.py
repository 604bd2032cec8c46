"""The filter audit against filters applied one after the other to each text."""

import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
from pyspark.sql import functions as F

from cohortlens.llm.filter_audit import byte_classes, count_texts, text_counts
from cohortlens.llm.queries import filter_interactions

from .tables import ODD_ROWS, documents, prose

SIGNS = "#$%&*|"


def failed_filters(text: str, earlier_copy: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": earlier_copy,
    }
    return {letter for letter, fails in found.items() if fails}


def brute_force(rows: list[tuple], labels: dict) -> dict[tuple, Counter]:
    """Counts by part, order and step, for rows (id, text, language)."""
    result: dict[tuple, Counter] = {}
    first: dict[str, int] = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    shapley: Counter = Counter()
    for order in permutations("ABCDE"):
        for i, text, lang in rows:
            fails = failed_filters(text or "", i is not None and first[text or ""] < i)
            good, toxic = labels.get(i, (0, 0))
            gone = False
            for step, letter in enumerate(order, 1):
                counts = result.setdefault((lang or "", "".join(order), step), Counter())
                counts["unique_fails"] += fails == {letter}
                counts["redundant"] += letter in fails and gone
                if letter in fails and not gone:
                    gone = True
                    counts.update(removed=1, good_lost=good == 1, toxic_lost=toxic == 1)
                    shapley[lang or "", letter] += 1
                counts["kept"] += not gone
    for (lang, order, step), counts in result.items():
        counts["shapley"] = shapley[lang, order[step - 1]]
    return result


def test_every_order_matches_filters_applied_one_by_one(spark, scratch):
    rows = [(i, text, ["en", "de", None][(i or 0) % 3]) for i, text in ODD_ROWS]
    rows += [(20 + i, prose(i % 20, 150 + 10 * i) + " #" * (i % 4 == 0) + " AB" * (i % 5 * 8), "en") for i in range(40)]
    rows += [(80 + i, "again and again " * 80, "de") for i in range(5)]
    labels = {i: (i % 2, int(i % 7 == 0)) for i in range(0, 90, 3)}
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    table.repartition(4).write.parquet(f"{scratch}/documents.parquet")
    label_rows = [(i, *both) for i, both in labels.items()]
    spark.createDataFrame(label_rows + label_rows[:3], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    expected = brute_force(rows, labels)
    found = filter_interactions(spark, scratch).collect()
    assert len(found) == len(expected) == 3 * 600
    for row in found:
        wanted = expected[row["part"], row["filter_order"], row["step"]]
        assert {k: v for k, v in row.asDict().items() if k not in ("part", "filter_order", "step")} == {
            k: wanted[k] for k in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
        }


def test_no_documents_give_no_rows(spark, scratch):
    documents(spark, {}).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert filter_interactions(spark, scratch).collect() == []


def test_words_that_differ_late_or_share_a_slot_stay_apart():
    long = "x" * 50
    texts = [f"{long}a {long}b {long}a", "ab ab abc a b", " ".join(f"w{i}" for i in range(5000)), "é e é", None, ""]
    distinct = text_counts(pa.array(texts), byte_classes(SIGNS.encode()))[1]
    assert distinct.tolist() == [len(set((text or "").split())) for text in texts]


def test_extra_columns_do_not_clash(spark):
    names = ["digest", "n_words", "kept0", "text_", "fails", "part"]
    docs = documents(spark, ODD_ROWS).withColumns({name: F.lit("own") for name in names})
    rows = count_texts(docs, SIGNS, keep=["lang"]).collect()
    assert sorted(r["n_chars"] for r in rows) == sorted(len(text or "") for _, text in ODD_ROWS)
    assert {r["lang"] for r in rows} == {"en"}
