"""Collocations against counts of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.collocations import count_phrases, find_collocations, phrase_keys, phrase_numbers

from .tables import ODD_ROWS, documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, min_count, longest, inside_percent, top):
    counts, totals, result = defaultdict(Counter), Counter(), set()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, count in counts.items():
        candidates = {phrase: n for phrase, n in count.items() if n >= min_count and len(phrase) > 1}
        inside = set()
        for longer, n in candidates.items():
            for size in range(2, len(longer)):
                parts = [longer[i : i + size] for i in range(len(longer) - size + 1)]
                inside |= {part for part in parts if 100 * n >= inside_percent * candidates[part]}
        ranked = []
        for phrase in candidates.keys() - inside:
            a = candidates[phrase]
            sides = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((1_000_000 * a * a // (left * right), k) for k, (left, right) in enumerate(sides))
            ranked.append((-score, -a, " ".join(phrase).encode(), *sides[k]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return result


@pytest.mark.parametrize("longest, trie_limit, top", [(3, 10_000, 40), (3, 0, 40), (3, 60, 7), (4, 10_000, 500), (2, 10_000, 500)])
def test_phrases_match_counts_of_all_phrases(spark, scratch, longest, trie_limit, top):
    """With limits that let all, none or only single words into the tries."""
    draw = random.Random(5)
    spelled = ["a", "B", "c", "the", "The", "é", "x-y", "日本", "\x00", "d"]
    rows = []
    for i in range(300):
        drawn = [draw.choice(spelled[: draw.choice([4, 10])]) + draw.choice([""] * 6 + [",", "\n", "."]) for _ in range(40)]
        rows.append((i, " ".join(drawn).replace("a c", "a\t c"), ["en", "de", None, "und"][i % 4]))
    rows += [(i, text, "en") for i, text in ODD_ROWS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(6)
    docs = docs.withColumns({c: F.lit("own") for c in ("phrase", "n", "part", "in", "a", "rank")})
    found = find_collocations(docs, f"{scratch}/phrases", longest=longest, trie_limit=trie_limit, top=top).collect()
    expected = brute_force([row[1:] for row in rows], 10, longest, 50, top)
    assert len(found) == len(expected)
    assert set(map(tuple, found)) == expected


def test_tables_without_phrases_give_no_rows(spark, scratch):
    assert find_collocations(documents(spark, {}), f"{scratch}/empty").collect() == []
    assert find_collocations(documents(spark, {1: None, 2: "", 3: "a b c"}), f"{scratch}/few").collect() == []


@pytest.mark.parametrize("length, size", [(2, 10), (3, 2_000_000), (3, 2_100_000), (5, 70_000)])
def test_keys_stand_for_one_phrase_each(length, size):
    numbers = list(np.random.default_rng(1).integers(max(0, size - 12), size, (length, 3000)))
    keys, counts = np.unique(phrase_keys(numbers, size), return_counts=True)
    found = zip(*(words.tolist() for words in phrase_numbers(keys, length, size)))
    assert dict(zip(found, counts.tolist())) == Counter(zip(*(words.tolist() for words in numbers)))


def test_without_a_trie_only_phrases_of_frequent_words_are_passed_on():
    text = pa.array(["a b rare a b a", None, "b, a b"])
    keys, counts = count_phrases(text, 2, pa.array(["a", "b"]), None, 0)
    assert [words.tolist() for words in phrase_numbers(keys, 2, 2)] == [[0, 1], [1, 0]]
    assert counts.tolist() == [3, 1]
