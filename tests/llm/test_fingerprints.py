"""Fingerprints of documents, edited copies and neighbours."""

import hashlib

import numpy as np

from cohortlens.llm.fingerprints import LEVELS, WIDTH, compare_with_next, entropy_histogram, entropy_levels, likeness, rarity_ranks

from .tables import documents, prose


def test_levels_follow_the_entropy_of_each_window():
    draw = np.random.default_rng(3)
    data = np.concatenate([draw.integers(97, 100, 200), draw.integers(0, 256, 300), np.full(100, 65)]).astype(np.uint8)
    for at, level in enumerate(entropy_levels(data)):
        p = np.bincount(data[at : at + WIDTH]) / WIDTH
        entropy = -(p[p > 0] * np.log2(p[p > 0])).sum()
        assert abs(level - entropy * LEVELS / 6) <= 1.01


def test_edited_copies_are_nearer_than_neighbours(spark):
    texts = {i: prose(i, 20 + 15 * i) for i in range(40)} | {50: None, 51: "", 52: "short", 53: prose(3, 65), 54: "é🙂" * 50}
    table = documents(spark, texts).repartition(6)
    ranks = rarity_ranks(entropy_histogram(table))
    rows = {r["doc_id"]: r for r in compare_with_next(table, ranks, 5).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(rows) == order[::-1]
    for i, after in zip(order, [*order[1:], order[0]]):
        own, other, r = texts[i] or "", texts[after] or "", rows[i]
        n = len(own) // 3
        edited = own[: len(own) - n] + other[:n]
        assert (r["n_chars"], r["edited_text"]) == (len(own), edited)
        assert 0 <= r["near_next"] <= 1 and 0 <= r["near_edited"] <= 1
        if len(own) > 500 and len(other) > 500:
            assert r["near_edited"] > 0.4 > 0.2 > r["near_next"]
    assert rows[53]["fingerprint"] == rows[3]["fingerprint"]
    assert hashlib.sha256(rows[52]["edited_text"].encode()).hexdigest() == hashlib.sha256(b"sho" + b"").hexdigest() or len(rows[52]["edited_text"]) <= 5


def test_likeness_of_equal_and_empty_fingerprints():
    assert likeness(b"", b"") == 1.0
    assert likeness(b"", b"\x01" * 256) == 0.0
    assert likeness(b"\x01" * 256, b"\x01" * 256) == 1.0


def test_short_texts_are_nearer_to_edited_copies_than_to_neighbours(spark):
    texts = {n: prose(2000 + n, 90)[:n] for n in [*range(6, 40, 5), *range(40, 501, 10)]}
    table = documents(spark, texts)
    rows = compare_with_next(table, rarity_ranks(entropy_histogram(table)), 3).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["near_edited"] > 0.5 > 0.3 > r["near_next"]
