"""Near-duplicate groups against Jaccard similarities of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from cohortlens.llm import near_dedup
from cohortlens.llm.components import connected_components
from cohortlens.llm.near_dedup import near_duplicates

from .tables import documents, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def edited(text, changes, draw):
    words = text.split(" ")
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def brute_force(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [
        (a, b) for a, b in combinations(texts, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    return smallest_reachable(list(texts), links)


def test_crowded_bands_are_compared_in_blocks(spark, monkeypatch):
    """Pages of one template: most are too unlike to link, some have a near copy."""
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 7)
    draw, template = random.Random(11), prose(77, 90)
    texts = {i: f"{template} {prose(5000 + i, 30)}" for i in range(120)}
    texts |= {1000 + i: edited(texts[i], 2, draw) for i in range(0, 120, 4)}
    expected = brute_force(texts)
    assert len(set(expected.values())) > 60
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == expected


def test_long_words_of_two_letters_differ(spark):
    texts = {}
    for power in (10, 11):  # the parity of the bits of i picks the letter of place i
        for flip in (0, 1):
            word = "".join("ab"[(i.bit_count() + flip) % 2] for i in range(1 << power))
            texts[len(texts)] = f"{word} one two three four"
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: i for i in texts}


def test_groups_of_copies_with_growing_edits(spark):
    draw = random.Random(5)
    texts = {}
    for group in range(25):
        base = prose(1000 + group, draw.choice([4, 8, 40, 150]))
        for copy in range(12):
            texts[len(texts) + 1] = edited(base, copy // 2, draw)
    texts |= {500: None, 501: "", 502: " \n", 503: "one two", 504: "ONE\ttwo", 505: "two one", 506: "É a b c d e", 507: "é a b c d e"}
    ids = list(texts)
    draw.shuffle(ids)
    sets = {i: shingles(texts[i]) for i in ids}
    links = [
        (a, b) for a, b in combinations(ids, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    expected = smallest_reachable(ids, links)
    rows = near_duplicates(documents(spark, {i: texts[i] for i in ids})).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_components_of_chains_and_stars(spark, scratch):
    draw = random.Random(6)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    links += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(45)]
    table = spark.createDataFrame(links, "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(table, f"{scratch}/components").collect()}
    nodes = {x for a, b in links if a != b for x in (a, b)}
    assert found == smallest_reachable(nodes, [x for x in links if x[0] != x[1]])


def test_short_texts_link_with_the_same_text_and_one_word_more(spark):
    texts = {}
    for i in range(300):  # sets of 3 and 4 shingles: a similarity of exactly 0.75
        words = [f"w{i}x{k}" for k in range(8)]
        texts |= {2 * i: " ".join(words[:7]), 2 * i + 1: " ".join(words)}
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in texts}


def test_shingles_are_distinct_and_sorted():
    texts = ["a b c d e " * 40, None, "", "one word less", "A B c d e", "a b c d e f a b c d e"]
    sets = near_dedup.shingle_sets(pa.array(texts))
    assert [len(s) for s in sets] == [len(shingles(t)) for t in texts] == [5, 0, 0, 1, 1, 6]
    assert all((s[1:] > s[:-1]).all() for s in sets)
    assert np.isin(sets[4], sets[0]).all() and np.isin(sets[4], sets[5]).all()
    assert near_dedup.distinct(np.array([3, 1, 3, 1], np.uint64)).tolist() == [1, 3]
    assert near_dedup.distinct(np.empty(0, np.uint64)).tolist() == []
