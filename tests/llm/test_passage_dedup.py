"""Passage dedup against a dictionary of every 50-byte string."""

import random
import tracemalloc

import numpy as np
import pytest

from cohortlens.llm.passage_dedup import _BLOCK, ANCHOR, CROWDED, chosen_pieces, pieces_of, remove_repeated_passages
from cohortlens.llm.text_arrays import prefix_hashes, window_hashes

from .tables import documents, prose


def brute_force(texts, width=50):
    first = {}
    data = {i: (t or "").encode() for i, t in texts.items()}
    for i in sorted(data):
        for at in range(len(data[i]) - width + 1):
            first.setdefault(data[i][at : at + width], i)
    result = {}
    for i, x in data.items():
        gone = np.zeros(len(x) + 2, bool)
        for at in range(len(x) - width + 1):
            if first[x[at : at + width]] < i:
                gone[at + 1 : at + width + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        result[i] = (list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(x, gone[1:]) if not g))
    return result


def check(spark, texts, **options):
    rows = remove_repeated_passages(documents(spark, texts).repartition(4), **options).collect()
    expected = brute_force(texts, options.get("width", 50))
    assert len(rows) == len(texts)
    for r in rows:
        spans, kept = expected[r["doc_id"]]
        assert [(s["start"], s["end"]) for s in r["spans"]] == spans
        assert bytes(r["kept"]) == kept


def test_shared_passages_of_every_length(spark):
    draw = random.Random(8)
    passages = [prose(2000 + i, 30)[: draw.randint(45, 160)] for i in range(25)] + ["é" * 60, "ab" * 60, "x" * 49, "y" * 50]
    texts = {}
    for i in range(150):
        parts = [prose(3000 + 10 * i + k, draw.randint(0, 12)) for k in range(4)]
        texts[i] = "".join(p + draw.choice(passages) for p in parts)
    texts |= {900: None, 901: "", 902: "y" * 50, 903: "y" * 300, 904: texts[3], 905: texts[3]}
    check(spark, texts)


def test_many_texts_around_one_anchor(spark):
    draw = np.random.default_rng(9)
    letters = draw.integers(97, 123, 1 << 20).astype(np.uint8)
    best = int(window_hashes(prefix_hashes(letters), ANCHOR).argmin())
    anchor = letters[best : best + ANCHOR].tobytes().decode()
    sides = ["".join(map(chr, draw.integers(97, 123, 40))) for _ in range(CROWDED + 500)]
    texts = {i: side + anchor + sides[(7 * i) % 400] for i, side in enumerate(sides)}
    check(spark, texts, parts=3)


def test_cut_characters_are_left_out_of_the_text(spark):
    text = "é" * 40
    rows = remove_repeated_passages(documents(spark, {1: text, 2: "a" + text, 3: "è" + text[1:]}), with_rows=True)
    rows = {r["doc_id"]: r for r in rows.collect()}
    assert (rows[1]["kept_text"], rows[2]["kept_text"]) == (text, "a")
    assert bytes(rows[3]["kept"]) == "è".encode()[:1] + b"" or rows[3]["kept_text"] in ("", "è")
    assert rows[2]["row"]["source"] == "src2"


@pytest.mark.parametrize("width", [51, 274])
def test_other_widths(spark, width):
    draw = random.Random(width)
    passages = [prose(6000 + i, 90)[: draw.randint(width - 5, 3 * width)] for i in range(10)] + ["z" * 700]
    texts = {i: "".join(prose(7000 + 9 * i + k, 9) + draw.choice(passages) for k in range(3)) for i in range(60)}
    check(spark, texts, width=width)


@pytest.mark.parametrize("width", [49, 275])
def test_widths_that_do_not_fit_are_refused(spark, width):
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, {1: "a"}), width=width)


def test_stretches_cover_every_window_once():
    texts = [prose(i, n).encode() for i, n in enumerate((40, 0, 3, 300, 9, 80))]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    for stretch in (64, 100, 1 << 20):
        row, start, windows, anchor, anchor_hash, digest, *_ = pieces_of(data, offsets, 50, stretch)
        covered = sorted((r, s + i - offsets[r]) for r, s, n in zip(row, start, windows) for i in range(n))
        assert covered == [(r, i) for r, t in enumerate(texts) for i in range(len(t) - 49)]
        hashes = window_hashes(prefix_hashes(data), ANCHOR)
        assert (hashes[anchor] == anchor_hash).all()


def test_comparing_pieces_takes_little_more_memory_than_they_do():
    draw, n = np.random.default_rng(10), 1_000_000
    most = {"anchor": 1 << 32, "digest": 1 << 62, "before": 1 << 16, "after": 1 << 16, "doc": 10_000, "start": 5000, "windows": 31, "at": 30}
    columns = [draw.integers(0, most[name], n).astype(kind) for name, kind in _BLOCK]
    for column in columns[:4]:
        column[:1000] = column[1000:2000]  # pieces that occur twice
    twice = int((columns[4][:1000] != columns[4][1000:2000]).sum())
    tracemalloc.start()
    rows = [row for batch in chosen_pieces(3, [columns], 50) for row in batch.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(len(row["spans"]) for row in rows) == 16 * twice
    assert peak < 1.5 * sum(column.nbytes for column in columns)
