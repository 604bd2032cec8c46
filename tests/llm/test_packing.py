"""Packing: every token lies in one piece, and windows are nearly full."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cohortlens.llm.packing import best_fit_decreasing, pack_documents
from cohortlens.llm.tokens import WordEncoder

from .tables import ODD_ROWS, documents, prose, tokenizer_file


def brute_force_best_fit(lengths, window):
    rooms, placed = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = [room for room in rooms if room >= lengths[i]]
        if not fitting:
            rooms.append(window)
            fitting = [window]
        placed[i] = min(fitting)
        rooms.remove(placed[i])
        rooms.append(placed[i] - lengths[i])
    return [window - placed[i] for i in range(len(lengths))], len(rooms)


def test_the_segment_tree_finds_the_tightest_window():
    draw = random.Random(1)
    for window in (7, 8, 100):
        for _ in range(30):
            lengths = [draw.randint(1, window) for _ in range(draw.randint(1, 60))]
            number, offset = best_fit_decreasing(np.array(lengths), window)
            offsets, windows = brute_force_best_fit(lengths, window)
            assert offset.tolist() == offsets
            assert number.max() + 1 == windows


def test_pieces_join_to_the_library_ids(spark):
    window = 64
    rows = [r for r in ODD_ROWS if r[0] is not None and r[0] != 6] + [(20 + i, prose(i, 5 * i)) for i in range(40)]
    path = tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        pieces = pack_documents(documents(spark, rows), file.read(), end_id=2, window=window).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    found, windows = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] > 0
        found[p["doc_id"]][p["start"]] = ids
        windows[p["sequence_id"]][p["offset"]] = p["length"]
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        parts = found[doc_id]
        joined = []
        for start in sorted(parts):
            assert start == len(joined)
            joined += parts[start]
        assert joined == ids
        assert {p["doc_tokens"] for p in pieces if p["doc_id"] == doc_id} == {len(ids)}
    for places in windows.values():
        end = 0
        for offset in sorted(places):
            assert offset == end
            end += places[offset]
        assert end <= window
    tokens = sum(p["length"] for p in pieces)
    assert tokens > 0.97 * window * len(windows)


def test_plain_texts_are_split_like_the_library_and_each_piece_is_encoded_once():
    path = tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), cache_bytes=100_000)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    assert len(encoder.encode(["Tree tree, TREE. (tree) tree's"])[0]) > 0
    assert set(encoder.pieces) == {"tree", ",", ".", "(", ")", "'s"} and not encoder.cache
    draw = random.Random(2)
    plain = [chr(c) for c in (*range(9, 14), *range(32, 127), *range(161, 256))]
    for size in range(300):
        # made-up strings of signs; some hold a character that is not plain
        texts = ["".join(draw.choices([*plain, *"'''srtvemld  1", *"\u2019" * (size % 2)], k=size % 40)) for _ in range(10)]
        expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected
