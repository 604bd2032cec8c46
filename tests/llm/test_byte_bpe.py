"""Byte-level encoding against tiktoken, and its exact round trip."""

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm.byte_bpe import decode_ids, encode_texts
from cohortlens.llm.tokens import BYTE_LEVEL_PATTERN, WordEncoder, read_ranks, vocabulary_from_ranks

from .tables import ODD_ROWS, documents, prose, tokenizer_file

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")
VOCABULARY = vocabulary_from_ranks(RANKS)
LIBRARY = tiktoken.Encoding("own", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
ENCODER = WordEncoder(VOCABULARY)


def test_ids_and_bytes_of_whole_texts(spark):
    rows = [*ODD_ROWS[:5], *ODD_ROWS[9:], *[(100 + i, prose(i, 50)) for i in range(50)]]
    found = decode_ids(encode_texts(documents(spark, rows), VOCABULARY), VOCABULARY).collect()
    texts = dict(rows)
    assert len(found) == len(rows)
    for r in found:
        text = texts[r["doc_id"]] or ""
        ids = LIBRARY.encode_ordinary(text)
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert (r["n_tokens"], r["decoded"]) == (len(ids), text.encode())


def test_token_ends_cut_characters_where_the_vocabulary_does(spark):
    text = "naïve 🙂🙂 日本"
    (row,) = encode_texts(documents(spark, {1: text}), VOCABULARY, with_offsets=True).collect()
    sizes = [len(LIBRARY.decode_single_token_bytes(i)) for i in LIBRARY.encode_ordinary(text)]
    assert row["ends"] == np.cumsum(sizes).tolist()
    assert row["ends"][-1] == len(text.encode())


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t'sdtLl.,12  é\x85\x1c")), max_size=40))
def test_any_text_is_encoded_as_the_library_does(text):
    (ids,) = ENCODER.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == LIBRARY.encode_ordinary(text)
