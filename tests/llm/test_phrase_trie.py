"""The double-array trie against a set of tuples."""

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm.phrase_trie import DEAD, PhraseTrie


@pytest.mark.parametrize("words, pairs", [(1, 1), (256, 50), (257, 900), (3000, 20_000)])
def test_walks_reach_exactly_the_added_phrases(words: int, pairs: int) -> None:
    random = np.random.default_rng(words)
    trie = PhraseTrie(pa.array([f"w{i}" for i in range(words)]))
    added = np.unique(np.minimum((random.pareto(0.7, (pairs, 2)) * 20).astype(int), words - 1), axis=0)
    trie.extend([added[:, 0], added[:, 1]])
    asked = np.concatenate([added, random.integers(-1, words, (5000, 2))])
    states = trie.walk([asked[:, 0], asked[:, 1]])
    known = set(map(tuple, added.tolist()))
    assert [state != DEAD for state in states] == [tuple(phrase) in known for phrase in asked.tolist()]
    assert len(set(states[: len(added)].tolist())) == len(added)
    assert (trie.walk([np.arange(words)]) != DEAD).all()


def test_words_have_numbers_and_an_empty_trie_has_none() -> None:
    assert PhraseTrie(pa.array(["a", "b"])).numbers(pa.array(["b", "c", "a"])).tolist() == [1, DEAD, 0]
    empty = PhraseTrie(pa.array([], pa.string()))
    assert empty.walk([empty.numbers(pa.array(["a"]))]).tolist() == [DEAD]
