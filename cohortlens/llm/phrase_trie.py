"""A double-array trie of phrases, walked from many places of a text at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DEAD = -1
_FREE = -2
_ROOT = 0


class PhraseTrie:
    """Words are numbered, and a phrase is the bytes of its words' numbers.

    From state ``s``, byte ``b`` leads to state ``base[s] + b`` if the owner of
    that slot is ``s``. All words are phrases; longer ones are added with
    ``extend``, length by length.
    """

    def __init__(self, words: pa.StringArray):
        self.words = words
        self.shifts = list(range(8 * (max(1, len(words) - 1).bit_length() - 1) // 8 * 8, -1, -8))
        self.base = np.zeros(1, np.int32)
        self.owner = np.full(1, _FREE, np.int32)
        self.owner[_ROOT] = DEAD - 2  # nobody's child, and not free
        self.extend([np.arange(len(words))])

    def numbers(self, words: pa.Array) -> np.ndarray:
        """The number of each word, or -1."""
        found = pc.index_in(words, value_set=self.words)
        return pc.fill_null(found, DEAD).to_numpy(zero_copy_only=False).astype(np.int64)

    def _step(self, states: np.ndarray, byte: np.ndarray) -> np.ndarray:
        to = self.base[states] + byte
        return np.where(self.owner[to] == states, to, DEAD)

    def walk(self, phrases: list[np.ndarray]) -> np.ndarray:
        """States of phrases, given by the numbers of their first words, second
        words and so on; ``DEAD`` for phrases that are not in the trie."""
        states = np.full(len(phrases[0]), _ROOT)
        for words in phrases:
            states = np.where(words == DEAD, DEAD, states)
            for shift in self.shifts:
                states = self._step(states, words >> shift & 255)
        return states

    def extend(self, phrases: list[np.ndarray]) -> None:
        """Add phrases of one more word than the longest so far, whose
        beginnings are in the trie."""
        states = self.walk(phrases[:-1]) if len(phrases) > 1 else np.full(len(phrases[0]), _ROOT)
        for shift in self.shifts:
            byte = phrases[-1] >> shift & 255
            self._add_children(np.unique(states << 8 | byte))
            states = self._step(states, byte)

    def _add_children(self, pairs: np.ndarray) -> None:
        """Place the children of states that have none. ``pairs`` are the states
        and bytes. Each state tries a random place for all its children at
        once, those with most children first, until they fall on free slots."""
        parents, first, sizes = np.unique(pairs >> 8, return_index=True, return_counts=True)
        self._grow(len(self.owner) + len(pairs) * 5 // 4 + 512)
        random = np.random.default_rng(len(pairs))
        claims, misses = np.zeros(0, np.int32), 0
        for least in (128, 64, 32, 16, 8, 4, 2, 1):
            left = np.flatnonzero((sizes >= least) & (sizes < 2 * least if least < 128 else True))
            while len(left):
                row = np.repeat(np.arange(len(left)), sizes[left])
                begins = np.cumsum(sizes[left]) - sizes[left]
                byte = pairs[first[left][row] + np.arange(len(row)) - begins[row]] & 255
                base = random.integers(0, len(self.owner) - 255, len(left))
                slots = base[row] + byte
                if len(claims) < len(self.owner):
                    claims = np.zeros(len(self.owner), np.int32)
                claims[slots] = row
                fits = np.logical_and.reduceat((self.owner[slots] == _FREE) & (claims[slots] == row), begins)
                placed = fits[row]
                self.owner[slots[placed]] = parents[left][row[placed]]
                self.base[parents[left[fits]]] = base[fits]
                misses += 8 * fits.sum() < len(left)
                if misses > 400:
                    self._grow(len(self.owner) * 5 // 4)
                    misses = 0
                left = left[~fits]

    def _grow(self, size: int) -> None:
        more = max(0, size - len(self.owner))
        self.owner = np.append(self.owner, np.full(more, _FREE, np.int32))
        self.base = np.append(self.base, np.zeros(more, np.int32))
