"""Repeated windows in a collection of strings, by merging Burrows-Wheeler
transforms.

Each shard of strings has its own transform. Merging finds how the shards'
sorted suffixes interleave without sorting them again: starting from shard
after shard, each round moves every suffix by the symbol before it, after
which the interleave is right for one more symbol. A boundary that appears in
round k separates suffixes with a common prefix of k - 1 symbols, so after
``width`` rounds the stretches without a boundary are the repeated windows.
"""

from __future__ import annotations

import numpy as np

#: Ends every string; no UTF-8 text contains this byte.
END = 255


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order of strings that each close with END, and the symbol
    before each suffix. An END sorts first, by its place in the text."""
    n = len(text)
    ends = text == END
    rank = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + ends.sum())
    step = 1
    while True:
        key = rank * (n + 256) + np.append(rank[step:] + 1, np.zeros(min(step, n), np.int64))[:n]
        key[ends] = rank[ends] * (n + 256)
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.append(0, np.diff(key[order]) != 0))
        rank = new
        step *= 2
        if rank[order[-1]] == n - 1:
            return order, text[order - 1]


def merge_transforms(shards: list[tuple[np.ndarray, np.ndarray]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge (order, symbols) of all shards to a depth of ``width`` symbols.

    Returns the merged suffixes, as positions in the shards' joined text, and
    for each the number of its stretch: suffixes have equal numbers when their
    first ``width`` symbols are equal and belong to one string each.
    """
    sizes = [len(order) for order, _ in shards]
    starts = np.cumsum([0, *sizes[:-1]])
    suffixes = np.concatenate([order + start for (order, _), start in zip(shards, starts)])
    symbols = np.concatenate([before for _, before in shards])
    source = np.repeat(np.arange(len(shards), dtype=np.uint16 if len(shards) > 256 else np.uint8), sizes)
    closing = np.repeat(np.arange(len(shards), dtype=source.dtype), [int((before == END).sum()) for _, before in shards])
    stretch = np.zeros(len(symbols), np.int32)
    row = np.empty(len(symbols), np.int64)
    own = np.arange(len(closing), dtype=np.int32)
    for _ in range(width):
        row[np.argsort(source, kind="stable")] = np.arange(len(row))
        before = symbols[row]
        order = np.argsort(before, kind="stable")[: len(before) - len(closing)]
        moved, old = before[order], stretch[order]
        new = np.cumsum(np.append(True, (moved[1:] != moved[:-1]) | (old[1:] != old[:-1])), dtype=np.int32)
        stretch = np.concatenate([own, new[: len(order)] + np.int32(len(own) - 1)])
        source = np.concatenate([closing, source[order]])
    row[np.argsort(source, kind="stable")] = np.arange(len(row))
    return suffixes[row], stretch


def least_owner_of_windows(strings: list[bytes], owners: np.ndarray, width: int, shard_bytes: int = 1 << 15) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the strings, each followed by one END: the least
    owner of any string that contains the window starting there. Also the
    start of each string. Windows that reach an END have their own owner."""
    text = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8)
    first = np.cumsum([0, *[len(s) + 1 for s in strings]])
    owner = np.repeat(owners, np.diff(first))
    cuts = np.unique(np.append(first[np.searchsorted(first, np.arange(0, len(text), shard_bytes))], len(text)))
    shards = [transform(text[a:b]) for a, b in zip(cuts, cuts[1:])]
    suffixes, stretch = merge_transforms(shards, width)
    begins = np.flatnonzero(np.append(True, np.diff(stretch) != 0))
    least = np.minimum.reduceat(owner[suffixes], begins)
    result = np.empty(len(text), owners.dtype)
    result[suffixes] = np.repeat(least, np.diff(np.append(begins, len(stretch))))
    return result, first[:-1]
