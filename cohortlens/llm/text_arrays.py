"""Arrow text columns as flat numpy byte arrays, and hashes of their parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Multiplier of the polynomial hash; odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: The ASCII white space bytes that separate words.
SPACES = b" \t\n\x0b\x0c\r"

#: Words of at least this many bytes get a cryptographic hash.
LONG_WORD = 256

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20, even: bool = False) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``max_bytes`` of text
    (one longer text stays whole), which bounds the memory of array work.
    With ``even``, a batch gives about equally large runs and no small rest."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = int(lengths.sum())
        size = total // max(round(total / max_bytes), 1) + 1 if even else max_bytes
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def flat_utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and the n + 1 offsets of its
    rows in it. A null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 1 << 17)
        for i, factor in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes; differences give the hash of any part."""
    powers, _ = _base_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return sums


def part_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the parts [start, end): equal bytes give equal hashes."""
    _, inverses = _base_powers(len(prefixes))
    return mix((prefixes[ends] - prefixes[starts]) * inverses[starts])


def window_hashes(prefixes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every window of ``width`` bytes, by start position."""
    _, inverses = _base_powers(len(prefixes))
    count = max(0, len(prefixes) - width)
    return mix((prefixes[width:] - prefixes[:count]) * inverses[:count])


def words(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end positions of all words, and the number of words of each
    row. Words end at separators and at the ends of rows."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    inside = table[data]
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    before = before.copy()
    after = after.copy()
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words [start, end). From about a thousand bytes on,
    different words of two letters can have equal polynomial hashes, so long
    words, which are few, are hashed one by one."""
    hashes = part_hashes(prefix_hashes(data), starts, ends)
    for i in np.flatnonzero(ends - starts >= LONG_WORD).tolist():
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lower-case the bytes A-Z; all other bytes stay."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
