"""What each of several quality filters removes, in every order of applying them.

One pass of a byte transducer over a text counts its words, capitals, code
points and symbols, and puts the spans of its words into a hash table that
compares bytes before it takes two words for the same. Filters are conditions
on these counts. Documents that fail the same filters behave alike in every
order, so they are counted first, and the orders are worked out on the counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_arrays import SPACES, flat_utf8, part_hashes, prefix_hashes, slices

#: Classes of bytes. A continuation byte belongs to the code point before it.
SPACE, PLAIN, CAPITAL, SYMBOL, CONTINUATION = range(5)
#: States of the transducer.
BETWEEN_WORDS, IN_WORD = range(2)
#: What a step can report, as bits.
WORD_STARTS, WORD_ENDS, POINT, IS_CAPITAL, IS_SYMBOL = 1, 2, 4, 8, 16

#: The state after a byte, by its class. It is the same from either state, so
#: the states after all bytes of many texts can be looked up at once.
NEXT = np.array([BETWEEN_WORDS, IN_WORD, IN_WORD, IN_WORD, IN_WORD], np.uint8)
#: What a byte reports, by the state before it and its class.
REPORT = np.array(
    [
        [POINT, WORD_STARTS | POINT, WORD_STARTS | POINT | IS_CAPITAL, WORD_STARTS | POINT | IS_SYMBOL, WORD_STARTS],
        [POINT | WORD_ENDS, POINT, POINT | IS_CAPITAL, POINT | IS_SYMBOL, 0],
    ],
    np.uint8,
)

COUNTS = "doc_id long, n_words long, n_distinct long, n_capitals long, n_chars long, n_symbols long, digest binary"


def byte_classes(symbols: bytes) -> np.ndarray:
    """The class of each byte; ``symbols`` are the ASCII signs to count."""
    table = np.full(256, PLAIN, np.uint8)
    table[0x80:0xC0] = CONTINUATION
    table[ord("A") : ord("Z") + 1] = CAPITAL
    table[list(symbols)] = SYMBOL
    table[list(SPACES)] = SPACE
    return table


def run_transducer(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reports of all bytes, and the starts and ends of all words. Every row of
    ``data`` starts between words, and its end ends a word."""
    kind = classes[data]
    state = NEXT[kind]
    before = np.zeros(len(data), np.uint8)
    before[1:] = state[:-1]
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = BETWEEN_WORDS
    report = REPORT[before, kind]
    last = offsets[1:][filled]
    ends = np.concatenate([np.flatnonzero(report & WORD_ENDS), last[state[last - 1] == IN_WORD]])
    return report, np.flatnonzero(report & WORD_STARTS), np.sort(ends)


def same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the spans of the given sizes at ``a`` and ``b`` hold the same bytes."""
    same = np.ones(len(a), bool)
    short = np.flatnonzero(sizes <= 32)
    at = 0
    while len(short):
        same[short] &= data[a[short] + at] == data[b[short] + at]
        at += 1
        short = short[same[short] & (sizes[short] > at)]
    for i in np.flatnonzero(sizes > 32):
        same[i] = np.array_equal(data[a[i] : a[i] + sizes[i]], data[b[i] : b[i] + sizes[i]])
    return same


def first_of_their_kind(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which words do not occur earlier in their row.

    All words go into one open-addressing table at once. Of those that want a
    free slot the earliest gets it; the others are compared with the holder,
    byte by byte, and go on to the next slot if they differ.
    """
    first, sizes = np.zeros(len(starts), bool), ends - starts
    mask = (1 << (2 * len(starts)).bit_length()) - 1
    row_factor = np.uint64(0x9E3779B97F4A7C15)
    hashes = part_hashes(prefix_hashes(data), starts, ends) + rows.astype(np.uint64) * row_factor
    slot = (hashes >> np.uint64(20)).astype(np.int64) & mask
    holders = np.full(mask + 1, -1)
    left = np.arange(len(starts))
    while len(left):
        free = left[holders[slot[left]] < 0][::-1]
        holders[slot[free]] = free  # the last value written stays: the earliest word
        holder = holders[slot[left]]
        first[left[holder == left]] = True
        alike = (rows[holder] == rows[left]) & (sizes[holder] == sizes[left]) & (hashes[holder] == hashes[left])
        other = np.flatnonzero(alike & (holder != left))
        alike[other] = same_bytes(data, starts[holder[other]], starts[left[other]], sizes[left[other]])
        left = left[~alike]
        slot[left] = (slot[left] + 1) & mask
    return first


def text_counts(text: pa.Array, classes: np.ndarray) -> list[np.ndarray]:
    """Per text: words, distinct words, capitals, code points and symbols."""
    data, offsets = flat_utf8(text)
    report, starts, ends = run_transducer(data, offsets, classes)
    words = np.diff(np.searchsorted(starts, offsets))
    rows = np.repeat(np.arange(len(text)), words)
    distinct = np.bincount(rows[first_of_their_kind(data, starts, ends, rows)], minlength=len(text))

    def per_row(bit: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(report & bit), offsets))

    return [words, distinct, per_row(IS_CAPITAL), per_row(POINT), per_row(IS_SYMBOL)]


def count_texts(
    documents: DataFrame, symbols: str, keep: list[str] | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: doc_id, n_words, n_distinct (case-sensitive), n_capitals (A-Z),
    n_chars (code points), n_symbols, digest (SHA-256 of the text), and the
    columns named in ``keep`` as text. Null texts count as empty. Words are
    runs of anything but ASCII white space. Each repeated row gives a row."""
    keep = keep or []
    kept = [f"kept{i}" for i in range(len(keep))]
    classes = byte_classes(symbols.encode("ascii"))
    rows = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
        *[F.col(c).cast("string").alias(k) for c, k in zip(keep, kept)],
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            text = part.column("text")
            digests = [hashlib.sha256((t or "").encode()).digest() for t in text.to_pylist()]
            out = [part.column("doc_id"), *[pa.array(c, pa.int64()) for c in text_counts(text, classes)], pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays([*out, *[part.column(k) for k in kept]], names=names)

    schema = COUNTS + "".join(f", {k} string" for k in kept)
    names = [field.split()[0] for field in schema.split(", ")]
    counted = rows.mapInArrow(count, schema)
    return counted.withColumnsRenamed(dict(zip(kept, keep)))


def later_copies(counted: DataFrame) -> DataFrame:
    """The rows with ``is_copy``: whether a smaller doc_id has the same text. A
    null doc_id has no smaller one. The join is on text and id together, so a
    text with many copies is spread over all tasks."""
    first = counted.groupBy(F.col("digest").alias("first_digest")).agg(F.min("doc_id").alias("first_id"))
    here = (F.col("doc_id") == F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
    copy = F.col("doc_id").isNotNull() & F.col("first_id").isNull()
    return counted.join(first, here, "left").withColumn("is_copy", copy).drop("first_digest", "first_id")


def audit_filters(rows: DataFrame, filters: dict[str, Column], part: str, marks: dict[str, Column]) -> DataFrame:
    """Apply ``filters`` (one letter: the condition under which a row fails) in
    every order, separately for each value of the column ``part``.

    One row per part, filter_order and step, zeros included: kept (rows left
    after the step), removed (rows that it removes), redundant (rows that fail
    its filter but went earlier), unique_fails (rows that fail this filter
    only), one count per entry of ``marks`` (removed rows with that condition),
    and shapley, the sum of ``removed`` of the step's filter over all orders. A
    condition that is null does not fail a row. An empty table gives no rows.
    """
    fails = F.concat(*[F.when(failed, letter).otherwise("") for letter, failed in filters.items()])
    cells = rows.groupBy(F.col(part).alias("part"), fails.alias("fails")).agg(
        F.count("*").alias("n"), *[F.count_if(condition).alias(f"{name}_n") for name, condition in marks.items()]
    )
    orders = ["".join(order) for order in permutations(filters)]
    steps = (
        cells.withColumn("filter_order", F.explode(F.lit(orders)))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
        .withColumn("filter", F.expr("substr(filter_order, step, 1)"))
        .withColumn("failed", F.expr("contains(fails, filter)"))
        .withColumn("gone", F.expr("translate(fails, substr(filter_order, 1, step - 1), '') <> fails"))
    )

    def total(condition: str, count: str = "n") -> Column:
        return F.sum(F.when(F.expr(condition), F.col(count)).otherwise(0))

    counted = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total("not failed and not gone").alias("kept"),
        total("failed and not gone").alias("removed"),
        total("failed and gone").alias("redundant"),
        total("fails = filter").alias("unique_fails"),
        *[total("failed and not gone", f"{name}_n").alias(name) for name in marks],
    )
    shapley = counted.groupBy(F.col("part").alias("p"), F.col("filter").alias("f")).agg(F.sum("removed").alias("shapley"))
    same = F.col("part").eqNullSafe(F.col("p")) & (F.col("filter") == F.col("f"))
    return counted.join(shapley, same).drop("p", "f", "filter")
