"""Similarity fingerprints of documents from their most improbable features.

Features are windows of 16 bytes. The entropy of each window is rounded to a
level, and levels that are rare in the corpus rank first. In every run of 16
neighbouring windows the best-ranked one gets a vote, and windows with enough
votes are inserted into a Bloom filter; a full filter is followed by the next.
The beginnings of a text, of 1 to 15 bytes, are features as well, so that texts
with few windows or none keep a likeness to a copy whose end was changed.
Two fingerprints are compared by the bits that their filters share, above
what chance would give.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_arrays import flat_utf8, part_hashes, prefix_hashes, slices, window_hashes

WIDTH = 16
#: Levels of entropy from 0 to 6 bits.
LEVELS = 256
#: Bits of one Bloom filter, features it takes, and bits set by a feature.
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 160, 5
VOTES = 4
#: count * log2(count) in units of 2**-16, by count.
_TERMS = np.array([round(n * np.log2(n) * 65536) if n else 0 for n in range(WIDTH + 1)], np.int64)
_NO_ID = -(1 << 63)
_COMPARED = (
    "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)
_NAMES = [column.split()[0] for column in _COMPARED.split(",")]
#: Bits set in a byte.
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint16)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level, 0 to LEVELS - 1, of every window by start position.

    Moving a window by one byte changes the count of two byte values only;
    those counts come from comparing the text with itself at each distance.
    """
    n = len(data) - WIDTH + 1
    if n < 1:
        return np.empty(0, np.uint8)
    later, earlier = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for distance in range(1, WIDTH):
        same = (data[distance:] == data[:-distance]).view(np.uint8)
        later[:-distance] += same
        earlier[distance:] += same
    steps = np.empty(n, np.int64)
    steps[0] = _TERMS[np.bincount(data[:WIDTH])].sum()
    leaving, entering = later[: n - 1], earlier[WIDTH:]
    steps[1:] = _TERMS[leaving - 1] - _TERMS[leaving] + _TERMS[entering] - _TERMS[entering - 1]
    entropy = round(np.log2(WIDTH) * 65536) - np.cumsum(steps) // WIDTH
    return np.clip(entropy * LEVELS // (6 * 65536 + 1), 0, LEVELS - 1).astype(np.uint8)


def entropy_histogram(documents: DataFrame) -> np.ndarray:
    """How many windows of all texts have each entropy level."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for part in slices(batches, "text"):
            data, offsets = flat_utf8(part.column("text"))
            levels = entropy_levels(data)
            inside = np.ones(len(levels) + WIDTH, bool)
            for back in range(1, WIDTH):  # windows that cross into the next text
                inside[np.maximum(offsets[1:] - back, 0)] = False
            total += np.bincount(levels[inside[: len(levels)]], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS), pa.int64()), pa.array(total)], names=["level", "n"])

    rows = documents.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n")).collect()
    histogram = np.zeros(LEVELS, np.int64)
    for level, n in rows:
        histogram[level] = n
    return histogram


def rarity_ranks(histogram: np.ndarray) -> np.ndarray:
    """The rank of each level, rarest first. Levels of under 1.5 bits
    are mostly repeated signs and rank last."""
    order = np.lexsort((np.arange(LEVELS), histogram, np.arange(LEVELS) < LEVELS // 4))
    ranks = np.empty(LEVELS, np.int64)
    ranks[order] = np.arange(LEVELS)
    return ranks


def fingerprint(data: np.ndarray, ranks: np.ndarray) -> bytes:
    """The chained Bloom filters of a text's bytes. An empty text has none."""
    if len(data) == 0:
        return b""
    prefixes = prefix_hashes(data)
    ends = np.arange(1, min(len(data), WIDTH - 1) + 1)
    features = part_hashes(prefixes, np.zeros_like(ends), ends)
    levels = entropy_levels(data)
    if len(levels):
        key = ranks[levels] << 32 | np.arange(len(levels))
        reach = 1
        while reach < WIDTH and len(key) > reach:  # least key of 2, 4, ... 16 neighbours
            key = np.minimum(key[:-reach], key[reach:])
            reach *= 2
        chosen, votes = np.unique(key & 0xFFFFFFFF, return_counts=True)
        enough = votes >= min(VOTES, votes.max())
        features = np.append(features, part_hashes(prefixes, chosen[enough], chosen[enough] + WIDTH))
    _, first = np.unique(features, return_index=True)
    features = features[np.sort(first)]
    filters = np.arange(len(features)) // FILTER_FEATURES
    bits = np.zeros((filters[-1] + 1, FILTER_BITS), bool)
    for i in range(FEATURE_BITS):
        bits[filters, (features >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS] = True
    return np.packbits(bits).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """0 (nothing in common beyond chance) to 1 (one's features all occur in
    the other). Two empty fingerprints are alike."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.frombuffer(x, np.uint8).reshape(-1, FILTER_BITS // 8) for x in sorted((one, other), key=lambda x: (len(x), x)))
    in_a, in_b = _ONES[a].sum(1, dtype=np.int64), _ONES[b].sum(1, dtype=np.int64)
    shared = np.array([_ONES[row & b].sum(1, dtype=np.int64) for row in a])
    chance = in_a[:, None] * in_b[None, :] / FILTER_BITS
    least = np.minimum(in_a[:, None], in_b[None, :])
    above = np.clip((shared - chance) / np.maximum(least - chance, 1), 0, 1)
    return float(np.average(above.max(1), weights=in_a))


def encoded(digest: bytes) -> str:
    return base64.b64encode(digest).decode()


def compare_with_next(documents: DataFrame, ranks: np.ndarray, partitions: int) -> DataFrame:
    """Fingerprints of every text and of an edited copy of it, and how alike
    they are to the original's.

    Rows are taken by falling ``doc_id``; after the last comes the first. The
    edited copy has the last third of its characters replaced by as many from
    the start of the next text. Columns: doc_id, n_chars, edited_text,
    fingerprint, edited_fingerprint, near_edited, near_next.

    Rows are dealt into ``partitions`` ranges of ids. The first row of each
    range also goes to the range before it, which thus knows its successor;
    only those ids, one for each range, pass through the driver. Null texts are
    empty; rows with a null id come last, and rows that share an id in the order of
    their texts. An empty table gives no rows.
    """
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text")
    )
    shares = [i / partitions for i in range(1, partitions)] or [0.5]
    cuts = sorted(set(rows.select(F.percentile_approx("id", shares, 10 * partitions)).first()[0] or []))
    above = F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut > F.col("id")) if cuts else F.array()
    rows = rows.withColumn("range", F.size(above))
    heads = rows.groupBy("range").agg(F.max("id")).orderBy("range").collect()
    before = [(head, heads[i - 1]["range"]) for i, (_, head) in enumerate(heads)]
    copied = F.broadcast(documents.sparkSession.createDataFrame(before, "head long, before int"))
    copies = F.array(F.struct("range", F.lit(False).alias("extra")), F.struct(F.col("before").alias("range"), F.lit(True).alias("extra")))
    dealt = (
        rows.join(copied, F.col("id") == F.col("head"), "left")
        .select("id", "text", F.explode(copies).alias("copy"))
        .select("copy.*", "id", "text")
        .where("range is not null")
        .repartitionById(len(cuts) + 1, F.col("range"))
        .sortWithinPartitions("extra", F.desc("id"), "text")
        .select("extra", "id", "text")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for part in slices(batches, "text"):
            out = []
            for extra, doc_id, text in zip(*(column.to_pylist() for column in part.columns)):
                if last is not None and not last[0]:
                    own, digest = last[2], last[3]
                    after = fingerprint(np.frombuffer(text.encode(), np.uint8), ranks)
                    replaced = len(own) // 3
                    edited = own[: len(own) - replaced] + text[:replaced]
                    changed = fingerprint(np.frombuffer(edited.encode(), np.uint8), ranks)
                    out.append(
                        (
                            None if last[1] == _NO_ID else last[1],
                            len(own),
                            edited,
                            encoded(digest),
                            encoded(changed),
                            likeness(digest, changed),
                            likeness(digest, after),
                        )
                    )
                else:
                    after = fingerprint(np.frombuffer(text.encode(), np.uint8), ranks)
                last = (extra, doc_id, text, after)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) if i else pa.array(x, pa.int64()) for i, x in enumerate(zip(*out))], names=_NAMES)

    return dealt.mapInArrow(compare, _COMPARED)
