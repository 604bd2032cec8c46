"""Groups of near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles. Of 1024 minima over that set
two hashed bits each are kept, as two bit planes. The first 128 minima also give
32 band keys of four minima each; documents that share a band key are
candidates. Counting equal bits estimates their similarity, corrected for
bits that agree by chance, and drops candidates that are clearly apart. The
others are compared on their full sets, and links that hold make the groups.

A pair at the threshold of 0.75 is missed with a probability of about one in
100,000. Groups may be large: documents with equal sets are handled as one,
each document first tries a few likely partners, and only candidates that are
then still in different groups are all compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components, saved
from cohortlens.llm.text_arrays import ascii_lower, flat_utf8, mix, slices, word_hashes, words
from cohortlens.session import run_dir

SHINGLE_WORDS = 5
MINIMA, BANDS, BAND_MINIMA = 1024, 32, 4
#: A band with more documents than this is compared in blocks of about this size.
BLOCK_ROWS = 8192
_NO_ID = (1 << 63) - 1
_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64) << np.uint64(7)).astype(np.uint32) | np.uint32(1)
_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. For sets as small as a text's, sorting takes a
    fraction of the time of ``np.unique``, which fills a hash table first."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def shingle_sets(text: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. Words are separated by
    ASCII white space and A-Z are lower-cased; fewer than five words make one
    shingle, none make an empty set."""
    data, offsets = flat_utf8(text)
    data = ascii_lower(data)
    starts, ends, counts = words(data, offsets)
    word = word_hashes(data, starts, ends)
    size = SHINGLE_WORDS
    runs = sum(word[i : max(0, len(word) - size + 1 + i)] * _PLACES[i] for i in range(size))
    runs = mix(runs) if len(word) >= size else np.empty(0, np.uint64)
    sets, first = [], 0
    for count in counts.tolist():
        if count >= size:
            sets.append(distinct(runs[first : first + count - size + 1]))
        elif count:
            with np.errstate(over="ignore"):
                sets.append(mix((word[first : first + count] * _PLACES[:count]).sum(keepdims=True) + np.uint64(count)))
        else:
            sets.append(np.empty(0, np.uint64))
        first += count
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 256):
        np.minimum(least, (values[start : start + 256, None] * _FACTORS).min(0), out=least)
    return least


def kept_bits(least: np.ndarray) -> np.ndarray:
    """A number from 0 to 3 for each minimum. The minima are products with odd
    factors, whose low bits agree for all factors at once when those of two
    shingles do; hashed, each pair of minima agrees by chance on its own."""
    return (mix(least.astype(np.uint64)) >> np.uint64(62)).astype(np.uint8)


def signatures(documents: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): the size of its set, a key of the whole set,
    its band keys and its bit planes."""
    band = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"))
            least = np.array([minima(s) for s in sets]).reshape(-1, MINIMA)
            fours = least[:, : BANDS * BAND_MINIMA].reshape(-1, BANDS, BAND_MINIMA).astype(np.uint64)
            keys = mix(mix(fours[:, :, 0] | fours[:, :, 1] << np.uint64(32)) ^ (fours[:, :, 2] | fours[:, :, 3] << np.uint64(32)) ^ band)
            bits = np.array([kept_bits(x) for x in least], np.uint8).reshape(-1, MINIMA)
            planes = np.hstack([np.packbits(bits >> i & 1, axis=1).view(np.int64) for i in (0, 1)])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                    pa.array(list(planes), pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands", "planes"],
            )

    return documents.mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>, planes array<long>"
    )


def equal_minima(one: Column, other: Column) -> Column:
    """How many minima agree in both kept bits."""
    half = MINIMA // 64
    differ = [F.bit_count(one[i].bitwiseXOR(other[i]).bitwiseOR(one[i + half].bitwiseXOR(other[i + half]))) for i in range(half)]
    return F.lit(MINIMA) - sum(differ[1:], differ[0])


def least_equal(similarity: float) -> int:
    """The number of equal minima that a pair of this similarity reaches all
    but a few times in a million: two bits agree by chance one time in four."""
    agree = 0.25 + 0.75 * similarity
    return math.floor(MINIMA * agree - 4.5 * math.sqrt(MINIMA * agree * (1 - agree)))


def confirmed_links(pairs: DataFrame, texts: DataFrame, percent: int, path: str) -> DataFrame:
    """The pairs (a, b) whose full sets have a Jaccard similarity of at least
    ``percent`` / 100. ``texts`` has the texts (doc_id, text) of both."""
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b"
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kept = None, None
        for part in slices(batches, "text"):
            links = []
            a, b = part.column("a").to_pylist(), part.column("b").to_pylist()
            change = [i for i, x in enumerate(b) if x != (b[i - 1] if i else last)]
            others = shingle_sets(part.column("other").take(pa.array(change, pa.int64())))
            others = dict(zip(change, others))
            for i, one in enumerate(shingle_sets(part.column("text"))):
                kept = others.get(i, kept)
                shared = len(np.intersect1d(one, kept, assume_unique=True))
                if 100 * shared >= percent * (len(one) + len(kept) - shared):
                    links.append((a[i], b[i]))
            last = b[-1]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return saved(both.select("a", "b", "text", "other").mapInArrow(confirm, "a long, b long"), path)


def likely_partners(members: DataFrame, planes: DataFrame, enough: int, most: int = 4) -> DataFrame:
    """For each document, up to ``most`` pairs with the likeliest of the
    documents picked at random from its buckets, one from each."""
    picked = members.groupBy("band").agg(F.min_by("doc", F.xxhash64("doc", "band")).alias("other"))
    pairs = members.join(picked, "band").where("doc <> other").select("doc", "other").distinct()
    one = planes.select("doc", F.col("planes").alias("p"))
    other = planes.select(F.col("doc").alias("other"), F.col("planes").alias("q"))
    pairs = pairs.join(one, "doc").join(other, "other").withColumn("equal", equal_minima(F.col("p"), F.col("q")))
    best = F.slice(F.sort_array(F.collect_list(F.struct("equal", "other")), False), 1, most)
    chosen = pairs.where(F.col("equal") >= enough).groupBy("doc").agg(best.alias("best"))
    chosen = chosen.select("doc", F.explode("best.other").alias("other"))
    return chosen.select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct()


def in_blocks(members: DataFrame, rows: int) -> tuple[DataFrame, DataFrame]:
    """Two copies of ``members`` to join on (band, x, y). Each band's ``n``
    documents are dealt into blocks of about ``rows``; any two documents of a
    band meet in exactly one pair of blocks, so a crowded band is shared by
    many tasks."""
    blocks = F.ceil(F.col("n") / rows)
    own, every = F.pmod(F.xxhash64("doc"), blocks), F.sequence(F.lit(0).cast("long"), blocks - 1)
    return (
        members.select("*", own.alias("x"), F.explode(every).alias("y")),
        members.select("*", own.alias("y"), F.explode(every).alias("x")),
    )


def near_duplicates(
    documents: DataFrame, percent: int = 75, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row: doc_id, n_shingles, component_id (the smallest id that
    can be reached over links between documents whose sets have a Jaccard
    similarity of at least ``percent`` / 100) and kept (true for that
    smallest one).

    Texts without words, and null texts, link with nothing. Rows that share
    an id count as one document, so all of them stay or go. Null ids count
    as one document after all others, and stay null. Only the id and text
    columns are read; an empty table gives no rows.
    """
    folder = run_dir(documents.sparkSession, "near_dedup")
    known = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )
    signed = saved(signatures(known), f"{folder}/signatures")
    filled = signed.where("n_shingles > 0")
    firsts = filled.groupBy("set_key").agg(F.min("doc_id").alias("doc"))
    same = saved(filled.select("doc_id", "set_key").join(firsts, "set_key").select("doc_id", "doc"), f"{folder}/same")
    single = filled.join(firsts, "set_key").where("doc_id = doc").dropDuplicates(["set_key"])
    banded = single.select("doc", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = saved(banded.join(shared, "band"), f"{folder}/members")
    candidates = saved(members.select("doc").distinct(), f"{folder}/candidates")
    planes = single.select("doc", "n_shingles", "bands", "planes").join(candidates, "doc", "left_semi")
    planes = saved(planes, f"{folder}/planes")
    texts = known.join(candidates, F.col("doc_id") == F.col("doc"), "left_semi")
    texts = saved(texts, f"{folder}/texts")

    enough = least_equal(percent / 100)
    tried = saved(likely_partners(members, planes, enough), f"{folder}/tried")
    links = confirmed_links(tried, texts, percent, f"{folder}/first")
    groups = connected_components(links, f"{folder}/groups").withColumnRenamed("node", "doc")

    grouped = members.join(groups, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    open_bands = grouped.groupBy("band").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n")
    )
    open_bands = open_bands.where("least < most").select("band", "n")
    apart = saved(grouped.join(open_bands, "band").join(planes, "doc"), f"{folder}/apart")
    one, other = in_blocks(apart, BLOCK_ROWS)
    one, other = one.alias("one"), other.alias("other")
    sizes = F.array(F.col("one.n_shingles"), F.col("other.n_shingles"))
    rest = one.join(
        other,
        (F.col("one.band") == F.col("other.band"))
        & (F.col("one.x") == F.col("other.x"))
        & (F.col("one.y") == F.col("other.y"))
        & (F.col("one.doc") < F.col("other.doc"))
        & (F.col("one.component") != F.col("other.component"))
        & (100 * F.array_min(sizes) >= percent * F.array_max(sizes))
        & (equal_minima(F.col("one.planes"), F.col("other.planes")) >= enough)
        & (F.array_min(F.array_intersect("one.bands", "other.bands")) == F.col("one.band")),  # each pair once
    )
    rest = rest.select(F.col("one.doc").alias("a"), F.col("other.doc").alias("b")).join(tried, ["a", "b"], "left_anti")
    more = confirmed_links(saved(rest, f"{folder}/rest"), texts, percent, f"{folder}/second")
    pairs = links.union(more).union(same.where("doc_id <> doc").toDF("a", "b"))
    final = connected_components(pairs, f"{folder}/final")

    found = signed.select("doc_id", "n_shingles").join(final, F.col("doc_id") == F.col("node"), "left")
    component = F.coalesce("component", "doc_id")
    return found.select(
        F.nullif(F.col("doc_id"), F.lit(_NO_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif(component, F.lit(_NO_ID)).alias("component_id"),
        (F.col("doc_id") == component).alias("kept"),
    )
