"""Phrases whose words occur together much more often than apart.

Phrases are counted length by length. A phrase can only be frequent if all
shorter phrases in it are, so the frequent ones of each length go into a
double-array trie that all tasks get. A task walks the trie from every phrase of
its texts at once, level by level, and counts only phrases whose parts all end
in accepting states. Until they are known to be frequent, phrases are keys made
of their words' numbers; Spark groups the tasks' keys to add up their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import saved
from cohortlens.llm.phrase_trie import DEAD, PhraseTrie
from cohortlens.llm.text_arrays import ascii_lower, flat_utf8, mix, slices, words

#: Signs and line ends that no phrase crosses.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_ENDS = PIECE_ENDS + b" \t"
NO_LANGUAGE = "und"
#: Bytes of text that a task counts at once.
SLICE_BYTES = 8 << 20
#: Words of a language, about, whose phrases one group adds up.
PART_WORDS = 1_000_000


def coded_words(text: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """All words as numbers, the words that the numbers stand for, and the
    number of the piece of text that each word lies in."""
    data, offsets = flat_utf8(text)
    data = ascii_lower(data)
    starts, ends, counts = words(data, offsets, WORD_ENDS)
    cut = np.zeros(256, bool)
    cut[list(PIECE_ENDS)] = True
    piece = np.searchsorted(np.flatnonzero(cut[data]), starts) + np.repeat(np.arange(len(text)), counts)
    separator = np.ones(256, bool)
    separator[list(WORD_ENDS)] = False
    limits = np.append(0, np.cumsum(ends - starts))
    spelled = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(limits.astype(np.int64)), pa.py_buffer(data[separator[data]].tobytes())
    ).dictionary_encode()
    return spelled.indices.to_numpy(zero_copy_only=False).astype(np.int64), spelled.dictionary.cast(pa.string()), piece


def word_counts(rows: DataFrame) -> DataFrame:
    """Per language and word: lang, phrase, n. A null phrase has the number of
    all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in texts_by_language(batches):
            codes, spelled, _ = coded_words(text)
            counts = np.append(np.bincount(codes, minlength=len(spelled)), len(codes))
            phrases = pa.concat_arrays([spelled, pa.array([None], pa.string())])
            out = [pa.array([lang] * len(phrases), pa.string()), phrases, pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(out, names=["lang", "phrase", "n"])

    return rows.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """Runs of texts in one language. They are long, as each one's words are
    looked up in the whole vocabulary."""
    for part in slices(batches, "text", SLICE_BYTES):
        for lang in part.column("lang").unique().to_pylist():
            yield lang, part.filter(pc.equal(part.column("lang"), lang)).column("text")
        pa.default_memory_pool().release_unused()


def _key_type(length: int, size: int) -> np.dtype:
    return np.dtype(np.int64 if size**length < 1 << 63 else f"V{4 * length}")


def phrase_keys(numbers: list[np.ndarray], size: int) -> np.ndarray:
    """One key for each phrase, given by the numbers of its first words, second
    words and so on out of ``size`` words: an integer, or bytes if that is too
    small. Different phrases have different keys."""
    kind = _key_type(len(numbers), size)
    if kind != np.int64:
        return np.stack(numbers, axis=1).astype(">u4").view(kind)[:, 0]
    keys = numbers[0]
    for more in numbers[1:]:
        keys = keys * size + more
    return keys


def phrase_numbers(keys: np.ndarray, length: int, size: int) -> list[np.ndarray]:
    """The words' numbers that ``phrase_keys`` joined."""
    if keys.dtype != np.int64:
        return list(keys.view(">u4").reshape(-1, length).T.astype(np.int64))
    numbers = []
    for _ in range(length - 1):
        keys, last = np.divmod(keys, size)
        numbers.append(last)
    return [keys, *reversed(numbers)]


def count_phrases(
    text: pa.Array, length: int, vocabulary: pa.Array, trie: PhraseTrie | None, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the distinct phrases of ``length`` known words, and their counts.
    With a trie, only phrases whose parts of ``depth`` words are all in it."""
    codes, spelled, piece = coded_words(text)
    known = pc.fill_null(pc.index_in(spelled, value_set=vocabulary), DEAD)
    numbers = known.to_numpy(zero_copy_only=False).astype(np.int64)[codes]
    n = max(0, len(codes) - length + 1)
    good = piece[:n] == piece[length - 1 :][:n]
    for i in range(length):
        good &= numbers[i : i + n] != DEAD
    at = np.flatnonzero(good)
    keys, counts = np.unique(phrase_keys([numbers[at + i] for i in range(length)], len(vocabulary)), return_counts=True)
    if trie is not None:
        each = phrase_numbers(keys, length, len(vocabulary))
        good = np.ones(len(keys), bool)
        for i in range(length - depth + 1):
            good[good] = trie.walk([words[good] for words in each[i : i + depth]]) != DEAD
        keys, counts = keys[good], counts[good]
    return keys, counts


def phrase_counts(
    rows: DataFrame,
    length: int,
    min_count: int,
    vocabulary: dict[str, pa.Array],
    parts: dict[str, int],
    tries: dict[str, PhraseTrie] | None = None,
    depth: int = 0,
) -> DataFrame:
    """Per language and phrase of ``length`` words with at least ``min_count``
    occurrences: lang, phrase, n. The ``vocabulary`` has each language's
    frequent words.

    Tasks pass on keys and counts in arrays, one for each of the language's
    ``parts``, and phrases are spelled out only once they are known to be frequent.
    """
    # a broadcast of its own is read straight into arrays; in the function it would be held twice
    sent = rows.sparkSession.sparkContext.broadcast((vocabulary, tries))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, tries = sent.value
        for lang, text in texts_by_language(batches):
            if lang not in vocabulary:
                continue
            keys, counts = count_phrases(text, length, vocabulary[lang], tries and tries[lang], depth)
            mixed = np.zeros(len(keys), np.uint64)
            for words in phrase_numbers(keys, length, len(vocabulary[lang])):
                mixed = mix(mixed + words.astype(np.uint64) + np.uint64(1))
            part = (mixed % np.uint64(parts[lang])).astype(np.uint16 if parts[lang] <= 1 << 16 else np.int64)
            order = np.argsort(part, kind="stable")
            found, first = np.unique(part[order], return_index=True)
            keys, counts = np.split(keys[order], first[1:]), np.split(counts[order].astype(np.uint32), first[1:])
            out = [
                pa.array([lang] * len(found), pa.string()),
                pa.array(found.astype(np.int64)),
                pa.array([some.tobytes() for some in keys[: len(found)]], pa.binary()),
                pa.array([some.tobytes() for some in counts[: len(found)]], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(out, names=["lang", "part", "keys", "counts"])

    def add_up(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lang = group[0].as_py()
        words = sent.value[0][lang]
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), _key_type(length, len(words)))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32)[order]
        counts = np.add.reduceat(counts, first, dtype=np.int64)
        often = counts >= min_count
        each = phrase_numbers(keys[first[often]], length, len(words))
        phrases = pc.binary_join_element_wise(*[words.take(pa.array(numbers)) for numbers in each], " ")
        return pa.table({"lang": pa.array([lang] * len(phrases), pa.string()), "phrase": phrases, "n": counts[often]})

    counted = rows.mapInArrow(count, "lang string, part long, keys binary, counts binary")
    return counted.groupBy("lang", "part").applyInArrow(add_up, "lang string, phrase string, n long")


def phrases_by_language(table: DataFrame) -> dict[str, pa.Array]:
    """The phrases stay in Arrow arrays, which take a few bytes more than their letters."""
    found = table.where("phrase is not null").select("lang", "phrase").toArrow().combine_chunks()
    return {
        lang: pa.concat_arrays(found["phrase"].filter(pc.equal(found["lang"], lang)).chunks).cast(pa.string())
        for lang in found["lang"].unique().to_pylist()
    }


def frequent_phrases(rows: DataFrame, folder: str, min_count: int, longest: int, trie_limit: int) -> list[DataFrame]:
    """Tables of phrases with at least ``min_count`` occurrences, by length from
    1. In the first, a null phrase has the number of all words.

    The frequent phrases of a length go into the tries only while the tries
    hold at most ``trie_limit`` phrases. Beyond that, longer phrases are
    counted without that check, which passes on more keys and finds the same.
    """
    enough = (F.col("n") >= min_count) | F.col("phrase").isNull()
    frequent = [saved(word_counts(rows).where(enough), f"{folder}/words1")]
    vocabulary = phrases_by_language(frequent[0])
    parts = {row["lang"]: 1 + row["n"] // PART_WORDS for row in frequent[0].where("phrase is null").collect()}
    size, tries, depth = sum(map(len, vocabulary.values())), None, 0
    for length in range(2, longest + 1):
        if length > 2:
            size += frequent[-1].count()
        if size <= trie_limit:
            if length == 2:
                tries = {lang: PhraseTrie(words) for lang, words in vocabulary.items()}
            else:
                for lang, phrases in phrases_by_language(frequent[-1]).items():
                    numbers = tries[lang].numbers(pc.split_pattern(phrases, " ").flatten())
                    tries[lang].extend(list(numbers.reshape(-1, length - 1).T))
            depth = length - 1
        found = phrase_counts(rows, length, min_count, vocabulary, parts, tries if depth > 1 else None, depth)
        frequent.append(saved(found, f"{folder}/words{length}"))
    return frequent


def weakest_cuts(candidates: DataFrame, parts: DataFrame) -> DataFrame:
    """The candidates (lang, phrase, a, spelled) with l, r and score of the cut
    with the lowest score, the earliest of equal ones. ``parts`` has the counts
    of all frequent phrases, which include both sides of every cut."""
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("spelled") - 1)).alias("k"))
    cuts = cuts.select(
        "lang",
        "phrase",
        "a",
        "k",
        F.expr("array_join(slice(spelled, 1, k), ' ')").alias("left"),
        F.expr("array_join(slice(spelled, k + 1, size(spelled)), ' ')").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        counted = parts.select(F.col("lang").alias("in"), F.col("phrase").alias("part"), F.col("n").alias(name))
        cuts = cuts.join(counted, (F.col("lang") == F.col("in")) & (F.col(side) == F.col("part"))).drop("in", "part")
    # decimals hold the products exactly: counts have at most 15 digits
    whole = {name: F.col(name).cast("decimal(15,0)") for name in "alr"}
    cuts = cuts.withColumns({"aa": whole["a"] * whole["a"] * F.lit(1_000_000).cast("decimal(7,0)"), "lr": whole["l"] * whole["r"]})
    lowest = F.min(F.struct(F.expr("aa div lr").alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mostly_inside_longer(candidates: DataFrame, percent: int) -> DataFrame:
    """The phrases (lang, phrase) that lie inside a longer candidate at least
    ``percent`` percent of the time."""
    size = F.size("spelled")
    inside = candidates.where(size > 2).select(
        F.col("lang").alias("in"),
        F.col("a").alias("longer"),
        F.explode(
            F.expr(
                "flatten(transform(sequence(2, size(spelled) - 1), n -> transform(sequence(1, size(spelled) - n + 1),"
                " i -> array_join(slice(spelled, i, n), ' '))))"
            )
        ).alias("part"),
    )
    most = inside.groupBy("in", "part").agg(F.max("longer").alias("longer"))
    same = (F.col("lang") == F.col("in")) & (F.col("phrase") == F.col("part"))
    return candidates.join(most, same).where(100 * F.col("longer") >= percent * F.col("a")).select("lang", "phrase")


def _first_per_language(found: DataFrame, order: list[Column], top: int) -> DataFrame:
    """``rank`` and the first ``top`` rows of each language. Each language is cut
    down in many parts first, so that one task never sorts all its phrases."""
    part = F.pmod(F.xxhash64("phrase"), F.lit(128))
    some = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    some = some.where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top)


def find_collocations(
    documents: DataFrame,
    folder: str,
    min_count: int = 10,
    longest: int = 3,
    inside_percent: int = 50,
    top: int = 2000,
    trie_limit: int = 2_000_000,
    lang_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language: lang,
    rank, phrase, a (occurrences), l and r (those of the two sides of its
    weakest cut), n (all words of the language) and score, a million times
    a * a / (l * r), rounded down.

    Only phrases with ``min_count`` occurrences count, and not those that lie
    in a longer such phrase ``inside_percent`` percent of the time. A-Z is
    lower-cased; words end at spaces and tabs, phrases at punctuation and line
    ends. A null language counts as ``und``, null texts as empty; repeated rows
    count each time. Languages without phrases have no rows. ``folder`` is a
    new folder for the tables of frequent phrases.
    """
    rows = documents.select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_column).cast("string").alias("text")
    )
    frequent = frequent_phrases(rows, folder, min_count, longest, trie_limit)
    parts, longer = frequent[0], frequent[1]
    for table in frequent[2:]:
        parts, longer = parts.union(longer), longer.union(table)
    candidates = longer.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("spelled"))
    free = candidates.join(mostly_inside_longer(candidates, inside_percent), ["lang", "phrase"], "left_anti")
    totals = frequent[0].where("phrase is null").select("lang", "n")
    found = weakest_cuts(free, parts).join(totals, "lang")
    ranked = _first_per_language(found, [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
