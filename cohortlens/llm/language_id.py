"""Languages of a text, as a mixture whose shares are fitted per document.

Each language is a distribution over hashed letter trigrams, learned from
labelled texts. For a document, expectation-maximisation finds the shares of
a set of languages that make its trigrams likeliest. The set starts with the
best single language and grows while another language raises the likelihood
by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.llm.sampling import sample_per_class
from cohortlens.llm.text_arrays import ascii_lower, flat_utf8, slices

BUCKETS = 1 << 14
UNDETERMINED = "und"
#: Neighbouring trigrams share letters, so three of them count as one observation.
_OVERLAP = 3


def trigram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the trigram that starts at each byte. Letters are
    lower-cased; ASCII signs and digits count as spaces."""
    data = ascii_lower(data)
    data = np.where((data >= 97) & (data <= 122) | (data >= 128), data, np.uint8(32)).astype(np.uint32)
    grams = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - 14)


def learn_languages(labelled: DataFrame, per_language: int = 5000) -> tuple[list[str], np.ndarray]:
    """Language names and their trigram probabilities (a column each), from
    rows (doc_id, text, lang). At most about ``per_language`` rows of each
    language are read. Without labelled texts no language is learned."""
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sample = sample_per_class(labelled, "lang", "doc_id", per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in slices(batches, "text"):
            data, offsets = flat_utf8(part.column("text"))
            for lang, start, end in zip(part.column("lang").to_pylist(), offsets[:-1], offsets[1:]):
                if end - start > 2:
                    found = np.bincount(trigram_buckets(data[start:end]), minlength=BUCKETS)
                    totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used), pa.array(found[used])], names=["lang", "bucket", "n"]
            )

    counted = (
        sample.select("text", "lang")
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counted["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), 0.5)
    column = {lang: i for i, lang in enumerate(languages)}
    for lang, found in counted.groupby("lang"):
        counts[found["bucket"], column[lang]] += found["n"]
    return languages, counts / counts.sum(0)


def mixture(counts: np.ndarray, likely: np.ndarray, rounds: int = 20) -> dict[int, float]:
    """Shares of the languages chosen for one document. ``counts`` has its
    trigrams' counts, ``likely`` their probability in each language."""
    counts = counts / _OVERLAP
    total = counts.sum()
    alone = counts @ np.log(likely)
    chosen, shares = [int(np.argmax(alone))], np.ones(1)
    reached, mixed = alone[chosen[0]], likely[:, chosen[0]]
    while len(chosen) < likely.shape[1]:
        slope = (counts / mixed) @ likely  # over the total: a share of this language would help
        slope[chosen] = 0
        new = int(np.argmax(slope))
        if slope[new] <= total:
            break
        some, part = likely[:, [*chosen, new]], np.append(shares * 0.9, 0.1)
        for _ in range(rounds):
            part = part * ((counts / (some @ part)) @ some) / total
        after = some @ part
        gained = counts @ np.log(after) - reached
        if gained <= np.log(total + 1) + 2:
            break
        chosen, shares, reached, mixed = [*chosen, new], part, reached + gained, after
    return dict(zip(chosen, shares.tolist()))


def identify_languages(
    documents: DataFrame,
    languages: list[str],
    probabilities: np.ndarray,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_rows: bool = False,
) -> DataFrame:
    """Per row: doc_id, lang_pred (the language with the largest share), score
    (that share) and languages (all shares of at least a hundredth).

    A null text, a text without letters, and any text when no language was
    learned get ``und`` with score 0. Each repeated row gives a row. Only the
    id and text columns are read, unless ``with_rows`` asks for all columns of
    the input in a struct ``row``.
    """
    rows = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.when(F.col(text_column).rlike(r"\p{L}"), F.col(text_column)).alias("text"),
        *([F.struct(*[F.col(c) for c in documents.columns]).alias("row")] if with_rows else []),
    )
    schema = StructType.fromDDL("doc_id long, lang_pred string, score double, languages map<string,double>")
    if with_rows:
        schema.add(rows.schema["row"])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = flat_utf8(part.column("text"))
            found = []
            for start, end in zip(offsets[:-1], offsets[1:]):
                if end == start or not languages:
                    found.append({})
                    continue
                text = data[start:end] if end - start > 2 else np.append(data[start:end], [32, 32]).astype(np.uint8)
                counts = np.bincount(trigram_buckets(text), minlength=BUCKETS)
                used = np.flatnonzero(counts)
                found.append(mixture(counts[used], probabilities[used]))
            best = [max(x, key=x.get) if x else None for x in found]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([UNDETERMINED if b is None else languages[b] for b in best], pa.string()),
                    pa.array([0.0 if b is None else min(1.0, x[b]) for b, x in zip(best, found)], pa.float64()),
                    pa.array(
                        [[(languages[i], share) for i, share in x.items() if share >= 0.01] for x in found],
                        pa.map_(pa.string(), pa.float64()),
                    ),
                    *([part.column("row")] if with_rows else []),
                ],
                names=["doc_id", "lang_pred", "score", "languages", *(["row"] if with_rows else [])],
            )

    return rows.mapInArrow(identify, schema)
