"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Only positive labels are used. A linear classifier over the words of a text
minimises the non-negative positive-unlabelled risk: unlabelled texts count
as negative, the expected share of toxic ones among them (the class prior) is
taken off again, and that difference is not allowed below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.linear import Marks, minimise, sigmoid, with_ones
from cohortlens.llm.sampling import sample_per_class
from cohortlens.llm.text_arrays import ascii_lower, flat_utf8, part_hashes, prefix_hashes, slices, words

BITS = 20
#: Every ASCII byte that is not a letter ends a word.
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def word_buckets(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words, lower-cased, and the word count of each row."""
    data, offsets = flat_utf8(text)
    data = ascii_lower(data)
    starts, ends, counts = words(data, offsets, NOT_LETTERS)
    return (part_hashes(prefix_hashes(data), starts, ends) >> np.uint64(64 - BITS)).astype(np.int64), counts


@dataclass
class ToxicityModel:
    """Weights of the word buckets that matter, and the constant."""

    buckets: np.ndarray
    weights: np.ndarray
    constant: float

    def scores(self, text: pa.Array) -> np.ndarray:
        table = np.zeros(1 << BITS, np.int32)
        table[self.buckets] = np.arange(1, len(self.buckets) + 1)
        found, counts = word_buckets(text)
        known = table[found]
        rows = np.repeat(np.arange(len(counts)), counts)[known > 0]
        width = len(self.buckets) + 1
        pairs = np.unique(rows * width + known[known > 0])  # a word counts once in a text
        sums = np.bincount(pairs // width, self.weights[pairs % width - 1], minlength=len(counts))
        return sigmoid(sums + self.constant)


def non_negative_fit(
    positive: np.ndarray | Marks, unlabelled: np.ndarray | Marks, prior: float, penalty: float = 0.3
) -> np.ndarray:
    """Weights that minimise the non-negative positive-unlabelled risk with
    the logistic loss; the last one is the constant. ``penalty`` weighs as
    much as that many positive texts."""
    penalty /= len(positive)
    positive, unlabelled = with_ones(positive), with_ones(unlabelled)
    shrink = np.append(np.full(positive.shape[1] - 1, penalty), 0)

    def gradient(w: np.ndarray) -> np.ndarray:
        on_positive, on_unlabelled = positive @ w, unlabelled @ w
        as_positive = -prior * (positive.T @ sigmoid(-on_positive)) / len(positive)
        negative_risk = np.logaddexp(0, on_unlabelled).mean() - prior * np.logaddexp(0, on_positive).mean()
        as_negative = (
            unlabelled.T @ sigmoid(on_unlabelled) / len(unlabelled)
            - prior * (positive.T @ sigmoid(on_positive)) / len(positive)
        )
        if negative_risk < 0:  # overfitted: step back
            return -as_negative + shrink * w
        return as_positive + as_negative + shrink * w

    return minimise(gradient, positive.shape[1])


def learn_toxicity(documents: DataFrame, toxic: DataFrame, prior: float, per_class: int = 12_000) -> ToxicityModel:
    """Fit on rows (doc_id, text): ``toxic`` holds ids confirmed as toxic, all
    other rows are unlabelled. ``prior`` is the expected share of toxic texts
    among those others. At most about ``per_class`` texts of either kind are
    read; all words that are clearly more frequent in toxic ones are kept."""
    confirmed = toxic.select(F.col("doc_id").alias("__toxic")).distinct()
    rows = documents.select("doc_id").join(confirmed, F.col("doc_id") == F.col("__toxic"), "left")
    rows = rows.select("doc_id", F.col("__toxic").isNotNull().alias("confirmed"))
    count, known = rows.agg(F.count("*"), F.count_if("confirmed")).first()
    # confirmed texts also stand among the unlabelled ones, which are then a fair
    # sample of all texts, also where nearly every text is labelled
    prior = (prior * (count - known) + known) / max(count, 1)
    kinds = F.when(F.col("confirmed"), F.array(F.lit(1), F.lit(0))).otherwise(F.array(F.lit(0)))
    rows = rows.select("doc_id", F.explode(kinds).alias("positive"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, counts = word_buckets(part.column("text"))
            each = [np.unique(x).astype(np.int32).tobytes() for x in np.split(found, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([part.column("positive"), pa.array(each, pa.binary())], names=["positive", "words"])

    # ids are chosen first; they are few by ``per_class``, so no text is shuffled
    chosen = sample_per_class(rows, "positive", "doc_id", per_class).distinct().toDF("__chosen", "positive")
    texts = documents.select(F.col("doc_id").alias("__id"), "text")
    sample = texts.join(F.broadcast(chosen), F.col("__id").eqNullSafe(F.col("__chosen")))
    sample = sample.select("text", "positive").mapInArrow(features, "positive int, words binary").toPandas()
    label = sample["positive"].to_numpy() == 1
    if not label.any() or label.all():
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    each = [np.frombuffer(x, np.int32) for x in sample["words"]]
    counts = np.array([len(x) for x in each])
    flat, row = np.concatenate(each), np.repeat(np.arange(len(each)), counts)
    with_positive = np.bincount(flat[label[row]], minlength=1 << BITS)
    with_other = np.bincount(flat[~label[row]], minlength=1 << BITS)
    p, q, n, m = with_positive / label.sum(), with_other / (~label).sum(), label.sum(), (~label).sum()
    both = (with_positive + with_other + 1) / (n + m + 2)
    distance = (p - q) / np.sqrt(both * (1 - both) * (1 / n + 1 / m))
    distance[with_positive < 3] = 0
    best = np.flatnonzero(distance > 4)
    column = np.full(1 << BITS, -1)
    column[best] = np.arange(len(best))
    marks = []
    for some in (label, ~label):
        used = (column[flat] >= 0) & some[row]
        marks.append(Marks((np.cumsum(some) - 1)[row[used]], column[flat[used]], (int(some.sum()), len(best))))
    weights = non_negative_fit(*marks, prior)
    return ToxicityModel(best, weights[:-1], float(weights[-1]))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: doc_id and score, the estimated probability that the text is
    toxic. Null and empty texts get the score of a text without known words.
    Each repeated row gives a row. Only the id and text columns are read."""
    rows = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(model.scores(part.column("text")), pa.float64())], names=["doc_id", "score"]
            )

    return rows.mapInArrow(score, "doc_id long, score double")
