"""Text quality by co-training two classifiers that see different things.

One classifier reads the text's content: how often each ASCII sign, digit or
letter case appears, word lengths and repeated words. The other reads the
page's metadata: source, language and length. In each round either one labels
the unlabelled pages it is surest about, for the other to learn from. At the
end both are calibrated together on labelled pages that neither has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.linear import logistic_fit, sigmoid, with_ones
from cohortlens.llm.sampling import sample_per_class
from cohortlens.llm.text_arrays import flat_utf8, part_hashes, prefix_hashes, slices, words

META_BUCKETS = 256


def content_features(text: pa.Array) -> np.ndarray:
    """A row of shares per text: each ASCII byte, longer characters, mean word
    length and the share of words that came before in the text."""
    data, offsets = flat_utf8(text)
    n = len(text)
    starts, ends, counts = words(data, offsets)
    hashes = part_hashes(prefix_hashes(data), starts, ends) >> np.uint64(32)
    owner = np.repeat(np.arange(n), counts)
    distinct = np.bincount((np.unique(owner.astype(np.uint64) << np.uint64(32) | hashes) >> np.uint64(32)).astype(int), minlength=n)
    sizes = np.diff(offsets)
    table = np.zeros((n, 131), np.float32)
    for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        table[row, :129] = np.bincount(np.minimum(data[start:end], 128), minlength=129)
    table[:, :129] = np.log1p(1000 * table[:, :129] / np.maximum(sizes, 1)[:, None])
    table[:, 129] = np.log1p(np.bincount(owner, ends - starts, minlength=n) / np.maximum(counts, 1))
    table[:, 130] = distinct / np.maximum(counts, 1)
    return table


def metadata_features(columns: list[pa.Array], text: pa.Array) -> np.ndarray:
    """A row of 0 and 1 per page: a hash bucket for each metadata value, and
    the magnitude of the text's length."""
    table = np.zeros((len(text), META_BUCKETS + 24), np.float32)
    for i, column in enumerate(columns):
        named = pa.array([f"{i}={value}" for value in column.to_pylist()])
        data, offsets = flat_utf8(named)
        hashes = part_hashes(prefix_hashes(data), offsets[:-1], offsets[1:])
        table[np.arange(len(named)), (hashes % np.uint64(META_BUCKETS)).astype(int)] = 1
    _, offsets = flat_utf8(text)
    table[np.arange(len(text)), META_BUCKETS + np.minimum(np.log2(np.diff(offsets) + 1).astype(int), 23)] = 1
    return table


@dataclass
class QualityModel:
    content: np.ndarray
    metadata: np.ndarray
    combination: np.ndarray

    def views(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return np.column_stack([with_ones(content) @ self.content, with_ones(metadata) @ self.metadata])

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return sigmoid(with_ones(self.views(content, metadata)) @ self.combination)


def co_train(
    views: list[np.ndarray], labels: np.ndarray, rounds: int = 5, share: float = 0.05, sure: float = 0.95
) -> QualityModel:
    """Fit both views. ``labels`` are 0, 1 or -1 for unlabelled rows. In each
    round a view passes on at most ``share`` of the unlabelled rows, those it
    is surest about, if their probability reaches ``sure``."""
    labelled = np.flatnonzero(labels >= 0)
    held = labelled[::4]  # for the calibration
    known = [np.where(np.isin(np.arange(len(labels)), held), -1, labels) for _ in views]
    free = labels < 0
    fits = []
    for _ in range(rounds + 1):
        fits = [logistic_fit(view[k >= 0], k[k >= 0], steps=200) for view, k in zip(views, known)]
        for i, (view, fit) in enumerate(zip(views, fits)):
            p = sigmoid(with_ones(view) @ fit)
            certainty = np.where(free & (known[1 - i] < 0), np.abs(p - 0.5) + 0.5, 0)
            best = np.argsort(-certainty, kind="stable")[: int(share * free.sum())]
            best = best[certainty[best] >= sure]
            known[1 - i][best] = p[best] > 0.5
    model = QualityModel(fits[0], fits[1], np.zeros(3))
    model.combination = logistic_fit(model.views(views[0][held], views[1][held]), labels[held], steps=1500)
    return model


def _feature_rows(pages: DataFrame, metadata: list[str]) -> DataFrame:
    names = [f"meta{i}" for i in range(len(metadata))]
    return pages.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        *[F.col(c).cast("string").alias(n) for c, n in zip(metadata, names)],
    )


def learn_quality(
    pages: DataFrame, metadata: list[str], labels: DataFrame | None = None, per_class: int = 8000
) -> QualityModel | None:
    """Fit on rows (doc_id, text, metadata columns) and ``labels`` (doc_id,
    label), which may also be a column of the pages; label is 1 for good pages,
    0 for bad ones and null for unlabelled ones. At most about ``per_class``
    pages of each kind are read. None without both labels."""
    count = len(metadata)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            text = part.column("text")
            both = [content_features(text), metadata_features([part.column(f"meta{i}") for i in range(count)], text)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("label"), *[pa.array([r.tobytes() for r in x], pa.binary()) for x in both]],
                names=["doc_id", "label", "content", "metadata"],
            )

    # ids are chosen first; they are few by ``per_class``, so no text is shuffled
    ids = pages.select("doc_id", "label") if labels is None else pages.select("doc_id").join(labels, "doc_id", "left")
    ids = ids.select(F.col("doc_id").cast("long").alias("chosen"), F.coalesce(F.col("label").cast("int"), F.lit(-1)).alias("label"))
    chosen = sample_per_class(ids, "label", "chosen", per_class).distinct()
    sample = _feature_rows(pages, metadata).join(F.broadcast(chosen), F.col("doc_id").eqNullSafe(F.col("chosen"))).drop("chosen")
    found = sample.mapInArrow(features, "doc_id long, label int, content binary, metadata binary").toPandas()
    found = found.sort_values(["doc_id", "label"], kind="stable")
    labels = found["label"].to_numpy()
    if not {0, 1} <= set(labels.tolist()):
        return None
    return co_train([np.stack([np.frombuffer(x, np.float32) for x in found[c]]) for c in ("content", "metadata")], labels)


def score_quality(pages: DataFrame, model: QualityModel | None, metadata: list[str]) -> DataFrame:
    """Per row: doc_id, content_score, metadata_score and score, the combined
    probability that the page is good.

    Null and empty texts have no content and are scored 0. Null metadata is a
    value of its own. Without a model every other page scores 1. Each repeated
    row gives a row; other columns are not read.
    """
    count = len(metadata)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            text = part.column("text")
            filled = np.diff(flat_utf8(text)[1]) > 0
            views, scores = np.ones((len(text), 2)), np.ones(len(text))
            if model is not None:
                both = content_features(text), metadata_features([part.column(f"meta{i}") for i in range(count)], text)
                views, scores = sigmoid(model.views(*both)), model.scores(*both)
            out = [pa.array(np.where(filled, x, 0.0)) for x in (views[:, 0], views[:, 1], scores)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *out], names=["doc_id", "content_score", "metadata_score", "score"])

    schema = "doc_id long, content_score double, metadata_score double, score double"
    return _feature_rows(pages, metadata).mapInArrow(score, schema)
