"""Pack tokenised documents into training windows of a fixed length.

Best-fit decreasing: documents longer than a window are first cut into full
windows; what is left goes, longest first, into the open window with the
least room that still holds it. A segment tree over the rooms finds that
window in logarithmic time.

Every task packs its own documents in groups of bounded size, so nothing is
shuffled and no task holds more than one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_arrays import slices
from cohortlens.llm.tokens import WordEncoder

SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class RoomTree:
    """Counts open windows by their remaining room, in a segment tree."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.count = [0] * (2 * self.size)

    def change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` among open windows."""
        node, count = length + self.size, self.count
        if count[node]:
            return length
        while node > 1:
            if node % 2 == 0 and count[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if count[2 * node] else 2 * node + 1
                return node - self.size
            node >>= 1
        return None


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """A window number and an offset in it for each piece of 1 to ``window``
    tokens. Equal lengths are taken in the order given."""
    tree, rooms = RoomTree(window), {}
    number, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room = tree.tightest(length)
        if room is None:
            room, place = window, opened
            opened += 1
        else:
            place = rooms[room].pop()
            tree.change(room, -1)
        number[i], offset[i] = place, window - room
        if room > length:
            rooms.setdefault(room - length, []).append(place)
            tree.change(room - length, 1)
    return number, offset


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    end_id: int,
    window: int = 4096,
    group_tokens: int = 8_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document: its place in the document (``start``,
    ``length``), its token ids as little-endian unsigned 32-bit integers, and
    its place in a training sequence (``sequence_id``, ``offset``).

    Each document's ids end with ``end_id``. Null and empty texts have that
    id alone. Repeated rows are packed each time; a null id stays null.
    ``group_tokens`` bounds the tokens that one task packs at once; more
    tokens in a group leave fewer windows partly empty. Only the id and text
    columns are read.
    """
    columns = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(vocabulary)
        end = int(end_id).to_bytes(4, "little")
        first_sequence = TaskContext.get().partitionId() << 36
        group, held = [], 0
        for part in slices(batches, "text"):
            texts = [text or "" for text in part.column("text").to_pylist()]
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                group.append((doc_id, ids + end))
                held += len(ids) // 4 + 1
                if held >= group_tokens:
                    packed = list(_pack_group(group, window, first_sequence))
                    first_sequence = packed.pop()
                    yield from packed
                    group, held = [], 0
        if group:
            yield from list(_pack_group(group, window, first_sequence))[:-1]

    return columns.mapInArrow(pack, SCHEMA)


def _pack_group(group: list, window: int, first_sequence: int) -> Iterator:
    """Record batches of the packed pieces, then the next free sequence number."""
    tokens = np.array([len(ids) // 4 for _, ids in group], np.int64)
    pieces = -(-tokens // window)
    owner = np.repeat(np.arange(len(group)), pieces)
    start = window * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    length = np.minimum(window, tokens[owner] - start)
    number, offset = best_fit_decreasing(length, window)
    order = np.lexsort((offset, number))
    for rows in np.array_split(order, max(1, len(order) // 4096)):
        parts = [
            group[o][1][4 * s : 4 * (s + n)]
            for o, s, n in zip(owner[rows].tolist(), start[rows].tolist(), length[rows].tolist())
        ]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([group[o][0] for o in owner[rows].tolist()], pa.int64()),
                pa.array(start[rows]),
                pa.array(length[rows]),
                pa.array(parts, pa.binary()),
                pa.array(tokens[owner[rows]]),
                pa.array(number[rows] + first_sequence),
                pa.array(offset[rows]),
            ],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
    yield first_sequence + int(number.max()) + 1
