"""Byte-level byte-pair encoding of texts, and its exact reversal.

A byte-level vocabulary writes each byte of a text as one printable
character. Encoding runs the tokenizers library over Arrow batches; decoding
turns each id back into its bytes and joins the bytes of a whole document, so
a character whose bytes are split between tokens comes back whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_arrays import slices
from cohortlens.llm.tokens import WordEncoder, token_bytes


def _decoded(ids: bytes, table: list[bytes]) -> bytes:
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(
    documents: DataFrame,
    vocabulary: str,
    with_offsets: bool = False,
    with_decoded: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row: doc_id, n_tokens, and ids as little-endian unsigned 32-bit
    integers. Special tokens are never used, also where a text spells one.

    ``with_offsets`` adds ``ends``, the end of each token in the text's UTF-8
    bytes; ``with_decoded`` adds ``decoded``, as ``decode_ids`` does, in the
    same step. Null and empty texts have no ids. Repeated rows each give a row; a
    null id stays null. Only the id and text columns are read.
    """
    schema = "doc_id long, n_tokens long, ids binary" + ", ends array<long>" * with_offsets + ", decoded binary" * with_decoded
    names = [field.split()[0] for field in schema.split(", ")]
    columns = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(vocabulary)
        table = token_bytes(vocabulary) if with_offsets or with_decoded else []
        sizes = np.array([len(token) for token in table])
        for part in slices(batches, "text"):
            ids = encoder.encode([text or "" for text in part.column("text").to_pylist()])
            out = [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            if with_offsets:
                out.append(pa.array([np.cumsum(sizes[np.frombuffer(x, "<u4")]) for x in ids], pa.list_(pa.int64())))
            if with_decoded:
                out.append(pa.array([_decoded(x, table) for x in ids], pa.binary()))
            yield pa.RecordBatch.from_arrays(out, names=names)

    return columns.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The same rows with ``decoded``, the bytes that their ``ids`` stand for.
    Null ids give null."""
    names = ["doc_id", "n_tokens", "ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(vocabulary)
        for batch in batches:
            decoded = [None if ids is None else _decoded(ids, table) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[*names, "decoded"])

    return encoded.select(*names).mapInArrow(decode, "doc_id long, n_tokens long, ids binary, decoded binary")
