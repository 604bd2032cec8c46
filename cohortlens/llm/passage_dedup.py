"""Remove long passages that already occur in an earlier document.

Every string of ``width`` bytes that also starts in a document with a smaller
id is removed, wherever it occurs. Strings never cross documents.

The work is split by content. In each window of ``width`` bytes the 20-byte
string with the least hash is its anchor, so equal windows have equal anchors
and meet in one task. Neighbouring windows with one anchor form a piece.

1. A piece that equals one of an earlier document goes as a whole. Copies
   within one stretch of input are found before the shuffle, so a passage that
   very many documents share sends few pieces to the task of its anchor. Tasks
   then compare the remaining pieces of each anchor by 64-bit digests.
2. What is left are the pieces at the edges of passages, which agree with
   others in part. Their texts are brought together by anchor, and merging
   their Burrows-Wheeler transforms gives the repeated windows in them.
3. Each document's spans are joined to it and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.llm.bwt_merge import least_owner_of_windows
from cohortlens.llm.components import saved
from cohortlens.llm.text_arrays import flat_utf8, part_hashes, prefix_hashes, slices, window_hashes
from cohortlens.session import run_dir

ANCHOR = 20
_NO_ID = (1 << 63) - 1
_POSITION_BITS = 28
#: Bytes on one side of the anchor that two equal windows share at least.
SIDE = 15
#: An anchor with more different pieces than this has its windows compared singly.
CROWDED = 2000
#: Texts are cut into pieces in stretches of this many windows. Larger arrays
#: would leave the processor's cache and be asked of the system anew each time.
STRETCH = 1 << 16
#: Bytes of text whose pieces one task compares at most, as a rule.
PART_BYTES = 1 << 26
#: Pieces that are compared at once, as a rule.
SHARE_PIECES = 1 << 16
#: Bytes of strings whose transforms are merged at once; small enough for a processor's cache.
MERGE_BYTES = 1 << 17


def pieces_of(data: np.ndarray, offsets: np.ndarray, width: int, stretch: int = STRETCH) -> tuple[np.ndarray, ...]:
    """For all pieces: row, start in the flat text, number of windows, position
    and hash of the anchor, a digest of the piece's bytes, and short ones of the
    anchor with the bytes before and after it. A piece also ends after each ``stretch``
    of windows, so a very long text takes no more memory than others."""
    found = []
    for a in range(0, max(len(data), 1), stretch):
        b = min(a + stretch + width - 1, len(data))
        row, start, windows, anchor, *rest = _pieces_of_stretch(data[a:b], np.clip(offsets, a, b) - a, width)
        found.append((row, start + a, windows, anchor + a, *rest))
    return tuple(map(np.concatenate, zip(*found))) if len(found) > 1 else found[0]


def _pieces_of_stretch(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    count = len(data) - width + 1
    if count < 1:
        return tuple(np.empty(0, t) for t in [np.int32, np.int64, np.uint8, np.int64, np.uint64, np.uint64, np.uint16, np.uint16])
    prefixes = prefix_hashes(data)
    hashes = window_hashes(prefixes, ANCHOR)
    low = np.uint64((1 << _POSITION_BITS) - 1)
    least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    reach, span = 1, width - ANCHOR + 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if span > reach:
        least = np.minimum(least[: reach - span], least[span - reach :])
    row = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - width + 1, 0))
    at = np.arange(len(row)) + (offsets[:-1] - np.cumsum(np.append(0, np.bincount(row, minlength=len(offsets) - 1)))[:-1])[row]
    anchor = (least[at] & low).astype(np.int64)
    begins = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(row) != 0))) if len(row) else np.empty(0, np.int64)
    windows = np.diff(np.append(begins, len(row)))
    start = at[begins]
    anchor = anchor[begins]
    digest, before, after = (
        part_hashes(prefixes, np.maximum(a, 0), np.minimum(b, len(data)))
        for a, b in ((start, start + windows + width - 1), (anchor - SIDE, anchor + ANCHOR), (anchor, anchor + ANCHOR + SIDE))
    )
    sides = ((x >> np.uint64(48)).astype(np.uint16) for x in (before, after))
    return row[begins].astype(np.int32), start, windows.astype(np.uint8), anchor, hashes[anchor], digest, *sides


_BLOCK = [("anchor", "<u4"), ("digest", "<u8"), ("before", "<u2"), ("after", "<u2"), ("doc", "<i8"), ("start", "<i4"), ("windows", "u1"), ("at", "u1")]
_SPAN = ("doc", "start", "windows")  # all that is needed of a piece known to go
_BLOCK_SCHEMA = "part int, known boolean, " + ", ".join(f"{name} binary" for name, _ in _BLOCK)


def piece_blocks(documents: DataFrame, parts: int, width: int) -> DataFrame:
    """The pieces of all texts as packed columns, one row for each part of the
    anchors and each slice of the input. Pieces that equal one of an earlier
    document of their slice are ``known`` to go; they come in a row of their
    own, which any part may take."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20, even=True):
            data, offsets = flat_utf8(batch.column("text"))
            row, start, windows, at, anchor, digest, before, after = pieces_of(data, offsets, width)
            if not len(row):
                continue
            doc = batch.column("doc_id").to_numpy()[row]
            known = has_earlier_copy(digest, doc)
            part = (anchor % np.uint64(parts)).astype(np.int64)
            part[known] = parts + part[0]  # after all others
            order = np.argsort(part.astype(np.uint16) if parts < 32768 else part, kind="stable")
            columns = [anchor >> np.uint64(32), digest, before, after]
            columns += [doc, start - offsets[row], windows, at - start]
            columns = [c[order].astype(kind) for c, (_, kind) in zip(columns, _BLOCK)]
            used, begins = np.unique(part[order], return_index=True)
            ends = np.append(begins[1:], len(order))
            yield pa.RecordBatch.from_arrays(
                [pa.array((used % parts).astype(np.int32)), pa.array(used >= parts)]
                + [
                    pa.array([c[b:e].tobytes() if p < parts or name in _SPAN else b"" for p, b, e in zip(used, begins, ends)], pa.binary())
                    for c, (name, _) in zip(columns, _BLOCK)
                ],
                names=["part", "known", *[name for name, _ in _BLOCK]],
            )

    return documents.mapInArrow(pack, _BLOCK_SCHEMA)


def has_earlier_copy(digest: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which pieces equal one of a smaller ``doc``."""
    order = np.argsort(digest)
    begins = np.flatnonzero(np.append(True, np.diff(digest[order]) != 0))
    first = np.minimum.reduceat(doc[order], begins)
    later = np.empty(len(doc), bool)
    later[order] = doc[order] > np.repeat(first, np.diff(np.append(begins, len(doc))))
    return later


def may_repeat(
    group: np.ndarray, doc: np.ndarray, at: np.ndarray, size: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    """Which pieces share the bytes on one side of their anchor with another
    document. All pieces that share a whole window do."""
    found = np.zeros(len(group), bool)
    for side, inside in ((before, at >= SIDE), (after, at + ANCHOR + SIDE <= size)):
        rows = np.flatnonzero(inside)
        if len(rows):
            key = group[rows] << 16 | side[rows]
            order = np.lexsort((doc[rows], key))
            begins = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
            ends = np.append(begins[1:], len(rows))
            several = doc[rows][order][begins] < doc[rows][order][ends - 1]
            found[rows[order]] |= np.repeat(several, ends - begins)
    return found


def compare_pieces(blocks: DataFrame, parts: int, width: int) -> DataFrame:
    """Per document and part: ``spans``, the bytes (start, end) of pieces that
    equal one of an earlier document, and ``open``, the pieces (start, windows,
    anchor, crowded) whose windows must be compared one by one."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[list[np.ndarray]]] = {}
        for batch in batches:
            known = batch.column("known")
            for doc, start, windows in zip(*(batch.filter(known).column(c).to_pylist() for c in _SPAN)):
                yield known_spans(*(np.frombuffer(x, dict(_BLOCK)[c]) for c, x in zip(_SPAN, (doc, start, windows))), width)
            batch = batch.filter(pc.invert(known))
            for part in pc.unique(batch.column("part")).to_pylist():
                some = batch.filter(pc.equal(batch.column("part"), part))
                columns = [np.frombuffer(b"".join(some.column(name).to_pylist()), kind) for name, kind in _BLOCK]
                held.setdefault(part, []).append(columns)
        while held:
            part, found = held.popitem()
            yield from chosen_pieces(part, found, width)

    return blocks.repartitionById(parts, F.col("part")).mapInArrow(compare, "doc_id long, spans binary, open binary")


def chosen_pieces(part: int, blocks: list[list[np.ndarray]], width: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``compare_pieces`` for one part. Anchors are compared in
    shares of about ``SHARE_PIECES`` pieces, so that beside the packed pieces
    themselves little memory is needed."""
    anchors = np.concatenate([columns[0] for columns in blocks])
    shares = len(anchors) // SHARE_PIECES + 1
    share = (anchors % np.uint32(shares)).astype(np.uint32)
    del anchors
    ends = np.cumsum([len(columns[0]) for columns in blocks])
    chosen = []
    for i in range(shares):
        inside = np.split(share == i, ends[:-1])
        table = {name: np.concatenate([x[k][rows] for x, rows in zip(blocks, inside)]) for k, (name, _) in enumerate(_BLOCK)}
        if len(table["doc"]):
            chosen.append(compare_anchors(table, width))
    blocks.clear()
    doc, start, windows, anchor, whole, crowded = map(np.concatenate, zip(*chosen))
    del chosen
    order = np.argsort(doc, kind="stable")
    begins = np.flatnonzero(np.append(True, np.diff(doc[order]) != 0)) if len(doc) else np.empty(0, np.int64)
    begins = np.append(begins, len(doc))
    for i in range(0, len(begins) - 1, 5000):
        ids, spans, left = [], [], []
        for b, e in zip(begins[i : i + 5000], begins[i + 1 : i + 5001]):
            some = order[b:e]
            a, b = some[whole[some]], some[~whole[some]]
            ids.append(doc[some[0]])
            spans.append(np.column_stack([start[a], start[a] + windows[a].astype(np.int64) + width - 1]).astype("<i8").tobytes())
            meet = part << 32 | anchor[b].astype(np.int64)
            left.append(np.column_stack([start[b], windows[b], meet, crowded[b]]).astype("<i8").tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(spans, pa.binary()), pa.array(left, pa.binary())], names=["doc_id", "spans", "open"]
        )


def compare_anchors(table: dict[str, np.ndarray], width: int) -> tuple[np.ndarray, ...]:
    """Of all pieces of some anchors, those that equal one of an earlier
    document (``whole``) and those that may share windows with another: doc,
    start, windows, anchor, whole and whether the anchor is crowded."""
    order = np.lexsort((table["start"], table["doc"], table["digest"], table["anchor"]))
    anchor, digest, doc, start, windows, at, before, after = (
        table[c][order] for c in ("anchor", "digest", "doc", "start", "windows", "at", "before", "after")
    )
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    new_piece = new_anchor | np.append(True, digest[1:] != digest[:-1])
    first_doc = doc[new_piece][np.cumsum(new_piece) - 1]
    whole = doc > first_doc
    group = np.cumsum(new_anchor) - 1
    begins = np.flatnonzero(new_anchor)
    kinds = np.add.reduceat(new_piece.astype(np.int64), begins)[group]
    least, most = np.minimum.reduceat(first_doc, begins)[group], np.maximum.reduceat(first_doc, begins)[group]
    single = ~whole & (kinds > 1) & (least < most)
    size = windows[single].astype(np.int64) + width - 1
    single[single] = may_repeat(group[single], doc[single], at[single].astype(np.int64), size, before[single], after[single])
    chosen = np.flatnonzero(whole | single)
    return tuple(column[chosen] for column in (doc, start, windows, anchor, whole, kinds > CROWDED))


def known_spans(doc: np.ndarray, start: np.ndarray, windows: np.ndarray, width: int) -> pa.RecordBatch:
    """The bytes of whole pieces as ``spans`` of their documents, with nothing open."""
    order = np.argsort(doc, kind="stable")
    ids, begins = np.unique(doc[order], return_index=True)
    start = start[order].astype("<i8")
    spans = np.column_stack([start, start + windows[order] + width - 1])
    packed = [spans[a:b].tobytes() for a, b in zip(begins, np.append(begins[1:], len(doc)))]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(packed, pa.binary()), pa.array([b""] * len(ids), pa.binary())], names=["doc_id", "spans", "open"]
    )


def open_strings(documents: DataFrame, compared: DataFrame, width: int) -> DataFrame:
    """The texts of open pieces: doc_id, start, meet (equal windows have the
    same value), crowded and string. Pieces with a crowded anchor come as
    single windows."""
    wanted = compared.where(F.length("open") > 0).groupBy("doc_id").agg(F.collect_list("open").alias("open"))
    types = {"doc_id": pa.int64(), "start": pa.int64(), "meet": pa.int64(), "crowded": pa.bool_(), "string": pa.binary()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for doc_id, text, blocks in zip(*(column.to_pylist() for column in batch.columns)):
                data = text.encode()
                for start, windows, anchor, crowded in np.frombuffer(b"".join(blocks), "<i8").reshape(-1, 4).tolist():
                    if crowded:
                        out += [(doc_id, i, anchor, True, data[i : i + width]) for i in range(start, start + windows)]
                    else:
                        out.append((doc_id, start, anchor, False, data[start : start + windows + width - 1]))
            for i in range(0, len(out), 20000):
                columns = zip(*out[i : i + 20000])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=[*types])

    texts = documents.select("doc_id", "text").join(wanted, "doc_id")
    return texts.mapInArrow(cut, "doc_id long, start long, meet long, crowded boolean, string binary")


def repeated_spans(strings: DataFrame, width: int) -> DataFrame:
    """doc_id and spans of the windows of open strings that an earlier
    document has as well."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        doc, start, meet = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("doc_id", "start", "meet"))
        texts = [s for b in held for s in b.column("string").to_pylist()]
        order = np.argsort(meet, kind="stable")
        groups = np.flatnonzero(np.append(True, np.diff(meet[order]) != 0))
        filled = np.cumsum([len(texts[i]) for i in order])[groups] // MERGE_BYTES
        for some in np.split(order, groups[1:][np.diff(filled) > 0]):
            yield merged_spans(doc[some], start[some], [texts[i] for i in some], width)

    merged = strings.where("not crowded").repartition(F.col("meet")).mapInArrow(merge, "doc_id long, spans binary")
    single = strings.where("crowded")
    first = single.groupBy("string").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = single.join(first, "string").where("doc_id > first")
    places = F.concat(*[_little_endian(c) for c in (F.col("start"), F.col("start") + width)])
    return merged.union(later.select("doc_id", places.alias("spans")))


def merged_spans(doc: np.ndarray, start: np.ndarray, texts: list[bytes], width: int) -> pa.RecordBatch:
    """doc_id and spans of the windows of ``texts`` that a smaller ``doc`` has."""
    least, first = least_owner_of_windows(texts, doc, width)
    owner = np.repeat(np.arange(len(doc)), np.diff(np.append(first, len(least))))
    found = np.flatnonzero(least < doc[owner])
    cuts = np.diff(found, prepend=-2) != 1
    cuts[1:] |= np.diff(owner[found]) != 0
    begin, end = found[cuts], found[np.append(cuts[1:], True)[: len(found)]]
    who = owner[begin]
    spans = np.column_stack([start[who] + begin - first[who], start[who] + end - first[who] + width]).astype("<i8")
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[who]), pa.array([s.tobytes() for s in spans], pa.binary())], names=["doc_id", "spans"]
    )


def _little_endian(number: Column) -> Column:
    """The 8 bytes of a whole number from 0, lowest first."""
    digits = F.lpad(F.hex(number), 16, "0")
    return F.unhex(F.concat(*[F.substring(digits, i, 2) for i in range(15, 0, -2)]))


def remove_repeated_passages(
    documents: DataFrame,
    width: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    parts: int | None = None,
    with_rows: bool = False,
) -> DataFrame:
    """Per row: doc_id, n_bytes, spans (start and end of each removed run of
    UTF-8 bytes) and kept, the remaining bytes. ``with_rows`` adds all other
    columns of the input in a struct ``row``, and ``kept_text``: the remaining
    bytes without those of characters that a span has cut in two.

    A null text is an empty one; texts of fewer than ``width`` bytes never
    change. Repeats within one document stay. Rows that share an id never
    remove each other's text, and all of them lose what either of them loses
    at the same place, so ids should be unique; null ids count as one
    document after all others. ``parts`` is how many tasks share the
    comparison: by default the session's number of shuffle partitions, or more
    where the texts are large. ``width`` may be 50 to 274.
    """
    if not ANCHOR + 2 * SIDE <= width < ANCHOR + 255:  # a piece's windows are counted in one byte
        raise ValueError(f"width must be from {ANCHOR + 2 * SIDE} to {ANCHOR + 254}, not {width}")
    spark = documents.sparkSession
    folder = run_dir(spark, "passage_dedup")
    others = [F.col(c) for c in documents.columns if c != text_column]
    rows = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("doc_id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
        *([F.struct(*others).alias("row")] if with_rows else []),
    )
    known = rows.select("doc_id", "text")
    if parts is None:
        size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    compared = saved(compare_pieces(piece_blocks(known, parts, width), parts, width), f"{folder}/compared")
    strings = saved(open_strings(known, compared, width), f"{folder}/strings")
    spans = compared.select("doc_id", "spans").union(repeated_spans(strings, width))
    spans = spans.where(F.length("spans") > 0).groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, sizes, runs, kept, texts = [], [], [], [], []
            for doc_id, text, blocks in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                data = text.encode()
                found = joined_spans(np.frombuffer(b"".join(blocks or []), "<i8").reshape(-1, 2), len(data))
                edges = [0, *[x for span in found for x in span], len(data)]
                ids.append(None if doc_id == _NO_ID else doc_id)
                sizes.append(len(data))
                runs.append([{"start": a, "end": b} for a, b in found])
                left = [data[a:b] for a, b in zip(edges[::2], edges[1::2])]
                kept.append(b"".join(left))
                texts.append("".join(x.decode("utf-8", "ignore") for x in left) if with_rows else None)
            run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            out = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(kept, pa.binary())]
            out += [pa.array(texts, pa.string()), batch.column("row")] if with_rows else []
            yield pa.RecordBatch.from_arrays(out, names=schema.names)

    schema = StructType.fromDDL("doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    if with_rows:
        schema.add("kept_text", "string").add(rows.schema["row"])
    return rows.join(spans, "doc_id", "left").mapInArrow(cut, schema)


def joined_spans(spans: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order, none beyond ``size``."""
    if not len(spans):
        return []
    spans = np.minimum(spans[np.argsort(spans[:, 0], kind="stable")], size)
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    ends = reach[np.append(new[1:], True)]
    return [(a, b) for a, b in zip(spans[new, 0].tolist(), ends.tolist()) if b > a]
