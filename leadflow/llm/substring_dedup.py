"""Removal of word sequences that repeat across documents.

A window of ``n`` consecutive words is a repeat if a document with a smaller id has
the same words somewhere. Fixed blocks find the repeats without comparing windows of all
documents with each other:

1. Every document is cut into blocks of (n + 1) / 2 words, the reference blocks. Each window
   of n words holds one of them whole, so a repeated window has a block that occurs in
   another document too, at any place. All rolling windows of a block's length probe the blocks for that.
2. Around each block that was hit, the hit is extended: the full windows that hold it are
   looked up by their hash, which gives the smallest document that has each.
3. Overlapping repeated windows join to maximal repeats, and their words are cut out.

Documents are shuffled once, into chunks. A chunk sends each hash once, however many
documents share it, so a passage in a third of all documents does not burden one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.shared import ranges
from leadflow.llm.words import Words, sequences, words

#: Chunks for each shuffle partition; more than one, so that partitions are even.
_CHUNKS = 4
_NO_ID = np.iinfo(np.int64).max


def _found(table: pa.Table) -> Iterator[tuple[Words, np.ndarray]]:
    """The words of a chunk's texts by blocks, and the documents' ids; a missing id comes last."""
    ids = table.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy()
    text = table.column("text").combine_chunks()
    for found in words(text if isinstance(text, pa.Array) else pa.concat_arrays(text.chunks)):
        yield found, ids[found.row : found.row + found.rows]


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _by_hash(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The order by hash, where each distinct hash begins, its smallest id, and whether it has several."""
    order = np.argsort(hashes)
    starts = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0])) if len(order) else order
    ids = ids[order]
    low = np.minimum.reduceat(ids, starts) if len(starts) else ids
    return order, starts, low, (np.maximum.reduceat(ids, starts) if len(starts) else ids) > low


def _rows(parts: int, hashes: np.ndarray, chunk: int, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row for each part that has hashes, with its share of every column as binary."""
    part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    full = np.flatnonzero(np.diff(ends))
    data = {"part": pa.array(full.astype(np.int32)), "chunk": pa.array(np.full(len(full), chunk, np.int32))}
    for name, values in columns.items():
        values = values[order]
        data[name] = pa.array([values[ends[k] : ends[k + 1]].tobytes() for k in full], pa.binary())
    return pa.table(data)


def _unpack(table: pa.Table, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """A binary column's values end to end, and the row each came from."""
    cells = table.column(name).to_pylist()
    size = np.dtype(kind).itemsize
    return np.frombuffer(b"".join(cells), kind), np.repeat(np.arange(len(cells)), [len(c) // size for c in cells])


def _replies(chunks: np.ndarray, rows: np.ndarray, part: int, columns: dict[str, np.ndarray]) -> pa.Table:
    """What each chunk gets back; ``rows`` ascends."""
    full, starts = np.unique(rows, return_index=True)
    ends = np.append(starts, len(rows))[1:]
    data = {"chunk": pa.array(chunks[full]), "part": pa.array(np.full(len(full), part, np.int32))}
    for name, values in columns.items():
        data[name] = pa.array([values[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())
    return pa.table(data)


class _Search:
    """The steps on one chunk or one part; a part holds the hashes of one remainder."""

    def __init__(self, window: int, parts: int):
        self.window, self.block, self.parts = window, (window + 1) // 2, parts

    def _place(self, hashes: np.ndarray) -> np.ndarray:
        """30 bits that tell hashes of a part apart; a chance match costs a lookup later, no wrong result."""
        return (hashes & np.uint64((1 << 30) - 1)).astype(np.uint32)

    def _blocks(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, hashes = sequences(found, self.block)
        first = found.first[:-1][found.row_of_word()[at]] if len(at) else at
        return at, hashes, (at - first) % self.block == 0

    def probe(self, table: pa.Table) -> pa.Table:
        """Every rolling window of a block's length, marked where it is a block or in several documents."""
        hashes, owners, marks = [], [], []
        for found, ids in _found(table):
            at, own, is_block = self._blocks(found)
            hashes.append(own)
            owners.append(ids[found.row_of_word()[at]] if len(at) else at)
            marks.append(is_block)
        hashes = _joined(hashes, np.uint64)
        order, starts, _, several = _by_hash(hashes, _joined(owners, np.int64))
        marked = np.logical_or.reduceat(_joined(marks, bool)[order], starts) if len(starts) else several
        hashes = hashes[order][starts]
        codes = self._place(hashes) << np.uint32(2) | marked.astype(np.uint32) << np.uint32(1) | several.astype(np.uint32)
        return _rows(self.parts, hashes, table.column("chunk")[0].as_py(), {"codes": codes})

    def hits(self, table: pa.Table) -> pa.Table:
        """For each chunk, its blocks that another document has too."""
        codes, rows = _unpack(table, "codes", np.uint32)
        places = codes >> np.uint32(2)
        ordered = np.sort(places)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        at = np.minimum(np.searchsorted(twice, places), max(len(twice) - 1, 0))
        shared = (codes & np.uint32(1) > 0) | (twice[at] == places if len(twice) else False)
        back = np.flatnonzero(shared & (codes & np.uint32(2) > 0))
        return _replies(table.column("chunk").to_numpy(), rows[back], table.column("part")[0].as_py(), {"places": places[back]})

    def extend(self, table: pa.Table, hits: pa.Table) -> pa.Table:
        """The windows around the blocks that were hit, with the smallest document that has each."""
        if not table.num_rows:
            return _rows(self.parts, np.zeros(0, np.uint64), 0, {k: np.zeros(0, np.uint8) for k in ("hashes", "ids", "several")})
        places, rows = _unpack(hits, "places", np.uint32)
        known = np.sort(hits.column("part").to_numpy().astype(np.uint64)[rows] << np.uint64(32) | places)
        hashes, owners = [], []
        for found, ids in _found(table):
            at, own, is_block = self._blocks(found)
            at, own = at[is_block], own[is_block]
            key = (own >> np.uint64(32)) % np.uint64(self.parts) << np.uint64(32) | self._place(own)
            if not len(known) or not len(key):
                continue
            at = at[known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key]
            near = np.zeros(len(found.hashes), dtype=bool)
            before = self.window - self.block
            near[np.maximum(ranges(at - before, np.full(len(at), before + 1)), 0)] = True
            start, full = sequences(found, self.window)
            keep = near[start]
            hashes.append(full[keep])
            owners.append(ids[found.row_of_word()[start[keep]]])
        hashes = _joined(hashes, np.uint64)
        order, starts, low, several = _by_hash(hashes, _joined(owners, np.int64))
        hashes = hashes[order][starts]
        return _rows(self.parts, hashes, table.column("chunk")[0].as_py(), {"hashes": hashes, "ids": low, "several": several.astype(np.uint8)})

    def smallest(self, table: pa.Table) -> pa.Table:
        """For each chunk, the smallest document of its windows that several documents have."""
        (hashes, rows), (ids, _), (several, _) = (_unpack(table, *c) for c in (("hashes", np.uint64), ("ids", np.int64), ("several", np.uint8)))
        order, starts, low, _ = _by_hash(hashes, ids)
        counts = np.diff(np.append(starts, len(hashes)))
        lowest, twice = np.empty_like(ids), np.empty(len(ids), dtype=bool)
        lowest[order], twice[order] = np.repeat(low, counts), np.repeat(counts > 1, counts)
        back = np.flatnonzero(twice | (several > 0))
        return _replies(table.column("chunk").to_numpy(), rows[back], table.column("part")[0].as_py(), {"hashes": hashes[back], "ids": lowest[back]})

    def cut(self, table: pa.Table, repeats: pa.Table) -> pa.Table:
        """The chunk's documents without the words of repeated windows."""
        known, ids = _unpack(repeats, "hashes", np.uint64)[0], _unpack(repeats, "ids", np.int64)[0]
        order = np.argsort(known)
        known, lowest = known[order], ids[order]
        texts, n_words, n_removed = [], [], []
        for found, ids in _found(table):
            start, full = sequences(found, self.window)
            rows = found.row_of_word()
            if len(known) and len(start):
                at = np.minimum(np.searchsorted(known, full), len(known) - 1)
                start = start[(known[at] == full) & (lowest[at] < ids[rows[start]])]
            else:
                start = start[:0]
            change = np.zeros(len(rows) + 1, dtype=np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + self.window, -1)
            gone = np.cumsum(change)[:-1] > 0
            n_words.append(np.diff(found.first))
            n_removed.append(np.bincount(rows[gone], minlength=found.rows))
            texts.append(_without(found, gone, rows))
        table = table.drop_columns("chunk")
        table = table.set_column(table.column_names.index("text"), "text", pa.chunked_array(texts, pa.string()))
        return table.append_column("n_words", pa.array(_joined(n_words, np.int64))).append_column("n_removed", pa.array(_joined(n_removed, np.int64)))


def _without(found: Words, gone: np.ndarray, rows: np.ndarray) -> pa.Array:
    """The texts without some words, each with the white space after it."""
    keep = np.ones(len(found.data), dtype=bool)
    at = np.flatnonzero(gone)
    ends = np.append(found.starts[1:], len(found.data))[at]
    ends = np.minimum(ends, found.offsets[rows[at] + 1])
    keep[ranges(found.starts[at], ends - found.starts[at])] = False
    kept = np.concatenate([[0], np.cumsum(keep)])[found.offsets]
    return pa.Array.from_buffers(pa.string(), found.rows, [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(found.data[keep])])


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """The documents without words that lie in a window of ``window`` words which a document with a smaller id has too.

    ``docs`` has ``doc_id`` and ``text``, and may have any other columns. Windows are judged on the
    input. Returns all columns, with the remaining ``text`` (empty for a null), and
    ``n_words`` and ``n_removed``, the document's words and how many of them were cut; columns of these names are replaced. White space
    between remaining words stays. Rows without an id count as the last documents; rows that repeat
    an id are one document, so they don't cut each other.
    """
    # A column that has the name of the chunks' own gets another until the end.
    spare = "_".join(docs.columns)
    docs = docs.drop("n_words", "n_removed").withColumnRenamed("chunk", spare)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    search = _Search(window, parts)
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(parts * _CHUNKS)).cast("int")
    # All three steps that read texts share this exchange.
    chunks = docs.withColumn("chunk", chunk).repartition(parts, "chunk")
    probes = chunks.groupBy("chunk").applyInArrow(lambda t: search.probe(t), "part int, chunk int, codes binary")
    hits = probes.groupBy("part").applyInArrow(lambda t: search.hits(t), "chunk int, part int, places binary")
    windows = chunks.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(lambda t, found: search.extend(t, found), "part int, chunk int, hashes binary, ids binary, several binary")
    repeats = windows.groupBy("part").applyInArrow(lambda t: search.smallest(t), "chunk int, part int, hashes binary, ids binary")
    schema = docs.schema.add("n_words", "long").add("n_removed", "long")
    return chunks.groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(lambda t, found: search.cut(t, found), schema).withColumnRenamed(spare, "chunk")
