"""Packing documents into training sequences of a fixed length.

Documents longer than a sequence are cut; all others stay whole. How the pieces share
sequences depends only on how many there are of each length, so the plan is
made from that histogram, whose size is the sequence length at most:

1. All patterns of one, two or three lengths that fill a sequence exactly get repeat
   counts by non-negative least squares against the histogram.
2. The counts are rounded down, as far as pieces are left.
3. The rest goes longest first into the fullest sequence that has room.

Each piece then finds its place from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.shared import materialise
from leadflow.llm.tokens import Encoder

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long"


def _exact_patterns(size: int) -> np.ndarray:
    """Rows of three lengths, the longest first, that add up to ``size``; 0 stands for no piece."""
    out = []
    for a in range(-(-size // 3), size + 1):
        b = np.arange(-(-(size - a) // 2), min(a, size - a) + 1)
        out.append(np.stack([np.full(len(b), a), b, size - a - b], axis=1))
    return np.concatenate(out)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 150) -> np.ndarray:
    """Repeat counts >= 0 whose lengths come closest to the histogram in least squares.

    Accelerated projected gradient steps; ``counts[0]`` is ignored.
    """
    used = (patterns > 0).astype(float)
    target = counts.astype(float)
    target[0] = 0
    # Each length counts as the square root of its frequency, so rare lengths are fitted too.
    weight = 1 / np.maximum(target, 1)
    use = np.bincount(patterns.ravel(), used.ravel(), len(counts)) * weight
    rate = 1 / np.maximum((use[patterns] * used).sum(axis=1), 1e-9)
    x = np.zeros(len(patterns))
    ahead, t = x, 1.0
    for _ in range(steps):
        made = np.bincount(patterns.ravel(), (used * ahead[:, None]).ravel(), len(counts))
        slope = (((made - target) * weight)[patterns] * used).sum(axis=1)
        new = np.maximum(ahead - rate * slope, 0)
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, x, t = new + (t - 1) / after * (new - x), new, after
    return x


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with their repeat counts; ``counts[l]`` pieces of length l are placed, each once."""
    size, left = len(counts) - 1, counts.astype(np.int64).copy()
    plan = []

    def take(pattern: tuple[int, ...], times: int) -> None:
        plan.append((pattern, times))
        for length in pattern:
            left[length] -= times

    if left[size]:
        take((size,), int(left[size]))
    patterns = _exact_patterns(size)
    patterns = patterns[(left[patterns] > 0).all(axis=1, where=patterns > 0)]
    repeats = fit_repeats(patterns, left) if len(patterns) else np.zeros(0)
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] < 1:
            break
        pattern = tuple(int(x) for x in patterns[i] if x)
        times = min(int(repeats[i]), *(int(left[x]) // pattern.count(x) for x in pattern))
        if times:
            take(pattern, times)

    # Sequences with room, by that room: lists of a pattern and its number of sequences.
    room: dict[int, list[list]] = {}
    gaps = np.zeros(size + 1, dtype=bool)

    def add(pattern: tuple[int, ...], times: int) -> None:
        gap = size - sum(pattern)
        room.setdefault(gap, []).append([pattern, times])
        gaps[gap] = True

    for length in range(size, 0, -1):
        while left[length]:
            fits = np.flatnonzero(gaps[length:])
            if fits.size:
                gap = length + int(fits[0])
                group = room[gap][-1]
                each = min(gap // length, int(left[length]))
                times = min(group[1], int(left[length]) // each)
                group[1] -= times
                if not group[1]:
                    room[gap].pop()
                    gaps[gap] = bool(room[gap])
                add(group[0] + (length,) * each, times)
            else:
                each = min(size // length, int(left[length]))
                times = int(left[length]) // each
                add((length,) * each, times)
            left[length] -= each * times
    return plan + [(pattern, times) for groups in room.values() for pattern, times in groups]


def _pieces(tokenizer: str, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
        encode = Encoder(tokenizer).encode
        for batch in batches:
            for row, ids, bounds in encode(batch.column("text"), end_id):
                total = np.diff(bounds)
                pieces = -(-total // size)
                doc = np.repeat(np.arange(len(total)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                # Only the first piece may be shorter than a sequence.
                first = total - (pieces - 1) * size
                start = np.where(piece > 0, first[doc] + (piece - 1) * size, 0)
                length = np.where(piece > 0, size, first[doc])
                begin = bounds[doc] + start
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin, begin + length, strict=True)]
                order = np.argsort(length, kind="stable")
                new = np.bincount(length, minlength=size + 1)
                number = np.empty(len(doc), dtype=np.int64)
                number[order] = np.arange(len(doc)) + np.repeat(seen - (np.cumsum(new) - new), new)
                seen += new
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, len(total)).take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                    pa.array(sums, pa.int64()), pa.array(np.full(len(doc), part, np.int32)), pa.array(number),
                ], names=[f.split()[0] for f in _PIECES.split(", ")])

    return run


def _places(plan: list[tuple[tuple[int, ...], int]], size: int):
    """For each length, from which piece number on a slot of the plan holds: sequence and offset there."""
    used, sequence, rows = np.zeros(size + 1, dtype=np.int64), 0, []
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(rows, dtype=np.int64).reshape(-1, 4)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    first = np.searchsorted(table[:, 0], np.arange(size + 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            row = np.empty(len(length), dtype=np.int64)
            order = np.argsort(length, kind="stable")
            cuts = np.flatnonzero(np.diff(length[order], prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                own, at = order[a:b], length[order[a]]
                row[own] = first[at] + np.searchsorted(table[first[at] : first[at + 1], 1], number[own], "right") - 1
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(table[row, 2] + number - table[row, 1]), pa.array(table[row, 3])], names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return run


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """A place in a sequence of at most ``size`` ids for every piece of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the text of a tokenizer
    file; ``end_id`` follows each document, and a null text has only that. Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit integers),
    ``sequence_id`` and ``offset``. Each row is packed by itself, also where rows repeat an id or have none.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = materialise(docs.mapInArrow(_pieces(tokenizer, size, end_id), _PIECES), "pieces")
    counts = materialise(pieces.groupBy("length", "part").count(), "lengths")
    histogram = np.zeros(size + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():  # a row for each length
        histogram[row.length] = row.n
    by_part = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("count").over(by_part), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "part"]).withColumn("number", F.col("number") + F.col("before"))
    return numbered.mapInArrow(_places(plan_sequences(histogram), size), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def filled_sequences(docs: DataFrame, places: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """The ids of every sequence, from documents with distinct ids and their places: ``sequence_id`` and ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer).encode
        for batch in batches:
            for row, ids, bounds in encode(batch.column("text"), end_id):
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(lists)), lists], names=["doc_id", "ids"])

    encoded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")
    own = F.slice("ids", (F.col("start") + 1).cast("int"), F.col("length").cast("int"))
    parts = encoded.join(places, "doc_id").select("sequence_id", F.struct("offset", own.alias("ids")).alias("part"))
    # A sequence has as many parts as ids at most.
    return parts.groupBy("sequence_id").agg(F.flatten(F.sort_array(F.collect_list("part"))["ids"]).alias("ids"))
