"""Files of token ids in byte planes, ordered by document.

The ids of all documents, in ascending order of their ids, are cut into
segments of whole documents; a segment is one row of a Parquet folder. Within it,
each block of 65,536 ids is transposed into four planes, the first with every id's lowest byte,
and each plane is compressed by itself. ``plane_ends`` indexes the
compressed planes and ``doc_ends`` the documents, so a reader can fetch any block or document alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.tokens import Encoder

BLOCK_IDS = 1 << 16
#: A segment is closed once it has so many ids.
SEGMENT_IDS = 1 << 20
_SCHEMA = "part int, segment int, start long, n_ids long, doc_ids array<long>, doc_ends array<long>, plane_ends array<long>, planes binary"


def to_planes(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """The compressed byte planes of all blocks, end to end, and where each ends."""
    pack, planes, ends, size = zstandard.ZstdCompressor(level=3), [], [], 0
    for at in range(0, len(ids), BLOCK_IDS):
        rows = ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        for k in range(4):
            planes.append(pack.compress(rows[:, k].tobytes()))
            size += len(planes[-1])
            ends.append(size)
    return b"".join(planes), ends


def from_planes(planes: bytes, ends: list[int], n_ids: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop``; only the blocks that hold them are unpacked."""
    unpack, stop, out = zstandard.ZstdDecompressor(), n_ids if stop is None else stop, []
    first = start // BLOCK_IDS
    for block in range(first, -(-stop // BLOCK_IDS)):
        size = min(BLOCK_IDS, n_ids - block * BLOCK_IDS)
        rows = np.empty((size, 4), dtype=np.uint8)
        for k in range(4):
            i = 4 * block + k
            rows[:, k] = np.frombuffer(unpack.decompress(planes[ends[i - 1] if i else 0 : ends[i]]), np.uint8)
        out.append(rows.reshape(-1).view("<u4"))
    ids = np.concatenate(out) if out else np.zeros(0, "<u4")
    return ids[start - first * BLOCK_IDS : stop - first * BLOCK_IDS]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``doc_id`` and ``text`` of all documents into a new folder ``path``.

    ``tokenizer`` is the text of a tokenizer file. A null text is empty; each document ends with ``end_id``.
    Documents without an id come first; rows that repeat an id lie side by side.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, start = TaskContext.get().partitionId(), 0, 0
        encode, ids, docs, ends, size = Encoder(tokenizer).encode, [], [], [], 0

        def row() -> pa.RecordBatch:
            planes, plane_ends = to_planes(np.concatenate(ids))
            values = [[part], [segment], [start], [size], [docs], [ends], [plane_ends], [planes]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names=[f.split()[0] for f in _SCHEMA.split(", ")])

        for batch in batches:
            names = batch.column("doc_id")
            for at, found, bounds in encode(batch.column("text"), end_id):
                ids.append(found)
                docs.extend(names.slice(at, len(bounds) - 1).to_pylist())
                ends.extend((bounds[1:] + size).tolist())
                size += len(found)
                if size >= SEGMENT_IDS:
                    yield row()
                    segment, start = segment + 1, start + size
                    ids, docs, ends, size = [], [], [], 0
        if docs:
            yield row()

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, _SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of a folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``ids_crc32`` is the unsigned checksum of the ids as little-endian 32-bit integers.
    Without ``with_ids`` the ids are read for their checksum only.
    """
    schema = "part int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"], row["plane_ends"], row["n_ids"])
                ends = np.array(row["doc_ends"], dtype=np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                columns = [pa.array(np.full(len(ends), row["part"], np.int32)), pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1]).astype(np.int32)), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in schema.split(", ")])

    files = spark.read.schema(_SCHEMA).parquet(path)
    # One row for each part that was written, however many documents there are.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = parts.select("part", F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    found = files.mapInArrow(run, schema).join(before, "part")
    return found.withColumn("start", F.col("start") + F.col("before")).drop("part", "before")
