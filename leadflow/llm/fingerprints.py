"""SimHash fingerprints of documents, and the search for near ones.

Every term of a text votes with its weight on 128 signed sums, one for each bit of the term's
hash; the signs are the fingerprint. Terms are the text's words and pairs of neighbouring words, a pair
with three times a word's weight, as single words are often common to all texts.

Two fingerprints that differ in up to ``r`` bits agree in two of ``r + 2`` blocks of
bits at least. So one table for each block but the last, keyed by it, brings them together; within a
key, only those that agree in a later block as well are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.shared import in_blocks, materialise, sorted_groups, whole_groups
from leadflow.llm.words import mix, sequences, words

BITS = 128
#: Weight of a run of so many words.
TERM_WEIGHTS = {1: 1, 2: 3}
#: Bits in which a lightly edited copy differs at most. With one percent of the words changed, 97 percent of copies are as near; unrelated texts differ in about 62.
NEAR_BITS = 12
_SLICE = 512  # texts whose edited forms are made at a time
_EDITED = "doc_id long, n_chars long, edited_sha256 string, print binary, edited_print binary, next_print binary"


def simhash(column: pa.Array) -> np.ndarray:
    """The fingerprint of every text, as rows of 16 bytes; a text without words has all zero bits."""
    out = []
    for found in words(column):
        votes = np.zeros((found.rows, BITS), dtype=np.int64)
        rows = found.row_of_word()
        for n, weight in TERM_WEIGHTS.items():
            at, hashes = sequences(found, n)
            owner = rows[at] if len(at) else at
            full, starts = np.unique(owner, return_index=True)
            if len(full):
                sides = np.stack([mix(hashes + np.uint64(k + 1)) for k in range(BITS // 64)], axis=1)
                bits = np.unpackbits(sides.view(np.uint8), axis=1)
                ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
                votes[full] += weight * (2 * ones - np.diff(np.append(starts, len(owner)))[:, None])
        out.append(np.packbits(votes > 0, axis=1))
    return np.concatenate(out) if out else np.zeros((0, BITS // 8), np.uint8)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (16 bytes) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _binary(simhash(batch.column("text")))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint binary")


def _likeness(a: str, b: str):
    """Share of equal bits of two fingerprints of 16 bytes."""
    halves = [(F.conv(F.hex(F.substring(a, k, 4)), 16, 10).cast("long"), F.conv(F.hex(F.substring(b, k, 4)), 16, 10).cast("long")) for k in (1, 5, 9, 13)]
    return 1 - sum((F.bit_count(x.bitwiseXOR(y)) for x, y in halves), F.lit(0)) / BITS


def _half(text: str) -> int:
    return len(text) // 2


def _edited_rows(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    edited = [t[: len(t) - _half(t)] + f[: _half(t)] for t, f in zip(texts, following, strict=True)]
    prints = simhash(pa.array([*texts, following[-1]], pa.string()))
    sums = [hashlib.sha256(t.encode()).hexdigest() for t in edited]
    columns = [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array(sums), _binary(prints[:-1]), _binary(simhash(pa.array(edited, pa.string()))), _binary(prints[1:])]
    return pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in _EDITED.split(", ")])


def _by_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of texts whose next one is in the same partition; the partition's first and last text as they are."""
    part, ids, texts, first = TaskContext.get().partitionId(), [], [], None

    def ends(kind: str, doc_id: int | None, text: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([doc_id], pa.int64()), pa.array([text]), pa.array([part], pa.int32()), pa.array([kind])], names=["doc_id", "text", "part", "kind"])

    for batch in batches:
        for at in range(0, batch.num_rows, _SLICE):
            some = batch.slice(at, _SLICE)
            ids += some.column("doc_id").to_pylist()
            texts += [t or "" for t in some.column("text").to_pylist()]
            if first is None:
                first = (ids[0], texts[0])
            if len(ids) > 1:
                yield _edited_rows(ids[:-1], texts[:-1], texts[1:])
                ids, texts = ids[-1:], texts[-1:]
    if first is not None:
        yield ends("first", *first)
        yield ends("last", ids[0], texts[0])


def _filled(run, schema: str):
    """Batches with all columns of the schema, null where a step has none."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(batches):
            has = set(batch.schema.names)
            yield pa.RecordBatch.from_arrays([batch.column(n) if n in has else pa.nulls(batch.num_rows, kinds[k]) for n, k in fields], names=[n for n, _ in fields])

    return filled


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit that replaces half of each text.

    Documents are taken in descending order of their ids, rows without an id last and repeated ids by their texts' hash. The last half of
    each text (rounded down, in code points) gives way to as many first code points of the next document, or all it has; the
    first document follows the last. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint``
    (hexadecimal), ``near_edited`` and ``near_next``: the share of bits in which the text's fingerprint equals the edited text's and the next document's.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = (F.desc("doc_id"), F.xxhash64("text"))
    schema = f"{_EDITED}, text string, part int, kind string"
    found = materialise(docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_filled(_by_order, schema), schema), "fingerprints")

    # Two rows for each partition: every last text gets the next partition's first.
    ends = found.where("kind is not null").select("part", "kind", "doc_id", "text")
    heads = ends.where("kind = 'first'").select("part", "text")
    around = Window.orderBy("part")
    whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = heads.select("part", F.coalesce(F.lead("text").over(around), F.first("text").over(whole)).alias("following"))

    def join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _edited_rows([row["doc_id"]], [row["text"]], [row["following"]])

    last = ends.where("kind = 'last'").drop("kind").join(following, "part").select("doc_id", "text", "following").mapInArrow(join_ends, _EDITED)
    rows = found.where("kind is null").select(last.columns).union(last)
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", F.lower(F.hex("print")).alias("fingerprint"), F.lower(F.hex("edited_print")).alias("edited_fingerprint"),
        _likeness("print", "edited_print").alias("near_edited"), _likeness("print", "next_print").alias("near_next"),
    )


def _near_counts(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["table", "key", "low", "high"]):
            prints = table.column("fingerprint").to_pylist()
            bits = np.frombuffer(b"".join(prints), np.uint64).reshape(-1, BITS // 64)
            number, block = table.column("table").to_numpy(), table.column("block").to_numpy()
            copies = table.column("copies").to_numpy()
            across = table.column("low").to_numpy() != table.column("high").to_numpy()
            group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            keys, near = _keys(bits, radius), np.zeros(len(bits), dtype=np.int64)
            for second in range(1, keys.shape[1]):
                rows = np.flatnonzero(number < second)
                rows = rows[np.lexsort((keys[rows, second], group[rows]))]
                ends = np.flatnonzero((np.diff(group[rows]) != 0) | (keys[rows[1:], second] != keys[rows[:-1], second])) + 1
                runs = np.diff(np.concatenate([[0], ends, [len(rows)]]))
                left = np.repeat(np.cumsum(runs), runs) - np.arange(len(rows))
                at, step = np.flatnonzero(left > 1), 1
                while at.size:
                    a, b = rows[at], rows[at + step]
                    differ = bits[a] ^ bits[b]
                    ok = np.flatnonzero((np.bitwise_count(differ[:, 0]) + np.bitwise_count(differ[:, 1]) <= radius) & (~across[a] | (block[a] != block[b])))
                    # A pair counts where the first two blocks that it agrees in bring it together.
                    ok = ok[(keys[a[ok], :second] == keys[b[ok], :second]).sum(axis=1) == 1]
                    np.add.at(near, a[ok], copies[b[ok]])
                    np.add.at(near, b[ok], copies[a[ok]])
                    step += 1
                    at = at[left[at] > step]
            some = np.flatnonzero(near)
            yield pa.RecordBatch.from_arrays([pa.array([prints[i] for i in some], pa.binary()), pa.array(near[some])], names=["fingerprint", "near"])

    return run


def _keys(bits: np.ndarray, radius: int) -> np.ndarray:
    """The fingerprints' ``radius + 2`` blocks of bits, each as a number; a block has 64 bits at most."""
    cut = np.linspace(0, BITS, radius + 3).astype(int)
    single = np.unpackbits(np.ascontiguousarray(bits).view(np.uint8).reshape(len(bits), BITS // 8), axis=1)
    out = np.zeros((len(bits), len(cut) - 1), dtype=np.uint64)
    for k, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)):
        padded = np.zeros((len(bits), 64), dtype=np.uint8)
        padded[:, : b - a] = single[:, a:b]
        out[:, k] = np.packbits(padded, axis=1).view(np.uint64)[:, 0]
    return out


def near_counts(prints: DataFrame, radius: int = NEAR_BITS, block_rows: int = 8192) -> DataFrame:
    """For every distinct ``fingerprint``, how many rows have one within ``radius`` bits, its own rows included: ``copies`` and ``n_near``.

    ``prints`` has ``fingerprint`` (16 bytes); rows without one are left out. Equal fingerprints are counted before the search. A key
    with more than ``block_rows`` fingerprints is divided into blocks whose pairs are compared in tasks of their own.
    """
    distinct = materialise(prints.where("fingerprint is not null").groupBy("fingerprint").agg(F.count("*").alias("copies")), "fingerprints")

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(np.frombuffer(b"".join(batch.column("fingerprint").to_pylist()), np.uint64).reshape(-1, BITS // 64), radius)
            for k in range(keys.shape[1] - 1):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(batch.num_rows, k, np.int32)), pa.array(keys[:, k].view(np.int64)), batch.column("fingerprint"), batch.column("copies")], names=["table", "key", "fingerprint", "copies"])

    keyed = distinct.mapInArrow(tables, "table int, key long, fingerprint binary, copies long")
    sizes = materialise(keyed.groupBy("table", "key").agg(F.count("*").alias("size")).where("size > 1"), "fingerprints")
    placed = in_blocks(keyed.join(sizes, ["table", "key"]), F.ceil(F.col("size") / block_rows), "fingerprint").drop("size")
    pairs = sorted_groups(placed, "table", "key", "low", "high").mapInArrow(_near_counts(radius), "fingerprint binary, near long")
    others = pairs.groupBy("fingerprint").agg(F.sum("near").alias("near"))
    return distinct.join(others, "fingerprint", "left").select("fingerprint", "copies", (F.col("copies") + F.coalesce("near", F.lit(0))).alias("n_near"))
