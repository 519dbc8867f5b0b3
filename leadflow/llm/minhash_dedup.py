"""Near-duplicate documents by MinHash and sequential Bayesian verification.

1. Each document's distinct word shingles give a MinHash signature. Documents
   with equal sets become one class, so copies cost nothing further on.
2. Classes that agree in a band of hashes are candidates. Their signatures are
   compared batch by batch; a pair is dropped as soon as the posterior chance
   that it reaches the similarity is below the chosen miss probability.
3. Candidates that survive form groups. In these, links are confirmed on the
   full shingle sets. A document is compared only with those its component does not have
   yet, so a group of near copies needs few comparisons and no pair list.

A band or group too large for one task is divided into blocks, and each pair of blocks
is compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.graph import components
from leadflow.llm.shared import in_blocks, lowest_labels, materialise, ranges, sorted_groups, whole_groups
from leadflow.llm.words import mix, shingle_sets


@dataclass(frozen=True)
class NearDuplicateRule:
    """When two documents count as near duplicates, and how candidates are found."""

    shingle_words: int = 5
    # Shared shingles as a percentage of all shingles of both documents.
    percent: int = 80
    # A pair at exactly 80 percent misses all 24 bands once in 300,000 times.
    bands: int = 24
    band_hashes: int = 4
    # Hashes of a signature, compared so many at a time.
    hashes: int = 128
    batch: int = 32
    # Chance below which a candidate pair is dropped unverified. This drops a pair at exactly
    # 80 percent once in 860,000 times; with the bands, it is lost once in 228,000 times at most.
    miss: float = 3e-7
    # Classes of a band, and shingles of a group, that one block holds at most.
    block_classes: int = 1024
    block_shingles: int = 1_000_000


DEFAULT_RULE = NearDuplicateRule()
SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"


def _signatures(rule: NearDuplicateRule):
    factors = mix(np.arange(1, rule.hashes + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    shifts = mix(np.arange(1001, rule.hashes + 1001, dtype=np.uint64)).astype(np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for row, keys, bounds in shingle_sets(batch.column("text"), rule.shingle_words):
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                lows = np.zeros((rule.hashes, len(full)), dtype=np.uint32)
                sums = np.zeros((2, len(sizes)), dtype=np.uint64)
                if len(full):
                    at = bounds[full]
                    short = (keys ^ (keys >> np.uint64(20))).astype(np.uint32)
                    for k in range(rule.hashes):
                        np.minimum.reduceat(short * factors[k] + shifts[k], at, out=lows[k])
                    for k in range(2):
                        sums[k, full] = np.add.reduceat(mix(keys + np.uint64(k + 1)), at)
                bands = np.empty((len(full), rule.bands), dtype=np.uint64)
                for k in range(rule.bands):
                    value = np.full(len(full), k + 1, dtype=np.uint64)
                    for low in lows[k * rule.band_hashes : (k + 1) * rule.band_hashes]:
                        value = mix(value + low)
                    bands[:, k] = value
                has = (sizes > 0).astype(np.int32)
                ends = np.concatenate([[0], np.cumsum(has)]).astype(np.int32)
                sketch = np.ascontiguousarray((lows & np.uint32(255)).astype(np.uint8).T)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(row, len(sizes)),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends * rule.bands), pa.array(bands.reshape(-1).view(np.int64))),
                    pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends * np.int32(rule.hashes)), pa.py_buffer(sketch)]),
                ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return run


def least_matches(rule: NearDuplicateRule) -> list[tuple[int, int]]:
    """After so many compared hashes, the matches a pair needs to stay a candidate.

    The prior of the similarity is uniform. One byte of each hash is compared, so
    different minima agree once in 256 times.
    """
    similarity = np.linspace(0.0005, 0.9995, 1000)
    match = similarity + (1 - similarity) / 256
    out = []
    for n in range(rule.batch, rule.hashes + 1, rule.batch):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(match) + (n - m) * np.log1p(-match)
        weight = np.exp(log - log.max(axis=1, keepdims=True))
        posterior = weight[:, similarity >= rule.percent / 100].sum(axis=1) / weight.sum(axis=1)
        out.append((n, int(np.argmax(posterior >= rule.miss))))
    return out


def _similar_in_bands(rule: NearDuplicateRule):
    needed = least_matches(rule)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["band", "low", "high"]):
            ids, block = table.column("id").to_numpy(), table.column("block").to_numpy()
            across = table.column("low").to_numpy() != table.column("high").to_numpy()
            sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(ids), rule.hashes)
            left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(ids))
            labels, pairs, step = np.arange(len(ids)), [], 1
            at = np.flatnonzero(left > step)
            while at.size:
                a, b = at, at + step
                both = (~across[a] | (block[a] != block[b])) & (labels[a] != labels[b])
                a, b = a[both], b[both]
                matches, done = np.zeros(len(a), dtype=np.int64), 0
                for n, least in needed:
                    matches += (sketch[a, done:n] == sketch[b, done:n]).sum(axis=1)
                    keep = matches >= least
                    a, b, matches, done = a[keep], b[keep], matches[keep], n
                pairs.append((a, b))
                if len(pairs) == 16:
                    labels = _merged(labels, pairs)
                step += 1
                at = at[left[at] > step]
            labels = _merged(labels, pairs)
            linked = np.flatnonzero(labels != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[labels[linked]])], names=["a", "b"])

    return run


def _merged(labels: np.ndarray, pairs: list) -> np.ndarray:
    own = np.arange(len(labels))
    a, b = (np.concatenate([x[k] for x in pairs] + [(own, labels)[k]]) for k in range(2))
    pairs.clear()
    return lowest_labels(a, b, len(labels))


def _confirmed(rule: NearDuplicateRule):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["component", "low", "high"], rows=1):
            ids, text = table.column("doc_id").to_numpy(), table.column("text").combine_chunks()
            a, b = [], []
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                for i, j in linked_sets(text.slice(start, end - start), rule):
                    a.append(np.full(len(j), ids[start + i]))
                    b.append(ids[start + j])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return run


def linked_sets(text: pa.Array, rule: NearDuplicateRule) -> Iterator[tuple[int, np.ndarray]]:
    """Links between the texts that join all that the rule joins: a text and those found next to it."""
    keys, bounds = [], [0]
    for _, part, ends in shingle_sets(text, rule.shingle_words):
        keys.append(part)
        bounds.extend(bounds[-1] + ends[1:])
    vocabulary, places = np.unique(np.concatenate(keys), return_inverse=True)
    bounds = np.array(bounds)
    sizes = np.diff(bounds)
    mark = np.zeros(len(vocabulary), dtype=bool)
    left = np.flatnonzero(sizes)
    rest = places
    while left.size:
        queue, left = [left[0]], left[1:]
        rest = places[ranges(bounds[left], sizes[left])]
        while queue and left.size:
            i = queue.pop()
            own = places[bounds[i] : bounds[i + 1]]
            mark[own] = True
            shared = np.add.reduceat(mark[rest], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
            mark[own] = False
            near = 100 * shared >= rule.percent * (sizes[left] + sizes[i] - shared)
            if near.any():
                yield i, left[near]
                queue.extend(left[near])
                left = left[~near]
                rest = places[ranges(bounds[left], sizes[left])]


def near_duplicates(docs: DataFrame, rule: NearDuplicateRule = DEFAULT_RULE) -> DataFrame:
    """The component of near duplicates of every document.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Letters A-Z count
    as a-z. Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over
    links) and ``kept`` (whether it is the document's own). Documents without words, null texts
    included, are linked with nothing. Rows that repeat an id count as one document that has
    each of their texts, and each has its row in the result. A row without an id is linked with nothing and kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialise(docs.mapInArrow(_signatures(rule), SIGNATURE_SCHEMA), "signatures")
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"))
    classes = materialise(classes, "classes")

    own = signed.join(classes.select(F.col("id").alias("doc_id"), "set_a", "set_b"), ["doc_id", "set_a", "set_b"], "left_semi")
    in_bands = own.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    shared = materialise(in_bands.groupBy("band").count().where("count > 1"), "bands")
    candidates = in_bands.join(shared, "band").join(own.select(F.col("doc_id").alias("id"), "sketch"), "id")
    candidates = in_blocks(candidates, F.ceil(F.col("count") / rule.block_classes), "id").drop("count")
    similar = components(sorted_groups(candidates, "band", "low", "high").mapInArrow(_similar_in_bands(rule), "a long, b long"))

    members = materialise(similar.join(own.select(F.col("doc_id").alias("id"), "n_shingles"), "id"), "groups")
    sizes = materialise(members.groupBy("component").agg(F.sum("n_shingles").alias("shingles")), "groups")
    members = members.select("id", "component").distinct().join(sizes, "component")
    texts = docs.join(members.withColumnRenamed("id", "doc_id"), "doc_id")
    texts = in_blocks(texts, F.ceil(F.col("shingles") / rule.block_shingles), "doc_id").drop("shingles", "block")
    linked = components(sorted_groups(texts, "component", "low", "high").mapInArrow(_confirmed(rule), "a long, b long"))

    found = classes.join(materialise(linked, "components"), "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(materialise(found, "components"), ["set_a", "set_b"], "left")
    component = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component_id")).otherwise(F.col("doc_id"))
    out = out.select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
