"""Near-duplicate vectors: spherical k-means cells, compared block by block.

Every vector goes to the cell of its nearest centre. A close pair can lie on both sides of a border, so a
vector also visits the later cells that can hold a partner of it. If y lies in the cell of q and x in that
of p, and their angle is t at most, then x lies beyond the border of p and q by the sine of t at most;
other cells are safely left out. Each pair of vectors meets in one cell.

The centres are fitted on a bounded sample. They only decide how much is compared, not what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.graph import components
from leadflow.llm.shared import in_blocks, lowest_labels, materialise, sorted_groups, whole_groups


@dataclass(frozen=True)
class EmbeddingRule:
    """When two vectors are linked, and how the work is cut."""

    cosine: float = 0.93
    # Vectors with one label that a cell has on average, and the sample for the centres.
    cell_rows: int = 4096
    sample_rows: int = 20_000
    steps: int = 10
    # Vectors that one block of a cell holds on average.
    block_rows: int = 2048


DEFAULT_RULE = EmbeddingRule()


def _normal(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_means(sample: np.ndarray, cells: int, steps: int) -> np.ndarray:
    """Centres of length one; a cell that loses all its vectors keeps its centre."""
    centres = sample[np.linspace(0, len(sample) - 1, cells).astype(int)] if len(sample) else sample
    for _ in range(steps if len(sample) else 0):
        home = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        size = np.linalg.norm(sums, axis=1)
        centres = np.where(size[:, None] > 1e-12, sums / np.maximum(size, 1e-12)[:, None], centres)
    return centres


def _cells(centres: np.ndarray, rule: EmbeddingRule):
    """Each vector once for its own cell and once for every later cell where it may have a partner."""
    gap = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) else np.zeros((0, 0))
    reach = np.sqrt(1 - rule.cosine**2) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch.column("width").to_numpy()
            vectors, labels = batch.column("vector"), batch.column("label")
            for n in np.unique(width):
                own = np.flatnonzero(width == n)
                x = _normal(vectors.take(pa.array(own)).flatten().to_numpy().reshape(len(own), n))
                home = row = np.zeros(len(own), dtype=np.int64)
                visitor, guest = row[:0], row[:0]
                if len(centres) and n == centres.shape[1]:
                    near = x @ centres.T
                    home = np.argmax(near, axis=1)
                    beyond = near[np.arange(len(x)), home][:, None] - near
                    visitor, guest = np.nonzero((beyond <= reach * gap[home]) & (np.arange(len(centres)) > home[:, None]))
                row = np.concatenate([np.arange(len(own)), visitor])
                ids = pa.array(own[row])
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(ids), labels.take(ids), batch.column("width").take(ids), pa.array(np.concatenate([home, guest]).astype(np.int32)),
                    pa.array(np.arange(len(row)) < len(own)), pa.array([r.tobytes() for r in x[row]], pa.binary()),
                ], names=["vec_id", "label", "width", "cell", "member", "vector"])

    return run


def _compared(rule: EmbeddingRule):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["label", "width", "cell", "low", "high"], rows=1):
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                group = table.slice(start, end - start)
                x = np.frombuffer(b"".join(group.column("vector").to_pylist())).reshape(end - start, -1)
                ids, member, block = (group.column(c).to_numpy() for c in ("vec_id", "member", "block"))
                across = group.column("low")[0] != group.column("high")[0]
                near, labels = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
                for at in range(0, len(x), 512):
                    rows = np.arange(at, min(at + 512, len(x)))
                    hit = x[rows] @ x[at:].T >= rule.cosine
                    hit &= (np.arange(at, len(x)) > rows[:, None]) & (member[rows][:, None] | member[at:])
                    if across:
                        hit &= block[rows][:, None] != block[at:]
                    near[rows] += hit.sum(axis=1)
                    near[at:] += hit.sum(axis=0)
                    a, b = np.nonzero(hit)
                    if len(a):
                        labels = lowest_labels(np.concatenate([rows[a], np.arange(len(x))]), np.concatenate([at + b, labels]), len(x))
                some = np.flatnonzero(near)
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(near[some]), pa.array(ids[labels[some]])], names=["vec_id", "near", "first"])

    return run


def near_duplicate_vectors(vectors: DataFrame, rule: EmbeddingRule = DEFAULT_RULE) -> DataFrame:
    """Links and components of vectors with equal labels and a cosine of ``rule.cosine`` or more.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of numbers) and ``label``; other columns are ignored. Cosines are
    taken in double precision. Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable) and ``kept`` (whether it is the vector's own). A vector that is null, empty or zero, or has a null or a component that is not finite, is linked with nothing; so is
    one without a label, and vectors of different lengths. Of rows that repeat an id, the one with the smallest label and vector counts. Rows without an id make one row, which is kept.
    """
    source = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector")).alias("v"))
    single = source.groupBy("vec_id").agg(F.min("v").alias("v")).select("vec_id", "v.*")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = single.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).withColumn("width", F.size("vector"))
    usable = materialise(usable, "vectors")

    largest = usable.groupBy("label", "width").count().orderBy(F.desc("count"), "label", "width").first()
    sample = np.zeros((0, 0))
    if largest:
        chosen = usable.where(F.col("width") == largest.width).orderBy(F.xxhash64("vec_id"), "vec_id").limit(rule.sample_rows)
        sample = _normal(np.array([r.vector for r in chosen.select("vector").collect()]))
    cells = min(-(-(largest["count"] if largest else 1) // rule.cell_rows), max(len(sample) // 20, 1))
    placed = usable.mapInArrow(_cells(spherical_means(sample, cells, rule.steps), rule), "vec_id long, label long, width int, cell int, member boolean, vector binary")
    key = ["label", "width", "cell"]
    sizes = materialise(placed.groupBy(*key).agg(F.count("*").alias("rows")), "cells")
    placed = in_blocks(placed.join(sizes, key), F.ceil(F.col("rows") / rule.block_rows), "vec_id").drop("rows")
    links = materialise(sorted_groups(placed, *key, "low", "high").mapInArrow(_compared(rule), "vec_id long, near long, first long"), "links")

    counts = links.groupBy("vec_id").agg(F.sum("near").alias("n_links"))
    linked = components(links.select(F.col("vec_id").alias("a"), F.col("first").alias("b"))).withColumnRenamed("id", "vec_id")
    out = single.select("vec_id").join(counts, "vec_id", "left").join(linked, "vec_id", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
