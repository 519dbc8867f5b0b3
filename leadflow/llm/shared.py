"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.session import new_run_dir


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage: later steps that lose an executor start from these
    files. It also gives adaptive execution a plain scan on each side of a join,
    so that it can split a key with many rows.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_blocks(df: DataFrame, blocks: Column, key: str) -> DataFrame:
    """Each row once for every pair of blocks that its own block is in; most groups have one block."""
    df = df.withColumn("blocks", blocks.cast("int")).withColumn("block", F.pmod(F.xxhash64(key), "blocks").cast("int"))
    df = df.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return df.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")


def sorted_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Rows of equal keys side by side in one partition, for ``whole_groups``."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by ``keys``, each with the bounds of its groups.

    At least ``rows`` rows come together where there are as many, so that many
    small groups cost one call; no group is divided.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            bounds = _bounds(table, keys)
            if len(bounds) > 2:
                yield table.slice(0, bounds[-2]), bounds[:-1]
                held = table.slice(bounds[-2]).to_batches()
    if held and (table := pa.Table.from_batches(held)).num_rows:
        yield table, _bounds(table, keys)


def _bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    changed = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
    for key in keys:
        values = table.column(key).to_numpy()
        changed |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [table.num_rows]])


def lowest_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` items the lowest item reachable over the links (a[i], b[i])."""
    labels = np.arange(n)
    while a.size:
        low = np.minimum(labels[a], labels[b])
        for ends in (a, b):
            np.minimum.at(labels, labels[ends], low)
            np.minimum.at(labels, ends, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]
    return labels


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[i], ..., starts[i] + lengths[i] - 1 of every i, end to end."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
