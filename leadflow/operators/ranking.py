"""Exact row numbers over tables of any size, for order by any columns.

A window without a key puts all rows into one task. Here the rows are
divided into ranges of the order, each range is sorted and numbered by its own task, and the counts of
the ranges before it are added: a table with one row for each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadflow.session import ensure_checkpoint_dir

# monotonically_increasing_id holds the partition above so many bits, and the row's place in it below.
_PLACE_BITS = 33


def number_rows(df: DataFrame, group: str, order: Sequence[str], name: str = "rank") -> DataFrame:
    """Adds ``name``, the row's number from 1 within its ``group`` (never NULL) by ``order``, ascending with NULLs first.

    The numbered rows are checkpointed, since ranges chosen from another sample would number them differently.
    """
    ensure_checkpoint_dir(df.sparkSession)
    by = [F.col(c).asc_nulls_first() for c in (group, *order)]
    placed = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_range", F.shiftright("_place", _PLACE_BITS))
    ranges = placed.groupBy(group, "_range").agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.select(group, "_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(shifts, [group, "_range"]).withColumn(name, F.col("_place") + F.col("_shift")).select(*df.columns, name)


def number_batches(df: DataFrame, group: str, order: Sequence[str], sizes: dict[str, int], name: str = "batch_no") -> DataFrame:
    """Adds the number, from 1, of the batch that a row belongs to; ``sizes`` has the rows of a batch for each group."""
    size = F.lit(None).cast("long")
    for key, rows in sizes.items():
        size = F.when(F.col(group) == key, F.lit(rows)).otherwise(size)
    ranked = number_rows(df, group, order, "_rank")
    return ranked.withColumn(name, F.ceil(F.col("_rank") / size).cast("long")).drop("_rank")
