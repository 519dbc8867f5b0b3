"""Order-preserving de-duplication and latest-row-per-key.

``keep_first`` filters ``row_number() = 1``. Spark plans this as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so every
map task already reduces each key to one row: a key holding a third of the
table costs no more shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def keep_first(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str],
               drop_empty_keys: bool = False, k: int = 1) -> DataFrame:
    """The first ``k`` rows per key in ``order``; NULL keys form one group each."""
    keys = [F.col(c) if isinstance(c, str) else c for c in keys]
    if drop_empty_keys:
        for key in keys:
            df = df.filter(key.isNotNull() & (key.cast("string") != ""))
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__keep_rank"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) <= k).drop(rn)


def rank_rows(df: DataFrame, order: Sequence[Column | str], name: str = "rank",
              partition: Sequence[Column | str] = ()) -> DataFrame:
    """Row numbers in ``order``, meant for frames already cut to a top-k."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank from 1.

    ``orderBy().limit()`` runs as a per-partition top-k merged on one task,
    which only ever holds ``k`` rows per partition.
    """
    limited = df.orderBy(*order).limit(k)
    return rank_rows(limited, order, name)


def top_k_per(df: DataFrame, group: Sequence[Column | str], order: Sequence[Column | str], k: int,
              name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with their rank from 1 (partial limits before the shuffle)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint")).filter(F.col(name) <= k)
