"""Running totals within ordered groups that stay distributed when one group is huge.

A window ``partitionBy(group).orderBy(order)`` processes each group in one
task; a run or export holding a third of the table would then be one task.
``prefix_scan`` splits every group into chunks by a coarse, order-preserving
bucket, computes running values inside each chunk, adds the totals of all
earlier chunks (a small table: one row per chunk), and so gives the same
inclusive running sums, maxima and row ranks as the single window would.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def prefix_scan(df: DataFrame, group: Sequence[str], order: Sequence[Column], chunk: Column,
                sums: Mapping[str, Column] | None = None, maxes: Mapping[str, Column] | None = None,
                rank: str = "rank", keys_not_null: bool = False) -> DataFrame:
    """Adds ``rank`` (1-based row number within the group in ``order``) and inclusive running values.

    ``chunk`` must be non-decreasing along ``order`` within a group, e.g.
    ``floor(seq / 4096)``. ``sums`` and ``maxes`` map output names to the
    per-row values to accumulate; NULL values count as 0 in sums and are
    ignored by maxima. With ``keys_not_null`` (group and chunk never NULL)
    the chunk offsets join on plain equality, which reuses the partitioning
    of the in-chunk window instead of shuffling the rows again.
    """
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    x = df.withColumn("_chunk", chunk)
    for name, c in sums.items():
        x = x.withColumn(f"_s_{name}", F.coalesce(c, F.lit(0)))
    for name, c in maxes.items():
        x = x.withColumn(f"_m_{name}", c)

    keys = list(group) + ["_chunk"]
    totals = x.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n_chunk"),
        *[F.sum(f"_s_{n}").alias(f"_ts_{n}") for n in sums],
        *[F.max(f"_m_{n}").alias(f"_tm_{n}") for n in maxes])
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        F.coalesce(F.sum("_n_chunk").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_ts_{n}").over(before), F.lit(0)).alias(f"_off_s_{n}") for n in sums],
        *[F.max(f"_tm_{n}").over(before).alias(f"_off_m_{n}") for n in maxes])

    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("_r_in", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    for n in sums:
        x = x.withColumn(f"_in_s_{n}", F.sum(f"_s_{n}").over(inside))
    for n in maxes:
        x = x.withColumn(f"_in_m_{n}", F.max(f"_m_{n}").over(inside))

    if keys_not_null:
        out = x.join(offsets, keys, "left")
    else:
        cond = [x[k].eqNullSafe(offsets[k]) for k in keys]
        j = x.join(offsets, cond, "left")
        out = j.select(*[x[c] for c in x.columns], *[offsets[c] for c in offsets.columns if c not in keys])
    out = out.withColumn(rank, (F.col("_off_n") + F.col("_r_in")).cast("bigint"))
    for n in sums:
        out = out.withColumn(n, F.col(f"_off_s_{n}") + F.col(f"_in_s_{n}"))
    for n in maxes:
        out = out.withColumn(n, F.greatest(F.col(f"_off_m_{n}"), F.col(f"_in_m_{n}")))
    helpers = [c for c in out.columns if c.startswith("_s_") or c.startswith("_m_") or c.startswith("_in_")
               or c.startswith("_off_")] + ["_chunk", "_r_in"]
    return out.drop(*helpers)


def lookup_at_rank(df: DataFrame, group: Sequence[str], rank: str, offset: int, values: Mapping[str, str]) -> DataFrame:
    """Joins each row to the row ``offset`` ranks earlier in its group, taking ``values`` (new name -> column).

    The join is on (group, rank): ranks are unique, so the lookup neither
    fans out nor concentrates rows on one key.
    """
    src = df.select(*[F.col(g).alias(f"_lk_{g}") for g in group],
                    (F.col(rank) + F.lit(offset)).alias("_lk_rank"),
                    *[F.col(c).alias(n) for n, c in values.items()])
    cond = [df[g].eqNullSafe(src[f"_lk_{g}"]) for g in group] + [df[rank] == src["_lk_rank"]]
    joined = df.join(src, cond, "left")
    return joined.select(*[df[c] for c in df.columns], *[src[n] for n in values])
