"""Reports over the error log (dead letters).

When the log is stored partitioned by ``date`` (as ``plans.sinks.append_dead_letters``
writes it), every time filter is also applied to the partition column so the scan
prunes whole partitions.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.columns import ago, date_of, utc
from leadflow.operators.dedup import top_k
from leadflow.operators.scan import prefix_scan


def since(dead_letters: DataFrame, now: datetime, *, hours: float = 0, days: float = 0) -> DataFrame:
    """Rows with ``occurred_at`` after ``now`` minus the window, pruning date partitions if present."""
    out = dead_letters.filter(F.col("occurred_at") > ago(now, days=days, hours=hours))
    if "date" in dead_letters.columns:
        first_day = date_of(utc(now) - timedelta(days=days, hours=hours))
        out = out.filter(F.col("date") >= F.lit(first_day))
    return out


def failure_counts(dead_letters: DataFrame, now: datetime, kind: str = "verification_failed", days: int = 7) -> DataFrame:
    """Per stored address: errors of the last ``days`` whose text is ``LIKE '%kind%'``, and the latest time."""
    rows = since(dead_letters, now, days=days).filter(F.col("error_text").like(f"%{kind}%") & F.col("email").isNotNull())
    return rows.groupBy("email").agg(F.count(F.lit(1)).cast("bigint").alias("errors"), F.max("occurred_at").alias("last_at"))


def _top_groups(rows: DataFrame, mode: str, keys: list[Column], k: int) -> DataFrame:
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("count"), F.max("occurred_at").alias("latest"))
    order = [F.col("count").desc(), F.col("latest").desc_nulls_last(), F.col("phase").asc_nulls_first(),
             F.col("http_status").asc_nulls_first(), F.col("error_text").asc_nulls_first()]
    ranked = top_k(agg, order, k)
    return ranked.select(F.lit(mode).alias("mode"), F.col("rank").cast("int").alias("rank"), "phase", "http_status",
                         "error_text", "count", "latest")


def top_errors(dead_letters: DataFrame, now: datetime, k: int = 10) -> DataFrame:
    """The ``k`` commonest errors of the last day by (phase, text), and of the drain phase in 30 days by code too."""
    recent = since(dead_letters, now, hours=24)
    drain = since(dead_letters, now, days=30).filter(F.col("phase") == "drain")
    a = _top_groups(recent, "recent", [F.col("phase"), F.lit(None).cast("bigint").alias("http_status"),
                                       F.col("error_text")], k)
    b = _top_groups(drain, "drain", [F.col("phase"), F.col("http_status"), F.col("error_text")], k)
    return a.unionByName(b)


def daily_errors(dead_letters: DataFrame, now: datetime, days: int = 7, k: int = 10) -> DataFrame:
    """Errors per UTC day and phase in the last ``days``, with the largest text; the ``k`` latest groups."""
    agg = since(dead_letters, now, days=days).groupBy(F.to_date("occurred_at").alias("day"), "phase").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"), F.max("error_text").alias("max_error"))
    ranked = top_k(agg, [F.col("day").desc(), F.col("phase").asc_nulls_first()], k)
    return ranked.select("day", "phase", "count", "max_error")


def recent_dead_letters(dead_letters: DataFrame, now: datetime, hours: int = 24) -> DataFrame:
    """Every error of the last ``hours``, newest first, ranked without moving them to one task.

    The rank is a running count along (time descending, id), computed in
    chunks of one minute so the log is never sorted on a single partition.
    """
    rows = since(dead_letters, now, hours=hours)
    order = [F.col("occurred_at").desc(), F.col("id").asc()]
    chunk = F.floor(-F.unix_micros("occurred_at") / F.lit(60_000_000))
    ranked = prefix_scan(rows.withColumn("_all", F.lit(1)), ["_all"], order, chunk)
    return ranked.select("rank", "id", "occurred_at", "phase", "email", "http_status", "error_text")
