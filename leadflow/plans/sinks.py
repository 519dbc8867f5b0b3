"""Where job outputs go: snapshot tables, request files and the error log.

Mutations return whole next tables, so each is written to a new folder of
its run and never over a path the plan still reads. The error log is
append-only and partitioned by UTC date, so its reports prune partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_snapshot(df: DataFrame, path: str) -> None:
    """Writes a next-table snapshot to its own folder (one run, one folder)."""
    df.write.mode("errorifexists").parquet(path)


def append_dead_letters(rows: DataFrame, path: str) -> None:
    """Appends error-log rows, partitioned by the UTC date they occurred on."""
    rows.withColumn("date", F.to_date("occurred_at")).write.mode("append").partitionBy("date").parquet(path)


def write_requests(requests: DataFrame, path: str, partition: str = "campaign_id") -> None:
    """Request bodies as JSON lines, one folder per ``partition`` value."""
    requests.write.mode("errorifexists").partitionBy(partition).json(path)
