"""Creating the tables of a new deployment and reading its run settings.

``init_tables`` writes an empty, typed table for every declared table that
does not exist yet and never touches one that does. The settings table
holds key and value text; ``policy_from_settings`` reads the segment
threshold from it and falls back to the default when the row is missing,
so a missing row can never empty the ready pool. ``reset_tables`` starts the tracking
afresh without lifting any suppression.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.config import DEFAULT_POLICY, Policy
from leadflow.sources.tables import SCHEMAS, Tables, schema_of, table_path

SETTINGS_TABLE = "config"
SETTINGS_SCHEMA = "key STRING, value STRING"
THRESHOLD_KEY = "segment_threshold"
# Tables that a reset empties, and those that stay in force.
TRACKING_TABLES = ("lead_state", "lead_history", "dead_letters")
KEPT_TABLES = ("suppressions", "blocked_addresses")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def init_tables(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> list[str]:
    """Creates the missing tables under ``root``; returns the names it created."""
    created = []
    for name in SCHEMAS:
        path = table_path(root, name)
        if not _exists(spark, path):
            spark.createDataFrame([], schema_of(name)).write.mode("ignore").parquet(path)
            created.append(name)
    path = table_path(root, SETTINGS_TABLE)
    if not _exists(spark, path):
        seed = spark.createDataFrame([(THRESHOLD_KEY, str(policy.segment_threshold))], SETTINGS_SCHEMA)
        seed.write.mode("ignore").parquet(path)
        created.append(SETTINGS_TABLE)
    return created


def policy_from_settings(spark: SparkSession, root: str, base: Policy = DEFAULT_POLICY) -> Policy:
    """``base`` with the segment threshold of the settings table, when it has a usable one."""
    path = table_path(root, SETTINGS_TABLE)
    if not _exists(spark, path):
        return base
    row = (spark.read.schema(SETTINGS_SCHEMA).parquet(path)
                .filter(F.col("key") == THRESHOLD_KEY)
                .select(F.max(F.col("value").try_cast("bigint")).alias("v")).first())
    if row is None or row["v"] is None:
        return base
    return replace(base, segment_threshold=int(row["v"]))


def reset_tables(t: Tables) -> dict[str, DataFrame]:
    """The next version of every table that a reset concerns: tracking tables without rows, the others as they are."""
    emptied = {name: t.read(name).filter(F.lit(False)) for name in TRACKING_TABLES}
    return emptied | {name: t.read(name) for name in KEPT_TABLES}


def reset_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``rows_before`` and ``rows_after`` of each table."""
    out = None
    for name in before:
        old, new = (df.agg(F.count("*").alias(column)) for df, column in ((before[name], "rows_before"), (after[name], "rows_after")))
        row = old.crossJoin(new).select(F.lit(name).alias("table_name"), "rows_before", "rows_after")  # one row each
        out = row if out is None else out.unionByName(row)
    return out
