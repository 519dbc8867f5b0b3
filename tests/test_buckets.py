"""The bucketed state: updates touch few buckets, and failed or repeated ones leave it as it was."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadflow.config import AS_OF
from leadflow.functions.columns import clean_email
from leadflow.operators.mutations import mark_replied
from leadflow.session import new_run_dir
from leadflow.sources.buckets import SUFFIX
from leadflow.sources.tables import Tables, schema_of, state_buckets


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def files_of(df):
    return set(df.inputFiles())


@pytest.fixture
def table(spark, small_root):
    out = state_buckets(spark, new_run_dir(spark, "state") + SUFFIX)
    assert not out.exists()
    out.create(Tables(spark, small_root).state, 16)
    return out


def test_update_rewrites_only_touched_buckets(spark, small_root, table):
    state = Tables(spark, small_root).state
    assert rows_of(table.read()) == rows_of(state)
    before = files_of(table.read())
    few = state.select(clean_email("email").alias("email")).distinct().orderBy("email").limit(3)
    assert 1 <= table.update(few, F.col("email"), lambda rows: mark_replied(rows, few, AS_OF)) <= 3
    assert rows_of(table.read()) == rows_of(mark_replied(state, few, AS_OF))
    assert len(before - files_of(table.read())) <= 3 < len(before)


def test_failed_update_leaves_the_old_version(spark, table):
    before, few = rows_of(table.read()), table.read().limit(5)
    with pytest.raises(Exception, match="broken on purpose"):
        table.update(few, clean_email("email"), lambda rows: rows.withColumn("status", F.raise_error(F.lit("broken on purpose")).cast("string")))
    assert rows_of(table.read()) == before
    assert table.update(few, clean_email("email"), lambda rows: rows.limit(0)) > 0
    assert 0 < sum(rows_of(table.read()).values()) < sum(before.values())


def test_empty_table(spark):
    table = state_buckets(spark, new_run_dir(spark, "state") + SUFFIX)
    empty = spark.createDataFrame([], schema_of("lead_state"))
    table.create(empty, 4)
    assert table.exists() and table.read().count() == 0
    assert table.update(empty, clean_email("email"), lambda rows: rows) == 0
