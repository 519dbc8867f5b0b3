"""Mutations on made-up rows: idempotence, no fan-out from repeated keys, and the partition of reconciliation keys.

All addresses and ids below are made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from leadflow import queries
from leadflow.operators.mutations import (append_history, as_state_rows, block_addresses, merge_outcomes,
                                          touch_checked, verification_gate)
from leadflow.sources.tables import schema_of

NOW = datetime(2024, 1, 31, tzinfo=timezone.utc)
T0 = datetime(2024, 1, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def state(spark):
    rows = [
        ("A@shop.test", "c1", "active", "id-a", T0, T0),
        ("a@shop.test ", "c1", "active", "id-a2", T0, T0),   # same address and campaign, other case and padding
        ("b@shop.test", "c1", "active", "id-b", T0, T0),
        ("b@shop.test", "c1", "active", "id-b", T0, T0),     # an exact duplicate row stays duplicated
        ("c@shop.test", "c2", "pending", None, T0, T0),
    ]
    df = spark.createDataFrame(rows, "email STRING, campaign_id STRING, status STRING, lead_id STRING, "
                                     "added_at TIMESTAMP, updated_at TIMESTAMP")
    return as_state_rows(df)


def test_merge_outcomes_updates_every_matching_row_once(spark, state):
    drained = spark.createDataFrame(
        [(0, "id-a", "a@shop.test", "c1", "replied"), (1, "id-a2", "A@SHOP.TEST", "c1", "completed"),
         (2, "id-z", "z@shop.test", "c9", "missing")],
        "position BIGINT, lead_id STRING, email STRING, campaign_id STRING, reason STRING")
    out = merge_outcomes(state, drained, NOW)
    assert out.count() == state.count() + 1
    a_rows = out.filter(F.lower(F.trim("email")) == "a@shop.test").collect()
    assert sorted(r["status"] for r in a_rows) == ["replied", "replied"]
    assert sorted(r["lead_id"] for r in a_rows) == ["id-a", "id-a2"]
    assert out.filter(F.col("email") == "b@shop.test").count() == 2
    inserted = out.filter(F.col("email") == "z@shop.test").collect()
    assert [(r["status"], r["lead_id"]) for r in inserted] == [("missing", "id-z")]


def test_merge_outcomes_is_idempotent(spark, state):
    drained = spark.createDataFrame([(0, "id-b", "b@shop.test", "c1", "completed")],
                                    "position BIGINT, lead_id STRING, email STRING, campaign_id STRING, reason STRING")
    once = merge_outcomes(state, drained, NOW)
    twice = merge_outcomes(once, drained, NOW)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_append_history_is_idempotent(spark):
    history = spark.createDataFrame([], schema_of("lead_history"))
    rows = spark.createDataFrame([("a@shop.test", "c1", "SMB", "completed", T0, 1, T0),
                                  ("a@shop.test", "c1", "SMB", "completed", T0, 1, T0),
                                  ("b@shop.test", "c1", None, "replied", None, 1, T0)], schema_of("lead_history"))
    once = append_history(history, rows)
    twice = append_history(once, rows)
    assert once.count() == 2 and twice.count() == 2


def test_block_addresses_is_idempotent(spark):
    blocked = spark.createDataFrame([("X@shop.test", "invalid", T0, "verification")], schema_of("blocked_addresses"))
    emails = spark.createDataFrame([("x@shop.test",), ("y@shop.test",), ("y@shop.test",)], "email STRING")
    once = block_addresses(blocked, emails, "invalid_email", NOW)
    twice = block_addresses(once, emails, "invalid_email", NOW)
    assert once.count() == 2 and twice.count() == 2


def test_touch_checked_stamps_only_listed_ids(spark, state):
    ids = spark.createDataFrame([("id-b",), ("id-b",), (None,)], "lead_id STRING")
    out = touch_checked(state, ids, NOW).collect()
    stamped = [r for r in out if r["last_drain_check"] is not None]
    assert len(out) == 5 and sorted(r["lead_id"] for r in stamped) == ["id-b", "id-b"]


def test_verification_gate(spark):
    state = as_state_rows(spark.createDataFrame([
        ("v@shop.test", "verified", datetime(2024, 1, 30), 1, T0),
        ("w@shop.test", "valid", datetime(2024, 1, 30), 1, T0),            # the gate's terminal set lacks valid
        ("p@shop.test", "pending", datetime(2024, 1, 30, 23, 55), 1, T0),   # triggered five minutes ago
        ("q@shop.test", "pending", datetime(2024, 1, 30, 23, 0), 1, T0),    # an hour ago: try again
        ("n@shop.test", "", datetime(2024, 1, 30), 3, T0),                  # out of attempts
    ], "email STRING, verification_status STRING, verification_triggered_at TIMESTAMP, "
       "verification_attempts BIGINT, updated_at TIMESTAMP"))
    names = ["v", "w", "p", "q", "n", "new"]
    cands = spark.createDataFrame([(f"{n}@shop.test",) for n in names], "email STRING")
    got = {r["email"]: (r["verify"], r["prior_attempts"]) for r in verification_gate(cands, state, NOW).collect()}
    assert got == {"v@shop.test": (False, 1), "w@shop.test": (True, 1), "p@shop.test": (False, 1),
                   "q@shop.test": (True, 1), "n@shop.test": (False, 3), "new@shop.test": (True, 0)}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reconciliation_classes_partition_keys(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    classes = queries.reconcile_state(spark, root)
    keys = queries.key_differences(spark, root)
    assert classes.count() == keys.count()
    assert classes.select("email", "campaign_id").distinct().count() == classes.count()
    both = keys.filter(F.col("side") == "both").count()
    assert classes.filter(F.col("class").isin("match", "mismatch")).count() == both


def test_second_reconciliation_finds_no_mismatch(spark, small_root):
    from leadflow.functions.columns import ts_lit
    from leadflow.operators.reconcile import apply_reconciliation, reconcile
    from leadflow.sources.export import flatten_pages
    from leadflow.sources.tables import Tables
    t = Tables(spark, small_root)
    items = flatten_pages(t.pages)
    repaired = apply_reconciliation(t.state, reconcile(t.state, items), ts_lit(NOW))
    again = reconcile(repaired, items)
    assert again.filter(F.col("class") == "mismatch").count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_root):
    base = sorted(map(tuple, queries.drain_summary(spark, small_root).collect()), key=str)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, queries.drain_summary(spark, small_root).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, queries.drain_summary(spark, small_root).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == one == many


def test_mark_pending_upserts_on_email_and_lead_id(spark, state):
    from leadflow.operators.mutations import mark_pending
    gated = spark.createDataFrame([("b@shop.test", "id-b", "c1"), ("n@shop.test", "id-n", "c3"),
                                   ("n@shop.test", "id-n", "c3")], "email STRING, lead_id STRING, campaign_id STRING")
    out = mark_pending(state, gated, NOW)
    rows = out.filter(F.col("verification_status") == "pending").collect()
    assert sorted((r["email"], r["verification_attempts"]) for r in rows) == [
        ("b@shop.test", 1), ("b@shop.test", 1), ("n@shop.test", 1)]
    assert out.count() == state.count() + 1
    again = mark_pending(out, gated, NOW)
    assert again.count() == out.count()


def test_stream_statuses_apply_only_when_newer(spark, state):
    from leadflow.operators.mutations import apply_statuses
    latest = spark.createDataFrame([
        ("a@shop.test", "c1", "completed", datetime(2024, 1, 20)),   # newer than the rows' updates: applied
        ("b@shop.test", "c1", "replied", datetime(2023, 12, 1)),     # older than the rows' updates: ignored
        ("z@shop.test", "c9", "replied", datetime(2024, 1, 20)),     # untracked: adds nothing
    ], "email STRING, campaign_id STRING, status STRING, status_at TIMESTAMP")
    out = apply_statuses(state, latest, NOW)
    assert out.count() == state.count()
    got = sorted((r["email"].strip().lower(), r["status"]) for r in out.collect())
    assert got == [("a@shop.test", "completed"), ("a@shop.test", "completed"), ("b@shop.test", "active"),
                   ("b@shop.test", "active"), ("c@shop.test", "pending")]
    again = apply_statuses(out, latest, NOW)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)


def test_deletion_success_falls_back_to_campaign(spark, state):
    from leadflow.operators.mutations import complete_deletions_by_campaign
    done = spark.createDataFrame([("c@shop.test", "id-gone", "c2")], "email STRING, lead_id STRING, campaign_id STRING")
    out = complete_deletions_by_campaign(state, done, NOW)
    row = out.filter(F.col("email") == "c@shop.test").collect()[0]
    assert (row["status"], row["deletion_status"]) == ("deleted", "done")
    assert out.filter(F.col("status") == "deleted").count() == 1


def test_current_verdicts_apply_without_counting_attempts(spark, state):
    from leadflow.operators.mutations import apply_current_verdicts
    current = spark.createDataFrame([("b@shop.test", "id-b", "invalid", False, 0.5, datetime(2024, 1, 30))],
                                    "email STRING, lead_id STRING, verdict STRING, catch_all BOOLEAN, credits DOUBLE, "
                                    "checked_at TIMESTAMP")
    once = apply_current_verdicts(state, current)
    twice = apply_current_verdicts(once, current)
    rows = once.filter(F.col("verification_status") == "invalid").collect()
    assert len(rows) == 2 and all(r["verification_attempts"] is None for r in rows)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
