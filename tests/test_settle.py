"""Settling and dispatching the whole verification backlog, lookups, full checks, and all cycles in turn."""

from __future__ import annotations

import json
import random
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from leadflow import queries
from leadflow.config import AS_OF, DEFAULT_POLICY
from leadflow.operators.ranking import number_batches, number_rows
from leadflow.plans.lookups import apply_full_check, apply_lookups, full_check, settle_lookups
from leadflow.plans.runs import run_all_cycles, run_dispatch, run_drain, run_lookups, run_reset, run_settle, run_top_up_apply
from leadflow.plans.settle import dispatch_verifications, settle_verifications
from leadflow.session import new_run_dir
from leadflow.sources.tables import Tables, read_path, schema_of

EARLIER = AS_OF - timedelta(days=2)
LIVE = "11111111-1111-4111-8111-111111111111"


def frame(spark, table, rows):
    """Rows of a table given by some of their columns; the rest is NULL."""
    fields = schema_of(table).names
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schema_of(table))


def as_dicts(df):
    return Counter(json.dumps(r.asDict(recursive=True), sort_keys=True, default=str) for r in df.collect())


def uuid(i: int) -> str:
    return f"{i:08x}-0000-4000-8000-000000000000"


# ---------------------------------------------------------------- exact numbers

def test_numbers_are_those_of_one_sort(spark):
    rng = random.Random(1)
    rows = [(rng.choice("ab"), rng.choice([None, "x", "y", "é"]), rng.choice([None, *range(40)]), i) for i in range(3000)]
    got = number_rows(spark.createDataFrame(rows, "kind string, t string, n int, i int").repartition(7), "kind", ["t", "n", "i"]).collect()
    key = lambda r: (r[0], r[1] is not None, r[1] or "", r[2] is not None, r[2] or 0, r[3])
    expected, seen = {}, Counter()
    for r in sorted(rows, key=key):
        seen[r[0]] += 1
        expected[r[3]] = seen[r[0]]
    assert {r.i: r["rank"] for r in got} == expected


def test_only_the_last_batch_is_smaller(spark):
    df = spark.range(1050).select(F.when(F.col("id") < 1000, "big").otherwise("small").alias("kind"), "id")
    got = number_batches(df, "kind", ["id"], {"big": 300, "small": 7}).groupBy("kind", "batch_no").count().collect()
    assert {(r.kind, r.batch_no): r["count"] for r in got} == {("big", b): n for b, n in enumerate([300, 300, 300, 100], 1)} | {("small", b): 7 for b in range(1, 8)} | {("small", 8): 1}


def test_no_window_over_all_rows(spark, small_root):
    plan = dispatch_verifications(Tables(spark, small_root).state, AS_OF).requests._jdf.queryExecution().toString()
    assert "SinglePartition" not in plan and "Window" in plan


# ---------------------------------------------------------------- verification

@pytest.fixture
def made_up(spark):
    """Made-up leads: one with several answers, an invalid one, an invalid one that was removed, and a newer verdict."""
    state = [
        {"email": "A@x.test ", "lead_id": "l1", "status": "active", "verification_attempts": 1},
        {"email": "a@x.test", "lead_id": "l1", "status": "active", "verification_attempts": 2},
        {"email": "b@x.test", "lead_id": "l2", "status": "active", "verified_at": EARLIER - timedelta(days=1), "deletion_attempts": 4},
        {"email": "c@x.test", "lead_id": "l3", "status": "active"},
        {"email": "d@x.test", "lead_id": "l4", "status": "active", "verified_at": AS_OF, "verification_status": "valid"},
        {"email": "e@x.test", "lead_id": None, "status": "active"},
    ]
    answer = lambda email, lead, status, ts=EARLIER, credits=None: {"email": email, "lead_id": lead, "ts": ts, "verification_status": status, "credits_used": credits}
    answers = [answer("a@x.test", "l1", "valid", EARLIER - timedelta(hours=1)), answer("a@X.test", "l1", " "), answer("b@x.test", "l2", "Invalid", credits=1.0),
               answer("b@x.test", "l2", "pending", credits=2.0), answer("c@x.test", "l3", "invalid"), answer("d@x.test", "l4", "invalid"), answer("e@x.test", None, "invalid")]
    response = lambda i, lead, code, ts=EARLIER: {"response_id": i, "run_id": "r", "seq": i, "ts": ts, "phase": "delete", "lead_id": lead, "status_code": code}
    responses = [response(1, "l3", 500), response(2, "l3", 404), response(3, "l2", 200, EARLIER - timedelta(days=1)), response(4, "l2", 429)]
    blocked = [{"email": "other@x.test", "reason": "manual", "added_at": EARLIER}]
    return [frame(spark, name, rows) for name, rows in (("lead_state", state), ("verification_results", answers), ("api_responses", responses), ("blocked_addresses", blocked))]


def test_answers_are_stored_once(spark, made_up):
    state, answers, responses, blocked = made_up
    first = settle_verifications(state, answers, responses, blocked, AS_OF)
    got = {(r.email, r.verification_status, r.verification_attempts, r.verification_credits_used, r.status, r.deletion_status, r.deletion_attempts) for r in first.next_state.collect()}
    assert got == {
        ("A@x.test ", "pending", 2, 0.25, "active", None, None), ("a@x.test", "no_result", 3, 0.25, "active", None, None),
        ("b@x.test", "invalid", 1, 1.0, "active", "queued", 0), ("c@x.test", "invalid_deleted", 1, 0.25, "deleted", "done", None),
        ("d@x.test", "valid", None, None, "active", None, None), ("e@x.test", None, None, None, "active", None, None),
    }
    assert sorted(r.email for r in first.next_blocked.collect()) == ["c@x.test", "other@x.test"]
    second = settle_verifications(first.next_state, answers, responses, first.next_blocked, AS_OF + timedelta(hours=1))
    assert as_dicts(second.next_state) == as_dicts(first.next_state) and as_dicts(second.next_blocked) == as_dicts(first.next_blocked)


def test_settling_tables_twice_changes_nothing(spark, small_root):
    first = run_settle(spark, small_root, new_run_dir(spark, "settle"), AS_OF)
    second = run_settle(spark, small_root, new_run_dir(spark, "settle"), AS_OF, earlier=first)
    for name in ("lead_state", "blocked_addresses"):
        assert as_dicts(spark.read.parquet(first[name])) == as_dicts(spark.read.parquet(second[name]))


def test_checks_are_not_repeated(spark, small_root):
    first = run_dispatch(spark, small_root, new_run_dir(spark, "dispatch"), AS_OF)
    sent = spark.read.parquet(first["verification_dispatch"])
    assert sent.where("kind = 'check'").count() and sent.where("kind = 'remove'").count()
    assert run_dispatch(spark, small_root, new_run_dir(spark, "dispatch"), AS_OF, earlier=first)
    again = dispatch_verifications(Tables(spark, small_root, earlier=first).state, AS_OF).requests
    assert again.where("kind = 'check'").count() == 0


def test_ids_that_cannot_be_sent_fail_until_given_up(spark):
    state = frame(spark, "lead_state", [{"email": "a", "lead_id": x, "deletion_status": "queued", "deletion_attempts": n} for x, n in ((uuid(1), 4), (uuid(2) + "\n", 3), ("no", 4), (None, 0))])
    sent = dispatch_verifications(state, AS_OF)
    assert [(r.lead_id, r.attempt) for r in sent.requests.collect()] == [(uuid(1), 5)]
    rows = {r.lead_id: (r.deletion_status, r.deletion_attempts, r.deletion_last_error_code) for r in sent.next_state.collect()}
    assert rows == {uuid(1): ("queued", 4, None), uuid(2) + "\n": ("queued", 4, 400), "no": ("failed", 5, 400), None: ("queued", 1, 400)}


# ---------------------------------------------------------------- drain checks

def test_failed_lookups_never_drain(spark):
    found = json.dumps({"id": "x", "status": 3, "email_reply_count": 1})
    answers = [("gone", 404, None), ("done", 200, found), ("kept", 200, json.dumps({"id": "x", "status": 1})), ("slow", 429, found), ("down", 503, found), ("none", 0, None),
               ("page", 200, "<html>"), ("list", 200, "[" + found + "]"), ("empty", 200, "{}")]
    rows = [{"response_id": i, "run_id": "r", "seq": i, "ts": EARLIER, "lead_id": lead, "campaign_id": LIVE, "status_code": code, "text": text} for i, (lead, code, text) in enumerate(answers)]
    rows += [{"response_id": 50, "run_id": "q", "seq": 1, "ts": EARLIER - timedelta(days=1), "lead_id": "down", "status_code": 404}]
    settled = settle_lookups(frame(spark, "lead_lookups", rows), AS_OF)
    assert {r.lead_id: (r.outcome, r.reason, r.checked_at is not None) for r in settled.collect()} == {
        "gone": ("missing", "missing", True), "done": ("found", "replied", True), "kept": ("found", None, True), "slow": ("rate_limited", None, False),
        "down": ("server_error", None, False), "none": ("other_error", None, False), "page": ("other_error", None, False), "list": ("other_error", None, False), "empty": ("other_error", None, False)}
    state = frame(spark, "lead_state", [{"email": f"{lead}@x.test", "lead_id": lead, "last_drain_check": AS_OF if lead == "kept" else None} for lead, *_ in answers])
    checked = apply_lookups(settled, state)
    assert {(r.lead_id, r.email, r.batch_no) for r in checked.removals.collect()} == {("gone", "gone@x.test", 1), ("done", "done@x.test", 1)}
    stamps = {r.lead_id: r.last_drain_check for r in checked.next_state.collect() if r.last_drain_check}
    assert set(stamps) == {"gone", "done", "kept"} and stamps["kept"] > stamps["gone"]


def test_forced_check_contains_the_unforced_one(spark, small_root):
    due, forced = (queries.full_drain_check(spark, small_root, force=f) for f in (False, True))
    assert as_dicts(due) - as_dicts(forced) == Counter() and forced.count() > due.count() > 0


def test_run_checks_the_export_when_nothing_is_queued(spark, small_root):
    t = Tables(spark, small_root)
    path = new_run_dir(spark, "idle-state")
    t.state.withColumn("status", F.lit("replied")).write.parquet(path)
    paths = run_drain(spark, small_root, None, new_run_dir(spark, "drain"), AS_OF, earlier={"lead_state": path})
    expected = apply_full_check(full_check(t.pages, t.state, t.campaigns, AS_OF), t.state, AS_OF)
    removals = spark.read.parquet(paths["removals"])
    assert as_dicts(removals) == as_dicts(expected.removals)
    assert max(r["count"] for r in removals.groupBy("batch_no").count().collect()) <= DEFAULT_POLICY.removal_batch
    again = run_drain(spark, small_root, None, new_run_dir(spark, "drain"), AS_OF, earlier={"lead_state": paths["checked_state"]})
    tracked = t.state.select("lead_id")
    assert spark.read.parquet(again["removals"]).join(tracked, "lead_id", "left_semi").count() == 0


def test_lookups_of_the_tables(spark, small_root):
    paths = run_lookups(spark, small_root, new_run_dir(spark, "lookups"), AS_OF)
    outcomes = {r.outcome: r.leads for r in spark.read.parquet(paths["outcomes"]).collect()}
    assert sum(outcomes.values()) == Tables(spark, small_root).lookups.select("lead_id").distinct().count() and len(outcomes) >= 4


# ---------------------------------------------------------------- all cycles

@pytest.fixture(scope="module")
def enrolling(spark, small_root):
    """The small tables with made-up enrolment answers, of which the bundled ones have none."""
    answers = [{"response_id": 10**9 + i, "run_id": "new", "seq": i, "ts": EARLIER, "phase": "enrol", "email": f"New{i}@x.test", "lead_id": uuid(i), "campaign_id": LIVE,
                "status_code": 200 if i % 3 else 500} for i in range(30)]
    root = new_run_dir(spark, "enrolling")
    t = Tables(spark, small_root)
    for name in ("store_leads", "lead_state", "lead_history", "suppressions", "blocked_addresses", "campaigns", "export_pages", "verification_results", "dead_letters"):
        t.read(name).write.parquet(f"{root}/{name}.parquet")
    t.responses.unionByName(frame(spark, "api_responses", answers)).write.parquet(f"{root}/api_responses.parquet")
    return root


def test_enrolments_are_recorded_once(spark, enrolling):
    rows = queries.top_up_apply(spark, enrolling).collect()
    assert len(rows) == 20 and {r.status for r in rows} == {"active"} and {r.verification_status for r in rows} == {"pending"}
    assert {r.email for r in rows} == {f"new{i}@x.test" for i in range(30) if i % 3}
    assert queries.verification_requests(spark, enrolling).count() == 20
    first = run_top_up_apply(spark, enrolling, new_run_dir(spark, "top-up"), AS_OF)
    second = run_top_up_apply(spark, enrolling, new_run_dir(spark, "top-up"), AS_OF, earlier=first)
    assert as_dicts(spark.read.parquet(first["lead_state"])) == as_dicts(spark.read.parquet(second["lead_state"]))


def test_all_cycles_lose_no_row(spark, enrolling):
    t = Tables(spark, enrolling)
    paths = run_all_cycles(spark, enrolling, new_run_dir(spark, "cycles"), AS_OF)
    keys = ["email", "campaign_id", "lead_id", "added_at"]
    before, after = (as_dicts(df.select(*keys)) for df in (t.state, spark.read.parquet(paths["lead_state"])))
    assert before - after == Counter()
    added = after - before
    assert sum(added.values()) >= 20 and sum("new" in k for k in added) == 20
    # The queued leads that were found or missing have a check time; the verifier's answers are in.
    checked = spark.read.parquet(paths["lead_state"]).filter(F.col("last_drain_check") == F.lit(AS_OF))
    assert 0 < checked.select("lead_id").distinct().count() <= DEFAULT_POLICY.drain_queue_size
    assert as_dicts(queries.run_all_cycles(spark, enrolling)) == as_dicts(spark.read.parquet(paths["lead_state"]).select(queries.run_all_cycles(spark, enrolling).columns))
    failed = t.responses.filter("status_code not between 200 and 299 and status_code != 404").count()
    errors = read_path(spark, paths["dead_letters"], "dead_letters")
    assert errors.count() >= t.dead_letters.count() + failed and errors.select("id").distinct().count() == errors.count()
    again = run_all_cycles(spark, enrolling, new_run_dir(spark, "cycles"), AS_OF + timedelta(minutes=30), replace(DEFAULT_POLICY, drain_queue_size=5), earlier=paths)
    assert as_dicts(spark.read.parquet(again["lead_state"]).select(*keys)) - after == Counter()


def test_reset_keeps_suppressions(spark, small_root):
    first = run_reset(spark, small_root, new_run_dir(spark, "reset"))
    second = run_reset(spark, small_root, new_run_dir(spark, "reset"), earlier=first)
    before, after = ({r.table_name: (r.rows_before, r.rows_after) for r in spark.read.parquet(p["report"]).collect()} for p in (first, second))
    for name in ("lead_state", "lead_history", "dead_letters"):
        assert before[name][0] > 0 == before[name][1] and after[name] == (0, 0)
        assert spark.read.parquet(first[name]).schema.names == spark.read.parquet(f"{small_root}/{name}.parquet").schema.names
    for name in ("suppressions", "blocked_addresses"):
        assert before[name][0] == before[name][1] == after[name][0] == after[name][1] > 0
