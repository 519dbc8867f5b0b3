"""The enrolment, drain and verification runs against brute-force versions and made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadflow import queries
from leadflow.config import AS_OF, DEFAULT_POLICY
from leadflow.plans.runs import run_drain, run_top_up_apply, run_top_up_plan, run_verify
from leadflow.plans.sinks import append_dead_letters
from leadflow.session import new_run_dir
from leadflow.sources.tables import Tables

STRICT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")


def _pd(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _clean(e):
    return None if e is None else e.strip(" \t").lower()


def _ts(v):
    if v is None or pd.isna(v):
        return None
    t = pd.Timestamp(v)
    return t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")


def _latest_items(root):
    rows = []
    for p in _pd(root, "export_pages").itertuples():
        for pos, it in enumerate(p.items):
            rows.append((_ts(p.fetched_at), p.page_id, pos, it))
    best = {}
    for key in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        it = key[3]
        if it["id"]:
            best[it["id"]] = it
    return best


def brute_top_up(root: str, now: datetime = AS_OF) -> list[tuple]:
    """The enrolment picks computed row by row in plain Python."""
    p = DEFAULT_POLICY
    campaigns = _pd(root, "campaigns")
    live = set(campaigns[campaigns.is_active.eq(True)].campaign_id)
    inventory = sum(1 for it in _latest_items(root).values() if it["status"] in (1, 2) and it["campaign_id"] in live)
    target = 0 if inventory >= p.hard_cap else max(0, min(p.capacity_limit - inventory, p.leads_per_run))
    now_ts = pd.Timestamp(now)
    dnc = _pd(root, "suppressions")
    dnc = dnc[dnc.is_active.isna() | dnc.is_active.eq(True)]
    sup_e = {_clean(e) for e in dnc.email if e is not None}
    sup_d = {d.lower() for d in dnc.domain if d is not None}
    state = _pd(root, "lead_state")
    busy = {_clean(e) for e, s in zip(state.email, state.status) if s == "active"}
    hist = _pd(root, "lead_history")
    busy |= {_clean(e) for e, t in zip(hist.email, hist.completed_at)
             if _ts(t) is not None and _ts(t) > now_ts - timedelta(days=90)}
    busy |= {_clean(e) for e in _pd(root, "blocked_addresses").email}
    routes = {}
    for r in campaigns.itertuples():
        if r.is_active and r.segment is not None:
            routes[r.segment] = min(routes.get(r.segment, r.campaign_id), r.campaign_id)
    cands = []
    for r in _pd(root, "store_leads").itertuples():
        a = _clean(r.email)
        if not r.klaviyo_active or not a or a in busy or a in sup_e or (r.platform_domain or "").lower() in sup_d:
            continue
        txt = r.klaviyo_installed_at
        inst = pd.Timestamp(txt) if txt is not None and STRICT.match(txt) else None
        key = (0 if inst is not None else 1, -(inst.value if inst is not None else 0),
               hashlib.md5(a.encode()).hexdigest(), r.platform_domain)
        cands.append((key, a, r))
    cands.sort(key=lambda c: c[0])
    seen, out = set(), []
    for key, a, r in cands:
        if a in seen:
            continue
        seen.add(a)
        if len(out) == target:
            break
        sales = r.estimated_sales_yearly
        seg = "SMB" if sales is not None and not pd.isna(sales) and sales < p.segment_threshold else "Midsize"
        out.append((len(out) + 1, a, r.platform_domain, seg, routes.get(seg), r.merchant_name or "", r.state or "",
                    r.country_code or ""))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_top_up_plan_matches_brute_force(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    got = [tuple(r) for r in queries.top_up_plan(spark, root).orderBy("rank").collect()]
    assert got == brute_top_up(root)


def test_top_up_apply_gates_verification(spark, small_root):
    rows = queries.top_up_apply(spark, small_root).collect()
    keys = [(r["email"], r["campaign_id"]) for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        assert r["status"] == "active" and r["lead_id"]
        started = r["verification_status"] == "pending"
        assert started == (r["verification_triggered_at"] is not None) == (r["verification_attempts"] is not None)


def test_drain_apply_changes_only_succeeded_rows(spark, small_root):
    from pyspark.sql import functions as F
    before = queries.upgrade_state_schema(spark, small_root).count()
    after = queries.drain_apply(spark, small_root)
    drained = {(r["email"].strip(" \t").lower(), r["campaign_id"]): r["reason"]
               for r in queries.drain_plan(spark, small_root).collect()}
    changed = after.filter(F.col("updated_at") == F.timestamp_micros(F.lit(1706659200000000))).collect()
    assert after.count() >= before
    for r in changed:
        assert drained[(r["email"].strip(" \t").lower(), r["campaign_id"])] == r["status"]


def test_manual_reply_fix_marks_every_row_of_the_address(spark, small_root):
    out = queries.manual_reply_fix(spark, small_root)
    assert out.count() == queries.upgrade_state_schema(spark, small_root).count()


def test_runs_write_their_outputs(spark, small_root):
    now = AS_OF
    out = new_run_dir(spark, "test-runs")
    plan = run_top_up_plan(spark, small_root, f"{out}/top_up", now)
    assert spark.read.parquet(plan["picks"]).count() == queries.top_up_plan(spark, small_root).count()
    assert spark.read.json(plan["requests"]).select("campaign_id").distinct().count() >= 1
    applied = run_top_up_apply(spark, small_root, f"{out}/top_up_apply", now)
    assert spark.read.parquet(applied["lead_state"]).count() >= queries.upgrade_state_schema(spark, small_root).count()
    drained = run_drain(spark, small_root, small_root, f"{out}/drain", now)
    assert spark.read.parquet(drained["removals"]).count() == queries.drain_plan(spark, small_root).count()
    verified = run_verify(spark, small_root, f"{out}/verify", now)
    assert spark.read.parquet(verified["lead_state"]).count() == queries.upgrade_state_schema(spark, small_root).count()


def test_runs_continue_from_the_tables_of_earlier_runs(spark, small_root):
    now = AS_OF
    out = new_run_dir(spark, "test-run-chain")
    paths = run_top_up_apply(spark, small_root, f"{out}/top_up", now)
    paths |= run_drain(spark, small_root, small_root, f"{out}/drain", now, earlier=paths)
    first = spark.read.parquet(paths["lead_state"])
    checked = first.filter(F.col("last_drain_check") == F.lit(now)).select("email", "campaign_id")
    assert checked.count() > 0
    paths |= run_verify(spark, small_root, f"{out}/verify", now, earlier=paths)
    last = spark.read.parquet(paths["lead_state"])
    assert last.count() == first.count()
    kept = last.filter(F.col("last_drain_check") == F.lit(now)).select("email", "campaign_id")
    assert kept.exceptAll(checked).isEmpty() and checked.exceptAll(kept).isEmpty()
    again = run_drain(spark, small_root, None, f"{out}/drain2", now + timedelta(hours=1), earlier=paths)
    removed = spark.read.parquet(again["removals"]).select("email", "campaign_id")
    assert removed.join(checked, ["email", "campaign_id"], "left_semi").isEmpty()


def test_error_reports_read_only_the_days_they_need(spark, small_root):
    root = new_run_dir(spark, "test-error-log")
    stored = Tables(spark, small_root).dead_letters
    append_dead_letters(stored, f"{root}/dead_letters.parquet")
    for report in (queries.failure_counts, queries.top_errors, queries.daily_errors, queries.recent_dead_letters):
        df = report(spark, root)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[[^\]]*date", plan), report.__name__
        assert sorted(map(str, df.collect())) == sorted(map(str, report(spark, small_root).collect()))


def test_upgrade_fills_missing_columns(spark, small_root):
    from pyspark.sql import functions as F

    from leadflow.operators.mutations import evolve_state
    old = spark.read.parquet(os.path.join(small_root, "lead_state.parquet")).drop(
        "deletion_attempts", "verification_attempts", "last_drain_check").withColumn(
        "verification_credits_used", F.lit(1).cast("bigint"))
    out = evolve_state(old)
    row = out.select("deletion_attempts", "verification_attempts", "last_drain_check").distinct().collect()
    assert [tuple(r) for r in row] == [(0, 0, None)]
    assert dict(out.dtypes)["verification_credits_used"] == "double"


def test_times_are_utc(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert AS_OF == datetime(2024, 1, 31, tzinfo=timezone.utc)


def test_stream_runs_apply_to_state(spark, small_root):
    from pyspark.sql import functions as F

    from leadflow.plans.runs import run_status_stream, run_verification_stream
    out = new_run_dir(spark, "test-stream-runs")
    paths = run_status_stream(spark, small_root, f"{out}/status", AS_OF)
    before = queries.upgrade_state_schema(spark, small_root).count()
    state = spark.read.parquet(paths["lead_state"])
    assert state.count() == before
    latest = spark.read.parquet(paths["latest_status"])
    changed = state.filter(F.col("updated_at") == F.timestamp_micros(F.lit(1706659200000000)))
    pairs = changed.select(F.lower(F.trim("email")).alias("email"), "campaign_id", "status").distinct()
    assert pairs.join(latest, ["email", "campaign_id", "status"], "left_anti").count() == 0
    again = run_status_stream(spark, small_root, f"{out}/status2", AS_OF)
    assert spark.read.parquet(again["lead_history"]).count() == spark.read.parquet(paths["lead_history"]).count()
    vpaths = run_verification_stream(spark, small_root, f"{out}/verify", AS_OF)
    assert spark.read.parquet(vpaths["lead_state"]).count() == before
    retries = spark.read.parquet(vpaths["retry_requests"]).count()
    assert retries == spark.read.parquet(vpaths["verdicts"]).filter("retry").count()


def test_init_tables_creates_only_missing_ones(spark, small_root):
    from leadflow.sources.setup import init_tables, policy_from_settings
    root = new_run_dir(spark, "test-init")
    created = init_tables(spark, root)
    assert "lead_state" in created and "config" in created
    assert init_tables(spark, root) == []
    assert policy_from_settings(spark, root).segment_threshold == DEFAULT_POLICY.segment_threshold
    assert policy_from_settings(spark, small_root) == DEFAULT_POLICY
    assert queries.top_up_plan(spark, root).count() == 0


def test_address_lists_give_the_rows_of_the_full_reports(spark, small_root):
    from leadflow.sources.tables import Tables
    t = Tables(spark, small_root)
    picked = [r["email"] for r in t.state.select("email").distinct().orderBy("email").limit(5).collect()]
    picked.append("nobody@nowhere.test")  # made up: an address in no table
    listed = spark.createDataFrame([(e,) for e in picked], "email STRING")
    for fn in (queries.explain_eligibility, queries.lead_profiles):
        full = {r["email"]: r for r in fn(spark, small_root).collect()}
        some = {r["email"]: r for r in fn(spark, small_root, addresses=listed).collect()}
        for email, row in some.items():
            if email in full:
                assert row == full[email], (fn.__name__, email)
        assert "nobody@nowhere.test" in some


def test_settings_threshold_is_read_and_bad_values_fall_back(spark):
    from leadflow.sources.setup import SETTINGS_SCHEMA, policy_from_settings
    from leadflow.sources.tables import table_path
    root = new_run_dir(spark, "test-settings")
    spark.createDataFrame([("segment_threshold", "500000")], SETTINGS_SCHEMA).write.parquet(table_path(root, "config"))
    assert policy_from_settings(spark, root).segment_threshold == 500_000
    bad = new_run_dir(spark, "test-settings-bad")
    spark.createDataFrame([("segment_threshold", "lots")], SETTINGS_SCHEMA).write.parquet(table_path(bad, "config"))
    assert policy_from_settings(spark, bad) == DEFAULT_POLICY
