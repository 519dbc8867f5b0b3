"""Whole runs of the three cycles, writing every output of a run to its own folder.

A run reads the current tables from ``root`` and writes the next tables,
the requests to send and the error log rows under ``out_dir``. It returns
their paths; given as ``earlier`` to the next run (those of several runs
merged, the newest last), that run continues from these tables. Plan outputs are written before
the apply half reads them back, which also cuts the lineage between the
halves, so a lost executor recomputes at most one half.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.config import DEFAULT_POLICY, Policy
from leadflow.operators.drain import due_rows
from leadflow.operators.mutations import (append_history, append_suppressions, apply_current_verdicts,
                                          apply_statuses, history_rows, unsubscribe_rows)
from leadflow.operators.responses import dead_letters_from_failures
from leadflow.operators.reply_model import learn_replies
from leadflow.plans.drain import apply_drain, plan_drain
from leadflow.plans.lookups import apply_full_check, apply_lookups, full_check, settle_lookups
from leadflow.plans.repair import ADOPTED_FIELDS, adopt_untracked, merge_duplicates, replay_failures, restore_auto_replied
from leadflow.plans.settle import dispatch_verifications
from leadflow.plans.settle import settle_verifications as settle_answers
from leadflow.plans.sinks import append_dead_letters, write_requests, write_snapshot
from leadflow.plans.top_up import apply_top_up, plan_top_up
from leadflow.plans.verify import deletion_cycle, verification_poll
from leadflow.sources.buckets import SUFFIX
from leadflow.sources.export import flatten_pages
from leadflow.sources.setup import reset_report, reset_tables
from leadflow.sources.tables import Tables, state_buckets
from leadflow.streaming import jobs as streams


def run_top_up_plan(spark: SparkSession, root: str, out_dir: str, now: datetime,
                    policy: Policy = DEFAULT_POLICY, earlier: Mapping[str, str] | None = None) -> dict[str, str]:
    """Writes the picks, one request file folder per campaign, and the run's sizing."""
    t = Tables(spark, root, earlier=earlier)
    plan = plan_top_up(t.leads, t.dnc, t.state, t.history, t.blocked, t.pages, t.campaigns, now, policy)
    paths = {"picks": f"{out_dir}/picks", "requests": f"{out_dir}/requests", "sizing": f"{out_dir}/sizing"}
    write_snapshot(plan.picks, paths["picks"])
    write_requests(plan.requests, paths["requests"])
    write_snapshot(plan.sizing, paths["sizing"])
    return paths


def run_top_up_apply(spark: SparkSession, root: str, out_dir: str, now: datetime,
                     policy: Policy = DEFAULT_POLICY, earlier: Mapping[str, str] | None = None) -> dict[str, str]:
    """Writes the next state with the confirmed enrolments, and the verification requests."""
    t = Tables(spark, root, earlier=earlier)
    applied = apply_top_up(t.responses, t.state, now, policy, skip_tracked=True)
    paths = {"lead_state": f"{out_dir}/lead_state", "verification_requests": f"{out_dir}/verification_requests"}
    write_snapshot(applied.next_state, paths["lead_state"])
    write_snapshot(applied.verification_requests, paths["verification_requests"])
    return paths


def run_drain(spark: SparkSession, root: str, responses_root: str | None, out_dir: str, now: datetime,
              policy: Policy = DEFAULT_POLICY, earlier: Mapping[str, str] | None = None, force: bool = False,
              stamp_without_id: bool = True) -> dict[str, str]:
    """The drain plan (removal requests, stamped state, outcome counts) and, given responses, its apply half.

    With an empty queue the whole export is checked instead, and with ``force`` every lead in it, however
    recently it was checked. ``responses_root`` holds the ``api_responses`` of the removals; when it
    is None only the plan half runs.
    """
    t = Tables(spark, root, earlier=earlier)
    if force or due_rows(t.state, t.campaigns, now, policy.recheck_hours).isEmpty():
        plan = apply_full_check(full_check(t.pages, t.state, t.campaigns, now, force, policy), t.state, now, policy)
    else:
        plan = plan_drain(t.state, t.campaigns, t.pages, now, policy, stamp_without_id)
    paths = {"removals": f"{out_dir}/removals", "checked_state": f"{out_dir}/checked_state",
             "outcomes": f"{out_dir}/outcomes"}
    write_snapshot(plan.removals, paths["removals"])
    write_snapshot(plan.next_state, paths["checked_state"])
    write_snapshot(plan.outcomes, paths["outcomes"])
    if responses_root is None:
        return paths
    removals = spark.read.parquet(paths["removals"])
    checked = spark.read.parquet(paths["checked_state"])
    responses = Tables(spark, responses_root).responses
    applied = apply_drain(removals, responses, checked, t.history, t.dnc, t.campaigns, now)
    paths.update({"lead_state": f"{out_dir}/lead_state", "lead_history": f"{out_dir}/lead_history",
                  "suppressions": f"{out_dir}/suppressions", "dead_letters": f"{out_dir}/dead_letters"})
    write_snapshot(applied.next_state, paths["lead_state"])
    write_snapshot(applied.next_history, paths["lead_history"])
    write_snapshot(applied.next_dnc, paths["suppressions"])
    append_dead_letters(applied.dead_letters, paths["dead_letters"])
    return paths


def run_verify(spark: SparkSession, root: str, out_dir: str, now: datetime,
               policy: Policy = DEFAULT_POLICY, earlier: Mapping[str, str] | None = None) -> dict[str, str]:
    """Stores polled verdicts, then settles the deletion queue on the resulting state; writes the requests of both."""
    t = Tables(spark, root, earlier=earlier)
    polled = verification_poll(t.state, t.verdicts, now, policy)
    paths = {"polled": f"{out_dir}/polled", "polled_state": f"{out_dir}/polled_state",
             "verification_requests": f"{out_dir}/verification_requests"}
    write_snapshot(polled.polled, paths["polled"])
    write_snapshot(polled.requests, paths["verification_requests"])
    write_snapshot(polled.next_state, paths["polled_state"])
    state = spark.read.parquet(paths["polled_state"])
    deleted = deletion_cycle(state, t.responses, t.blocked, now, policy)
    paths.update({"deletions": f"{out_dir}/deletions", "removal_requests": f"{out_dir}/removal_requests", "lead_state": f"{out_dir}/lead_state",
                  "blocked_addresses": f"{out_dir}/blocked_addresses", "dead_letters": f"{out_dir}/dead_letters"})
    write_snapshot(deleted.attempts, paths["deletions"])
    write_snapshot(deleted.requests, paths["removal_requests"])
    write_snapshot(deleted.next_state, paths["lead_state"])
    write_snapshot(deleted.next_blocked, paths["blocked_addresses"])
    append_dead_letters(deleted.dead_letters, paths["dead_letters"])
    return paths


def run_settle(spark: SparkSession, root: str, out_dir: str, now: datetime,
               policy: Policy = DEFAULT_POLICY, earlier: Mapping[str, str] | None = None) -> dict[str, str]:
    """Stores all answers of the verifier and blocks the addresses of removed invalid leads."""
    t = Tables(spark, root, earlier=earlier)
    settled = settle_answers(t.state, t.verdicts, t.responses, t.blocked, now, policy)
    return _write({"lead_state": settled.next_state, "blocked_addresses": settled.next_blocked}, out_dir)


def run_dispatch(spark: SparkSession, root: str, out_dir: str, now: datetime,
                 policy: Policy = DEFAULT_POLICY, earlier: Mapping[str, str] | None = None) -> dict[str, str]:
    """Writes every check and removal that is due, and the state that records them."""
    sent = dispatch_verifications(Tables(spark, root, earlier=earlier).state, now, policy)
    return _write({"verification_dispatch": sent.requests, "lead_state": sent.next_state}, out_dir)


def run_lookups(spark: SparkSession, root: str, out_dir: str, now: datetime,
                policy: Policy = DEFAULT_POLICY, earlier: Mapping[str, str] | None = None) -> dict[str, str]:
    """Settles the lookups of a drain run: removal requests, check times and counts per outcome."""
    t = Tables(spark, root, earlier=earlier)
    checked = apply_lookups(settle_lookups(t.lookups, now, policy), t.state, policy)
    return _write({"removals": checked.removals, "lead_state": checked.next_state, "outcomes": checked.outcomes}, out_dir)


def run_adoption(spark: SparkSession, root: str, out_dir: str, now: datetime, earlier: Mapping[str, str] | None = None) -> dict[str, str]:
    """Starts tracking exported leads that the state lacks."""
    t = Tables(spark, root, earlier=earlier)
    adopted = adopt_untracked(t.state, flatten_pages(t.pages, fields=ADOPTED_FIELDS), now)
    return _write({"adopted": adopted.rows, "lead_state": adopted.next_state}, out_dir)


def run_merge(spark: SparkSession, root: str, out_dir: str, earlier: Mapping[str, str] | None = None) -> dict[str, str]:
    """Merges repeated enrolments of the tracked state."""
    merged = merge_duplicates(Tables(spark, root, earlier=earlier).state)
    return _write({"merged": merged.report, "lead_state": merged.next_state}, out_dir)


def run_replay(spark: SparkSession, root: str, out_dir: str, earlier: Mapping[str, str] | None = None) -> dict[str, str]:
    """Writes one request per failed operation that is worth another try, and apart from them those that a person must see."""
    t = Tables(spark, root, earlier=earlier)
    replay = replay_failures(t.dead_letters, t.responses)
    return _write({"replay_requests": replay.requests, "review": replay.review}, out_dir)


def run_restore(spark: SparkSession, root: str, out_dir: str, earlier: Mapping[str, str] | None = None) -> dict[str, str]:
    """Writes the enrolment requests of leads that only automatic replies had taken out, and the history without their replies."""
    t = Tables(spark, root, earlier=earlier)
    restored = restore_auto_replied(t.state, t.events, t.dnc, t.blocked, t.history)
    return _write({"restored": restored.leads, "enrolment_requests": restored.requests, "lead_history": restored.next_history}, out_dir)


def run_reply_model(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Writes the model that tells automatic replies (``reply_model``), its verdicts on past ones and its recall per type."""
    model = learn_replies(Tables(spark, root).events)
    return _write({"judged_replies": model.judged, "reply_model": model.weights, "reply_recall": model.recall}, out_dir)


def run_all_cycles(spark: SparkSession, root: str, out_dir: str, now: datetime, policy: Policy = DEFAULT_POLICY,
                   earlier: Mapping[str, str] | None = None, skip_tracked: bool = True) -> dict[str, str]:
    """Top-up, drain and verification in turn, each on the tables that the one before left.

    Returns the newest path of every table that changed, to be given as ``earlier`` to the next call. Failed requests are added to the
    error log under the ids that they always get, unless it has them.
    """
    t = Tables(spark, root, earlier=earlier)
    enrolled = apply_top_up(t.responses, t.state, now, policy, skip_tracked)
    newest = dict(earlier or {}) | _write({"lead_state": enrolled.next_state, "verification_requests": enrolled.verification_requests}, f"{out_dir}/top_up")
    drained = run_drain(spark, root, root, f"{out_dir}/drain", now, policy, newest, stamp_without_id=False)
    newest |= {name: drained[name] for name in ("lead_state", "lead_history", "suppressions", "removals", "outcomes")}
    newest |= run_settle(spark, root, f"{out_dir}/verify", now, policy, newest)
    failed = dead_letters_from_failures(t.responses).dropDuplicates(["id"])
    failed = failed.join(t.dead_letters.select("id"), "id", "left_anti").select(*t.dead_letters.columns)
    return newest | _write({"dead_letters": t.dead_letters.unionByName(failed)}, out_dir)


def run_reset(spark: SparkSession, root: str, out_dir: str, earlier: Mapping[str, str] | None = None) -> dict[str, str]:
    """Empties the tracked state, history and error log, and keeps suppressions and blocks.

    The old tables stay as they are. The next run sees the reset once it is given the returned paths, which are
    only returned when all tables are written.
    """
    t = Tables(spark, root, earlier=earlier)
    after = reset_tables(t)
    return _write(after | {"report": reset_report({name: t.read(name) for name in after}, after)}, out_dir)


def _write(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, str]:
    for name, table in tables.items():
        write_snapshot(table, f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in tables}


def run_status_stream(spark: SparkSession, root: str, out_dir: str, now: datetime,
                      max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Runs the webhook status stream, applying every micro-batch to the state, history and suppression tables.

    Each batch writes the next tables to a folder named by its id. They are
    made from the tables under ``root`` and all events logged so far: the newest status of
    each lead goes to the state, and every finished or unsubscribed event to the history and the suppressions, also when a
    later event superseded it. A replayed batch so writes the same tables again. Returns the folders of the last
    batch; rerunning with the same ``out_dir`` applies only new event files.
    """
    t = Tables(spark, root)
    work_dir = f"{out_dir}/stream"

    def folder(batch_id: int) -> str:
        return f"{out_dir}/tables/{streams.BATCH_COLUMN}={batch_id}"

    def apply(batch_id: int) -> None:
        log = streams.status_log(spark, work_dir).filter(F.col(streams.BATCH_COLUMN) <= batch_id).drop(streams.BATCH_COLUMN)
        latest = streams.newest_status(log)
        # History rows carry the event time, so applying the same events again adds no row.
        finished = streams.first_delivery(log).select("email", "campaign_id", F.col("status").alias("reason"),
                                                      F.col("ts").alias("completed_at"))
        tables = {
            "latest_status": latest,
            "lead_state": apply_statuses(t.state, latest, now),
            "lead_history": append_history(t.history, history_rows(finished, t.campaigns, now)),
            "suppressions": append_suppressions(t.dnc, unsubscribe_rows(finished, now, source="webhook")),
        }
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(f"{folder(batch_id)}/{name}")

    streams.stream_status_events(spark, t.path("lead_events"), work_dir, max_files_per_trigger, after_batch=apply)
    last = streams.status_log(spark, work_dir).agg(F.max(streams.BATCH_COLUMN)).first()[0]
    if last is None:
        apply(last := 0)
    return {name: f"{folder(last)}/{name}" for name in ("latest_status", "lead_state", "lead_history", "suppressions")}


def run_verification_stream(spark: SparkSession, root: str, out_dir: str, now: datetime,
                            max_files_per_trigger: int | None = None, buckets: int = 64) -> dict[str, str]:
    """Runs the verifier answer stream, storing the verdicts of every micro-batch, then writes the retry requests.

    The state lies in ``buckets`` by address under ``out_dir``. A batch reads its own answers and rewrites the buckets of
    their addresses; after each batch the state can be read. A replayed batch changes nothing, and rerunning with the
    same ``out_dir`` reads only new answer files. ``lead_state`` is a plain copy of the last version for other runs;
    ``state_buckets`` given in its place as ``earlier["lead_state"]`` is read without one.
    """
    t = Tables(spark, root)
    work_dir, path = f"{out_dir}/stream", f"{out_dir}/lead_state{SUFFIX}"
    state = state_buckets(spark, path)
    if not state.exists():
        state.create(t.state, buckets)

    def apply(batch_id: int) -> None:
        answers = streams.answer_log(spark, work_dir).filter(F.col(streams.BATCH_COLUMN) == batch_id).drop(streams.BATCH_COLUMN)
        newest = streams.current_verdicts(answers, now)
        state.update(newest, F.col("email"), lambda rows: apply_current_verdicts(rows, newest))

    current = streams.stream_verifications(spark, t.path("verification_results"), work_dir, now, max_files_per_trigger, after_batch=apply)
    written = _write({"verdicts": current}, f"{out_dir}/runs/{uuid.uuid4().hex}")
    retries = streams.retry_requests(spark.read.parquet(written["verdicts"]))
    tables = {"retry_requests": retries, "lead_state": state.read()}
    return written | _write(tables, written["verdicts"].rpartition("/")[0]) | {"state_buckets": path}
