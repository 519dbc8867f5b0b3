"""The drain run: check due enrolments against the export, remove finished ones, record outcomes.

``plan_drain`` picks the due queue, looks each lead id up in the latest
export records, classifies the found ones by the live rules and turns every
lead to drain (finished, or missing from the export) into a removal request
with a batch number. It also stamps the check time on every queued id that
was found or missing. ``apply_drain`` takes the removal responses and, for
successful removals only, moves state to the final status, logs finished
sequences and suppresses unsubscribers; failed removals become dead letters.

The queue is a top-k of the state table, so every lookup has at most
``drain_queue_size`` ids on one side; those ids are broadcast to cut the
export and the response log before anything is shuffled.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadflow.config import DEFAULT_POLICY, Policy
from leadflow.functions.columns import content_uuid, is_success, non_empty, ts_lit
from leadflow.operators.dedup import keep_first
from leadflow.operators.drain import DRAIN_FIELDS, classify_drain, due_rows, queue_order
from leadflow.operators.mutations import (append_history, append_suppressions, history_rows, merge_outcomes,
                                          touch_checked, touch_examined, unsubscribe_rows)
from leadflow.sources.export import flatten_pages


class DrainPlan(NamedTuple):
    queue: DataFrame
    removals: DataFrame
    next_state: DataFrame
    outcomes: DataFrame


class DrainApply(NamedTuple):
    succeeded: DataFrame
    next_state: DataFrame
    next_history: DataFrame
    next_dnc: DataFrame
    dead_letters: DataFrame


def examined_rows(state: DataFrame, campaigns: DataFrame, now: datetime, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The next ``drain_queue_size`` due rows in queue order."""
    return due_rows(state, campaigns, now, policy.recheck_hours).orderBy(*queue_order()).limit(policy.drain_queue_size)


def queue(state: DataFrame, campaigns: DataFrame, now: datetime, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The first row per lead id of the examined rows.

    ``queue_pos`` is the 0-based position in the cut queue. Rows with no id
    leave the queue, as nothing can be looked up for them.
    """
    ranked = examined_rows(state, campaigns, now, policy).filter(non_empty("lead_id")).withColumn("_qrank", F.row_number().over(Window.orderBy(*queue_order())))
    first = keep_first(ranked, ["lead_id"], [F.col("_qrank")])
    return first.withColumn("queue_pos", (F.row_number().over(Window.orderBy("_qrank")) - 1).cast("bigint")).drop("_qrank")


def lookup(queued: DataFrame, items: DataFrame, now: datetime, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each queued row with ``found`` and, when found, the live rule's ``should_drain`` and ``reason``.

    A queued id absent from the export drains as ``missing``.
    """
    classified = classify_drain(items, now, "live", policy.stale_days, policy.bounce_grace_days).select(
        F.col("id").alias("_rid"), F.col("should_drain").alias("_drain"), F.col("reason").alias("_reason"))
    j = queued.join(classified, queued["lead_id"] == classified["_rid"], "left")
    found = F.col("_rid").isNotNull()
    return j.select(
        *queued.columns, found.alias("found"),
        F.when(found, F.col("_drain")).otherwise(F.lit(True)).alias("should_drain"),
        F.when(found, F.col("_reason")).otherwise(F.lit("missing")).alias("reason"))


def removal_requests(checked: DataFrame, batch_size: int = DEFAULT_POLICY.removal_batch) -> DataFrame:
    """One removal per drained lead id in queue order, 0-based ``position`` and ``batch_no`` from 1."""
    drained = checked.filter(F.col("should_drain"))
    position = (F.row_number().over(Window.orderBy("queue_pos")) - 1).cast("bigint")
    out = drained.withColumn("position", position)
    return out.select("position", "lead_id", "email", "campaign_id", "reason",
                      (F.floor(F.col("position") / batch_size) + 1).cast("bigint").alias("batch_no"))


def queued_records(pages: DataFrame, queued: DataFrame) -> DataFrame:
    """The latest exported record of each queued lead id.

    Records are first cut to the queued ids (at most ``drain_queue_size``,
    broadcast), so picking the latest page per id shuffles only those
    records, never the whole export.
    """
    wanted = F.broadcast(queued.select(F.col("lead_id").alias("_qid")).filter(F.col("_qid").isNotNull()).distinct())
    items = flatten_pages(pages, fields=DRAIN_FIELDS).filter(non_empty("id"))
    items = items.join(wanted, items["id"] == wanted["_qid"], "left_semi")
    return keep_first(items, ["id"], [F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("pos").desc()])


def plan_drain(state: DataFrame, campaigns: DataFrame, pages: DataFrame, now: datetime,
               policy: Policy = DEFAULT_POLICY, stamp_without_id: bool = False) -> DrainPlan:
    """Queue, removal requests, the state with check times stamped, and counts per outcome.

    ``stamp_without_id`` also stamps examined rows without a lead id, which can't be looked up, so that
    they don't hold a place in the next run's queue.
    """
    queued = queue(state, campaigns, now, policy)
    checked = lookup(queued, queued_records(pages, queued), now, policy)
    removals = removal_requests(checked, policy.removal_batch)
    examined = examined_rows(state, campaigns, now, policy)
    stamped = touch_examined(state, examined, now) if stamp_without_id else touch_checked(state, examined.filter(non_empty("lead_id")), now)
    outcome = F.when(F.col("should_drain"), F.col("reason")).otherwise(F.lit("kept"))
    outcomes = checked.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).cast("bigint").alias("leads"))
    return DrainPlan(checked, removals, stamped, outcomes)


def removal_results(removals: DataFrame, responses: DataFrame) -> DataFrame:
    """Each removal with the latest ``remove`` response for its lead id and whether it succeeded."""
    answers = responses.filter((F.col("phase") == "remove") & non_empty("lead_id"))
    # The log is cut to the removed ids first. These are few after a queued check and any number after a full one.
    wanted = removals.select(F.col("lead_id").alias("_wid")).filter(F.col("_wid").isNotNull())
    answers = answers.join(wanted, answers["lead_id"] == wanted["_wid"], "left_semi")
    latest = keep_first(answers, ["lead_id"], [F.col("ts").desc(), F.col("response_id").desc()]).select(
        F.col("lead_id").alias("_rid"), "status_code", "text", F.col("ts").alias("answered_at"))
    j = removals.join(latest, removals["lead_id"] == latest["_rid"], "left")
    return j.drop("_rid").withColumn("succeeded", is_success("status_code"))


def apply_drain(removals: DataFrame, responses: DataFrame, state: DataFrame, history: DataFrame, dnc: DataFrame,
                campaigns: DataFrame, now: datetime) -> DrainApply:
    """Next state, history and suppression tables after the removals that succeeded."""
    results = removal_results(removals, responses)
    ok = results.filter(F.col("succeeded"))
    failed = results.filter(~F.col("succeeded"))
    next_state = merge_outcomes(state, ok, now)
    next_history = append_history(history, history_rows(ok, campaigns, now))
    next_dnc = append_suppressions(dnc, unsubscribe_rows(ok, now))
    payload = F.to_json(F.struct("email", "lead_id", "campaign_id", "reason"))
    dead = failed.select(
        content_uuid(F.lit("remove"), F.col("lead_id"), ts_lit(now)).alias("id"), ts_lit(now).alias("occurred_at"),
        F.lit("drain").alias("phase"), "email", "campaign_id", payload.alias("payload"),
        F.col("status_code").cast("bigint").alias("http_status"),
        F.concat(F.substring(F.coalesce(F.col("text"), F.lit("no response")), 1, 500),
                 F.substring(payload, 1, 500)).alias("error_text"),
        F.lit(1).cast("bigint").alias("retry_count"))
    return DrainApply(ok, next_state, next_history, next_dnc, dead)

