"""Mending the tracked state and taking up operations that failed or were wrong.

Exported leads that nothing tracks are adopted, repeated enrolments merged, failed operations repeated, and leads
put back that only an automatic reply had taken out. Each plan returns what to report, what to send and the next
tables; none changes a stored table.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.columns import (RECONCILE_STATUS_NAMES, blank_to_null, clean_email, is_success, non_empty, parse_zoned, status_name,
                                        ts_lit)
from leadflow.operators.dedup import keep_first
from leadflow.operators.journeys import opt_out_event, unique_events
from leadflow.operators.mutations import as_state_rows
from leadflow.operators.reconcile import latest_page_order

ADOPTED_FIELDS = ["id", "email", "campaign_id", "status", "timestamp_created"]
# Phases of the error log whose operations can be sent again, by the phase of their requests.
REPEATABLE = {"enrol": "enrol", "remove": "drain", "delete": "deletion", "verify_trigger": "verification"}


class Adopted(NamedTuple):
    rows: DataFrame
    next_state: DataFrame


class Merged(NamedTuple):
    report: DataFrame
    next_state: DataFrame


class Replay(NamedTuple):
    operations: DataFrame
    requests: DataFrame
    review: DataFrame


class Restored(NamedTuple):
    leads: DataFrame
    requests: DataFrame
    next_history: DataFrame


def adopt_untracked(state: DataFrame, items: DataFrame, now: datetime) -> Adopted:
    """New state rows for exported leads whose exact address and campaign the state lacks.

    Without them the top-up would enrol leads again that are already in a sequence. A lead on several pages is taken
    from the one fetched last. Running it again on the next state adds nothing.
    """
    remote = keep_first(items.filter(non_empty("email")), ["email", "campaign_id"], latest_page_order())
    known = state.select(F.col("email").alias("_k_email"), F.col("campaign_id").alias("_k_campaign")).distinct()
    new = remote.join(known, (remote["email"] == known["_k_email"]) & remote["campaign_id"].eqNullSafe(known["_k_campaign"]), "left_anti")
    rows = new.select("email", "campaign_id", status_name("status", RECONCILE_STATUS_NAMES).alias("status"), blank_to_null("id").alias("lead_id"),
                      F.coalesce(parse_zoned("timestamp_created"), ts_lit(now)).alias("added_at"), ts_lit(now).alias("updated_at"))
    return Adopted(rows, state.unionByName(as_state_rows(rows).select(*state.columns)))


def merge_duplicates(state: DataFrame) -> Merged:
    """One state row per lower-trimmed address and campaign, that of the newest update.

    The earliest ``added_at``, the newest other times and the first known lead id are kept, since a removal needs the id.
    The row is the minimum of one struct in rank order, so every task reduces a repeated key before the shuffle.
    """
    def newest_first(c):
        return F.coalesce(-F.unix_micros(c), F.lit(2**63 - 1))

    def last_if_null(c):
        return F.struct(F.col(c).isNull(), F.col(c))

    rest = [c for c in state.columns if c not in ("email", "campaign_id")]
    rank = F.struct(newest_first("updated_at").alias("r1"), newest_first("added_at").alias("r2"), last_if_null("status").alias("r3"),
                    last_if_null("lead_id").alias("r4"), *[F.col(c) for c in rest])
    merged = state.groupBy(clean_email("email").alias("email"), "campaign_id").agg(
        F.min(rank).alias("first"), F.min(F.when(F.col("lead_id").isNotNull(), rank)).alias("known"), F.min("added_at").alias("added_at"),
        F.max("updated_at").alias("updated_at"), F.max("last_drain_check").alias("last_drain_check"),
        F.count(F.lit(1)).alias("merged_rows"), F.count_distinct("lead_id").alias("lead_ids"))
    own = {"email", "campaign_id", "added_at", "updated_at", "last_drain_check"}
    next_state = merged.select(*[F.col(c) if c in own else F.col("known.lead_id").alias(c) if c == "lead_id" else F.col(f"first.{c}").alias(c)
                                 for c in state.columns])
    report = merged.select("email", "campaign_id", "first.status", "known.lead_id", "added_at", "updated_at", "last_drain_check", "merged_rows",
                           "lead_ids")
    return Merged(report, next_state)


def replay_failures(errors: DataFrame, responses: DataFrame) -> Replay:
    """Whether each failed operation has succeeded since (settled), is to be sent again (retry) or needs a person (review).

    A rate limit, a server error and a missing answer are worth another try; a lead that was gone when it was to be
    removed is settled. Failures and later successes meet in one aggregate per operation. A request carries the payload of
    the newest failure.
    """
    failed = errors.select("phase", blank_to_null(clean_email("email")).alias("email"), "campaign_id", "occurred_at", "id", "http_status", "payload",
                           F.lit(None).cast("timestamp").alias("succeeded_at"))
    phase = F.create_map(*[F.lit(x) for pair in REPEATABLE.items() for x in pair])
    done = responses.filter(F.col("phase").isin(*REPEATABLE) & is_success("status_code")).select(
        phase[F.col("phase")].alias("phase"), blank_to_null(clean_email("email")).alias("email"), "campaign_id", F.col("ts").alias("succeeded_at"))
    ops = failed.unionByName(done.filter(F.col("email").isNotNull()), allowMissingColumns=True).groupBy("phase", "email", "campaign_id").agg(
        F.count("id").alias("failures"), F.max("occurred_at").alias("last_failed_at"),
        F.max(F.when(F.col("id").isNotNull(), F.struct("occurred_at", "id", "http_status", "payload"))).alias("last"), F.max("succeeded_at").alias("succeeded_at"))
    status = F.col("last.http_status")
    gone = F.col("phase").isin("drain", "deletion") & (status == 404)
    again = F.col("phase").isin(*REPEATABLE.values()) & F.col("email").isNotNull() & (status.isNull() | (status == 429) | (status >= 500) | (status == 0))
    ops = ops.filter(F.col("failures") > 0).withColumn(
        "outcome", F.when((F.col("succeeded_at") > F.col("last_failed_at")) | gone, F.lit("settled")).when(again, F.lit("retry")).otherwise(F.lit("review")))
    operations = ops.select("phase", "email", "campaign_id", "failures", "last_failed_at", status.alias("last_status"), "outcome")
    requests = ops.filter(F.col("outcome") == "retry").select("phase", "email", "campaign_id", F.col("last.payload").alias("payload"))
    return Replay(operations, requests, operations.filter(F.col("outcome") == "review").drop("outcome"))


def restore_auto_replied(state: DataFrame, events: DataFrame, dnc: DataFrame, blocked: DataFrame, history: DataFrame) -> Restored:
    """Leads to put back into their sequence, as only automatic replies had taken them out.

    An address that a person answered from, that opted out in any campaign, or that is suppressed or blocked stays out.
    The next history lacks the replied rows of the leads, so that their cooldown ends.
    """
    once = unique_events(events).withColumn("email", clean_email("email")).filter(non_empty("email"))
    automatic = once.filter((F.col("event_type") == "auto_reply_received") & F.col("campaign_id").isNotNull()).groupBy("email", "campaign_id").agg(
        F.count(F.lit(1)).alias("auto_replies"), F.max("ts").alias("last_auto_reply_at"))
    replied = state.filter(F.col("campaign_id").isNotNull()).groupBy(clean_email("email").alias("email"), "campaign_id").agg(
        F.bool_and(F.coalesce(F.col("status") == "replied", F.lit(False))).alias("out")).filter("out").drop("out")
    stays = (once.filter((F.col("event_type") == "reply_received") | opt_out_event()).select("email")
             .unionByName(dnc.filter(F.coalesce(F.col("is_active"), F.lit(True))).select(clean_email("email").alias("email")))
             .unionByName(blocked.select(clean_email("email").alias("email"))).distinct())
    leads = automatic.join(replied, ["email", "campaign_id"], "left_semi").join(stays, "email", "left_anti")
    requests = leads.select("campaign_id", "email", F.to_json(F.struct("email", F.col("campaign_id").alias("campaign"))).alias("body"))
    back = leads.select(F.col("email").alias("_b_email"), F.col("campaign_id").alias("_b_campaign"))
    undone = (clean_email(history["email"]) == back["_b_email"]) & (history["campaign_id"] == back["_b_campaign"]) & (history["status_final"] == "replied")
    return Restored(leads, requests, history.join(back, undone, "left_anti"))
