"""Drain checks beyond the queue: by looked-up leads, and over the whole export.

A lookup that failed says nothing about its lead, so it neither drains the lead nor counts as a check; the lead stays due.
Both kinds of check can end in any number of removals, so these are numbered by ranges and no side is broadcast.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.config import DEFAULT_POLICY, Policy
from leadflow.functions.columns import ago, non_empty
from leadflow.operators.dedup import keep_first
from leadflow.operators.drain import DRAIN_FIELDS, classify_drain
from leadflow.operators.mutations import touch_checked, update_rows
from leadflow.operators.ranking import number_rows
from leadflow.sources.export import latest_items

# A found lead's answer, as far as the drain rules read it.
LOOKUP_RECORD = ("id string, status int, email_reply_count int, esp_code int, status_text string, timestamp_created string, "
                 "payload struct<pause_until: string>")


class Checked(NamedTuple):
    removals: DataFrame
    next_state: DataFrame
    outcomes: DataFrame


def removal_batches(drained: DataFrame, batch_size: int) -> DataFrame:
    """Removal requests of any number of drained leads (``lead_id``, ``email``, ``campaign_id``, ``reason``) in batches."""
    ranked = number_rows(drained.withColumn("_all", F.lit("remove")), "_all", ["lead_id"], "_rank")
    position = (F.col("_rank") - 1).alias("position")
    return ranked.select(position, "lead_id", "email", "campaign_id", "reason", F.ceil(F.col("_rank") / batch_size).cast("bigint").alias("batch_no"))


def settle_lookups(lookups: DataFrame, now: datetime, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per looked-up lead: ``outcome``, the drain ``reason`` if it is to go, and ``checked_at`` if the lookup told anything.

    The newest attempt counts, even if an older one succeeded.
    """
    newest = keep_first(lookups, ["lead_id"], [F.col("ts").desc(), F.col("response_id").desc()])
    code = F.col("status_code")
    parsed = newest.select("lead_id", "campaign_id", "ts", "status_code", F.when(code.between(200, 299), F.from_json("text", LOOKUP_RECORD)).alias("_record"))
    ruled = classify_drain(parsed.select("*", "_record.*"), now, "live", policy.stale_days, policy.bounce_grace_days)
    outcome = (F.when(non_empty("id"), F.lit("found")).when(code == 404, F.lit("missing")).when(code == 429, F.lit("rate_limited"))
                .when(code >= 500, F.lit("server_error")).otherwise(F.lit("other_error")))
    found, missing = F.col("outcome") == "found", F.col("outcome") == "missing"
    return ruled.withColumn("outcome", outcome).select(
        "lead_id", "campaign_id", "outcome",
        F.when(missing, F.lit("missing")).when(found & F.col("should_drain"), F.col("reason")).alias("reason"),
        F.when(found | missing, F.col("ts")).alias("checked_at"))


def apply_lookups(settled: DataFrame, state: DataFrame, policy: Policy = DEFAULT_POLICY) -> Checked:
    """Removal requests with the addresses that ``state`` has, the state with check times, and counts per outcome.

    A row's check time becomes that of the lookup, unless it was checked later.
    """
    told = settled.filter(F.col("checked_at").isNotNull()).select(F.col("lead_id").alias("_c_id"), F.col("checked_at").alias("_c_at"))
    next_state = update_rows(state, told, [(F.col("lead_id"), "_c_id")], {"last_drain_check": F.greatest("last_drain_check", "_c_at")})
    drained = settled.filter(F.col("reason").isNotNull()).select("lead_id", "campaign_id", "reason")
    addresses = state.select(F.col("lead_id").alias("_s_id"), "email").groupBy("_s_id").agg(F.min("email").alias("email"))
    drained = drained.join(addresses, drained["lead_id"] == addresses["_s_id"], "left")
    outcomes = settled.groupBy("outcome").agg(F.count("*").alias("leads"))
    return Checked(removal_batches(drained, policy.removal_batch), next_state, outcomes)


def full_check(pages: DataFrame, state: DataFrame, campaigns: DataFrame, now: datetime, force: bool = False,
               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every exported lead of a live campaign that is due for a check, or with ``force`` every one, with the drain rules' result."""
    items = latest_items(pages, DRAIN_FIELDS)
    live = campaigns.filter(F.coalesce(F.col("is_active"), F.lit(False))).select(F.col("campaign_id").alias("_live"))
    items = items.join(live, items["campaign_id"] == live["_live"], "left_semi")
    if not force:
        recent = state.filter(F.col("last_drain_check") > ago(now, hours=policy.recheck_hours)).select(F.col("lead_id").alias("_recent"))
        items = items.join(recent, items["id"] == recent["_recent"], "left_anti")
    return classify_drain(items, now, "live", policy.stale_days, policy.bounce_grace_days).withColumnRenamed("id", "lead_id")


def apply_full_check(checked: DataFrame, state: DataFrame, now: datetime, policy: Policy = DEFAULT_POLICY) -> Checked:
    """Removal requests of the finished leads, the state with every checked lead's time, and counts per outcome."""
    outcome = F.when(F.col("should_drain"), F.col("reason")).otherwise(F.lit("kept"))
    return Checked(removal_batches(checked.filter("should_drain").select("lead_id", "email", "campaign_id", "reason"), policy.removal_batch),
                   touch_checked(state, checked, now), checked.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("leads")))
