"""Sequencer inventory, sending capacity and health alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.config import DEFAULT_POLICY, Policy
from leadflow.functions.columns import LIVE_STATUS_NAMES, MICROS_PER_HOUR, ago, is_blank, pct, ts_lit
from leadflow.operators.dedup import keep_first

# Record fields the inventory reads from the export.
INVENTORY_FIELDS = ["id", "status", "campaign_id"]


def _with_campaign_flags(latest: DataFrame, campaigns: DataFrame) -> DataFrame:
    # One row per campaign: Spark broadcasts it while its measured size is under the threshold.
    flags = (campaigns.select(F.col("campaign_id").alias("_cid"), F.col("is_active").alias("_live")).distinct())
    j = latest.join(flags, latest["campaign_id"] == flags["_cid"], "left")
    return j.withColumn("_in_inventory", F.coalesce(F.col("status").isin(1, 2) & F.col("_live"), F.lit(False)))


def campaign_inventory(latest: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Exported leads per campaign and status name; records without a campaign count as ``unassigned``."""
    x = _with_campaign_flags(latest, campaigns)
    status = F.col("status")
    names = None
    for code, name in LIVE_STATUS_NAMES.items():
        names = F.when(status == code, F.lit(name)) if names is None else names.when(status == code, F.lit(name))
    names = names.when(status.isNull(), F.lit("unknown_null")).otherwise(F.concat(F.lit("unknown_"), status.cast("string")))
    key = F.when(is_blank("campaign_id"), F.lit("unassigned")).otherwise(F.col("campaign_id"))
    return x.groupBy(key.alias("campaign_id"), names.alias("status_name")).agg(
        F.count(F.lit(1)).cast("bigint").alias("leads"), F.bool_or("_in_inventory").alias("in_inventory"))


def inventory_count(latest: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row: leads with status 1 or 2 in a live campaign."""
    return _with_campaign_flags(latest, campaigns).agg(F.count_if("_in_inventory").cast("bigint").alias("inventory"))


def target_column(inventory: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    limit = F.lit(policy.capacity_limit).cast("bigint")
    return F.when(inventory >= policy.hard_cap, F.lit(0).cast("bigint")).otherwise(
        F.greatest(F.lit(0).cast("bigint"), F.least(limit - inventory, F.lit(policy.leads_per_run).cast("bigint"))))


def capacity_plan(latest: DataFrame, campaigns: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row: inventory, capacity limit, this run's enrolment target and utilisation in percent."""
    inv = F.col("inventory")
    return inventory_count(latest, campaigns).select(
        "inventory", F.lit(policy.capacity_limit).cast("bigint").alias("limit"),
        target_column(inv, policy).alias("target"),
        F.round(inv * 100.0 / F.lit(float(policy.capacity_limit)), 1).alias("utilisation"))


def _level(rate: Column) -> Column:
    return (F.when(rate >= 0.05, F.lit("critical")).when(rate >= 0.03, F.lit("warn")).otherwise(F.lit("ok")))


def health_alerts(events: DataFrame, latest: DataFrame, state: DataFrame, campaigns: DataFrame, now: datetime,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Three checks for the last day: bounce rate, inventory near the hard cap, and no enrolment for 24 hours."""
    recent = keep_first(events.filter(F.col("ts") > ago(now, hours=24)), ["event_id"], [F.col("received_at").asc()])
    bounce = recent.agg(F.count_if(F.col("event_type") == "email_bounced").alias("_b"),
                        F.count_if(F.col("event_type") == "email_sent").alias("_s"))
    rate = F.try_divide(F.col("_b").cast("double"), F.nullif(F.col("_s"), F.lit(0)).cast("double"))
    bounce = bounce.select(F.lit("bounce_rate").alias("check"), rate.alias("value"),
                           F.coalesce(_level(rate), F.lit("ok")).alias("level"))
    inv = inventory_count(latest, campaigns).select(
        F.lit("inventory").alias("check"), F.col("inventory").cast("double").alias("value"),
        F.when(F.col("inventory") >= policy.inventory_alert, F.lit("critical")).otherwise(F.lit("ok")).alias("level"))
    last = state.agg(F.max("added_at").alias("_last"))
    hours = (F.unix_micros(ts_lit(now)) - F.unix_micros("_last")) / F.lit(float(MICROS_PER_HOUR))
    quiet = F.coalesce(F.col("_last") <= ago(now, hours=24), F.lit(True))
    enrol = last.select(F.lit("no_enrolment").alias("check"), hours.alias("value"),
                        F.when(quiet, F.lit("critical")).otherwise(F.lit("ok")).alias("level"))
    return bounce.unionByName(inv).unionByName(enrol)


def run_capacity_bands(responses: DataFrame, counts: DataFrame, campaigns: DataFrame, policy: Policy = DEFAULT_POLICY,
                       warn: float = 70, critical: float = 90) -> DataFrame:
    """Per run, phase and campaign, the share of the campaign's sending capacity that its leads take, and its band.

    A run may count its leads more than once; the newest count of each campaign holds. Leads of status 1 and 2 take capacity.
    """
    live = F.sum(F.when(F.col("status").isin(1, 2), F.col("leads")).otherwise(0))
    per_count = counts.groupBy("run_id", "campaign_id", "counted_at").agg(live.alias("inventory"))
    newest = per_count.groupBy(F.col("run_id").alias("_run"), F.col("campaign_id").alias("_counted")).agg(
        F.max(F.struct("counted_at", "inventory"))["inventory"].alias("inventory"))
    capacity = F.floor(F.col("mailboxes") * F.col("daily_sends_per_mailbox") * F.lit(policy.inventory_multiplier))
    limits = campaigns.select("campaign_id", capacity.cast("bigint").alias("capacity"))
    out = responses.select("run_id", "phase", "campaign_id").distinct()
    out = out.join(newest, F.col("run_id").eqNullSafe(F.col("_run")) & F.col("campaign_id").eqNullSafe(F.col("_counted")), "left")
    out = out.join(limits, "campaign_id", "left").withColumn("used_pct", pct(F.col("inventory"), F.col("capacity"), 1))
    used = F.col("used_pct")
    band = F.when(used < warn, "green").when(used < critical, "yellow").when(used >= critical, "red")
    return out.select("run_id", "phase", "campaign_id", "inventory", "capacity", "used_pct", band.alias("band"))
