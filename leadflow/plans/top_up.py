"""The enrolment run: size it against sending capacity, pick leads, then record what the sequencer confirmed.

``plan_top_up`` is the half that decides: it emits one enrolment request per
picked lead, routed to its segment's live campaign. ``apply_top_up`` is the
half that records: it turns confirmed enrolment responses into new state
rows and starts address verification where the gate allows.

The target is a one-row DataFrame joined to the ranked picks, so the size
of the run never passes through the driver. Picks are the global top
``leads_per_run`` (a per-partition top-k merged on one task that holds at
most ``leads_per_run`` rows per partition), then cut to the target.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.config import DEFAULT_POLICY, Policy
from leadflow.functions.columns import ago, clean_email, non_empty, ts_lit
from leadflow.operators.dedup import keep_first, top_k
from leadflow.operators.eligibility import assign_segment, priority_tiers
from leadflow.operators.inventory import INVENTORY_FIELDS, capacity_plan
from leadflow.operators.mutations import as_state_rows, record_enrolments, verification_gate
from leadflow.sources.export import latest_items


class TopUpPlan(NamedTuple):
    picks: DataFrame
    requests: DataFrame
    sizing: DataFrame


class TopUpApply(NamedTuple):
    new_rows: DataFrame
    next_state: DataFrame
    verification_requests: DataFrame


def campaign_routes(campaigns: DataFrame) -> DataFrame:
    """One live campaign per segment (the smallest id when several are live)."""
    live = campaigns.filter(F.coalesce(F.col("is_active"), F.lit(False)) & F.col("segment").isNotNull())
    return live.groupBy(F.col("segment").alias("_route_segment")).agg(F.min("campaign_id").alias("_route_cid"))


def candidates(leads: DataFrame, dnc: DataFrame, state: DataFrame, history: DataFrame, blocked: DataFrame,
               now: datetime, cooldown_days: int = DEFAULT_POLICY.cooldown_days) -> DataFrame:
    """Pool rows that may be enrolled now, with ``address`` (lower-cased, blanks trimmed).

    Excluded: no address, e-mail tool inactive, an active suppression of the
    address or the store's domain, an active enrolment, a completion within
    the cooldown, or a blocked address. Each exclusion is a left anti join
    against the plain keys, which adaptive execution can split.
    """
    pool = (leads.withColumn("address", clean_email("email"))
                 .filter(F.coalesce(F.col("klaviyo_active"), F.lit(False)) & non_empty("address")))
    active_dnc = dnc.filter(F.coalesce(F.col("is_active"), F.lit(True)))
    sup_domains = active_dnc.select(F.lower("domain").alias("key")).filter(F.col("key").isNotNull())
    busy = (state.filter(F.col("status") == "active").select(clean_email("email").alias("key"))
                 .unionByName(history.filter(F.col("completed_at") > ago(now, days=cooldown_days))
                                     .select(clean_email("email").alias("key")))
                 .unionByName(blocked.select(clean_email("email").alias("key")))
                 .unionByName(active_dnc.select(clean_email("email").alias("key")))
                 .filter(F.col("key").isNotNull()))
    out = pool.join(busy, pool["address"] == busy["key"], "left_anti")
    return out.join(sup_domains, F.lower(out["platform_domain"]) == sup_domains["key"], "left_anti")


def plan_top_up(leads: DataFrame, dnc: DataFrame, state: DataFrame, history: DataFrame, blocked: DataFrame,
                pages: DataFrame, campaigns: DataFrame, now: datetime, policy: Policy = DEFAULT_POLICY) -> TopUpPlan:
    """Picks, enrolment requests and the run's sizing (inventory, limit, target)."""
    sizing = capacity_plan(latest_items(pages, INVENTORY_FIELDS), campaigns, policy)
    pool = priority_tiers(candidates(leads, dnc, state, history, blocked, now, policy.cooldown_days), now)
    order = [F.col("installed_at").desc_nulls_last(), F.md5(F.col("address")).asc(), F.col("platform_domain").asc()]
    first_per_address = keep_first(pool, ["address"], order)
    best = top_k(first_per_address, order, policy.leads_per_run)
    target = F.broadcast(sizing.select(F.col("target").alias("_target")))
    picked = best.crossJoin(target).filter(F.col("rank") <= F.col("_target"))
    routes = campaign_routes(campaigns)
    segment = assign_segment("estimated_sales_yearly", policy.segment_threshold)
    picked = picked.withColumn("segment", segment)
    picked = picked.join(routes, picked["segment"] == routes["_route_segment"], "left")
    picks = picked.select(
        "rank", F.col("address").alias("email"), "platform_domain", "segment", F.col("_route_cid").alias("campaign_id"),
        F.coalesce(F.col("merchant_name"), F.lit("")).alias("company"),
        F.coalesce(F.col("state"), F.lit("")).alias("location"),
        F.coalesce(F.col("country_code"), F.lit("")).alias("country"))
    return TopUpPlan(picks, enrolment_requests(picks), sizing)


def enrolment_requests(picks: DataFrame) -> DataFrame:
    """One request body per pick: empty names, company, campaign and custom variables."""
    body = F.to_json(F.struct(
        F.col("email"), F.lit("").alias("first_name"), F.lit("").alias("last_name"),
        F.col("company").alias("company_name"), F.col("campaign_id").alias("campaign"),
        F.struct(F.col("company"), F.col("platform_domain").alias("domain"), F.col("location"),
                 F.col("country")).alias("custom_variables")))
    return picks.select("rank", "campaign_id", "email", body.alias("body"))


def confirmed_enrolments(responses: DataFrame) -> DataFrame:
    """One confirmed enrolment per (address, campaign): a 2xx answer that carried a lead id, the latest."""
    ok = responses.filter((F.col("phase") == "enrol") & F.col("status_code").between(200, 299) & non_empty("lead_id"))
    keyed = ok.withColumn("_addr", clean_email("email"))
    latest = keep_first(keyed, ["_addr", "campaign_id"], [F.col("ts").desc(), F.col("response_id").desc()])
    return latest.select(F.col("_addr").alias("email"), "campaign_id", "lead_id")


def apply_top_up(responses: DataFrame, state: DataFrame, now: datetime, policy: Policy = DEFAULT_POLICY,
                 skip_tracked: bool = False) -> TopUpApply:
    """New active rows for confirmed enrolments, with verification started where the gate allows.

    With ``skip_tracked``, enrolments that ``state`` has by address and lead id are left out, so that a run can
    read answers again that an earlier one has recorded.
    """
    confirmed = confirmed_enrolments(responses)
    if skip_tracked:
        known = state.select(clean_email("email").alias("_k_email"), F.col("lead_id").alias("_k_id"))
        confirmed = confirmed.join(known, (confirmed["email"] == known["_k_email"]) & (confirmed["lead_id"] == known["_k_id"]), "left_anti")
    gated = verification_gate(confirmed, state, now, policy.gate_recent_seconds, policy.gate_max_attempts)
    now_ts = ts_lit(now)
    verify = F.col("verify")
    new_rows = gated.select(
        "email", "campaign_id", "lead_id", F.lit("active").alias("status"),
        now_ts.alias("added_at"), now_ts.alias("updated_at"),
        F.when(verify, F.lit("pending")).alias("verification_status"),
        F.when(verify, now_ts).alias("verification_triggered_at"),
        F.when(verify, F.col("prior_attempts") + 1).cast("bigint").alias("verification_attempts"))
    requests = new_rows.filter(F.col("verification_status") == "pending").select(
        "email", "lead_id", "campaign_id", F.col("verification_triggered_at").alias("requested_at"))
    return TopUpApply(new_rows, record_enrolments(state, as_state_rows(new_rows)), requests)

