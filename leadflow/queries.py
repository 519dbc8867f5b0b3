"""Named queries over a folder of pipeline tables.

Each function takes a Spark session and the folder holding the tables
(``<root>/<table>.parquet``), reads what it needs through the typed reader,
runs the operators and returns a lazy DataFrame with the query's columns.
``now`` defaults to the clock the bundled snapshot tables were taken at.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.config import AS_OF, DEFAULT_POLICY, Policy
from leadflow.functions.columns import non_empty, ts_lit
from leadflow.operators import drain, errors, inventory, journeys, reconcile, reply_model, responses, text, validation, verification
from leadflow.operators import eligibility as elig
from leadflow.sources.export import ITEM_FIELDS, flatten_pages, ingest_pages, latest_items
from leadflow.operators.mutations import evolve_state
from leadflow.plans.drain import apply_drain, plan_drain
from leadflow.plans.manual import manual_reply_addresses
from leadflow.plans.manual import manual_reply_fix as fix_manual_replies
from leadflow.plans import repair
from leadflow.plans.lookups import full_check, settle_lookups
from leadflow.plans.runs import run_all_cycles as run_cycles
from leadflow.plans.settle import dispatch_verifications
from leadflow.plans.settle import settle_verifications as settle_answers
from leadflow.plans.top_up import apply_top_up, plan_top_up
from leadflow.plans.verify import deletion_cycle as run_deletions
from leadflow.plans.verify import verification_poll as poll_verifications
from leadflow.session import ensure_checkpoint_dir, new_run_dir
from leadflow.sources.setup import reset_report, reset_tables
from leadflow.sources.tables import Tables, read_path, table_path

LEAD_COLUMNS = ["platform_domain", "email", "merchant_name", "estimated_sales_yearly", "klaviyo_installed_at"]


# ---------------------------------------------------------------- eligibility

def active_suppressions(spark: SparkSession, root: str) -> DataFrame:
    return elig.active_suppressions(Tables(spark, root).dnc)


def eligible_leads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return elig.eligible_leads(t.leads, t.dnc).select(*LEAD_COLUMNS)


def _ready(t: Tables, now: datetime, policy: Policy) -> DataFrame:
    eligible = elig.eligible_leads(t.leads, t.dnc)
    return elig.ready_leads(eligible, t.state, t.history, now, policy.segment_threshold, policy.cooldown_days)


def ready_leads(spark: SparkSession, root: str, now: datetime = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return _ready(Tables(spark, root), now, policy).select(*LEAD_COLUMNS, "sequence_target")


def priority_tiers(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    return elig.priority_tiers(Tables(spark, root).leads, now).select("platform_domain", "installed_at", "tier")


def select_leads(spark: SparkSession, root: str, now: datetime = AS_OF, k: int = 100,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    picked = elig.select_leads(_ready(Tables(spark, root), now, policy), now, k)
    return picked.select("rank", "platform_domain", "email", "sequence_target", "installed_at", "tier")


def filter_contactable(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return elig.filter_contactable(elig.eligible_leads(t.leads, t.dnc)).select("platform_domain", "email")


def pool_summary(spark: SparkSession, root: str, now: datetime = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t = Tables(spark, root)
    return elig.pool_summary(elig.eligible_leads(t.leads, t.dnc), t.state, t.history, now, policy.segment_threshold)


def explain_eligibility(spark: SparkSession, root: str, now: datetime = AS_OF, addresses: DataFrame | None = None,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t = Tables(spark, root)
    return elig.explain_eligibility(addresses, t.leads, t.dnc, t.state, t.history, t.blocked, now,
                                    policy.segment_threshold, policy.cooldown_days)


def rollout_sample(spark: SparkSession, root: str, pct: int = 10, enabled: bool = True) -> DataFrame:
    return elig.rollout_sample(Tables(spark, root).leads, pct, enabled).select("platform_domain", "email", "bucket")


def suppressed_addresses(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return elig.suppressed_addresses(t.dnc, t.blocked)


def failed_but_ready(spark: SparkSession, root: str, now: datetime = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t = Tables(spark, root)
    return elig.failed_but_ready(_ready(t, now, policy), t.state, now)


# ---------------------------------------------------------------- drain

def _latest(t: Tables) -> DataFrame:
    return latest_items(t.pages, drain.DRAIN_FIELDS)


def classify_drain(spark: SparkSession, root: str, now: datetime = AS_OF, order: str = "live") -> DataFrame:
    out = drain.classify_drain(_latest(Tables(spark, root)), now, order)
    return out.select("id", "email", "campaign_id", "should_drain", "reason", "rule", "auto_reply")


def classify_drain_variants(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    return drain.classify_drain_variants(_latest(Tables(spark, root)), now)


def score_auto_replies(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    return drain.score_auto_replies(_latest(Tables(spark, root)), now).select("id", "score", "should_drain", "reason")


def compare_classifiers(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    return drain.compare_classifiers(_latest(Tables(spark, root)), now)


def drain_summary(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    return drain.drain_summary(drain.classify_drain(_latest(Tables(spark, root)), now))


def due_for_check(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return drain.due_for_check(flatten_pages(t.pages, fields=["id"]).filter(non_empty("id")).select("id").distinct(), t.state, now)


def explain_drain_queue(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return drain.explain_drain_queue(t.state, t.campaigns, now)


def queue_positions(spark: SparkSession, root: str, now: datetime = AS_OF, batch: int = 1000) -> DataFrame:
    t = Tables(spark, root)
    return drain.queue_positions(t.state, t.campaigns, now, batch)


def reply_latency(spark: SparkSession, root: str) -> DataFrame:
    return drain.reply_latency(latest_items(Tables(spark, root).pages, ["timestamp_created", "timestamp_last_reply"]))


def engagement_by_status(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    return drain.engagement_by_status(latest_items(Tables(spark, root).pages, drain.ENGAGEMENT_FIELDS), now)


# ---------------------------------------------------------------- validation

def validate_addresses(spark: SparkSession, root: str, allow_catch_all: bool = True, allow_risky: bool = False) -> DataFrame:
    t = Tables(spark, root)
    out = validation.validate_addresses(t.leads, t.domain_facts, allow_catch_all, allow_risky)
    return out.select("platform_domain", "address", "status", "reason", "should_send")


def assess_address_risk(spark: SparkSession, root: str, allow_catch_all: bool = True, allow_risky: bool = False) -> DataFrame:
    t = Tables(spark, root)
    out = validation.assess_address_risk(t.leads, t.domain_facts, allow_catch_all, allow_risky)
    return out.select("platform_domain", "address", "disposable", "role", "suspicious", "free", "domain_ok", "status",
                      "should_send")


# ---------------------------------------------------------------- verification

def normalise_verdicts(spark: SparkSession, root: str, delete_risky: bool = False, no_result_at: int = 2) -> DataFrame:
    t = Tables(spark, root)
    out = verification.normalise_verdicts(t.verdicts, t.state, delete_risky, no_result_at)
    return out.select("email", "lead_id", "ts", "verdict", "credits", "delete")


def stale_verifications(spark: SparkSession, root: str, now: datetime = AS_OF, k: int = 100) -> DataFrame:
    out = verification.stale_verifications(Tables(spark, root).state, now, k)
    return out.select("rank", "email", "lead_id", "verification_triggered_at", "verification_attempts")


def deletion_queue(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    out = verification.deletion_queue(Tables(spark, root).state, k)
    return out.select("rank", "email", "lead_id", "deletion_attempts", "valid_id", "precheck_code")


def unverified_leads(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    return verification.unverified_leads(Tables(spark, root).state, now)


def verification_tracking(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    return verification.verification_tracking(Tables(spark, root).state, now)


def verification_stats(spark: SparkSession, root: str, now: datetime = AS_OF, hours: int = 24) -> DataFrame:
    return verification.verification_stats(Tables(spark, root).state, now, hours)


def daily_credits(spark: SparkSession, root: str) -> DataFrame:
    return verification.daily_credits(Tables(spark, root).state)


def verdict_shares(spark: SparkSession, root: str, now: datetime = AS_OF, hours: int = 24,
                   time_col: str = "verified_at") -> DataFrame:
    return verification.verdict_shares(Tables(spark, root).state, now, hours, time_col)


def daily_verdict_shares(spark: SparkSession, root: str) -> DataFrame:
    return verification.daily_verdict_shares(Tables(spark, root).state)


def pending_backlog(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    return verification.pending_backlog(Tables(spark, root).state, now)


def bounce_rates(spark: SparkSession, root: str, bounced_status: str = "bounced_hard") -> DataFrame:
    return verification.bounce_rates(Tables(spark, root).state, bounced_status)


def verification_by_status(spark: SparkSession, root: str, failed_only: bool = False) -> DataFrame:
    return verification.verification_by_status(Tables(spark, root).state, failed_only)


def recent_failed_verifications(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    return verification.recent_failed_verifications(Tables(spark, root).state, now)


def compare_verification_runs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return verification.compare_verification_runs(t.state, t.verdicts)


# ---------------------------------------------------------------- request responses and errors

def classify_responses(spark: SparkSession, root: str) -> DataFrame:
    out = responses.classify_responses(Tables(spark, root).responses)
    return out.select("response_id", "class", "success", "retriable", "request_id")


def failure_bursts(spark: SparkSession, root: str) -> DataFrame:
    return responses.failure_bursts(Tables(spark, root).responses)


def failure_rate_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return responses.failure_rate_cutoff(Tables(spark, root).responses)


def dead_letters_from_failures(spark: SparkSession, root: str) -> DataFrame:
    return responses.dead_letters_from_failures(Tables(spark, root).responses)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return responses.run_summary(Tables(spark, root).responses)


def run_capacity_bands(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory.run_capacity_bands(t.responses, t.run_inventory, t.campaigns)


def failure_counts(spark: SparkSession, root: str, now: datetime = AS_OF, kind: str = "verification_failed") -> DataFrame:
    return errors.failure_counts(Tables(spark, root).dead_letters, now, kind)


def top_errors(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    return errors.top_errors(Tables(spark, root).dead_letters, now)


def daily_errors(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    return errors.daily_errors(Tables(spark, root).dead_letters, now)


def recent_dead_letters(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    return errors.recent_dead_letters(Tables(spark, root).dead_letters, now)


# ---------------------------------------------------------------- state reports


# ---------------------------------------------------------------- reconciliation, backfill and export audits

def reconcile_state(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reconcile.reconcile(t.state, flatten_pages(t.pages, fields=reconcile.STATUS_FIELDS))


def apply_reconciliation(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    classes = reconcile.reconcile(t.state, flatten_pages(t.pages, fields=reconcile.STATUS_FIELDS))
    out = reconcile.apply_reconciliation(t.state, classes, ts_lit(now))
    return out.select("email", "campaign_id", "status", "lead_id", "added_at", "updated_at")


def key_differences(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reconcile.key_differences(t.state, flatten_pages(t.pages, fields=["email", "campaign_id"]))


def plan_moves(spark: SparkSession, root: str, targets: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, root)
    if targets is None:
        targets = reconcile.active_targets(t.state)
    return reconcile.plan_moves(targets, flatten_pages(t.pages, fields=["id", "email", "campaign_id"]))


def confirm_enrolments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    requests = t.responses.filter(F.col("phase") == "enrol")
    return reconcile.confirm_enrolments(requests, flatten_pages(t.pages, fields=["id", "campaign_id"]))


def missed_completions(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    out = reconcile.missed_completions(t.state, flatten_pages(t.pages, fields=["email", "status"]), now)
    return out.select("email", "campaign_id", "lead_id", "last_drain_check")


def active_but_completed(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return reconcile.active_but_completed(t.state, t.history, k)


def latest_outcome(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    return reconcile.latest_outcome(Tables(spark, root).history, now)


def backfill_state(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    out = reconcile.backfill_state(t.state, t.dnc, t.blocked, t.history, now, ts_lit(now))
    return out.select("email", "campaign_id", "status", "lead_id", "updated_at")


def backfill_impact(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return reconcile.backfill_impact(t.state, t.dnc, t.blocked, t.history, now)


def route_orphans(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.route_orphans(latest_items(Tables(spark, root).pages, reconcile.ORPHAN_FIELDS))


def orphan_summary(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    return reconcile.orphan_summary(latest_items(Tables(spark, root).pages, reconcile.ORPHAN_FIELDS), now)


def duplicate_audit(spark: SparkSession, root: str, expected: dict[str, int] | None = None) -> DataFrame:
    return reconcile.duplicate_audit(Tables(spark, root).pages, expected)


def repeated_pages(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.repeated_pages(Tables(spark, root).pages)


def lead_profiles(spark: SparkSession, root: str, addresses: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, root)
    return reconcile.lead_profiles(addresses, t.state, t.history, t.dead_letters, t.dnc,
                                   flatten_pages(t.pages, fields=["email", "status"]))


# ---------------------------------------------------------------- inventory and health

def campaign_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory.campaign_inventory(latest_items(t.pages, inventory.INVENTORY_FIELDS), t.campaigns)


def capacity_plan(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t = Tables(spark, root)
    return inventory.capacity_plan(latest_items(t.pages, inventory.INVENTORY_FIELDS), t.campaigns, policy)


def health_alerts(spark: SparkSession, root: str, now: datetime = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t = Tables(spark, root)
    return inventory.health_alerts(t.events, latest_items(t.pages, inventory.INVENTORY_FIELDS), t.state, t.campaigns,
                                   now, policy)


# ---------------------------------------------------------------- text

def flag_auto_reply_text(spark: SparkSession, root: str) -> DataFrame:
    return text.flag_auto_reply_text(Tables(spark, root).events)


def scan_record_keywords(spark: SparkSession, root: str, keywords: list[str] | None = None) -> DataFrame:
    items = flatten_pages(Tables(spark, root).pages)
    fields = text.scalar_paths(StructType([items.schema[f] for f in ITEM_FIELDS]))
    return text.scan_record_keywords(items, fields, keywords or text.DEFAULT_KEYWORDS)


# ---------------------------------------------------------------- export ingestion

def ingest_export_pages(spark: SparkSession, root: str) -> DataFrame:
    return ingest_pages(Tables(spark, root).pages).leads.select(
        "page_id", "export_id", "page_no", "pos", "id", "email", "campaign_id", "status", "email_reply_count",
        "esp_code", "status_text", "created_at", "paused")


def export_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return ingest_pages(Tables(spark, root).pages).quarantine


# ---------------------------------------------------------------- end-to-end runs

def top_up_plan(spark: SparkSession, root: str, now: datetime = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t = Tables(spark, root)
    return plan_top_up(t.leads, t.dnc, t.state, t.history, t.blocked, t.pages, t.campaigns, now, policy).picks


def top_up_apply(spark: SparkSession, root: str, now: datetime = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t = Tables(spark, root)
    return apply_top_up(t.responses, t.state, now, policy).new_rows


def drain_plan(spark: SparkSession, root: str, now: datetime = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t = Tables(spark, root)
    return plan_drain(t.state, t.campaigns, t.pages, now, policy).removals


def drain_apply(spark: SparkSession, root: str, now: datetime = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t = Tables(spark, root)
    # The removals (at most drain_queue_size rows) feed several joins; checkpointing them to the shared
    # folder computes the plan half once and cuts its lineage from the apply half.
    ensure_checkpoint_dir(spark)
    removals = plan_drain(t.state, t.campaigns, t.pages, now, policy).removals.checkpoint()
    out = apply_drain(removals, t.responses, t.state, t.history, t.dnc, t.campaigns, now).next_state
    return out.select("email", "campaign_id", "status", "lead_id", "added_at", "updated_at", "last_drain_check",
                      "verification_status", "verification_attempts", "deletion_status")


def verification_poll(spark: SparkSession, root: str, now: datetime = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t = Tables(spark, root)
    return poll_verifications(t.state, t.verdicts, now, policy).polled


def deletion_cycle(spark: SparkSession, root: str, now: datetime = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t = Tables(spark, root)
    return run_deletions(t.state, t.responses, t.blocked, now, policy).attempts


def manual_reply_fix(spark: SparkSession, root: str, now: datetime = AS_OF, addresses: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, root)
    if addresses is None:
        addresses = manual_reply_addresses(t.blocked)
    out = fix_manual_replies(t.state, t.blocked, t.history, addresses, now).next_state
    return out.select("email", "campaign_id", "status", "updated_at")


def upgrade_state_schema(spark: SparkSession, root: str) -> DataFrame:
    raw = spark.read.parquet(table_path(root, "lead_state"))
    return evolve_state(raw).select("email", "status", "verification_attempts", "deletion_attempts",
                                    "verification_credits_used", "last_drain_check")


def settle_verifications(spark: SparkSession, root: str, now: datetime = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every tracked row with the verifier's newest answer stored."""
    t = Tables(spark, root)
    return settle_answers(t.state, t.verdicts, t.responses, t.blocked, now, policy).next_state.select(
        "email", "campaign_id", "lead_id", "status", "updated_at", "verification_status", "verification_attempts",
        "verification_credits_used", "verified_at", "deletion_status", "deletion_attempts")


def verification_dispatch(spark: SparkSession, root: str, now: datetime = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All checks and removals that are due, in batches, longest waiting first."""
    return dispatch_verifications(Tables(spark, root).state, now, policy).requests


def settle_drain_lookups(spark: SparkSession, root: str, now: datetime = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each looked-up lead's newest lookup says; a failed one drains nothing."""
    return settle_lookups(Tables(spark, root).lookups, now, policy)


def full_drain_check(spark: SparkSession, root: str, now: datetime = AS_OF, force: bool = False, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Finished leads of the whole export, as checked when the drain queue is empty or a check is forced."""
    t = Tables(spark, root)
    return full_check(t.pages, t.state, t.campaigns, now, force, policy).filter("should_drain").select("lead_id", "email", "campaign_id", "reason")


def run_all_cycles(spark: SparkSession, root: str, now: datetime = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The tracked state after a top-up, a drain and a verification run, each on the tables of the one before."""
    newest = run_cycles(spark, root, new_run_dir(spark, "cycles"), now, policy, skip_tracked=False)
    return read_path(spark, newest["lead_state"], "lead_state").select(
        "email", "campaign_id", "lead_id", "status", "added_at", "updated_at", "last_drain_check", "verification_status",
        "verification_attempts", "deletion_status")


def reset_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each table before and after a reset of the tracking, which keeps suppressions and blocks."""
    t = Tables(spark, root)
    after = reset_tables(t)
    return reset_report({name: t.read(name) for name in after}, after)


def ready_merchants(spark: SparkSession, root: str, now: datetime = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Shops of the merchant directory that may be enrolled now."""
    t = Tables(spark, root)
    return elig.ready_merchants(t.merchants, t.state, t.history, t.dnc, now, policy.segment_threshold, policy.cooldown_days)


# ---------------------------------------------------------------- what became of enrolled leads

def enrolment_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Each week's enrolments per campaign, and how many were mailed, opened, clicked, replied, bounced or unsubscribed."""
    t = Tables(spark, root)
    return journeys.enrolment_cohorts(t.state, t.events)


def sends_after_optout(spark: SparkSession, root: str) -> DataFrame:
    """Addresses that were still mailed after they unsubscribed or were suppressed."""
    t = Tables(spark, root)
    return journeys.sends_after_optout(t.events, t.dnc)


def inventory_history(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """Leads in sequence per campaign on every day."""
    return journeys.inventory_history(Tables(spark, root).state, now)


def verdict_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Bounces and replies of all sends, by the verdict known when each was sent."""
    t = Tables(spark, root)
    return journeys.verdict_outcomes(t.events, t.verdicts)


def learn_auto_replies(spark: SparkSession, root: str) -> DataFrame:
    """Every reply with the probability that it is automatic, judged by what replies of other addresses taught."""
    return reply_model.learn_replies(Tables(spark, root).events).judged.select("event_id", "email", "labelled", "probability", "automatic")


# ---------------------------------------------------------------- mending the tracked state

def adopt_untracked_leads(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """Exported leads that nothing tracks, as new state rows."""
    t = Tables(spark, root)
    return repair.adopt_untracked(t.state, flatten_pages(t.pages, fields=repair.ADOPTED_FIELDS), now).rows


def merge_duplicate_state(spark: SparkSession, root: str) -> DataFrame:
    """Repeated enrolments merged into one row per address and campaign."""
    return repair.merge_duplicates(Tables(spark, root).state).report


def replay_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Whether each failed operation has succeeded since, is to be repeated or needs a person."""
    t = Tables(spark, root)
    return repair.replay_failures(t.dead_letters, t.responses).operations


def restore_auto_replied(spark: SparkSession, root: str) -> DataFrame:
    """Leads to put back into their sequence, as only automatic replies came from them."""
    t = Tables(spark, root)
    return repair.restore_auto_replied(t.state, t.events, t.dnc, t.blocked, t.history).leads


# ---------------------------------------------------------------- streams


# ---------------------------------------------------------------- requests and run reports

def enrolment_requests(spark: SparkSession, root: str, now: datetime = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t = Tables(spark, root)
    return plan_top_up(t.leads, t.dnc, t.state, t.history, t.blocked, t.pages, t.campaigns, now, policy).requests


def verification_requests(spark: SparkSession, root: str, now: datetime = AS_OF,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t = Tables(spark, root)
    return apply_top_up(t.responses, t.state, now, policy).verification_requests


def drain_outcomes(spark: SparkSession, root: str, now: datetime = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t = Tables(spark, root)
    return plan_drain(t.state, t.campaigns, t.pages, now, policy).outcomes
