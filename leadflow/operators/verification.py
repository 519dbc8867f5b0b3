"""Address verification: verdicts, retry and deletion queues, spend and share reports.

Queues are top-k selections (``orderBy().limit()``, a per-partition top-k
merged on one task that only ever holds k rows per partition). Reports are
partial-then-final aggregates; percentage shares use a window over the
already-aggregated rows, never over the raw table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadflow.config import DEFAULT_POLICY
from leadflow.functions.columns import (ago, boundaries_crossed, clean_email, is_uuid_v4, pct, strip_blanks,
                                        ts_lit)
from leadflow.operators.dedup import keep_first, top_k

SENDABLE = ["valid", "accept_all"]
NOT_SENDABLE = ["invalid", "risky"]


def normalise_verdicts(verdicts: DataFrame, state: DataFrame, delete_risky: bool = False,
                       no_result_at: int = DEFAULT_POLICY.no_result_at_attempts,
                       default_credits: float = DEFAULT_POLICY.default_credits) -> DataFrame:
    """Stored verdict, credits and deletion flag of every verifier answer.

    ``verified`` becomes ``valid``; a blank answer is ``no_result`` once the
    lead has been tried ``no_result_at`` times, else still ``pending``.
    """
    attempts = state.groupBy("email", "lead_id").agg(
        F.max(F.coalesce(F.col("verification_attempts"), F.lit(0))).alias("_attempts"))
    joined = verdicts.join(attempts, ["email", "lead_id"], "left")
    s = strip_blanks("verification_status")
    n = F.coalesce(F.col("_attempts"), F.lit(0))
    verdict = (F.when(s == "verified", F.lit("valid"))
                .when(s.isNull() | (s == ""), F.when(n >= no_result_at, F.lit("no_result")).otherwise(F.lit("pending")))
                .otherwise(s))
    out = joined.withColumn("verdict", verdict).withColumn(
        "credits", F.coalesce(F.col("credits_used"), F.lit(default_credits)))
    delete = F.col("verdict") == "invalid"
    if delete_risky:
        delete = delete | (F.col("verdict") == "risky")
    return out.withColumn("delete", delete).drop("_attempts")


def stale_verifications(state: DataFrame, now: datetime, k: int = DEFAULT_POLICY.stale_verification_queue_size,
                        minutes: int = DEFAULT_POLICY.verify_retry_minutes,
                        max_attempts: int = DEFAULT_POLICY.verify_max_attempts) -> DataFrame:
    """Checks blank or pending for ``minutes`` or more and under the retry limit, oldest first."""
    due = state.filter(F.col("verification_status").isin("", "pending")
                       & (F.col("verification_triggered_at") <= ago(now, minutes=minutes))
                       & (F.coalesce(F.col("verification_attempts"), F.lit(0)) < max_attempts))
    return top_k(due, [F.col("verification_triggered_at").asc(), F.col("email").asc(), F.col("lead_id").asc()], k)


def deletion_queue(state: DataFrame, k: int = DEFAULT_POLICY.deletion_queue_size,
                   max_attempts: int = DEFAULT_POLICY.deletion_max_attempts) -> DataFrame:
    """Queued deletions under the attempt limit, oldest attempt first; ids that are not UUIDv4 fail with 400."""
    queued = state.filter((F.col("deletion_status") == "queued") & (F.col("deletion_attempts") < max_attempts))
    order = [F.coalesce(F.col("last_deletion_attempt"), F.col("updated_at")).asc_nulls_first(),
             F.col("email").asc_nulls_first(), F.col("lead_id").asc_nulls_first()]
    ranked = top_k(queued, order, k)
    return (ranked.withColumn("valid_id", is_uuid_v4("lead_id"))
                  .withColumn("precheck_code", F.when(~F.col("valid_id"), F.lit(400)).cast("int")))


def unverified_leads(state: DataFrame, now: datetime) -> DataFrame:
    """Leads waiting for verification in three modes: ``overdue``, ``poll`` and ``fresh``."""
    v = F.col("verification_status")
    has_id = F.col("lead_id").isNotNull()
    tie = [F.col("email").asc_nulls_first(), F.col("lead_id").asc_nulls_first()]
    overdue = state.filter((v.isNull() | v.isin("pending", "unknown")) & (F.col("status") != "deleted") & has_id
                           & (F.col("verification_triggered_at").isNull()
                              | (F.col("verification_triggered_at") <= ago(now, hours=24))))
    poll = state.filter((v.isNull() | (v == "pending")) & has_id & (F.col("added_at") > ago(now, days=7)))
    fresh = state.filter((v.isNull() | v.isin("pending", "error")) & (F.col("status") == "active")
                         & (F.col("added_at") >= ago(now, hours=2)))
    parts = [
        ("overdue", overdue, [F.col("added_at").asc_nulls_last()] + tie, 100),
        ("poll", poll, [F.col("added_at").desc_nulls_last()] + tie, 500),
        ("fresh", fresh, [F.col("added_at").desc_nulls_last()] + tie, 200),
    ]
    out = None
    for mode, df, order, k in parts:
        ranked = top_k(df, order, k).select(F.lit(mode).alias("mode"), "rank", "email", "lead_id", "added_at")
        out = ranked if out is None else out.unionByName(ranked)
    return out


def verification_tracking(state: DataFrame, now: datetime, days: int = 30,
                          credit_cost: float = DEFAULT_POLICY.credit_cost) -> DataFrame:
    """Rows added in the last ``days`` with verification timing, cost and sendability category."""
    v = F.col("verification_status")
    category = (F.when(v.isin(*SENDABLE), F.lit("sendable")).when(v.isin(*NOT_SENDABLE), F.lit("not_sendable"))
                 .when(v == "pending", F.lit("pending")).when(v.isNull(), F.lit("not_verified"))
                 .otherwise(F.lit("unknown")))
    return state.filter(F.col("added_at") > ago(now, days=days)).select(
        "email", "lead_id", "verification_status",
        boundaries_crossed("added_at", "verified_at", "minute").alias("minutes_to_verify"),
        boundaries_crossed(F.col("added_at"), ts_lit(now), "hour").alias("hours_since"),
        (F.col("verification_credits_used") * F.lit(credit_cost)).alias("cost"),
        category.alias("category"))


def verification_stats(state: DataFrame, now: datetime, hours: int = 24) -> DataFrame:
    """Per verdict and in total: rows, credits, first and last verification time (one ``rollup``)."""
    recent = state.filter((F.col("verified_at") > ago(now, hours=hours)) & F.col("verification_status").isNotNull())
    agg = recent.rollup("verification_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("verification_credits_used"), F.lit(0.0)).alias("credits"),
        F.min("verified_at").alias("first_at"), F.max("verified_at").alias("last_at"),
        F.grouping("verification_status").alias("_g"))
    return agg.select(F.col("verification_status").alias("verdict"), (F.col("_g") == 1).alias("is_total"),
                      "rows", "credits", "first_at", "last_at")


def daily_credits(state: DataFrame, credit_cost: float = DEFAULT_POLICY.credit_cost) -> DataFrame:
    """Verification spend per UTC day: rows, distinct addresses, total, mean and per-address credits, cost."""
    verified = state.filter(F.col("verified_at").isNotNull())
    agg = verified.groupBy(F.to_date("verified_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("email").cast("bigint").alias("addresses"),
        F.coalesce(F.sum("verification_credits_used"), F.lit(0.0)).alias("credits"),
        F.avg("verification_credits_used").alias("_mean"))
    return agg.select(
        "day", "rows", "addresses", "credits",
        F.round("_mean", 4).alias("mean_credits"),
        F.round(F.try_divide(F.col("credits"), F.col("addresses").cast("double")), 4).alias("per_address"),
        F.round(F.col("credits") * F.lit(credit_cost), 2).alias("cost"))


def verdict_shares(state: DataFrame, now: datetime, hours: int = 24, time_col: str = "verified_at") -> DataFrame:
    """Count and percentage of each verdict among rows whose ``time_col`` falls in the window."""
    recent = state.filter(F.col(time_col) > ago(now, hours=hours))
    agg = recent.groupBy("verification_status").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return agg.select("verification_status", "count", pct(F.col("count"), total, 2).alias("pct"))


def daily_verdict_shares(state: DataFrame) -> DataFrame:
    """Count and percentage of each verdict within each UTC verification day."""
    verified = state.filter(F.col("verified_at").isNotNull())
    agg = verified.groupBy(F.to_date("verified_at").alias("day"), "verification_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"))
    total = F.sum("count").over(Window.partitionBy("day"))
    return agg.select("day", "verification_status", "count", pct(F.col("count"), total, 2).alias("pct"))


def pending_backlog(state: DataFrame, now: datetime) -> DataFrame:
    """Size, oldest and newest addition, and age in hour boundaries of the verification backlog."""
    v = F.col("verification_status")
    backlog = state.filter((v == "pending") | (v.isNull() & (F.col("added_at") > ago(now, hours=24))))
    agg = backlog.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.min("added_at").alias("oldest"),
                      F.max("added_at").alias("newest"))
    return agg.withColumn("age_hours", boundaries_crossed(F.col("oldest"), ts_lit(now), "hour"))


def bounce_rates(state: DataFrame, bounced_status: str = "bounced_hard") -> DataFrame:
    """Bounce percentage per campaign, verified against unverified addresses."""
    verified = F.coalesce(F.col("verification_status").isin("valid", "accept_all", "verified"), F.lit(False))
    agg = state.groupBy("campaign_id", verified.alias("verified")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.coalesce(F.col("status") == bounced_status, F.lit(False))).cast("bigint").alias("bounced"))
    return agg.withColumn("bounce_pct", pct(F.col("bounced"), F.col("rows"), 2))


def verification_by_status(state: DataFrame, failed_only: bool = False) -> DataFrame:
    """Row counts by verdict and lifecycle status."""
    v = F.col("verification_status")
    rows = state.filter(v.isNotNull())
    if failed_only:
        rows = rows.filter(~v.isin("", "valid", "accept_all"))
    return rows.groupBy("verification_status", "status").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def recent_failed_verifications(state: DataFrame, now: datetime, k: int = 10) -> DataFrame:
    """Newest verdicts that block sending in the last hour, and ``invalid`` ones in the last two."""
    v = F.col("verification_status")
    order = [F.col("verified_at").desc_nulls_last(), F.col("email").asc_nulls_first(), F.col("lead_id").asc_nulls_first()]
    last_hour = state.filter((F.col("verified_at") > ago(now, hours=1)) & v.isNotNull() & ~v.isin(*SENDABLE))
    invalid_2h = state.filter((v == "invalid") & (F.col("verified_at") > ago(now, hours=2)))
    cols = ["rank", "email", "lead_id", "verification_status", "verified_at"]
    a = top_k(last_hour, order, k).select(F.lit("last_hour").alias("list"), *cols)
    b = top_k(invalid_2h, order, k).select(F.lit("invalid_2h").alias("list"), *cols)
    return a.unionByName(b)


def compare_verification_runs(state: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Keys whose stored verdict differs from the verifier's latest answer (exact, NULL-safe)."""
    s = state.withColumn("_key", clean_email("email"))
    stored = keep_first(s, ["_key", "lead_id"], [F.col("verified_at").desc_nulls_last(),
                                                  F.col("updated_at").desc_nulls_last()])
    stored = stored.select(F.col("_key").alias("email"), F.col("lead_id").alias("_s_lead"),
                           F.col("verification_status").alias("stored"))
    v = verdicts.withColumn("_key", clean_email("email"))
    latest = keep_first(v, ["_key", "lead_id"], [F.col("ts").desc_nulls_last(), F.col("credits_used").desc_nulls_last()])
    latest = latest.select(F.col("_key").alias("_l_email"), F.col("lead_id").alias("_l_lead"),
                           F.col("verification_status").alias("latest"))
    joined = stored.join(latest, (stored["email"] == latest["_l_email"]) & stored["_s_lead"].eqNullSafe(latest["_l_lead"]))
    return (joined.filter(~F.col("stored").eqNullSafe(F.col("latest")))
                  .select("email", F.col("_s_lead").alias("lead_id"), "stored", "latest"))
