"""Classify enrolled leads as finished or not, and pick which to check.

The classifier is one ``CASE`` chain over a lead's exported record, so it
is a projection: it runs inside the scan's code-generated stage with no
shuffle and no Python. Rule orders are data, which gives the live order,
the two historical variants and an unsubscribe-first order from one table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadflow.config import DEFAULT_POLICY
from leadflow.functions.columns import (MICROS_PER_DAY, MICROS_PER_HOUR, ago, floor_units, minutes_between,
                                        non_empty, parse_zoned, ts_lit)
from leadflow.operators.dedup import keep_first

# Record fields the classifiers read from the export.
DRAIN_FIELDS = ["id", "email", "campaign_id", "status", "email_reply_count", "esp_code", "status_text",
                "timestamp_created", "timestamp_last_reply", "payload"]
# Record fields the engagement report reads.
ENGAGEMENT_FIELDS = ["status", "email_reply_count", "email_open_count", "esp_code", "timestamp_created"]
HARD_BOUNCE_CODES = [550, 551, 553]
SOFT_BOUNCE_CODES = [421, 450, 451]

# Rule number -> (should_drain, reason or keep label, auto_reply).
RULE_RESULTS: dict[int, tuple[bool, str, bool]] = {
    1: (False, "auto_reply", True),
    2: (True, "replied", False),
    3: (True, "completed", False),
    4: (False, "auto_reply", True),
    5: (True, "stale_active", False),
    6: (True, "bounced_hard", False),
    7: (False, "bounce_grace", False),
    8: (False, "soft_bounce", False),
    9: (True, "unsubscribed", False),
    10: (False, "in_sequence", False),
}

# Rule orders. "4s" is rule 4 restricted to status 1.
RULE_ORDERS: dict[str, list] = {
    "live": [1, 2, 3, 4, 5, 6, 7, 8, 9, 10],
    "basic": [2, 3, 6, 7, 8, 9, 5, 10],
    "pause_aware": [1, 2, 3, 6, 7, 8, 9, 5, "4s", 10],
    # Tests the opt-out first, so an unsubscribe is never recorded as a completion.
    "unsubscribe_first": [9, 1, 2, 3, 4, 5, 6, 7, 8, 10],
}


def with_features(items: DataFrame, now: datetime, stale_days: int = DEFAULT_POLICY.stale_days) -> DataFrame:
    """Adds ``_age`` (floored days since a zoned creation time, else 0), ``_replies``, ``_esp``, ``_paused``, ``_unsub``."""
    created = parse_zoned("timestamp_created")
    return items.select(
        "*",
        F.coalesce(floor_units(created, ts_lit(now), MICROS_PER_DAY), F.lit(0)).alias("_age"),
        F.coalesce(F.col("email_reply_count"), F.lit(0)).alias("_replies"),
        F.coalesce(F.col("esp_code"), F.lit(0)).alias("_esp"),
        non_empty(F.col("payload").getField("pause_until")).alias("_paused"),
        F.coalesce(F.lower("status_text").contains("unsubscribed"), F.lit(False)).alias("_unsub"),
    )


def _conditions(stale_days: int, grace_days: int) -> dict:
    status = F.col("status")
    replies = F.col("_replies")
    age = F.col("_age")
    esp = F.col("_esp")
    paused = F.col("_paused")
    conds = {
        1: (status == 3) & (replies > 0) & paused,
        2: (status == 3) & (replies > 0),
        3: status == 3,
        4: status.isin(1, 2) & (replies > 0) & paused,
        5: (status == 1) & (age >= stale_days),
        6: esp.isin(*HARD_BOUNCE_CODES) & (age >= grace_days),
        7: esp.isin(*HARD_BOUNCE_CODES),
        8: esp.isin(*SOFT_BOUNCE_CODES),
        9: F.col("_unsub"),
        10: F.lit(True),
        "4s": (status == 1) & (replies > 0) & paused,
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in conds.items()}


def rule_column(order: str = "live", stale_days: int = DEFAULT_POLICY.stale_days,
                grace_days: int = DEFAULT_POLICY.bounce_grace_days) -> Column:
    """Number of the first matching rule in ``order`` (needs the columns of ``with_features``)."""
    conds = _conditions(stale_days, grace_days)
    expr = None
    for r in RULE_ORDERS[order]:
        number = 4 if r == "4s" else r
        expr = F.when(conds[r], F.lit(number)) if expr is None else expr.when(conds[r], F.lit(number))
    return expr.otherwise(F.lit(10))


def result_columns(rule: Column) -> tuple[Column, Column, Column]:
    """``should_drain``, ``reason`` and ``auto_reply`` of a rule number.

    Each is one array lookup by rule number, so the rule expression is read
    once per output rather than once per rule.
    """
    numbers = sorted(RULE_RESULTS)
    assert numbers == list(range(1, len(numbers) + 1))
    drain = F.element_at(F.array(*[F.lit(RULE_RESULTS[n][0]) for n in numbers]), rule)
    reason = F.element_at(F.array(*[F.lit(RULE_RESULTS[n][1]) for n in numbers]), rule)
    auto = F.element_at(F.array(*[F.lit(RULE_RESULTS[n][2]) for n in numbers]), rule)
    return drain, reason, auto


def classify_drain(items: DataFrame, now: datetime, order: str = "live",
                   stale_days: int = DEFAULT_POLICY.stale_days,
                   grace_days: int = DEFAULT_POLICY.bounce_grace_days) -> DataFrame:
    """Adds ``rule``, ``should_drain``, ``reason`` and ``auto_reply`` to each exported record."""
    feats = with_features(items, now, stale_days)
    ruled = feats.withColumn("rule", rule_column(order, stale_days, grace_days).cast("int"))
    drain, reason, auto = result_columns(F.col("rule"))
    return ruled.withColumn("should_drain", drain).withColumn("reason", reason).withColumn("auto_reply", auto)


def classify_drain_variants(items: DataFrame, now: datetime, variants=("basic", "pause_aware")) -> DataFrame:
    """One row per record and variant: every variant's rule in one projection, then stacked."""
    feats = with_features(items, now)
    ruled = feats.select("id", *[rule_column(v).cast("int").alias(f"_rule_{v}") for v in variants])
    structs = []
    for v in variants:
        rule = F.col(f"_rule_{v}")
        drain, reason, _ = result_columns(rule)
        structs.append(F.struct(F.lit(v).alias("variant"), drain.alias("should_drain"), reason.alias("reason"),
                                rule.alias("rule")))
    return ruled.select("id", F.inline(F.array(*structs)))


def score_columns(now: datetime, stale_days: int = DEFAULT_POLICY.stale_days,
                  grace_days: int = DEFAULT_POLICY.bounce_grace_days) -> tuple[Column, Column, Column]:
    """``score``, ``should_drain`` and ``reason`` of the auto-reply scoring rules (needs ``with_features``)."""
    status = F.col("status")
    replies = F.col("_replies")
    age = F.col("_age")
    esp = F.col("_esp")
    minutes = minutes_between(parse_zoned("timestamp_created"), parse_zoned("timestamp_last_reply"))
    scored = F.coalesce((status == 3) & (replies > 0), F.lit(False))
    timing = F.when(minutes < 5, F.lit(2)).when(minutes < 60, F.lit(1)).otherwise(F.lit(0))
    score = timing + F.when(replies > 2, 1).otherwise(0) + F.when(age == 0, 1).otherwise(0)
    score = F.when(scored, score).cast("int")
    hard = F.coalesce(esp.isin(*HARD_BOUNCE_CODES) & (age >= grace_days), F.lit(False))
    soft = F.coalesce(esp.isin(*SOFT_BOUNCE_CODES), F.lit(False))
    stale = F.coalesce((status == 1) & (age >= stale_days), F.lit(False))
    is3 = F.coalesce(status == 3, F.lit(False))
    reason = (F.when(scored & (score >= 3), F.lit("auto_reply"))
               .when(scored & (score >= 1), F.lit("replied_suspicious"))
               .when(scored, F.lit("replied"))
               .when(is3, F.lit("completed"))
               .when(hard, F.lit("bounced_hard"))
               .when(soft, F.lit("soft_bounce"))
               .when(stale, F.lit("stale_active"))
               .otherwise(F.lit("in_sequence")))
    drain = reason.isin("replied_suspicious", "replied", "completed", "bounced_hard", "stale_active")
    return score, drain, reason


def score_auto_replies(items: DataFrame, now: datetime) -> DataFrame:
    """Adds ``score``, ``should_drain`` and ``reason`` by the reply-timing rules."""
    feats = with_features(items, now)
    score, drain, reason = score_columns(now)
    return feats.withColumn("score", score).withColumn("should_drain", drain).withColumn("reason", reason)


def compare_classifiers(items: DataFrame, now: datetime) -> DataFrame:
    """Records on which the live rules and the scoring rules disagree (NULL-safe).

    Both decisions are functions of the same record, so they are computed
    side by side in one projection instead of joining two classifications.
    """
    feats = with_features(items, now)
    _, s_drain, s_reason = score_columns(now)
    ruled = feats.select("id", rule_column("live").cast("int").alias("_rule"), s_drain.alias("scored_drain"),
                         s_reason.alias("scored_reason"))
    drain, reason, _ = result_columns(F.col("_rule"))
    both = ruled.select("id", drain.alias("live_drain"), reason.alias("live_reason"), "scored_drain", "scored_reason")
    same = F.col("live_drain").eqNullSafe(F.col("scored_drain")) & F.col("live_reason").eqNullSafe(F.col("scored_reason"))
    return both.filter(~same)


def drain_summary(classified: DataFrame) -> DataFrame:
    """Leads per campaign and outcome, with shares and drained versus checked per campaign."""
    outcome = (F.when(F.col("should_drain"), F.col("reason"))
                .when(F.col("auto_reply"), F.lit("auto_reply_detected"))
                .when(F.col("status") == 1, F.lit("kept_active"))
                .when(F.col("status") == 2, F.lit("kept_paused"))
                .otherwise(F.lit("kept_other")))
    grouped = classified.groupBy("campaign_id", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(F.col("should_drain")).alias("_drained"))
    # The window runs over the aggregated rows (campaigns x outcomes), not over leads.
    w = Window.partitionBy("campaign_id")
    return grouped.select(
        "campaign_id", "outcome", F.col("leads").cast("bigint").alias("leads"),
        (F.col("leads") / F.sum("leads").over(w)).alias("share"),
        F.sum("_drained").over(w).cast("bigint").alias("drained_in_campaign"),
        F.sum("leads").over(w).cast("bigint").alias("checked_in_campaign"))


def due_for_check(latest: DataFrame, state: DataFrame, now: datetime,
                  recheck_hours: int = DEFAULT_POLICY.recheck_hours) -> DataFrame:
    """Exported ids that are untracked, never checked, or last checked ``recheck_hours`` or more ago."""
    checks = (state.filter(F.col("lead_id").isNotNull()).groupBy("lead_id")
                   .agg(F.max("last_drain_check").alias("last_check")))
    ids = latest.select("id")
    joined = ids.join(checks, ids["id"] == checks["lead_id"], "left")
    tracked = F.col("lead_id").isNotNull()
    due = ~tracked | F.col("last_check").isNull() | (F.col("last_check") <= ago(now, hours=recheck_hours))
    return joined.filter(due).select("id", tracked.alias("tracked"), "last_check")


def active_campaign_ids(campaigns: DataFrame) -> DataFrame:
    """Ids of live campaigns (column ``_active_cid``); one row per campaign, so always small."""
    return (campaigns.filter(F.coalesce(F.col("is_active"), F.lit(False)))
                     .select(F.col("campaign_id").alias("_active_cid")).distinct())


def queue_flags(state: DataFrame, campaigns: DataFrame, now: datetime,
                recheck_hours: int = DEFAULT_POLICY.recheck_hours) -> DataFrame:
    """State rows with ``status_ok``, ``campaign_ok`` and ``due`` (NULL comparisons are false)."""
    active = active_campaign_ids(campaigns)
    j = state.join(active, state["campaign_id"] == active["_active_cid"], "left")
    check = F.col("last_drain_check")
    return (j.withColumn("status_ok", F.coalesce(F.col("status").isin("active", "pending"), F.lit(False)))
             .withColumn("campaign_ok", F.col("_active_cid").isNotNull())
             .withColumn("due", F.coalesce(check.isNull() | (check <= ago(now, hours=recheck_hours)), F.lit(False)))
             .drop("_active_cid"))


def explain_drain_queue(state: DataFrame, campaigns: DataFrame, now: datetime,
                        recheck_hours: int = DEFAULT_POLICY.recheck_hours) -> DataFrame:
    """For every state row, which queue conditions hold and hours since its check and update."""
    flagged = queue_flags(state, campaigns, now, recheck_hours)
    now_ts = ts_lit(now)
    return flagged.select(
        "email", "campaign_id", "lead_id", "status_ok", "campaign_ok", "due",
        floor_units("last_drain_check", now_ts, MICROS_PER_HOUR).alias("hours_since_check"),
        floor_units("updated_at", now_ts, MICROS_PER_HOUR).alias("hours_since_update"),
        F.when(F.col("last_drain_check").isNull(), F.lit("NEVER_CHECKED"))
         .when(F.col("due"), F.lit("NEEDS_CHECK"))
         .otherwise(F.lit("RECENT_CHECK")).alias("check_class"))


def due_rows(state: DataFrame, campaigns: DataFrame, now: datetime,
             recheck_hours: int = DEFAULT_POLICY.recheck_hours) -> DataFrame:
    flagged = queue_flags(state, campaigns, now, recheck_hours)
    return flagged.filter(F.col("status_ok") & F.col("campaign_ok") & F.col("due"))


def queue_order() -> list[Column]:
    """Oldest check first (never checked counts as the epoch), then address, id and campaign."""
    epoch = F.timestamp_micros(F.lit(0))
    return [F.coalesce(F.col("last_drain_check"), epoch).asc(), F.col("email").asc_nulls_first(),
            F.col("lead_id").asc_nulls_first(), F.col("campaign_id").asc_nulls_last()]


def queue_positions(state: DataFrame, campaigns: DataFrame, now: datetime, batch: int = 1000,
                    batches: int = 5, recheck_hours: int = DEFAULT_POLICY.recheck_hours) -> DataFrame:
    """Rows and rank range of queue batches 1 to ``batches`` and of the rest (``'6+'``).

    Ranks run 1..N over a total order of the due rows, so batch ``b`` holds
    ranks ``(b-1)*batch+1 .. min(b*batch, N)``. The ranges follow from the
    due-row count alone, which a partial-then-final aggregate computes;
    ranking every row would need a global sort for the same answer.
    """
    n = due_rows(state, campaigns, now, recheck_hours).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    groups = []
    for b in range(1, batches + 1):
        first = (b - 1) * batch + 1
        groups.append(F.struct(F.lit(str(b)).alias("batch"), F.lit(first).cast("bigint").alias("first_rank"),
                               F.least(F.lit(b * batch).cast("bigint"), F.col("n")).alias("last_rank")))
    rest_first = batches * batch + 1
    groups.append(F.struct(F.lit(f"{batches + 1}+").alias("batch"), F.lit(rest_first).cast("bigint").alias("first_rank"),
                           F.col("n").alias("last_rank")))
    out = n.select(F.inline(F.array(*groups)))
    out = out.withColumn("rows", (F.col("last_rank") - F.col("first_rank") + 1).cast("bigint"))
    return out.filter(F.col("rows") > 0).select("batch", "rows", "first_rank", "last_rank")


def reply_latency(latest: DataFrame) -> DataFrame:
    """Minutes from creation to last reply, banded at 5 minutes, an hour and a day."""
    created = parse_zoned("timestamp_created")
    reply = parse_zoned("timestamp_last_reply")
    out = latest.filter(created.isNotNull() & reply.isNotNull()).select("id", minutes_between(created, reply).alias("minutes"))
    m = F.col("minutes")
    band = (F.when(m < 5, F.lit("under_5m")).when(m < 60, F.lit("under_1h"))
             .when(m < 1440, F.lit("under_24h")).otherwise(F.lit("later")))
    return out.withColumn("band", band)


def engagement_by_status(latest: DataFrame, now: datetime, old_days: int = DEFAULT_POLICY.stale_days) -> DataFrame:
    """Per remote status: leads, replied or not, opened, hard-bounced and old (zoned creation only)."""
    created = parse_zoned("timestamp_created")
    age = floor_units(created, ts_lit(now), MICROS_PER_DAY)
    replied = F.coalesce(F.col("email_reply_count") > 0, F.lit(False))
    return latest.groupBy("status").agg(
        F.count(F.lit(1)).cast("bigint").alias("leads"),
        F.count_if(replied).cast("bigint").alias("replied"),
        F.count_if(~replied).cast("bigint").alias("not_replied"),
        F.count_if(F.coalesce(F.col("email_open_count") > 0, F.lit(False))).cast("bigint").alias("opened"),
        F.count_if(F.coalesce(F.col("esp_code").isin(*HARD_BOUNCE_CODES), F.lit(False))).cast("bigint").alias("hard_bounced"),
        F.count_if(F.coalesce(age >= old_days, F.lit(False))).cast("bigint").alias("old"))
