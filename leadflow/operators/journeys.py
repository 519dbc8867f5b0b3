"""What became of enrolled leads, from the tracked state and the event log.

Event rows can be delivered more than once, so every report first keeps one
row per event id. Questions of the form "did it happen after the lead's own
start" are answered with one aggregate per lead instead of a join: the
newest event of each kind is at or after the start exactly when any event is.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.columns import clean_email, date_lit, non_empty, strip_blanks, ts_lit
from leadflow.operators.dedup import keep_first
from leadflow.operators.scan import prefix_scan

# Counted outcomes of an enrolment and the event type that shows each.
OUTCOMES = {"mailed": "email_sent", "opened": "email_opened", "clicked": "link_clicked", "replied": "reply_received",
            "bounced": "email_bounced", "unsubscribed": "lead_unsubscribed"}
REPEAT_ORDER = ("event_type", "email", "campaign_id", "new_status")


def unique_events(events: DataFrame, ties: tuple[str, ...] = REPEAT_ORDER) -> DataFrame:
    """Each event id once, as first received; copies that arrived together are told apart by ``ts`` and ``ties``."""
    return keep_first(events, ["event_id"], [F.col(c).asc_nulls_last() for c in ("received_at", "ts", *ties)])


def opt_out_event():
    """Events by which an address says that it wants no more mail."""
    status = F.lower(strip_blanks("new_status"))
    return (F.col("event_type") == "lead_unsubscribed") | F.coalesce(status == "unsubscribed", F.lit(False))


def enrolment_cohorts(state: DataFrame, events: DataFrame) -> DataFrame:
    """Enrolments per week (its Monday) and campaign, and how many of them were mailed, opened, clicked and so on.

    An enrolment is an address in a campaign, from its earliest ``added_at``. Only later events of the same
    campaign count.
    """
    starts = state.filter(F.col("campaign_id").isNotNull() & F.col("added_at").isNotNull()).select(
        clean_email("email").alias("email"), "campaign_id", "added_at", F.lit(None).cast("string").alias("event_type"),
        F.lit(None).cast("timestamp").alias("ts"))
    seen = unique_events(events).filter(F.col("event_type").isin(*OUTCOMES.values()) & F.col("campaign_id").isNotNull())
    seen = seen.select(clean_email("email").alias("email"), "campaign_id", F.lit(None).cast("timestamp").alias("added_at"), "event_type", "ts")
    leads = starts.unionByName(seen).groupBy("email", "campaign_id").agg(
        F.min("added_at").alias("start"),
        *[F.max(F.when(F.col("event_type") == kind, F.col("ts"))).alias(name) for name, kind in OUTCOMES.items()])
    leads = leads.filter(F.col("start").isNotNull())
    weeks = leads.groupBy(F.to_date(F.date_trunc("week", "start")).alias("week"), "campaign_id").agg(
        F.count(F.lit(1)).alias("enrolled"), *[F.count_if(F.col(name) >= F.col("start")).alias(name) for name in OUTCOMES])
    return weeks.withColumn("reply_rate", F.try_divide(F.col("replied").cast("double"), F.col("mailed").cast("double")))


def sends_after_optout(events: DataFrame, dnc: DataFrame) -> DataFrame:
    """Addresses that were mailed after they had unsubscribed or were suppressed."""
    once = unique_events(events).withColumn("email", clean_email("email")).filter(non_empty("email"))
    told = once.filter(opt_out_event()).select("email", F.col("ts").alias("at"), F.lit("event").alias("source"))
    listed = dnc.filter(F.coalesce(F.col("is_active"), F.lit(True)) & F.col("added_date").isNotNull()).select(
        clean_email("email").alias("email"), F.col("added_date").alias("at"), F.lit("suppression").alias("source"))
    # At equal times the smaller struct is the event.
    first = told.unionByName(listed.filter(non_empty("email"))).groupBy("email").agg(F.min(F.struct("at", "source")).alias("out"))
    sends = once.filter(F.col("event_type") == "email_sent").select("email", "campaign_id", "ts")
    late = sends.join(first, "email").filter(F.col("ts") > F.col("out.at"))
    return late.groupBy("email").agg(
        F.min("out.at").alias("opted_out_at"), F.min("out.source").alias("source"), F.count(F.lit(1)).alias("sends"),
        F.count_distinct("campaign_id").alias("campaigns"), F.min("ts").alias("first_sent_at"), F.max("ts").alias("last_sent_at"))


def inventory_history(state: DataFrame, now: datetime) -> DataFrame:
    """Leads in sequence per campaign on every day from its first enrolment to ``now``.

    A lead that is no longer active or pending left when its rows were last updated.
    """
    leads = state.groupBy(clean_email("email").alias("email"), "campaign_id").agg(
        F.min("added_at").alias("entry"), F.max("updated_at").alias("last"),
        F.bool_or(F.coalesce(F.col("status").isin("active", "pending"), F.lit(False))).alias("stays"))
    leads = leads.filter(F.col("entry").isNotNull())
    left = F.when(~F.col("stays"), F.greatest("entry", "last"))
    moves = leads.select("campaign_id", F.explode(F.array(
        F.struct(F.col("entry").alias("at"), F.lit(1).alias("entered"), F.lit(0).alias("exited")),
        F.struct(left.alias("at"), F.lit(0).alias("entered"), F.lit(1).alias("exited")))).alias("move"))
    days = moves.filter(F.col("move.at") <= ts_lit(now)).groupBy("campaign_id", F.to_date("move.at").alias("from")).agg(
        F.sum("move.entered").alias("entered"), F.sum("move.exited").alias("exited"))
    # One row per campaign and day with a change; each is repeated up to the day before the next one.
    by_day = Window.partitionBy("campaign_id").orderBy("from")
    days = days.withColumn("in_sequence", F.sum(F.col("entered") - F.col("exited")).over(by_day)).withColumn(
        "to", F.coalesce(F.date_sub(F.lead("from").over(by_day), 1), date_lit(now)))
    filled = days.withColumn("day", F.explode(F.sequence("from", "to")))
    changed = F.col("day") == F.col("from")
    return filled.select("campaign_id", "day", *[F.when(changed, F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c) for c in ("entered", "exited")],
                         "in_sequence")


def _day(ts: str):
    return F.floor(F.unix_seconds(ts) / F.lit(86_400))


def verdict_outcomes(events: DataFrame, answers: DataFrame) -> DataFrame:
    """Sends, bounces and replies by the verifier's verdict that was known when each mail was sent.

    Both "the newest answer before this send" and "the newest send before this bounce" are running maxima along time.
    They are taken in chunks of one day, so an address that holds much of the log is still spread over many tasks.
    """
    once = unique_events(events).filter(F.col("event_type").isin("email_sent", "email_bounced", "reply_received") & F.col("email").isNotNull())
    once = once.select("event_id", "event_type", "ts", "campaign_id", clean_email("email").alias("email"))
    raw = F.lower(strip_blanks("verification_status"))
    known = answers.filter(F.col("email").isNotNull()).select(
        clean_email("email").alias("email"), "ts", "credits_used", F.when(raw == "verified", F.lit("valid")).otherwise(raw).alias("verdict"))
    known = known.filter(~F.col("verdict").isin("", "pending"))
    known = keep_first(known, ["email", "ts"], [F.col("credits_used").desc_nulls_last(), F.col("verdict").asc()])

    # Answers sort before sends of the same time.
    none = F.lit(None)
    sends = once.filter(F.col("event_type") == "email_sent").select(
        "email", "ts", F.lit(1).alias("step"), "event_id", "campaign_id", none.cast("string").alias("verdict"))
    facts = known.select("email", "ts", F.lit(0).alias("step"), none.cast("bigint").alias("event_id"), none.cast("string").alias("campaign_id"), "verdict")
    order = [F.col("ts").asc(), F.col("step").asc(), F.col("event_id").asc()]
    newest = F.when(F.col("step") == 0, F.struct("ts", "verdict"))
    sends = prefix_scan(sends.unionByName(facts), ["email"], order, _day("ts"), maxes={"newest": newest}, keys_not_null=True)
    sends = sends.filter(F.col("step") == 1).select(
        "email", "ts", "step", "event_id", "campaign_id", F.coalesce("newest.verdict", F.lit("unverified")).alias("verdict"),
        F.lit("email_sent").alias("event_type"))

    # A bounce or reply takes the send before it, with that send's verdict.
    results = once.filter(F.col("event_type") != "email_sent").select(
        "email", "ts", F.lit(2).alias("step"), "event_id", "campaign_id", none.cast("string").alias("verdict"), "event_type")
    both = sends.unionByName(results).withColumn("campaign", F.coalesce("campaign_id", F.lit(""))).withColumn("assigned", F.col("campaign_id").isNotNull())
    source = F.when(F.col("step") == 1, F.struct("ts", "event_id", "verdict"))
    traced = prefix_scan(both, ["email", "campaign", "assigned"], order, _day("ts"), maxes={"send": source}, keys_not_null=True)
    # A send of the same time with a larger id is the newest one at that time, yet each send stands for itself.
    own = F.col("step") == 1
    traced = traced.select(F.when(own, F.col("event_id")).otherwise(F.col("send.event_id")).alias("send_id"),
                           F.when(own, F.col("verdict")).otherwise(F.col("send.verdict")).alias("verdict"), "event_type")
    per_send = traced.filter(F.col("send_id").isNotNull()).groupBy("send_id", "verdict").agg(
        F.bool_or(F.col("event_type") == "email_bounced").alias("bounced"), F.bool_or(F.col("event_type") == "reply_received").alias("replied"))
    out = per_send.groupBy("verdict").agg(F.count(F.lit(1)).alias("sends"), F.count_if("bounced").alias("bounced"), F.count_if("replied").alias("replied"))
    return out.withColumn("bounce_rate", F.col("bounced") / F.col("sends"))
