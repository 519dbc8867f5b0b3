"""The verification run: settle stale address checks, then remove and block invalid addresses.

``verification_poll`` takes the stale-check queue, reads the verifier's
latest answer for each queued lead, stores the verdict with its attempt
count and queues invalid addresses for removal. ``deletion_cycle`` takes
the removal queue, settles each removal attempt from the sequencer's
responses, blocks removed addresses and logs failures. Both queues are
top-k selections, so every join pairs a small queue with one reduced row
per key of the large side.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.config import DEFAULT_POLICY, Policy
from leadflow.functions.columns import clean_email, content_uuid, is_success, non_empty, strip_blanks, ts_lit
from leadflow.operators.dedup import keep_first
from leadflow.operators.mutations import (apply_verdicts, block_addresses, complete_deletions_by_campaign,
                                          mark_pending, mark_sent, queue_deletions, settle_deletions)
from leadflow.operators.verification import deletion_queue, stale_verifications


class PollResult(NamedTuple):
    polled: DataFrame
    requests: DataFrame
    next_state: DataFrame


class DeletionResult(NamedTuple):
    attempts: DataFrame
    requests: DataFrame
    next_state: DataFrame
    next_blocked: DataFrame
    dead_letters: DataFrame


def latest_answers(verdicts: DataFrame) -> DataFrame:
    """The newest verifier answer per (lower-trimmed address, lead id)."""
    keyed = verdicts.withColumn("_addr", clean_email("email"))
    order = [F.col("ts").desc(), F.col("credits_used").desc_nulls_last(), F.col("verification_status").asc_nulls_last()]
    return keep_first(keyed, ["_addr", "lead_id"], order)


def verification_poll(state: DataFrame, verdicts: DataFrame, now: datetime, policy: Policy = DEFAULT_POLICY,
                      delete_risky: bool = False) -> PollResult:
    """Stale checks with the verdict now stored, and the next state.

    ``verified`` is stored as ``valid``; a blank answer becomes
    ``no_result`` once the lead was tried ``no_result_at_attempts`` times,
    else stays ``pending``. Credits default to ``default_credits``. A lead
    without an answer gets a new check: ``requests`` has one row for each,
    and the state the attempt and its time, so the next run takes other leads.
    """
    stale = stale_verifications(state, now, policy.stale_verification_queue_size, policy.verify_retry_minutes,
                                policy.verify_max_attempts)
    # The stale queue holds at most stale_verification_queue_size leads: a broadcast of proven size.
    wanted = F.broadcast(stale.select(clean_email("email").alias("_w_addr"), F.col("lead_id").alias("_w_id"))
                              .filter(F.col("_w_id").isNotNull()).distinct())
    own = verdicts.join(wanted, (clean_email(verdicts["email"]) == wanted["_w_addr"])
                        & (verdicts["lead_id"] == wanted["_w_id"]), "left_semi")
    answers = latest_answers(own).select(
        F.col("_addr").alias("_a_addr"), F.col("lead_id").alias("_a_id"), F.col("ts").alias("answered_at"),
        F.col("verification_status").alias("_raw"), F.col("catch_all"), F.col("credits_used"))
    j = stale.join(answers, (clean_email(stale["email"]) == answers["_a_addr"])
                   & (stale["lead_id"] == answers["_a_id"]), "left")
    raw = F.lower(strip_blanks("_raw"))
    tried = F.coalesce(F.col("verification_attempts"), F.lit(0))
    verdict = (F.when(F.col("_a_addr").isNull(), F.lit(None).cast("string"))
                .when(raw == "verified", F.lit("valid"))
                .when(raw.isNull() | (raw == ""),
                      F.when(tried >= policy.no_result_at_attempts, F.lit("no_result")).otherwise(F.lit("pending")))
                .otherwise(raw))
    delete_set = ["invalid", "risky"] if delete_risky else ["invalid"]
    polled = j.select(
        "rank", "email", "lead_id", "answered_at", verdict.alias("verdict"), "catch_all",
        F.when(F.col("_a_addr").isNotNull(), F.coalesce(F.col("credits_used"), F.lit(policy.default_credits)))
         .alias("credits"),
        F.when(F.col("_a_addr").isNotNull(), tried + 1).otherwise(tried).cast("bigint").alias("attempts"),
        F.coalesce(verdict.isin(*delete_set), F.lit(False)).alias("queue_deletion"))
    answered = polled.filter(F.col("verdict").isNotNull()).dropDuplicates(["email", "lead_id"])
    stored = apply_verdicts(state, answered, now)
    queued = queue_deletions(stored, answered.filter(F.col("queue_deletion")), now)
    requests = polled.filter(F.col("verdict").isNull()).select("email", "lead_id").distinct()
    return PollResult(polled, requests, mark_pending(queued, requests, now))


def deletion_cycle(state: DataFrame, responses: DataFrame, blocked: DataFrame, now: datetime,
                   policy: Policy = DEFAULT_POLICY, block_reason: str = "invalid_email") -> DeletionResult:
    """Removal attempts of the queued leads, and the next state and block list.

    An id that is not a UUIDv4 fails at once with 400. Otherwise the latest
    ``delete`` response for the id settles the attempt: 2xx or 404 is done,
    anything else a failed attempt. For a queued lead with no response yet a
    removal is requested (``requests``); the time of the request puts it at the
    queue's end.
    """
    queued = deletion_queue(state, policy.deletion_queue_size, policy.deletion_max_attempts)
    answers = responses.filter((F.col("phase") == "delete") & non_empty("lead_id"))
    # The deletion queue holds at most deletion_queue_size leads: a broadcast of proven size.
    wanted = F.broadcast(queued.select(F.col("lead_id").alias("_wid")).filter(F.col("_wid").isNotNull()).distinct())
    answers = answers.join(wanted, answers["lead_id"] == wanted["_wid"], "left_semi")
    latest = keep_first(answers, ["lead_id"], [F.col("ts").desc(), F.col("response_id").desc()]).select(
        F.col("lead_id").alias("_rid"), F.col("status_code").alias("_code"), F.col("text").alias("_text"))
    j = queued.join(latest, queued["lead_id"] == latest["_rid"], "left")
    valid = F.col("valid_id")
    code = F.when(~valid, F.lit(400)).otherwise(F.col("_code"))
    outcome = (F.when(~valid, F.lit("failed")).when(F.col("_rid").isNull(), F.lit("not_sent"))
                .when(is_success("_code"), F.lit("done")).otherwise(F.lit("failed")))
    error = F.when(~valid, F.lit("lead id is not a UUIDv4")).otherwise(F.coalesce(F.col("_text"), F.lit("")))
    attempts = j.select("rank", "email", "lead_id", "campaign_id", "deletion_attempts",
                        code.cast("int").alias("status_code"), outcome.alias("outcome"), error.alias("error"))
    settled = attempts.filter(F.col("outcome") != "not_sent").withColumn("succeeded", F.col("outcome") == "done")
    next_state = settle_deletions(state, settled, now, policy.deletion_max_attempts)
    requests = attempts.filter(F.col("outcome") == "not_sent").select("email", "lead_id").distinct()
    next_state = mark_sent(next_state, requests, now)
    next_state = complete_deletions_by_campaign(next_state, settled.filter(F.col("succeeded")), now)
    removed = settled.filter(F.col("succeeded")).select("email")
    next_blocked = block_addresses(blocked, removed, block_reason, now)
    failed = settled.filter(~F.col("succeeded"))
    payload = F.to_json(F.struct("email", "lead_id"))
    dead = failed.select(
        content_uuid(F.lit("delete"), F.coalesce("lead_id", "email"), ts_lit(now)).alias("id"), ts_lit(now).alias("occurred_at"),
        F.lit("delete").alias("phase"), "email", F.lit(None).cast("string").alias("campaign_id"),
        payload.alias("payload"), F.col("status_code").cast("bigint").alias("http_status"),
        F.substring(F.col("error"), 1, 1000).alias("error_text"), F.lit(1).cast("bigint").alias("retry_count"))
    return DeletionResult(attempts, requests, next_state, next_blocked, dead)
