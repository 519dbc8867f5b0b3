"""The whole verification backlog: store every answer of the verifier, and send every request that is due.

``settle_verifications`` stores the newest answer of each lead on its rows.
An answer counts only where it is newer than what the row has, so applying the same answers again
changes nothing and runs may overlap. ``dispatch_verifications`` sends a check for every stale address and a removal
for every queued invalid lead, in numbered batches. What it records on the tracked rows
depends on each row alone, so the next state is one pass over the table.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.config import DEFAULT_POLICY, Policy
from leadflow.functions.columns import ago, clean_email, is_success, is_uuid_v4, non_empty, strip_blanks, ts_lit
from leadflow.operators.dedup import keep_first
from leadflow.operators.mutations import block_addresses, update_rows
from leadflow.operators.ranking import number_batches


class Settled(NamedTuple):
    next_state: DataFrame
    next_blocked: DataFrame


class Dispatched(NamedTuple):
    requests: DataFrame
    next_state: DataFrame


def newest_answers(verdicts: DataFrame) -> DataFrame:
    """The newest answer per (lower-trimmed address, lead id): ``raw`` in lower case, or '' for a blank one."""
    keyed = verdicts.filter(F.col("lead_id").isNotNull()).select(
        clean_email("email").alias("email"), "lead_id", "ts", "credits_used",
        F.coalesce(F.lower(strip_blanks("verification_status")), F.lit("")).alias("raw"))
    return keep_first(keyed, ["email", "lead_id"], [F.col("ts").desc(), F.col("raw").isin("", "pending").asc(),
                                                    F.col("credits_used").desc_nulls_last(), F.col("raw").asc()])


def removed_leads(responses: DataFrame) -> DataFrame:
    """Lead ids whose newest removal attempt succeeded."""
    attempts = responses.filter((F.col("phase") == "delete") & non_empty("lead_id"))
    newest = keep_first(attempts, ["lead_id"], [F.col("ts").desc(), F.col("response_id").desc()])
    return newest.filter(is_success("status_code")).select("lead_id")


def settle_verifications(state: DataFrame, verdicts: DataFrame, responses: DataFrame, blocked: DataFrame, now: datetime,
                         policy: Policy = DEFAULT_POLICY) -> Settled:
    """The next state with every answer stored, and the block list with the addresses of removed invalid leads.

    Invalid leads are queued for removal, or closed where the sequencer has removed them already.
    """
    answers = newest_answers(verdicts)
    removed = removed_leads(responses).select(F.col("lead_id").alias("_r_id"))
    answers = answers.join(removed, (answers["lead_id"] == removed["_r_id"]) & (answers["raw"] == "invalid"), "left")
    changes = answers.select(F.col("email").alias("_c_addr"), F.col("lead_id").alias("_c_id"), F.col("raw").alias("_c_raw"),
                             F.coalesce("credits_used", F.lit(policy.default_credits)).alias("_c_credits"), F.col("ts").alias("_c_ts"),
                             F.col("_r_id").isNotNull().alias("_c_removed"))
    raw, tries = F.col("_c_raw"), F.coalesce(F.col("verification_attempts"), F.lit(0))
    blank = F.when(tries >= policy.no_result_at_attempts, F.lit("no_result")).otherwise(F.lit("pending"))
    invalid, removed = raw == "invalid", F.col("_c_removed")
    new = {
        "verification_status": F.when(removed, F.lit("invalid_deleted")).when(raw == "verified", F.lit("valid")).when(raw == "", blank).otherwise(raw),
        "verification_attempts": tries + 1,
        "verification_credits_used": F.col("_c_credits"),
        "verified_at": F.col("_c_ts"),
        "updated_at": ts_lit(now),
        "status": F.when(removed, F.lit("deleted")).otherwise(F.col("status")),
        "deletion_status": F.when(removed, F.lit("done")).when(invalid, F.lit("queued")).otherwise(F.col("deletion_status")),
        "deletion_attempts": F.when(invalid & ~removed, F.lit(0).cast("bigint")).otherwise(F.col("deletion_attempts")),
    }
    newer = F.col("verified_at").isNull() | (F.col("verified_at") < F.col("_c_ts"))
    next_state = update_rows(state, changes, [(clean_email("email"), "_c_addr"), (F.col("lead_id"), "_c_id")],
                             {name: F.when(newer, value).otherwise(F.col(name)) for name, value in new.items()})
    closed = next_state.filter((F.col("verification_status") == "invalid_deleted") & (F.col("updated_at") == ts_lit(now)))
    return Settled(next_state, block_addresses(blocked, closed, "invalid_email", now))


def _due(now: datetime, policy: Policy) -> tuple[Column, Column, Column]:
    """Which tracked rows are due for a check, for a removal, and for a failed attempt as their id can't be sent."""
    check = (F.col("verification_status").isin("", "pending") & (F.col("verification_triggered_at") <= ago(now, minutes=policy.verify_retry_minutes))
             & (F.coalesce(F.col("verification_attempts"), F.lit(0)) < policy.verify_max_attempts))
    queued = (F.col("deletion_status") == "queued") & (F.col("deletion_attempts") < policy.deletion_max_attempts)
    check, queued = (F.coalesce(c, F.lit(False)) for c in (check, queued))
    return check, queued & is_uuid_v4("lead_id"), queued & ~is_uuid_v4("lead_id")


def dispatch_verifications(state: DataFrame, now: datetime, policy: Policy = DEFAULT_POLICY) -> Dispatched:
    """Every check and removal that is due, once per lead, longest waiting first; and the state that records them."""
    check, remove, unsendable = _due(now, policy)
    lead = [clean_email("email").alias("email"), "lead_id"]
    checks = state.filter(check).select(F.lit("check").alias("kind"), *lead, F.col("verification_triggered_at").alias("since"),
                                        F.coalesce(F.col("verification_attempts"), F.lit(0)).alias("attempts"))
    removals = state.filter(remove).select(F.lit("remove").alias("kind"), *lead, F.coalesce("last_deletion_attempt", "updated_at").alias("since"),
                                           F.col("deletion_attempts").alias("attempts"))
    oldest = F.when(F.count_if(F.col("since").isNull()) == 0, F.min("since")).alias("since")
    leads = checks.unionByName(removals).groupBy("kind", "email", "lead_id").agg(oldest, (F.max("attempts") + 1).alias("attempt"))
    batches = number_batches(leads, "kind", ["since", "email", "lead_id"], {"check": policy.stale_verification_queue_size, "remove": policy.deletion_queue_size})

    now_ts, tries = ts_lit(now), F.col("deletion_attempts") + 1
    next_state = state.withColumns({
        "verification_attempts": F.when(check, F.coalesce(F.col("verification_attempts"), F.lit(0)) + 1).otherwise(F.col("verification_attempts")),
        "verification_triggered_at": F.when(check, now_ts).otherwise(F.col("verification_triggered_at")),
        "last_deletion_attempt": F.when(remove | unsendable, now_ts).otherwise(F.col("last_deletion_attempt")),
        "deletion_attempts": F.when(unsendable, tries).otherwise(F.col("deletion_attempts")),
        "deletion_last_error_code": F.when(unsendable, F.lit(400).cast("bigint")).otherwise(F.col("deletion_last_error_code")),
        "deletion_last_error_message": F.when(unsendable, F.lit("lead id is not a UUIDv4")).otherwise(F.col("deletion_last_error_message")),
        "deletion_status": F.when(unsendable & (tries >= policy.deletion_max_attempts), F.lit("failed")).otherwise(F.col("deletion_status")),
    })
    return Dispatched(batches.select("kind", "email", "lead_id", "attempt", "batch_no"), next_state)
