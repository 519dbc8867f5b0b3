"""Changes to the tracked tables, each as ``(table, batch of changes, now) -> next table``.

Parquet has no UPDATE or MERGE, so every mutation is a join that returns
the next snapshot; callers write it to a new folder and never overwrite a
path the plan still reads. Change batches are first reduced to one row per
join key, so a key repeated in the batch cannot multiply table rows. The
state table has no enforced key: rows that repeat stay repeated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.config import DEFAULT_POLICY
from leadflow.functions.columns import ago, clean_email, content_uuid, domain_of, is_blank, ts_lit
from leadflow.operators.dedup import keep_first
from leadflow.sources.tables import schema_of

# Verdicts after which an address is never sent for verification again.
GATE_TERMINAL = ["verified", "invalid", "risky", "no_result"]


def as_state_rows(df: DataFrame) -> DataFrame:
    """``df`` widened to every state column, in table order; absent columns are NULL."""
    fields = {f.name: f.dataType for f in schema_of("lead_state").fields}
    cols = [F.col(c).cast(fields[c]) if c in df.columns else F.lit(None).cast(fields[c]).alias(c) for c in fields]
    return df.select(*cols)


def evolve_state(old: DataFrame) -> DataFrame:
    """An older state table brought to the current columns.

    Missing verification, deletion and drain-check columns are added as
    NULL, except the two attempt counters, which start at 0; credits are
    widened to double. Present values are kept as they are.
    """
    fields = {f.name: f.dataType for f in schema_of("lead_state").fields}
    counters = {"verification_attempts", "deletion_attempts"}
    cols = []
    for name, dtype in fields.items():
        if name in old.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        elif name in counters:
            cols.append(F.lit(0).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    extra = [c for c in old.columns if c not in fields]
    return old.select(*cols, *extra)


def update_rows(table: DataFrame, changes: DataFrame, on: list[tuple[Column, str]],
                updates: dict[str, Column], null_safe: bool = False) -> DataFrame:
    """Every row of ``table``; rows matching a change take the ``updates`` expressions.

    ``on`` pairs a key expression over ``table`` with a column of
    ``changes``; ``changes`` must hold one row per key. With
    ``null_safe``, NULL keys are equal. Update expressions
    may read the change's columns and ``_hit`` is true on matched rows.
    """
    keyed = table
    conds = []
    for i, (expr, change_col) in enumerate(on):
        keyed = keyed.withColumn(f"_k{i}", expr)
        key, change = F.col(f"_k{i}"), F.col(change_col)
        conds.append(key.eqNullSafe(change) if null_safe else key == change)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    j = keyed.join(changes.withColumn("_hit", F.lit(True)), cond, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(*[F.when(hit, updates[c]).otherwise(F.col(c)).alias(c) if c in updates else F.col(c)
                      for c in table.columns])


def record_enrolments(state: DataFrame, enrolled: DataFrame) -> DataFrame:
    """``state`` with the new enrolment rows appended (a plain insert: keys may repeat)."""
    return state.unionByName(as_state_rows(enrolled).select(*state.columns))


def verification_gate(candidates: DataFrame, state: DataFrame, now: datetime,
                      recent_seconds: int = DEFAULT_POLICY.gate_recent_seconds,
                      max_attempts: int = DEFAULT_POLICY.gate_max_attempts,
                      terminal: list[str] = GATE_TERMINAL) -> DataFrame:
    """Adds ``verify`` and ``prior_attempts`` to candidates (column ``email`` lower-trimmed).

    The newest state row of the address, by trigger time falling back to the
    update time, decides: a terminal verdict, a pending or blank check
    started under ``recent_seconds`` ago, or ``max_attempts`` tries all skip.
    An address with no row is verified.
    """
    # Only the candidates' addresses matter: cut the state to them before ranking its rows per address.
    addrs = candidates.select(F.col("email").alias("_cand")).filter(F.col("_cand").isNotNull()).distinct()
    keyed = state.withColumn("_addr", clean_email("email"))
    keyed = keyed.join(addrs, keyed["_addr"] == addrs["_cand"], "left_semi")
    latest = keep_first(
        keyed,
        ["_addr"],
        [F.coalesce(F.col("verification_triggered_at"), F.col("updated_at")).desc_nulls_last(),
         F.col("updated_at").desc_nulls_last(), F.col("verification_attempts").desc_nulls_last()],
    ).select("_addr", F.col("verification_status").alias("_v"), F.col("verification_triggered_at").alias("_t"),
             F.col("verification_attempts").alias("_n"), F.lit(True).alias("_seen"))
    j = candidates.join(latest, candidates["email"] == latest["_addr"], "left")
    v = F.col("_v")
    skip = (F.coalesce(v.isin(*terminal), F.lit(False))
            | F.coalesce(v.isin("pending", "") & (F.col("_t") > ago(now, seconds=recent_seconds)), F.lit(False))
            | F.coalesce(F.col("_n") >= max_attempts, F.lit(False)))
    return j.withColumn("verify", ~skip).withColumn("prior_attempts", F.coalesce(F.col("_n"), F.lit(0))).drop(
        "_addr", "_v", "_t", "_n", "_seen")


def merge_outcomes(state: DataFrame, drained: DataFrame, now: datetime) -> DataFrame:
    """Upsert drained leads (``email``, ``campaign_id``, ``lead_id``, ``reason``) on (address, campaign).

    A matching row takes ``status = reason`` and ``updated_at = now`` and
    keeps its lead id; a lead matching no row is inserted. The batch is cut
    to one lead per key, the first by ``position`` when present.
    """
    order = [F.col("position").asc()] if "position" in drained.columns else [F.col("lead_id").asc_nulls_last()]
    batch = keep_first(drained.withColumn("_addr", clean_email("email")), ["_addr", "campaign_id"], order)
    changes = batch.select(F.col("_addr").alias("_c_addr"), F.col("campaign_id").alias("_c_cid"),
                           F.col("reason").alias("_c_reason"))
    now_ts = ts_lit(now)
    updated = update_rows(state, changes, [(clean_email("email"), "_c_addr"), (F.col("campaign_id"), "_c_cid")],
                          {"status": F.col("_c_reason"), "updated_at": now_ts})
    # Keys of state rows the batch touches: cut to the batch's keys before the distinct, so no full-state shuffle.
    wanted = batch.select(F.col("_addr").alias("_w_addr"), F.col("campaign_id").alias("_w_cid"))
    keyed = state.select(clean_email("email").alias("_s_addr"), F.col("campaign_id").alias("_s_cid"))
    keys = keyed.join(wanted, (keyed["_s_addr"] == wanted["_w_addr"]) & (keyed["_s_cid"] == wanted["_w_cid"]),
                      "left_semi").distinct()
    fresh = batch.join(keys, (batch["_addr"] == keys["_s_addr"]) & (batch["campaign_id"] == keys["_s_cid"]), "left_anti")
    inserts = as_state_rows(fresh.select("email", "campaign_id", "lead_id", F.col("reason").alias("status"),
                                         now_ts.alias("added_at"), now_ts.alias("updated_at")))
    return updated.unionByName(inserts.select(*state.columns))


def history_rows(finished: DataFrame, campaigns: DataFrame, now: datetime) -> DataFrame:
    """History rows for completed and replied leads: sequence named by the campaign's segment, attempt 1.

    The completion time is ``finished.completed_at`` when given (an event's
    own time), else ``now``.
    """
    names = (campaigns.select(F.col("campaign_id").alias("_cid"),
                                         F.coalesce(F.col("segment"), F.col("campaign_name")).alias("_seq")))
    done = finished.filter(F.col("reason").isin("completed", "replied"))
    j = done.join(names, done["campaign_id"] == names["_cid"], "left")
    now_ts = ts_lit(now)
    at = F.col("completed_at") if "completed_at" in finished.columns else now_ts
    return j.select("email", "campaign_id", F.col("_seq").alias("sequence_name"), F.col("reason").alias("status_final"),
                    at.alias("completed_at"), F.lit(1).cast("bigint").alias("attempt_num"), now_ts.alias("created_at"))


def append_history(history: DataFrame, rows: DataFrame) -> DataFrame:
    """``history`` plus the rows whose (email, sequence, campaign, completion time) is new, NULL-safe."""
    keys = ["email", "sequence_name", "campaign_id", "completed_at"]
    batch = rows.dropDuplicates(keys)
    # Only history rows of the batch's addresses can repeat a batch key: cut to them before the distinct.
    addrs = batch.select(F.col("email").alias("_b_email")).distinct()
    seen = history.join(addrs, history["email"].eqNullSafe(addrs["_b_email"]), "left_semi")
    seen = seen.select(*[F.col(k).alias(f"_h_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = batch[k].eqNullSafe(seen[f"_h_{k}"])
        cond = c if cond is None else cond & c
    return history.unionByName(batch.join(seen, cond, "left_anti").select(*history.columns))


def unsubscribe_rows(finished: DataFrame, now: datetime, source: str = "drain") -> DataFrame:
    """An active suppression per unsubscribed lead; the domain is the part after ``@``, else ``unknown``."""
    unsub = finished.filter(F.col("reason") == "unsubscribed").select(clean_email("email").alias("email")).distinct()
    return unsub.select(
        content_uuid(F.lit("unsubscribe"), F.col("email")).alias("id"), "email",
        F.coalesce(domain_of("email"), F.lit("unknown")).alias("domain"), F.lit(source).alias("source"),
        F.lit("unsubscribed").alias("reason"), ts_lit(now).alias("added_date"), F.lit(source).alias("added_by"),
        F.lit(True).alias("is_active"))


def append_suppressions(dnc: DataFrame, rows: DataFrame) -> DataFrame:
    """``dnc`` plus rows whose lower-cased address has no active entry yet."""
    wanted = rows.select(F.lower("email").alias("_w")).filter(F.col("_w").isNotNull()).distinct()
    active = dnc.filter(F.coalesce(F.col("is_active"), F.lit(True))).select(F.lower("email").alias("_d"))
    present = active.join(wanted, active["_d"] == wanted["_w"], "left_semi").distinct()
    new = rows.join(present, F.lower(rows["email"]) == present["_d"], "left_anti")
    return dnc.unionByName(new.select(*dnc.columns))


def block_addresses(blocked: DataFrame, emails: DataFrame, reason: str, now: datetime,
                    source: str = "verification") -> DataFrame:
    """``blocked`` plus one row per address (column ``email``) not yet present, compared lower-trimmed."""
    batch = emails.select(clean_email("email").alias("email")).filter(F.col("email").isNotNull()).distinct()
    listed = blocked.select(clean_email("email").alias("_b"))
    present = listed.join(batch, listed["_b"] == batch["email"], "left_semi").distinct()
    new = batch.join(present, batch["email"] == present["_b"], "left_anti")
    return blocked.unionByName(new.select("email", F.lit(reason).alias("reason"), ts_lit(now).alias("added_at"),
                                          F.lit(source).alias("source")))


def touch_checked(state: DataFrame, ids: DataFrame, now: datetime) -> DataFrame:
    """Sets ``last_drain_check = now`` on rows whose lead id is in ``ids`` (column ``lead_id``)."""
    changes = ids.select(F.col("lead_id").alias("_c_id")).filter(F.col("_c_id").isNotNull()).distinct()
    return update_rows(state, changes, [(F.col("lead_id"), "_c_id")], {"last_drain_check": ts_lit(now)})


def touch_examined(state: DataFrame, examined: DataFrame, now: datetime) -> DataFrame:
    """Sets ``last_drain_check = now`` on examined rows: by lead id, or without one by address and campaign."""
    no_id = is_blank("lead_id")
    bare = examined.filter(no_id).select(F.col("email").alias("_c_email"), F.col("campaign_id").alias("_c_cid"),
                                         F.lit(True).alias("_c_bare")).distinct()
    state = update_rows(state, bare, [(F.col("email"), "_c_email"), (F.col("campaign_id"), "_c_cid"), (no_id, "_c_bare")],
                        {"last_drain_check": ts_lit(now)}, null_safe=True)
    return touch_checked(state, examined.filter(~no_id), now)


def apply_verdicts(state: DataFrame, verdicts: DataFrame, now: datetime) -> DataFrame:
    """Stores verdicts on (email, lead id): verdict, catch-all, credits, attempts + 1 and ``verified_at = now``.

    ``verdicts`` holds one row per (``email``, ``lead_id``) with ``verdict``,
    ``catch_all`` and ``credits``.
    """
    changes = verdicts.select(F.col("email").alias("_c_email"), F.col("lead_id").alias("_c_id"),
                              F.col("verdict").alias("_c_v"), F.col("catch_all").alias("_c_ca"),
                              F.col("credits").alias("_c_cr"))
    now_ts = ts_lit(now)
    return update_rows(state, changes, [(F.col("email"), "_c_email"), (F.col("lead_id"), "_c_id")], {
        "verification_status": F.col("_c_v"),
        "verification_catch_all": F.col("_c_ca"),
        "verification_credits_used": F.col("_c_cr"),
        "verification_attempts": F.coalesce(F.col("verification_attempts"), F.lit(0)) + 1,
        "verified_at": now_ts,
        "updated_at": now_ts,
    }, null_safe=True)


def queue_deletions(state: DataFrame, flagged: DataFrame, now: datetime) -> DataFrame:
    """Queues (email, lead id) pairs for removal: ``queued`` with the attempt count reset to 0."""
    changes = flagged.select(F.col("email").alias("_c_email"), F.col("lead_id").alias("_c_id")).distinct()
    return update_rows(state, changes, [(F.col("email"), "_c_email"), (F.col("lead_id"), "_c_id")], {
        "deletion_status": F.lit("queued"), "deletion_attempts": F.lit(0).cast("bigint"), "updated_at": ts_lit(now)},
        null_safe=True)


def settle_deletions(state: DataFrame, outcomes: DataFrame, now: datetime,
                     max_attempts: int = DEFAULT_POLICY.deletion_max_attempts, message_chars: int = 1000) -> DataFrame:
    """Applies removal outcomes (``email``, ``lead_id``, ``succeeded``, ``status_code``, ``error``).

    A success sets ``done``, status ``deleted`` and the attempt time; a
    failure adds an attempt with its code and message, and gives up as
    ``failed`` at ``max_attempts``. A lead stored twice is settled once, on
    both rows; a lead without an id is found by its address.
    """
    changes = outcomes.select(F.col("email").alias("_c_email"), F.col("lead_id").alias("_c_id"),
                              F.col("succeeded").alias("_ok"), F.col("status_code").alias("_code"),
                              F.col("error").alias("_err")).dropDuplicates(["_c_email", "_c_id"])
    now_ts = ts_lit(now)
    attempts = F.coalesce(F.col("deletion_attempts"), F.lit(0)) + 1
    ok = F.col("_ok")
    return update_rows(state, changes, [(F.col("email"), "_c_email"), (F.col("lead_id"), "_c_id")], {
        "deletion_status": F.when(ok, F.lit("done")).when(attempts >= max_attempts, F.lit("failed"))
                            .otherwise(F.col("deletion_status")),
        "status": F.when(ok, F.lit("deleted")).otherwise(F.col("status")),
        "deletion_attempts": F.when(ok, F.col("deletion_attempts")).otherwise(attempts).cast("bigint"),
        "deletion_last_error_code": F.when(ok, F.col("deletion_last_error_code"))
                                     .otherwise(F.col("_code").cast("bigint")),
        "deletion_last_error_message": F.when(ok, F.col("deletion_last_error_message"))
                                        .otherwise(F.substring(F.col("_err"), 1, message_chars)),
        "last_deletion_attempt": now_ts,
        "updated_at": now_ts,
    }, null_safe=True)


def mark_sent(state: DataFrame, sent: DataFrame, now: datetime) -> DataFrame:
    """Sets the time of the last removal attempt on leads (``email``, ``lead_id``) whose removal was requested."""
    changes = sent.select(F.col("email").alias("_c_email"), F.col("lead_id").alias("_c_id")).distinct()
    return update_rows(state, changes, [(F.col("email"), "_c_email"), (F.col("lead_id"), "_c_id")],
                       {"last_deletion_attempt": ts_lit(now)}, null_safe=True)


def mark_replied(state: DataFrame, addresses: DataFrame, now: datetime) -> DataFrame:
    """Every row of a listed address (column ``email``, compared lower-trimmed) becomes ``replied``."""
    changes = addresses.select(clean_email("email").alias("_c_addr")).filter(F.col("_c_addr").isNotNull()).distinct()
    return update_rows(state, changes, [(clean_email("email"), "_c_addr")],
                       {"status": F.lit("replied"), "updated_at": ts_lit(now)})


def mark_pending(state: DataFrame, gated: DataFrame, now: datetime) -> DataFrame:
    """Starts verification for (``email``, ``lead_id``) pairs: an upsert on that key.

    A matching row becomes ``pending`` with the trigger time and one more
    attempt; a pair with no row is inserted as ``active`` with one attempt
    (``campaign_id`` taken from ``gated`` when it has one).
    """
    extra = ["campaign_id"] if "campaign_id" in gated.columns else []
    batch = gated.select("email", "lead_id", *extra).dropDuplicates(["email", "lead_id"])
    changes = batch.select(F.col("email").alias("_c_email"), F.col("lead_id").alias("_c_id"))
    now_ts = ts_lit(now)
    updated = update_rows(state, changes, [(F.col("email"), "_c_email"), (F.col("lead_id"), "_c_id")], {
        "verification_status": F.lit("pending"), "verification_triggered_at": now_ts,
        "verification_attempts": (F.coalesce(F.col("verification_attempts"), F.lit(0)) + 1).cast("bigint"),
        "updated_at": now_ts}, null_safe=True)
    wanted = batch.select(F.col("email").alias("_w_email"), F.col("lead_id").alias("_w_id"))
    keyed = state.select(F.col("email").alias("_s_email"), F.col("lead_id").alias("_s_id"))
    keys = keyed.join(wanted, keyed["_s_email"].eqNullSafe(wanted["_w_email"]) & keyed["_s_id"].eqNullSafe(wanted["_w_id"]),
                      "left_semi")
    fresh = batch.join(keys, batch["email"].eqNullSafe(keys["_s_email"]) & batch["lead_id"].eqNullSafe(keys["_s_id"]), "left_anti")
    inserts = as_state_rows(fresh.select(
        "*", F.lit("active").alias("status"), now_ts.alias("added_at"), now_ts.alias("updated_at"),
        F.lit("pending").alias("verification_status"), now_ts.alias("verification_triggered_at"),
        F.lit(1).cast("bigint").alias("verification_attempts")))
    return updated.unionByName(inserts.select(*state.columns))


def complete_deletions_by_campaign(state: DataFrame, succeeded: DataFrame, now: datetime) -> DataFrame:
    """Removal successes whose (email, lead id) matched no row, applied on (email, ``campaign_id``) instead."""
    wanted = succeeded.select(F.col("email").alias("_w_email"), F.col("lead_id").alias("_w_id"))
    keyed = state.select(F.col("email").alias("_s_email"), F.col("lead_id").alias("_s_id"))
    keys = keyed.join(wanted, (keyed["_s_email"] == wanted["_w_email"]) & (keyed["_s_id"] == wanted["_w_id"]),
                      "left_semi").distinct()
    unmatched = succeeded.join(keys, (succeeded["email"] == keys["_s_email"]) & (succeeded["lead_id"] == keys["_s_id"]),
                               "left_anti")
    changes = unmatched.select(F.col("email").alias("_c_email"), F.col("campaign_id").alias("_c_cid")).distinct()
    now_ts = ts_lit(now)
    return update_rows(state, changes, [(F.col("email"), "_c_email"), (F.col("campaign_id"), "_c_cid")], {
        "deletion_status": F.lit("done"), "status": F.lit("deleted"), "last_deletion_attempt": now_ts,
        "updated_at": now_ts})


def apply_statuses(state: DataFrame, latest: DataFrame, now: datetime) -> DataFrame:
    """Tracked rows take the newest reported status of their (address, campaign) when it is newer than the row.

    ``latest`` has one row per (lower-trimmed ``email``, ``campaign_id``)
    with ``status`` and ``status_at``. Untracked leads add no row; a status
    older than the row's last update leaves it as it is.
    """
    changes = latest.select(F.col("email").alias("_c_addr"), F.col("campaign_id").alias("_c_cid"),
                            F.col("status").alias("_c_status"), F.col("status_at").alias("_c_at"))
    newer = F.coalesce(F.col("_c_at") > F.col("updated_at"), F.col("updated_at").isNull())
    return update_rows(state, changes, [(clean_email("email"), "_c_addr"), (F.col("campaign_id"), "_c_cid")], {
        "status": F.when(newer, F.col("_c_status")).otherwise(F.col("status")),
        "updated_at": F.when(newer, ts_lit(now)).otherwise(F.col("updated_at"))})


def apply_current_verdicts(state: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of each (lower-trimmed address, lead id) take its current verdict, catch-all flag, credits and time.

    Only an answer newer than the row's counts, or one of the same time that ends a pending check. The attempt
    counter is left alone. So answers can be applied again and in any order.
    """
    changes = current.select(F.col("email").alias("_c_addr"), F.col("lead_id").alias("_c_id"),
                             F.col("verdict").alias("_c_v"), F.col("catch_all").alias("_c_ca"),
                             F.col("credits").alias("_c_cr"), F.col("checked_at").alias("_c_at"))
    new = {"verification_status": F.col("_c_v"), "verification_catch_all": F.col("_c_ca"),
           "verification_credits_used": F.col("_c_cr"), "verified_at": F.col("_c_at")}
    ends_check = (F.col("verified_at") == F.col("_c_at")) & (F.col("verification_status") == "pending") & (F.col("_c_v") != "pending")
    newer = F.col("verified_at").isNull() | (F.col("verified_at") < F.col("_c_at")) | F.coalesce(ends_check, F.lit(False))
    return update_rows(state, changes, [(clean_email("email"), "_c_addr"), (F.col("lead_id"), "_c_id")],
                       {name: F.when(newer, value).otherwise(F.col(name)) for name, value in new.items()})
