"""Hand corrections: mark addresses that replied outside the sequencer's view.

A reply seen by a person (forwarded, answered from another inbox) never
reaches the sequencer's counters. ``manual_reply_fix`` marks every state
row of the given addresses as replied, blocks each address once and logs
one replied history row per changed state row.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.columns import clean_email, ts_lit
from leadflow.operators.mutations import append_history, block_addresses, mark_replied


class ManualFix(NamedTuple):
    next_state: DataFrame
    next_blocked: DataFrame
    next_history: DataFrame


def manual_reply_addresses(blocked: DataFrame, reason: str = "manual_reply") -> DataFrame:
    """Addresses blocked by hand as having replied (column ``email``, lower-trimmed, distinct)."""
    return (blocked.filter(F.col("reason") == reason).select(clean_email("email").alias("email"))
                   .filter(F.col("email").isNotNull()).distinct())


def manual_reply_fix(state: DataFrame, blocked: DataFrame, history: DataFrame, addresses: DataFrame,
                     now: datetime, sequence_name: str = "manual") -> ManualFix:
    """Next state, block list and history after marking ``addresses`` (column ``email``) as replied."""
    wanted = addresses.select(clean_email("email").alias("email")).filter(F.col("email").isNotNull()).distinct()
    next_state = mark_replied(state, wanted, now)
    next_blocked = block_addresses(blocked, wanted, "manual_reply", now, source="manual")
    changed = state.join(wanted, clean_email(state["email"]) == wanted["email"], "left_semi")
    now_ts = ts_lit(now)
    rows = changed.select("email", "campaign_id", F.lit(sequence_name).alias("sequence_name"),
                          F.lit("replied").alias("status_final"), now_ts.alias("completed_at"),
                          F.lit(1).cast("bigint").alias("attempt_num"), now_ts.alias("created_at"))
    next_history = history.unionByName(rows.select(*history.columns))
    return ManualFix(next_state, next_blocked, next_history)
