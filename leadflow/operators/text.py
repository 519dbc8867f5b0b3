"""Text matching over replies and exported records.

Every pattern is a literal ``rlike``/``contains`` so Spark compiles each
regular expression once per task; the matched list is an array built in
list order, with no Python in the row path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.operators.dedup import keep_first

# Out-of-office and automatic-reply phrases (regular expressions, matched on lower-cased text).
AUTO_REPLY_PATTERNS = [
    "out of office", "away from office", "not in the office", "currently out of office", "away until",
    "will be out", "temporary away", "on vacation", "on leave", "on holiday", "maternity leave",
    "paternity leave", "sick leave", "automatic reply", "auto.?response", "auto.?reply", "automated message",
    "this is an automated", "thank you for your email", "we have received your", "your message has been received",
    "delivery receipt", "read receipt", "message delivered", "system generated", "do not reply", "noreply",
    "no-reply",
]
REPLY_EVENTS = ["reply_received", "auto_reply_received"]
DEFAULT_KEYWORDS = ["unsubscribe", "bounce", "reply", "pause", "auto"]


def matched_patterns(text, patterns: Sequence[str] = AUTO_REPLY_PATTERNS):
    """Array of the patterns found in ``text``, in list order, without repeats."""
    low = F.lower(text)
    return F.array_distinct(F.array_compact(F.array(*[F.when(low.rlike(p), F.lit(p)) for p in patterns])))


def flag_auto_reply_text(events: DataFrame, patterns: Sequence[str] = AUTO_REPLY_PATTERNS) -> DataFrame:
    """Reply events (first delivery of each) with the auto-reply patterns their text matches."""
    replies = events.filter(F.col("event_type").isin(*REPLY_EVENTS) & F.col("message_text").isNotNull())
    first = keep_first(replies, ["event_id"], [F.col("received_at").asc()])
    out = first.select("event_id", "email", matched_patterns(F.col("message_text"), patterns).alias("matched"))
    return out.select("event_id", "email", (F.size("matched") > 0).alias("flagged"), "matched")


def scalar_paths(schema: StructType, prefix: str = "") -> list[str]:
    """Dotted paths of every non-struct field, nested fields included."""
    paths = []
    for f in schema.fields:
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, StructType):
            paths.extend(scalar_paths(f.dataType, name + "."))
        else:
            paths.append(name)
    return paths


def scan_record_keywords(items: DataFrame, fields: Sequence[str], keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """One row per (record, field, keyword) whose field text contains the keyword, ignoring case.

    ``fields`` are dotted paths of the record's scalar fields. Records are
    unpivoted to (field, text) pairs by a generator, so no shuffle runs.
    """
    pairs = F.array(*[F.struct(F.lit(p).alias("field"), F.col(p).cast("string").alias("text")) for p in fields])
    long = items.select("page_id", "pos", "id", F.inline(pairs)).filter(F.col("text").isNotNull())
    low = F.lower("text")
    hits = F.array_compact(F.array(*[F.when(low.contains(k.lower()), F.lit(k)) for k in keywords]))
    return long.select("page_id", "pos", "id", "field", F.explode(hits).alias("keyword"))
