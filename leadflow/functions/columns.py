"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# These patterns end with \z, as $ would also match before a last line break.
# ISO-8601 text with an explicit zone: Z or an offset, optional fraction.
ZONED_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"
# The only install-time form the lead selection accepts.
STRICT_UTC_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
# A version-4 UUID: 8-4-4-4-12 hex digits, version digit 4, variant 8, 9, a or b.
UUID_V4 = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}\z"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc(now: datetime) -> datetime:
    if now.tzinfo is None:
        return now.replace(tzinfo=timezone.utc)
    return now.astimezone(timezone.utc)


def epoch_micros(now: datetime) -> int:
    delta = utc(now) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_lit(now: datetime) -> Column:
    """A timestamp literal that does not depend on the Python process's zone."""
    return F.timestamp_micros(F.lit(epoch_micros(now)))


def date_of(now: datetime) -> date:
    return utc(now).date()


def date_lit(now: datetime) -> Column:
    return F.lit(date_of(now))


def ago(now: datetime, *, days: float = 0, hours: float = 0, minutes: float = 0, seconds: float = 0) -> Column:
    """``now`` minus a fixed duration, as a timestamp literal."""
    micros = int(round(((days * 24 + hours) * 60 + minutes) * 60_000_000 + seconds * 1_000_000))
    return F.timestamp_micros(F.lit(epoch_micros(now) - micros))


def strip_blanks(c: Column | str) -> Column:
    """Removes leading and trailing spaces and tabs (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(col(c), r"^[ \t]+|[ \t]+$", "")


def clean_email(c: Column | str) -> Column:
    """Address key: lower-cased with spaces and tabs trimmed."""
    return F.lower(strip_blanks(c))


def blank_to_null(c: Column | str) -> Column:
    return F.nullif(col(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for NULL and ''."""
    return F.coalesce(col(c) == F.lit(""), F.lit(True))


def non_empty(c: Column | str) -> Column:
    return F.coalesce(col(c) != F.lit(""), F.lit(False))


def parse_zoned(c: Column | str) -> Column:
    """Timestamp of zoned ISO text; NULL for text without a zone, junk or NULL."""
    c = col(c)
    return F.when(c.rlike(ZONED_ISO), c.try_cast("timestamp"))


def parse_strict_utc(c: Column | str) -> Column:
    """Timestamp of ``YYYY-MM-DDTHH:MM:SSZ`` text only; anything else is NULL."""
    c = col(c)
    return F.when(c.rlike(STRICT_UTC_ISO), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))


def _micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def floor_units(start: Column | str, end: Column | str, unit_micros: int) -> Column:
    """Whole elapsed units from ``start`` to ``end``, floored (as Python's timedelta)."""
    diff = _micros_between(col(start), col(end))
    return F.floor(diff / F.lit(unit_micros)).cast("bigint")


def trunc_units(start: Column | str, end: Column | str, unit_micros: int) -> Column:
    """Whole elapsed units from ``start`` to ``end``, truncated toward zero."""
    diff = _micros_between(col(start), col(end))
    return F.when(diff >= 0, F.floor(diff / F.lit(unit_micros))).otherwise(
        F.ceil(diff / F.lit(unit_micros))).cast("bigint")


def boundaries_crossed(start: Column | str, end: Column | str, unit: str) -> Column:
    """Unit boundaries crossed from ``start`` to ``end`` (00:59 to 01:01 is one hour)."""
    unit_micros = {"minute": MICROS_PER_MINUTE, "hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY}[unit]
    a = F.date_trunc(unit, col(start))
    b = F.date_trunc(unit, col(end))
    return (_micros_between(a, b) / F.lit(unit_micros)).cast("bigint")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed minutes as a double."""
    return _micros_between(col(start), col(end)) / F.lit(float(MICROS_PER_MINUTE))


def is_uuid_v4(c: Column | str) -> Column:
    return F.coalesce(col(c).rlike(UUID_V4), F.lit(False))


def content_uuid(*parts: Column) -> Column:
    """A UUID-shaped id derived from content, so reruns produce the same id."""
    h = F.md5(F.concat_ws("\u001f", *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12))


def is_success(code: Column | str) -> Column:
    """A request succeeded on 2xx or 404 (removing an absent lead is done)."""
    code = col(code)
    return F.coalesce(code.between(200, 299) | (code == 404), F.lit(False))


def domain_of(email: Column | str) -> Column:
    """The part after ``@``, or NULL when there is none (never raises under ANSI)."""
    return F.get(F.split(col(email), "@"), 1)


# Status names of the sequencer's lead codes, as the drain and inventory read them.
LIVE_STATUS_NAMES = {1: "active", 2: "paused", 3: "completed", -1: "bounced", -2: "unsubscribed", -3: "skipped"}
# Status names the reconciliation job uses for the same codes.
RECONCILE_STATUS_NAMES = {1: "active", 2: "active", 6: "active", 3: "completed", 4: "unsubscribed",
                          5: "bounced_hard", 7: "replied"}


def status_name(code: Column | str, names: dict[int, str], null_name: str | None = None) -> Column:
    """Name of a status code, ``unknown_<code>`` for codes outside ``names``."""
    code = col(code)
    expr = None
    for k, v in names.items():
        expr = F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v))
    fallback = F.concat(F.lit("unknown_"), code.cast("string"))
    if null_name is not None:
        fallback = F.when(code.isNull(), F.lit(null_name)).otherwise(fallback)
    return expr.otherwise(fallback)


def pct(part: Column, whole: Column, scale: int) -> Column:
    """``100 x part / whole`` rounded half away from zero; NULL when ``whole`` is 0."""
    return F.round(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), scale)
