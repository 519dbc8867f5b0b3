"""Request attempts against the sequencer, as a table of responses.

Live circuit breakers become log analysis: where a breaker would have
tripped in each run. Their conditions are running counts along a run, so
they use ``prefix_scan``; a run holding most of the log is still spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.columns import content_uuid, is_success, minutes_between, pct
from leadflow.operators.scan import prefix_scan
from leadflow.session import ensure_checkpoint_dir

# Patterns that find a request id in a response body, tried in this order.
REQUEST_ID_PATTERNS = [
    r'(?i)"request[_-]?id":\s*"([^"]+)"',
    r'(?i)"rid":\s*"([^"]+)"',
    r"(?i)request[_-]?id[=:]\s*([a-zA-Z0-9-]+)",
]
CHUNK_ROWS = 4096


def classify_responses(responses: DataFrame) -> DataFrame:
    """Adds ``class``, ``success``, ``retriable`` and the ``request_id`` found in the body."""
    code = F.col("status_code")
    klass = (F.when(code.between(200, 299), F.lit("ok")).when(code == 404, F.lit("404"))
              .when(code == 429, F.lit("429")).when(code.between(400, 499), F.lit("4xx")).otherwise(F.lit("5xx")))
    found = F.coalesce(*[F.nullif(F.regexp_extract("text", p, 1), F.lit("")) for p in REQUEST_ID_PATTERNS])
    request_id = (F.when(F.col("text").isNull() | (F.col("text") == ""), F.lit("unknown"))
                   .otherwise(F.coalesce(found, F.lit("not-found"))))
    return (responses.withColumn("class", klass).withColumn("success", is_success(code))
                     .withColumn("retriable", F.coalesce((code == 429) | (code >= 500), F.lit(False)))
                     .withColumn("request_id", request_id))


def _run_order():
    return [F.col("seq").asc(), F.col("response_id").asc()]


def _chunk():
    return F.floor(F.col("seq") / F.lit(CHUNK_ROWS))


def _attempts_after(responses: DataFrame, trips: DataFrame, seq_col: str) -> DataFrame:
    """Per run: total attempts, attempts with ``seq`` beyond the run's ``seq_col``, and the ``trips`` columns.

    ``trips`` holds at most one row per run, so its columns pass through the
    aggregate unchanged and ``trips`` is read once.
    """
    extra = [c for c in trips.columns if c != "run_id"]
    j = responses.select("run_id", "seq").join(trips, "run_id", "left")
    return j.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(F.coalesce(F.col("seq") > F.col(seq_col), F.lit(False))).cast("bigint").alias("attempts_after"),
        *[F.max(c).alias(c) for c in extra])


def failure_bursts(responses: DataFrame, window: int = 10, window_failures: int = 8,
                   rate_limit_hits: int = 3) -> DataFrame:
    """Per run, the first attempt where a breaker trips, why, and how many attempts followed.

    It trips when the last ``window`` attempts (a full window) hold more than
    ``window_failures`` failures, or when ``rate_limit_hits`` 429s came since
    the latest success. The window test wins when both hold.

    One chunked scan numbers the attempts and counts successes and 429s so
    far. Successes cut a run into groups (a success and the failures after
    it); one aggregate per group gives where it starts and its 429 count
    there. The last ``window`` attempts hold more than ``window_failures``
    failures exactly when the success before the latest one lies outside
    them, and the 429s since the latest success are the count now minus the
    count at the start of its group.
    """
    ok = is_success("status_code")
    r = responses.withColumn("_ok", ok)
    s = prefix_scan(r, ["run_id"], _run_order(), _chunk(),
                    sums={"_succ": F.when(F.col("_ok"), 1).otherwise(0),
                          "_q429": F.when(F.col("status_code") == 429, 1).otherwise(0)}, keys_not_null=True)
    # The scanned rows feed three branches; checkpointing them to the shared folder scans the log once.
    ensure_checkpoint_dir(responses.sparkSession)
    s = s.select("run_id", "seq", "rank", "_succ", "_q429").checkpoint()
    groups = s.groupBy("run_id", "_succ").agg(F.min("rank").alias("_g_first"), F.min("_q429").alias("_g_q429"))
    cur = groups.select(F.col("run_id").alias("_c_run"), F.col("_succ").alias("_c_succ"), "_g_q429")
    # A full window trips when it holds at most this many successes.
    allowed = window - window_failures - 1
    prev = groups.select(F.col("run_id").alias("_p_run"), (F.col("_succ") + max(allowed, 0)).alias("_p_succ"),
                         F.col("_g_first").alias("_prev_success_rank"))
    j = s.join(cur, (s["run_id"] == cur["_c_run"]) & (s["_succ"] == cur["_c_succ"]), "left")
    j = j.join(prev, (j["run_id"] == prev["_p_run"]) & (j["_succ"] == prev["_p_succ"]), "left")
    # The success that would be one too many in the window is the (allowed + 1)-th latest one.
    window_trip = (F.lit(allowed >= 0) & (F.col("rank") >= window)
                   & ((F.col("_succ") <= allowed)
                      | F.coalesce(F.col("_prev_success_rank") <= F.col("rank") - window, F.lit(False))))
    since_ok = F.col("_q429") - F.when(F.col("_succ") >= 1, F.col("_g_q429")).otherwise(F.lit(0))
    rate_trip = since_ok >= rate_limit_hits
    tripped = j.filter(window_trip | rate_trip).withColumn(
        "_reason", F.when(window_trip, F.lit("window")).otherwise(F.lit("rate_limit")))
    first = tripped.groupBy("run_id").agg(F.min(F.struct("rank", "seq", "_reason")).alias("_t"))
    first = first.select("run_id", F.col("_t.seq").alias("trip_seq"), F.col("_t._reason").alias("trip_reason"))
    return _attempts_after(responses, first, "trip_seq").select("run_id", "attempts", "trip_seq", "trip_reason",
                                                                 "attempts_after")


def failure_rate_cutoff(responses: DataFrame, min_attempts: int = 5, max_rate: float = 0.8) -> DataFrame:
    """Per run, the first attempt after the ``min_attempts``-th whose running failure rate exceeds ``max_rate``.

    Bad-id (400) and no-response (0) attempts count toward the rate but
    cannot themselves be the cutoff.
    """
    r = responses.withColumn("_fail", F.when(~is_success("status_code"), 1).otherwise(0))
    s = prefix_scan(r, ["run_id"], _run_order(), _chunk(), sums={"_fails": F.col("_fail")}, keys_not_null=True)
    s = s.withColumn("_rate", F.col("_fails") / F.col("rank"))
    cand = s.filter((F.col("rank") > min_attempts) & (F.col("_rate") > max_rate) & ~F.col("status_code").isin(400, 0))
    first = cand.groupBy("run_id").agg(F.min(F.struct("rank", "seq", "_rate")).alias("_c"))
    first = first.select("run_id", F.col("_c.seq").alias("cutoff_seq"), F.col("_c._rate").alias("rate_at_cutoff"))
    return _attempts_after(responses, first, "cutoff_seq").select("run_id", "cutoff_seq", "rate_at_cutoff",
                                                                   "attempts_after")


def dead_letters_from_failures(responses: DataFrame, text_chars: int = 500, payload_chars: int = 500) -> DataFrame:
    """Error-log rows for failed attempts; the id derives from (run, seq) so a rerun writes the same ids."""
    failed = responses.filter(~is_success("status_code"))
    payload = F.to_json(F.struct("email", "lead_id", "campaign_id"), {"ignoreNullFields": "false"})
    return failed.select(
        content_uuid(F.col("run_id"), F.col("seq")).alias("id"),
        F.col("ts").alias("occurred_at"), "phase", "email", "campaign_id", payload.alias("payload"),
        F.col("status_code").cast("bigint").alias("http_status"),
        F.concat(F.substring(F.coalesce(F.col("text"), F.lit("")), 1, text_chars),
                 F.substring(payload, 1, payload_chars)).alias("error_text"),
        F.lit(1).cast("bigint").alias("retry_count"))


def run_summary(responses: DataFrame) -> DataFrame:
    """Per run, phase and campaign: attempted, succeeded, failed, success rate and requests per minute."""
    agg = responses.groupBy("run_id", "phase", "campaign_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempted"),
        F.count_if(is_success("status_code")).cast("bigint").alias("succeeded"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    minutes = minutes_between(F.col("_first"), F.col("_last"))
    return agg.select(
        "run_id", "phase", "campaign_id", "attempted", "succeeded",
        (F.col("attempted") - F.col("succeeded")).alias("failed"),
        pct(F.col("succeeded"), F.col("attempted"), 1).alias("success_rate"),
        minutes.alias("minutes"),
        F.when(minutes != 0, F.col("attempted") / minutes).alias("per_minute"))
