"""Reconcile tracked state with the sequencer export, backfill it, and audit the export.

Joins here run on keys that are not unique on either side, so every side
is first reduced to one row per key (``keep_first`` or an aggregate); the
only join that pairs rows, ``active_but_completed``, first cuts each side
to the top k rows per address so a hot address cannot fan out.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.columns import (RECONCILE_STATUS_NAMES, ago, blank_to_null, clean_email,
                                        non_empty, parse_zoned, status_name)
from leadflow.operators.dedup import keep_first, top_k, top_k_per
from leadflow.operators.eligibility import suppressed_addresses
from leadflow.operators.scan import lookup_at_rank, prefix_scan
from leadflow.sources.export import flatten_pages, orphan_condition


def latest_page_order() -> list:
    """Newest fetched page first, then the later page and position."""
    return [F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("pos").desc()]


def first_page_order() -> list:
    """Export order: first fetched page and position first."""
    return [F.col("fetched_at").asc(), F.col("page_id").asc(), F.col("pos").asc()]


# Company-name fragments that route an orphan to the Midsize campaign.
ORPHAN_COMPANY_MARKERS = ["corp", "inc", "llc", "limited", "enterprise"]
# Record fields that a comparison of statuses reads.
STATUS_FIELDS = ["email", "campaign_id", "status"]
# Record fields the orphan reports read.
ORPHAN_FIELDS = ["id", "email", "campaign_id", "campaign", "company_name", "timestamp_created", "verification_status"]


def _key_match(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]):
    cond = None
    for a, b in pairs:
        c = left[a].eqNullSafe(right[b])
        cond = c if cond is None else cond & c
    return cond


def reconcile(state: DataFrame, items: DataFrame, status_map: dict[int, str] = RECONCILE_STATUS_NAMES) -> DataFrame:
    """Per exact (email, campaign_id) key, NULLs equal: remote_only, local_only, mismatch or match.

    The remote side is the record of the latest fetched page per key with its
    status named by ``status_map``; the local side is the newest-updated row.
    """
    remote = keep_first(items, ["email", "campaign_id"], latest_page_order()).select(
        F.col("email").alias("_r_email"), F.col("campaign_id").alias("_r_cid"),
        status_name("status", status_map).alias("remote_status"), F.lit(True).alias("_r"))
    local = keep_first(state, ["email", "campaign_id"], [F.col("updated_at").desc_nulls_last(),
                                                          F.col("status").asc_nulls_first(),
                                                          F.col("lead_id").asc_nulls_first()]).select(
        "email", "campaign_id", F.col("status").alias("local_status"), F.lit(True).alias("_l"))
    j = local.join(remote, _key_match(local, remote, [("email", "_r_email"), ("campaign_id", "_r_cid")]), "full_outer")
    has_l = F.coalesce(F.col("_l"), F.lit(False))
    has_r = F.coalesce(F.col("_r"), F.lit(False))
    klass = (F.when(~has_l, F.lit("remote_only")).when(~has_r, F.lit("local_only"))
              .when(F.col("local_status").eqNullSafe(F.col("remote_status")), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return j.select(F.when(has_l, F.col("email")).otherwise(F.col("_r_email")).alias("email"),
                    F.when(has_l, F.col("campaign_id")).otherwise(F.col("_r_cid")).alias("campaign_id"),
                    "local_status", "remote_status", klass.alias("class"))


def apply_reconciliation(state: DataFrame, classes: DataFrame, now_ts) -> DataFrame:
    """Next state: mismatched keys take the remote status, local-only keys become ``deleted_from_instantly``.

    Every row is kept, duplicates too; remote-only keys add nothing.
    """
    changes = classes.filter(F.col("class").isin("mismatch", "local_only")).select(
        F.col("email").alias("_c_email"), F.col("campaign_id").alias("_c_cid"),
        F.when(F.col("class") == "mismatch", F.col("remote_status")).otherwise(F.lit("deleted_from_instantly")).alias("_new"),
        F.lit(True).alias("_hit"))
    j = state.join(changes, _key_match(state, changes, [("email", "_c_email"), ("campaign_id", "_c_cid")]), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(*[F.when(hit, F.col("_new")).otherwise(F.col("status")).alias("status") if c == "status"
                      else F.when(hit, now_ts).otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at"
                      else F.col(c) for c in state.columns])


def key_differences(state: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct exact (email, campaign_id) keys and which side holds them (one shuffle, NULL keys group)."""
    local = state.select("email", "campaign_id", F.lit(True).alias("_l"), F.lit(False).alias("_r"))
    remote = items.select("email", "campaign_id", F.lit(False).alias("_l"), F.lit(True).alias("_r"))
    keys = local.unionByName(remote).groupBy("email", "campaign_id").agg(F.bool_or("_l").alias("_l"), F.bool_or("_r").alias("_r"))
    side = (F.when(F.col("_l") & F.col("_r"), F.lit("both")).when(F.col("_r"), F.lit("remote_minus_local"))
             .otherwise(F.lit("local_minus_remote")))
    return keys.select("email", "campaign_id", side.alias("side"))


def plan_moves(targets: DataFrame, items: DataFrame) -> DataFrame:
    """Per target (``email``, ``target_campaign_id``): ``not_found``, ``already_there`` or ``move``.

    The remote match is the first exported record of the address in fetch
    order; ``remote_id`` and ``from_campaign`` describe it when found.
    """
    remote = keep_first(items.withColumn("_addr", clean_email("email")).filter(F.col("_addr").isNotNull()),
                        ["_addr"], first_page_order()).select("_addr", F.col("id").alias("remote_id"),
                                                      F.col("campaign_id").alias("from_campaign"), F.lit(True).alias("_found"))
    j = targets.join(remote, targets["email"] == remote["_addr"], "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    action = (F.when(~found, F.lit("not_found"))
               .when(F.col("from_campaign").eqNullSafe(F.col("target_campaign_id")), F.lit("already_there"))
               .otherwise(F.lit("move")))
    return j.select("email", "target_campaign_id", action.alias("action"), "remote_id", "from_campaign")


def active_targets(state: DataFrame) -> DataFrame:
    """Distinct (address, campaign) of active rows, as move targets."""
    return (state.filter(F.col("status") == "active")
                 .select(clean_email("email").alias("email"), F.col("campaign_id").alias("target_campaign_id")).distinct())


def confirm_enrolments(requests: DataFrame, items: DataFrame) -> DataFrame:
    """An enrolment succeeded only if an id came back and an exported record with it sits in the asked campaign."""
    ids = items.filter(non_empty("id")).select(F.col("id").alias("_id")).distinct().withColumn("_exported", F.lit(True))
    pairs = (items.filter(non_empty("id")).select(F.col("id").alias("_pid"), F.col("campaign_id").alias("_pcid"))
                  .filter(F.col("_pcid").isNotNull()).distinct().withColumn("_in_campaign", F.lit(True)))
    j = requests.join(ids, requests["lead_id"] == ids["_id"], "left")
    j = j.join(pairs, (j["lead_id"] == pairs["_pid"]) & (j["campaign_id"] == pairs["_pcid"]), "left")
    got_id = F.coalesce(F.col("status_code").between(200, 299) & non_empty("lead_id"), F.lit(False))
    exported = F.coalesce(F.col("_exported"), F.lit(False))
    in_campaign = F.coalesce(F.col("_in_campaign"), F.lit(False))
    reason = (F.when(~got_id, F.lit("no_id")).when(~exported, F.lit("not_exported"))
               .when(~in_campaign, F.lit("wrong_campaign")).otherwise(F.lit("ok")))
    return j.select("response_id", "email", "campaign_id", "lead_id", (got_id & in_campaign).alias("confirmed"),
                    reason.alias("reason"))


def missed_completions(state: DataFrame, items: DataFrame, now: datetime) -> DataFrame:
    """Active rows checked in the last day whose exact address has a completed (status 3) exported record."""
    done = items.filter(F.col("status") == 3).select(F.col("email").alias("_done")).filter(F.col("_done").isNotNull()).distinct()
    rows = state.filter((F.col("status") == "active") & (F.col("last_drain_check") > ago(now, hours=24)))
    return rows.join(done, rows["email"] == done["_done"], "left_semi")


def active_but_completed(state: DataFrame, history: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` (active row, completed history row) pairs of one exact address, newest completion first."""
    s = state.filter(F.col("status") == "active").select(
        F.col("email").alias("_s_email"), F.col("campaign_id").alias("state_campaign_id"), "added_at")
    h = history.filter(F.col("status_final") == "completed").select(
        F.col("email").alias("_h_email"), F.col("campaign_id").alias("history_campaign_id"), "completed_at")
    s = top_k_per(s, ["_s_email"], [F.col("state_campaign_id").asc_nulls_first(), F.col("added_at").asc_nulls_first()],
                  k, name="_sr").drop("_sr")
    h = top_k_per(h, ["_h_email"], [F.col("completed_at").desc_nulls_last(), F.col("history_campaign_id").asc_nulls_first()],
                  k, name="_hr").drop("_hr")
    pairs = s.join(h, s["_s_email"] == h["_h_email"]).withColumnRenamed("_s_email", "email").drop("_h_email")
    order = [F.col("completed_at").desc_nulls_last(), F.col("email").asc(), F.col("state_campaign_id").asc_nulls_first(),
             F.col("history_campaign_id").asc_nulls_first(), F.col("added_at").asc_nulls_first()]
    return top_k(pairs, order, k).select("rank", "email", "state_campaign_id", "added_at", "history_campaign_id",
                                         "completed_at")


def latest_outcome(history: DataFrame, now: datetime, days: int = 120) -> DataFrame:
    """Newest completed or replied row per lower-cased address within ``days`` (ties: newer creation, replied first)."""
    rows = history.filter(F.col("status_final").isin("completed", "replied") & (F.col("completed_at") >= ago(now, days=days)))
    rows = rows.withColumn("email", F.lower("email"))
    first = keep_first(rows, ["email"], [F.col("completed_at").desc(), F.col("created_at").desc_nulls_last(),
                                         F.col("status_final").desc()])
    return first.select("email", "status_final", "completed_at", "campaign_id")


def _backfill_flags(state: DataFrame, dnc: DataFrame, blocked: DataFrame, history: DataFrame, now: datetime) -> DataFrame:
    sup = suppressed_addresses(dnc, blocked).select(F.col("email").alias("_sup"))
    s = state.withColumn("_addr", F.lower("email"))
    j = s.join(sup, s["_addr"] == sup["_sup"], "left")
    step1 = F.col("_sup").isNotNull() & F.coalesce(~F.col("status").isin("unsubscribed", "deleted"), F.lit(False))
    j = j.withColumn("_step1", step1).withColumn("_status1", F.when(step1, F.lit("unsubscribed")).otherwise(F.col("status")))
    outcome = latest_outcome(history, now).select(F.col("email").alias("_o_addr"), F.col("status_final").alias("_o_status"))
    j = j.join(outcome, j["_addr"] == outcome["_o_addr"], "left")
    step2 = F.coalesce(F.col("_status1").isin("active", "pending"), F.lit(False)) & F.col("_o_status").isNotNull()
    return j.withColumn("_step2", step2)


def backfill_state(state: DataFrame, dnc: DataFrame, blocked: DataFrame, history: DataFrame, now: datetime, now_ts) -> DataFrame:
    """Suppressed addresses become ``unsubscribed``; then open rows take their latest recent outcome."""
    j = _backfill_flags(state, dnc, blocked, history, now)
    status = F.when(F.col("_step2"), F.col("_o_status")).otherwise(F.col("_status1"))
    changed = F.col("_step1") | F.col("_step2")
    return j.select(*[status.alias("status") if c == "status"
                      else F.when(changed, now_ts).otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at"
                      else F.col(c) for c in state.columns])


def backfill_impact(state: DataFrame, dnc: DataFrame, blocked: DataFrame, history: DataFrame, now: datetime) -> DataFrame:
    """Rows each backfill rule would touch; R4 counts (open row, recent outcome) pairs without forming them."""
    j = _backfill_flags(state, dnc, blocked, history, now)
    not_deleted = F.coalesce(F.col("status"), F.lit("")) != "deleted"
    per_state = j.agg(
        F.count_if(F.coalesce(F.col("deletion_status") == "done", F.lit(False)) & not_deleted).alias("r1"),
        F.count_if(F.coalesce(F.col("verification_status") == "invalid_deleted", F.lit(False)) & not_deleted).alias("r2"),
        F.count_if(F.col("_step1")).alias("r3"))
    open_rows = (state.filter(F.col("status").isin("active", "pending")).groupBy(F.lower("email").alias("_a"))
                      .agg(F.count(F.lit(1)).alias("_n_open")))
    outcomes = (history.filter(F.col("status_final").isin("completed", "replied") & (F.col("completed_at") >= ago(now, days=120)))
                       .groupBy(F.lower("email").alias("_a")).agg(F.count(F.lit(1)).alias("_n_hist")))
    r4 = open_rows.join(outcomes, "_a").agg(F.coalesce(F.sum(F.col("_n_open") * F.col("_n_hist")), F.lit(0)).alias("r4"))
    both = per_state.crossJoin(r4)
    rows = [F.struct(F.lit(f"R{i}").alias("rule"), F.col(f"r{i}").cast("bigint").alias("rows")) for i in range(1, 5)]
    return both.select(F.inline(F.array(*rows)))


def route_orphans(latest: DataFrame) -> DataFrame:
    """Records with no campaign and the segment their company name suggests."""
    company = F.lower("company_name")
    mid = None
    for m in ORPHAN_COMPANY_MARKERS:
        mid = company.contains(m) if mid is None else mid | company.contains(m)
    seg = F.when(F.coalesce(mid, F.lit(False)), F.lit("Midsize")).otherwise(F.lit("SMB"))
    return latest.filter(orphan_condition()).select("id", "email", "company_name", seg.alias("segment"))


def orphan_summary(latest: DataFrame, now: datetime) -> DataFrame:
    """Assigned and unassigned counts, overall and created in the last day, and verdicts of recent orphans."""
    orphan = orphan_condition()
    recent = F.coalesce(parse_zoned("timestamp_created") > ago(now, hours=24), F.lit(False))
    x = latest.select(orphan.alias("_o"), recent.alias("_rec"), "verification_status")
    fixed = x.agg(F.count_if(~F.col("_o")).alias("a"), F.count_if(F.col("_o")).alias("u"),
                  F.count_if(F.col("_rec") & ~F.col("_o")).alias("ra"), F.count_if(F.col("_rec") & F.col("_o")).alias("ru"))
    rows = [("all", "assigned", "a"), ("all", "unassigned", "u"), ("recent", "assigned", "ra"), ("recent", "unassigned", "ru")]
    fixed = fixed.select(F.inline(F.array(*[F.struct(F.lit(s).alias("scope"), F.lit(g).alias("group"),
                                                     F.col(c).cast("bigint").alias("count")) for s, g, c in rows])))
    verdicts = (x.filter(F.col("_rec") & F.col("_o"))
                 .groupBy(F.coalesce(F.col("verification_status"), F.lit("none")).alias("group"))
                 .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
                 .select(F.lit("recent_orphan_verdict").alias("scope"), "group", "count"))
    return fixed.unionByName(verdicts)


def duplicate_audit(pages: DataFrame, expected: dict[str, int] | None = None) -> DataFrame:
    """Per export and campaign: pages, rows, distinct ids and addresses, duplicates and gap to an expected count."""
    items = flatten_pages(pages, fields=["id", "email", "campaign_id"]).withColumn("_cid", blank_to_null("campaign_id"))
    agg = items.groupBy("export_id", F.col("_cid").alias("campaign_id")).agg(
        F.count_distinct("page_id").cast("bigint").alias("pages"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("id").cast("bigint").alias("ids"),
        F.count_distinct(clean_email("email")).cast("bigint").alias("addresses"))
    if expected:
        lookup = F.create_map(*[x for kv in expected.items() for x in (F.lit(kv[0]), F.lit(int(kv[1])))])
        gap = F.try_element_at(lookup, F.col("campaign_id")).cast("bigint") - F.col("ids")
    else:
        gap = F.lit(None).cast("bigint")
    return agg.select("export_id", "campaign_id", "pages", "rows", "ids", "addresses",
                      (F.col("rows") - F.col("ids")).alias("duplicates"), gap.alias("gap"))


def repeated_pages(pages: DataFrame) -> DataFrame:
    """Per page: ids first seen on it within its export, whether it is stale, and three stale pages in a row."""
    items = flatten_pages(pages, fields=["id"]).filter(non_empty("id"))
    first = items.groupBy("export_id", "id").agg(F.min(F.struct("page_no", "page_id")).alias("_f"))
    new_per_page = first.groupBy(F.col("_f.page_id").alias("_pid")).agg(F.count(F.lit(1)).alias("_new"))
    pg = pages.select("page_id", "export_id", "page_no")
    pg = pg.join(new_per_page, pg["page_id"] == new_per_page["_pid"], "left")
    pg = pg.withColumn("new_ids", F.coalesce(F.col("_new"), F.lit(0)).cast("bigint")).withColumn("stale", F.col("new_ids") == 0)
    scanned = prefix_scan(pg, ["export_id"], [F.col("page_no").asc(), F.col("page_id").asc()],
                          F.floor(F.col("page_no") / F.lit(4096)),
                          sums={"_fresh": F.when(F.col("stale"), 0).otherwise(1)})
    scanned = lookup_at_rank(scanned, ["export_id"], "rank", 3, {"_fresh_before": "_fresh"})
    three = (F.col("rank") >= 3) & ((F.col("_fresh") - F.coalesce(F.col("_fresh_before"), F.lit(0))) == 0)
    return scanned.select("page_id", "export_id", "page_no", "new_ids", "stale", three.alias("three_in_row"))


def lead_profiles(addresses: DataFrame | None, state: DataFrame, history: DataFrame, dead_letters: DataFrame,
                  dnc: DataFrame, items: DataFrame, error_k: int = 10) -> DataFrame:
    """Everything known per address (lower-cased, trimmed): state rows, history, last errors, suppression, remote status.

    Lists are sorted arrays built per address by one aggregate over all
    sources; the error list is cut to the newest ``error_k`` per address
    before it is collected.
    """
    listed = addresses is not None
    if addresses is None:
        addresses = state.select("email")
    wanted = addresses.select(clean_email("email").alias("_addr")).filter(F.col("_addr").isNotNull()).distinct()

    def mine(df: DataFrame, restrict: bool = True) -> DataFrame:
        # Only rows of the requested addresses are grouped: a short list never aggregates the whole table.
        keyed = df.withColumn("_addr", clean_email("email"))
        return keyed.join(wanted, "_addr", "left_semi") if restrict else keyed

    state = mine(state, restrict=listed)
    history, dead_letters, dnc, items = mine(history), mine(dead_letters), mine(dnc), mine(items)
    errors = top_k_per(dead_letters, ["_addr"], [F.col("occurred_at").desc_nulls_last(), F.col("id").asc()], error_k,
                       name="_er")

    # Each source becomes rows of (address, one kind of fact); one aggregate on the address builds every list,
    # so the address is shuffled once instead of once per joined side. Sort keys lead each struct.
    newest_first = F.coalesce(-F.unix_micros("completed_at"), F.lit(9223372036854775807))
    kinds = {
        "_st": F.struct(F.col("added_at").alias("_k"), "campaign_id", "status", "lead_id", "added_at", "updated_at"),
        "_hi": F.struct(newest_first.alias("_k"), "campaign_id", "status_final", "completed_at"),
        "_er": F.struct(F.col("_er").alias("_k"), "occurred_at", "phase", "error_text"),
        "_rm": F.struct("fetched_at", "page_id", "pos", "status"),
    }
    sources = {"_st": state, "_hi": history, "_er": errors, "_rm": items}
    types = {k: sources[k].select(v).schema[0].dataType for k, v in kinds.items()}

    def part(df: DataFrame, **values) -> DataFrame:
        cols = [F.col("_addr")]
        for k, dtype in types.items():
            cols.append((values[k] if k in values else F.lit(None).cast(dtype)).alias(k))
        cols.append((values["_sup"] if "_sup" in values else F.lit(None).cast("boolean")).alias("_sup"))
        cols.append((values["_want"] if "_want" in values else F.lit(None).cast("boolean")).alias("_want"))
        return df.select(*cols)

    rows = part(state, _st=kinds["_st"], _want=F.lit(not listed))
    for df, kind in ((history, "_hi"), (errors, "_er"), (items, "_rm")):
        rows = rows.unionByName(part(df, **{kind: kinds[kind]}))
    rows = rows.unionByName(part(dnc, _sup=F.lit(True)))
    if listed:
        rows = rows.unionByName(part(wanted, _want=F.lit(True)))
    per = rows.filter(F.col("_addr").isNotNull()).groupBy("_addr").agg(
        *[F.sort_array(F.collect_list(k)).alias(k) for k in ("_st", "_hi", "_er")],
        F.max("_rm").alias("_rm"), F.bool_or("_sup").alias("_sup"), F.bool_or("_want").alias("_want"))
    per = per.filter(F.coalesce(F.col("_want"), F.lit(False)))
    return per.select(
        F.col("_addr").alias("email"),
        F.transform("_st", lambda x: F.struct(
            x["campaign_id"].alias("campaign_id"), x["status"].alias("status"), x["lead_id"].alias("lead_id"),
            x["added_at"].alias("added_at"), x["updated_at"].alias("updated_at"))).alias("states"),
        F.transform("_hi", lambda x: F.struct(
            x["campaign_id"].alias("campaign_id"), x["status_final"].alias("status_final"),
            x["completed_at"].alias("completed_at"))).alias("history"),
        F.transform("_er", lambda x: F.struct(
            x["occurred_at"].alias("occurred_at"), x["phase"].alias("phase"),
            x["error_text"].alias("error_text"))).alias("errors"),
        F.coalesce(F.col("_sup"), F.lit(False)).alias("suppressed"),
        F.col("_rm").getField("status").alias("remote_status"))
