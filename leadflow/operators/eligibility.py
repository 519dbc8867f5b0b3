"""Who may be contacted, who is ready to enrol, and in which order.

The pool is filtered with anti joins against de-duplicated key sets, never
with an OR join (which Spark can only plan as a nested loop). The key sets
are much smaller than the pool; Spark broadcasts them when their measured
size is under the broadcast threshold and shuffles otherwise, and adaptive
execution splits a skewed pool partition (one shared agency inbox on many
stores) across tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.config import DEFAULT_POLICY
from leadflow.functions.columns import (ago, clean_email, date_lit, non_empty, parse_strict_utc,
                                        strip_blanks)
from leadflow.operators.dedup import keep_first, top_k

ROLE_PREFIXES = ["info", "support", "help", "sales", "hello", "admin", "contact", "team", "noreply", "no-reply"]
CONTACTABLE_SYNTAX = r"^[a-z0-9._%+\-]+@[a-z0-9.\-]+\.[a-z]{2,}\z"
CONTACTABLE_ROLE = r"^(" + "|".join(p.replace("-", r"\-") for p in ROLE_PREFIXES) + r")@"


def active_suppressions(dnc: DataFrame) -> DataFrame:
    """Active do-not-contact rows (``is_active`` true or NULL), address and domain lower-cased."""
    return dnc.filter(F.coalesce(F.col("is_active"), F.lit(True))).select(
        "id", F.lower("email").alias("email"), F.lower("domain").alias("domain"),
        "source", "reason", "added_date", F.lit(True).alias("is_active"))


def suppression_keys(dnc: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Active suppressed addresses and domains, one column ``key`` each; a key may repeat.

    They are for semi and anti joins. Without a ``distinct`` below such a
    join, adaptive execution can split an address that many rows share.
    """
    act = active_suppressions(dnc)
    emails = act.select(F.col("email").alias("key")).filter(F.col("key").isNotNull())
    domains = act.select(F.col("domain").alias("key")).filter(F.col("key").isNotNull())
    return emails, domains


def eligible_leads(leads: DataFrame, dnc: DataFrame) -> DataFrame:
    """Pool rows with an address and the e-mail tool active, not suppressed by address or domain."""
    base = leads.filter(F.col("email").isNotNull() & F.coalesce(F.col("klaviyo_active"), F.lit(False)))
    emails, domains = suppression_keys(dnc)
    emails = emails.withColumnRenamed("key", "_sup_email")
    domains = domains.withColumnRenamed("key", "_sup_domain")
    out = base.join(emails, clean_email(base["email"]) == emails["_sup_email"], "left_anti")
    return out.join(domains, F.lower(out["platform_domain"]) == domains["_sup_domain"], "left_anti")


def assign_segment(sales: Column | str, threshold: int, null_as: str = "Midsize") -> Column:
    """``SMB`` below the sales threshold, else ``Midsize``; NULL sales become ``null_as``."""
    sales = F.col(sales) if isinstance(sales, str) else sales
    return F.when(sales.isNull(), F.lit(null_as)).when(sales < F.lit(threshold), F.lit("SMB")).otherwise(F.lit("Midsize"))


def busy_addresses(state: DataFrame, history: DataFrame, now: datetime, cooldown_days: int) -> DataFrame:
    """Lower-cased addresses active in a sequence or finished within the cooldown (column ``key``, which may repeat)."""
    active = state.filter(F.col("status") == "active").select(F.lower("email").alias("key"))
    recent = history.filter(F.col("completed_at") > ago(now, days=cooldown_days)).select(F.lower("email").alias("key"))
    return active.unionByName(recent).filter(F.col("key").isNotNull())


def flag_ready(eligible: DataFrame, state: DataFrame, history: DataFrame, now: datetime,
               cooldown_days: int = DEFAULT_POLICY.cooldown_days) -> DataFrame:
    """Eligible rows with ``is_ready``: not active and not in cooldown (a left join, no fan-out)."""
    busy = busy_addresses(state, history, now, cooldown_days).withColumnRenamed("key", "_busy").distinct()
    joined = eligible.join(busy, F.lower(eligible["email"]) == busy["_busy"], "left")
    return joined.withColumn("is_ready", F.col("_busy").isNull()).drop("_busy")


def ready_leads(eligible: DataFrame, state: DataFrame, history: DataFrame, now: datetime,
                threshold: int = DEFAULT_POLICY.segment_threshold,
                cooldown_days: int = DEFAULT_POLICY.cooldown_days) -> DataFrame:
    """Eligible rows not active and not finished in the cooldown, lower-cased, with ``sequence_target``.

    A completion exactly ``cooldown_days`` ago is already ready again. Rows
    are not de-duplicated.
    """
    busy = busy_addresses(state, history, now, cooldown_days).withColumnRenamed("key", "_busy")
    out = eligible.join(busy, F.lower(eligible["email"]) == busy["_busy"], "left_anti")
    return (out.withColumn("platform_domain", F.lower("platform_domain"))
               .withColumn("email", F.lower("email"))
               .withColumn("sequence_target", assign_segment("estimated_sales_yearly", threshold)))


def tier_of(installed_at: Column | str, now: datetime) -> Column:
    """``HOT`` within 90 calendar days of today, ``WARM`` within 365, else ``COLD`` (NULL too)."""
    d = F.to_date(F.col(installed_at) if isinstance(installed_at, str) else installed_at)
    today = date_lit(now)
    return (F.when(d >= F.date_sub(today, 90), F.lit("HOT"))
             .when(d >= F.date_sub(today, 365), F.lit("WARM"))
             .otherwise(F.lit("COLD")))


def priority_tiers(leads: DataFrame, now: datetime) -> DataFrame:
    """Install time (strict ``YYYY-MM-DDTHH:MM:SSZ`` only) and priority tier per lead row."""
    return (leads.withColumn("installed_at", parse_strict_utc("klaviyo_installed_at"))
                 .withColumn("tier", tier_of("installed_at", now)))


def selection_order(address: str = "email") -> list[Column]:
    """Newest install first (NULL last), then a stable hash of the address, then the domain."""
    return [F.col("installed_at").desc_nulls_last(), F.md5(F.col(address)).asc(), F.col("platform_domain").asc()]


def select_leads(ready: DataFrame, now: datetime, k: int = DEFAULT_POLICY.leads_per_run) -> DataFrame:
    """The best ``k`` ready leads with rank and tier; ties are broken by a hash, not at random."""
    candidates = priority_tiers(ready.filter(non_empty("email")), now)
    return top_k(candidates, selection_order(), k)


def filter_contactable(eligible: DataFrame) -> DataFrame:
    """Eligible rows whose lower-cased, untrimmed address is well formed and not a role account."""
    addr = F.lower("email")
    return eligible.filter(non_empty("email") & addr.rlike(CONTACTABLE_SYNTAX) & ~addr.rlike(CONTACTABLE_ROLE))


def pool_summary(eligible: DataFrame, state: DataFrame, history: DataFrame, now: datetime,
                 threshold: int = DEFAULT_POLICY.segment_threshold) -> DataFrame:
    """Eligible and ready counts, ready per segment and per tier, from one pass over the pool."""
    flagged = priority_tiers(flag_ready(eligible, state, history, now), now)
    ready = F.col("is_ready")
    sales = F.col("estimated_sales_yearly")
    measures = [
        ("eligible", "all", F.lit(True)),
        ("ready", "all", ready),
        ("segment", "SMB", ready & (sales < threshold)),
        ("segment", "Midsize", ready & (sales >= threshold)),
        ("tier", "HOT", ready & (F.col("tier") == "HOT")),
        ("tier", "WARM", ready & (F.col("tier") == "WARM")),
        ("tier", "COLD", ready & (F.col("tier") == "COLD")),
    ]
    counts = flagged.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, (_, _, cond) in enumerate(measures)])
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(v).alias("value"), F.col(f"c{i}").cast("bigint").alias("count"))
                     for i, (m, v, _) in enumerate(measures)])
    return counts.select(F.inline(rows))


def explain_eligibility(addresses: DataFrame | None, leads: DataFrame, dnc: DataFrame, state: DataFrame,
                        history: DataFrame, blocked: DataFrame, now: datetime,
                        threshold: int = DEFAULT_POLICY.segment_threshold,
                        cooldown_days: int = DEFAULT_POLICY.cooldown_days) -> DataFrame:
    """Per address, each reason it is or is not ready.

    ``addresses`` has a column ``email``; by default every distinct address
    of the pool. All sides are unioned and reduced by one aggregate on the
    address, so nothing fans out and the address is shuffled once.
    """
    listed = addresses is not None
    if addresses is None:
        addresses = leads.select(clean_email("email").alias("email"))
    wanted = addresses.select(clean_email("email").alias("email")).filter(F.col("email").isNotNull()).distinct()
    if listed:
        # Rows of other addresses cannot change any answer, so a short list only groups its own rows.
        keys = wanted.select(F.col("email").alias("_want"))

        def mine(df: DataFrame) -> DataFrame:
            return df.join(keys, clean_email(df["email"]) == keys["_want"], "left_semi")

        leads, state, history, blocked = mine(leads), mine(state), mine(history), mine(blocked)

    # Every side becomes rows of (address, facts) in one union, reduced by a single aggregate on the address:
    # one shuffle of the combined rows instead of a shuffle per joined side.
    facts = {"_in_source": "boolean", "_has_email": "boolean", "_install": "date", "_sales": "bigint",
             "_suppressed": "boolean", "_blocked": "boolean", "_enrolled": "boolean", "_completed": "timestamp",
             "_ready": "boolean", "_wanted": "boolean"}

    def side(df: DataFrame, addr, **values) -> DataFrame:
        cols = [addr.alias("_addr")]
        for name, dtype in facts.items():
            cols.append((values[name] if name in values else F.lit(None)).cast(dtype).alias(name))
        return df.select(*cols)

    sup_emails, sup_domains = suppression_keys(dnc)
    lead_rows = leads.select(clean_email("email").alias("_addr"), F.lower("platform_domain").alias("_dom"))
    by_domain = lead_rows.join(sup_domains, lead_rows["_dom"] == sup_domains["key"], "left_semi")
    ready = ready_leads(eligible_leads(leads, dnc), state, history, now, threshold, cooldown_days)
    parts = [
        side(leads, clean_email("email"), _in_source=F.lit(True),
             _has_email=F.coalesce(F.col("has_email"), F.lit(False)),
             _install=F.to_date(parse_strict_utc("klaviyo_installed_at")), _sales=F.col("estimated_sales_yearly")),
        side(sup_emails, F.col("key"), _suppressed=F.lit(True)),
        side(by_domain, F.col("_addr"), _suppressed=F.lit(True)),
        side(blocked, clean_email("email"), _blocked=F.lit(True)),
        side(state.filter(F.col("status") == "active"), clean_email("email"), _enrolled=F.lit(True)),
        side(history, clean_email("email"), _completed=F.col("completed_at")),
        side(ready, strip_blanks("email"), _ready=F.lit(True)),
    ]
    if listed:
        parts.append(side(wanted, F.col("email"), _wanted=F.lit(True)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    per = rows.filter(F.col("_addr").isNotNull()).groupBy("_addr").agg(
        *[(F.max(n) if facts[n] in ("date", "bigint", "timestamp") else F.bool_or(n)).alias(n) for n in facts])
    wanted_flag = F.col("_wanted") if listed else F.col("_in_source")
    out = per.filter(F.coalesce(wanted_flag, F.lit(False)))
    today = date_lit(now)
    in_source = F.coalesce(F.col("_in_source"), F.lit(False))
    return out.select(
        F.col("_addr").alias("email"),
        in_source.alias("in_source"),
        F.coalesce(F.col("_has_email"), F.lit(False)).alias("has_email"),
        F.datediff(today, F.col("_install")).cast("int").alias("install_days"),
        F.when(in_source, assign_segment("_sales", threshold)).alias("segment"),
        F.coalesce(F.col("_suppressed"), F.lit(False)).alias("suppressed"),
        F.coalesce(F.col("_blocked"), F.lit(False)).alias("blocked"),
        F.coalesce(F.col("_enrolled"), F.lit(False)).alias("enrolled"),
        F.col("_completed").alias("last_completed"),
        F.coalesce(F.datediff(today, F.to_date("_completed")) < cooldown_days, F.lit(False)).alias("in_cooldown"),
        F.coalesce(F.col("_ready"), F.lit(False)).alias("ready"),
    )


def ready_merchants(merchants: DataFrame, state: DataFrame, history: DataFrame, dnc: DataFrame, now: datetime,
                    threshold: int = DEFAULT_POLICY.segment_threshold,
                    cooldown_days: int = DEFAULT_POLICY.cooldown_days) -> DataFrame:
    """Ready pool of a merchant directory (``domain``, ``contact_email``, ``verified``, ...), one row per shop.

    Verified merchants with an address whose address and domain aren't
    suppressed, that finished no sequence within the cooldown, and that are either untracked or
    tracked only after a failed verification. Of a shop's repeated listings the one with the largest revenue counts.
    Addresses compare lower-trimmed, and an unknown revenue counts as SMB.
    """
    base = merchants.withColumn("email", clean_email("contact_email"))
    base = base.filter(F.coalesce(F.col("verified"), F.lit(False)) & non_empty("email"))
    base = keep_first(base, ["domain"], [F.col("annual_revenue").desc_nulls_last(), F.col("email").asc(),
                                         F.col("location").asc_nulls_last(), F.col("country_code").asc_nulls_last()])
    tracked = state.groupBy(clean_email("email").alias("_st_email")).agg(
        F.bool_or(F.coalesce(F.col("status") == "verification_failed", F.lit(False))).alias("_failed_verification"))
    tracked = tracked.filter(~F.col("_failed_verification")).select(F.col("_st_email").alias("_key"))
    active = active_suppressions(dnc)
    recent = history.filter(F.col("completed_at") > ago(now, days=cooldown_days)).select(clean_email("email").alias("_key"))
    busy = tracked.unionByName(recent).unionByName(active.select(clean_email("email").alias("_key")))
    out = base.join(busy.filter(F.col("_key").isNotNull()), base["email"] == F.col("_key"), "left_anti")
    domains = active.select(F.lower("domain").alias("_domain")).filter(non_empty("_domain"))
    out = out.join(domains, F.lower(out["domain"]) == domains["_domain"], "left_anti")
    return out.select("domain", "email", assign_segment(F.coalesce(F.col("annual_revenue"), F.lit(0)), threshold).alias("sequence_target"),
                      "annual_revenue", "location", "country_code")


def rollout_sample(leads: DataFrame, pct: int = 10, enabled: bool = True) -> DataFrame:
    """A stable sample: the first 8 hex digits of ``md5(email)`` as an integer, mod 100, below ``pct``."""
    bucket = (F.conv(F.substring(F.md5("email"), 1, 8), 16, 10).cast("bigint") % 100).cast("int")
    out = leads.filter(F.col("email").isNotNull()).withColumn("bucket", bucket).filter(F.col("bucket") < pct)
    return out if enabled else out.limit(0)


def suppressed_addresses(dnc: DataFrame, blocked: DataFrame) -> DataFrame:
    """Distinct lower-cased addresses of both lists, with which list holds each (``is_active`` ignored)."""
    a = dnc.select(F.lower("email").alias("email"), F.lit(True).alias("in_dnc"), F.lit(False).alias("in_blocked"))
    b = blocked.select(F.lower("email").alias("email"), F.lit(False).alias("in_dnc"), F.lit(True).alias("in_blocked"))
    return (a.unionByName(b).filter(F.col("email").isNotNull())
             .groupBy("email").agg(F.bool_or("in_dnc").alias("in_dnc"), F.bool_or("in_blocked").alias("in_blocked")))


def failed_but_ready(ready: DataFrame, state: DataFrame, now: datetime) -> DataFrame:
    """How many ready rows carry a failed verdict from the last 24 hours."""
    failed = (state.filter((F.col("verified_at") > ago(now, hours=24)) & F.col("verification_status").isNotNull()
                           & ~F.col("verification_status").isin("", "valid", "accept_all"))
                   .select(F.lower("email").alias("_failed")))
    hit = ready.join(failed, ready["email"] == failed["_failed"], "left_semi")
    return hit.agg(F.count(F.lit(1)).cast("bigint").alias("ready_with_failed_verdict"))
