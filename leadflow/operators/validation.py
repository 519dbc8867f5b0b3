"""Address validation over a whole table, with domain lookups as a joined table.

Both validators are column expressions plus one left join to the domain
facts, which are pre-reduced to one row per domain. Free-mail domains make
that join skewed; the facts table has one row per domain, so Spark
broadcasts it while its measured size allows and adaptive execution splits
hot partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.columns import clean_email

ADDRESS_SYNTAX = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"

# Disposable-mail domains the first validator rejects.
DISPOSABLE_DOMAINS = ["10minutemail.com", "guerrillamail.com", "mailinator.com", "tempmail.org", "temp-mail.org",
                      "throwaway.email", "getnada.com", "maildrop.cc", "33mail.com", "yopmail.com"]
# Role-account local parts the first validator marks risky.
ROLE_ACCOUNTS = ["info", "admin", "support", "help", "sales", "contact", "webmaster", "postmaster", "noreply",
                 "no-reply", "marketing"]
# Hosting platforms whose domains accept any address: exact names, then substrings.
CATCH_ALL_DOMAINS = ["shopify.com", "myshopify.com", "wordpress.com", "wix.com"]
CATCH_ALL_FRAGMENTS = ["shopify", "wordpress", "wix", "squarespace", "weebly", "godaddy", "bluehost"]
# Local parts that look generated: letters then digits, digits around letters, test accounts.
SUSPICIOUS_WHOLE = [r"^[a-z]{1,2}\d{4,}$", r"^\d+[a-z]{1,2}\d+$", r"^(test|temp|fake)\d*$"]

# The second validator's lists.
RISK_DISPOSABLE_DOMAINS = ["10minutemail.com", "guerrillamail.com", "mailinator.com", "tempmail.org",
                           "temp-mail.org", "throwaway.email", "getnada.com", "maildrop.cc", "33mail.com"]
RISK_ROLE_ACCOUNTS = ["info", "admin", "support", "help", "sales", "contact", "webmaster", "postmaster", "noreply",
                      "no-reply"]
RISK_CATCH_ALL_DOMAINS = ["shopify.com", "wordpress.com", "wix.com", "squarespace.com"]
FREE_MAIL_DOMAINS = ["gmail.com", "yahoo.com", "hotmail.com", "outlook.com"]


def _parts(address: Column) -> tuple[Column, Column]:
    return F.substring_index(address, "@", 1), F.substring_index(address, "@", -1)


def syntax_ok(address: Column) -> Column:
    """Well-formed address: pattern, no ``..``, no leading or trailing dot, local <= 64, domain <= 255."""
    local, domain = _parts(address)
    ok = (address.rlike(ADDRESS_SYNTAX) & ~address.contains("..") & ~address.startswith(".")
          & ~address.endswith(".") & (F.length(local) <= 64) & (F.length(domain) <= 255))
    return F.coalesce(ok, F.lit(False))


def digit_share(local: Column) -> Column:
    return F.try_divide(F.regexp_count(local, F.lit(r"\d")).cast("double"), F.length(local).cast("double"))


def domain_ok_facts(domain_facts: DataFrame) -> DataFrame:
    """One row per domain: ``_dom`` and whether it has a mail exchanger or an address record."""
    return domain_facts.groupBy(F.lower("domain").alias("_dom")).agg(
        F.bool_or(F.coalesce(F.col("has_mx"), F.lit(False)) | F.coalesce(F.col("has_a"), F.lit(False))).alias("_domain_ok"))


def _with_address(df: DataFrame, domain_facts: DataFrame) -> DataFrame:
    addressed = df.filter(F.col("email").isNotNull()).withColumn("address", clean_email("email"))
    addressed = addressed.withColumn("_local", _parts(F.col("address"))[0]).withColumn("_domain", _parts(F.col("address"))[1])
    facts = domain_ok_facts(domain_facts)
    joined = addressed.join(facts, addressed["_domain"] == facts["_dom"], "left")
    return joined.withColumn("_domain_ok", F.coalesce(F.col("_domain_ok"), F.lit(False))).drop("_dom")


def _send(status: Column, allow_catch_all: bool, allow_risky: bool) -> Column:
    return (F.when(status == "valid", F.lit(True)).when(status == "invalid", F.lit(False))
             .when(status == "risky", F.lit(allow_risky)).when(status == "accept_all", F.lit(allow_catch_all)))


def validate_addresses(df: DataFrame, domain_facts: DataFrame, allow_catch_all: bool = True,
                       allow_risky: bool = False) -> DataFrame:
    """Adds ``address``, ``status``, ``reason`` and ``should_send`` to every row with an address."""
    x = _with_address(df, domain_facts)
    a, local, domain = F.col("address"), F.col("_local"), F.col("_domain")
    suspicious = local.rlike(r"\d{6,}") | ((F.length(local) > 3) & (digit_share(local) > 0.7))
    for p in SUSPICIOUS_WHOLE:
        suspicious = suspicious | local.rlike(p)
    catch_all = domain.isin(*CATCH_ALL_DOMAINS)
    for frag in CATCH_ALL_FRAGMENTS:
        catch_all = catch_all | domain.contains(frag)
    checks = [
        (~syntax_ok(a), "invalid", "bad_syntax"),
        (~F.col("_domain_ok"), "invalid", "unknown_domain"),
        (domain.isin(*DISPOSABLE_DOMAINS), "invalid", "disposable_domain"),
        (local.isin(*ROLE_ACCOUNTS), "risky", "role_account"),
        (F.coalesce(suspicious, F.lit(False)), "risky", "suspicious_local_part"),
        (F.coalesce(catch_all, F.lit(False)), "accept_all", "catch_all_domain"),
    ]
    status = reason = None
    for cond, s, r in checks:
        status = F.when(cond, F.lit(s)) if status is None else status.when(cond, F.lit(s))
        reason = F.when(cond, F.lit(r)) if reason is None else reason.when(cond, F.lit(r))
    status = status.otherwise(F.lit("valid"))
    reason = reason.otherwise(F.lit("ok"))
    return (x.withColumn("status", status).withColumn("reason", reason)
             .withColumn("should_send", _send(F.col("status"), allow_catch_all, allow_risky))
             .drop("_local", "_domain", "_domain_ok"))


def assess_address_risk(df: DataFrame, domain_facts: DataFrame, allow_catch_all: bool = True,
                        allow_risky: bool = False) -> DataFrame:
    """Adds four risk flags, ``domain_ok``, ``status`` and ``should_send`` (second validator)."""
    x = _with_address(df, domain_facts)
    a, local, domain = F.col("address"), F.col("_local"), F.col("_domain")
    suspicious = (digit_share(local) > 0.7) | local.rlike(r"\d{6,}") | local.rlike(r"[a-z]\d{4,}")
    x = (x.withColumn("disposable", F.coalesce(domain.isin(*RISK_DISPOSABLE_DOMAINS), F.lit(False)))
          .withColumn("role", F.coalesce(local.isin(*RISK_ROLE_ACCOUNTS), F.lit(False)))
          .withColumn("suspicious", F.coalesce(suspicious, F.lit(False)))
          .withColumn("free", F.coalesce(domain.isin(*FREE_MAIL_DOMAINS), F.lit(False)))
          .withColumn("domain_ok", F.col("_domain_ok")))
    status = (F.when(~syntax_ok(a) | ~F.col("domain_ok") | F.col("disposable"), F.lit("invalid"))
               .when(F.col("role") | F.col("suspicious"), F.lit("risky"))
               .when(F.coalesce(domain.isin(*RISK_CATCH_ALL_DOMAINS), F.lit(False)), F.lit("accept_all"))
               .otherwise(F.lit("valid")))
    return (x.withColumn("status", status)
             .withColumn("should_send", _send(F.col("status"), allow_catch_all, allow_risky))
             .drop("_local", "_domain", "_domain_ok"))
