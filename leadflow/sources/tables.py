"""Typed scans of the pipeline's tables.

Every table has a declared schema. ``read_table`` checks that the stored
data carries the required columns, then projects and casts to the declared
types, so downstream plans never depend on inference. Column pruning and
filter pushdown still reach the Parquet scan because the projection is a
plain ``select``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.functions.columns import clean_email
from leadflow.session import use_utc
from leadflow.sources.buckets import SUFFIX, BucketedTable

ITEM_STRUCT = (
    "STRUCT<id: STRING, email: STRING, campaign: STRING, campaign_id: STRING, status: INT, "
    "email_reply_count: INT, email_open_count: INT, email_click_count: INT, esp_code: INT, "
    "status_text: STRING, timestamp_created: STRING, timestamp_updated: STRING, "
    "timestamp_last_reply: STRING, timestamp_last_contact: STRING, company_name: STRING, "
    "verification_status: STRING, payload: STRUCT<pause_until: STRING>>"
)

SCHEMAS: dict[str, str] = {
    "campaigns": (
        "campaign_id STRING, segment STRING, campaign_name STRING, is_active BOOLEAN, "
        "mailboxes BIGINT, daily_sends_per_mailbox BIGINT"
    ),
    "store_leads": (
        "platform_domain STRING, email STRING, merchant_name STRING, state STRING, "
        "country_code STRING, estimated_sales_yearly BIGINT, employee_count BIGINT, "
        "product_count BIGINT, avg_price DOUBLE, klaviyo_active BOOLEAN, "
        "klaviyo_installed_at STRING, has_email BOOLEAN"
    ),
    "lead_state": (
        "email STRING, campaign_id STRING, status STRING, lead_id STRING, added_at TIMESTAMP, "
        "updated_at TIMESTAMP, last_drain_check TIMESTAMP, verification_status STRING, "
        "verification_catch_all BOOLEAN, verification_credits_used DOUBLE, verified_at TIMESTAMP, "
        "verification_attempts BIGINT, verification_triggered_at TIMESTAMP, deletion_status STRING, "
        "deletion_attempts BIGINT, deletion_last_error_code BIGINT, deletion_last_error_message STRING, "
        "last_deletion_attempt TIMESTAMP"
    ),
    "lead_history": (
        "email STRING, campaign_id STRING, sequence_name STRING, status_final STRING, "
        "completed_at TIMESTAMP, attempt_num BIGINT, created_at TIMESTAMP"
    ),
    "suppressions": (
        "id STRING, email STRING, domain STRING, source STRING, reason STRING, "
        "added_date TIMESTAMP, added_by STRING, is_active BOOLEAN"
    ),
    "blocked_addresses": "email STRING, reason STRING, added_at TIMESTAMP, source STRING",
    "dead_letters": (
        "id STRING, occurred_at TIMESTAMP, phase STRING, email STRING, campaign_id STRING, "
        "payload STRING, http_status BIGINT, error_text STRING, retry_count BIGINT"
    ),
    "export_pages": (
        "page_id BIGINT, export_id BIGINT, campaign_filter STRING, page_no INT, "
        f"fetched_at TIMESTAMP, items ARRAY<{ITEM_STRUCT}>, "
        "next_starting_after STRING"
    ),
    "lead_lookups": (
        "response_id bigint, run_id string, seq bigint, ts timestamp, lead_id string, campaign_id string, status_code int, "
        "text string"
    ),
    "merchants": (
        "domain string, contact_email string, verified boolean, annual_revenue bigint, location string, country_code string"
    ),
    "api_responses": (
        "response_id BIGINT, run_id STRING, seq BIGINT, ts TIMESTAMP, phase STRING, email STRING, "
        "lead_id STRING, campaign_id STRING, status_code INT, text STRING"
    ),
    "run_inventory": (
        "count_id BIGINT, run_id STRING, counted_at TIMESTAMP, campaign_id STRING, status INT, leads BIGINT"
    ),
    "verification_results": (
        "email STRING, lead_id STRING, ts TIMESTAMP, verification_status STRING, "
        "catch_all BOOLEAN, credits_used DOUBLE"
    ),
    "domain_checks": "domain STRING, has_mx BOOLEAN, has_a BOOLEAN, checked_at TIMESTAMP",
    "lead_events": (
        "event_id BIGINT, event_type STRING, ts TIMESTAMP, received_at TIMESTAMP, email STRING, "
        "lead_id STRING, campaign_id STRING, new_status STRING, esp_code INT, message_text STRING"
    ),
}

# Columns a table may lack: older state tables predate the verification,
# deletion and drain-check columns, which the schema upgrade adds.
OPTIONAL_COLUMNS: dict[str, set[str]] = {
    "lead_state": {
        "last_drain_check", "verification_status", "verification_catch_all",
        "verification_credits_used", "verified_at", "verification_attempts",
        "verification_triggered_at", "deletion_status", "deletion_attempts",
        "deletion_last_error_code", "deletion_last_error_message", "last_deletion_attempt",
    },
}

# Columns that partition a stored table; they are kept where present, so that filters on them skip whole folders.
PARTITION_COLUMNS: dict[str, str] = {"dead_letters": "date"}
# Tables of which a run writes a whole next version.
VERSIONED = ("lead_state", "lead_history", "suppressions", "blocked_addresses", "dead_letters")


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str, allow_missing: bool = False) -> DataFrame:
    """Project ``df`` onto the declared schema of ``name``, rejecting missing columns."""
    schema = schema_of(name)
    if df.schema == schema:
        return df
    present = set(df.columns)
    optional = OPTIONAL_COLUMNS.get(name, set()) if allow_missing else set()
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in optional]
    if missing:
        raise ValueError(f"table {name} lacks required columns: {', '.join(missing)}")
    cols = []
    stored = dict(df.dtypes)
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif stored[field.name] == field.dataType.simpleString():
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    if PARTITION_COLUMNS.get(name) in present:
        cols.append(F.col(PARTITION_COLUMNS[name]))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               allow_missing: bool = False) -> DataFrame:
    """Typed scan of table ``name`` stored under ``root``."""
    use_utc(spark)
    return read_path(spark, table_path(root, name), name, fmt, allow_missing)


def read_path(spark: SparkSession, path: str, name: str, fmt: str = "parquet", allow_missing: bool = False) -> DataFrame:
    """Typed scan of a table ``name`` stored at ``path``."""
    return conform(spark.read.format(fmt).load(path), name, allow_missing=allow_missing)


def state_buckets(spark: SparkSession, path: str) -> BucketedTable:
    """The tracked state in buckets by address, under a path that ends in ``SUFFIX``."""
    return BucketedTable(spark, path, schema_of("lead_state"), clean_email("email"))


class Tables:
    """Lazy, typed access to the tables stored under one folder.

    ``earlier`` holds the paths that earlier runs returned; the next versions of tables among them replace the folder's.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", earlier: Mapping[str, str] | None = None):
        use_utc(spark)
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.newer = {name: path for name, path in (earlier or {}).items() if name in VERSIONED}

    def read(self, name: str, allow_missing: bool = False) -> DataFrame:
        if name in self.newer:
            if self.newer[name].endswith(SUFFIX):
                return state_buckets(self.spark, self.newer[name]).read()
            return read_path(self.spark, self.newer[name], name, allow_missing=allow_missing)
        return read_table(self.spark, self.root, name, self.fmt, allow_missing=allow_missing)

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    @cached_property
    def campaigns(self) -> DataFrame:
        return self.read("campaigns")

    @cached_property
    def leads(self) -> DataFrame:
        return self.read("store_leads")

    @cached_property
    def state(self) -> DataFrame:
        return self.read("lead_state", allow_missing=True)

    @cached_property
    def history(self) -> DataFrame:
        return self.read("lead_history")

    @cached_property
    def dnc(self) -> DataFrame:
        return self.read("suppressions")

    @cached_property
    def blocked(self) -> DataFrame:
        return self.read("blocked_addresses")

    @cached_property
    def dead_letters(self) -> DataFrame:
        return self.read("dead_letters")

    @cached_property
    def pages(self) -> DataFrame:
        return self.read("export_pages")

    @cached_property
    def responses(self) -> DataFrame:
        return self.read("api_responses")

    @cached_property
    def lookups(self) -> DataFrame:
        return self.read("lead_lookups")

    @cached_property
    def merchants(self) -> DataFrame:
        return self.read("merchants")

    @cached_property
    def run_inventory(self) -> DataFrame:
        return self.read("run_inventory")

    @cached_property
    def verdicts(self) -> DataFrame:
        return self.read("verification_results")

    @cached_property
    def domain_facts(self) -> DataFrame:
        return self.read("domain_checks")

    @cached_property
    def events(self) -> DataFrame:
        return self.read("lead_events")
