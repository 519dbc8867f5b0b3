"""Exported sequencer pages as lead rows.

The sequencer's export is cursor-paged; each stored row is one fetched page
holding an array of lead records. ``flatten_pages`` turns pages into one
row per record with its page and position. ``posexplode`` is a generator:
it runs inside the scan's stage and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.columns import blank_to_null, is_blank, non_empty, parse_zoned
from leadflow.operators.dedup import keep_first

ITEM_FIELDS = [
    "id", "email", "campaign", "campaign_id", "status", "email_reply_count", "email_open_count",
    "email_click_count", "esp_code", "status_text", "timestamp_created", "timestamp_updated",
    "timestamp_last_reply", "timestamp_last_contact", "company_name", "verification_status", "payload",
]
PAGE_COLUMNS = ["page_id", "export_id", "campaign_filter", "page_no", "fetched_at", "items"]


def flatten_pages(pages: DataFrame, campaign: str | None = None, fields: Sequence[str] = ITEM_FIELDS) -> DataFrame:
    """One row per exported record with ``page_id``, ``export_id``, ``page_no``, ``fetched_at`` and ``pos``.

    Only the record ``fields`` asked for are read: each is taken as an array
    of that field (``items.<field>``), which Parquet scans prune to the
    nested column, and the arrays are zipped back into records before the
    explode. ``campaign`` keeps only records of that campaign: the export
    API ignores its own campaign filter, so the filter is applied here.
    """
    missing = [c for c in PAGE_COLUMNS if c not in pages.columns]
    if missing:
        raise ValueError(f"export pages lack required columns: {', '.join(missing)}")
    fields = list(dict.fromkeys(list(fields) + (["campaign_id"] if campaign is not None else [])))
    zipped = F.arrays_zip(*[F.col("items").getField(f).alias(f) for f in fields])
    exploded = pages.select(
        "page_id", "export_id", "page_no", "fetched_at",
        F.posexplode(zipped).alias("pos", "item"))
    items = exploded.select(
        "page_id", "export_id", "page_no", "fetched_at", F.col("pos").cast("int").alias("pos"),
        *[F.col("item").getField(f).alias(f) for f in fields])
    if campaign is not None:
        items = items.filter(F.col("campaign_id") == F.lit(campaign))
    return items


class Ingested(NamedTuple):
    leads: DataFrame
    quarantine: DataFrame


def ingest_pages(pages: DataFrame, campaign: str | None = None) -> Ingested:
    """Typed lead rows of an export, and the records that carry no id.

    ``campaign_id`` falls back to the record's ``campaign`` name field, with
    ``''`` read as NULL; ``created_at`` parses only zoned ISO text; ``paused``
    is true when ``payload.pause_until`` is set and non-empty.
    """
    items = flatten_pages(pages, campaign)
    typed = items.select(
        "page_id", "export_id", "page_no", "pos", "id", "email",
        F.coalesce(blank_to_null("campaign_id"), blank_to_null("campaign")).alias("campaign_id"),
        "status", "email_reply_count", "esp_code", "status_text",
        parse_zoned("timestamp_created").alias("created_at"),
        non_empty(F.col("payload").getField("pause_until")).alias("paused"),
    )
    has_id = non_empty("id")
    quarantine = items.filter(~has_id).select(
        "page_id", "export_id", "page_no", "pos", F.lit("missing_id").alias("reason"),
        F.to_json(F.struct(*[F.col(f) for f in ITEM_FIELDS]), {"ignoreNullFields": "false"}).alias("record"))
    return Ingested(typed.filter(has_id), quarantine)


def latest_items(pages: DataFrame, fields: Sequence[str] = ITEM_FIELDS) -> DataFrame:
    """One record per non-empty id: the one from the most recently fetched page."""
    fields = list(dict.fromkeys(["id"] + list(fields)))
    items = flatten_pages(pages, fields=fields).filter(non_empty("id"))
    return keep_first(items, ["id"], [F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("pos").desc()])


def orphan_condition():
    """Records whose ``campaign_id`` and ``campaign`` are both NULL or ''."""
    return is_blank("campaign_id") & is_blank("campaign")
