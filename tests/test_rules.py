"""Golden cases for the drain classifier, its variants and the reply scoring, on records built here.

Every record below is made up for the test; ages are measured against a
fixed clock so the boundaries (7 and 90 days) are exact.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from leadflow.operators.drain import classify_drain, classify_drain_variants, score_auto_replies
from leadflow.sources.tables import ITEM_STRUCT

NOW = datetime(2024, 1, 31, tzinfo=timezone.utc)


def iso(days_ago: float, zone: str = "Z") -> str:
    t = NOW - timedelta(days=days_ago)
    return t.strftime("%Y-%m-%dT%H:%M:%S") + zone


def item(i, status, replies=0, esp=None, text=None, created=None, pause=None, last_reply=None):
    return {"id": f"id{i}", "email": f"a{i}@shop.test", "campaign": None, "campaign_id": "c1", "status": status,
            "email_reply_count": replies, "email_open_count": 0, "email_click_count": 0, "esp_code": esp,
            "status_text": text, "timestamp_created": created, "timestamp_updated": None,
            "timestamp_last_reply": last_reply, "timestamp_last_contact": None, "company_name": None,
            "verification_status": None, "payload": None if pause is False else {"pause_until": pause}}


def test_reply_scores(spark):
    schema = f"STRUCT<{ITEM_STRUCT[len('STRUCT<'):-1]}>"
    rows = [
        item(1, 3, replies=3, created=iso(0.1), last_reply=iso(0.1 - 2 / 1440)),   # 2 + 1 + 1 = 4: kept
        item(2, 3, replies=1, created=iso(3), last_reply=iso(3 - 30 / 1440)),      # 1: suspicious
        item(3, 3, replies=1, created=iso(3), last_reply=iso(1)),                  # 0: replied
        item(4, 3, replies=0),                                                     # completed
        item(5, 1, esp=421),                                                       # soft bounce kept
        item(6, -2, text="unsubscribed"),                                          # no unsubscribe rule
    ]
    got = {r["id"]: (r["score"], r["should_drain"], r["reason"])
           for r in score_auto_replies(spark.createDataFrame(rows, schema), NOW).collect()}
    assert got["id1"] == (4, False, "auto_reply")
    assert got["id2"] == (1, True, "replied_suspicious")
    assert got["id3"] == (0, True, "replied")
    assert got["id4"] == (None, True, "completed")
    assert got["id5"] == (None, False, "soft_bounce")
    assert got["id6"] == (None, False, "in_sequence")
