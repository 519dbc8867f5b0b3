"""Archives and their index: round trips, copies and order."""

from __future__ import annotations

import base64
import hashlib
import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadflow.llm import warc
from leadflow.session import new_run_dir

SCHEMA = "page_id long, url string, html string, payload string, first long, at timestamp"


def made_up_pages():
    """Pages with copies, line breaks at their ends, text that looks like a record, and odd rows."""
    rng = random.Random(2)
    odd = [None, "", "\r\n", "x\r\n\r\n", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "WARC/1.1\r\n", "é漢😀\0", "\r\n\r\nWWARC/1.1\r"]
    html = [*odd, *("<p>" + "ab\r\n" * rng.randrange(400) for _ in range(700)), *odd, *["copy\r\n"] * 150]
    urls = [None, "http://www.b.example:80/x\r\ny?q=1", "https://a.b.example/é", "no url", "http://b.example/x"]
    rows = [(i, rng.choice(urls), h, "p", 1, None) for i, h in enumerate(html)]
    rng.shuffle(rows)
    return rows


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_round_trip(spark, compression):
    rows, path = made_up_pages(), new_run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), path, F.timestamp_seconds(F.col("page_id")), compression)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")  # records lie across splits
    try:
        got = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first = {}
    for i, _, html, *_ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", i)
    assert len(got) == len(rows)
    for i, url, html, *_ in rows:
        r, own = got[f"<page:{i}>"], first[html or ""]
        assert r.url == (url and url.replace("\r\n", "%0D%0A"))
        assert (r.payload_digest, r.payload_bytes, r.captured_at.timestamp()) == (digest(html), len((html or "").encode()), i)
        assert (r.record_type, r.refers_to, r.payload) == (("response", None, (html or "").encode()) if own == i else ("revisit", f"<page:{own}>", None))


def test_rows_without_or_with_repeated_ids_are_stored(spark):
    rows = [(None, None, "a", "", 0, None), (None, None, "a", "", 0, None), (4, None, "a", "", 0, None), (4, None, "a", "", 0, None), (5, None, "a", "", 0, None)]
    path = new_run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), path)
    assert sorted((r.record_id, r.record_type) for r in warc.read_archives(spark, path).collect()) == [("<page:4>", "response")] * 2 + [("<page:5>", "revisit")] + [("<page:>", "response")] * 2


def test_files_hold_plain_records(spark):
    path = new_run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([(7, "http://a.example/", "<p>é", "", 0, None)], SCHEMA).coalesce(1), path)
    (file,) = Path(path.removeprefix("file:")).glob("part-*")
    head, answer, html, end = file.read_bytes().split(b"\r\n\r\n", 3)
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and html == "<p>é".encode() and end == b""
    assert f"Content-Length: {len(answer) + 4 + len(html)}".encode() in head.split(b"\r\n")


def test_index_is_in_global_order(spark, monkeypatch):
    monkeypatch.setattr(warc, "_RUN_ROWS", 30)
    monkeypatch.setattr(warc, "_RANGE_ROWS", 100)
    rng = random.Random(4)
    rows = [(f"r{i}", rng.choice([None, *(f"http://www{rng.randrange(3) or ''}.h{k}.example/p" for k in range(9))]), rng.randrange(50), i) for i in range(900)]
    records = spark.createDataFrame(rows, "record_id string, url string, at long, part int").withColumnRenamed("part", "size").withColumn("captured_at", F.timestamp_seconds("at"))
    got = sorted(warc.capture_index(records.repartition(5)).withColumn("url_key", warc.url_key(F.col("url"))).collect(), key=lambda r: (r.part, r.place))
    keys = [(r.url_key, r.at, r.record_id) for r in got]
    assert keys == sorted(keys) and {(r.record_id, r.url, r["at"], r["size"]) for r in got} == set(rows) and len(got) == len(rows)
    assert len({r.part for r in got}) > 5


def test_url_keys(spark):
    urls = ["HTTP://WWW2.Shop.example:8080/A?b#c", "http://x.example", None, "nothing"]
    got = spark.createDataFrame([(u,) for u in urls], "url string").select(warc.url_key(F.col("url"))).collect()
    assert [r[0] for r in got] == ["example,shop)/a?b#c", "example,x)", ")", "nothing)"]


@given(st.lists(st.lists(st.integers(0, 9)), max_size=9))
def test_loser_tree_merges_in_order(runs):
    runs = [sorted(r) for r in runs]
    assert list(warc.merged(runs)) == [(r, i) for _, r, i in sorted((x, r, i) for r, run in enumerate(runs) for i, x in enumerate(run))]


def test_empty_table(spark):
    path = new_run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([], SCHEMA), path)
    assert warc.capture_index(warc.read_archives(spark, path).drop("payload")).count() == 0
