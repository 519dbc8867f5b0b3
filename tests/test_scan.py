"""The chunked running scan equals a plain running sum, also across many small chunks and a dominant group."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadflow.operators.dedup import keep_first
from leadflow.operators.scan import lookup_at_rank, prefix_scan


def made_up_rows(seed: int) -> list[tuple]:
    """Attempts of made-up runs; run "hot" holds most rows, seq has gaps and repeats."""
    rnd = random.Random(seed)
    rows, rid = [], 0
    for run, n in (("hot", 700), ("a", 40), ("b", 3), (None, 25)):
        seq = 0
        for _ in range(n):
            seq += rnd.choice([0, 1, 1, 2, 5])
            rid += 1
            rows.append((run, seq, rid, rnd.choice([200, 200, 404, 429, 500, 0]), rnd.choice([None, 1, 2, 3])))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,chunk_rows,not_null", [(1, 7, False), (2, 50, False), (3, 1, False), (4, 13, True)])
def test_prefix_scan_matches_running_sums(spark, seed, chunk_rows, not_null):
    rows = made_up_rows(seed)
    if not_null:
        rows = [r for r in rows if r[0] is not None]
    df = spark.createDataFrame(rows, "run STRING, seq BIGINT, rid BIGINT, code INT, v INT")
    out = prefix_scan(df, ["run"], [F.col("seq").asc(), F.col("rid").asc()], F.floor(F.col("seq") / chunk_rows),
                      sums={"fails": F.when(F.col("code") >= 400, 1).otherwise(0), "vs": F.col("v")},
                      maxes={"vmax": F.col("v")}, keys_not_null=not_null)
    got = {r["rid"]: (r["rank"], r["fails"], r["vs"], r["vmax"]) for r in out.collect()}
    pdf = pd.DataFrame(rows, columns=["run", "seq", "rid", "code", "v"])
    pdf["run"] = pdf["run"].fillna("\0")
    pdf = pdf.sort_values(["run", "seq", "rid"])
    want = {}
    for _, g in pdf.groupby("run"):
        fails = vs = 0
        vmax = None
        for i, r in enumerate(g.itertuples(), start=1):
            fails += int(r.code >= 400)
            vs += 0 if pd.isna(r.v) else int(r.v)
            if not pd.isna(r.v):
                vmax = int(r.v) if vmax is None else max(vmax, int(r.v))
            want[r.rid] = (i, fails, vs, vmax)
    assert got == want


def test_lookup_at_rank_reads_the_row_k_earlier(spark):
    rows = made_up_rows(5)
    df = spark.createDataFrame(rows, "run STRING, seq BIGINT, rid BIGINT, code INT, v INT")
    ranked = prefix_scan(df, ["run"], [F.col("seq").asc(), F.col("rid").asc()], F.floor(F.col("seq") / 9))
    out = lookup_at_rank(ranked, ["run"], "rank", 3, {"rid_before": "rid"}).collect()
    by_rank = {(r["run"], r["rank"]): r["rid"] for r in out}
    for r in out:
        assert r["rid_before"] == by_rank.get((r["run"], r["rank"] - 3))


def test_keep_first_with_a_dominant_key(spark):
    rows = [("hot@shop.test", i, i % 17) for i in range(3000)] + [(f"u{i}@shop.test", i, 1) for i in range(200)]
    df = spark.createDataFrame(rows, "email STRING, id INT, score INT").repartition(13)
    out = keep_first(df, ["email"], [F.col("score").desc(), F.col("id").asc()]).collect()
    got = {r["email"]: r["id"] for r in out}
    assert len(got) == 201 and got["hot@shop.test"] == 16
