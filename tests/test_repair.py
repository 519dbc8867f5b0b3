"""Adopting, merging, replaying and restoring on small made-up tables, and the model of automatic replies."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from leadflow.config import AS_OF
from leadflow.operators.reconcile import reconcile
from leadflow.operators.reply_model import judge, learn_replies, with_terms
from leadflow.plans.repair import merge_duplicates, replay_failures, restore_auto_replied
from leadflow.plans.runs import run_adoption, run_merge, run_replay, run_reply_model, run_restore
from leadflow.session import new_run_dir
from leadflow.sources.export import flatten_pages
from leadflow.sources.tables import Tables, read_path, schema_of


def frame(spark, table, rows):
    """Rows of a table given by some of their columns; the rest is NULL."""
    fields = schema_of(table).names
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schema_of(table))


def day(n: int):
    return AS_OF - timedelta(days=30 - n)


def test_adopted_leads_match_the_export_and_are_adopted_once(spark, small_root):
    first = run_adoption(spark, small_root, new_run_dir(spark, "adopt"), AS_OF)
    t = Tables(spark, small_root, earlier=first)
    new = spark.read.parquet(first["adopted"])
    assert new.count() > 0
    classes = reconcile(t.state, flatten_pages(t.pages)).alias("c")
    found = new.alias("n").join(classes, (F.col("n.email") == F.col("c.email")) & F.col("n.campaign_id").eqNullSafe(F.col("c.campaign_id")))
    assert {r["class"]: r["count"] for r in found.groupBy("class").count().collect()} == {"match": new.count()}
    second = run_adoption(spark, small_root, new_run_dir(spark, "adopt"), AS_OF, first)
    assert spark.read.parquet(second["adopted"]).count() == 0


def test_merged_state_keeps_ids_and_merges_once(spark, odd_root):
    paths = run_merge(spark, odd_root, new_run_dir(spark, "merge"))
    before = Tables(spark, odd_root).state
    report, after = spark.read.parquet(paths["merged"]), read_path(spark, paths["lead_state"], "lead_state")
    assert report.agg(F.sum("merged_rows")).first()[0] == before.count() > after.count() == report.count()
    assert after.exceptAll(merge_duplicates(after).next_state).count() == 0


def test_merged_row_is_the_newest_with_the_first_known_id(spark):
    rows = [{"email": "A@x.com ", "campaign_id": "c", "status": None, "updated_at": day(5), "added_at": day(2), "verification_status": "valid"},
            {"email": "a@x.com", "campaign_id": "c", "status": "active", "lead_id": "L2", "updated_at": day(4), "added_at": day(1)},
            {"email": "a@x.com", "campaign_id": "c", "status": "active", "lead_id": "L1", "last_drain_check": day(3)},
            {"email": "a@x.com", "campaign_id": None, "status": "pending"}]
    merged = merge_duplicates(frame(spark, "lead_state", rows)).next_state.filter("campaign_id = 'c'").collect()
    assert [(r.email, r.status, r.lead_id, r.verification_status) for r in merged] == [("a@x.com", None, "L2", "valid")]
    assert [c.replace(tzinfo=None) for c in (merged[0].added_at, merged[0].last_drain_check)] == [day(1).replace(tzinfo=None), day(3).replace(tzinfo=None)]


def test_operations_that_succeeded_are_not_repeated(spark):
    failed = [("drain", "a@x.com", 500), ("drain", "b@x.com", 500), ("drain", "c@x.com", 404), ("enrol", "d@x.com", 404), ("sync", "e@x.com", 500), ("enrol", None, 500),
              ("enrol", " ", None)]
    errors = frame(spark, "dead_letters", [{"id": str(i), "phase": p, "email": e, "http_status": s, "occurred_at": day(5), "payload": f"p{i}"}
                                           for i, (p, e, s) in enumerate(failed)])
    answers = frame(spark, "api_responses", [{"phase": "remove", "email": "A@x.com", "status_code": 200, "ts": day(6)},
                                             {"phase": "remove", "email": "b@x.com", "status_code": 200, "ts": day(4)},
                                             {"phase": "delete", "email": "b@x.com", "status_code": 200, "ts": day(6)}])
    replay = replay_failures(errors, answers)
    outcomes = {(r.phase, r.email): r.outcome for r in replay.operations.collect()}
    assert outcomes == {("drain", "a@x.com"): "settled", ("drain", "b@x.com"): "retry", ("drain", "c@x.com"): "settled", ("enrol", "d@x.com"): "review",
                        ("sync", "e@x.com"): "review", ("enrol", None): "review"}
    assert [(r.email, r.payload) for r in replay.requests.collect()] == [("b@x.com", "p1")]


def test_replay_writes_requests_and_reviews(spark, small_root):
    paths = run_replay(spark, small_root, new_run_dir(spark, "replay"))
    assert spark.read.parquet(paths["replay_requests"]).count() > 0 and spark.read.parquet(paths["review"]).count() > 0


def test_only_leads_without_a_human_reply_or_opt_out_return(spark):
    names = ["back", "human", "left", "listed", "blocked", "active"]
    state = [{"email": f"{n.upper()}@x.com", "campaign_id": "c", "status": "replied"} for n in names] + [{"email": "active@x.com", "campaign_id": "c", "status": "active"}]
    kinds = [(n, "auto_reply_received", "c", None) for n in names] + [("human", "reply_received", None, None), ("left", "lead_status_changed", "d", " Unsubscribed"),
                                                                     ("back", "auto_reply_received", "c", None)]
    events = [{"event_id": i, "event_type": k, "ts": day(i), "received_at": day(i), "email": f" {n}@x.com", "campaign_id": c, "new_status": s}
              for i, (n, k, c, s) in enumerate(kinds)]
    history = frame(spark, "lead_history", [{"email": e, "campaign_id": "c", "status_final": s} for e, s in
                                            [("Back@x.com", "replied"), ("back@x.com", "completed"), ("human@x.com", "replied")]])
    out = restore_auto_replied(frame(spark, "lead_state", state), frame(spark, "lead_events", events + events[:1]), frame(spark, "suppressions", [{"email": "Listed@x.com"}]),
                               frame(spark, "blocked_addresses", [{"email": "BLOCKED@x.com"}]), history)
    assert [(r.email, r.auto_replies) for r in out.leads.collect()] == [("back@x.com", 2)]
    assert [json.loads(r.body) for r in out.requests.collect()] == [{"email": "back@x.com", "campaign": "c"}]
    assert {(r.email, r.status_final) for r in out.next_history.collect()} == {("back@x.com", "completed"), ("human@x.com", "replied")}


def test_restore_leaves_other_history_alone(spark, odd_root):
    paths = run_restore(spark, odd_root, new_run_dir(spark, "restore"))
    before = Tables(spark, odd_root).history
    gone = before.exceptAll(read_path(spark, paths["lead_history"], "lead_history"))
    assert gone.filter("status_final <> 'replied'").count() == 0
    assert spark.read.parquet(paths["enrolment_requests"]).count() == spark.read.parquet(paths["restored"]).count() > 0


# ---------------------------------------------------------------- automatic replies

def replies(spark, rows):
    return frame(spark, "lead_events", [{"event_id": i, "event_type": kind, "ts": day(1), "received_at": day(1), "email": email, "message_text": text}
                                        for i, (kind, email, text) in enumerate(rows)])


def test_model_recognises_replies_of_unseen_addresses(spark, odd_root):
    paths = run_reply_model(spark, odd_root, new_run_dir(spark, "replies"))
    recall = {r.labelled: r.recall for r in spark.read.parquet(paths["reply_recall"]).collect()}
    assert recall[True] >= 0.95 and recall[False] >= 0.95
    # Made-up replies.
    new = spark.createDataFrame([(1, "I AM OUT OF OFFICE until Friday"), (2, "Who are you? Please unsubscribe me"), (3, "")], "n int, message_text string")
    judged = judge(with_terms(new), spark.read.parquet(paths["reply_model"]), ["n"])
    assert {r.n: r.automatic for r in judged.collect()} | {3: None} == {1: True, 2: False, 3: None}


@pytest.mark.parametrize("kind", ["auto_reply_received", "reply_received"])
def test_replies_of_one_type_are_all_judged_so(spark, kind):
    rows = [(kind, "a@x.com", "Hello there"), (kind, None, ""), (kind, "A@x.com", "> quoted")]
    got = learn_replies(replies(spark, rows)).judged.collect()
    assert [r.automatic for r in got] == [kind == "auto_reply_received"] * 3


def test_case_and_own_address_do_not_matter(spark):
    # Made-up replies: all automatic ones come from one address, so nothing taught the model what they look like.
    rows = [("auto_reply_received", "a@x.com", "away today")] * 3 + [("reply_received", f"{i}@x.com", "Tell me more") for i in range(30)]
    got = {r.event_id: r for r in learn_replies(replies(spark, rows)).judged.collect()}
    assert not any(got[i].automatic for i in range(3)) and len(got) == 33
    upper = {r.event_id: r.probability for r in learn_replies(replies(spark, [(k, e, t.upper()) for k, e, t in rows])).judged.collect()}
    assert upper == pytest.approx({i: r.probability for i, r in got.items()})
