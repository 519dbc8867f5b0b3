"""The verification run on made-up leads: repeated rows, missing ids and leads without an answer."""

from __future__ import annotations

from datetime import timedelta

from leadflow.config import AS_OF
from leadflow.operators.mutations import as_state_rows, touch_examined
from leadflow.plans.verify import deletion_cycle, verification_poll
from leadflow.sources.tables import schema_of

OLD = AS_OF - timedelta(days=2)
ID = "0b6f0b9e-3b1c-4f6e-9a43-2f1d8c7e5a1{}"


def state_of(spark, rows):
    fields = [f.name for f in schema_of("lead_state").fields if any(f.name in r for r in rows)]
    schema = schema_of("lead_state")
    ddl = ", ".join(f"{n} {schema[n].dataType.simpleString()}" for n in fields)
    return as_state_rows(spark.createDataFrame([tuple(r.get(n) for n in fields) for r in rows], ddl))


def empty(spark, table):
    return spark.createDataFrame([], schema_of(table))


def test_unanswered_checks_are_sent_again_and_make_room(spark):
    rows = [dict(email=f"a{i}@shop.test", lead_id=ID.format(i) if i else None, status="active", verification_status="pending",
                 verification_triggered_at=OLD, verification_attempts=0, updated_at=OLD) for i in range(3)]
    out = verification_poll(state_of(spark, rows), empty(spark, "verification_results"), AS_OF)
    assert out.requests.count() == out.polled.count() > 0
    assert out.next_state.count() == 3
    assert verification_poll(out.next_state, empty(spark, "verification_results"), AS_OF).requests.count() == 0


def test_deletions_of_repeated_rows_and_missing_ids(spark):
    lead = dict(status="active", deletion_status="queued", deletion_attempts=0, updated_at=OLD, campaign_id="c")
    twice = lead | dict(email="twice@shop.test", lead_id=ID.format(1))
    rows = [twice, twice, lead | dict(email="b@shop.test"), lead | dict(email="c@shop.test"), lead | dict(email="sent@shop.test", lead_id=ID.format(2))]
    answer = {f.name: None for f in schema_of("api_responses").fields} | dict(response_id=1, phase="delete", lead_id=ID.format(1), status_code=500, ts=OLD)
    responses = spark.createDataFrame([tuple(answer.values())], schema_of("api_responses"))
    out = deletion_cycle(state_of(spark, rows), responses, empty(spark, "blocked_addresses"), AS_OF)
    after = sorted((r.email, r.deletion_attempts) for r in out.next_state.collect())
    assert after == [("b@shop.test", 1), ("c@shop.test", 1), ("sent@shop.test", 0), ("twice@shop.test", 1), ("twice@shop.test", 1)]
    assert [r.email for r in out.requests.collect()] == ["sent@shop.test"]
    sent = out.next_state.filter("email = 'sent@shop.test'").first()
    assert sent.last_deletion_attempt is not None and sent.deletion_status == "queued"
    ids = [r.id for r in out.dead_letters.filter("email <> 'twice@shop.test'").collect()]
    assert len(ids) == len(set(ids)) == 2


def test_examined_rows_without_an_id_are_stamped(spark):
    state = state_of(spark, [dict(email="a@shop.test", campaign_id="c", lead_id=x, status="active") for x in (None, "", "id")])
    stamped = touch_examined(state, state.filter("lead_id is null"), AS_OF)
    assert stamped.count() == 3 and stamped.filter("last_drain_check is null").count() == 1
