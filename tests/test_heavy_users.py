"""A heavy user's likes and saves are attached to their many requests without a row for each pair."""

from datetime import datetime, timedelta

from vitrine.operators import events as ev
from vitrine.operators import requests as rq
from vitrine.sources.tables import SCHEMAS


def test_heavy_users_likes_do_not_multiply_by_their_requests(spark, monkeypatch):
    monkeypatch.setattr(ev, "ROWS_PER_LIST", 4)
    start = datetime(2020, 9, 1)
    likes = [(n, f"l{n}", None, "u", f"p{n:02}", start + timedelta(minutes=n), True, "app", None) for n in range(60)]
    frames = [
        spark.createDataFrame(rows, SCHEMAS[log])
        for log, rows in (("session_events", []), ("like_events", likes), ("save_events", likes[:7]))
    ]
    context = spark.createDataFrame(
        [(f"r{n}", "s", "u", start, 5) for n in range(30)] + [("other", "s", "v", start, 5)],
        "request_id string, session_id string, user_id string, created_at timestamp, max_recent_events int",
    )
    behaviour, summary = rq.hydrate(context, *frames)
    assert behaviour.count() == 30 * (5 + 5)
    assert {r.product_id for r in behaviour.where("kind = 'like'").collect()} == {f"p{n}" for n in range(55, 60)}
    found = {r.request_id: r for r in summary.collect()}
    assert len(found) == 31 and found["other"].liked == found["other"].saved == []
    for n in range(30):
        row = found[f"r{n}"]
        assert row.liked == [f"p{k:02}" for k in reversed(range(60))]
        assert row.saved == [f"p{k:02}" for k in reversed(range(7))] and row.session_signal_count == 67


def test_event_store_is_read_before_the_results_not_for_each_of_them(spark):
    start, rows_read = datetime(2020, 9, 1), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    event = dict(session_id="s", event_timestamp=start, event_type="product_view", source_surface="home_feed", source="app")
    events = spark.createDataFrame([event | {"seq": n, "event_id": f"e{n}", "product_id": "p"} for n in range(9)], SCHEMAS["session_events"])
    none = [spark.createDataFrame([], SCHEMAS[log]) for log in ("like_events", "save_events")]
    context = spark.createDataFrame(
        [("r", "s", "u", start, 5)],
        "request_id string, session_id string, user_id string, created_at timestamp, max_recent_events int",
    )
    behaviour, summary = rq.hydrate(context, events.mapInArrow(counted, events.schema), *none)
    before = rows_read.value
    assert before > 0 and behaviour.count() == 5
    assert summary.first().event_ids == ["e8", "e7", "e6", "e5", "e4"]
    assert rows_read.value == before


def test_only_repeated_events_are_compared(spark):
    start = datetime(2020, 9, 1)
    event = dict(session_id="s", event_timestamp=start, event_type="product_view", source_surface="home_feed", source="app")
    sent = [(1, "e1", "a"), (2, "e2", "b"), (3, "e1", "c"), (4, "e3", "d"), (5, "e3", "d"), (6, None, "x")]
    events = spark.createDataFrame(
        [event | {"seq": seq, "event_id": name, "product_id": product} for seq, name, product in sent], SCHEMAS["session_events"]
    )
    with rq.event_store(events) as store:
        assert sorted((r.seq, r.event_id, r.product_id) for r in store.collect()) == [(1, "e1", "a"), (2, "e2", "b"), (4, "e3", "d")]
        assert sorted(store.collect()) == sorted(rq.stored_events(events).collect())
        # Events that arrived once reach the result without a shuffle.
        plan = store._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert plan.count("hashpartitioning") == 1 and "LeftAnti" in plan
    with rq.event_store(events, with_ids=False) as store:
        assert sorted((r.seq, r.event_id) for r in store.collect()) == [(1, None), (2, None), (4, None)]
