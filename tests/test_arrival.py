"""Streamed keyed tables, and requests that see only what had happened when they came. All rows are made up."""

import random
import tempfile
from datetime import datetime, timedelta

import pytest

from vitrine.operators import requests as rq
from vitrine.sources.tables import SCHEMAS
from vitrine.streaming.keyed_state import KeyedState

T0 = datetime(2020, 9, 1, 12)


def test_keyed_state_keeps_the_newest_row_in_few_runs(spark):
    state = KeyedState(spark, tempfile.mkdtemp(prefix="vitrine-keyed-", dir="/tmp"), ["k"], fan=3)
    draw, expected = random.Random(1), {}
    for batch in range(11):
        rows = {f"k{draw.randrange(12)}": batch * 100 + n for n in range(4)} if batch != 4 else {}
        frame = spark.createDataFrame(list(rows.items()), "k string, v int")
        before = state.before(batch, frame)
        found = {r.k: r.v for r in before.collect()} if before is not None else {}
        assert found == {k: v for k, v in expected.items() if k in rows}
        for _ in range(1 + (batch == 8)):  # a replay changes nothing, also where runs are merged
            state.write(frame, batch)
        expected |= rows
    assert {r.k: r.v for r in state.current().collect()} == expected
    assert state.runs(11) == [(0, 9), (9, 10), (10, 11)]


@pytest.fixture(scope="module")
def behaviour(spark):
    def at(minute):
        return T0 + timedelta(minutes=minute)

    events = [
        (n, f"e{n}", "s", None, at(minute), "product_view", "home_feed", f"p{n}", 1, None, "app", None, None)
        for n, minute in enumerate([0, 10, 20, 20, 30, 5], 1)  # the last one arrives late
    ]
    likes = [
        (1, "l1", None, "u", "p1", at(5), True, "app", None),
        (2, "l2", None, "u", "p1", at(15), False, "app", None),
        (3, "l3", None, "u", "p2", at(12), True, "app", None),
    ]
    asked = [(f"r{minute}", "s", "u", at(minute), 3) for minute in (-1, 0, 12, 20, 40)]
    context = spark.createDataFrame(
        asked, "request_id string, session_id string, user_id string, created_at timestamp, max_recent_events int"
    )
    frames = [
        spark.createDataFrame(rows, SCHEMAS[log])
        for rows, log in ((events, "session_events"), (likes, "like_events"), ([], "save_events"))
    ]
    return context, frames


def test_requests_never_see_later_events(behaviour):
    context, frames = behaviour
    _, summary = rq.hydrate(context, *frames, as_of=True)
    found = {r.request_id: (r.event_ids, r.liked) for r in summary.collect()}
    assert found == {
        "r-1": ([], []),
        "r0": (["e1"], []),
        "r12": (["e2", "e6", "e1"], ["p2", "p1"]),
        "r20": (["e4", "e3", "e2"], ["p2"]),
        "r40": (["e5", "e4", "e3"], ["p2"]),
    }


def test_after_the_last_event_both_views_agree(behaviour):
    context, frames = behaviour
    late = context.where("request_id = 'r40'")
    for now, stored in zip(rq.hydrate(late, *frames, as_of=True), rq.hydrate(late, *frames)):
        assert sorted(map(str, now.collect())) == sorted(map(str, stored.collect()))
