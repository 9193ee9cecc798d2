import datetime as dt

from vitrine.operators import events as ev


def _t(h, m):
    return dt.datetime(2024, 1, 1, h, m)


def test_late_like_never_beats_newer_unlike(spark):
    likes = spark.createDataFrame(
        [
            (1, "e1", "s1", "u1", "p1", _t(12, 0), True, "app", None),
            (2, "e2", "s1", "u1", "p1", _t(12, 5), False, "app", None),
            (3, "e3", "s1", "u1", "p1", _t(12, 2), True, "app", None),
            (4, "e4", "s2", None, "p2", _t(12, 1), True, "app", None),
            (5, "e4", "s2", None, "p2", _t(12, 1), True, "app", None),
            (6, "e6", None, None, "p3", _t(12, 1), True, "app", None),
        ],
        "seq bigint, event_id string, session_id string, user_id string, product_id string, "
        "event_timestamp timestamp, is_active boolean, source string, metadata_json string",
    )
    active = {(r["actor_key"], r["product_id"]) for r in ev.active_items(likes, "like_events").collect()}
    assert active == {("session:s2", "p2")}


def test_cart_replay_in_arrival_order(spark):
    cart = spark.createDataFrame(
        [
            (1, "c1", "s1", "u1", _t(12, 0), "set", "p1", 2, "Tee", None),
            (2, "c2", "s1", "u1", _t(12, 1), "set", "p2", 1, None, None),
            (3, "c3", "s1", "u1", _t(12, 2), "clear", None, None, None, None),
            (4, "c4", "s1", "u1", _t(12, 3), "set", "p1", 3, "", None),
            (5, "c1", "s1", "u1", _t(12, 0), "set", "p1", 2, "Tee", None),
            (6, "c6", "s1", "u1", _t(12, 4), "set", "p3", 150, None, None),
        ],
        "seq bigint, event_id string, session_id string, user_id string, event_timestamp timestamp, "
        "op string, product_id string, quantity int, product_name string, metadata_json string",
    )
    products = spark.createDataFrame([("p1", "Catalog tee")], "product_id string, product_name string")
    rows = ev.cart_state(cart, products).collect()
    assert [(r["product_id"], r["quantity"], r["last_seq"]) for r in rows] == [("p1", 3, 4)]
    assert rows[0]["product_name"] == "Fashion piece"
    report = {r["seq"]: r["violations"] for r in ev.validation_report({"cart_events": cart}).collect()}
    assert report[6] == ["bad_quantity"] and report[3] == []


def test_session_fold_keeps_last_non_empty_values(spark):
    upserts = spark.createDataFrame(
        [
            (1, _t(12, 0), "s1", "u1", _t(12, 0), None, "home_feed", "app"),
            (2, _t(12, 5), "s1", None, _t(11, 50), _t(12, 30), None, "app"),
        ],
        "seq bigint, received_at timestamp, session_id string, user_id string, session_start timestamp, "
        "session_end timestamp, entry_surface string, source string",
    )
    events = spark.createDataFrame(
        [(3, "e1", "s1", None, _t(12, 10), "product_view", "search_results", "p1", 1, None, "app", None, None)],
        "seq bigint, event_id string, session_id string, user_id string, event_timestamp timestamp, "
        "event_type string, source_surface string, product_id string, rank_position int, "
        "source_candidate_type string, source string, metadata_json string, request_id string",
    )
    carts = spark.createDataFrame(
        [], "seq bigint, event_id string, session_id string, user_id string, event_timestamp timestamp, "
        "op string, product_id string, quantity int, product_name string, metadata_json string",
    )
    row = ev.fold_sessions(ev.session_touches(upserts, events, carts)).first()
    assert row["user_id"] == "u1" and row["session_start"] == _t(11, 50)
    assert row["session_end"] == _t(12, 30) and row["entry_surface"] == "search_results"
    assert row["touches"] == 3


def test_ingest_is_idempotent(spark):
    rows = spark.createDataFrame(
        [
            (1, "e1", "s1", None, _t(12, 0), "product_view", "home_feed", "p1", 1, None, "app", None, None),
            (2, "e1", "s1", None, _t(12, 0), "detail_open", "home_feed", "p1", 1, None, "app", None, None),
            (3, "e2", "s1", None, _t(12, 1), "bogus", "home_feed", "p1", 1, None, "app", None, None),
        ],
        "seq bigint, event_id string, session_id string, user_id string, event_timestamp timestamp, "
        "event_type string, source_surface string, product_id string, rank_position int, "
        "source_candidate_type string, source string, metadata_json string, request_id string",
    )
    stored = ev.ingest(rows)
    assert [(r["event_id"], r["event_type"]) for r in stored.collect()] == [("e1", "product_view")]
    assert ev.ingest(rows, stored).count() == 0
