import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.functions.vectors import l2_normalize
from vitrine.operators import collaborative as co
from vitrine.operators import requests as rq
from vitrine.operators.content import anchor_neighbours, similar_products
from vitrine.operators.knn import ivf_knn_join, knn_join


def _vectors(spark, rows):
    df = spark.createDataFrame(rows, "product_id string, embedding array<float>")
    return df.select("product_id", l2_normalize(F.col("embedding")).alias("embedding"))


def test_similar_products_excludes_anchor(spark):
    items = _vectors(spark, [("p1", [1.0, 0.0]), ("p2", [0.95, 0.05]), ("p3", [0.0, 1.0])])
    anchors = spark.createDataFrame([("p1",), ("nope",)], "anchor_product_id string")
    rows = similar_products(anchors, items, k=2).orderBy("anchor_product_id", "rank").collect()
    ok = [r for r in rows if r["status"] == "ok"]
    assert [r["product_id"] for r in ok] == ["p2", "p3"]
    assert ok[0]["score"] == pytest.approx(0.998618, abs=1e-6)
    assert ok[1]["score"] == pytest.approx(0.0)
    unknown = [r for r in rows if r["status"] == "unknown_anchor"]
    assert len(unknown) == 1 and unknown[0]["anchor_product_id"] == "nope"


def test_exact_knn_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    vecs = rng.normal(size=(60, 8)).astype(np.float32)
    items = _vectors(spark, [(f"p{i:03d}", v.tolist()) for i, v in enumerate(vecs)])
    local = {r["product_id"]: np.asarray(r["embedding"], dtype=np.float64) for r in items.collect()}
    got = anchor_neighbours(items.select(F.col("product_id").alias("anchor_product_id")), items, 5)
    got = {(r["anchor_product_id"], r["rank"]): r["product_id"] for r in got.collect()}
    ids = sorted(local)
    for a in ids:
        scores = sorted(
            ((-round(float(local[a] @ local[b]), 9), b) for b in ids if b != a)
        )
        for rank, (_, b) in enumerate(scores[:5], start=1):
            assert got[(a, rank)] == b


def test_ivf_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vecs = np.concatenate([c + 0.15 * rng.normal(size=(40, 16)) for c in centres])
    items = _vectors(spark, [(f"p{i:04d}", v.tolist()) for i, v in enumerate(vecs)])
    q = items.select(F.col("product_id").alias("query_key"), "embedding", F.array("product_id").alias("exclude"))
    exact = knn_join(q, items, 12).collect()
    approx = ivf_knn_join(q, items, 12).collect()
    truth = {}
    for r in exact:
        truth.setdefault(r["query_key"], set()).add(r["product_id"])
    found = {}
    for r in approx:
        found.setdefault(r["query_key"], set()).add(r["product_id"])
    recall = np.mean([len(truth[k] & found.get(k, set())) / len(truth[k]) for k in truth])
    assert recall >= 0.9 and set(found) == set(truth)


def test_approximate_search_fills_every_place(spark):
    rng = np.random.default_rng(4)
    items = _vectors(spark, [(f"p{i:03d}", v.tolist()) for i, v in enumerate(rng.normal(size=(90, 6)))])
    q = items.select(F.col("product_id").alias("query_key"), "embedding", F.array("product_id").alias("exclude"))
    exact = {(r.query_key, r.product_id) for r in knn_join(q, items, 12).collect()}
    for lists, probe in ((None, None), (30, 1)):
        found = ivf_knn_join(q, items, 12, lists, probe).collect()
        assert len(found) == len({(r.query_key, r["rank"]) for r in found}) == 90 * 12
        if probe is None:
            assert len(exact & {(r.query_key, r.product_id) for r in found}) >= 0.95 * len(exact)


def _products(spark):
    return spark.createDataFrame(
        [
            ("p1", "Black summer top", "Top", "Upper body", "Black", "Jersey Basic",
             "Black summer top | Top | Upper body | Black | Jersey Basic | Light jersey top"),
            ("p2", "Blue denim jeans", "Trousers", "Lower body", "Blue", "Denim",
             "Blue denim jeans | Trousers | Lower body | Blue | Denim | Five-pocket jeans"),
            ("p3", "White cotton shirt", "Shirt", "Upper body", "White", "Shirts",
             "White cotton shirt | Shirt | Upper body | White | Shirts | Crisp cotton shirt"),
        ],
        "product_id string, product_name string, product_type_name string, product_group_name string, "
        "colour_group_name string, department_name string, combined_text string",
    )


def test_collaborative_matrix_fixture(spark):
    rows = [("u1", "p1"), ("u1", "p1"), ("u1", "p2"), ("u2", "p2"), ("u2", "p3"), ("u3", "p2"),
            ("u3", "p3"), ("u4", "p2"), ("u5", "p9")]
    train = spark.createDataFrame(rows, "user_id string, product_id string").withColumn(
        "interaction_strength", F.lit(1.0)
    )
    products = spark.createDataFrame([("p1",), ("p2",), ("p3",)], "product_id string")
    before = co.aggregate_interactions(train, products)
    edges = co.interaction_matrix(train, products)
    summary = co.matrix_summary(train, products, before, edges).first()
    assert summary["collapsed_rows"] == 1 and summary["dropped_rows"] == 1
    assert (summary["users"], summary["products"], summary["nonzeros"]) == (4, 3, 7)
    e = {(r["user_id"], r["product_id"]): r for r in edges.collect()}
    assert e[("u1", "p1")]["strength"] == 2.0
    assert e[("u1", "p1")]["user_index"] == 0 and e[("u4", "p2")]["user_index"] == 3
    assert e[("u2", "p3")]["product_index"] == 2
    pop = co.popular_products(edges, 100).orderBy("rank").collect()
    assert [(r["product_id"], r["popularity"]) for r in pop] == [("p2", 4.0), ("p1", 2.0), ("p3", 2.0)]
    # Popularity needs no edges.
    direct = co.popular_products(co.purchase_strengths(train, F.broadcast(products)), 100)
    assert direct.orderBy("rank").collect() == pop
    assert direct._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_matrix_ids_come_from_purchases_without_grouping_them(spark, monkeypatch):
    rows = [("u1", "p1"), ("u1", "p1"), ("u2", "p2"), ("u3", "p9"), (None, "p1"), ("u4", None)]
    train = spark.createDataFrame(rows, "user_id string, product_id string").withColumn("interaction_strength", F.lit(1.0))
    products = F.broadcast(spark.createDataFrame([("p1",), ("p2",), ("p3",)], "product_id string"))
    plans, number = [], co.dense_index

    def noted(ids, *names):
        plans.append(ids._jdf.queryExecution().executedPlan().toString())
        return number(ids, *names)

    monkeypatch.setattr(co, "dense_index", noted)
    found = co.interaction_matrix(train, products).orderBy("user_id").collect()
    assert [tuple(r) for r in found] == [("u1", "p1", 2.0, 2, 0, 0), ("u2", "p2", 1.0, 1, 1, 1)]
    assert len(plans) == 2 and not any("hashpartitioning" in plan for plan in plans)
    buyers = co.known_purchases(train, products).select("user_id").distinct()
    assert {r.user_id for r in buyers.collect()} == {r.user_id for r in found}


def _session_fixture(spark, events):
    items = _vectors(spark, [("p1", [1.0, 0.0]), ("p2", [0.98, 0.02]), ("p3", [0.0, 1.0])])
    ctx = spark.createDataFrame(
        [("r", 5, 2, True)], "request_id string, max_recent_events int, session_k int, exclude_recent_products boolean"
    )
    t0 = dt.datetime(2024, 1, 1, 12, 0)
    behaviour = spark.createDataFrame(
        [("r", "event", i + 1, f"e{i}", t, p, t0, i) for i, (t, p) in enumerate(events)],
        "request_id string, kind string, list_pos int, event_id string, event_type string, "
        "product_id string, event_timestamp timestamp, seq bigint",
    )
    signals = rq.session_signals(behaviour, ctx, items)
    return signals, rq.session_candidates(signals, ctx, items)


def test_session_retrieval_cases(spark):
    signals, cands = _session_fixture(spark, [("click", "p1")])
    assert signals.count() == 0 and cands.count() == 0
    signals, cands = _session_fixture(spark, [("detail_open", "p1")])
    got = cands.orderBy("source_rank").collect()
    assert got[0]["product_id"] == "p2" and "p1" not in [r["product_id"] for r in got]
    signals, cands = _session_fixture(spark, [("detail_open", "unknown")])
    assert cands.count() == 0 and signals.first()["known"] is False
