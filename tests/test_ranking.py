import math

import pytest
from pyspark.sql import functions as F

from vitrine.operators import ranking
from vitrine.operators.explain import primary_reason, source_attribution, supporting_reasons
from vitrine.operators.ranking import (
    DEFAULT_SOURCE_WEIGHTS,
    SOURCES,
    blend,
    diversify,
    rerank_features,
    resolve_strategy,
)


def _context(spark, request_ids, **flags):
    rows = [
        (
            r,
            *[DEFAULT_SOURCE_WEIGHTS[s] for s in SOURCES],
            40,
            flags.get("has_query", False),
            flags.get("has_session_context", False),
            flags.get("has_recent_views", False),
            flags.get("query_text"),
            flags.get("anchor"),
        )
        for r in request_ids
    ]
    return spark.createDataFrame(
        rows,
        "request_id string, weight_collaborative double, weight_content double, weight_search double, "
        "weight_session double, blended_k int, has_query boolean, has_session_context boolean, "
        "has_recent_views boolean, query_text string, anchor_product_id string",
    )


def test_blend_order_and_scores(spark):
    cands = spark.createDataFrame(
        [
            ("r", "collaborative", 1, "p1", 0.9),
            ("r", "collaborative", 2, "p2", 0.6),
            ("r", "content", 1, "p1", 0.8),
            ("r", "content", 2, "p4", 0.4),
            ("r", "search", 1, "p2", 0.7),
            ("r", "search", 2, "p3", 0.35),
            ("r", "session", 1, "p3", 0.95),
            ("r", "session", 2, "p5", 0.5),
        ],
        "request_id string, source string, source_rank int, product_id string, raw_score double",
    )
    pool = blend(cands, _context(spark, ["r"])).orderBy("position").collect()
    assert [r["product_id"] for r in pool] == ["p1", "p2", "p3", "p4", "p5"]
    assert [round(r["blended_score"], 9) for r in pool] == [1.9, 1.3, 1.2, 0.0, 0.0]
    assert pool[0]["sources"] == ["collaborative", "content"]


def test_blend_empty_request_has_no_rows(spark):
    cands = spark.createDataFrame(
        [], "request_id string, source string, source_rank int, product_id string, raw_score double"
    )
    assert blend(cands, _context(spark, ["r"])).count() == 0


def _pool(spark, rows):
    """Pool rows with only a search source: (request, product, blended, search_norm)."""
    data = [
        (r, p, b, None, None, n, None, None, None, 1.3 * n, None, 1, ["search"], None)
        for r, p, b, n in rows
    ]
    return spark.createDataFrame(
        data,
        "request_id string, product_id string, blended_score double, norm_collaborative double, "
        "norm_content double, norm_search double, norm_session double, weighted_collaborative double, "
        "weighted_content double, weighted_search double, weighted_session double, source_count int, "
        "sources array<string>, collaborative_label string",
    )


def _strategy(spark, request_id, name):
    return resolve_strategy(
        spark.createDataFrame([(request_id, name)], "request_id string, ranking_strategy string")
    )


def test_diversity_reorders_repeated_types(spark):
    pool = _pool(spark, [("r", "p1", 1.10, 1.0), ("r", "p2", 1.05, 0.9), ("r", "p3", 0.92, 0.8)])
    ctx = _context(spark, ["r"], has_query=True, has_session_context=True)
    products = spark.createDataFrame(
        [("p1", "Top", "Upper body"), ("p2", "Top", "Upper body"), ("p3", "Dress", "Full body")],
        "product_id string, product_type_name string, product_group_name string",
    )
    feats = rerank_features(pool, ctx, _strategy(spark, "r", "default"))
    bases = {r["product_id"]: r["base_score"] for r in feats.collect()}
    assert bases == pytest.approx({"p1": 1.70, "p2": 1.605, "p3": 1.43})
    ranked = diversify(feats, products).orderBy("position").collect()
    assert [r["product_id"] for r in ranked] == ["p1", "p3", "p2"]
    assert ranked[2]["final_score"] == pytest.approx(1.185)
    assert ranked[2]["type_repeat_count"] == 1 and ranked[2]["group_repeat_count"] == 1


def test_ranked_items_carry_their_scores_without_another_shuffle(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    pool = _pool(spark, [("r", "p1", 1.10, 1.0), ("r", "p2", 1.05, 0.9)])
    pool = pool.withColumn("norm_search", F.when(F.col("product_id") == "p1", F.col("norm_search")))
    products = spark.createDataFrame([], "product_id string, product_type_name string, product_group_name string")
    feats = rerank_features(pool, _context(spark, ["r"]), _strategy(spark, "r", "default"))
    ranked = diversify(feats, products)
    rows = {r["product_id"]: r for r in ranked.collect()}
    assert rows["p1"]["sources"] == ["search"] and rows["p2"]["sources"] == []
    assert rows["p1"]["norm_search"] == 1.0 and rows["p2"]["norm_search"] is None and rows["p1"]["norm_content"] is None
    cands = spark.createDataFrame(
        [("r", "search", 1, "p1", 1.0)],
        "request_id string, source string, source_rank int, product_id string, raw_score double",
    )
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = blend(cands, _context(spark, ["r"]))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # One for the candidates and one for the requests' settings.
    assert plan.count("Exchange hashpartitioning") == 2


def test_pools_are_reranked_where_they_were_blended(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BATCH_ITEMS", 3)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        "spark.sql.shuffle.partitions": "2",
    }
    before = {name: spark.conf.get(name) for name in settings}
    ids = [f"r{n}" for n in range(9)]
    cands = spark.createDataFrame(
        [(r, "search", k + 1, f"p{k}", 9.0 - k) for n, r in enumerate(ids) for k in range(n)],
        "request_id string, source string, source_rank int, product_id string, raw_score double",
    )
    products = spark.createDataFrame([], "product_id string, product_type_name string, product_group_name string")
    strategy = resolve_strategy(
        spark.createDataFrame([(r, "default", 5) for r in ids], "request_id string, ranking_strategy string, reranked_k int")
    )
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        context = _context(spark, ids, query_text="black top")
        feats = rerank_features(blend(cands, context), context, strategy).join(context.select("request_id", "query_text"), "request_id")
        ranked = diversify(feats, F.broadcast(products), context_columns=["query_text"])
        plan = ranked._jdf.queryExecution().executedPlan().toString()
        rows = ranked.orderBy("request_id", "position").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # One shuffle for the candidates and one for each table of requests joined to them.
    assert plan.count("Exchange hashpartitioning") == 5
    assert [(r.request_id, r.position, r.product_id) for r in rows] == [
        (r, k + 1, f"p{k}") for n, r in enumerate(ids) for k in range(min(n, 5))
    ]
    assert all(r.pool_size == int(r.request_id[1:]) and r.query_text == "black top" for r in rows)


def test_unknown_strategy_falls_back(spark):
    row = _strategy(spark, "r", " trending ").first()
    assert row["strategy"] == "default" and row["used_fallback"]
    assert _strategy(spark, "r", " session_boosted ").first()["strategy"] == "session_boosted"


def _explain(spark, weighted, norm, label="collaborative", **flags):
    cols = {f"norm_{s}": None for s in SOURCES} | {f"weighted_{s}": None for s in SOURCES}
    for s, w in weighted.items():
        cols[f"weighted_{s}"] = w
        cols[f"norm_{s}"] = norm[s]
    ctx = _context(spark, ["r"], **flags).drop(*[f"weight_{s}" for s in SOURCES], "blended_k")
    row = spark.createDataFrame(
        [("r", "p1", 1, 0.0, 0, 0, "default", label, *cols.values())],
        "request_id string, product_id string, position int, diversity_penalty double, "
        "type_repeat_count int, group_repeat_count int, strategy string, collaborative_label string, "
        + ", ".join(f"{c} double" for c in cols),
    ).join(ctx, "request_id")
    return supporting_reasons(primary_reason(source_attribution(row))).first()


def test_explanation_rules(spark):
    r = _explain(spark, {"search": 1.3}, {"search": 1.0}, has_query=True, query_text="black top")
    assert (r["rule"], r["tags"], r["text"]) == (
        "search_dominant",
        ["search_match"],
        'Because you searched for "black top"',
    )
    r = _explain(spark, {"session": 1.2}, {"session": 1.0}, has_session_context=True, has_recent_views=True)
    assert r["rule"] == "session_dominant" and r["tags"] == ["session_signal", "recent_views"]
    assert r["text"] == "Similar to items you recently viewed"
    r = _explain(spark, {"collaborative": 1.0}, {"collaborative": 1.0})
    assert r["rule"] == "collaborative_dominant" and r["tags"] == ["collaborative_signal"]
    r = _explain(spark, {"search": 0.05}, {"search": 0.05 / 1.3}, has_query=True, query_text="q")
    assert r["rule"] == "fallback" and r["tags"] == ["fallback"]
    assert r["text"] == "Recommended using your search signals"
    r = _explain(
        spark,
        {"search": 0.5, "session": 0.6},
        {"search": 0.5 / 1.3, "session": 0.5},
        has_query=True,
        has_session_context=True,
        query_text="q",
    )
    assert r["rule"] == "session_dominant"
    assert r["supporting"][0] == 'Because you searched for "q"'
