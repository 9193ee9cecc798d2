"""Feeds with trained factors, evidence and outcomes. Hand-made rows are made up."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from vitrine.operators import knn


def test_exact_search_equals_brute_force_over_blocks_and_slices(spark, monkeypatch):
    monkeypatch.setattr(knn, "ITEM_BLOCK_ROWS", 16)
    draw = np.random.default_rng(2)
    # Lengths differ widely, some scores tie, and some queries can't reach k.
    items = draw.integers(-3, 4, (300, 5)) * draw.choice([0.01, 1.0, 10.0], (300, 1))
    asked = draw.integers(-3, 4, (90, 5)).astype(float)
    names = [f"p{n:03d}" for n in range(300)]
    barred = [list(draw.choice(names, 290 if q % 9 == 0 else 7, replace=False)) for q in range(90)]
    table = spark.createDataFrame(list(zip(names, items.tolist())), "product_id string, embedding array<double>")
    queries = spark.createDataFrame(
        [(f"q{q}", asked[q].tolist(), [str(n) for n in barred[q]]) for q in range(90)],
        "query_key string, embedding array<double>, exclude array<string>",
    )
    scores = np.round(asked @ items.T, 9)
    expected = {
        (f"q{q}", rank, name, score + 0.0)
        for q in range(90)
        for rank, (score, name) in enumerate(
            [(-s, n) for s, n in sorted((-scores[q, i], n) for i, n in enumerate(names) if n not in set(barred[q]))][:12], 1
        )
    }
    for size in (1 << 30, 9_000):
        found = knn.knn_join(queries, table, 12, slice_bytes=size).collect()
        assert {(r.query_key, r["rank"], r.product_id, r.score + 0.0) for r in found} == expected


def test_approximate_search_deals_the_queries_of_a_list_to_groups(spark, monkeypatch):
    draw = np.random.default_rng(3)
    items = spark.createDataFrame(
        [(f"p{n:03d}", row) for n, row in enumerate(draw.normal(size=(400, 4)).tolist())], "product_id string, embedding array<double>"
    )
    queries = items.withColumnRenamed("product_id", "query_key")
    score, largest = knn._block_topk(5), 120

    def bounded(k):
        def run(asked, held):
            assert len(asked) <= largest
            return score(asked, held)

        return run

    monkeypatch.setattr(knn, "_block_topk", bounded)
    monkeypatch.setattr(knn, "QUERY_GROUP_ROWS", 50)
    found = knn.ivf_knn_join(queries, items, 5, n_lists=2, n_probe=2).collect()
    exact = knn.knn_join(queries, items, 5).collect()
    assert len(found) == 2000 and {tuple(r) for r in found} == {tuple(r) for r in exact}
