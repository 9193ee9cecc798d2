"""Jobs over the chronological holdout: next products, pools, metrics, comparison.

Each holdout user becomes one synthetic request (user plus latest train
purchase as anchor). The model-free collaborative source is the global
popularity list, identical for every user, so it is computed once and
broadcast (it is bounded by its own cut); content neighbours are computed
once per distinct anchor, not per user.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import evaluation as ev
from vitrine.operators.collaborative import popularity_candidates
from vitrine.operators.content import anchor_neighbours, content_candidates
from vitrine.operators.explain import primary_reason, source_attribution
from vitrine.operators.ranking import (
    DEFAULT_SOURCE_WEIGHTS,
    SOURCES,
    STRATEGY_NAMES,
    blend,
    diversify,
    rerank_features,
    resolve_strategy,
)
from vitrine.plans.context import Inputs, keep
from vitrine.session import write_text


def _histories(inp: Inputs) -> DataFrame:
    targets = ev.validation_targets(inp.validation)
    return ev.train_histories(inp.train, targets)


def _requests(histories: DataFrame, blended_k: int) -> DataFrame:
    return histories.select(
        F.col("user_id").alias("request_id"),
        "user_id",
        "anchor_product_id",
        *[F.lit(DEFAULT_SOURCE_WEIGHTS[s]).alias(f"weight_{s}") for s in SOURCES],
        F.lit(blended_k).alias("blended_k"),
        F.lit(False).alias("has_query"),
        F.lit(False).alias("has_session_context"),
        F.lit(False).alias("has_recent_views"),
        F.lit(None).cast("string").alias("query_text"),
    )


def _by_anchor(requests: DataFrame) -> DataFrame:
    """One request for each distinct anchor. All else is the same for every customer."""
    return requests.drop("request_id", "user_id").dropDuplicates(["anchor_product_id"]).withColumn(
        "request_id", F.col("anchor_product_id")
    )


def model_free_pool(inp: Inputs, requests: DataFrame, collaborative_k: int, content_k: int) -> DataFrame:
    """Blend of popular products and anchor neighbours. The requests' ids are those of their anchors."""
    popular = inp.popular.filter(F.col("rank") <= collaborative_k)
    collab = popularity_candidates(requests.select("request_id"), popular, collaborative_k)
    return blend(collab.unionByName(_anchor_content(inp, requests, content_k)), requests)


def _anchor_content(inp: Inputs, requests: DataFrame, k: int) -> DataFrame:
    return content_candidates(requests, anchor_neighbours(requests.select("anchor_product_id"), inp.fused, k), k)


def _for_users(results: DataFrame, requests: DataFrame) -> DataFrame:
    """Results of anchors, given to every request with that anchor."""
    users = requests.select("request_id", "anchor_product_id")
    return results.withColumnRenamed("request_id", "anchor_product_id").join(users, "anchor_product_id").drop("anchor_product_id")


def _rank_with(inp: Inputs, pool: DataFrame, requests: DataFrame, strategy: DataFrame, places_only: bool = False) -> DataFrame:
    feats = rerank_features(pool, requests, strategy)
    return diversify(feats, inp.products, places_only)


def next_products_for_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next ten products and the reason for each, for every holdout customer with history.

    The feed depends on the customer's latest purchase alone, so it is made once for each distinct one.
    """
    inp = Inputs(spark, source_dir)
    users = keep(_requests(_histories(inp), blended_k=40))
    requests = keep(_by_anchor(users))
    pool = model_free_pool(inp, requests, collaborative_k=20, content_k=12)
    strategy = resolve_strategy(
        requests.select(
            "request_id",
            F.lit("default").alias("ranking_strategy"),
            F.lit(10).alias("reranked_k"),
        )
    )
    ranked = _rank_with(inp, pool, requests, strategy)
    explained = primary_reason(source_attribution(ranked.join(requests, "request_id"))).select(
        "request_id", "position", "product_id", "final_score", "rule", "text"
    )
    return _for_users(explained, users).select(
        F.col("request_id").alias("user_id"), "position", "product_id", "final_score", "rule", "text"
    )


def validation_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct holdout purchases and purchase rows per customer."""
    return ev.validation_targets(Inputs(spark, source_dir).validation)


def train_histories(spark: SparkSession, source_dir: str) -> DataFrame:
    """History size, seen products and latest-purchase anchor per holdout customer."""
    return _histories(Inputs(spark, source_dir))


def purchase_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training purchase rows per product, as used by the popularity metric."""
    return ev.purchase_popularity(Inputs(spark, source_dir).train)


def sample_users(spark: SparkSession, source_dir: str, max_users: int | None = 1000,
                 seed: int = 2026) -> DataFrame:
    """Seeded fixed-size sample of holdout customers."""
    targets = ev.validation_targets(Inputs(spark, source_dir).validation)
    return ev.sample_users(targets, max_users, seed)


def evaluation_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluated and dropped holdout customers with mean history and target sizes."""
    inp = Inputs(spark, source_dir)
    targets = ev.validation_targets(inp.validation)
    return ev.evaluation_profiles(targets, ev.train_histories(inp.train, targets))


def _pool_before_after(inp: Inputs, histories: DataFrame,
                       factors: tuple[DataFrame, DataFrame] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    requests = keep(_requests(histories, blended_k=100))
    if factors is not None:
        from vitrine.plans.collaborative import factor_candidates

        reqs = requests.select(
            "request_id", "user_id", F.lit(100).alias("collaborative_k"), F.lit(True).alias("exclude_seen_items")
        )
        collab = factor_candidates(reqs, factors[0], factors[1], inp.pairs, 100)
        pool = blend(collab.unionByName(_anchor_content(inp, requests, 60)), requests)
    else:
        # Customers with one anchor share its pool and differ only in what is then removed.
        pool = _for_users(keep(model_free_pool(inp, _by_anchor(requests), 100, 60)), requests)
    seen = histories.select(F.col("user_id").alias("request_id"), F.explode("seen").alias("product_id"))
    after = pool.join(seen, ["request_id", "product_id"], "left_anti")
    return requests, pool, after


def evaluation_pool(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per evaluated customer, the blended pool minus products already bought."""
    inp = Inputs(spark, source_dir)
    _, _, after = _pool_before_after(inp, _histories(inp))
    return after.select(
        F.col("request_id").alias("user_id"),
        "product_id",
        F.col("position").alias("blended_position"),
        "blended_score",
        "sources",
    )


def _pool_stats(requests: DataFrame, pool: DataFrame, after: DataFrame) -> DataFrame:
    before = pool.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_before"),
        F.bool_or(F.array_contains("sources", "content")).alias("content_used"),
        F.bool_or(F.col("collaborative_label") == "global_popularity").alias("fallback"),
    )
    post = after.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_after"))
    per = (
        requests.select("request_id")
        .join(before, "request_id", "left")
        .join(post, "request_id", "left")
        .fillna({"n_before": 0, "n_after": 0, "content_used": False, "fallback": False})
    )
    n = F.count(F.lit(1))
    return per.agg(
        F.coalesce(F.count_if("content_used") / n, F.lit(0.0)).alias("content_use_rate"),
        F.coalesce(F.count_if("fallback") / n, F.lit(0.0)).alias("fallback_rate"),
        F.coalesce(F.count_if(F.col("n_after") == 0) / n, F.lit(0.0)).alias("empty_pool_rate"),
        F.coalesce(F.avg("n_before"), F.lit(0.0)).alias("mean_pool_before"),
        F.coalesce(F.avg("n_after"), F.lit(0.0)).alias("mean_pool_after"),
    )


def candidate_pool_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Content use, fallback and empty-pool rates and mean pool sizes."""
    inp = Inputs(spark, source_dir)
    requests, pool, after = _pool_before_after(inp, _histories(inp))
    return _pool_stats(requests, pool, after)


def _strategy_lists(inp: Inputs, requests: DataFrame, after: DataFrame,
                    strategies: list[str], reranked_k: int) -> DataFrame:
    """Rerank the shared pool under each strategy; request key = strategy + user."""
    names = inp.spark.createDataFrame([(s,) for s in strategies], "ranking_strategy string")
    # Four strategies: a fixed, tiny fan-out of every pool.
    keyed_pool = after.crossJoin(F.broadcast(names)).withColumn(
        "_user", F.col("request_id")
    ).withColumn("request_id", F.concat_ws("|", "ranking_strategy", "_user"))
    keyed_req = requests.crossJoin(F.broadcast(names)).withColumn("_user", F.col("request_id")).withColumn(
        "request_id", F.concat_ws("|", "ranking_strategy", "_user")
    )
    strategy = resolve_strategy(
        keyed_req.select("request_id", "ranking_strategy", F.lit(reranked_k).alias("reranked_k")),
        strict=True,
    )
    ranked = _rank_with(inp, keyed_pool.drop("ranking_strategy", "_user"), keyed_req, strategy, places_only=True)
    cat = inp.products.select("product_id", "product_type_name", "product_group_name")
    return ranked.join(cat, "product_id", "left").select(
        F.split("request_id", r"\|").getItem(0).alias("strategy"),
        F.expr("substring(request_id, instr(request_id, '|') + 1)").alias("user_id"),
        "position",
        "product_id",
        "product_type_name",
        "product_group_name",
    )


def _check_strategies(strategies: list[str]) -> None:
    unknown = [s for s in strategies if s not in STRATEGY_NAMES]
    if unknown:
        raise ValueError(f"unknown ranking strategies: {unknown}")


def strategy_metrics_frame(inp: Inputs, strategies: list[str] | None = None,
                           ks: tuple[int, ...] = ev.DEFAULT_KS,
                           factors: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    strategies = strategies or STRATEGY_NAMES
    _check_strategies(strategies)
    targets = ev.validation_targets(inp.validation)
    histories = ev.train_histories(inp.train, targets)
    requests, _, after = _pool_before_after(inp, histories, factors)
    lists = _strategy_lists(inp, requests, after, strategies, max(ks))
    return ev.ranking_metrics(
        lists,
        histories.select("user_id"),
        targets,
        inp.products,
        ev.purchase_popularity(inp.train),
        strategies,
        ks,
    )


def strategy_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision, recall, NDCG, coverage, popularity and repetition per strategy and cutoff."""
    return strategy_metrics_frame(Inputs(spark, source_dir))


def compare(metrics: DataFrame, report_k: int = 20) -> DataFrame:
    spark = metrics.sparkSession
    settings = resolve_strategy(
        spark.createDataFrame([(s, s) for s in STRATEGY_NAMES], "request_id string, ranking_strategy string")
    ).select(F.col("request_id").alias("strategy"), "apply_top_n")
    at_k = metrics.filter(F.col("k") == report_k).join(settings, "strategy", "left")
    from pyspark.sql import Window

    # One row per strategy: ordering this small table globally is cheap.
    w = Window.orderBy(F.col("ndcg").desc(), F.col("recall").desc(), F.col("strategy").asc())
    tied = at_k.agg(
        (F.count_distinct(F.round("ndcg", 8)) <= 1).alias("all_tied")
    )
    return (
        at_k.withColumn("position", F.row_number().over(w))
        .crossJoin(tied)
        .select("position", "strategy", "ndcg", "recall", "precision", "coverage", "apply_top_n", "all_tied")
    )


def strategy_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four strategies at cutoff 20, best first, with an all-tied flag."""
    return compare(strategy_metrics_frame(Inputs(spark, source_dir)))


def offline_evaluation(spark: SparkSession, source_dir: str, report_dir: str | None = None,
                       strategies: list[str] | None = None) -> DataFrame:
    """Whole offline evaluation; writes summary JSON and metric CSVs when ``report_dir`` is set."""
    inp = Inputs(spark, source_dir)
    strategies = strategies or STRATEGY_NAMES
    _check_strategies(strategies)
    metrics = strategy_metrics_frame(inp, strategies)
    if report_dir:
        metrics = metrics.persist()
        targets = ev.validation_targets(inp.validation)
        histories = ev.train_histories(inp.train, targets)
        requests, pool, after = _pool_before_after(inp, histories)
        write_reports(
            report_dir,
            ev.evaluation_profiles(targets, histories),
            _pool_stats(requests, pool, after),
            metrics,
            compare(metrics),
        )
    return metrics


def write_reports(report_dir: str, profiles: DataFrame, pool_stats: DataFrame,
                  metrics: DataFrame, comparison: DataFrame) -> None:
    """Summary JSON (profiles and pool statistics), metrics CSV and comparison CSV."""
    summary = {
        "profiles": profiles.first().asDict(),
        "candidate_pool": pool_stats.first().asDict(),
    }
    spark = metrics.sparkSession
    write_text(spark, os.path.join(report_dir, "summary.json"), json.dumps(summary, indent=2, default=str))
    metrics.orderBy("strategy", "k").coalesce(1).write.mode("overwrite").option(
        "header", True
    ).csv(os.path.join(report_dir, "metrics"))
    comparison.orderBy("position").coalesce(1).write.mode("overwrite").option(
        "header", True
    ).csv(os.path.join(report_dir, "comparison"))



def offline_evaluation_with_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strategy metrics with trained pairwise-ranking factors as the collaborative source."""
    from vitrine.plans.collaborative import factor_tables

    users, items, _ = factor_tables(spark, source_dir)
    return strategy_metrics_frame(Inputs(spark, source_dir), factors=(users, items))
