"""Feed serving as batch jobs over all logged feed requests.

``FeedInputs`` builds each stage once: validated requests, hydration,
the four retrieval branches (model-free collaborative), the blend, strategy
resolution, reranking and explanations. Every query of the serving path is
one of its tables.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import strip
from vitrine.operators import events as ev
from vitrine.operators import requests as rq
from vitrine.operators import search as se
from vitrine.operators.collaborative import known_purchases, popularity_candidates
from vitrine.operators.content import anchor_neighbours, content_candidates
from vitrine.operators.explain import primary_reason, source_attribution, supporting_reasons
from vitrine.operators.ranking import (
    POPULARITY_LABEL,
    SOURCES,
    blend,
    diversify,
    feature_view,
    rerank_features,
    resolve_strategy,
)
from vitrine.plans.context import Inputs, keep
from vitrine.sources.releases import load_release, new_root
from vitrine.sources.tables import write_table

CANDIDATE_COLUMNS = ["request_id", "source", "source_rank", "product_id", "raw_score", "score_label"]
#: What explanations read of an item's request.
EXPLAINED_BY = ["has_query", "query_text", "has_session_context", "has_recent_views", "anchor_product_id"]


class FeedInputs(Inputs):
    @cached_property
    def validated(self) -> DataFrame:
        return keep(rq.validate_requests(self.raw("feed_requests")))

    @cached_property
    def context(self) -> DataFrame:
        return keep(rq.request_context(self.validated.filter("valid")))

    @cached_property
    def hydration(self) -> tuple[DataFrame, DataFrame]:
        behaviour, summary = rq.hydrate(
            self.context, self.raw("session_events"), self.raw("like_events"), self.raw("save_events"), with_ids=False
        )
        # The events in it are written already, and its likes and saves are read once or twice.
        return behaviour, keep(summary.drop("event_ids", "liked", "saved"))

    @cached_property
    def full_context(self) -> DataFrame:
        _, summary = self.hydration
        return keep(self.context.join(summary, "request_id"))

    @cached_property
    def signals(self) -> DataFrame:
        behaviour, _ = self.hydration
        return keep(rq.session_signals(behaviour, self.context, self.fused))

    @cached_property
    def search_index(self) -> se.SearchIndex:
        index = se.fit_tfidf(se.search_documents(self.products))
        return se.SearchIndex(keep(index.vocabulary), keep(index.postings))

    @cached_property
    def collaborative(self) -> DataFrame:
        reqs = self.context.filter(F.col("user_id").isNotNull())
        return popularity_candidates(reqs, self.popular, 20)

    @cached_property
    def content(self) -> DataFrame:
        reqs = self.context.filter(F.col("anchor_product_id").isNotNull())
        k = max(int(reqs.agg(F.max("content_k")).first()[0] or 12), 1)
        neighbours = anchor_neighbours(reqs.select("anchor_product_id"), self.fused, k)
        return content_candidates(reqs, neighbours).select(*CANDIDATE_COLUMNS)

    @cached_property
    def search(self) -> DataFrame:
        reqs = self.context.filter(F.col("has_query"))
        k = max(int(reqs.agg(F.max("search_k")).first()[0] or 20), 1)
        results = se.search(reqs.select(F.col("query_text").alias("query")), self.search_index, k)
        return (
            reqs.select("request_id", F.col("query_text").alias("query"), "search_k")
            .join(results, "query")
            .filter(F.col("rank") <= F.col("search_k"))
            .select(
                "request_id",
                F.lit("search").alias("source"),
                F.col("rank").alias("source_rank"),
                "product_id",
                F.col("score").alias("raw_score"),
                F.lit("search").alias("score_label"),
            )
        )

    @cached_property
    def session(self) -> DataFrame:
        ctx = self.full_context.filter("has_session_context")
        return keep(rq.session_candidates(
            self.signals.join(ctx.select("request_id"), "request_id", "left_semi"), ctx, self.fused
        ))

    @cached_property
    def candidates(self) -> DataFrame:
        return keep(
            self.collaborative.unionByName(self.content)
            .unionByName(self.search)
            .unionByName(self.session)
        )

    @cached_property
    def pool(self) -> DataFrame:
        return blend(self.candidates, self.full_context)

    @cached_property
    def strategies(self) -> DataFrame:
        ctx = self.context.withColumn("reranked_k", F.col("reranked_k_raw"))
        return keep(resolve_strategy(ctx))

    @cached_property
    def features(self) -> DataFrame:
        return rerank_features(self.pool, self.full_context, self.strategies)

    @cached_property
    def ranked(self) -> DataFrame:
        """The reranked items with what explanations need, so that nothing is joined to them afterwards."""
        context = self.full_context.select("request_id", "query_text", "has_recent_views")
        return keep(diversify(self.features.join(context, "request_id"), self.products, context_columns=EXPLAINED_BY))

    @cached_property
    def explained(self) -> DataFrame:
        # These are column expressions over the ranked items, which cost less to repeat than to write.
        return supporting_reasons(primary_reason(source_attribution(self.ranked)))


class ArrivalInputs(FeedInputs):
    """Serve some requests, each from the behaviour known at its ``created_at``.

    What doesn't depend on the requests comes from ``shared`` and is prepared once for many batches.
    """

    def __init__(self, shared: FeedInputs, requests: DataFrame):
        super().__init__(shared.spark, shared.source_dir)
        self.shared, self.requests = shared, requests

    def raw(self, table: str) -> DataFrame:
        return self.requests if table == "feed_requests" else super().raw(table)

    @property
    def products(self) -> DataFrame:
        return self.shared.products

    @property
    def fused(self) -> DataFrame:
        return self.shared.fused

    @property
    def popular(self) -> DataFrame:
        return self.shared.popular

    @property
    def search_index(self) -> se.SearchIndex:
        return self.shared.search_index

    @cached_property
    def hydration(self) -> tuple[DataFrame, DataFrame]:
        behaviour, summary = rq.hydrate(
            self.context, self.raw("session_events"), self.raw("like_events"), self.raw("save_events"),
            as_of=True, with_ids=False,
        )
        return keep(behaviour), keep(summary.drop("event_ids", "liked", "saved"))


FACTOR_LABEL = "implicit_recommendation"


class FactorInputs(FeedInputs):
    """Feeds whose collaborative source ranks products by trained factors, as loaded from a release.

    Customers that the model doesn't know keep the popular products.
    """

    def __init__(self, spark: SparkSession, source_dir: str, parts: dict[str, DataFrame]):
        super().__init__(spark, source_dir)
        self.parts = parts

    @cached_property
    def known_users(self) -> DataFrame:
        return self.parts["user_factors"].select("user_id")

    @cached_property
    def collaborative(self) -> DataFrame:
        from vitrine.plans.collaborative import factor_candidates

        asked = self.context.filter(F.col("user_id").isNotNull())
        personal = factor_candidates(
            asked.join(self.known_users, "user_id", "left_semi"),
            self.parts["user_factors"].withColumnRenamed("user_id", "id"),
            self.parts["item_factors"].withColumnRenamed("product_id", "id"),
            self.parts["purchase_edges"],
            label=FACTOR_LABEL,
        )
        others = asked.join(self.known_users, "user_id", "left_anti")
        return personal.unionByName(popularity_candidates(others, self.popular, 20))


def _fi(spark: SparkSession, source_dir: str) -> FeedInputs:
    return FeedInputs(spark, source_dir)


def validate_requests(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Accepted and rejected feed requests with sorted violation names."""
    out = _fi(spark, source_dir).validated
    if quarantine_dir:
        write_table(out.filter(~F.col("valid")), os.path.join(quarantine_dir, "rejected_requests"))
    return out.select("request_id", "valid", "violations")


def hydrate_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per request: inline or stored events and the actor's likes and saves."""
    fi = _fi(spark, source_dir)
    # A heavy user's lists repeat in each of their requests, so they go to the result without being kept before.
    _, summary = rq.hydrate(fi.context, fi.raw("session_events"), fi.raw("like_events"), fi.raw("save_events"))
    return summary.select("request_id", "event_source", "event_ids", "liked", "saved")


def session_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted recent product signals per request."""
    return _fi(spark, source_dir).signals


def session_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session branch of blending."""
    return _fi(spark, source_dir).session.drop("score_label")


def session_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the session retriever could use per request and why a result is empty."""
    fi = _fi(spark, source_dir)
    behaviour, summary = fi.hydration
    return rq.session_diagnostics(summary, behaviour, fi.signals, fi.fused, fi.session)


def request_search_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search branch of blending, cut to each request's search_k."""
    return _fi(spark, source_dir).search.drop("score_label")


def content_candidates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Content branch of blending: anchor neighbours cut to content_k."""
    return _fi(spark, source_dir).content.drop("score_label")


def popularity_fallback_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Popularity list for requests whose customer has no collaborative factors."""
    fi = _fi(spark, source_dir)
    known = known_purchases(fi.train, fi.products).select("user_id").distinct()
    reqs = fi.context.filter(F.col("user_id").isNotNull()).join(known, "user_id", "left_anti")
    return popularity_candidates(reqs, fi.popular, 20)


def blend_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The blended pool of every valid request, cut to blended_k."""
    return _fi(spark, source_dir).pool.select(
        "request_id", "position", "product_id", "blended_score", "source_count", "sources"
    )


def source_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per request and source: requested, used, candidate count, label, skip reason."""
    fi = _fi(spark, source_dir)
    ctx = fi.full_context
    spark_ = fi.spark
    srcs = spark_.createDataFrame([(s,) for s in SOURCES], "source string")
    counts = fi.candidates.groupBy("request_id", "source").agg(
        F.count(F.lit(1)).alias("_n"), F.first("score_label").alias("_label")
    )
    pooled = fi.pool.select("request_id").distinct().withColumn("_pooled", F.lit(True))
    requested = (
        F.when(F.col("source") == "collaborative", F.col("user_id").isNotNull())
        .when(F.col("source") == "content", F.col("anchor_product_id").isNotNull())
        .when(F.col("source") == "search", F.col("has_query"))
        .otherwise(F.col("has_session_context"))
    )
    skip = {"collaborative": "no_user", "content": "no_anchor", "search": "no_query",
            "session": "no_session_events"}
    skip_col = F.coalesce(*[F.when(F.col("source") == s, F.lit(v)) for s, v in skip.items()])
    label = F.when(F.col("source") == "collaborative", F.lit("global_popularity")).otherwise(
        F.col("source")
    )
    # Four sources per request: a fixed fan-out.
    return (
        ctx.select("request_id", "user_id", "anchor_product_id", "has_query", "has_session_context")
        .crossJoin(F.broadcast(srcs))
        .join(counts, ["request_id", "source"], "left")
        .join(pooled, "request_id", "left")
        .select(
            "request_id",
            "source",
            requested.alias("requested"),
            requested.alias("used"),
            F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("candidate_count"),
            F.when(requested, label).alias("score_label"),
            F.when(~requested, skip_col).alias("skip_reason"),
            F.col("_pooled").isNull().alias("empty_pool"),
        )
    )


def resolve_strategy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strategy settings of each valid request."""
    return _fi(spark, source_dir).strategies


def rerank_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranking features and base score of every blended candidate."""
    return feature_view(_fi(spark, source_dir).features)


def rerank_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Greedy diversity rerank of every request's pool, cut to reranked_k."""
    return _fi(spark, source_dir).ranked.select(
        "request_id", "position", "product_id", "final_score", "base_score",
        "diversity_penalty", "type_repeat_count", "group_repeat_count", "strategy",
    )


def source_attribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contributing sources of each ranked item by weighted contribution."""
    return _fi(spark, source_dir).explained.select(
        "request_id", "position", "ordered_sources", "dominant_source", "dominant_weighted",
        "meaningful_sources",
    )


def primary_reason_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary reason of every ranked item."""
    return _fi(spark, source_dir).explained.select(
        "request_id", "position", "rule", "explanation_source", "tags", "text"
    )


def supporting_reasons_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to two supporting reasons of every ranked item."""
    return _fi(spark, source_dir).explained.select(
        "request_id", "position", F.col("supporting").alias("reasons"),
        F.col("supporting_tags").alias("tags"),
    )


EXPLAIN_COLUMNS = [
    "request_id", "position", "product_id", "final_score", "rule", "explanation_source", "text",
    "tags", "supporting", "supporting_tags",
]


def evidence(explained: DataFrame, context: DataFrame) -> DataFrame:
    """The facts behind each explained item: ``request_id, position, product_id, rule`` and one column for each fact.

    ``context`` has the requests' resolved inputs with their hydrated behaviour.
    """
    facts = context.select(
        "request_id",
        "raw_query",
        "raw_anchor",
        "is_popularity",
        "session_signal_count",
    )

    def dominant(kind: str) -> Column:
        return F.coalesce(*(F.when(F.col("dominant_source") == s, F.col(f"{kind}_{s}")) for s in SOURCES))

    return explained.join(facts, "request_id").select(
        "request_id",
        "position",
        "product_id",
        "rule",
        "dominant_source",
        dominant("raw").alias("dominant_raw_score"),
        dominant("norm").alias("dominant_normalized_score"),
        F.col("dominant_weighted").alias("dominant_weighted_score"),
        F.col("sources").alias("contributing_sources"),
        "meaningful_sources",
        F.col("has_query").alias("query_present"),
        F.col("raw_query").alias("query_text"),
        F.col("query_text").alias("normalized_query"),
        (F.col("session_signal_count") > 0).alias("session_context_used"),
        "session_signal_count",
        F.col("anchor_product_id").isNotNull().alias("anchor_product_used"),
        F.col("raw_anchor").alias("anchor_product_id"),
        F.col("is_popularity").alias("collaborative_is_popularity"),
        F.size("sources").alias("source_count"),
        (F.least(F.size("sources") - 1, F.lit(3)) / F.lit(3.0)).alias("multi_source_signal"),
        "diversity_penalty",
    )


def request_evidence(fi: FeedInputs) -> DataFrame:
    """Evidence for the items of requests that ask for it."""
    asked = fi.full_context.filter("include_evidence")
    raw = fi.validated.select("request_id", strip("query").alias("raw_query"), strip("anchor_product_id").alias("raw_anchor"))
    # Personal products, where a request has any, are never mixed with popular ones.
    personal = fi.candidates.where((F.col("source") == "collaborative") & (F.col("score_label") != POPULARITY_LABEL))
    asked = asked.join(raw, "request_id").join(
        personal.select("request_id", F.lit(True).alias("_personal")).distinct(), "request_id", "left"
    ).withColumn("is_popularity", F.col("user_id").isNotNull() & F.col("_personal").isNull())
    scores = fi.candidates.groupBy("request_id", "product_id").agg(
        *(F.max(F.when(F.col("source") == s, F.col("raw_score"))).alias(f"raw_{s}") for s in SOURCES)
    )
    explained = fi.explained.join(asked.select("request_id"), "request_id", "left_semi")
    return evidence(explained.join(scores, ["request_id", "product_id"]), asked)


def feed_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Machine-readable evidence behind each explanation, for requests that ask for it."""
    return request_evidence(_fi(spark, source_dir))


def explain_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The explained feed, order unchanged."""
    return _fi(spark, source_dir).explained.select(*EXPLAIN_COLUMNS)


def explain_feed_with_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explained feed with an ``evidence`` struct, null for requests that don't ask for it."""
    fi = _fi(spark, source_dir)
    facts = request_evidence(fi)
    own = [name for name in facts.columns if name not in EXPLAIN_COLUMNS]
    packed = facts.select("request_id", "position", F.struct(*own).alias("evidence"))
    return fi.explained.select(*EXPLAIN_COLUMNS).join(packed, ["request_id", "position"], "left")


def _session_users(fi: FeedInputs) -> DataFrame:
    touches = ev.session_touches(fi.raw("session_upserts"), fi.raw("session_events"), fi.raw("cart_events"))
    return ev.fold_sessions(touches).select("session_id", F.col("user_id").alias("_session_user"))


def request_log(fi: FeedInputs) -> DataFrame:
    ctx = fi.context
    served = fi.ranked.groupBy("request_id").agg(F.first("pool_size").alias("_b"), F.count(F.lit(1)).alias("_r"))
    return (
        ctx.join(_session_users(fi), "session_id", "left")
        .join(fi.strategies.select("request_id", "strategy"), "request_id")
        .join(served, "request_id", "left")
        .select(
            "request_id",
            "request_kind",
            "session_id",
            F.coalesce("user_id", "_session_user").alias("user_id"),
            F.col("strategy").alias("ranking_strategy"),
            F.col("query_text").alias("query"),
            "anchor_product_id",
            F.coalesce("_b", F.lit(0)).cast("int").alias("blended_candidate_count"),
            F.coalesce("_r", F.lit(0)).cast("int").alias("returned_candidate_count"),
            "created_at",
        )
    )


def impressions(fi: FeedInputs) -> DataFrame:
    log = request_log(fi).select("request_id", "session_id", "user_id", "ranking_strategy", "created_at")
    ex = fi.explained
    primary = F.when(
        F.col("explanation_source").isin("fallback", "multi_signal"), F.element_at("ordered_sources", 1)
    ).otherwise(F.col("explanation_source"))
    return ex.join(log, "request_id").select(
        F.format_string("impr_%s_%03d", F.col("request_id"), F.col("position")).alias("event_id"),
        "request_id",
        "session_id",
        "user_id",
        "product_id",
        F.lit("home_feed").alias("surface"),
        F.col("position").alias("rank_position"),
        "ranking_strategy",
        primary.alias("primary_source"),
        F.col("sources").alias("candidate_sources"),
        F.col("text").alias("explanation_reason"),
        F.col("created_at").alias("event_timestamp"),
    )


def feed_request_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """One log row per served request, empty feeds included."""
    return request_log(_fi(spark, source_dir))


def impression_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """One impression per item shown in each served feed."""
    return impressions(_fi(spark, source_dir))


def append_new(df: DataFrame, path: str, key: list[str]) -> int:
    """Append rows whose ``key`` is not yet in the Parquet log at ``path``."""
    spark = df.sparkSession
    try:
        existing = spark.read.parquet(path).select(*key)
        new = df.join(existing, key, "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        new = df
    new = new.persist()
    n = new.count()
    if n:
        new.write.mode("append").parquet(path)
    new.unpersist()
    return n


def write_logs(fi: FeedInputs, log_dir: str) -> None:
    """Append what serving leaves behind: rejected requests, inline events, the request log and the impressions."""
    append_new(fi.validated.filter(~F.col("valid")).drop("valid"),
               os.path.join(log_dir, "rejected_requests"), ["request_id"])
    inline = ev.ingest(fi.raw("session_events")).filter(F.length("request_id") > 0)
    append_new(inline, os.path.join(log_dir, "session_events"), ["event_id"])
    append_new(request_log(fi), os.path.join(log_dir, "feed_requests"), ["request_id"])
    append_new(impressions(fi), os.path.join(log_dir, "impressions"), ["event_id"])


def serve_feeds(spark: SparkSession, source_dir: str, log_dir: str | None = None) -> DataFrame:
    """Serve every valid logged request; with ``log_dir``, write both logs idempotently.

    Rejected requests go to a quarantine table, inline events are stored in
    the event log, and re-running on the same input appends nothing.
    """
    fi = _fi(spark, source_dir)
    if log_dir:
        write_logs(fi, log_dir)
    return fi.explained.select(*EXPLAIN_COLUMNS)


def serve_with_factors(fi: FactorInputs, log_dir: str | None = None) -> DataFrame:
    """The explained feed with each item's ``sources`` and the request's ``collaborative_label``."""
    if log_dir:
        write_logs(fi, log_dir)
    label = F.when(F.col("_known"), FACTOR_LABEL).when(F.col("user_id").isNotNull(), POPULARITY_LABEL)
    labels = fi.context.select("request_id", "user_id").join(
        fi.known_users.withColumn("_known", F.lit(True)), "user_id", "left"
    ).select("request_id", label.alias("collaborative_label"))
    return fi.explained.select(*EXPLAIN_COLUMNS, "sources").join(labels, "request_id")


def serve_feeds_with_factors(spark: SparkSession, source_dir: str, release_dir: str | None = None,
                             log_dir: str | None = None) -> DataFrame:
    """Serve every valid request from saved factors: personal products for known customers, popular ones for others.

    ``release_dir`` names releases of factors to serve from. Without it the factors are trained on the training
    purchases first and saved as a release. Logs go to ``log_dir``, or else to the shared checkpoint folder.
    """
    from vitrine.plans.artifacts import release_factors

    root = release_dir or release_factors(spark, source_dir)
    fi = FactorInputs(spark, source_dir, load_release(spark, root).parts)
    return serve_with_factors(fi, log_dir or new_root(spark, "feed-logs"))
