"""Explanations for ranked items: attribution, primary and supporting reasons.

Everything is a column expression over one ranked row and its request
context, so explaining never reorders or drops results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.ranking import POPULARITY_LABEL, SOURCES

STRONG_WEIGHT = 0.15
MEANINGFUL_WEIGHT = 0.1
# Tie order among sources with equal weighted and normalised scores.
SOURCE_PRIORITY = {"search": 0, "session": 1, "content": 2, "collaborative": 3}

TEXT_SEARCH_PREFIX = "Because you searched for "
TEXT_RECENT_VIEWS = "Similar to items you recently viewed"
TEXT_SESSION = "Boosted by your current session activity"
TEXT_CONTENT = "Similar to the product you opened"
TEXT_POPULARITY = "Popular with many shoppers overall"
TEXT_COLLABORATIVE = "Popular among users with similar purchase history"
TEXT_SHOPPING_INTENT = "Matches your recent shopping intent"
TEXT_MULTI_SIGNAL = "Recommended from multiple matching signals"
TEXT_DIVERSITY = "Chosen to keep the top of the feed more varied"
TEXT_FALLBACK_PREFIX = "Recommended using "
TEXT_NO_SIGNALS = "the current feed signals"


def source_attribution(ranked: DataFrame) -> DataFrame:
    """Add ``ordered_sources``, ``dominant_source``, ``dominant_weighted``, ``meaningful_sources``.

    Needs ``norm_<source>`` and ``weighted_<source>`` per source.
    """
    entries = F.array(
        *[
            F.when(
                F.col(f"norm_{s}").isNotNull(),
                F.struct(
                    (-F.col(f"weighted_{s}")).alias("neg_weighted"),
                    (-F.col(f"norm_{s}")).alias("neg_norm"),
                    F.lit(SOURCE_PRIORITY[s]).alias("priority"),
                    F.lit(s).alias("source"),
                    F.col(f"weighted_{s}").alias("weighted"),
                ),
            )
            for s in SOURCES
        ]
    )
    ordered = F.sort_array(F.filter(entries, lambda e: e.isNotNull()))
    return (
        ranked.withColumn("_attr", ordered)
        .withColumn("ordered_sources", F.transform("_attr", lambda e: e["source"]))
        .withColumn("dominant_source", F.element_at("ordered_sources", 1))
        .withColumn("dominant_weighted", F.element_at("_attr", 1)["weighted"])
        .withColumn(
            "meaningful_sources",
            F.transform(
                F.filter("_attr", lambda e: e["weighted"] >= MEANINGFUL_WEIGHT),
                lambda e: e["source"],
            ),
        )
        .drop("_attr")
    )


def _reason(text: Column, tags: list[str] | Column) -> Column:
    tag_col = tags if isinstance(tags, Column) else F.array(*[F.lit(t) for t in tags])
    return F.struct(text.alias("text"), tag_col.cast("array<string>").alias("tags"))


def _meaningful(source: str) -> Column:
    return F.array_contains(F.col("meaningful_sources"), source)


def _session_reason() -> Column:
    views = F.coalesce(F.col("has_recent_views"), F.lit(False))
    return _reason(
        F.when(views, F.lit(TEXT_RECENT_VIEWS)).otherwise(F.lit(TEXT_SESSION)),
        F.when(views, F.array(F.lit("session_signal"), F.lit("recent_views"))).otherwise(
            F.array(F.lit("session_signal"))
        ),
    )


def _search_reason() -> Column:
    return _reason(
        F.concat(F.lit(TEXT_SEARCH_PREFIX + '"'), F.col("query_text"), F.lit('"')),
        ["search_match"],
    )


def _content_reason() -> Column:
    return _reason(F.lit(TEXT_CONTENT), ["anchor_similarity", "content_signal"])


def _collab_reason() -> Column:
    popular = F.col("collaborative_label") == POPULARITY_LABEL
    return F.when(popular, _reason(F.lit(TEXT_POPULARITY), ["popularity_signal"])).otherwise(
        _reason(F.lit(TEXT_COLLABORATIVE), ["collaborative_signal"])
    )


def _shopping_intent() -> Column:
    return (
        F.col("has_query")
        & F.col("has_session_context")
        & _meaningful("search")
        & _meaningful("session")
    )


def _multi_reason() -> Column:
    return F.when(
        _shopping_intent(),
        _reason(
            F.lit(TEXT_SHOPPING_INTENT),
            ["multi_signal", "search_match", "session_signal", "shopping_intent"],
        ),
    ).otherwise(_reason(F.lit(TEXT_MULTI_SIGNAL), ["multi_signal"]))


def _not_anchor() -> Column:
    return F.col("anchor_product_id").isNotNull() & (
        F.col("product_id") != F.col("anchor_product_id")
    )


def _fallback_text() -> Column:
    labels = {
        "search": F.when(F.col("has_query"), F.lit("your search signals")).otherwise(
            F.lit("search signals")
        ),
        "session": F.lit("your recent activity"),
        "content": F.lit("similar-item matching"),
        "collaborative": F.when(
            F.col("collaborative_label") == POPULARITY_LABEL, F.lit("overall shopper popularity")
        ).otherwise(F.lit("similar shopper behavior")),
    }
    chosen = F.when(F.size("meaningful_sources") > 0, F.col("meaningful_sources")).otherwise(
        F.col("ordered_sources")
    )
    named = F.transform(
        chosen,
        lambda s: F.coalesce(*[F.when(s == F.lit(k), v) for k, v in labels.items()]),
    )
    n = F.size(named)
    joined = (
        F.when(n == 0, F.lit(TEXT_NO_SIGNALS))
        .when(n == 1, F.element_at(named, 1))
        .when(n == 2, F.concat_ws(" and ", named))
        .otherwise(
            F.concat(
                F.array_join(F.slice(named, 1, n - 1), ", "),
                F.lit(", and "),
                F.element_at(named, -1),
            )
        )
    )
    return F.concat(F.lit(TEXT_FALLBACK_PREFIX), joined)


def primary_reason(ranked: DataFrame) -> DataFrame:
    """First matching rule: ``rule``, ``explanation_source``, ``tags``, ``text``.

    Needs attribution columns plus context: ``has_query``, ``query_text``,
    ``has_session_context``, ``has_recent_views``, ``anchor_product_id``,
    ``collaborative_label``.
    """
    strong = F.col("dominant_weighted") >= STRONG_WEIGHT
    dom = F.col("dominant_source")
    popular = F.col("collaborative_label") == POPULARITY_LABEL
    rules = [
        ((dom == "search") & strong & F.col("has_query"), "search_dominant", "search", _search_reason()),
        (
            (dom == "session") & strong & F.col("has_session_context"),
            "session_dominant",
            "session",
            _session_reason(),
        ),
        (
            (dom == "content") & strong & _not_anchor(),
            "content_anchor_dominant",
            "content",
            _content_reason(),
        ),
        (
            (dom == "collaborative") & strong & popular,
            "popularity_dominant",
            "popularity",
            _reason(F.lit(TEXT_POPULARITY), ["popularity_signal"]),
        ),
        (
            (dom == "collaborative") & strong,
            "collaborative_dominant",
            "collaborative",
            _reason(F.lit(TEXT_COLLABORATIVE), ["collaborative_signal"]),
        ),
        (
            _shopping_intent(),
            "shopping_intent_multi_signal",
            "multi_signal",
            _reason(
                F.lit(TEXT_SHOPPING_INTENT),
                ["multi_signal", "search_match", "session_signal", "shopping_intent"],
            ),
        ),
        (
            F.size("meaningful_sources") >= 2,
            "multi_signal_support",
            "multi_signal",
            _reason(F.lit(TEXT_MULTI_SIGNAL), ["multi_signal"]),
        ),
    ]
    fallback = F.struct(
        F.lit("fallback").alias("rule"),
        F.lit("fallback").alias("explanation_source"),
        _reason(_fallback_text(), ["fallback"]).alias("reason"),
    )
    chain = None
    for cond, rule, source, reason in rules:
        value = F.struct(
            F.lit(rule).alias("rule"), F.lit(source).alias("explanation_source"), reason.alias("reason")
        )
        chain = F.when(F.coalesce(cond, F.lit(False)), value) if chain is None else chain.when(
            F.coalesce(cond, F.lit(False)), value
        )
    chain = chain.otherwise(fallback)
    return (
        ranked.withColumn("_p", chain)
        .withColumn("rule", F.col("_p.rule"))
        .withColumn("explanation_source", F.col("_p.explanation_source"))
        .withColumn("text", F.col("_p.reason.text"))
        .withColumn("tags", F.col("_p.reason.tags"))
        .drop("_p")
    )


def supporting_reasons(explained: DataFrame, max_reasons: int = 2) -> DataFrame:
    """Up to ``max_reasons`` distinct extra reasons in a fixed order.

    Needs the output of :func:`primary_reason` plus ``strategy``,
    ``position``, ``diversity_penalty`` and both repeat counts.
    """
    src = F.col("explanation_source")
    candidates = [
        (F.col("has_query") & _meaningful("search") & (src != "search"), _search_reason()),
        (F.col("has_session_context") & _meaningful("session") & (src != "session"), _session_reason()),
        (_not_anchor() & _meaningful("content") & (src != "content"), _content_reason()),
        (
            _meaningful("collaborative") & ~src.isin("collaborative", "popularity"),
            _collab_reason(),
        ),
        ((F.size("meaningful_sources") >= 2) & (src != "multi_signal"), _multi_reason()),
        (
            (F.col("strategy") == "diversity_boosted")
            & (F.col("position") > 1)
            & (F.col("diversity_penalty") == 0)
            & (F.col("type_repeat_count") == 0)
            & (F.col("group_repeat_count") == 0),
            _reason(F.lit(TEXT_DIVERSITY), ["diversity_strategy"]),
        ),
    ]
    arr = F.array(*[F.when(F.coalesce(c, F.lit(False)), r) for c, r in candidates])
    empty = F.array().cast("array<struct<text:string,tags:array<string>>>")
    # One left fold keeps the first reason per text and skips the primary text.
    folded = F.aggregate(
        arr,
        empty,
        lambda acc, r: F.when(
            r.isNull()
            | (r["text"] == F.col("text"))
            | F.exists(acc, lambda x: x["text"] == r["text"]),
            acc,
        ).otherwise(F.array_append(acc, r)),
    )
    kept = F.slice(folded, 1, max_reasons)
    return explained.withColumn("_s", kept).withColumn(
        "supporting", F.transform("_s", lambda r: r["text"])
    ).withColumn(
        "supporting_tags", F.array_distinct(F.flatten(F.transform("_s", lambda r: r["tags"])))
    ).drop("_s")
