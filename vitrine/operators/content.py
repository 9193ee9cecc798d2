"""Content retrieval: nearest catalog products of an anchor by fused vector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.knn import ivf_knn_join, knn_join


def anchor_neighbours(
    anchors: DataFrame, items: DataFrame, k: int = 12, approximate: bool = False, **ivf
) -> DataFrame:
    """Top-``k`` neighbours of each distinct anchor with a vector, never itself.

    ``anchors``: ``anchor_product_id``. Returns ``anchor_product_id, rank,
    product_id, score``; anchors without a vector give no rows.
    """
    vec = items.select(F.col("product_id").alias("anchor_product_id"), "embedding")
    q = (
        anchors.select("anchor_product_id")
        .distinct()
        .join(vec, "anchor_product_id")
        .select(
            F.col("anchor_product_id").alias("query_key"),
            "embedding",
            F.array(F.col("anchor_product_id")).alias("exclude"),
        )
    )
    join = ivf_knn_join if approximate else knn_join
    hits = join(q, items, k, **ivf) if approximate else join(q, items, k)
    return hits.select(
        F.col("query_key").alias("anchor_product_id"),
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        "score",
    )


def similar_products(anchors: DataFrame, items: DataFrame, k: int = 12) -> DataFrame:
    """Neighbours per anchor plus one ``unknown_anchor`` row per anchor without a vector."""
    hits = anchor_neighbours(anchors, items, k).withColumn("status", F.lit("ok"))
    unknown = (
        anchors.select("anchor_product_id")
        .distinct()
        .join(
            items.select(F.col("product_id").alias("anchor_product_id")),
            "anchor_product_id",
            "left_anti",
        )
        .select(
            "anchor_product_id",
            F.lit(None).cast("int").alias("rank"),
            F.lit(None).cast("string").alias("product_id"),
            F.lit(None).cast("double").alias("score"),
            F.lit("unknown_anchor").alias("status"),
        )
    )
    return hits.unionByName(unknown)


def content_candidates(requests: DataFrame, neighbours: DataFrame, default_k: int = 12) -> DataFrame:
    """Content branch: the first ``content_k`` neighbours of each request's anchor."""
    k = (
        F.coalesce(F.col("content_k"), F.lit(default_k))
        if "content_k" in requests.columns
        else F.lit(default_k)
    )
    reqs = requests.select("request_id", "anchor_product_id", k.alias("_k")).filter(
        F.col("anchor_product_id").isNotNull()
    )
    return reqs.join(neighbours, "anchor_product_id").filter(F.col("rank") <= F.col("_k")).select(
        "request_id",
        F.lit("content").alias("source"),
        F.col("rank").alias("source_rank"),
        "product_id",
        F.col("score").alias("raw_score"),
        F.lit("content").alias("score_label"),
    )
