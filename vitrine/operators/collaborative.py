"""User-by-product edge table, dense indices and popularity retrieval.

Dense indices in sorted id order are built without a global window: ids are
range-partitioned, each partition numbers its own rows, and a tiny table of
per-partition counts (one row per partition) supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import cut

POPULARITY_LABEL = "global_popularity"


def known_purchases(train: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases of catalog products with a user. Their users and products are those of all edges."""
    known = train.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    return known.join(products.select("product_id"), "product_id", "left_semi")


def purchase_strengths(train: DataFrame, products: DataFrame) -> DataFrame:
    """The strength of each purchase of a catalog product: ``product_id, strength``.

    Its sum per product is that of the edges, without grouping the purchases by user.
    """
    return known_purchases(train, products).select("product_id", F.col("interaction_strength").alias("strength"))


def aggregate_interactions(train: DataFrame, products: DataFrame) -> DataFrame:
    """Sum strength and count rows per (user, product) of catalog products."""
    pairs = (
        train.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(
            F.sum("interaction_strength").alias("strength"),
            F.count(F.lit(1)).alias("raw_count"),
        )
    )
    return pairs.join(products.select("product_id"), "product_id", "left_semi")


def filter_min_interactions(
    edges: DataFrame, min_user_interactions: int = 1, min_product_interactions: int = 1
) -> DataFrame:
    """One pass: drop sparse users, then products sparse among what is left."""
    out = edges
    if min_user_interactions > 1:
        users = out.groupBy("user_id").count().filter(F.col("count") >= min_user_interactions)
        out = out.join(users.select("user_id"), "user_id", "left_semi")
    if min_product_interactions > 1:
        prods = out.groupBy("product_id").count().filter(
            F.col("count") >= min_product_interactions
        )
        out = out.join(prods.select("product_id"), "product_id", "left_semi")
    return out


def dense_index(ids: DataFrame, col: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``col`` from 0 in ascending order."""
    spark = ids.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranges come from a sample, so they are drawn once and stored: both uses below see the same ones.
    parts = cut(
        ids.select(col)
        .distinct()
        .repartitionByRange(n, col)
        .withColumn("_pid", F.spark_partition_id())
    )
    local = parts.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(col)) - 1
    )
    counts = parts.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # At most one row per partition, so ordering this table globally is cheap.
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_pid", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "_pid").select(
        col, (F.col("_offset") + F.col("_local")).cast("int").alias(out_col)
    )


def interaction_matrix(
    train: DataFrame,
    products: DataFrame,
    min_user_interactions: int = 1,
    min_product_interactions: int = 1,
) -> DataFrame:
    """Edge table ``user_id, product_id, strength, raw_count, user_index, product_index``."""
    edges = filter_min_interactions(
        aggregate_interactions(train, products), min_user_interactions, min_product_interactions
    )
    # Without thresholds, ids come from the purchases, which needs no grouping by user and product for each index.
    unfiltered = max(min_user_interactions, min_product_interactions) <= 1
    ids = known_purchases(train, products) if unfiltered else edges
    users = dense_index(ids, "user_id", "user_index")
    items = dense_index(ids, "product_id", "product_index")
    return edges.join(users, "user_id").join(items, "product_id").select(
        "user_id", "product_id", "strength", "raw_count", "user_index", "product_index"
    )


def matrix_summary(train: DataFrame, products: DataFrame, edges_before: DataFrame,
                   edges: DataFrame) -> DataFrame:
    """Raw, dropped and collapsed rows; users and products before and after thresholds."""
    catalog = products.select("product_id", F.lit(True).alias("_known"))
    inp = train.join(catalog, "product_id", "left").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(
            F.col("user_id").isNull() | F.col("product_id").isNull() | F.col("_known").isNull()
        ).alias("dropped_rows"),
    )
    before = edges_before.agg(
        F.count(F.lit(1)).alias("pairs_before"),
        F.count_distinct("user_id").alias("users_before"),
        F.count_distinct("product_id").alias("products_before"),
    )
    after = edges.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("nonzeros"),
    )
    return inp.crossJoin(before).crossJoin(after).select(
        "input_rows",
        "dropped_rows",
        (F.col("input_rows") - F.col("dropped_rows") - F.col("pairs_before")).alias(
            "collapsed_rows"
        ),
        "users_before",
        "products_before",
        "users",
        "products",
        "nonzeros",
    )


def popular_products(edges: DataFrame, k: int = 100) -> DataFrame:
    """Top-``k`` products by summed strength: ``rank, product_id, popularity``."""
    pop = edges.groupBy("product_id").agg(F.sum("strength").alias("popularity"))
    top = pop.orderBy(F.col("popularity").desc(), F.col("product_id").asc()).limit(k)
    # ``top`` holds at most k rows, so a global window over it is cheap.
    w = Window.orderBy(F.col("popularity").desc(), F.col("product_id").asc())
    return top.withColumn("rank", F.row_number().over(w)).select("rank", "product_id", "popularity")


def popularity_candidates(requests: DataFrame, popular: DataFrame, default_k: int = 20) -> DataFrame:
    """Every request gets ranks 1..k of the popular list, labelled as a fallback.

    ``requests``: ``request_id`` and optional ``collaborative_k``. ``popular``
    is bounded by its own limit, so it is broadcast to every request.
    """
    k = F.coalesce(F.col("collaborative_k"), F.lit(default_k)) if "collaborative_k" in requests.columns else F.lit(default_k)
    reqs = requests.select("request_id", k.alias("_k"))
    return (
        reqs.join(F.broadcast(popular), F.col("rank") <= F.col("_k"))
        .select(
            "request_id",
            F.lit("collaborative").alias("source"),
            F.col("rank").cast("int").alias("source_rank"),
            "product_id",
            F.col("popularity").cast("double").alias("raw_score"),
            F.lit(POPULARITY_LABEL).alias("score_label"),
        )
    )
