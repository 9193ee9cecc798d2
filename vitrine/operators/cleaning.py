"""Cleaning the raw catalog, customer and purchase exports.

The first row per key (by source line) wins, so keys are reduced with
``min_by`` aggregates, which Spark combines map-side before the shuffle.
Purchases are classified once with their first failing drop reason; the
kept interactions and the drop report are both read off that one frame, so
they always reconcile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import (
    canonical_product_id,
    clean_age,
    clean_text,
    dedup_join,
    normalize_category,
    parse_channel,
    parse_day,
    parse_price,
)
from vitrine.sources.tables import ARTICLE_TEXT_COLUMNS

PRODUCT_TEXT_COLUMNS = ["product_name", *ARTICLE_TEXT_COLUMNS[1:]]
PRODUCT_COLUMNS = ["product_id", *PRODUCT_TEXT_COLUMNS, "image_path", "has_image", "combined_text"]
USER_COLUMNS = ["user_id", "club_member_status", "fashion_news_frequency", "age", "postal_code"]
INTERACTION_COLUMNS = [
    "user_id",
    "product_id",
    "t_dat",
    "price",
    "sales_channel_id",
    "interaction_strength",
]
DROP_REASONS = [
    "missing_core_fields",
    "invalid_price",
    "unknown_user",
    "unknown_product",
]


def _first_by_line(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keep, per ``key``, the row with the smallest ``src_line``."""
    first = df.groupBy(key).agg(F.min_by(F.struct(*columns), F.col("src_line")).alias("_r"))
    return first.select(key, *[F.col(f"_r.{c}").alias(c) for c in columns])


def image_path_for(product_id) -> F.Column:
    return F.concat(
        F.lit("images/"), F.substring(product_id, 1, 3), F.lit("/"), product_id, F.lit(".jpg")
    )


def attach_images(products: DataFrame, image_files: DataFrame) -> DataFrame:
    """Set ``image_path`` when exactly that path is listed, and ``has_image``."""
    listed = image_files.select(F.col("path").alias("_path")).distinct()
    candidate = products.withColumn("_candidate", image_path_for(F.col("product_id")))
    joined = candidate.join(listed, candidate["_candidate"] == listed["_path"], "left")
    return joined.withColumn("image_path", F.col("_path")).withColumn(
        "has_image", F.col("_path").isNotNull()
    ).drop("_candidate", "_path")


def clean_products(articles: DataFrame, image_files: DataFrame) -> DataFrame:
    """Products table: canonical ids, stripped text, one row per product."""
    typed = articles.select(
        "src_line",
        canonical_product_id(F.col("article_id")).alias("product_id"),
        clean_text(F.col("prod_name")).alias("product_name"),
        *[clean_text(F.col(c)).alias(c) for c in ARTICLE_TEXT_COLUMNS[1:]],
    ).filter(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
    first = _first_by_line(typed, "product_id", PRODUCT_TEXT_COLUMNS)
    with_text = first.withColumn(
        "combined_text", dedup_join([F.col(c) for c in PRODUCT_TEXT_COLUMNS])
    )
    return attach_images(with_text, image_files).select(*PRODUCT_COLUMNS)


def clean_users(customers: DataFrame) -> DataFrame:
    """Users table: stripped ids, normalised membership fields, plausible ages."""
    typed = customers.select(
        "src_line",
        clean_text(F.col("customer_id")).alias("user_id"),
        normalize_category(F.col("club_member_status")).alias("club_member_status"),
        normalize_category(F.col("fashion_news_frequency")).alias("fashion_news_frequency"),
        clean_age(F.col("age")).alias("age"),
        clean_text(F.col("postal_code")).alias("postal_code"),
    ).filter(F.col("user_id").isNotNull())
    return _first_by_line(typed, "user_id", USER_COLUMNS[1:]).select(*USER_COLUMNS)


def classify_interactions(
    transactions: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Every raw purchase row, typed, with its first failing drop reason or null."""
    typed = transactions.select(
        "src_line",
        clean_text(F.col("customer_id")).alias("user_id"),
        canonical_product_id(F.col("article_id")).alias("product_id"),
        parse_day(F.col("t_dat")).alias("t_dat"),
        parse_price(F.col("price")).alias("price"),
        parse_channel(F.col("sales_channel_id")).alias("sales_channel_id"),
    )
    known_users = users.select("user_id", F.lit(True).alias("_known_user"))
    known_products = products.select("product_id", F.lit(True).alias("_known_product"))
    joined = typed.join(known_users, "user_id", "left").join(known_products, "product_id", "left")
    reason = (
        F.when(
            F.col("user_id").isNull() | F.col("product_id").isNull() | F.col("t_dat").isNull(),
            F.lit(DROP_REASONS[0]),
        )
        .when(F.col("price").isNull() | (F.col("price") <= 0), F.lit(DROP_REASONS[1]))
        .when(F.col("_known_user").isNull(), F.lit(DROP_REASONS[2]))
        .when(F.col("_known_product").isNull(), F.lit(DROP_REASONS[3]))
    )
    return joined.withColumn("drop_reason", reason).withColumn(
        "interaction_strength", F.lit(1.0).cast("double")
    )


def clean_interactions(
    transactions: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Typed interactions; repeated purchases stay as separate rows."""
    classified = classify_interactions(transactions, users, products)
    return classified.filter(F.col("drop_reason").isNull()).select(*INTERACTION_COLUMNS)


def interaction_drop_report(
    transactions: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """One row accounting for every raw purchase row."""
    c = classify_interactions(transactions, users, products)
    kept = F.col("drop_reason").isNull()
    agg = c.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(F.col("drop_reason") == r).alias(f"dropped_{r}") for r in DROP_REASONS],
        F.min(F.when(kept, F.col("t_dat"))).alias("date_min"),
        F.max(F.when(kept, F.col("t_dat"))).alias("date_max"),
    )
    total = sum((F.col(f"dropped_{r}") for r in DROP_REASONS[1:]), F.col(f"dropped_{DROP_REASONS[0]}"))
    return agg.select(
        "raw_rows",
        *[f"dropped_{r}" for r in DROP_REASONS],
        total.alias("total_rows_dropped"),
        (F.col("raw_rows") - total).alias("output_rows"),
        "date_min",
        "date_max",
        F.when(F.col("raw_rows") == 0, F.lit(0.0))
        .otherwise(F.round(total / F.col("raw_rows"), 4))
        .alias("drop_rate"),
    )


def dimension_profile(
    articles: DataFrame, products: DataFrame, customers: DataFrame, users: DataFrame
) -> DataFrame:
    """Raw versus cleaned row counts, image coverage and missing fields."""
    raw_a = articles.agg(F.count(F.lit(1)).alias("raw_rows"))
    prod = products.agg(
        F.count(F.lit(1)).alias("output_rows"),
        F.count_if(F.col("has_image")).alias("rows_with_images"),
        F.count_if(F.col("detail_desc").isNull()).alias("missing_detail_desc_rows"),
    )
    p = raw_a.crossJoin(prod).select(
        F.lit("products").alias("table_name"),
        "raw_rows",
        "output_rows",
        "rows_with_images",
        F.when(F.col("output_rows") == 0, F.lit(0.0))
        .otherwise(F.round(F.col("rows_with_images") / F.col("output_rows"), 4))
        .alias("image_coverage_rate"),
        "missing_detail_desc_rows",
        F.lit(None).cast("bigint").alias("missing_age_rows"),
    )
    raw_c = customers.agg(F.count(F.lit(1)).alias("raw_rows"))
    usr = users.agg(
        F.count(F.lit(1)).alias("output_rows"),
        F.count_if(F.col("age").isNull()).alias("missing_age_rows"),
    )
    u = raw_c.crossJoin(usr).select(
        F.lit("users").alias("table_name"),
        "raw_rows",
        "output_rows",
        F.lit(None).cast("bigint").alias("rows_with_images"),
        F.lit(None).cast("double").alias("image_coverage_rate"),
        F.lit(None).cast("bigint").alias("missing_detail_desc_rows"),
        "missing_age_rows",
    )
    return p.unionByName(u)


def article_id_audit(
    articles: DataFrame, transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Every distinct raw article id spelling, its canonical id and catalog status."""
    purchases = (
        transactions.filter(F.col("article_id").isNotNull())
        .groupBy(F.col("article_id").alias("raw_id"))
        .agg(F.count(F.lit(1)).alias("purchase_rows"))
    )
    catalog_ids = (
        articles.filter(F.col("article_id").isNotNull())
        .select(F.col("article_id").alias("raw_id"))
        .distinct()
    )
    ids = catalog_ids.join(purchases, "raw_id", "full")
    known = products.select("product_id", F.lit(True).alias("_known"))
    with_id = ids.withColumn("product_id", canonical_product_id(F.col("raw_id")))
    return with_id.join(known, "product_id", "left").select(
        "raw_id",
        "product_id",
        F.coalesce(F.col("_known"), F.lit(False)).alias("in_catalog"),
        F.coalesce(F.col("purchase_rows"), F.lit(0)).cast("bigint").alias("purchase_rows"),
    )
