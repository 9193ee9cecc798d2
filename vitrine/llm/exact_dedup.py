"""Exact de-duplication of texts by a 128-bit content hash, with the bytes compared in each group.

Two texts are equal when they are identical after lower-casing A-Z. Null texts
count as empty, so all null and empty texts form one group. Every step is a
DataFrame function: copies are combined before the shuffle, so a group that
holds a third of all rows sends one row per task.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import read, stored


def normalised(text: Column) -> Column:
    """``text`` with A-Z lower-cased and nothing else changed; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def copy_groups(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """For every row of ``docs``: the row its text keeps, and how many rows share the text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts the
    row with the largest ``doc_id`` stays. A null ``doc_id`` is never kept while
    a numbered copy exists. Rows that repeat a ``doc_id`` are each counted and share its fate.

    Texts are grouped by hash *and* bytes first. A hash with a single text needs
    only the hash from then on. Where different texts share a hash, their rows
    are matched by the bytes themselves.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("body"))
    texts = texts.withColumn("hash", content_hash(F.col("body")))
    groups = stored(
        texts.groupBy("hash", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .groupBy("hash")
        .agg(
            F.count("*").alias("texts"),
            F.max("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
        )
    )
    rows = texts.select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256"))
    found = rows.join(groups.where("texts = 1"), "hash")
    shared = groups.where("texts > 1").select("hash")
    if not shared.isEmpty():
        apart = texts.join(shared, "hash", "left_semi")
        by_bytes = apart.groupBy("hash", "body").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        found = found.unionByName(
            apart.join(by_bytes, ["hash", "body"]).withColumn("text_sha256", F.sha2("body", 256)),
            allowMissingColumns=True,
        )
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text and all columns as they were.

    Rows are found again by id and text together, so a null or repeated ``doc_id`` costs no text. Columns whose
    names begin with ``_kept_`` are reserved.
    """
    key = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.sha2(normalised(F.col("text")), 256))
    kept = copy_groups(docs).where("kept").select(
        F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "text_sha256").alias("_kept_key")
    )
    return docs.withColumn("_kept_key", key).join(kept, "_kept_key", "left_semi").dropDuplicates(["_kept_key"]).select(*docs.columns)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy groups of the whole ``documents`` table, one row for each document."""
    return copy_groups(read(spark, source_dir, "documents", "doc_id", "text"))
