"""Deal documents into shards by jump consistent hashing.

A document's key alone decides its shard at any number of shards, without a table of ring positions. When
a shard is appended, it takes its fair part of the documents from all others, and nothing else moves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.numbering import numbered
from vitrine.llm.storage import read

#: The generator's multiplier, fixed by the published algorithm, so that other programs find the same shards.
MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each 64-bit key.

    A key jumps from shard to shard by its own random numbers, always forward. It stays at the last one before ``shards``.
    """
    state, found = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * MULTIPLIER + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump = ((found[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving, jump = moving[jump < shards], jump[jump < shards]
        found[moving] = jump
    return found


@F.pandas_udf(T.IntegerType())
def _shard(keys: pd.Series, shards: pd.Series) -> pd.Series:
    return pd.Series(jump_hash(keys.to_numpy(np.int64), int(shards.iloc[0])) if len(keys) else [], dtype="int32")


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a non-null long ``key`` among ``shards``."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    return _shard(key, F.lit(shards))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, grown_shard`` of every row of ``docs``.

    ``size`` counts the text's UTF-8 bytes and 8 for the id. ``slot`` numbers a shard's documents from 0 by ``doc_id``.
    ``grown_shard`` is the shard after one more is appended: either the same or the new one.

    A null text counts as empty. Rows that repeat a ``doc_id`` share its shard and follow each other by
    checksum and size. Rows without a ``doc_id`` go by the checksum of their text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    key = F.coalesce(F.col("doc_id").cast("long"), "text_crc32")
    placed = rows.withColumn("shard", shard_of(key, shards)).withColumn("grown_shard", shard_of(key, shards + 1))
    return numbered(placed, "shard", "doc_id", "text_crc32", "size").select(
        "doc_id", "size", "text_crc32", "shard", F.col("position").alias("slot"), "grown_shard"
    )


def write_shards(docs: DataFrame, shards: int, path: str, files_per_shard: int = 1) -> None:
    """Write all rows and columns of ``docs`` as Parquet under ``path``, one folder ``shard=<n>`` for each shard.

    A shard's rows are spread by their key over ``files_per_shard`` tasks, one file each, sorted by ``doc_id``. On large
    corpora choose it so that a file fits a task. A column named ``shard`` is replaced.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.crc32(F.coalesce("text", F.lit(""))))
    part = F.pmod(F.xxhash64(key, F.coalesce("text", F.lit(""))), F.lit(files_per_shard))
    (
        docs.withColumn("shard", shard_of(key, shards))
        .repartition(shards * files_per_shard, "shard", part)
        .sortWithinPartitions("shard", "doc_id")
        .write.partitionBy("shard")
        .parquet(path)
    )


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ``documents`` table in 24 shards, and where each document goes when a 25th is appended."""
    placed = assign_shards(read(spark, source_dir, "documents", "doc_id", "text"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
