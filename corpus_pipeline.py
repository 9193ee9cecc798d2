"""Turn raw documents into token ids for training: classify, remove copies, mix and encode.

Each stage takes ``(spark, docs, source_dir)`` and works on all that the one before it kept. Write a stage's result
before the next stage is called: that one first deletes the intermediate tables of its predecessor.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import bpe, exact_dedup, jaccard, mixing, quality
from vitrine.llm.storage import noted, read, remove, stored

#: Intermediate tables of the stage that ran last.
_left: list[str] = []


def _stage(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        remove(spark, _left)
        with noted(_left):
            return work(spark, docs, source_dir)

    return run_stage


@_stage
def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read(spark, source_dir, "labels"))


@_stage
def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_copies(docs)


@_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document for each group of near copies: at least 0.8 of their five-word shingles shared."""
    return jaccard.drop_near_copies(docs, words=5, percent=80)


@_stage
def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's target asks for, with their ``position`` in it."""
    return mixing.mixed_documents(docs)


@_stage
def tokenise(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document in training order: ``position, doc_id, n_tokens, ids, decoded_sha256``.

    The ids are decoded again, and ``decoded_sha256`` is the digest of the bytes they give. The encoder regroups rows, so
    ids are dealt once more, to the partition that their position names, and sorted there.
    """
    keyed = docs.select(F.struct("position", "doc_id").alias("doc_id"), "text")
    part = F.shiftright("position", 33).cast("int")
    last = docs.agg(F.max(part)).first()[0] or 0
    return (
        bpe.encode(keyed, bpe.ranks_file(), and_decode=True)
        .select("doc_id.*", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))
        .repartitionById(last + 1, part)
        .sortWithinPartitions("position")
    )


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("byte-level BPE encoding and decoding", tokenise),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every stage to the whole ``documents`` table. Reading files may mix their rows: ``position`` orders them."""
    docs, last = read(spark, source_dir, "documents"), []
    for _, stage in STAGES:
        result: list[str] = []
        with noted(result):
            docs = stored(stage(spark, docs, source_dir))
        remove(spark, last)
        last = result
    return docs
