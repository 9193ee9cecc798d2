"""Shared, lazily built tables for the jobs of one input directory.

A job reads the raw exports in ``source_dir`` and builds only what it needs;
each derived table is defined once here so every job composes the same
cleaning, split and retrieval steps.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import cut
from vitrine.operators import cleaning, collaborative, embeddings, split
from vitrine.sources.tables import read_table


def keep(df: DataFrame) -> DataFrame:
    """Materialise a stage output reused by later steps of one job.

    Only catalog-, customer- and request-sized tables are cut this way, never
    the purchase facts (those stay lazy so filters reach the scan).
    """
    return cut(df)


class Inputs:
    def __init__(self, spark: SparkSession, source_dir: str, validation_days: int = 7):
        # The cleaning expressions alias many columns of the same inputs, and
        # constraint inference over them grows combinatorially at plan time.
        # The jobs state their filters explicitly, so it is switched off.
        spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
        self.spark = spark
        self.source_dir = source_dir
        self.validation_days = validation_days

    def raw(self, table: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, table)

    @cached_property
    def products(self) -> DataFrame:
        return keep(cleaning.clean_products(self.raw("articles"), self.raw("image_files")))

    @cached_property
    def users(self) -> DataFrame:
        return keep(cleaning.clean_users(self.raw("customers")))

    @cached_property
    def interactions(self) -> DataFrame:
        return cleaning.clean_interactions(self.raw("transactions"), self.users, self.products)

    @cached_property
    def cutoff(self):
        return split.validation_cutoff(self.interactions, self.validation_days)

    @cached_property
    def split(self) -> DataFrame:
        return self.interactions.withColumn(
            "split",
            F.when(F.col("t_dat") >= split.ntz_literal(self.cutoff), "validation").otherwise(
                "train"
            ),
        )

    @cached_property
    def train(self) -> DataFrame:
        return split.train_part(self.interactions, self.cutoff)

    @cached_property
    def validation(self) -> DataFrame:
        return split.validation_part(self.interactions, self.cutoff)

    @cached_property
    def edges(self) -> DataFrame:
        return collaborative.interaction_matrix(self.train, self.products)

    @cached_property
    def pairs(self) -> DataFrame:
        """Aggregated (user, product) training edges before indexing."""
        return collaborative.aggregate_interactions(self.train, self.products)

    @cached_property
    def popular(self) -> DataFrame:
        # With the default thresholds no purchase of a catalog product is left out of the matrix,
        # so popularity adds them up without building its edges.
        return keep(collaborative.popular_products(collaborative.purchase_strengths(self.train, self.products), 100))

    @cached_property
    def texts(self) -> DataFrame:
        return keep(embeddings.embedding_text(self.products))

    @cached_property
    def fused(self) -> DataFrame:
        return keep(embeddings.fuse_embeddings(self.raw("article_vectors"), self.products))
