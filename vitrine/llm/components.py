"""Connected components of links between documents or vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import stored


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    if large:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    around = both.join(least, "a")
    moved = around.where("b > a") if large else around.where("b <> least")
    found = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        found = found.unionByName(least.select("a", F.col("least").alias("b")))
    return found.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``id, component_id``.

    ``links`` has long columns ``a, b``, in any order and with repeats. Large and small stars alternate
    until every node is linked to its component's smallest alone. Nodes' neighbours are
    never gathered: each step takes minima and joins.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before, links = None, stored(links.distinct())
    while True:
        links = stored(_stars(_stars(links, large=True), large=False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = state
