"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import partitions, stored


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with their ``position`` (from 0) in the order of their group, and the group's ``total`` of rows.

    Rows are dealt by range, so a group that holds a third of all rows spreads over many tasks. Only the number of rows
    that each task holds of each group is summed up. ``group`` must not be null. Rows equal in
    ``order`` are numbered in no fixed order: name enough columns.
    """
    spark = rows.sparkSession
    ranged = stored(
        rows.repartitionByRange(partitions(spark), group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("place", F.monotonically_increasing_id())
    ).withColumn("task", F.shiftright("place", 33))
    tasks = ranged.groupBy(group, "task").agg(F.min("place").alias("first"), F.count("*").alias("held"))
    whole = Window.partitionBy(group)
    tasks = tasks.withColumn("total", F.sum("held").over(whole)).withColumn(
        "before", F.sum("held").over(whole.orderBy("task")) - F.col("held") - F.col("first")
    )
    numbers = ranged.join(tasks.select(group, "task", "total", "before"), [group, "task"])
    return numbers.withColumn("position", F.col("place") + F.col("before")).select(*rows.columns, "position", "total")
