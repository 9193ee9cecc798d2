"""Chronological train / validation split of interactions.

The cutoff is a single scalar (the latest purchase day minus the holdout
length), so it is computed once and applied as a literal predicate: Parquet
statistics and month partitions of the interactions table then prune whole
files on each side of the split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import freed_shuffles


def ntz_literal(value: dt.datetime) -> F.Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def validation_cutoff(interactions: DataFrame, validation_days: int = 7) -> dt.datetime:
    """Greatest ``t_dat`` minus ``validation_days - 1`` days; fails on empty input."""
    if validation_days <= 0:
        raise ValueError("validation_days must be positive")
    with freed_shuffles(interactions.sparkSession):
        latest = interactions.agg(F.max("t_dat").alias("m")).first()["m"]
    if latest is None:
        raise ValueError("cannot split an empty interactions table")
    return latest - dt.timedelta(days=validation_days - 1)


def time_split(interactions: DataFrame, validation_days: int = 7) -> tuple[DataFrame, dt.datetime]:
    """Every interaction labelled ``train`` or ``validation``, plus the cutoff."""
    cutoff = validation_cutoff(interactions, validation_days)
    split = F.when(F.col("t_dat") >= ntz_literal(cutoff), "validation").otherwise("train")
    return interactions.withColumn("split", split), cutoff


def train_part(interactions: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return interactions.filter(F.col("t_dat") < ntz_literal(cutoff))


def validation_part(interactions: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return interactions.filter(F.col("t_dat") >= ntz_literal(cutoff))


def split_summary(split: DataFrame, cutoff: dt.datetime, approximate: bool = False,
                  rsd: float = 0.005) -> DataFrame:
    """Rows, distinct users and products and date range per side of the split.

    With ``approximate`` the two distinct counts come from HyperLogLog++
    sketches with relative standard deviation ``rsd`` (merged map-side, so
    a hot customer never concentrates in one task); everything else is exact.
    """
    if approximate:
        users = F.approx_count_distinct("user_id", rsd)
        products = F.approx_count_distinct("product_id", rsd)
    else:
        users = F.count_distinct("user_id")
        products = F.count_distinct("product_id")
    out = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        users.alias("users"),
        products.alias("products"),
        F.min("t_dat").alias("date_min"),
        F.max("t_dat").alias("date_max"),
    ).withColumn("validation_start", ntz_literal(cutoff))
    sides = {r["split"] for r in out.select("split").collect()}
    if sides != {"train", "validation"}:
        raise ValueError(f"split has an empty side: found {sorted(sides)}")
    return out.select(
        "split",
        "rows",
        F.col("users").cast("bigint"),
        F.col("products").cast("bigint"),
        "date_min",
        "date_max",
        "validation_start",
    )
