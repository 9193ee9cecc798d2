"""Approximate frequent items with mergeable Misra-Gries summaries.

Each partition summarises its values with at most ``capacity`` counters
(``capacity = ceil(1 / epsilon)``); summaries are merged by summing counts
per key, which Spark does with an ordinary map-side-combined aggregation.
Every estimate undercounts by at most ``epsilon * N``, whatever the skew,
and no partition ever holds more than ``capacity`` counters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _shrink(counts: pd.Series, capacity: int) -> pd.Series:
    """Keep at most ``capacity`` counters, subtracting the next largest count."""
    if len(counts) <= capacity:
        return counts
    values = counts.to_numpy()
    cut = np.partition(values, len(values) - capacity - 1)[len(values) - capacity - 1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summarise(col: str, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[col].dropna().value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            summary = _shrink(summary, capacity)
        if len(summary):
            yield pd.DataFrame({col: summary.index.astype(str), "_count": summary.to_numpy()})

    return run


def frequent_items(df: DataFrame, col: str, k: int = 100, epsilon: float = 0.001) -> DataFrame:
    """Top-``k`` values of ``col`` by estimated count: ``rank, <col>, estimate``."""
    capacity = math.ceil(1 / epsilon)
    schema = T.StructType([T.StructField(col, T.StringType()), T.StructField("_count", T.LongType())])
    partial = df.select(col).mapInPandas(_summarise(col, capacity), schema)
    merged = partial.groupBy(col).agg(F.sum("_count").alias("estimate"))
    top = merged.orderBy(F.col("estimate").desc(), F.col(col).asc()).limit(k)
    # ``top`` has at most k rows, so this global window is cheap.
    w = Window.orderBy(F.col("estimate").desc(), F.col(col).asc())
    return top.withColumn("rank", F.row_number().over(w)).select("rank", col, "estimate")
