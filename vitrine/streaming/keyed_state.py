"""Keyed tables that a stream keeps current, as compacted runs of changes.

Each micro-batch writes the rows it changed. Whenever ``fan`` runs of equal length are complete, they are merged into one
that holds only the newest row of each key, so a table is read from few runs, whatever the number of batches before.
Runs are split by a hash of the key, and a batch reads only the parts that its own keys fall into.

A run's name says which batches it covers, and merging happens in the batch that completes it. A batch that is
replayed after a failure therefore writes the same runs again, and nothing is counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import list_names

PARTS = 16


class KeyedState:
    """Newest row per key, under ``root``. Rows may have any columns but ``batch``, ``part`` and ``run``."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], fan: int = 8):
        self.spark, self.root, self.keys, self.fan = spark, root, keys, fan

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(PARTS)).cast("int")

    def _path(self, start: int, end: int) -> str:
        return os.path.join(self.root, f"run={start}-{end}")

    def runs(self, end: int) -> list[tuple[int, int]]:
        """The fewest runs that cover the batches before ``end``, longest first."""
        found, start, size = [], 0, 1
        while size * self.fan <= end:
            size *= self.fan
        while start < end:
            while start + size > end:
                size //= self.fan
            found.append((start, start + size))
            start += size
        return found

    def _read(self, runs: list[tuple[int, int]], only: DataFrame | None = None) -> DataFrame | None:
        written = set(list_names(self.spark, self.root))
        paths = [self._path(*run) for run in runs if f"run={run[0]}-{run[1]}" in written]
        # A run without rows has no parts and thus no schema.
        paths = [p for p in paths if any(name.startswith("part=") for name in list_names(self.spark, p))]
        if not paths:
            return None
        rows = self.spark.read.option("basePath", self.root).parquet(*paths).drop("run")
        if only is not None:
            asked = only.select(*self.keys).distinct()
            parts = [row[0] for row in asked.select(self._part()).distinct().collect()]
            rows = rows.where(F.col("part").isin(parts)).join(asked, self.keys, "left_semi")
        values = [name for name in rows.columns if name not in (*self.keys, "part", "batch")]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct("batch", *values), "batch").alias("_newest"))
        return newest.select(*self.keys, "_newest.*")

    def before(self, batch_id: int, only: DataFrame | None = None) -> DataFrame | None:
        """The table as it was before a batch (None if empty), for all keys or those that ``only`` holds."""
        rows = self._read(self.runs(batch_id), only)
        return None if rows is None else rows.drop("batch")

    def current(self) -> DataFrame | None:
        """The table after the last batch written."""
        ends = [int(name.split("-")[1]) for name in list_names(self.spark, self.root) if name.startswith("run=")]
        return self.before(max(ends)) if ends else None

    def _write(self, rows: DataFrame, start: int, end: int) -> None:
        dealt = rows.withColumn("part", self._part()).repartition("part")
        dealt.write.mode("overwrite").partitionBy("part").parquet(self._path(start, end))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows that a batch changed, one for each key, and merge the runs that it completes."""
        end, size = batch_id + 1, self.fan
        self._write(rows.withColumn("batch", F.lit(batch_id)), batch_id, end)
        while end % size == 0:
            shorter = size // self.fan
            merged = self._read([(start, start + shorter) for start in range(end - size, end, shorter)])
            if merged is not None:
                self._write(merged, end - size, end)
            size *= self.fan
