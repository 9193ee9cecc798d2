"""Scans of corpus tables and intermediate tables in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import checkpoint_root, remove_path

#: Lists that note the names of tables as they are stored, innermost last.
_notes: list[list[str]] = []


def read(spark: SparkSession, source_dir: str, table: str, *columns: str) -> DataFrame:
    """Scan ``columns`` of one Parquet table in ``source_dir`` (all if none are named)."""
    df = spark.read.parquet(f"{source_dir}/{table}.parquet")
    return df.select(*columns) if columns else df


def stored(df: DataFrame, by: str | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it back.

    Later steps then start from Parquet files that outlive any executor, prune columns, and never repeat
    the work behind ``df``. With ``by``, the files are bucketed by that column, so that grouping or joining
    on it later needs no shuffle of this table. Spark keeps buckets in its catalog, under a name of this run's own.
    """
    spark, name = df.sparkSession, f"stored_{uuid.uuid4().hex}"
    path = f"{checkpoint_root(spark)}/tables/{name}"
    for names in _notes[-1:]:
        names.append(name)
    if by is None:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    df.write.bucketBy(partitions(spark), by).format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)


@contextmanager
def noted(names: list[str]) -> Iterator[None]:
    """Add the names of all tables that are stored meanwhile to ``names``, for ``remove``."""
    _notes.append(names)
    try:
        yield
    finally:
        _notes.pop()


def remove(spark: SparkSession, names: list[str]) -> None:
    """Delete tables that ``stored`` made in this session, and empty the list. Nothing may read them any more."""
    while names:
        name = names.pop()
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        remove_path(spark, f"{checkpoint_root(spark)}/tables/{name}")


def partitions(spark: SparkSession) -> int:
    """Shuffle partitions of the session: the cluster's measure of how finely to split work."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
