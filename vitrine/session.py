"""Spark session helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A local-mode session without one gets a fresh folder of its own; on a
    cluster the setting is required, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="vitrine-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete ``path`` with all it holds. Only for files and folders that the caller made itself."""
    fs, p = _hadoop_path(spark, path)
    fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Content of one small text file."""
    return spark.read.text(path, wholetext=True).first()[0]


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Give a file another name in one step."""
    fs, p = _hadoop_path(spark, old)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new)):
        raise OSError(f"cannot rename {old} to {new}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (build metadata) on the path's file system."""
    fs, p = _hadoop_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


#: Makes Spark delete a query's shuffle files as soon as the query ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query that runs meanwhile when it ends. Its frame must not run again."""
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def _stored(df: DataFrame) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/stages/{uuid.uuid4().hex}"
    with freed_shuffles(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and truncate its lineage.

    Used at stage boundaries of long jobs: later stages plan against a small
    leaf instead of re-deriving (and re-optimising) the whole upstream plan,
    and a lost executor never forces recomputation from the raw inputs. The rows
    are computed once and lie in compressed columns. Shuffle files behind them are deleted
    at once, so a long job holds those of one stage at a time.
    """
    return _stored(df)[0]


@contextmanager
def held_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """Materialise ``df`` like :func:`cut`, but only for the steps within. What is lazy must not outlive them."""
    held, path = _stored(df)
    try:
        yield held
    finally:
        remove_path(df.sparkSession, path)


def cut_through(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``steps`` one after another, each to the materialised output of the one before.

    Only the last output stays; the others are deleted as soon as the next one is written.
    """
    before = None
    for step in steps:
        df, path = _stored(step(df))
        if before:
            remove_path(df.sparkSession, before)
        before = path
    return df


def local_session(cores: int = 8, checkpoint_dir: str | None = None, app: str = "vitrine") -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.constraintPropagation.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
