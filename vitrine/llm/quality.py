"""Quality classifier trained on two views of a document: its text, and what is known of its page.

Labels are few, so the views teach each other. In each round a classifier is fitted for either view, and
the unlabelled documents of which it is sure become labelled examples for the other one. Labelled
documents held back from training then calibrate the two together, and all documents are scored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import read, stored

VIEWS = ("text", "page")


def _shares(text: str | None) -> np.ndarray:
    """How often each ASCII character occurs in a text, all others as one, and how many of its lines are new."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    kinds = np.append(counts[:128], counts[128:].sum())
    lines = (text or "").splitlines() or [""]
    return np.append(np.sqrt(kinds / max(len(data), 1)), len(set(lines)) / len(lines)).astype(np.float32)


def _with_views(docs: DataFrame) -> DataFrame:
    """Add ``text_values`` (floats) and the vector ``page_view``. Nulls count as empty or zero."""

    @F.pandas_udf("array<float>")
    def shares(texts: pd.Series) -> pd.Series:
        return texts.map(_shares)

    page = docs.withColumns(
        {
            "_source": F.coalesce(F.col("source"), F.lit("")),
            "_lang": F.coalesce(F.col("lang"), F.lit("")),
            "_size": F.log1p(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0)).cast("double")) / 10,
        }
    )
    hasher = FeatureHasher(inputCols=["_source", "_lang", "_size"], outputCol="page_view", numFeatures=1024)
    return (
        hasher.transform(page)
        .drop("_source", "_lang", "_size")
        .withColumn("text_values", shares("text"))
    )


def _with_text_view(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_view", array_to_vector("text_values"))


def _margin(model, scored: DataFrame, view: str) -> DataFrame:
    """Add ``<view>_margin``: the model's log odds of good quality."""
    raw = model.setFeaturesCol(f"{view}_view").setRawPredictionCol("_raw").setProbabilityCol("").setPredictionCol("")
    return raw.transform(scored).withColumn(f"{view}_margin", vector_to_array("_raw")[1]).drop("_raw")


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    most_labelled: int = 10_000,
    rounds: int = 3,
    sure: float = 0.98,
) -> DataFrame:
    """Add ``quality`` (probability of good quality) and ``kept`` (at least one half) to all rows of ``docs``.

    ``docs`` has ``doc_id, text, source, lang, n_chars``; ``labels`` has ``doc_id`` and ``quality`` 0 or 1. At most
    ``most_labelled`` labels are used, drawn by a hash of the id, and one in five of them calibrates. All other
    documents are scored in every round, and each one with a probability of ``sure`` teaches the other view. Where
    the labels do not show both kinds, nothing can be learnt: ``quality`` is then null and every document is kept.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    turn = F.xxhash64("doc_id")
    drawn = known.orderBy(turn, "doc_id").limit(most_labelled)
    chosen = docs.select("doc_id", "text", "source", "lang", "n_chars").join(F.broadcast(drawn), "doc_id", "left")
    sample = _with_text_view(
        stored(
            _with_views(chosen).select(
                "text_values",
                "page_view",
                "label",
                (F.col("label").isNotNull() & (F.pmod(turn, F.lit(5)) == 0)).alias("calibrates"),
                *(F.col("label").alias(f"{view}_label") for view in VIEWS),
            )
        )
    )
    kinds = sample.where("label is not null").groupBy("calibrates").agg(F.countDistinct("label")).collect()
    if [row[1] for row in kinds] != [2, 2]:
        return docs.withColumns({"quality": F.lit(None).cast("double"), "kept": F.lit(True)})

    limit = float(np.log(sure / (1 - sure)))
    for turn_number in range(rounds + 1):
        models = {
            view: LogisticRegression(
                featuresCol=f"{view}_view", labelCol=f"{view}_label", maxIter=30, regParam=0.01
            ).fit(sample.where(f"not calibrates and {view}_label is not null"))
            for view in VIEWS
        }
        for view in VIEWS:
            sample = _margin(models[view], sample, view)
        if turn_number < rounds:
            taught = {
                f"{view}_label": F.coalesce(
                    f"{view}_label",
                    F.when(F.col(f"{other}_margin") >= limit, 1.0).when(F.col(f"{other}_margin") <= -limit, 0.0),
                )
                for view, other in (VIEWS, VIEWS[::-1])
            }
            sample = _with_text_view(stored(sample.withColumns(taught).drop("text_view", "text_margin", "page_margin")))

    both = array_to_vector(F.array("text_margin", "page_margin"))
    combined = LogisticRegression(featuresCol="both_view", labelCol="label", regParam=1e-4).fit(
        sample.where("calibrates").withColumn("both_view", both)
    )
    scored = _with_text_view(_with_views(docs))
    for view in VIEWS:
        scored = _margin(models[view], scored, view)
    scored = _margin(combined, scored.withColumn("both_view", both), "both")
    quality = 1 / (1 + F.exp(-F.col("both_margin")))
    return scored.select(*docs.columns, quality.alias("quality")).withColumn("kept", F.col("quality") >= 0.5)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier rejects. All columns stay as they were, whatever their names."""
    read_by = ("doc_id", "text", "source", "lang", "n_chars")
    own = docs.toDF(*(name if name in read_by else f"_own_{name}" for name in docs.columns))
    return score_quality(own, labels).where("kept").select(*own.columns).toDF(*docs.columns)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every row of the ``documents`` table."""
    found = score_quality(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))
    return found.select("doc_id", "quality", "kept")
