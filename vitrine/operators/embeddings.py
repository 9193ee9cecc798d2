"""Encoder inputs, batched encoding, multimodal fusion and coverage.

Encoders are callables that map a list of inputs to an ``(n, d)`` float
array. They run inside ``mapInPandas`` so each task builds its encoder once
and feeds it Arrow batches of ``batch_size`` rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import png
from vitrine.functions.text import clean_text, dedup_join, strip
from vitrine.functions.vectors import is_zero, l2_normalize, weighted_sum

DEFAULT_MODEL = "dual-encoder-b32"
PLACEHOLDER_TEXT = "fashion item"
# Fields tried, in this order, when a product has no combined text.
FALLBACK_COLUMNS = [
    "product_name",
    "product_type_name",
    "product_group_name",
    "graphical_appearance_name",
    "colour_group_name",
    "department_name",
    "section_name",
    "detail_desc",
]


def embedding_text(products: DataFrame) -> DataFrame:
    """Text each product is encoded from, with fallback and placeholder flags."""
    combined = clean_text(F.col("combined_text"))
    fallback = dedup_join([F.col(c) for c in FALLBACK_COLUMNS if c in products.columns])
    return products.select(
        "product_id",
        F.coalesce(combined, fallback, F.lit(PLACEHOLDER_TEXT)).alias("text"),
        combined.isNull().alias("used_fallback"),
        (combined.isNull() & fallback.isNull()).alias("used_placeholder"),
    )


EncoderFactory = Callable[[], Callable[[list], np.ndarray]]


def encode(
    df: DataFrame,
    input_col: str,
    encoder_factory: EncoderFactory,
    dim: int,
    batch_size: int = 128,
    keep: tuple[str, ...] = ("product_id",),
) -> DataFrame:
    """Batch inference: ``embedding array<float>`` (unit length) per row.

    ``encoder_factory`` is called once per task; its encoder receives lists of
    at most ``batch_size`` inputs. A row whose input the encoder cannot read
    (it returns NaN, or raises for that row alone) gets a zero vector and
    ``status`` 'unreadable'; a null input gets 'missing'.
    """
    schema = T.StructType(
        [df.schema[c] for c in keep]
        + [
            T.StructField("embedding", T.ArrayType(T.FloatType())),
            T.StructField("status", T.StringType()),
        ]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_factory()
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start : start + batch_size]
                yield _encode_chunk(chunk, input_col, encoder, dim, keep)

    return df.mapInPandas(run, schema)


def _encode_chunk(chunk, input_col, encoder, dim, keep) -> pd.DataFrame:
    values = chunk[input_col].tolist()
    present = [i for i, v in enumerate(values) if v is not None]
    vectors = np.zeros((len(values), dim), dtype=np.float64)
    status = ["missing"] * len(values)
    if present:
        try:
            out = np.asarray(encoder([values[i] for i in present]), dtype=np.float64)
            rows = list(zip(present, out))
        except Exception:
            rows = []
            for i in present:
                try:
                    rows.append((i, np.asarray(encoder([values[i]]), dtype=np.float64)[0]))
                except Exception:
                    rows.append((i, np.full(dim, np.nan)))
        for i, vec in rows:
            if vec.shape != (dim,) or not np.all(np.isfinite(vec)):
                status[i] = "unreadable"
                continue
            norm = np.linalg.norm(vec)
            vectors[i] = vec / norm if norm > 0 else vec
            status[i] = "encoded"
    out = chunk[list(keep)].reset_index(drop=True).copy()
    out["embedding"] = [v.astype(np.float32) for v in vectors]
    out["status"] = status
    return out


def hashing_text_encoder_factory(dim: int = 32, seed: int = 0) -> EncoderFactory:
    """Feature-hashing text encoder: signed token buckets (the hashing trick).

    A model-free encoder, useful where no trained network is deployed; tokens
    are lower-cased word runs and each token adds +1 or -1 to one bucket.
    """
    import re

    token = re.compile(r"\w\w+")

    def factory():
        def encoder(texts: list) -> np.ndarray:
            out = np.zeros((len(texts), dim))
            for i, text in enumerate(texts):
                for tok in token.findall(str(text).lower()):
                    h = xxhash.xxh64_intdigest(tok, seed=seed)
                    out[i, h % dim] += 1.0 if (h >> 32) & 1 else -1.0
            return out

        return encoder

    return factory


IMAGE_GRID = 4


def colour_grid(pixels: np.ndarray, cells: int = IMAGE_GRID) -> np.ndarray:
    """Mean red, green and blue of each cell of a ``cells`` x ``cells`` grid over a picture, along the rows."""
    height, width = pixels.shape[:2]
    cell = (np.arange(height) * cells // height * cells)[:, None] + np.arange(width) * cells // width
    held = np.maximum(np.bincount(cell.ravel(), minlength=cells * cells), 1)
    means = [np.bincount(cell.ravel(), pixels[:, :, c].ravel(), cells * cells) / held for c in range(3)]
    return np.stack(means, axis=1).ravel()


def colour_grid_encoder_factory() -> EncoderFactory:
    """A model-free image encoder: the colours of a coarse grid. A damaged picture raises."""
    return lambda: lambda files: np.stack([colour_grid(png.decode(data)) for data in files])


def embed_images(products: DataFrame, images: DataFrame, encoder_factory: EncoderFactory, dim: int,
                 batch_size: int = 32) -> DataFrame:
    """``product_id, status, embedding`` of every product's image file.

    ``images`` has ``path`` and ``content``; a product's file is the one at exactly its ``image_path``. ``status`` is 'no_image'
    without a path, 'missing' without a file, 'unreadable' if the encoder can't read the file, else 'encoded'. All but
    the last have a zero vector.
    """
    files = images.dropDuplicates(["path"]).select(F.col("path").alias("image_path"), "content", F.lit(True).alias("found"))
    asked = products.select("product_id", "image_path").join(files, "image_path", "left")
    encoded = encode(asked, "content", encoder_factory, dim, batch_size, keep=("product_id", "image_path", "found"))
    status = (
        F.when(F.col("image_path").isNull(), "no_image")
        .when(F.col("found").isNull(), "missing")
        .when(F.col("status") == "encoded", "encoded")
        .otherwise("unreadable")
    )
    return encoded.select("product_id", status.alias("status"), "embedding")


def fuse_embeddings(
    article_vectors: DataFrame,
    products: DataFrame,
    alpha: float = 0.6,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """``unit(alpha * text + (1 - alpha) * image)``, or ``unit(text)`` without a usable image."""
    if not 0.0 <= alpha <= 1.0:
        raise ValueError("alpha must lie in [0, 1]")
    vectors = article_vectors.filter(F.col("model_name") == model_name).join(
        products.select("product_id"), "product_id", "left_semi"
    )
    by_kind = vectors.dropDuplicates(["product_id", "modality"])
    text = by_kind.filter(F.col("modality") == "text").select(
        "product_id", F.col("embedding").alias("_text")
    )
    image = by_kind.filter(F.col("modality") == "image").select(
        "product_id", F.col("embedding").alias("_image")
    )
    joined = text.join(image, "product_id", "left")
    usable = (
        F.col("_image").isNotNull()
        & ~is_zero(F.col("_image"))
        & (F.size(F.col("_image")) == F.size(F.col("_text")))
    )
    blended = weighted_sum(F.col("_text"), F.lit(alpha), F.col("_image"), F.lit(1.0 - alpha))
    return joined.select(
        "product_id",
        F.when(usable, l2_normalize(blended)).otherwise(l2_normalize(F.col("_text"))).alias(
            "embedding"
        ),
        usable.alias("has_image"),
    )


def embedding_coverage(
    products: DataFrame,
    texts: DataFrame,
    article_vectors: DataFrame,
    fused: DataFrame,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """One row counting fallbacks, encoded products and image outcomes."""
    vectors = article_vectors.filter(F.col("model_name") == model_name)
    per_product = vectors.groupBy("product_id").agg(
        F.bool_or(F.col("modality") == "text").alias("has_text"),
        F.bool_or((F.col("modality") == "image") & ~is_zero(F.col("embedding"))).alias("img_ok"),
        F.bool_or((F.col("modality") == "image") & is_zero(F.col("embedding"))).alias("img_zero"),
    )
    cat = products.select("product_id", "has_image").join(texts, "product_id", "left")
    joined = cat.join(per_product, "product_id", "left")
    base = joined.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("used_fallback")).alias("fallback_text"),
        F.count_if(F.col("used_placeholder")).alias("placeholder_text"),
        F.count_if(F.col("has_text")).alias("text_encoded"),
        F.count_if(F.col("has_image")).alias("image_requested"),
        F.count_if(F.col("img_ok")).alias("image_encoded"),
        F.count_if(F.col("img_zero") & ~F.coalesce(F.col("img_ok"), F.lit(False))).alias(
            "image_unreadable"
        ),
    )
    fused_counts = fused.agg(
        F.count_if(F.col("has_image")).alias("fused_with_image"),
        F.count_if(~F.col("has_image")).alias("fused_text_only"),
    )
    outside = (
        vectors.select("product_id")
        .join(products.select("product_id"), "product_id", "left_anti")
        .agg(F.count_distinct("product_id").alias("vectors_outside_catalog"))
    )
    return (
        base.crossJoin(fused_counts)
        .crossJoin(outside)
        .select(
            "products",
            "fallback_text",
            "placeholder_text",
            "text_encoded",
            "image_requested",
            "image_encoded",
            "image_unreadable",
            (F.col("products") - F.col("image_encoded") - F.col("image_unreadable")).alias(
                "image_missing"
            ),
            "fused_with_image",
            "fused_text_only",
            "vectors_outside_catalog",
        )
    )


def strip_col(name: str) -> F.Column:
    return strip(F.col(name))
