"""Fixed schemas and typed scans of the raw exports and app logs.

Every input is read with an explicit schema (never inferred) and projected
by name, so Parquet scans prune columns and a renamed or missing column is
caught instead of silently shifting positions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARTICLE_TEXT_COLUMNS = [
    "prod_name",
    "product_type_name",
    "product_group_name",
    "graphical_appearance_name",
    "colour_group_name",
    "perceived_colour_value_name",
    "perceived_colour_master_name",
    "department_name",
    "index_name",
    "index_group_name",
    "section_name",
    "garment_group_name",
    "detail_desc",
]
REQUIRED_COLUMNS = {
    "articles": ["article_id", *ARTICLE_TEXT_COLUMNS],
    "customers": [
        "customer_id",
        "club_member_status",
        "fashion_news_frequency",
        "age",
        "postal_code",
    ],
    "transactions": ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"],
}

_S, _L, _I, _B, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_EVENT_BASE = [("seq", _L), ("event_id", _S), ("session_id", _S), ("user_id", _S)]

SCHEMAS: dict[str, T.StructType] = {
    "articles": _schema(("src_line", _L), *[(c, _S) for c in REQUIRED_COLUMNS["articles"]]),
    "customers": _schema(("src_line", _L), *[(c, _S) for c in REQUIRED_COLUMNS["customers"]]),
    "transactions": _schema(
        ("src_line", _L), *[(c, _S) for c in REQUIRED_COLUMNS["transactions"]]
    ),
    "session_events": _schema(
        *_EVENT_BASE,
        ("event_timestamp", _TS),
        ("event_type", _S),
        ("source_surface", _S),
        ("product_id", _S),
        ("rank_position", _I),
        ("source_candidate_type", _S),
        ("source", _S),
        ("metadata_json", _S),
        ("request_id", _S),
    ),
    "search_events": _schema(
        *_EVENT_BASE,
        ("event_timestamp", _TS),
        ("query_text", _S),
        ("num_results", _I),
        ("strategy_used", _S),
        ("request_id", _S),
        ("source", _S),
    ),
    "like_events": _schema(
        *_EVENT_BASE,
        ("product_id", _S),
        ("event_timestamp", _TS),
        ("is_active", _B),
        ("source", _S),
        ("metadata_json", _S),
    ),
    "cart_events": _schema(
        *_EVENT_BASE,
        ("event_timestamp", _TS),
        ("op", _S),
        ("product_id", _S),
        ("quantity", _I),
        ("product_name", _S),
        ("metadata_json", _S),
    ),
    "session_upserts": _schema(
        ("seq", _L),
        ("received_at", _TS),
        ("session_id", _S),
        ("user_id", _S),
        ("session_start", _TS),
        ("session_end", _TS),
        ("entry_surface", _S),
        ("source", _S),
    ),
    "feed_requests": _schema(
        ("request_id", _S),
        ("request_kind", _S),
        ("created_at", _TS),
        ("user_id", _S),
        ("session_id", _S),
        ("query", _S),
        ("anchor_product_id", _S),
        ("ranking_strategy", _S),
        ("collaborative_k", _I),
        ("content_k", _I),
        ("search_k", _I),
        ("session_k", _I),
        ("blended_k", _I),
        ("reranked_k", _I),
        ("max_recent_events", _I),
        ("exclude_seen_items", _B),
        ("exclude_recent_products", _B),
        ("include_evidence", _B),
        (
            "source_weights",
            _schema(
                ("collaborative", T.DoubleType()),
                ("content", T.DoubleType()),
                ("search", T.DoubleType()),
                ("session", T.DoubleType()),
            ),
        ),
        (
            "reranking_overrides",
            _schema(
                ("blended_score", T.DoubleType()),
                ("search_signal", T.DoubleType()),
                ("session_signal", T.DoubleType()),
                ("apply_top_n", _I),
                ("type_penalty", T.DoubleType()),
                ("group_penalty", T.DoubleType()),
                ("max_penalty", T.DoubleType()),
            ),
        ),
    ),
    "article_vectors": _schema(
        ("product_id", _S),
        ("modality", _S),
        ("model_name", _S),
        ("embedding", T.ArrayType(T.FloatType())),
    ),
    "image_files": _schema(("path", _S), ("modification_time", _TS), ("length", _L)),
    "image_contents": _schema(("path", _S), ("content", T.BinaryType())),
}
SCHEMAS["save_events"] = SCHEMAS["like_events"]


def table_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Typed, column-projected scan of one input table in ``source_dir``."""
    schema = SCHEMAS[table]
    single = table_path(source_dir, table)
    from vitrine.session import path_exists

    if path_exists(spark, single):
        missing = sorted(set(schema.fieldNames()) - set(spark.read.parquet(single).columns))
        if missing:
            raise ValueError(f"{table}: missing required columns {missing}")
        df = spark.read.schema(schema).parquet(single)
    else:
        # A table written as several part files ``<table>-<n>.parquet``.
        df = spark.read.schema(schema).option("pathGlobFilter", f"{table}-*.parquet").parquet(source_dir)
    return df.select(*schema.fieldNames())


#: CSV as the exports come: a header, quotes doubled inside quotes, backslashes as they are, empty for null.
CSV_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_raw_csv(
    spark: SparkSession, path: str, table: str, null_values: tuple[str, ...] = (), keep: tuple[str, ...] = ()
) -> DataFrame:
    """Raw CSV export read as text with a fixed header-checked schema.

    Every column stays a string (typing happens in the cleaning step, with
    ``try_cast``), and ``null_values`` lists tokens to read as null. Columns are found
    by their name in the header; those in ``keep`` are read as well. Fields keep their white space and line breaks.
    """
    from pyspark.sql import functions as F

    cols = REQUIRED_COLUMNS[table]
    df = spark.read.options(**CSV_FORMAT).csv(path)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing required columns {sorted(missing)}")
    out = df.select(*keep, *cols)
    for c in cols:
        if null_values:
            out = out.withColumn(c, F.when(~F.col(c).isin(list(null_values)), F.col(c)))
    return out


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite"
) -> None:
    """Write a Parquet table; an empty frame still leaves its schema behind."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(
    spark: SparkSession, path: str, columns: list[str] | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """Read a written table. An empty partitioned table has no files, so its ``schema`` must be given."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return df.select(*columns) if columns else df
