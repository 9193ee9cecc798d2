"""Jobs that validate and clean the raw exports and split purchases by time."""

from __future__ import annotations

import json
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators import cleaning, split
from vitrine.plans.context import Inputs, keep
from vitrine.session import write_text
from vitrine.sources.releases import new_root
from vitrine.sources.tables import REQUIRED_COLUMNS, read_written, table_path, write_table


def validate_raw_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required columns, sizes and image count of the raw exports; fails on a missing column."""
    rows = []
    problems = {}
    for table, required in REQUIRED_COLUMNS.items():
        df = spark.read.parquet(table_path(source_dir, table))
        missing = sorted(c for c in required if c not in df.columns)
        if missing:
            problems[table] = missing
        rows.append((table, df.count(), len(df.columns), missing, None))
    if problems:
        raise ValueError(f"raw exports miss required columns: {problems}")
    images = spark.read.parquet(table_path(source_dir, "image_files")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("path").endswith(".jpg")).alias("jpg")
    ).first()
    rows.append(("images", images["n"], None, [], images["jpg"]))
    return spark.createDataFrame(
        rows,
        "table_name string, row_count bigint, column_count int, "
        "missing_columns array<string>, image_count bigint",
    )


def build_products(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean catalog: canonical ids, stripped text, first row per product, images, combined text."""
    products = Inputs(spark, source_dir).products
    if output_dir:
        write_table(products, os.path.join(output_dir, "products"))
        return spark.read.parquet(os.path.join(output_dir, "products"))
    return products


def build_users(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean customers: stripped ids, normalised membership fields, plausible ages."""
    users = Inputs(spark, source_dir).users
    if output_dir:
        write_table(users, os.path.join(output_dir, "users"))
        return spark.read.parquet(os.path.join(output_dir, "users"))
    return users


def build_interactions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed purchases of known customers and products, one row per kept raw row.

    Written partitioned by month so time-bounded reads (the split, recent
    windows) prune whole partitions.
    """
    inter = Inputs(spark, source_dir).interactions
    if output_dir:
        path = os.path.join(output_dir, "interactions")
        write_table(
            inter.withColumn("month", F.date_format("t_dat", "yyyy-MM")), path, ["month"]
        )
        schema = T.StructType([*inter.schema.fields, T.StructField("month", T.StringType())])
        return read_written(spark, path, cleaning.INTERACTION_COLUMNS, schema)
    return inter


def prepare_data(spark: SparkSession, source_dir: str, output_dir: str | None = None, validation_days: int = 7) -> DataFrame:
    """Check the raw exports, then write products, users, purchases and both sides of the time split.

    Returns each written table's rows, distinct users and products, and dates. ``summary.json`` keeps them with the purchases
    dropped for each reason and the first day of the validation part. A failing step raises, and no later one runs.
    Tables go to ``output_dir`` and replace those of an earlier run; without it, to the shared checkpoint folder.
    """
    output_dir = output_dir or new_root(spark, "prepared")
    validate_raw_inputs(spark, source_dir)
    inp = Inputs(spark, source_dir, validation_days)
    tables = {}

    def written(name: str, table: DataFrame, by_month: bool = False) -> DataFrame:
        path, schema = os.path.join(output_dir, name), table.schema
        if by_month:
            table = table.withColumn("month", F.date_format("t_dat", "yyyy-MM"))
        write_table(table, path, ["month"] if by_month else None)
        tables[name] = read_written(spark, path, schema.fieldNames(), table.schema)
        return tables[name]

    written("products", inp.products)
    written("users", inp.users)
    interactions = written("interactions", inp.interactions, by_month=True)
    cutoff = split.validation_cutoff(interactions, validation_days)
    written("interactions_train", split.train_part(interactions, cutoff))
    written("interactions_val", split.validation_part(interactions, cutoff))

    def described(name: str, table: DataFrame) -> DataFrame:
        def only(column: str, value: Column) -> Column:
            return value if column in table.columns else F.lit(None)

        return table.agg(
            F.count("*").alias("rows"),
            only("user_id", F.count_distinct("user_id")).cast("bigint").alias("distinct_users"),
            only("product_id", F.count_distinct("product_id")).cast("bigint").alias("distinct_products"),
            only("t_dat", F.min("t_dat")).cast("date").alias("first_date"),
            only("t_dat", F.max("t_dat")).cast("date").alias("last_date"),
        ).select(F.lit(name).alias("table_name"), "*")

    summary = keep(reduce(DataFrame.unionByName, (described(*item) for item in tables.items())))
    dropped = cleaning.interaction_drop_report(inp.raw("transactions"), inp.users, inp.products)
    report = {
        "validation_start": cutoff.isoformat(),
        "validation_days": validation_days,
        "tables": [row.asDict() for row in summary.collect()],
        "purchases": [row.asDict() for row in dropped.collect()],
    }
    write_text(spark, os.path.join(output_dir, "summary.json"), json.dumps(report, default=str))
    return summary


def interaction_drop_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept rows and rows dropped per first failing reason, with the kept date range."""
    inp = Inputs(spark, source_dir)
    return cleaning.interaction_drop_report(inp.raw("transactions"), inp.users, inp.products)


def dimension_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw versus cleaned counts, image coverage, missing descriptions and ages."""
    inp = Inputs(spark, source_dir)
    return cleaning.dimension_profile(inp.raw("articles"), inp.products, inp.raw("customers"), inp.users)


def article_id_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw article id spelling with its canonical id, catalog status and purchases."""
    inp = Inputs(spark, source_dir)
    return cleaning.article_id_audit(inp.raw("articles"), inp.raw("transactions"), inp.products)


def time_split(spark: SparkSession, source_dir: str, validation_days: int = 7,
               output_dir: str | None = None) -> DataFrame:
    """Interactions labelled train or validation (last ``validation_days`` days)."""
    inp = Inputs(spark, source_dir, validation_days)
    labelled, cutoff = split.time_split(inp.interactions, validation_days)
    if output_dir:
        write_split(labelled, cutoff, validation_days, output_dir)
    return labelled


def write_split(labelled: DataFrame, cutoff, validation_days: int, output_dir: str) -> None:
    """Write train and validation tables separately, with the cutoff beside them."""
    for side in ("train", "validation"):
        write_table(
            labelled.filter(F.col("split") == side).drop("split"),
            os.path.join(output_dir, side),
        )
    write_text(
        labelled.sparkSession,
        os.path.join(output_dir, "split.json"),
        json.dumps({"validation_start": cutoff.isoformat(), "validation_days": validation_days}),
    )


def split_summary(spark: SparkSession, source_dir: str, validation_days: int = 7) -> DataFrame:
    """Rows, distinct users and products and date range per side, with the cutoff."""
    inp = Inputs(spark, source_dir, validation_days)
    return split.split_summary(inp.split, inp.cutoff)


def approx_split_summary(spark: SparkSession, source_dir: str, validation_days: int = 7) -> DataFrame:
    """As :func:`split_summary`, with sketch-estimated distinct counts for very large logs."""
    inp = Inputs(spark, source_dir, validation_days)
    return split.split_summary(inp.split, inp.cutoff, approximate=True)
