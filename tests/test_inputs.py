"""Faulty and empty inputs at the edges of the library."""

import pytest
from pyspark.sql import functions as F

from vitrine.functions.text import clean_age
from vitrine.sources.tables import read_table, read_written, write_table


def test_age_with_letters_is_null(spark):
    rows = spark.createDataFrame([("33f",), ("33.0",), ("130",), (None,)], "age string")
    assert [r[0] for r in rows.select(clean_age("age")).collect()] == [None, 33.0, None, None]


def test_missing_column_fails(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "src_line long, prod_name string").write.parquet(f"{tmp_path}/articles.parquet")
    with pytest.raises(ValueError, match="article_id"):
        read_table(spark, str(tmp_path), "articles")


def test_empty_partitioned_table_keeps_its_columns(spark, tmp_path):
    empty = spark.range(0).withColumn("month", F.lit("2020-01"))
    write_table(empty, f"{tmp_path}/t", partition_by=["month"])
    found = read_written(spark, f"{tmp_path}/t", schema=empty.schema)
    assert found.count() == 0 and set(found.columns) == {"id", "month"}
