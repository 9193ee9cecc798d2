"""Data preparation, event store and behaviour measures, on small tables and rows made up for the tests."""

import json
import math
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from vitrine.operators import collaborative
from vitrine.plans import catalog, state
from vitrine.session import read_text
from vitrine.sources.tables import CSV_FORMAT, read_raw_csv


def at(minute):
    return datetime(2020, 9, 1) + timedelta(minutes=minute)


def test_prepared_tables_add_up_and_are_replaced(spark, small_dir, tmp_path):
    found = {r.table_name: r for r in catalog.prepare_data(spark, small_dir, str(tmp_path)).collect()}
    train, val, whole = (found[f"interactions{part}"] for part in ("_train", "_val", ""))
    assert train["rows"] + val["rows"] == whole["rows"] > 0 and train.last_date < val.first_date
    assert found["products"].distinct_users is None and found["users"].first_date is None
    users = spark.read.parquet(f"{tmp_path}/users").select("user_id")
    assert spark.read.parquet(f"{tmp_path}/interactions").join(users, "user_id", "left_anti").count() == 0
    summary = json.loads(read_text(spark, f"{tmp_path}/summary.json"))
    assert summary["validation_start"][:10] == str(val.first_date) and summary["purchases"]
    again = {r.table_name: r for r in catalog.prepare_data(spark, small_dir, str(tmp_path)).collect()}
    assert again == found


def test_csv_files_keep_every_value(spark, tmp_path):
    values = ["a,b", 'say "hi"', '"', " lead", "trail \t", "two\nlines", "cr\r\nlf", "back\\slash", "\\", 'end\\"', "NA", "None", "0012", "Ünï", None, ""]
    rows = [(n, *[values[(n + k) % len(values)] for k in range(5)], "extra") for n in range(len(values))]
    names = ["src_line", "customer_id", "club_member_status", "fashion_news_frequency", "age", "postal_code", "other"]
    frame = spark.createDataFrame(rows, "src_line long, " + ", ".join(f"{n} string" for n in names[1:]))
    frame.select("other", *reversed(names[:-1])).write.options(**CSV_FORMAT).csv(f"{tmp_path}/customers")
    found = read_raw_csv(spark, f"{tmp_path}/customers", "customers", keep=("src_line",)).collect()
    assert {int(r.src_line): tuple(r)[1:] for r in found} == {r[0]: tuple(v or None for v in r[1:6]) for r in rows}
    frame.drop("age").write.options(**CSV_FORMAT).csv(f"{tmp_path}/short")
    with pytest.raises(ValueError, match="age"):
        read_raw_csv(spark, f"{tmp_path}/short", "customers")


def test_deliveries_may_repeat(spark, small_dir, tmp_path):
    first = state.ingest_app_logs(spark, small_dir, str(tmp_path)).collect()
    again = state.ingest_app_logs(spark, small_dir, str(tmp_path)).collect()
    assert len(first) == len({(r.log, r.event_id) for r in first}) and Counter(first) == Counter(again)
    counts = spark.read.parquet(f"{tmp_path}/deliveries").groupBy("log").agg(
        F.max("stored").alias("stored"), F.min("stored").alias("second"), F.min(F.col("stored") + F.col("repeated") + F.col("invalid")).alias("rows")
    )
    for row in counts.collect():
        assert row.second == 0 and row.stored == sum(r.log == row.log for r in first)
        assert row["rows"] == spark.read.parquet(f"{small_dir}/{row.log}.parquet").count()


def test_indices_are_dense_without_exchange_reuse(spark):
    ids = spark.range(5000).select(F.format_string("u%05d", (F.col("id") * 7919) % 3001).alias("user_id"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = collaborative.dense_index(ids, "user_id", "n").orderBy("user_id").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [r.n for r in found] == list(range(3001))
