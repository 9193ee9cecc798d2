import datetime as dt

from pyspark.sql import functions as F

from vitrine.functions.text import canonical_product_id, clean_age, dedup_join, normalize_category
from vitrine.operators import cleaning, split


def test_canonical_product_id(spark):
    rows = spark.createDataFrame(
        [("108775015",), ("108775015.0",), ("1.05",), ("abc",), ("12345678901",), (" 0110002010 ",), (None,)],
        "raw string",
    )
    out = [r[0] for r in rows.select(canonical_product_id(F.col("raw"))).collect()]
    assert out == ["0108775015", "0108775015", "0000000015", None, "12345678901", "0110002010", None]


def test_categories_and_ages(spark):
    df = spark.createDataFrame(
        [(" active ", "12"), ("", "101"), (None, "x"), ("None", "13"), ("Pre-Create", "100"), ("a", "33.0")],
        "status string, age string",
    )
    got = df.select(normalize_category(F.col("status")), clean_age(F.col("age"))).collect()
    assert [r[0] for r in got] == ["ACTIVE", "UNKNOWN", "UNKNOWN", "NONE", "PRE-CREATE", "A"]
    assert [r[1] for r in got] == [None, None, None, 13.0, 100.0, 33.0]


def test_combined_text_skips_case_repeats(spark):
    df = spark.createDataFrame([("Top", "top", None, "Black", "  ")], "a string, b string, c string, d string, e string")
    got = df.select(dedup_join([F.col(c) for c in "abcde"])).first()[0]
    assert got == "Top | Black"
    empty = spark.createDataFrame([(None, " ")], "a string, b string").select(
        dedup_join([F.col("a"), F.col("b")])
    )
    assert empty.first()[0] is None


def _raw_tables(spark):
    articles = spark.createDataFrame(
        [
            (1, "110002010", "Black top"),
            (2, "0110002010", "Edited name"),
            (3, "n/a", "Junk"),
            (4, "110002011.0", " Blue jeans "),
            (5, "110002012", "  "),
        ],
        "src_line bigint, article_id string, prod_name string",
    )
    for c in cleaning.ARTICLE_TEXT_COLUMNS[1:]:
        articles = articles.withColumn(c, F.lit(None).cast("string"))
    images = spark.createDataFrame(
        [("images/011/0110002010.jpg",), ("images/011/0110002011.png",)], "path string"
    ).withColumn("modification_time", F.current_timestamp()).withColumn("length", F.lit(10).cast("bigint"))
    customers = spark.createDataFrame(
        [(1, " u1", "ACTIVE", None, "33", "p"), (2, "u2", None, None, "130", None), (3, "u1", "x", None, "20", None)],
        "src_line bigint, customer_id string, club_member_status string, "
        "fashion_news_frequency string, age string, postal_code string",
    )
    # Made-up purchase rows covering every drop reason.
    transactions = spark.createDataFrame(
        [
            (1, "2020-09-22", "u1", "110002010", "0.05", "1"),
            (2, "2020-09-10", "u2", "0110002011", "0.02", "2"),
            (3, "2020-13-45", "u1", "110002010", "0.05", "1"),
            (4, "2020-09-20", "u1", "110002010", "0", "1"),
            (5, "2020-09-20", "ghost", "110002010", "0", "1"),
            (6, "2020-09-20", "ghost", "110002010", "0.01", "1"),
            (7, "2020-09-20", "u1", "999", "0.01", "1"),
            (8, "2020/09/20", "u1", "110002010", "0.01", "1"),
            (9, "2020-09-21", "u2", "110002010", "0,0339", "3"),
            (10, "2020-09-21", "u2", "110002010", "NA", "3"),
        ],
        "src_line bigint, t_dat string, customer_id string, article_id string, price string, "
        "sales_channel_id string",
    )
    return articles, images, customers, transactions


def test_products_users_interactions(spark):
    articles, images, customers, transactions = _raw_tables(spark)
    products = cleaning.clean_products(articles, images)
    rows = {r["product_id"]: r for r in products.collect()}
    assert set(rows) == {"0110002010", "0110002011"}
    assert rows["0110002010"]["product_name"] == "Black top"
    assert rows["0110002010"]["has_image"] and rows["0110002010"]["image_path"] == "images/011/0110002010.jpg"
    assert not rows["0110002011"]["has_image"] and rows["0110002011"]["image_path"] is None
    assert rows["0110002011"]["product_name"] == "Blue jeans"
    users = cleaning.clean_users(customers)
    urows = {r["user_id"]: r for r in users.collect()}
    assert set(urows) == {"u1", "u2"} and urows["u1"]["age"] == 33.0 and urows["u2"]["age"] is None
    inter = cleaning.clean_interactions(transactions, users, products)
    assert inter.count() == 2
    report = cleaning.interaction_drop_report(transactions, users, products).first()
    assert report["raw_rows"] == 10
    assert report["dropped_missing_core_fields"] == 2
    assert report["dropped_invalid_price"] == 4
    assert report["dropped_unknown_user"] == 1
    assert report["dropped_unknown_product"] == 1
    assert report["output_rows"] == 2 and report["total_rows_dropped"] == 8
    assert report["drop_rate"] == 0.8
    assert report["date_max"] == dt.datetime(2020, 9, 22)


def test_time_split_cutoff(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 9, 22),), (dt.datetime(2020, 9, 16),), (dt.datetime(2020, 9, 15),)],
        "t_dat timestamp_ntz",
    )
    labelled, cutoff = split.time_split(df, 7)
    assert cutoff == dt.datetime(2020, 9, 16)
    assert [r[0] for r in labelled.orderBy(F.col("t_dat").desc()).select("split").collect()] == [
        "validation",
        "validation",
        "train",
    ]
