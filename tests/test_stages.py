"""Outputs that long jobs write between their stages."""

import time

from pyspark.sql import functions as F

from vitrine.session import checkpoint_root, cut, cut_through, held_meanwhile, list_names


def test_stage_outputs_are_computed_once_and_only_the_last_stays(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    table = cut(spark.range(10).mapInArrow(counted, "id long"))
    assert computed.value == 10 and table.count() == 10
    folder = f"{checkpoint_root(spark)}/stages"
    before = set(list_names(spark, folder))
    last = cut_through(table, *[lambda df: df.withColumn("id", F.col("id") + 1)] * 3)
    assert len(set(list_names(spark, folder)) - before) == 1
    assert sorted(r.id for r in last.collect()) == list(range(3, 13))


def test_a_written_stage_leaves_no_shuffle_files(spark):
    def shuffle_files():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {blocks.apply(n).getName() for n in range(blocks.size()) if blocks.apply(n).getName().startswith("shuffle_")}

    before = shuffle_files()
    table = cut(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count())
    # Spark deletes the files in the background.
    for _ in range(100):
        if not shuffle_files() - before:
            break
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert sorted(r.key for r in table.collect()) == list(range(7))


def test_a_table_held_for_some_steps_is_deleted_after_them(spark):
    folder = f"{checkpoint_root(spark)}/stages"
    before = set(list_names(spark, folder))
    with held_meanwhile(spark.range(5).distinct()) as table:
        assert len(set(list_names(spark, folder)) - before) == 1
        total = cut(table.agg(F.sum("id").alias("total")))
    assert len(set(list_names(spark, folder)) - before) == 1 and total.first().total == 10
