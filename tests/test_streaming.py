import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vitrine.plans import state
from vitrine.streaming import jobs


@pytest.fixture(scope="module")
def split_dir(small_dir):
    """The small tables with every streamed log cut into seq-ordered files."""
    out = tempfile.mkdtemp(prefix="vitrine-stream-in-", dir="/tmp")
    for name in os.listdir(small_dir):
        table = pq.read_table(os.path.join(small_dir, name))
        base = name[: -len(".parquet")]
        if "seq" in table.column_names:
            table = table.sort_by("seq")
            step = max(1, table.num_rows // 4 + 1)
            for i in range(0, table.num_rows, step):
                pq.write_table(table.slice(i, step), os.path.join(out, f"{base}-{i // step:03d}.parquet"))
        else:
            pq.write_table(table, os.path.join(out, name))
    return out


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _restarted(spark, job, split_dir):
    root = tempfile.mkdtemp(prefix="vitrine-stream-state-", dir="/tmp")
    job(spark, split_dir, state_dir=root, files_per_trigger=1, stop_after=2)
    return job(spark, split_dir, state_dir=root, files_per_trigger=1)


def test_stream_ingest_equals_batch_after_restart(spark, split_dir):
    got = _restarted(spark, jobs.stream_ingest_events, split_dir)
    assert _same(got, state.ingest_events(spark, split_dir))


def test_stream_carts_and_sessions_equal_batch(spark, split_dir):
    assert _same(_restarted(spark, jobs.stream_cart_state, split_dir), state.cart_state(spark, split_dir))
    assert _same(_restarted(spark, jobs.stream_session_state, split_dir), state.session_state(spark, split_dir))


def test_stream_reactions_equal_batch(spark, split_dir):
    batch = state.active_likes(spark, split_dir).select(
        F.lit("like").alias("kind"), "actor_key", "product_id", "event_id", "event_timestamp"
    ).unionByName(
        state.active_saves(spark, split_dir).select(
            F.lit("save").alias("kind"), "actor_key", "product_id", "event_id", "event_timestamp"
        )
    )
    assert _same(_restarted(spark, jobs.stream_reaction_state, split_dir), batch)


def test_streamed_feeds_do_not_depend_on_batches_or_restarts(spark, split_dir):
    columns = ["request_id", "position", "product_id", "rule"]
    whole = jobs.stream_feed(spark, split_dir).select(*columns)
    requests = pq.read_table(os.path.join(split_dir, "feed_requests.parquet"))
    parts = tempfile.mkdtemp(prefix="vitrine-stream-in-", dir="/tmp")
    for name in os.listdir(split_dir):
        if name != "feed_requests.parquet":
            os.symlink(os.path.join(split_dir, name), os.path.join(parts, name))
    half = requests.num_rows // 2
    pq.write_table(requests.slice(0, half), os.path.join(parts, "feed_requests-000.parquet"))
    pq.write_table(requests.slice(half), os.path.join(parts, "feed_requests-001.parquet"))
    root = tempfile.mkdtemp(prefix="vitrine-stream-state-", dir="/tmp")
    jobs.stream_feed(spark, parts, state_dir=root, files_per_trigger=1, stop_after=1)
    again = jobs.stream_feed(spark, parts, state_dir=root, files_per_trigger=1).select(*columns)
    assert _same(whole, again)
