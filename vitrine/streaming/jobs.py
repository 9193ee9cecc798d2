"""Structured Streaming jobs that keep the event store and state tables current.

Each job reads its logs as file streams and handles every micro-batch in
``foreachBatch`` with the same operators as the batch jobs. Appended rows go
to a log partitioned by batch id, and keyed tables to compacted runs
(:mod:`vitrine.streaming.keyed_state`): a batch that is replayed after a
failure overwrites its own output, so results are exactly-once without a
transactional sink. No watermark is used: replays are recognised however late
they are, so the ids seen so far are a keyed table too.

Streams are read in arrival (``seq``) order: files hold ordered ``seq``
ranges and are taken one or more per trigger, so every batch holds larger
``seq`` values than the batches before it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators import events as ev
from vitrine.operators.cleaning import clean_products
from vitrine.session import checkpoint_root, list_names, path_exists
from vitrine.sources.tables import SCHEMAS, read_table
from vitrine.streaming.keyed_state import KeyedState


class BatchLog:
    """Appended rows, written per micro-batch under ``root/batch=<id>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.root, f"batch={batch_id}"))

    def rows(self) -> DataFrame | None:
        """All rows so far, or None before the first batch."""
        if not any(n.startswith("batch=") for n in list_names(self.spark, self.root)):
            return None
        return self.spark.read.option("basePath", self.root).parquet(self.root).drop("batch")


def stream_of(spark: SparkSession, source_dir: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    single = path_exists(spark, os.path.join(source_dir, f"{table}.parquet"))
    pattern = f"{table}.parquet" if single else f"{table}-*.parquet"
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _state_dir(spark: SparkSession, name: str, state_dir: str | None) -> str:
    return state_dir or os.path.join(checkpoint_root(spark), "streams", f"{name}-{uuid.uuid4().hex}")


def _run(stream: DataFrame, handler, root: str, stop_after: int | None = None) -> None:
    """Process everything available (or ``stop_after`` triggers), checkpointed in ``root``."""
    writer = stream.writeStream.option("checkpointLocation", os.path.join(root, "checkpoint"))
    writer = writer.foreachBatch(handler)
    if stop_after is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while True:
            progress = query.recentProgress
            if len([p for p in progress if p.get("numInputRows", 0) > 0]) >= stop_after:
                break
            if not query.isActive:
                break
            query.awaitTermination(0.5)
    finally:
        query.stop()


def _unseen(rows: DataFrame, seen: KeyedState, batch_id: int) -> DataFrame:
    """First arrival per id within the batch, minus ids stored by earlier batches."""
    w = Window.partitionBy(*seen.keys).orderBy("seq")
    first = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
    prior = seen.before(batch_id, first)
    if prior is not None:
        first = first.join(prior, seen.keys, "left_anti")
    seen.write(first.select(*seen.keys), batch_id)
    return first


def stream_ingest_events(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                         files_per_trigger: int | None = None, stop_after: int | None = None) -> DataFrame:
    """Validate, drop replayed event ids and append to the event store, exactly once."""
    root = _state_dir(spark, "ingest", state_dir)
    store = BatchLog(spark, os.path.join(root, "store"))
    quarantine = BatchLog(spark, os.path.join(root, "quarantine"))
    seen = KeyedState(spark, os.path.join(root, "seen"), ["event_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = ev.validate(batch, "session_events").persist()
        quarantine.write(checked.filter(~F.col("valid")), batch_id)
        rows = _unseen(checked.filter("valid"), seen, batch_id)
        store.write(rows.select(*SCHEMAS["session_events"].fieldNames()), batch_id)
        checked.unpersist()

    _run(stream_of(spark, source_dir, "session_events", files_per_trigger), handle, root, stop_after)
    out = store.rows()
    return out if out is not None else spark.createDataFrame([], SCHEMAS["session_events"])


REACTION_KEYS = ["kind", "actor_key", "product_id"]


def stream_reaction_state(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                          files_per_trigger: int | None = None, stop_after: int | None = None) -> DataFrame:
    """Latest like and save toggle per (kind, actor, product); a late toggle never wins."""
    root = _state_dir(spark, "reactions", state_dir)
    state = KeyedState(spark, os.path.join(root, "state"), REACTION_KEYS)
    seen = KeyedState(spark, os.path.join(root, "seen"), ["kind", "event_id"])
    likes = stream_of(spark, source_dir, "like_events", files_per_trigger).withColumn("kind", F.lit("like"))
    saves = stream_of(spark, source_dir, "save_events", files_per_trigger).withColumn("kind", F.lit("save"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = []
        for kind, log in (("like", "like_events"), ("save", "save_events")):
            part = batch.filter(F.col("kind") == kind).drop("kind")
            parts.append(ev.valid_rows(part, log).withColumn("kind", F.lit(kind)))
        rows = parts[0].unionByName(parts[1]).withColumn("actor_key", ev.actor_key())
        rows = _unseen(rows.filter(F.col("actor_key").isNotNull()), seen, batch_id)
        cols = [*REACTION_KEYS, "event_id", "event_timestamp", "seq", "is_active"]
        touched = rows.select(*cols)
        prior = state.before(batch_id, touched)
        if prior is not None:
            touched = touched.unionByName(prior.select(*cols))
        newest = touched.groupBy(*REACTION_KEYS).agg(
            F.max_by(F.struct("event_id", "event_timestamp", "seq", "is_active"),
                     F.struct("event_timestamp", "seq")).alias("_r")
        )
        state.write(newest.select(*REACTION_KEYS, "_r.*"), batch_id)

    _run(likes.unionByName(saves), handle, root, stop_after)
    out = state.current()
    if out is None:
        return spark.createDataFrame([], "kind string, actor_key string, product_id string, "
                                         "event_id string, event_timestamp timestamp")
    return out.filter("is_active").select(*REACTION_KEYS, "event_id", "event_timestamp")


SESSION_COLUMNS = ["session_id", "user_id", "session_start", "session_end", "entry_surface", "touches"]


def stream_session_state(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                         files_per_trigger: int | None = None, stop_after: int | None = None) -> DataFrame:
    """Sessions kept current from streamed upserts, session events and cart writes.

    The state is a set of mergeable partials (least start, greatest ordered
    value per field, touch count), so touches merge correctly in any order.
    """
    root = _state_dir(spark, "sessions", state_dir)
    state = KeyedState(spark, os.path.join(root, "state"), ["session_id"])
    touches = (
        ev.upsert_touches(stream_of(spark, source_dir, "session_upserts", files_per_trigger))
        .unionByName(ev.event_touches(stream_of(spark, source_dir, "session_events", files_per_trigger)))
        .unionByName(ev.cart_touches(stream_of(spark, source_dir, "cart_events", files_per_trigger)))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = ev.session_partials(batch)
        prior = state.before(batch_id, partial)
        if prior is not None:
            partial = partial.unionByName(prior)
        state.write(ev.merge_session_partials(partial), batch_id)

    _run(touches, handle, root, stop_after)
    out = state.current()
    if out is None:
        return spark.createDataFrame([], "session_id string, user_id string, session_start timestamp, "
                                         "session_end timestamp, entry_surface string, touches bigint")
    return ev.finish_sessions(out).select(*SESSION_COLUMNS)


CART_COLUMNS = ["actor_key", "product_id", "quantity", "product_name", "session_id", "user_id",
                "last_seq", "updated_at"]


def stream_cart_state(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                      files_per_trigger: int | None = None, stop_after: int | None = None) -> DataFrame:
    """Carts kept current as mutations stream in, applied in arrival order.

    Each batch replays its actors' current items as sets at their last
    ``seq`` ahead of the new mutations; the batch rule then gives the new
    carts of those actors.
    """
    root = _state_dir(spark, "carts", state_dir)
    # A cart is read whole, so its lines are kept together as one row per actor.
    state = KeyedState(spark, os.path.join(root, "state"), ["actor_key"])
    seen = KeyedState(spark, os.path.join(root, "seen"), ["event_id"])
    products = clean_products(read_table(spark, source_dir, "articles"), read_table(spark, source_dir, "image_files"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = ev.valid_rows(batch, "cart_events").withColumn("actor_key", ev.actor_key())
        rows = _unseen(rows.filter(F.col("actor_key").isNotNull()), seen, batch_id).persist()
        actors = rows.select("actor_key").distinct()
        prior = state.before(batch_id, actors)
        events = rows.select(*SCHEMAS["cart_events"].fieldNames(), "actor_key")
        if prior is not None:
            replay = prior.select(F.explode("lines").alias("line")).select("line.*").select(
                F.col("last_seq").alias("seq"),
                F.concat(F.lit("carry:"), "actor_key", F.lit(":"), "product_id").alias("event_id"),
                "session_id",
                "user_id",
                F.col("updated_at").alias("event_timestamp"),
                F.lit("set").alias("op"),
                "product_id",
                "quantity",
                "product_name",
                F.lit(None).cast("string").alias("metadata_json"),
                "actor_key",
            )
            events = replay.unionByName(events)
        carts = ev.fold_cart(events, products).groupBy("actor_key").agg(
            F.collect_list(F.struct(*CART_COLUMNS)).alias("lines")
        )
        # An actor whose cart is now empty keeps a row without lines, which hides the older one.
        lines = carts.schema["lines"].dataType
        now = actors.join(carts, "actor_key", "left").select(
            "actor_key", F.coalesce("lines", F.array().cast(lines)).alias("lines")
        )
        state.write(now, batch_id)
        rows.unpersist()

    _run(stream_of(spark, source_dir, "cart_events", files_per_trigger), handle, root, stop_after)
    out = state.current()
    if out is None:
        return spark.createDataFrame([], "actor_key string, product_id string, quantity int, "
                                         "product_name string, session_id string, user_id string, "
                                         "last_seq bigint, updated_at timestamp")
    return out.select(F.explode("lines").alias("line")).select("line.*").select(*CART_COLUMNS)


def stream_feed(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                files_per_trigger: int | None = None, stop_after: int | None = None) -> DataFrame:
    """Serve feed requests as they stream in; each micro-batch is one batch of serving.

    A request is answered from what had happened by its ``created_at``: events, likes and saves of
    later times are invisible to it, so neither batch boundaries nor a restart change a feed.
    Each batch writes the explained feed, the request log and the impressions under its
    own id, so a replayed batch replaces its own output. Catalog, vectors, search index and the popular list are
    prepared once for all batches, and a request id that comes again later is not served twice.
    """
    from vitrine.plans.feeds import EXPLAIN_COLUMNS, ArrivalInputs, FeedInputs, impressions, request_log

    root = _state_dir(spark, "feeds", state_dir)
    feeds = BatchLog(spark, os.path.join(root, "explained"))
    request_logs = BatchLog(spark, os.path.join(root, "feed_requests"))
    impression_logs = BatchLog(spark, os.path.join(root, "impressions"))
    seen = KeyedState(spark, os.path.join(root, "seen"), ["request_id"])
    shared = FeedInputs(spark, source_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["request_id"])
        prior = seen.before(batch_id, new)
        new = (new if prior is None else new.join(prior, "request_id", "left_anti")).persist()
        fi = ArrivalInputs(shared, new)
        feeds.write(fi.explained.select(*EXPLAIN_COLUMNS), batch_id)
        request_logs.write(request_log(fi), batch_id)
        impression_logs.write(impressions(fi), batch_id)
        seen.write(new.select("request_id"), batch_id)
        new.unpersist()

    _run(stream_of(spark, source_dir, "feed_requests", files_per_trigger), handle, root, stop_after)
    out = feeds.rows()
    if out is None:
        return spark.createDataFrame([], "request_id string, position int, product_id string")
    return out
