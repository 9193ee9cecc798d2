"""Jobs that validate, ingest and fold the app event logs into current state."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import events as ev
from vitrine.plans.context import Inputs, keep
from vitrine.plans.feeds import append_new
from vitrine.session import path_exists
from vitrine.sources.releases import new_root
from vitrine.sources.tables import write_table


def _logs(inp: Inputs) -> dict[str, DataFrame]:
    return {log: inp.raw(log) for log in ev.LOGS}


def validate_events(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every event-log row with its violations; invalid rows can be quarantined."""
    report = ev.validation_report(_logs(Inputs(spark, source_dir)))
    if quarantine_dir:
        write_table(report.filter(~F.col("valid")), os.path.join(quarantine_dir, "invalid_events"))
    return report


def ingest_events(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Valid session events, stored once per event id (first arrival wins).

    With ``store_dir`` the rows are appended to the event store there,
    skipping ids it already holds, so reruns add nothing.
    """
    inp = Inputs(spark, source_dir)
    rows = ev.ingest(inp.raw("session_events"))
    if store_dir:
        path = os.path.join(store_dir, "session_events")
        append_new(rows, path, ["event_id"])
        invalid = ev.validate(inp.raw("session_events"), "session_events").filter(~F.col("valid"))
        append_new(invalid, os.path.join(store_dir, "quarantine_session_events"), ["seq"])
        if path_exists(spark, path):
            return spark.read.parquet(path)
    return rows


def ingest_app_logs(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store each valid event of the session, search, like and save logs once, whatever is delivered again.

    The store under ``store_dir`` keeps all columns of each log, and is extended by later deliveries. Invalid rows go to a
    quarantine table, and ``deliveries`` records stored, repeated and invalid rows per log. Without ``store_dir`` a new
    store is made in the shared checkpoint folder. Returns the whole store in one form for all logs.
    """
    store_dir, inp, stored, counts = store_dir or new_root(spark, "events"), Inputs(spark, source_dir), None, []
    for log in ev.STORED_LOGS:
        path = os.path.join(store_dir, log)
        rows = keep(ev.storable(inp.raw(log), log))
        fresh = append_new(ev.first_arrival(rows.where("valid")).drop("valid"), path, ["event_id"])
        append_new(rows.where("not valid").drop("valid"), os.path.join(store_dir, f"{log}_invalid"), ["seq"])
        total, valid = rows.agg(F.count("*"), F.count_if("valid")).first()
        counts.append((log, fresh, valid - fresh, total - valid))
        held = spark.read.schema(inp.raw(log).schema)
        held = held.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], inp.raw(log).schema)

        def own(name: str, kind: str) -> Column:
            return (F.col(name) if name in held.columns else F.lit(None).cast(kind)).alias(name)

        user = F.when(F.length("user_id") > 0, F.concat(F.lit("user:"), "user_id"))
        part = held.select(
            F.lit(log).alias("log"),
            "event_id",
            "seq",
            F.coalesce(user, F.concat(F.lit("session:"), "session_id")).alias("actor_key"),
            "event_timestamp",
            own("product_id", "string"),
            own("query_text", "string"),
            own("is_active", "boolean"),
        )
        stored = part if stored is None else stored.unionByName(part)
    report = spark.createDataFrame(counts, "log string, stored long, repeated long, invalid long")
    write_table(report.withColumn("delivered_at", F.current_timestamp()), os.path.join(store_dir, "deliveries"), mode="append")
    return stored


def with_actor_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actor of every like, save and cart row: user if known, else session."""
    return ev.with_actor_key(_logs(Inputs(spark, source_dir)))


def active_likes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currently liked products per actor."""
    return ev.active_items(Inputs(spark, source_dir).raw("like_events"), "like_events")


def active_saves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currently saved products per actor."""
    return ev.active_items(Inputs(spark, source_dir).raw("save_events"), "save_events")


def enrich_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product snapshot of every stored like and save."""
    inp = Inputs(spark, source_dir)
    return ev.enrich_snapshots(inp.raw("like_events"), inp.raw("save_events"), inp.products)


def cart_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current cart items per actor."""
    inp = Inputs(spark, source_dir)
    return ev.cart_state(inp.raw("cart_events"), inp.products)


def cart_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and distinct products in each actor's cart."""
    inp = Inputs(spark, source_dir)
    return ev.cart_totals(ev.cart_state(inp.raw("cart_events"), inp.products))


def sessions(inp: Inputs) -> DataFrame:
    touches = ev.session_touches(inp.raw("session_upserts"), inp.raw("session_events"), inp.raw("cart_events"))
    return ev.fold_sessions(touches)


def session_state(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """One current row per session folded from upserts, events and cart writes."""
    out = sessions(Inputs(spark, source_dir)).select(
        "session_id", "user_id", "session_start", "session_end", "entry_surface", "touches"
    )
    if output_dir:
        write_table(out, os.path.join(output_dir, "sessions"))
    return out


def recent_session_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest 24 stored events of every session."""
    inp = Inputs(spark, source_dir)
    return ev.recent_events(ev.ingest(inp.raw("session_events"))).drop("seq")


def runtime_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resumable state row per session: recent events, likes, saves and cart."""
    inp = Inputs(spark, source_dir)
    recent = ev.recent_events(ev.ingest(inp.raw("session_events")))
    return ev.runtime_state(
        sessions(inp),
        recent,
        ev.active_items(inp.raw("like_events"), "like_events"),
        ev.active_items(inp.raw("save_events"), "save_events"),
        ev.cart_state(inp.raw("cart_events"), inp.products),
    )
