"""App event logs folded into state: validation, ingest, toggles, carts, sessions.

Logs are append-only; every piece of mutable state (sessions, likes, saves,
carts) is derived from them with aggregates, so a replayed or late row can
never corrupt state and the same fold runs in batch and per micro-batch.
``seq`` (arrival order) is the explicit order wherever "first" or "last
written" matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.text import clean_text, strip

EVENT_TYPES = ["product_view", "click", "detail_open", "similar_item_click"]
VIEW_EVENT_TYPES = ["product_view", "detail_open", "similar_item_click"]
SURFACES = [
    "home_feed",
    "search_results",
    "product_detail",
    "similar_items",
    "saved_items",
    "saved_library",
    "liked_library",
    "cart",
]
CART_OPS = ["set", "remove", "clear"]
DEFAULT_CART_NAME = "Fashion piece"
LOGS = ["session_events", "like_events", "save_events", "cart_events"]
RECENT_EVENTS_LIMIT = 24
# Rows that share one copy of a heavy key's lists.
ROWS_PER_LIST = 200


def strip_strings(df: DataFrame) -> DataFrame:
    """Strip every string column (white space around ids and enums is noise)."""
    return df.select(
        *[
            strip(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _present(col: str) -> Column:
    return F.coalesce(F.length(F.col(col)) > 0, F.lit(False))


def actor_key() -> Column:
    """``user:<id>`` when a user id is present, else ``session:<id>``, else null."""
    user, session = clean_text(F.col("user_id")), clean_text(F.col("session_id"))
    return F.when(user.isNotNull(), F.concat(F.lit("user:"), user)).when(
        session.isNotNull(), F.concat(F.lit("session:"), session)
    )


def violations(df: DataFrame, log: str) -> Column:
    """Sorted violation codes of one (already stripped) row of ``log``."""
    checks = [
        ("missing_event_id", ~_present("event_id")),
        ("missing_timestamp", F.col("event_timestamp").isNull()),
    ]
    if log == "session_events":
        checks += [
            ("missing_session", ~_present("session_id")),
            ("bad_event_type", ~F.coalesce(F.col("event_type").isin(EVENT_TYPES), F.lit(False))),
            ("bad_surface", ~F.coalesce(F.col("source_surface").isin(SURFACES), F.lit(False))),
            ("bad_rank", F.coalesce(F.col("rank_position") < 1, F.lit(False))),
        ]
    else:
        checks.append(("missing_actor", ~_present("user_id") & ~_present("session_id")))
        needs_product = F.lit(True) if log != "cart_events" else F.coalesce(
            F.col("op").isin("set", "remove"), F.lit(False)
        )
        checks.append(("missing_product", needs_product & ~_present("product_id")))
    if log == "cart_events":
        is_set = F.coalesce(F.col("op") == "set", F.lit(False))
        checks += [
            ("bad_op", ~F.coalesce(F.col("op").isin(CART_OPS), F.lit(False))),
            (
                "bad_quantity",
                is_set & (F.col("quantity").isNull() | ~F.col("quantity").between(1, 99)),
            ),
        ]
    arr = F.array(*[F.when(cond, F.lit(code)) for code, cond in sorted(checks)])
    return F.filter(arr, lambda x: x.isNotNull())


def validate(df: DataFrame, log: str) -> DataFrame:
    """Stripped rows of ``log`` with ``violations`` and ``valid``."""
    s = strip_strings(df)
    return s.withColumn("violations", violations(s, log)).withColumn(
        "valid", F.size("violations") == 0
    )


def validation_report(logs: dict[str, DataFrame]) -> DataFrame:
    """One row per input row of every log: ``log, seq, event_id, valid, violations``."""
    out = None
    for log in LOGS:
        if log not in logs:
            continue
        v = validate(logs[log], log).select(
            F.lit(log).alias("log"), "seq", "event_id", "valid", "violations"
        )
        out = v if out is None else out.unionByName(v)
    return out


def valid_rows(df: DataFrame, log: str) -> DataFrame:
    return validate(df, log).filter("valid").drop("violations", "valid")


def first_arrival(df: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per ``key``: the one with the smallest ``seq``."""
    cols = [c for c in df.columns if c != key]
    first = df.groupBy(key).agg(F.min_by(F.struct(*cols), F.col("seq")).alias("_r"))
    return first.select(key, "_r.*").select(*df.columns)


def ingest(new: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Rows of ``new`` to append: valid, first arrival per event id, not yet stored."""
    rows = first_arrival(valid_rows(new, "session_events"))
    if existing is not None:
        rows = rows.join(existing.select("event_id"), "event_id", "left_anti")
    return rows.select(*new.columns)


STORED_LOGS = ["session_events", "search_events", "like_events", "save_events"]


def storable(df: DataFrame, log: str) -> DataFrame:
    """Stripped rows of any app log with ``valid``. A search needs its event, session, query and time."""
    if log != "search_events":
        return validate(df, log).drop("violations")
    counted = F.coalesce(F.col("num_results") >= 0, F.lit(True))
    filled = _present("event_id") & _present("session_id") & _present("query_text")
    return strip_strings(df).withColumn("valid", filled & F.col("event_timestamp").isNotNull() & counted)


def with_actor_key(logs: dict[str, DataFrame]) -> DataFrame:
    out = None
    for log in ("like_events", "save_events", "cart_events"):
        part = logs[log].select(F.lit(log).alias("log"), "seq", actor_key().alias("actor_key"))
        out = part if out is None else out.unionByName(part)
    return out


def active_items(toggles: DataFrame, log: str) -> DataFrame:
    """Latest toggle per (actor, product) by event time then seq, kept when active."""
    rows = first_arrival(valid_rows(toggles, log).select(
        "event_id", "seq", "session_id", "user_id", "product_id", "event_timestamp", "is_active"
    )).withColumn("actor_key", actor_key())
    rows = rows.filter(F.col("actor_key").isNotNull())
    latest = rows.groupBy("actor_key", "product_id").agg(
        F.max_by(
            F.struct("is_active", "event_id", "event_timestamp", "session_id", "user_id", "seq"),
            F.struct("event_timestamp", "seq"),
        ).alias("_r")
    )
    return latest.filter(F.col("_r.is_active")).select(
        "actor_key",
        "product_id",
        "_r.event_id",
        "_r.event_timestamp",
        "_r.session_id",
        "_r.user_id",
    )


def active_periods(toggles: DataFrame, log: str) -> DataFrame:
    """When each (actor, product) was active: from ``event_timestamp`` until the next toggle at ``ended_at`` (null: until now)."""
    rows = first_arrival(valid_rows(toggles, log)).withColumn("actor_key", actor_key())
    following = Window.partitionBy("actor_key", "product_id").orderBy("event_timestamp", "seq")
    return (
        rows.filter(F.col("actor_key").isNotNull())
        .withColumn("ended_at", F.lead("event_timestamp").over(following))
        .filter("is_active")
        .select("actor_key", "product_id", "event_id", "event_timestamp", "ended_at")
    )


def enrich_snapshots(likes: DataFrame, saves: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog snapshot of each stored like and save, overlaid by client fields."""
    parts = []
    for log, df in (("like_events", likes), ("save_events", saves)):
        rows = first_arrival(valid_rows(df, log)).select(
            F.lit(log).alias("log"), "event_id", "product_id", "metadata_json"
        )
        parts.append(rows)
    rows = parts[0].unionByName(parts[1])
    meta = F.from_json(
        F.col("metadata_json"), "product_name string, discovery_source string",
        {"mode": "PERMISSIVE"},
    )
    cat = products.select(
        "product_id",
        F.col("product_name").alias("_cat_name"),
        "product_type_name",
        "product_group_name",
        "image_path",
    )
    return rows.withColumn("_m", meta).join(cat, "product_id", "left").select(
        "log",
        "event_id",
        "product_id",
        F.coalesce(F.col("_m.product_name"), F.col("_cat_name")).alias("product_name"),
        "product_type_name",
        "product_group_name",
        "image_path",
        F.col("_m.discovery_source").alias("discovery_source"),
    )


def cart_rows(cart_log: DataFrame) -> DataFrame:
    """Valid cart mutations, first arrival per event id, with their actor."""
    return first_arrival(valid_rows(cart_log, "cart_events")).withColumn("actor_key", actor_key())


def cart_state(cart_log: DataFrame, products: DataFrame) -> DataFrame:
    """Current cart items: sets after the item's last removal and the actor's last clear.

    Equivalent to replaying the log in ``seq`` order: an item exists when
    its last ``set`` is newer than its last ``remove`` and its actor's last
    ``clear``; quantity and name come from that last set, and user and
    session ids are the latest non-empty ones among sets since the item was
    last created.
    """
    return fold_cart(cart_rows(cart_log), products)


def fold_cart(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Cart items from valid, de-duplicated mutations that carry ``actor_key``."""
    removes = rows.filter(F.col("op") == "remove").groupBy("actor_key", "product_id").agg(
        F.max("seq").alias("_removed")
    )
    clears = rows.filter(F.col("op") == "clear").groupBy("actor_key").agg(
        F.max("seq").alias("_cleared")
    )
    cat = products.select("product_id", F.col("product_name").alias("_cat_name"))
    sets = (
        rows.filter(F.col("op") == "set")
        .join(removes, ["actor_key", "product_id"], "left")
        .join(clears, "actor_key", "left")
        .filter(
            (F.col("seq") > F.coalesce(F.col("_removed"), F.lit(-1)))
            & (F.col("seq") > F.coalesce(F.col("_cleared"), F.lit(-1)))
        )
        .join(cat, "product_id", "left")
    )
    name = F.coalesce(F.col("product_name"), F.col("_cat_name"))
    name = F.when(F.coalesce(F.length(name), F.lit(0)) > 0, name).otherwise(F.lit(DEFAULT_CART_NAME))
    sets = sets.withColumn("_name", name)

    def last_present(col: str) -> Column:
        return F.max(F.when(_present(col), F.struct("seq", col)))[col]

    return sets.groupBy("actor_key", "product_id").agg(
        F.max_by(F.struct("quantity", "_name", "seq", "event_timestamp"), F.col("seq")).alias("_r"),
        last_present("session_id").alias("session_id"),
        last_present("user_id").alias("user_id"),
    ).select(
        "actor_key",
        "product_id",
        F.col("_r.quantity").alias("quantity"),
        F.col("_r._name").alias("product_name"),
        "session_id",
        "user_id",
        F.col("_r.seq").alias("last_seq"),
        F.col("_r.event_timestamp").alias("updated_at"),
    )


def cart_totals(cart: DataFrame) -> DataFrame:
    return cart.groupBy("actor_key").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("products")
    )


def upsert_touches(upserts: DataFrame) -> DataFrame:
    return strip_strings(upserts).select(
        "session_id",
        F.col("received_at").alias("time"),
        F.lit(0).alias("kind_order"),
        "seq",
        F.col("session_start").alias("start"),
        F.col("user_id").alias("user"),
        F.col("session_end").alias("end"),
        F.col("entry_surface").alias("surface"),
    ).filter(_present("session_id"))


def event_touches(events: DataFrame) -> DataFrame:
    """Valid session events touch their session; replays count too."""
    return valid_rows(events, "session_events").select(
        "session_id",
        F.col("event_timestamp").alias("time"),
        F.lit(1).alias("kind_order"),
        "seq",
        F.col("event_timestamp").alias("start"),
        F.col("user_id").alias("user"),
        F.lit(None).cast("timestamp").alias("end"),
        F.col("source_surface").alias("surface"),
    )


def cart_touches(carts: DataFrame) -> DataFrame:
    """Valid cart sets with a session touch it from the cart surface."""
    return (
        valid_rows(carts, "cart_events")
        .filter((F.col("op") == "set") & _present("session_id"))
        .select(
            "session_id",
            F.col("event_timestamp").alias("time"),
            F.lit(2).alias("kind_order"),
            "seq",
            F.col("event_timestamp").alias("start"),
            F.col("user_id").alias("user"),
            F.lit(None).cast("timestamp").alias("end"),
            F.lit("cart").alias("surface"),
        )
    )


def session_touches(upserts: DataFrame, events: DataFrame, carts: DataFrame) -> DataFrame:
    """Every touch of a session: ``session_id, time, kind_order, seq, start, user, end, surface``."""
    return upsert_touches(upserts).unionByName(event_touches(events)).unionByName(cart_touches(carts))


def session_partials(touches: DataFrame) -> DataFrame:
    """Mergeable per-session partial state: least start, newest ordered values, touch count."""
    order = F.struct("time", "kind_order", "seq")

    def last_non_empty(col: str) -> Column:
        ok = F.col(col).isNotNull() if col == "end" else _present(col)
        return F.max(F.when(ok, F.struct(order.alias("_o"), F.col(col).alias("_v"))))

    return touches.groupBy("session_id").agg(
        last_non_empty("user").alias("user_s"),
        F.min("start").alias("session_start"),
        last_non_empty("end").alias("end_s"),
        last_non_empty("surface").alias("surface_s"),
        F.count(F.lit(1)).alias("touches"),
    )


def merge_session_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("session_id").agg(
        F.max("user_s").alias("user_s"),
        F.min("session_start").alias("session_start"),
        F.max("end_s").alias("end_s"),
        F.max("surface_s").alias("surface_s"),
        F.sum("touches").alias("touches"),
    )


def finish_sessions(partials: DataFrame) -> DataFrame:
    return partials.select(
        "session_id",
        F.col("user_s._v").alias("user_id"),
        "session_start",
        F.col("end_s._v").alias("session_end"),
        F.col("surface_s._v").alias("entry_surface"),
        F.col("touches").cast("bigint").alias("touches"),
    )


def fold_sessions(touches: DataFrame) -> DataFrame:
    """Least start; last non-empty user, end and surface by (time, kind, seq); touch count."""
    return finish_sessions(session_partials(touches))


def recent_events(stored: DataFrame, limit: int = RECENT_EVENTS_LIMIT) -> DataFrame:
    """Newest ``limit`` stored events per session, by event time then seq."""
    w = Window.partitionBy("session_id").orderBy(
        F.col("event_timestamp").desc(), F.col("seq").desc()
    )
    return (
        stored.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= limit)
        .select(
            "session_id",
            F.col("position").cast("int").alias("position"),
            "event_id",
            "event_type",
            "product_id",
            "event_timestamp",
            "source_surface",
            "seq",
        )
    )


def join_lists(rows: DataFrame, lists: DataFrame, key: str, row_id: str) -> DataFrame:
    """Left join of ``rows`` with the long lists that ``lists`` has once for each ``key``.

    The rows of a heavy key are dealt to many tasks by ``row_id``, each with its own copy of the lists.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heavy = rows.groupBy(key).count().where(F.col("count") > ROWS_PER_LIST).select(
        key, F.least(F.ceil(F.col("count") / ROWS_PER_LIST), F.lit(4 * tasks)).cast("int").alias("_parts")
    )
    parts = F.coalesce("_parts", F.lit(1))
    # A fixed number of partitions, since the joined rows are far larger than what is shuffled.
    dealt = (
        rows.join(heavy, key, "left")
        .withColumn("_part", F.pmod(F.xxhash64(row_id), parts).cast("int"))
        .drop("_parts")
        .repartition(tasks, key, "_part")
    )
    copies = (
        lists.join(heavy, key, "left")
        .withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
        .drop("_parts")
        .repartition(tasks, key, "_part")
    )
    return dealt.join(copies.hint("merge"), [key, "_part"], "left").drop("_part")


def runtime_state(sessions: DataFrame, recent: DataFrame, likes: DataFrame,
                  saves: DataFrame, cart: DataFrame) -> DataFrame:
    """One resumable state row per session; missing parts are empty lists."""
    actor = F.when(_present("user_id"), F.concat(F.lit("user:"), F.col("user_id"))).otherwise(
        F.concat(F.lit("session:"), F.col("session_id"))
    )
    base = sessions.select("session_id", actor.alias("actor_key"), "user_id", "session_start")
    ev = recent.groupBy("session_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("position", "event_id"))), lambda x: x["event_id"]
        ).alias("recent_event_ids")
    )

    def newest_first(df: DataFrame, name: str) -> DataFrame:
        key = F.struct((-F.unix_micros("event_timestamp")).alias("t"), F.col("product_id").alias("p"))
        return df.groupBy("actor_key").agg(
            F.transform(F.sort_array(F.collect_list(key)), lambda x: x["p"]).alias(name)
        )

    items = cart.groupBy("actor_key").agg(
        F.transform(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        (-F.unix_micros("updated_at")).alias("t"),
                        F.col("product_id").alias("p"),
                        F.concat_ws(":", "product_id", F.col("quantity").cast("string")).alias("v"),
                    )
                )
            ),
            lambda x: x["v"],
        ).alias("cart")
    )
    empty = F.array().cast("array<string>")
    lists = newest_first(likes, "liked").join(newest_first(saves, "saved"), "actor_key", "full").join(
        items, "actor_key", "full"
    )
    return (
        join_lists(base.join(ev, "session_id", "left"), lists, "actor_key", "session_id")
        .select(
            "session_id",
            "actor_key",
            "user_id",
            "session_start",
            *[F.coalesce(F.col(c), empty).alias(c) for c in ("recent_event_ids", "liked", "saved", "cart")],
        )
    )
