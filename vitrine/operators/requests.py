"""Feed requests: validation, resolved context, hydration and session retrieval.

A request is a row. Its behaviour (inline events, or the session's stored
recent events plus the actor's newest likes and saves) is attached as a long table
keyed by ``request_id``, bounded by validated limits (at most 50 of each). The whole
like and save sets are made once per actor.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.text import clean_text, collapse_whitespace
from vitrine.functions.vectors import l2_normalize, squared_norm
from vitrine.operators.events import (
    RECENT_EVENTS_LIMIT,
    VIEW_EVENT_TYPES,
    active_items,
    active_periods,
    first_arrival,
    join_lists,
    valid_rows,
)
from vitrine.operators.knn import knn_join
from vitrine.operators.ranking import DEFAULT_BLENDED_K, DEFAULT_SOURCE_K, DEFAULT_SOURCE_WEIGHTS, SOURCES
from vitrine.session import cut, held_meanwhile

K_BOUNDS = {
    "collaborative_k": (1, 100),
    "content_k": (1, 100),
    "search_k": (1, 100),
    "session_k": (1, 100),
    "blended_k": (1, 200),
    "reranked_k": (1, 200),
    "max_recent_events": (1, 50),
}
WEIGHT_FIELDS = ["collaborative", "content", "search", "session"]
OVERRIDE_NON_NEGATIVE = ["blended_score", "search_signal", "session_signal", "type_penalty",
                         "group_penalty", "max_penalty"]
SIGNAL_WEIGHTS = {"product_view": 1.0, "detail_open": 2.0, "similar_item_click": 2.5}
LIKE_WEIGHT = 3.0
SAVE_WEIGHT = 3.0
DEFAULT_SIGNAL_LIMIT = 5
#: What feeds need of a stored event.
EVENT_COLUMNS = ["event_id", "session_id", "request_id", "event_type", "product_id", "event_timestamp", "seq"]


def request_violations() -> Column:
    checks = []
    for field, (lo, hi) in K_BOUNDS.items():
        checks.append((field, F.col(field).isNotNull() & ~F.col(field).between(lo, hi)))
    for f in WEIGHT_FIELDS:
        c = F.col(f"source_weights.{f}")
        checks.append((f"source_weights.{f}", F.coalesce(c < 0, F.lit(False))))
    for f in OVERRIDE_NON_NEGATIVE:
        c = F.col(f"reranking_overrides.{f}")
        checks.append((f"reranking_overrides.{f}", F.coalesce(c < 0, F.lit(False))))
    top = F.col("reranking_overrides.apply_top_n")
    checks.append(("reranking_overrides.apply_top_n", top.isNotNull() & ~top.between(1, 100)))
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in sorted(checks)])
    return F.filter(arr, lambda x: x.isNotNull())


def validate_requests(feed_requests: DataFrame) -> DataFrame:
    """One row per request id with ``valid`` and sorted ``violations``; copies count once."""
    reqs = feed_requests.dropDuplicates(["request_id"])
    return reqs.withColumn("violations", request_violations()).withColumn(
        "valid", F.size("violations") == 0
    )


def request_context(valid: DataFrame) -> DataFrame:
    """Normalised inputs, defaults and source weights of valid requests."""
    query = F.nullif(collapse_whitespace(F.col("query")), F.lit(""))
    weights = [
        F.coalesce(F.col(f"source_weights.{s}"), F.lit(DEFAULT_SOURCE_WEIGHTS[s])).alias(f"weight_{s}")
        for s in SOURCES
    ]
    ks = [
        F.coalesce(F.col(f"{s}_k"), F.lit(DEFAULT_SOURCE_K[s])).alias(f"{s}_k") for s in SOURCES
    ]
    return valid.select(
        "request_id",
        "request_kind",
        "created_at",
        clean_text(F.col("user_id")).alias("user_id"),
        clean_text(F.col("session_id")).alias("session_id"),
        query.alias("query_text"),
        query.isNotNull().alias("has_query"),
        clean_text(F.col("anchor_product_id")).alias("anchor_product_id"),
        "ranking_strategy",
        "reranking_overrides",
        *ks,
        F.coalesce(F.col("blended_k"), F.lit(DEFAULT_BLENDED_K)).alias("blended_k"),
        F.col("reranked_k").alias("reranked_k_raw"),
        "max_recent_events",
        "exclude_seen_items",
        "exclude_recent_products",
        "include_evidence",
        *weights,
    )


def stored_events(session_events: DataFrame) -> DataFrame:
    """What feeds need of the event store: valid rows, first arrival per event id."""
    return first_arrival(valid_rows(session_events, "session_events").select(EVENT_COLUMNS))


@contextmanager
def event_store(session_events: DataFrame, with_ids: bool = True) -> Iterator[DataFrame]:
    """The rows of :func:`stored_events`, written once for the steps within and then deleted.

    The log is the largest input, and few of its events arrive twice. So only hashes of the ids are
    shuffled to find these, and only their rows are then compared. Without ``with_ids``, ``event_id`` is null.
    """
    hashed = F.xxhash64("event_id").alias("_hash")
    with held_meanwhile(valid_rows(session_events, "session_events").select(EVENT_COLUMNS)) as rows:
        with held_meanwhile(rows.groupBy(hashed).count().where("count > 1").select("_hash")) as repeated:
            marked = rows.withColumn("_hash", F.xxhash64("event_id"))
            again = first_arrival(marked.join(repeated, "_hash", "left_semi").drop("_hash"))
            store = marked.join(repeated, "_hash", "left_anti").drop("_hash").unionByName(again)
            yield store if with_ids else store.withColumn("event_id", F.lit(None).cast("string"))


def _events_by_arrival(requests: DataFrame, store: DataFrame) -> DataFrame:
    """The newest ``_n`` stored events of each request's session, at or before its ``created_at``.

    Events are numbered by time in their session, and a running count over events and requests together
    says how many a request may see. Its events are then found by number, so a session with
    many of both never pairs all of them.
    """
    ordered = Window.partitionBy("session_id").orderBy("event_timestamp", "seq")
    numbered = store.drop("request_id").withColumn("_pos", F.row_number().over(ordered))
    times = store.select(
        "session_id", F.col("event_timestamp").alias("_at"), F.lit(None).cast("string").alias("request_id"),
        F.lit(None).cast("int").alias("_n"),
    ).unionByName(requests.select("session_id", F.col("created_at").alias("_at"), "request_id", "_n"))
    # Events sort before the requests of the same moment, since null ids come first.
    so_far = Window.partitionBy("session_id").orderBy("_at", "request_id").rowsBetween(Window.unboundedPreceding, 0)
    seen = times.withColumn("_seen", F.count_if(F.col("request_id").isNull()).over(so_far)).where(
        "request_id is not null and _seen > 0"
    )
    first = F.greatest(F.col("_seen") - F.col("_n") + 1, F.lit(1))
    return seen.select(
        "request_id", "session_id", F.explode(F.sequence(first, F.col("_seen"))).alias("_pos")
    ).join(numbered, ["session_id", "_pos"])


def hydrate(context: DataFrame, session_events: DataFrame, likes: DataFrame,
            saves: DataFrame, as_of: bool = False, with_ids: bool = True) -> tuple[DataFrame, DataFrame]:
    """Attach behaviour to each request: all that is stored, or with ``as_of`` what had happened by its ``created_at``.

    Returns ``(behaviour, summary)``. ``behaviour`` is long:
    ``request_id, kind ('event'|'like'|'save'), list_pos, event_id,
    event_type, product_id, event_timestamp, seq``; of the likes and of the saves it has
    as many as of the events, the newest, since no more can become signals. ``summary`` has one row
    per request: ``event_source, event_ids, liked, saved``, with whole lists, and the number of
    all their entries, ``session_signal_count``. Without ``with_ids`` the ids of events are null, which spares their
    shuffle and storage.
    """
    with event_store(session_events, with_ids) as store:
        inline = cut(
            store.filter(F.length("request_id") > 0)
            .join(context.select("request_id"), "request_id")
            .select("request_id", "event_id", "event_type", "product_id", "event_timestamp", "seq")
        )
        inline_reqs = inline.select("request_id").distinct().withColumn("_inline", F.lit(True))
        ctx = context.select(
            "request_id",
            "session_id",
            "user_id",
            "created_at",
            F.coalesce(F.col("max_recent_events"), F.lit(RECENT_EVENTS_LIMIT)).alias("_n"),
        ).join(inline_reqs, "request_id", "left")
        stored_reqs = ctx.filter(F.col("_inline").isNull() & F.col("session_id").isNotNull())
        # Rank each session's events once; requests then take their own prefix.
        per_session = store.select(
            "session_id", "event_id", "event_type", "product_id", "event_timestamp", "seq"
        ).withColumn(
            "_pos",
            F.row_number().over(
                Window.partitionBy("session_id").orderBy(F.col("event_timestamp").desc(), F.col("seq").desc())
            ),
        ).filter(F.col("_pos") <= 50)
        if as_of:
            stored = _events_by_arrival(stored_reqs, store)
        else:
            stored = (
                stored_reqs.select("request_id", "session_id", "_n")
                .join(per_session, "session_id")
                .filter(F.col("_pos") <= F.col("_n"))
            )
        events = inline.unionByName(
            stored.select("request_id", "event_id", "event_type", "product_id", "event_timestamp", "seq")
        )
        w_ev = Window.partitionBy("request_id").orderBy(F.col("event_timestamp").desc(), F.col("seq").desc())
        events = cut(events.withColumn("list_pos", F.row_number().over(w_ev)).withColumn("kind", F.lit("event")))

    actor_key = F.when(F.col("user_id").isNotNull(), F.concat(F.lit("user:"), F.col("user_id"))).otherwise(
        F.concat(F.lit("session:"), F.col("session_id"))
    )
    actors = stored_reqs.select("request_id", "created_at", "_n", actor_key.alias("actor_key"))
    owner = "request_id" if as_of else "actor_key"

    def held(df: DataFrame, log: str) -> DataFrame:
        """Active products of each ``owner``, numbered from the newest."""
        if as_of:
            rows = actors.join(active_periods(df, log), "actor_key").where(
                "event_timestamp <= created_at and (ended_at is null or ended_at > created_at)"
            )
        else:
            rows = active_items(df, log)
        w = Window.partitionBy(owner).orderBy(F.col("event_timestamp").desc(), F.col("product_id"))
        return rows.withColumn("list_pos", F.row_number().over(w))

    liked, saved = held(likes, "like_events"), held(saves, "save_events")

    def newest(rows: DataFrame, kind: str) -> DataFrame:
        if not as_of:
            rows = rows.filter(F.col("list_pos") <= K_BOUNDS["max_recent_events"][1]).join(
                actors.select("request_id", "_n", "actor_key"), "actor_key"
            )
        return rows.filter(F.col("list_pos") <= F.col("_n")).select(
            "request_id", "event_id", F.lit(None).cast("string").alias("event_type"),
            "product_id", "event_timestamp", F.lit(None).cast("bigint").alias("seq"), "list_pos",
            F.lit(kind).alias("kind"),
        )

    behaviour = events.unionByName(newest(liked, "like")).unionByName(newest(saved, "save"))

    def ordered(field: str) -> Column:
        return F.transform(
            F.sort_array(F.collect_list(F.struct("list_pos", F.col(field).alias("v")))), lambda x: x["v"]
        )

    event_lists = events.groupBy("request_id").agg(
        ordered("event_id").alias("event_ids"),
        F.bool_or(
            F.col("event_type").isin(VIEW_EVENT_TYPES) & F.coalesce(F.length("product_id") > 0, F.lit(False))
        ).alias("has_recent_views"),
    )
    item_lists = liked.groupBy(owner).agg(ordered("product_id").alias("liked"), F.count("*").alias("_likes")).join(
        saved.groupBy(owner).agg(ordered("product_id").alias("saved"), F.count("*").alias("_saves")), owner, "full"
    )
    base = ctx.join(event_lists, "request_id", "left").join(
        actors.select("request_id", "actor_key"), "request_id", "left"
    )
    joined = base.join(item_lists, owner, "left") if as_of else join_lists(base, item_lists, owner, "request_id")
    empty = F.array().cast("array<string>")
    summary = joined.select(
        "request_id",
        F.when(F.col("_inline"), "inline").when(F.col("session_id").isNotNull(), "stored")
        .otherwise("none")
        .alias("event_source"),
        F.coalesce("event_ids", empty).alias("event_ids"),
        F.coalesce("liked", empty).alias("liked"),
        F.coalesce("saved", empty).alias("saved"),
        F.coalesce("has_recent_views", F.lit(False)).alias("has_recent_views"),
        (
            F.size(F.coalesce("event_ids", empty))
            + F.coalesce("_likes", F.lit(0)).cast("int")
            + F.coalesce("_saves", F.lit(0)).cast("int")
        ).alias("session_signal_count"),
    ).withColumn("has_session_context", F.col("session_signal_count") > 0)
    return behaviour, summary


def session_signals(behaviour: DataFrame, context: DataFrame, items: DataFrame) -> DataFrame:
    """Weighted recent product signals per request, cut to ``max_recent_events`` (5)."""
    weight_map = F.create_map(*[x for k, v in SIGNAL_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    weight = (
        F.when(F.col("kind") == "like", F.lit(LIKE_WEIGHT))
        .when(F.col("kind") == "save", F.lit(SAVE_WEIGHT))
        .otherwise(F.element_at(weight_map, F.col("event_type")))
    )
    sig = behaviour.withColumn("weight", weight).filter(
        F.col("weight").isNotNull() & F.coalesce(F.length("product_id") > 0, F.lit(False))
    )
    kind_order = F.when(F.col("kind") == "event", 0).when(F.col("kind") == "like", 1).otherwise(2)
    w = Window.partitionBy("request_id").orderBy(
        F.col("event_timestamp").desc(), kind_order, F.col("list_pos")
    )
    limit = context.select(
        "request_id", F.coalesce(F.col("max_recent_events"), F.lit(DEFAULT_SIGNAL_LIMIT)).alias("_n")
    )
    known = items.select("product_id", F.lit(True).alias("_known"))
    return (
        sig.withColumn("position", F.row_number().over(w))
        .join(limit, "request_id")
        .filter(F.col("position") <= F.col("_n"))
        .join(known, "product_id", "left")
        .select(
            "request_id",
            F.col("position").cast("int").alias("position"),
            "kind",
            "product_id",
            "weight",
            F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        )
    )


def session_vectors(signals: DataFrame, items: DataFrame) -> DataFrame:
    """``request_id, raw, embedding``: unit(sum of weight x vector) of known signals."""
    vec = signals.filter("known").join(items.select("product_id", "embedding"), "product_id")
    weighted = vec.select(
        "request_id",
        F.transform("embedding", lambda x: x.cast("double") * F.col("weight")).alias("wv"),
    )
    summed = weighted.groupBy("request_id").agg(F.collect_list("wv").alias("vs")).select(
        "request_id",
        F.aggregate(
            F.slice("vs", 2, F.greatest(F.size("vs"), F.lit(1))),
            F.element_at("vs", 1),
            lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b),
        ).alias("raw"),
    )
    return summed.withColumn("norm2", squared_norm(F.col("raw"))).withColumn(
        "embedding", l2_normalize(F.col("raw"))
    )


def session_candidates(signals: DataFrame, context: DataFrame, items: DataFrame) -> DataFrame:
    """Session branch: nearest products to each request's session vector."""
    vectors = session_vectors(signals, items).filter(F.col("norm2") > 0)
    recent = signals.groupBy("request_id").agg(F.collect_set("product_id").alias("_recent"))
    q = (
        vectors.join(context.select("request_id", "session_k", "exclude_recent_products"), "request_id")
        .join(recent, "request_id", "left")
        .select(
            F.col("request_id").alias("query_key"),
            "embedding",
            F.when(F.coalesce(F.col("exclude_recent_products"), F.lit(True)), F.col("_recent"))
            .otherwise(F.array().cast("array<string>"))
            .alias("exclude"),
        )
    )
    k = context.agg(F.max("session_k")).first()[0] or DEFAULT_SOURCE_K["session"]
    hits = knn_join(q, items, int(k))
    return (
        hits.withColumnRenamed("query_key", "request_id")
        .join(context.select("request_id", "session_k"), "request_id")
        .filter(F.col("rank") <= F.col("session_k"))
        .select(
            "request_id",
            F.lit("session").alias("source"),
            F.col("rank").cast("int").alias("source_rank"),
            "product_id",
            F.col("score").alias("raw_score"),
            F.lit("session").alias("score_label"),
        )
    )


def session_diagnostics(summary: DataFrame, behaviour: DataFrame, signals: DataFrame,
                        items: DataFrame, candidates: DataFrame) -> DataFrame:
    """What the session retriever could use for each request, and why it is empty."""
    ignored = behaviour.filter(
        (F.col("kind") == "event")
        & (
            ~F.coalesce(F.col("event_type").isin(list(SIGNAL_WEIGHTS)), F.lit(False))
            | ~F.coalesce(F.length("product_id") > 0, F.lit(False))
        )
    ).groupBy("request_id").agg(F.count(F.lit(1)).alias("_ignored"))
    sig = signals.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_signals"),
        F.count_if("known").alias("_usable"),
        F.sort_array(F.collect_set(F.when(F.col("known"), F.col("product_id")))).alias("_used"),
        F.sort_array(F.collect_set(F.when(~F.col("known"), F.col("product_id")))).alias("_unknown"),
    )
    vec = session_vectors(signals, items).select("request_id", "norm2")
    counts = candidates.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"))
    j = (
        summary.join(ignored, "request_id", "left")
        .join(sig, "request_id", "left")
        .join(vec, "request_id", "left")
        .join(counts, "request_id", "left")
    )
    empty = F.array().cast("array<string>")
    reason = (
        F.when(~F.col("has_session_context"), "no_events")
        .when(F.coalesce(F.col("_signals"), F.lit(0)) == 0, "no_supported_events")
        .when(F.coalesce(F.col("_usable"), F.lit(0)) == 0, "unknown_products")
        .when(F.coalesce(F.col("norm2"), F.lit(0.0)) == 0, "zero_vector")
    )
    return j.select(
        "request_id",
        F.coalesce(F.col("_usable"), F.lit(0)).cast("int").alias("usable_signals"),
        F.coalesce(F.col("_ignored"), F.lit(0)).cast("int").alias("ignored_events"),
        F.coalesce(F.col("_used"), empty).alias("used_product_ids"),
        F.coalesce(F.col("_unknown"), empty).alias("unknown_product_ids"),
        reason.alias("reason"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("candidate_count"),
    )

