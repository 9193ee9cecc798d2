"""Blending, strategy resolution, reranking features and greedy diversity.

All operators are keyed by ``request_id``: a single feed request and a whole
user base run through the same plan. Per-request pools are bounded (each
source returns at most 100 items and blended pools at most 200), so the
per-request windows and the per-request greedy step never see an unbounded
group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Retrieval sources in the fixed order used for summing and listing.
SOURCES = ["collaborative", "content", "search", "session"]
DEFAULT_SOURCE_WEIGHTS = {"collaborative": 1.0, "content": 0.9, "search": 1.3, "session": 1.2}
DEFAULT_SOURCE_K = {"collaborative": 20, "content": 12, "search": 20, "session": 20}
DEFAULT_BLENDED_K = 40
POPULARITY_LABEL = "global_popularity"
SCORE_DECIMALS = 9

# Ranking strategy presets. Column order: blended_score, search_signal,
# search_presence, session_signal, session_presence, content_signal,
# collaborative_signal, popularity_signal, multi_source_signal,
# exact_anchor_penalty, apply_top_n, type_penalty, group_penalty, max_penalty.
STRATEGY_FIELDS = [
    "blended_score",
    "search_signal",
    "search_presence",
    "session_signal",
    "session_presence",
    "content_signal",
    "collaborative_signal",
    "popularity_signal",
    "multi_source_signal",
    "exact_anchor_penalty",
    "apply_top_n",
    "type_penalty",
    "group_penalty",
    "max_penalty",
]
PRESETS = {
    "default": [1.0, 0.45, 0.15, 0.5, 0.15, 0.2, 0.15, 0.1, 0.25, 0.5, 12, 0.3, 0.12, 0.9],
    "search_intent_boosted": [1.0, 0.85, 0.3, 0.3, 0.08, 0.2, 0.1, 0.05, 0.2, 0.6, 10, 0.25, 0.1, 0.75],
    "session_boosted": [1.0, 0.25, 0.05, 0.9, 0.35, 0.25, 0.12, 0.05, 0.25, 0.5, 12, 0.3, 0.12, 0.9],
    "diversity_boosted": [0.95, 0.35, 0.1, 0.4, 0.12, 0.18, 0.12, 0.08, 0.25, 0.5, 16, 0.5, 0.2, 1.2],
}
STRATEGY_NAMES = list(PRESETS)
OVERRIDE_FIELDS = [
    "blended_score",
    "search_signal",
    "session_signal",
    "apply_top_n",
    "type_penalty",
    "group_penalty",
    "max_penalty",
]


def _preset_column(field: str, strategy: F.Column) -> F.Column:
    """Preset value of ``field`` for a resolved strategy name, as an expression."""
    i = STRATEGY_FIELDS.index(field)
    kind = "int" if field == "apply_top_n" else "double"
    mapping = F.create_map(
        *[x for name, vals in PRESETS.items() for x in (F.lit(name), F.lit(vals[i]).cast(kind))]
    )
    return F.element_at(mapping, strategy)


def resolve_strategy(requests: DataFrame, strict: bool = False) -> DataFrame:
    """Each request's strategy settings: preset, then non-null overrides.

    ``requests`` needs ``request_id`` and ``ranking_strategy``; optional
    ``reranking_overrides`` struct and ``reranked_k`` / ``blended_k``.
    An unknown name resolves to ``default`` with ``used_fallback`` unless
    ``strict``, where the caller must check names up front.
    """
    name = F.regexp_replace(F.col("ranking_strategy"), r"(?U)^\s+|\s+$", "")
    known = name.isin(STRATEGY_NAMES)
    resolved = F.when(known, name).otherwise(F.lit("default"))
    cols = requests.columns
    out = requests.withColumn("strategy", resolved).withColumn(
        "used_fallback", F.coalesce(~known, F.lit(True))
    )
    for field in STRATEGY_FIELDS:
        value = _preset_column(field, F.col("strategy"))
        if "reranking_overrides" in cols and field in OVERRIDE_FIELDS:
            value = F.coalesce(F.col(f"reranking_overrides.{field}"), value)
        out = out.withColumn(field, value)
    rk = [F.col(c) for c in ("reranked_k", "blended_k") if c in cols]
    out = out.withColumn("reranked_k", F.coalesce(*rk, F.lit(DEFAULT_BLENDED_K)))
    return out.select(
        "request_id", "strategy", "used_fallback", *STRATEGY_FIELDS, "reranked_k"
    )


def normalize_scores(candidates: DataFrame) -> DataFrame:
    """Min-max normalise ``raw_score`` within (request, source); all-equal gives 1.0."""
    w = Window.partitionBy("request_id", "source")
    lo, hi = F.min("raw_score").over(w), F.max("raw_score").over(w)
    return candidates.withColumn(
        "norm_score",
        F.when(hi == lo, F.lit(1.0)).otherwise((F.col("raw_score") - lo) / (hi - lo)),
    )


def blend(candidates: DataFrame, context: DataFrame) -> DataFrame:
    """Blend per-source candidates into one ranked pool per request.

    ``candidates``: ``request_id, source, source_rank, product_id, raw_score``
    and optional ``score_label``. ``context``: ``request_id``, one
    ``weight_<source>`` per source and ``blended_k``.
    Returns one row per kept (request, product) with ``position``,
    ``blended_score``, ``source_count``, ``sources``, ``best_rank`` and per
    source ``norm_<source>``, ``weighted_<source>``, plus
    ``collaborative_label``.
    """
    if "score_label" not in candidates.columns:
        candidates = candidates.withColumn("score_label", F.col("source"))
    # All steps below work within a request, so the candidates are shuffled once.
    norm = normalize_scores(candidates.repartition("request_id")).join(
        context.select("request_id", *[f"weight_{s}" for s in SOURCES], "blended_k"),
        "request_id",
    )
    weight = F.coalesce(
        *[F.when(F.col("source") == s, F.col(f"weight_{s}")) for s in SOURCES]
    )
    norm = norm.withColumn("weighted", weight * F.col("norm_score"))
    aggs = []
    for s in SOURCES:
        here = F.col("source") == s
        aggs += [
            F.max(F.when(here, F.col("norm_score"))).alias(f"norm_{s}"),
            F.max(F.when(here, F.col("weighted"))).alias(f"weighted_{s}"),
        ]
    merged = norm.groupBy("request_id", "product_id").agg(
        *aggs,
        F.count(F.lit(1)).cast("int").alias("source_count"),
        F.min("source_rank").alias("best_rank"),
        F.max(F.when(F.col("source") == "collaborative", F.col("score_label"))).alias(
            "collaborative_label"
        ),
        F.first("blended_k").alias("blended_k"),
    )
    total = F.lit(0.0)
    for s in SOURCES:
        total = total + F.coalesce(F.col(f"weighted_{s}"), F.lit(0.0))
    merged = merged.withColumn("blended_score", total).withColumn(
        "sources",
        F.filter(
            F.array(*[F.when(F.col(f"norm_{s}").isNotNull(), F.lit(s)) for s in SOURCES]),
            lambda x: x.isNotNull(),
        ),
    )
    w = Window.partitionBy("request_id").orderBy(
        F.round("blended_score", SCORE_DECIMALS).desc(),
        F.col("source_count").desc(),
        F.col("best_rank").asc(),
        F.col("product_id").asc(),
    )
    ranked = merged.withColumn("position", F.row_number().over(w))
    return ranked.filter(F.col("position") <= F.col("blended_k")).drop("blended_k")


def rerank_features(pool: DataFrame, context: DataFrame, strategies: DataFrame) -> DataFrame:
    """The ten ranking features and the weighted base score of each pooled item.

    ``context``: ``request_id, has_query, has_session_context,
    anchor_product_id``. ``strategies``: output of :func:`resolve_strategy`.
    """
    ctx = context.select("request_id", "has_query", "has_session_context", "anchor_product_id")
    strat = strategies.select(
        "request_id",
        "strategy",
        *[F.col(f).alias(f"w_{f}") for f in STRATEGY_FIELDS],
        "reranked_k",
    )
    df = pool.join(ctx, "request_id").join(strat, "request_id")
    signal = {s: F.coalesce(F.col(f"norm_{s}"), F.lit(0.0)) for s in SOURCES}
    df = df.select(
        "*",
        signal["search"].alias("search_signal_f"),
        signal["session"].alias("session_signal_f"),
        signal["content"].alias("content_signal_f"),
        signal["collaborative"].alias("collaborative_signal_f"),
        F.when(
            F.col("collaborative_label") == POPULARITY_LABEL, signal["collaborative"]
        ).otherwise(F.lit(0.0)).alias("popularity_signal_f"),
        F.when(F.col("has_query") & (signal["search"] > 0), 1.0).otherwise(0.0).alias(
            "search_presence_f"
        ),
        F.when(F.col("has_session_context") & (signal["session"] > 0), 1.0)
        .otherwise(0.0)
        .alias("session_presence_f"),
        (F.least(F.col("source_count") - 1, F.lit(3)) / F.lit(3.0)).alias("multi_source_signal_f"),
        F.when(
            F.col("anchor_product_id").isNotNull()
            & (F.col("product_id") == F.col("anchor_product_id")),
            1.0,
        )
        .otherwise(0.0)
        .alias("exact_anchor_penalty_f"),
    )
    # Summed in a fixed order so equal inputs give bit-identical scores.
    terms = [
        ("blended_score", "blended_score"),
        ("search_signal", "search_signal_f"),
        ("search_presence", "search_presence_f"),
        ("session_signal", "session_signal_f"),
        ("session_presence", "session_presence_f"),
        ("content_signal", "content_signal_f"),
        ("collaborative_signal", "collaborative_signal_f"),
        ("popularity_signal", "popularity_signal_f"),
        ("multi_source_signal", "multi_source_signal_f"),
    ]
    base = None
    for weight, feature in terms:
        term = F.col(f"w_{weight}") * F.col(feature)
        base = term if base is None else base + term
    base = base - F.col("w_exact_anchor_penalty") * F.col("exact_anchor_penalty_f")
    return df.withColumn("base_score", base)


FEATURE_COLUMNS = [
    "search_signal",
    "session_signal",
    "content_signal",
    "collaborative_signal",
    "popularity_signal",
    "search_presence",
    "session_presence",
    "multi_source_signal",
    "exact_anchor_penalty",
]


def feature_view(features: DataFrame) -> DataFrame:
    """Features under their public names, one row per pooled item."""
    return features.select(
        "request_id",
        "product_id",
        "blended_score",
        *[F.col(f"{c}_f").alias(c) for c in FEATURE_COLUMNS],
        "base_score",
    )


#: What later steps need of a ranked item besides its place.
CARRIED = [
    "base_score",
    "blended_score",
    "strategy",
    "collaborative_label",
    *[f"norm_{s}" for s in SOURCES],
    *[f"weighted_{s}" for s in SOURCES],
]
_PENALTIES = ["apply_top_n", "type_penalty", "group_penalty", "max_penalty"]

_DIVERSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("final_score", T.DoubleType()),
        T.StructField("diversity_penalty", T.DoubleType()),
        T.StructField("type_repeat_count", T.IntegerType()),
        T.StructField("group_repeat_count", T.IntegerType()),
        T.StructField("pool_size", T.IntegerType()),
    ]
)


#: Items whose pools are reranked together, about.
BATCH_ITEMS = 40_000


def _codes(values: pd.Series) -> np.ndarray:
    """Integer code per non-blank value (stripped), -1 for blank or null."""
    text = values.str.strip()
    return pd.factorize(text.where(text != ""))[0]


def _greedy(pdf: pd.DataFrame, carried: Sequence[str]) -> pd.DataFrame:
    """Greedy diversity for the pools of many requests, one position of all of them at a time."""
    pdf = pdf.assign(type_code=_codes(pdf["product_type_name"]), group_code=_codes(pdf["product_group_name"]))
    # In this order, the first of several equally good items is the one to take.
    pdf = pdf.sort_values(
        ["request_id", "base_score", "blended_score", "product_id"], ascending=[True, False, False, True], kind="stable"
    )
    row = pd.factorize(pdf["request_id"])[0]
    first = np.flatnonzero(np.diff(row, prepend=-1))
    sizes = np.diff(first, append=len(row))
    column = np.arange(len(row)) - np.repeat(first, sizes)
    shape = (len(first), sizes.max())

    def grid(name: str, empty: float, kind: type) -> np.ndarray:
        out = np.full(shape, empty, kind)
        out[row, column] = pdf[name].to_numpy()
        return out

    def setting(name: str, kind: type = np.float64) -> np.ndarray:
        return pdf[name].fillna(0).to_numpy(kind)[first]

    base = grid("base_score", -np.inf, np.float64)
    kinds = [grid("type_code", -1, np.int64), grid("group_code", -1, np.int64)]
    penalties = [setting("type_penalty")[:, None], setting("group_penalty")[:, None]]
    most, keep = setting("max_penalty")[:, None], np.minimum(sizes, setting("reranked_k", np.int64))
    steps = np.minimum(setting("apply_top_n", np.int64), keep)
    # Blank values count in a last slot, which is never raised.
    taken = [np.zeros((shape[0], codes.max(initial=-1) + 2), np.int64) for codes in kinds]
    position, penalty = np.zeros(shape, np.int64), np.zeros(shape)
    repeats = [np.zeros(shape, np.int64), np.zeros(shape, np.int64)]
    for step in range(steps.max(initial=0)):
        live = np.flatnonzero(steps > step)
        held = [np.take_along_axis(count[live], codes[live], axis=1) for count, codes in zip(taken, kinds)]
        cost = np.minimum(held[0] * penalties[0][live] + held[1] * penalties[1][live], most[live])
        best = np.where(position[live] > 0, -np.inf, base[live] - cost).argmax(axis=1)
        at = np.arange(len(live))
        position[live, best], penalty[live, best] = step + 1, cost[at, best]
        for count, codes, seen, repeat in zip(taken, kinds, held, repeats):
            repeat[live, best] = seen[at, best]
            code = codes[live, best]
            count[live[code >= 0], code[code >= 0]] += 1
    # Past apply_top_n there is no penalty, and the rest keeps its order.
    rest = position == 0
    position[rest] = (np.cumsum(rest, axis=1) + steps[:, None])[rest]
    place = position[row, column]
    chosen = place <= keep[row]
    return pd.DataFrame(
        {
            "request_id": pdf["request_id"].to_numpy()[chosen],
            "product_id": pdf["product_id"].to_numpy()[chosen],
            "position": place[chosen].astype(np.int32),
            "final_score": (base - penalty)[row, column][chosen],
            "diversity_penalty": penalty[row, column][chosen],
            "type_repeat_count": repeats[0][row, column][chosen].astype(np.int32),
            "group_repeat_count": repeats[1][row, column][chosen].astype(np.int32),
            "pool_size": sizes[row][chosen].astype(np.int32),
            **{name: pdf[name].to_numpy()[chosen] for name in carried},
        }
    )


def _rerank(carried: Sequence[str]):
    """Rerank a stream of items in which each request's pool lies together."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            held.append(frame)
            size += len(frame)
            if size < BATCH_ITEMS:
                continue
            items = pd.concat(held, ignore_index=True)
            # The last pool may go on in the next frame.
            unfinished = items["request_id"] == items["request_id"].iloc[-1]
            if not unfinished.all():
                yield _greedy(items[~unfinished], carried)
            held, size = [items[unfinished]], int(unfinished.sum())
        if size:
            yield _greedy(pd.concat(held, ignore_index=True), carried)

    return run


def diversify(features: DataFrame, products: DataFrame, places_only: bool = False,
              context_columns: Sequence[str] = ()) -> DataFrame:
    """Greedy diversity rerank per request, cut to ``reranked_k``.

    The greedy choice at each position depends on all earlier choices, so no
    window can express it. Each task takes its requests' bounded pools in turn, about ``BATCH_ITEMS`` items
    together. Features that are already dealt by request aren't shuffled again. What later steps need of an item
    goes along, and so do ``context_columns`` of the features; with ``places_only`` the scores per source don't.
    ``pool_size`` is the number of items that a request's list was chosen from.
    """
    cat = products.select("product_id", "product_type_name", "product_group_name")
    carried = [*(["base_score", "blended_score"] if places_only else CARRIED), *context_columns]
    inp = features.select(
        "request_id",
        "product_id",
        *carried,
        *[F.col(f"w_{name}").alias(name) for name in _PENALTIES],
        "reranked_k",
    ).join(cat, "product_id", "left")
    schema = T.StructType(_DIVERSE_SCHEMA.fields + [features.schema[name] for name in carried])
    ranked = inp.repartition("request_id").sortWithinPartitions("request_id").mapInPandas(_rerank(carried), schema)
    if places_only:
        return ranked
    used = F.array(*[F.when(F.col(f"norm_{s}").isNotNull(), F.lit(s)) for s in SOURCES])
    return ranked.withColumn("sources", F.array_compact(used))
