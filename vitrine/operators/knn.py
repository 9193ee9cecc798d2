"""Exact and approximate inner-product top-k between two vector tables.

Exact search keeps the items in the tasks, in slices of bounded size, and streams the
queries past them. Items lie in blocks by the length of their vectors, longest first, and a block is scored
as one matrix product. A query is done when the next block's vectors are too short to reach its top-k.
Exclusions (the anchor itself, seen or recent products) are applied before the cut, so every query still
gets its full k. Neither queries nor items are copied in a shuffle.

The approximate variant clusters items with k-means and scores each query only against the
items of its nearest clusters (an inverted-file index); the scores it returns
are still exact inner products.

Ties: scores are rounded to 9 decimals and ties broken by ``product_id``
ascending, so results do not depend on partitioning or floating-point noise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import cut

SCORE_DECIMALS = 9
# Block sizes bound the memory of one matrix product (queries x items x 8 B).
QUERY_BLOCK_ROWS = 512
ITEM_BLOCK_ROWS = 8192
# Queries of one inverted list that a task holds at a time, on average.
QUERY_GROUP_ROWS = 8192
# Bytes of items that a task holds at a time.
ITEM_SLICE_BYTES = 64 << 20
# Items that the approximate search looks at for each place of the top-k, at least.
PROBED_PER_PLACE = 20
_HITS = "query_key string, rank int, product_id string, score double"

_HIT_SCHEMA = T.StructType(
    [
        T.StructField("query_key", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def _stack(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in series])


def _hits(queries: list, products: list, scores: list) -> pd.DataFrame:
    """Hits as a frame. The types are named, since a block may have none."""
    frame = pd.DataFrame({"query_key": queries, "product_id": products, "score": scores})
    return frame.astype({"query_key": object, "product_id": object, "score": float})


def _block_topk(k: int):
    """Pandas function scoring one (query block, item block) pair."""

    def score(queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if len(queries) == 0 or len(items) == 0:
            return _hits([], [], [])
        items = items.sort_values("product_id", kind="stable").reset_index(drop=True)
        ids = items["product_id"].to_numpy()
        position = {pid: i for i, pid in enumerate(ids)}
        matrix = _stack(items["embedding"])
        qmat = _stack(queries["embedding"])
        excludes = queries["exclude"] if "exclude" in queries.columns else None
        out_q, out_p, out_s = [], [], []
        n = len(ids)
        for row, key in enumerate(queries["query_key"].to_numpy()):
            if row % QUERY_BLOCK_ROWS == 0:
                scores = np.round(qmat[row : row + QUERY_BLOCK_ROWS] @ matrix.T, SCORE_DECIMALS)
            s = scores[row % QUERY_BLOCK_ROWS]
            valid = np.ones(n, dtype=bool)
            if excludes is not None:
                ex = excludes.iloc[row]
                if ex is not None:
                    for pid in ex:
                        j = position.get(pid)
                        if j is not None:
                            valid[j] = False
            cand = np.nonzero(valid)[0]
            if len(cand) == 0:
                continue
            if len(cand) > k:
                vals = s[cand]
                threshold = np.partition(vals, len(vals) - k)[len(vals) - k]
                cand = cand[vals >= threshold]
            # Items are sorted by id, so a stable sort on -score breaks ties by id.
            order = cand[np.argsort(-s[cand], kind="stable")][:k]
            out_q.extend([key] * len(order))
            out_p.extend(ids[order].tolist())
            out_s.extend(s[order].tolist())
        return _hits(out_q, out_p, out_s)

    return score


def _fresh(queries: DataFrame, query_key: str) -> DataFrame:
    """Query columns under new attribute ids, so items and queries may share a source."""
    return queries.select(
        F.col(query_key).cast("string").alias("query_key"),
        F.col("embedding").alias("embedding"),
        *([F.col("exclude").alias("exclude")] if "exclude" in queries.columns else []),
    )


def _rank(hits: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_key").orderBy(F.col("score").desc(), F.col("product_id").asc())
    return hits.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def _blocks(n: float, per_block: int) -> int:
    return max(1, math.ceil(n / per_block))


class _Items:
    """Items of one slice, longest vectors first, in blocks."""

    def __init__(self, ids: list[str], vectors: np.ndarray):
        norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
        order = np.argsort(-norms, kind="stable")
        self.ids = np.array(ids, dtype=object)[order]
        self.vectors, self.norms = vectors[order], norms[order]
        self.name_order = np.empty(len(order), np.int64)
        self.name_order[np.argsort(self.ids, kind="stable")] = np.arange(len(order))
        self.place: dict[str, int] | None = None

    def excluded(self, names) -> list[int]:
        if self.place is None:
            self.place = {name: at for at, name in enumerate(self.ids)}
        return [self.place[name] for name in names if name in self.place]

    def top(self, queries: np.ndarray, excludes: list, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and scores of each query's best ``k`` items.

        No score exceeds the product of both norms. A block is thus skipped by every query whose
        ``k``-th score its longest vector can't reach.
        """
        lengths = np.linalg.norm(queries, axis=1)
        barred = [np.array(self.excluded(names) if names is not None else [], np.int64) for names in excludes]
        best = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        least = np.full(len(queries), -np.inf)
        for start in range(0, len(self.ids), ITEM_BLOCK_ROWS):
            reach = lengths * self.norms[start]
            open_ = np.flatnonzero(~(reach + 10.0**-SCORE_DECIMALS * (1 + reach) < least))
            if not len(open_):
                break
            block = self.vectors[start : start + ITEM_BLOCK_ROWS].astype(np.float64)
            scores = np.round(queries[open_] @ block.T, SCORE_DECIMALS)
            for query, row in zip(open_, scores):
                out = barred[query]
                if len(out):
                    row[out[(out >= start) & (out < start + len(block))] - start] = -np.inf
                found = np.flatnonzero((row >= least[query]) & (row > -np.inf))
                if len(found) > k:
                    bar = np.partition(row[found], len(found) - k)[len(found) - k]
                    found = found[row[found] >= bar]
                places = np.concatenate([best[query][0], found + start])
                values = np.concatenate([best[query][1], row[found]])
                order = np.lexsort((self.name_order[places], -values))[:k]
                best[query] = places[order], values[order]
                if len(order) == k:
                    least[query] = values[order[-1]]
        return best


def _scan(items: Broadcast, k: int):
    """Stream queries past the items that a task holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = items.value
        for batch in batches:
            for start in range(0, batch.num_rows, QUERY_BLOCK_ROWS):
                part = batch.slice(start, QUERY_BLOCK_ROWS)
                keys = part["query_key"].to_pylist()
                vectors = np.array(part["embedding"].to_pylist(), np.float64)
                best = held.top(vectors, part["exclude"].to_pylist(), k)
                sizes = [len(places) for places, _ in best]
                places = np.concatenate([places for places, _ in best])
                yield pa.record_batch(
                    {
                        "query_key": pa.array(np.repeat(np.array(keys, object), sizes), pa.string()),
                        "rank": pa.array(np.concatenate([np.arange(1, n + 1) for n in sizes]), pa.int32()),
                        "product_id": pa.array(held.ids[places], pa.string()),
                        "score": pa.array(np.concatenate([scores for _, scores in best]), pa.float64()),
                    }
                )

    return run


def knn_join(queries: DataFrame, items: DataFrame, k: int, query_key: str = "query_key",
             slice_bytes: int = ITEM_SLICE_BYTES) -> DataFrame:
    """Exact top-k items per query by inner product.

    ``queries``: ``query_key`` (unique, any type castable to string), ``embedding``
    and optionally ``exclude array<string>`` of product ids the query must
    never return. ``items``: ``product_id``, ``embedding``, all of one length.
    Returns ``query_key, rank, product_id, score``.

    Items are sent to the tasks in slices of at most about ``slice_bytes``, and queries stay where they are. Only if there are
    several slices are their winners, ``k`` a query and slice, merged in a shuffle.
    """
    spark = queries.sparkSession
    q = _fresh(queries, query_key)
    if "exclude" not in q.columns:
        q = q.withColumn("exclude", F.lit(None).cast("array<string>"))
    it = items.select(F.col("product_id").alias("product_id"), F.col("embedding").alias("embedding"))
    size = it.agg(F.sum(F.size("embedding") * 8 + F.length("product_id") + 60)).first()[0]
    if not size:
        return _empty_hits(spark)
    slices = _blocks(size, slice_bytes)
    dealt = q.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    hits = None
    for number in range(slices):
        table = it.where(F.pmod(F.xxhash64("product_id"), F.lit(slices)) == number).toArrow()
        if not table.num_rows:
            continue
        held = _Items(table["product_id"].to_pylist(), np.array(table["embedding"].to_pylist(), np.float64))
        found = dealt.mapInArrow(_scan(spark.sparkContext.broadcast(held), k), _HITS)
        hits = found if hits is None else hits.unionByName(found)
    return hits if slices == 1 else _rank(hits.drop("rank"), k).select("query_key", "rank", "product_id", "score")


def ivf_knn_join(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    n_lists: int | None = None,
    n_probe: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Approximate top-k: k-means inverted lists, exact scores inside probed lists.

    Each query scores only the items of its ``n_probe`` nearest centroids.
    Lists larger than one block are split so no task holds an unbounded list. A query whose lists hold fewer
    than ``k`` items it may return is searched exactly.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = queries.sparkSession
    q = _fresh(queries, "query_key")
    it = items.select(F.col("product_id").alias("product_id"), F.col("embedding").alias("embedding"))
    n_items = it.count()
    n_queries = q.count()
    if n_items == 0 or n_queries == 0:
        return _empty_hits(spark)
    lists = n_lists or max(1, int(round(math.sqrt(n_items))))
    # A quarter of the lists, and more where these would hold few items for each place of the top-k.
    probe = min(lists, n_probe or max(1, math.ceil(lists / 4), math.ceil(lists * PROBED_PER_PLACE * k / n_items)))
    model = KMeans(k=lists, seed=seed, maxIter=20, featuresCol="features").fit(
        it.select(array_to_vector("embedding").alias("features"))
    )
    centroids = np.stack([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])

    def nearest(df: DataFrame, n: int) -> DataFrame:
        schema = T.StructType(df.schema.fields + [T.StructField("list_id", T.IntegerType())])
        assign = _assign_lists(centroids, n)
        return df.mapInPandas(assign, schema)

    it_l = nearest(it, 1)
    sizes = it_l.groupBy("list_id").count().collect()
    subs = {r["list_id"]: _blocks(r["count"], ITEM_BLOCK_ROWS) for r in sizes}
    sub_df = spark.createDataFrame(
        [(lid, s) for lid, s in subs.items()], "list_id int, n_sub int"
    )
    # A list is probed by a share of all queries, so these are dealt to groups and each group gets the list's items.
    groups = _blocks(n_queries * probe / lists, QUERY_GROUP_ROWS)
    it_l = it_l.join(F.broadcast(sub_df), "list_id").withColumn(
        "i_block", F.pmod(F.xxhash64("product_id"), F.col("n_sub"))
    ).drop("n_sub").withColumn("q_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    q_l = (
        nearest(q, probe)
        .join(F.broadcast(sub_df), "list_id")
        .withColumn("i_block", F.explode(F.sequence(F.lit(0), F.col("n_sub") - 1)))
        .withColumn("q_group", F.pmod(F.xxhash64("query_key"), F.lit(groups)).cast("int"))
        .drop("n_sub")
    )
    hits = (
        q_l.groupBy("list_id", "i_block", "q_group")
        .cogroup(it_l.groupBy("list_id", "i_block", "q_group"))
        .applyInPandas(_block_topk(k), _HIT_SCHEMA)
    )
    ranked = cut(_rank(hits, k).select("query_key", "rank", "product_id", "score"))
    full = ranked.where(F.col("rank") == k).select("query_key")
    short = cut(q.join(full, "query_key", "left_anti"))
    if short.isEmpty():
        return ranked
    return ranked.join(full, "query_key", "left_semi").unionByName(knn_join(short, it, k))


def _assign_lists(centroids: np.ndarray, n: int):
    """Pandas function giving each row its ``n`` nearest centroids, one row each."""

    def assign(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            sims = _stack(pdf["embedding"]) @ centroids.T
            order = np.argsort(-sims, axis=1, kind="stable")[:, :n]
            reps = pdf.loc[pdf.index.repeat(order.shape[1])].reset_index(drop=True)
            reps["list_id"] = order.reshape(-1).astype("int32")
            yield reps

    return assign


def _empty_hits(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "query_key string, rank int, product_id string, score double"
    )
