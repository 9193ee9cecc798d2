"""Ranked search of words in texts, by best-first splitting of document intervals.

The index holds blocks of documents. In a block, each term has a posting list in document order, with the term's
impact on each document's score. Sparse tables over the lists give the greatest impact within any interval
of documents in one step, and the sum of these over a query's terms bounds every score in the interval. The search opens
the interval with the highest bound, scores the document where the greatest impact lies, and splits the interval there. It
ends when no bound reaches the ``k`` best scores found so far, so the result is exact.

Queries go to the tasks in batches of bounded size, and each batch meets every block.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.storage import partitions, read, stored

#: A block is closed when it holds this many documents or words. Its postings then fit a task many times over.
BLOCK_DOCS = 1 << 14
BLOCK_WORDS = 1 << 22
#: Distinct terms of the queries that are sent out at once, counted once for each query.
BATCH_TERMS = 1_000_000
#: Intervals opened in one step, the most promising first.
STEP = 256

#: Bytes of lower-case terms: digits, letters and everything beyond ASCII. The others become spaces.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_NO_ID = np.iinfo(np.int64).min

#: One row for each term of a block, with document numbers in the block and counts as 32-bit integers. The row
#: without a term lists the documents' ids (64 bits) and numbers of terms.
INDEX = "block long, term string, docs binary, counts binary, n_docs long, n_terms long"


def terms(text: str | bytes | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters and digits and of all characters beyond ASCII, A-Z lower-cased."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(_TERM_BYTES).split()


class _Block:
    def __init__(self):
        self.numbers = defaultdict(itertools.count().__next__)
        self.ids, self.lengths, self.words = [], [], []
        self.size = 0

    def add(self, doc_id: int | None, text: bytes | None) -> None:
        found = terms(text)
        self.ids.append(_NO_ID if doc_id is None else doc_id)
        self.lengths.append(len(found))
        self.words.append(np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found)))
        self.size += len(found)

    def full(self) -> bool:
        return len(self.ids) >= BLOCK_DOCS or self.size >= BLOCK_WORDS

    def rows(self, block: int) -> pa.RecordBatch:
        ids, lengths = np.array(self.ids, np.int64), np.array(self.lengths, np.int64)
        order = np.argsort(ids, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        pairs = np.concatenate(self.words) * len(ids) + np.repeat(place, lengths)
        pairs, counts = np.unique(pairs, return_counts=True)
        docs, counts = (pairs % len(ids)).astype("<i4"), counts.astype("<i4")
        ends = np.searchsorted(pairs, np.arange(len(self.numbers) + 1) * len(ids))
        lists = [(docs[a:b].tobytes(), counts[a:b].tobytes()) for a, b in itertools.pairwise(ends.tolist())]
        lists.append((ids[order].tobytes(), lengths[order].astype("<i4").tobytes()))
        size = len(lists)
        return pa.record_batch(
            {
                "block": pa.array([block] * size, pa.int64()),
                "term": pa.array([term.decode() for term in self.numbers] + [None], pa.string()),
                "docs": pa.array([docs for docs, _ in lists], pa.binary()),
                "counts": pa.array([counts for _, counts in lists], pa.binary()),
                "n_docs": pa.array([None] * (size - 1) + [int((lengths > 0).sum())], pa.int64()),
                "n_terms": pa.array([None] * (size - 1) + [int(lengths.sum())], pa.int64()),
            }
        )


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = _Block()
    for batch in batches:
        for doc_id, text, number in zip(*(column.to_pylist() for column in batch.columns)):
            if not block.ids:
                first = number
            block.add(doc_id, text)
            if block.full():
                yield block.rows(first)
                block = _Block()
    if block.ids:
        yield block.rows(first)


def build_index(docs: DataFrame) -> DataFrame:
    """Index of the whole texts of ``docs`` (``doc_id``, ``text``), stored in the shared folder.

    Texts stay in the tasks that read them. Each row is a document of its own, even if it repeats a ``doc_id``.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.monotonically_increasing_id())
    return stored(rows.mapInArrow(_index, INDEX))


class _Search:
    """Best-first search of one block."""

    def __init__(self, lists: dict[str, tuple[bytes, bytes]], ids: np.ndarray, lengths: np.ndarray, n: int, total: int):
        self.ids, self.width = ids, len(ids)
        self.numbers = {term: number for number, term in enumerate(lists)}
        docs = [np.frombuffer(docs, "<i4") for docs, _ in lists.values()]
        self.ends = np.concatenate([[0], np.cumsum([len(d) for d in docs])]).astype(np.int64)
        docs = np.concatenate(docs).astype(np.int64)
        counts = np.frombuffer(b"".join(counts for _, counts in lists.values()), "<i4").astype(np.int64)
        spread = 50 + 50 * lengths.astype(np.int64) * n // total
        self.impact = 1_000_000_000 * counts // (1000 * counts + 20 * spread[docs])
        self.docs = docs
        self.keys = docs + np.repeat(np.arange(len(lists)), np.diff(self.ends)) * self.width
        longest = int(np.diff(self.ends).max())
        # peaks[j, p]: where the greatest of the 2 ** j impacts from p on lies, the first of equals.
        self.peaks = np.empty((longest.bit_length(), len(docs)), np.int32)
        self.peaks[0] = np.arange(len(docs))
        for level in range(1, len(self.peaks)):
            half, lower = 1 << (level - 1), self.peaks[level - 1]
            self.peaks[level] = lower
            right = lower[half:]
            self.peaks[level, :-half] = np.where(self.impact[right] > self.impact[lower[:-half]], right, lower[:-half])

    def _bounds(self, start, end, weights):
        """For intervals of postings (one row each, one column a term): the summed greatest impacts, and their top document."""
        held = end > start
        level = np.frexp(np.maximum(end - start, 1).astype(np.float64))[1] - 1
        left = self.peaks[level, np.where(held, start, 0)]
        right = self.peaks[level, np.where(held, end - (1 << level), 0)]
        peak = np.where(self.impact[right] > self.impact[left], right, left)
        value = np.where(held, self.impact[peak] * weights, 0)
        top = value.argmax(axis=1)
        return value.sum(axis=1), self.docs[peak[np.arange(len(peak)), top]]

    def best(self, query: dict[str, int], k: int, known: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The ``k`` best of ``known`` and this block's documents as (-score, id), ascending. ``query`` weighs its terms."""
        held = [(self.numbers[term], weight) for term, weight in query.items() if term in self.numbers]
        if not held:
            return known
        number, weights = np.array(held, np.int64).T
        start, end = self.ends[number][None], self.ends[number + 1][None]
        first = np.zeros(1, np.int64)
        bound, top = self._bounds(start, end, weights)
        while True:
            # Scores are above 0. Equal scores go by id, so an interval of later ids must beat the last one kept.
            least, last = (-known[-1][0], known[-1][1]) if len(known) == k else (0, _NO_ID)
            open_ = (bound > least) | ((bound == least) & (bound > 0) & (self.ids[np.minimum(first, self.width - 1)] < last))
            start, end, first, bound, top = (a[open_] for a in (start, end, first, bound, top))
            if not len(bound):
                return known
            step = np.argpartition(-bound, STEP - 1)[:STEP] if len(bound) > STEP else np.arange(len(bound))
            doc = top[step]
            place = np.searchsorted(self.keys, number * self.width + doc[:, None])
            hit = (place < end[step]) & (self.docs[np.minimum(place, len(self.docs) - 1)] == doc[:, None])
            score = np.where(hit, self.impact[np.minimum(place, len(self.docs) - 1)] * weights, 0).sum(axis=1)
            known = sorted(known + [(-s, i) for s, i in zip(score.tolist(), self.ids[doc].tolist()) if s > 0])[:k]
            rest = np.ones(len(bound), bool)
            rest[step] = False
            halves = (np.concatenate([start[step], place + hit]), np.concatenate([place, end[step]]))
            found = self._bounds(*halves, weights)
            start, end = np.concatenate([start[rest], halves[0]]), np.concatenate([end[rest], halves[1]])
            first = np.concatenate([first[rest], first[step], doc + 1])
            bound, top = np.concatenate([bound[rest], found[0]]), np.concatenate([top[rest], found[1]])


def _searcher(queries, k: int, n: int, total: int):
    """Search all blocks of a task one after the other; what one block finds raises the bar for the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in queries.value]

        def search(lists, documents):
            if lists:
                ids, lengths = np.frombuffer(documents[0], "<i8"), np.frombuffer(documents[1], "<i4")
                block = _Search(lists, ids, lengths, n, total)
                for number, query in enumerate(queries.value):
                    best[number] = block.best(query, k, best[number])

        current, lists, documents = None, {}, None
        for batch in batches:
            for block, term, docs, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if block != current:
                    search(lists, documents)
                    current, lists = block, {}
                if term is None:
                    documents = docs, counts
                else:
                    lists[term] = docs, counts
        search(lists, documents)
        rows = [(number, doc_id, -score) for number, found in enumerate(best) for score, doc_id in found]
        numbers, ids, scores = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch(
            {"query": pa.array(numbers, pa.int32()), "doc_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.int64())}
        )

    return run


def search(index: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of ``index`` for each row of ``items``: ``item_id, rank, doc_id, score``.

    A score is a sum over the item's distinct terms. Rare terms weigh more, repeats in a document count less and less,
    and long documents are damped. Only scores above 0 count, and equal scores go by ascending ``doc_id`` (null first).
    Rows of ``items`` that share an ``item_id`` are one query with the terms of all; those without terms find nothing.
    """
    spark = index.sparkSession
    n, total = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    words = F.udf(lambda text: sorted({t.decode() for t in terms(text)}), T.ArrayType(T.StringType()))
    asked = stored(items.select("item_id", F.explode(words("text")).alias("term")).distinct())
    held = index.join(asked.select("term").distinct(), "term")
    df = held.groupBy("term").agg(F.sum(F.octet_length("docs") / 4).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n or 0) + 2) / (2 * F.col("df") + 1)))
    batches = -(-asked.count() // BATCH_TERMS) or 1
    weighed = stored(
        asked.join(df, "term")
        .groupBy("item_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("term", weight.cast("long")))).alias("query"))
        .withColumn("batch", F.pmod(F.xxhash64("item_id"), F.lit(batches)))
    )
    found = None
    for batch in range(batches):
        queries = weighed.where(F.col("batch") == batch).select("item_id", "query").collect()
        if not queries:
            continue
        sent = spark.sparkContext.broadcast([row.query for row in queries])
        names = spark.createDataFrame(
            [(number, row.item_id) for number, row in enumerate(queries)],
            T.StructType([T.StructField("query", T.IntegerType()), items.schema["item_id"]]),
        )
        terms_asked = weighed.where(F.col("batch") == batch).select(F.explode(F.map_keys("query")).alias("term")).distinct()
        blocks = index.join(terms_asked, "term", "left_semi").unionByName(index.where("term IS NULL"))
        each = (
            blocks.select("block", "term", "docs", "counts")
            .repartition(partitions(spark), "block")
            .sortWithinPartitions("block")
            .mapInArrow(_searcher(sent, k, n, total), "query int, doc_id long, score long")
            .join(F.broadcast(names), "query")
        )
        found = each if found is None else found.unionByName(each)
    if found is None:
        found = items.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def similar_to_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents of the whole ``documents`` table that best match each ``benchmark`` item."""
    index = build_index(read(spark, source_dir, "documents", "doc_id", "text"))
    return search(index, read(spark, source_dir, "benchmark", "item_id", "text"), 50)
