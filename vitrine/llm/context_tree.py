"""Score texts with a byte model learnt by context-tree weighting.

Each byte is coded as eight binary decisions. For every decision and every context (up to ``DEPTH``
preceding bytes of the same text), the tree holds a Krichevsky-Trofimov (KT) estimate. A node's
weighted probability is the mean of its own estimate and the product of its children's, so a
prediction mixes all depths by how well each has coded the training texts.

Texts are taken as lower-cased words with single spaces and an end mark. Each block of documents counts
its distinct grams (a byte with its context) and deals them out by nearest context, so the
tree is built in parts. Only its two top levels, of at most 256 x 256 nodes, are put together in one
place. The grams' scores return to their blocks, which look up every byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import read, stored
from vitrine.llm.word_blocks import (
    dictionaries,
    join_blocks,
    pack,
    part_codes,
    split_blocks,
    unpack,
    unpack_words,
)

DEPTH = 5
#: Stands for the end of a text. This byte is never part of UTF-8 text.
END = b"\xfe"
_HALF = math.log(0.5)


def tokens(text: str) -> list[bytes]:
    """Lower-cased (A-Z) words between white space, then one end token."""
    return [*text.encode().lower().split(), END]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series at x + 8."""
    shift = sum(np.log(x + k) for k in range(8))
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + series - shift


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the KT estimator gives to a sequence with these counts."""
    both = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return both - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def byte_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of ``texts`` with its context, and where each text's bytes begin.

    A gram holds the byte in its lowest eight bits and the context above, nearest byte lowest. Every text
    is taken with a space before it, as context, and one after it. Nothing is known of what lies further back.
    """
    text = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8).astype(np.int64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    begins = np.cumsum(sizes) - sizes
    grams = text[1:].copy()
    for back in range(1, DEPTH + 1):
        grams[back - 1 :] |= text[: max(len(text) - back, 0)] << (8 * back)
        for far in range(back - 1):  # bytes of the text before
            at = begins + far
            at = at[far < sizes]
            grams[at] &= ~(255 << (8 * back))
    return grams, begins


def _slices(texts: Iterator[bytes], size: int = 1_000_000) -> Iterator[list[bytes]]:
    """Runs of texts with about ``size`` bytes, which bound the memory for their grams."""
    some, held = [], 0
    for text in texts:
        some.append(text)
        held += len(text)
        if held >= size:
            yield some
            some, held = [], 0
    if some:
        yield some


def _distinct(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, counts, len(found)).astype(np.int64)


def part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part of the tree that holds a gram, by its two nearest context bytes."""
    return ((grams >> 8) & 65535) * 40503 % 65521 % parts


def _gram_rows(texts: Iterator[list[bytes]], counted: list[bool], parts: int) -> Iterator[dict]:
    """A block's distinct grams with their uses in training texts, dealt out by part of the tree."""
    found, uses, done = [], [], 0
    for some in _slices(b" ".join(words) for words in texts):
        grams, begins = byte_grams(some)
        train = np.array(counted[done : done + len(some)], bool)
        learnt = np.repeat(train, np.diff(begins, append=len(grams)))
        done += len(some)
        for own, use in ((grams[learnt], 1), (grams[~learnt], 0)):
            distinct, n = np.unique(own, return_counts=True)
            found.append(distinct)
            uses.append(n * use)
    grams, n = _distinct(np.concatenate(found), np.concatenate(uses))
    part = part_of(grams, parts)
    for k in np.unique(part):
        own = part == k
        yield {"bucket": -1 - int(k), "codes": pack(np.diff(grams[own], prepend=0)), "counts": pack(n[own])}


class _Decisions:
    """The eight binary decisions of each gram, and the tree's nodes at a given context depth."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        symbol, step = (grams & 255)[:, None], np.arange(8)
        self.node = ((1 << step) | (symbol >> (8 - step))).ravel()
        self.bit = ((symbol >> (7 - step)) & 1).ravel()
        self.context = np.repeat(grams >> 8, 8)
        self.count = np.repeat(counts, 8).astype(float)

    def level(self, depth: int, below: tuple | None) -> tuple:
        """Node of each decision, a decision of each node, and the nodes' counts, estimates and weights."""
        key = ((self.context & (256**depth - 1)) << 8) | self.node
        _, first, at = np.unique(key, return_index=True, return_inverse=True)
        ones = np.bincount(at, self.count * self.bit, len(first))
        zeros = np.bincount(at, self.count, len(first)) - ones
        weight = estimate = log_kt(zeros, ones)
        if below is not None:
            children = np.bincount(at[below[1]], below[5], len(first))
            weight = _HALF + np.logaddexp(estimate, children)
        return at, first, zeros, ones, estimate, weight


def _mix(levels: list[tuple]) -> np.ndarray:
    """Probability of a one for each decision, given its nodes' values from the root to the deepest.

    A node's estimate has KT's one extra count. It is split as the shorter context predicts, and
    evenly at the root, so that a rare context starts from what is known and not from even odds.
    The estimates are then mixed from the deepest up. A context never seen in training leaves the
    prediction to the longest one that was.
    """
    own, estimates = 0.5, []
    for zeros, ones, _, _ in levels:
        own = (ones + own) / (zeros + ones + 1.0)
        estimates.append(own)
    mixed = own
    for above, below, (_, _, estimate, weight) in zip(estimates[-2::-1], levels[:0:-1], levels[-2::-1]):
        share = np.exp(_HALF + estimate - weight)
        mixed = np.where(below[0] + below[1] > 0, share * above + (1 - share) * mixed, above)
    return mixed


def _part_levels(rows: list[dict]) -> tuple[np.ndarray, list[np.ndarray], _Decisions, list[tuple]]:
    """One part of the tree: its grams, those of each block, and the nodes from the deepest up to depth 2."""
    own = [np.cumsum(unpack(row["codes"], np.int64)) for row in rows]
    grams, counts = _distinct(np.concatenate(own), np.concatenate([unpack(row["counts"], np.int64) for row in rows]))
    decisions, levels = _Decisions(grams, counts), []
    for depth in range(DEPTH, 1, -1):
        levels.append(decisions.level(depth, levels[-1] if levels else None))
    return grams, own, decisions, levels


def _part_roots(table: pa.Table) -> pa.Table:
    """Counts and weights of one part's topmost nodes."""
    _, _, decisions, levels = _part_levels(table.to_pylist())
    _, first, zeros, ones, _, weight = levels[-1]
    return pa.table(
        {"nearest": decisions.context[first] & 255, "node": decisions.node[first], "zeros": zeros, "ones": ones, "weight": weight}
    )


def _score_part(top: dict[str, np.ndarray], table: pa.Table) -> pa.Table:
    """Log10 probability of each gram of one part, mixed over all depths, for each block that has it."""
    rows = table.to_pylist()
    grams, own, decisions, levels = _part_levels(rows)
    nearest, root = top["nearest"][:, decisions.context & 255, decisions.node], top["root"][:, 0, decisions.node]
    one = _mix([root, nearest, *([x[at] for x in node] for at, _, *node in reversed(levels))])
    chance = np.where(decisions.bit == 1, one, 1 - one)
    scores = np.log10(chance).reshape(-1, 8).sum(axis=1).astype(np.float32)
    return pa.table(
        {
            "block": [row["block"] for row in rows],
            "grams": [row["codes"] for row in rows],
            "scores": [pack(scores[np.searchsorted(grams, x)]) for x in own],
        }
    )


def _top_levels(parts: DataFrame) -> dict[str, np.ndarray]:
    """The tree's two top levels, from sums over the parts: at most 256 x 255 rows."""
    sums = parts.groupBy("nearest", "node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "weight"))).toPandas()
    nearest = np.zeros((3, 256, 256))
    nearest[:, sums["nearest"].to_numpy(int), sums["node"].to_numpy(int)] = sums[["zeros", "ones", "weight"]].to_numpy(float).T
    levels, children = {}, nearest[2]
    for name, (zeros, ones) in (("nearest", nearest[:2]), ("root", nearest[:2].sum(axis=1, keepdims=True))):
        estimate = log_kt(zeros, ones)
        weight = _HALF + np.logaddexp(estimate, children)
        levels[name] = np.stack([zeros, ones, estimate, weight])
        children = weight.sum(axis=0, keepdims=True)
    return levels


def _count_words(table: pa.Table) -> pa.Table:
    """Training uses of a bucket's words over all blocks, for each block that has them."""
    rows = table.to_pylist()
    known: dict[bytes, int] = {}
    places = []
    for row in rows:
        words = unpack_words(row["words"])
        places.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
    counts = np.zeros(len(known), np.int64)
    for row, at in zip(rows, places):
        counts[at] += unpack(row["counts"])
    first = [True] + [False] * (len(rows) - 1)
    return pa.table(
        {
            "block": [row["block"] for row in rows],
            "codes": [row["codes"] for row in rows],
            "words": [row["words"] for row in rows],
            "counts": [pack(counts[at]) for at in places],
            "tokens": [int(counts.sum()) * x for x in first],
            "known": [int(np.count_nonzero(counts)) * x for x in first],
        }
    )


def _score_documents(
    n_tokens: int, n_words: int, doc_ids: list, sizes: np.ndarray, codes: np.ndarray, parts: list[dict]
) -> pa.Table:
    """Sum the scores of a block's words and bytes for each document."""
    listed = [part for part in parts if part["words"] is not None]
    scored = [part for part in parts if part["words"] is None]
    own = [part_codes(part) for part in listed]
    words = np.empty(sum(map(len, own)), object)
    count = np.zeros(len(words), np.int64)
    for at, part in zip(own, listed):
        words[at] = unpack_words(part["words"])
        count[at] = unpack(part["counts"], np.int64)
    base = np.log10((count + 0.1) / (n_tokens + 0.1 * (n_words + 1)))
    doc = np.repeat(np.arange(len(sizes)), sizes)
    grams = np.concatenate([np.cumsum(unpack(part["grams"], np.int64)) for part in scored])
    order = np.argsort(grams)
    grams, scores = grams[order], np.concatenate([unpack(part["scores"], np.float32) for part in scored])[order]
    found, length = [], []
    texts = (b" ".join(words[text]) for text in np.split(codes, np.cumsum(sizes)[:-1]))
    for some in _slices(texts):
        used, begins = byte_grams(some)
        found.append(np.add.reduceat(scores[np.searchsorted(grams, used)].astype(float), begins))
        length.append(np.diff(begins, append=len(used)))
    score = np.concatenate(found)
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "n_tokens": sizes.astype(np.int64),
            "n_known": np.bincount(doc, count[codes] > 0, len(sizes)).astype(np.int64),
            "base_score": np.bincount(doc, base[codes], len(sizes)),
            "score": score,
            "bits_per_byte": -score * math.log2(10) / np.concatenate(length),
        }
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a tenth of them, by a checksum of the id. Null ids train."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under the model that its training texts give.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.
    ``base_score`` is that of smoothed word frequencies, for comparison. A null or empty text is
    scored as the end token alone. Without training texts, every binary decision has an even chance.
    """
    blocks = split_blocks(
        docs.select("doc_id", "text", (~held_out(F.col("doc_id"))).alias("counted")), tokens, _gram_rows
    )
    words = stored(
        dictionaries(blocks)
        .groupBy("bucket")
        .applyInArrow(_count_words, "block long, codes binary, words binary, counts binary, tokens long, known long")
    )
    totals = words.agg(F.sum("tokens"), F.sum("known")).first()
    n_tokens, n_words = totals[0] or 0, totals[1] or 0
    parts = blocks.where("bucket < 0").select("block", "bucket", "codes", "counts").groupBy("bucket")
    top = _top_levels(
        parts.applyInArrow(_part_roots, "nearest long, node long, zeros double, ones double, weight double")
    )

    def score_part(table: pa.Table) -> pa.Table:
        return _score_part(top, table)

    scored = parts.applyInArrow(score_part, "block long, grams binary, scores binary")
    found = join_blocks(
        blocks,
        words.drop("tokens", "known").unionByName(scored, allowMissingColumns=True),
        partial(_score_documents, n_tokens, n_words),
        "doc_id long, n_tokens long, n_known long, base_score double, score double, bits_per_byte double",
    )
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table, one row for each document."""
    return score_texts(read(spark, source_dir, "documents", "doc_id", "text"))
