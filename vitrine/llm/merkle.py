"""A manifest of a dataset: hash trees whose parents keep the hash state before each child.

Each source has a tree over its documents in order of id, and one more tree joins the sources. A parent hashes up
to 16 children one after the other and keeps a copy of its hash state before each. So a changed document is checked
against the root by resuming the kept state of each ancestor with the new digest and the siblings to the right of it alone.

A large tree is worked on in spans of three levels. A task holds one span, at most 4,096 nodes, whatever the size of the
source. First the spans are hashed upwards until each tree has one node. Then each span learns what lies
above it, so that all its nodes can be proved without looking elsewhere.
"""

from __future__ import annotations

import string
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.numbering import numbered
from vitrine.llm.storage import read, stored

FAN = 16
LEVELS = 3
SPAN = FAN**LEVELS
DIGEST = 64

NODE = "tree string, position long, total long, digest string"
#: What lies above a node: for each level the siblings left and right of its ancestor, then the tree's root.
ABOVE = "tree string, position long, above array<struct<left: string, right: string>>, subroot string, root string"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 in hex of a row's values, each with its length in bytes, so that no two rows read alike. ``-`` is null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _height(nodes: int) -> int:
    """Levels above ``nodes`` nodes until one remains."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN), levels + 1
    return levels


class Span:
    """Up to three levels of a tree, with the hash state that each parent had before each child."""

    def __init__(self, digests: list[str], total: int):
        self.rows, self.states = [], []
        for _ in range(min(LEVELS, _height(total))):
            parents, states = [], []
            for start in range(0, len(digests), FAN):
                parent = sha256()
                for digest in digests[start : start + FAN]:
                    states.append(parent.copy())
                    parent.update(digest.encode())
                parents.append(parent.hexdigest())
            self.rows.append("".join(digests))
            self.states.append(states)
            digests = parents
        self.top = digests[0]

    def siblings(self, slot: int) -> list[tuple[str, str]]:
        """Digests left and right of a node and of its ancestors, level by level."""
        found = []
        for row in self.rows:
            start = slot // FAN * FAN
            found.append((row[start * DIGEST : slot * DIGEST], row[(slot + 1) * DIGEST : (start + FAN) * DIGEST]))
            slot //= FAN
        return found

    def replaced(self, slot: int, digest: str, siblings: list[tuple[str, str]]) -> str:
        """The top with another digest in ``slot``: kept states go on with it and with what is right of it."""
        for states, (_, right) in zip(self.states, siblings):
            state = states[slot].copy()
            state.update((digest + right).encode())
            digest, slot = state.hexdigest(), slot // FAN
        return digest


def _span(nodes: pa.Table) -> tuple[Span, pa.Table]:
    nodes = nodes.sort_by("position")
    return Span(nodes["digest"].to_pylist(), nodes["total"][0].as_py()), nodes


def _top(nodes: pa.Table) -> pa.Table:
    span, nodes = _span(nodes)
    total = nodes["total"][0].as_py()
    return pa.table(
        {
            "tree": [nodes["tree"][0].as_py()],
            "position": pa.array([nodes["position"][0].as_py() // SPAN], pa.int64()),
            "total": pa.array([-(-total // SPAN)], pa.int64()),
            "digest": [span.top],
        }
    )


def _above(nodes: pa.Table, top: pa.Table) -> pa.Table:
    """What lies above each node of a span, given what lies above its top."""
    span, nodes = _span(nodes)
    higher = top["above"][0].as_py()
    above = [
        [{"left": left, "right": right} for left, right in span.siblings(slot)] + higher for slot in range(len(nodes))
    ]
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return pa.table(
        {
            "tree": nodes["tree"],
            "position": nodes["position"],
            "above": pa.array(above, kind),
            "subroot": [top["subroot"][0].as_py()] * len(nodes),
            "root": [top["root"][0].as_py()] * len(nodes),
        }
    )


def _proofs(leaves: pa.Table, top: pa.Table) -> pa.Table:
    """Proof of each leaf of a span, and the root that its claimed digest leads to."""
    span, leaves = _span(leaves)
    higher = [(sha256(step["left"].encode()), step["right"]) for step in top["above"][0].as_py()]
    tail = "".join(step["left"] + step["right"] for step in top["above"][0].as_py())
    proofs, folded = [], []
    for slot, claimed in enumerate(leaves["claimed"].to_pylist()):
        siblings = span.siblings(slot)
        digest = span.replaced(slot, claimed, siblings)
        for before, right in higher:
            state = before.copy()
            state.update((digest + right).encode())
            digest = state.hexdigest()
        proofs.append("".join(left + right for left, right in siblings) + tail)
        folded.append(digest)
    return pa.table(
        {
            "doc_id": leaves["doc_id"],
            "leaf": leaves["digest"],
            "subroot": [top["subroot"][0].as_py()] * len(leaves),
            "root": [top["root"][0].as_py()] * len(leaves),
            "proof": proofs,
            "folded_root": folded,
        }
    )


def _spans(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("position") / SPAN).alias("span"))


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the tops of its spans, their tops and so on, until each tree has one node."""
    tiers = [nodes]
    while (tiers[-1].agg(F.max("total")).first()[0] or 1) > 1:
        tiers.append(stored(_spans(tiers[-1].select("tree", "position", "total", "digest")).applyInArrow(_top, NODE)))
    return tiers


def _descend(nodes: DataFrame, above: DataFrame, work, schema: str) -> DataFrame:
    return _spans(nodes).cogroup(above.groupBy("tree", "position")).applyInArrow(work, schema)


def proved_leaves(leaves: DataFrame) -> DataFrame:
    """Proof of every leaf: ``doc_id, leaf, subroot, root, proof, folded_root``.

    ``leaves`` has ``tree`` (string, not null), ``doc_id``, ``digest`` (hex) and ``claimed``, the digest to check against the
    manifest. ``proof`` joins the siblings' digests from the leaf up, left to right. ``folded_root`` equals ``root``
    if and only if the claimed digest is the leaf's own. Leaves of a tree go by ``doc_id`` (null first), then digest; trees by name.
    """
    leaves = stored(numbered(leaves, "tree", "doc_id", "digest", "claimed"))
    trees = _tiers(leaves)
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = stored(numbered(subroots, "tree", "name"))
    joined = _tiers(subroots)
    above = joined[-1].select(
        "tree",
        F.lit(0).cast("long").alias("position"),
        F.array().cast("array<struct<left: string, right: string>>").alias("above"),
        F.lit("").alias("subroot"),
        F.col("digest").alias("root"),
    )
    for tier in reversed(joined[:-1]):
        above = stored(_descend(tier.select("tree", "position", "total", "digest"), above, _above, ABOVE))
    above = above.join(subroots.select("position", "name", "digest"), "position").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "above", F.col("digest").alias("subroot"), "root"
    )
    for tier in reversed(trees[1:-1]):
        above = stored(_descend(tier, above, _above, ABOVE))
    return _descend(
        leaves, above, _proofs, f"doc_id {leaves.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, root string, proof string, folded_root string"
    )


def document_leaves(docs: DataFrame, changed: Column) -> DataFrame:
    """Leaves of a documents table, one tree for each source, null first.

    Where ``changed`` is true, the claimed digest is that of the row with its text's A-Z lower-cased.
    Columns other than ``doc_id, source, lang, n_chars, text`` don't count.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    row = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    digest = leaf_digest(*row, F.col("text"))
    return docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")).alias("tree"),
        "doc_id",
        digest.alias("digest"),
        F.when(changed, leaf_digest(*row, lowered)).otherwise(digest).alias("claimed"),
    )


def checked_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest of the whole ``documents`` table, and what it says when every fifth text is changed in letter case."""
    docs = read(spark, source_dir, "documents", "doc_id", "source", "lang", "n_chars", "text")
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return proved_leaves(stored(document_leaves(docs, changed))).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2("proof", 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
