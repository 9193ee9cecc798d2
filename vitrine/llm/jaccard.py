"""Find all texts that share most of their word n-grams, by a token-group matrix.

Similar documents are put into groups around a hub, the document that most others resemble. A group keeps
the union of its members' shingles with how many members have each. A member's overlap with that union,
without its own part, bounds its overlap with any other member. So one look at the union rules out a member
that cannot be linked, and only members that pass are compared with the group's documents one by one.

Documents meet in a group when they share a band of min-hashes. The number of bands follows from the threshold,
so that a pair which just meets it is missed with a probability below ``MISSED``. All links are decided on whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest, xxh64_intdigest

from vitrine.llm.components import components
from vitrine.llm.storage import read, stored

MISSED = 1e-9
BAND_ROWS = 4
#: Shingles that one task compares at a time. Larger groups are split.
GROUP_SHINGLES = 500_000


def shingles(text: str, words: int) -> np.ndarray:
    """Distinct ``words``-word shingles of a lower-cased (A-Z) text, as sorted 64-bit hashes.

    A text with fewer words has one shingle, the whole sequence. One without words has none.
    """
    found = text.encode().lower().split()
    if len(found) < words:
        return np.array([xxh64_intdigest(b" ".join(found), len(found))] if found else [], np.uint64)
    each = np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))
    mixed = np.zeros(len(found) - words + 1, np.uint64)
    for k in range(words):
        mixed = (mixed ^ each[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def band_count(percent: int) -> int:
    """Bands needed so that a pair at the threshold is missed with a probability below ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def _bands(own: np.ndarray, bands: int) -> list[int]:
    """A key for each band of min-hashes."""
    random = np.random.default_rng(7).integers(0, 2**32, (2, bands * BAND_ROWS, 1), np.uint32)
    low = np.full(bands * BAND_ROWS, 2**32 - 1, np.uint32)
    high = (own >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(high), 4096):
        low = np.minimum(low, ((high[start : start + 4096] ^ random[0]) * (random[1] | 1)).min(axis=1))
    return [xxh3_64_intdigest(row.tobytes(), k) - 2**63 for k, row in enumerate(low.reshape(bands, -1))]


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, print, bands``; texts with equal sets have equal prints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py() or "", words) for text in batch[1]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch[0],
                    pa.array(map(len, sets), pa.int64()),
                    pa.array((xxh3_128_digest(s.tobytes()) for s in sets), pa.binary()),
                    pa.array((_bands(s, band_count(percent)) if len(s) else [] for s in sets), pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "print", "bands"],
            )

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInArrow(run, "doc_id long, n_shingles long, print binary, bands array<long>")


def _groups(sets: DataFrame) -> DataFrame:
    """Groups of similar documents: ``id, hub``, for each hub that a document shares a band with.

    A band's hub is its member with the most company over all bands. In a family of copies, that is the original.
    """
    bands = sets.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("company")).where("company > 1")
    members = stored(bands.join(shared, "band"))
    company = members.groupBy("id").agg(F.sum("company").alias("company"))
    known = members.select("id", "band").join(company, "id")
    hubs = known.groupBy("band").agg(F.max(F.struct("company", -F.col("id"))).alias("hub"))
    pairs = known.join(hubs, "band").select("id", (-F.col("hub.col2")).alias("hub")).distinct()
    return stored(pairs.where("id <> hub"))


def _contents(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """Shingle sets of the documents in ``ids``: ``id, n, shingles`` as packed 64-bit numbers.

    The ids are a share of the corpus, so they are never broadcast, at no size. The sets are bucketed by id:
    every later join brings group members to them, and the sets stay where they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py() or "", words) for text in batch[1]]
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(map(len, sets), pa.int64()), pa.array((s.tobytes() for s in sets), pa.binary())],
                ["id", "n", "shingles"],
            )

    wanted = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(
        ids.hint("merge"), "id", "left_semi"
    )
    return stored(wanted.mapInArrow(run, "id long, n long, shingles binary"), by="id")


def _numbers(packed: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in packed.to_pylist()]


def _apart(df: DataFrame) -> DataFrame:
    """``df`` with columns of its own, so that it can be grouped with a frame from the same table."""
    return df.toDF(*df.columns)


def _against_hub(percent: int):
    def run(members: pa.Table, hubs: pa.Table) -> pa.Table:
        """Compare members with their hub. ``rest`` holds what a member has and the hub lacks."""
        hub = _numbers(hubs["shingles"])[0]
        found = {"hub": [], "id": [], "n": [], "common": [], "linked": [], "rest": []}
        for one, own in zip(members["id"].to_pylist(), _numbers(members["shingles"])):
            at = np.searchsorted(hub, own)
            inside = hub[np.minimum(at, len(hub) - 1)] == own
            common = int(inside.sum())
            row = (
                hubs["id"][0].as_py(),
                one,
                len(own),
                common,
                100 * common >= percent * (len(own) + len(hub) - common),
                own[~inside].view(np.int64),
            )
            for name, value in zip(found, row):
                found[name].append(value)
        return pa.table({name: pa.array(v, pa.list_(pa.int64())) if name == "rest" else v for name, v in found.items()})

    return run


def _inside_group(percent: int):
    def run(members: pa.Table, asked: pa.Table) -> pa.Table:
        """Compare the members that passed the bound with all members, and keep links that join something new."""
        ids, sets = members["id"].to_numpy(), _numbers(members["shingles"])
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        above = dict(zip(ids.tolist(), ids.tolist()))

        def top(x: int) -> int:
            while above.setdefault(x, x) != x:
                above[x] = x = above[above[x]]
            return x

        linked = ids[members["linked"].to_numpy(zero_copy_only=False)].tolist()
        for one in linked:  # all linked to the hub already
            above[one] = linked[0]
        links = []
        for one, own in zip(asked["id"].to_pylist(), _numbers(asked["shingles"])):
            at = np.minimum(np.searchsorted(own, tokens), len(own) - 1)
            common = np.bincount(owner[own[at] == tokens], minlength=len(sets))
            for other in ids[100 * common >= percent * (len(own) + sizes - common)].tolist():
                if top(one) != top(other):
                    above[top(one)] = top(other)
                    links.append((one, other))
        return pa.table({name: pa.array([x[k] for x in links], pa.int64()) for k, name in enumerate("ab")})

    return run


def _links(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all similar documents of each group."""
    contents = _contents(docs, groups.select("id").union(groups.select("hub")).distinct(), words)
    sized = groups.join(contents.select("id", "n"), "id")
    parts = stored(sized.groupBy("hub").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).cast("int").alias("parts")))
    members = groups.join(contents.select("id", "shingles"), "id")
    dealt = members.join(parts, "hub").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    hubs = contents.join(parts.withColumnRenamed("hub", "id"), "id").select(
        F.col("id").alias("hub"), "id", "shingles", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    compared = stored(
        dealt.select("hub", "part", "id", "shingles")
        .groupBy("hub", "part")
        .cogroup(_apart(hubs).groupBy("hub", "part"))
        .applyInArrow(_against_hub(percent), "hub long, id long, n long, common long, linked boolean, rest array<long>")
    )
    # The union of each group that still has members to place, beyond the hub's own shingles.
    open_hubs = compared.groupBy("hub").agg(F.count("*").alias("members"), F.count_if(~F.col("linked")).alias("left"))
    open_hubs = open_hubs.where("members > 1 and left > 0").select("hub")
    others = compared.join(open_hubs, "hub").select("hub", "id", "n", "common", "linked", F.explode_outer("rest").alias("shingle"))
    union = others.groupBy("hub", "shingle").agg(F.count("*").alias("having")).where("having > 1")
    bound = (
        others.where("not linked")
        .join(union, ["hub", "shingle"], "left")
        .groupBy("hub", "id", "n", "common")
        .agg(F.count("having").alias("shared"))
    )
    passed = stored(bound.where(F.lit(100) * (F.col("common") + F.col("shared")) >= percent * F.col("n")).select("hub", "id"))
    asked = passed.join(contents.select("id", "shingles"), "id").join(parts, "hub").select(
        "hub", "id", "shingles", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    opened = (
        dealt.join(passed.select("hub").distinct(), "hub", "left_semi")
        .join(compared.select("hub", "id", "linked"), ["hub", "id"])
        .select("hub", "part", "id", "shingles", "linked")
    )
    inside = (
        opened.groupBy("hub", "part").cogroup(_apart(asked).groupBy("hub", "part")).applyInArrow(_inside_group(percent), "a long, b long")
    )
    return compared.where("linked").select(F.col("id").alias("a"), F.col("hub").alias("b")).union(inside)


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of texts linked by similarity: ``doc_id, n_shingles, component_id``, a row for each of ``docs``.

    Two documents link when the shingles they share are at least ``percent`` of those that either has.
    ``component_id`` is the smallest ``doc_id`` that links can reach. Null, empty and blank texts have no
    shingles and link with nothing. Equal sets are one document in all comparisons.
    """
    sketches = stored(_sketches(docs, words, percent))
    sets = stored(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("print")
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    )
    joined = components(_links(docs, _groups(sets), words, percent))
    classes = sets.select("print", "id").join(joined, "id", "left")
    classes = classes.select("print", F.coalesce("component_id", "id").alias("component_id"))
    return sketches.join(classes, "print", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id (null last). All columns stay.

    Every row is numbered first, so null and repeated ids are documents like others. A column named ``_row`` is reserved.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    found = similar_texts(rows.select(F.col("_row").alias("doc_id"), "text"), words, percent)
    copies = found.where("n_shingles > 0").groupBy("component_id").agg(F.count("*").alias("held")).where("held > 1")
    members = found.join(copies, "component_id").select(F.col("doc_id").alias("_row"), "component_id")
    numbered = members.join(rows.select("_row", "doc_id"), "_row")
    first = numbered.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("first"))
    left_out = numbered.join(first, "component_id").where("_row <> first._row").select("_row")
    return rows.join(left_out, "_row", "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of the whole ``documents`` table: 85 % of four-word shingles shared."""
    return similar_texts(read(spark, source_dir, "documents", "doc_id", "text"), words=4, percent=85)
