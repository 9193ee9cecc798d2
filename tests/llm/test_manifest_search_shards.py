"""Dataset manifest, ranked search and sharding against plain Python versions. All texts are made up for the tests."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from vitrine.llm import merkle, ranked_search, sharding

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, shard string, position long, term string"
LONG = " ".join(f"Word{k % 700}" for k in range(30000))
TEXTS = [None, "", "  two  spaces \n", "Ab c", "aB C", "Ab c", LONG, "ÄÖ äö \x1c x", "Ωmega-point's end", "rare word two"]


def _rows():
    rows = [(k, f"s{k % 4}" if k % 3 else "hot", "en", k, TEXTS[k % len(TEXTS)]) for k in range(700)]
    rows += [(1000 + k, None, None, None, f"Text {k} of the word") for k in range(30)]
    rows += [(None, "lone", "de", 5, "no id"), (7, "s3", "en", 7, "an id again"), (7, "s3", "en", 7, "an id again")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "clash", 1, "clash") for row in _rows()], COLUMNS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _digest(*values):
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return sha256("".join(parts).encode()).hexdigest()


def _tree(digests):
    """Root of a list of digests, and for each the siblings from the bottom up, by hashing every run anew."""
    proofs, place = [""] * len(digests), list(range(len(digests)))
    while len(digests) > 1:
        for k, at in enumerate(place):
            start = at // 16 * 16
            proofs[k] += "".join(d for j, d in enumerate(digests[start : start + 16], start) if j != at)
        digests = [sha256("".join(digests[s : s + 16]).encode()).hexdigest() for s in range(0, len(digests), 16)]
        place = [at // 16 for at in place]
    return digests[0], proofs


def _ascii_lower(text):
    return text if text is None else "".join(c.lower() if c.isascii() else c for c in text)


def test_manifest_equals_hashing_every_run_anew(docs, empty):
    changed = docs.doc_id % 5 == 0
    found = merkle.proved_leaves(merkle.document_leaves(docs, changed)).collect()
    sources = {}
    for row in _rows():
        sources.setdefault(row[1], []).append((-1 if row[0] is None else row[0], _digest(row[0], *row[1:]), row))
    names = sorted(sources, key=lambda s: b"" if s is None else b"=" + s.encode())
    trees = [_tree([leaf for _, leaf, _ in sorted(sources[name], key=lambda r: r[:2])]) for name in names]
    root, upper = _tree([subroot for subroot, _ in trees])
    expected = Counter()
    for name, (subroot, proofs), above in zip(names, trees, upper):
        for (_, leaf, row), proof in zip(sorted(sources[name], key=lambda r: r[:2]), proofs):
            same = row[0] is None or row[0] % 5 or _ascii_lower(row[4]) == row[4]
            expected[(row[0], leaf, subroot, root, proof + above, bool(same))] += 1
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof, r.folded_root == r.root) for r in found) == expected
    assert merkle.proved_leaves(merkle.document_leaves(empty, empty.doc_id == 0)).count() == 0


@pytest.mark.parametrize("total", [1, 2, 16, 17, 256, 257, 4096, 5000])
def test_kept_states_give_the_digest_of_a_changed_tree(total):
    digests = [_digest(k) for k in range(min(total, merkle.SPAN))]
    span = merkle.Span(digests, total)
    for slot in {0, len(digests) // 2, len(digests) - 1}:
        other = [*digests[:slot], _digest("x"), *digests[slot + 1 :]]
        assert span.replaced(slot, _digest("x"), span.siblings(slot)) == merkle.Span(other, total).top


def test_trees_of_several_spans(spark):
    leaves = spark.range(9000).selectExpr("'t' tree", "id doc_id", "sha2(string(id), 256) digest", "sha2(string(id), 256) claimed")
    found = merkle.proved_leaves(leaves).orderBy("doc_id").collect()
    root, proofs = _tree([sha256(str(k).encode()).hexdigest() for k in range(9000)])
    assert {r.root for r in found} == {r.folded_root for r in found} == {root}
    assert [r.proof for r in found] == proofs


def _scores(rows, query, k):
    words = [re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", _ascii_lower(text or "")) for _, text in rows]
    n, total = sum(map(bool, words)), sum(map(len, words))
    df = Counter(w for found in words for w in set(found))
    asked = set(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", _ascii_lower(query or ""))) & set(df)
    weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) for w in asked}
    scored = []
    for (doc_id, _), found in zip(rows, words):
        tf, m = Counter(found), 50 + 50 * len(found) * n // total
        score = sum(w * (1_000_000_000 * tf[t] // (1000 * tf[t] + 20 * m)) for t, w in weight.items() if tf[t])
        scored.append((-score, -1 if doc_id is None else doc_id))
    return [(i, -s) for s, i in sorted(scored) if s < 0][:k]


@pytest.mark.parametrize("block", [40, 1 << 14])
def test_search_equals_scoring_every_document(spark, docs, empty, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block)
    asked = ["the word two", "Ab", "ÄÖ x rare", None, " .. ", "unheard", "word5 word6 text 7", "two two c"]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id int, text string")
    index = ranked_search.build_index(docs)
    found = {}
    for row in ranked_search.search(index, items, 20).orderBy("item_id", "rank").collect():
        found.setdefault(row.item_id, []).append((-1 if row.doc_id is None else row.doc_id, row.score))
        assert row["rank"] == len(found[row.item_id])
    rows = [(row[0], row[4]) for row in _rows()]
    assert found == {k: best for k, text in enumerate(asked) if (best := _scores(rows, text, 20))}
    assert ranked_search.search(ranked_search.build_index(empty), items, 5).count() == 0
    assert ranked_search.search(index, items.limit(0), 5).count() == 0


def test_search_on_skewed_impacts(spark):
    rng = np.random.default_rng(5)
    rows = [(int(k), " ".join(f"w{j}" for j in rng.zipf(1.3, rng.integers(1, 80)) % 300)) for k in rng.permutation(3000)]
    queries = [" ".join(f"w{j}" for j in rng.integers(0, 60, 12)) for _ in range(6)]
    index = ranked_search.build_index(spark.createDataFrame(rows, "doc_id long, text string"))
    found = ranked_search.search(index, spark.createDataFrame(list(enumerate(queries)), "item_id int, text string"), 50)
    for number, query in enumerate(queries):
        best = found.where(f"item_id = {number}").orderBy("rank").collect()
        assert [(r.doc_id, r.score) for r in best] == _scores(rows, query, 50)


def _jump(key, shards):
    """The published loop on one key."""
    b, j = -1, 0
    while j < shards:
        b, key = j, (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (2**31 / ((key >> 33) + 1)))
    return b


def test_keys_jump_as_published_and_move_only_to_the_new_shard():
    keys = np.concatenate([np.arange(20000), [-1, 2**62, -(2**63)]])
    found = {n: sharding.jump_hash(keys, n) for n in (1, 2, 24, 25, 1000)}
    for n, shards in found.items():
        assert shards[::97].tolist() == [_jump(int(k) % 2**64, n) for k in keys[::97]]
    moved = found[24] != found[25]
    assert (found[25][moved] == 24).all() and abs(moved.mean() - 1 / 25) < 0.01
    assert np.bincount(found[24]).min() > 20000 / 24 * 0.8


def test_shards_hold_every_row_once(spark, docs, empty, tmp_path):
    found = sharding.assign_shards(docs, 5).collect()
    assert len(found) == len(_rows())
    slots = {}
    for row in found:
        slots.setdefault(row.shard, []).append(row.slot)
        assert row.grown_shard in (row.shard, 5)
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    expected = Counter((r[0], len((r[4] or "").encode()) + 8, zlib.crc32((r[4] or "").encode())) for r in _rows())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == expected
    sharding.write_shards(docs, 5, f"{tmp_path}/shards", files_per_shard=2)
    written = spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "text", "shard").collect()
    assert Counter((r.doc_id, r.text) for r in written) == Counter((r[0], r[4]) for r in _rows())
    assert Counter((r.doc_id, r.shard) for r in written) == Counter((r.doc_id, r.shard) for r in found)
    assert sharding.assign_shards(empty, 5).count() == 0
