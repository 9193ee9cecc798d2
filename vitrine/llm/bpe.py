"""Byte-level BPE: encode documents to token ids and decode ids to bytes.

The merges of each distinct word in the corpus are found once. Texts are cut before every space that
a visible character follows. The split pattern never matches across such a cut, so each
piece can be encoded on its own. Documents are then put together from the pieces' ids by position.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, StructField, StructType

from vitrine.llm.storage import read
from vitrine.llm.word_blocks import (
    dictionaries,
    join_blocks,
    pack,
    part_codes,
    split_blocks,
    unpack,
    unpack_words,
)

#: Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LOOSE_SPACE = re.compile(r" (?=\s|\Z)")
_CUT = re.compile(r" (?=\S)")
#: A run of white space, by Unicode's list, that is too long for the tokenizer's pattern matching.
LONG_RUN = 10_000
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def pieces(text: str) -> list[str]:
    """Parts of ``text`` that can be encoded alone, without the space that each begins with.

    The first part need not begin with a space. It is marked by one, which no other part here starts with.
    """
    parts = _CUT.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
    parts[0] = " " + parts[0]
    return parts


def piece_text(piece: str) -> str:
    """The stretch of text that an entry of ``pieces`` stands for."""
    return piece[1:] if piece.startswith(" ") else " " + piece


@lru_cache(maxsize=1)
def _encoding(ranks: Broadcast) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})


def encode_piece(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a piece. Long runs of white space are cut out as the split pattern would match them.

    A match takes the whole run at the end of the text, and all but its last character elsewhere.
    """
    if len(text) < LONG_RUN:
        return encoding.encode_ordinary(text)
    ids, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[start : run.start()]) + encoding._encode_single_piece(text[run.start() : end])
        start = end
    return ids + encoding.encode_ordinary(text[start:])


@lru_cache(maxsize=1)
def _token_bytes(ranks: Broadcast) -> np.ndarray:
    """The token-byte table: the bytes of each id, by id."""
    table = np.full(max(ranks.value.values()) + 1, None, object)
    for token, rank in ranks.value.items():
        table[rank] = token
    return table


def _join_ids(doc_ids: pa.Array, sizes: np.ndarray, codes: np.ndarray, parts: list[dict]) -> pa.Table:
    """Token ids of a block's documents, put together by position."""
    owned = [part_codes(part) for part in parts]
    start = np.zeros(sum(map(len, owned)), np.int64)
    length = np.zeros(len(start), np.int64)
    flat, done = [], 0
    for own, part in zip(owned, parts):
        length[own] = own_length = unpack(part["lengths"])
        start[own] = done + np.cumsum(own_length) - own_length
        flat.append(unpack(part["ids"]))
        done += len(flat[-1])
    ids = np.concatenate(flat)
    encoded, n_tokens = [], []
    for words in np.split(codes, np.cumsum(sizes)[:-1]):
        n = length[words]
        ends = np.cumsum(n)
        total = int(ends[-1]) if len(ends) else 0
        encoded.append(ids[np.repeat(start[words] - ends + n, n) + np.arange(total)].astype("<u4").tobytes())
        n_tokens.append(total)
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_tokens": pa.array(n_tokens, pa.int64()),
            "ids": pa.array(encoded, pa.binary()),
        }
    )


def _decoded(ids: pa.Array | pa.ChunkedArray, ranks: Broadcast) -> pa.Array:
    """The bytes that arrays of ids stand for, by a join of each id with the token-byte table."""
    table = _token_bytes(ranks)
    return pa.array(
        (None if x is None else b"".join(table[np.frombuffer(x, "<u4")]) for x in ids.to_pylist()), pa.binary()
    )


def encode(docs: DataFrame, ranks_path: str, and_decode: bool = False) -> DataFrame:
    """Encode every whole text of ``docs``: ``doc_id, n_tokens, ids``.

    With ``and_decode``, the ids are also decoded again, as ``decode`` does, in the tasks that hold them.

    ``ids`` holds little-endian unsigned 32-bit token ids. No special tokens are recognised: their names
    are ordinary text. A null text is empty and has no ids. ``doc_id`` may be of any type, and rows with equal or null ids are
    all encoded.
    The rank file is read where this is called and sent to the tasks, one entry for each token.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode_bucket(table: pa.Table) -> pa.Table:
        """Encode the distinct words of one bucket once, and list the ids for each block."""
        encoding, known, rows = _encoding(ranks), {}, []
        for part in table.to_pylist():
            found = []
            for word in unpack_words(part["words"]):
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = encode_piece(encoding, piece_text(word.decode()))
                found.append(ids)
            lengths = np.fromiter(map(len, found), np.uint32, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
            rows.append(
                {"block": part["block"], "codes": part["codes"], "lengths": pack(lengths), "ids": pack(flat)}
            )
        return pa.Table.from_pylist(rows, table_schema)

    table_schema = pa.schema(
        [("block", pa.int64()), *((name, pa.binary()) for name in ("codes", "lengths", "ids"))]
    )
    blocks = split_blocks(docs.select("doc_id", "text", F.lit(False).alias("counted")), pieces)
    ids = dictionaries(blocks).groupBy("bucket").applyInArrow(
        encode_bucket, "block long, codes binary, lengths binary, ids binary"
    )

    id_type = docs.schema["doc_id"].dataType
    arrow_type = to_arrow_type(id_type)

    def finish(doc_ids: list, sizes: np.ndarray, codes: np.ndarray, parts: list[dict]) -> pa.Table:
        table = _join_ids(pa.array(doc_ids, arrow_type), sizes, codes, parts)
        return table.append_column("decoded", _decoded(table["ids"], ranks)) if and_decode else table

    schema = f"doc_id {id_type.simpleString()}, n_tokens long, ids binary" + ", decoded binary" * and_decode
    return join_blocks(blocks, ids, finish, schema)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded`` to ``encoded``: the bytes that its ``ids`` stand for (null for null).

    Each id is joined with the token-byte table. That table has one row for each token of the
    vocabulary, whatever the corpus, so every task holds it whole. An unknown id is an error.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*batch.columns, _decoded(batch["ids"], ranks)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "decoded"])

    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])
    return encoded.mapInArrow(run, schema)


def ranks_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode ``docs``: token counts with digests of the ids and of the decoded bytes."""
    return encode(docs, ranks_path, and_decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token digests of the whole ``documents`` table."""
    return token_digests(read(spark, source_dir, "documents", "doc_id", "text"), ranks_file())
