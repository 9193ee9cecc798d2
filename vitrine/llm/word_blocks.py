"""Documents as blocks of dictionary codes, so that work on a word is done once for each distinct word.

A corpus has far fewer distinct words than words. ``split_blocks`` turns documents into blocks:
each lists its documents' words as codes into the block's own dictionary, and deals that dictionary
out into buckets by word. All blocks' entries for a word meet in one bucket, where the word's
value is found once. ``join_blocks`` brings the values back to each block. The shuffles thus carry
a word once for each block and not once for each use, and a very common word weighs no
more than a rare one.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from vitrine.llm.storage import partitions, stored

PACKED = ("sizes", "codes", "words", "counts")
#: A block is also closed at this many documents, so that empty texts fill it too.
BLOCK_DOCS = 1_000_000
#: Ends a word in a packed list. This byte is never part of UTF-8 text.
_END = b"\xff"


def pack(numbers: np.ndarray) -> bytes:
    """Compressed array. Bytes of equal weight lie together, since most high bytes are zero."""
    numbers = np.ascontiguousarray(numbers)
    width = numbers.dtype.itemsize
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, width).T.tobytes(), 1)


def unpack(data: bytes, kind: type = np.uint32) -> np.ndarray:
    flat = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_words(words: list[bytes]) -> bytes:
    return zstandard.compress(_END.join(words), 1)


def unpack_words(data: bytes) -> list[bytes]:
    return zstandard.decompress(data).split(_END)


#: Further rows for a block, from its documents' words, which of them count, and the number of buckets.
#: Their buckets are below zero.
Extra = Callable[[Iterator[list[bytes]], list[bool], int], Iterator[dict]]


class _Block:
    """Words of some documents, as codes in order of first use."""

    def __init__(self) -> None:
        self.dictionary: defaultdict[str | bytes, int] = defaultdict()
        self.dictionary.default_factory = self.dictionary.__len__
        self.ids: list = []
        self.codes: list[np.ndarray] = []
        self.counted: list[bool] = []
        self.chars = 0

    def add(self, doc_id: object, counted: bool, words: list[str] | list[bytes], chars: int) -> None:
        self.ids.append(doc_id)
        self.counted.append(counted)
        self.codes.append(np.fromiter(map(self.dictionary.__getitem__, words), np.uint32, len(words)))
        self.chars += chars

    def rows(self, block: int, buckets: int, extra: Extra | None) -> Iterator[dict]:
        """The finished block's rows. No documents can be added afterwards."""
        self.dictionary.default_factory = None  # it refers to the dictionary, which would outlive the block
        sizes = np.array([len(x) for x in self.codes], np.uint32)
        codes = np.concatenate(self.codes)
        uses = np.bincount(codes, minlength=len(self.dictionary))
        counted = np.repeat(np.array(self.counted, bool), sizes)
        counts = np.bincount(codes[counted], minlength=len(uses))
        order = np.argsort(-uses, kind="stable")  # frequent words get small codes, which pack well
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order), dtype=np.uint32)
        yield {"block": block, "doc_ids": self.ids, "sizes": pack(sizes), "codes": pack(rank[codes])}
        words = [w.encode() if isinstance(w, str) else w for w in self.dictionary]
        bucket = np.fromiter((zlib.crc32(w) for w in words), np.uint32, len(words))[order] % buckets
        dealt = np.argsort(bucket, kind="stable").astype(np.uint32)
        ends = np.searchsorted(bucket[dealt], np.arange(buckets + 1))
        if extra is not None:
            texts = ([words[c] for c in text.tolist()] for text in self.codes)
            for row in extra(texts, self.counted, buckets):
                yield {"block": block, **row}
        for k, (start, end) in enumerate(zip(ends, ends[1:])):
            if start < end:
                own = dealt[start:end]
                yield {
                    "block": block,
                    "bucket": k,
                    "codes": pack(np.diff(own, prepend=np.uint32(0))),
                    "words": pack_words([words[i] for i in order[own]]),
                    "counts": pack(counts[order[own]].astype(np.uint32)),
                }


def split_blocks(
    docs: DataFrame,
    split: Callable[[str], list[str] | list[bytes]],
    extra: Extra | None = None,
    block_chars: int = 16_000_000,
) -> DataFrame:
    """Store ``docs`` (columns ``doc_id, text, counted``) as blocks of about ``block_chars`` characters.

    ``split`` gives the words of a text, as strings or UTF-8. A null text is empty. One row of each block, with
    no bucket, lists its documents and their words' codes. The others each hold the part of its
    dictionary that falls into a bucket, with the words' uses in documents where ``counted`` is true.
    Documents keep their place, so repeated and null ids do no harm, and ``doc_id`` may be of any type. Memory is bounded by a
    block and the longest text.
    """
    buckets, id_type = partitions(docs.sparkSession), docs.schema["doc_id"].dataType
    columns = [("block", pa.int64()), ("bucket", pa.int32()), ("doc_ids", pa.list_(to_arrow_type(id_type)))]
    arrow = pa.schema([*columns, *((name, pa.binary()) for name in PACKED)])
    schema = f"block long, bucket int, doc_ids array<{id_type.simpleString()}>" + "".join(f", {n} binary" for n in PACKED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = TaskContext.get().partitionId() << 32, _Block()
        for batch in batches:
            for doc_id, text, counted in zip(batch[0].to_pylist(), batch[1], batch[2].to_pylist()):
                text = text.as_py() or ""
                block.add(doc_id, bool(counted), split(text), len(text))
                if block.chars >= block_chars or len(block.ids) >= BLOCK_DOCS:
                    yield pa.RecordBatch.from_pylist(list(block.rows(number, buckets, extra)), arrow)
                    number, block = number + 1, _Block()
        if block.ids:
            yield pa.RecordBatch.from_pylist(list(block.rows(number, buckets, extra)), arrow)

    return stored(docs.select("doc_id", "text", "counted").mapInArrow(run, schema), by="block")


def dictionaries(blocks: DataFrame) -> DataFrame:
    """The blocks' dictionary parts: ``block, bucket, codes, words, counts``."""
    return blocks.where("bucket >= 0").select("block", "bucket", "codes", "words", "counts")


def part_codes(part: dict) -> np.ndarray:
    """The codes, in the block's own dictionary, of the words that a part of it lists."""
    return np.cumsum(unpack(part["codes"]), dtype=np.uint32)


def join_blocks(
    blocks: DataFrame,
    values: DataFrame,
    finish: Callable[[list, np.ndarray, np.ndarray, list[dict]], pa.Table],
    schema: str,
) -> DataFrame:
    """Bring ``values`` (rows keyed by ``block``) back to the documents.

    ``finish`` gets a block's document ids, the documents' sizes in words, the codes of all their
    words, and the block's rows of ``values``. It returns the documents' rows.
    """

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        (block,) = left.to_pylist()
        return finish(block["doc_ids"], unpack(block["sizes"]), unpack(block["codes"]), right.to_pylist())

    docs = blocks.where("bucket is null").select("block", "doc_ids", "sizes", "codes")
    return docs.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(run, schema)
