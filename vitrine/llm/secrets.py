"""Find credentials in texts: known forms by pattern, others by tests of randomness.

Keys and tokens are drawn at random from the alphabet of their encoding; written text, names and
numbers in series are not. Every long run of encoding characters is put through three tests against
a uniform random source: chi-squared over the alphabet, runs of characters of one class (small letters, capitals, others),
and serial correlation. Names and paths have far longer runs than random strings.
Whether a run is dismissed as structured is decided over the whole corpus, at a fixed rate of false
dismissals among runs of like length, since short runs can only give weak evidence.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import read, stored

_ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
#: Known forms, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Padding only ends a run, so that a name and the value assigned to it are two runs.
_RUN = re.compile(r"[A-Za-z0-9+/_-]{18,}(?:=+(?![A-Za-z0-9+/_-]))?")
_LEAST = 20
#: Parts of a run that mixes encodings: the segments of a path, and what dashes separate.
_PARTS = (re.compile(r"[^/]{20,}"), re.compile(r"[^_-]{20,}"))
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Alphabets by the characters found in a run, smallest first.
_ENCODINGS = tuple(
    (re.compile(f"[{chars}]+=*"), alphabet)
    for chars, alphabet in (
        ("0-9a-f", "0123456789abcdef"),
        ("0-9A-F", "0123456789ABCDEF"),
        ("A-Z2-7", "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        ("0-9a-z", "0123456789abcdefghijklmnopqrstuvwxyz"),
        ("0-9A-Za-z+/", "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
        ("0-9A-Za-z_-", "-_0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    )
)
_SPAN = "struct<kind:string,start:int,end:int,log_p:double>"


def _tail(z: float) -> float:
    """Two-sided probability of a normal deviate."""
    return math.erfc(abs(z) / math.sqrt(2))


@lru_cache
def _classes(alphabet: str) -> tuple[np.ndarray, np.ndarray]:
    """Class of each character (0: digits and signs, 1: capitals, 2: small letters), and its bin: half of a large class."""
    kinds = np.array([1 if c.isupper() else 2 if c.islower() else 0 for c in alphabet])
    bins = 2 * kinds
    for kind in range(3):
        (own,) = np.nonzero(kinds == kind)
        if 4 * len(own) >= len(alphabet):
            bins[own[len(own) // 2 :]] += 1
    return kinds, np.unique(bins, return_inverse=True)[1]


def randomness(run: str) -> float | None:
    """Log10 probability, for a random string, of looking as structured as ``run`` (null: no encoding fits).

    A run needs a digit and a letter. Those of one kind only are words or numbers.
    """
    alphabet = next((a for form, a in _ENCODINGS if form.fullmatch(run)), None)
    body = run.rstrip("=")
    if alphabet is None or body.isdigit() or not any(c.isdigit() for c in body):
        return None
    size, n = len(alphabet), len(body)
    at = np.fromiter(map(alphabet.index, body), int, n)
    kinds, bins = _classes(alphabet)
    expected = np.bincount(bins) * n / size
    freedom = len(expected) - 1
    chi = float(((np.bincount(bins[at], minlength=len(expected)) - expected) ** 2 / expected).sum()) / freedom
    spread = 2 / (9 * freedom)
    uniform = 0.5 * math.erfc((chi ** (1 / 3) - (1 - spread)) / math.sqrt(2 * spread))
    # Neighbours are of one class with the sum of the squared shares as probability.
    shares = np.bincount(kinds) / size
    same, thrice = float((shares**2).sum()), float((shares**3).sum())
    repeats = int((kinds[at[1:]] == kinds[at[:-1]]).sum())
    variance = (n - 1) * same * (1 - same) + 2 * (n - 2) * (thrice - same * same)
    runs = _tail((repeats - (n - 1) * same) / math.sqrt(variance))
    centred = (at - (size - 1) / 2) / math.sqrt((size * size - 1) / 12)
    serial = _tail(float((centred[1:] * centred[:-1]).sum()) / math.sqrt(n - 1))
    # Fisher's sum of three log probabilities is chi-squared with six degrees of freedom.
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, runs, serial))
    return (-half + math.log(1 + half + half * half / 2)) / math.log(10)


def _candidates(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The run itself where an encoding fits it, otherwise its long parts that do not overlap."""
    if any(form.fullmatch(text, start, end) for form, _ in _ENCODINGS):
        yield start, end
        return
    found: list[tuple[int, int]] = []
    for parts in _PARTS:
        for part in parts.finditer(text, start, end):
            a, b = part.span()
            fits = any(form.fullmatch(text, a, b) for form, _ in _ENCODINGS)
            if fits and not any(c < b and a < d for c, d in found):
                found.append((a, b))
    yield from found


def find_spans(text: str) -> list[tuple[str, int, int, float | None]]:
    """Known credentials in ``text``, and other runs with an encoding and the evidence against them."""
    spans = []
    if "=" in text or ":" in text:
        spans += [("assign", *m.span(), None) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span(), None) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    others = []
    for run in _RUN.finditer(text):
        spans += [("hex", *m.span(), None) for m in _HEX.finditer(text, *run.span())]
        if len(run[0]) >= _LEAST:
            others += _candidates(text, *run.span())
    for start, end in others:
        if not any(a < end and start < b for _, a, b, _ in spans):
            log_p = randomness(text[start:end])
            if log_p is not None:
                spans.append(("random", start, end, log_p))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _length_class(span: Column) -> Column:
    """Runs of 20-31, 32-63, 64-127 ... characters."""
    return F.length(F.bin(span["end"] - span["start"]))


def dismissal_levels(found: DataFrame, rate: float) -> DataFrame:
    """Evidence at which a run of each length class counts as structured: ``length_class, level``.

    Benjamini and Hochberg's rule on tenths of log10 probabilities: the largest level at which
    the expected number of random runs below it is at most ``rate`` of all runs below it.
    """
    runs = found.select(F.explode("spans").alias("span")).where("span.kind = 'random'")
    steps = runs.groupBy(
        _length_class(F.col("span")).alias("length_class"),
        F.ceil(F.greatest("span.log_p", F.lit(-300.0)) * 10).alias("step"),
    ).count()
    by_length = Window.partitionBy("length_class")
    below = F.sum("count").over(by_length.orderBy("step"))
    ranked = steps.withColumn("below", below).withColumn("all", F.sum("count").over(by_length))
    return (
        ranked.where(F.pow(F.lit(10.0), F.col("step") / 10) * F.col("all") <= rate * F.col("below"))
        .groupBy("length_class")
        .agg((F.max("step") / 10).alias("level"))
    )


def scan_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """Spans of credentials in every whole text: ``doc_id, spans``, one row for each row of ``docs``.

    A span has ``kind, start, end`` in code points, and ``log_p`` for those found by randomness. At most
    about ``rate`` of the runs dismissed as structured are random. Patterns are always reported. A null or
    empty text has no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(
            pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("log_p", pa.float64())])
        )
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end", "log_p"), s)) for s in find_spans(text.as_py() or "")]
                for text in batch[1]
            ]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(spans, kind)], ["doc_id", "spans"])

    found = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, spans array<{_SPAN}>")
    )
    # One row for each power of two that a length can have.
    levels = {row["length_class"]: row["level"] for row in dismissal_levels(found, rate).collect()}
    level = F.create_map(*(F.lit(x) for pair in levels.items() for x in pair)) if levels else None

    def stays(span: Column) -> Column:
        if level is None:
            return F.lit(True)
        return F.coalesce(span["log_p"] > F.try_element_at(level, _length_class(span)), F.lit(True))

    return found.select("doc_id", F.filter("spans", stays).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and spans of credentials in the whole ``documents`` table, one row for each document."""
    found = scan_secrets(read(spark, source_dir, "documents", "doc_id", "text"))

    def of(kind: str) -> Column:
        return F.filter("spans", lambda s: s["kind"] == kind)

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size(of("random")).cast("long").alias("n_random"),
    )
