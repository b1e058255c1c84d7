"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

Anchors are the codewords of a covering code: every point of the space lies
within the code's radius of an anchor.  A fingerprint's home is the anchor
nearest to it.  If two fingerprints differ in at most ``t`` bits, the home of
one lies within radius + ``t`` of the other, so each fingerprint is copied to
all anchors that near and compared there with those at home.  No close pair is
missed, and groups stay small because there are 2^24 anchors.

The code is two binary Golay codes side by side, on the lower 46 bits of the
fingerprint.  Each covers 23 bits with radius 3 and is perfect: homes are unique.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.llm import graph
from martcraft.llm.shared import load, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42
_BLOCK, _RADIUS, _GENERATOR = 23, 3, 0b101011100011  # Golay code: block length, covering radius, polynomial


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as an unsigned number; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, _SEED) for s in shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Eight one-byte counters are added at a time; 255 rows cannot overflow them.
        sums = np.add.reduceat(bits.view(np.uint64), np.arange(0, len(bits), 255), axis=0)
        votes += sums.view(np.uint8).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed 64-bit number) of every document."""

    def of_batches(batches):
        for batch in batches:
            marks = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(of_batches, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def _remainder(values: np.ndarray) -> np.ndarray:
    """Remainders of bit polynomials by the code's generator: equal for points that lie alike to the code."""
    values = values.copy()
    for bit in range(_BLOCK - 1, 10, -1):
        values ^= np.where(values >> bit & 1, _GENERATOR << (bit - 11), 0)
    return values


@lru_cache(2)
def _offsets(extra: int) -> list[np.ndarray]:
    """For each remainder, the offsets to anchors within the radius (first table)
    and at exactly 1 to ``extra`` bits beyond it; -1 fills up short rows."""
    tables = []
    for least, most in [(0, _RADIUS), *((_RADIUS + e, _RADIUS + e) for e in range(1, extra + 1))]:
        offsets = np.array([sum(1 << b for b in bits) for n in range(least, most + 1) for bits in combinations(range(_BLOCK), n)])
        rows = _remainder(offsets)
        order = np.argsort(rows, kind="stable")
        rows, offsets = rows[order], offsets[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        table = np.full((2048, place.max() + 1), -1)
        table[rows, place] = offsets
        tables.append(table)
    return tables


def _anchors(marks: np.ndarray, extra: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position in ``marks``, anchor) for all anchors within the radius plus ``extra`` bits."""
    low, high = marks & (1 << _BLOCK) - 1, marks >> _BLOCK & (1 << _BLOCK) - 1
    tables = _offsets(extra)
    low_row, high_row = _remainder(low), _remainder(high)
    found = []
    for e in range(extra + 1):
        for f in range(extra + 1 - e):
            a, b = tables[e][low_row][:, :, None], tables[f][high_row][:, None, :]
            anchors = (low[:, None, None] ^ a) | (high[:, None, None] ^ b) << _BLOCK
            keep = (a >= 0) & (b >= 0)
            found.append((np.nonzero(keep)[0], anchors[keep]))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def _at_anchors(marks: DataFrame, extra: int, name: str) -> DataFrame:
    def of_batches(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rows, anchors = _anchors(values, extra)
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(values[rows])], ["anchor", name])

    return marks.select("fingerprint").mapInArrow(of_batches, f"anchor bigint, {name} bigint")


def close_fingerprints(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``low, high`` of distinct fingerprints that differ in at most ``max_bits`` bits."""
    at_home, near = _at_anchors(marks, 0, "low"), _at_anchors(marks, max_bits, "high")
    # Spark takes the many copies for as few rows as there are fingerprints, and would broadcast them.
    return (at_home.join(near.hint("merge"), "anchor").where(F.col("low") < F.col("high"))
            .where(F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_bits).select("low", "high"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Copies share one fingerprint and are linked through it, not pair by pair.
    Null, empty and blank texts have fingerprint 0.  Columns other than
    ``doc_id`` and ``text`` are ignored; repeated rows stay repeated.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = graph.components(close_fingerprints(distinct, max_bits))
    rooted = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate component of every document."""
    found = near_duplicates(load(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
