"""Ranked lexical search: the best documents of each query by the words they share.

Documents are searched in blocks.  A block has a posting list for each term of the
queries: the documents that hold it, in order, with the term's part of their score.
Over each list lies a sparse table, which gives the greatest part within any range of
documents at once.  The sum of these maxima bounds the score of every document of
the range.  A search takes the ranges with the highest bounds first, scores the
document where the greatest part lies, and splits the range there.  It ends when
no range left can hold a document better than those found.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcraft.llm.shared import load, stored

TOP = 20
#: Documents in a block; bounds the memory of its tables.
BLOCK_DOCUMENTS = 8_192
#: Queries whose terms go to the tasks at a time; more take more passes.
QUERIES_PER_PASS = 20_000
_RANGES = 256  # ranges split at a time

# Letters and digits of ASCII and all other characters make terms; A-Z count as a-z.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, size, terms, counts``: a document's number of terms, and how often it holds those in ``numbers``."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def of_batches(batches):
        get = known.value.get
        for batch in batches:
            sizes, ends, found, times = [], [0], [], []
            for text in batch.column(1).to_pylist():
                words = terms(text)
                held = Counter(map(get, words))
                held.pop(None, None)
                sizes.append(len(words))
                found += held.keys()
                times += held.values()
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], ["doc_id", "size", "terms", "counts"])

    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(of_batches, f"doc_id {kind}, size bigint, terms array<int>, counts array<bigint>")


class _Block:
    """Posting lists of a block of documents, one after the other, with range-maximum tables."""

    def __init__(self, documents: int, term: np.ndarray, document: np.ndarray, part: np.ndarray, terms: int):
        order = np.lexsort((document, term))
        self.documents, self.document, self.part = documents, document[order], part[order]
        self.keys = term[order] * documents + self.document
        self.ends = np.searchsorted(term[order], np.arange(terms + 1))
        # tables[j][i] is the place of the greatest part among the 2^j places from i on.
        self.tables = [np.arange(len(order), dtype=np.int32)]
        while 2 << len(self.tables) - 1 <= max(np.diff(self.ends), default=0):
            last, half = self.tables[-1], 1 << len(self.tables) - 1
            a, b = last[:-half], last[half:]
            self.tables.append(np.append(np.where(self.part[a] >= self.part[b], a, b), last[-half:]))
        self.tables = np.stack(self.tables)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The greatest part in each range of places and its place; 0 for empty ranges."""
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        filled = high > low
        low = np.where(filled, low, 0)
        a, b = self.tables[level, low], self.tables[level, np.where(filled, high - (1 << level), 0)]
        place = np.where(self.part[a] >= self.part[b], a, b)
        return np.where(filled, self.part[place], 0), place

    def search(self, query: np.ndarray, times: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that can belong to the best; ``best`` has the highest scores found before, lowest first."""
        held = self.ends[query + 1] > self.ends[query]
        query, times = query[held], times[held]
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        low, high, least = self.ends[query][None], self.ends[query + 1][None], best[0]
        bounds, splits = self._bounds(low, high, times)
        while len(bounds):
            first = np.argpartition(-bounds, _RANGES)[:_RANGES] if len(bounds) > _RANGES else slice(None)
            at = splits[first]
            # Each range's document has a place in every list, where it is or would be.
            places = np.searchsorted(self.keys, query * self.documents + at[:, None])
            here = (places < high[first]) & (self.document[np.minimum(places, len(self.keys) - 1)] == at[:, None])
            score = (np.where(here, self.part[np.minimum(places, len(self.keys) - 1)], 0) * times).sum(1)
            found, scores = np.append(found, at), np.append(scores, score)
            best = np.sort(np.append(best, score))[-len(best):]
            least = best[0]
            new_low, new_high = np.concatenate([low[first], places + here]), np.concatenate([places, high[first]])
            new_bounds, new_splits = self._bounds(new_low, new_high, times)
            rest = np.ones(len(bounds), bool)
            rest[first] = False
            bounds, splits = np.append(bounds[rest], new_bounds), np.append(splits[rest], new_splits)
            low, high = np.concatenate([low[rest], new_low]), np.concatenate([high[rest], new_high])
            # A range whose bound equals the least score can hold a document that comes before by its id.
            open_ = (bounds >= least) & (bounds > 0)
            bounds, splits, low, high = bounds[open_], splits[open_], low[open_], high[open_]
        keep = (scores >= least) & (scores > 0)
        return found[keep], scores[keep]

    def _bounds(self, low, high, times):
        """The sum of each range's maxima, and the document with the greatest of them."""
        parts, places = self.greatest(low, high)
        parts = parts * times
        if not parts.shape[1]:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        top = parts.argmax(1)
        return parts.sum(1), self.document[places[np.arange(len(top)), top]]


def _search_blocks(counted: DataFrame, queries: list[tuple], item_type: pa.DataType, weights: np.ndarray, documents: int, total: int,
                   top: int, block_documents: int) -> DataFrame:
    """``item_id, doc_id, score``: the best documents of each block for each query, and perhaps more."""
    sent = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def blocks(batches):
        rows = []
        for batch in batches:
            for start in range(0, batch.num_rows, block_documents):
                rows.append(batch.slice(start, block_documents))
                if sum(r.num_rows for r in rows) >= block_documents:
                    yield pa.Table.from_batches(rows)
                    rows = []
        if rows:
            yield pa.Table.from_batches(rows)

    def of_batches(batches):
        queries, weights = sent.value
        best = np.zeros((len(queries), top), np.int64)
        for block in blocks(batches):
            # In order of ids, so that of equal scores the first counts.
            block = block.take(pa.compute.sort_indices(block.column("doc_id"), null_placement="at_start")).combine_chunks()
            lists, counts = block.column("terms").combine_chunks(), block.column("counts").combine_chunks()
            document = np.repeat(np.arange(block.num_rows), lists.value_lengths().to_numpy())
            term, n = lists.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy()
            length = 100 - 25 + 25 * block.column("size").to_numpy() * documents // total
            part = weights[term] * (1_000_000_000 * n // (1_000 * n + 12 * length[document]))
            index = _Block(block.num_rows, term, document, part, len(weights))
            items, at, points = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i, (item, query, times) in enumerate(queries):
                found, scores = index.search(query, times, best[i])
                first = np.lexsort((found, -scores))[:top]
                best[i] = np.sort(np.append(best[i], scores[first]))[-top:]
                items += [item] * len(first)
                at.append(found[first])
                points.append(scores[first])
            ids = block.column("doc_id").combine_chunks().take(pa.array(np.concatenate(at)))
            yield pa.RecordBatch.from_arrays([pa.array(items, item_type), ids, pa.array(np.concatenate(points))], ["item_id", "doc_id", "score"])

    kind = counted.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(of_batches, f"item_id {_SQL_TYPES[item_type]}, doc_id {kind}, score bigint")


_SQL_TYPES = {pa.int32(): "int", pa.int64(): "bigint", pa.string(): "string"}


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_documents: int = BLOCK_DOCUMENTS,
           queries_per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each of ``items`` its ``top`` documents with a score above 0, best first.

    A term of the query adds its weight, which is higher the fewer documents hold
    it, times a share that grows with its occurrences in the document and falls with
    the document's length.  All is integer arithmetic, so results are the same on every
    machine.  Equal scores are ordered by ``doc_id``.  Null and empty texts match
    nothing; repeated rows of ``docs`` are documents of their own; items must differ in ``item_id``.
    """
    queries = items.select("item_id", "text").where("text is not null")
    kind = {v: k for k, v in _SQL_TYPES.items()}[queries.schema["item_id"].dataType.simpleString()]
    passes = max(1, -(-queries.count() // queries_per_pass))
    found = None
    for k in range(passes):
        some = [(r.item_id, Counter(terms(r.text))) for r in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()]
        numbers = {t: i for i, t in enumerate(sorted(set().union(*(c for _, c in some))))}
        counted = stored(_term_counts(docs, numbers), "term-counts")
        documents, total = counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
        holding = np.zeros(len(numbers))
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[row.term] = row["count"]
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
        numbered = [(item, np.array([numbers[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for item, c in some]
        part = _search_blocks(counted, numbered, kind, weights, documents, max(1, total), top, block_documents)
        part = stored(part, "search-results") if passes > 1 else part
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents most like each benchmark item."""
    return search(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
