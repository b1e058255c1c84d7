"""Benchmark leaks in documents, also when numbers, names or units were changed.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of five template words are hash-joined with those of the benchmark.
Where windows match, each value behind a placeholder must stand for one value of
the document throughout, as when a question was copied or given new parameters.
A copy with a long run of unchanged words counts whatever its values are.

A capital letter inside a sentence marks a name.  At the start of one it may or
may not, so a document's windows are compared both ways.  Windows are also
compared in lower case without names, which finds copies in any spelling.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.llm.shared import load, stored

WINDOW_WORDS = 5
#: Share of an item's windows that must be found in a document.
MIN_COVERAGE = 0.8
#: So many unchanged words in a row show a copy even if its values contradict each other.
COPIED_WORDS = 8
#: Benchmark items compared in one pass over the documents; more take more passes.
ITEMS_PER_PASS = 20_000
_CACHED_WORDS = 500_000

# Units of length, mass, time, money, temperature, volume, data and speed.
UNITS = frozenset("""
mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces lb lbs
pound pounds ton tons ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months
year years cent cents dollar dollars usd euro euros eur yen rupee rupees celsius fahrenheit degree degrees
ml l liter liters litre litres gallon gallons kb mb gb tb mph kmh percent
""".split())
# Words that often open a sentence and are no names, also where a benchmark never has them in lower case.
OPENERS = frozenset("""
a about after all also an and another any are as at because before both but by can could did do does during each either
every few first five for four from given had has have he her here his how however i if in is it its let many most my
next no not now of on once one or other our she should since so some suppose ten that the their then there these they
this those three to two under until was we were what when where which while who whose why will with would yes you your
""".split())
_OUTER = re.compile(r"^[\W_]+|[\W_]+$")
_NUMBER, _NAME, _UNIT, _OTHER = 1, 2, 3, 0  # codes of the placeholders; known words follow
_CAPITAL, _UNIT_WORD, _STOP = 1, 2, 4  # flags of a word, which decide with the word before


def _read(word: str) -> tuple[str, int]:
    """The word in lower case without outer punctuation ("" if nothing is left), and its flags."""
    core = _OUTER.sub("", word)
    flags = _STOP * (word[-1:] in ".!?:;" or word[-2:-1] in (".", "!", "?"))
    flags |= _CAPITAL * (core[:1].isupper() and core[1:].islower()) | _UNIT_WORD * (core.lower() in UNITS)
    return core.lower(), flags


class _Templates:
    """Texts as arrays of template codes, for one set of known words."""

    def __init__(self, known: dict[str, int]):
        self.known, self.cache = known, {}

    def _code(self, word: str) -> int:
        """Template code and flags of a word in one number; -1 if only punctuation."""
        core, flags = _read(word)
        code = _NUMBER if any(c.isdigit() for c in core) else self.known.get(core, _OTHER)
        return code << 3 | flags if core else -1

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Codes of the text's words without names, which may be names inside and at the start of a sentence, and the words."""
        words, cache = text.split(), self.cache
        if len(cache) > _CACHED_WORDS:
            cache.clear()
        for word in set(words).difference(cache):
            cache[word] = self._code(word)
        packed = np.fromiter(map(cache.__getitem__, words), np.int64, len(words))
        places = np.nonzero(packed >= 0)[0]
        packed = packed[places]
        codes, flags = packed >> 3, packed & 7
        before, stopped = np.append(_OTHER, codes[:-1]), np.append(True, (flags[:-1] & _STOP) > 0)[:len(codes)]
        codes = np.where((codes != _NUMBER) & (flags & _UNIT_WORD > 0) & (before[:len(codes)] == _NUMBER), _UNIT, codes)
        capital = (flags & _CAPITAL > 0) & (codes != _NUMBER) & (codes != _UNIT)
        return codes, capital & ~stopped, capital & stopped, [words[i] for i in places] if len(places) < len(words) else words


def _window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each window of ``codes``, along its last axis."""
    count = max(0, codes.shape[-1] - size + 1)
    total, codes = np.zeros((*codes.shape[:-1], count), np.uint64), codes.astype(np.uint64)
    for k in range(size if count else 0):
        total = (total ^ codes[..., k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def _in_windows(marked: np.ndarray, size: int) -> np.ndarray:
    """How many places of each window are ``marked``."""
    total = np.append(0, np.cumsum(marked))
    return total[size:] - total[:-size]


def _longest_copy(cores: list[str], words: list[str], shift: int) -> int:
    """Most words in a row that an item, laid ``shift`` words into a text, has in common with it."""
    same = (cores[i] == _read(words[shift + i])[0] for i in range(max(0, -shift), min(len(cores), len(words) - shift)))
    return max((sum(run) for _, run in groupby(same)), default=0)


class _Benchmark:
    """Template windows of some benchmark items, with the values behind their placeholders."""

    def __init__(self, items: list[tuple[int, str]], window: int, min_words: int):
        cores = sorted({core for _, text in items for core in (_read(w)[0] for w in text.split()) if core})
        self.templates = _Templates({core: i + 4 for i, core in enumerate(cores)})
        self.items, self.windows = [], defaultdict(lambda: defaultdict(set))  # window size -> hash -> (item, place)
        lower = {_read(w)[0] for _, text in items for w in text.split() if _OUTER.sub("", w).islower()} | OPENERS
        for item_id, text in items:
            plain, inside, opening, words = self.templates.of(text)
            if len(plain) < max(1, min_words):
                continue
            cores = [_read(w)[0] for w in words]
            names = {cores[i] for i in np.nonzero(inside)[0]}
            if len(plain) > window:  # in a shorter item, a placeholder would leave too little to compare
                names |= {cores[i] for i in np.nonzero(opening)[0]} - lower
            codes = np.where(inside | opening & np.array([c in names for c in cores]), _NAME, plain)
            size = min(window, len(codes))  # an item shorter than a window is one window of its own
            for marks in _window_hashes(np.stack([plain, codes]), size).tolist():
                for place, mark in enumerate(marks):
                    self.windows[size][mark].add((len(self.items), place))
            self.items.append((item_id, codes, cores, len(codes) - size + 1))
        self.marks = {size: np.array(sorted(found), np.uint64) for size, found in self.windows.items()}
        self.windows = {size: dict(found) for size, found in self.windows.items()}

    def leaks(self, text: str, min_coverage: float) -> list[tuple[int, float, int]]:
        """``(item_id, coverage, new values)`` of each item that the text holds."""
        plain, inside, opening, words = self.templates.of(text)
        # Of two sentence starts in a window, either, both or none may be a name.
        odd = np.cumsum(opening) % 2 > 0
        named = np.stack([inside & False, inside, inside | opening, inside | opening & odd, inside | opening & ~odd])
        codes = np.where(named, _NAME, plain)
        hits = defaultdict(lambda: defaultdict(set))  # item -> alignment -> places in the item
        for size, marks in self.marks.items():
            if len(plain) < size:
                continue
            starting = _in_windows(opening, size)
            # Windows that are the same in two rows are looked up once.
            apart = np.stack([starting >= 0, _in_windows(inside, size) > 0, starting > 0, starting > 1, starting > 1])
            unknown = np.cumsum(np.pad(codes == _OTHER, ((0, 0), (1, 0))), 1)
            rows, starts = np.nonzero(apart & (unknown[:, size:] == unknown[:, :-size]))
            hashes = _window_hashes(codes, size)[rows, starts]
            near = np.minimum(np.searchsorted(marks, hashes), len(marks) - 1)
            for start, mark in zip(starts[same := marks[near] == hashes].tolist(), hashes[same].tolist()):
                for item, place in self.windows[size][mark]:
                    hits[item][start - place].add(place)
        found = []
        for item, alignments in hits.items():
            item_id, own, cores, windows = self.items[item]
            if sum(map(len, alignments.values())) < min_coverage * windows:
                continue
            covered, changed, size = set(), 0, len(own) - windows + 1
            for shift, places in alignments.items():
                pairs = {(int(own[p + k]), cores[p + k], _read(words[shift + p + k])[0])
                         for p in places for k in range(size) if own[p + k] <= _UNIT}
                if len({x[:2] for x in pairs}) == len(pairs) or _longest_copy(cores, words, shift) >= COPIED_WORDS:
                    covered |= places
                    changed = max(changed, sum(a != b for _, a, b in pairs))
            if len(covered) >= min_coverage * windows:
                found.append((item_id, len(covered) / windows, changed))
        return found


def leaks(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
          min_coverage: float = MIN_COVERAGE, items_per_pass: int = ITEMS_PER_PASS, min_words: int = 1) -> DataFrame:
    """``doc_id, item_id, coverage, changed_values``: a row for each document and item it holds.

    ``coverage`` is the share of the item's windows found, ``changed_values``
    the number of placeholders whose value differs.  Null or empty texts hold
    nothing, and items of fewer than ``min_words`` words are in nothing.  Equal rows of ``docs``
    give equal rows.  The benchmark goes to the tasks in passes of about
    ``items_per_pass`` items, so any size is compared whole.
    """
    items = benchmark.select("item_id", "text").dropna(subset=["text"]).distinct()
    passes = -(-max(1, items.count()) // items_per_pass)
    source = docs.select("doc_id", "text")
    kinds = [source.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()]
    found = None
    for k in range(passes):
        some = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()]

        def of_batches(batches, some=some):
            known = _Benchmark(some, window_words, min_words)
            for batch in batches:
                ids = batch.column(0).to_pylist()
                rows = [(i, *leak) for i, t in zip(ids, batch.column(1).to_pylist()) if t for leak in known.leaks(t, min_coverage)]
                columns = list(zip(*rows)) or [[], [], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], batch.column(0).type), pa.array(columns[1], item_type), pa.array(columns[2], pa.float64()),
                     pa.array(columns[3], pa.int32())], ["doc_id", "item_id", "coverage", "changed_values"])

        item_type = pa.string() if kinds[1] == "string" else pa.int32() if kinds[1] == "int" else pa.int64()
        part = source.mapInArrow(of_batches, f"doc_id {kinds[0]}, item_id {kinds[1]}, coverage double, changed_values int")
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = WINDOW_WORDS, window_words: int = WINDOW_WORDS,
                  min_coverage: float = MIN_COVERAGE, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """The rows of ``docs`` for which ``leaks`` finds nothing, with all their columns.

    Each row is judged where it is, so no text is shuffled.  If the benchmark
    takes several passes, each reads the rows that the one before it wrote.
    """
    items = benchmark.select("item_id", "text").dropna(subset=["text"]).distinct()
    passes = -(-max(1, items.count()) // items_per_pass)

    def leaked(some: list[tuple]):
        def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = _Benchmark(some, window_words, min_words)
            for texts in batches:
                yield pd.Series([bool(t and known.leaks(t, min_coverage)) for t in texts], dtype=bool)

        return F.pandas_udf(of_batches, "boolean")("text")

    for k in range(passes):
        docs = docs.where(~leaked([tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()]))
        if k + 1 < passes:
            docs = stored(docs, "without-leaks")
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return leaks(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
