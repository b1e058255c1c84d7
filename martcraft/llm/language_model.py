"""Scores texts with a Brown class-based bigram model.

Words belong to classes; the probability of a text is the product of
class-to-class transitions and of each word within its class.  Exchange
clustering finds the classes of the most frequent words: each word moves to the
class that raises the likelihood of the corpus most, until none moves.  Spark
then counts how often each further word follows and precedes these classes, and
the tasks move every word that is not too rare to its best class.  Words too rare
to tell, and unseen ones, share one class.  Transitions between classes are
counted over the whole corpus once all words have theirs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.llm.shared import load, stored

#: Words that the exchange moves against each other; further words join its classes one by one.
CLUSTERED_WORDS = 1_000
CLASSES = 32
#: A word seen less often says too little about its class.
MIN_COUNT = 5
#: Words whose counts go to every task.  Counts of all others are joined.
COMMON_WORDS = 50_000
ADDED = 0.1  # added to each count
_END = ""  # the token after the last word; no word is empty
_COUNTED = 32 << 20  # bytes of text whose words are counted at a time
_SPLIT = 2 << 20  # bytes of text split into words at a time
_SHARES = 8  # parts of the words, whose neighbours are sorted one part at a time
_ASSIGNED = 2_000  # words compared with all classes at a time


def tokens(text: str | None) -> list[str]:
    """The words of a text with A-Z in lower case, then the end token."""
    return [*(w.decode() for w in (text or "").encode().lower().split()), _END]


def _pieces[T: (pa.Array, pa.RecordBatch)](rows: T, texts: pa.Array, size: int) -> Iterator[T]:
    """The rows in pieces of about ``size`` bytes of their ``texts``."""
    read = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(read // size)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(texts)]):
        if start < end:
            yield rows.slice(start, end - start)


def numbered_tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The ``tokens`` of all texts in a row, as places in a list of distinct words; that list; where each text ends."""
    parts, sizes = [], []
    # A part's words are soon forgotten but for the distinct ones.
    for part in _pieces(texts, texts, _SPLIT):
        # With a blank after it, a text splits into its words and an empty string: the end token.
        ended = pc.binary_join_element_wise(part.cast(pa.string()), "", " ", null_handling="replace")
        split = pc.ascii_split_whitespace(pc.ascii_lower(ended))
        coded = split.flatten().dictionary_encode()
        last = np.cumsum(split.value_lengths().to_numpy()) - 1
        # A text that begins with white space has an empty string there too.
        kept = coded.indices.to_numpy() != pc.index(coded.dictionary, _END).as_py()
        kept[last] = True
        parts.append(coded.filter(pa.array(kept)))
        sizes.append(np.diff(np.cumsum(kept)[last], prepend=0))
    whole = pa.chunked_array(parts).unify_dictionaries().chunks
    return np.concatenate([part.indices.to_numpy() for part in whole]), whole[0].dictionary, np.cumsum(np.concatenate(sizes))


def _numbered_pieces(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The numbered tokens of a column of texts, about ``size`` bytes of text at a time."""
    for batch in batches:
        for texts in _pieces(batch.column(0), batch.column(0), size):
            yield numbered_tokens(texts)[:2]


def _places(words: pa.Array, known: pa.Array) -> np.ndarray:
    """Where each word is in ``known``; the length of ``known`` for one that is not."""
    return pc.index_in(words, known).fill_null(len(known)).to_numpy()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all tokens.  Tasks add up their words before the shuffle."""

    def count(batches):
        for codes, words in _numbered_pieces(batches, _COUNTED):
            yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(codes))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _bigrams(docs: DataFrame, top: list[str]) -> np.ndarray:
    """Counts of successive tokens among the ``top`` words; all others are one more symbol, the last.

    A text's first token follows the end token of a text before it.
    """
    size, top = len(top) + 1, pa.array(top, pa.string())

    def count(batches):
        total, start = np.zeros(size * size, np.int64), _places(pa.array([_END]), top)
        for codes, words in _numbered_pieces(batches, _SPLIT):
            symbols = np.append(start, _places(words, top)[codes])
            total += np.bincount(symbols[:-1] * size + symbols[1:], minlength=size * size)
        cells = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    cells = docs.select("text").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    matrix = np.zeros(size * size)
    matrix[cells["cell"].to_numpy(int)] = cells["n"]
    return matrix.reshape(size, size)


def _xlogx(x):
    return x * np.log(np.maximum(x, 1))


def _gains(table, out, into, after, before, same, right, left):
    """What the likelihood gains by a word in each class, for one word or a row per word.

    ``table`` holds the transitions between classes without the word, ``out`` and
    ``into`` their totals by class.  ``after`` and ``before`` are the word's
    transitions to and from each class, ``same`` those to itself, ``right`` and
    ``left`` all of them.  Row c and column c of the table change for class c.
    """
    rows = _xlogx(table + after[..., None, :]).sum(-1) - _xlogx(table).sum(-1)
    columns = _xlogx(table + before[..., :, None]).sum(-2) - _xlogx(table).sum(-2)
    cell = np.diag(table)
    corner = _xlogx(cell + after + before + same) - _xlogx(cell + after) - _xlogx(cell + before) + _xlogx(cell)
    return rows + columns + corner - (_xlogx(out + right) - _xlogx(out) + _xlogx(into + left) - _xlogx(into))


def exchange_classes(bigrams: np.ndarray, classes: int, sweeps: int = 20) -> np.ndarray:
    """Class of each symbol; the last symbol keeps the last class to itself.

    Starts with words dealt out by frequency and moves one word at a time to the
    class with the greatest likelihood, which only grows, so the loop ends.
    """
    words = len(bigrams) - 1
    own = np.append(np.arange(words) % (classes - 1), classes - 1)
    member = np.eye(classes)[own]
    table = member.T @ bigrams @ member
    left, right = bigrams.sum(0), bigrams.sum(1)
    for _ in range(sweeps):
        moved = 0
        for w in range(words):
            after, before, same, a = bigrams[w] @ member, bigrams[:, w] @ member, bigrams[w, w], own[w]
            after[a] -= same
            before[a] -= same
            # The table without w, then with w in each class c: row c and column c change.
            table[a] -= after
            table[:, a] -= before
            table[a, a] -= same
            member[w, a] = 0
            out, into = member.T @ right, member.T @ left
            gain = _gains(table, out, into, after, before, same, right[w], left[w])
            best = int(np.argmax(gain[:-1]))
            if gain[best] <= gain[a] + 1e-6:
                best = a
            moved += best != a
            own[w], member[w, best] = best, 1
            table[best] += after
            table[:, best] += before
            table[best, best] += same
        if not moved:
            break
    return own


def _further_words(docs: DataFrame, core: dict[str, int], table: np.ndarray, min_count: int) -> DataFrame:
    """``word, n, own``: the count and the class of each word outside ``core``.

    ``core`` has the classes of the clustered words and ``table`` the transitions
    between classes, all further words being in the last one.  Each word seen
    ``min_count`` times moves to the class that gains most; the others stay.
    """
    classes = len(table)
    last = classes - 1

    names, own = pa.array(core, pa.string()), np.array([*core.values(), last], np.int32)

    def count(batches):
        for codes, words in _numbered_pieces(batches, _COUNTED):
            places = _places(words, names)
            kinds, other = own[places][codes], np.flatnonzero((places == len(core))[codes])
            # Sorting takes the most memory, so it takes a share of the words at a time.
            for share in range(_SHARES):
                at = other[codes[other] % _SHARES == share]
                # The end token is never outside the core, so a word always has a successor.
                keys = codes[at] * np.int64(2 * classes)
                keys, times = np.unique(np.concatenate([keys + kinds[at - 1], keys + classes + kinds[at + 1]]), return_counts=True)
                found, starts = np.unique(keys // (2 * classes), return_index=True)
                ends = pa.array(np.append(starts, len(keys)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [words.take(pa.array(found)), pa.ListArray.from_arrays(ends, pa.array(keys % (2 * classes), pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], ["word", "sides", "times"])

    def assign(batches):
        out, into = table.sum(1), table.sum(0)
        for whole in batches:
            for at in range(0, whole.num_rows, _ASSIGNED):
                batch = whole.slice(at, _ASSIGNED)
                sides, times = batch.column(1), batch.column(2)
                rows = np.repeat(np.arange(batch.num_rows), sides.value_lengths().to_numpy())
                seen = np.bincount(rows * (2 * classes) + sides.flatten().to_numpy(), times.flatten().to_numpy(),
                                   batch.num_rows * 2 * classes).reshape(-1, 2 * classes)
                before, after = seen[:, :classes], seen[:, classes:]
                n = before.sum(1)
                own, often = np.full(len(n), last), n >= min_count
                own[often] = _gains(table, out, into, after[often], before[often], 0, n[often, None], n[often, None])[:, :last].argmax(1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n.astype(np.int64)), pa.array(own, pa.int32())], ["word", "n", "own"])

    parts = docs.select("text").mapInArrow(count, "word string, sides array<int>, times array<bigint>")
    return parts.groupBy("word").agg(F.flatten(F.collect_list("sides")).alias("sides"), F.flatten(F.collect_list("times")).alias("times")).mapInArrow(
        assign, "word string, n bigint, own int")


@dataclass(frozen=True)
class ClassModel:
    """The words' classes and counts."""

    common: dict[str, tuple[int, int]]  # word -> class, count
    further: DataFrame  # word, n, own of all words outside the clustered core
    sizes: np.ndarray  # log10 of the smoothed token count of each class
    all_tokens: int
    all_words: int


def train(docs: DataFrame, clustered: int = CLUSTERED_WORDS, classes: int = CLASSES,
          common_words: int = COMMON_WORDS, min_count: int = MIN_COUNT) -> ClassModel:
    """The classes of all words of ``docs``."""
    # The end token is in the core whatever its count: each text has one.
    top = word_counts(docs).orderBy(F.col("word") != _END, F.desc("n"), "word").limit(clustered).collect()
    bigrams = _bigrams(docs, [r.word for r in top])
    own = exchange_classes(bigrams, classes)
    member = np.eye(classes)[own]
    core = {r.word: int(c) for r, c in zip(top, own)}
    further = stored(_further_words(docs, core, member.T @ bigrams @ member, min_count), "word-classes")
    in_class, kinds = np.zeros(classes), np.bincount(own[:-1], minlength=classes)
    np.add.at(in_class, own[:-1], [r.n for r in top])
    for r in further.groupBy("own").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        in_class[r.own] += r.n
        kinds[r.own] += r.kinds
    words = int(kinds.sum())
    kinds[-1] += 1  # with one place for unseen words
    common = {r.word: (core[r.word], r.n) for r in top}
    common |= {r.word: (r.own, r.n) for r in further.orderBy(F.desc("n"), "word").limit(max(0, common_words - len(top))).collect()}
    return ClassModel(common, further, np.log10(in_class + ADDED * np.maximum(kinds, 1)), int(in_class.sum()), words)


def _known_parts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Per row: its token count, the sums over common words, the transitions between them, and its other words.

    A transition is a number: the first class times the number of classes, plus
    the second.  Each other word has its place and the classes before and after
    it, -1 if that neighbour is no common word either.
    """
    classes = len(model.sizes)
    # Any other word has class -1 and no count.
    common = docs.sparkSession.sparkContext.broadcast((pa.array(model.common, pa.string()), np.array([*model.common.values(), (-1, 0)])))

    def of_batches(batches):
        names, known = common.value
        classes_of, logs = known[:, 0].astype(np.int32), np.where(known[:, 1] > 0, np.log10(known[:, 1] + ADDED), 0)
        start = classes_of[_places(pa.array([_END]), names)]
        for piece in (p for batch in batches for p in _pieces(batch, batch.column(2), _SPLIT)):
            codes, words, ends = numbered_tokens(piece.column(2))
            starts, places = np.append(0, ends[:-1]), _places(words, names)
            own = np.append(start, classes_of[places][codes])
            common_token = own >= 0
            step, other = common_token[:-1] & common_token[1:], ~common_token[1:]
            place = np.flatnonzero(other)

            def lists(chosen, values):
                return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(chosen)[ends - 1]), pa.int32()), values)

            # The end token is always common, so every other word has a successor.
            others = {"place": pa.array((place - np.repeat(starts, ends - starts)[place]).astype(np.int32)), "before": pa.array(own[place]),
                      "after": pa.array(own[np.minimum(place + 2, len(own) - 1)]), "word": words.take(pa.array(codes[place]))}
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[:2], pa.array(ends - starts), pa.array(np.add.reduceat(common_token[1:], starts, dtype=np.int64)),
                 pa.array(np.add.reduceat(logs[places][codes], starts)), lists(step, pa.array((own[:-1] * classes + own[1:])[step])),
                 lists(other, pa.StructArray.from_arrays(others.values(), others.keys()))],
                ["doc_id", "held_out", "n_tokens", "known", "counts_log", "steps", "others"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(of_batches, f"doc_id {kind}, held_out boolean, n_tokens bigint, known bigint, counts_log double, steps array<int>, "
                                       "others array<struct<place:int,before:int,after:int,word:string>>")


def _other_steps(words: Column, classes: int) -> Column:
    """Transitions to each of a text's other words, in order of place, and on to a common word."""
    def steps(word, i):
        own = F.coalesce(word["own"], F.lit(classes - 1))
        # The word before a word without a known class before it is the one before it in the list.
        previous = F.coalesce(F.get(words, i - 1)["own"], F.lit(classes - 1))
        first = F.when(word["before"] >= 0, word["before"]).otherwise(previous) * classes + own
        return F.when(word["after"] >= 0, F.array(first, own * classes + word["after"])).otherwise(F.array(first))

    return F.flatten(F.transform(words, steps))


def _step_counts(parts: DataFrame, classes: int) -> np.ndarray:
    """How often each transition occurs in ``steps``."""
    def count(batches):
        total = np.zeros(classes * classes, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

    cells = parts.select("steps").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    matrix = np.zeros(classes * classes)
    matrix[cells["cell"].to_numpy(int)] = cells["n"]
    return matrix.reshape(classes, classes)


def _weighed(parts: DataFrame, weights: np.ndarray, name: str) -> DataFrame:
    """``parts`` with the sum of its steps' weights as ``name`` instead of ``steps``."""
    rest = parts.drop("steps").schema
    names = rest.names

    def weigh(batches):
        for batch in batches:
            steps = batch.column(0)
            rows = np.repeat(np.arange(batch.num_rows), steps.value_lengths().to_numpy())
            sums = np.bincount(rows, weights[steps.flatten().to_numpy()], batch.num_rows).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(sums), *batch.columns[1:]], [name, *names])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rest)
    return parts.select("steps", *names).mapInArrow(weigh, f"{name} double, {kinds}")


def score(docs: DataFrame, held_out: Column, clustered: int = CLUSTERED_WORDS, common_words: int = COMMON_WORDS) -> DataFrame:
    """Log10 probabilities of every text under a model of the rows that are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (single words), ``score`` (classes) and
    ``perplexity``.  A null text is an empty one: just its end token.
    """
    source = docs.select("doc_id", held_out.alias("held_out"), "text")
    model = train(source.where(~F.col("held_out")).select("text"), clustered, common_words=common_words)
    classes = len(model.sizes)
    # Rows are numbered once they are stored, so that the numbers stay.
    parts = stored(_known_parts(source, model).withColumn("row", F.monotonically_increasing_id()), "known-parts")
    place = F.struct("other.place", "other.before", "other.after", "own", "n")
    others = (parts.select("row", "held_out", F.explode("others").alias("other")).withColumn("word", F.col("other.word"))
              .join(model.further, "word", "left").groupBy("row", "held_out").agg(F.array_sort(F.collect_list(place)).alias("words"),
                    F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).alias("more_known"),
                    F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("more_log")))
    others = stored(others.select("row", "held_out", "more_known", "more_log", _other_steps(F.col("words"), classes).alias("steps")), "other-parts")
    moves = sum(_step_counts(p.where(~F.col("held_out")), classes) for p in (parts, others)) + ADDED
    weights = (np.log10(moves / moves.sum(1, keepdims=True)) - model.sizes).ravel()
    joined = _weighed(parts.drop("others"), weights, "steps_log").join(_weighed(others.drop("held_out"), weights, "more_steps_log"), "row", "left")
    counted = F.col("counts_log") + F.coalesce("more_log", F.lit(0.0))
    scale = float(np.log10(model.all_tokens + ADDED * (model.all_words + 1)))
    return joined.select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.all_tokens).cast("long").alias("train_tokens"), (counted - F.col("n_tokens") * scale).alias("base_score"),
        (counted + F.col("steps_log") + F.coalesce("more_steps_log", F.lit(0.0))).alias("score"),
    ).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; one in ten, by a checksum of the id, is held out of training."""
    return score(load(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
