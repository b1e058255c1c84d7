"""Toxicity by a chain of linear classifiers over word features.

Categories are predicted one after the other.  Each model sees the words of a
text and the probabilities that the earlier models gave, so related categories
inform each other.  Later models are trained on out-of-fold probabilities:
those an earlier model gave to rows it had not learned from.

Features are whole words and their first four and five letters, which also
catch inflected and newly composed forms of a known word.  They count by their
share of a text's words: a long harmless text may hold a suspect word by chance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain as joined

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.llm.shared import kept, load

#: Labelled documents learned from at most; also bounds what the driver holds.
MAX_LABELLED = 20_000
FEATURES = 2_000
FOLDS = 3
THRESHOLD = 0.5
#: One in so many words gives a feature the value 1.
WORDS_PER_UNIT = 50
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„…"
_CACHED_WORDS = 300_000


def word_features(word: str) -> tuple[str, ...]:
    """``word`` in lower case without outer punctuation, and its beginnings marked ``*``."""
    word = word.lower().strip(_PUNCTUATION)
    if len(word) >= 5:
        return word, word[:4] + "*", word[:5] + "*"
    return (word, word + "*") if len(word) == 4 else (word,) if word else ()


def _remembering(features: Callable[[str], tuple[str, ...]]) -> Callable[[str], tuple[str, ...]]:
    return lru_cache(_CACHED_WORDS)(features)


@dataclass(frozen=True, eq=False)
class Chain:
    """Weights of each category's model: words, then earlier categories, then a constant."""

    categories: tuple[str, ...]
    index: dict[str, int]
    weights: tuple[np.ndarray, ...]


class _WordWeights(dict):
    """Each model's weight of each word met so far: the sum over the word's features."""

    def __init__(self, chain: Chain):
        super().__init__()
        columns = np.column_stack([w[:len(chain.index)] for w in chain.weights]).tolist()
        self.known = {feature: tuple(columns[i]) for feature, i in chain.index.items()}
        self.none = (0.0,) * len(chain.weights)

    def __missing__(self, word: str) -> tuple[float, ...]:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        found = [self.known[f] for f in word_features(word) if f in self.known]
        weights = self[word] = tuple(map(sum, zip(*found))) if found else self.none
        return weights


class _Scorer:
    """Applies a chain to texts."""

    def __init__(self, chain: Chain):
        self.words = _WordWeights(chain)
        self.models = [(w[len(chain.index):-1], w[-1]) for w in chain.weights]

    def probabilities(self, text: str) -> list[float]:
        """One probability per category."""
        words, known = text.split(), []
        weights = np.fromiter(joined.from_iterable(map(self.words.__getitem__, words)), float).reshape(-1, len(self.models))
        for total, (earlier, constant) in zip(weights.sum(0), self.models):
            value = WORDS_PER_UNIT * total / max(1, len(words))
            known.append(float(_sigmoid(value + np.dot(earlier, known) + constant)))
        return known


def _scorer(chain: Chain) -> _Scorer:
    """One scorer for all tasks of a worker, which keeps its words between them."""
    return kept(_Scorer, chain)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(rows: np.ndarray, cols: np.ndarray, values: np.ndarray, more: np.ndarray, target: np.ndarray, features: int,
         steps: int = 250, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on the sparse features ``values`` and the dense columns ``more``, by Adam."""
    n, dense = len(target), np.column_stack([more, np.ones(len(target))])
    w = np.zeros(features + dense.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        x = np.bincount(rows, values * w[cols], n) + dense @ w[features:]
        error = (_sigmoid(x) - target) / n
        slope = np.concatenate([np.bincount(cols, values * error[rows], features), error @ dense]) + decay * w
        slope[-1] -= decay * w[-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w = w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w


def _fit_chain(rows: np.ndarray, cols: np.ndarray, values: np.ndarray, targets: np.ndarray, features: int,
               folds: int) -> tuple[np.ndarray, ...]:
    """A model per column of ``targets``; feature ``cols[i]`` of text ``rows[i]`` is ``values[i]``."""
    n = len(targets)
    fold, known, weights = np.arange(n) % folds, np.zeros((n, 0)), []
    for target in targets.T:
        weights.append(_fit(rows, cols, values, known, target, features))
        if len(weights) == targets.shape[1]:
            break  # no later model needs the last one's probabilities
        unseen = np.zeros(n)
        for k in range(folds):
            train, place = fold != k, np.cumsum(fold != k) - 1
            if not train.any():
                continue
            own = train[rows]
            w = _fit(place[rows[own]], cols[own], values[own], known[train], target[train], features)
            x = np.bincount(rows, values * w[cols], n) + known @ w[features:-1] + w[-1]
            unseen[~train] = _sigmoid(x)[~train]
        known = np.column_stack([known, unseen])
    return tuple(weights)


def _with_features(docs: DataFrame, keep: dict[str, int] | None = None) -> DataFrame:
    """``doc_id``, the features of each text (names, or positions in ``keep``) and their values."""
    kind = "string" if keep is None else "int"

    def of_batches(batches):
        features_of = kept(_remembering, word_features)
        for batch in batches:
            found, values = [], []
            for text in batch.column(1).to_pylist():
                mine: Counter = Counter()
                words = (text or "").split()
                for word, times in Counter(words).items():
                    for feature in features_of(word):
                        if keep is None or feature in keep:
                            mine[feature if keep is None else keep[feature]] += times
                found.append(list(mine))
                values.append([WORDS_PER_UNIT * times / len(words) for times in mine.values()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.string() if keep is None else pa.int32())),
                 pa.array(values, pa.list_(pa.float64()))], ["doc_id", "found", "values"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(of_batches, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, "
                                         f"found array<{kind}>, values array<double>")


def train(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], max_labelled: int = MAX_LABELLED,
          features: int = FEATURES, folds: int = FOLDS) -> Chain:
    """The chain learned from ``labels`` (``doc_id`` and a 0/1 column per category).

    Rows with a null id or category are left out.  Of the rest at most
    ``max_labelled`` documents, chosen by a hash of their id, are used, with
    the ``features`` features that tell the categories apart best.  Without
    labelled rows every probability is one half.
    """
    chosen = (labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    named = _with_features(texts).join(F.broadcast(chosen), "doc_id")
    counts = named.select(F.explode("found").alias("feature"), *categories).groupBy("feature").agg(
        F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).where("n >= 5")
    totals = chosen.agg(F.count("*"), *(F.sum(c) for c in categories)).first()
    shares = [(t or 0) / max(1, totals[0]) for t in totals[1:]]
    # Distance of the count from what the category's share would give, in standard deviations.
    apart = F.greatest(F.lit(0.0), *(F.abs(F.col(c) - F.col("n") * s) / F.sqrt(F.col("n") * (s * (1 - s) + 1e-6))
                                     for c, s in zip(categories, shares)))
    best = counts.orderBy(apart.desc(), "feature").limit(features).select("feature").collect()
    index = {r.feature: i for i, r in enumerate(best)}
    # Sorted here, as Spark would read the texts twice to sort them.
    learned = (_with_features(texts, index).join(F.broadcast(chosen), "doc_id")
               .select(F.xxhash64("doc_id").alias("order"), "found", "values", *categories).toArrow().sort_by("order"))
    found, values = (pa.concat_arrays(learned[c].chunks or [pa.array([], learned[c].type)]) for c in ("found", "values"))
    rows = np.repeat(np.arange(len(learned)), found.value_lengths().to_numpy(zero_copy_only=False).astype(int))
    targets = np.column_stack([learned[c].to_numpy().astype(float) for c in categories])
    return Chain(categories, index, _fit_chain(rows, found.flatten().to_numpy().astype(int), values.flatten().to_numpy(),
                                               targets, len(index), folds))


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and one probability column per category, named ``p_<category>``."""
    names = [f"p_{c}" for c in chain.categories]
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def of_batches(batches):
        scorer = _scorer(shared.value)
        for batch in batches:
            rows = [scorer.probabilities(t or "") for t in batch.column(1).to_pylist()]
            values = np.array(rows, float).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, values.T)], ["doc_id", *names])

    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(of_batches, ", ".join([f"doc_id {kind}", *(f"{n} double" for n in names)]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities and verdict for every document; a null or empty text has no features."""
    docs = load(spark, folder, "documents")
    return judge(docs, load(spark, folder, "labels"))


def judge(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, p_unfit, p_toxic, toxic``: first whether a text is unfit to read, then whether it is toxic."""
    return score(docs, _unfit_then_toxic(docs, labels)).withColumn("toxic", F.col("p_toxic") >= threshold)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that ``judge`` doesn't find toxic, with all their columns.

    Each row is judged where it is, so no text is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_unfit_then_toxic(docs, labels))

    @F.pandas_udf("boolean")
    def toxic(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _scorer(shared.value)
        for texts in batches:
            yield pd.Series([scorer.probabilities(t or "")[-1] >= threshold for t in texts], dtype=bool)

    return docs.where(~toxic("text"))


def _unfit_then_toxic(docs: DataFrame, labels: DataFrame) -> Chain:
    graded = labels.select("doc_id", (1 - F.col("quality")).alias("unfit"), "toxic")
    return train(docs, graded, ("unfit", "toxic"))
