"""Groups spelling variants: words one letter away from a much more frequent word.

Two words that differ by one letter share most of their bigrams.  All bigrams
are put in one order, rare ones first, and the first few of a word are its
prefix.  Two bigrams of the prefix that don't overlap are its pivots.  One
changed letter lies after the first pivot or before the second, so one of them
is left, and of two near words, the one whose prefix ends first in the order has
it in the other's prefix too.  Its position is limited: up to the first pivot, or
from the second on, both words are the same.  Words are joined on these parts,
and each pair found is verified.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.llm.shared import stored

#: Letters of words: basic Latin and those with accents up to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 5
MIN_COUNT = 3
#: How many times as frequent as a variant its form must be.
MIN_RATIO = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bigrams in a prefix.  Three always hold two that don't overlap; more give rarer pivots to choose from.
_PREFIX = 5


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: the runs of letters in all texts, with A-Z in lower case, and how often each occurs."""
    runs = docs.select(F.explode(F.split("text", f"[^{LETTERS}]+")).alias("run")).where(F.length("run") >= min_length)
    # Spellings are counted first, so that only distinct ones are changed to lower case.
    return (runs.groupBy("run").agg(F.count("*").alias("n"))
            .groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def pivots(prefix: list[int], up_to: list[float], onwards: list[float]) -> tuple[int, int]:
    """The places, out of those in ``prefix``, of two bigrams that don't overlap and select the fewest words.

    ``up_to`` and ``onwards`` have for each place about how many words are the
    same up to that bigram's end, and from its start on.
    """
    best, first, ended = (math.inf, 0, 0), (math.inf, 0), 0
    for place in prefix:
        while prefix[ended] < place - 1:  # bigrams that end before this one begins
            first = min(first, (up_to[prefix[ended]], prefix[ended]))
            ended += 1
        if ended:
            best = min(best, (first[0] + onwards[place], first[1], place))
    return best[1:]


def _signatures(words: DataFrame, grams: dict[str, tuple[int, int, float]]) -> DataFrame:
    """Two rows for each bigram of a word's prefix: the word up to its end, and from its start on.

    ``grams`` has each bigram's place in the order, the number of its occurrences
    in words, and their share in those of its first letter.  ``last`` is the end
    of the word's prefix in that order.
    """
    known = words.sparkSession.sparkContext.broadcast(grams)

    def of_batches(batches):
        grams = known.value
        for whole in batches:
            for batch in (whole.slice(i, 2_000) for i in range(0, whole.num_rows, 2_000)):
                rows = []
                for i, word in enumerate(batch.column(0).to_pylist()):
                    order, counts, shares = zip(*(grams[word[k:k + 2]] for k in range(len(word) - 1)))
                    last = sorted(order)[:_PREFIX][-1]
                    # Every bigram up to the last in order belongs to the prefix, also if it occurs again.
                    prefix = [k for k, place in enumerate(order) if place <= last]
                    up_to = list(accumulate(shares[1:], mul, initial=counts[0]))
                    known_after = list(accumulate(shares[:0:-1], mul, initial=1.0))[::-1]
                    first, second = pivots(prefix, up_to, list(map(mul, counts, known_after)))
                    for k in prefix:
                        rows += [(i, f"{word[:k + 2]}-", k == first, last), (i, f"-{word[k:]}", k == second, last)]
                at, parts, pivot, last = zip(*rows)
                at = pa.array(at)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(parts), pa.array(pivot), pa.array(last, pa.int32())],
                                                 ["word", "n", "part", "pivot", "last"])

    return words.select("word", "n").mapInArrow(of_batches, "word string, n bigint, part string, pivot boolean, last int")


def near_words(words: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n``: each pair of distinct words that one inserted, deleted or replaced letter tells apart, once.

    ``words`` has distinct words of at least four letters and their counts ``n``.
    """
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))).alias("gram"))
    # A pair of letters each: a few thousand at most.
    ranked = grams.groupBy("gram").count().orderBy("count", "gram").collect()
    letters = Counter()
    for gram, n in ranked:
        letters[gram[0]] += n
    signed = stored(_signatures(words, {gram: (i, n, n / letters[gram[0]]) for i, (gram, n) in enumerate(ranked)}), "word-signatures")
    left = signed.where("pivot").select("part", F.col("last").alias("a_last"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    right = signed.select("part", F.col("last").alias("b_last"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    near = left.join(right, "part").where("a_last <= b_last").where(F.levenshtein("a", "b", 1) == 1)
    first = F.col("a") < F.col("b")
    return near.select(F.least("a", "b").alias("a"), F.when(first, F.col("a_n")).otherwise(F.col("b_n")).alias("a_n"),
                       F.greatest("a", "b").alias("b"), F.when(first, F.col("b_n")).otherwise(F.col("a_n")).alias("b_n")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where one comes by going from form to form.

    Each round doubles the steps taken.  Counts grow by ``MIN_RATIO`` or more at
    each step, so chains are short and have no circles.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stored(links.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                             F.col("further").isNotNull().alias("moved")), "word-forms")
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of the texts of ``docs``.

    Words have at least ``min_length`` letters and occur ``min_count`` times.
    ``n_near`` is the number of words one letter away.  The most frequent of them
    (ties: the first in code-point order) is the word's ``form`` if it occurs at least
    ``min_ratio`` times as often.  ``root`` is the last of the chain of forms, or the
    word itself.  Null and empty texts have no words; repeated rows count again;
    an empty table gives an empty result.
    """
    if min_length < 4 or min_ratio < 2:
        raise ValueError("words need four letters, and forms twice the occurrences")
    words = stored(word_counts(docs, min_length, min_count), "word-counts")
    pairs = near_words(words)
    def seen(word, other):
        return F.struct(F.col(word).alias("word"), F.col(other).alias("other"), F.col(f"{other}_n").alias("other_n"))

    best = (pairs.select(F.inline(F.array(seen("a", "b"), seen("b", "a")))).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus"), "other")).alias("best")))
    known = -F.col("best.minus") >= min_ratio * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("best.other")).alias("form"),
        F.when(known, -F.col("best.minus")).alias("form_n")), "word-variants")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
