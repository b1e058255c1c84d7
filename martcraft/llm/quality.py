"""Quality rules: repetition and length limits, then a log-likelihood ratio.

The ratio compares two multinomials over hashed word n-grams: one counted over
trusted documents, one over the whole raw corpus.  A document's score is the mean
of ln(trusted / raw) over its n-grams, so long and short texts compare alike.
Everything is built-in column functions; a text never leaves its row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.llm.shared import load, words

MIN_WORDS = 50
BUCKETS = 1 << 16
#: Trusted documents used; bounds the id list that is sent to every task.
MAX_TRUSTED = 20_000
#: Mean log ratio below which a text is unlike the trusted documents.
MIN_SCORE = -0.25


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however the plan is rearranged."""
    return F.get(F.transform(F.array(value), body), 0)


def _hashes(texts: Column, size: int) -> Column:
    """Hash of each window of ``size`` words of the array ``texts``."""
    count = F.size(texts)
    hashes = F.transform(F.sequence(F.lit(0), count - size), lambda i: F.xxhash64(*(F.get(texts, i + k) for k in range(size))))
    return F.when(count >= size, hashes).otherwise(F.array().cast("array<bigint>"))


def _repeated_words(hashes: Column, size: int) -> Column:
    """Number of words within windows that occur twice or more."""
    def covered(ordered: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        twice = F.filter(ordered, lambda x, k: (F.get(ordered, k - 1)["h"] == x["h"]) | (F.get(ordered, k + 1)["h"] == x["h"]))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(*(x["i"] + k for k in range(size)))))))

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(ordered, covered)).otherwise(0)


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _buckets(texts: Column, buckets: int) -> Column:
    """Buckets of the one- and two-word n-grams of the array ``texts``."""
    return F.concat(*(F.transform(_hashes(texts, n), lambda h: F.pmod(h, F.lit(buckets)).cast("int")) for n in (1, 2)))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, max_trusted: int = MAX_TRUSTED) -> np.ndarray:
    """ln(trusted share / raw share) for each bucket.

    ``trusted`` holds the ids of documents known to be good.  At most
    ``max_trusted`` of them, chosen by a hash of the id, are counted; the raw
    counts cover every document.  Half a count is added to each bucket's trusted
    count and to the count that its raw share would give, so buckets seen little
    weigh little; without trusted documents all ratios are zero.
    """
    chosen = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    grams = (docs.select("doc_id", _let(words(F.col("text")), lambda w: _buckets(w, buckets)).alias("buckets"))
             .join(F.broadcast(chosen.withColumn("good", F.lit(1))), "doc_id", "left")
             .select("good", F.explode("buckets").alias("bucket")))
    counts = np.zeros((buckets, 2))
    for row in grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("good").alias("good")).collect():
        counts[row.bucket] = row.raw, row.good
    if not counts[:, 1].any():
        return np.zeros(buckets)
    raw, good = counts.T
    return np.log((good + 0.5) / (raw * good.sum() / raw.sum() + 0.5))


def judge(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE, min_words: int = MIN_WORDS,
          buckets: int = BUCKETS, max_trusted: int = MAX_TRUSTED, into: str = "quality") -> DataFrame:
    """``docs`` with a struct, named by ``into``, of counts, score and verdict for each whole text.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``, words within three-word windows that occur twice or
    more.  A text fails the base rules (``base_failed``) with fewer than
    ``min_words`` words or with more than half of its words repeated.  Others are
    ``kept`` if their ``score`` is at least ``min_score``.  A null text is an empty one,
    which fails with score 0.  A column of ``docs`` with the struct's name is replaced.
    """
    # As text the table reaches the plan in one piece; Spark parses it once, before the rows.
    table = ",".join(f"{x:.4f}" for x in log_ratios(docs, trusted, buckets, max_trusted))
    ratios = F.split(F.lit(table), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))

    def measure(w: Column) -> Column:
        count = F.size(w)
        total = F.aggregate(_buckets(w, buckets), F.lit(0.0), lambda s, b: s + F.get(ratios, b))
        return F.struct(
            count.cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            _repeated_lines(text).cast("long").alias("n_dup_lines"),
            _let(_hashes(w, 3), lambda h: _repeated_words(h, 3)).cast("long").alias("n_repeat_words"),
            F.when(count > 0, total / (2 * count - 1)).otherwise(0.0).alias("score"))

    def decide(m: Column) -> Column:
        failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(*(m[n].alias(n) for n in names), failed.alias("base_failed"),
                        (~failed & (m["score"] >= min_score)).alias("kept"), m["score"].alias("score"))

    return docs.withColumn(into, _let(_let(words(F.col("text")), measure), decide))


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, log-ratio score and verdict of every document."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    return judge(docs, trusted_ids(spark, folder)).select("doc_id", "quality.*")
