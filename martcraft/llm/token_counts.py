"""Exact token counts of a byte-level BPE vocabulary, without encoding whole texts.

Byte-level BPE encodes each pre-token (a word with its leading space, a number,
a run of punctuation) by itself, so a text's count is the sum over its
pre-tokens.  Lengths of frequent pre-tokens go to every task in a small table;
others are encoded once per worker and remembered.  No pre-token is shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martcraft.llm.shared import load

LIMIT = 512
#: Documents from which the table of frequent pre-tokens is drawn, and its size.  They only affect speed.
TABLE_DOCUMENTS = 2_000
TABLE_SIZE = 30_000
_CACHED = 500_000

# The vocabulary's pre-token pattern.  For the characters that _PLAIN allows, Python's
# classes agree with the Unicode ones of the tokenizer; other texts are encoded whole.
_PRE_TOKENS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_PLAIN = re.compile("[\t\n\r -~¡-§«¬®-±´¶·»¿-ɏ‐-‧‰-⁞€]*")


@lru_cache(1)
def _tokenizer(data: str) -> Tokenizer:
    return Tokenizer.from_str(data)


class _Lengths(dict):
    """Token count of each pre-token met so far."""

    def __init__(self, frequent: dict[str, int], tokenizer: Tokenizer):
        super().__init__(frequent)
        self.frequent, self.tokenizer = frequent, tokenizer
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, pre_token: str) -> int:
        if len(self) > _CACHED:
            self.clear()
            self.update(self.frequent)
        count = self[pre_token] = self.whole(pre_token)
        return count

    def whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def of(self, text: str) -> int:
        if not _PLAIN.fullmatch(text) or any(s in text for s in self.special):
            return self.whole(text)
        return sum(map(self.__getitem__, _PRE_TOKENS.findall(text)))


def _frequent(docs: DataFrame, tokenizer: Tokenizer, documents: int, size: int) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens of some documents, chosen by a hash of their id."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)

    def count(batches):
        found = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(_PRE_TOKENS.findall(text or ""))
        common = found.most_common(size)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in common], pa.string()), pa.array([n for _, n in common], pa.int64())],
                                         ["pre_token", "n"])

    some = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    best = (some.mapInArrow(count, "pre_token string, n bigint").groupBy("pre_token").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "pre_token").limit(size).collect())
    lengths = _Lengths({}, tokenizer)
    return {r.pre_token: lengths.whole(r.pre_token) for r in best}


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT, table_documents: int = TABLE_DOCUMENTS,
                 table_size: int = TABLE_SIZE) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Counts equal those of the tokenizer for the whole text, without added
    special tokens; strings of special tokens inside a text count as one token.
    A null text counts as empty.  ``tokenizer_file`` is read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        data = file.read()
    own = _tokenizer(data)
    own.no_truncation()
    own.no_padding()
    data = own.to_str()
    frequent = docs.sparkSession.sparkContext.broadcast((data, _frequent(docs, own, table_documents, table_size)))

    def count(batches):
        data, table = frequent.value
        lengths = _Lengths(table, _tokenizer(data))
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            counts = [lengths.of(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(counts, pa.int64()),
                 pa.array([n > limit for n in counts], pa.bool_())], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts of every document; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(load(spark, folder, "documents"), file)
