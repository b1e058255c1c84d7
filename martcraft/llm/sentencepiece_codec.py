"""Encodes texts into the ids of a SentencePiece BPE vocabulary, and back.

Pieces never cross the start of a run of spaces, so a text is encoded word by
word, and each distinct word once per worker.  Within a word, neighbouring parts
are joined in the order of the vocabulary's merge ranks, which gives the same
ids as the library.  (The path of best total score through the pieces would not:
scores of a BPE vocabulary are ranks, not probabilities.)
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.llm.shared import kept, load

_SPACE = "▁"  # stands for a space in pieces
_WORDS = re.compile(f"{_SPACE}*[^{_SPACE}\\n\\t]+|{_SPACE}+|[\\n\\t]")
_CACHED = 500_000


@dataclass(frozen=True, eq=False)
class Pieces:
    """A piece table: the id and merge rank of each piece, and the ids of single bytes."""

    ids: dict[str, int]
    ranks: dict[str, float]
    bytes_from: int
    texts: tuple[bytes, ...]

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        normal = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ids = {model.id_to_piece(i): i for i in normal}
        first = next((i for i in every if model.is_byte(i)), None)
        if first is None or any(len(p) > 1 and re.search(f"[\n\t]|[^{_SPACE}]{_SPACE}", p) for p in ids):
            raise ValueError("only vocabularies with byte pieces, whose pieces end before a space, tab or line feed, are supported")
        texts = [b""] * len(every)
        for piece, i in ids.items():
            texts[i] = piece.replace(_SPACE, " ").encode()
        for b in range(256):
            texts[first + b] = bytes([b])
        return cls(ids, {p: -model.get_score(i) for p, i in ids.items() if len(p) > 1}, first, tuple(texts))

    def of_word(self, word: str) -> tuple[int, ...]:
        """Ids of a word: of all neighbouring parts that form a piece, the best-ranked (then the
        leftmost) are joined, until none are left; characters without a piece become bytes."""
        n, ranks = len(word), self.ranks
        ends, begins = list(range(1, n + 1)), list(range(-1, n))  # of the part that begins, or ends, at a place
        heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := word[i:i + 2]) in ranks]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not 0 < middle < end or ends[middle] != end:
                continue  # one of its parts was joined to another neighbour
            ends[start], ends[middle], begins[end] = end, 0, start
            if end < n and (part := word[start:ends[end]]) in ranks:
                heappush(heap, (ranks[part], start, ends[end]))
            if start and (part := word[begins[start]:end]) in ranks:
                heappush(heap, (ranks[part], begins[start], end))
        found, start = [], 0
        while start < n:
            part = word[start:ends[start]]
            found += [self.ids[part]] if part in self.ids else [self.bytes_from + b for b in part.encode()]
            start = ends[start]
        return tuple(found)


class Encoder:
    """Encodes texts with a bounded memory of words."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.words = pieces, {}

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        literal = f" {text}".split(_SPACE)  # the character itself, which a piece would turn into a space
        mark = [self.pieces.bytes_from + b for b in _SPACE.encode()]
        ids = self._encode(literal[0])
        for part in literal[1:]:
            ids += mark + self._encode(part)
        return ids

    def _encode(self, text: str) -> list[int]:
        words, known = _WORDS.findall(text.replace(" ", _SPACE)), self.words
        if len(known) > _CACHED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.pieces.of_word(word)
        return list(chain.from_iterable(map(known.__getitem__, words)))


def _encoder(pieces: Pieces) -> Encoder:
    """One encoder for all tasks of a worker, which keeps its words between them."""
    return kept(Encoder, pieces)


def _decoded(ids: pa.ListArray, texts: pa.Array) -> list[str]:
    """The texts of lists of ids: piece texts are looked up and joined as whole columns."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
    offsets = pa.array(np.append(0, ends), pa.int32())
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, texts.take(ids.flatten())), pa.scalar(b"", pa.binary()))
    return [text.decode(errors="replace")[1:] for text in joined.to_pylist()]


def _small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts, so that few token lists are held as Python numbers at a time."""
    return (batch.slice(i, rows) for batch in batches for i in range(0, batch.num_rows, rows))


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``token_ids``, an empty array for a null or empty text.

    Ids are those of the library without begin and end tokens; only the
    character U+2581, which the library reads as a space, becomes bytes so that
    texts are restored exactly.  An existing column ``token_ids`` is replaced.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces.load(model_file))
    docs = docs.drop("token_ids")
    place = docs.columns.index("text")

    def of_batches(batches):
        encoder = _encoder(pieces.value)
        for batch in _small(batches):
            ids = pa.array([encoder.encode(t or "") for t in batch.column(place).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "token_ids"])

    return docs.mapInArrow(of_batches, docs.withColumn("token_ids", F.array().cast("array<int>")).schema)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``token_ids``; null ids give an empty text."""
    pieces = encoded.sparkSession.sparkContext.broadcast(Pieces.load(model_file))
    encoded = encoded.drop("decoded")
    place = encoded.columns.index("token_ids")

    def of_batches(batches):
        table = pa.array(pieces.value.texts, pa.binary())
        for batch in _small(batches):
            texts = pa.array(_decoded(batch.column(place), table), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(of_batches, encoded.withColumn("decoded", F.lit("")).schema)


def model_path(tokenizer_folder: str | None = None) -> str:
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token ids of every document, and whether they decode to the same text."""
    model = model_path(tokenizer_folder)
    encoded = encode(load(spark, folder, "documents").select("doc_id", "text"), model)
    return decode(encoded, model).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
                                         (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
