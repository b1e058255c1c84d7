"""Encodes texts with a word-level BPE vocabulary, and decodes them.

Most texts are encoded word by word, each distinct word once per worker.  A long text
is cut into parts wherever their length is reached, also within words.  Spark encodes the
parts in parallel and puts neighbours together, two by two.  Around each join a window of
tokens is encoded anew, and widened until its first and last token are the ones that were
there before.  BPE tokens are right as soon as each two neighbours are right together,
so those outside the window stay, and the whole is exactly what encoding it at once gives,
even for a text without any white space.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martcraft.llm.shared import load, stored

#: Longer texts are encoded in parts of this length.
PART_CHARS = 65_536
_CACHED_WORDS, _CACHED_LENGTH = 100_000, 100


class WordBpe:
    """The vocabulary, from the text of the tokenizer's file.

    A long text becomes a string in the vocabulary's own alphabet, with a space after
    each word, so that any part of it can be encoded: a word that a part only begins has no
    space, and gets no tokens for ends of words.
    """

    def __init__(self, data: str):
        self.data, parts = data, json.loads(data)
        self.suffix = parts["model"].get("end_of_word_suffix")
        if not self.suffix or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
            raise ValueError("only vocabularies with ends of words, whose special tokens stand for their plain text, are supported")
        self.whole = Tokenizer.from_str(data)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        # Words of texts.  Those still in use when there are too many move on from the older to the newer ones.
        self.encoded: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.known: dict[str, list[int]] = {}  # words of parts

    @cached_property
    def tokens(self) -> list[str]:
        return [self.whole.id_to_token(i) or "" for i in range(self.whole.get_vocab_size())]

    @cached_property
    def for_parts(self) -> tuple[Tokenizer, Tokenizer]:
        """For whole words and for beginnings of words, both in the vocabulary's own alphabet."""
        parts = json.loads(self.data) | {"added_tokens": [], "normalizer": None, "pre_tokenizer": None, "post_processor": None}
        return tuple(Tokenizer.from_str(json.dumps(parts | {"model": parts["model"] | {"end_of_word_suffix": end}})) for end in (self.suffix, None))

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit numbers, encoded word by word."""
        split = [text.encode().split() for text in texts]
        if len(self.encoded) > _CACHED_WORDS:
            self.older, self.encoded = self.encoded, {}
        known, older = self.encoded, self.older
        new = set(chain.from_iterable(split)).difference(known)
        known |= {word: older[word] for word in new & older.keys()}
        new = [word for word in new if word not in known]
        known |= zip(new, self._of_words(new))
        found = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > _CACHED_LENGTH:
                del known[word]
        return found

    def _of_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Ids of single words.  Many are encoded in one call, with a special token between them."""
        name, mark = next(iter(self.special.items()), (" ", -1))
        for i in range(0, len(words), 1_000):
            some = [w.decode() for w in words[i:i + 1_000]]
            ids = np.array(self.whole.encode_batch_fast([name.join(some)], add_special_tokens=False)[0].ids, "<i4")
            ends = np.nonzero(ids == mark)[0]
            if len(ends) == len(some) - 1:
                data = ids.tobytes()
                yield from (data[4 * a:4 * b] for a, b in zip([0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)]))
            else:  # a word holds the special token itself
                yield from (np.array(self.whole.encode(w, add_special_tokens=False).ids, "<i4").tobytes() for w in some)

    def pieces(self, text: str) -> Iterator[int | str]:
        """Ids of special tokens in the text, and what lies between them in the vocabulary's alphabet."""
        names = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)"
        for part in re.split(f"({names})", text):
            if part in self.special:
                yield self.special[part]
            elif words := self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(part)):
                yield "".join(f"{word} " for word, _ in words)

    def of_part(self, part: str) -> list[int]:
        *words, begun = part.split(" ")
        whole_words, beginnings = self.for_parts
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        found = []
        for word in words:
            if (ids := self.known.get(word)) is None:
                ids = whole_words.encode(word, add_special_tokens=False).ids
                if len(word) <= _CACHED_LENGTH:
                    self.known[word] = ids
            found.append(ids)
        return [*chain.from_iterable(found), *beginnings.encode(begun, add_special_tokens=False).ids]

    def part_of(self, ids: list[int]) -> str:
        """The part that ids stand for."""
        tokens = [self.tokens[i] for i in ids]
        return "".join(t.removesuffix(self.suffix) + " " if t.endswith(self.suffix) else t for t in tokens)


def cut(text: str, size: int) -> list[str]:
    """Parts of about ``size`` characters; a space stays with the letter before it."""
    places = [0]
    while places[-1] + size < len(text):
        end = places[-1] + size
        places.append(end + (text[end] == " "))
    return [part for a, b in zip(places, [*places[1:], len(text)]) if (part := text[a:b])]


def join(left: list[int], right: list[int], encode_again: Callable[[list[int]], list[int]]) -> list[int]:
    """The ids of two neighbouring parts together; ``encode_again`` encodes the text of a few of them."""
    before = after = 1
    while True:
        before, after = min(before, len(left)), min(after, len(right))
        window = encode_again(left[len(left) - before:] + right[:after])
        same_start = before == len(left) or window[0] == left[-before]
        same_end = after == len(right) or window[-1] == right[after - 1]
        if same_start and same_end:
            return left[:len(left) - before] + window + right[after:]
        before, after = before if same_start else 2 * before, after if same_end else 2 * after


@lru_cache(1)
def _vocabulary(data: str) -> WordBpe:
    """One vocabulary for all tasks of a worker, which keeps its words between them."""
    return WordBpe(data)


def _small(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for batch in batches for i in range(0, batch.num_rows, rows))


_PARTS = "row bigint, place int, part int, last int, ids array<int>"


def _with_ids(batch: pa.RecordBatch, ids: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array([ids], pa.list_(pa.int32()))], ["row", "place", "part", "last", "ids"])


def _joined(parts: DataFrame, data) -> DataFrame:
    """``row, place, ids`` of each piece, from its encoded parts 0 to ``last``; every round halves their number."""
    def join_two(batches):
        own = _vocabulary(data.value)
        for batch in _small(batches, 1):
            both = [part["ids"] for part in batch.column("both")[0].as_py()]
            yield _with_ids(batch, join(*both, lambda ids: own.of_part(own.part_of(ids))) if len(both) > 1 else both[0])

    most = parts.agg(F.max("last")).first()[0] or 0
    while most:
        pairs = parts.groupBy("row", "place", F.shiftright("part", 1).alias("part"), F.shiftright("last", 1).alias("last"))
        both = pairs.agg(F.array_sort(F.collect_list(F.struct(F.col("part").alias("at"), "ids"))).alias("both"))
        parts, most = stored(both.mapInArrow(join_two, _PARTS), "joined-parts"), most >> 1
    return parts.select("row", "place", "ids")


def _encode_in_parts(long: DataFrame, data, part_chars: int) -> DataFrame:
    """``row, ids`` of long texts given as ``row, text``."""
    def pieces(batches):
        own = _vocabulary(data.value)
        for batch in _small(batches, 1):
            row, text = batch.column(0)[0].as_py(), batch.column(1)[0].as_py()
            rows = []
            for place, piece in enumerate(own.pieces(text)):
                parts = [None] if isinstance(piece, int) else cut(piece, part_chars)
                rows += [(row, place, i, len(parts) - 1, part, [piece] if part is None else None) for i, part in enumerate(parts)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *[pa.int32()] * 3, pa.string(), pa.list_(pa.int32())))],
                                                 ["row", "place", "part", "last", "ids_text", "ids"])

    def encode_parts(batches):
        own = _vocabulary(data.value)
        for batch in _small(batches, 1):
            text = batch.column("ids_text")[0].as_py()
            yield _with_ids(batch, batch.column("ids")[0].as_py() if text is None else own.of_part(text))

    # Dealt out by part, so that many tasks share the parts of one text.
    parts = long.mapInArrow(pieces, "row bigint, place int, part int, last int, ids_text string, ids array<int>").repartition("row", "place", "part")
    joined = _joined(stored(parts.mapInArrow(encode_parts, _PARTS), "encoded-parts"), data)
    in_order = F.array_sort(F.collect_list(F.struct("place", "ids")))
    return joined.groupBy("row").agg(F.flatten(F.transform(in_order, lambda piece: piece["ids"])).alias("ids"))


def encode(docs: DataFrame, tokenizer_file: str, part_chars: int = PART_CHARS) -> DataFrame:
    """``docs`` with ``token_ids``, as the library gives them without added special tokens.

    Strings of special tokens inside a text become those tokens.  Null, empty and
    blank texts have no ids; repeated rows stay repeated.  An existing column
    ``token_ids`` is replaced.  ``tokenizer_file`` is read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    WordBpe(text)  # stops here if the vocabulary isn't supported
    data = docs.sparkSession.sparkContext.broadcast(text)
    docs = docs.drop("token_ids")
    at = docs.columns.index("text")

    def of_texts(batches):
        own = _vocabulary(data.value)
        for batch in _small(batches, 500):
            ids = own.ids([t or "" for t in batch.column(at).to_pylist()])
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "token_ids"])

    none = F.array().cast("array<int>")
    is_long = F.coalesce(F.length("text") > part_chars, F.lit(False))
    encoded = docs.where(~is_long).mapInArrow(of_texts, docs.withColumn("token_ids", none).schema)
    # Rows are numbered once they are stored, so that the numbers stay.
    long = stored(docs.where(is_long).withColumn("token_ids", F.monotonically_increasing_id()), "long-texts")
    if long.isEmpty():
        return encoded
    ids = _encode_in_parts(long.select("token_ids", "text"), data, part_chars)
    return encoded.union(long.join(ids, long["token_ids"] == ids["row"], "left").select(*(long[c] for c in docs.columns), F.coalesce("ids", none)))


def _shown(ids: pa.ListArray, tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The tokens of each list of ids with a space between, and where each list ends among all ids."""
    ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.take(ids.flatten())), " "), ends


def _tokens(spark: SparkSession, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(WordBpe(file.read()).tokens)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``decoded``: the tokens of ``token_ids`` with a space between, special ones included.

    The vocabulary has no rules to restore spelling, so this is how the library shows
    ids.  Null ids give an empty text; an existing column ``decoded`` is replaced.
    """
    tokens = _tokens(encoded.sparkSession, tokenizer_file)
    encoded = encoded.drop("decoded")
    at = encoded.columns.index("token_ids")

    def of_batches(batches):
        table = pa.array(tokens.value, pa.string())
        for batch in _small(batches, 500):
            yield pa.RecordBatch.from_arrays([*batch.columns, _shown(batch.column(at), table)[0]], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(of_batches, encoded.withColumn("decoded", F.lit("")).schema)


def digests(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of texts with ``token_ids``, which are decoded for it.

    Ids are hashed as unsigned 32-bit numbers, lowest byte first.
    """
    tokens = _tokens(encoded.sparkSession, tokenizer_file)

    def of_batches(batches):
        table = pa.array(tokens.value, pa.string())
        for batch in _small(batches, 500):
            texts, ends = _shown(batch.column(1), table)
            data = memoryview(batch.column(1).flatten().to_numpy().astype("<u4")).cast("B")
            marks = [hashlib.sha256(data[4 * a:4 * b]).hexdigest() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends), pa.int64()), pa.array(marks, pa.string()),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts.to_pylist()], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    source = encoded.select("doc_id", "token_ids")
    return source.mapInArrow(of_batches, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """The number of tokens of every document, and digests of its ids and of the decoded text."""
    file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return digests(encode(load(spark, folder, "documents").select("doc_id", "text"), file), file)
