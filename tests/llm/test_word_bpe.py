from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from martcraft.llm import word_bpe
from tests.llm import corpus

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def own():
    with open(FILE, encoding="utf-8") as file:
        return word_bpe.WordBpe(file.read())


def test_joined_parts_equal_the_whole_text(library, own):
    """Texts with and without white space, cut anywhere."""
    rng = random.Random(4)
    alphabets = ["a", "ab", "aeinrst", "aaaaah ", "the ing on", "éß漢😀", "!?.'s t", "0123456789ab"]
    for k in range(400):
        text = "".join(rng.choice(alphabets[k % len(alphabets)]) for _ in range(rng.randint(2, 200)))
        found = []
        for piece in own.pieces(text):
            parts = [own.of_part(p) for p in word_bpe.cut(piece, rng.randint(1, 30))]
            while len(parts) > 1:
                pairs = [parts[i:i + 2] for i in range(0, len(parts), 2)]
                parts = [word_bpe.join(*p, lambda ids: own.of_part(own.part_of(ids))) if len(p) > 1 else p[0] for p in pairs]
            found += parts[0]
        assert found == library.encode(text, add_special_tokens=False).ids, text


def test_texts_equal_the_library(spark, library):
    unbroken = "".join(random.Random(1).choices("abcdeinrst", k=5_000))
    texts = corpus.odd_texts() + ["It's <|endoftext|>5km<|startoftext|> l'ÉTÉ \x1c\x85 x y é", unbroken + " <|endoftext|>" + unbroken.upper()]
    docs = corpus.documents(spark, texts)
    for part_chars in (700, 1_000_000):
        decoded = word_bpe.decode(word_bpe.encode(docs, FILE, part_chars), FILE)
        assert decoded.columns == [*docs.columns, "token_ids", "decoded"]
        rows, marks = decoded.collect(), {r.doc_id: r for r in word_bpe.digests(decoded, FILE).collect()}
        assert len(rows) == len(texts)
        for row in rows:
            ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
            text = library.decode(ids, skip_special_tokens=False)
            assert row.token_ids == ids and row.decoded == text
            assert marks[row.doc_id][1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert word_bpe.decode(word_bpe.encode(corpus.empty(spark), FILE), FILE).count() == 0
