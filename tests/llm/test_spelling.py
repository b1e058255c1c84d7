from __future__ import annotations

import random
from collections import Counter

from martcraft.llm import spelling
from tests.llm import corpus


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter, by trying them all."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words: dict[str, int]) -> set[tuple]:
    """The definition, comparing all pairs."""
    found, form = {}, {}
    for w in words:
        others = [x for x in words if near(w, x)]
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w], found[w] = best if best and words[best] >= 2 * words[w] else None, len(others)
    rows = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, words[w], found[w], words.get(form[w])))
    return rows


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(5, 9))) for _ in range(150)] + ["ababababab"]
    often = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, often, k=60)) for _ in range(40)]
    texts.append("ccccc " * 3 + "cccccc " * 7 + "ccccccc " * 15)  # a chain of forms
    rows = spelling.variants(corpus.documents(spark, texts)).collect()
    counts = {w: n for w, n in Counter(" ".join(texts).split()).items() if n >= 3}
    assert {tuple(r) for r in rows} == plain(counts) and len(rows) == len(counts)
    assert any(r.form and r.root != r.form for r in rows)


def test_odd_texts_and_letters(spark):
    texts = corpus.odd_texts() + ["Straße STRASSE strasse strasse, Élan×6 élan÷2 KelvinK abcd"] * 3
    found = {r.word: r.n for r in spelling.variants(corpus.documents(spark, texts)).collect()}
    assert found["strasse"] == 9 and found["straße"] == 3 and found["kelvin"] == 3
    assert found["Élan×"] == found["élan÷"] == 3  # only A-Z change; both signs lie within the range of letters
    assert "abcd" not in found
    assert spelling.variants(corpus.empty(spark)).count() == 0
