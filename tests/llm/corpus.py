"""Small document tables made up for the tests, with the odd rows every operator must bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, low string, root string, digest string, words string"


def documents(spark, texts):
    """Documents with further columns whose names operators also use inside."""
    return spark.createDataFrame([(i, t, "x", None, "y", "z") for i, t in enumerate(texts)], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, repeated rows, control characters, other scripts and a very long text."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    long_text = " ".join(rng.choice(words) for _ in range(30_000))
    return [None, "", " \t\n", "one", "same text here now", "same text here now", "A\x0bb\x0cc\r\nd", "漢字 😀 ▁ text", long_text]
