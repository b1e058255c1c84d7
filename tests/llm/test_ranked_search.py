from __future__ import annotations

import math
import random
import re
from collections import Counter

from martcraft.llm import ranked_search
from tests.llm import corpus


def words(text: str | None) -> Counter:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def plain(texts: list, queries: list, top: int) -> list[tuple]:
    """Scores every document for every query."""
    docs = [words(t) for t in texts]
    count, total = sum(map(bool, docs)), sum(d.total() for d in docs)
    rows = []
    for item, query in queries:
        scores = []
        for i, doc in enumerate(docs):
            size = 75 + 25 * doc.total() * count // max(1, total)
            score = 0
            for term, times in words(query).items():
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(term in d for d in docs) + 1)))
                score += times * weight * (10**9 * doc[term] // (1000 * doc[term] + 12 * size))
            scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)]
    return rows


def test_best_documents_equal_scoring_all(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "漢字"]
    often = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = corpus.odd_texts() + [" ".join(rng.choices(vocabulary, often, k=rng.randint(1, 40))) for _ in range(300)] + ["tie W1,w2"] * 9
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for i in range(20)]
    queries += [(20, None), (21, ""), (22, "nowhere"), (23, "Tie w2 w2"), (24, "same TEXT one é")]
    items = spark.createDataFrame([(i, q, "x") for i, q in queries], "item_id int, text string, score string")
    docs = corpus.documents(spark, texts)
    for options in ({}, {"block_documents": 16, "queries_per_pass": 7}):
        rows = ranked_search.search(docs, items, top=5, **options).collect()
        assert sorted(map(tuple, rows)) == plain(texts, queries, 5)


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert ranked_search.search(corpus.empty(spark), items).count() == 0
    assert ranked_search.search(corpus.documents(spark, ["a b"]), items.where("item_id > 1")).count() == 0
