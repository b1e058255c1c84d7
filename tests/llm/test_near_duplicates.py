from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from martcraft.llm import graph, simhash
from tests.llm import corpus


def plain_fingerprint(text):
    """The definition, bit by bit."""
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(marks, bits):
    """Component ids by comparing all pairs."""
    found = dict(enumerate(range(len(marks))))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if (a ^ b).bit_count() <= bits and found[j] < found[i]:
                    found[i], changed = found[j], True
    return found


def test_fingerprints_follow_their_definition():
    for text in corpus.odd_texts()[:-1] + ["a b c a b c a b c d", " ".join(map(str, range(700)))]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_every_close_pair_is_found(spark):
    rng = random.Random(1)
    marks = [rng.getrandbits(64) for _ in range(30)]
    for mark in marks[:30]:  # neighbours at 1 to 4 bits
        for n in range(1, 5):
            marks.append(mark ^ sum(1 << b for b in rng.sample(range(64), n)))
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    for bits in (0, 2, 3):
        rows = simhash.close_fingerprints(spark.createDataFrame([(m,) for m in signed], "fingerprint bigint"), bits).collect()
        expected = {(min(a, b), max(a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}
        assert sorted((r.low, r.high) for r in rows) == sorted(expected)


def test_copies_at_anchors_are_never_broadcast(spark):
    """There are about 65 for each fingerprint, too many for one machine."""
    marks = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    plan = simhash.close_fingerprints(marks)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_cycles_and_odd_links(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 32), (32, 30), (30, 31), (40, 40), (50, None)]
    found = {r.node: r.root for r in graph.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, 31: 30, 32: 30}


def test_documents_get_the_smallest_id_they_reach(spark):
    base = " ".join(f"w{i}" for i in range(3000))
    texts = corpus.odd_texts() + [base, base + " tail", base.upper(), base.replace("w7 ", "v7 ")]
    rows = simhash.near_duplicates(corpus.documents(spark, texts)).collect()
    marks = [simhash.fingerprint(t) for t in texts]
    assert {r.doc_id: r.component_id for r in rows} == smallest_reachable(marks, 2)
    assert simhash.near_duplicates(corpus.empty(spark)).count() == 0
