from __future__ import annotations

import re
from collections import Counter

from martcraft.llm import quality
from tests.llm import corpus


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_version(spark):
    texts = corpus.odd_texts() + ["a b c a b c\na b c\na b c\n\n\n#|$ x", "x x x x x", "p q r s p q r"]
    docs = corpus.documents(spark, texts)
    rows = quality.judge(docs, docs.select("doc_id")).select("doc_id", "quality.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)


def test_text_unlike_the_trusted_documents_goes(spark):
    good = [" ".join(f"plain{(i + 5 * k) % 97}" for i in range(1, 80)) for k in range(1, 40)]
    bad = [" ".join(f"junk{(i + 5 * k) % 89}|" for i in range(1, 80)) for k in range(1, 10)]
    docs = corpus.documents(spark, good + bad)
    judged = quality.judge(docs, docs.where("doc_id < 20")).select("doc_id", "quality.kept", "quality.base_failed")
    assert {r.doc_id for r in judged.where("kept").collect()} == {
        r.doc_id for r in judged.where("not base_failed").collect() if r.doc_id < len(good)}
    assert quality.judge(corpus.empty(spark), corpus.empty(spark)).count() == 0
