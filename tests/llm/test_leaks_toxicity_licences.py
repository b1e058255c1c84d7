from __future__ import annotations

from martcraft.llm import decontamination, licences, toxicity
from tests.llm import corpus

# Benchmark questions made up for the tests.
ITEMS = [(1, "A farmer sells 12 eggs for 3 dollars. How much do 36 eggs cost if he asks 12 customers for the same price?"),
         (2, "Two four"), (3, None), (4, "..."), (5, "In summer the teacher Maria walks 5 km to the old school near the river every single day.")]


def test_copied_and_changed_questions_are_leaks_but_mixed_values_are_not(spark):
    question = ITEMS[0][1]
    changed = question.replace("12", "10").replace("36", "50").replace("3 dollars", "4 euros")
    mixed = changed.replace("10 customers", "11 customers")  # 12 stands for two numbers
    one_number = question.replace("12 customers", "11 customers")  # a copy but for one word
    texts = [f"Intro words. {question} And more.", f"Some text\n{changed}", mixed, question[:45], ITEMS[4][1].replace("Maria", "Irina").replace("5 km", "7 miles"),
             "two, FOUR!", one_number, *corpus.odd_texts()]
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    for per_pass in (100, 2):
        found = {(r.doc_id, r.item_id): r.changed_values for r in decontamination.leaks(
            corpus.documents(spark, texts), benchmark, items_per_pass=per_pass).collect()}
        assert set(found) == {(0, 1), (1, 1), (4, 5), (5, 2), (6, 1)}
        assert found[0, 1] == 0 and found[1, 1] >= 3
    longer = decontamination.leaks(corpus.documents(spark, texts), benchmark, min_words=5).collect()
    assert {(r.doc_id, r.item_id) for r in longer} == {(0, 1), (1, 1), (4, 5), (6, 1)}
    leaking = {r.doc_id for r in longer}
    for items_per_pass in (1, 1000):
        clean = decontamination.without_leaks(corpus.documents(spark, texts), benchmark, items_per_pass=items_per_pass)
        assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - leaking
    assert decontamination.leaks(corpus.empty(spark), benchmark).count() == 0
    assert decontamination.leaks(corpus.documents(spark, texts), benchmark.limit(0)).count() == 0


def test_names_are_found_wherever_they_stand_and_copies_in_any_case(spark):
    # Questions made up for the test.
    first = "Maria has 12 apples. Maria buys 5 more each day. How many apples does Maria have after 7 days?"
    second = "A shop sells 12 apples a day. Peter buys 5 of them. How many apples are left for the other people?"
    benchmark = spark.createDataFrame([(1, first), (2, second), (5, ITEMS[4][1]), (6, "Paris")], "item_id bigint, text string")
    texts = [first.replace("Maria", "Irina"), f"Learn How To Count. {first.replace('Maria', 'Will')}", second.replace("Peter", "Irina"),
             ITEMS[4][1].lower(), ITEMS[4][1].upper().replace("5", "8"), first.title(), first.replace("Maria buys", "Irina buys"), "Rome is old.",
             first.replace("Maria has", "Irina has").replace("Maria", "Olga").replace("5", "6")]
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(corpus.documents(spark, texts), benchmark).collect()}
    assert found == {(0, 1), (1, 1), (2, 2), (3, 5), (4, 5), (5, 1), (6, 1)}


def test_chain_finds_toxic_texts_it_has_not_seen(spark):
    # "grubba" and "slorp" stand for abusive words.
    texts = [" ".join(f"w{(i * k) % 61}" for i in range(1, 30)) + (f" grubba{k % 7} slorp" if k % 5 == 0 else "") for k in range(1, 400)]
    long_text = " ".join(texts[1:4] * 20) + " slorp"  # one such word among very many is no insult
    docs = corpus.documents(spark, texts + corpus.odd_texts() + [long_text])
    labels = spark.createDataFrame([(k - 1, int(k % 5 == 0), 1) for k in range(1, 250)] + [(300, None, 1)], "doc_id bigint, toxic int, quality int")
    rows = {r.doc_id: r.toxic for r in toxicity.judge(docs, labels).collect()}
    assert len(rows) == docs.count()
    assert {i for i, t in rows.items() if t} == {k - 1 for k in range(1, 400) if k % 5 == 0}
    assert toxicity.judge(corpus.empty(spark), labels).count() == 0
    assert {r.doc_id for r in toxicity.without_toxic(docs, labels).collect()} == {i for i, toxic in rows.items() if not toxic}
    assert toxicity.score(docs, toxicity.train(docs, labels.select("doc_id", "toxic").limit(0), ("toxic",))).first().p_toxic == 0.5


def test_notices_match_by_dice(spark):
    texts = ["Text.\nReleased under the MIT license!\nMore text", "This work is licensed under the GNU General Public License, version 2",
             "we released the lion under the bridge", "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.", *corpus.odd_texts()]
    found = {(r.doc_id, r.licence): r.dice for r in licences.find_notices(corpus.documents(spark, texts)).collect()}
    assert set(found) == {(0, "MIT"), (1, "GPL-2.0"), (3, "CC-BY-NC-4.0"), (3, "MIT")}
    assert set(found.values()) == {1.0}
    assert licences.find_notices(corpus.empty(spark)).count() == 0


def test_notices_inside_lines_and_full_texts(spark):
    grant = next(n for i, n in licences.NOTICES if i == "MIT" and n.endswith("conditions:"))
    header = next(n for i, n in licences.NOTICES if i == "GPL-3.0" and n.startswith("This program"))
    texts = ["(c) 2021 Acme. Released under the MIT License. All rights reserved.",
             f"MIT License\n\nCopyright (c) 2021 Acme\n\n{grant.replace(', ', chr(10))}\n\nThe above copyright notice shall be included.",
             f"# Copyright 2021 Acme\n# {header.replace('under the', 'under' + chr(10) + '# the')} It comes without any warranty.",
             header.replace("GNU General", "GNU Lesser General")]
    found = {(r.doc_id, r.licence) for r in licences.find_notices(corpus.documents(spark, texts)).collect()}
    assert found == {(0, "MIT"), (1, "MIT"), (2, "GPL-3.0"), (3, "LGPL-3.0")}


def test_size_bounds_drop_no_match(spark):
    def bigrams(text):
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        return set(zip(words, words[1:]))

    texts = [" ".join(n.split()[a:b]) for _, n in licences.NOTICES for a in (0, 1) for b in (None, -1, -2)]
    found = {r.doc_id: round(r.dice, 9) for r in licences.find_notices(corpus.documents(spark, texts)).collect()}
    best = {i: max(2 * len(bigrams(t) & bigrams(n)) / max(1, len(bigrams(t)) + len(bigrams(n))) for _, n in licences.NOTICES) for i, t in enumerate(texts)}
    assert found == {i: round(d, 9) for i, d in best.items() if d >= licences.MIN_DICE}


def test_common_notices_get_their_own_licence(spark):
    notices = {
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
        "Licensed under the Apache 2.0 license.": "Apache-2.0",
        "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
        "SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "SPDX-License-Identifier: AGPL-3.0-only": "AGPL-3.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "To the extent possible under law, Jane Roe has waived all copyright and related or neighboring rights to this work.": "CC0-1.0",
        "Licensed under the BSD 2-Clause License.": "BSD-2-Clause",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies.": "ISC",
    }
    texts = [f"Some text before.\n\n{notice}\n\nAnd after." for notice in notices] + ["Nothing of the kind here."]
    found = {r.doc_id: r.licence for r in licences.find_notices(corpus.documents(spark, texts)).collect()}
    assert found == dict(enumerate(notices.values()))


def test_words_tell_every_match(spark):
    """Whatever bigrams a match lacks, it holds one of the words."""
    sets = [r.template for r in licences.templates(spark).select("template").distinct().collect()]
    words = set(licences.telling_words(sets))
    for bigrams in sets:
        without = sum(not words & set(b.split()) for b in bigrams)
        assert without < len(bigrams) * licences.MIN_DICE / (2 - licences.MIN_DICE)
