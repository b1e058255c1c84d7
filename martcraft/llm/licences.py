"""Finds licence notices by the Dice coefficient over word bigrams.

Each line, sentence and block between blank lines is normalised and compared
with the licence templates.  Full licence texts are found by the sentence that
grants the licence or by the notice they tell authors to use.  Two sets of a and b bigrams can only reach a coefficient
t if b lies between a·t/(2-t) and a·(2-t)/t, so each template is listed under the
sizes it allows and joined on the size: most passages meet no template at all.

Most texts hold no notice.  A passage that reaches t has t/(2-t) of a template's
bigrams, so it can't do without all words that occur in more than the rest of them.
Texts without any of these words are left out before they are split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.llm.shared import load

MIN_DICE = 0.8

# A sentence ends before a capital letter, bracket or quote, so not within "v. 2.0", and at a blank line.
_SENTENCE_BREAK = "(?<=[.!?])\\s+(?=[\\p{Lu}(\"])|\\r?\\n[ \\t]*\\r?\\n"

#: Creative Commons licences by code.
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: SPDX identifiers that authors put on a line of their own, with the name used here.
_IDENTIFIERS = {
    "Apache-2.0": "Apache-2.0", "BSD-2-Clause": "BSD-2-Clause", "BSD-3-Clause": "BSD-3-Clause", "MIT": "MIT", "ISC": "ISC", "MPL-2.0": "MPL-2.0",
    "Unlicense": "Unlicense", "CC0-1.0": "CC0-1.0", "GPL-2.0-only": "GPL-2.0", "GPL-2.0-or-later": "GPL-2.0", "GPL-3.0-only": "GPL-3.0",
    "GPL-3.0-or-later": "GPL-3.0", "LGPL-2.1-only": "LGPL-2.1", "LGPL-2.1-or-later": "LGPL-2.1", "LGPL-3.0-only": "LGPL-3.0",
    "LGPL-3.0-or-later": "LGPL-3.0", "AGPL-3.0-only": "AGPL-3.0", "AGPL-3.0-or-later": "AGPL-3.0",
}

#: Notices by SPDX identifier, as projects and publishers write them, each a single sentence.
NOTICES: tuple[tuple[str, str], ...] = (
    *((name, f"SPDX-License-Identifier: {identifier}") for identifier, name in _IDENTIFIERS.items()),
    *((f"CC-{code}-{v}", text) for code, name in _CREATIVE_COMMONS.items() for v, kind in (("4.0", "International"), ("3.0", "Unported")) for text in (
        f"Licensed under CC {code} {v}.", f"This work is licensed under a Creative Commons {name} {v} {kind} License.")),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Apache-2.0", "Licensed under the Apache 2.0 license."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "This project is licensed under the MIT License - see the LICENSE file for details."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                 "Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                 "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
                 "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)


def _bigrams(text: Column) -> Column:
    """Distinct pairs of successive words, in lower case and without punctuation."""
    words = F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), "")
    # Splitting once and pairing each word with its successor keeps long blocks linear.
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.array_compact(pairs))


def templates(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES, min_dice: float = MIN_DICE) -> DataFrame:
    """``licence, template, size``: each notice's bigrams under every passage size that it could match."""
    sets = spark.createDataFrame(list(notices), "licence string, notice string").select("licence", _bigrams(F.col("notice")).alias("template"))
    share = min_dice / (2 - min_dice)
    count = F.size("template")
    least, most = F.ceil(count * share - 1e-9).cast("int"), F.floor(count / share + 1e-9).cast("int")
    return sets.select("*", F.explode(F.sequence(least, most)).alias("size"))


def telling_words(sets: list[list[str]], min_dice: float = MIN_DICE) -> list[str]:
    """Words of which every passage that matches one of the templates, given as bigrams, has at least one."""
    chosen: set[str] = set()
    for bigrams in sets:
        # A match lacks at most this many bigrams, so one more than that must hold a chosen word.
        lacking = len(bigrams) - math.ceil(len(bigrams) * min_dice / (2 - min_dice) - 1e-9)
        left = [set(b.split()) for b in bigrams if not chosen & set(b.split())]
        while len(bigrams) - len(left) <= lacking:
            # Longer words are in fewer texts.
            word = max(sorted(set().union(*left)), key=lambda w: (min(len(w), 6), sum(w in b for b in left), len(w)))
            chosen.add(word)
            left = [b for b in left if word not in b]
    return sorted(chosen)


def find_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, min_dice: float = MIN_DICE) -> DataFrame:
    """``doc_id, licence, dice, passages``: a row for each licence found in a document.

    A passage counts for the template it resembles most (ties: the first
    identifier in alphabetical order) if their coefficient is at least ``min_dice``.
    ``dice`` is the best coefficient and ``passages`` the number of distinct
    passages.  Null texts and passages of fewer than two words match nothing;
    rows that repeat a ``doc_id`` are taken together.
    """
    if not 0 < min_dice <= 1 or not math.isfinite(min_dice):
        raise ValueError("min_dice must lie above 0 and not above 1")
    listed = templates(docs.sparkSession, notices, min_dice)
    words = telling_words([r.template for r in listed.select("template").distinct().collect()], min_dice)
    docs = docs.where(F.lower("text").rlike("|".join(words)))
    text = F.col("text")
    passages = F.array_distinct(F.concat(F.split(text, "\\r?\\n"), F.split(text, "\\r?\\n[ \\t]*\\r?\\n"), F.split(text, _SENTENCE_BREAK)))
    sets = (docs.select("doc_id", F.explode(passages).alias("passage"))
            .select("doc_id", F.xxhash64("passage").alias("passage"), _bigrams(F.col("passage")).alias("bigrams"))
            .withColumn("size", F.size("bigrams")))
    shared = F.size(F.array_intersect("bigrams", "template"))
    compared = (sets.join(F.broadcast(listed), "size")
                .withColumn("dice", 2.0 * shared / (F.col("size") + F.size("template"))).where(F.col("dice") >= min_dice))
    best = compared.groupBy("doc_id", "passage").agg(F.min(F.struct((-F.col("dice")).alias("minus"), "licence")).alias("best"))
    return best.groupBy("doc_id", F.col("best.licence").alias("licence")).agg(
        F.max(-F.col("best.minus")).alias("dice"), F.count("*").alias("passages"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in every document."""
    return find_notices(load(spark, folder, "documents"))
