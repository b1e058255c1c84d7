"""Stages of the document pipeline on small tables made up for the test."""

from __future__ import annotations

import random
import weakref

import numpy as np

import corpus_pipeline
from martcraft.llm import sentencepiece_codec, toxicity


def test_a_worker_remembers_the_words_of_one_stage_at_a_time():
    chain = toxicity.Chain(("toxic",), {}, (np.zeros(1),))
    scorer = weakref.ref(toxicity._scorer(chain))
    assert scorer() and toxicity._scorer(chain) is scorer()
    sentencepiece_codec._encoder(sentencepiece_codec.Pieces({}, {}, 0, ()))
    assert scorer() is None


def test_stages_keep_clean_rows_with_all_their_columns(spark, tmp_path):
    rng = random.Random(4)
    clean = [" ".join(f"w{rng.randrange(300)}" for _ in range(80)) for _ in range(40)]
    item = "Which of the seven old bridges over the river was built first by the people of the town?"
    texts = [*clean, f"{clean[0]} {item}", f"{clean[1]} He lives in Paris now.", clean[2], "too short", None]
    # The input has a column with the name that verdicts usually get.
    rows = [(i, t, f"q{i}", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality string, `n.chars` int")
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "Paris"), (3, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")

    good = corpus_pipeline.keep_good_texts(spark, docs, folder)
    assert good.schema == docs.schema
    kept = {tuple(r) for r in good.collect()}
    assert kept <= set(rows) and not kept & set(rows[-2:])
    without_leaks = corpus_pipeline.drop_benchmark_leaks(spark, docs.drop("n.chars"), folder)
    assert {r.doc_id for r in without_leaks.collect()} == set(range(len(texts))) - {40}
    one_of_each = corpus_pipeline.keep_one_of_each_group(spark, docs.drop("n.chars"), folder)
    assert {r.doc_id for r in one_of_each.collect()} >= set(range(40)) and one_of_each.where("doc_id = 42").isEmpty()
