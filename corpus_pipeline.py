"""Prepares a raw document table for language-model training, stage by stage.

Each stage is an operator of ``martcraft.llm``.  It reads what the stage before
it kept, written as Parquet, so a stopped run loses one stage at most.  All
stages but the last return the columns of ``documents``; the last adds token ids.
A document is known by its ``doc_id``; empty tables pass through empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.llm import decontamination, quality, sentencepiece_codec, simhash, toxicity
from martcraft.llm.shared import load, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that fail the repetition and length limits or read unlike trusted documents."""
    verdict = "_".join(["verdict", *docs.columns])  # longer than the name of any column, so it replaces none
    judged = quality.judge(docs, quality.trusted_ids(spark, sf_dir), into=verdict)
    return judged.where(F.col(f"`{verdict}`.kept")).select([F.col(f"`{c}`") for c in docs.columns])


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that the classifier chain finds toxic."""
    return toxicity.without_toxic(docs, load(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    others = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, copied or with new parameters.

    Items shorter than a window, such as a mere name, are no reason to drop a document.
    """
    return decontamination.without_leaks(docs, load(spark, sf_dir, "benchmark"))


def add_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``token_ids`` of the SentencePiece vocabulary."""
    return sentencepiece_codec.encode(docs, sentencepiece_codec.model_path())


STAGES = [
    ("quality rules", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", add_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next reads it."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
