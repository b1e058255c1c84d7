"""Text and storage helpers of the corpus operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.session import checkpoint_dir

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAKS = "[\\x20\\x09-\\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), "")


@lru_cache(1)
def kept[S, T](make: Callable[[S], T], source: S) -> T:
    """``make(source)``, which a worker keeps for its next tasks until another call replaces it.

    Workers serve one job after the other, so what each operator remembers would add up.
    """
    return make(source)


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path in the checkpoint folder that the cluster shares.

    A local session without such a folder gets one in the machine's temporary
    folder; a cluster session without one is an error, since executors could
    not read each other's files.
    """
    if not checkpoint_dir(spark):
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    steps, and retries after a lost executor, start from files."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
