"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.llm.shared import new_folder


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = links.union(links.select(F.col("low"), F.col("high")))
    least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
    return (both.where("low > high").join(least, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _to_smallest_lower(links: DataFrame) -> DataFrame:
    """Links a node and its lower neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots themselves.

    ``links`` has two columns of one orderable type; a root is the smallest
    node of its component.  Null ends and links to oneself are ignored, and
    repeated links count once.  Each round keeps at most as many links as the
    one before and is checkpointed; rounds end when nothing changes.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    new_folder(links.sparkSession, "components")  # makes sure that a checkpoint folder is set
    links = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    mark = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == mark or state[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        mark = state
        links = _to_smallest_lower(_to_smallest_neighbour(links)).checkpoint()
