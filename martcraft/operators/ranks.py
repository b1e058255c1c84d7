"""Exact positions of values in sorted order, without sorting a whole group in one task.

Equal values are counted first.  The distinct values of a group are cut into
ranges, the counts of the ranges are summed up, and within each range a running sum
gives every value its place.  Only the bounds of the ranges reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges into which a group's distinct values are cut; each is summed up by one task.
RANGES = 200


def positions(rows: DataFrame, group: str, value: str, ranges: int = RANGES) -> DataFrame:
    """``group, value, n, below, total``: each distinct non-NULL value of a group once.

    ``n`` rows have the value, ``below`` rows a smaller one, and ``total`` is the
    group's number of rows with a value.  Groups must be few, such as features or
    top regions.  A NULL group is left out.
    """
    counts = rows.where(F.col(value).isNotNull() & F.col(group).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    steps = [i / ranges for i in range(1, ranges)]
    bounds = counts.groupBy(group).agg(F.array_distinct(F.percentile_approx(value, steps)).alias("bounds"))
    # Collected, so that every use of the bounds sees the same ones.
    bounds = rows.sparkSession.createDataFrame(bounds.collect(), bounds.schema)
    placed = counts.join(F.broadcast(bounds), group).select(
        group, value, "n", F.size(F.filter("bounds", lambda b: b < F.col(value))).alias("range"))
    by_range = Window.partitionBy(group).orderBy("range")
    sums = placed.groupBy(group, "range").agg(F.sum("n").alias("in_range")).select(
        group, "range", (F.sum("in_range").over(by_range) - F.col("in_range")).alias("before"),
        F.sum("in_range").over(Window.partitionBy(group)).alias("total"))
    within = Window.partitionBy(group, "range").orderBy(value)
    return placed.join(F.broadcast(sums), [group, "range"]).select(
        group, value, "n", (F.col("before") + F.sum("n").over(within) - F.col("n")).alias("below"), "total")


def at_position(value: str, numerator: int, denominator: int) -> F.Column:
    """Aggregate over ``positions``: the value at place ``ceil(total * numerator / denominator)``, counting from 1."""
    reached = (F.col("below") + F.col("n")) * denominator >= F.col("total") * numerator
    return F.min(F.when(reached, F.col(value)))
