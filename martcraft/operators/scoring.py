"""Scores and comparisons of mart rows by where their values lie among all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft.functions import money_cents, whole_days
from martcraft.operators.features import USER_FEATURES_AS_OF_SQL, USER_FEATURES_SQL
from martcraft.operators.ranks import at_position, positions
from martcraft.schemas import MART_COLUMNS

# Score column and what it rates; a later time, more orders and more spending are better.
RFM_MEASURES = {"recency_score": "last_order_ts", "frequency_score": "total_orders", "monetary_score": "total_order_costs"}
RFM_SCORES = 5
DRIFT_FEATURES = ("lifetime", *MART_COLUMNS[MART_COLUMNS.index("total_orders"):])
_LEAST_SHARE = 0.0001


def _long_form(values: dict[str, Column]) -> Column:
    """One row ``name, value`` for each of some whole-number columns."""
    return F.inline(F.array(*[F.struct(F.lit(name).alias("name"), v.cast("bigint").alias("value")) for name, v in values.items()]))


def rfm_segments(mart: DataFrame, scores: int = RFM_SCORES) -> DataFrame:
    """``user_id, region`` and scores from 1 to ``scores`` for recency, frequency and spending.

    A score is 1 plus the whole part of ``scores * worse / rows``, where ``worse`` is the
    number of rows with a strictly worse value; NULL is worse than any value.  So a
    measure has at most ``scores - 1`` values at which its score rises.  Only those are
    sent to the rows; no row is ranked by itself.
    """
    cents = {"total_order_costs": lambda c: money_cents(c), "last_order_ts": lambda c: F.unix_micros(c.cast("timestamp"))}
    values = {name: cents.get(c, lambda x: x)(F.col(c)) for name, c in RFM_MEASURES.items()}
    long = mart.select(_long_form(values))
    nulls = long.groupBy("name").agg(F.count_if(F.col("value").isNull()).alias("nulls"), F.count(F.lit(1)).alias("rows"))
    worse = F.col("below") + F.col("nulls")
    rises = positions(long, "name", "value").join(F.broadcast(nulls), "name").groupBy("name").agg(
        F.array(*[F.min(F.when(worse * scores >= F.col("rows") * k, F.col("value"))) for k in range(1, scores)]).alias("rises"))
    by_name = F.map_from_entries(F.collect_list(F.struct("name", "rises")))
    table = rises.agg(by_name.alias("rises"))  # one row
    scored = mart.select("user_id", "region", *[v.cast("bigint").alias(name) for name, v in values.items()]).join(F.broadcast(table), how="left")

    def score(name: str) -> Column:
        return (F.size(F.filter(F.coalesce(F.element_at("rises", name), F.array().cast("array<bigint>")), lambda r: r <= F.col(name))) + 1).alias(name)

    return scored.select("user_id", "region", *[score(name) for name in RFM_MEASURES])


def feature_drift(old: DataFrame, new: DataFrame, bins: int = 10) -> DataFrame:
    """``feature, psi``: the population stability index of each numeric mart column between two marts.

    Old values are cut into ``bins`` bins with about as many rows each; equal values
    share a bin, NULLs have their own, and so have values above the last cut.  ``psi``
    is the sum of ``(b - a) * ln(b / a)`` over the bins' shares of old and new rows, each at
    least 0.0001.  It is 0 where both marts are distributed alike.
    """
    values = {c: whole_days(F.col(c)) if c == "lifetime" else F.col(c) * 100 for c in DRIFT_FEATURES}
    old_values, new_values = old.select(_long_form(values)), new.select(_long_form(values))
    cuts = positions(old_values, "name", "value").groupBy("name").agg(
        F.array_distinct(F.array(*[at_position("value", i, bins) for i in range(1, bins)])).alias("cuts"))
    both = old_values.groupBy("name", "value").agg(F.count(F.lit(1)).alias("a"), F.lit(0).cast("long").alias("b")).union(
        new_values.groupBy("name", "value").agg(F.lit(0).cast("long"), F.count(F.lit(1))))
    bin_of = F.when(F.col("value").isNotNull(), F.size(F.filter(F.coalesce("cuts", F.array().cast("array<bigint>")), lambda c: c < F.col("value"))))
    counts = both.join(F.broadcast(cuts), "name", "left").groupBy("name", bin_of.alias("bin")).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    totals = counts.groupBy("name").agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
    a, b = (F.greatest(F.coalesce(F.try_divide(n, t), F.lit(0.0)), F.lit(_LEAST_SHARE)) for n, t in (("a", "all_a"), ("b", "all_b")))
    shares = counts.join(F.broadcast(totals), "name").select("name", a.alias("a"), b.alias("b"))
    return shares.groupBy(F.col("name").alias("feature")).agg(F.sum((F.col("b") - F.col("a")) * F.log(F.col("b") / F.col("a"))).alias("psi"))


# DuckDB SQL stating the same results; it ranks the rows themselves.
RFM_SQL = f"""
SELECT user_id, region,
  CAST(1 + (5 * (RANK() OVER (ORDER BY last_order_ts NULLS FIRST) - 1)) // COUNT(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + (5 * (RANK() OVER (ORDER BY total_orders NULLS FIRST) - 1)) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + (5 * (RANK() OVER (ORDER BY total_order_costs NULLS FIRST) - 1)) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM ({USER_FEATURES_SQL}) m
"""


def drift_sql(old_sql: str, new_sql: str) -> str:
    """DuckDB SQL of ``feature_drift`` between two mart queries."""
    def values(sql: str) -> str:
        one = "SELECT '{0}' AS feature, CAST({1} AS DOUBLE) AS v FROM m"
        return f"WITH m AS ({sql}) " + " UNION ALL ".join(one.format(c, "datepart('day', lifetime)" if c == "lifetime" else c) for c in DRIFT_FEATURES)

    return f"""
WITH o AS ({values(old_sql)}), n AS ({values(new_sql)}),
placed AS (SELECT feature, v, ROW_NUMBER() OVER (PARTITION BY feature ORDER BY v) AS p, COUNT(*) OVER (PARTITION BY feature) AS c FROM o WHERE v IS NOT NULL),
cuts AS (SELECT DISTINCT feature, v AS cut FROM placed, range(1, 10) i(i) WHERE p = (c * i + 9) // 10),
binned AS (
  SELECT s.feature, s.side, CASE WHEN s.v IS NULL THEN -1 ELSE (SELECT COUNT(*) FROM cuts WHERE cuts.feature = s.feature AND cuts.cut < s.v) END AS bin
  FROM (SELECT *, 0 AS side FROM o UNION ALL SELECT *, 1 FROM n) s),
shares AS (
  SELECT feature, bin, GREATEST(COUNT(*) FILTER (side = 0) / (SELECT COUNT(*) FROM ({old_sql}) a), 0.0001) AS a,
         GREATEST(COUNT(*) FILTER (side = 1) / (SELECT COUNT(*) FROM ({new_sql}) b), 0.0001) AS b
  FROM binned GROUP BY feature, bin)
SELECT feature, SUM((b - a) * LN(b / a)) AS psi FROM shares GROUP BY feature
"""


FEATURE_DRIFT_SQL = drift_sql(USER_FEATURES_AS_OF_SQL, USER_FEATURES_SQL)
