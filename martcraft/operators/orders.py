"""Order-level operators: which orders the mart covers and what each order cost,
how it was rated and how it was paid.

Scale notes
-----------
* The status filter is a plain ``isin`` on a scanned column, so Parquet skips
  row groups and the join shuffles only delivered or cancelled orders.
* The region ranking has one row per region, so the top regions are broadcast to
  the semi-join with a size bound of ``top_n_regions`` rows.
* Child tables are aggregated to one row per order (map-side partial
  aggregation) before they meet the orders; all three results are
  hash-partitioned on ``order_id`` and the joins with the orders reuse that.
* A buyer holding a large share of all orders makes the ``buyer_id`` join
  skewed; adaptive execution splits that partition at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martcraft.config import DEFAULT_CONFIG, MartConfig
from martcraft.functions import rescale_score
from martcraft.sources.raw import RawTables

SCOPED_COLUMNS = ("order_id", "user_id", "region", "order_status", "order_purchase_ts")


def status_matched_pairs(tables: RawTables, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders joined to their buyer rows, kept when delivered or cancelled.

    Every matching pair of rows is kept, so repeated rows on either side repeat;
    orders of unknown buyers drop out.  Status values compare exactly.
    """
    orders = tables.orders.where(F.col("order_status").isin(*config.scoped_statuses))
    users = tables.users.select("buyer_id", "user_id", "region")
    return orders.join(users, "buyer_id").select(*SCOPED_COLUMNS)


def region_order_ranking(tables: RawTables, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every region, NULL included, ranked by distinct delivered or cancelled orders.

    Ties go to the region that sorts first, NULL last, so ranks are distinct.
    The window sees one row per region only.
    """
    counts = (status_matched_pairs(tables, config)
              .groupBy("region")
              .agg(F.count_distinct("order_id").alias("order_count")))
    return rank_regions(counts)


def rank_regions(counts: DataFrame, *within: str) -> DataFrame:
    """Ranks ``(region, order_count)`` rows, one per region: largest count first,
    ties by region with NULL last; separately for each value of the columns ``within``."""
    order = Window.partitionBy(*within).orderBy(F.desc("order_count"), F.asc_nulls_last("region"))
    return counts.select(*within, "region", "order_count", F.row_number().over(order).cast("int").alias("region_rank"))


def top_regions(tables: RawTables, config: MartConfig = DEFAULT_CONFIG, n: int | None = None) -> DataFrame:
    """The ``n`` regions (default ``top_n_regions``) with the most scoped orders."""
    n = config.top_n_regions if n is None else n
    return region_order_ranking(tables, config).where(F.col("region_rank") <= n)


def restrict_to_regions(rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Keeps rows whose region equals one of ``regions`` (NULL never matches).

    ``regions`` must be small (a top-n list); it is broadcast.
    """
    return rows.join(F.broadcast(regions.select("region")), "region", "left_semi")


def scoped_orders(tables: RawTables, config: MartConfig = DEFAULT_CONFIG,
                  all_regions: bool = False) -> DataFrame:
    """Delivered or cancelled order rows of buyers in the top regions, with person and region."""
    pairs = status_matched_pairs(tables, config)
    if all_regions:
        return pairs
    return restrict_to_regions(pairs, top_regions(tables, config)).select(*SCOPED_COLUMNS)


def order_costs(items: DataFrame) -> DataFrame:
    """Price plus delivery summed over each order's item rows.

    A row with a NULL term adds nothing; an order whose every row has one gets a
    NULL total.  The sum is an exact ``decimal(29,2)``.
    """
    line = F.col("price") + F.col("delivery_cost")
    return items.groupBy("order_id").agg(F.sum(line).alias("order_total_cost"))


def order_rating_parts(reviews: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per order: sum and number of its non-NULL rescaled review scores.

    Keeping the mean as a fraction lets later means of means round exactly.
    """
    integral = isinstance(reviews.schema["review_score"].dataType, T.IntegralType)
    score = rescale_score(F.col("review_score"), config, integral)
    return reviews.groupBy("order_id").agg(
        F.sum(score).alias("score_sum"),
        F.count(score).alias("score_count"),
    )


def rating_value(score_sum: str = "score_sum", score_count: str = "score_count"):
    """Mean rescaled score of an order as a double; NULL without a score."""
    return F.when(F.col(score_count) > 0, (F.col(score_sum) / F.col(score_count)).cast("double"))


def order_ratings(tables: RawTables, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean rescaled review score of each distinct scoped order; NULL if unrated."""
    orders = scoped_orders(tables, config).select("order_id").distinct()
    parts = order_rating_parts(tables.reviews.join(orders, "order_id", "left_semi"), config)
    return orders.join(parts, "order_id", "left").select("order_id", rating_value().alias("review_score"))


def payment_flags(payments: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per paid order: transfer as payment number 1, any instalments, any promo code.

    Types compare exactly and a NULL value satisfies no test.  A transfer with a
    number other than 1 does not count.
    """
    seq, ptype, inst = F.col("payment_sequential"), F.col("payment_type"), F.col("payment_installments")

    def flag(test):
        return F.max(F.when(test, 1).otherwise(0)).cast("int")

    return payments.groupBy("order_id").agg(
        flag((seq == 1) & (ptype == config.transfer_type)).alias("used_money_transfer"),
        flag(inst > 1).alias("used_installments"),
        flag(ptype == config.promo_type).alias("used_promocode"),
    )


def attach_order_facts(scoped: DataFrame, tables: RawTables, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scoped rows with cost, rating parts and payment flags matched on ``order_id``.

    Each fact is NULL when the order has no row in that table; row multiplicity
    is that of ``scoped``.
    """
    return (scoped
            .join(order_costs(tables.items), "order_id", "left")
            .join(order_rating_parts(tables.reviews, config), "order_id", "left")
            .join(payment_flags(tables.payments, config), "order_id", "left"))


def scoped_order_facts(tables: RawTables, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per scoped order row with its cost, mean rating and payment flags."""
    facts = attach_order_facts(scoped_orders(tables, config), tables, config)
    return facts.select(
        *SCOPED_COLUMNS, "order_total_cost", rating_value().alias("review_score"),
        "used_money_transfer", "used_installments", "used_promocode",
    )


# DuckDB SQL stating the same results over views named like the raw tables.
STATUS_MATCHED_PAIRS_SQL = """
SELECT o.order_id, u.user_id, u.region, o.order_status, o.order_purchase_ts
FROM market_orders o JOIN users u ON o.buyer_id = u.buyer_id
WHERE o.order_status IN ('Доставлено', 'Отменено')
"""

REGION_ORDER_RANKING_SQL = f"""
SELECT region, order_count,
       CAST(ROW_NUMBER() OVER (ORDER BY order_count DESC, region ASC NULLS LAST) AS INTEGER) AS region_rank
FROM (SELECT region, COUNT(DISTINCT order_id) AS order_count
      FROM ({STATUS_MATCHED_PAIRS_SQL}) p GROUP BY region) c
"""

TOP_REGIONS_SQL = f"SELECT * FROM ({REGION_ORDER_RANKING_SQL}) r WHERE region_rank <= 3"

SCOPED_ORDERS_SQL = f"""
SELECT p.* FROM ({STATUS_MATCHED_PAIRS_SQL}) p
WHERE p.region IN (SELECT region FROM ({TOP_REGIONS_SQL}) t)
"""

ORDER_COSTS_SQL = """
SELECT order_id, CAST(SUM(price + delivery_cost) AS DECIMAL(29,2)) AS order_total_cost
FROM order_items GROUP BY order_id
"""

RESCALED_SCORE_SQL = "CASE WHEN review_score > 5 THEN review_score // 10 ELSE review_score END"

ORDER_RATINGS_SQL = f"""
SELECT s.order_id, CAST(AVG({RESCALED_SCORE_SQL}) AS DOUBLE) AS review_score
FROM (SELECT DISTINCT order_id FROM ({SCOPED_ORDERS_SQL}) x) s
LEFT JOIN order_reviews r ON s.order_id = r.order_id
GROUP BY s.order_id
"""

PAYMENT_FLAGS_SQL = """
SELECT order_id,
  CAST(MAX(CASE WHEN payment_sequential = 1 AND payment_type = 'денежный перевод' THEN 1 ELSE 0 END) AS INTEGER) AS used_money_transfer,
  CAST(MAX(CASE WHEN payment_installments > 1 THEN 1 ELSE 0 END) AS INTEGER) AS used_installments,
  CAST(MAX(CASE WHEN payment_type = 'промокод' THEN 1 ELSE 0 END) AS INTEGER) AS used_promocode
FROM order_payments GROUP BY order_id
"""

# Per order: sum and count of rescaled non-NULL scores, as the mart uses them.
ORDER_RATING_PARTS_SQL = f"""
SELECT order_id, SUM({RESCALED_SCORE_SQL}) AS score_sum, COUNT({RESCALED_SCORE_SQL}) AS score_count
FROM order_reviews GROUP BY order_id
"""

SCOPED_ORDER_FACTS_SQL = f"""
SELECT s.order_id, s.user_id, s.region, s.order_status, s.order_purchase_ts,
       c.order_total_cost,
       CASE WHEN r.score_count > 0 THEN CAST(r.score_sum AS DOUBLE) / r.score_count END AS review_score,
       f.used_money_transfer, f.used_installments, f.used_promocode
FROM ({SCOPED_ORDERS_SQL}) s
LEFT JOIN ({ORDER_COSTS_SQL}) c ON s.order_id = c.order_id
LEFT JOIN ({ORDER_RATING_PARTS_SQL}) r ON s.order_id = r.order_id
LEFT JOIN ({PAYMENT_FLAGS_SQL}) f ON s.order_id = f.order_id
"""
