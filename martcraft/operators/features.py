"""The customer feature mart ``product_user_features``: one row per person and region.

Plan
----
Scoped order rows carry their order's facts.  They are rolled up in two steps:

1. by ``(user_id, region, order_id)``: one row per order of a person-region,
   with the row-weighted sums the mart needs (repeated rows count again);
2. by ``(user_id, region)``: plain counts, sums, minima and maxima.

Every "distinct orders with property p" becomes ``count_if`` over step 1, which
is exact for any input and avoids the row-multiplying ``Expand`` Spark plans for
several ``count(DISTINCT ...)`` aggregates.  Step 1 groups by a superset of the
``order_id`` join key, so it needs no shuffle of its own after the joins; step 2
is fully algebraic, so a person with thousands of orders is pre-aggregated
map-side and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.config import DEFAULT_CONFIG, MartConfig
from martcraft.functions import (
    RATING_UNITS,
    money_cents,
    rating_units,
    round_div,
    sql_money_cents,
    sql_round_div,
)
from martcraft.operators.orders import (
    ORDER_COSTS_SQL,
    ORDER_RATING_PARTS_SQL,
    PAYMENT_FLAGS_SQL,
    SCOPED_ORDERS_SQL,
    STATUS_MATCHED_PAIRS_SQL,
    attach_order_facts,
    scoped_orders,
)
from martcraft.schemas import MART_COLUMNS
from martcraft.sources.raw import RawTables

ORDER_LEVEL_KEY = ("user_id", "region", "order_id")


def order_level(facts: DataFrame, config: MartConfig = DEFAULT_CONFIG,
                extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Rolls scoped fact rows up to one row per ``(user_id, region, order_id)``.

    ``facts`` carries the scoped columns plus ``order_total_cost``,
    ``score_sum``, ``score_count`` and the three payment flags.  ``extra_keys``
    (a snapshot month, say) lead the grouping.
    """
    status = F.col("order_status")
    delivered_cost = F.when(status == config.delivered_status, F.col("order_total_cost")).otherwise(F.lit(0))
    rated = F.col("score_count") > 0
    units = F.when(rated, rating_units(F.col("score_sum"), F.col("score_count")))
    return facts.groupBy(*extra_keys, *ORDER_LEVEL_KEY).agg(
        F.min("order_purchase_ts").alias("first_ts"),
        F.max("order_purchase_ts").alias("last_ts"),
        F.sum(delivered_cost).alias("cost"),
        F.sum(units.cast("decimal(38,0)")).alias("units"),
        F.count(units).alias("rated_rows"),
        F.max((status == config.canceled_status).cast("int")).alias("canceled"),
        F.max(F.col("used_installments") == 1).alias("installments_order"),
        F.max(F.col("used_promocode") == 1).alias("promo_order"),
        F.max("used_money_transfer").alias("transfer"),
        F.max("used_installments").alias("installments"),
    )


def roll_up(orders: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Rolls order-level rows up to ``(user_id, region)``, unrounded.

    Besides the mart's counts it keeps ``rating_units`` and ``rated_rows``, the
    exact numerator and denominator of the mean rating.
    """
    has_id = F.col("order_id").isNotNull()
    return orders.groupBy(*extra_keys, "user_id", "region").agg(
        F.min("first_ts").alias("first_order_ts"),
        F.max("last_ts").alias("last_order_ts"),
        F.count("order_id").alias("total_orders"),
        F.sum("units").alias("rating_units"),
        F.sum("rated_rows").alias("rated_rows"),
        F.count_if(has_id & (F.col("rated_rows") > 0)).alias("num_orders_with_rating"),
        F.count_if(has_id & (F.col("canceled") == 1)).alias("num_canceled_orders"),
        F.sum("cost").alias("total_order_costs"),
        F.count_if(has_id & F.col("installments_order")).alias("num_installment_orders"),
        F.count_if(has_id & F.col("promo_order")).alias("num_orders_with_promo"),
        F.max("transfer").alias("used_money_transfer"),
        F.max("installments").alias("used_installments"),
        F.max("canceled").alias("used_cancel"),
    )


def _lifetime() -> F.Column:
    return (F.col("last_order_ts") - F.col("first_order_ts")).alias("lifetime")


def finalize(stats: DataFrame, config: MartConfig = DEFAULT_CONFIG,
             extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Derives the mart's 17 columns (after ``extra_keys``): exact ratios, rounding and defaults."""
    total = F.col("total_orders")
    # Several means that were cut off lack up to a unit each; one mean alone is exact where it matters.
    whole = F.col("rating_units") + F.greatest(F.col("rated_rows") - 1, F.lit(0))
    rating = round_div(whole, F.col("rated_rows") * F.lit(RATING_UNITS), 2)
    money = "decimal(18,2)"
    return stats.select(
        *extra_keys, "user_id", "region", "first_order_ts", "last_order_ts", _lifetime(), "total_orders",
        F.coalesce(rating, F.lit(config.unrated_value).cast(money)).alias("avg_order_rating"),
        "num_orders_with_rating", "num_canceled_orders",
        round_div(F.col("num_canceled_orders"), total, 2).alias("canceled_orders_ratio"),
        F.col("total_order_costs").cast(money).alias("total_order_costs"),
        round_div(money_cents(F.col("total_order_costs")), total * F.lit(100), 2).alias("avg_order_cost"),
        "num_installment_orders", "num_orders_with_promo",
        F.coalesce(F.col("used_money_transfer"), F.lit(0)).cast("int").alias("used_money_transfer"),
        F.coalesce(F.col("used_installments"), F.lit(0)).cast("int").alias("used_installments"),
        F.coalesce(F.col("used_cancel"), F.lit(0)).cast("int").alias("used_cancel"),
    )


def user_features_from_scoped(scoped: DataFrame, tables: RawTables,
                              config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The mart over an already scoped set of order rows."""
    facts = attach_order_facts(scoped, tables, config)
    return finalize(roll_up(order_level(facts, config)), config).select(*MART_COLUMNS)


def user_features(tables: RawTables, config: MartConfig = DEFAULT_CONFIG,
                  all_regions: bool = False) -> DataFrame:
    """Builds the feature mart from the raw tables.

    With ``all_regions`` every region keeps its rows (NULL region as one group)
    instead of only the top ``top_n_regions``.
    """
    return user_features_from_scoped(scoped_orders(tables, config, all_regions), tables, config)


def user_features_as_of(tables: RawTables, cutoff: str = "2024-07-01 00:00:00",
                        config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The mart as it stood at ``cutoff``: only orders placed before it count,
    and the top regions are chosen from those orders."""
    return user_features(tables.orders_before(cutoff), config)


def user_region_stats(tables: RawTables, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The mart's roll-up before rounding and defaults."""
    facts = attach_order_facts(scoped_orders(tables, config), tables, config)
    stats = roll_up(order_level(facts, config))
    mean_rating = F.col("rating_units").cast("double") / (F.col("rated_rows") * F.lit(RATING_UNITS)).cast("double")
    return stats.select(
        "user_id", "region", "first_order_ts", "last_order_ts", _lifetime(), "total_orders",
        F.when(F.col("rated_rows") > 0, mean_rating).alias("avg_order_rating"),
        "num_orders_with_rating", "num_canceled_orders",
        F.col("total_order_costs").cast("decimal(38,2)").alias("total_order_costs"),
        "num_installment_orders", "num_orders_with_promo",
        F.col("used_money_transfer").cast("int").alias("used_money_transfer"),
        F.col("used_installments").cast("int").alias("used_installments"),
        F.col("used_cancel").cast("int").alias("used_cancel"),
    )


# DuckDB SQL stating the same results over views named like the raw tables.
# It counts distinct orders directly, independently of the two-step roll-up.

def _stats_sql(scoped_sql: str) -> str:
    rescaled = ORDER_RATING_PARTS_SQL
    return f"""
WITH facts AS (
  SELECT s.*, c.order_total_cost, r.score_sum, r.score_count,
         f.used_money_transfer, f.used_installments, f.used_promocode
  FROM ({scoped_sql}) s
  LEFT JOIN ({ORDER_COSTS_SQL}) c ON s.order_id = c.order_id
  LEFT JOIN ({rescaled}) r ON s.order_id = r.order_id
  LEFT JOIN ({PAYMENT_FLAGS_SQL}) f ON s.order_id = f.order_id
)
SELECT user_id, region,
  MIN(order_purchase_ts) AS first_order_ts,
  MAX(order_purchase_ts) AS last_order_ts,
  MAX(order_purchase_ts) - MIN(order_purchase_ts) AS lifetime,
  COUNT(DISTINCT order_id) AS total_orders,
  SUM(CASE WHEN score_count > 0 THEN (CAST(score_sum AS HUGEINT) * {RATING_UNITS}) // score_count END) AS rating_units,
  COUNT(CASE WHEN score_count > 0 THEN 1 END) AS rated_rows,
  COUNT(DISTINCT CASE WHEN score_count > 0 THEN order_id END) AS num_orders_with_rating,
  COUNT(DISTINCT CASE WHEN order_status = 'Отменено' THEN order_id END) AS num_canceled_orders,
  SUM(CASE WHEN order_status = 'Доставлено' THEN order_total_cost ELSE 0 END) AS total_order_costs,
  COUNT(DISTINCT CASE WHEN used_installments = 1 THEN order_id END) AS num_installment_orders,
  COUNT(DISTINCT CASE WHEN used_promocode = 1 THEN order_id END) AS num_orders_with_promo,
  MAX(used_money_transfer) AS used_money_transfer,
  MAX(used_installments) AS used_installments,
  MAX(CASE WHEN order_status = 'Отменено' THEN 1 ELSE 0 END) AS used_cancel
FROM facts GROUP BY user_id, region
"""


def mart_sql(scoped_sql: str) -> str:
    """DuckDB SQL of the mart over the order rows that ``scoped_sql`` selects."""
    return f"""
SELECT user_id, region, first_order_ts, last_order_ts, lifetime, total_orders,
  COALESCE({sql_round_div('(rating_units + GREATEST(rated_rows - 1, 0))', f'rated_rows * {RATING_UNITS}', 2)}, CAST(-1 AS DECIMAL(18,2))) AS avg_order_rating,
  num_orders_with_rating, num_canceled_orders,
  {sql_round_div('num_canceled_orders', 'total_orders', 2)} AS canceled_orders_ratio,
  CAST(total_order_costs AS DECIMAL(18,2)) AS total_order_costs,
  {sql_round_div(sql_money_cents('total_order_costs'), 'total_orders * 100', 2)} AS avg_order_cost,
  num_installment_orders, num_orders_with_promo,
  CAST(COALESCE(used_money_transfer, 0) AS INTEGER) AS used_money_transfer,
  CAST(COALESCE(used_installments, 0) AS INTEGER) AS used_installments,
  CAST(COALESCE(used_cancel, 0) AS INTEGER) AS used_cancel
FROM ({_stats_sql(scoped_sql)}) st
"""


USER_FEATURES_SQL = mart_sql(SCOPED_ORDERS_SQL)

USER_FEATURES_ALL_REGIONS_SQL = mart_sql(STATUS_MATCHED_PAIRS_SQL)

USER_REGION_STATS_SQL = f"""
SELECT user_id, region, first_order_ts, last_order_ts, lifetime, total_orders,
  CASE WHEN rated_rows > 0 THEN CAST(rating_units AS DOUBLE) / (rated_rows * {RATING_UNITS}) END AS avg_order_rating,
  num_orders_with_rating, num_canceled_orders,
  CAST(total_order_costs AS DECIMAL(38,2)) AS total_order_costs,
  num_installment_orders, num_orders_with_promo,
  CAST(used_money_transfer AS INTEGER) AS used_money_transfer,
  CAST(used_installments AS INTEGER) AS used_installments,
  CAST(used_cancel AS INTEGER) AS used_cancel
FROM ({_stats_sql(SCOPED_ORDERS_SQL)}) st
"""


def orders_before_sql(cutoff: str) -> str:
    """Replaces the order feed by its rows placed before ``cutoff``."""
    return f"(SELECT * FROM market_orders WHERE order_purchase_ts < TIMESTAMP '{cutoff}')"


USER_FEATURES_AS_OF_SQL = USER_FEATURES_SQL.replace(
    "FROM market_orders o", f"FROM {orders_before_sql('2024-07-01 00:00:00')} o")
