"""Bounded-error distinct counts and order-cost quantiles.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``): each
task builds a fixed-size sketch and the merge is a sketch union, so a region
holding a third of all rows costs no more than any other.

Exact quantiles count equal costs first and place the distinct ones
(``martcraft.operators.ranks``), so no task sorts a whole region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.config import DEFAULT_CONFIG, MartConfig
from martcraft.functions import segment_label
from martcraft.operators.orders import ORDER_COSTS_SQL, SCOPED_ORDERS_SQL, order_costs, scoped_orders
from martcraft.operators.ranks import at_position, positions
from martcraft.sources.raw import RawTables

# Relative standard deviation asked of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01
# Quantiles reported, as (column, numerator, denominator).
QUANTILES = (("p50", 50, 100), ("p90", 90, 100), ("p99", 99, 100))


def approx_distinct(column: str) -> F.Column:
    return F.approx_count_distinct(column, DISTINCT_RSD).cast("double")


def approx_region_user_counts(mart: DataFrame) -> DataFrame:
    """Estimated distinct persons per mart region."""
    return mart.groupBy("region").agg(approx_distinct("user_id").alias("approx_users"))


def approx_segment_user_counts(mart: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated distinct persons per order-count segment."""
    labelled = mart.withColumn("segment", segment_label(F.col("total_orders"), config))
    return labelled.groupBy("segment").agg(approx_distinct("user_id").alias("approx_users"))


def approx_cohort_new_users(mart: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated new persons per month of first order in ``cohort_year``."""
    from martcraft.operators.reports import _year_range

    names = F.array(*[F.lit(n) for n in config.month_names])
    rows = mart.where(_year_range("first_order_ts", config.cohort_year))
    agg = rows.groupBy(F.month("first_order_ts").alias("month")).agg(approx_distinct("user_id").alias("approx_new_users"))
    return agg.orderBy("month").select(F.element_at(names, F.col("month")).alias("month_name"), "approx_new_users")


def approx_region_order_counts(tables: RawTables, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated distinct delivered or cancelled orders per region, all regions."""
    pairs = scoped_orders(tables, config, all_regions=True)
    return pairs.groupBy("region").agg(approx_distinct("order_id").alias("approx_orders"))


def delivered_order_costs(tables: RawTables, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(region, order_id, cost)`` for distinct delivered scoped orders with a known cost."""
    delivered = (scoped_orders(tables, config)
                 .where(F.col("order_status") == config.delivered_status)
                 .select("region", "order_id").distinct())
    return (delivered.join(order_costs(tables.items), "order_id")
            .where(F.col("order_total_cost").isNotNull())
            .select("region", "order_id", F.col("order_total_cost").alias("cost")))


def approx_order_cost_quantiles(tables: RawTables, config: MartConfig = DEFAULT_CONFIG,
                                accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of delivered order cost per top region,
    each within ``n / accuracy`` positions of the exact one."""
    costs = delivered_order_costs(tables, config)
    fractions = [num / den for _, num, den in QUANTILES]
    agg = costs.groupBy("region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("cost", fractions, accuracy).alias("qs"),
    )
    return agg.select("region", "orders", *[F.col("qs")[i].alias(name) for i, (name, _, _) in enumerate(QUANTILES)])


def order_cost_quantiles(tables: RawTables, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact median, 90th and 99th percentile of delivered order cost per top region.

    The value at position ``ceil(q * n)`` of the region's costs in ascending
    order, counting from 1.
    """
    placed = positions(delivered_order_costs(tables, config), "region", "cost")
    return placed.groupBy("region").agg(F.max("total").alias("orders"), *[at_position("cost", num, den).alias(name) for name, num, den in QUANTILES])


DELIVERED_ORDER_COSTS_SQL = f"""
SELECT DISTINCT s.region, s.order_id, c.order_total_cost AS cost
FROM ({SCOPED_ORDERS_SQL}) s JOIN ({ORDER_COSTS_SQL}) c ON s.order_id = c.order_id
WHERE s.order_status = 'Доставлено' AND c.order_total_cost IS NOT NULL
"""

ORDER_COST_QUANTILES_SQL = f"""
SELECT region, n AS orders,
  MAX(CASE WHEN rn = CEIL(0.5 * n) THEN cost END) AS p50,
  MAX(CASE WHEN rn = CEIL(0.9 * n) THEN cost END) AS p90,
  MAX(CASE WHEN rn = CEIL(0.99 * n) THEN cost END) AS p99
FROM (SELECT region, cost, ROW_NUMBER() OVER (PARTITION BY region ORDER BY cost) AS rn,
             COUNT(*) OVER (PARTITION BY region) AS n
      FROM ({DELIVERED_ORDER_COSTS_SQL}) c) r
GROUP BY region, n
"""
