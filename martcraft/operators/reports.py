"""Reports over the feature mart: segments, top customers, regions and cohorts.

All reports read the stored mart, whose size is the number of person-region
pairs, not the number of orders.  Each is one aggregation: distinct person
counts shuffle on ``(group, user_id)`` first, so a large group is spread over
many tasks, and every other measure is a sum or count combined map-side.
Top-k lists use ``orderBy().limit()`` or a ranked window with a rank filter,
which Spark runs as a per-partition top-k followed by a small merge.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martcraft.config import DEFAULT_CONFIG, MartConfig
from martcraft.functions import (
    money_cents,
    pct_text,
    round_div,
    segment_label,
    segment_position,
    sql_money_cents,
    sql_month_name,
    sql_pct_text,
    sql_round_div,
    sql_segment_label,
    sql_segment_position,
    whole_days,
)
from martcraft.operators.features import USER_FEATURES_ALL_REGIONS_SQL, USER_FEATURES_SQL
from martcraft.operators.orders import SCOPED_ORDERS_SQL

SEGMENT_COLUMNS = ("segment", "total_users", "avg_orders_per_user", "avg_order_cost_weighted")
TOP_CUSTOMER_COLUMNS = ("user_id", "region", "total_orders", "avg_order_cost")
REGION_STATS_COLUMNS = (
    "region", "total_users", "total_orders", "avg_order_cost",
    "installment_order_ratio", "promo_orders_ratio", "users_wt_cancel_ratio",
)
COHORT_COLUMNS = (
    "month_name", "new_users", "total_orders", "avg_order_cost",
    "avg_rating", "money_used_ratio", "avg_lifetime_days",
)


def _weighted_cost(cost_sum: str, orders_sum: str) -> F.Column:
    """Order-weighted average order cost: summed cost over summed orders."""
    return round_div(money_cents(F.col(cost_sum)), F.col(orders_sum) * F.lit(100), 2)


def segment_report(mart: DataFrame, config: MartConfig = DEFAULT_CONFIG, by_region: bool = False) -> DataFrame:
    """Mart rows by order-count segment.

    ``total_users`` counts distinct persons, ``avg_orders_per_user`` is the mean
    of ``total_orders`` per mart row, and ``avg_order_cost_weighted`` divides the
    summed cost by the summed orders.  Rows come in segment order (per region
    with ``by_region``).
    """
    keys = ["region"] if by_region else []
    labelled = mart.withColumn("segment", segment_label(F.col("total_orders"), config))
    agg = labelled.groupBy(*keys, "segment").agg(
        F.count_distinct("user_id").alias("total_users"),
        F.sum("total_orders").alias("orders_sum"),
        F.count("total_orders").alias("orders_rows"),
        F.sum("total_order_costs").alias("cost_sum"),
    )
    out = agg.select(
        *keys, "segment", "total_users",
        round_div(F.col("orders_sum"), F.col("orders_rows"), 2).alias("avg_orders_per_user"),
        _weighted_cost("cost_sum", "orders_sum").alias("avg_order_cost_weighted"),
    )
    order = [F.asc_nulls_last(k) for k in keys] + [segment_position(F.col("segment"), config)]
    return out.orderBy(*order)


def top_customers(mart: DataFrame, config: MartConfig = DEFAULT_CONFIG,
                  min_orders: int | None = None, k: int | None = None) -> DataFrame:
    """The ``k`` mart rows with the highest average order cost among rows with
    at least ``min_orders`` orders; a NULL cost ranks first, ties by person and
    region."""
    min_orders = config.min_orders if min_orders is None else min_orders
    k = config.top_k if k is None else k
    return (mart.where(F.col("total_orders") >= min_orders)
            .orderBy(F.desc_nulls_first("avg_order_cost"), F.asc_nulls_last("user_id"), F.asc_nulls_last("region"))
            .limit(k)
            .select(*TOP_CUSTOMER_COLUMNS))


def top_customers_per_region(mart: DataFrame, config: MartConfig = DEFAULT_CONFIG,
                             min_orders: int | None = None, k: int | None = None) -> DataFrame:
    """The top-``k`` repeat customers of each region, with their rank."""
    min_orders = config.min_orders if min_orders is None else min_orders
    k = config.top_k if k is None else k
    order = Window.partitionBy("region").orderBy(F.desc_nulls_first("avg_order_cost"), F.asc_nulls_last("user_id"))
    ranked = (mart.where(F.col("total_orders") >= min_orders)
              .withColumn("rank_in_region", F.row_number().over(order).cast("int")))
    return (ranked.where(F.col("rank_in_region") <= k)
            .select("region", "rank_in_region", "user_id", "total_orders", "avg_order_cost")
            .orderBy(F.asc_nulls_last("region"), "rank_in_region"))


def region_stats(mart: DataFrame) -> DataFrame:
    """Per-region persons, orders, weighted order cost and three shares as text.

    Regions are ordered by persons descending, then by name with NULL last.
    """
    agg = mart.groupBy("region").agg(
        F.count_distinct("user_id").alias("total_users"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_order_costs").alias("cost_sum"),
        F.sum("num_installment_orders").alias("installment_sum"),
        F.sum("num_orders_with_promo").alias("promo_sum"),
        F.sum("used_cancel").alias("cancel_sum"),
        F.count("used_cancel").alias("cancel_rows"),
    )
    return agg.select(
        "region", "total_users", "total_orders",
        _weighted_cost("cost_sum", "total_orders").alias("avg_order_cost"),
        pct_text(F.col("installment_sum"), F.col("total_orders")).alias("installment_order_ratio"),
        pct_text(F.col("promo_sum"), F.col("total_orders")).alias("promo_orders_ratio"),
        pct_text(F.col("cancel_sum"), F.col("cancel_rows")).alias("users_wt_cancel_ratio"),
    ).orderBy(F.desc("total_users"), F.asc_nulls_last("region"))


def _year_range(column: str, year: int) -> F.Column:
    """``column`` within calendar ``year``, as a range Parquet can skip on."""
    start = F.lit(datetime(year, 1, 1)).cast("timestamp_ntz")
    end = F.lit(datetime(year + 1, 1, 1)).cast("timestamp_ntz")
    return (F.col(column) >= start) & (F.col(column) < end)


def first_order_cohorts(mart: DataFrame, config: MartConfig = DEFAULT_CONFIG, *,
                        year: int | None = None, all_years: bool = False, by_region: bool = False,
                        weighted_cost: bool = False, rated_only: bool = False) -> DataFrame:
    """Mart rows grouped by the month of their first order.

    By default only first orders in ``config.cohort_year`` count; ``all_years``
    groups every year and month instead.  ``avg_order_cost`` is the plain mean
    of the rows' average cost, or with ``weighted_cost`` summed cost over summed
    orders.  ``avg_rating`` includes the unrated ``-1`` values unless
    ``rated_only``.  ``avg_lifetime_days`` averages whole days of lifetime.
    """
    ts = "first_order_ts"
    if all_years:
        rows = mart.where(F.col(ts).isNotNull())
    else:
        rows = mart.where(_year_range(ts, config.cohort_year if year is None else year))
    keys = (["region"] if by_region else []) + ([F.year(ts).cast("int").alias("cohort_year")] if all_years else [])
    rated = F.col("num_orders_with_rating") > 0
    rating = F.when(rated, F.col("avg_order_rating")) if rated_only else F.col("avg_order_rating")
    agg = rows.groupBy(*keys, F.month(ts).alias("month")).agg(
        F.count_distinct("user_id").alias("new_users"),
        F.sum("total_orders").alias("total_orders"),
        F.sum(money_cents(F.col("avg_order_cost"))).alias("cost_cents"),
        F.count("avg_order_cost").alias("cost_rows"),
        F.sum("total_order_costs").alias("cost_sum"),
        F.sum(money_cents(rating)).alias("rating_cents"),
        F.count(rating).alias("rating_rows"),
        F.count_if(F.col("used_money_transfer") == 1).alias("transfer_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(whole_days(F.col("lifetime"))).alias("days"),
        F.count("lifetime").alias("days_rows"),
    )
    if weighted_cost:
        cost = _weighted_cost("cost_sum", "total_orders")
    else:
        cost = round_div(F.col("cost_cents"), F.col("cost_rows") * F.lit(100), 2)
    names = F.array(*[F.lit(n) for n in config.month_names])
    key_names = (["region"] if by_region else []) + (["cohort_year"] if all_years else [])
    out = agg.select(
        *key_names, "month",
        F.element_at(names, F.col("month")).alias("month_name"),
        "new_users", "total_orders",
        cost.alias("avg_order_cost"),
        round_div(F.col("rating_cents"), F.col("rating_rows") * F.lit(100), 2).alias("avg_rating"),
        round_div(F.col("transfer_rows"), F.col("rows"), 2).alias("money_used_ratio"),
        round_div(F.col("days"), F.col("days_rows"), 0).alias("avg_lifetime_days"),
    )
    return out.orderBy(*[F.asc_nulls_last(k) for k in key_names], "month").drop("month")


def order_count_histogram(mart: DataFrame) -> DataFrame:
    """Mart rows and distinct persons per exact ``total_orders`` value, with the
    share of all mart rows.  The share window sees one row per value."""
    h = mart.groupBy("total_orders").agg(
        F.count(F.lit(1)).alias("mart_rows"),
        F.count_distinct("user_id").alias("persons"),
    )
    total = F.sum("mart_rows").over(Window.partitionBy())
    return (h.select("total_orders", "mart_rows", "persons", (F.col("mart_rows") / total).cast("double").alias("share"))
            .orderBy(F.asc_nulls_last("total_orders")))


# DuckDB SQL stating the same results over views named like the raw tables.

def segment_report_sql(mart_sql: str, by_region: bool = False) -> str:
    keys = "region, " if by_region else ""
    order = "region ASC NULLS LAST, " if by_region else ""
    return f"""
SELECT {keys}segment, COUNT(DISTINCT user_id) AS total_users,
  {sql_round_div('SUM(total_orders)', 'COUNT(total_orders)', 2)} AS avg_orders_per_user,
  {sql_round_div(sql_money_cents('SUM(total_order_costs)'), 'SUM(total_orders) * 100', 2)} AS avg_order_cost_weighted
FROM (SELECT *, {sql_segment_label('total_orders')} AS segment FROM ({mart_sql}) m) s
GROUP BY {keys}segment
ORDER BY {order}{sql_segment_position('segment')}
"""


def top_customers_sql(mart_sql: str, min_orders: int = 3, k: int = 15) -> str:
    return f"""
SELECT user_id, region, total_orders, avg_order_cost FROM ({mart_sql}) m
WHERE total_orders >= {min_orders}
ORDER BY avg_order_cost DESC NULLS FIRST, user_id ASC NULLS LAST, region ASC NULLS LAST
LIMIT {k}
"""


def top_customers_per_region_sql(mart_sql: str, min_orders: int = 3, k: int = 15) -> str:
    return f"""
SELECT region, rank_in_region, user_id, total_orders, avg_order_cost FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY region
             ORDER BY avg_order_cost DESC NULLS FIRST, user_id ASC NULLS LAST) AS INTEGER) AS rank_in_region
  FROM ({mart_sql}) m WHERE total_orders >= {min_orders}) r
WHERE rank_in_region <= {k}
ORDER BY region ASC NULLS LAST, rank_in_region
"""


def region_stats_sql(mart_sql: str) -> str:
    return f"""
SELECT region, COUNT(DISTINCT user_id) AS total_users, SUM(total_orders) AS total_orders,
  {sql_round_div(sql_money_cents('SUM(total_order_costs)'), 'SUM(total_orders) * 100', 2)} AS avg_order_cost,
  {sql_pct_text('SUM(num_installment_orders)', 'SUM(total_orders)')} AS installment_order_ratio,
  {sql_pct_text('SUM(num_orders_with_promo)', 'SUM(total_orders)')} AS promo_orders_ratio,
  {sql_pct_text('SUM(used_cancel)', 'COUNT(used_cancel)')} AS users_wt_cancel_ratio
FROM ({mart_sql}) m GROUP BY region
ORDER BY total_users DESC, region ASC NULLS LAST
"""


def cohorts_sql(mart_sql: str, *, year: int = 2023, all_years: bool = False, by_region: bool = False,
                weighted_cost: bool = False, rated_only: bool = False) -> str:
    where = ("first_order_ts IS NOT NULL" if all_years else
             f"first_order_ts >= TIMESTAMP '{year}-01-01 00:00:00' AND first_order_ts < TIMESTAMP '{year + 1}-01-01 00:00:00'")
    keys = (["region"] if by_region else []) + (["CAST(year(first_order_ts) AS INTEGER) AS cohort_year"] if all_years else [])
    names = (["region"] if by_region else []) + (["cohort_year"] if all_years else [])
    if weighted_cost:
        cost = sql_round_div(sql_money_cents('SUM(total_order_costs)'), 'SUM(total_orders) * 100', 2)
    else:
        cost = sql_round_div(f"SUM({sql_money_cents('avg_order_cost')})", 'COUNT(avg_order_cost) * 100', 2)
    rating = "CASE WHEN num_orders_with_rating > 0 THEN avg_order_rating END" if rated_only else "avg_order_rating"
    select_keys = "".join(f"{k}, " for k in keys)
    group_keys = "".join(f"{n}, " for n in names)
    order_keys = "".join(f"{n} ASC NULLS LAST, " for n in names)
    return f"""
SELECT {group_keys}month_name, new_users, total_orders, avg_order_cost, avg_rating, money_used_ratio, avg_lifetime_days
FROM (
  SELECT {select_keys}month(first_order_ts) AS month, {sql_month_name('first_order_ts')} AS month_name,
    COUNT(DISTINCT user_id) AS new_users, SUM(total_orders) AS total_orders,
    {cost} AS avg_order_cost,
    {sql_round_div(f"SUM({sql_money_cents(rating)})", f'COUNT({rating}) * 100', 2)} AS avg_rating,
    {sql_round_div('COUNT(CASE WHEN used_money_transfer = 1 THEN 1 END)', 'COUNT(*)', 2)} AS money_used_ratio,
    {sql_round_div('SUM(extract(day FROM lifetime))', 'COUNT(lifetime)', 0)} AS avg_lifetime_days
  FROM ({mart_sql}) m WHERE {where}
  GROUP BY {group_keys}month(first_order_ts), month_name
) c
ORDER BY {order_keys}month
"""


def order_count_histogram_sql(mart_sql: str) -> str:
    return f"""
SELECT total_orders, mart_rows, persons, CAST(mart_rows AS DOUBLE) / SUM(mart_rows) OVER () AS share FROM (
  SELECT total_orders, COUNT(*) AS mart_rows, COUNT(DISTINCT user_id) AS persons
  FROM ({mart_sql}) m GROUP BY total_orders) h
ORDER BY total_orders ASC NULLS LAST
"""


SEGMENT_REPORT_SQL = segment_report_sql(USER_FEATURES_SQL)
SEGMENT_REPORT_ALL_REGIONS_SQL = segment_report_sql(USER_FEATURES_ALL_REGIONS_SQL)
SEGMENTS_BY_REGION_SQL = segment_report_sql(USER_FEATURES_SQL, by_region=True)
TOP_CUSTOMERS_SQL = top_customers_sql(USER_FEATURES_SQL)
TOP_CUSTOMERS_MIN_TWO_SQL = top_customers_sql(USER_FEATURES_SQL, min_orders=2)
TOP_CUSTOMERS_PER_REGION_SQL = top_customers_per_region_sql(USER_FEATURES_SQL)
REGION_STATS_SQL = region_stats_sql(USER_FEATURES_SQL)
REGION_STATS_ALL_REGIONS_SQL = region_stats_sql(USER_FEATURES_ALL_REGIONS_SQL)
FIRST_MONTH_COHORTS_SQL = cohorts_sql(USER_FEATURES_SQL)
COHORTS_WEIGHTED_COST_SQL = cohorts_sql(USER_FEATURES_SQL, weighted_cost=True)
COHORTS_RATED_ONLY_SQL = cohorts_sql(USER_FEATURES_SQL, rated_only=True)
COHORTS_ALL_YEARS_SQL = cohorts_sql(USER_FEATURES_SQL, all_years=True)
COHORTS_BY_REGION_SQL = cohorts_sql(USER_FEATURES_SQL, by_region=True)
ORDER_COUNT_HISTOGRAM_SQL = order_count_histogram_sql(USER_FEATURES_SQL)


def cohort_retention(scoped: DataFrame) -> DataFrame:
    """Share of person-region rows still ordering N months after their first order.

    Each scoped order row gives its person, region and calendar month; a row's
    cohort is its first such month.  For each cohort month and each number of
    months since it, ``active_rows`` counts person-region pairs with a scoped
    order in that month, ``cohort_rows`` the pairs of the cohort, and
    ``retention`` their ratio to two places.  The per-pair window holds at most
    one row per calendar month, however many orders the pair has.
    """
    months = (scoped.where(F.col("order_purchase_ts").isNotNull())
              .select("user_id", "region", F.trunc("order_purchase_ts", "month").alias("month"))
              .distinct())
    first = F.min("month").over(Window.partitionBy("user_id", "region"))
    active = (months.withColumn("cohort_month", first)
              .withColumn("months_since_first", F.months_between("month", "cohort_month").cast("int"))
              .groupBy("cohort_month", "months_since_first")
              .agg(F.count(F.lit(1)).alias("active_rows")))
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_rows"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_rows", size)
            .select("cohort_month", "months_since_first", "cohort_rows", "active_rows",
                    round_div(F.col("active_rows"), F.col("cohort_rows"), 2).alias("retention"))
            .orderBy("cohort_month", "months_since_first"))


def cohort_retention_sql(scoped_sql: str) -> str:
    return f"""
WITH months AS (
  SELECT DISTINCT user_id, region, CAST(date_trunc('month', order_purchase_ts) AS DATE) AS month
  FROM ({scoped_sql}) s WHERE order_purchase_ts IS NOT NULL
), tagged AS (
  SELECT *, MIN(month) OVER (PARTITION BY user_id, region) AS cohort_month FROM months
), active AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since_first,
         COUNT(*) AS active_rows
  FROM tagged GROUP BY 1, 2
)
SELECT cohort_month, months_since_first,
  MAX(CASE WHEN months_since_first = 0 THEN active_rows END) OVER (PARTITION BY cohort_month) AS cohort_rows,
  active_rows,
  {sql_round_div('active_rows', 'MAX(CASE WHEN months_since_first = 0 THEN active_rows END) OVER (PARTITION BY cohort_month)', 2)} AS retention
FROM active ORDER BY cohort_month, months_since_first
"""


COHORT_RETENTION_SQL = cohort_retention_sql(SCOPED_ORDERS_SQL)


def payment_mix_by_region(scoped: DataFrame, payments: DataFrame) -> DataFrame:
    """Per region, how the region's distinct scoped orders were paid.

    One row per region and exact payment type (NULL type included) found among
    the payments of the region's scoped orders: ``orders`` counts distinct
    orders with at least one payment of that type, ``region_orders`` all
    distinct scoped orders of the region, and ``share`` their ratio to two
    places.  An order paid two ways counts under both types.
    """
    region_orders = scoped.select("region", "order_id").distinct()
    totals = region_orders.groupBy("region").agg(F.count(F.lit(1)).alias("region_orders"))
    typed = (region_orders.join(payments.select("order_id", "payment_type").distinct(), "order_id")
             .groupBy("region", "payment_type").agg(F.count(F.lit(1)).alias("orders")))
    # one row per region and type on each side: a small join
    return (typed.join(totals, "region")
            .select("region", "payment_type", "orders", "region_orders",
                    round_div(F.col("orders"), F.col("region_orders"), 2).alias("share"))
            .orderBy(F.asc_nulls_last("region"), F.desc("orders"), F.asc_nulls_last("payment_type")))


def payment_mix_by_region_sql(scoped_sql: str) -> str:
    return f"""
WITH ro AS (SELECT DISTINCT region, order_id FROM ({scoped_sql}) s),
totals AS (SELECT region, COUNT(*) AS region_orders FROM ro GROUP BY region),
typed AS (
  SELECT ro.region, p.payment_type, COUNT(*) AS orders
  FROM ro JOIN (SELECT DISTINCT order_id, payment_type FROM order_payments) p ON ro.order_id = p.order_id
  GROUP BY ro.region, p.payment_type)
SELECT t.region, t.payment_type, t.orders, r.region_orders,
       {sql_round_div('t.orders', 'r.region_orders', 2)} AS share
FROM typed t JOIN totals r ON t.region = r.region
ORDER BY t.region NULLS LAST, t.orders DESC, t.payment_type NULLS LAST
"""


PAYMENT_MIX_BY_REGION_SQL = payment_mix_by_region_sql(SCOPED_ORDERS_SQL)


def repeat_purchase_gaps(scoped: DataFrame) -> DataFrame:
    """Per region, the distribution of whole days between consecutive orders of a person.

    Each person-region pair's distinct scoped orders are taken in time order;
    every order after the first gives one gap, the whole days elapsed since
    the pair's previous order.  ``gaps`` counts gaps of ``gap_days`` days,
    ``region_gaps`` all gaps of the region and ``share`` their ratio to four
    places.  Orders without a purchase time are left out.

    Orders without a known person have no gaps: they may be several people's.

    Two orders on the same calendar day are less than a day apart, so the job
    never ranks single orders: it rolls orders up to one row per pair and day
    (a map-side combined count, min and max), takes each same-day neighbour as
    a zero-day gap, and orders only the day rows of a pair to find the gap
    into each new day.  A buyer with a very large share of all orders thus
    yields at most one row per day of the data span.
    """
    ts = F.col("order_purchase_ts")
    days = (scoped.where(ts.isNotNull() & F.col("user_id").isNotNull())
            .select("user_id", "region", "order_id", "order_purchase_ts").distinct()
            .groupBy("user_id", "region", F.to_date(ts).alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")))
    previous = F.lag("last_ts").over(Window.partitionBy("user_id", "region").orderBy("day"))
    parts = F.array(
        F.struct(F.col("into_day").alias("gap_days"), F.lit(1).cast("bigint").alias("n")),
        F.struct(F.lit(0).cast("bigint").alias("gap_days"), (F.col("orders") - 1).alias("n")),
    )
    counted = (days.withColumn("into_day", whole_days(F.col("first_ts") - previous))
               .select("region", F.inline(parts))
               .where(F.col("gap_days").isNotNull() & (F.col("n") > 0))
               .groupBy("region", "gap_days").agg(F.sum("n").alias("gaps")))
    # one row per region and gap length: the region window is small
    total = F.sum("gaps").over(Window.partitionBy("region"))
    return (counted.withColumn("region_gaps", total)
            .select("region", "gap_days", "gaps", "region_gaps",
                    round_div(F.col("gaps"), F.col("region_gaps"), 4).alias("share"))
            .orderBy("region", "gap_days"))


def repeat_purchase_gaps_sql(scoped_sql: str) -> str:
    """Brute force: the gap before every single order, from its previous order."""
    return f"""
WITH o AS (
  SELECT DISTINCT user_id, region, order_id, order_purchase_ts
  FROM ({scoped_sql}) s WHERE order_purchase_ts IS NOT NULL AND user_id IS NOT NULL
), g AS (
  SELECT region,
    (epoch_us(order_purchase_ts)
     - epoch_us(LAG(order_purchase_ts) OVER (PARTITION BY user_id, region ORDER BY order_purchase_ts, order_id)))
     // 86400000000 AS gap_days
  FROM o
), h AS (
  SELECT region, CAST(gap_days AS BIGINT) AS gap_days, COUNT(*) AS gaps
  FROM g WHERE gap_days IS NOT NULL GROUP BY 1, 2
)
SELECT region, gap_days, gaps, SUM(gaps) OVER (PARTITION BY region) AS region_gaps,
  {sql_round_div('gaps', 'SUM(gaps) OVER (PARTITION BY region)', 4)} AS share
FROM h ORDER BY region, gap_days
"""


REPEAT_PURCHASE_GAPS_SQL = repeat_purchase_gaps_sql(SCOPED_ORDERS_SQL)
