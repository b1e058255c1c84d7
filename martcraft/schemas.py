"""Declared schemas of the raw tables and of the feature mart.

Raw tables are read with these schemas, so a scan reads only the columns the
jobs use and a type change upstream fails loudly instead of silently casting.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

USERS = T.StructType([
    T.StructField("buyer_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("region", T.StringType()),
])

MARKET_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("buyer_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_ts", T.TimestampNTZType()),
])

# The order feed with its load time, for jobs that cut batches by arrival.
MARKET_ORDERS_LOADED = T.StructType(MARKET_ORDERS.fields + [
    T.StructField("loaded_ts", T.TimestampNTZType()),
])

# The order feed and reviews with every time at which a row became known.
MARKET_ORDERS_TIMED = T.StructType(MARKET_ORDERS_LOADED.fields + [
    T.StructField("order_delivered_ts", T.TimestampNTZType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("price", MONEY),
    T.StructField("delivery_cost", MONEY),
])

ORDER_REVIEWS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("review_score", T.IntegerType()),
])

ORDER_REVIEWS_TIMED = T.StructType(ORDER_REVIEWS.fields + [
    T.StructField("review_ts", T.TimestampNTZType()),
])

ORDER_PAYMENTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("payment_sequential", T.IntegerType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("payment_installments", T.IntegerType()),
])

CHURN_LABELS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("churned", T.IntegerType()),
])

# Columns each mart job needs, by table name, in the order they are checked.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "market_orders": MARKET_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_reviews": ORDER_REVIEWS,
    "order_payments": ORDER_PAYMENTS,
}

MART = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("first_order_ts", T.TimestampNTZType()),
    T.StructField("last_order_ts", T.TimestampNTZType()),
    T.StructField("lifetime", T.DayTimeIntervalType(T.DayTimeIntervalType.DAY, T.DayTimeIntervalType.SECOND)),
    T.StructField("total_orders", T.LongType()),
    T.StructField("avg_order_rating", MONEY),
    T.StructField("num_orders_with_rating", T.LongType()),
    T.StructField("num_canceled_orders", T.LongType()),
    T.StructField("canceled_orders_ratio", MONEY),
    T.StructField("total_order_costs", MONEY),
    T.StructField("avg_order_cost", MONEY),
    T.StructField("num_installment_orders", T.LongType()),
    T.StructField("num_orders_with_promo", T.LongType()),
    T.StructField("used_money_transfer", T.IntegerType()),
    T.StructField("used_installments", T.IntegerType()),
    T.StructField("used_cancel", T.IntegerType()),
])

MART_COLUMNS: tuple[str, ...] = tuple(MART.fieldNames())
MART_KEY: tuple[str, str] = ("user_id", "region")
