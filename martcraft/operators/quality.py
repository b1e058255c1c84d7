"""Checks of what the feature mart assumes about its inputs and its own rows.

Each check is a global or grouped aggregation over a full table; single-row
results are stacked with ``unpivot`` and ``unionByName`` rather than joined, so
no check needs a cross join or a driver-side loop over data.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.config import DEFAULT_CONFIG, MartConfig
from martcraft.functions import rescale_score
from martcraft.operators.features import USER_FEATURES_SQL
from martcraft.operators.orders import SCOPED_ORDERS_SQL
from martcraft.sources.raw import RAW_TABLE_NAMES, RawTables, read_whole

SOURCE_CHECKS = (
    "duplicate_buyer_id", "duplicate_order_id", "order_without_buyer", "null_region",
    "null_item_amount", "score_out_of_range", "paid_order_without_first_payment",
    "delivered_order_without_items",
)

# Key of each raw table, for counting repeated keys.
RAW_TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "users": ("buyer_id",),
    "market_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_reviews": ("review_id",),
    "order_payments": ("order_id", "payment_sequential"),
}

MART_LAWS = (
    "key_unique", "rating_count_le_total", "cancel_count_le_total", "installment_count_le_total",
    "promo_count_le_total", "cancel_flag_matches", "unrated_matches", "lifetime_nonnegative",
    "orders_sum_matches",
)


def _stack(one_row: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Turns a one-row frame of bigint columns into (name, value) rows."""
    return one_row.unpivot([], one_row.columns, name_col, value_col)


def _named(frame: DataFrame, name: str, name_col: str, value_col: str, value: F.Column) -> DataFrame:
    return frame.agg(value.alias(value_col)).select(F.lit(name).alias(name_col), value_col)


def source_quality(tables: RawTables, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Violations of the mart's assumptions about the raw tables, one row per check.

    All rows count, repeats included.  Status values compare exactly.
    """
    users, orders = tables.users, tables.orders
    n, v = "check_name", "violations"
    # Users read once: per buyer id, its user rows and those without a region,
    # beside its order rows (combined map-side, so a buyer with a large share of
    # all orders sends one row per task); a NULL id matches nothing.
    per_user = users.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("user_rows"),
        F.count_if(F.col("region").isNull()).alias("null_regions"))
    per_buyer = orders.groupBy("buyer_id").agg(F.count(F.lit(1)).alias("buyer_order_rows"))
    user_checks = per_user.join(per_buyer, "buyer_id", "full").agg(
        (F.coalesce(F.sum("user_rows"), F.lit(0))
         - F.count_if(F.col("buyer_id").isNotNull() & F.col("user_rows").isNotNull())).alias("duplicate_buyer_id"),
        F.coalesce(F.sum("null_regions"), F.lit(0)).alias("null_region"),
        F.coalesce(F.sum(F.when(F.col("user_rows").isNull(), F.col("buyer_order_rows"))), F.lit(0))
        .alias("order_without_buyer"),
    )
    # Orders and items each read once: per order id, its order rows and whether
    # one is delivered, beside its item rows and those without an amount.  Both
    # sides come partitioned by order id, so the full join adds no shuffle; a
    # NULL id is one group on each side and matches nothing.
    per_order = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.max(F.col("order_status") == config.delivered_status).alias("delivered"))
    per_item = tables.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_if(F.col("price").isNull() | F.col("delivery_cost").isNull()).alias("null_amounts"))
    keyed = F.col("order_id").isNotNull()
    order_item_checks = per_order.join(per_item, "order_id", "full").agg(
        (F.coalesce(F.sum("order_rows"), F.lit(0))
         - F.count_if(keyed & F.col("order_rows").isNotNull())).alias("duplicate_order_id"),
        F.coalesce(F.sum("null_amounts"), F.lit(0)).alias("null_item_amount"),
        F.count_if(keyed & F.col("delivered") & F.col("item_rows").isNull()).alias("delivered_order_without_items"),
    )
    score = F.col("review_score")
    rescaled = rescale_score(score, config)
    out_of_range = F.count_if(score.isNotNull() & ~rescaled.between(1, config.max_score))
    first_payment = (tables.payments.where(F.col("order_id").isNotNull())
                     .groupBy("order_id")
                     .agg(F.max(F.col("payment_sequential") == 1).alias("has_first")))
    parts = [
        _stack(user_checks, n, v),
        _stack(order_item_checks, n, v),
        _named(tables.reviews, "score_out_of_range", n, v, out_of_range),
        _named(first_payment, "paid_order_without_first_payment", n, v, F.count_if(~F.coalesce("has_first", F.lit(False)))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    position = F.array_position(F.array(*[F.lit(c) for c in SOURCE_CHECKS]), F.col(n))
    return out.orderBy(position).select(F.col(n).cast("string"), F.col(v).cast("bigint"))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: all rows, distinct rows (NULL equal to NULL), repeats, and
    repeated key values.  Reads every column, since a repeat is a whole row."""
    long_parts = []
    for pos, name in enumerate(RAW_TABLE_NAMES):
        whole = read_whole(spark, root, name)
        rows = (whole.groupBy(*whole.columns).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
                     F.count(F.lit(1)).alias("distinct_rows")))
        keys = whole.groupBy(*RAW_TABLE_KEYS[name]).agg(F.count(F.lit(1))).agg(F.count(F.lit(1)).alias("key_values"))
        for frame in (rows, keys):
            long_parts.append(_stack(frame, "metric", "value")
                              .select(F.lit(pos).alias("pos"), F.lit(name).alias("table_name"), "metric", "value"))
    long = long_parts[0]
    for part in long_parts[1:]:
        long = long.unionByName(part)

    def metric(m):
        return F.sum(F.when(F.col("metric") == m, F.col("value"))).cast("bigint")

    wide = long.groupBy("pos", "table_name").agg(
        metric("total_rows").alias("total_rows"),
        metric("distinct_rows").alias("distinct_rows"),
        metric("key_values").alias("key_values"),
    )
    return wide.orderBy("pos").select(
        "table_name", "total_rows", "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        (F.col("total_rows") - F.col("key_values")).alias("key_repeats"),
    )


def orphan_rows(tables: RawTables) -> DataFrame:
    """Child rows whose parent id is missing: rows (repeats included) and distinct ids."""
    order_ids = tables.orders.select("order_id")
    relations = [
        ("order_items.order_id", tables.items.select("order_id"), order_ids, "order_id"),
        ("order_reviews.order_id", tables.reviews.select("order_id"), order_ids, "order_id"),
        ("order_payments.order_id", tables.payments.select("order_id"), order_ids, "order_id"),
        ("market_orders.buyer_id", tables.orders.select("buyer_id"), tables.users.select("buyer_id"), "buyer_id"),
    ]
    out = None
    for name, child, parent, key in relations:
        frame = child.join(parent, key, "left_anti").agg(
            F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct(key).alias("orphan_keys"),
        ).select(F.lit(name).alias("relation"), "orphan_rows", "orphan_keys")
        out = frame if out is None else out.unionByName(frame)
    return out


def payment_sequence_gaps(payments: DataFrame) -> DataFrame:
    """Paid orders with no payment numbered 1, with their lowest number and row count."""
    per_order = payments.groupBy("order_id").agg(
        F.count_if(F.col("payment_sequential") == 1).alias("first_rows"),
        F.min("payment_sequential").cast("int").alias("min_sequential"),
        F.count(F.lit(1)).alias("payment_rows"),
    )
    return per_order.where(F.col("first_rows") == 0).select("order_id", "min_sequential", "payment_rows")


def review_score_profile(reviews: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each raw score value with its row count, rescaled value and whether that lands in 1..5."""
    counts = reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("review_rows"))
    rescaled = rescale_score(F.col("review_score"), config)
    return counts.select(
        F.col("review_score").cast("int"), "review_rows",
        rescaled.cast("int").alias("rescaled_score"),
        rescaled.between(1, config.max_score).alias("in_range"),
    ).orderBy(F.asc_nulls_last("review_score"))


def _normalised(text: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def vocabulary_profile(tables: RawTables, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw status and payment-type spellings against the values the mart tests for.

    ``near_target`` marks spellings that only differ from a tested value by
    surrounding white space or letter case.
    """
    columns = [
        ("order_status", tables.orders, config.scoped_statuses),
        ("payment_type", tables.payments, (config.transfer_type, config.promo_type)),
    ]
    out = None
    for name, table, targets in columns:
        raw = F.col("raw_value")
        is_target = F.coalesce(raw.isin(*targets), F.lit(False))
        near = F.coalesce(_normalised(raw).isin(*[t.strip().lower() for t in targets]), F.lit(False)) & ~is_target
        frame = (table.groupBy(F.col(name).alias("raw_value")).agg(F.count(F.lit(1)).alias("value_rows"))
                 .select(F.lit(name).alias("column_name"), "raw_value", "value_rows",
                         is_target.alias("is_target"), near.alias("near_target")))
        out = frame if out is None else out.unionByName(frame)
    return out


def multi_region_persons(users: DataFrame) -> DataFrame:
    """Persons whose buyer accounts sit in two or more distinct regions."""
    per_person = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("region").alias("regions"),
        F.count_distinct("buyer_id").alias("buyer_ids"),
    )
    return per_person.where(F.col("regions") >= 2)


def mart_invariants(mart: DataFrame, scoped: DataFrame) -> DataFrame:
    """Violations of the laws every mart row keeps, one row per law.

    ``scoped`` are the scoped order rows the mart was built from; the last law
    compares the summed ``total_orders`` with their distinct order count.
    """
    total = F.col("total_orders")

    def exceeds(c):
        return F.count_if(F.col(c) > total)

    def mismatch(a, b):
        return F.count_if(~a.eqNullSafe(b))

    row_laws = mart.agg(
        exceeds("num_orders_with_rating").alias("rating_count_le_total"),
        exceeds("num_canceled_orders").alias("cancel_count_le_total"),
        exceeds("num_installment_orders").alias("installment_count_le_total"),
        exceeds("num_orders_with_promo").alias("promo_count_le_total"),
        mismatch(F.col("used_cancel") == 1, F.col("num_canceled_orders") > 0).alias("cancel_flag_matches"),
        mismatch(F.col("avg_order_rating") == -1, F.col("num_orders_with_rating") == 0).alias("unrated_matches"),
        F.count_if(F.col("lifetime") < F.lit(timedelta(0))).alias("lifetime_nonnegative"),
    )
    shared_keys = (mart.groupBy("user_id", "region").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > 1)
                   .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("key_unique")))
    orders_sum = mart.agg(F.coalesce(F.sum("total_orders"), F.lit(0)).alias("s"))
    distinct_orders = scoped.agg((-F.count_distinct("order_id")).alias("orders_sum_matches"))
    parts = [
        _stack(shared_keys, "law", "violations"),
        _stack(row_laws, "law", "violations"),
        _stack(orders_sum.select(F.col("s").alias("orders_sum_matches")), "law", "violations"),
        # Negated, so that summing the two halves gives sum(total_orders) - distinct orders.
        _stack(distinct_orders, "law", "violations"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    position = F.array_position(F.array(*[F.lit(law) for law in MART_LAWS]), F.col("law"))
    return (out.groupBy("law").agg(F.abs(F.sum("violations")).cast("bigint").alias("violations"))
            .orderBy(position))


# DuckDB SQL stating the same results over views named like the raw tables.
_RESCALED = "CASE WHEN review_score > 5 THEN review_score // 10 ELSE review_score END"

SOURCE_QUALITY_SQL = f"""
SELECT check_name, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 1 AS pos, 'duplicate_buyer_id' AS check_name, (SELECT COUNT(*) - COUNT(DISTINCT buyer_id) FROM users) AS violations
  UNION ALL SELECT 2, 'duplicate_order_id', (SELECT COUNT(*) - COUNT(DISTINCT order_id) FROM market_orders)
  UNION ALL SELECT 3, 'order_without_buyer',
    (SELECT COUNT(*) FROM market_orders o WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.buyer_id = o.buyer_id))
  UNION ALL SELECT 4, 'null_region', (SELECT COUNT(*) FROM users WHERE region IS NULL)
  UNION ALL SELECT 5, 'null_item_amount', (SELECT COUNT(*) FROM order_items WHERE price IS NULL OR delivery_cost IS NULL)
  UNION ALL SELECT 6, 'score_out_of_range',
    (SELECT COUNT(*) FROM order_reviews WHERE review_score IS NOT NULL AND NOT ({_RESCALED} BETWEEN 1 AND 5))
  UNION ALL SELECT 7, 'paid_order_without_first_payment',
    (SELECT COUNT(*) FROM (SELECT order_id FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id
                           HAVING COUNT(CASE WHEN payment_sequential = 1 THEN 1 END) = 0) g)
  UNION ALL SELECT 8, 'delivered_order_without_items',
    (SELECT COUNT(DISTINCT order_id) FROM market_orders o WHERE order_status = 'Доставлено'
       AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id))
) c ORDER BY pos
"""


def _duplicate_rows_sql_part(pos: int, name: str, keys: tuple[str, ...]) -> str:
    key_list = ", ".join(keys)
    return f"""SELECT {pos} AS pos, '{name}' AS table_name,
  (SELECT COUNT(*) FROM {name}) AS total_rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name}) d) AS distinct_rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT {key_list} FROM {name}) k) AS key_values"""


DUPLICATE_ROWS_SQL = f"""
SELECT table_name, total_rows, distinct_rows, total_rows - distinct_rows AS repeated_rows,
       total_rows - key_values AS key_repeats
FROM ({' UNION ALL '.join(_duplicate_rows_sql_part(i, n, RAW_TABLE_KEYS[n]) for i, n in enumerate(RAW_TABLE_NAMES))}) t
ORDER BY pos
"""


def _orphan_sql(relation: str, child: str, parent: str, key: str) -> str:
    return f"""SELECT '{relation}' AS relation, COUNT(*) AS orphan_rows, COUNT(DISTINCT c.{key}) AS orphan_keys
FROM {child} c WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{key})"""


ORPHAN_ROWS_SQL = " UNION ALL ".join([
    _orphan_sql("order_items.order_id", "order_items", "market_orders", "order_id"),
    _orphan_sql("order_reviews.order_id", "order_reviews", "market_orders", "order_id"),
    _orphan_sql("order_payments.order_id", "order_payments", "market_orders", "order_id"),
    _orphan_sql("market_orders.buyer_id", "market_orders", "users", "buyer_id"),
])

PAYMENT_SEQUENCE_GAPS_SQL = """
SELECT order_id, CAST(MIN(payment_sequential) AS INTEGER) AS min_sequential, COUNT(*) AS payment_rows
FROM order_payments GROUP BY order_id
HAVING COUNT(CASE WHEN payment_sequential = 1 THEN 1 END) = 0
"""

REVIEW_SCORE_PROFILE_SQL = f"""
SELECT review_score, COUNT(*) AS review_rows, CAST({_RESCALED} AS INTEGER) AS rescaled_score,
       ({_RESCALED}) BETWEEN 1 AND 5 AS in_range
FROM order_reviews GROUP BY review_score ORDER BY review_score NULLS LAST
"""


def _vocabulary_sql(column: str, table: str, targets: tuple[str, ...]) -> str:
    quoted = ", ".join(f"'{t}'" for t in targets)
    lowered = ", ".join(f"'{t.strip().lower()}'" for t in targets)
    return f"""SELECT '{column}' AS column_name, {column} AS raw_value, COUNT(*) AS value_rows,
  COALESCE({column} IN ({quoted}), false) AS is_target,
  COALESCE(lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')) IN ({lowered}), false)
    AND NOT COALESCE({column} IN ({quoted}), false) AS near_target
FROM {table} GROUP BY {column}"""


VOCABULARY_PROFILE_SQL = (
    _vocabulary_sql("order_status", "market_orders", DEFAULT_CONFIG.scoped_statuses)
    + " UNION ALL "
    + _vocabulary_sql("payment_type", "order_payments", (DEFAULT_CONFIG.transfer_type, DEFAULT_CONFIG.promo_type))
)

MULTI_REGION_PERSONS_SQL = """
SELECT user_id, COUNT(DISTINCT region) AS regions, COUNT(DISTINCT buyer_id) AS buyer_ids
FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(DISTINCT region) >= 2
"""


def mart_invariants_sql(mart_sql: str, scoped_sql: str) -> str:
    def count(where: str) -> str:
        return f"(SELECT COUNT(*) FROM m WHERE {where})"

    return f"""
WITH m AS ({mart_sql})
SELECT law, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 1 AS pos, 'key_unique' AS law,
    (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM m GROUP BY user_id, region HAVING COUNT(*) > 1) k) AS violations
  UNION ALL SELECT 2, 'rating_count_le_total', {count('num_orders_with_rating > total_orders')}
  UNION ALL SELECT 3, 'cancel_count_le_total', {count('num_canceled_orders > total_orders')}
  UNION ALL SELECT 4, 'installment_count_le_total', {count('num_installment_orders > total_orders')}
  UNION ALL SELECT 5, 'promo_count_le_total', {count('num_orders_with_promo > total_orders')}
  UNION ALL SELECT 6, 'cancel_flag_matches', {count('(used_cancel = 1) IS DISTINCT FROM (num_canceled_orders > 0)')}
  UNION ALL SELECT 7, 'unrated_matches', {count('(avg_order_rating = -1) IS DISTINCT FROM (num_orders_with_rating = 0)')}
  UNION ALL SELECT 8, 'lifetime_nonnegative', {count("lifetime < INTERVAL '0 seconds'")}
  UNION ALL SELECT 9, 'orders_sum_matches',
    abs((SELECT COALESCE(SUM(total_orders), 0) FROM m) - (SELECT COUNT(DISTINCT order_id) FROM ({scoped_sql}) s))
) laws ORDER BY pos
"""


MART_INVARIANTS_SQL = mart_invariants_sql(USER_FEATURES_SQL, SCOPED_ORDERS_SQL)
