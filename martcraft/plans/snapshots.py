"""The feature mart as it stood at the end of every month, stored month by month.

Every snapshot month is committed as its own part of the stored table, so
recomputing one month replaces only that month, also when it has no rows left.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.config import DEFAULT_CONFIG, MartConfig
from martcraft.operators.history import month_count, month_index, monthly_marts
from martcraft.sources.raw import RawTables
from martcraft.sources.store import TableStore

SNAPSHOT_TABLE = "monthly_mart_snapshots"
FIRST_MONTH, LAST_MONTH = date(2022, 1, 1), date(2024, 12, 1)


def monthly_snapshots(tables: RawTables, config: MartConfig = DEFAULT_CONFIG,
                      first: date = FIRST_MONTH, last: date = LAST_MONTH) -> DataFrame:
    """Mart rows as of the first instant after each month from ``first`` to ``last``.

    Rows are tagged with ``snapshot_month``, the first day of the month.  Orders
    with a NULL purchase time belong to no snapshot.
    """
    return monthly_marts(tables, month_index(F.col("order_purchase_ts"), first), F.lit(0), first, last, config)


def store_snapshots(store: TableStore, snapshots: DataFrame, first: date, last: date) -> DataFrame:
    """Writes the snapshots of the months from ``first`` to ``last`` in one job and commits each month as its own part."""
    path, spark = store.new_path(SNAPSHOT_TABLE), store.spark
    snapshots.withColumn("part_month", F.col("snapshot_month").cast("string")).write.partitionBy("part_month").parquet(path)
    written = {r.part_month for r in spark.read.schema("part_month string").parquet(path).select("part_month").distinct().collect()}
    for i in range(month_count(first, last)):
        month = f"{first.year + (first.month - 1 + i) // 12:04d}-{(first.month - 1 + i) % 12 + 1:02d}-01"
        if month not in written:  # an empty part takes the place of rows that the month had before
            spark.createDataFrame([], snapshots.schema).write.parquet(f"{path}/part_month={month}")
        store.commit(SNAPSHOT_TABLE, f"{path}/part_month={month}", part=month)
    return store.read(SNAPSHOT_TABLE)


def monthly_snapshots_sql(first: date = FIRST_MONTH, last: date = LAST_MONTH) -> str:
    """DuckDB SQL: the as-of mart at every month's cutoff, tagged with the month."""
    from martcraft.operators.features import USER_FEATURES_SQL, orders_before_sql

    parts = []
    for i in range(month_count(first, last)):
        y, m = first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1
        ny, nm = y + m // 12, m % 12 + 1
        as_of = USER_FEATURES_SQL.replace(
            "FROM market_orders o", f"FROM {orders_before_sql(f'{ny:04d}-{nm:02d}-01 00:00:00')} o")
        parts.append(f"SELECT DATE '{y:04d}-{m:02d}-01' AS snapshot_month, * FROM ({as_of}) s{i}")
    return "\nUNION ALL\n".join(parts)


MONTHLY_MART_SNAPSHOTS_SQL = monthly_snapshots_sql()
