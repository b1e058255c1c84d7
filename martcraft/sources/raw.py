"""Loading the raw marketplace tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  The mart jobs read
them with the declared schemas of ``martcraft.schemas``, so only the needed
columns leave the scan and filters on them reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martcraft import schemas

RAW_TABLE_NAMES: tuple[str, ...] = (
    "users", "market_orders", "order_items", "order_reviews", "order_payments",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Reads table ``name`` with ``schema``; other columns are never read."""
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_whole(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads every column of table ``name`` with the types stored in the files."""
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class RawTables:
    """The five inputs of the feature mart."""

    users: DataFrame
    orders: DataFrame
    items: DataFrame
    reviews: DataFrame
    payments: DataFrame

    def with_orders(self, orders: DataFrame) -> "RawTables":
        return replace(self, orders=orders)

    def orders_before(self, cutoff: str) -> "RawTables":
        """Keeps orders placed strictly before ``cutoff``; NULL purchase times drop out."""
        ts = F.col("order_purchase_ts")
        return self.with_orders(self.orders.where(ts < F.lit(cutoff).cast("timestamp_ntz")))


def load_raw_tables(spark: SparkSession, root: str) -> RawTables:
    """The tables under ``root``; an ``InputSchemaError`` if one lacks a column or has it with another type."""
    _stop_on_mismatch(_schema_rows(spark, root, ("users", "market_orders", "order_items", "order_reviews", "order_payments")))
    return RawTables(
        users=read_declared(spark, root, "users", schemas.USERS),
        orders=read_declared(spark, root, "market_orders", schemas.MARKET_ORDERS),
        items=read_declared(spark, root, "order_items", schemas.ORDER_ITEMS),
        reviews=read_declared(spark, root, "order_reviews", schemas.ORDER_REVIEWS),
        payments=read_declared(spark, root, "order_payments", schemas.ORDER_PAYMENTS),
    )


def load_churn_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, root, "churn_labels", schemas.CHURN_LABELS)


def input_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """One row per required column: expected type, type found in the files, ok.

    Only Parquet footers are read.  Extra columns are ignored; a missing column
    has a NULL ``found_type``.
    """
    return spark.createDataFrame(
        _schema_rows(spark, root, tuple(schemas.RAW_SCHEMAS)),
        "table_name string, column_name string, expected_type string, found_type string, ok boolean",
    )


def _schema_rows(spark: SparkSession, root: str, names: tuple[str, ...]) -> list[tuple]:
    rows = []
    for name in names:
        schema = schemas.RAW_SCHEMAS[name]
        found = {f.name: f.dataType.simpleString() for f in read_whole(spark, root, name).schema.fields}
        for field in schema.fields:
            expected = field.dataType.simpleString()
            got = found.get(field.name)
            rows.append((name, field.name, expected, got, got == expected))
    return rows


class InputSchemaError(ValueError):
    """A raw table lacks a column or carries it with another type."""


def require_input_schema(spark: SparkSession, root: str) -> None:
    """Stops before any mart work when a raw table does not match its schema."""
    _stop_on_mismatch(_schema_rows(spark, root, tuple(schemas.RAW_SCHEMAS)))


def _stop_on_mismatch(rows: list[tuple]) -> None:
    detail = ", ".join(f"{table}.{column}: want {want}, found {found}" for table, column, want, found, ok in rows if not ok)
    if detail:
        raise InputSchemaError(detail)
