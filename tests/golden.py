"""A thirteen-order marketplace, made up for the tests and small enough to work
out every mart value by hand.

Ids are integers: buyers 1..8 (99 is unknown), persons 101..106, orders 1001..1013.
Regions MSK, SPB, NSK and KZN; statuses and payment types use the values the
mart tests for, plus ``processing`` and ``card`` for any other value.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from martcraft import schemas
from martcraft.sources.raw import RawTables

DELIVERED, CANCELED = "Доставлено", "Отменено"
TRANSFER, PROMO = "денежный перевод", "промокод"

USERS = [
    (1, 101, "MSK"), (2, 101, "MSK"), (3, 101, "SPB"), (4, 102, "MSK"),
    (5, 103, "SPB"), (6, 104, "NSK"), (7, 105, "KZN"), (8, 106, "MSK"),
]


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


ORDERS = [
    (1001, 1, DELIVERED, ts("2023-01-10 23:00:00")),
    (1002, 2, DELIVERED, ts("2023-01-12 01:00:00")),
    (1003, 1, CANCELED, ts("2023-02-01 10:00:00")),
    (1004, 3, DELIVERED, ts("2023-03-05 12:00:00")),
    (1005, 4, CANCELED, ts("2023-01-20 09:00:00")),
    (1006, 5, DELIVERED, ts("2022-12-31 23:59:59")),
    (1007, 5, DELIVERED, ts("2023-01-02 00:00:00")),
    (1008, 6, DELIVERED, ts("2023-03-15 08:00:00")),
    (1009, 6, DELIVERED, ts("2023-03-16 07:00:00")),
    (1010, 7, DELIVERED, ts("2023-04-01 00:00:00")),
    (1011, 7, "processing", ts("2023-04-02 00:00:00")),
    (1012, 7, "processing", ts("2023-04-03 00:00:00")),
    (1013, 99, DELIVERED, ts("2023-05-01 00:00:00")),
]


def d(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


ITEMS = [
    (1001, d("100.00"), d("10.00")), (1001, d("50.00"), d("5.00")),
    (1002, d("200.00"), d("20.01")),
    (1003, d("999.00"), d("1.00")),
    (1004, d("80.00"), d("0.00")),
    (1005, d("40.00"), d("4.00")),
    (1006, d("10.00"), d("0.01")),
    (1007, d("10.00"), d("0.00")), (1007, d("7.00"), None),
    (1010, d("5.00"), d("1.00")),
]

REVIEWS = [(1001, 5), (1001, 40), (1002, 35), (1004, 4), (1006, 7), (1007, None), (1008, 5)]

PAYMENTS = [
    (1001, 1, TRANSFER, 1), (1001, 2, PROMO, 1),
    (1002, 1, "card", 3),
    (1003, 1, PROMO, 2),
    (1004, 1, "card", 1), (1004, 2, TRANSFER, 1),
    (1006, 1, "card", None),
    (1007, 2, TRANSFER, 1),
    (1008, 1, TRANSFER, 6),
]


def golden_tables(spark: SparkSession, users=None, orders=None, items=None, reviews=None,
                  payments=None, review_type: str = "int") -> RawTables:
    """The fixture as DataFrames; any table can be swapped for a variant."""
    review_schema = f"order_id bigint, review_score {review_type}"
    return RawTables(
        users=spark.createDataFrame(USERS if users is None else users, schemas.USERS),
        orders=spark.createDataFrame(ORDERS if orders is None else orders, schemas.MARKET_ORDERS),
        items=spark.createDataFrame(ITEMS if items is None else items, schemas.ORDER_ITEMS),
        reviews=spark.createDataFrame(REVIEWS if reviews is None else reviews, review_schema),
        payments=spark.createDataFrame(PAYMENTS if payments is None else payments, schemas.ORDER_PAYMENTS),
    )


def write_golden(spark: SparkSession, root: str) -> None:
    """Stores the fixture as Parquet tables under ``root``."""
    t = golden_tables(spark)
    frames = {"users": t.users, "market_orders": t.orders, "order_items": t.items,
              "order_reviews": t.reviews, "order_payments": t.payments}
    for name, frame in frames.items():
        frame.coalesce(1).write.parquet(f"{root}/{name}.parquet")
