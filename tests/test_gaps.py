"""Repeat-purchase gaps against the gap before every single order, on hand-built rows."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import duckdb
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from martcraft.operators import reports

SCOPED = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_purchase_ts", T.TimestampNTZType()),
])

# Made-up orders: same-day neighbours, a midnight crossing under a day, exactly one
# day, just under two days, copied rows, a missing time and a person in two regions.
ROWS = [
    ("a", "north", "o1", datetime(2023, 1, 1, 9, 0)),
    ("a", "north", "o2", datetime(2023, 1, 1, 18, 0)),
    ("a", "north", "o2", datetime(2023, 1, 1, 18, 0)),
    ("a", "north", "o3", datetime(2023, 1, 2, 2, 0)),
    ("a", "north", "o4", datetime(2023, 1, 3, 2, 0)),
    ("a", "north", "o5", datetime(2023, 1, 5, 1, 59)),
    ("a", "north", "o6", None),
    ("a", "south", "o7", datetime(2023, 1, 1, 12, 0)),
    ("a", "south", "o8", datetime(2023, 3, 1, 12, 0)),
    ("b", "north", "o9", datetime(2023, 1, 1, 12, 0)),
    ("b", "north", "o10", datetime(2023, 1, 1, 12, 0)),
    ("c", "south", "o11", datetime(2023, 2, 1, 0, 0)),
]


def _brute_force(rows):
    con = duckdb.connect()
    frame = pd.DataFrame(rows, columns=SCOPED.fieldNames())
    frame["order_purchase_ts"] = pd.to_datetime(frame["order_purchase_ts"])
    con.register("s", frame)
    return con.execute(reports.repeat_purchase_gaps_sql("SELECT * FROM s")).fetchall()


def test_gaps_match_every_order(spark):
    got = [tuple(r) for r in reports.repeat_purchase_gaps(spark.createDataFrame(ROWS, SCOPED)).collect()]
    assert got == [tuple(r) for r in _brute_force(ROWS)]
    assert got == [
        ("north", 0, 3, 5, Decimal("0.6000")),
        ("north", 1, 2, 5, Decimal("0.4000")),
        ("south", 59, 1, 1, Decimal("1.0000")),
    ]


def test_one_buyer_with_most_orders(spark):
    # One buyer places orders every six hours for a year, next to single-order buyers.
    hot = [("hot", "north", f"h{i}", datetime(2023, 1, 1) + pd.Timedelta(hours=6 * i).to_pytimedelta())
           for i in range(4 * 365)]
    cold = [(f"u{i}", "north", f"c{i}", datetime(2023, 6, 1)) for i in range(50)]
    df = spark.createDataFrame(hot + cold, SCOPED).repartition(7)
    got = [tuple(r) for r in reports.repeat_purchase_gaps(df).collect()]
    assert got == [tuple(r) for r in _brute_force(hot + cold)]
    assert got == [("north", 0, 4 * 365 - 1, 4 * 365 - 1, Decimal("1.0000"))]


ORDER = st.tuples(
    st.sampled_from(["p", "q", "r"]),
    st.sampled_from(["north", "south"]),
    st.integers(0, 40),
    st.one_of(st.none(), st.integers(0, 6 * 24 * 60).map(lambda m: datetime(2023, 3, 1) + timedelta(minutes=m))),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(ORDER, min_size=1, max_size=60))
def test_gaps_match_every_order_on_random_rows(spark, rows):
    # An order id keeps one buyer, region and time, as copies of one order would.
    first = {}
    for user, region, oid, ts in rows:
        first.setdefault(oid, (user, region, f"o{oid}", ts))
    rows = [first[oid] for _, _, oid, _ in rows]
    got = [tuple(r) for r in reports.repeat_purchase_gaps(spark.createDataFrame(rows, SCOPED)).collect()]
    assert got == [tuple(r) for r in _brute_force(rows)]
