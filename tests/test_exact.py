"""Exact rounding against Python fractions, and the plan shape of the mart."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martcraft.functions import RATING_UNITS, round_div, sql_round_div


def half_away(value: Fraction, scale: int) -> Decimal:
    q = Decimal(value.numerator) / Decimal(value.denominator)
    exact = Decimal(abs(value.numerator)) * (10 ** scale) / Decimal(value.denominator)
    units = int(Decimal(exact).to_integral_value(rounding=ROUND_HALF_UP))
    sign = -1 if q < 0 else 1
    return Decimal(sign * units).scaleb(-scale)


PAIRS = st.lists(
    st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**9)), min_size=1, max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(PAIRS)
def test_round_div_matches_fractions(spark, pairs):
    rows = spark.createDataFrame(pairs, "n long, d long").select(
        "n", "d", round_div(F.col("n"), F.col("d"), 2).alias("r2"), round_div(F.col("n"), F.col("d"), 0).alias("r0"),
    ).collect()
    for r in rows:
        assert r.r2 == half_away(Fraction(r.n, r.d), 2)
        assert r.r0 == int(half_away(Fraction(r.n, r.d), 0))


def test_round_div_half_cases_and_zero_denominator(spark):
    cases = [(1, 8), (-1, 8), (5, 1000), (-5, 1000), (4999, 1000000), (1, 0), (None, 3)]
    got = [r.r for r in spark.createDataFrame(cases, "n long, d long")
           .select(round_div(F.col("n"), F.col("d"), 2).alias("r")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.01"), Decimal("-0.01"), Decimal("0.00"), None, None]


def test_sql_round_div_agrees():
    con = duckdb.connect()
    for n, d in [(1, 8), (-1, 8), (5, 1000), (123456789, 7), (-7, 3)]:
        (value,) = con.execute(f"SELECT {sql_round_div(str(n), str(d), 2)}").fetchone()
        assert value == half_away(Fraction(n, d), 2)


def test_rating_units_are_exact_for_small_counts():
    for count in range(1, 21):
        assert RATING_UNITS % count == 0


def test_mart_plan_has_no_python_or_cartesian(spark, data_dir):
    from martcraft.operators import features
    from martcraft.sources.raw import load_raw_tables

    plan = features.user_features(load_raw_tables(spark, str(data_dir / "sf0.001")))._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_status_filter_and_columns_reach_the_scan(spark, data_dir):
    from martcraft.operators import features
    from martcraft.sources.raw import load_raw_tables

    plan = features.user_features(load_raw_tables(spark, str(data_dir / "sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(order_status, [Доставлено,Отменено])" in plan or "In(order_status" in plan
    assert "review_comment" not in plan and "payment_value" not in plan


def test_repartitioned_inputs_give_the_same_mart(spark, data_dir):
    from dataclasses import replace

    from martcraft.operators import features
    from martcraft.sources.raw import load_raw_tables

    tables = load_raw_tables(spark, str(data_dir / "odd"))
    shuffled = replace(
        tables,
        users=tables.users.repartition(7), orders=tables.orders.repartition(5, "buyer_id"),
        items=tables.items.repartition(3), reviews=tables.reviews.repartition(6), payments=tables.payments.repartition(2),
    )
    a = sorted(map(tuple, features.user_features(tables).collect()), key=str)
    b = sorted(map(tuple, features.user_features(shuffled).collect()), key=str)
    assert a == b
