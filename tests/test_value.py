"""Spend forecasts: examples against hand-worked orders, and quality on months the model never saw."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from martcraft.operators import value
from martcraft.plans import modeling
from martcraft.plans.jobs import timed_tables

CUTOFF = datetime(2024, 7, 1)


def _real_spend(tables):
    """Cost of each person's delivered orders of the second half of 2024, order by order."""
    buyers = {}
    for r in tables.users.where("user_id is not null").collect():
        buyers.setdefault(r.buyer_id, set()).add(r.user_id)
    costs, seen, spend = {}, set(), {}
    for r in tables.items.where("price + delivery_cost is not null").collect():
        costs[r.order_id] = costs.get(r.order_id, 0.0) + float(r.price + r.delivery_cost)
    for r in tables.orders.where("order_status = 'Доставлено'").collect():
        if r.order_purchase_ts and CUTOFF <= r.order_purchase_ts < datetime(2025, 1, 1):
            seen |= {(u, r.order_id) for u in buyers.get(r.buyer_id, ())}
    for user, order in seen:
        spend[user] = spend.get(user, 0.0) + costs.get(order, 0.0)
    return {u: s for u, s in spend.items() if s > 0}


def test_forecast_ranks_and_totals_hold_and_the_model_is_stored(spark, data_dir, store):
    tables = timed_tables(spark, str(data_dir / "sf0.01"))
    store.write("examples", value.value_examples(tables))
    examples = store.read("examples")
    last = examples.where("snapshot_month = '2024-06-01'")
    model = modeling.train_and_store_value_model(store, examples)
    forecast = {r.user_id: r.predicted_spend for r in value.forecast_value(model, last).collect()}
    assert len(forecast) == last.count() and min(forecast.values()) >= 0
    real = {u: s for u, s in _real_spend(tables).items() if u in forecast}
    assert len(real) >= 50
    best = sorted(forecast, key=lambda u: (-forecast[u], u))[:-(-len(forecast) // 10)]
    assert sum(real.get(u, 0) for u in best) >= 0.5 * sum(real.values())
    assert 0.5 <= sum(forecast.values()) / sum(real.values()) <= 2
    assert {r.user_id: r.predicted_spend for r in value.forecast_value(modeling.load_value_model(store), last).collect()} == forecast


def test_later_rows_change_nothing_and_each_order_counts_once(spark, data_dir):
    tables = timed_tables(spark, str(data_dir / "odd"))
    months = (date(2023, 1, 1), date(2023, 12, 1))
    before = value.value_examples(tables, *months)
    early = replace(tables, orders=tables.orders.where("order_purchase_ts < '2024-01-01'").unionByName(tables.orders.where("order_purchase_ts < '2023-06-01'")),
                    reviews=tables.reviews.where("review_ts < '2024-01-01'"))
    spend = lambda df: sorted((r.snapshot_month, r.user_id, r.spend and round(r.spend, 2)) for r in df.collect())
    rows = spend(before)
    assert rows == spend(value.value_examples(early, *months))
    assert all((s is None) == (m > date(2023, 6, 1)) for m, _, s in rows)


def test_no_spend_gives_zero_and_no_example_an_error(spark):
    columns = ", ".join(f"{c} double" for c in value.VALUE_FEATURES)
    rows = [(i, *[float(i * k % 7) for k in range(1, 8)], 0.0) for i in range(40)]
    examples = spark.createDataFrame(rows, f"user_id bigint, {columns}, spend double")
    forecast = value.forecast_value(value.train_value_model(examples), examples)
    assert {r.predicted_spend for r in forecast.collect()} == {0.0}
    with pytest.raises(ValueError, match="no month"):
        value.train_value_model(examples.withColumn("spend", F.lit(None).cast("double")))
