"""Approximate counts stay within their bounds; exact quantiles match a brute-force sort."""

from __future__ import annotations

import math
from dataclasses import replace

import duckdb
from pyspark.sql import functions as F

from martcraft.operators import approx, features, reports
from martcraft.sources.raw import load_raw_tables


def _brute_quantiles(rows):
    by_region = {}
    for region, cost in rows:
        by_region.setdefault(region, []).append(cost)
    out = {}
    for region, costs in by_region.items():
        costs.sort()
        n = len(costs)
        out[region] = (n, *[costs[math.ceil(n * num / 100) - 1] for num in (50, 90, 99)])
    return out


def test_exact_quantiles_match_brute_force(spark, data_dir):
    tables = load_raw_tables(spark, str(data_dir / "odd"))
    # Once as they are, and once with most orders at one price.
    for items in (tables.items, tables.items.withColumn("price", F.when(F.col("order_id") % 5 > 0, 100).otherwise(F.col("price")).cast("decimal(18,2)"))
                  .withColumn("delivery_cost", F.lit(0).cast("decimal(18,2)"))):
        priced = replace(tables, items=items)
        want = _brute_quantiles([(r.region, r.cost) for r in approx.delivered_order_costs(priced).collect()])
        assert {r.region: (r.orders, r.p50, r.p90, r.p99) for r in approx.order_cost_quantiles(priced).collect()} == want


def test_exact_quantiles_agree_with_sql(spark, data_dir):
    root = str(data_dir / "sf0.01")
    con = duckdb.connect()
    for name in ("users", "market_orders", "order_items"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    got = sorted(tuple(r) for r in approx.order_cost_quantiles(load_raw_tables(spark, root)).collect())
    assert got == sorted(con.execute(approx.ORDER_COST_QUANTILES_SQL).fetchall())


def test_approximate_quantiles_within_one_percent_of_position(spark, data_dir):
    tables = load_raw_tables(spark, str(data_dir / "sf0.01"))
    costs = {}
    for r in approx.delivered_order_costs(tables).collect():
        costs.setdefault(r.region, []).append(r.cost)
    for r in approx.approx_order_cost_quantiles(tables).collect():
        values = sorted(costs[r.region])
        n = len(values)
        assert r.orders == n
        for num, got in ((50, r.p50), (90, r.p90), (99, r.p99)):
            target = math.ceil(n * num / 100)
            first = values.index(got) + 1
            last = n - values[::-1].index(got)
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_approximate_distinct_counts_within_five_percent(spark, data_dir):
    tables = load_raw_tables(spark, str(data_dir / "sf0.1"))
    mart = features.user_features(tables).cache()
    exact = {r.region: r.total_users for r in reports.region_stats(mart).collect()}
    for r in approx.approx_region_user_counts(mart).collect():
        assert abs(r.approx_users - exact[r.region]) <= 0.05 * exact[r.region]
    segs = {r.segment: r.total_users for r in reports.segment_report(mart).collect()}
    for r in approx.approx_segment_user_counts(mart).collect():
        assert abs(r.approx_users - segs[r.segment]) <= 0.05 * segs[r.segment]
    cohorts = {r.month_name: r.new_users for r in reports.first_order_cohorts(mart).collect()}
    for r in approx.approx_cohort_new_users(mart).collect():
        assert abs(r.approx_new_users - cohorts[r.month_name]) <= 0.05 * cohorts[r.month_name]
    mart.unpersist()
