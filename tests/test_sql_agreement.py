"""Each operator agrees with the DuckDB SQL stating its result.

Runs on the sample with nulls, repeated rows and repeated keys, and on sf0.01.
"""

from __future__ import annotations

import math
from datetime import timedelta
from decimal import Decimal

import duckdb
import pytest

from martcraft.operators import features, orders, quality, reports
from martcraft.sources.raw import load_raw_tables

RAW = ("users", "market_orders", "order_items", "order_reviews", "order_payments")


def _norm(v):
    if isinstance(v, timedelta):
        return round(v.total_seconds(), 6)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def _cases():
    def mart(t):
        return features.user_features(t)

    def mart_all(t):
        return features.user_features(t, all_regions=True)

    return {
        "ranking": (lambda t: orders.region_order_ranking(t), orders.REGION_ORDER_RANKING_SQL),
        "scoped": (lambda t: orders.scoped_orders(t), orders.SCOPED_ORDERS_SQL),
        "ratings": (lambda t: orders.order_ratings(t), orders.ORDER_RATINGS_SQL),
        "facts": (lambda t: orders.scoped_order_facts(t), orders.SCOPED_ORDER_FACTS_SQL),
        "stats": (lambda t: features.user_region_stats(t), features.USER_REGION_STATS_SQL),
        "mart": (mart, features.USER_FEATURES_SQL),
        "mart_all": (mart_all, features.USER_FEATURES_ALL_REGIONS_SQL),
        "mart_as_of": (lambda t: features.user_features_as_of(t), features.USER_FEATURES_AS_OF_SQL),
        "segments": (lambda t: reports.segment_report(mart(t)), reports.SEGMENT_REPORT_SQL),
        "top": (lambda t: reports.top_customers(mart(t)), reports.TOP_CUSTOMERS_SQL),
        "top_region": (lambda t: reports.top_customers_per_region(mart(t)), reports.TOP_CUSTOMERS_PER_REGION_SQL),
        "regions_all": (lambda t: reports.region_stats(mart_all(t)), reports.REGION_STATS_ALL_REGIONS_SQL),
        "cohorts": (lambda t: reports.first_order_cohorts(mart(t)), reports.FIRST_MONTH_COHORTS_SQL),
        "cohorts_years": (lambda t: reports.first_order_cohorts(mart(t), all_years=True), reports.COHORTS_ALL_YEARS_SQL),
        "cohorts_rated": (lambda t: reports.first_order_cohorts(mart(t), rated_only=True), reports.COHORTS_RATED_ONLY_SQL),
        "histogram": (lambda t: reports.order_count_histogram(mart(t)), reports.ORDER_COUNT_HISTOGRAM_SQL),
        "retention": (lambda t: reports.cohort_retention(orders.scoped_orders(t)), reports.COHORT_RETENTION_SQL),
        "payment_mix": (lambda t: reports.payment_mix_by_region(orders.scoped_orders(t), t.payments),
                        reports.PAYMENT_MIX_BY_REGION_SQL),
        "gaps": (lambda t: reports.repeat_purchase_gaps(orders.scoped_orders(t)), reports.REPEAT_PURCHASE_GAPS_SQL),
        "quality": (lambda t: quality.source_quality(t), quality.SOURCE_QUALITY_SQL),
        "orphans": (lambda t: quality.orphan_rows(t), quality.ORPHAN_ROWS_SQL),
        "vocabulary": (lambda t: quality.vocabulary_profile(t), quality.VOCABULARY_PROFILE_SQL),
        "scores": (lambda t: quality.review_score_profile(t.reviews), quality.REVIEW_SCORE_PROFILE_SQL),
        "invariants": (lambda t: quality.mart_invariants(mart(t), orders.scoped_orders(t)), quality.MART_INVARIANTS_SQL),
    }


CASES = _cases()


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def sample(request, spark, data_dir):
    root = str(data_dir / request.param)
    con = duckdb.connect()
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return load_raw_tables(spark, root), con


@pytest.mark.parametrize("case", sorted(CASES))
def test_agrees_with_sql(sample, case):
    tables, con = sample
    build, sql = CASES[case]
    assert _rows(build(tables).collect()) == _rows(con.execute(sql).fetchall())


def test_duplicate_rows_agree_with_sql(spark, data_dir):
    root = str(data_dir / "odd")
    con = duckdb.connect()
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    assert _rows(quality.duplicate_rows(spark, root).collect()) == _rows(con.execute(quality.DUPLICATE_ROWS_SQL).fetchall())
