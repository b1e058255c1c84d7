"""One job per named output, each a function of ``(spark, root)``.

``root`` is the folder holding the raw tables as ``<name>.parquet``.  Jobs that
store tables use the store of ``martcraft.sources.store.store_for``; all others
return a lazy DataFrame over the raw tables, so Catalyst plans the whole chain
from the scans to the result at once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft import schemas
from martcraft.operators import approx, features, orders, quality, reports, scoring
from martcraft.operators.models import assign_segments, loyal_customers, score_churn
from martcraft.operators.training import LAST_MONTH as LAST_EXAMPLES, churn_examples
from martcraft.operators.value import forecast_value, value_examples
from martcraft.plans import pipeline
from martcraft.plans.cleaning import clean_tables
from martcraft.plans.incremental import IncrementalMart, merge_by_load_time
from martcraft.plans.modeling import (
    CENTROIDS,
    CHURN_MODEL,
    fit_and_store_segments,
    load_churn_model,
    load_segments,
    train_and_store_churn_model,
    train_and_store_value_model,
)
from martcraft.plans.snapshots import FIRST_MONTH, LAST_MONTH, monthly_snapshots, store_snapshots
from martcraft.sources.raw import input_schema_check, load_churn_labels, load_raw_tables, read_declared
from martcraft.sources.store import store_for


def _tables(spark: SparkSession, root: str):
    return load_raw_tables(spark, root)


def _mart(spark: SparkSession, root: str) -> DataFrame:
    return features.user_features(_tables(spark, root))


def _mart_all_regions(spark: SparkSession, root: str) -> DataFrame:
    return features.user_features(_tables(spark, root), all_regions=True)


# Order level.

def top_regions(spark: SparkSession, root: str) -> DataFrame:
    return orders.top_regions(_tables(spark, root))


def region_order_ranking(spark: SparkSession, root: str) -> DataFrame:
    return orders.region_order_ranking(_tables(spark, root))


def scoped_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.scoped_orders(_tables(spark, root))


def order_costs(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_costs(_tables(spark, root).items)


def order_ratings(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_ratings(_tables(spark, root))


def payment_flags(spark: SparkSession, root: str) -> DataFrame:
    return orders.payment_flags(_tables(spark, root).payments)


def scoped_order_facts(spark: SparkSession, root: str) -> DataFrame:
    return orders.scoped_order_facts(_tables(spark, root))


# The mart.

def user_region_stats(spark: SparkSession, root: str) -> DataFrame:
    return features.user_region_stats(_tables(spark, root))


def user_features_mart(spark: SparkSession, root: str) -> DataFrame:
    """Checks the inputs, builds and stores the mart, returns the stored rows."""
    return pipeline.build_and_store_mart(spark, root)


def user_features_all_regions(spark: SparkSession, root: str) -> DataFrame:
    return _mart_all_regions(spark, root)


def user_features_as_of(spark: SparkSession, root: str) -> DataFrame:
    return features.user_features_as_of(_tables(spark, root))


def mart_store_reload(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.mart_store_reload(spark, root)


def analytics_run(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.analytics_run(spark, root)


def mart_diff(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.mart_diff_since(_tables(spark, root))


def feature_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each mart feature moved since July 2024."""
    tables = _tables(spark, root)
    return scoring.feature_drift(features.user_features_as_of(tables), features.user_features(tables))


def rfm_segmentation(spark: SparkSession, root: str) -> DataFrame:
    return scoring.rfm_segments(_mart(spark, root))


# Reports.

def segment_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_report(_mart(spark, root))


def segment_report_all_regions(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_report(_mart_all_regions(spark, root))


def segments_by_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_report(_mart(spark, root), by_region=True)


def top_customers_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers(_mart(spark, root))


def top_customers_min_two(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers(_mart(spark, root), min_orders=2)


def top_customers_per_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers_per_region(_mart(spark, root))


def region_stats_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_stats(_mart(spark, root))


def region_stats_all_regions(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_stats(_mart_all_regions(spark, root))


def first_month_cohorts_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.first_order_cohorts(_mart(spark, root))


def cohorts_weighted_cost(spark: SparkSession, root: str) -> DataFrame:
    return reports.first_order_cohorts(_mart(spark, root), weighted_cost=True)


def cohorts_rated_only(spark: SparkSession, root: str) -> DataFrame:
    return reports.first_order_cohorts(_mart(spark, root), rated_only=True)


def cohorts_all_years(spark: SparkSession, root: str) -> DataFrame:
    return reports.first_order_cohorts(_mart(spark, root), all_years=True)


def cohorts_by_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.first_order_cohorts(_mart(spark, root), by_region=True)


def order_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_count_histogram(_mart(spark, root))


# Checks and profiles.

def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.source_quality(_tables(spark, root))


def input_schema_report(spark: SparkSession, root: str) -> DataFrame:
    return input_schema_check(spark, root)


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_rows(spark, root)


def orphan_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_rows(_tables(spark, root))


def payment_sequence_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.payment_sequence_gaps(_tables(spark, root).payments)


def review_score_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.review_score_profile(_tables(spark, root).reviews)


def vocabulary_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.vocabulary_profile(_tables(spark, root))


def multi_region_persons(spark: SparkSession, root: str) -> DataFrame:
    return quality.multi_region_persons(_tables(spark, root).users)


def mart_invariant_check(spark: SparkSession, root: str) -> DataFrame:
    tables = _tables(spark, root)
    return quality.mart_invariants(features.user_features(tables), orders.scoped_orders(tables))


# Approximate counts and quantiles.

def approx_region_user_counts(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_region_user_counts(_mart(spark, root))


def approx_segment_user_counts(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_segment_user_counts(_mart(spark, root))


def approx_cohort_new_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_cohort_new_users(_mart(spark, root))


def approx_region_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_region_order_counts(_tables(spark, root))


def order_cost_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.order_cost_quantiles(_tables(spark, root))


def approx_order_cost_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_cost_quantiles(_tables(spark, root))


def monthly_mart_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return store_snapshots(store_for(spark, root), monthly_snapshots(_tables(spark, root)), FIRST_MONTH, LAST_MONTH)


def incremental_mart_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merges the order feed half-year by half-year of load time into the stored mart."""
    feed = read_declared(spark, root, "market_orders", schemas.MARKET_ORDERS_LOADED)
    merger = IncrementalMart(store_for(spark, root), _tables(spark, root))
    return merge_by_load_time(merger, feed, months=6)


def timed_tables(spark: SparkSession, root: str):
    """The raw tables with the times at which orders and reviews became known."""
    return replace(_tables(spark, root), orders=read_declared(spark, root, "market_orders", schemas.MARKET_ORDERS_TIMED),
                   reviews=read_declared(spark, root, "order_reviews", schemas.ORDER_REVIEWS_TIMED))


def churn_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Stores monthly churn examples and returns the stored rows."""
    store = store_for(spark, root)
    store.write("churn_training_set", churn_examples(timed_tables(spark, root)))
    return store.read("churn_training_set")


def clean_source_tables(spark: SparkSession, root: str) -> DataFrame:
    return clean_tables(spark, root, store_for(spark, root))


# Models.

def _mart_for_models(spark: SparkSession, root: str) -> DataFrame:
    """The mart, built and stored once, as training reads it many times."""
    store = store_for(spark, root)
    return spark.read.parquet(store.write("model_customers", _mart(spark, root)))


def churn_model(spark: SparkSession, root: str) -> DataFrame:
    """Trains and stores the churn model, then scores every mart row."""
    mart = _mart_for_models(spark, root)
    model = train_and_store_churn_model(store_for(spark, root), mart, load_churn_labels(spark, root))
    return score_churn(model, mart)


def churn_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Scores the current mart with the stored churn model (trained first if none is stored)."""
    store = store_for(spark, root)
    if not store.exists(CHURN_MODEL):
        churn_model(spark, root)
    return score_churn(load_churn_model(store), _mart(spark, root))


def user_segmentation_kmeans(spark: SparkSession, root: str) -> DataFrame:
    return fit_and_store_segments(store_for(spark, root), _mart_for_models(spark, root))


def user_segment_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Assigns mart rows to the stored segments (clustered first if none are stored)."""
    store = store_for(spark, root)
    if not store.exists(CENTROIDS):
        user_segmentation_kmeans(spark, root)
    centroids, scaling = load_segments(store)
    return assign_segments(_mart(spark, root), centroids, scaling)


def loyal_customer_detection(spark: SparkSession, root: str) -> DataFrame:
    return loyal_customers(_mart(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.cohort_retention(orders.scoped_orders(_tables(spark, root)))


def payment_mix_by_region(spark: SparkSession, root: str) -> DataFrame:
    tables = _tables(spark, root)
    return reports.payment_mix_by_region(orders.scoped_orders(tables), tables.payments)


def repeat_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeat_purchase_gaps(orders.scoped_orders(_tables(spark, root)))


def customer_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Trains and stores the spend model, then forecasts the six months after the last snapshot."""
    store = store_for(spark, root)
    store.write("customer_value_examples", value_examples(timed_tables(spark, root)))
    examples = store.read("customer_value_examples")
    model = train_and_store_value_model(store, examples)
    return forecast_value(model, examples.where(F.col("snapshot_month") == F.lit(LAST_EXAMPLES)))
