"""The streamed mart and outputs end where the batch jobs do, across a restart."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import functions as F

from martcraft import schemas
from martcraft.operators import features, orders, quality, reports
from martcraft.plans.incremental import loaded_batches
from martcraft.sources.raw import load_raw_tables, read_declared
from martcraft.streaming import (
    QUALITY_TABLE,
    RANKING_TABLE,
    await_query,
    report_table,
    run_mart_stream,
    start_quality_stream,
    start_region_ranking_stream,
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _land(feed, windows, folder, first=0):
    """Drops one Parquet file per load-time window, in load order."""
    for i, (lo, hi) in enumerate(windows, start=first):
        loaded = F.col("loaded_ts")
        chunk = feed.where((loaded >= F.lit(lo).cast("timestamp_ntz")) & (loaded < F.lit(hi).cast("timestamp_ntz")))
        chunk.coalesce(1).write.parquet(f"{folder}/chunk={i:03d}")


def test_stream_restarts_and_ends_at_batch_results(spark, data_dir, store, tmp_path):
    root = str(data_dir / "odd")
    tables = load_raw_tables(spark, root)
    feed = read_declared(spark, root, "market_orders", schemas.MARKET_ORDERS_LOADED)
    windows = loaded_batches(feed, 6)
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    half = len(windows) // 2
    _land(feed, windows[:half], landing)
    def run_all():
        run_mart_stream(spark, landing, tables, store, checkpoint + "/mart", max_files=2)
        await_query(start_region_ranking_stream(spark, landing, tables, store, checkpoint + "/ranking", max_files=1))
        await_query(start_quality_stream(spark, landing, tables, store, checkpoint + "/quality", max_files=1))

    run_all()
    # The streams stop; more files arrive; they restart from their checkpoints.
    _land(feed, windows[half:], landing, first=half)
    run_all()

    mart = features.user_features(tables)
    assert _rows(store.read("product_user_features")) == _rows(mart)
    assert _rows(store.read(RANKING_TABLE)) == _rows(orders.region_order_ranking(tables))
    assert _rows(store.read(QUALITY_TABLE)) == _rows(quality.source_quality(tables))
    assert _rows(store.read(report_table("segment_report"))) == _rows(reports.segment_report(mart))
    assert _rows(store.read(report_table("region_stats_report"))) == _rows(reports.region_stats(mart))
    assert _rows(store.read(report_table("first_month_cohorts_report"))) == _rows(reports.first_order_cohorts(mart))
    assert _rows(store.read(report_table("top_customers_report"))) == _rows(reports.top_customers(mart))


def test_overlapping_calls_both_see_the_whole_feed(spark, data_dir, store, tmp_path):
    root = str(data_dir / "odd")
    tables = load_raw_tables(spark, root)
    feed = read_declared(spark, root, "market_orders", schemas.MARKET_ORDERS_LOADED)
    landing = str(tmp_path / "landing")
    _land(feed, loaded_batches(feed, 12), landing)

    def call(_):
        return _rows(run_mart_stream(spark, landing, tables, store, str(tmp_path / "checkpoint"), max_files=1).current())

    with ThreadPoolExecutor(2) as pool:
        first, second = pool.map(call, range(2))
    assert first == second == _rows(features.user_features(tables))


def test_reviews_between_two_runs_reach_the_mart(spark, data_dir, store, tmp_path):
    root = str(data_dir / "sf0.001")
    tables = load_raw_tables(spark, root)
    feed = read_declared(spark, root, "market_orders", schemas.MARKET_ORDERS_LOADED)
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    _land(feed, loaded_batches(feed, 24), landing)
    run_mart_stream(spark, landing, replace(tables, reviews=tables.reviews.where("order_id % 3 > 0")), store, checkpoint)
    want = features.user_features(tables)
    assert _rows(run_mart_stream(spark, landing, tables, store, checkpoint).current()) == _rows(want)
    assert _rows(store.read(report_table("region_stats_report"))) == _rows(reports.region_stats(want))
