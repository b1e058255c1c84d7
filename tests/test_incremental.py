"""Merging the order feed batch by batch ends at the full rebuild, restarts included."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from martcraft import schemas
from martcraft.operators import features, orders
from martcraft.plans.incremental import IncrementalMart, loaded_batches, merge_by_load_time
from martcraft.sources.raw import load_raw_tables, read_declared


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merge_by_quarter_equals_rebuild_and_reruns_change_nothing(spark, data_dir, store):
    root = str(data_dir / "odd")
    tables = load_raw_tables(spark, root)
    feed = read_declared(spark, root, "market_orders", schemas.MARKET_ORDERS_LOADED)
    merger = IncrementalMart(store, tables)
    merged = merge_by_load_time(merger, feed, months=6)
    want = _rows(features.user_features(tables))
    assert _rows(merged) == want
    logged = len(merger.finished_batches())
    assert logged == len(loaded_batches(feed, 6))
    assert _rows(merge_by_load_time(merger, feed, months=6)) == want
    assert len(merger.finished_batches()) == logged


def test_stop_after_feed_write_then_resume(spark, data_dir, store):
    root = str(data_dir / "sf0.001")
    tables = load_raw_tables(spark, root)
    feed = read_declared(spark, root, "market_orders", schemas.MARKET_ORDERS_LOADED)
    windows = loaded_batches(feed, 12)
    merger = IncrementalMart(store, tables)
    lo, hi = windows[0]
    first = feed.where((F.col("loaded_ts") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("loaded_ts") < F.lit(hi).cast("timestamp_ntz")))
    # A run that stopped after storing its feed rows but before its mart version,
    # and rows of a batch that was never finished at all.
    store.write(merger.feed_table, first.select(*schemas.MARKET_ORDERS.fieldNames()), part=f"loaded {lo} .. {hi}")
    store.write(merger.feed_table, first.select(*schemas.MARKET_ORDERS.fieldNames()), part="abandoned batch")
    assert merger.finished_batches() == set()
    assert _rows(merge_by_load_time(merger, feed, 12)) == _rows(features.user_features(tables))


def test_growing_feed_other_windows_and_late_reviews(spark, data_dir, store):
    root = str(data_dir / "sf0.001")
    tables = load_raw_tables(spark, root)
    feed = read_declared(spark, root, "market_orders", schemas.MARKET_ORDERS_LOADED)
    middle = F.lit("2024-02-10 00:00:00").cast("timestamp_ntz")  # inside a window of any length
    early = IncrementalMart(store, replace(tables, reviews=tables.reviews.where("order_id % 3 > 0")))
    merge_by_load_time(early, feed.where(F.col("loaded_ts") < middle), months=24)
    late = IncrementalMart(store, tables)
    want = _rows(features.user_features(tables))
    assert _rows(merge_by_load_time(late, feed, months=12)) == want
    assert all(":" not in b for b in late.finished_batches())


def test_users_that_arrive_late_move_or_leave(spark, data_dir, store):
    root = str(data_dir / "sf0.001")
    tables = load_raw_tables(spark, root)
    feed = read_declared(spark, root, "market_orders", schemas.MARKET_ORDERS_LOADED)
    top = features.user_features(tables).groupBy("region").count().orderBy(F.desc("count")).first().region
    # At first most buyers of the largest region are missing, and others live or belong elsewhere.
    early = (tables.users.where((F.col("region") != top) | (F.col("buyer_id") % 10 == 0))
             .withColumn("region", F.when(F.col("buyer_id") % 7 == 0, "Elsewhere").otherwise(F.col("region")))
             .withColumn("user_id", F.when(F.col("buyer_id") % 5 == 0, F.col("user_id") + 1).otherwise(F.col("user_id"))))
    for users in (early, tables.users.where("buyer_id % 11 > 0")):
        now = replace(tables, users=users)
        merged = merge_by_load_time(IncrementalMart(store, now), feed, months=24)
        assert _rows(merged) == _rows(features.user_features(now))


def test_rows_with_one_load_time_over_two_runs(spark, data_dir, store):
    root = str(data_dir / "sf0.001")
    tables = load_raw_tables(spark, root)
    # A loader stamps all rows of a load alike; half of the last load arrives after the first run.
    feed = read_declared(spark, root, "market_orders", schemas.MARKET_ORDERS_LOADED)
    stamp = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    feed = feed.withColumn("loaded_ts", F.when(F.col("loaded_ts") > stamp, stamp).otherwise(F.col("loaded_ts")))
    first = feed.where((F.col("loaded_ts") < stamp) | (F.col("order_id") % 2 == 0))
    want = _rows(features.user_features(tables))
    merge_by_load_time(IncrementalMart(store, tables), first, months=24)
    for _ in range(2):  # the second time there is nothing new
        assert _rows(merge_by_load_time(IncrementalMart(store, tables), feed, months=24)) == want


def test_reviews_after_a_first_run_that_stopped(spark, data_dir, store, monkeypatch):
    root = str(data_dir / "sf0.001")
    tables = load_raw_tables(spark, root)
    feed = read_declared(spark, root, "market_orders", schemas.MARKET_ORDERS_LOADED)
    early = IncrementalMart(store, replace(tables, reviews=tables.reviews.where("order_id % 3 > 0")))
    monkeypatch.setattr(early, "refresh_children", lambda marks: 1 / 0)  # stops before its last step
    try:
        merge_by_load_time(early, feed, months=24)
    except ZeroDivisionError:
        pass
    assert _rows(merge_by_load_time(IncrementalMart(store, tables), feed, months=24)) == _rows(features.user_features(tables))


def test_small_batch_rewrites_only_the_buckets_of_its_persons(spark, data_dir, store):
    root = str(data_dir / "sf0.001")
    tables = load_raw_tables(spark, root)
    late = orders.scoped_orders(tables).agg(F.min("order_id")).first()[0]
    merger = IncrementalMart(store, tables, buckets=8)
    merger.merge(tables.orders.where(F.col("order_id") != late), "most")
    before = set(merger.current().inputFiles())
    merger.merge(tables.orders.where(F.col("order_id") == late), "one order")
    after = set(merger.current().inputFiles())
    assert len(before) == 8 and len(after - before) == len(before - after) == 1
    want = _rows(features.user_features(tables))
    assert _rows(merger.current()) == _rows(store.read("product_user_features")) == want
    merger.merge(tables.orders.limit(0), "nothing")
    assert set(merger.current().inputFiles()) == after
    # Another number of buckets takes over all rows.
    more = IncrementalMart(store, tables, buckets=16)
    more.merge(tables.orders.limit(0), "nothing again")
    assert len(more.current().inputFiles()) == 16 and _rows(more.current()) == want


def test_mart_without_rows(spark, data_dir, store):
    tables = load_raw_tables(spark, str(data_dir / "sf0.001"))
    merger = IncrementalMart(store, tables)
    merger.merge(tables.orders.limit(0), "nothing")
    assert _rows(merger.current()) == _rows(store.read("product_user_features")) == []
    merger.merge(tables.orders, "all")
    assert _rows(merger.current()) == _rows(features.user_features(tables))
