"""Keeping the stored mart current batch by batch instead of rebuilding it.

State, all in the table store, one part per batch so that re-running a batch
replaces exactly its own rows:

* ``<prefix>_order_feed``: the order-feed rows of every merged batch; only
  parts of batches the journal lists (and the batch being merged) are read,
  so rows left by a stopped run never count;
* ``<prefix>_region_counts``: distinct delivered or cancelled orders per
  region after each batch (one row per region);
* the batch's scratch tables (its pairs, touched keys and their rows), written
  once and read back to cut lineage, in the session's checkpoint folder when
  one is set; region counts go to fresh folders that only the journal refers to;
* ``<prefix>_merge_log``: an append-only JSON log, one row per finished
  batch with the mart's folders, the region counts it produced and the copy of
  the users they were made with;
* ``product_user_features``: the mart, in buckets by person.  A batch writes new
  folders for the buckets of the persons it touches; its version is made of these
  and the folders of all other buckets as they were.

Per batch, only the batch's rows are joined and shuffled.  Region counts grow
by the batch's (region, order) pairs not seen before, found by looking the
batch's order ids up in the stored feed.  Only person-region keys the batch
touches are recomputed (plus every key of a region entering the top
regions), from the stored feed rows of their buyers and the child rows of
their orders; other rows are carried over and rows of regions that leave are
dropped.  Key lists are broadcast when a count shows them small, and
shuffled otherwise.  The stored feed is still read whole, in a narrow scan.  All
buckets are rewritten only when the top regions change.

Every write is committed before the log row, so a run stopped at any point is
simply run again; a batch already in the log is skipped, so re-running a
finished batch changes nothing.

Items, reviews, payments and users are read whole at each run.  Merging by load
time starts at the newest row already merged, whatever the windows of earlier
runs were, leaves out the rows merged with that load time, and ends by recomputing the keys of orders whose items, reviews or
payments changed since the last run: reviews, for one, arrive after their order.
Before its first merge, a run compares the users with that copy: orders of buyers
that are new, gone or changed are counted anew in their regions, and the keys they
had and have are recomputed.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft.config import DEFAULT_CONFIG, MartConfig
from martcraft.functions.joins import filter_by_keys
from martcraft.operators.features import user_features_from_scoped
from martcraft.operators.orders import rank_regions, status_matched_pairs
from martcraft.plans.pipeline import MART_TABLE
from martcraft.schemas import MARKET_ORDERS, MARKET_ORDERS_LOADED, MART, MART_COLUMNS, USERS
from martcraft.session import checkpoint_dir
from martcraft.sources.raw import RawTables
from martcraft.sources.store import TableStore

_LOG_SCHEMA = ("batch_id string, committed_ns long, mart_paths array<string>, buckets int, regions array<string>, "
               "counts_path string, users_path string")
BUCKETS = 32
# Batch id of a load-time window, by its end; more rows with that very load time make a batch with "~" and a number.
_THROUGH = "loaded-through-%Y%m%dT%H%M%S.%f"
_COUNTS_SCHEMA = "region string, order_count long"


def _key_filter(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``(user_id, region)``, NULL user equal to NULL user."""
    k = keys.select(F.col("user_id").alias("k_user_id"), F.col("region").alias("k_region"))
    on = [F.col("user_id").eqNullSafe(F.col("k_user_id")), F.col("region") == F.col("k_region")]
    return filter_by_keys(rows, k, on, how)


def _bucket_of(path: str) -> int | None:
    """The bucket whose folder or file this is; None for rows outside any bucket."""
    found = re.search(r"/bucket=(\d+)(/[^/]*)?$", path)
    return int(found[1]) if found else None


class IncrementalMart:
    """Merges batches of the order feed into the stored mart."""

    def __init__(self, store: TableStore, tables: RawTables, config: MartConfig = DEFAULT_CONFIG,
                 prefix: str = "mart", buckets: int = BUCKETS):
        """``buckets``: into how many parts the mart is cut; with more, a small batch rewrites less."""
        self.store = store
        self.tables = tables
        self.config = config
        self.prefix = prefix
        self.feed_table = f"{prefix}_order_feed"
        self.journal = f"{prefix}_merge_log"
        self.buckets = buckets
        self.users_path: str | None = None  # copy of this run's users, once the mart agrees with them

    def _log_dir(self) -> str:
        return f"{self.store.root}/{self.journal}"

    def _log(self) -> list[dict]:
        try:
            rows = self.store.spark.read.schema(_LOG_SCHEMA).json(self._log_dir()).collect()
        except AnalysisException:
            return []
        return sorted((r.asDict() for r in rows), key=lambda r: r["committed_ns"])

    def finished_batches(self) -> set[str]:
        return {r["batch_id"] for r in self._log()}

    def current(self) -> DataFrame:
        """The mart after the last finished batch (empty before the first)."""
        log = self._log()
        spark = self.store.spark
        if not log:
            return spark.createDataFrame([], MART)
        return spark.read.parquet(*log[-1]["mart_paths"]).select(*MART_COLUMNS)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int")

    def _write_buckets(self, rows: DataFrame) -> list[str]:
        """Writes mart rows into a folder for each bucket that has any, and returns these folders."""
        path = self.store.new_path(MART_TABLE)
        rows = rows.select(*MART_COLUMNS, self._bucket().alias("bucket"))
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        files = self.store.spark.read.schema(MART).parquet(path).inputFiles()
        return [f"{path}/bucket={b}" for b in sorted({_bucket_of(f) for f in files})]

    def _work_path(self, name: str, df: DataFrame, batch_id: str) -> str:
        """Writes a batch work table to a fresh folder; only the log row refers to it."""
        path = self.store.new_path(f"{self.prefix}_{name}", batch_id)
        df.write.mode("errorifexists").parquet(path)
        return path

    def _work_table(self, name: str, df: DataFrame, batch_id: str) -> DataFrame:
        """Writes a scratch table that only cuts lineage, in the session's shared
        checkpoint folder when it has one, and reads it back."""
        base = checkpoint_dir(self.store.spark)
        if not base:
            return self.store.spark.read.parquet(self._work_path(name, df, batch_id))
        path = f"{base.rstrip('/')}/martcraft-merge/{uuid.uuid4().hex}/{self.prefix}_{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.store.spark.read.parquet(path)

    def _feed(self, batches: set[str]) -> DataFrame | None:
        """Stored feed rows of the given batches; parts the journal does not list are ignored."""
        return self.store.read_parts(self.feed_table, batches, schema=MARKET_ORDERS)

    def _region_counts(self, batch_pairs: DataFrame, finished: set[str], last: dict | None, moved: DataFrame | None) -> DataFrame:
        """Distinct delivered or cancelled orders per region after this batch and the ``moved`` pairs."""
        spark = self.store.spark
        pairs = batch_pairs.select("region", "order_id").distinct()
        earlier = self._feed(finished)
        if earlier is not None:
            ids = batch_pairs.select("order_id").distinct()
            seen_rows = filter_by_keys(earlier, ids, "order_id")
            seen = (status_matched_pairs(self.tables.with_orders(seen_rows), self.config)
                    .select(F.col("region").alias("s_region"), F.col("order_id").alias("s_order_id")).distinct())
            on = [F.col("region").eqNullSafe(F.col("s_region")), F.col("order_id") == F.col("s_order_id")]
            pairs = pairs.join(seen, on, "left_anti")
        increments = pairs.groupBy("region").agg(F.count(F.lit(1)).alias("order_count"))
        if moved is not None:
            increments = increments.unionByName(
                moved.select("region", "order_id", "order_count").distinct().groupBy("region").agg(F.sum("order_count").alias("order_count")))
        before = (spark.read.parquet(last["counts_path"]) if last is not None
                  else spark.createDataFrame([], _COUNTS_SCHEMA))
        return (before.unionByName(increments).groupBy("region")
                .agg(F.sum("order_count").cast("long").alias("order_count")).where(F.col("order_count") > 0))

    def loaded_through(self) -> datetime | None:
        """Load time up to which ``merge_by_load_time`` has merged the feed."""
        return max((datetime.strptime(b.split("~")[0], _THROUGH) for b in self.finished_batches() if b.startswith("loaded-through-")), default=None)

    def not_merged(self, feed: DataFrame) -> DataFrame:
        """Rows of ``feed``, which has load times, that are newer than all merged ones, or as new but not among them."""
        through = self.loaded_through()
        if through is None:
            return feed
        last, names = F.lit(through).cast("timestamp_ntz"), MARKET_ORDERS_LOADED.fieldNames()
        merged = self.store.read_parts(self.feed_table, self.finished_batches(), MARKET_ORDERS_LOADED).where(F.col("loaded_ts") == last)
        # A loader stamps many rows alike, and repeated rows count one by one.
        same = feed.where(F.col("loaded_ts") == last).select(names).exceptAll(merged.select(names))
        return feed.where(F.col("loaded_ts") > last).select(names).unionByName(same)

    def keep_in_step(self, merge: Callable[[], object]) -> None:
        """Runs ``merge``, and brings the mart in line with users, items, reviews and payments that changed since the last run."""
        marks, name = self.child_marks(), f"{self.prefix}_child_marks"
        if not self.store.exists(name):  # if this run stops, the next one sees what changed after it began
            self.store.write(name, marks)
        self.refresh_users()
        merge()
        self.refresh_children(marks)

    def child_marks(self) -> DataFrame:
        """A checksum of the item, review and payment rows of each order."""
        tables = (self.tables.items, self.tables.reviews, self.tables.payments)
        rows = [t.select("order_id", (F.xxhash64(F.lit(i), *sorted(t.columns)) % 2**31).alias("mark")) for i, t in enumerate(tables)]
        marks = reduce(DataFrame.unionByName, rows).groupBy("order_id").agg(F.sum("mark").alias("mark"))
        return self._work_table("child_marks", marks, "marks")

    def refresh_children(self, marks: DataFrame) -> None:
        """Recomputes the keys of orders whose checksum in ``marks`` is not the stored one, then stores ``marks``."""
        name = f"{self.prefix}_child_marks"
        before = self.store.read(name).select("order_id", F.col("mark").alias("old"))
        changed = marks.join(before, "order_id", "full").where(~F.col("mark").eqNullSafe(F.col("old"))).select("order_id")
        if not changed.isEmpty():
            nothing = self.store.spark.createDataFrame([], MARKET_ORDERS)
            self.merge(nothing, f"children-{uuid.uuid4().hex}", changed)
            self.store.write(name, marks)

    def refresh_users(self) -> None:
        """Brings the mart in line with users that changed since the last merge; once per run."""
        if self.users_path:
            return
        log, names = self._log(), USERS.fieldNames()
        users, path = self.tables.users.select(*names), log[-1]["users_path"] if log else None
        if log:
            spark = self.store.spark
            old = spark.read.schema(USERS).parquet(path) if path else spark.createDataFrame([], USERS)
            rows = users.withColumn("n", F.lit(1)).unionByName(old.withColumn("n", F.lit(-1)))
            changed = rows.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") != 0).select("buyer_id").distinct()
            changed = self._work_table("changed_buyers", changed, "users")
            if not changed.isEmpty():
                path = self._work_path("users", users, "users")
                moved = self._work_table("moved_pairs", self._moved_pairs(changed, old, {r["batch_id"] for r in log}), "users")
                self._merge(spark.createDataFrame([], MARKET_ORDERS), f"users-{uuid.uuid4().hex}", path, moved=moved)
        self.users_path = path or self._work_path("users", users, "users")

    def _moved_pairs(self, buyers: DataFrame, old_users: DataFrame, finished: set[str]) -> DataFrame:
        """Pairs of the orders of ``buyers``: with an ``order_count`` of 1 by the present users, -1 by the old ones."""
        feed = self._feed(finished)
        # An order can have rows of several buyers and still counts once in a region.
        ids = filter_by_keys(feed, buyers, "buyer_id").select("order_id").distinct()
        now = self.tables.with_orders(filter_by_keys(feed, ids, "order_id"))
        new, old = (status_matched_pairs(t, self.config).select("user_id", "region", "order_id", F.lit(n).alias("order_count"))
                    for t, n in ((now, 1), (replace(now, users=old_users), -1)))
        return new.unionByName(old)

    def merge(self, batch_orders: DataFrame, batch_id: str, changed_orders: DataFrame | None = None) -> bool:
        """Merges one batch of order-feed rows; returns False if it was already merged.

        Keys with an order in ``changed_orders`` (``order_id``) are recomputed too.
        """
        self.refresh_users()
        return self._merge(batch_orders, batch_id, self.users_path, changed_orders)

    def _merge(self, batch_orders: DataFrame, batch_id: str, users_path: str, changed_orders: DataFrame | None = None,
               moved: DataFrame | None = None) -> bool:
        log = self._log()
        finished = {r["batch_id"] for r in log}
        if batch_id in finished:
            return False
        config, spark, tables = self.config, self.store.spark, self.tables
        # Without a copy of the users it was made with, a mart is made anew.
        last = log[-1] if log and log[-1]["users_path"] else None
        feed_path = self.store.write(self.feed_table, batch_orders.select(*[c for c in MARKET_ORDERS_LOADED.fieldNames() if c in batch_orders.columns]), part=batch_id)
        batch = spark.read.schema(MARKET_ORDERS).parquet(feed_path)
        batch_pairs = self._work_table("batch_pairs", status_matched_pairs(tables.with_orders(batch), config), batch_id)

        counts_path = self._work_path("region_counts", self._region_counts(batch_pairs, finished, last, moved), batch_id)
        top = rank_regions(spark.read.parquet(counts_path)).where(F.col("region_rank") <= config.top_n_regions)
        regions = [r.region for r in top.select("region").collect()]
        kept_regions = [r for r in regions if r is not None]
        previous_regions = set(last["regions"]) if last is not None else set()
        entering = [r for r in kept_regions if r not in previous_regions]

        touched = batch_pairs.where(F.col("region").isin(*kept_regions)).select("user_id", "region")
        all_feed = self._feed(finished | {batch_id})
        if entering:
            everything = tables.with_orders(all_feed)
            touched = touched.unionByName(
                status_matched_pairs(everything, config).where(F.col("region").isin(*entering)).select("user_id", "region"))
        if changed_orders is not None:
            rows = filter_by_keys(all_feed, changed_orders, "order_id")
            touched = touched.unionByName(
                status_matched_pairs(tables.with_orders(rows), config).where(F.col("region").isin(*kept_regions)).select("user_id", "region"))
        if moved is not None:
            touched = touched.unionByName(moved.where(F.col("region").isin(*kept_regions)).select("user_id", "region"))
        touched = self._work_table("touched", touched.distinct(), batch_id)

        if last is None or last["buckets"] != self.buckets or previous_regions != set(kept_regions):
            rewritten = {*range(self.buckets), None}
        else:
            rewritten = {r.bucket for r in touched.select(self._bucket().alias("bucket")).distinct().collect()}
        mart_paths = last["mart_paths"] if last is not None else []
        if rewritten:
            replaced = mart_paths if None in rewritten else [p for p in mart_paths if _bucket_of(p) in {*rewritten, None}]
            recomputed = self._recomputed(touched, all_feed, batch_id)
            if replaced:
                previous = spark.read.parquet(*replaced).where(F.col("region").isin(*kept_regions))
                recomputed = _key_filter(previous, touched, "left_anti").select(*MART_COLUMNS).unionByName(recomputed)
            mart_paths = [p for p in mart_paths if p not in replaced] + self._write_buckets(recomputed)
            # A mart without rows is an empty file, which still has the columns.
            mart_paths = mart_paths or [self._work_path("empty", spark.createDataFrame([], MART), batch_id)]
            self.store.commit(MART_TABLE, mart_paths)
        row = [(batch_id, time.time_ns(), mart_paths, self.buckets, kept_regions, counts_path, users_path)]
        # The log row is appended last: it is what makes the batch finished.
        spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("append").json(self._log_dir())
        return True

    def _recomputed(self, touched: DataFrame, feed: DataFrame, batch_id: str) -> DataFrame:
        """The mart rows of the ``touched`` keys, from all their orders in ``feed``."""
        tables, config = self.tables, self.config
        buyers = _key_filter(tables.users, touched, "left_semi").select("buyer_id").distinct()
        feed_rows = filter_by_keys(feed, buyers, "buyer_id")
        scoped = _key_filter(status_matched_pairs(tables.with_orders(feed_rows), config), touched, "left_semi")
        scoped = self._work_table("touched_rows", scoped, batch_id)
        order_ids = scoped.select("order_id").distinct()
        n_ids = order_ids.count()
        children = RawTables(
            users=tables.users, orders=tables.orders,
            items=filter_by_keys(tables.items, order_ids, "order_id", key_rows=n_ids),
            reviews=filter_by_keys(tables.reviews, order_ids, "order_id", key_rows=n_ids),
            payments=filter_by_keys(tables.payments, order_ids, "order_id", key_rows=n_ids),
        )
        return user_features_from_scoped(scoped, children, config)


def loaded_batches(orders_with_load_time: DataFrame, months: int = 3) -> list[tuple[str, str]]:
    """Load-time windows of ``months`` calendar months covering every row.

    Only the smallest and largest load times reach the driver.
    """
    bounds = orders_with_load_time.agg(F.min("loaded_ts").alias("lo"), F.max("loaded_ts").alias("hi")).first()
    if bounds.lo is None:
        return []
    year, month = bounds.lo.year, bounds.lo.month - (bounds.lo.month - 1) % months
    windows = []
    while (year, month) <= (bounds.hi.year, bounds.hi.month):
        nyear, nmonth = year + (month - 1 + months) // 12, (month - 1 + months) % 12 + 1
        windows.append((f"{year:04d}-{month:02d}-01 00:00:00", f"{nyear:04d}-{nmonth:02d}-01 00:00:00"))
        year, month = nyear, nmonth
    return windows


def merge_by_load_time(mart: IncrementalMart, orders_with_load_time: DataFrame, months: int = 3) -> DataFrame:
    """Merges all feed rows loaded after those merged before, window by window of load time.

    The last window ends at the newest row, so rows that are loaded later into
    the same months are merged by the next run.
    """
    loaded, fresh = F.col("loaded_ts"), mart.not_merged(orders_with_load_time)
    newest = fresh.agg(F.max(loaded)).first()[0]

    def merge() -> None:
        for lo, hi in loaded_batches(fresh, months):
            window = (loaded >= F.lit(lo).cast("timestamp_ntz")) & (loaded < F.lit(hi).cast("timestamp_ntz"))
            end = min(newest, datetime.fromisoformat(hi) - timedelta(microseconds=1)).strftime(_THROUGH)
            again = sum(b.split("~")[0] == end for b in mart.finished_batches())
            mart.merge(fresh.where(window & (loaded <= F.lit(newest).cast("timestamp_ntz"))), f"{end}~{again}" if again else end)

    mart.keep_in_step(merge)
    return mart.current()
