"""Structured Streaming over the order feed: the mart and its reports kept current.

The feed is read with ``readStream`` from a folder where loaders drop Parquet
files; files are taken in arrival order, at most ``max_files`` per micro-batch if set.  Each
micro-batch goes through ``foreachBatch`` into ``IncrementalMart.merge`` keyed
by the micro-batch id: Spark replays an unfinished micro-batch with the same id
and the same files after a restart, and the merge log turns a replay of a
finished one into a no-op, so no row is lost or counted twice.  Users, items,
reviews and payments that changed are followed with each micro-batch and when a run ends.  There is no
watermark: a row is merged however late it arrives, and a late earlier order
moves its person's first order and cohort on the next recompute of that key.

After every micro-batch the merge stores a new version of
``product_user_features``, and the four reports are recomputed from it and stored
under the stream's own names (``stream_feed_segment_report`` and so on), apart from
those of the batch jobs; the mart has one row per person and region, not per order.  The region ranking and the source-quality
counts have their own stateful streams (``state_streams``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martcraft.config import DEFAULT_CONFIG, MartConfig
from martcraft.plans.incremental import IncrementalMart
from martcraft.plans.pipeline import reports_on
from martcraft.sources.raw import RawTables
from martcraft.sources.store import TableStore
from martcraft.streaming.state_streams import read_feed, run_to_end

STREAM_OUTPUTS = ("segment_report", "region_stats_report", "first_month_cohorts_report", "top_customers_report")


def report_table(report: str, name: str = "feed") -> str:
    """The table in which the stream called ``name`` keeps a report."""
    return f"stream_{name}_{report}"


def publish(merger: IncrementalMart, config: MartConfig = DEFAULT_CONFIG, name: str = "feed") -> None:
    """Recomputes and stores the four reports from the merged mart."""
    for report, rows in reports_on(merger.current(), config).items():
        merger.store.write(report_table(report, name), rows)


def stream_merger(store: TableStore, tables: RawTables, config: MartConfig = DEFAULT_CONFIG,
                  name: str = "feed") -> IncrementalMart:
    """The merge state of the stream called ``name``."""
    return IncrementalMart(store, tables, config, prefix=f"stream_{name}")


def start_mart_stream(spark: SparkSession, feed_dir: str, tables: RawTables, store: TableStore,
                      checkpoint: str, config: MartConfig = DEFAULT_CONFIG, max_files: int | None = None,
                      run_once: bool = True, name: str = "feed") -> StreamingQuery:
    """Starts the stream; with ``run_once`` it stops after the files present now.

    ``checkpoint`` must be on storage that survives the driver, as must the
    store.  ``name`` keeps the merge state of different streams apart.
    """
    feed = read_feed(spark, feed_dir, max_files)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merger = stream_merger(store, tables, config, name)
        merger.keep_in_step(lambda: merger.merge(batch, f"micro-batch {batch_id}"))
        publish(merger, config, name)

    writer = feed.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_mart_stream(spark: SparkSession, feed_dir: str, tables: RawTables, store: TableStore,
                    checkpoint: str, config: MartConfig = DEFAULT_CONFIG, max_files: int | None = None,
                    name: str = "feed") -> IncrementalMart:
    """Processes every file now in ``feed_dir``, returns the stream's merge state when done."""
    run_to_end(lambda: start_mart_stream(spark, feed_dir, tables, store, checkpoint, config, max_files, True, name))
    merger = stream_merger(store, tables, config, name)
    if merger.finished_batches():  # users, items, reviews and payments can change without new orders
        before = len(merger.finished_batches())
        merger.keep_in_step(lambda: None)
        if len(merger.finished_batches()) > before:
            publish(merger, config, name)
    return merger
