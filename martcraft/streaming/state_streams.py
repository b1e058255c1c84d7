"""Region ranking and source-quality counts as stateful Structured Streaming queries.

Both keep only what exact counting needs in Spark's checkpointed state store:
``dropDuplicates`` remembers the keys already seen (``(region, order_id)`` for
the ranking, ``order_id`` for the quality counts), partitioned across
executors and, with the settings of ``martcraft.session``, on disk rather than in the heap, and the streaming aggregation keeps one running count per region
or per measure.  A micro-batch therefore touches only the keys it carries,
whatever the size of the feed so far, and a repeated or late row is counted
exactly once.  Joins with ``users`` and ``order_items`` are stream-static.

Each micro-batch emits the complete (small) result, which is ranked or
assembled and stored as a new version of the output table.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martcraft import schemas
from martcraft.config import DEFAULT_CONFIG, MartConfig
from martcraft.functions import rescale_score
from martcraft.operators.orders import rank_regions
from martcraft.operators.quality import SOURCE_CHECKS
from martcraft.sources.raw import RawTables
from martcraft.sources.store import TableStore

RANKING_TABLE = "stream_region_order_ranking"
QUALITY_TABLE = "stream_source_quality_report"


def read_feed(spark: SparkSession, feed_dir: str, max_files: int | None = None) -> DataFrame:
    """The order feed as a stream of Parquet files, oldest first; all new files at once unless ``max_files`` is set."""
    reader = spark.readStream.schema(schemas.MARKET_ORDERS_LOADED)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(feed_dir)


def region_order_counts(feed: DataFrame, users: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Running distinct delivered or cancelled orders per region (NULL region included)."""
    pairs = (feed.where(F.col("order_status").isin(*config.scoped_statuses))
             .join(users.select("buyer_id", "region"), "buyer_id")
             .select("region", "order_id"))
    return (pairs.where(F.col("order_id").isNotNull())
            .dropDuplicates(["region", "order_id"])
            .groupBy("region").agg(F.count(F.lit(1)).alias("order_count")))


def feed_quality_counts(feed: DataFrame, tables: RawTables, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Running counts behind the checks that depend on the order feed."""
    def measure(frame: DataFrame, name: str) -> DataFrame:
        return frame.select(F.lit(name).alias("measure"))

    ids = feed.where(F.col("order_id").isNotNull())
    delivered = ids.where(F.col("order_status") == config.delivered_status)
    parts = [
        measure(feed, "feed_rows"),
        measure(ids.dropDuplicates(["order_id"]), "distinct_order_ids"),
        measure(feed.join(tables.users.select("buyer_id"), "buyer_id", "left_anti"), "order_without_buyer"),
        measure(delivered.join(tables.items.select("order_id"), "order_id", "left_anti").dropDuplicates(["order_id"]),
                "delivered_order_without_items"),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("measure").agg(F.count(F.lit(1)).alias("value"))


def whole_table_checks(tables: RawTables, config: MartConfig = DEFAULT_CONFIG) -> dict[str, int]:
    """The five checks on tables read whole, as numbers (one small job)."""
    users = tables.users.agg(
        (F.count(F.lit(1)) - F.count_distinct("buyer_id")).alias("duplicate_buyer_id"),
        F.count_if(F.col("region").isNull()).alias("null_region"),
    ).first()
    items = tables.items.agg(F.count_if(F.col("price").isNull() | F.col("delivery_cost").isNull()).alias("n")).first()
    score = F.col("review_score")
    reviews = tables.reviews.agg(
        F.count_if(score.isNotNull() & ~rescale_score(score, config).between(1, config.max_score)).alias("n")).first()
    payments = (tables.payments.where(F.col("order_id").isNotNull()).groupBy("order_id")
                .agg(F.max(F.col("payment_sequential") == 1).alias("has_first"))
                .agg(F.count_if(~F.coalesce("has_first", F.lit(False))).alias("n")).first())
    return {
        "duplicate_buyer_id": users.duplicate_buyer_id, "null_region": users.null_region,
        "null_item_amount": items.n, "score_out_of_range": reviews.n,
        "paid_order_without_first_payment": payments.n,
    }


def assemble_quality(spark: SparkSession, measures: dict[str, int], whole: dict[str, int]) -> DataFrame:
    feed = {
        "duplicate_order_id": measures.get("feed_rows", 0) - measures.get("distinct_order_ids", 0),
        "order_without_buyer": measures.get("order_without_buyer", 0),
        "delivered_order_without_items": measures.get("delivered_order_without_items", 0),
    }
    values = {**whole, **feed}
    return spark.createDataFrame([(c, int(values[c])) for c in SOURCE_CHECKS], "check_name string, violations bigint")


def start_region_ranking_stream(spark: SparkSession, feed_dir: str, tables: RawTables, store: TableStore,
                                checkpoint: str, config: MartConfig = DEFAULT_CONFIG, max_files: int | None = None,
                                run_once: bool = True) -> StreamingQuery:
    counts = region_order_counts(read_feed(spark, feed_dir, max_files), tables.users, config)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.write(RANKING_TABLE, rank_regions(batch))

    writer = counts.writeStream.outputMode("complete").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_quality_stream(spark: SparkSession, feed_dir: str, tables: RawTables, store: TableStore,
                         checkpoint: str, config: MartConfig = DEFAULT_CONFIG, max_files: int | None = None,
                         run_once: bool = True) -> StreamingQuery:
    """Checks on tables read whole are evaluated when the stream starts."""
    whole = whole_table_checks(tables, config)
    counts = feed_quality_counts(read_feed(spark, feed_dir, max_files), tables, config)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        measures = {r.measure: r.value for r in batch.collect()}  # at most four rows
        store.write(QUALITY_TABLE, assemble_quality(spark, measures, whole))

    writer = counts.writeStream.outputMode("complete").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime="1 minute")
    return writer.start()


_ONE_RUN = threading.Lock()


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Runs a stream until a run finds no new rows.

    Starting a stream stops a run of it that is still active, which then ends
    without an error.  So callers in one process take turns, and a run that was
    stopped early is followed by another that takes up the rest.
    """
    with _ONE_RUN:
        while True:
            query = start()
            await_query(query)
            if not any(p["numInputRows"] for p in query.recentProgress):
                return


def await_query(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
