"""Spark session settings the jobs are tuned for.

The operators never change session settings themselves; command-line runs and
tests build their session here.  On a cluster, pass the cluster's master and
keep the adaptive-execution settings: they coalesce small shuffle partitions
and split the partition of a buyer or person that holds a large share of all
orders.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_DEFAULTS: dict[str, str] = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams remember every order id; this keeps them on disk and saves only what changed.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "martcraft",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  checkpoint_root: str | None = None) -> SparkSession:
    """A session with the settings above; ``checkpoint_root`` is used only when
    the cluster names no checkpoint folder of its own."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_root and not checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_root)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
