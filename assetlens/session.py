"""A SparkSession configured for the inventory jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock for TIMESTAMP_NTZ arithmetic,
# adaptive execution (runtime broadcast choice, partition coalescing, skew
# splitting) and no web UI.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen component keys, per-key aggregates) can outgrow
    # executor memory; RocksDB keeps it on local disk with changelog
    # checkpoints to the shared checkpoint folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app: str = "assetlens") -> SparkSession:
    """Create (or reuse) a session with the job defaults.

    ``master`` and ``shuffle_partitions`` are left to the submitting
    environment unless given (tests pass ``local[8]`` and a small count);
    on a cluster, size the initial shuffle partitions for the largest shuffle
    and let adaptive execution coalesce small ones.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
