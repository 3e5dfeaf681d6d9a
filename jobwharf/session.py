"""SparkSession setup with defaults tuned for this project's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs generate more classes than the default codegen cache holds, which would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lake documents are small, so pack up to 256 files into each task instead of 32.
    "spark.sql.files.openCostInBytes": "512k",
    # Use RocksDB because streaming state may not fit in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Its settings affect only performance, not results.

    SQL settings from ``settings``, spark-submit or the cluster's defaults are not overridden.
    """
    builder = SparkSession.builder.appName("jobwharf").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Cap listing parallelism; a file stream would otherwise launch one listing task per new file.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    existing_conf = spark.conf.getAll
    for name, value in (_SQL_DEFAULTS | listing_conf).items():
        if name not in existing_conf:
            spark.conf.set(name, value)
    return spark
