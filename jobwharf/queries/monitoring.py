"""Health queries for the crawl function, the lake and the key-value table."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobwharf.operators import health, logs
from jobwharf.plans import monitoring
from jobwharf.queries import SNAPSHOT_TIME
from jobwharf.sources.keyvalue import decode_attributes
from jobwharf.sources.tables import read_table
from jobwharf.storage import scratch_dir


def log_health(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Summarise the crawl function's logs for the 24 hours before ``as_of``."""
    return logs.compute_log_health(read_table(spark, data_dir, "crawler_logs"), as_of)


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each run of the crawl function."""
    return logs.run_outcomes(read_table(spark, data_dir, "crawler_logs"))


def crawl_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fetch failures by company and reason."""
    return logs.crawl_errors(read_table(spark, data_dir, "crawler_logs"))


def file_inventory(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Summarise the count, size and age of the lake's files."""
    return health.file_inventory(read_table(spark, data_dir, "lake_objects"), as_of)


def kv_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the key-value table's attributes into string and numeric values."""
    return decode_attributes(read_table(spark, data_dir, "kv_records"))


def table_recency(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count the key-value table's records, in total and for the last 24 hours."""
    return health.table_recency(read_table(spark, data_dir, "kv_records"), as_of)


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for the full key-value table."""
    return health.data_quality(read_table(spark, data_dir, "kv_records"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for a deterministic sample of 100 key-value records."""
    return health.data_quality(
        health.deterministic_sample(read_table(spark, data_dir, "kv_records"))
    )


def monitoring_report(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write the monitoring report, and return its metrics."""
    readers = (
        partial(read_table, spark, data_dir, name)
        for name in ("crawler_logs", "lake_objects", "kv_records")
    )
    return monitoring.monitor(spark, *readers, scratch_dir(spark, "monitoring"), as_of)


def daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of runs, files and loaded rows, and write unhealthy days to an alerts table."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("crawler_logs", "lake_objects", "job_profiles")
    )
    return monitoring.record_daily_alerts(*tables, scratch_dir(spark, "alerts"))
