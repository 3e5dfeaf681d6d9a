"""Retention jobs for lake files and, optionally, the postings table loaded from them."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, regexp_extract, zeroifnull

from jobwharf.functions.times import utc_month
from jobwharf.operators.grouping import salted_lookup_join
from jobwharf.operators.lake import RETENTION_DAYS, with_expiry
from jobwharf.plans.lake import postings_table
from jobwharf.sinks.working_lake import WorkingLake
from jobwharf.storage import write_and_read

_REPORT_METRICS = (
    "deleted_files",
    "freed_bytes",
    "purged_postings",
    "lost_urls",
    "kept_files",
    "kept_postings",
)


class RetentionResult(NamedTuple):
    """The lake after retention is applied, and the report from ``purge_expired``."""

    lake: WorkingLake
    report: DataFrame


def enforce_retention(
    spark: SparkSession,
    lake_dir: str,
    table_dir: str,
    output_dir: str,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
) -> RetentionResult:
    """Run ``purge_expired`` on a copy of the lake in a new directory under ``output_dir``. The source lake is not modified."""
    lake = WorkingLake.of_folder(spark, lake_dir, output_dir)
    return RetentionResult(lake, purge_expired(lake, table_dir, as_of, retention_days))


def delete_expired(
    lake: WorkingLake, as_of: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Delete expired files from storage and return each file's age and ``expired`` flag."""
    files = with_expiry(lake.listing(), as_of, retention_days)
    if not files.filter("expired").isEmpty():
        lake.delete(files.filter("expired"))
    return files.select("object_key", "size_bytes", "age_days", "expired")


def purge_expired(
    lake: WorkingLake,
    table_dir: str,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete expired files from storage and their rows from the postings table.

    Returns deleted and retained totals per top-level ``folder`` and modification ``month``. ``lost_urls`` counts purged
    URLs that no longer appear in the table. Only month partitions with expired rows are rewritten. Rows are deleted
    before their files, so an interrupted run leaves no orphaned rows. Nothing is written if no files have expired.
    """
    table = postings_table(lake.spark, table_dir)
    expired = write_and_read(
        _with_folder_and_month(
            with_expiry(lake.listing(), as_of, retention_days)
        ).filter("expired")
    )
    expired_count = expired.count()

    keys = expired.select("object_key", "folder", "month", "expired")
    flagged = salted_lookup_join(
        table.read(),
        keys,
        ["object_key"],
        spread_by=["position"],
        how="left",
        lookup_rows=expired_count,
    )
    purged = write_and_read(
        flagged.filter("expired")
        .groupBy("folder", "month", "file_month", "job_url")
        .count()
    )
    partitions = table.partitions_of(purged)
    table.replace_partitions(
        partitions, flagged.filter(table.is_in(partitions) & isnull("expired"))
    )
    if expired_count:
        lake.delete(expired)
    return _build_retention_report(
        expired, purged, _with_folder_and_month(lake.listing()), table.read()
    )


def _with_folder_and_month(files: DataFrame) -> DataFrame:
    folder = regexp_extract("object_key", "^([^/]*)/", 1)
    return files.withColumns({"folder": folder, "month": utc_month("last_modified")})


def _build_retention_report(
    deleted_files: DataFrame,
    purged: DataFrame,
    retained_files: DataFrame,
    postings: DataFrame,
) -> DataFrame:
    def select_metrics(df: DataFrame, **metric_exprs: str) -> DataFrame:
        return df.select(
            "folder",
            "month",
            *(
                expr(metric_exprs.get(name, "0")).alias(name)
                for name in _REPORT_METRICS
            ),
        )

    purged_urls = (
        purged.filter("job_url != ''").select("folder", "month", "job_url").distinct()
    )
    lost_urls = purged_urls.join(
        postings.select("job_url").distinct(), "job_url", "left_anti"
    )
    retained_counts = retained_files.join(
        postings.groupBy("object_key").count(), "object_key", "left"
    )
    metrics = (
        select_metrics(deleted_files, deleted_files="1", freed_bytes="stored_bytes")
        .union(select_metrics(purged, purged_postings="count"))
        .union(select_metrics(lost_urls, lost_urls="1"))
        .union(select_metrics(retained_counts, kept_files="1", kept_postings="count"))
    )
    return metrics.groupBy("folder", "month").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _REPORT_METRICS)
    )
