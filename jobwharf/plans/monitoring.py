"""Monitoring jobs that produce a current health report and a table of daily alerts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_number, isnotnull, lit, replace

from jobwharf import storage
from jobwharf.functions.times import as_utc, format_clock
from jobwharf.operators import health
from jobwharf.operators.grouping import unpivot_values
from jobwharf.operators.logs import compute_log_health
from jobwharf.sinks.markdown import escape_inline_text, render_report
from jobwharf.sinks.tables import Table

logger = logging.getLogger(__name__)

# Sources are loaded lazily inside each check, so a missing source fails only that check.
SourceLoader = Callable[[], DataFrame]

_HEADINGS = {
    "logs": "Crawl runs",
    "files": "Lake files",
    "table": "Key-value table",
    "quality": "Data quality",
}
_METRICS = {
    "logs": ("last_execution", "success_count", "error_count", "jobs_scraped"),
    "files": (
        "total_files",
        "total_size_mb",
        "files_last_24h",
        "latest_key",
        "latest_size_mb",
    ),
    "table": ("total_items", "items_last_24h"),
    "quality": (
        "records",
        "complete_records",
        "australian_jobs",
        "avg_description_length",
        "companies",
    ),
}
_FORMATS: Mapping[str, Callable[[str], Column]] = {
    "last_execution": format_clock,
    "total_size_mb": lambda name: _format_fixed_point(name, 2),
    "latest_size_mb": lambda name: _format_fixed_point(name, 2),
    "avg_description_length": lambda name: _format_fixed_point(name, 0),
}
_DAILY_HEALTH_SCHEMA = "day date, starts bigint, successes bigint, failures bigint, raw_files bigint, loaded_rows bigint, alert string"


def _format_fixed_point(column: str, decimals: int) -> Column:
    return replace(format_number(column, decimals), lit(","))


def _try_check(spark: SparkSession, check: SourceLoader) -> DataFrame:
    """Run a check and return its single-row result, or a row with only an ``error`` column if it fails."""
    try:
        return storage.checkpoint(check())
    except Exception as exc:
        logger.exception("a monitoring check failed")
        message = f"{type(exc).__name__}: {exc}".splitlines()[0]
        return spark.range(1).select(lit(message).alias("error"))


def _build_section_rows(section: str, result: DataFrame) -> DataFrame:
    """Unpivot a check result into one row per section metric, with values formatted as strings."""
    metric_names = ("error",) if "error" in result.columns else _METRICS[section]
    values = {
        name: _FORMATS.get(name, col)(name).cast("string") for name in metric_names
    }
    return result.select(
        lit(section).alias("section"), unpivot_values(values, "metric", "value")
    )


def monitor(
    spark: SparkSession,
    load_logs: SourceLoader,
    load_listing: SourceLoader,
    load_records: SourceLoader,
    report_dir: str,
    as_of: datetime,
) -> DataFrame:
    """Check the logs, lake and key-value table, write the report, and return ``section``, ``metric`` and ``value``.

    The checks run concurrently. If a source fails, its section contains only an 'error' metric.
    """
    checks = (
        lambda: compute_log_health(load_logs(), as_of),
        lambda: health.file_inventory(load_listing(), as_of),
        lambda: health.compute_recency_and_quality(load_records(), as_of),
    )
    with ThreadPoolExecutor(len(checks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(_try_check), spark, check)
            for check in checks
        ]
    log_result, file_result, record_result = (future.result() for future in futures)
    results = {
        "logs": log_result,
        "files": file_result,
        "table": record_result,
        "quality": record_result,
    }
    metrics = reduce(
        DataFrame.union,
        (_build_section_rows(section, result) for section, result in results.items()),
    )

    rows = metrics.collect()
    sections = {
        heading: [
            f"- {row.metric}: {escape_inline_text(row.value)}"
            for row in rows
            if row.section == section
        ]
        for section, heading in _HEADINGS.items()
    }
    path = f"{report_dir}/monitoring_report_{as_utc(as_of):%Y%m%d_%H%M%S}.md"
    storage.write_text(spark, path, render_report("Monitoring report", sections, as_of))
    return metrics


def alerts_table(spark: SparkSession, alerts_dir: str) -> Table:
    """Return the table of days that triggered an alert, with their health metrics."""
    return Table(spark, alerts_dir, _DAILY_HEALTH_SCHEMA)


def record_daily_alerts(
    logs: DataFrame, listing: DataFrame, profiles: DataFrame, alerts_dir: str
) -> DataFrame:
    """Return daily health metrics and write the days with an alert to the alerts table. No notifications are sent."""
    daily_metrics = health.daily_health(logs, listing, profiles)
    alerts_table(logs.sparkSession, alerts_dir).replace(
        daily_metrics.filter(isnotnull("alert"))
    )
    return daily_metrics
