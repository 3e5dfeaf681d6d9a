"""Parse and aggregate the crawl function's logs. Rows sharing an ``event_id`` are duplicate deliveries of one event."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    max_by,
    regexp_extract,
    sequence,
    struct,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from jobwharf.functions.evaluation import with_columns_no_pushdown
from jobwharf.functions.text import first_matching_label
from jobwharf.functions.times import (
    as_utc,
    timestamp_literal,
    seconds_between,
    utc_date,
)
from jobwharf.operators.ordering import OrderedGroups
from jobwharf.vocabulary import LOG_MARKERS, RUN_LIMIT_SECONDS, LogMarkers

RUN_EVENT_SCHEMA = (
    "event_id bigint, log_stream string, time timestamp, kind string, total_jobs bigint"
)
RUN_OUTCOME_SCHEMA = "start_event_id bigint, log_stream string, started_at timestamp, alert string, alert_at timestamp"
HOURLY_COUNTS_SCHEMA = (
    "hour bigint, starts bigint, successes bigint, failures bigint, jobs_scraped bigint"
)

_TOTAL_JOBS_PATTERN = r'(?U)"total_jobs":\s*([0-9]+)'
_FETCH_ERROR_PATTERN = r"(?U)fetch failed company=(\S++) reason=(\S+)"


def _is_kind(kind: str) -> Column:
    return col("kind") == kind


def classify_events(logs: DataFrame, markers: LogMarkers = LOG_MARKERS) -> DataFrame:
    """Derive each log row's ``time`` and ``kind``, plus ``total_jobs`` for successes and ``seconds`` for durations."""
    kind = first_matching_label(col("message"), dict(zip(markers, markers._fields)))
    duration_pattern = rf"(?U){re.escape(markers.duration)}:\s*([0-9]+\.?[0-9]*)"
    return with_columns_no_pushdown(logs, kind=kind).select(
        "event_id",
        "log_stream",
        timestamp_millis("ts_ms").alias("time"),
        "kind",
        when(
            _is_kind("success"),
            regexp_extract("message", _TOTAL_JOBS_PATTERN, 1).try_cast("bigint"),
        ).alias("total_jobs"),
        when(
            _is_kind("duration"),
            regexp_extract("message", duration_pattern, 1).try_cast("double"),
        ).alias("seconds"),
    )


def extract_run_events(logs: DataFrame, markers: LogMarkers = LOG_MARKERS) -> DataFrame:
    """Return the deduplicated start, success and failure events."""
    events = classify_events(logs, markers).filter(
        col("kind").isin("start", "success", "failure")
    )
    return events.drop("seconds").distinct()


def event_counts() -> list[Column]:
    """Return the ``starts``, ``successes`` and ``failures`` aggregates for ``extract_run_events`` output."""
    aliases = {"start": "starts", "success": "successes", "failure": "failures"}
    return [count_if(_is_kind(kind)).alias(name) for kind, name in aliases.items()]


def _jobs_scraped() -> Column:
    return coalesce(F.sum("total_jobs"), lit(0)).alias("jobs_scraped")


def compute_log_health(
    logs: DataFrame,
    as_of: datetime,
    markers: LogMarkers = LOG_MARKERS,
    streams: int = 5,
) -> DataFrame:
    """Summarise the 24 hours before ``as_of`` in one row, using the most recently written log streams.

    The row contains the latest start time, the success and failure counts, the total jobs reported by
    successful runs, and the latest duration logged with a numeric value.
    """
    last_writes = logs.groupBy("log_stream").agg(F.max("ts_ms").alias("last_ms"))
    latest_streams = last_writes.orderBy(desc("last_ms"), "log_stream").limit(streams)
    since, until = (
        ceil(unix_micros(timestamp_literal(ts)) / 1000)
        for ts in (as_utc(as_of) - timedelta(hours=24), as_of)
    )
    recent_logs = logs.filter((col("ts_ms") >= since) & (col("ts_ms") < until))
    events = classify_events(
        recent_logs.join(broadcast(latest_streams), "log_stream", "left_semi"), markers
    ).distinct()
    last_duration = max_by(
        "seconds", when(isnotnull("seconds"), struct("time", "event_id"))
    )
    return events.agg(
        F.max(when(_is_kind("start"), col("time"))).alias("last_execution"),
        count_if(_is_kind("success")).alias("success_count"),
        count_if(_is_kind("failure")).alias("error_count"),
        _jobs_scraped(),
        coalesce(last_duration, lit(0.0)).alias("execution_time"),
    )


def _pair_starts_with_next_event(events: DataFrame) -> DataFrame:
    """Return each start from ``extract_run_events`` with the next event in its log stream as ``sequel``."""
    events = events.withColumn("event", struct("time", "kind", "total_jobs"))
    paired = (
        OrderedGroups.of(events, "log_stream", ["time", "event_id"])
        .with_next("event", "sequel")
        .rows()
    )
    starts = paired.filter(_is_kind("start")).drop("event", "kind", "total_jobs")
    return starts.withColumnsRenamed(
        {"event_id": "start_event_id", "time": "started_at"}
    )


def run_outcomes(logs: DataFrame, markers: LogMarkers = LOG_MARKERS) -> DataFrame:
    """Return one row per run: 'success' or 'failure' with its duration, or 'unfinished' if neither was logged.

    Runs within a log stream are sequential, so an end event belongs to the immediately preceding start.
    """
    has_ended = col("sequel.kind") != "start"
    return (
        _pair_starts_with_next_event(extract_run_events(logs, markers))
        .withColumns(
            {
                "outcome": when(has_ended, col("sequel.kind")).otherwise("unfinished"),
                "seconds": when(
                    has_ended, seconds_between("started_at", "sequel.time")
                ),
                "total_jobs": col("sequel.total_jobs"),
            }
        )
        .drop("sequel")
    )


def compute_run_outcomes(
    events: DataFrame, limit_seconds: int = RUN_LIMIT_SECONDS
) -> DataFrame:
    """Return an ``alert`` per start from ``extract_run_events``: 'failed', 'timed_out', or null if it succeeded in time."""
    deadline = timestamp_micros(unix_micros("started_at") + limit_seconds * 1_000_000)
    next_kind = when(col("sequel.time") <= deadline, col("sequel.kind"))
    return (
        _pair_starts_with_next_event(events)
        .withColumns(
            {
                "alert": when(next_kind == "success", None)
                .when(next_kind == "failure", "failed")
                .otherwise("timed_out"),
                "alert_at": when(next_kind == "failure", col("sequel.time")).otherwise(
                    deadline
                ),
            }
        )
        .drop("sequel")
    )


def compute_hourly_counts(events: DataFrame) -> DataFrame:
    """Aggregate ``extract_run_events`` output into event and scraped job counts per ``hour`` since the epoch."""
    return events.groupBy(floor(unix_seconds("time") / 3_600).alias("hour")).agg(
        *event_counts(), _jobs_scraped()
    )


def summed_by_hour(counts: DataFrame) -> DataFrame:
    """Sum the ``compute_hourly_counts`` results of disjoint sets of events by hour."""
    return counts.groupBy("hour").agg(
        *(F.sum(name).alias(name) for name in counts.columns if name != "hour")
    )


def compute_sliding_window_counts(counts: DataFrame, hours: int = 24) -> DataFrame:
    """Roll up ``compute_hourly_counts`` output into sliding windows of length ``hours``, starting on every hour."""
    hour = col("hour")
    windows = summed_by_hour(
        counts.withColumn("hour", explode(sequence(hour - hours + 1, hour)))
    )
    start, end = (timestamp_seconds((hour + offset) * 3_600) for offset in (0, hours))
    return windows.select(
        start.alias("window_start"), end.alias("window_end"), *windows.columns[1:]
    )


def crawl_errors(logs: DataFrame) -> DataFrame:
    """Summarise failed fetches per company and reason: error, stream and day counts, and first and last timestamps."""
    company, reason = (
        regexp_extract("message", _FETCH_ERROR_PATTERN, group) for group in (1, 2)
    )
    failures = with_columns_no_pushdown(
        logs.filter(col("message").contains("fetch failed")),
        company=company,
        reason=reason,
    )
    events = failures.filter("company != ''").select(
        "event_id",
        "log_stream",
        "company",
        "reason",
        timestamp_millis("ts_ms").alias("time"),
    )
    return (
        events.distinct()
        .groupBy("company", "reason")
        .agg(
            count("*").alias("errors"),
            count_distinct("log_stream").alias("streams"),
            count_distinct(utc_date("time")).alias("days"),
            F.min("time").alias("first_at"),
            F.max("time").alias("last_at"),
        )
    )
