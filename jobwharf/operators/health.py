"""Health checks for the data lake, the key-value table and the end-to-end pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    isnull,
    length,
    lit,
    md5,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
)

from jobwharf.functions.text import contains_any
from jobwharf.functions.times import as_utc, timestamp_literal, utc_date
from jobwharf.operators.logs import classify_events, event_counts
from jobwharf.sources.keyvalue import decode_postings
from jobwharf.sources.lake import RAW_ZONE
from jobwharf.storage import checkpoint
from jobwharf.vocabulary import LOG_MARKERS, MONITOR_KEYWORDS, LogMarkers

_BYTES_PER_MB = 1_048_576


def _is_recent(timestamp_col: str, as_of: datetime) -> Column:
    return col(timestamp_col) > timestamp_literal(as_utc(as_of) - timedelta(hours=24))


def file_inventory(listing: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize a lake listing in one row: file count, total size, files from the last 24 hours and the latest file.

    Files are not opened, so unreadable ones are counted too. Ties for the latest file go to the smallest key.
    """
    newest_first = struct(
        (-unix_micros("last_modified")).alias("age"), "object_key", "size_bytes"
    )
    return listing.agg(
        count("*").alias("total_files"),
        (coalesce(F.sum("size_bytes"), lit(0)) / _BYTES_PER_MB).alias("total_size_mb"),
        count_if(_is_recent("last_modified", as_of)).alias("files_last_24h"),
        F.min(newest_first)["object_key"].alias("latest_key"),
        (F.min(newest_first)["size_bytes"] / _BYTES_PER_MB).alias("latest_size_mb"),
        F.max("last_modified").alias("latest_modified"),
    )


def _recency_metrics(as_of: datetime) -> list[Column]:
    return [
        count("*").alias("total_items"),
        count_if(_is_recent("scraped_at", as_of)).alias("items_last_24h"),
        count_if(isnull("scraped_at")).alias("without_time"),
    ]


def _quality_metrics(keywords: Sequence[str]) -> list[Column]:
    mean_length = try_divide(F.sum(length("description")), count("*"))
    return [
        count("*").alias("records"),
        count_if("is_complete").alias("complete_records"),
        count_if(contains_any("company_name", keywords)).alias("australian_jobs"),
        coalesce(mean_length, lit(0.0)).alias("avg_description_length"),
        count_distinct("company_name").alias("companies"),
    ]


def table_recency(records: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row of key-value record counts: total, scraped in the last 24 hours, and missing a timestamp.

    A record scraped exactly 24 hours before ``as_of`` is not recent; one with a future timestamp is.
    """
    return decode_postings(records).agg(*_recency_metrics(as_of))


def data_quality(
    records: DataFrame, keywords: Sequence[str] = MONITOR_KEYWORDS
) -> DataFrame:
    """Return one row of data quality metrics for key-value records. A missing description counts as length 0."""
    return decode_postings(records).agg(*_quality_metrics(keywords))


def compute_recency_and_quality(records: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the ``table_recency`` and ``data_quality`` metrics as one row in a single scan."""
    return decode_postings(records).agg(
        *_recency_metrics(as_of), *_quality_metrics(MONITOR_KEYWORDS)
    )


def deterministic_sample(records: DataFrame, size: int = 100) -> DataFrame:
    """Sample the records with the lowest ID hashes, so the result is independent of the storage layout."""
    return records.orderBy(md5(col("item_id").cast("string"))).limit(size)


def daily_health(
    logs: DataFrame,
    listing: DataFrame,
    profiles: DataFrame,
    markers: LogMarkers = LOG_MARKERS,
) -> DataFrame:
    """Count runs, raw files and loaded rows per day, including days with no activity.

    ``alert`` is the first failed check in pipeline order: 'no_success', 'no_file', 'no_load' or 'failures'.
    """
    # Other events only show that the day has logs, so they are deduplicated to one row before the shuffle.
    events = classify_events(logs, markers).select(
        utc_date("time").alias("day"),
        "kind",
        when(col("kind") != "duration", col("event_id")),
    )
    files = listing.select(
        utc_date("last_modified"),
        when(col("object_key").startswith(f"{RAW_ZONE}/"), "file"),
    )
    loads = profiles.select(utc_date("processed_at"), lit("load"))
    activity = (
        events.distinct().select("day", "kind").union(files).union(loads).groupBy("day")
    )
    active_days = checkpoint(
        activity.agg(
            *event_counts(),
            count_if(col("kind") == "file").alias("raw_files"),
            count_if(col("kind") == "load").alias("loaded_rows"),
        )
    )
    date_range = active_days.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    day_offsets = date_range.withColumn(
        "passed", explode(sequence(lit(0), datediff("last_day", "first_day")))
    )
    calendar = day_offsets.select(date_add("first_day", "passed").alias("day"))
    alert = (
        when(col("successes") == 0, "no_success")
        .when(col("raw_files") == 0, "no_file")
        .when(col("loaded_rows") == 0, "no_load")
        .when(col("failures") > 0, "failures")
    )
    return (
        calendar.join(active_days, "day", "left").fillna(0).withColumn("alert", alert)
    )
