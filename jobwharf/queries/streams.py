"""Queries that run a streaming job over all files of an input table and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobwharf.functions.text import is_filled
from jobwharf.operators.grouping import last_per_key
from jobwharf.plans.lake import restore_lake
from jobwharf.sinks.serving import ServingTable
from jobwharf.sources.lake import RAW_ZONE
from jobwharf.sources.tables import read_table, stream_table
from jobwharf.storage import scratch_dir
from jobwharf.streaming import postings
from jobwharf.streaming.crawl import LinkFetchMatcher
from jobwharf.streaming.ingest import ingest_request_stream, merge_request_stream
from jobwharf.streaming.lake import IncrementalLoad
from jobwharf.streaming.logs import RunMonitor, maintain_log_windows


def stream_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived lake's raw files, load them incrementally, and summarise each file."""
    work_dir = scratch_dir(spark, "lake-load")
    restore_lake(
        read_table(spark, data_dir, "lake_objects"), f"{work_dir}/lake", [RAW_ZONE]
    )
    loader = IncrementalLoad(spark, f"{work_dir}/tables")
    loader.load_new_files(f"{work_dir}/lake")
    return loader.file_summary()


def stream_push_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the push request stream and return the resulting serving rows."""
    work_dir = scratch_dir(spark, "ingest")
    requests = stream_table(spark, data_dir, "push_requests")
    ingest_request_stream(
        requests, f"{work_dir}/serving", f"{work_dir}/quarantine", f"{work_dir}/state"
    )
    return (
        ServingTable(spark, f"{work_dir}/serving").read_with_origin().drop("profile_id")
    )


def stream_serving_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the push request stream into a table seeded with the latest profile per URL, and return its rows."""
    work_dir = scratch_dir(spark, "merge")
    table = ServingTable(spark, f"{work_dir}/serving")
    profiles = read_table(spark, data_dir, "job_profiles")
    table.append(
        last_per_key(
            profiles.filter(is_filled("job_url")),
            ["job_url"],
            ["scraped_at", "profile_id"],
        )
    )
    requests = stream_table(spark, data_dir, "push_requests")
    merge_request_stream(
        requests, f"{work_dir}/serving", f"{work_dir}/quarantine", f"{work_dir}/state"
    )
    output_columns = [
        "job_url",
        "job_title",
        "company_name",
        "location",
        "scraped_at",
        "request_id",
    ]
    return table.read_with_origin().select(*output_columns)


def stream_current_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each posting."""
    raw_postings = stream_table(spark, data_dir, "raw_postings")
    return postings.maintain_current_postings(
        raw_postings, scratch_dir(spark, "current-postings")
    )


def stream_posting_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one notification per saved search and matching posting."""
    return postings.maintain_notifications(
        stream_table(spark, data_dir, "raw_postings"),
        read_table(spark, data_dir, "listing_requests"),
        scratch_dir(spark, "notifications"),
    )


def stream_serving_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles per company, per location and overall."""
    profiles = stream_table(spark, data_dir, "job_profiles")
    return postings.maintain_serving_counts(
        profiles, scratch_dir(spark, "serving-counts")
    )


def stream_log_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count run events in 24-hour windows that slide every hour."""
    return maintain_log_windows(
        stream_table(spark, data_dir, "crawler_logs"), scratch_dir(spark, "log-windows")
    )


def stream_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for runs that failed or timed out."""
    return RunMonitor(spark, scratch_dir(spark, "run-alerts")).follow(
        stream_table(spark, data_dir, "crawler_logs")
    )


def stream_link_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match job links to subsequent fetches of their target URLs."""
    return LinkFetchMatcher(spark, scratch_dir(spark, "link-pairs")).follow(
        stream_table(spark, data_dir, "crawl_pages")
    )
