"""Queries that load, read and maintain the serving table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from jobwharf.functions.times import timestamp_literal
from jobwharf.operators import listing, serving, sketches
from jobwharf.plans.ingest import (
    ingest_requests,
    upsert_with_partition_stats,
    upsert_requests,
)
from jobwharf.plans.serving import backfill_from_lake, export_pages, rewrite_table
from jobwharf.queries import SNAPSHOT_TIME
from jobwharf.sinks.newest import NewestIndex
from jobwharf.sinks.serving import ServingTable
from jobwharf.sources import payloads
from jobwharf.sources.tables import read_table
from jobwharf.storage import scratch_dir

# Sydney or Melbourne postings from companies with "group" or "labs" in the name, skipping the first two matches.
GROUPS_AND_LABS = listing.Search(
    skip=2, company="group|labs", location="sydney|melbourne"
)


def serving_page(
    spark: SparkSession, data_dir: str, search: listing.Search = listing.Search()
) -> DataFrame:
    """Return one page of the serving table, newest first."""
    return listing.get_listing_page(read_table(spark, data_dir, "job_profiles"), search)


def filtered_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of profiles filtered by company and location patterns."""
    return serving_page(spark, data_dir, GROUPS_AND_LABS)


def listing_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved listing requests and return their results."""
    return listing.run_listing_requests(
        read_table(spark, data_dir, "job_profiles"),
        read_table(spark, data_dir, "listing_requests"),
    )


def search_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise serving table matches per saved search, to find searches that match nothing or are too broad."""
    return listing.summarise_search_matches(
        read_table(spark, data_dir, "job_profiles"),
        read_table(spark, data_dir, "listing_requests"),
    )


def serving_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return serving table totals and the top ten companies and locations by job count."""
    return serving.serving_stats(read_table(spark, data_dir, "job_profiles"))


def approx_serving_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of postings, companies and locations, per city and overall."""
    return sketches.approx_serving_stats(read_table(spark, data_dir, "job_profiles"))


def job_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job IDs shared by multiple profiles."""
    return serving.job_id_collisions(read_table(spark, data_dir, "job_profiles"))


def serving_export_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole table with page numbers, and return each profile's position and page."""
    return export_pages(
        read_table(spark, data_dir, "job_profiles"), scratch_dir(spark, "pages")
    )


def serving_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the table in a read-optimised layout, and summarise the result by day."""
    return rewrite_table(
        read_table(spark, data_dir, "job_profiles"), scratch_dir(spark, "serving")
    )


def serving_newest_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return an index of the newest page of profiles overall, per company and per location."""
    index = NewestIndex(spark, scratch_dir(spark, "newest"))
    index.add(read_table(spark, data_dir, "job_profiles"), "first-load")
    return index.read()


def push_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest push requests into a new serving table, and return each request's outcome."""
    work_dir = scratch_dir(spark, "ingest")
    return ingest_requests(
        read_table(spark, data_dir, "push_requests"),
        f"{work_dir}/serving",
        f"{work_dir}/quarantine",
    )


def push_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected push requests and payload elements with their rejection reasons."""
    return payloads.select_rejected_entries(
        payloads.parse_requests(read_table(spark, data_dir, "push_requests"))
    )


def serving_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pushed postings into the existing profiles by URL, and return the action taken for each URL."""
    work_dir = scratch_dir(spark, "upsert")
    requests, profiles = (
        read_table(spark, data_dir, name) for name in ("push_requests", "job_profiles")
    )
    return upsert_requests(
        requests, f"{work_dir}/serving", f"{work_dir}/quarantine", profiles
    )


def serving_weekly_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Upsert the last week's requests on top of the earlier ones, and report which month partitions were rewritten."""
    work_dir = scratch_dir(spark, "merge")
    requests, profiles = (
        read_table(spark, data_dir, name) for name in ("push_requests", "job_profiles")
    )
    is_recent = requests["received_at"] >= timestamp_literal(as_of - timedelta(days=7))
    upsert_requests(
        requests.filter(~is_recent),
        f"{work_dir}/serving",
        f"{work_dir}/quarantine",
        profiles,
    )
    return upsert_with_partition_stats(
        requests.filter(is_recent), f"{work_dir}/serving", f"{work_dir}/quarantine"
    )


def serving_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill a working copy of the serving table from the lake, and return the records that were missing."""
    work_dir = scratch_dir(spark, "backfill")
    ServingTable(spark, f"{work_dir}/serving").append(
        read_table(spark, data_dir, "job_profiles")
    )
    objects = read_table(spark, data_dir, "lake_objects")
    return backfill_from_lake(
        objects, f"{work_dir}/serving", f"{work_dir}/quarantine", as_of
    )
