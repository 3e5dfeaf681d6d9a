"""Serving table maintenance: rewrite, backfill from the lake, and export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from jobwharf.functions import json
from jobwharf.functions.times import timestamp_literal
from jobwharf.operators.listing import PAGE_SIZE, with_page_numbers
from jobwharf.operators.normalise import to_profiles
from jobwharf.operators.serving import (
    compute_daily_summary,
    find_missing_sightings,
    new_profile_id,
)
from jobwharf.plans.lake import file_quarantine_table
from jobwharf.schemas import PROFILE_FIELDS
from jobwharf.sinks.serving import ServingTable
from jobwharf.sources import lake
from jobwharf.storage import write_and_read


def rewrite_table(profiles: DataFrame, serving_dir: str) -> DataFrame:
    """Overwrite the serving table with ``profiles``, clustered for efficient reads, and return its daily summary."""
    table = ServingTable(profiles.sparkSession, serving_dir)
    table.replace(profiles)
    return compute_daily_summary(table.read())


def backfill_from_lake(
    objects: DataFrame, serving_dir: str, quarantine_dir: str, run_time: datetime
) -> DataFrame:
    """Append the deduplicated curated records that are missing from the serving table, and return them."""
    spark = objects.sparkSession
    table = ServingTable(spark, serving_dir)
    documents = lake.parse_documents(objects, [lake.CURATED_ZONE])
    entries = write_and_read(lake.explode_documents(documents, epoch_times=False))
    file_quarantine_table(spark, quarantine_dir).replace(
        lake.select_unreadable_files(entries)
    )

    missing = write_and_read(
        find_missing_sightings(lake.select_postings(entries), table.read()).drop(
            "position"
        )
    )
    backfill_profiles = to_profiles(missing, timestamp_literal(run_time))
    table.append(
        backfill_profiles.withColumn(
            "profile_id", new_profile_id("job_url", "scraped_at")
        )
    )
    return backfill_profiles.select(
        "job_url", "scraped_at", "object_key", "files", "job_title", "company_name"
    )


def export_pages(
    profiles: DataFrame, export_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Write all profiles as JSON Lines to the new directory ``export_dir``, and return each one's page and position."""
    paginated = with_page_numbers(profiles, page_size)
    paginated.select("page", "position", *PROFILE_FIELDS).write.options(
        **json.WRITE_OPTIONS
    ).json(export_dir)
    return paginated.select("profile_id", "position", "page", "job_url", "scraped_at")
