"""Rebuild the curated zone and the serving table from the raw zone, using the current known companies."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, struct

from jobwharf import storage
from jobwharf.functions.json import to_json_with_nulls
from jobwharf.functions.text import or_empty
from jobwharf.functions.times import format_iso, timestamp_literal
from jobwharf.operators.classify import KnownSlugs, classify_by_company
from jobwharf.operators.grouping import salted_lookup_join
from jobwharf.operators.normalise import to_profiles
from jobwharf.operators.serving import new_profile_id
from jobwharf.plans.lake import file_quarantine_table
from jobwharf.schemas import PROFILE_FIELDS, TEXT_FIELDS
from jobwharf.sinks.documents import build_envelope_prefix, write_documents
from jobwharf.sinks.serving import ServingTable
from jobwharf.sources import lake


def replay_lake(
    spark: SparkSession,
    lake_dir: str,
    known_slugs: KnownSlugs,
    curated_dir: str,
    serving_dir: str,
    quarantine_dir: str,
    run_time: datetime,
) -> DataFrame:
    """Reprocess the raw files and overwrite the serving table with their Australian postings. The lake is not modified.

    Returns the serving rows with their raw file, position and ``newly_curated``, which is true if the URL is missing from
    the matching old curated file. Each replay publishes a complete new curated zone; see ``find_latest_replay_dir``.
    """
    documents = lake.parse_documents(
        lake.read_documents(spark, lake_dir, [lake.RAW_ZONE, lake.CURATED_ZONE])
    )
    entries = storage.write_and_read(
        lake.explode_documents(documents, default_time=timestamp_literal(run_time))
    )
    is_raw = col("zone") == lake.RAW_ZONE
    file_quarantine_table(spark, quarantine_dir).replace(
        lake.select_unreadable_files(entries.filter(is_raw))
    )

    curated_key = regexp_replace("object_key", f"^{lake.RAW_ZONE}", lake.CURATED_ZONE)
    postings = lake.select_postings(entries).withColumns(
        {"twin": curated_key, "url": or_empty("job_url")}
    )
    australian_postings = classify_by_company(
        postings.filter(is_raw), known_slugs
    ).filter("is_australian")
    _publish_zone(australian_postings, curated_dir, run_time)

    profiles = to_profiles(australian_postings, timestamp_literal(run_time)).withColumn(
        "profile_id", new_profile_id("object_key", "position")
    )
    ServingTable(spark, serving_dir).replace(
        profiles.select("profile_id", *PROFILE_FIELDS)
    )

    previously_curated = (
        postings.filter(~is_raw)
        .select("twin", "url", lit(False).alias("newly_curated"))
        .distinct()
    )
    flagged = salted_lookup_join(
        profiles,
        previously_curated,
        ["twin", "url"],
        spread_by=["position"],
        how="left",
    )
    return flagged.select(
        "object_key", "position", *PROFILE_FIELDS, "newly_curated"
    ).fillna(True, "newly_curated")


def find_latest_replay_dir(spark: SparkSession, curated_dir: str) -> str | None:
    """Return the lake directory containing the latest completed replay's curated zone, or None if there is none."""
    return max(storage.matching_paths(spark, f"{curated_dir}/v[0-9]*"), default=None)


def _publish_zone(postings: DataFrame, curated_dir: str, run_time: datetime) -> None:
    spark = postings.sparkSession
    curated_key = col("twin").alias("object_key")
    header = struct(
        format_iso(timestamp_literal(run_time)).alias("scraped_at"),
        col("count").alias("total_jobs"),
    )
    prefixes = (
        postings.groupBy(curated_key)
        .count()
        .withColumn("head", build_envelope_prefix(header))
    )
    posting = struct(*TEXT_FIELDS, format_iso("scraped_at").alias("scraped_at"))
    items = postings.select(
        curated_key, "position", to_json_with_nulls(posting).alias("item")
    )

    next_version = (
        int((find_latest_replay_dir(spark, curated_dir) or "v0").rpartition("v")[2]) + 1
    )
    storage.publish(
        spark,
        f"{curated_dir}/v{next_version:06d}",
        partial(write_documents, prefixes, items, ["position"]),
    )
