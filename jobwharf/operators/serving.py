"""Statistics, audits and merge logic for the serving table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from jobwharf.functions.text import is_filled, null_if_empty
from jobwharf.functions.times import utc_date, utc_month
from jobwharf.operators.grouping import (
    first_per_key,
    unpivot_values,
    last_per_key,
    top_k_per_key,
)


def compute_dimension_counts(profiles: DataFrame) -> DataFrame:
    """Return the profile count and latest scrape per 'company', per 'location' and for 'all'. Supports streaming."""
    dimensions = {
        "company": "company_name",
        "location": "location",
        "all": lit(None).cast("string"),
    }
    return (
        profiles.select(unpivot_values(dimensions, "dimension", "label"), "scraped_at")
        .groupBy("dimension", "label")
        .agg(count("*").alias("jobs"), F.max("scraped_at").alias("latest_scrape"))
    )


def serving_stats(profiles: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the top companies and locations by job count, with table totals on each row. Null counts as a value."""
    counts = compute_dimension_counts(profiles)
    dimension = col("dimension")
    totals = struct(
        F.max("jobs").alias("total_jobs"),
        count_if(dimension == "company").alias("total_companies"),
        count_if(dimension == "location").alias("total_locations"),
        F.max("latest_scrape").alias("latest_scrape"),
    )
    sort_order = [desc("jobs"), asc_nulls_last("label")]
    ranked = top_k_per_key(
        counts.filter(dimension != "all"), ["dimension"], sort_order, top_k
    )
    ranked = ranked.withColumn("totals", counts.agg(totals).scalar())
    return ranked.select("dimension", "rank", "label", "jobs", "totals.*")


def compute_daily_summary(profiles: DataFrame) -> DataFrame:
    """Return profile, company and location counts and the latest scrape time for each scrape date."""
    return profiles.groupBy(utc_date("scraped_at").alias("scrape_date")).agg(
        count("*").alias("jobs"),
        count_distinct("company_name").alias("companies"),
        count_distinct("location").alias("locations"),
        F.max("scraped_at").alias("latest_scrape"),
    )


def job_id_collisions(profiles: DataFrame) -> DataFrame:
    """Find job IDs shared by multiple profiles and classify each as 'different_jobs' or 'same_job'."""
    id_counts = profiles.groupBy("job_id").agg(
        count("*").alias("profiles"),
        count_distinct(null_if_empty("job_url")).alias("urls"),
        F.min("profile_id").alias("first_profile_id"),
    )
    collision_type = when(col("urls") > 1, "different_jobs").otherwise("same_job")
    return id_counts.filter("profiles > 1").withColumn("kind", collision_type)


def new_profile_id(*source_cols: Column | str) -> Column:
    """Hash a row's source columns into an ID, so writers need no shared counter. The ID is only a tiebreaker."""
    return xxhash64(*source_cols)


def merge_by_url(versions: DataFrame) -> DataFrame:
    """Deduplicate by URL, keeping the latest stored version unless a pushed version is strictly newer.

    Stored versions have a ``profile_id``; pushed versions have only a ``request_id`` and ``position``. Each result
    includes the ``action`` taken and ``stored_id``, the ID of the URL's latest stored version, if any.
    """
    value_cols = [name for name in versions.columns if name != "job_url"]
    stored_order = when(isnotnull("profile_id"), struct("scraped_at", "profile_id"))
    latest_versions = (
        versions.filter(is_filled("job_url"))
        .groupBy("job_url")
        .agg(
            max_by(
                struct(*value_cols),
                struct("scraped_at", "profile_id", "request_id", "position"),
            ).alias("winner"),
            max_by("profile_id", stored_order).alias("stored_id"),
        )
    )
    action = (
        when(isnull("stored_id"), "inserted")
        .when(isnull("profile_id"), "updated")
        .otherwise("kept")
    )
    return latest_versions.select("job_url", "winner.*", "stored_id").withColumn(
        "action", action
    )


def get_latest_pushed_versions(pushed: DataFrame) -> DataFrame:
    """Return the latest pushed version per URL, breaking ties by highest request and position. Drops rows with no URL."""
    return last_per_key(
        pushed.filter(is_filled("job_url")),
        ["job_url"],
        ["scraped_at", "request_id", "position"],
    )


def with_merge_actions(latest_pushed: DataFrame, stored: DataFrame) -> DataFrame:
    """Add each URL's upsert ``action``, ``profile_id``, ``stored_rows`` and ``months``.

    ``latest_pushed`` is the output of ``get_latest_pushed_versions``. A pushed version replaces the stored versions if
    it is newer than all of them. On equal timestamps, a row that was never pushed takes precedence, and pushed rows
    rank by request and position. The result is therefore independent of request arrival order.
    """
    rank = struct(
        "scraped_at", isnull("request_id").alias("is_loaded"), "request_id", "position"
    )
    stored_by_url = stored.groupBy("job_url").agg(
        F.max(rank).alias("stored_rank"),
        max_by("profile_id", struct("scraped_at", "profile_id")).alias("profile_id"),
        count("*").alias("stored_rows"),
        # Wrap in a struct so that collect_set keeps the null month of rows without a timestamp.
        collect_set(struct(utc_month("scraped_at").alias("month")))["month"].alias(
            "months"
        ),
    )
    action = (
        when(isnull("stored_rank"), "inserted")
        .when(rank > col("stored_rank"), "updated")
        .otherwise("kept")
    )
    merge_cols = {
        "action": action,
        "profile_id": coalesce("profile_id", new_profile_id("job_url")),
        "stored_rows": zeroifnull("stored_rows"),
    }
    return (
        latest_pushed.join(stored_by_url, "job_url", "left")
        .withColumns(merge_cols)
        .drop("stored_rank")
    )


def find_missing_sightings(lake_postings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the first lake row for each URL and scrape time missing from ``profiles``, with its ``files`` count."""
    join_keys = ["job_url", "scraped_at"]
    valid_postings = lake_postings.filter(
        is_filled("job_url") & isnotnull("scraped_at")
    )
    file_counts = valid_postings.groupBy(*join_keys).agg(
        count_distinct("object_key").alias("files")
    )
    missing = file_counts.join(
        profiles.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return first_per_key(valid_postings, join_keys, ["object_key", "position"]).join(
        missing, join_keys
    )
