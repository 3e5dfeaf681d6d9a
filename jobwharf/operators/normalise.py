"""Normalise postings to the serving table schema or to a schema shared by both crawlers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, nvl2

from jobwharf.functions.places import extract_city
from jobwharf.functions.text import or_empty
from jobwharf.functions.times import (
    format_compact_timestamp,
    from_epoch_seconds,
    timestamp_literal,
    parse_iso,
)
from jobwharf.schemas import DIRECTORY_TEXT_FIELDS, PROFILE_FIELDS, TEXT_FIELDS
from jobwharf.vocabulary import SERVING_CITIES, SERVING_CONSTANTS


def to_profiles(postings: DataFrame, processed_at: Column) -> DataFrame:
    """Convert postings with a parsed ``scraped_at`` to serving rows. Extra columns are preserved and placed first.

    ``job_id`` combines the company, title and processing time to the second, so it is not a unique key.
    """
    company, title = (
        coalesce(field, lit("unknown")) for field in ("company_name", "job_title")
    )
    profiles = postings.withColumns(
        {
            "job_id": concat_ws(
                "_", company, title, format_compact_timestamp(processed_at)
            ),
            **{field: or_empty(field) for field in TEXT_FIELDS},
            **{column: lit(value) for column, value in SERVING_CONSTANTS.items()},
            "processed_at": processed_at,
            "city": extract_city("location", SERVING_CITIES),
        }
    )
    return profiles.select(
        *(column for column in postings.columns if column not in PROFILE_FIELDS),
        *PROFILE_FIELDS,
    )


def normalise_raw_postings(postings: DataFrame, run_time: datetime) -> DataFrame:
    """Convert the main crawler's postings to serving rows. A null ``scraped_at`` defaults to ``run_time``."""
    scraped_at = nvl2(
        "scraped_at", parse_iso("scraped_at"), timestamp_literal(run_time)
    )
    return to_profiles(
        postings.select("record_id", *TEXT_FIELDS, scraped_at.alias("scraped_at")),
        timestamp_literal(run_time),
    )


def unify_postings(
    main_postings: DataFrame, directory_postings: DataFrame
) -> DataFrame:
    """Union both crawlers' postings with a common timestamp column; ``crawler`` is 'a' (main) or 'b' (directory)."""
    main = main_postings.select(
        lit("a").alias("crawler"),
        *TEXT_FIELDS,
        parse_iso("scraped_at").alias("scraped_at"),
    )
    fields = (
        field if field in DIRECTORY_TEXT_FIELDS else lit("") for field in TEXT_FIELDS
    )
    return main.union(
        directory_postings.select(lit("b"), *fields, from_epoch_seconds("scraped_at"))
    )
