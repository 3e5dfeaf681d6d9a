"""Explicit schemas as DDL strings. No job infers a schema from its input."""

from __future__ import annotations

from collections.abc import Iterable

TEXT_FIELDS = (
    "job_title",
    "company_name",
    "company_path",
    "location",
    "department",
    "team",
    "description",
    "requirements",
    "benefits",
    "job_url",
)

# The fields of a posting in lake documents and push payloads.
POSTING_FIELDS = (*TEXT_FIELDS, "scraped_at")

# The directory crawler does not extract company path, requirements or benefits.
DIRECTORY_TEXT_FIELDS = (
    "job_url",
    "job_title",
    "company_name",
    "location",
    "department",
    "team",
    "description",
)

# The serving table's columns, excluding its internal profile_id.
PROFILE_FIELDS = (
    "job_id",
    *TEXT_FIELDS,
    "source",
    "scraped_at",
    "processed_at",
    "country",
    "status",
    "city",
)


def string_columns_ddl(names: Iterable[str]) -> str:
    """Return DDL that declares each name as a string column."""
    return ", ".join(f"{name} string" for name in names)


PROFILE_SCHEMA = (
    f"job_id string, {string_columns_ddl(TEXT_FIELDS)}, source string, scraped_at timestamp, "
    "processed_at timestamp, country string, status string, city string"
)

LISTING_ENTRY_SCHEMA = "object_key string, size_bytes bigint, last_modified timestamp"

INPUT_TABLES = {
    "crawl_pages": (
        "fetch_id bigint, run_id bigint, url string, status int, redirect_to string, "
        "fetched_at timestamp, body string"
    ),
    "raw_postings": f"record_id bigint, run_id bigint, {string_columns_ddl(POSTING_FIELDS)}, landed_at timestamp",
    "raw_postings_b": f"{string_columns_ddl(DIRECTORY_TEXT_FIELDS)}, scraped_at double",
    "lake_objects": f"{LISTING_ENTRY_SCHEMA}, body string",
    "push_requests": "request_id bigint, received_at timestamp, body string",
    "job_profiles": f"profile_id bigint, {PROFILE_SCHEMA}",
    "kv_records": "item_id bigint, item string",
    "crawler_logs": "event_id bigint, log_stream string, ts_ms bigint, ingest_ms bigint, message string",
    "region_labels": "job_url string, is_australian boolean, labelled_at timestamp",
    "known_companies": "slug string",
    "listing_requests": (
        "listing_id bigint, limit_arg string, skip_arg string, company_arg string, location_arg string"
    ),
}
