"""Pushed requests, whose body is meant to be ``{"table": "jobsprofiles", "data": [posting]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from jobwharf.functions import json
from jobwharf.functions.evaluation import with_columns_no_pushdown
from jobwharf.schemas import TEXT_FIELDS
from jobwharf.vocabulary import SERVING_TABLE_NAME

REJECTED_SCHEMA = "request_id bigint, position int, reason string, content string"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Validate each request and return one row per ``data`` element, or a single row if it yields none.

    ``outcome`` applies to the whole request: 'not_json', 'missing_field', 'bad_table', 'not_array' or 'ok'.
    Elements that are JSON objects have ``is_posting`` set and their fields populated; a missing timestamp
    defaults to ``received_at``. ``content`` holds the text of a rejected request or non-object element.
    """
    parsed = json.with_elements(requests, "body", lit("$.data")).withColumnRenamed(
        "elements", "data"
    )
    table = json.member("document", "$.table")
    has_data = isnotnull("data") | isnotnull(json.member("document", "$.data"))
    outcome = (
        when(isnull("document"), "not_json")
        .when(table.isNull() | ~has_data, "missing_field")
        .when(~table.cast("string").eqNullSafe(SERVING_TABLE_NAME), "bad_table")
        .when(isnull("data"), "not_array")
        .otherwise("ok")
    )
    is_accepted = col("outcome") == "ok"
    exploded = (
        with_columns_no_pushdown(parsed, outcome=outcome)
        .withColumn("body", when(~is_accepted, col("body")))
        .select(
            "*",
            posexplode_outer(when(is_accepted, col("data"))).alias(
                "position", "element"
            ),
        )
    )
    raw_time = col("posting.scraped_at")
    return with_columns_no_pushdown(
        exploded, posting=json.as_posting("element")
    ).select(
        "request_id",
        "received_at",
        "outcome",
        "position",
        isnotnull("posting").alias("is_posting"),
        *(f"posting.{name}" for name in TEXT_FIELDS),
        when(json.is_absent(raw_time), col("received_at"))
        .otherwise(json.as_time(raw_time))
        .alias("scraped_at"),
        when(isnull("posting"), coalesce("body", json.as_text("element"))).alias(
            "content"
        ),
    )


def select_accepted_postings(entries: DataFrame) -> DataFrame:
    return entries.filter("is_posting").drop("outcome", "is_posting", "content")


def select_rejected_entries(entries: DataFrame) -> DataFrame:
    """Select rejected requests and non-object elements, each with its rejection reason."""
    is_accepted = col("outcome") == "ok"
    rejected = entries.filter(
        ~col("is_posting") & (~is_accepted | isnotnull("position"))
    )
    reason = when(is_accepted, "not_object").otherwise(col("outcome"))
    return rejected.select("request_id", "position", reason.alias("reason"), "content")


def build_responses(entries: DataFrame) -> DataFrame:
    """Build one response per request, with its ``outcome`` and counts of inserted and quarantined elements."""
    inserted_count = count_if("is_posting")
    return entries.groupBy("request_id", "outcome").agg(
        inserted_count.alias("inserted"),
        (count("position") - inserted_count).alias("quarantined"),
    )
