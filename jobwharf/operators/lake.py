"""Object keys, audits and retention for lake documents, and batching of postings into push payloads."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    concat,
    equal_null,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    nvl2,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    unix_micros,
    when,
)

from jobwharf.functions import json
from jobwharf.functions.times import timestamp_literal
from jobwharf.operators.ordering import collect_ordered_chunks
from jobwharf.schemas import POSTING_FIELDS
from jobwharf.sources.lake import CURATED_ZONE, RAW_ZONE, parse_documents
from jobwharf.vocabulary import SERVING_TABLE_NAME

POSTINGS_PER_PAYLOAD = 20
RETENTION_DAYS = 365

# Limit the number of runs per folder so that a zone can be listed by many tasks in parallel.
_RUNS_PER_FOLDER = 1_000
_MICROS_PER_DAY = 86_400_000_000


def document_key(zone: str, stem: str) -> Column:
    """Build a deterministic object key from ``run_id``, e.g. raw_data/runs_2/jobs_run2507.json."""
    return format_string(
        f"{zone}/runs_%s/{stem}_run%s.json",
        expr(f"run_id div {_RUNS_PER_FOLDER}"),
        "run_id",
    )


def parse_run_id(object_key: Column | str) -> Column:
    """Extract the run ID from a ``document_key``, or return null if the key has another format."""
    return regexp_extract(object_key, r"_run(-?\d+)\.json\z", 1).try_cast("bigint")


def _parse_headers(objects: DataFrame) -> DataFrame:
    """Return each document's header counts and the actual length of its ``jobs``, all null if it is unreadable."""
    header = {
        "total_jobs": json.as_integer(json.member("document", "$.total_jobs")),
        "australian_jobs": json.as_integer(
            json.member("document", "$.australian_jobs")
        ),
        "jobs": size("jobs").cast("bigint"),
    }
    count_cols = (
        when(isnotnull("jobs"), value).alias(name) for name, value in header.items()
    )
    return parse_documents(objects, [RAW_ZONE, CURATED_ZONE]).select(
        "object_key", "zone", *count_cols
    )


def audit_headers(objects: DataFrame) -> DataFrame:
    """Reconcile each raw document's header counts with its own postings and those of its curated counterpart.

    ``verdict`` is the first failed check ('unreadable', 'wrong_total' or 'curated_mismatch'), or 'ok' if all pass.
    The counterpart has the same name in the curated zone, and counts as zero postings if it is missing.
    """
    counts = struct("total_jobs", "jobs", "australian_jobs")
    raw, curated = (
        F.max(when(col("zone") == zone, counts)) for zone in (RAW_ZONE, CURATED_ZONE)
    )
    pairs = (
        _parse_headers(objects)
        .groupBy(
            regexp_replace("object_key", f"^{CURATED_ZONE}", RAW_ZONE).alias(
                "object_key"
            )
        )
        .agg(raw.alias("raw"), curated.alias("twin"))
    )
    comparison = pairs.filter(isnotnull("raw")).select(
        "object_key",
        col("raw.total_jobs").alias("header_jobs"),
        "raw.jobs",
        col("raw.australian_jobs").alias("header_australian"),
        nvl2("twin", "twin.jobs", lit(0)).alias("curated_jobs"),
    )
    verdict = (
        when(isnull("jobs"), "unreadable")
        .when(~equal_null("header_jobs", "jobs"), "wrong_total")
        .when(col("header_australian") == col("curated_jobs"), "ok")
        .otherwise("curated_mismatch")
    )
    return comparison.withColumn("verdict", verdict)


def with_expiry(
    objects: DataFrame, as_of: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Add ``age_days`` (rounded down) and an ``expired`` flag for objects older than ``retention_days``."""
    if retention_days < 0:
        raise ValueError(f"the days to keep must not be negative: {retention_days}")
    age = unix_micros(timestamp_literal(as_of)) - unix_micros("last_modified")
    age_days = (age - pmod(age, lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY
    return objects.withColumns(
        {
            "age_days": age_days.cast("int"),
            "expired": age > retention_days * _MICROS_PER_DAY,
        }
    )


def payload_body(postings: Column) -> Column:
    """Serialize an array of postings as the JSON body of a push request."""
    return json.to_json_with_nulls(
        struct(lit(SERVING_TABLE_NAME).alias("table"), postings.alias("data"))
    )


def build_run_payloads(
    postings: DataFrame, chunk_size: int = POSTINGS_PER_PAYLOAD
) -> DataFrame:
    """Split each run's postings into payloads in ``record_id`` order, returning each one's metadata and ``body``."""
    entry = struct("record_id", struct(*POSTING_FIELDS).alias("posting"))
    return collect_ordered_chunks(
        postings, "run_id", ["record_id"], entry, chunk_size
    ).select(
        "run_id",
        "chunk",
        lit(SERVING_TABLE_NAME).alias("table_name"),
        size("items").cast("bigint").alias("postings"),
        array_min("items.record_id").alias("first_record_id"),
        array_max("items.record_id").alias("last_record_id"),
        payload_body(col("items.posting")).alias("body"),
    )


def wrap_as_payloads(
    postings: DataFrame, chunk_size: int = POSTINGS_PER_PAYLOAD
) -> DataFrame:
    """Wrap each chunk of consecutive ``posting`` JSON strings in a payload ``body``, without a shuffle."""

    def concat_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = pa.ListArray.from_arrays(
                [*range(0, batch.num_rows, chunk_size), batch.num_rows],
                batch["posting"],
            )
            yield pa.record_batch({"data": pc.binary_join(chunks, ",")})

    body = concat(lit(f'{{"table":"{SERVING_TABLE_NAME}","data":['), "data", lit("]}"))
    return (
        postings.select("posting")
        .mapInArrow(concat_postings, "data string")
        .select(body.alias("body"))
    )
