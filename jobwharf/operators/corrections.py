"""Corrections that keep a downstream consumer in sync when runs are re-ingested.

Sent data is tracked as ledger entries. Each entry records the number of ``copies`` of one version of a run's posting,
with negative counts for retractions. Summing a run's entries gives the consumer's current state for that run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    unix_micros,
    when,
)

from jobwharf.functions.json import to_json_with_nulls
from jobwharf.functions.text import or_empty
from jobwharf.functions.times import parse_iso
from jobwharf.operators.grouping import Size, salted_lookup_join
from jobwharf.operators.ordering import OrderedGroups
from jobwharf.schemas import POSTING_FIELDS, TEXT_FIELDS
from jobwharf.storage import write_and_read

ENTRY_SCHEMA = (
    "run_id bigint, company_path string, job_url string, job_title string, scraped_at timestamp, digest string, "
    "copies bigint"
)

_POSTING_KEYS = ["run_id", "company_path", "job_url"]
_VERSION_KEYS = [*_POSTING_KEYS, "job_title", "scraped_at", "digest"]


def content_digest(scraped_at: Column | str = "scraped_at") -> Column:
    """Return a hash identifying a posting version. Its serving rows share the hash if it has its own timestamp."""
    return md5(
        to_json(
            array(*map(or_empty, TEXT_FIELDS), unix_micros(scraped_at).cast("string"))
        )
    )


def to_entries(postings: DataFrame) -> DataFrame:
    """Convert data lake postings with a ``run_id`` to ledger entries, with the JSON payload in ``posting``."""
    scraped_at = parse_iso("scraped_at")
    return postings.select(
        *_POSTING_KEYS,
        "job_title",
        scraped_at.alias("scraped_at"),
        content_digest(scraped_at).alias("digest"),
        lit(1).cast("bigint").alias("copies"),
        to_json_with_nulls(struct(*POSTING_FIELDS)).alias("posting"),
    )


def compute_pending_entries(landed: DataFrame, sent: DataFrame) -> DataFrame:
    """Return the delta entries that bring ``sent`` in line with ``landed`` for the same runs."""
    combined = landed.unionByName(
        sent.withColumn("copies", -col("copies")), allowMissingColumns=True
    )
    deltas = combined.groupBy(*_VERSION_KEYS).agg(
        F.sum("copies").alias("copies"), F.max("posting").alias("posting")
    )
    return deltas.filter("copies != 0")


def extract_retractions(entries: DataFrame) -> DataFrame:
    """Return each retracted ``digest`` with its ``scraped_at`` and the number of ``copies`` to remove."""
    return (
        entries.filter("copies < 0")
        .groupBy("digest", "scraped_at")
        .agg((-F.sum("copies")).alias("copies"))
    )


def apply_retractions(profiles: DataFrame, retractions: DataFrame) -> DataFrame:
    """Remove the retracted copies from ``profiles``, dropping the most recently processed duplicates first."""
    retractions = write_and_read(retractions.select("digest", "copies"))
    keyed = profiles.withColumn("digest", content_digest())
    joined = salted_lookup_join(
        keyed,
        retractions,
        ["digest"],
        ["profile_id"],
        "left",
        lookup_rows=Size.of(retractions),
    )
    matched = write_and_read(joined.filter(isnotnull("copies")))
    ranked = (
        OrderedGroups.of(matched, "digest", [desc("processed_at"), "profile_id"])
        .with_number("copy")
        .rows()
    )
    retained = ranked.filter("copy > copies").select(*profiles.columns)
    return joined.filter(isnull("copies")).select(*profiles.columns).union(retained)


def diff_postings(old_entries: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Return one row per run and posting that ``new_entries`` 'added', 'retracted' or 'replaced'.

    Includes the row count, title and timestamp before and after. The title and timestamp are null for an empty side.
    """
    affected = old_entries.join(
        new_entries.select(*_POSTING_KEYS).distinct(), _POSTING_KEYS, "left_semi"
    )
    combined = affected.withColumn("before", col("copies")).unionByName(
        new_entries.withColumn("before", lit(0))
    )
    versions = combined.groupBy(*_VERSION_KEYS).agg(
        F.sum("before").alias("before"), F.sum("copies").alias("after")
    )

    def get_side_value(side: str, column: str) -> Column:
        return F.max(when(col(side) > 0, col(column)))

    rows_before = F.sum("before")
    rows_after = F.sum("after")
    return (
        versions.filter("before != after")
        .groupBy(*_POSTING_KEYS)
        .agg(
            when(rows_before == 0, "added")
            .when(rows_after == 0, "retracted")
            .otherwise("replaced")
            .alias("action"),
            rows_before.alias("rows_before"),
            rows_after.alias("rows_after"),
            get_side_value("before", "job_title").alias("old_title"),
            get_side_value("after", "job_title").alias("new_title"),
            get_side_value("before", "scraped_at").alias("old_scraped_at"),
            get_side_value("after", "scraped_at").alias("new_scraped_at"),
        )
    )
