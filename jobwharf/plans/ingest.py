"""Ingest push requests into the serving table by append or upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    input_file_name,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from jobwharf.functions.json import to_json_with_nulls
from jobwharf.functions.times import utc_month
from jobwharf.operators.normalise import to_profiles
from jobwharf.operators.serving import (
    merge_by_url,
    with_merge_actions,
    new_profile_id,
    get_latest_pushed_versions,
)
from jobwharf.schemas import PROFILE_FIELDS
from jobwharf.sinks.serving import IDENTITY, ServingTable
from jobwharf.sinks.tables import Table, new_batch_name
from jobwharf.sources import payloads
from jobwharf.storage import write_and_read


def quarantine_table(spark: SparkSession, quarantine_dir: str) -> Table:
    """Return the table of rejected entries, each with its source request, position, reason and raw text."""
    return Table(spark, quarantine_dir, payloads.REJECTED_SCHEMA)


def _build_pushed_profiles(entries: DataFrame) -> DataFrame:
    return to_profiles(
        payloads.select_accepted_postings(entries), col("received_at")
    ).drop("received_at")


def _build_profiles_to_append(entries: DataFrame, batch: str) -> DataFrame:
    return _build_pushed_profiles(entries).withColumn(
        "profile_id", new_profile_id(lit(batch), "request_id", "position")
    )


def store_entries(
    entries: DataFrame, serving_dir: str, quarantine_dir: str, batch: str
) -> None:
    """Append the accepted postings from ``parse_requests`` and quarantine the rest. Idempotent per ``batch`` name."""
    spark = entries.sparkSession
    ServingTable(spark, serving_dir).append(
        _build_profiles_to_append(entries, batch), batch
    )
    quarantine_table(spark, quarantine_dir).append(
        payloads.select_rejected_entries(entries), batch
    )


def store_correction(
    entries: DataFrame,
    retractions: DataFrame,
    serving_dir: str,
    quarantine_dir: str,
    batch: str,
) -> None:
    """Like ``store_entries``, but append the postings and apply ``retractions`` in a single commit.

    The serving table is written last because its commit marks the batch as complete.
    """
    spark = entries.sparkSession
    quarantine_table(spark, quarantine_dir).append(
        payloads.select_rejected_entries(entries), batch
    )
    ServingTable(spark, serving_dir).retract(
        retractions, batch, _build_profiles_to_append(entries, batch)
    )


def ingest_requests(
    requests: DataFrame, serving_dir: str, quarantine_dir: str, batch: str | None = None
) -> DataFrame:
    """Append all accepted postings, including duplicates, and return the response to each request.

    Pass a ``batch`` name to make the call idempotent: a second call with that name stores nothing new.
    """
    entries = write_and_read(payloads.parse_requests(requests))
    store_entries(entries, serving_dir, quarantine_dir, batch or new_batch_name())
    return payloads.build_responses(entries)


def upsert_requests(
    requests: DataFrame,
    serving_dir: str,
    quarantine_dir: str,
    base_profiles: DataFrame | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Upsert pushed postings into the serving table, deduplicate it by URL, and return the merge action per URL.

    Only changed month partitions are rewritten, unless ``base_profiles`` is passed to replace the table's current rows
    as the merge base. Pushed or stored rows without a URL are quarantined, idempotently per ``batch`` name. The
    previous table version stays visible until the merge completes.
    """
    spark = requests.sparkSession
    table = ServingTable(spark, serving_dir)
    entries = write_and_read(payloads.parse_requests(requests))
    pushed = _build_pushed_profiles(entries)
    versions = pushed.unionByName(
        table.read_with_origin() if base_profiles is None else base_profiles,
        allowMissingColumns=True,
    )
    quarantine_table(spark, quarantine_dir).append(
        _get_unmergeable_entries(entries, versions), batch
    )

    merged = write_and_read(merge_by_url(versions.select(*IDENTITY, "job_title")))
    merged_with_ids = merged.withColumn(
        "new_id", coalesce("stored_id", new_profile_id("job_url"))
    )
    if base_profiles is None:
        table.merge_chosen(pushed, merged_with_ids)
    else:
        table.replace_with_chosen(versions, merged_with_ids)
    output_columns = [
        "job_url",
        "action",
        "job_title",
        "company_name",
        "location",
        "scraped_at",
    ]
    return merged.select(
        *output_columns,
        col("stored_id").alias("profile_id"),
        _null_unless_pushed("request_id"),
    )


def _null_unless_pushed(name: str) -> Column:
    return when(isnull("profile_id"), col(name)).alias(name)


def _get_unmergeable_entries(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the rejected entries plus any versions that lack a URL, which is the merge key."""
    content = to_json_with_nulls(struct("profile_id", *PROFILE_FIELDS))
    missing_url = versions.filter("job_url is null or job_url = ''")
    no_url_entries = missing_url.select(
        _null_unless_pushed("request_id"),
        _null_unless_pushed("position"),
        lit("no_url"),
        content,
    )
    return payloads.select_rejected_entries(entries).union(no_url_entries)


def merge_requests(
    requests: DataFrame, serving_dir: str, quarantine_dir: str, batch: str | None = None
) -> DataFrame:
    """Incrementally merge pushed postings by URL and return the merge action for each pushed URL.

    Unlike ``upsert_requests``, this looks up only the pushed URLs. An update rewrites the month partitions containing
    its URL, an insert rewrites none, and a push with no changes is a no-op. Existing duplicates of a URL remain until
    that URL is updated. The resulting table does not depend on request order or batching.
    """
    spark = requests.sparkSession
    table = ServingTable(spark, serving_dir)
    entries = write_and_read(payloads.parse_requests(requests))
    pushed = _build_pushed_profiles(entries)
    rejected = _get_unmergeable_entries(
        entries, pushed.withColumn("profile_id", lit(None).cast("bigint"))
    )
    quarantine_table(spark, quarantine_dir).append(rejected, batch)

    latest_versions = get_latest_pushed_versions(pushed)
    merge_actions = write_and_read(
        with_merge_actions(latest_versions, table.with_urls(latest_versions))
    )
    upserts = merge_actions.filter("action != 'kept'")
    if not upserts.isEmpty():
        table.replace_urls(upserts, batch)
    return merge_actions.select(
        "job_url",
        "action",
        "request_id",
        "position",
        "scraped_at",
        "profile_id",
        "stored_rows",
    )


def upsert_with_partition_stats(
    requests: DataFrame, serving_dir: str, quarantine_dir: str
) -> DataFrame:
    """Run ``upsert_requests`` and return each month's row counts before and after, and whether it was rewritten."""
    table = ServingTable(requests.sparkSession, serving_dir)

    def get_partition_stats(stage: str) -> DataFrame:
        files = table.read().select(
            utc_month("scraped_at").alias("scrape_month"),
            input_file_name().alias("file"),
        )
        return files.groupBy("scrape_month").agg(
            count("*").alias(f"rows_{stage}"), F.min("file").alias(stage)
        )

    stats_before = get_partition_stats("before")
    upsert_requests(requests, serving_dir, quarantine_dir)
    return (
        stats_before.unionByName(get_partition_stats("after"), allowMissingColumns=True)
        .groupBy("scrape_month")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_before", "rows_after")
            ),
            (~F.max("before").eqNullSafe(F.max("after"))).alias("rewritten"),
        )
    )
