"""Tables updated incrementally from streams of postings and profiles.

These tables accept arbitrarily late rows, so none uses a watermark. Only the counts are stateful, with one
state entry per company and location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jobwharf.functions.text import is_filled
from jobwharf.operators.grouping import Size, salted_lookup_join
from jobwharf.operators.history import SIGHTING_ORDER, get_latest_sightings
from jobwharf.operators.listing import parse_requests
from jobwharf.operators.searches import match_patterns, searchable_values
from jobwharf.operators.serving import compute_dimension_counts
from jobwharf.schemas import TEXT_FIELDS, string_columns_ddl
from jobwharf.sinks.newest import NewestIndex
from jobwharf.sinks.tables import KeyedTable
from jobwharf.storage import write_and_read
from jobwharf.streaming.batches import run_batches, run_stateful


def current_postings(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the table holding the latest sighting of each URL."""
    text_columns_ddl = string_columns_ddl(
        name for name in TEXT_FIELDS if name != "job_url"
    )
    schema = (
        f"job_url string, record_id bigint, {text_columns_ddl}, scraped_at timestamp"
    )
    return KeyedTable(spark, table_dir, schema, ["job_url"], SIGHTING_ORDER)


def maintain_current_postings(
    postings: DataFrame, table_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert postings into ``current_postings``. The table selects the latest row, so the stream is stateless."""
    table = current_postings(postings.sparkSession, table_dir)
    run_batches(
        postings,
        f"{table_dir}/_state",
        lambda batch_df, batch_name: table.upsert(
            get_latest_sightings(batch_df), batch_name
        ),
        every,
    )
    return table.read()


def serving_counts(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the table of profile counts and latest scrape times per company, per location and overall."""
    schema = "dimension string, label string, jobs bigint, latest_scrape timestamp"
    return KeyedTable(spark, table_dir, schema, ["dimension", "label"])


def maintain_serving_counts(
    profiles: DataFrame, table_dir: str, every: str | None = None
) -> DataFrame:
    """Keep ``serving_counts`` up to date, writing only the counts that a batch changed."""
    table = serving_counts(profiles.sparkSession, table_dir)
    if not table.exists():
        initial_counts_sql = "select 'all' as dimension, string(null) as label, 0L as jobs, timestamp(null) as latest_scrape"
        table.upsert(profiles.sparkSession.sql(initial_counts_sql), "start")
    run_stateful(
        compute_dimension_counts(profiles), f"{table_dir}/_state", table.upsert, every
    )
    return table.read()


def maintain_newest_index(
    profiles: DataFrame, index_dir: str, every: str | None = None
) -> DataFrame:
    """Keep a ``NewestIndex`` up to date with a stream of appended profiles."""
    index = NewestIndex(profiles.sparkSession, index_dir)
    run_batches(profiles, f"{index_dir}/_state", index.add, every)
    return index.read()


def notifications(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the table with one notification per saved search and matching URL. Consumers handle delivery."""
    schema = "listing_id bigint, job_url string, first_landed_at timestamp"
    return KeyedTable(
        spark,
        table_dir,
        schema,
        ["listing_id", "job_url"],
        ["first_landed_at"],
        first_wins=True,
    )


def maintain_notifications(
    postings: DataFrame, requests: DataFrame, table_dir: str, every: str | None = None
) -> DataFrame:
    """Keep ``notifications`` up to date for listing requests with at least one pattern and no invalid patterns."""
    searches = parse_requests(requests).filter(
        "patterns_valid and (patterns.company != '' or patterns.location != '')"
    )
    searches = write_and_read(searches.select("listing_id", "patterns"))
    table = notifications(postings.sparkSession, table_dir)
    search_size = Size.of(searches)

    def upsert_notifications(batch_df: DataFrame, batch_name: str) -> None:
        first_landed_at = F.min("first_landed_at").alias("first_landed_at")
        batch_postings = write_and_read(
            batch_df.groupBy("values", "job_url").agg(first_landed_at)
        )
        matches = match_patterns(searches, batch_postings)
        matches = salted_lookup_join(
            matches,
            searches,
            ["patterns"],
            spread_by=["values"],
            lookup_rows=search_size,
        )
        matches = write_and_read(matches.select("values", "listing_id"))
        matched_postings = salted_lookup_join(
            batch_postings,
            matches,
            ["values"],
            spread_by=["job_url"],
            lookup_rows=Size.of(matches),
        )
        table.upsert(
            matched_postings.groupBy("listing_id", "job_url").agg(first_landed_at),
            batch_name,
        )

    landed_at = col("landed_at").alias("first_landed_at")
    searchable_postings = postings.filter(is_filled("job_url")).select(
        "job_url", searchable_values(), landed_at
    )
    run_batches(searchable_postings, f"{table_dir}/_state", upsert_notifications, every)
    return table.read()
