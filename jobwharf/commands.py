"""CLI commands. Each takes a SparkSession and scalar options, and returns the job's result as a DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobwharf import storage
from jobwharf.operators.classify import KnownSlugs
from jobwharf.operators.lake import RETENTION_DAYS, with_expiry
from jobwharf.operators.listing import PAGE_SIZE, Search, get_listing_page
from jobwharf.operators.serving import serving_stats
from jobwharf.plans import (
    analysis,
    compaction,
    crawl,
    housekeeping,
    ingest,
    learning,
    monitoring,
)
from jobwharf.plans.lake import expire_folder, expire_objects, load_lake
from jobwharf.plans.landing import land_raw_postings, push_raw_postings
from jobwharf.plans.replay import replay_lake
from jobwharf.plans.salvage import salvage_lake
from jobwharf.plans.serving import backfill_from_lake, export_pages, rewrite_table
from jobwharf.queries.catalogue import all_queries
from jobwharf.sinks.newest import NewestIndex
from jobwharf.sinks.serving import ServingTable
from jobwharf.sources.lake import CURATED_ZONE, read_documents
from jobwharf.sources.objects import list_objects
from jobwharf.sources.tables import read_table, stream_table
from jobwharf.streaming import postings as posting_streams
from jobwharf.streaming.crawl import LinkFetchMatcher
from jobwharf.streaming.ingest import (
    ingest_landed_payloads,
    ingest_request_stream,
    merge_request_stream,
)
from jobwharf.streaming.lake import IncrementalLoad
from jobwharf.streaming.logs import RunMonitor, maintain_log_windows
from jobwharf.vocabulary import BOARD_HOST, KNOWN_COMPANIES

COMMANDS: dict[str, Callable[..., DataFrame]] = {}


def command(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    COMMANDS[job.__name__.replace("_", "-")] = job
    return job


def _load_known_companies(spark: SparkSession, data: str) -> KnownSlugs:
    has_table = storage.exists(spark, f"{data}/known_companies.parquet")
    return read_table(spark, data, "known_companies") if has_table else KNOWN_COMPANIES


@command
def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a predefined query on the input tables."""
    return all_queries()[name](spark, data)


@command
def crawl_to_lake(
    spark: SparkSession,
    data: str,
    lake: str,
    landing: str | None = None,
    host: str = BOARD_HOST,
) -> DataFrame:
    """Extract postings from new crawl runs, land them in the lake and optionally push them."""
    return crawl.crawl_to_lake(
        read_table(spark, data, "crawl_pages"),
        lake,
        landing,
        _load_known_companies(spark, data),
        host,
    )


@command
def crawl_to_serving(
    spark: SparkSession,
    data: str,
    lake: str,
    landing: str,
    serving: str,
    quarantine: str,
    as_of: datetime,
    host: str = BOARD_HOST,
) -> DataFrame:
    """Process new crawl runs end to end into the serving table."""
    fetches = read_table(spark, data, "crawl_pages")
    return crawl.crawl_to_serving(
        fetches,
        lake,
        landing,
        serving,
        quarantine,
        as_of,
        _load_known_companies(spark, data),
        host,
    )


@command
def correct_late_fetches(
    spark: SparkSession,
    late: str,
    data: str,
    lake: str,
    landing: str,
    serving: str,
    quarantine: str,
    as_of: datetime,
    host: str = BOARD_HOST,
) -> DataFrame:
    """Apply late-arriving fetches to the lake and the serving table, and list the postings that changed."""
    fetches = (
        read_table(spark, input_dir, "crawl_pages") for input_dir in (late, data)
    )
    return crawl.correct_late_fetches(
        *fetches,
        lake,
        landing,
        serving,
        quarantine,
        as_of,
        _load_known_companies(spark, data),
        host,
    )


@command
def export_directory(
    spark: SparkSession,
    data: str,
    output: str,
    slug: str | None = None,
    host: str = BOARD_HOST,
) -> DataFrame:
    """Export Australian postings from the company directory crawl, and count them per company."""
    return crawl.export_directory_crawl(
        read_table(spark, data, "crawl_pages"), output, slug, host
    ).companies


@command
def land_postings(spark: SparkSession, data: str, lake: str) -> DataFrame:
    """Write the raw postings to the lake as raw and curated documents."""
    return land_raw_postings(
        read_table(spark, data, "raw_postings"),
        lake,
        _load_known_companies(spark, data),
    )


@command
def push_postings(
    spark: SparkSession, data: str, landing: str, batch: str
) -> DataFrame:
    """Write the Australian raw postings to a landing directory as payloads."""
    return push_raw_postings(
        read_table(spark, data, "raw_postings"),
        landing,
        batch,
        _load_known_companies(spark, data),
    )


@command
def load_all_files(
    spark: SparkSession, lake: str, output: str, quarantine: str
) -> DataFrame:
    """Load all lake documents into a postings table."""
    return load_lake(spark, lake, output, quarantine)


@command
def salvage_files(
    spark: SparkSession, lake: str, postings: str, quarantine: str, output: str
) -> DataFrame:
    """Recover complete postings from a load's truncated files into a table, and report on each quarantined file."""
    return salvage_lake(spark, lake, postings, quarantine, output).files


@command
def load_new_files(spark: SparkSession, lake: str, output: str) -> DataFrame:
    """Incrementally append postings from new raw lake files to a table, then exit."""
    loader = IncrementalLoad(spark, output)
    loader.load_new_files(lake)
    return loader.file_summary()


@command
def reload_changed_files(spark: SparkSession, lake: str, output: str) -> DataFrame:
    """Like load-new-files, but also replace postings from raw files overwritten since they were loaded."""
    loader = IncrementalLoad(spark, output)
    loader.reload_changed_files(lake)
    return loader.file_summary()


@command
def compact_files(spark: SparkSession, lake: str, output: str) -> DataFrame:
    """Compact the lake's files into a new lake with one document per zone and month, and report their provenance."""
    compacted = compaction.CompactedLake(spark, output)
    compacted.update(lake)
    return compacted.provenance.read()


@command
def replay(
    spark: SparkSession,
    data: str,
    lake: str,
    output: str,
    serving: str,
    as_of: datetime,
) -> DataFrame:
    """Rebuild the curated zone and the serving table from the raw zone, using the current known companies."""
    return replay_lake(
        spark,
        lake,
        _load_known_companies(spark, data),
        f"{output}/curated",
        serving,
        f"{output}/quarantine",
        as_of,
    )


@command
def expire_files(
    spark: SparkSession,
    output: str,
    as_of: datetime,
    lake: str | None = None,
    data: str | None = None,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Maintain a copy of a --lake directory, or of the archived lake in --data, excluding expired files."""
    if bool(lake) == bool(data):
        raise ValueError("give either a lake or a data folder")
    if lake:
        return expire_folder(spark, lake, output, as_of, keep_days)
    return expire_objects(
        read_table(spark, data, "lake_objects"), output, as_of, keep_days
    )


@command
def purge_expired(
    spark: SparkSession,
    lake: str,
    postings: str,
    output: str,
    as_of: datetime,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Copy the lake, delete the copy's expired files and their loaded postings, and count the URLs that are lost."""
    result = housekeeping.enforce_retention(
        spark, lake, postings, output, as_of, keep_days
    )
    return result.report.withColumn("working_folder", lit(result.lake.folder))


@command
def list_expired(
    spark: SparkSession, lake: str, as_of: datetime, keep_days: int = RETENTION_DAYS
) -> DataFrame:
    """List the lake's expired files for external cleanup."""
    return (
        with_expiry(list_objects(spark, lake), as_of, keep_days)
        .filter("expired")
        .drop("expired")
    )


@command
def ingest_requests(
    spark: SparkSession,
    data: str,
    serving: str,
    quarantine: str,
    batch: str | None = None,
) -> DataFrame:
    """Append postings from push requests to the serving table."""
    return ingest.ingest_requests(
        read_table(spark, data, "push_requests"), serving, quarantine, batch
    )


@command
def ingest_landing(
    spark: SparkSession, landing: str, serving: str, quarantine: str, as_of: datetime
) -> DataFrame:
    """Append postings from new payloads in a landing directory to the serving table."""
    ingest_landed_payloads(spark, landing, serving, quarantine, as_of)
    return ServingTable(spark, serving).read()


@command
def upsert_requests(
    spark: SparkSession,
    data: str,
    serving: str,
    quarantine: str,
    batch: str | None = None,
) -> DataFrame:
    """Upsert postings from push requests into the serving table by URL."""
    return ingest.upsert_requests(
        read_table(spark, data, "push_requests"), serving, quarantine, batch=batch
    )


@command
def merge_requests(
    spark: SparkSession,
    data: str,
    serving: str,
    quarantine: str,
    batch: str | None = None,
) -> DataFrame:
    """Merge a small batch of push requests into a large serving table, looking up only the incoming URLs."""
    return ingest.merge_requests(
        read_table(spark, data, "push_requests"), serving, quarantine, batch
    )


@command
def backfill(
    spark: SparkSession, lake: str, serving: str, quarantine: str, as_of: datetime
) -> DataFrame:
    """Backfill the serving table with missing postings from the lake's curated zone."""
    return backfill_from_lake(
        read_documents(spark, lake, [CURATED_ZONE]), serving, quarantine, as_of
    )


@command
def rewrite_serving(
    spark: SparkSession, serving: str, data: str | None = None
) -> DataFrame:
    """Cluster the serving table for fast reads. With --data, populate it from job_profiles instead."""
    profiles = (
        read_table(spark, data, "job_profiles")
        if data
        else ServingTable(spark, serving).read_with_origin()
    )
    return rewrite_table(profiles, serving)


@command
def list_superseded(spark: SparkSession, serving: str) -> DataFrame:
    """List the serving table's superseded directories for external cleanup."""
    return spark.createDataFrame(
        list(zip(ServingTable(spark, serving).superseded())), "folder string"
    )


@command
def list_jobs(
    spark: SparkSession,
    serving: str,
    limit: int = PAGE_SIZE,
    skip: int = 0,
    company: str = "",
    location: str = "",
) -> DataFrame:
    """Return one page of the serving table, newest first."""
    table = ServingTable(spark, serving)
    return get_listing_page(
        table.read(), Search(limit, skip, company, location), table.read
    ).orderBy("position")


@command
def newest_jobs(
    spark: SparkSession,
    serving: str,
    index: str,
    dimension: str = "all",
    label: str | None = None,
) -> DataFrame:
    """Read the newest page of profiles, overall or for one company or location, from the follow-newest index."""
    version = ServingTable(spark, serving).version()
    return (
        NewestIndex(spark, f"{index}/version-{version}")
        .page(dimension, label)
        .orderBy("position")
    )


@command
def stats(spark: SparkSession, serving: str) -> DataFrame:
    """Return the serving table's totals and its top companies and locations."""
    return serving_stats(ServingTable(spark, serving).read()).orderBy(
        "dimension", "rank"
    )


@command
def export_serving(spark: SparkSession, serving: str, output: str) -> DataFrame:
    """Export the serving table as JSON Lines with page numbers."""
    return export_pages(ServingTable(spark, serving).read(), output)


@command
def analyse(spark: SparkSession, data: str, output: str, as_of: datetime) -> DataFrame:
    """Write the analysis report and chart data for the raw postings."""
    return analysis.analyse_postings(
        read_table(spark, data, "raw_postings"), output, as_of
    )


@command
def analyse_sources(
    spark: SparkSession, data: str, lake: str, output: str, as_of: datetime
) -> DataFrame:
    """Write an analysis report for each lake zone and for the key-value table."""
    objects = read_documents(spark, lake)
    records = read_table(spark, data, "kv_records")
    return analysis.analyse_sources(objects, records, output, as_of)


@command
def monitor(
    spark: SparkSession, data: str, lake: str, output: str, as_of: datetime
) -> DataFrame:
    """Write the monitoring report for the logs, lake and key-value table."""
    read_logs, read_records = (
        partial(read_table, spark, data, name)
        for name in ("crawler_logs", "kv_records")
    )
    return monitoring.monitor(
        spark,
        read_logs,
        partial(list_objects, spark, lake),
        read_records,
        output,
        as_of,
    )


@command
def daily_alerts(
    spark: SparkSession, data: str, lake: str, serving: str, output: str
) -> DataFrame:
    """Maintain a table of daily alerts for problems with runs, files or loads."""
    logs = read_table(spark, data, "crawler_logs")
    profiles = ServingTable(spark, serving).read()
    return monitoring.record_daily_alerts(
        logs, list_objects(spark, lake), profiles, output
    )


@command
def train_region(
    spark: SparkSession, data: str, model: str, test_from: datetime
) -> DataFrame:
    """Train and save a classifier that predicts whether a job is Australian."""
    postings, labels = (
        read_table(spark, data, name) for name in ("raw_postings", "region_labels")
    )
    return learning.train_region_classifier(postings, labels, model, test_from)


@command
def train_department(
    spark: SparkSession, data: str, model: str, test_from: datetime
) -> DataFrame:
    """Train and save a classifier that predicts a job's department."""
    return learning.train_department_classifier(
        read_table(spark, data, "raw_postings"), model, test_from
    )


@command
def apply_model(spark: SparkSession, data: str, model: str) -> DataFrame:
    """Classify the raw postings with a saved model."""
    return learning.apply_model(read_table(spark, data, "raw_postings"), model)


@command
def follow_requests(
    spark: SparkSession,
    data: str,
    serving: str,
    quarantine: str,
    state: str,
    every: str | None = None,
) -> DataFrame:
    """Stream new push requests and append their postings to the serving table."""
    ingest_request_stream(
        stream_table(spark, data, "push_requests"), serving, quarantine, state, every
    )
    return ServingTable(spark, serving).read()


@command
def follow_merges(
    spark: SparkSession,
    data: str,
    serving: str,
    quarantine: str,
    state: str,
    every: str | None = None,
) -> DataFrame:
    """Stream new push requests and upsert their postings into the serving table by URL."""
    merge_request_stream(
        stream_table(spark, data, "push_requests"), serving, quarantine, state, every
    )
    return ServingTable(spark, serving).read()


@command
def follow_postings(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain a table with the latest record for each posting."""
    return posting_streams.maintain_current_postings(
        stream_table(spark, data, "raw_postings"), output, every
    )


@command
def follow_searches(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain a table of notifications for postings that match saved searches."""
    postings = stream_table(spark, data, "raw_postings")
    requests = read_table(spark, data, "listing_requests")
    return posting_streams.maintain_notifications(postings, requests, output, every)


@command
def follow_counts(
    spark: SparkSession, serving: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain profile counts per company and location. Restart the stream after existing rows change."""
    version, profiles = ServingTable(spark, serving).follow()
    return posting_streams.maintain_serving_counts(
        profiles, f"{output}/version-{version}", every
    )


@command
def follow_newest(
    spark: SparkSession, serving: str, index: str, every: str | None = None
) -> DataFrame:
    """Maintain an index of the newest page per company and location. Restart the stream after existing rows change."""
    version, profiles = ServingTable(spark, serving).follow()
    return posting_streams.maintain_newest_index(
        profiles, f"{index}/version-{version}", every
    )


@command
def follow_logs(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain a table of run event counts over a trailing 24-hour window."""
    return maintain_log_windows(
        stream_table(spark, data, "crawler_logs"), output, every
    )


@command
def follow_runs(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain a table of runs that failed or timed out."""
    return RunMonitor(spark, output).follow(
        stream_table(spark, data, "crawler_logs"), every
    )


@command
def follow_links(
    spark: SparkSession,
    data: str,
    output: str,
    every: str | None = None,
    host: str = BOARD_HOST,
) -> DataFrame:
    """Maintain a table of job links matched to their fetches."""
    return LinkFetchMatcher(spark, output, host).follow(
        stream_table(spark, data, "crawl_pages"), every
    )
