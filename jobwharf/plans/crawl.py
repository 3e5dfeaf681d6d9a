"""Crawl jobs that load stored pages into the lake, the serving table or an export."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from jobwharf.functions.json import to_json_with_nulls
from jobwharf.functions.times import format_iso, to_epoch_seconds
from jobwharf.operators.classify import (
    KnownSlugs,
    classify_by_company,
    inline_slugs,
    known_slugs_to_df,
    mentions_region,
)
from jobwharf.operators.corrections import diff_postings
from jobwharf.operators.discovery import extract_directory_entries, discover_boards
from jobwharf.operators.extraction import crawl_directory_postings, crawl_main_postings
from jobwharf.operators.lake import document_key
from jobwharf.operators.pages import extract_board_pages, is_board_candidate
from jobwharf.plans.landing import (
    land_runs,
    push_curated_postings,
    filter_by_runs,
    get_pending_rows,
    run_log_table,
    run_version_aggregates,
    read_zone_lines,
)
from jobwharf.schemas import DIRECTORY_TEXT_FIELDS, string_columns_ddl
from jobwharf.sinks.documents import parse_items, write_documents
from jobwharf.sinks.landing import list_ledger_batches, read_ledger
from jobwharf.sinks.serving import ServingTable
from jobwharf.sources.lake import EXPORT_ZONE
from jobwharf.storage import write_and_read
from jobwharf.streaming.ingest import ingest_landed_payloads
from jobwharf.vocabulary import BOARD_HOST, KNOWN_COMPANIES

_EXPORTED_POSTING = f"run_id bigint, slug string, {string_columns_ddl(DIRECTORY_TEXT_FIELDS)}, scraped_at double"


def crawl_to_lake(
    fetches: DataFrame,
    lake_dir: str,
    push_dir: str | None = None,
    known: KnownSlugs = KNOWN_COMPANIES,
    host: str = BOARD_HOST,
) -> DataFrame:
    """Run the daily job: discover each run's companies, then extract, classify and land their postings.

    A run that has already landed is skipped unless ``fetches`` has late-arriving rows for it, in which case it is
    reprocessed in full. If ``push_dir`` is set, curated postings that have not been pushed yet are written there as
    payloads. Returns one row per run in the lake.
    """
    spark = fetches.sparkSession
    pending = get_pending_rows(fetches, "fetch_id", lake_dir)
    if pending is not None:
        slugs = known_slugs_to_df(spark, known)
        boards = write_and_read(discover_boards(pending, slugs, host))
        postings = crawl_main_postings(pending, boards).withColumn(
            "scraped_at", format_iso("scraped_at")
        )
        postings = _classified(write_and_read(postings), known)
        land_runs(
            postings,
            _describe_runs(pending, slugs, boards, postings),
            ["company_path", "position"],
            lake_dir,
        )
    if push_dir:
        push_curated_postings(spark, lake_dir, push_dir)
    run_log = (
        run_log_table(spark, lake_dir)
        .read()
        .withColumnRenamed("run_time", "started_at")
    )
    return run_log.select(
        "run_id", "started_at", "companies", "total_jobs", "australian_jobs"
    )


def _classified(postings: DataFrame, known: KnownSlugs) -> DataFrame:
    """Classify postings by company. A large ``known`` set needs a join, so materialize it to avoid recomputation."""
    slugs = inline_slugs(known)
    if slugs is None:
        return write_and_read(classify_by_company(postings, known))
    return classify_by_company(postings, slugs)


def _describe_runs(
    fetches: DataFrame, known: DataFrame, boards: DataFrame, postings: DataFrame
) -> DataFrame:
    """Summarize each run. ``companies`` counts known and linked companies; one is processed if its board was fetched."""
    processed_slug = when(isnotnull("job_urls"), col("slug")).alias("processed")
    combined = (
        fetches.select("run_id", "fetch_id", "fetched_at")
        .unionByName(
            boards.select("run_id", "is_known", processed_slug),
            allowMissingColumns=True,
        )
        .unionByName(
            postings.select("run_id", "is_australian"), allowMissingColumns=True
        )
    )
    runs = combined.groupBy("run_id").agg(
        *run_version_aggregates("fetch_id"),
        F.min("fetched_at").alias("run_time"),
        count_if(~col("is_known")).alias("discovered"),
        sort_array(collect_set("processed")).alias("companies_processed"),
        count("is_australian").alias("total_jobs"),
        count_if("is_australian").alias("australian_jobs"),
    )
    return runs.withColumn(
        "companies", col("discovered") + known.agg(count_distinct("slug")).scalar()
    )


def crawl_to_serving(
    fetches: DataFrame,
    lake_dir: str,
    push_dir: str,
    serving_dir: str,
    quarantine_dir: str,
    run_time: datetime,
    known: KnownSlugs = KNOWN_COMPANIES,
    host: str = BOARD_HOST,
) -> DataFrame:
    """Load stored pages through the lake and push stages into the serving table, and return that table.

    Each stage tracks what it has consumed from the previous one, so the job can resume after an interruption
    at any point. Late-arriving fetches produce the same table as a single run over all fetches.
    """
    spark = fetches.sparkSession
    crawl_to_lake(fetches, lake_dir, push_dir, known, host)
    ingest_landed_payloads(spark, push_dir, serving_dir, quarantine_dir, run_time)
    return ServingTable(spark, serving_dir).read().drop("profile_id")


def correct_late_fetches(
    late: DataFrame,
    stored: DataFrame,
    lake_dir: str,
    push_dir: str,
    serving_dir: str,
    quarantine_dir: str,
    run_time: datetime,
    known: KnownSlugs = KNOWN_COMPANIES,
    host: str = BOARD_HOST,
) -> DataFrame:
    """Run the correction job: ingest fetches that arrived after their runs were served, and return the changes.

    ``stored`` holds all earlier fetches and may also include the ``late`` ones. Only runs with a late fetch are
    reprocessed, and only months with a superseded posting are rewritten. Returns the ``diff_postings`` output for
    the changes this call applied to the serving table. Changes from an interrupted call are reported by the next
    one, and a replay reports none.
    """
    spark = late.sparkSession
    fetches = late.select(*stored.columns)
    affected_fetches = filter_by_runs(
        stored, "fetch_id", late.select("run_id").distinct()
    )
    if affected_fetches is not None:
        fetches = affected_fetches.unionByName(
            write_and_read(fetches.join(affected_fetches, "fetch_id", "left_anti"))
        )
    crawl_to_lake(fetches, lake_dir, push_dir, known, host)
    ingested_batches = ingest_landed_payloads(
        spark, push_dir, serving_dir, quarantine_dir, run_time
    )
    previous_batches = sorted(
        set(list_ledger_batches(spark, push_dir, "postings")) - set(ingested_batches)
    )
    return diff_postings(
        *(
            read_ledger(spark, push_dir, "postings", batches)
            for batches in (previous_batches, ingested_batches)
        )
    )


class DirectoryExport(NamedTuple):
    """The postings read back from the export, and the ``found`` and ``kept`` counts per run and company."""

    postings: DataFrame
    companies: DataFrame


def export_directory_crawl(
    fetches: DataFrame,
    export_dir: str,
    company: str | None = None,
    host: str = BOARD_HOST,
) -> DirectoryExport:
    """Run the directory crawl job: export postings that mention the region, for one company or all companies.

    Each run is written as one JSON array under ``exports`` in ``export_dir``, overwriting its previous export.
    """
    if company is None:
        companies = write_and_read(extract_directory_entries(fetches, host))
    else:
        companies = fetches.select("run_id", lit(company).alias("slug")).distinct()
    pages = extract_board_pages(
        fetches.filter(is_board_candidate(companies, host)), host
    )
    boards = write_and_read(companies.join(pages, ["run_id", "slug"]))
    crawled_postings = write_and_read(
        crawl_directory_postings(fetches, boards).withColumn(
            "is_kept", mentions_region()
        )
    )

    posting = struct(
        "run_id",
        "slug",
        *DIRECTORY_TEXT_FIELDS,
        to_epoch_seconds("scraped_at").alias("scraped_at"),
    )
    key = document_key(EXPORT_ZONE, "results").alias("object_key")
    prefixes = fetches.select("run_id").distinct().select(key, lit("[").alias("head"))
    items = crawled_postings.filter("is_kept").select(
        key, "slug", "position", to_json_with_nulls(posting).alias("item")
    )
    write_documents(prefixes, items, ["slug", "position"], export_dir)

    counts = crawled_postings.groupBy("run_id", "slug").agg(
        count("*").alias("found"), count_if("is_kept").alias("kept")
    )
    report = (
        companies.select("run_id", "slug")
        .distinct()
        .join(counts, ["run_id", "slug"], "left")
        .fillna(0)
    )
    exported = parse_items(
        read_zone_lines(fetches.sparkSession, export_dir, EXPORT_ZONE),
        _EXPORTED_POSTING,
    )
    return DirectoryExport(exported.select("item.*"), report)
