"""Land each run's postings in the lake and publish postings as push payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    when,
)

from jobwharf import storage
from jobwharf.functions.json import to_json_with_nulls
from jobwharf.functions.times import format_iso, parse_iso
from jobwharf.operators.classify import KnownSlugs, classify_by_company
from jobwharf.operators.corrections import to_entries, compute_pending_entries
from jobwharf.operators.grouping import salted_lookup_join
from jobwharf.operators.lake import (
    document_key,
    parse_run_id,
    build_run_payloads,
    wrap_as_payloads,
)
from jobwharf.schemas import POSTING_FIELDS, string_columns_ddl
from jobwharf.sinks.documents import (
    build_envelope_prefix,
    parse_headers,
    parse_items,
    read_lines,
    write_documents,
)
from jobwharf.sinks.landing import (
    LEDGER_SCHEMAS,
    list_ledger_batches,
    numbered_batch_name,
    read_ledger,
    write_payloads,
)
from jobwharf.sinks.tables import KeyedTable, new_batch_name
from jobwharf.sources.lake import CURATED_ZONE, RAW_ZONE
from jobwharf.vocabulary import KNOWN_COMPANIES

# Maximum number of documents to read by explicit path. Above this, the whole zone is scanned.
NAMED_FILES = 1_000

_RUN_LOG = (
    f"{LEDGER_SCHEMAS['runs']}, run_time timestamp, companies bigint, companies_processed array<string>, total_jobs bigint, "
    "australian_jobs bigint, raw_file string, curated_file string"
)
_HEADER = "scraped_at string, total_jobs bigint, australian_jobs bigint, companies_processed array<string>"


def run_log_table(spark: SparkSession, lake_dir: str) -> KeyedTable:
    """Return the table of landed runs and their file keys. A key is null if the run has no such file."""
    return KeyedTable(spark, f"{lake_dir}/_run_log", _RUN_LOG, ["run_id"])


def run_version_aggregates(id_column: str) -> list[Column]:
    """Return the row count and max ID aggregates used to detect new input rows for a run."""
    return [F.count(id_column).alias("input_rows"), F.max(id_column).alias("last_id")]


def get_pending_rows(
    rows: DataFrame, id_column: str, lake_dir: str
) -> DataFrame | None:
    """Return all rows of runs that are new or have gained rows since landing, or None if there are no such runs."""
    run_log = run_log_table(rows.sparkSession, lake_dir)
    if not run_log.exists():
        return rows
    landed = run_log.read().select(
        "run_id", struct("input_rows", "last_id").alias("landed")
    )
    versions = (
        rows.groupBy("run_id")
        .agg(*run_version_aggregates(id_column))
        .join(landed, "run_id", "left")
    )
    pending_runs = versions.filter(
        "landed is null or input_rows > landed.input_rows or last_id > landed.last_id"
    )
    return filter_by_runs(rows, id_column, pending_runs)


def filter_by_runs(
    rows: DataFrame, id_column: str, runs: DataFrame
) -> DataFrame | None:
    """Return the rows whose ``run_id`` is in ``runs``, or None if ``runs`` is empty. ``runs`` must be distinct."""
    runs = storage.write_and_read(runs.select("run_id"))
    count, min_id, max_id = runs.agg(
        F.count("*"), F.min("run_id"), F.max("run_id")
    ).first()
    if not count:
        return None
    # Literal bounds enable predicate pushdown, so the scan skips files from older runs.
    return salted_lookup_join(
        rows.filter(col("run_id").between(min_id, max_id)),
        runs,
        ["run_id"],
        [id_column],
        lookup_rows=count,
    )


def land_runs(
    postings: DataFrame, runs: DataFrame, order_by: Sequence[str], lake_dir: str
) -> None:
    """Write one raw and one curated document per run, then upsert the runs into the run log.

    ``postings`` must have ``run_id`` and ``is_australian``; ``runs`` must have all run log columns except the file keys.
    File names are deterministic, so landing a run again after a failure or late-arriving data overwrites its files.
    """
    raw_key, curated_key = (
        document_key(zone, "jobs") for zone in (RAW_ZONE, CURATED_ZONE)
    )
    runs = storage.write_and_read(runs).withColumn("scraped_at", format_iso("run_time"))
    raw_prefix = build_envelope_prefix(
        struct("scraped_at", "total_jobs", "australian_jobs", "companies_processed")
    )
    curated_prefix = build_envelope_prefix(
        struct("scraped_at", col("australian_jobs").alias("total_jobs"))
    )
    prefixes = runs.select(
        stack(lit(2), raw_key, raw_prefix, curated_key, curated_prefix).alias(
            "object_key", "head"
        )
    )

    object_keys = when(col("is_australian"), array(raw_key, curated_key)).otherwise(
        array(raw_key)
    )
    items = postings.withColumn("item", to_json_with_nulls(struct(*POSTING_FIELDS)))
    write_documents(
        prefixes,
        items.withColumn("object_key", explode(object_keys)),
        order_by,
        lake_dir,
    )

    file_columns = {
        "raw_file": when(col("total_jobs") > 0, raw_key),
        "curated_file": when(col("australian_jobs") > 0, curated_key),
    }
    run_log_table(postings.sparkSession, lake_dir).upsert(
        runs.withColumns(file_columns), new_batch_name()
    )


def land_raw_postings(
    postings: DataFrame, lake_dir: str, known: KnownSlugs = KNOWN_COMPANIES
) -> DataFrame:
    """Land already extracted postings and return the lake's document headers per run and zone."""
    pending = get_pending_rows(postings, "record_id", lake_dir)
    if pending is not None:
        classified = classify_by_company(pending, known)
        runs = classified.groupBy("run_id").agg(
            *run_version_aggregates("record_id"),
            F.max("landed_at").alias("run_time"),
            sort_array(collect_set("company_path")).alias("companies_processed"),
            F.count("*").alias("total_jobs"),
            count_if("is_australian").alias("australian_jobs"),
        )
        runs = runs.withColumn("companies", size("companies_processed").cast("bigint"))
        land_runs(classified, runs, ["record_id"], lake_dir)
    raw_headers, curated_headers = (
        _read_run_headers(postings.sparkSession, lake_dir, zone)
        for zone in (RAW_ZONE, CURATED_ZONE)
    )
    return raw_headers.union(curated_headers)


def read_zone_lines(spark: SparkSession, lake_dir: str, zone: str) -> DataFrame:
    """Read the lines of all run documents in a zone. A missing zone yields no rows."""
    folders = (
        [f"{lake_dir}/{zone}"] if storage.exists(spark, f"{lake_dir}/{zone}") else []
    )
    return read_lines(spark, folders).filter(parse_run_id("file").isNotNull())


def _read_run_headers(spark: SparkSession, lake_dir: str, zone: str) -> DataFrame:
    headers = parse_headers(read_zone_lines(spark, lake_dir, zone), _HEADER)
    flattened = headers.select(
        parse_run_id("file").alias("run_id"), lit(zone).alias("zone"), "header.*"
    )
    return flattened.withColumn("scraped_at", parse_iso("scraped_at"))


def push_raw_postings(
    postings: DataFrame,
    landing_dir: str,
    batch: str,
    known: KnownSlugs = KNOWN_COMPANIES,
) -> DataFrame:
    """Write each run's Australian postings as payloads in the given batch and return the payload metadata."""
    payloads = storage.write_and_read(
        build_run_payloads(classify_by_company(postings, known).filter("is_australian"))
    )
    write_payloads(payloads, landing_dir, batch)
    return payloads.drop("body")


def push_curated_postings(spark: SparkSession, lake_dir: str, landing_dir: str) -> None:
    """Write payloads for the curated postings that have not yet been pushed to the landing directory.

    For a run that has landed again, only the delta is pushed: payloads for added postings and, in the same commit,
    retractions for removed ones.
    """
    version_columns = ["run_id", "input_rows", "last_id"]
    previous_batches = list_ledger_batches(spark, landing_dir, "runs")
    pending_runs = (
        run_log_table(spark, lake_dir).read().select(*version_columns, "curated_file")
    )
    if previous_batches:
        pending_runs = storage.write_and_read(
            pending_runs.join(
                read_ledger(spark, landing_dir, "runs", previous_batches),
                version_columns,
                "left_anti",
            )
        )
    runs = pending_runs.limit(NAMED_FILES + 1).collect()
    if not runs:
        return

    read_by_path = len(runs) <= NAMED_FILES
    paths = [f"{lake_dir}/{run.curated_file}" for run in runs if run.curated_file]
    lines = (
        read_lines(spark, paths)
        if read_by_path
        else read_zone_lines(spark, lake_dir, CURATED_ZONE)
    )
    postings = parse_items(lines, string_columns_ddl(POSTING_FIELDS)).select(
        parse_run_id("file").alias("run_id"), "item.*"
    )
    entries = to_entries(
        postings if read_by_path else postings.join(pending_runs, "run_id", "left_semi")
    )
    if previous_batches:
        sent_entries = read_ledger(spark, landing_dir, "postings", previous_batches)
        entries = compute_pending_entries(
            entries, sent_entries.join(pending_runs, "run_id", "left_semi")
        )

    entries = storage.write_and_read(entries)
    added = entries.filter("copies > 0").select(
        "posting", explode(sequence(lit(1), "copies"))
    )
    ledgers = {
        "runs": pending_runs.select(*version_columns),
        "postings": entries.drop("posting"),
    }
    has_retractions = (
        bool(previous_batches) and not entries.filter("copies < 0").isEmpty()
    )
    write_payloads(
        wrap_as_payloads(added),
        landing_dir,
        numbered_batch_name(len(previous_batches)),
        has_retractions,
        **ledgers,
    )
