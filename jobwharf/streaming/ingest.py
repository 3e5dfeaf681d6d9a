"""Streaming ingestion of pushed payloads into the serving table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from jobwharf import storage
from jobwharf.functions.times import timestamp_literal
from jobwharf.operators.corrections import extract_retractions
from jobwharf.plans.ingest import merge_requests, store_correction, store_entries
from jobwharf.sinks.landing import read_held_lines, list_ledger_batches, read_ledger
from jobwharf.sinks.serving import ServingTable
from jobwharf.sinks.tables import Table
from jobwharf.sources.payloads import parse_requests
from jobwharf.sources.tables import file_stream_options
from jobwharf.streaming.batches import run_batches


def _store_requests(
    requests: DataFrame, serving_dir: str, quarantine_dir: str, batch_name: str
) -> None:
    with storage.cached(parse_requests(requests)) as entries:
        store_entries(entries, serving_dir, quarantine_dir, batch_name)


def ingest_request_stream(
    requests: DataFrame,
    serving_dir: str,
    quarantine_dir: str,
    state_dir: str,
    every: str | None = None,
) -> None:
    """Append each accepted posting to the serving table exactly once, and quarantine the rest."""
    run_batches(
        requests,
        state_dir,
        lambda batch_df, batch_name: _store_requests(
            batch_df, serving_dir, quarantine_dir, batch_name
        ),
        every,
    )


def merge_request_stream(
    requests: DataFrame,
    serving_dir: str,
    quarantine_dir: str,
    state_dir: str,
    every: str | None = None,
) -> None:
    """Upsert the latest version of each pushed URL into the serving table, even if late, and quarantine rejects."""
    run_batches(
        requests,
        state_dir,
        lambda batch_df, batch_name: merge_requests(
            batch_df, serving_dir, quarantine_dir, batch_name
        ),
        every,
    )


def get_receipts_table(spark: SparkSession, landing_dir: str) -> Table:
    """Return the table mapping each ingested payload's ``request_id`` to its landing ``file`` and line SHA-1."""
    return Table(
        spark, f"{landing_dir}/_receipts", "request_id bigint, file string, sha1 string"
    )


def ingest_landed_payloads(
    spark: SparkSession,
    landing_dir: str,
    serving_dir: str,
    quarantine_dir: str,
    received_at: datetime,
) -> list[str]:
    """Ingest new payloads and retractions from a landing directory, which must feed only one serving table.

    Batches with retractions are applied last, in landing order, so the rows they target already exist. Their payloads
    are applied atomically with the retractions, so readers never see a corrected posting duplicated or missing.
    Returns the lake batches applied by this call. The receipts table traces each row back to its source payload.
    """

    def process_batch(requests: DataFrame, batch_name: str) -> None:
        get_receipts_table(spark, landing_dir).append(requests, batch_name)
        _store_requests(
            requests.drop("file", "sha1"), serving_dir, quarantine_dir, batch_name
        )

    storage.make_folder(spark, landing_dir)
    serving_table = ServingTable(spark, serving_dir)
    pending_batches = serving_table.unseen(
        list_ledger_batches(spark, landing_dir, "postings")
    )
    lines = spark.readStream.options(**file_stream_options()).text(
        landing_dir, recursiveFileLookup=True
    )
    run_batches(
        _lines_to_requests(lines, received_at),
        f"{landing_dir}/_ingested",
        process_batch,
    )
    for batch_name in pending_batches:
        retractions = extract_retractions(
            read_ledger(spark, landing_dir, "postings", [batch_name])
        )
        if (held_lines := read_held_lines(spark, landing_dir, batch_name)) is None:
            serving_table.retract(retractions, batch_name)
            continue
        requests = _lines_to_requests(held_lines, received_at)
        get_receipts_table(spark, landing_dir).append(requests, batch_name)
        with storage.staging_scope(spark):
            entries = storage.write_and_read(
                parse_requests(requests.drop("file", "sha1"))
            )
            store_correction(
                entries, retractions, serving_dir, quarantine_dir, batch_name
            )
    return pending_batches


def _lines_to_requests(lines: DataFrame, received_at: datetime) -> DataFrame:
    payloads = lines.selectExpr(
        "_metadata.file_path as file", "sha1(value) as sha1", "value as body"
    )
    return payloads.withColumns(
        {
            "request_id": xxhash64("file", "sha1"),
            "received_at": timestamp_literal(received_at),
        }
    )
