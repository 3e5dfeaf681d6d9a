"""The landing directory, where push payloads are staged for the ingest job."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from jobwharf import storage
from jobwharf.operators.corrections import ENTRY_SCHEMA

# Ledgers record each run's input state at push time, and the postings that were sent or retracted.
LEDGER_SCHEMAS = {
    "runs": "run_id bigint, input_rows bigint, last_id bigint",
    "postings": ENTRY_SCHEMA,
}

_HELD_DIR = "_held"


def numbered_batch_name(number: int) -> str:
    """Generate a batch name that sorts by ``number`` and is unique across landing directories."""
    return f"id-{number:010d}-{uuid.uuid4().hex}"


def write_payloads(
    payloads: DataFrame,
    landing_dir: str,
    batch: str,
    held: bool = False,
    **ledgers: DataFrame,
) -> None:
    """Write one line per ``body`` to the ``batch`` directory, unless that batch already exists.

    The named ``ledgers`` record what was sent. They are committed atomically with the payloads and hidden from the
    ingest stream. ``held`` payloads are also hidden, and are ingested together with the retractions in their ledger.
    """

    def write_batch(staging_dir: str) -> None:
        payloads.select("body").write.text(
            f"{staging_dir}/{_HELD_DIR}" if held else staging_dir
        )
        for name, entries in ledgers.items():
            entries.write.parquet(f"{staging_dir}/_ledgers/{name}")

    if not storage.exists(payloads.sparkSession, f"{landing_dir}/{batch}"):
        storage.publish(payloads.sparkSession, f"{landing_dir}/{batch}", write_batch)


def read_held_lines(
    spark: SparkSession, landing_dir: str, batch: str
) -> DataFrame | None:
    """Read a batch's held payloads as text lines, or return None if it has none."""
    held_dir = f"{landing_dir}/{batch}/{_HELD_DIR}"
    return (
        spark.read.text(f"{held_dir}/part-*")
        if storage.count_matches(spark, f"{held_dir}/part-*")
        else None
    )


def list_ledger_batches(
    spark: SparkSession, landing_dir: str, ledger_name: str
) -> list[str]:
    """List the batches that wrote to the given ledger, sorted by name."""
    return [
        path.split("/")[-3]
        for path in storage.matching_paths(
            spark, f"{landing_dir}/[!_]*/_ledgers/{ledger_name}"
        )
    ]


def read_ledger(
    spark: SparkSession, landing_dir: str, ledger_name: str, batches: Iterable[str]
) -> DataFrame:
    """Read the entries that ``batches`` wrote to one of the ledgers in ``LEDGER_SCHEMAS``."""
    return spark.read.schema(LEDGER_SCHEMAS[ledger_name]).parquet(
        *(f"{landing_dir}/{batch}/_ledgers/{ledger_name}" for batch in batches)
    )
