"""Queries that write, read and maintain the lake."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobwharf.operators.lake import audit_headers
from jobwharf.plans import compaction, housekeeping, lake, landing, replay, salvage
from jobwharf.queries import SNAPSHOT_TIME
from jobwharf.sinks.working_lake import WorkingLake
from jobwharf.sources.lake import CURATED_ZONE, RAW_ZONE
from jobwharf.sources.tables import read_table
from jobwharf.storage import scratch_dir


def _cast_to_int(rows: DataFrame, name: str) -> DataFrame:
    """Cast a position column to int. It cannot overflow, as each source document fits in a single column value."""
    return rows.withColumn(name, rows[name].cast("int"))


def lake_split_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's raw and curated documents, and read back their headers."""
    postings_df, known_companies_df = (
        read_table(spark, data_dir, name)
        for name in ("raw_postings", "known_companies")
    )
    return landing.land_raw_postings(
        postings_df, scratch_dir(spark, "lake"), known_companies_df
    )


def push_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's Australian postings as push payloads, and return a summary per payload."""
    postings_df, known_companies_df = (
        read_table(spark, data_dir, name)
        for name in ("raw_postings", "known_companies")
    )
    return landing.push_raw_postings(
        postings_df, scratch_dir(spark, "landing"), "raw-postings", known_companies_df
    )


def lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived lake's files and load them into a single postings table."""
    work_dir = scratch_dir(spark, "lake-load")
    lake.restore_lake(read_table(spark, data_dir, "lake_objects"), f"{work_dir}/lake")
    return _cast_to_int(
        lake.load_lake(
            spark, f"{work_dir}/lake", f"{work_dir}/postings", f"{work_dir}/quarantine"
        ),
        "position",
    )


def _run_salvage(spark: SparkSession, data_dir: str) -> salvage.SalvageResult:
    work_dir = scratch_dir(spark, "salvage")
    load_dirs = [f"{work_dir}/{name}" for name in ("lake", "postings", "quarantine")]
    lake.restore_lake(read_table(spark, data_dir, "lake_objects"), f"{work_dir}/lake")
    lake.load_lake(spark, *load_dirs)
    return salvage.salvage_lake(spark, *load_dirs, f"{work_dir}/salvaged")


def lake_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and load the archived lake, then recover complete postings from truncated files."""
    return _cast_to_int(_run_salvage(spark, data_dir).postings, "position")


def lake_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived lake files that fail to load, with the number of postings recovered from each."""
    return _run_salvage(spark, data_dir).files


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived lake, compact it into one document per zone and month, and read back the result."""
    work_dir = scratch_dir(spark, "compaction")
    objects_df = read_table(spark, data_dir, "lake_objects")
    lake.restore_lake(objects_df, f"{work_dir}/lake")
    return _cast_to_int(
        compaction.compact_lake(
            spark, f"{work_dir}/lake", f"{work_dir}/merged", objects_df
        ),
        "source_position",
    )


def lake_replay(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Restore the archived lake, then rebuild the curated zone and the serving table from the raw zone."""
    work_dir = scratch_dir(spark, "replay")
    known_companies_df = read_table(spark, data_dir, "known_companies")
    lake.restore_lake(
        read_table(spark, data_dir, "lake_objects"),
        f"{work_dir}/lake",
        [RAW_ZONE, CURATED_ZONE],
    )
    output_dirs = (
        f"{work_dir}/{name}" for name in ("curated", "serving", "quarantine")
    )
    return _cast_to_int(
        replay.replay_lake(
            spark, f"{work_dir}/lake", known_companies_df, *output_dirs, as_of
        ),
        "position",
    )


def lake_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each raw document's header counts with its contents and the matching curated document."""
    return audit_headers(read_table(spark, data_dir, "lake_objects"))


def lake_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Delete files older than a year from a copy of the lake, and return each file's retention status."""
    working_lake = WorkingLake.of_objects(
        read_table(spark, data_dir, "lake_objects"), scratch_dir(spark, "retention")
    )
    return housekeeping.delete_expired(working_lake, as_of)


def lake_housekeeping(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Copy and load the lake, purge files older than a year along with their postings, and report lost URLs."""
    work_dir = scratch_dir(spark, "housekeeping")
    objects_df = read_table(spark, data_dir, "lake_objects")
    lake.load_objects(objects_df, f"{work_dir}/postings", f"{work_dir}/quarantine")
    return housekeeping.purge_expired(
        WorkingLake.of_objects(objects_df, work_dir), f"{work_dir}/postings", as_of
    )
