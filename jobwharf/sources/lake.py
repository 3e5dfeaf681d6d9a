"""Read the lake's JSON documents: ``{..., "jobs": [posting]}`` envelopes and exported top-level arrays."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    nvl2,
    posexplode_outer,
    regexp_extract,
    substring_index,
    when,
    zeroifnull,
)

from jobwharf.functions import json
from jobwharf.functions.evaluation import with_columns_no_pushdown
from jobwharf.functions.times import parse_compact_timestamp
from jobwharf.schemas import TEXT_FIELDS, string_columns_ddl
from jobwharf.sources.objects import empty_files, scan_files
from jobwharf.sources.slices import SPLIT_BYTES, read_truncated_slices, read_slices
from jobwharf.storage import write_and_read

RAW_ZONE = "raw_data"
CURATED_ZONE = "australian_jobs"
EXPORT_ZONE = "exports"
ZONES = (RAW_ZONE, CURATED_ZONE, EXPORT_ZONE)

LAKE_POSTING_SCHEMA = f"object_key string, position bigint, zone string, {string_columns_ddl(TEXT_FIELDS)}, scraped_at timestamp"

_DOCUMENT_COLUMNS = ("object_key", "zone", "first_position", "document", "jobs")


def filter_by_zones(objects: DataFrame, zones: Sequence[str] = ZONES) -> DataFrame:
    """Filter objects to the JSON files in ``zones``."""
    key = col("object_key")
    return objects.filter(
        reduce(or_, (key.startswith(f"{zone}/") for zone in zones))
        & key.endswith(".json")
    )


def extract_zone(object_key: Column | str) -> Column:
    return substring_index(object_key, "/", 1)


def _zone_array_path() -> Column:
    return when(extract_zone("object_key") == EXPORT_ZONE, "$").otherwise("$.jobs")


def array_path() -> Column:
    """Return the JSON path of the postings array in the ``body`` of a ``read_documents`` row."""
    return nvl2("first_position", lit("$"), _zone_array_path())


def read_documents(
    spark: SparkSession,
    lake_dir: str,
    zones: Sequence[str] = ZONES,
    wanted: Column | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the JSON files in ``zones`` as objects with a ``body``. Only files matching ``wanted`` are opened.

    Files larger than ``split_bytes`` are read in parallel and returned as slices, each with a ``first_position``.
    """
    wanted, is_large = lit(True) if wanted is None else wanted, col(
        "size_bytes"
    ) > split_bytes
    empty, files = (
        scan(spark, lake_dir, zones).filter(wanted)
        for scan in (empty_files, scan_files)
    )
    small_files = files.filter(~is_large).union(write_and_read(empty))
    return union_with_slices(small_files, files.filter(is_large), lake_dir, split_bytes)


def union_with_slices(
    small_files: DataFrame, large_files: DataFrame, lake_dir: str, split_bytes: int
) -> DataFrame:
    """Union the fully read ``small_files`` with the slices of ``large_files``."""
    documents = small_files.drop("path").withColumn(
        "first_position", lit(None).cast("bigint")
    )
    if large_files.isEmpty():
        return documents
    return documents.unionByName(
        read_sliced_documents(large_files.drop("body"), lake_dir, split_bytes)
    )


def read_sliced_documents(
    files: DataFrame, lake_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a listing of non-empty ``files`` as slices, with the same columns as ``read_documents``."""
    return read_slices(files, lake_dir, _zone_array_path(), split_bytes).drop("path")


def read_truncated_documents(
    files: DataFrame, lake_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Like ``read_sliced_documents``, but recover the readable part of any truncated ``files``."""
    return read_truncated_slices(files, lake_dir, _zone_array_path(), split_bytes).drop(
        "path"
    )


def parse_documents(
    objects: DataFrame, zones: Sequence[str] = ZONES, **metadata_columns: Column
) -> DataFrame:
    """Parse each JSON file or slice in ``zones`` into ``object_key``, ``zone``, ``document`` and a ``jobs`` array.

    ``jobs`` is null if the file is unreadable, meaning it is malformed JSON or has the wrong structure for its zone.
    File-level ``metadata_columns`` are carried through to the file's entries.
    """
    if "first_position" not in objects.columns:
        objects = objects.withColumn("first_position", lit(None).cast("bigint"))
    parsed = json.with_elements(filter_by_zones(objects, zones), "body", array_path())
    enriched = parsed.withColumns(
        {
            "zone": extract_zone("object_key"),
            "jobs": col("elements"),
            **metadata_columns,
        }
    )
    return enriched.select(*_DOCUMENT_COLUMNS, *metadata_columns)


def explode_documents(
    documents: DataFrame, epoch_times: bool = True, default_time: Column | None = None
) -> DataFrame:
    """Return one row per array element, or one row with a null ``position`` for a file with no elements.

    In addition to the posting columns, ``is_readable`` flags readable files and ``is_posting`` flags
    elements that are JSON objects. If ``epoch_times`` is false, only string timestamps are parsed.
    Postings with no timestamp fall back to ``default_time``.
    """
    metadata_columns = [
        name for name in documents.columns if name not in _DOCUMENT_COLUMNS
    ]
    files = documents.drop("document").withColumn("is_readable", isnotnull("jobs"))
    exploded = files.select(
        *files.drop("jobs").columns, posexplode_outer("jobs").alias("index", "posting")
    )
    raw_time = col("posting.scraped_at")
    parsed_time = json.as_time(raw_time) if epoch_times else json.as_iso_time(raw_time)
    return with_columns_no_pushdown(
        exploded, posting=json.as_posting("posting")
    ).select(
        "object_key",
        (zeroifnull("first_position") + col("index")).alias("position"),
        "zone",
        *(f"posting.{name}" for name in TEXT_FIELDS),
        when(json.is_absent(raw_time), default_time)
        .otherwise(parsed_time)
        .alias("scraped_at"),
        "is_readable",
        isnotnull("posting").alias("is_posting"),
        *metadata_columns,
    )


def select_postings(entries: DataFrame) -> DataFrame:
    """Select the postings from ``explode_documents`` output, each with its source file and position."""
    return entries.filter("is_posting").drop("is_readable", "is_posting")


def select_readable_files(entries: DataFrame, *metadata_columns: str) -> DataFrame:
    return entries.filter("is_readable and coalesce(position, 0) = 0").select(
        "object_key", *metadata_columns
    )


def select_unreadable_files(entries: DataFrame) -> DataFrame:
    return entries.filter("not is_readable").select("object_key")


def file_time(object_key: Column | str) -> Column:
    """Parse the timestamp suffix of a lake file name, or return null if there is none."""
    return parse_compact_timestamp(
        regexp_extract(object_key, r"(\d{8}_\d{6})\.json\z", 1)
    )
