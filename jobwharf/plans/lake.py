"""Load the lake into tables and expire old files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from jobwharf.functions.times import utc_month
from jobwharf.operators.grouping import salted_lookup_join
from jobwharf.operators.lake import RETENTION_DAYS, with_expiry
from jobwharf.sinks.archive import Archive
from jobwharf.sinks.objects import write_objects
from jobwharf.sinks.tables import Table
from jobwharf.sources import lake
from jobwharf.sources.objects import list_objects, read_objects
from jobwharf.storage import cached, write_and_read

# Number of subfolders that a restored zone's files are distributed across.
SUBFOLDERS = 64


def postings_table(spark: SparkSession, path: str) -> Table:
    """Return the table of lake postings, with source file and position, partitioned by file modification month."""
    return Table(
        spark, path, f"{lake.LAKE_POSTING_SCHEMA}, file_month date", ["file_month"]
    )


def build_dated_entries(
    objects: DataFrame, epoch_times: bool = True, **extra_columns: Column
) -> DataFrame:
    """Parse files into ``explode_documents`` entries, adding ``file_month`` for ``postings_table`` and any ``extra_columns``."""
    documents = lake.parse_documents(
        objects, file_month=utc_month("last_modified"), **extra_columns
    )
    return lake.explode_documents(documents, epoch_times)


def file_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of object keys for unreadable lake files."""
    return Table(spark, path, "object_key string")


def restore_lake(
    objects: DataFrame,
    lake_dir: str,
    zones: Sequence[str] = lake.ZONES,
    num_subfolders: int = SUBFOLDERS,
) -> None:
    """Write an archived lake's documents back out as files. Object keys are preserved regardless of subfolder."""
    write_objects(lake.filter_by_zones(objects, zones), lake_dir, num_subfolders)


def load_lake(
    spark: SparkSession, lake_dir: str, table_dir: str, quarantine_dir: str
) -> DataFrame:
    """Load all lake documents regardless of size, overwriting any previous load, and return the postings table."""
    return load_objects(lake.read_documents(spark, lake_dir), table_dir, quarantine_dir)


def load_objects(objects: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Like ``load_lake``, but load from a DataFrame of objects, such as the rows of an ``Archive``."""
    spark = objects.sparkSession
    table = postings_table(spark, table_dir)
    with cached(build_dated_entries(objects)) as entries:
        table.replace(lake.select_postings(entries))
        file_quarantine_table(spark, quarantine_dir).replace(
            lake.select_unreadable_files(entries)
        )
    return table.read().drop("file_month")


def expire_objects(
    objects: DataFrame,
    archive_dir: str,
    as_of: datetime,
    keep_days: int = RETENTION_DAYS,
    add_bodies: Callable[[DataFrame], DataFrame] = lambda objects: objects,
) -> DataFrame:
    """Sync the ``Archive`` at ``archive_dir`` to the unexpired objects and return each object's expiry status.

    ``objects`` is not modified and may be read from the same archive. Each body is copied only once, by the first
    run that sees it.
    """
    flagged = with_expiry(objects, as_of, keep_days)
    Archive(objects.sparkSession, archive_dir).hold(
        flagged.filter(~col("expired")), add_bodies
    )
    return flagged.select("object_key", "size_bytes", "age_days", "expired")


def expire_folder(
    spark: SparkSession,
    lake_dir: str,
    archive_dir: str,
    as_of: datetime,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Run ``expire_objects`` on a lake directory. Files older than the oldest one still to be archived are not opened."""

    def add_bodies(new_objects: DataFrame) -> DataFrame:
        count, min_mtime = new_objects.agg(
            F.count("*"), F.min(unix_seconds("last_modified"))
        ).first()
        recent = read_objects(spark, lake_dir, suffix="").filter(
            unix_seconds("last_modified") >= lit(min_mtime)
        )
        join_keys = ["object_key"]
        return salted_lookup_join(
            recent.select(*join_keys, "body"),
            new_objects,
            join_keys,
            spread_by=join_keys,
            lookup_rows=count,
        )

    return expire_objects(
        write_and_read(list_objects(spark, lake_dir)),
        archive_dir,
        as_of,
        keep_days,
        add_bodies,
    )
