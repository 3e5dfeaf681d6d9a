"""Recover postings from truncated lake files.

Loads are all-or-nothing per file, so a partial upload loses all of its postings, even the intact ones. Recovered
postings are written to a separate table so that the main table only holds data from complete files.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, zeroifnull

from jobwharf.operators.grouping import salted_lookup_join
from jobwharf.plans.lake import (
    build_dated_entries,
    file_quarantine_table,
    postings_table,
)
from jobwharf.sources import lake
from jobwharf.sources.objects import list_files
from jobwharf.sources.slices import SPLIT_BYTES
from jobwharf.storage import qualify_path, write_and_read


class SalvageResult(NamedTuple):
    """The recovered ``postings`` and the outcome for each of the quarantined ``files``.

    ``is_only_copy`` is true unless a loaded posting has the same URL. A file's ``outcome`` is 'salvaged' if any posting
    was recovered, 'empty' if it has zero bytes, 'gone' if it was removed from the lake after the load, otherwise 'lost'.
    """

    postings: DataFrame
    files: DataFrame


def salvage_lake(
    spark: SparkSession,
    lake_dir: str,
    table_dir: str,
    quarantine_dir: str,
    salvage_dir: str,
    split_bytes: int = SPLIT_BYTES,
) -> SalvageResult:
    """Write the intact postings from a load's quarantined files to ``salvage_dir``, overwriting any previous salvage.

    Postings keep the positions they would have had in the complete file. Only quarantined files are opened, and large
    ones are split across tasks. The lake, the loaded table and the quarantine table are not modified.
    """
    if qualify_path(spark, salvage_dir) in (
        qualify_path(spark, table_dir),
        qualify_path(spark, quarantine_dir),
    ):
        raise ValueError(
            f"a salvage needs a folder of its own, and would replace the load's table in {salvage_dir}"
        )
    quarantined = file_quarantine_table(spark, quarantine_dir).read().distinct()
    files = write_and_read(
        quarantined.join(list_files(spark, lake_dir, lake.ZONES), "object_key", "left")
    )
    truncated_documents = lake.read_truncated_documents(
        files.filter("size_bytes > 0"), lake_dir, split_bytes
    )
    salvage_table = postings_table(spark, salvage_dir)
    salvage_table.replace(
        lake.select_postings(build_dated_entries(truncated_documents))
    )

    postings = _with_only_copy_flag(
        salvage_table.read().drop("file_month"), postings_table(spark, table_dir).read()
    )
    return SalvageResult(postings, _outcomes(files, postings))


def _with_only_copy_flag(salvaged: DataFrame, loaded: DataFrame) -> DataFrame:
    loaded_urls = (
        loaded.filter("job_url <> ''")
        .select("job_url", lit(True).alias("is_loaded"))
        .distinct()
    )
    flagged = salted_lookup_join(
        salvaged,
        loaded_urls,
        ["job_url"],
        spread_by=["object_key", "position"],
        how="left",
    )
    return flagged.select(*salvaged.columns, isnull("is_loaded").alias("is_only_copy"))


def _outcomes(files: DataFrame, postings: DataFrame) -> DataFrame:
    count_exprs = {"postings": count("*"), "only_copies": count_if("is_only_copy")}
    recovered_counts = postings.groupBy("object_key").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    outcome = (
        when(col("postings") > 0, "salvaged")
        .when(col("size_bytes") == 0, "empty")
        .when(isnull("size_bytes"), "gone")
        .otherwise("lost")
    )
    return files.join(recovered_counts, "object_key", "left").select(
        "object_key",
        "size_bytes",
        outcome.alias("outcome"),
        *(zeroifnull(name).alias(name) for name in count_exprs),
    )
