"""Incremental loading of the lake's raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, isnull, lit

from jobwharf import storage
from jobwharf.operators.grouping import Size, salted_lookup_join
from jobwharf.plans.lake import (
    build_dated_entries,
    file_quarantine_table,
    postings_table,
)
from jobwharf.schemas import LISTING_ENTRY_SCHEMA
from jobwharf.sinks.tables import Table
from jobwharf.sources import lake
from jobwharf.sources.objects import empty_files, scan_files
from jobwharf.sources.slices import SPLIT_BYTES
from jobwharf.sources.tables import FILES_PER_BATCH, file_stream_options
from jobwharf.streaming.batches import run_batches

# Columns that identify a file's version.
_VERSION_COLUMNS = ("size_bytes", "last_modified")


class IncrementalLoad:
    """Maintains the ``postings`` table and the ``loaded`` and ``quarantine`` file tables under ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._state_dir = f"{output_dir}/_state"
        self.postings = postings_table(spark, f"{output_dir}/postings")
        self.loaded = Table(spark, f"{output_dir}/loaded", LISTING_ENTRY_SCHEMA)
        self.quarantine = file_quarantine_table(spark, f"{output_dir}/quarantine")

    def load_new_files(
        self,
        lake_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        split_bytes: int = SPLIT_BYTES,
    ) -> None:
        """Load all unprocessed raw files, regardless of age or size, then stop.

        Spark's file stream discovers new files. It reads files of up to ``split_bytes`` and only lists larger ones.
        """

        def process_batch(batch_df: DataFrame, batch_name: str) -> None:
            with storage.cached(batch_df) as files:
                small_files = files.filter(isnotnull("body"))
                large_files = files.filter(isnull("body"))
                documents = lake.union_with_slices(
                    small_files, large_files, lake_dir, split_bytes
                )
                with storage.cached(_extract_versioned_entries(documents)) as entries:
                    self.postings.append(lake.select_postings(entries), batch_name)
                    self.loaded.append(
                        lake.select_readable_files(entries, *_VERSION_COLUMNS),
                        batch_name,
                    )
                    self.quarantine.append(
                        lake.select_unreadable_files(entries), batch_name
                    )

        zero_byte_files = empty_files(self._spark, lake_dir, [lake.RAW_ZONE])
        with storage.cached(
            zero_byte_files.join(self._outcomes(), "object_key", "left_anti")
        ) as new_empty_files:
            if not new_empty_files.isEmpty():
                self.quarantine.append(new_empty_files)

        reader = self._spark.readStream.options(**file_stream_options(files_per_batch))
        new_files = scan_files(self._spark, lake_dir, [lake.RAW_ZONE], reader)
        is_large = col("size_bytes") > split_bytes
        large_file_metadata = new_files.filter(is_large).drop("body")
        run_batches(
            new_files.filter(~is_large).unionByName(
                large_file_metadata, allowMissingColumns=True
            ),
            self._state_dir,
            process_batch,
        )

    def reload_changed_files(
        self, lake_dir: str, split_bytes: int = SPLIT_BYTES
    ) -> None:
        """Load new files, then reload overwritten files, which a file stream never reprocesses.

        Files are overwritten when a run lands again or a failed upload is retried. Only changed and quarantined files
        are read. Their postings replace the previous ones atomically, rewriting only the affected month partitions.
        Postings from files that are now unreadable or deleted are retained. Rerunning completes an interrupted call.
        """
        self.load_new_files(lake_dir, split_bytes=split_bytes)
        files = scan_files(self._spark, lake_dir, [lake.RAW_ZONE]).drop("body")
        processed_files = files.join(self._outcomes(), "object_key", "left_semi")
        changed_files = processed_files.join(
            self.loaded.read(), ["object_key", *_VERSION_COLUMNS], "left_anti"
        )
        with storage.staging_scope(self._spark):
            entries = storage.write_and_read(
                _extract_versioned_entries(
                    lake.read_sliced_documents(changed_files, lake_dir, split_bytes)
                )
            )
            reloaded_files = lake.select_readable_files(entries, *_VERSION_COLUMNS)
            if not reloaded_files.isEmpty():
                self._exchange_postings(
                    reloaded_files,
                    lake.select_postings(entries).drop(*_VERSION_COLUMNS),
                )
                self.loaded.replace(
                    self.loaded.read()
                    .join(reloaded_files, "object_key", "left_anti")
                    .union(reloaded_files)
                )

        quarantined = self.quarantine.read()
        loaded = self.loaded.read()
        if not quarantined.join(loaded, "object_key", "left_semi").isEmpty():
            self.quarantine.replace(quarantined.join(loaded, "object_key", "left_anti"))

    def file_summary(self) -> DataFrame:
        """Return one row per processed file, with its ``outcome`` and statistics on its stored postings."""
        posting_stats = (
            self.postings.read()
            .groupBy("object_key")
            .agg(
                count("*").alias("postings"),
                count_distinct("company_name").alias("companies"),
                F.max("scraped_at").alias("latest_scrape"),
            )
        )
        summary = self._outcomes().join(posting_stats, "object_key", "left").fillna(0)
        return summary.select(
            "object_key",
            lake.file_time("object_key").alias("file_time"),
            *summary.columns[1:],
        )

    def _exchange_postings(self, files: DataFrame, postings: DataFrame) -> None:
        stale_keys = files.select("object_key", lit(True).alias("is_stale"))
        flagged_postings = salted_lookup_join(
            self.postings.read(),
            stale_keys,
            ["object_key"],
            ["position"],
            "left",
            Size.of(stale_keys),
        )
        if affected_months := self.postings.partitions_of(
            flagged_postings.filter("is_stale")
        ):
            unchanged_postings = flagged_postings.filter(
                self.postings.is_in(affected_months) & isnull("is_stale")
            ).drop("is_stale")
            self.postings.replace_partitions(
                affected_months, unchanged_postings.unionByName(postings)
            )
        else:
            self.postings.append(postings)

    def _outcomes(self) -> DataFrame:
        loaded = self.loaded.read().select("object_key", lit("loaded").alias("outcome"))
        return loaded.union(
            self.quarantine.read().withColumn("outcome", lit("unreadable"))
        )


def _extract_versioned_entries(documents: DataFrame) -> DataFrame:
    return build_dated_entries(
        documents, epoch_times=False, **{name: col(name) for name in _VERSION_COLUMNS}
    )
