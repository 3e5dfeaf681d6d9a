"""Compact the lake's small files into one document per zone and modification month."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    isnotnull,
    least,
    left,
    lit,
    posexplode_outer,
    regexp_replace,
    sequence,
    struct,
    transform,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from jobwharf import storage
from jobwharf.functions.json_source import extract_raw_elements
from jobwharf.functions.times import format_clock, parse_iso, utc_date
from jobwharf.operators.grouping import Size, salted_lookup_join
from jobwharf.operators.ordering import OrderedGroups
from jobwharf.schemas import POSTING_FIELDS
from jobwharf.sinks.documents import build_envelope_prefix, write_documents
from jobwharf.sinks.tables import Table
from jobwharf.sources import lake
from jobwharf.sources.objects import list_objects
from jobwharf.sources.slices import SPLIT_BYTES

_SPAN = "document string, position bigint, postings bigint, source_key string, source_position bigint"
_VERSION = pa.schema({"document": pa.string(), "sources": pa.int64()})


class CompactedLake:
    """A compacted lake in ``lake_dir`` and two metadata tables, all under ``output_dir``.

    ``provenance`` has one row per contiguous span of ``postings``, mapping its start ``position`` in a ``document``
    to its ``source_position`` in ``source_key``. ``quarantine`` lists the files that could not be read.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, split_bytes: int = SPLIT_BYTES
    ) -> None:
        self._spark = spark
        self._output_dir = output_dir
        self._split_bytes = split_bytes
        self.lake_dir = f"{output_dir}/lake"
        self.provenance = Table(spark, f"{output_dir}/provenance", _SPAN)
        self.quarantine = Table(
            spark, f"{output_dir}/quarantine", "object_key string, document string"
        )
        # A hash of each document's source files; null while the document is being written.
        self._versions = Table(
            spark, f"{output_dir}/versions", "document string, sources bigint"
        )

    def update(self, source_dir: str, dates: DataFrame | None = None) -> None:
        """Incrementally sync the compacted documents with the lake at ``source_dir``, which is not modified.

        Postings are copied verbatim, ordered by source key and position. A month is rewritten only if its files
        have changed, and emptied if none remain. Each document is written atomically, and a rerun completes an
        interrupted update. For files whose modification times were lost in a copy, ``dates`` maps each
        ``object_key`` to its ``last_modified``.
        """
        storage.make_folder(self._spark, self.lake_dir)
        files = _with_document_key(
            lake.filter_by_zones(list_objects(self._spark, source_dir, lake.ZONES)),
            dates,
        )
        file_hash = xxhash64("object_key", "size_bytes", "last_modified")
        mtime = unix_seconds("last_modified")
        months = (
            files.groupBy("document").agg(bit_xor(file_hash), F.min(mtime)).collect()
        )
        source_versions = {document: source_hash for document, source_hash, _ in months}
        stored_versions = dict(self._versions.read().collect())
        stale_keys = sorted(
            {
                document
                for document, _ in source_versions.items() ^ stored_versions.items()
            }
        )
        if not stale_keys:
            return

        self._record(stored_versions | dict.fromkeys(stale_keys))
        cutoff = min(
            (min_mtime for document, _, min_mtime in months if document in stale_keys),
            default=None,
        )
        is_recent = mtime >= lit(cutoff)
        sources = lake.read_documents(
            self._spark, source_dir, wanted=is_recent, split_bytes=self._split_bytes
        )
        entries = _explode_source_items(
            _with_document_key(sources, dates).filter(col("document").isin(stale_keys))
        )
        self._write(storage.write_and_read(entries), stale_keys)
        self._record(source_versions)

    def read(self) -> DataFrame:
        """Read all postings with the standard lake loader, adding ``source_key`` and ``source_position``."""
        documents = lake.read_documents(
            self._spark, self.lake_dir, split_bytes=self._split_bytes
        )
        postings = lake.select_postings(
            lake.explode_documents(lake.parse_documents(documents))
        )
        month = utc_date(
            parse_iso(regexp_replace("object_key", r".*_(.*)\.json", "$1-01"))
        )
        with_provenance = postings.join(self._origins(), ["object_key", "position"])
        return with_provenance.select(
            "zone",
            month.alias("month"),
            "position",
            "source_key",
            "source_position",
            *POSTING_FIELDS,
        )

    def _origins(self) -> DataFrame:
        """Explode provenance to one row per posting. Long spans are first split into chunks and repartitioned."""
        chunk_size = 10_000
        last_offset = col("postings") - 1
        chunks = self.provenance.read().withColumn(
            "first", explode(sequence(lit(0), last_offset, lit(chunk_size)))
        )
        offsets = explode(
            sequence("first", least(col("first") + chunk_size - 1, last_offset))
        )
        return (
            chunks.repartition("source_key", "source_position", "first")
            .withColumn("step", offsets)
            .selectExpr(
                "document as object_key",
                "position + step as position",
                "source_key",
                "source_position + step as source_position",
            )
        )

    def _write(self, entries: DataFrame, stale_keys: list[str]) -> None:
        items = entries.filter(isnotnull("source_position"))
        spans = storage.write_and_read(_spans(items))
        counts = spans.groupBy("document").agg(F.sum("postings").alias("total_jobs"))
        documents = (
            self._spark.createDataFrame(pa.table({"document": stale_keys}))
            .join(counts, "document", "left")
            .fillna(0)
        )
        is_export = col("document").startswith(lake.EXPORT_ZONE)
        key = concat(lit("lake/"), "document")
        prefix = when(is_export, "[").otherwise(
            build_envelope_prefix(struct("total_jobs"))
        )
        prefixes = documents.select(key.alias("object_key"), prefix.alias("head"))
        sort_cols = ["source_key", "source_position"]
        # Stage temporary files outside the compacted lake, so that even a killed job leaves none inside it.
        write_documents(
            prefixes, items.withColumn("object_key", key), sort_cols, self._output_dir
        )

        unreadable = entries.filter("not is_readable").select(
            col("source_key").alias("object_key"), "document"
        )
        for table, new_rows in (
            (self.provenance, spans),
            (self.quarantine, unreadable),
        ):
            table.replace(
                table.read()
                .filter(~col("document").isin(stale_keys))
                .unionByName(new_rows)
            )

    def _record(self, versions: Mapping[str, int | None]) -> None:
        table = pa.table([list(versions), list(versions.values())], _VERSION)
        self._versions.replace(self._spark.createDataFrame(table).coalesce(1))


def compact_lake(
    spark: SparkSession, lake_dir: str, output_dir: str, dates: DataFrame | None = None
) -> DataFrame:
    """Run the compaction job: update the ``CompactedLake`` at ``output_dir`` and read back its postings."""
    compacted = CompactedLake(spark, output_dir)
    compacted.update(lake_dir, dates)
    return compacted.read()


def _with_document_key(files: DataFrame, dates: DataFrame | None) -> DataFrame:
    """Add the key of each file's target ``document``, e.g. raw_data/month_2024-01.json."""
    mtime = col("last_modified")
    if dates is not None:
        overrides = dates.select("object_key", mtime.alias("given_time"))
        files = salted_lookup_join(
            files,
            overrides,
            ["object_key"],
            files.columns,
            "left",
            lookup_rows=Size.of(overrides),
        )
        mtime = coalesce("given_time", mtime)
    key = format_string(
        "%s/month_%s.json",
        lake.extract_zone("object_key"),
        left(format_clock(mtime), lit(7)),
    )
    return files.withColumn("document", key)


def _explode_source_items(sources: DataFrame) -> DataFrame:
    """Return each posting's raw ``item`` text and ``source_position``, or one row with both null for a file with none.

    Consecutive postings share the same ``span``.
    """

    def with_position(text, index):
        return struct(
            (zeroifnull("first_position") + index).alias("source_position"),
            text.alias("item"),
        )

    parsed = sources.withColumn(
        "elements", extract_raw_elements(col("body"), lake.array_path())
    )
    postings = F.filter(
        transform("elements", with_position),
        lambda element: element["item"].startswith("{"),
    )
    file_cols = [
        "document",
        col("object_key").alias("source_key"),
        isnotnull("elements").alias("is_readable"),
    ]
    file_postings = parsed.select(*file_cols, postings.alias("postings"))
    exploded = file_postings.select(
        *file_postings.columns[:-1],
        posexplode_outer("postings").alias("ordinal", "posting"),
    )
    span_id = col("posting.source_position") - col("ordinal")
    return exploded.select(
        *file_postings.columns[:-1], "posting.*", span_id.alias("span")
    )


def _spans(items: DataFrame) -> DataFrame:
    spans = items.groupBy("document", "source_key", "span").agg(
        F.min("source_position").alias("source_position"), count("*").alias("postings")
    )
    ordered_spans = OrderedGroups.of(
        storage.write_and_read(spans), "document", ["source_key", "source_position"]
    )
    running_totals = ordered_spans.with_running_sum(col("postings"), "end").rows()
    return running_totals.withColumn("position", col("end") - col("postings")).drop(
        "span", "end"
    )
