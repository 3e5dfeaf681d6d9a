"""Write pages to a sorted, sharded WARC archive and read archives back.

Tasks stream files through ``pyarrow.fs``, so the archive folder must be accessible to it.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    isnull,
    left,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    max_by,
    octet_length,
    regexp_extract,
    reverse,
    sha1,
    split,
    struct,
    timestamp_seconds,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from jobwharf import storage
from jobwharf.functions.text import string_array
from jobwharf.functions.times import format_clock
from jobwharf.llm.arrays import MAX_BATCH_BYTES
from jobwharf.llm.frames import uniform_hash
from jobwharf.llm.warc_records import (
    encode_capture_record,
    encode_warcinfo_record,
    read_records,
)
from jobwharf.operators.grouping import salted_lookup_join, get_shuffle_partitions

MANIFEST_DIR = "manifest"

_KEYS_SAMPLED_PER_SHARD = 20
# Length of the sort key prefix used for range partitioning. Limits the size of the keys collected to the driver.
_RANGE_KEY_LENGTH = 200
_ROWS_PER_SLICE = 256

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_url": pa.string(),
        "last_url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    fetched_at: Column | None = None,
    shards: int | None = None,
    max_file_bytes: int = 1_000_000_000,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Write one record per input row (``page_id``, ``url``, ``html``) and return the archive's manifest.

    Records are sorted by reversed host, path and id, and range-partitioned into ``shards`` of similar byte size
    (default: the number of shuffle partitions). A shard rolls over to a new file before its compressed size would
    exceed ``max_file_bytes``; an oversized record gets its own file. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the highest id is written as the response and the rest as revisit records.

    Output is byte-identical for the same rows and arguments, regardless of input order or partitioning. Files get
    their final names only once complete and the manifest is published last, so task retries and reruns of an
    interrupted job simply rewrite their files. Raises ``FileExistsError`` if the folder already has a manifest.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and invalid URI characters
    are percent-encoded. Missing timestamps default to the Unix epoch, and null ids rank lowest. Duplicate rows
    each get a record of the same type. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    shards = shards or get_shuffle_partitions(pages)
    if storage.exists(spark, f"{folder}/{MANIFEST_DIR}"):
        raise FileExistsError(f"{folder} already holds an archive")
    records = _build_records(pages, lit(None) if fetched_at is None else fetched_at)
    index = storage.write_and_read(
        records.select("key", "capture", octet_length("payload").alias("size"))
    )

    # Each revisit marker sorts directly before the record it applies to, so payloads are shuffled only once.
    combined = records.unionByName(
        _find_revisits(index, min_revisit_bytes), allowMissingColumns=True
    )
    sharded = combined.withColumn(
        "shard", _shard_index("key", _compute_range_bounds(index, shards))
    )
    sorted_rows = sharded.repartitionById(shards, "shard").sortWithinPartitions(
        "key", "capture", isnull("original")
    )

    storage.make_folder(spark, folder)
    uri = storage.arrow_uri(spark, folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_rows in groupby(_iter_rows(batches), itemgetter("shard")):
            entries = list(
                _write_files(_iter_gzip_members(shard_rows), uri, shard, max_file_bytes)
            )
            yield pa.RecordBatch.from_pylist(entries, _MANIFEST_SCHEMA)

    manifest = sorted_rows.drop("key").mapInArrow(
        write_shards, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    storage.publish(spark, f"{folder}/{MANIFEST_DIR}", manifest.write.json)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a completed archive's manifest: one row per file with its record count, size, SHA-256 and URL range."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{folder}/{MANIFEST_DIR}", mode="FAILFAST"
    )


def read_archive(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from the files listed in the manifest. Unlisted files are ignored."""
    return read_files(read_manifest(spark, folder), folder, with_payloads).where(
        "record_type != 'warcinfo'"
    )


def read_files(files: DataFrame, folder: str, with_payloads: bool = True) -> DataFrame:
    """Read all records from each gzipped or plain ``file`` under ``folder``, with their zero-based ``position`` in it.

    Block digests are verified, and a corrupt record fails the job. Revisit records have a null ``payload``.
    """
    uri = storage.arrow_uri(files.sparkSession, folder)
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payloads
        else _RECORD_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for entry in _iter_rows(batches):
            with io.BufferedReader(
                filesystem.open_input_stream(f"{root}/{entry['file']}"), MAX_BATCH_BYTES
            ) as stream:
                rows, buffered_bytes = [], 0
                for position, record in enumerate(read_records(stream)):
                    rows.append({**entry, **record, "position": position})
                    buffered_bytes += len(record["payload"] or b"")
                    if len(rows) == _ROWS_PER_SLICE or buffered_bytes > MAX_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        files.select("file")
        .repartition(get_shuffle_partitions(files))
        .mapInArrow(read_partition, from_arrow_schema(schema))
    )


def _build_records(pages: DataFrame, fetched_at: Column) -> DataFrame:
    """Build each page's sort ``key``, identifying ``capture`` struct and ``payload``."""
    payload = coalesce("html", lit("")).cast("binary")
    url = make_valid_utf8("url")
    timestamp_str = format_clock(
        coalesce(fetched_at.cast("timestamp"), timestamp_seconds(lit(0)))
    )
    date = concat(translate(timestamp_str, " ", "T"), lit("Z"))
    page_id = col("page_id").cast("long")
    capture = struct(
        url.alias("url"),
        date.alias("date"),
        page_id.alias("page_id"),
        sha1(payload).alias("digest"),
    )

    host, url_suffix = (
        regexp_extract(url, r"(?s)^(?:[^/:]*://)?([^/?#]*)(.*)", group)
        for group in (1, 2)
    )
    surt_key = concat_ws(
        ")", array_join(reverse(split(lower(host), r"\.")), ","), url_suffix
    )
    # Include the id in the key so that captures of a hot URL can span multiple shards.
    key = concat_ws(
        " ", left(surt_key, lit(_RANGE_KEY_LENGTH)), lpad(F.hex(page_id), 16, "0")
    )
    return pages.select(
        key.alias("key"), capture.alias("capture"), payload.alias("payload")
    )


def _find_revisits(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``key`` and ``capture`` of each revisit, with the ``original`` capture it duplicates."""
    eligible = index.where(col("size") >= min_bytes).select(
        "key", "capture", "capture.digest", "capture.page_id"
    )
    groups = eligible.groupBy("digest").agg(
        max_by("capture", "page_id").alias("original"), count("*").alias("pages")
    )
    originals = storage.write_and_read(
        groups.where("pages > 1 and original is not null").drop("pages")
    )
    duplicates = salted_lookup_join(
        eligible,
        originals,
        ["digest"],
        spread_by=["key"],
        lookup_rows=originals.count(),
    )
    return duplicates.where("not page_id <=> original.page_id").select(
        "key", "capture", "original"
    )


def _compute_range_bounds(index: DataFrame, shards: int) -> list[str]:
    """Compute the shard boundary keys. Unlike Spark's range bounds, these do not depend on input partitioning."""
    weight = col("size").cast("long") + _RANGE_KEY_LENGTH
    sample_size = _KEYS_SAMPLED_PER_SHARD * shards
    sample_probability = weight * (
        sample_size / (index.agg(F.sum(weight)).first()[0] or 1)
    )
    sampled = (
        index.where(uniform_hash(0, "key") < sample_probability)
        .select("key")
        .distinct()
    )
    keys = sorted(row.key for row in sampled.collect())
    return (
        [keys[len(keys) * shard // shards] for shard in range(1, shards)]
        if keys
        else []
    )


def _shard_index(key_col: str, bounds: list[str]) -> Column:
    """Return the number of ``bounds`` less than or equal to the key, using binary search."""
    start_keys = string_array(bounds)
    strides = [2**power for power in range(len(bounds).bit_length(), -1, -1)]

    def advance(shard: Column, stride: Column) -> Column:
        return when(
            get(start_keys, shard + stride - 1) <= col(key_col), shard + stride
        ).otherwise(shard)

    return aggregate(lit(strides), lit(0), advance)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _iter_gzip_members(rows: Iterable[dict]) -> Iterator[tuple[dict, bytes]]:
    """Yield each capture with its gzip-compressed record."""
    for capture, capture_rows in groupby(rows, itemgetter("capture")):
        original, duplicate_idx = None, 0
        for row in capture_rows:
            if row["original"]:
                original = row["original"]
            else:
                yield capture, encode_capture_record(
                    capture, row["payload"], original, duplicate_idx
                )
                duplicate_idx += 1


def _write_files(
    members: Iterator[tuple[dict, bytes]], uri: str, shard: int, max_bytes: int
) -> Iterator[dict]:
    """Write size-limited files and yield their manifest entries. Each file has a temporary name until complete."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    capture, member = next(members, (None, None))
    file_idx = 0
    while member:
        name = f"pages-{shard:05d}-{file_idx:05d}.warc.gz"
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.open"
        warcinfo = encode_warcinfo_record(name, capture)
        entry = {
            "file": name,
            "records": 0,
            "size_bytes": len(warcinfo),
            "first_url": capture["url"],
        }
        checksum = hashlib.sha256(warcinfo)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=MAX_BATCH_BYTES
        ) as stream:
            stream.write(warcinfo)
            while member and (
                not entry["records"] or entry["size_bytes"] + len(member) <= max_bytes
            ):
                stream.write(member)
                checksum.update(member)
                entry["records"] += 1
                entry["size_bytes"] += len(member)
                entry["last_url"] = capture["url"]
                capture, member = next(members, (None, None))
        filesystem.move(temp_path, f"{root}/{name}")
        yield entry | {"sha256": checksum.hexdigest()}
        file_idx += 1
