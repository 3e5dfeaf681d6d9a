"""Read a folder of files as rows of ``(object_key, size_bytes, last_modified, body)``.

The ``lake_objects`` table has the same schema, so lake operators accept either. Bodies are read with Spark's
``binaryFile`` source. It skips empty files, which quarantine and monitoring need, so tasks list those separately.
"""

from __future__ import annotations

import os
import posixpath
import re
import stat
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    instr,
    lit,
    overlay,
    pmod,
    regexp_replace,
    replace,
    substr,
    timestamp_micros,
    url_decode,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from jobwharf import storage
from jobwharf.functions.text import string_array
from jobwharf.operators.grouping import get_shuffle_partitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Paths are relative to the root. A null size means a folder or an entry whose metadata has not been fetched yet.
_FILE_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "size_bytes": pa.int64(), "micros": pa.int64()}
)
_LISTING_BATCH_SIZE = 10_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Characters to percent-encode in file names, each mapped to a regex for where it must be escaped.
# Spark skips names that start with '.' or '_', Hadoop rejects ':', and '..' would allow path traversal.
# A subfolder like '@17' is only a hash bucket and is not part of the object key.
_ESCAPES = {
    "%": "%",
    ":": ":",
    ".": r"(?<![^/])\.",
    "_": "(?<![^/])_",
    "@": "(?<![^/])@",
    "/": r"(?<![^/])/|/\z",
}


def object_key_to_path(object_key: Column | str, num_buckets: int = 0) -> Column:
    """Convert an object key to its relative storage path, escaping characters only where needed.

    If ``num_buckets`` is set, each top-level folder's files are hashed into that many subfolders for parallel listing.
    """
    path = object_key
    for character, pattern in _ESCAPES.items():
        path = regexp_replace(path, pattern, f"%{ord(character):X}")
    if not num_buckets:
        return path
    bucket_dir = format_string("@%d/", pmod(xxhash64(object_key), lit(num_buckets)))
    return overlay(path, bucket_dir, instr(path, "/") + 1, 0)


def _path_to_object_key(file_name: Column | str) -> Column:
    file_name = regexp_replace(file_name, r"(?<![^/])@\d+/", "")
    for character in reversed(_ESCAPES):
        file_name = replace(file_name, lit(f"%{ord(character):X}"), lit(character))
    return file_name


def list_files(
    spark: SparkSession, root: str, folders: Sequence[str] = ("",)
) -> DataFrame:
    """List the files in ``folders``, each with its ``path`` relative to ``root``. Hidden entries are skipped.

    Each folder's entries are distributed across tasks, which fetch file metadata and recurse into subfolders.
    """
    if not storage.exists(spark, root):
        raise FileNotFoundError(f"no such folder: {root}")
    uri = storage.arrow_uri(spark, root)
    schema = from_arrow_schema(_FILE_ENTRY_SCHEMA)
    top_dirs = spark.range(0, len(folders), 1, len(folders)).select(
        string_array(folders)[col("id")].alias("path")
    )
    entries = top_dirs.mapInArrow(partial(_expand_folders, uri, False), schema)
    repartitioned = entries.repartition(get_shuffle_partitions(entries), "path")
    return repartitioned.mapInArrow(partial(_expand_folders, uri, True), schema).select(
        _path_to_object_key("path").alias("object_key"),
        "size_bytes",
        timestamp_micros("micros").alias("last_modified"),
        "path",
    )


def list_objects(
    spark: SparkSession, root: str, folders: Sequence[str] = ("",)
) -> DataFrame:
    """List the objects in ``folders`` under ``root`` without opening any files."""
    return list_files(spark, root, folders).drop("path")


def scan_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] = ("",),
    reader: DataFrameReader | DataStreamReader | None = None,
    suffix: str = ".json",
) -> DataFrame:
    """Read non-empty files ending in ``suffix``, returning the ``list_files`` columns plus ``body``.

    Filters on the other columns are applied before files are opened. Pass a streaming ``reader`` to get a stream.
    """
    base = storage.qualify_path(spark, root)
    path = substr(
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))),
        lit(len(base) + 2),
    )
    pattern = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", base)
    if isinstance(reader, DataStreamReader):
        input_paths = f"{pattern}/{{{','.join(folders)}}}"
    else:
        input_paths = [
            f"{pattern}/{folder}"
            for folder in folders
            if storage.exists(spark, f"{base}/{folder}")
        ]
    options = {"recursiveFileLookup": True, "pathGlobFilter": f"*{suffix}"}
    files = (reader or spark.read).load(
        input_paths, "binaryFile", _BINARY_FILE_SCHEMA, **options
    )
    return files.where(~path.rlike("(?<![^/])_")).select(
        _path_to_object_key(path).alias("object_key"),
        col("_metadata.file_size").alias("size_bytes"),
        col("_metadata.file_modification_time").alias("last_modified"),
        path.alias("path"),
        col("content").cast("string").alias("body"),
    )


def empty_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] = ("",),
    suffix: str = ".json",
) -> DataFrame:
    """Return the zero-byte files that ``scan_files`` skips, with the same schema."""
    files = list_files(spark, root, folders).where(
        (col("size_bytes") == 0) & col("path").endswith(suffix)
    )
    return files.withColumn("body", lit(""))


def read_objects(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] = ("",),
    suffix: str = ".json",
) -> DataFrame:
    """Recursively read every JSON file in ``folders`` under ``root``, one row per file."""
    empty = empty_files(spark, root, folders, suffix)
    return scan_files(spark, root, folders, suffix=suffix).union(empty).drop("path")


def _expand_folders(
    uri: str, to_any_depth: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base = fs.FileSystem.from_uri(uri)

    def list_folder(folder: str) -> Iterator[tuple]:
        for name, size, micros in _list_children(
            file_system, posixpath.join(base, folder)
        ):
            if not name.startswith((".", "_")):
                yield posixpath.join(folder, name), size, micros

    def walk_files(path: str, size: int | None, micros: int | None) -> Iterator[tuple]:
        if isinstance(file_system, fs.LocalFileSystem):
            info = os.stat(posixpath.join(base, path))
            size = None if stat.S_ISDIR(info.st_mode) else info.st_size
            micros = info.st_mtime_ns // 1000
        if size is None:
            for entry in list_folder(path):
                yield from walk_files(*entry)
        else:
            yield path, size, micros

    def iter_entries() -> Iterator[tuple]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from (
                    walk_files(*entry.values())
                    if to_any_depth
                    else list_folder(entry["path"])
                )

    for chunk in batched(iter_entries(), _LISTING_BATCH_SIZE):
        yield pa.record_batch(list(zip(*chunk)), _FILE_ENTRY_SCHEMA)


def _list_children(
    file_system: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield a folder's direct children, with size and mtime if the listing includes them, as on an object store.

    Only local or mounted folders can be listed lazily.
    """
    if not isinstance(file_system, fs.LocalFileSystem):
        for info in file_system.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        ):
            yield (
                (info.base_name, info.size, info.mtime_ns // 1000)
                if info.is_file
                else (info.base_name, None, None)
            )
    elif os.path.isdir(folder):
        with os.scandir(folder) as entries:
            for entry in entries:
                yield entry.name, None, None
