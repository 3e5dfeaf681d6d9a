"""A working copy of a data lake. Its files are safe to delete because the current run created and named them."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, substring_index

from jobwharf import storage
from jobwharf.operators.grouping import get_shuffle_partitions
from jobwharf.schemas import LISTING_ENTRY_SCHEMA
from jobwharf.sinks.tables import Table
from jobwharf.sources.objects import list_files, read_objects

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILES_PER_FOLDER = 1_000


class LakeCopy:
    """A lake copy that any run can read: numbered files and a catalogue of their original keys and timestamps."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self._folder = spark, folder
        self._catalogue = Table(
            spark,
            f"{folder}/catalogue",
            f"{LISTING_ENTRY_SCHEMA}, number bigint, stored_bytes bigint",
        )

    @property
    def folder(self) -> str:
        return self._folder

    def listing(self) -> DataFrame:
        """Return each source file's listing entry, with the ``number`` and ``stored_bytes`` of its copy."""
        return self._catalogue.read()

    def read(self) -> DataFrame:
        """Read the objects and their bodies in the schema that the lake operators expect."""
        file_number = (
            substring_index("object_key", "/", -1).cast("bigint").alias("number")
        )
        bodies = read_objects(self.spark, f"{self._folder}/files", suffix="").select(
            file_number, "body"
        )
        return self.listing().join(bodies, "number").drop("number", "stored_bytes")


class WorkingLake(LakeCopy):
    """A mutable ``LakeCopy`` owned by the current run. It is always created in a new directory under ``parent_dir``."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        super().__init__(spark, f"{parent_dir}/lake-{uuid.uuid4().hex}")
        storage.make_folder(spark, f"{self._folder}/files")
        self._files_uri = storage.arrow_uri(spark, f"{self._folder}/files")

    @classmethod
    def of_folder(
        cls, spark: SparkSession, lake_dir: str, parent_dir: str
    ) -> WorkingLake:
        """Copy every file in ``lake_dir``, regardless of size. The source is not modified."""
        files = list_files(spark, lake_dir)
        repartitioned = files.repartition(
            get_shuffle_partitions(files), "path"
        ).withColumnRenamed("path", "source")
        return cls(spark, parent_dir)._fill(
            repartitioned, partial(_copy_file, storage.arrow_uri(spark, lake_dir))
        )

    @classmethod
    def of_objects(cls, objects: DataFrame, parent_dir: str) -> WorkingLake:
        """Create a working lake by writing each row's ``body`` to a file."""
        return cls(objects.sparkSession, parent_dir)._fill(
            objects.withColumnRenamed("body", "source"), _write_body
        )

    def delete(self, entries: DataFrame) -> None:
        """Delete the files for the given listing entries, then the entries. Safe to retry after a partial failure."""
        file_numbers = entries.select(col("number").cast("bigint"))
        repartitioned = file_numbers.repartition(
            get_shuffle_partitions(file_numbers), "number"
        )
        repartitioned.mapInArrow(
            partial(_delete_files, self._files_uri), repartitioned.schema
        ).write.format("noop").mode("append").save()
        self._catalogue.replace(
            self.listing().join(file_numbers, "number", "left_anti")
        )

    def _fill(
        self, objects: DataFrame, write: Callable[[pa.Scalar, pa.NativeFile], None]
    ) -> WorkingLake:
        """Write the files and catalogue. Files are numbered in key order so that task retries rewrite the same files."""
        entries = objects.select("object_key", "size_bytes", "last_modified", "source")
        numbered = entries.sortWithinPartitions("object_key").withColumn(
            "number", monotonically_increasing_id()
        )
        self._catalogue.replace(
            numbered.mapInArrow(
                partial(_write_files, self._files_uri, write), self._catalogue.schema
            )
        )
        return self


def _folder_for_file(base_path: str, file_number: int) -> str:
    return f"{base_path}/{file_number // _FILES_PER_FOLDER:d}"


def _write_body(body: pa.Scalar, target: pa.NativeFile) -> None:
    target.write(body.as_buffer())


def _copy_file(lake_uri: str, path: pa.Scalar, target: pa.NativeFile) -> None:
    filesystem, base_path = fs.FileSystem.from_uri(lake_uri)
    with filesystem.open_input_stream(
        f"{base_path}/{path.as_py()}", compression=None
    ) as source:
        while block := source.read(1_048_576):
            target.write(block)


def _write_files(
    uri: str, write: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (filesystem, base_path), folder = fs.FileSystem.from_uri(uri), None
    for batch in batches:
        sizes = []
        for file_number, source in zip(batch["number"].to_pylist(), batch["source"]):
            if folder != _folder_for_file(base_path, file_number):
                filesystem.create_dir(
                    folder := _folder_for_file(base_path, file_number)
                )
            with filesystem.open_output_stream(f"{folder}/{file_number:d}") as target:
                write(source, target)
                sizes.append(target.tell())
        yield batch.drop_columns("source").append_column(
            "stored_bytes", pa.array(sizes, pa.int64())
        )


def _delete_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for file_number in batch["number"].to_pylist():
            with suppress(FileNotFoundError):
                filesystem.delete_file(
                    f"{_folder_for_file(base_path, file_number)}/{file_number:d}"
                )
        yield batch
