"""Write rows as individually named files, which Spark's built-in writers do not support."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobwharf import storage
from jobwharf.sources.objects import object_key_to_path


def write_objects(objects: DataFrame, root: str, subfolders: int = 0) -> None:
    """Write each ``body`` to a file named ``object_key`` under ``root``, directly from the executors.

    Each file is written atomically and existing files are skipped. A task retry or rerun therefore
    writes only the missing files, provided that it uses the same number of ``subfolders``.
    """
    uri = storage.arrow_uri(objects.sparkSession, root)
    storage.make_folder(objects.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        created_dirs = set()
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                target_path = f"{base_path}/{name}"
                if filesystem.get_file_info(target_path).is_file:
                    continue
                parent_dir = posixpath.dirname(target_path)
                if parent_dir not in created_dirs:
                    filesystem.create_dir(parent_dir)
                    created_dirs.add(parent_dir)
                staging_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(staging_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(staging_path, target_path)
            yield batch.select(["name"])

    name = object_key_to_path("object_key", subfolders).alias("name")
    files = objects.select(name, col("body").cast("binary").alias("content"))
    files.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
