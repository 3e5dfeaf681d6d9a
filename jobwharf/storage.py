"""Utilities for the cluster's shared storage: checkpoints, scratch folders and basic file operations.

Paths are resolved through Hadoop's FileSystem API, so they behave the same as in ``spark.read``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_WHILE_STAGING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches sent to Python are copied several times off-heap, and 10,000 text rows take tens of megabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_staged_folders: ContextVar[list[str]] = ContextVar("staged_folders")


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="jobwharf-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so they survive executor loss."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_and_read(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint``, but as a Parquet table, for compression and column pruning.

    A table also has accurate size statistics, whereas a checkpoint inherits an estimate that every join inflates.
    Upstream shuffle files are cleaned up immediately, and the table is deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = scratch_dir(spark, "pass")
    with _temporary_defaults(spark, _WHILE_STAGING):
        rows.write.parquet(folder)
    file_system, location = _resolve_path(spark, folder)
    file_system.deleteOnExit(location)
    _staged_folders.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the staging tables that ``write_and_read`` created within this context."""
    token = _staged_folders.set([])
    try:
        yield
    finally:
        for folder in _staged_folders.get():
            file_system, location = _resolve_path(spark, folder)
            file_system.cancelDeleteOnExit(location)
            file_system.delete(location, True)
        _staged_folders.reset(token)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply config ``values`` for keys that the session has not already set."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across multiple writes, and unpersist them on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _resolve_path(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(location)


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a URI that ``pyarrow.fs`` can open inside a task."""
    return re.sub(
        r"^s3[an]:", "s3:", _resolve_path(spark, path)[1].toUri().toASCIIString()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, as Spark's readers report it."""
    return _resolve_path(spark, path)[1].toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    file_system, location = _resolve_path(spark, path)
    return file_system.exists(location)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, location = _resolve_path(spark, path)
    file_system.mkdirs(location)


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden temporary folder in ``parent`` and delete it recursively on exit."""
    folder = f"{parent}/_work-{uuid.uuid4().hex}"
    file_system, location = _resolve_path(spark, folder)
    file_system.mkdirs(location)
    try:
        yield folder
    finally:
        file_system.delete(location, True)


def _glob_status(spark: SparkSession, pattern: str):
    file_system, location = _resolve_path(spark, pattern)
    return file_system.globStatus(location) or ()


def count_matches(spark: SparkSession, pattern: str) -> int:
    return len(_glob_status(spark, pattern))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob. They are fetched from the JVM in a single call."""
    matches = _glob_status(spark, pattern)
    jvm = spark._jvm
    if not matches:
        return []
    paths = jvm.scala.Predef.genericWrapArray(
        jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
    )
    return sorted(paths.mkString("\n").split("\n"))


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted basenames of the paths matching a glob."""
    return sorted(path.rpartition("/")[2] for path in matching_paths(spark, pattern))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as a report."""
    file_system, location = _resolve_path(spark, path)
    stream = file_system.create(location)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, or return an empty string if it does not exist."""
    file_system, location = _resolve_path(spark, path)
    if not file_system.exists(location):
        return ""
    stream = file_system.open(location)
    try:
        return stream.readAllBytes().decode("utf-8")
    finally:
        stream.close()


def publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> None:
    """Publish ``folder`` atomically by calling ``write`` on a hidden staging folder and then renaming it.

    Readers never see partial output, even if the job is interrupted.
    """
    file_system, target = _resolve_path(spark, folder)
    staging_dir = f"{target.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    write(staging_dir)
    if file_system.exists(target) or not file_system.rename(
        _resolve_path(spark, staging_dir)[1], target
    ):
        raise FileExistsError(
            f"could not publish {folder}; is another job writing there?"
        )
