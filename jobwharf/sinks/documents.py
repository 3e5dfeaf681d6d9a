"""Read and write JSON documents of any size, made up of a prefix, the items of one array, and a suffix.

The prefix, each item and the suffix take one line each, so documents are valid JSON and can be read in parallel::

    {"total_jobs":2,"jobs":[
     {"job_title":"Cook"}
    ,{"job_title":"Nurse"}
    ]}
"""

from __future__ import annotations

import io
import os
import posixpath
import shutil
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    from_json,
    lit,
    regexp_replace,
    sort_array,
    stack,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from jobwharf import storage
from jobwharf.functions.json import READ_OPTIONS, to_json_with_nulls
from jobwharf.operators.grouping import get_shuffle_partitions
from jobwharf.sources.objects import object_key_to_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# On a mounted filesystem, documents above this byte threshold are assembled by multiple tasks in parallel.
SHARED_FROM_SETTING = "spark.jobwharf.documents.sharedFromBytes"
SHARED_FROM_BYTES = 256 * 1_048_576

_HEAD, _ITEM, _TAIL = range(3)
_BUFFER_BYTES = 1_048_576
_FRAGMENT = "name string, path string, place long, size long, has_items boolean"
# Maps the fragment at ``path`` to a byte offset in its document's staging file (``draft``).
_PLACEMENT = pa.schema(
    {
        "name": pa.string(),
        "draft": pa.string(),
        "path": pa.string(),
        "offset": pa.int64(),
        "needs_comma": pa.bool_(),
    }
)


def build_envelope_prefix(header: Column) -> Column:
    """Build a JSON object prefix from the fields of the ``header`` struct, ending with an open ``jobs`` array."""
    return regexp_replace(to_json_with_nulls(header), r"\}\z", ',"jobs":[')


def write_documents(
    heads: DataFrame, items: DataFrame, order: Sequence[str], root: str
) -> None:
    """Write one file under ``root`` per ``object_key`` and ``head``, with its ``item`` strings sorted by ``order``.

    ``head`` is either ``[`` or the result of ``build_envelope_prefix``. Each file is published atomically and
    overwrites any existing file of the same name. A document with no items is written only if its file already exists.

    Lines are range-partitioned, so a large document spans multiple tasks, each streaming its fragment to storage. On a
    mounted filesystem, the fragments of a document above the size threshold are then copied to their offsets in
    parallel and verified before the final rename. Other stores allow one writer per file, so one task merges them.
    """
    spark = heads.sparkSession
    storage.make_folder(spark, root)
    tail = when(col("head") == "[", "]").otherwise("]}")
    boundary_lines = heads.select(
        "object_key",
        stack(lit(2), lit(_HEAD), "head", lit(_TAIL), tail).alias("kind", "line"),
    )
    item_lines = items.select(
        "object_key", lit(_ITEM).alias("kind"), col("item").alias("line"), *order
    )
    sorted_lines = item_lines.unionByName(
        boundary_lines, allowMissingColumns=True
    ).orderBy("object_key", "kind", *order)
    output_lines = sorted_lines.select(
        object_key_to_path("object_key").alias("name"),
        "kind",
        col("line").cast("binary"),
    )

    with storage.work_folder(spark, root) as work_dir:
        folder_args = storage.arrow_uri(spark, root), posixpath.basename(work_dir)
        fragments = output_lines.mapInArrow(
            partial(_write_fragments, *folder_args), _FRAGMENT
        )
        parts = sort_array(collect_list(struct("place", "path", "size", "has_items")))
        documents = fragments.groupBy("name").agg(parts.alias("parts"))
        merge_fn = partial(
            _merge_fragments,
            *folder_args,
            int(spark.conf.get(SHARED_FROM_SETTING, str(SHARED_FROM_BYTES))),
        )
        placements = storage.write_and_read(
            documents.mapInArrow(merge_fn, from_arrow_schema(_PLACEMENT))
        )
        if not placements.isEmpty():
            # Run each step as a separate job so that executor loss never recomputes an earlier step.
            _for_each(placements, _copy_into_place)
            _for_each(placements, _verify_placement)
            _for_each(
                placements.select("name", "draft").distinct(),
                partial(_publish_once, *folder_args),
            )


def _for_each(rows: DataFrame, act: Callable[[dict], None]) -> None:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                act(row)
            yield batch

    repartitioned = rows.repartition(get_shuffle_partitions(rows))
    repartitioned.mapInArrow(process_partition, rows.schema).write.format("noop").mode(
        "append"
    ).save()


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the documents at or under ``paths`` as one row per ``line``, with its ``file`` name."""
    lines = spark.read.text(
        list(paths), pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return lines.select(
        col("_metadata.file_name").alias("file"), col("value").alias("line")
    )


def parse_items(lines: DataFrame, schema: str) -> DataFrame:
    """Parse item lines from ``read_lines`` into ``file`` and an ``item`` struct. Malformed lines raise an error."""
    item = from_json(substr("line", lit(2)), schema, READ_OPTIONS)
    return lines.where(substring("line", 1, 2).isin(" {", ",{")).select(
        "file", item.alias("item")
    )


def parse_headers(lines: DataFrame, schema: str) -> DataFrame:
    """Parse envelope prefixes from ``read_lines`` into ``file`` and a ``header`` struct."""
    header = from_json(concat("line", lit("]}")), schema, READ_OPTIONS)
    return lines.where(col("line").startswith("{")).select(
        "file", header.alias("header")
    )


class _DocumentFolder:
    """Executor-side access to the document output directory."""

    def __init__(self, uri: str, work_name: str) -> None:
        self.store, self._base = fs.FileSystem.from_uri(uri)
        self._work_dir = f"{self._base}/{work_name}"

    def new_draft(self) -> tuple[str, pa.NativeFile]:
        path = f"{self._work_dir}/{uuid.uuid4().hex}"
        return path, self.store.open_output_stream(path, buffer_size=_BUFFER_BYTES)

    def publish(self, draft: str, name: str) -> None:
        self.store.create_dir(posixpath.dirname(f"{self._base}/{name}"))
        self.store.move(draft, f"{self._base}/{name}")

    def holds(self, name: str) -> bool:
        return self.store.get_file_info(f"{self._base}/{name}").is_file


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
    )


def _write_fragments(
    uri: str, work_name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Publish documents contained entirely in this partition, and yield fragment metadata for the rest.

    The first item of a fragment is prefixed with a space as a placeholder for a comma.
    """
    folder = _DocumentFolder(uri, work_name)
    for name, rows in groupby(_iter_rows(batches), itemgetter(0)):
        (staging_path, stream), seen_kinds = folder.new_draft(), set()
        with stream:
            for _, kind, line in rows:
                stream.write(
                    b"%s%s\n"
                    % (
                        b"" if kind != _ITEM else b"," if _ITEM in seen_kinds else b" ",
                        line,
                    )
                )
                seen_kinds.add(kind)
            size = stream.tell()
        if not seen_kinds >= {_HEAD, _TAIL}:
            metadata = {
                "place": TaskContext.get().partitionId(),
                "size": size,
                "has_items": _ITEM in seen_kinds,
            }
            yield pa.RecordBatch.from_pylist(
                [{"name": name, "path": staging_path, **metadata}]
            )
        elif _ITEM in seen_kinds or folder.holds(name):
            folder.publish(staging_path, name)


def _merge_fragments(
    uri: str, work_name: str, shared_from: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge and publish each document, or yield its fragment placements if it is to be assembled in parallel."""
    folder = _DocumentFolder(uri, work_name)
    for name, parts in _iter_rows(batches):
        exceeds_threshold = (
            sum(part["size"] for part in parts if part["has_items"]) > shared_from
        )
        if exceeds_threshold and isinstance(folder.store, fs.LocalFileSystem):
            yield pa.record_batch(list(zip(*_plan_placements(name, parts))), _PLACEMENT)
            continue
        (staging_path, stream), has_items = folder.new_draft(), False
        with stream:
            for part in parts:
                with io.BufferedReader(
                    folder.store.open_input_stream(part["path"])
                ) as fragment:
                    if part is parts[0]:
                        stream.write(fragment.readline())
                    first_byte = fragment.read(1)
                    stream.write(
                        b"," if has_items and first_byte == b" " else first_byte
                    )
                    has_items |= first_byte == b" "
                    shutil.copyfileobj(fragment, stream, _BUFFER_BYTES)
        if has_items or folder.holds(name):
            folder.publish(staging_path, name)


def _plan_placements(name: str, parts: Sequence[dict]) -> Iterator[tuple]:
    """Yield a placement for each fragment after the first, which serves as the staging file."""
    offsets, cumulative_has_items = (
        accumulate(map(itemgetter(key), parts)) for key in ("size", "has_items")
    )
    for part, offset, has_prior_items in zip(parts[1:], offsets, cumulative_has_items):
        yield name, parts[0]["path"], part["path"], offset, bool(
            has_prior_items and part["has_items"]
        )


def _read_fragment_blocks(placement: dict) -> Iterator[bytes]:
    with open(placement["path"], "rb") as fragment:
        if placement["needs_comma"]:
            fragment.seek(1)
            yield b","
        yield from iter(partial(fragment.read, _BUFFER_BYTES), b"")


def _copy_into_place(placement: dict) -> None:
    """Copy a fragment to its offset. Retries are idempotent and cannot recreate a staging file once it is published."""
    with open(placement["draft"], "r+b") as staging_file:
        staging_file.seek(placement["offset"])
        staging_file.writelines(_read_fragment_blocks(placement))
        staging_file.flush()
        os.fsync(staging_file.fileno())


def _verify_placement(placement: dict) -> None:
    """Verify a copied fragment. Some mounts, such as object store mounts, keep only the last writer's changes."""
    with open(placement["draft"], "rb") as staging_file:
        staging_file.seek(placement["offset"])
        if any(
            staging_file.read(len(block)) != block
            for block in _read_fragment_blocks(placement)
        ):
            raise OSError(
                f"the storage lost part of {placement['name']}; raise {SHARED_FROM_SETTING} above its size"
            )


def _publish_once(uri: str, work_name: str, document: dict) -> None:
    """Publish the document unless an earlier task attempt already did."""
    folder = _DocumentFolder(uri, work_name)
    if os.path.exists(document["draft"]) or not folder.holds(document["name"]):
        folder.publish(document["draft"], document["name"])
