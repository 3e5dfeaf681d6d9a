"""Read a single JSON document of any size and formatting in parallel.

Spark cannot split a multiline document. This module divides a file into byte splits and scans each one for the effect
of its quotes and brackets on nesting depth. Prefix sums over the results give each split's starting state: whether it
is inside a string, its depth, and the number of preceding elements. Splits are then aligned to element boundaries and
divided into slices, which are small arrays that Spark parses as usual. Only scan results are shuffled, never the text.

A *cut* is a bracket or comma at the nesting level of the target array. Cuts are numbered sequentially within a file.
"""

from __future__ import annotations

import math
import posixpath
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from jobwharf import storage
from jobwharf.functions import json
from jobwharf.functions.json_structure import Delimiters, scan_structure
from jobwharf.operators.grouping import get_shuffle_partitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 8 * 1_048_576

_SPLITS_PER_TASK, _SLICES_PER_SPLIT = 16, 16
_LOOK_BACK_BYTES = 4_096
_CLOSING_BRACKETS = {b"[": b"]", b"{": b"}"}

# A split's delimiters at one nesting level: their count, the offset of the first, the offset just past the last
# closing bracket, the number of opening brackets, and the last opening bracket.
_LEVEL_TYPE = pa.struct(
    dict.fromkeys(("marks", "first", "closed", "openers"), pa.int64())
    | {"opener": pa.binary()}
)
# Net depth change, minimum depth, and the four levels starting at that minimum. Deeper levels cannot end an element.
_DEPTH_REPORT_TYPE = pa.struct(
    {"rise": pa.int64(), "low": pa.int64(), "levels": pa.list_(_LEVEL_TYPE)}
)
_SPLIT_SCAN_SCHEMA = pa.schema(
    {"flips": pa.bool_(), "outside": _DEPTH_REPORT_TYPE, "inside": _DEPTH_REPORT_TYPE}
)
# A slice and the index of its preceding cut. A null index marks the remainder: the range's text outside all slices.
_SLICE_SCHEMA = pa.schema({"cut": pa.int64(), "body": pa.binary()})


def read_slices(
    files: DataFrame, root: str, array_path: Column, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Split each file's array at ``$`` or ``$.name`` into slices: a JSON array ``body`` and its ``first_position``.

    ``files`` holds ``list_files`` rows for non-empty files; its columns are preserved. A file that is malformed or has
    no such array yields one row with nulls. Each element, and the content outside the array, must fit within Spark's
    2 GB limit for a single value. The read fails if a file is modified while it is being read.
    """
    return _read(files, root, array_path, split_bytes, cut_off=False)


def read_truncated_slices(
    files: DataFrame, root: str, array_path: Column, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Like ``read_slices``, for files that end before their outermost bracket closes, e.g. after a failed upload.

    Each file is read as if its open brackets closed after the last complete object or array element; it is not
    modified. A file that is not truncated, has no such element or is malformed before then yields one row with nulls.
    """
    return _read(files, root, array_path, split_bytes, cut_off=True)


class _FileView(NamedTuple):
    """A read-only view of the first ``kept`` bytes of a file, with ``ending`` appended."""

    file: pa.NativeFile
    kept: int
    ending: bytes

    def read_at(self, count: int, start: int) -> bytes:
        file_bytes = (
            self.file.read_at(min(count, self.kept - start), start)
            if start < self.kept
            else b""
        )
        return (
            file_bytes
            + self.ending[max(start - self.kept, 0) : max(start + count - self.kept, 0)]
        )


def _file_view_size() -> Column:
    return col("kept") + F.length("ending")


def _read(
    files: DataFrame, root: str, array_path: Column, split_bytes: int, cut_off: bool
) -> DataFrame:
    files = storage.write_and_read(files)
    total_bytes = files.agg(F.sum("size_bytes")).first()[0] or 0
    tasks = max(
        get_shuffle_partitions(files),
        math.ceil(total_bytes / (_SPLITS_PER_TASK * split_bytes)),
    )
    flat_map = partial(
        _flat_map_files, storage.arrow_uri(files.sparkSession, root), tasks
    )
    slicer = partial(_slice_byte_range, math.ceil(split_bytes / _SLICES_PER_SPLIT))

    def scan_splits(views: DataFrame) -> DataFrame:
        splits = views.withColumn(
            "start", explode(sequence(lit(0), _file_view_size() - 1, lit(split_bytes)))
        )
        return _resolve_split_depths(
            flat_map(splits, partial(_scan_split, split_bytes), _SPLIT_SCAN_SCHEMA)
        )

    with_level = files.withColumns(
        {"array_path": array_path, "level": when(array_path == "$", 1).otherwise(2)}
    )
    views = with_level.withColumns({"kept": col("size_bytes"), "ending": lit(b"")})
    if cut_off:
        views = storage.write_and_read(
            with_level.join(_compute_truncation_repairs(scan_splits(views)), "path")
        )
    ranges = storage.write_and_read(_compute_byte_ranges(scan_splits(views)))
    arrays = storage.write_and_read(
        _find_valid_arrays(flat_map(ranges, slicer, _SLICE_SCHEMA))
    )

    slices = flat_map(ranges.join(arrays, "path"), slicer, _SLICE_SCHEMA).where(
        "cut >= first_cut and cut < last_cut"
    )
    first_position = col("cut") - col("first_cut")
    body = col("body").cast("string")
    readable = slices.select(
        *files.columns, first_position.alias("first_position"), body
    )
    return readable.unionByName(
        files.join(arrays, "path", "left_anti"), allowMissingColumns=True
    )


def _resolve_split_depths(scans: DataFrame) -> DataFrame:
    """Pick each split's ``report`` by whether it starts in a string, and add its minimum absolute depth as ``low``."""
    preceding = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    in_string = count_if("flips").over(preceding) % 2 == 1
    with_report = scans.withColumn(
        "report", when(in_string, col("inside")).otherwise(col("outside"))
    )
    return with_report.withColumn(
        "low", zeroifnull(F.sum("report.rise").over(preceding)) + col("report.low")
    )


def _marks_at_level(level: Column | int) -> Column:
    return get("report.levels", (level - col("low")).try_cast("int"))


def _compute_truncation_repairs(splits: DataFrame) -> DataFrame:
    """For each truncated file, compute the byte count to retain (``kept``) and the brackets to append (``ending``)."""
    is_root_array = col("level") == 1
    files = splits.groupBy("path", "level").agg(
        *(
            F.max(col("start") + _marks_at_level(level)["closed"]).alias(
                f"closed_{level}"
            )
            for level in (1, 2, 3)
        ),
        max_by(
            _marks_at_level(2)["opener"],
            when(_marks_at_level(2)["openers"] > 0, col("start")),
        ).alias("opener"),
    )
    retained_bytes = greatest("closed_2", when(~is_root_array, col("closed_3")))
    suffix = (
        when(is_root_array, b"]")
        .when(retained_bytes == col("closed_2"), b"}")
        .when(col("opener") == b"[", b"]}")
        .otherwise(b"}}")
    )
    truncated = files.where(isnull("closed_1") & retained_bytes.isNotNull())
    return truncated.select(
        "path", retained_bytes.alias("kept"), suffix.alias("ending")
    )


def _compute_byte_ranges(splits: DataFrame) -> DataFrame:
    """Align splits to their first cuts, returning ``start``, ``end``, ``cuts_before`` and the preceding ``opener``.

    A file is dropped unless it is a single container of the expected type with balanced quotes and brackets.
    """
    by_offset = Window.partitionBy("path").orderBy("start")
    preceding = by_offset.rowsBetween(Window.unboundedPreceding, -1)
    whole_file = by_offset.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    outermost = _marks_at_level(1)
    cuts = _marks_at_level(col("level"))
    has_valid_structure = (
        (count_if("flips").over(whole_file) % 2 == 0)
        & (F.sum("report.rise").over(whole_file) == 0)
        & (F.min("low").over(whole_file) == 0)
        & (F.sum(outermost["openers"]).over(whole_file) == 1)
        & (
            F.max(outermost["opener"]).over(whole_file)
            == when(col("level") == 1, b"[").otherwise(b"{")
        )
    )
    annotated = splits.withColumns(
        {
            "is_sound": has_valid_structure,
            "cuts_before": zeroifnull(F.sum(cuts["marks"]).over(preceding)),
            "opener": F.last(cuts["opener"], ignorenulls=True).over(preceding),
            "start": when(col("start") == 0, 0).otherwise(col("start") + cuts["first"]),
        }
    )
    end = coalesce(lead("start").over(by_offset), _file_view_size())
    aligned = annotated.where("is_sound and start is not null").withColumn("end", end)
    return aligned.drop(*_SPLIT_SCAN_SCHEMA.names, "report", "low", "is_sound")


def _find_valid_arrays(slices: DataFrame) -> DataFrame:
    """Find the target array's ``first_cut`` and ``last_cut`` in each file whose slices and remainder are all valid."""
    is_slice = isnotnull("cut")
    body = col("body").cast("string")
    remainders = sort_array(
        collect_list(when(~is_slice, struct("start", body.alias("body"))))
    )
    files = (
        json.with_document(slices, when(is_slice, body))
        .groupBy("path", "array_path")
        .agg(
            bool_and(~is_slice | isnotnull("document")).alias("is_valid"),
            array_join(remainders["body"], "").alias("remainder"),
        )
    )
    arrays = json.with_elements(files.where("is_valid"), "remainder", col("array_path"))
    first, last = (json.as_integer(get("elements.value", index)) for index in range(2))
    return arrays.where(isnotnull("elements")).select(
        "path", first.alias("first_cut"), last.alias("last_cut")
    )


def _flat_map_files(
    uri: str,
    tasks: int,
    rows: DataFrame,
    read: Callable[[_FileView, dict], Iterable[tuple]],
    added: pa.Schema,
) -> DataFrame:
    """Repartition ``rows``, call ``read`` on each row's file, and emit one row per tuple with the ``added`` columns."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for index, row in enumerate(batch.to_pylist()):
                with file_system.open_input_file(
                    path := posixpath.join(base, row["path"])
                ) as file:
                    result = pa.record_batch(
                        list(
                            zip(*read(_FileView(file, row["kept"], row["ending"]), row))
                        ),
                        added,
                    )
                info = file_system.get_file_info(path)
                if (
                    info.size != row["size_bytes"]
                    or abs((info.mtime - row["last_modified"]).total_seconds()) >= 1
                ):
                    raise OSError(f"{path} changed while it was being read")
                repeated = batch.take([index] * len(result))
                yield pa.record_batch(
                    repeated.columns + result.columns,
                    repeated.column_names + added.names,
                )

    schema = StructType([*rows.schema, *from_arrow_schema(added)])
    return rows.repartition(tasks, "path", "start").mapInArrow(read_files, schema)


def _scan_split(split_bytes: int, text: _FileView, split: dict) -> Iterator[tuple]:
    data = text.read_at(split_bytes, split["start"])
    structure = scan_structure(
        data, begins_escaped=_count_preceding_backslashes(text, split["start"]) % 2 == 1
    )
    yield structure.flips, _build_depth_report(
        data, structure.outside
    ), _build_depth_report(data, structure.inside)


def _count_preceding_backslashes(text: _FileView, offset: int) -> int:
    end = offset
    while end > 0:
        start = max(end - _LOOK_BACK_BYTES, 0)
        if stripped := text.read_at(end - start, start).rstrip(b"\\"):
            return offset - start - len(stripped)
        end = start
    return offset


def _build_depth_report(data: bytes, delimiters: Delimiters) -> tuple:
    levels = delimiters.levels()
    min_depth = np.cumsum(delimiters.steps).min(initial=0)

    def summarize_level(level: int) -> tuple:
        offsets = delimiters.places[levels == level]
        deltas = delimiters.steps[levels == level]
        openers = offsets[deltas > 0]
        closers = offsets[deltas < 0]
        last_opener = data[openers[-1] : openers[-1] + 1] if len(openers) else None
        first_offset = offsets[0] if len(offsets) else None
        last_closer_end = closers[-1] + 1 if len(closers) else None
        return len(offsets), first_offset, last_closer_end, len(openers), last_opener

    return (
        delimiters.steps.sum(),
        min_depth,
        [summarize_level(level) for level in range(min_depth, min_depth + 4)],
    )


def _slice_byte_range(
    slice_bytes: int, text: _FileView, stretch: dict
) -> Iterator[tuple]:
    """Yield the slices of every container at the target level, each wrapped in its brackets, then the remainder.

    In the remainder, objects at that level are empty and arrays hold only the indices of their first and last cuts.
    """
    start = stretch["start"]
    length = stretch["end"] - stretch["start"]
    level = stretch["level"]
    # Read one extra byte: the next range's first cut terminates this range's last slice.
    data = text.read_at(length + 1, start)
    delimiters = scan_structure(data).outside
    is_cut = (
        delimiters.levels(level - (data[:1] in _CLOSING_BRACKETS) if start else 0)
        == level
    )
    offsets = delimiters.places[is_cut]
    deltas = delimiters.steps[is_cut]
    boundaries = np.flatnonzero(
        (deltas != 0)
        | (np.diff(offsets // slice_bytes, prepend=-1) > 0)
        | (offsets == length)
    )
    ends = [*offsets[boundaries].tolist(), length]

    opener = stretch["opener"]
    remainder = [data[: ends[0]]]
    for cut_index, offset, end in zip(
        (stretch["cuts_before"] + boundaries).tolist(), ends, ends[1:]
    ):
        if offset == length:
            break
        delimiter = data[offset : offset + 1]
        content = data[offset + 1 : end]
        if delimiter in _CLOSING_BRACKETS.values():
            remainder += [
                b"%d]" % cut_index if delimiter == b"]" else delimiter,
                content,
            ]
            continue
        if delimiter in _CLOSING_BRACKETS:
            opener = delimiter
            remainder.append(b"[%d," % cut_index if delimiter == b"[" else delimiter)
        is_missing_element = (
            b"," in (delimiter, data[end : end + 1]) and not content.strip()
        )
        yield cut_index, (
            None
            if is_missing_element
            else b"".join((opener, content, _CLOSING_BRACKETS[opener]))
        )
    yield None, b"".join(remainder)
