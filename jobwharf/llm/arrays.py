"""Executor-side helpers for ragged arrays, stored as flat values plus row start offsets and a final end offset."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the input text, so tasks process text in small batches.
MAX_BATCH_BYTES = 2 * 1_048_576


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def positions_in_runs(start_mask: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    positions = np.arange(len(start_mask))
    return positions - np.maximum.accumulate(np.where(start_mask, positions, 0))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def unpack_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of a list array, which must not contain nulls."""
    return lists.flatten(), lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def unpack_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_strings(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split strings before the marked bytes. Return the non-empty parts and each string's offset into them."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    parts = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return parts.dictionary_encode(), np.searchsorted(boundaries, offsets)


def slices_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total weight, excluding each slice's last element, is at most ``limit``."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(weights)[:-1] // limit))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    ]


def text_slices(texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES) -> list[slice]:
    return slices_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty batches with about ``max_bytes`` in their ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses its workers, which would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
