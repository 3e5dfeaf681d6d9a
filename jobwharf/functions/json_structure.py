"""Locate brackets and commas in a chunk of JSON bytes using vectorized operations, without parsing values.

Based on stage 1 of Langdale and Lemire, "Parsing Gigabytes of JSON per Second" (2019). Each bracket or comma
has the nesting level of its container, starting at 1 for the outermost.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CLOSER, _COMMA, _OPENER, _QUOTE, _BACKSLASH = range(1, 6)
_KIND_BY_CHAR = {
    "]": _CLOSER,
    "}": _CLOSER,
    ",": _COMMA,
    "[": _OPENER,
    "{": _OPENER,
    '"': _QUOTE,
    "\\": _BACKSLASH,
}
_KIND_BY_BYTE = bytes(_KIND_BY_CHAR.get(chr(code), 0) for code in range(256))


class Delimiters(NamedTuple):
    """Byte offsets (``places``) of brackets and commas, and the change in nesting depth at each (``steps``)."""

    places: np.ndarray
    steps: np.ndarray

    def levels(self, start_depth: int = 0) -> np.ndarray:
        """Return the nesting level of each delimiter for a chunk that begins at ``start_depth``."""
        return start_depth + np.cumsum(self.steps) + (self.steps < 0)


class ChunkStructure(NamedTuple):
    """A chunk's delimiters if it starts ``outside`` or ``inside`` a string, and whether it toggles that state."""

    outside: Delimiters
    inside: Delimiters
    flips: bool


def scan_structure(chunk: bytes, begins_escaped: bool = False) -> ChunkStructure:
    """Scan a chunk that may start and end at any offset, even after a backslash that escapes its first byte."""
    kinds = np.frombuffer(chunk.translate(_KIND_BY_BYTE), np.int8)
    offsets = np.flatnonzero(kinds[begins_escaped:] > 0) + begins_escaped
    kinds = kinds[offsets]

    # In a run of backslashes, the first, third and so on each escape the next byte.
    backslashes = offsets[kinds == _BACKSLASH]
    run_starts = np.maximum.accumulate(
        np.where(np.diff(backslashes, prepend=-2) > 1, backslashes, 0)
    )
    escaped = backslashes[(backslashes - run_starts) % 2 == 0] + 1
    quotes = np.setdiff1d(offsets[kinds == _QUOTE], escaped, assume_unique=True)

    offsets = offsets[kinds <= _OPENER]
    depth_deltas = kinds[kinds <= _OPENER] - _COMMA
    odd_parity = np.searchsorted(quotes, offsets) % 2 == 1
    return ChunkStructure(
        Delimiters(offsets[~odd_parity], depth_deltas[~odd_parity]),
        Delimiters(offsets[odd_parity], depth_deltas[odd_parity]),
        len(quotes) % 2 == 1,
    )
