"""Typo-tolerant matching using blocking keys and weighted edit distance."""

from __future__ import annotations

import heapq
import math
import sys
from itertools import combinations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum edit cost as a fraction of the intended text's length. Transpositions cost least because they rarely
# produce another valid word, while substitutions often do (baker vs. maker).
TYPO_TOLERANCE = 0.25
SWAP_COST = 1.0
MISSING_LETTER_COST = 1.75
WRONG_LETTER_COST = 2.0

# Maximum keys per candidate word length. Keys of long words are shortened to stay within this limit.
_KEYS_PER_LENGTH = 256


def typo_blocking_keys(word: Column | str, is_typed: bool) -> Column:
    """Return blocking keys such that a typed word shares a key with every intended word within the typo tolerance.

    Two words that are k edits apart can be made equal by deleting at most k letters from each. A prefix of that
    common subsequence can therefore be formed from either word by skipping at most k letters. These are the keys.
    """

    @arrow_udf("array<string>")
    def blocking_keys_udf(words: pa.Array) -> pa.Array:
        return pa.array(
            [_generate_deletion_keys(word, is_typed) for word in words.to_pylist()],
            pa.list_(pa.string()),
        )

    return blocking_keys_udf(word)


def _generate_deletion_keys(word: str, is_typed: bool) -> list[str]:
    key_specs = set()
    for length in range(2 * len(word) + 1) if is_typed else [len(word)]:
        edits, key_len = int(TYPO_TOLERANCE * length), 0
        if abs(length - len(word)) <= edits:
            while (
                key_len < length - edits
                and math.comb(key_len + 1 + edits, edits) <= _KEYS_PER_LENGTH
            ):
                key_len += 1
            key_specs.add((edits, key_len))
    keys = (
        (edits, chars)
        for edits, key_len in key_specs
        for chars in combinations(word[: key_len + edits], key_len)
    )
    return sorted({f"{edits}:{''.join(chars)}" for edits, chars in keys})


def typo_count(typed: Column | str, meant: Column | str) -> Column:
    """Count the edits that turn the words of ``meant`` into those of ``typed``; null if the tolerance is exceeded.

    The edit count is also capped per word by its length, so that project is not treated as a typo of product.
    """

    @arrow_udf("int")
    def typo_count_udf(typed: pa.Array, meant: pa.Array) -> pa.Array:
        return pa.array(
            map(_count_typos, typed.to_pylist(), meant.to_pylist()), pa.int32()
        )

    return typo_count_udf(typed, meant)


def _count_typos(typed: str, meant: str) -> int | None:
    typed_words = typed.split(" ")
    meant_words = meant.split(" ")
    if len(typed_words) != len(meant_words):
        return None
    cost_budget = TYPO_TOLERANCE * sum(map(len, meant_words))
    total_edits = 0
    for typed_word, meant_word in zip(typed_words, meant_words):
        max_edits = int(TYPO_TOLERANCE * len(meant_word))
        result = _weighted_edit_distance(
            typed_word, meant_word, min(cost_budget, max_edits * WRONG_LETTER_COST)
        )
        if result is None or result[1] > max_edits:
            return None
        cost_budget = cost_budget - result[0]
        total_edits = total_edits + result[1]
    return total_edits


def _weighted_edit_distance(
    typed: str, meant: str, max_cost: float
) -> tuple[float, int] | None:
    """Return the minimum edit cost between two words and its edit count, or None if the cost exceeds ``max_cost``."""
    heap, visited = [(0.0, 0, 0, 0)], set()
    while heap[0][0] <= max_cost:
        cost, edits, i, j = heapq.heappop(heap)
        while i < len(typed) and j < len(meant) and typed[i] == meant[j]:
            i, j = i + 1, j + 1
        if (i, j) == (len(typed), len(meant)):
            return cost, edits
        if (i, j) not in visited and i <= len(typed) and j <= len(meant):
            visited.add((i, j))
            operations = [
                (MISSING_LETTER_COST, 0, 1),
                (MISSING_LETTER_COST, 1, 0),
                (WRONG_LETTER_COST, 1, 1),
            ]
            if typed[i : i + 2] == meant[j : j + 2][::-1]:
                operations.append((SWAP_COST, 2, 2))
            for edit_cost, typed_step, meant_step in operations:
                heapq.heappush(
                    heap, (cost + edit_cost, edits + 1, i + typed_step, j + meant_step)
                )
    return None
