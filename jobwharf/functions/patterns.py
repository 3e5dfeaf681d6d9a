"""Regex matching and extraction of required literals, which let an index prefilter candidate texts."""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_instr,
    replace,
    try_reflect,
    upper,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matching is unanchored and case-insensitive, including for non-ASCII characters.
PATTERN_FLAGS = "(?diu)"

_QUOTATION_OR_ESCAPE = re.compile(
    r"\\Q(?P<quoted>.*?)(?:\\E|\Z)|(?P<escape>\\.)", re.DOTALL
)
# Covers a common subset of Java regex syntax. Comment mode, character codes, nested classes, etc. are not parsed.
_TOKEN = re.compile(
    r"""(?P<flags>\(\?[dimsu-]*\)) | (?P<choice>\|)
      | (?P<open>\( (?: \? (?: [dimsu-]*: | > | <\w+> | (?P<lookaround><?[=!]) ) )? )
      | (?: \\(?P<escaped>[^0-9A-Za-z]) | (?P<plain>[^\\\[\](){}.*+?^$]) | (?P<close>\)) | \\[1-9][0-9]* | \\k<\w+>
          | [.^$] | \\[AbBdDsSwWzZnrt] | \\[pP]\{\w+\} | \[\^?+(?:[^\\\[\]]|\\[^0-9A-Za-z]|\\[dDsSwW])+\] )
        (?: (?: (?P<optional>[*?]|\{0+(?:,[0-9]*)?\}) | (?P<repeated>\+|\{[0-9]+(?:,[0-9]*)?\}) ) [?+]? )?""",
    re.VERBOSE,
)
# Consecutive alternations grow combinatorially. One that would exceed this limit is treated as a wildcard.
_MAX_ALTERNATIVES = 64
# Longer patterns have so many literals that the index lookups would cost more than running the regex.
_MAX_PATTERN_LENGTH = 2_000

# A sequence of literals separated by wildcards. The first and last are contiguous with the surrounding pattern.
Alternative = tuple[str, ...]
_MATCH_EMPTY: list[Alternative] = [("",)]
_MATCH_ANY: list[Alternative] = [("", "")]


def is_valid_pattern(text: Column) -> Column:
    """Return whether ``text`` compiles with the Java regex engine that Spark uses."""
    return try_reflect(lit("java.util.regex.Pattern"), lit("compile"), text).isNotNull()


def matches(text: Column, pattern: Column | str) -> Column:
    """Return whether a valid pattern matches ``text``. The empty pattern always matches; no other matches null."""
    has_match = regexp_instr(text, concat(lit(PATTERN_FLAGS), pattern)) > 0
    return (length(pattern) == 0) | has_match


def caseless(text: Column) -> Column:
    """Case-fold ``text`` so that characters equivalent under ``PATTERN_FLAGS`` compare equal.

    Lowercasing U+0130 yields an i and a combining dot, which is removed. Without this intermediate step, Spark would
    optimise away the ``lower`` call.
    """
    return upper(replace(lower(text), lit("\N{COMBINING DOT ABOVE}")))


def extract_required_literals(pattern: Column | str) -> Column:
    """Return an array of literals per alternative of a valid pattern. Any match contains all literals of some array."""

    @arrow_udf("array<array<string>>")
    def required_literals_udf(patterns: pa.Array) -> pa.Array:
        return pa.array(
            map(ways_to_match, patterns.to_pylist()), pa.list_(pa.list_(pa.string()))
        )

    return required_literals_udf(make_valid_utf8(pattern))


def ways_to_match(pattern: str) -> list[Alternative]:
    """Expand a pattern into its alternatives. Unsupported syntax becomes a wildcard to avoid false negatives."""
    pattern = _QUOTATION_OR_ESCAPE.sub(
        lambda match: match["escape"] or re.escape(match["quoted"]), pattern
    )
    stack = []
    completed = []
    current = _MATCH_EMPTY
    pos = 0
    while token := _TOKEN.match(pattern, pos, _MAX_PATTERN_LENGTH):
        pos = token.end()
        if token["open"]:
            stack.append((completed, current, token["lookaround"]))
            completed, current = [], _MATCH_EMPTY
        elif token["choice"]:
            completed = completed + current
            current = _MATCH_EMPTY
        elif token["close"] and stack:
            group, (completed, current, is_lookaround) = (
                completed + current,
                stack.pop(),
            )
            current = _concat_alternatives(
                current, _MATCH_EMPTY if is_lookaround else group, token
            )
        elif not token["flags"]:
            character = token["escaped"] or token["plain"]
            current = _concat_alternatives(
                current, [(character,)] if character else _MATCH_ANY, token
            )
    return completed + current if pos == len(pattern) else _MATCH_ANY


def _concat_alternatives(
    prefixes: list[Alternative], suffixes: list[Alternative], token: re.Match
) -> list[Alternative]:
    if token["optional"] or len(prefixes) * len(suffixes) > max(
        _MAX_ALTERNATIVES, len(prefixes), len(suffixes)
    ):
        suffixes = _MATCH_ANY
    elif token["repeated"]:
        suffixes = [(*suffix, suffix[-1]) for suffix in suffixes]
    return [
        (*prefix[:-1], prefix[-1] + suffix[0], *suffix[1:])
        for prefix in prefixes
        for suffix in suffixes
    ]
