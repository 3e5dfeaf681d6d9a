"""Column expressions for trimming, normalising and searching text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract_all,
    sort_array,
    when,
)

# Every character with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def string_array(values: Iterable[str]) -> Column:
    """Return an array literal that is typed as ``array<string>`` even when empty."""
    return lit(list(values)).cast("array<string>")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is empty or whitespace-only. Null input returns null."""
    return ltrim(text, lit(WHITESPACE)) == ""


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase ``text`` for comparison."""
    return lower(strip(text))


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def is_filled(text: Column | str) -> Column:
    """Return a predicate that filters out nulls and empty strings and can be pushed down to a Parquet scan."""
    return as_column(text) != ""


def _build_alternation(terms: Iterable[str]) -> str:
    """Build a regex matching any of ``terms``, grouped by first character so each prefix is tested only once."""
    groups = groupby(sorted(terms), key=lambda term: term[:1])
    branches = [
        f"{re.escape(head)}(?:{'|'.join(re.escape(term[1:]) for term in group)})"
        for head, group in groups
    ]
    return "|".join(branches) or "(?!)"


def contains_any(text: Column | str, terms: Iterable[str]) -> Column:
    """Return whether the lowercased text contains any of ``terms`` as a substring. Never returns null."""
    return coalesce(lower(text).rlike(_build_alternation(terms)), lit(False))


def find_whole_words(text: Column | str, terms: Iterable[str]) -> Column:
    """Return the sorted, distinct ``terms`` that occur in the lowercased text with no adjacent letter or digit."""
    pattern = (
        rf"(?:^|[^\p{{L}}\p{{N}}])({_build_alternation(terms)})(?![\p{{L}}\p{{N}}])"
    )
    return sort_array(array_distinct(regexp_extract_all(lower(text), lit(pattern))))


def first_matching_label(text: Column, labels: Mapping[str, str]) -> Column:
    """Return the label of the first term in ``labels`` that ``text`` contains, or null if none matches."""
    return coalesce(
        *(when(text.contains(term), label) for term, label in labels.items()), lit(None)
    )
