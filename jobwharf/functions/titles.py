"""Extraction of candidate roles from free-text job titles."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from jobwharf.functions.text import normalize_text
from jobwharf.vocabulary import REPORT_CITIES


class TitleTerms(NamedTuple):
    """Lowercase stop words and phrases to remove from a title when extracting its role."""

    # Seniority levels, removed only as a prefix. As a suffix, as in 'Team Lead', they are part of the role.
    grades: Sequence[str] = tuple(
        "senior snr sr junior jnr jr graduate grad trainee lead principal staff".split()
    )
    # Locations and work arrangements, removed at any position.
    settings: Sequence[str] = (
        *(city.lower() for city in REPORT_CITIES),
        *"australia nsw vic qld apac europe auckland berlin london singapore".split(),
        *"remote hybrid onsite urgent casual temporary permanent".split(),
        *("on site", "part time", "full time", "fixed term"),
    )
    # Qualifiers, removed only from segments with no role words, since they can be part of a role ('Contract Manager').
    asides: Sequence[str] = ("contract", "freelance", "ref", "level")


ABBREVIATIONS = {
    "asst": "assistant",
    "dev": "developer",
    "eng": "engineer",
    "exec": "executive",
    "mgr": "manager",
}

WORD_CHARACTERS = r"\p{L}\p{M}\p{N}+#"

_SEGMENT_SEPARATOR = r"(?U)[,;:|–—()\[\]]|\s[-/]\s"
_LEVEL = r"i{1,3}|iv|\d++"


def extract_role_candidates(
    title: Column | str, terms: TitleTerms = TitleTerms()
) -> Column:
    """Every segment of a title that could be its role, and every reading like 'Manager, Sales' as 'sales manager'.

    'Remote - Sr. Backend Eng II, Payments' gives 'backend engineer' and 'payments'. A title of which nothing
    would be left is only lower-cased and trimmed.
    """

    def build_candidates(segments: Column) -> Column:
        def swap_with_next(noun: Column, index: Column) -> Column:
            return when(
                ~noun.contains(" "), concat(get(segments, index + 1), lit(" "), noun)
            )

        candidates = concat(
            segments, array_compact(transform(segments, swap_with_next))
        )
        return when(size(segments) > 0, candidates).otherwise(
            array(normalize_text(title))
        )

    cleaned = transform(
        split(lower(title), _SEGMENT_SEPARATOR),
        lambda segment: _extract_role_words(segment, terms),
    )
    return flatten(transform(array(array_remove(cleaned, "")), build_candidates))


def _extract_role_words(segment: Column, terms: TitleTerms) -> Column:
    seniority, setting, qualifier = (
        "|".join(map(re.escape, words)) or "(?!)" for words in terms
    )
    words = concat(
        trim(regexp_replace(segment, f"[^{WORD_CHARACTERS}]+", " ")), lit(" ")
    )
    for pattern in (
        f"(?<![^ ])(?:{setting}) ",
        rf"^(?:(?:{seniority}|{qualifier}|{_LEVEL}) )++\z|^(?:(?:{seniority}) )++",
        rf"(?<= )(?:level )?(?:{_LEVEL}) \z",
    ):
        words = regexp_replace(words, pattern, "")
    for abbreviation, expansion in ABBREVIATIONS.items():
        words = regexp_replace(words, f"(?<![^ ]){abbreviation}(?= )", expansion)
    return trim(words)
