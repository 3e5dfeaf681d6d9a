"""Spark SQL expressions to detect, classify and normalize mentions of personal data (PII) in text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    substr,
    upper,
    when,
    zip_with,
)

# Uncased letters do not count as word characters, because Chinese or Thai text has no space before a mention.
_ALNUM = r"\p{Ll}\p{Lu}\d"
WORD_START = rf"(?<![{_ALNUM}_])"
WORD_END = rf"(?![{_ALNUM}_])"
_NUMBER_START = r"(?<!\d[.-])"
_NUMBER_END = rf"{WORD_END}(?![.-]\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"

# The local part may be any length. To keep matching linear, it is capped only when retrying inside a longer candidate.
_MAILBOX = rf"(?>(?<![{_ALNUM}_][.%+-]{{1,3}})[{_ALNUM}_][{_ALNUM}_.%+-]*|[{_ALNUM}_][{_ALNUM}_.%+-]{{0,127}})"
_EMAIL = rf"{_MAILBOX}@(?:[{_ALNUM}-]++\.){{1,126}}[\p{{Ll}}\p{{Lu}}]{{2,}}"
_IBAN = (
    r"[A-Z]{2}\d{2}(?:[A-Z\d]{4}\d{7}[A-Z\d]{0,19}| [A-Z\d]{4}(?: \d{4}){2,6}(?: \d{1,3})?)"
    + WORD_END
)
_IPV6 = rf"(?=\p{{XDigit}}{{4}}:)(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}}){WORD_END}"
_NUMBERS = {
    "ipv4": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": "|".join(
        [
            r"(?:\+\d{1,3}[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"\+(?=(?:[ ().-]{0,2}\d){8})\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d{1,4}+)(?:[ .-]?\d{2,4}+){1,4}\d?",
            r"(?:\(0\d{1,4}\) ?|0\d{1,4}[ -])\d{3,4}[ -]?\d{3,4}",
            r"0\d(?:[ .]\d\d){4}",
            r"[2-9]\d\d-(?!\d\d00)\d{4}",
        ]
    ),
}
_PATTERNS_BY_KIND = {"email": _EMAIL, "iban": _IBAN, "ipv6": _IPV6, **_NUMBERS}
_IDENTIFIER = rf"{_EMAIL}|{_IBAN}|{_IPV6}|(?=[\d(+]){_NUMBER_START}(?:{'|'.join(_NUMBERS.values())}){_NUMBER_END}"

# The country code and trunk prefix depend on how a number is dialled, so they are not part of its identity.
_DIALLING_PREFIX = r"^(?:\+(?:[17]|\d{1,3}(?=\D)|\d\d)|1(?=[.-]))?[ .(-]*0*"


def has_identifiers(text: Column) -> Column:
    return coalesce(text.rlike(f"{WORD_START}(?:{_IDENTIFIER})"), lit(False))


def extract_mailboxes(text: Column) -> Column:
    """Extract the local part (before the @) of each email address."""
    return when(
        text.contains("@"),
        regexp_extract_all(text, lit(f"{WORD_START}{_MAILBOX}(?=@)"), 0),
    )


def mention_pattern(names: Column) -> Column:
    """Build a regex that matches identifiers and whole-word occurrences of ``names``."""
    # Sort descending so that a compound name is tried before its prefix.
    alternatives = concat_ws("|", lit("(?!)"), sort_array(names, asc=False))
    return concat(
        lit(rf"{WORD_START}(?:{_IDENTIFIER}|(?=\p{{Lu}})(?:"),
        alternatives,
        lit(f"){WORD_END})"),
    )


def classify_mention(mention: Column) -> Column:
    cases = (
        (mention.rlike(rf"\A(?:{pattern})\z"), kind)
        for kind, pattern in _PATTERNS_BY_KIND.items()
    )
    return reduce(lambda acc, case: acc.when(*case), cases, F).otherwise("name")


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical form of a mention, independent of spacing, case and dialling prefix."""
    digits = regexp_replace(
        substr(mention, length(_extract_dialling_prefix(mention, kind)) + 1),
        r"[^A-Z\d]",
        "",
    )
    return when(_allows_separators(kind), digits).otherwise(lower(mention))


def format_like_mention(mention: Column, kind: Column, value: Column) -> Column:
    """Format ``value`` to match the mention's prefix and separators, or its casing, depending on ``kind``."""
    prefix = _extract_dialling_prefix(mention, kind)
    characters = split(value, "")
    separators = split(substr(mention, length(prefix) + 1), r"[A-Z\d]")
    separated = zip_with(
        separators, characters, lambda separator, digit: concat_ws("", separator, digit)
    )
    cased = zip_with(
        split(mention, ""),
        characters,
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    is_all_caps = (kind == "name") & (mention == upper(mention))
    formatted = (
        when(_allows_separators(kind), separated)
        .when(is_all_caps, array(upper(value)))
        .otherwise(cased)
    )
    return concat_ws("", prefix, formatted)


def _allows_separators(kind: Column) -> Column:
    return kind.isin("phone", "card", "ssn", "iban")


def _extract_dialling_prefix(mention: Column, kind: Column) -> Column:
    return when(
        kind == "phone", regexp_extract(mention, _DIALLING_PREFIX, 0)
    ).otherwise("")
