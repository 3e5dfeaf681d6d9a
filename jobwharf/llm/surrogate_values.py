"""Generate format-preserving surrogate values from a secret key, using only Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from jobwharf.llm.names import GivenNames


class _Script(NamedTuple):
    """A script's vowels, the letters used in surrogates, and the gender suffixes for synthetic given names."""

    all_vowels: str
    vowels: str
    consonants: str
    female: str
    male: str


_SCRIPTS = {
    "latin": _Script(
        "aeiouàáâãäåèéêëìíîïòóôõöøùúûü", "aeiou", "bcdfghklmnprstvz", "ina", "o"
    ),
    "cyrillic": _Script("аеёиоуыэюяіїє", "аеиоу", "бвгдзклмнпрст", "ия", "ий"),
    "greek": _Script("αεηιουωάέήίόύώ", "αεηιο", "βγδκλμνπρτφχ", "ία", "ιος"),
    "armenian": _Script("աեէըիոօ", "աեիո", "բգդզլկմնպստր", "ինե", "իկ"),
}
# Surname suffixes that indicate gender or origin. Family members share the preceding stem.
_NAME_ENDING = r"(?<=..)(?:ова?|ева?|ина?|ский|ская|енко|ος|ου|ης|ας|[αη]|յան|sk[ia]|ov[aá]?|son|dóttir)$"

# Attempts to find an unused listed name for a given name of known gender before generating a synthetic one.
_MAX_LISTED_NAME_ATTEMPTS = 3
# After this many collisions, the format's value space is considered saturated and each retry adds one character.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 6


def generate_surrogates(
    entities_df: DataFrame, key: str, attempt: int, given_names: GivenNames
) -> DataFrame:
    """Add a deterministic ``surrogate`` derived from ``kind``, ``value``, ``gender``, the key and the attempt."""
    kind, value = col("kind"), col("value")
    extra_length = max(0, attempt - _MAX_FORMAT_PRESERVING_ATTEMPTS + 1)
    stem = when(kind == "name", regexp_replace(value, _NAME_ENDING, "")).otherwise(
        value
    )
    seeded_df = entities_df.withColumns(
        {"stem": stem, "seed": keyed_hash(key, kind, stem, lit(attempt))}
    )
    seed = col("seed")
    padded = concat(value, lit("0" * extra_length))
    listed_name = _pick_given_name(
        value, seed, given_names if attempt < _MAX_LISTED_NAME_ATTEMPTS else {}
    )
    surrogate = (
        when(
            kind == "name",
            coalesce(
                listed_name, _generate_name(value, col("stem"), seed, extra_length)
            ),
        )
        .when(kind == "email", _generate_email(value, seed, key, extra_length))
        .when(kind == "ipv4", _surrogate_ipv4(value, seed, extra_length))
        .when(
            kind == "ipv6",
            _map_characters(
                padded, lambda char, pos: _surrogate_hex_digit(char, seed, pos)
            ),
        )
        .when(kind == "card", _surrogate_card_number(padded, seed, _luhn_sum(value)))
        .when(kind == "iban", _surrogate_iban(padded, seed))
        .otherwise(
            concat(
                _pick("2345678", seed, lit(-1)), _scramble(substr(padded, lit(2)), seed)
            )
        )
    )
    return seeded_df.select(*entities_df.columns, surrogate.alias("surrogate"))


def keyed_hash(key: str, *parts: Column | str) -> Column:
    """Compute a nested SHA-256, keying both the inner and outer hash to prevent length extension attacks."""
    return sha2(concat(lit(key), sha2(concat_ws("\0", lit(key), *parts), 256)), 256)


def _random_index(num_choices: Column | int, seed: Column, salt: Column) -> Column:
    return pmod(xxhash64(seed, salt), lit(num_choices)).cast("int")


def _pick(alphabet: str, seed: Column, pos: Column) -> Column:
    return substring(lit(alphabet), _random_index(len(alphabet), seed, pos) + 1, 1)


def _map_characters(
    text: Column, replace_char: Callable[[Column, Column], Column]
) -> Column:
    return array_join(transform(split(text, ""), replace_char), "")


def _case_when(
    cases: Iterable[tuple[Column, Column | str]], otherwise: Column | None
) -> Column:
    return reduce(
        lambda acc, case: acc.when(*case), cases, when(lit(False), "")
    ).otherwise(otherwise)


def _starts_with_script(script: str, text: Column) -> Column:
    return text.rlike(rf"^\p{{Is{script}}}")


def _random_letter(
    char: Column, use_vowel: Column, seed: Column, pos: Column
) -> Column:
    """Pick a letter in the script of ``char``, or a nearby code point for unsupported scripts. Keep non-letters."""
    cases = [
        (
            _starts_with_script(script, char),
            when(use_vowel, _pick(vowels, seed, pos)).otherwise(
                _pick(consonants, seed, pos)
            ),
        )
        for script, (_, vowels, consonants, *_) in _SCRIPTS.items()
    ]
    nearby_char = decode(
        unhex(
            lpad(F.hex(F.ascii(char).bitwiseXOR(_random_index(16, seed, pos))), 8, "0")
        ),
        "UTF-32",
    )
    return _case_when(
        [*cases, (char.rlike(r"\p{Ll}") & nearby_char.rlike(r"\p{Ll}"), nearby_char)],
        char,
    )


def _scramble(text: Column, seed: Column) -> Column:
    """Replace each digit, vowel and consonant with a random character of the same class."""
    vowels = lit("".join(script.all_vowels for script in _SCRIPTS.values()))

    def replace_char(char: Column, pos: Column) -> Column:
        letter = _random_letter(char, vowels.contains(lower(char)), seed, pos)
        return when(char.between("0", "9"), _pick("0123456789", seed, pos)).otherwise(
            letter
        )

    return _map_characters(text, replace_char)


def _pick_given_name(name: Column, seed: Column, given_names: GivenNames) -> Column:
    """Pick a given name matching the script of ``name`` and the row's ``gender``, or null if none match."""
    cases = (
        (
            _starts_with_script(script, name) & (col("gender") == gender),
            get(lit(list(names)), _random_index(len(names), seed, name)),
        )
        for (script, gender), names in given_names.items()
        if names
    )
    return lower(_case_when(cases, None))


def _generate_name(
    name: Column, stem: Column, seed: Column, extra_length: int
) -> Column:
    """Generate a pronounceable stem plus a suffix for the row's ``gender``, falling back to the original suffix."""
    template = concat(stem, repeat(right(stem, lit(1)), extra_length))
    new_stem = _map_characters(
        template,
        lambda char, pos: _random_letter(
            char, (length(template) - pos) % 2 == 0, seed, pos
        ),
    )
    suffix_cases = (
        (
            _starts_with_script(script, name) & (col("gender") == gender),
            getattr(letters, gender),
        )
        for script, letters in _SCRIPTS.items()
        for gender in ("female", "male")
    )
    return concat(new_stem, _case_when(suffix_cases, substr(name, length(stem) + 1)))


def _generate_email(
    address: Column, seed: Column, key: str, extra_length: int
) -> Column:
    """Generate an email address, mapping each domain consistently and preserving the top-level domain."""
    local_part, domain, tld = (
        regexp_extract(address, r"(.*)(@.*)(\..*)", group) for group in (1, 2, 3)
    )
    new_local_part = _scramble(concat(local_part, lit("0" * extra_length)), seed)
    return concat(new_local_part, _scramble(domain, keyed_hash(key, domain)), tld)


def _surrogate_ipv4(address: Column, seed: Column, extra_length: int) -> Column:
    """Generate an IPv4 address with the same octet widths, or any widths after repeated collisions.

    The last octet only exceeds its valid length when the address space is exhausted.
    """

    def replace_octet(octet: Column, pos: Column) -> Column:
        min_value, num_choices = (
            element_at(lit(by_width), length(octet))
            for by_width in ([1, 10, 100], [9, 90, 155])
        )
        return (
            _random_index(256, seed, pos)
            if extra_length
            else min_value + _random_index(num_choices, seed, pos)
        ).cast("string")

    overflow = _scramble(lit("0" * (extra_length // 32)), seed)
    return concat(
        array_join(transform(split(address, r"\."), replace_octet), "."), overflow
    )


def _surrogate_hex_digit(char: Column, seed: Column, pos: Column) -> Column:
    return when(char == ":", char).otherwise(_pick("123456789abcdef", seed, pos))


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, pos: Column) -> Column:
        return (
            when(pos % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )


def _surrogate_card_number(
    card_number: Column, seed: Column, luhn_sum: Column
) -> Column:
    """Generate a card number with the same network digit and Luhn remainder, so valid numbers stay valid."""
    payload = concat(
        left(card_number, lit(1)), _scramble(substr(card_number, lit(3)), seed)
    )
    return concat(
        payload,
        pmod(luhn_sum - _luhn_sum(concat(payload, lit("0"))), lit(10)).cast("string"),
    )


def _surrogate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code, a new account number and valid check digits (ISO 7064, mod 97)."""
    country = left(iban, lit(2))
    account = upper(_scramble(substr(iban, lit(5)), seed))

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
