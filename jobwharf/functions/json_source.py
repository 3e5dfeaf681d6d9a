"""A strict JSON parser that has no size or depth limits and preserves the source text of values."""

from __future__ import annotations

import json
import re
import sys
import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from jobwharf.schemas import TEXT_FIELDS

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lengths that are safely within the limits of Spark's variant parser.
VARIANT_BYTES = 16_000_000
_STRING_LENGTH = 10_000
_NUMBER_LENGTH = 1_000
# Maximum path depth preserved in sanitized JSON.
PATH_STEPS = 2

_PARSE_RESULT_TYPE = pa.struct(
    {
        "head": pa.string(),
        "rests": pa.list_(pa.string()),
        "texts": pa.list_(pa.struct(dict.fromkeys(TEXT_FIELDS, pa.string()))),
        "sources": pa.list_(pa.string()),
        "long_texts": pa.map_(pa.string(), pa.string()),
    }
)
_WHITESPACE = " \t\n\r"
_WHITESPACE_PATTERN = re.compile(f"[{_WHITESPACE}]*")
_SEPARATOR_PATTERN = re.compile(f"[{_WHITESPACE},:]*")
_TOKEN_PATTERN = re.compile(rf'"(?:[^"\\]++|\\.)*+"|[^"{_WHITESPACE}]+')
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


class _JsonScanner:
    """Splits a document into raw JSON substrings without materializing its values."""

    def __init__(self) -> None:
        self._decoder = json.JSONDecoder(
            object_pairs_hook=len,
            parse_int=len,
            parse_float=len,
            parse_constant=_reject_constant,
        )

    def take_apart(
        self, text: str | None, path: str | None
    ) -> tuple[str | None, list[str] | None]:
        """Return a valid document with its array at ``path`` emptied, and that array's elements if it exists."""
        text = (text or "").strip(_WHITESPACE)
        try:
            if self._end_of(text, 0) < len(text):
                return None, None
        except ValueError:
            return None, None
        if path == "$" and text.startswith("["):
            return "[]", list(self.parts(text))
        name = (path or "").removeprefix("$.")
        if path in (None, "$") or not (members := self.members(text) or {}).get(
            name, ""
        ).startswith("["):
            return text, None
        return _serialize_object(members | {name: "[]"}), list(
            self.parts(members[name])
        )

    def members(self, value: str) -> dict[str, str] | None:
        parts = self.parts(value)
        return (
            {json.loads(name): member for name, member in zip(parts, parts)}
            if value.startswith("{")
            else None
        )

    def parts(self, container: str) -> Iterator[str]:
        """Yield the elements of a valid array, or the alternating keys and values of a valid object."""
        end = 1
        while (start := _SEPARATOR_PATTERN.match(container, end).end()) < len(
            container
        ) - 1:
            end = self._end_of(container, start)
            yield container[start:end]

    def _end_of(self, text: str, start: int) -> int:
        """Return the end offset of the value at ``start``. Raise ValueError if it is invalid."""
        try:
            return self._decoder.raw_decode(text, start)[1]
        except RecursionError:
            return self._end_of_nested(text, start)

    def _end_of_nested(self, text: str, pos: int) -> int:
        """Like ``_end_of``, but uses an explicit stack so deep nesting cannot exceed the recursion limit."""
        bracket_stack = []
        while True:
            if closing_bracket := _CLOSING_BRACKETS.get(text[pos : pos + 1]):
                bracket_stack.append(closing_bracket)
                pos = _WHITESPACE_PATTERN.match(text, pos + 1).end()
                if not text.startswith(closing_bracket, pos):
                    pos = self._start_of_value(text, pos, closing_bracket)
                    continue
            else:
                pos = self._decoder.raw_decode(text, pos)[1]
            while text.startswith(
                bracket_stack[-1], pos := _WHITESPACE_PATTERN.match(text, pos).end()
            ):
                pos += len(bracket_stack.pop())
                if not bracket_stack:
                    return pos
            pos = self._start_of_value(
                text, _consume_char(",", text, pos), bracket_stack[-1]
            )

    def _start_of_value(self, text: str, pos: int, closing_bracket: str) -> int:
        if closing_bracket == "]":
            return pos
        _consume_char('"', text, pos)
        return _consume_char(
            ":",
            text,
            _WHITESPACE_PATTERN.match(
                text, self._decoder.raw_decode(text, pos)[1]
            ).end(),
        )


class _JsonSanitizer:
    """Rewrites values to fit Spark's parser limits. Long strings are stored separately under placeholder keys."""

    def __init__(self, scanner: _JsonScanner, key_prefix: str) -> None:
        self._reader = scanner
        self._key_prefix = key_prefix
        self.long_texts: list[tuple[str, bytes]] = []

    def of(self, value: str, max_depth: int = PATH_STEPS) -> str:
        if value[0] in _CLOSING_BRACKETS and not max_depth:
            return value[0] + value[-1]
        if value[0] == "{":
            return self.of_members(self._reader.members(value), max_depth)
        if value[0] == "[":
            return (
                "["
                + ",".join(
                    self.of(element, max_depth - 1)
                    for element in self._reader.parts(value)
                )
                + "]"
            )
        if value[0] != '"':
            return (
                value
                if len(value) <= _NUMBER_LENGTH
                else f"{float(value):.17e}".replace("inf", "1e999")
            )
        if len(value) <= _STRING_LENGTH:
            return value
        self.long_texts.append(
            (f"{self._key_prefix}{len(self.long_texts)}", _to_text_bytes(value))
        )
        return f'"{self.long_texts[-1][0]}"'

    def of_members(
        self, members: Mapping[str, str], max_depth: int = PATH_STEPS
    ) -> str:
        pairs = (
            f"{self.of(json.dumps(name))}:{self.of(value, max_depth - 1)}"
            for name, value in members.items()
        )
        return "{" + ",".join(pairs) + "}"


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _consume_char(expected: str, text: str, pos: int) -> int:
    if not text.startswith(expected, pos):
        raise ValueError(f"expected {expected} at {pos}")
    return _WHITESPACE_PATTERN.match(text, pos + 1).end()


def _serialize_object(members: Mapping[str, str]) -> str:
    return (
        "{"
        + ",".join(f"{json.dumps(name)}:{value}" for name, value in members.items())
        + "}"
    )


def _to_text_bytes(value: str) -> bytes | None:
    return (
        None
        if value == "null"
        else (json.loads(value) if value.startswith('"') else value).encode(
            errors="replace"
        )
    )


def _parse_document(
    scanner: _JsonScanner, key_prefix: str, text: str, path: str | None
) -> dict | None:
    head, elements = scanner.take_apart(text, path)
    if head is None:
        return None
    sanitizer = _JsonSanitizer(scanner, key_prefix)
    sanitized_elements = []
    texts = []
    sources = []
    for element in elements or ():
        members = scanner.members(element)
        is_object = members is not None
        texts.append(
            {name: _to_text_bytes(members.pop(name, "null")) for name in TEXT_FIELDS}
            if is_object
            else None
        )
        sanitized_elements.append(
            sanitizer.of_members(members) if is_object else sanitizer.of(element)
        )
        sources.append(None if is_object else "".join(_TOKEN_PATTERN.findall(element)))
    array_fields = (
        {}
        if elements is None
        else {"rests": sanitized_elements, "texts": texts, "sources": sources}
    )
    return {
        "head": sanitizer.of(head),
        "long_texts": sanitizer.long_texts,
        **array_fields,
    }


def parse_source(text: Column, path: Column) -> Column:
    """Parse a document and split its array at ``path`` (``$`` or ``$.name``), if any. Invalid JSON yields null.

    ``texts`` holds the text fields of object elements, and ``sources`` the minified source of all other elements.
    ``rests`` holds the sanitized JSON of each element without its text fields, and ``head`` the sanitized document
    with its array emptied. ``long_texts`` maps placeholders in the sanitized JSON to the original strings.
    Duplicate keys keep the last value.
    """
    key_prefix = uuid.uuid4().hex

    @arrow_udf(from_arrow_type(_PARSE_RESULT_TYPE))
    def parse_source_udf(texts: pa.Array, paths: pa.Array) -> pa.Array:
        scanner = _JsonScanner()
        pairs = zip(texts.to_pylist(), paths.to_pylist())
        return pa.array(
            [
                _parse_document(scanner, key_prefix, doc, array_path) if doc else None
                for doc, array_path in pairs
            ],
            _PARSE_RESULT_TYPE,
        )

    return parse_source_udf(make_valid_utf8(text), path.cast("string"))


def extract_raw_elements(text: Column, path: Column) -> Column:
    """Return the elements of the array at ``path`` verbatim, or null if the JSON is invalid or has no such array."""

    @arrow_udf("array<string>")
    def raw_elements_udf(texts: pa.Array, paths: pa.Array) -> pa.Array:
        scanner = _JsonScanner()
        pairs = zip(texts.to_pylist(), paths.to_pylist())
        return pa.array(
            [scanner.take_apart(doc, array_path)[1] for doc, array_path in pairs],
            pa.list_(pa.string()),
        )

    return raw_elements_udf(make_valid_utf8(text), path)
