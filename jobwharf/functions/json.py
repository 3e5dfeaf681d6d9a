"""Strict parsing of JSON that may not match the expected schema.

Each document is parsed once into a variant. Its fields are then cast to declared types, and a type
mismatch yields null without affecting other fields.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    is_variant_null,
    isnull,
    lit,
    octet_length,
    schema_of_variant,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from jobwharf.functions.evaluation import with_columns_no_pushdown
from jobwharf.functions.json_source import VARIANT_BYTES, parse_source
from jobwharf.functions.text import as_column
from jobwharf.functions.times import from_epoch_seconds, parse_iso
from jobwharf.schemas import TEXT_FIELDS, string_columns_ddl

POSTING_SCHEMA = f"struct<{string_columns_ddl(TEXT_FIELDS)}, scraped_at variant>"

# Write null fields explicitly, and timestamps in UTC with microsecond precision.
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# For JSON written by this library: allow strings of any length, and fail instead of returning a row of nulls.
READ_OPTIONS = {"maxStringLen": str(2**31 - 1), "mode": "FAILFAST"}

# Match text fields with non-string values, which a variant would normalize (1e3 becomes 1000.0). Also match
# Unicode-escaped letters, which could hide the name of such a field.
_NEEDS_SOURCE_PATTERN = rf'"(?:{"|".join(TEXT_FIELDS)})"\s*+:\s*+[^"n]|\\u00[5-7]'


def _parse_with_fallback(
    df: DataFrame, text: Column, needs_source: Column, array_path: Column
) -> DataFrame:
    """Add ``document``, plus ``_source`` from the Python parser where Spark's fails or ``needs_source`` is true."""
    # Spark stops parsing after the first value. Append a random sentinel to detect trailing content.
    sentinel = uuid.uuid4().hex
    text_within_limit = when(octet_length(text) <= VARIANT_BYTES, text)
    variant_df = with_columns_no_pushdown(
        df,
        document=try_parse_json(
            concat(lit("["), text_within_limit, lit(f',"{sentinel}"]'))
        ),
    )
    is_fully_parsed = member("document", "$[1]", "string").eqNullSafe(sentinel)
    parsed_df = with_columns_no_pushdown(
        variant_df,
        _source=parse_source(when(~is_fully_parsed | needs_source, text), array_path),
    )
    document = when(is_fully_parsed, member("document", "$[0]")).otherwise(
        try_parse_json("_source.head")
    )
    return parsed_df.withColumns(
        {"document": document, "long_texts": col("_source.long_texts")}
    )


def with_document(df: DataFrame, text: Column | str) -> DataFrame:
    """Parse ``text`` into a ``document`` column, which is null unless the entire text is one valid JSON value.

    Duplicate keys keep the last value. Only input that Spark's parser rejects, for its size or depth, falls back to
    Python. In that case ``document`` is limited to two levels of nesting, and very long strings are stored in
    ``long_texts``. Use ``in_full`` to resolve them.
    """
    return _parse_with_fallback(df, as_column(text), lit(False), lit(None)).drop(
        "_source"
    )


def with_elements(df: DataFrame, text: Column | str, path: Column) -> DataFrame:
    """Parse JSON of any size into ``document``, and add the ``elements`` of its array at ``$`` or ``$.name``.

    ``elements`` is null if there is no array at the path. Each element has a ``value``. Read objects with
    ``as_posting``, which supports text fields of any length, and other elements with ``as_text``.
    Use ``document`` for fields outside the array.
    """
    parsed_df = _parse_with_fallback(
        df, as_column(text), as_column(text).rlike(_NEEDS_SOURCE_PATTERN), path
    )
    values = coalesce(
        transform("_source.rests", try_parse_json),
        member("document", path, "array<variant>"),
    )
    source_arrays = (
        coalesce(f"_source.{name}", array()).alias(name)
        for name in ("texts", "sources")
    )
    return parsed_df.withColumn(
        "elements", arrays_zip(values.alias("value"), *source_arrays)
    ).drop("_source")


def in_full(text: Column | str) -> Column:
    """Return the full key or string from ``document`` or ``elements``, resolving any ``long_texts`` placeholder."""
    return coalesce(try_element_at("long_texts", text), text)


def member(
    value: Column | str, path: Column | str, data_type: str = "variant"
) -> Column:
    """Extract ``path`` from ``value``, or null if missing. As a variant, a JSON null is distinct from SQL null."""
    return try_variant_get(value, path, data_type)


def is_object(value: Column | str) -> Column:
    return member(value, "$", "struct<>").isNotNull()


def is_absent(value: Column | str) -> Column:
    """Check whether a field is missing or a JSON null."""
    return isnull(value) | is_variant_null(value)


def as_string(value: Column | str) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", as_column(value).cast("string"))


def as_integer(value: Column | str) -> Column:
    """Return the value of a JSON integer, or null for any other type, including numeric strings."""
    return when(schema_of_variant(value) == "BIGINT", as_column(value).cast("bigint"))


def as_iso_time(value: Column | str) -> Column:
    """Parse an ISO-8601 string as a timestamp. Any other value yields null."""
    return parse_iso(as_column(value).cast("string"))


def as_time(value: Column | str) -> Column:
    """Parse an ISO-8601 string or numeric epoch seconds as a timestamp. Any other value yields null."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return coalesce(as_iso_time(value), when(is_number, from_epoch_seconds(value)))


def as_posting(element: Column | str) -> Column:
    """Convert an entry of ``elements`` to a posting struct, or null if it is not an object.

    Non-string values in text fields keep their raw JSON text. ``scraped_at`` remains a variant.
    """
    value = as_column(element)["value"]
    texts = as_column(element)["texts"]
    return coalesce(
        texts.withField("scraped_at", member(value, "$.scraped_at")),
        member(value, "$", POSTING_SCHEMA),
    )


def as_text(element: Column | str) -> Column:
    """Return the JSON text of a non-object entry of ``elements``."""
    return coalesce(as_column(element)["sources"], to_json(as_column(element)["value"]))


def to_json_with_nulls(value: Column | str) -> Column:
    return to_json(value, WRITE_OPTIONS)
