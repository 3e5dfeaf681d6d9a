"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def to_valid_utf8(text: Column | str) -> Column:
    """Return valid UTF-8, replacing null with an empty string and invalid byte sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in the open interval (0, 1), deterministic across retries and reruns."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / float(2**52)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``key`` hashes, prefiltering to keep the sort small."""
    key_hash = uniform_hash(0, key)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(key_hash < fraction).orderBy(key_hash).limit(max_rows)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, result_columns: Sequence[str]) -> DataFrame:
    """Expand the ``row`` struct and append ``result_columns``, replacing any field of the same name in place."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(columns | {name.lower(): col(name) for name in result_columns}).values()
    )
