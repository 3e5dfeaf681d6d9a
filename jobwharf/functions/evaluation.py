"""Avoid evaluating expensive expressions more than once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but blocks predicate pushdown. Use for parsed columns that are filtered on later.

    Catalyst pushes a filter through a projection by inlining the projected expression, so a page or
    document would be parsed once per reference. Filters on a generator's output cannot be pushed down.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), inline(array(values))
    )
