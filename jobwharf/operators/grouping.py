"""Skew-resistant grouping and join utilities."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    count,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    row_number,
    stack,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

# A lookup table is broadcast only if it is known to be within both thresholds.
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 64 * 1_048_576

_SALT = "_salt"
# Fixed size of each value in a row, excluding variable-length data.
_SLOT_BYTES = 8


class Size(NamedTuple):
    """Upper bounds on a table's row count and uncompressed size in bytes."""

    rows: int
    bytes: int

    @classmethod
    def of(cls, table: DataFrame, rows: int | None = None) -> Size:
        """Measure ``table`` in one scan, which is skipped if ``rows`` is given and all columns are fixed-width."""
        width = _row_bytes(table)
        if rows is not None and isinstance(width, int):
            return cls(rows, rows * width)
        return cls(*table.agg(count("*"), zeroifnull(F.sum(lit(width)))).first())

    @property
    def is_small(self) -> bool:
        return self.rows <= BROADCAST_ROWS and self.bytes <= BROADCAST_BYTES


def max_row_bytes(table: DataFrame) -> int:
    """Return the largest row size in bytes, used to bound the row size of tables built from the same values."""
    width = _row_bytes(table)
    return width if isinstance(width, int) else table.agg(F.max(width)).first()[0] or 0


def _row_bytes(table: DataFrame) -> Column | int:
    return sum(
        _value_bytes(table[i], field.dataType) for i, field in enumerate(table.schema)
    )


def _value_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate a value's size in bytes, as an int for fixed-width types and a Column otherwise."""
    if isinstance(kind, StructType):
        return _SLOT_BYTES + sum(
            _value_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType):
        zero = lit(0).cast("long")
        variable_bytes = aggregate(
            value, zero, lambda acc, item: acc + _value_bytes(item, kind.elementType)
        )
    elif isinstance(kind, StringType | BinaryType | MapType | VariantType):
        variable_bytes = octet_length(value.cast("string")).cast("long")
    else:
        return _SLOT_BYTES
    return _SLOT_BYTES + zeroifnull(variable_bytes)


def _can_broadcast(table: DataFrame, known: Size | int | None) -> bool:
    """Check both broadcast thresholds. Row count alone is not enough, since a few rows may hold very large values."""
    if isinstance(known, int):
        return known <= BROADCAST_ROWS and (
            known == 0 or Size.of(table, known).is_small
        )
    return known is not None and known.is_small


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _select_row_per_key(
    agg_fn: Callable, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected = rows.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), struct(*order)).alias("_picked")
    )
    return selected.select(*keys, "_picked.*")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order`` (nulls sort first), with partial aggregation before the shuffle."""
    return _select_row_per_key(max_by, rows, keys, order)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order`` (nulls sort first)."""
    return _select_row_per_key(min_by, rows, keys, order)


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based ``rank``.

    Spark also applies a constant rank limit of up to 1,000 before the shuffle, so each task emits
    at most ``k`` rows per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def unpivot_values(
    columns: Mapping[str, Column | str], name: str, value: str
) -> Column:
    """Return a generator expression that unpivots a row into one ``(name, value)`` row per entry of ``columns``.

    This allows several columns to be counted in a single scan and aggregation.
    """
    stack_args = (
        arg for label, column in columns.items() for arg in (lit(label), column)
    )
    return stack(lit(len(columns)), *stack_args).alias(name, value)


def _with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add a deterministic, hash-based salt, so that a retried task sends every row to the same partition as before."""
    return rows.withColumn(
        _SALT, pmod(xxhash64(*spread_by), lit(4 * get_shuffle_partitions(rows)))
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **aggs: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group to one task.

    Each aggregate is given as ``name=(function, column)``, where the function can merge its own partial results:
    ``F.sum``, ``F.min`` or ``F.max``. Groups are salted by the ``spread_by`` columns, which should vary
    within a group. Keys must not be null.
    """
    salted = _with_salt(rows, spread_by)
    partials = salted.groupBy(*keys, _SALT).agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in aggs.items())
    )
    window = Window.partitionBy(*keys)
    merged = partials.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(merged, [*keys, _SALT]).drop(_SALT)


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    lookup_rows: Size | int | None = None,
) -> DataFrame:
    """Inner- or left-join skewed ``rows`` to a ``lookup`` table with few rows per key.

    The rows are salted by ``spread_by``, and each lookup row is replicated only to the salts used by its key, so
    rare keys need no replication. If the lookup's row count or ``Size`` is known, pass it as ``lookup_rows``;
    a lookup that is small in both rows and bytes is then broadcast instead.
    """
    if _can_broadcast(lookup, lookup_rows):
        return rows.join(broadcast(lookup), list(keys), how)
    salted = _with_salt(rows, spread_by)
    replicated_lookup = salted.select(*keys, _SALT).distinct().join(lookup, list(keys))
    return salted.join(replicated_lookup, [*keys, _SALT], how).drop(_SALT)


def salted_skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_spread_by: Sequence[str],
    right_spread_by: Sequence[str],
    right_rows: Size | int | None = None,
) -> DataFrame:
    """Inner-join two DataFrames, either of which may be skewed on the join keys.

    Both sides are salted, and each row is replicated to the salts used by its key on the other side. Hot keys on
    either side are thus distributed across tasks, while a key with one row per side is not replicated. If
    ``right_rows`` shows that the right side is small, it is broadcast instead.
    """
    if _can_broadcast(right, right_rows):
        return left.join(broadcast(right), list(keys))
    salts = ["_left_salt", "_right_salt"]
    salted_sides = _with_salt(left, left_spread_by), _with_salt(right, right_spread_by)
    left, right = (
        side.withColumnRenamed(_SALT, salt) for side, salt in zip(salted_sides, salts)
    )
    salt_pairs = (
        left.select(*keys, salts[0])
        .distinct()
        .join(right.select(*keys, salts[1]).distinct(), list(keys))
    )
    left, right = (
        side.join(salt_pairs, [*keys, salt]) for side, salt in zip((left, right), salts)
    )
    return left.join(right, [*keys, *salts]).drop(*salts)
