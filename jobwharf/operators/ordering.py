"""Exact row numbering and skew-tolerant window functions for groups of any size.

A Spark window processes a whole group in one task. Here, large groups are range-partitioned and sorted instead.
Each partition is processed independently, then adjusted using one summary row derived from the other partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from jobwharf.operators.grouping import get_shuffle_partitions
from jobwharf.storage import checkpoint

# Groups of up to this many rows are never worth splitting, regardless of their share of the table.
SMALL_GROUP_ROWS = 5_000

_SLICE, _ROW, _CARRY = "_slice", "_row", "_carry"
_UNSLICED = -1


def _sort_into_partitions(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID and a row ID that is consecutive within a partition.

    The input partition ID breaks ties, so large numbers of equal rows are also distributed. Range bounds
    are sampled, so the result is checkpointed to ensure that all downstream steps see the same partitions.
    """
    partitioned = rows.withColumn(_SLICE, spark_partition_id()).repartitionByRange(
        *order, _SLICE
    )
    id_columns = {_SLICE: spark_partition_id(), _ROW: monotonically_increasing_id()}
    return checkpoint(partitioned.sortWithinPartitions(*order).withColumns(id_columns))


def _running_sum(value: Column | str, window: WindowSpec) -> Column:
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_position(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a consecutive, 1-based global row number."""
    partitioned = _sort_into_partitions(rows, order)
    partition_stats = partitioned.groupBy(_SLICE).agg(
        count("*").alias("size"), F.max(_ROW).alias("last_row")
    )
    offset = _running_sum("size", Window.orderBy(_SLICE)) - col("last_row")
    with_offsets = partitioned.join(
        broadcast(partition_stats.select(_SLICE, offset.alias(_CARRY))), _SLICE
    )
    return with_offsets.select(
        *rows.columns, (col(_ROW) + col(_CARRY)).alias("position")
    )


def chunk_number(position: Column | str, size: int) -> Column:
    """Return the 1-based chunk number for a 1-based position, with ``size`` rows per chunk."""
    if size < 1:
        raise ValueError(f"a chunk must hold at least one row, not {size}")
    return ceil(try_divide(position, lit(size)))


def _find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the keys that exceed one shuffle partition's share of the rows. There are fewer such keys than partitions."""
    num_partitions = get_shuffle_partitions(rows)
    key_counts = rows.rollup(key).count().filter(col("count") > SMALL_GROUP_ROWS)
    top_counts = dict(
        key_counts.orderBy(desc("count")).limit(num_partitions + 1).collect()
    )
    total = top_counts.pop(None, 0)
    return [
        value for value, size in top_counts.items() if size > total / num_partitions
    ]


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions over the ordered rows of each non-null key.

    ``OrderedGroups.of(events, "stream", ["time"]).with_next("kind", "next_kind").rows()``

    Windows are evaluated per segment. A regular group is one segment, while a hot key has one segment in each
    range partition it spans. Without hot keys, this is equivalent to a plain window.
    """

    frame: DataFrame
    key: str
    order: Sequence[Column | str]
    sliced: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        order: Sequence[Column | str],
        sized_by: DataFrame | None = None,
    ) -> OrderedGroups:
        """Detect hot keys and range-partition their rows. ``sized_by`` may be a cheaper-to-count superset of ``rows``."""
        hot_keys = _find_hot_keys(rows if sized_by is None else sized_by, key)
        if not hot_keys:
            return cls(rows, key, order, sliced=False)
        is_hot = col(key).isin(hot_keys)
        regular_rows = rows.filter(~is_hot).withColumn(_SLICE, lit(_UNSLICED))
        hot_rows = _sort_into_partitions(rows.filter(is_hot), [key, *order])
        return cls(
            regular_rows.unionByName(hot_rows, allowMissingColumns=True),
            key,
            order,
            sliced=True,
        )

    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE, _ROW)

    def with_number(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self.with_running_sum(lit(1), name)

    def with_running_sum(self, amount: Column, name: str) -> OrderedGroups:
        """Add the running sum of ``amount`` within each group, including the current row."""
        frame = self.frame.withColumn(name, _running_sum(amount, self._within))
        if self.sliced:
            segment_stats = self._hot_pieces(self.frame, amount=F.sum(amount))
            frame = self._shifted(
                frame,
                name,
                segment_stats,
                _running_sum("amount", self._across) - col("amount"),
            )
        return replace(self, frame=frame)

    def with_next(self, value: str, name: str) -> OrderedGroups:
        """Add ``value`` from the next row in the group, or null for the group's last row."""
        frame = self.frame
        next_value = lead(value).over(self._within)
        if self.sliced:
            segment_stats = self._hot_pieces(frame, head=min_by(value, _ROW))
            frame = self._carried(frame, segment_stats, lead("head").over(self._across))
            is_segment_end = lead(_SLICE).over(self._within).isNull()
            next_value = when(is_segment_end, col(_CARRY)).otherwise(next_value)
        return replace(self, frame=frame.withColumn(name, next_value).drop(_CARRY))

    def with_streak(self, value: str, name: str) -> OrderedGroups:
        """Number each group's runs of consecutive rows with the same non-null ``value``, starting at 1."""
        has_changed = ~col(value).eqNullSafe(lag(value).over(self._within))
        frame = self.frame.withColumn(name, has_changed.cast("int")).withColumn(
            name, _running_sum(name, self._within)
        )
        if self.sliced:
            boundary_values = {"head": min_by(value, _ROW), "tail": max_by(value, _ROW)}
            continues_streak = col("head").eqNullSafe(lag("tail").over(self._across))
            segment_stats = self._hot_pieces(
                frame, streaks=F.max(name), **boundary_values
            )
            segment_stats = segment_stats.withColumn(
                "begun", col("streaks") - continues_streak.cast("int")
            )
            frame = self._shifted(
                frame,
                name,
                segment_stats,
                _running_sum("begun", self._across) - col("streaks"),
            )
        return replace(self, frame=frame)

    @property
    def _within(self) -> WindowSpec:
        """The window over the rows of one segment."""
        window = (
            Window.partitionBy(self.key, _SLICE)
            if self.sliced
            else Window.partitionBy(self.key)
        )
        return window.orderBy(*self.order)

    @property
    def _across(self) -> WindowSpec:
        """The window over the segments of one group."""
        return Window.partitionBy(self.key).orderBy(_SLICE)

    def _hot_pieces(self, frame: DataFrame, **aggregates: Column) -> DataFrame:
        """Aggregate each hot key segment to one row. The shuffle partition count bounds both range partitions and hot keys."""
        segments = frame.filter(col(_SLICE) != _UNSLICED).groupBy(self.key, _SLICE)
        return segments.agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )

    def _carried(
        self, frame: DataFrame, segment_stats: DataFrame, carry: Column
    ) -> DataFrame:
        carry_lookup = broadcast(
            segment_stats.select(self.key, _SLICE, carry.alias(_CARRY))
        )
        return frame.join(carry_lookup, [self.key, _SLICE], "left").select(
            *frame.columns, _CARRY
        )

    def _shifted(
        self, frame: DataFrame, name: str, segment_stats: DataFrame, offset: Column
    ) -> DataFrame:
        with_offsets = self._carried(frame, segment_stats, offset)
        return with_offsets.withColumn(name, col(name) + coalesce(_CARRY, lit(0))).drop(
            _CARRY
        )


def collect_ordered_chunks(
    rows: DataFrame, key: str, order: Sequence[Column | str], item: Column, size: int
) -> DataFrame:
    """Split each group into arrays of up to ``size`` items, returning ``key``, a 1-based ``chunk`` and ordered ``items``."""
    numbered = OrderedGroups.of(rows, key, order).with_number("_place").rows()
    entries = collect_list(struct("_place", item.alias("item")))
    chunks = numbered.groupBy(
        key, chunk_number("_place", size).cast("int").alias("chunk")
    )
    return chunks.agg(sort_array(entries).getField("item").alias("items"))
