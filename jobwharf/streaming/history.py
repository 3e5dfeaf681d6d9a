"""Event history for streaming jobs that must match a row with nearby events, no matter how late it arrives.

A state store would have to retain every event indefinitely, and files are much cheaper. Events are partitioned by
batch and day, and each batch reads and compacts only the days around its own events::

    events/00000007-monday/day=19753/is_whole=false/part-00000.parquet

A partition with ``is_whole=true`` is a compacted snapshot of its day and supersedes that day's earlier partitions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from jobwharf import storage
from jobwharf.operators.grouping import salted_lookup_join, get_shuffle_partitions
from jobwharf.sinks.tables import MAX_BATCHES

_MICROS_PER_DAY = 86_400_000_000


class EventHistory:
    """File-backed store of events with a ``time`` column, grouped by ``key`` and identified by ``event_id``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        event_id: str,
        max_batches: int = MAX_BATCHES,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._key = key
        self._event_id = event_id
        self._max_batches = max_batches

    def add_and_look_around(
        self, events: DataFrame, batch_name: str, seconds: int
    ) -> DataFrame:
        """Append a batch idempotently and return each group's stored and new events around each day's new events.

        The result includes a ``latest_new`` column. For any event up to that time, it contains all events that
        follow within ``seconds``. This also applies to every event up to ``seconds`` before a new one.
        """
        with storage.cached(events):
            time_ranges = storage.write_and_read(
                self._spans(events, seconds * 1_000_000)
            )
            group_counts_by_day = dict(time_ranges.groupBy("day").count().collect())
            self._add(events, batch_name, group_counts_by_day.keys())

        nearby_events = self._read(self._folders(group_counts_by_day.keys()))
        range_count = sum(group_counts_by_day.values())
        joined = salted_lookup_join(
            nearby_events,
            time_ranges,
            [self._key, "day"],
            spread_by=[self._event_id],
            lookup_rows=range_count,
        )
        return joined.filter(
            unix_micros("time").between(col("since"), col("until"))
        ).drop("since", "until")

    def add_unseen(
        self, events: DataFrame, batch_name: str, handler: Callable[[DataFrame], object]
    ) -> None:
        """Deduplicate already distinct ``events`` against earlier batches, pass them to ``handler`` and store them.

        A duplicate has the same timestamp as its original, so only the batch's own days are scanned. If the job stops
        before the events are stored, ``handler`` receives them again.
        """
        events = storage.write_and_read(events)
        event_micros = unix_micros("time")
        min_micros_by_day = dict(
            events.groupBy(_to_epoch_day(event_micros))
            .agg(F.min(event_micros))
            .collect()
        )
        if min_micros_by_day:
            since = timestamp_micros(lit(min(min_micros_by_day.values())))
            stored_events = self._read(self._folders(min_micros_by_day.keys())).filter(
                col("time") >= since
            )
            new_events = storage.write_and_read(
                events.join(stored_events, self._event_id, "left_anti")
            )
            handler(new_events)
            self._add(new_events, batch_name, min_micros_by_day.keys())

    def _spans(self, events: DataFrame, margin_micros: int) -> DataFrame:
        """Return the time range to read for each group and day, as ``since`` and ``until`` in epoch microseconds."""
        event_micros = unix_micros("time")
        time_ranges = events.groupBy(self._key, _to_epoch_day(event_micros)).agg(
            (F.min(event_micros) - margin_micros).alias("since"),
            (F.max(event_micros) + margin_micros).alias("until"),
            F.max("time").alias("latest"),
        )
        daily_ranges = time_ranges.withColumn(
            "day",
            explode(sequence(_to_epoch_day(col("since")), _to_epoch_day(col("until")))),
        )
        return daily_ranges.groupBy(self._key, "day").agg(
            F.min("since").alias("since"),
            F.max("until").alias("until"),
            F.max("latest").alias("latest_new"),
        )

    def _add(self, events: DataFrame, batch_name: str, days: Collection[int]) -> None:
        if not days or storage.count_matches(
            self._spark, f"{self._path}/{'?' * 8}-{batch_name}"
        ):
            return
        to_compact = {
            day: folders
            for day, folders in self._folders(days).items()
            if len(folders) >= self._max_batches
        }
        df = (
            self._with_day(events)
            .union(self._read(to_compact))
            .withColumn("is_whole", col("day").isin(*to_compact))
        )
        writer = df.repartitionByRange(
            get_shuffle_partitions(df), "time", self._event_id
        ).write
        sequence_number = storage.count_matches(self._spark, f"{self._path}/[0-9]*")
        batch_dir = f"{self._path}/{sequence_number:08d}-{batch_name}"
        storage.publish(
            self._spark, batch_dir, writer.partitionBy("day", "is_whole").parquet
        )

    def _folders(self, days: Collection[int]) -> dict[int, list[str]]:
        """Return the partition paths for each of ``days``, excluding those superseded by compaction."""
        paths_by_day = defaultdict(list)
        pattern = f"{self._path}/[0-9]*/day={{{','.join(map(str, days))}}}/is_whole=*"
        for path in storage.matching_paths(self._spark, pattern) if days else ():
            day, is_compacted = re.search(r"day=(-?\d+)/is_whole=(\w+)$", path).groups()
            paths_by_day[int(day)] = (
                [path] if is_compacted == "true" else [*paths_by_day[int(day)], path]
            )
        return paths_by_day

    def _read(self, paths_by_day: dict[int, list[str]]) -> DataFrame:
        paths = chain.from_iterable(paths_by_day.values())
        return self._with_day(
            self._spark.read.schema(self._schema).parquet(
                *paths, recursiveFileLookup=True
            )
        )

    def _with_day(self, events: DataFrame) -> DataFrame:
        return events.select(
            *self._schema.names, _to_epoch_day(unix_micros("time")).alias("day")
        )


def _to_epoch_day(micros: Column) -> Column:
    return floor(micros / _MICROS_PER_DAY)
