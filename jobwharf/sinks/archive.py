"""A working copy of the lake that stores a selected set of its objects."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jobwharf.functions.times import utc_month
from jobwharf.operators.grouping import Size, salted_lookup_join
from jobwharf.schemas import INPUT_TABLES, LISTING_ENTRY_SCHEMA
from jobwharf.sinks.tables import Table
from jobwharf.storage import write_and_read

_VERSION_COLUMNS = ["object_key", "size_bytes", "last_modified"]


class Archive:
    """An append-only table of object bodies, partitioned by month, with a small catalogue of the active objects.

    Objects are stored in a table because copying files would reset their modification times and stop them from
    expiring. Removing an object rewrites only the catalogue. A month partition with no active objects is no longer
    used, and its cleanup is left to the storage lifecycle rules.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._bodies = Table(
            spark,
            f"{path}/bodies",
            f"{INPUT_TABLES['lake_objects']}, month date",
            ["month"],
        )
        self._catalogue = Table(
            spark, f"{path}/catalogue", f"{LISTING_ENTRY_SCHEMA}, month date"
        )

    def read(self) -> DataFrame:
        """Return the objects listed in the catalogue, with their bodies."""
        entries = self._catalogue.read()
        month_bounds = (
            entries.agg(agg_func("month")).scalar() for agg_func in (F.min, F.max)
        )
        bodies = self._bodies.read().filter(col("month").between(*month_bounds))
        return bodies.join(entries, _VERSION_COLUMNS, "left_semi").drop("month")

    def hold(
        self, objects: DataFrame, add_bodies: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the archive's contents with ``objects``, loading bodies only for versions not yet stored."""
        objects = objects.withColumn("month", utc_month("last_modified"))
        new_objects = (
            self._not_yet_stored(objects) if self._bodies.exists() else objects
        )
        if new_objects is not None:
            self._bodies.append(add_bodies(new_objects).hint("rebalance", "month"))
        self._catalogue.replace(objects)

    def _not_yet_stored(self, objects: DataFrame) -> DataFrame | None:
        new_versions = write_and_read(
            objects.select(*_VERSION_COLUMNS).join(
                self._bodies.read(), _VERSION_COLUMNS, "left_anti"
            )
        )
        size = Size.of(new_versions)
        return (
            salted_lookup_join(
                objects,
                new_versions,
                _VERSION_COLUMNS,
                ["object_key"],
                lookup_rows=size,
            )
            if size.rows
            else None
        )
