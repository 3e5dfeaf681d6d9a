"""Parquet tables with atomic appends and overwrites.

A table is a directory of generations, and each generation is a directory of batches::

    serving/v000002/batch=monday/scrape_month=2024-05-01/part-00000.parquet

Only the latest generation is read, and it is self-contained. A batch directory with a numeric suffix, such as
``batch=tuesday~1``, is a partition rewrite and includes a manifest of the directories it replaces. ``superseded``
data is retained for in-flight readers, and cleanup is left to storage lifecycle rules. Concurrent writers are not
supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, struct, zeroifnull
from pyspark.sql.types import StructType

from jobwharf import storage
from jobwharf.operators.grouping import first_per_key, last_per_key
from jobwharf.sources.tables import FILES_PER_BATCH, file_stream_options

MAX_BATCHES = 64

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def new_batch_name() -> str:
    """Generate a unique batch name. The prefix stops Spark's partition discovery from inferring a numeric type."""
    return f"id-{uuid.uuid4().hex}"


class _BatchNameSet:
    """A set of batch names that stores consecutively numbered names, such as a stream's, as a single range."""

    def __init__(self, serialized: str) -> None:
        self._ranges: dict[str, list[list[int]]] = json.loads(serialized or "{}")

    def __contains__(self, name: str) -> bool:
        prefix, number = self._split(name)
        return any(
            first <= number <= last for first, last in self._ranges.get(prefix, ())
        )

    def __str__(self) -> str:
        return json.dumps(self._ranges)

    def update(self, names: Iterable[str]) -> None:
        for prefix, number in sorted(map(self._split, names)):
            ranges = self._ranges.setdefault(prefix, [])
            if ranges and ranges[-1][1] == number - 1:
                ranges[-1][1] = number
            else:
                ranges.append([number, number])

    @staticmethod
    def _split(name: str) -> tuple[str, int]:
        prefix, number = re.fullmatch(r"(.*?)(0|[1-9]\d*)?", name).groups("-1")
        return prefix, int(number)


@dataclass
class Table:
    """A Parquet table at ``path``. ``schema`` is a DDL string that includes the ``partition_by`` columns."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)

    def read(self, generation: int | None = None) -> DataFrame:
        """Read a snapshot of a generation, by default the latest. Later writes do not affect the result."""
        generation = self.generation() if generation is None else generation
        base_path, data_dirs = self._folder(generation), self._batch_folders(generation)
        if self._rewrites(data_dirs):
            data_dirs = sorted(
                self._partition_folders(generation, data_dirs)
                - self._replaced(generation, data_dirs)
            )
        if not data_dirs:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/{data_dir}" for data_dir in data_dirs)
        ).select(*self._columns())

    def version(self) -> str:
        """Return a version identifier that is stable across appends."""
        generation = self.generation()
        return f"{generation}.{len(self._rewrites(self._batch_folders(generation)))}"

    def stream(self, version: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream the rows of a ``version`` as they are appended, excluding the partition columns."""
        generation, rewrite_count = map(int, version.split("."))
        file_schema = StructType(
            [
                column
                for column in StructType.fromDDL(self.schema)
                if column.name not in self.partition_by
            ]
        )
        reader = self.spark.readStream.schema(file_schema).options(
            **file_stream_options(files_per_batch)
        )
        df = reader.parquet(self._folder(generation), recursiveFileLookup=True)

        partition_dir = regexp_extract(
            "_metadata.file_path", r"([^/]+/[^/]+)/[^/]+\z", 1
        )
        replaced_dirs = self._replaced(
            generation, self._rewrites(self._batch_folders(generation))[:rewrite_count]
        )
        rewrite_number = zeroifnull(
            regexp_extract(partition_dir, r"~(\d+)/", 1).try_cast("int")
        )
        return df.filter(
            (rewrite_number <= rewrite_count) & ~partition_dir.isin(*replaced_dirs)
        )

    def append(self, df: DataFrame, batch: str | None = None) -> bool:
        """Append ``df``. If ``batch`` has already been committed, skip the write and return False."""
        return self._add(batch, "", lambda staging_dir: self._write(df, staging_dir))

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table. ``df`` may be derived from it, as it stays intact until the write completes."""
        generation = self.generation()

        def write_generation(staging_dir: str) -> None:
            self._write(df, f"{staging_dir}/batch=~")
            storage.write_text(
                self.spark,
                f"{staging_dir}/_earlier_batches",
                str(self._batch_names(generation)),
            )

        storage.publish(self.spark, self._folder(generation + 1), write_generation)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``. Assumes the table is partitioned by a date column."""
        return sorted(
            name for (name,) in df.select(self._partition()).distinct().collect()
        )

    def is_in(self, partitions: Collection[str]) -> Column:
        return self._partition().isin(*partitions)

    def replace_partitions(
        self, partitions: Collection[str], df: DataFrame, batch: str | None = None
    ) -> bool:
        """Atomically overwrite ``partitions`` with ``df``, leaving other files unchanged. Idempotent per batch name.

        Rows that belong to other partitions are appended. If ``partitions`` is empty, only the batch name is recorded.
        """
        if not partitions:
            return bool(batch) and self._add(
                batch,
                "",
                lambda staging_dir: storage.make_folder(self.spark, staging_dir),
            )
        generation = self.generation()
        batches = self._batch_folders(generation)
        existing_dirs, replaced_dirs = self._partition_folders(
            generation, batches
        ), self._replaced(generation, batches)
        replaced_dirs = sorted(
            path
            for path in existing_dirs
            if path in replaced_dirs or path.rpartition("=")[2] in partitions
        )

        def write_batch(staging_dir: str) -> None:
            self._write(df, staging_dir)
            storage.write_text(
                self.spark, f"{staging_dir}/_replaced", "\n".join(replaced_dirs)
            )

        return self._add(batch, f"~{len(self._rewrites(batches)) + 1}", write_batch)

    def unseen(self, batches: Iterable[str]) -> list[str]:
        """Return the names in ``batches`` that have not been committed in this or any earlier generation."""
        committed = self._batch_names(self.generation())
        return [batch for batch in batches if batch not in committed]

    def superseded(self) -> list[str]:
        """List the directories the table no longer needs: older generations and replaced partitions."""
        generation = self.generation()
        old_generations = storage.matching_names(self.spark, f"{self.path}/v[0-9]*")[
            :-1
        ]
        replaced_dirs = sorted(
            self._replaced(generation, self._batch_folders(generation))
        )
        return [f"{self.path}/{name}" for name in old_generations] + [
            f"{self._folder(generation)}/{name}" for name in replaced_dirs
        ]

    def compact(
        self, merge_fn: Callable[[DataFrame], DataFrame], max_batches: int = MAX_BATCHES
    ) -> None:
        """Overwrite the table with ``merge_fn`` applied to its rows if it has more than ``max_batches`` batches."""
        if self.batches(self.generation()) > max_batches:
            self.replace(merge_fn(self.read()))

    def exists(self) -> bool:
        return self.generation() > 0

    def generation(self) -> int:
        """Return the latest generation number, or 0 before the first write."""
        return max(
            (
                int(name[1:])
                for name in storage.matching_names(self.spark, f"{self.path}/v[0-9]*")
            ),
            default=0,
        )

    def batches(self, generation: int) -> int:
        """Return the number of batches in a generation."""
        return len(self._batch_folders(generation))

    def _add(
        self, batch: str | None, suffix: str, write_fn: Callable[[str], None]
    ) -> bool:
        batch = batch or new_batch_name()
        if not re.fullmatch(r"[\w.-]+", batch, re.ASCII):
            raise ValueError(
                f"a batch name may hold letters, digits, '_', '.' and '-' only: {batch!r}"
            )
        if not self.unseen([batch]):
            return False
        storage.publish(
            self.spark,
            f"{self._folder(max(self.generation(), 1))}/batch={batch}{suffix}",
            write_fn,
        )
        return True

    def _batch_names(self, generation: int) -> _BatchNameSet:
        names = _BatchNameSet(
            storage.read_text(
                self.spark, f"{self._folder(generation)}/_earlier_batches"
            )
        )
        names.update(
            re.findall(r"batch=([\w.-]+)", " ".join(self._batch_folders(generation)))
        )
        return names

    def _batch_folders(self, generation: int) -> list[str]:
        return storage.matching_names(self.spark, f"{self._folder(generation)}/batch=*")

    @staticmethod
    def _rewrites(batches: Iterable[str]) -> list[str]:
        """Return the directories of the batches that rewrote partitions, oldest first."""
        rewrites = (batch for batch in batches if re.search(r"~\d", batch))
        return sorted(rewrites, key=lambda batch: int(batch.partition("~")[2]))

    def _replaced(self, generation: int, batches: Iterable[str]) -> set[str]:
        """Return the partition directories replaced by ``batches``. The latest rewrite's manifest lists them all."""
        manifest_paths = [
            f"{self._folder(generation)}/{batch}/_replaced"
            for batch in self._rewrites(batches)
        ]
        return (
            set(storage.read_text(self.spark, manifest_paths[-1]).split())
            if manifest_paths
            else set()
        )

    def _partition_folders(self, generation: int, batches: Iterable[str]) -> set[str]:
        paths, batches = storage.matching_paths(
            self.spark, f"{self._folder(generation)}/batch=*/*=*"
        ), set(batches)
        return {
            f"{batch}/{name}"
            for _, batch, name in (path.rsplit("/", 2) for path in paths)
            if batch in batches
        }

    def _partition(self) -> Column:
        return coalesce(col(self.partition_by[0]).cast("string"), lit(_NULL_PARTITION))

    def _folder(self, generation: int) -> str:
        return f"{self.path}/v{generation:06d}"

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _write(self, df: DataFrame, output_dir: str) -> None:
        writer = df.select(*self._columns()).write.options(**self.write_options)
        writer.partitionBy(*self.partition_by).parquet(output_dir)


class KeyedTable:
    """A merge-on-read table with one row per key, for streams that update a few keys at a time.

    Upserts append only the changed rows. Reads deduplicate by key, keeping the row with the highest
    ``order`` and breaking ties by latest write; ``first_wins`` reverses both. Once the table exceeds
    ``max_batches``, the deduplicated rows are compacted into a new generation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        first_wins: bool = False,
        max_batches: int = MAX_BATCHES,
    ) -> None:
        self._changes = Table(
            spark, path, f"{schema}, revision struct<generation int, batch int>"
        )
        self._keys = keys
        self._order = order
        self._max_batches = max_batches
        self._pick = first_per_key if first_wins else last_per_key

    def read(self) -> DataFrame:
        generation = self._changes.generation()
        changes = self._changes.read(generation)
        needs_deduplication = self._changes.batches(generation) > 1
        return (self._winners(changes) if needs_deduplication else changes).drop(
            "revision"
        )

    def exists(self) -> bool:
        return self._changes.exists()

    def upsert(self, df: DataFrame, batch: str) -> bool:
        """Upsert ``df``, which must have at most one row per key. Idempotent per batch name, like ``Table.append``."""
        generation = self._changes.generation()
        revision = _revision_struct(generation, self._changes.batches(generation))
        is_new = self._changes.append(df.withColumn("revision", revision), batch)
        self._changes.compact(self._winners, self._max_batches)
        return is_new

    def _winners(self, changes: DataFrame) -> DataFrame:
        return self._pick(changes, self._keys, [*self._order, "revision"])


def _revision_struct(generation: int, batch: int) -> Column:
    return struct(lit(generation).alias("generation"), lit(batch).alias("batch"))
