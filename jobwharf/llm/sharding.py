"""Assign documents to shards that each preserve the overall source distribution.

Each source is shuffled with a seed, and each row's rank is normalized by the size of its source. Sorting all rows by
this fractional rank interleaves the sources proportionally, so every contiguous range (and shard) is stratified.

Both sort keys are uniform between 0 and 1, so equal-width buckets give balanced tasks regardless of source size.
A row's rank is its rank within its bucket plus the sizes of all preceding buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    format_string,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from jobwharf import storage
from jobwharf.llm.frames import uniform_hash, unpack_row, pack_row
from jobwharf.operators.grouping import salted_lookup_join, get_shuffle_partitions

MANIFEST_DIR = "_manifest"

_SLICES_PER_TASK = 8


def assign_shards(
    docs: DataFrame, num_shards: int, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot`` (position in the shard) to ``docs`` (``doc_id``, ``source``).

    Shard row counts differ by at most one. If ``size`` is given (e.g. bytes or tokens), shards are balanced and
    stratified by size instead, to within a few documents. Sizes that are null or below 1 count as 1. Only ids are
    sorted; the other columns are shuffled at most once.

    Existing ``shard`` and ``slot`` columns are overwritten. Null sources and ids are treated as regular values, and
    duplicate or long texts have no effect. With unique ids, the result is deterministic for a given seed. Rows with
    duplicate ids each get a slot that depends on their physical position in the input. If there are fewer rows than
    shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    size = greatest(lit(1 if size is None else size).cast("long"), lit(1)).alias("size")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("origin")
    row_id = monotonically_increasing_id().alias("row_id")
    packed_df = storage.write_and_read(
        docs.select(pack_row(), row_id, source_key, "doc_id", size)
    )

    shuffled_df = _with_prefix_sums(
        storage.write_and_read(_with_shuffle_keys(packed_df, seed)),
        ["origin"],
        ["draw", "row_id"],
    )
    # Offset each source randomly; otherwise all small sources would land in the middle shard.
    fractional_rank = (
        col("size_before") + uniform_hash(seed, "origin") * col("size")
    ) / col("total")
    ranked_df = storage.write_and_read(
        shuffled_df.select("row_id", "size", "draw", fractional_rank.alias("fraction"))
    )

    interleaved_df = _with_prefix_sums(ranked_df, [], ["fraction", "draw", "row_id"])
    shard = expr(f"cast(size_before as decimal(20)) * {num_shards} div total").cast(
        "int"
    )
    assigned_df = storage.write_and_read(
        interleaved_df.select("row_id", "rows_before", shard.alias("shard"))
    )
    shard_offsets_df = assigned_df.groupBy("shard").agg(
        F.min("rows_before").alias("start")
    )
    slots_df = salted_lookup_join(
        assigned_df,
        shard_offsets_df,
        ["shard"],
        spread_by=["row_id"],
        lookup_rows=num_shards,
    )
    slots_df = slots_df.withColumn("slot", col("rows_before") - col("start"))
    return unpack_row(packed_df.join(slots_df, "row_id"), ["shard", "slot"])


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Atomically write the output of ``assign_shards`` to a new Parquet directory and return its manifest.

    Large shards are written by multiple tasks. Reading the files in ``shard=<n>`` in name order gives slot order.
    """
    spark = sharded_df.sparkSession

    def write(staging_dir: str) -> None:
        sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(
            staging_dir
        )
        slots_df = spark.read.schema("slot long, shard int").parquet(staging_dir)
        file_path = format_string("shard=%d/%s", "shard", "_metadata.file_name").alias(
            "file"
        )
        by_file = slots_df.groupBy(
            "shard", file_path, col("_metadata.file_size").alias("size_bytes")
        )
        by_file.agg(
            F.min("slot").alias("first_slot"), count("*").alias("rows")
        ).write.parquet(f"{staging_dir}/{MANIFEST_DIR}")

    storage.publish(spark, output_dir, write)
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, shards_dir: str) -> DataFrame:
    """Read the manifest (``shard``, ``file``, ``first_slot``, ``rows``), which lets readers resume from any slot."""
    return spark.read.parquet(f"{shards_dir}/{MANIFEST_DIR}/*.parquet")


def _with_shuffle_keys(df: DataFrame, seed: int) -> DataFrame:
    """Compute each row's random sort key, ``draw``. Duplicate ids are salted to avoid skewing one bucket."""
    first_ids_df = (
        df.groupBy("origin", "doc_id")
        .agg(F.min("row_id").alias("first_id"))
        .select("first_id")
    )
    joined_df = df.join(first_ids_df, col("row_id") == col("first_id"), "left")
    salt = when(isnull("first_id"), col("row_id")).otherwise(-1)
    return joined_df.select(
        "row_id",
        "origin",
        "size",
        uniform_hash(seed, "origin", "doc_id", salt).alias("draw"),
    )


def _with_prefix_sums(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add per-group exclusive prefix sums (``rows_before``, ``size_before``) and the group's ``total`` size."""
    bucketed_df = df.withColumn(
        "slice",
        floor(col(order_cols[0]) * _SLICES_PER_TASK * get_shuffle_partitions(df)),
    )
    bucket_totals_df = bucketed_df.groupBy(*group_cols, "slice").agg(
        count("*").alias("rows"), F.sum("size").alias("size")
    )
    group_window = Window.partitionBy(*group_cols).orderBy("slice")
    bucket_offsets_df = bucket_totals_df.select(
        *group_cols,
        "slice",
        *(
            (F.sum(name).over(group_window) - col(name)).alias(f"{name}_before")
            for name in ("rows", "size")
        ),
        F.sum("size")
        .over(
            group_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("total"),
    )
    bucket_window = (
        Window.partitionBy(*group_cols, "slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed_df.join(bucket_offsets_df, [*group_cols, "slice"]).withColumns(
        {
            "rows_before": col("rows_before") + row_number().over(bucket_window) - 1,
            "size_before": col("size_before")
            + F.sum("size").over(bucket_window)
            - col("size"),
        }
    )
