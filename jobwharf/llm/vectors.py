"""Shared vector search utilities. Each pair of query and corpus blocks is searched in a task of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from jobwharf.llm.arrays import positions_in_runs, run_start_mask


def is_finite_vector(vector: Column | str) -> Column:
    """Check that a vector has no null, NaN or infinite components. Returns null for a null vector."""
    return forall(
        vector,
        lambda component: coalesce(
            F.abs(component.cast("double")) < math.inf, lit(False)
        ),
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def top_k_pair_indices(
    query_ids: np.ndarray, costs: np.ndarray, candidate_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` lowest-cost pairs in rank order, breaking ties by smallest id."""
    order = np.lexsort((candidate_ids, costs, query_ids))
    return order[positions_in_runs(run_start_mask(query_ids[order])) < k]


def search_in_blocks(
    queries: DataFrame,
    corpus: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_size: int,
) -> DataFrame:
    """Apply ``search_fn(queries, corpus)`` to each pair of blocks with the same vector dimension.

    Either block may be empty. Both inputs have ``vec_id`` and ``embedding``, and are hash-partitioned by id into
    blocks of about ``block_size`` rows, so identical vectors do not cause skew. Exact duplicate rows are dropped.
    """
    block_counts = {
        "query_block": _block_count(queries, block_size),
        "row_block": _block_count(corpus, block_size),
    }

    def group_by_blocks(df: DataFrame, block_col: str, other_block_col: str):
        replicated = df.distinct().select(
            *(col(name).alias(name) for name in df.columns),
            size("embedding").alias("length"),
            pmod(xxhash64("vec_id"), lit(block_counts[block_col]))
            .cast("int")
            .alias(block_col),
            explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))).alias(
                other_block_col
            ),
        )
        return replicated.groupBy("length", *block_counts)

    pairs = group_by_blocks(queries, "query_block", "row_block").cogroup(
        group_by_blocks(corpus, "row_block", "query_block")
    )
    return pairs.applyInArrow(search_fn, schema)


def _block_count(df: DataFrame, block_size: int) -> int:
    return max(1, math.ceil(df.count() / block_size))
