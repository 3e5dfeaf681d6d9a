"""Exact top-k inner product search using branch and bound over a columnar layout.

Each block of vectors is stored by dimension. Partial scores are accumulated one band of dimensions at a time,
and the norms of the remaining dimensions bound the rest of the score (Cauchy-Schwarz). Candidates that
cannot reach the k-th best score are pruned (based on de Vries, Mamoulis, Nes and Kersten, SIGMOD 2002).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull
from pyspark.sql.types import IntegralType

from jobwharf.llm.vectors import (
    top_k_pair_indices,
    is_finite_vector,
    to_matrix,
    search_in_blocks,
)
from jobwharf.operators.grouping import top_k_per_key

_BANDS = 8
_QUERY_BATCH_SIZE = 32
# A dense matrix product is cheaper than gathering candidates until less than this fraction of pairs remains.
_COMPACTION_THRESHOLD = 0.1
# Bounds are relaxed by this fraction of the maximum possible score to allow for rounding error.
_ROUNDING_TOLERANCE = 1e-9


def top_inner_products(
    queries: DataFrame, corpus: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query is compared with all vectors of
    the same dimension except those with its id, and all are returned if there are fewer than ``k``. Ties go to the
    smaller id. Integer vectors give exact long scores that saturate on overflow; other types give doubles.

    Rows with a null id, a null vector or a null or non-finite component are skipped. Duplicate rows count
    once, and queries with the same id share one ranking. The result is empty if either input is empty.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, corpus)
    )
    sql_type, arrow_type = (
        ("long", pa.int64()) if is_integral else ("double", pa.float64())
    )
    schema = pa.schema(
        [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", arrow_type)]
    )

    def filter_valid_vectors(df: DataFrame) -> DataFrame:
        valid_df = df.filter(isnotnull("vec_id") & is_finite_vector("embedding"))
        return valid_df.select(
            col("vec_id").cast("long"), col("embedding").cast(f"array<{sql_type}>")
        )

    def search_block(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        if not query_table.num_rows or not corpus_table.num_rows:
            return schema.empty_table()
        block = ColumnBlock(
            corpus_table["vec_id"].to_numpy(), to_matrix(corpus_table["embedding"])
        )
        matches = (
            block.search(batch["vec_id"].to_numpy(), to_matrix(batch["embedding"]), k)
            for batch in query_table.to_batches(_QUERY_BATCH_SIZE)
        )
        return pa.Table.from_batches(
            [pa.record_batch(list(columns), schema) for columns in matches]
        )

    ddl = f"query_id long, vec_id long, score {sql_type}"
    matches = search_in_blocks(
        filter_valid_vectors(queries),
        filter_valid_vectors(corpus),
        search_block,
        ddl,
        block_rows,
    )
    ranked = top_k_per_key(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


class ColumnBlock:
    """A columnar block of vectors, with dimensions sorted by descending sum of squares and split into bands."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        dimension_order = np.argsort(
            -np.square(vectors, dtype=np.float64).sum(axis=0), kind="stable"
        )
        self._dimensions = np.array_split(dimension_order, _BANDS)
        self._bands, self._mass = self._decompose(vectors)

    def _decompose(self, vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Split vectors into bands and compute their suffix norms from each band onward, with a trailing 0."""
        bands = [
            np.ascontiguousarray(vectors[:, dimensions].T, np.float64)
            for dimensions in self._dimensions
        ]
        squared_norms = np.array(
            [*(np.square(band).sum(axis=0) for band in bands), np.zeros(len(vectors))]
        )
        return bands, np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and scores of each query's top ``k`` matches in this block."""
        query_idx, row_idx = self.survivors(query_ids, queries, k)
        groups = np.split(
            row_idx, np.searchsorted(query_idx, np.arange(1, len(queries)))
        )
        scores = np.concatenate(
            [
                _exact_scores(self._vectors[rows], query)
                for rows, query in zip(groups, queries)
            ]
        )
        top = top_k_pair_indices(
            query_idx,
            ~scores if scores.dtype.kind == "i" else -scores,
            self._ids[row_idx],
            k,
        )
        return query_ids[query_idx[top]], self._ids[row_idx[top]], scores[top]

    def survivors(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of the pairs that remain after pruning, ordered by query."""
        bands, norms = self._decompose(queries)
        tolerance = _ROUNDING_TOLERANCE * norms[0] * self._mass[0].max()
        eligible = query_ids[:, None] != self._ids
        scores = np.where(eligible, 0.0, -np.inf)
        thresholds = np.full(len(queries), -np.inf)

        active, next_band = eligible, 0
        while next_band < _BANDS and active.mean() >= _COMPACTION_THRESHOLD:
            scores += bands[next_band].T @ self._bands[next_band]
            next_band += 1
            if next_band.bit_count() == 1:
                thresholds = np.fmax(
                    thresholds, self._score_reached(queries, scores, k) - tolerance
                )
            active = eligible & ~(
                scores + np.outer(norms[next_band], self._mass[next_band])
                < thresholds[:, None]
            )

        query_idx, row_idx = np.nonzero(active)
        scores = scores[active]
        for band in range(next_band, _BANDS):
            scores += np.einsum(
                "dp,dp->p", bands[band][:, query_idx], self._bands[band][:, row_idx]
            )
            active = ~(
                scores + norms[band + 1, query_idx] * self._mass[band + 1, row_idx]
                < thresholds[query_idx]
            )
            query_idx = query_idx[active]
            row_idx = row_idx[active]
            scores = scores[active]
        return query_idx, row_idx

    def _score_reached(
        self, queries: np.ndarray, partial_scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score by fully scoring its current top candidates."""
        num_candidates = 8 * k
        if partial_scores.shape[1] <= num_candidates:
            return np.full(len(queries), -np.inf)
        candidate_idx = np.argpartition(partial_scores, -num_candidates, axis=1)[
            :, -num_candidates:
        ]
        scores = np.einsum(
            "qld,qd->ql", self._vectors[candidate_idx], queries, dtype=np.float64
        )
        scores[np.take_along_axis(partial_scores, candidate_idx, axis=1) == -np.inf] = (
            -np.inf
        )
        return np.partition(scores, -k, axis=1)[:, -k]


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products in the input dtype. All blocks use the same summation order, so equal vectors tie."""
    scores = (vectors * query).sum(axis=1)
    if scores.dtype.kind == "i":
        approx_scores = vectors @ query.astype(np.float64)
        limits = np.iinfo(np.int64)
        scores[approx_scores >= limits.max], scores[approx_scores <= limits.min] = (
            limits.max,
            limits.min,
        )
    return scores
