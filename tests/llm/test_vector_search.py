"""Tests for exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from jobwharf.llm import queries, queries_sql
from jobwharf.llm.exact_search import ColumnBlock, top_inner_products
from jobwharf.llm.hash_search import HashIndex
from tests.llm.support import assert_matches_sql, vectors_frame, add_conflicting_columns
from tests.support import assert_rows_equal, records, read_stored_records

INVALID_VECTORS = [
    (None, [1.0, 1.0]),
    (20, None),
    (21, [1.0, None]),
    (22, [math.nan, 1.0]),
    (23, [-math.inf, 1.0]),
]


def naive_top_k(query, costs, k, candidates=None):
    """Return (query, rank, row) tuples for the ``k`` lowest-cost rows, excluding the query itself."""
    rows = sorted(
        set(range(len(costs)) if candidates is None else candidates) - {query},
        key=lambda n: (costs[n], n),
    )
    return [(query, rank, row) for rank, row in enumerate(rows[:k], start=1)]


def test_exact_neighbours_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_neighbours(spark, corpus_dir),
        queries_sql.EXACT_NEIGHBOURS,
        corpus_dir,
    )


@pytest.mark.parametrize("kind", [pa.int64(), pa.float64()], ids=str)
def test_exact_search_handles_ties_across_blocks(spark, kind):
    vectors = (
        np.random.default_rng(1).integers(-2, 3, (900, 20)) * np.arange(20, 0, -1) // 4
    )
    vectors[::3] = vectors[0]
    df = vectors_frame(spark, enumerate(vectors.tolist()), kind)
    actual = top_inner_products(df.filter("vec_id % 4 = 0"), df, k=7, block_rows=200)
    scores = (vectors @ vectors.T).tolist()
    top_k = (
        naive_top_k(query, [-score for score in scores[query]], 7)
        for query in range(0, 900, 4)
    )
    assert_rows_equal(
        actual,
        [
            (query, rank, row, scores[query][row])
            for hits in top_k
            for query, rank, row in hits
        ],
    )


def test_score_bounds_prune_most_candidates():
    vectors = np.random.default_rng(2).normal(size=(4_000, 64))
    query_indices, _ = ColumnBlock(np.arange(4_000), vectors).survivors(
        np.arange(30), vectors[:30], k=5
    )
    assert 30 * 5 <= len(query_indices) < 30 * 40


def test_exact_search_handles_edge_cases(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.0, 0.0]),
        (2, [0.0, 0.0]),
        (3, [-1.0, 0.0]),
        (4, [9.0]),
        (5, []),
        (6, []),
    ]
    df = add_conflicting_columns(
        vectors_frame(spark, valid_rows + INVALID_VECTORS), "score rank length query_id"
    )
    actual = top_inner_products(
        df.filter("not vec_id <=> 2 and not vec_id <=> 3"), df, k=5
    )
    assert_rows_equal(
        actual, [(1, 1, 2, 0.0), (1, 2, 3, -1.0), (5, 1, 6, 0.0), (6, 1, 5, 0.0)]
    )
    assert_rows_equal(top_inner_products(df, df.limit(0), k=5), [])
    assert_rows_equal(top_inner_products(df.limit(0), df, k=5), [])


def test_integer_scores_exceed_double_precision_and_saturate_at_long_max(spark):
    df = vectors_frame(
        spark,
        [(0, [2**30, 1]), (1, [2**30, 0]), (2, [2**30, 1]), (3, [2**40, 0])],
        pa.int64(),
    )
    actual = top_inner_products(df.filter("vec_id = 0"), df, k=3)
    assert_rows_equal(
        actual, [(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**60 + 1), (0, 3, 1, 2**60)]
    )


def test_approximate_neighbours_have_exact_distances_and_high_recall(
    spark, sample_root
):
    stored = sorted(
        read_stored_records(f"{sample_root}/sf0.1", "embeddings"),
        key=lambda row: row["vec_id"],
    )
    vectors = np.array([row["embedding"] for row in stored])
    distances = {
        query: np.linalg.norm(vectors - vectors[query], axis=1)
        for query in range(0, len(vectors), 100)
    }
    actual = records(queries.approximate_neighbours(spark, f"{sample_root}/sf0.1"))

    assert all(
        row["score"] == pytest.approx(distances[row["query_id"]][row["vec_id"]])
        for row in actual
    )
    expected = {
        (query, row)
        for query, costs in distances.items()
        for _, _, row in naive_top_k(query, costs, 10)
    }
    assert len(actual) == len(expected)
    assert len(
        expected & {(row["query_id"], row["vec_id"]) for row in actual}
    ) >= 0.9 * len(expected)


@pytest.fixture(scope="module")
def clustered(spark):
    """Return vectors, DataFrame and index for off-origin clusters of varying spread, a third of the rows identical."""
    rng = np.random.default_rng(3)
    cluster_ids = rng.integers(0, 12, 1_500)
    centres = 50 + 3 * rng.normal(size=(12, 24))
    vectors = (
        centres[cluster_ids]
        + rng.normal(size=(1_500, 24)) * (cluster_ids[:, None] + 1) / 4
    )
    vectors[::3] = vectors[0]
    df = vectors_frame(spark, enumerate(vectors.tolist()))
    return vectors, df, HashIndex.build(df, sample_rows=600, block_rows=100)


def test_probing_returns_exactly_the_codes_within_hamming_radius(clustered):
    vectors, df, index = clustered
    codes = index.coder.encode(vectors)
    for radius in (0, 23):
        actual = index.search(df.filter("vec_id < 20"), k=2_000, radius=radius)
        within_radius = np.bitwise_count(codes[:20, None] ^ codes).sum(axis=2) <= radius
        expected = [
            (query, row)
            for query, row in np.argwhere(within_radius).tolist()
            if query != row
        ]
        assert_rows_equal(actual.select("query_id", "vec_id"), expected)


def test_index_fitted_on_sample_has_high_recall_on_clustered_vectors(clustered):
    _, df, index = clustered
    assert index.rows.count() == 1_500
    assert index.recall(df.filter("vec_id % 20 = 0"), k=10) >= 0.9


def test_search_over_many_small_clusters_ranks_small_fraction_of_index(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    vectors = (
        np.repeat(rng.normal(size=(400, 32)), 50, axis=0)
        + rng.normal(size=(20_000, 32)) / 5
    )
    df = vectors_frame(spark, enumerate(vectors.tolist()))
    pair_counts = []
    find_candidates = HashIndex._candidates

    def candidates_spy(*args):
        candidates = find_candidates(*args)
        pair_counts.append(candidates.selectExpr("sum(size(numbers))").first()[0] or 0)
        return candidates

    monkeypatch.setattr(HashIndex, "_candidates", candidates_spy)
    actual = records(HashIndex.build(df).search(df.filter("vec_id % 10 = 0"), k=10))
    assert sum(pair_counts) < 0.01 * 2_000 * 20_000

    costs = np.square(vectors).sum(axis=1) - 2 * vectors[::10] @ vectors.T
    exact = {
        (10 * query, row)
        for query, ids in enumerate(np.argpartition(costs, 11)[:, :11])
        for row in ids.tolist()
    }
    assert (
        len(actual) == 20_000
        and sum((row["query_id"], row["vec_id"]) in exact for row in actual)
        >= 0.9 * 20_000
    )


def test_approximate_search_supports_mixed_dimensions(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=dim) for dim in [8, 8, 3, 20] * 20]
    df = vectors_frame(spark, enumerate(vector.tolist() for vector in vectors))
    expected = []
    for query, query_vec in enumerate(vectors):
        distances = [
            np.linalg.norm(vec - query_vec) if len(vec) == len(query_vec) else math.inf
            for vec in vectors
        ]
        expected += naive_top_k(query, distances, 5)
    assert_rows_equal(
        HashIndex.build(df).search(df, k=5, block_rows=30).drop("score"), expected
    )


def test_approximate_search_handles_edge_cases(spark):
    valid_rows = [
        (1, [3.0, 4.0]),
        (2, [3.0, 5.0]),
        (2, [3.0, 5.0]),
        (3, [3.0, 3.0]),
        (4, [-3.0, -4.0]),
    ]
    df = vectors_frame(
        spark, [*valid_rows, (5, [0.0, 0.0]), (6, [1.0]), (7, []), *INVALID_VECTORS]
    )
    df = add_conflicting_columns(df, "code score length")
    index = HashIndex.build(df)
    assert_rows_equal(index.search(df.limit(0), k=10), [])
    actual = index.search(df.filter("not vec_id between 2 and 4"), k=10)
    assert_rows_equal(actual, [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, 10.0)])
    assert_rows_equal(HashIndex.build(df.limit(0)).search(df, k=10), [])
