"""Tests for the Jaccard join, validated against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from jobwharf.llm import queries, queries_sql
from jobwharf.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from jobwharf.llm.parity_sketch import Similarity
from tests.llm.support import assert_matches_sql, texts_frame, add_conflicting_columns
from tests.support import assert_rows_equal, frame


def words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


def brute_force_jaccard(texts):
    """Return the shingle sets, the Jaccard index of each matching pair, and each text's connected component."""
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
    edges, components = {}, list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        if intersection_size and 100 * intersection_size >= 80 * union_size:
            edges[left_id, right_id] = intersection_size / union_size
            low, high = sorted((components[left_id], components[right_id]))
            components = [
                low if component == high else component for component in components
            ]
    return shingle_sets, edges, components


def make_near_duplicate_texts():
    """Generate clusters around the similarity threshold, a long chain, shared passages and edge cases."""
    rng, texts = random.Random(3), []
    for cluster, length in enumerate([12, 20, 36, 68, 70, 132, 260]):
        base = words(cluster * 1_000, length).split()
        for _ in range(25):
            variant = base[: length - rng.randrange(length // 5 + 1)]
            for _ in range(rng.randrange(length // 50 + 2)):
                variant[rng.randrange(len(variant))] = f"x{rng.randrange(50)}"
            texts.append(" ".join(variant))
    texts += [words(20_000 + 9 * step, 100) for step in range(30)]
    texts += [
        f"{words(30_000, 60)} {words(31_000 + 100 * i, 3 + i)}" for i in range(30)
    ]
    texts += [
        words(40_000, 8),
        words(40_000, 9),
        words(40_100, 83),
        words(40_100, 104),
        words(50_000, 30_000),
    ]
    texts += [
        words(50_100, 30_000),
        "A b\tC",
        " a B\nc ",
        "a b",
        "É b",
        "é b",
        "a\u00a0b",
        "x " * 40,
        "x " * 5,
    ]
    texts += [None, None, "", " \n"]
    rng.shuffle(texts)
    return texts


def test_near_duplicate_groups_match_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, corpus_dir),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        corpus_dir,
    )


@pytest.mark.parametrize("block_shingles", [500_000, 3_000])
def test_matches_brute_force_across_block_sizes(spark, block_shingles):
    texts = make_near_duplicate_texts()
    shingle_sets, edges, components = brute_force_jaccard(texts)
    join = JaccardJoin.of(texts_frame(spark, texts), block_shingles=block_shingles)

    assert_rows_equal(
        join.components(), zip(range(len(texts)), map(len, shingle_sets), components)
    )
    canonical_ids = {shingle_sets.index(shingles) for shingles in shingle_sets}
    assert_rows_equal(
        join.pairs(),
        [
            (*pair, jaccard)
            for pair, jaccard in edges.items()
            if canonical_ids >= set(pair)
        ],
    )
    assert_rows_equal(
        join.link_counts(),
        [
            (doc_id, sum(doc_id in pair for pair in edges))
            for doc_id in range(len(texts))
        ],
    )


def test_large_near_duplicate_cluster_has_bounded_neighbourhood_membership(spark):
    near_duplicates = [
        f"{words(0, 150)} only{i} {words(150, 50)}" for i in range(1_500)
    ]
    partial_overlaps = [
        f"{words(0, 60)} {words(1_000 * i, 100)}" for i in range(1, 500)
    ]
    join = JaccardJoin.of(
        texts_frame(spark, near_duplicates + partial_overlaps), block_shingles=50_000
    )
    assert join.suspects.count() == 1_500 and join.members.count() <= 3 * 1_500
    assert_rows_equal(
        join.components().select("component_id"),
        [(0,)] * 1_500 + [(n,) for n in range(1_500, 1_999)],
    )


def make_templated_texts(count, unique_word_count=lambda i: 35):
    return [
        f"{words(0, 204)} {words(1_000 * i, unique_word_count(i))}"
        for i in range(1, count + 1)
    ]


def test_verification_scales_linearly_for_templated_texts_just_below_threshold(
    spark, monkeypatch
):
    row_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, candidates_df, *args, **kwargs):
        row_counts[-1] += candidates_df.count()
        return original_verify(join, candidates_df, *args, **kwargs)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    for count in (500, 1_000):
        row_counts.append(0)
        texts = [
            variant
            for text in make_templated_texts(count)
            for variant in (text, f"{text} again")
        ]
        components_df = JaccardJoin.of(
            texts_frame(spark, texts), block_shingles=30_000
        ).components()
        assert_rows_equal(
            components_df.select("component_id"),
            [(doc_id // 2 * 2,) for doc_id in range(len(texts))],
        )
    assert 0 < row_counts[1] <= 2.5 * row_counts[0]


def test_templated_texts_around_threshold_match_brute_force(spark):
    texts = make_templated_texts(300, lambda i: 25 if i % 50 == 0 else 26 + i % 9)
    shingle_sets, edges, components = brute_force_jaccard(texts)
    assert 0 < len(edges) < 50
    actual_df = JaccardJoin.of(
        texts_frame(spark, texts), block_shingles=8_000
    ).components()
    assert_rows_equal(
        actual_df, zip(range(len(texts)), map(len, shingle_sets), components)
    )


def test_sets_with_too_few_nonempty_segments_still_share_a_key():
    left = np.arange(1, 5, dtype=np.uint64)
    right = np.arange(1, 6, dtype=np.uint64)
    similarity = Similarity()
    assert similarity.allowances(4) == {2: 1} and similarity.allowances(5) == {
        2: 1,
        3: 1,
    }
    assert set(similarity.segment_keys(left, 2, 1)) & set(
        similarity.segment_keys(right, 2, 1)
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, words(0, 50)),
        (2, words(0, 50)),
        (2, words(0, 50)),
        (2, words(500, 50)),
        (3, words(500, 51)),
    ]
    docs = add_conflicting_columns(
        frame(spark, "doc_id bigint, text string", rows), "component_id node key"
    )
    assert_rows_equal(
        JaccardJoin.of(docs).components(),
        [(None, 46, None), *[(2, 46, 2)] * 3, (3, 47, 2)],
    )
    deduplicated_df = drop_near_duplicates(docs.select(*docs.columns[::-1]))
    assert_rows_equal(
        deduplicated_df, [("mine", "mine", "mine", *row[::-1]) for row in set(rows[:4])]
    )


def test_handles_empty_input(spark):
    assert_rows_equal(JaccardJoin.of(texts_frame(spark, [])).components(), [])
