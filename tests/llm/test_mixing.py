"""Tests for source mixing, validated against a full sort of each source."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, log

from jobwharf.llm import queries
from jobwharf.llm.frames import uniform_hash, word_count
from jobwharf.llm.mixing import mix_sources, prose_quality, repeat_copies
from jobwharf.operators import grouping
from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows_equal, evaluate_expression, frame, records

DOCS = "doc_id bigint, source string, size bigint, quality double"
WEIGHTS = "source string, weight double"


def run_mix_sources(spark, docs, weights, **options):
    return mix_sources(
        docs, frame(spark, WEIGHTS, weights), col("size"), col("quality"), **options
    )


def test_source_mix_meets_weighted_targets(spark, corpus_dir, documents):
    rows = records(queries.source_mix(spark, corpus_dir))
    sizes = {row["doc_id"]: len(row["text"].split()) for row in documents}
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    total = sum(row["size"] for row in rows)
    weights = [i % 3 + 1 for i in range(len(rows_by_source))]
    for weight, (_, group) in zip(weights, sorted(rows_by_source.items())):
        assert group[0]["source_size"] == sum(row["size"] for row in group)
        assert group[0]["target"] == pytest.approx(total * weight / sum(weights))
        assert (
            abs(sum(row["taken"] for row in group) - group[0]["target"])
            <= max(row["size"] for row in group) / 2
        )
        assert {
            row["copies"] - int(group[0]["target"] // group[0]["source_size"])
            for row in group
        } <= {0, 1}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs = frame(
        spark,
        DOCS,
        [
            (1, "tiny", 10, 1.0),
            (2, "small", 120, 1.0),
            (3, None, 870, 1.0),
            (4, "bare", 0, 1.0),
        ],
    )
    mixed_df = run_mix_sources(
        spark, docs, [("tiny", 1.0), ("small", 1.0), (None, 1.0), ("bare", 1.0)]
    )
    assert_rows_equal(
        mixed_df.select("doc_id", "target", "copies"),
        [(1, 30.0, 3), (2, 360.0, 3), (3, 610.0, 1), (4, 0.0, 0)],
    )
    assert_rows_equal(
        repeat_copies(mixed_df).filter("doc_id > 1").select("doc_id", "epoch"),
        [(2, 1), (2, 2), (2, 3), (3, 1)],
    )


@pytest.mark.parametrize("broadcast_rows", [0, grouping.BROADCAST_ROWS])
def test_partial_epoch_follows_sampling_key_order_and_favours_quality(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(grouping, "BROADCAST_ROWS", broadcast_rows)
    docs = frame(
        spark,
        DOCS,
        [
            (n, "hot" if n % 3 else "cold", n % 17, 4.0 if n % 2 else 1.0)
            for n in range(6_000)
        ],
    )
    docs = docs.withColumn(
        "draw", -log(uniform_hash(0, "doc_id")) / col("quality")
    ).repartition(5)
    rows = records(run_mix_sources(spark, docs, [("hot", 1.0), ("cold", 4.0)]))

    cumulative_sizes = Counter()
    for row in sorted(rows, key=lambda row: row["draw"]):
        full_epochs, remainder = divmod(row["target"], row["source_size"])
        assert row["copies"] == full_epochs + (
            cumulative_sizes[row["source"]] + row["size"] / 2 < remainder
        )
        cumulative_sizes[row["source"]] += row["size"]
    sampled_by_quality = Counter(
        row["quality"] for row in rows if row["source"] == "hot" and row["copies"]
    )
    assert sampled_by_quality[4.0] > 2.5 * sampled_by_quality[1.0]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, "a", 5, 1.0),
        (1, "a", 5, 1.0),
        (None, "a", 10, None),
        (2, "a", None, 1e6),
        (3, "unweighted", 9, 1.0),
    ]
    docs = add_conflicting_columns(
        frame(spark, DOCS, [*rows, (4, "a", 10, float("nan"))]), "target key origin row"
    )
    mixed_df = run_mix_sources(
        spark, docs, [("a", 1.0), ("absent", 5.0), ("unweighted", None)], budget=10
    )
    expected = [
        (1, 10.0, 1),
        (1, 10.0, 1),
        (None, 10.0, 0),
        (2, 10.0, 1),
        (3, 0.0, 0),
        (4, 10.0, 0),
    ]
    assert_rows_equal(
        mixed_df.select("doc_id", "target", "copies", "key"),
        [(*row, "mine") for row in expected],
    )
    assert_rows_equal(run_mix_sources(spark, docs.limit(0), []), [])


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    sources_df = frame(
        spark,
        "source string",
        [(name,) for name in (None, "😀", "a", "\uffff", "B", "a")],
    )
    assert_rows_equal(
        queries.round_robin_weights(sources_df),
        [("B", 1), ("a", 2), ("\uffff", 3), ("😀", 1), (None, 2)],
    )


def test_word_count_and_prose_quality(spark):
    texts = [None, "", " a\tb\u00a0c\n", "x " * 500_000, "$$$ ###"]
    assert evaluate_expression(spark, word_count("value"), texts) == [
        0,
        0,
        2,
        500_000,
        2,
    ]
    assert evaluate_expression(spark, prose_quality("value"), texts) == [
        0.05,
        0.05,
        1.0,
        1.0,
        0.05,
    ]
