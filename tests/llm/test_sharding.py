"""Tests for sharding, validated against a global sort of all rows."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, struct

from jobwharf.llm import queries
from jobwharf.llm.frames import uniform_hash
from jobwharf.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_rows_equal, to_row_multiset, frame, records

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"


def make_mixed_source_docs(spark, count=3_000):
    sources = ["web"] * 10 + ["code"] * 5 + ["books"] * 3 + [None, ""]
    return frame(
        spark,
        DOCUMENT_SCHEMA,
        [(n, sources[n % 20], "x" * (n * n % 97 + 1)) for n in range(count)],
    )


def shard_naively(docs, num_shards, size_of):
    """Yield the expected (doc_id, shard, slot) rows, using Spark only to compute the two hashes."""
    source_key = struct("source")
    hashes = {
        "draw": uniform_hash(0, source_key, "doc_id", lit(-1).cast("long")),
        "phase": uniform_hash(0, source_key),
    }
    rows = sorted(docs.withColumns(hashes).collect(), key=lambda row: row.draw)
    totals = Counter()
    source_offsets = Counter()
    fractions = {}
    for row in rows:
        totals[row.source] += size_of(row)
    for row in rows:
        fractions[row] = (
            source_offsets[row.source] + row.phase * size_of(row)
        ) / totals[row.source]
        source_offsets[row.source] += size_of(row)
    global_offset, next_slot = 0, Counter()
    for row in sorted(rows, key=fractions.get):
        shard = global_offset * num_shards // totals.total()
        yield row.doc_id, shard, next_slot[shard]
        global_offset, next_slot[shard] = (
            global_offset + size_of(row),
            next_slot[shard] + 1,
        )


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(counts) - min(counts) <= 1


def assert_sources_stratified(rows, num_shards, tolerance, size_of=lambda row: 1):
    source_totals, shard_totals = Counter(), Counter()
    for row in rows:
        source_totals[row["source"]] += size_of(row)
        shard_totals[row["source"], row["shard"]] += size_of(row)
    for source, total in source_totals.items():
        assert all(
            abs(shard_totals[source, shard] - total / num_shards) <= tolerance
            for shard in range(num_shards)
        ), source


def test_shards_are_balanced_and_stratified_regardless_of_input_partitioning(
    spark, unmerged_partitions
):
    docs = make_mixed_source_docs(spark)
    expected = list(shard_naively(docs, 7, lambda row: 1))
    for input_df in (docs.coalesce(1), docs.repartition(13)):
        sharded_df = assign_shards(input_df, 7)
        assert_rows_equal(sharded_df.select("doc_id", "shard", "slot"), expected)
    assert_balanced_and_contiguous(records(sharded_df), 7)
    assert_sources_stratified(records(sharded_df), 7, tolerance=2)
    assert_sources_stratified(records(sharded_df.filter("slot < 40")), 7, tolerance=2)
    assert to_row_multiset(assign_shards(docs, 7, seed=1)) != to_row_multiset(
        sharded_df
    )


def test_balances_shards_by_size(spark):
    docs = make_mixed_source_docs(spark)
    sharded_df = assign_shards(docs, 5, length("text"))
    assert_rows_equal(
        sharded_df.select("doc_id", "shard", "slot"),
        shard_naively(docs, 5, lambda row: len(row.text)),
    )
    assert_sources_stratified(
        records(sharded_df), 5, tolerance=3 * 97, size_of=lambda row: len(row["text"])
    )
    sizes = [
        row[1]
        for row in sharded_df.groupBy("shard").agg(F.sum(length("text"))).collect()
    ]
    assert max(sizes) - min(sizes) <= 2 * 97


def test_distributes_single_row_sources_and_duplicates_across_all_shards(spark):
    rows = (
        [(n, f"site {n}", "small") for n in range(800)]
        + [(1, "web", "copy")] * 800
        + [(None, "web", "no id")] * 800
    )
    sharded_rows = records(assign_shards(frame(spark, DOCUMENT_SCHEMA, rows), 4))
    assert_balanced_and_contiguous(sharded_rows, 4)
    counts = Counter((row["text"], row["shard"]) for row in sharded_rows)
    assert len(counts) == 12 and all(150 < count < 250 for count in counts.values())


def test_handles_edge_cases_conflicting_columns_and_fewer_rows_than_shards(spark):
    docs = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(n % 5 or None, None, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)],
    )
    docs = add_conflicting_columns(docs, "row row_id origin size draw Shard")
    sharded_df = assign_shards(docs, 50)
    assert_rows_equal(sharded_df.drop("shard", "slot"), docs.drop("shard"))
    assert_balanced_and_contiguous(records(sharded_df), 50)
    assert_balanced_and_contiguous(records(assign_shards(docs, 3, lit(None))), 3)
    assert_rows_equal(assign_shards(docs.limit(0), 3), [])
    with pytest.raises(ValueError):
        assign_shards(docs, 0)


def test_writes_shard_files_in_slot_order(spark, tmp_path, unmerged_partitions):
    sharded_df = assign_shards(make_mixed_source_docs(spark, 600), 2)
    manifest_df = write_shards(sharded_df, f"{tmp_path}/shards")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/shards").select(*sharded_df.columns), sharded_df
    )
    files = sorted((tmp_path / "shards/shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot
        for path in files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ] == list(range(300))

    def build_manifest_entry(path):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        return 1, f"shard=1/{path.name}", path.stat().st_size, slots[0], len(slots)

    assert_rows_equal(manifest_df.filter("shard = 1"), map(build_manifest_entry, files))
    assert_rows_equal(write_shards(sharded_df.limit(0), f"{tmp_path}/empty"), [])


def test_document_shards_query_on_sample_corpus(spark, corpus_dir, documents):
    sharded_df = queries.document_shards(spark, corpus_dir)
    payloads = {row["doc_id"]: (row["text"] or "").encode() for row in documents}
    expected = [
        (doc_id, len(payload) + 8, zlib.crc32(payload), "rows", None)
        for doc_id, payload in payloads.items()
    ]
    assert_rows_equal(sharded_df.drop("shard", "slot", "source"), expected)
    assert_balanced_and_contiguous(records(sharded_df), 24)
    assert_sources_stratified(records(sharded_df), 24, tolerance=2)
