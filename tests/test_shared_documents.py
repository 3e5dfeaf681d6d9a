"""Tests for writing a single document in parallel from multiple tasks."""

import json

import pytest
from pyspark.sql.functions import format_string

from jobwharf.sinks import documents
from tests.support import frame

SIZES = {"large.json": 3_000, "medium.json": 700, "one.json": 1, "none.json": 0}


@pytest.fixture
def write(spark, unmerged_partitions):
    def write_and_read_back(output_dir, parallel_threshold_bytes, sizes=SIZES):
        spark.conf.set(documents.SHARED_FROM_SETTING, parallel_threshold_bytes)
        headers = frame(
            spark,
            "object_key string, head string",
            [(name, '{"jobs":[') for name in sizes],
        )
        item_positions = [
            (name, position) for name, size in sizes.items() for position in range(size)
        ]
        item_json = format_string('{"título":%d}', "place")
        items = frame(spark, "object_key string, place int", item_positions).withColumn(
            "item", item_json
        )
        documents.write_documents(headers, items, ["place"], str(output_dir))
        return {path.name: path.read_bytes() for path in output_dir.iterdir()}

    yield write_and_read_back
    spark.conf.unset(documents.SHARED_FROM_SETTING)


@pytest.mark.parametrize("sizes", [SIZES, {"a_line_per_task.json": 3, "none.json": 0}])
def test_parallel_write_matches_single_task_write_despite_retries(
    write, tmp_path, monkeypatch, sizes
):
    single_task_output = write(tmp_path / "alone", documents.SHARED_FROM_BYTES, sizes)
    original_for_each = documents._for_each
    row_counts_by_step = []

    def for_each_twice(df, action):
        row_counts_by_step.append(df.count())
        original_for_each(df, action)
        original_for_each(df, action)

    monkeypatch.setattr(documents, "_for_each", for_each_twice)
    assert write(tmp_path / "shared", 0, sizes) == single_task_output
    assert row_counts_by_step[0] >= 4
    expected = {
        name: {"jobs": [{"título": position} for position in range(size)]}
        for name, size in sizes.items()
        if size
    }
    assert {
        name: json.loads(content) for name, content in single_task_output.items()
    } == expected


def test_document_with_missing_part_does_not_overwrite_existing_file(
    write, tmp_path, monkeypatch
):
    (tmp_path / "large.json").write_text("[]")
    monkeypatch.setattr(documents, "_copy_into_place", len)
    with pytest.raises(Exception, match="lost part of large.json"):
        write(tmp_path, 0, {"large.json": 3_000})
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "large.json": "[]"
    }
