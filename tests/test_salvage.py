"""Tests for recovering postings from truncated files. All files and their corruption are synthetic."""

import json

import pytest
from pyspark.sql.functions import spark_partition_id

from jobwharf.commands import salvage_files
from jobwharf.plans.lake import load_lake, postings_table
from jobwharf.plans.salvage import salvage_lake
from jobwharf.sources import lake
from jobwharf.sources.objects import list_files
from tests.support import assert_rows_equal, file_states, records
from tests.test_large_documents import put

JOBS = [
    {"team": '"},{"\\'},
    7,
    {"team": "é🍜", "jobs": [{"team": "inner"}, []]},
    [{}],
    {"team": "],["},
]


def read_salvaged_postings(spark, lake_dir, split_bytes):
    truncated_docs = lake.read_truncated_documents(
        list_files(spark, str(lake_dir)), str(lake_dir), split_bytes
    )
    return lake.select_postings(
        lake.explode_documents(lake.parse_documents(truncated_docs))
    )


@pytest.mark.parametrize("split_bytes", [11, 1_000])
def test_recovers_exactly_the_complete_postings_at_any_truncation_offset(
    spark, tmp_path, split_bytes
):
    layouts = {
        "raw_data": (
            b'{"before": [{"team": "no"}], "jobs": [',
            b' ], "after": {"a": {"team": "no"}, "b": 1}}',
        ),
        "exports": (b" [", b"\n]"),
    }
    expected = []
    for zone, (content, suffix) in layouts.items():
        (tmp_path / zone).mkdir()
        posting_ends = []
        for position, job in enumerate(JOBS):
            content += (b",\n" if position else b"") + json.dumps(
                job, ensure_ascii=False
            ).encode()
            posting_ends += (
                [(len(content), position, job["team"])] if isinstance(job, dict) else []
            )
        for length in range(1, len(content + suffix)):
            (tmp_path / zone / f"{length}.json").write_bytes(
                (content + suffix)[:length]
            )
            expected += [
                (f"{zone}/{length}.json", position, team)
                for end, position, team in posting_ends
                if end <= length
            ]
    assert_rows_equal(
        read_salvaged_postings(spark, tmp_path, split_bytes).select(
            "object_key", "position", "team"
        ),
        expected,
    )


def test_large_file_is_split_across_tasks(spark, tmp_path):
    text = json.dumps(
        {"jobs": [{"team": str(i), "description": "x" * 50} for i in range(5_000)]}
    )
    put(tmp_path, "raw_data/cut.json", text[: text.index('"4900"') + 3])
    rows = records(
        read_salvaged_postings(spark, tmp_path, 20_000).withColumn(
            "task", spark_partition_id()
        )
    )
    assert sorted((row["position"], row["team"]) for row in rows) == [
        (i, str(i)) for i in range(4_900)
    ]
    assert len({row["task"] for row in rows}) >= 6


def test_salvage_reports_every_quarantined_file_and_is_idempotent(spark, tmp_path):
    files = {
        "raw_data/whole.json": '{"jobs": [{"job_url": "a"}, {"job_url": ""}]}',
        "raw_data/cut.json": '{"jobs": [{"job_url": "a"}, {"job_url": "b"}, {"job_url": ""}, {"job_url": "c',
        "raw_data/early.json": '{"jobs": [{"job_url": "d"',
        "raw_data/spoilt.json": '{"jobs": [{"job_url": oops}, {}, {',
        "raw_data/trailing.json": '{"jobs": [{}]} {',
        "exports/envelope.json": '{"jobs": [{}], ',
        "exports/empty.json": "",
        "exports/gone.json": "[{}, ",
    }
    for key, text in files.items():
        put(tmp_path / "given/lake", key, text)
    input_dirs = [
        f"{tmp_path}/given/{name}" for name in ("lake", "postings", "quarantine")
    ]
    load_lake(spark, *input_dirs)
    (tmp_path / "given/lake/exports/gone.json").unlink()
    input_snapshot = file_states(tmp_path / "given")

    salvage = salvage_lake(spark, *input_dirs, f"{tmp_path}/salvaged")
    recovered = salvage.postings.select("position", "job_url", "is_only_copy")
    assert_rows_equal(recovered, [(0, "a", False), (1, "b", True), (2, "", True)])

    unrecoverable_keys = [
        "raw_data/early.json",
        "raw_data/spoilt.json",
        "raw_data/trailing.json",
        "exports/envelope.json",
    ]
    expected = [
        ("raw_data/cut.json", "salvaged", 3, 2),
        ("exports/empty.json", "empty", 0, 0),
        ("exports/gone.json", "gone", 0, 0),
        *((key, "lost", 0, 0) for key in unrecoverable_keys),
    ]
    assert_rows_equal(
        salvage_files(spark, *input_dirs, f"{tmp_path}/salvaged").drop("size_bytes"),
        expected,
    )
    assert postings_table(spark, f"{tmp_path}/salvaged").read().count() == 3
    with pytest.raises(ValueError, match="folder of its own"):
        salvage_lake(spark, *input_dirs, f"{input_dirs[1]}/")
    assert file_states(tmp_path / "given") == input_snapshot


def test_salvage_returns_empty_results_without_corrupt_files(spark, tmp_path):
    put(tmp_path / "lake", "exports/whole.json", "[{}]")
    input_dirs = [f"{tmp_path}/{name}" for name in ("lake", "postings", "quarantine")]
    load_lake(spark, *input_dirs)
    for result in salvage_lake(spark, *input_dirs, f"{tmp_path}/salvaged"):
        assert_rows_equal(result, [])
