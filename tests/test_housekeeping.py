"""Tests for purging expired files and their postings. The truncated file is synthetic."""

import json
import os
from datetime import UTC, date, timedelta
from pathlib import Path

import pytest

from jobwharf.plans.housekeeping import delete_expired, enforce_retention, purge_expired
from jobwharf.plans.lake import load_lake, load_objects, postings_table
from jobwharf.sinks.tables import Table
from jobwharf.sinks.working_lake import LakeCopy, WorkingLake
from tests.support import (
    Stopped,
    assert_rows_equal,
    at,
    file_states,
    frame,
    records,
    stop,
)

RETENTION_CUTOFF = at("2024-01-31T20:00:00")
JUST_BEFORE_CUTOFF = RETENTION_CUTOFF - timedelta(microseconds=1)


def document(*urls):
    return json.dumps({"jobs": [{"job_url": url} for url in urls]})


EXPIRED_BODY = document("lost", "lost", "Stays", "stays", "", None)
EXPIRED_DOCUMENTS = [
    ("raw_data/old.json", 1, JUST_BEFORE_CUTOFF, EXPIRED_BODY),
    ("cut", 1, at("2023-12-01"), '{"é'),
]
RETAINED_DOCUMENTS = [
    ("raw_data/limit.json", 1, RETENTION_CUTOFF, document()),
    ("australian_jobs/a.json", 1, RETENTION_CUTOFF, document("stays", None)),
    ("raw_data/june.json", 1, at("2024-06-01"), document("new")),
    ("tmp/empty.gz", 1, RETENTION_CUTOFF, ""),
]
AS_OF = RETENTION_CUTOFF + timedelta(days=7)
JANUARY = date(2024, 1, 1)
UNCHANGED_REPORT_ROWS = [
    ("australian_jobs", JANUARY, 0, 0, 0, 0, 1, 2),
    ("raw_data", date(2024, 6, 1), 0, 0, 0, 0, 1, 1),
    ("tmp", JANUARY, 0, 0, 0, 0, 1, 0),
]
EXPECTED_REPORT = [
    *UNCHANGED_REPORT_ROWS,
    ("raw_data", JANUARY, 1, len(EXPIRED_BODY), 6, 2, 1, 0),
    ("", date(2023, 12, 1), 1, 4, 0, 0, 0, 0),
]


@pytest.fixture
def lake(spark, tmp_path):
    objects_df = frame(spark, "lake_objects", EXPIRED_DOCUMENTS + RETAINED_DOCUMENTS)
    load_objects(objects_df, f"{tmp_path}/postings", f"{tmp_path}/quarantine")
    return WorkingLake.of_objects(objects_df, str(tmp_path))


def stored_bytes(lake):
    return sum(size for size, _ in file_states(Path(lake.folder, "files")).values())


def assert_only_retained_data_remains(lake, base_dir):
    assert_rows_equal(
        LakeCopy(lake.spark, lake.folder).read().drop("size_bytes"),
        [(key, *rest) for key, _, *rest in RETAINED_DOCUMENTS],
    )
    assert len(file_states(Path(lake.folder, "files"))) == len(RETAINED_DOCUMENTS)
    postings_df = (
        postings_table(lake.spark, f"{base_dir}/postings")
        .read()
        .select("object_key", "position", "job_url")
    )
    expected_curated = [
        ("australian_jobs/a.json", 0, "stays"),
        ("australian_jobs/a.json", 1, None),
    ]
    assert_rows_equal(
        postings_df, [*expected_curated, ("raw_data/june.json", 0, "new")]
    )


def test_purge_frees_reported_bytes_and_is_idempotent(spark, tmp_path, lake):
    table = postings_table(spark, f"{tmp_path}/postings")
    bytes_before = stored_bytes(lake)
    june_files = {path for path in table.read().inputFiles() if "2024-06" in path}
    report_df = purge_expired(lake, table.path, AS_OF, 7)
    assert_rows_equal(report_df, EXPECTED_REPORT)
    assert bytes_before - stored_bytes(lake) == sum(
        row["freed_bytes"] for row in records(report_df)
    )
    assert_only_retained_data_remains(lake, tmp_path)
    assert june_files and june_files < set(table.read().inputFiles())

    states_before_rerun = file_states(tmp_path)
    assert_rows_equal(
        purge_expired(lake, table.path, AS_OF, 7),
        [*UNCHANGED_REPORT_ROWS, ("raw_data", JANUARY, 0, 0, 0, 0, 1, 0)],
    )
    assert file_states(tmp_path) == states_before_rerun


@pytest.mark.parametrize(
    ("owner", "step"),
    [(WorkingLake, "delete"), (Table, "replace")],
    ids=["files", "catalogue"],
)
def test_rerun_completes_interrupted_purge(tmp_path, lake, monkeypatch, owner, step):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(owner, step, stop)
        purge_expired(lake, f"{tmp_path}/postings", AS_OF, 7)
    purge_expired(lake, f"{tmp_path}/postings", AS_OF, 7)
    assert_only_retained_data_remains(lake, tmp_path)


def test_delete_expired_needs_no_table_and_is_idempotent(lake):
    expired_df = delete_expired(lake, AS_OF, 7).filter("expired")
    assert_rows_equal(
        expired_df, [("raw_data/old.json", 1, 7, True), ("cut", 1, 68, True)]
    )
    assert_rows_equal(
        delete_expired(lake, AS_OF, 7).select("expired"),
        [(False,)] * len(RETAINED_DOCUMENTS),
    )
    assert_rows_equal(lake.read(), RETAINED_DOCUMENTS)
    assert stored_bytes(lake) == sum(len(body) for *_, body in RETAINED_DOCUMENTS)


def test_retention_runs_on_copy_and_leaves_source_unchanged(spark, tmp_path):
    source_dir = tmp_path / "given"
    for key, _, modified_at, body in EXPIRED_DOCUMENTS + RETAINED_DOCUMENTS:
        (source_dir / key).parent.mkdir(parents=True, exist_ok=True)
        (source_dir / key).write_text(body, encoding="utf-8")
        os.utime(source_dir / key, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    source_states = file_states(source_dir)
    load_lake(spark, str(source_dir), f"{tmp_path}/postings", f"{tmp_path}/quarantine")

    result = enforce_retention(
        spark, str(source_dir), f"{tmp_path}/postings", f"{tmp_path}/copies", AS_OF, 7
    )
    assert_rows_equal(result.report, EXPECTED_REPORT)
    assert_only_retained_data_remains(result.lake, tmp_path)
    assert file_states(source_dir) == source_states
