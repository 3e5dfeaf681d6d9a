"""Tests for the files and tables written by the lake jobs. The truncated files are synthetic."""

import json
import os
from contextlib import suppress
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from jobwharf.operators.lake import audit_headers
from jobwharf.plans import lake, landing, replay
from jobwharf.schemas import POSTING_FIELDS
from jobwharf.sinks.archive import Archive
from jobwharf.sinks.documents import write_documents
from jobwharf.sinks.serving import ServingTable
from jobwharf.sinks.tables import Table
from jobwharf.sources import payloads
from jobwharf.sources.objects import read_objects
from tests.support import (
    Stopped,
    assert_rows_equal,
    at,
    frame,
    read_json_files,
    read_json_lines,
    records,
    stop,
)

LANDED_AT = at("2024-01-31T10:00:00.000005")


def posting(record_id, run_id=1, company_name="Sydney Tools", **fields):
    return {
        "record_id": record_id,
        "run_id": run_id,
        "company_name": company_name,
        "landed_at": LANDED_AT,
        **fields,
    }


def test_landing_preserves_postings_in_separate_documents_per_run(spark, tmp_path):
    rows = [
        posting(1, company_path="b", job_title=" Küche 🍜", scraped_at="unknown"),
        posting(2, company_path="a", company_name="Globex"),
        posting(3, run_id=2, company_name=None),
    ]
    for _ in range(2):
        landing.land_raw_postings(
            frame(spark, "raw_postings", rows), str(tmp_path), known=[]
        )

    first, second, third = (
        {name: row.get(name) for name in POSTING_FIELDS} for row in rows
    )
    common_header = {"scraped_at": "2024-01-31T10:00:00.000005"}
    assert read_json_files(tmp_path / "raw_data") == {
        "jobs_run1.json": {
            **common_header,
            "total_jobs": 2,
            "australian_jobs": 1,
            "companies_processed": ["a", "b"],
            "jobs": [first, second],
        },
        "jobs_run2.json": {
            **common_header,
            "total_jobs": 1,
            "australian_jobs": 0,
            "companies_processed": [],
            "jobs": [third],
        },
    }
    assert read_json_files(tmp_path / "australian_jobs") == {
        "jobs_run1.json": {**common_header, "total_jobs": 1, "jobs": [first]}
    }


def test_large_run_is_written_as_single_document_by_multiple_tasks(
    spark, tmp_path, unmerged_partitions
):
    rows = [
        posting(
            index,
            company_name=["Visa", "Globex"][index % 5 > 0],
            company_path="xy"[index % 2],
            team=str(index),
        )
        for index in range(5_000)
    ]
    headers_df = landing.land_raw_postings(
        frame(spark, "raw_postings", rows[::-1]), str(tmp_path), []
    )
    assert_rows_equal(
        headers_df,
        [
            (1, "raw_data", LANDED_AT, 5_000, 1_000, ["x", "y"]),
            (1, "australian_jobs", LANDED_AT, 1_000, None, None),
        ],
    )
    [raw_document] = read_json_files(tmp_path / "raw_data").values()
    assert (
        raw_document["total_jobs"],
        raw_document["australian_jobs"],
        raw_document["companies_processed"],
    ) == (5_000, 1_000, ["x", "y"])
    assert [job["team"] for job in raw_document["jobs"]] == [
        row["team"] for row in rows
    ]
    audit_df = audit_headers(read_objects(spark, str(tmp_path)))
    assert_rows_equal(
        audit_df.select("jobs", "curated_jobs", "verdict"), [(5_000, 1_000, "ok")]
    )
    assert not list(tmp_path.glob("_work-*"))


def test_documents_are_valid_json_regardless_of_fragment_boundaries(
    spark, tmp_path, unmerged_partitions
):
    (tmp_path / "emptied.json").write_text("[1]")
    headers_df = frame(
        spark,
        "object_key string, head string",
        [(f"{name}.json", "[") for name in ("two", "none", "emptied")],
    )
    items_df = frame(
        spark,
        "object_key string, item string",
        [("two.json", '{"b":2}'), ("two.json", '{"a":1}')],
    )
    write_documents(
        headers_df, items_df.withColumn("place", col("item")), ["place"], str(tmp_path)
    )
    assert read_json_files(tmp_path) == {
        "emptied.json": [],
        "two.json": [{"a": 1}, {"b": 2}],
    }


@pytest.mark.parametrize("stops_before_the_log", [False, True])
def test_late_arriving_row_rewrites_its_run(
    spark, tmp_path, monkeypatch, stops_before_the_log
):
    initial_rows = [posting(5), posting(6), posting(7, run_id=2)]
    late_row = posting(1, landed_at=LANDED_AT + timedelta(days=3))
    with monkeypatch.context() as patch, suppress(Stopped):
        if stops_before_the_log:
            patch.setattr(Table, "append", stop)
        landing.land_raw_postings(
            frame(spark, "raw_postings", initial_rows), str(tmp_path), []
        )
    headers_df = landing.land_raw_postings(
        frame(spark, "raw_postings", [*initial_rows, late_row]), str(tmp_path), []
    )
    assert_rows_equal(
        headers_df.select("run_id", "scraped_at", "total_jobs"),
        [(1, late_row["landed_at"], 3), (2, LANDED_AT, 1)] * 2,
    )
    assert [
        len(document["jobs"])
        for document in read_json_files(tmp_path / "raw_data").values()
    ] == [3, 1]


def test_push_sends_only_new_postings_when_falling_back_to_zone_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "NAMED_FILES", 0)
    rows = [posting(1, team="a"), posting(2, run_id=2, team="b"), posting(3, team="a")]
    for batch in (rows[:2], rows, rows):
        landing.land_raw_postings(
            frame(spark, "raw_postings", batch), str(tmp_path / "lake"), []
        )
        landing.push_curated_postings(
            spark, str(tmp_path / "lake"), str(tmp_path / "landing")
        )
    pushed_payloads = read_json_lines(tmp_path / "landing", "id-*/part-*")
    assert sorted(
        job["team"] for payload in pushed_payloads for job in payload["data"]
    ) == ["a", "a", "b"]


def test_payloads_are_written_once_and_pass_validation(spark, tmp_path):
    rows = [posting(index, job_url=str(index)) for index in range(45)] + [
        posting(99, company_name="Globex")
    ]
    for _ in range(2):
        landing.push_raw_postings(
            frame(spark, "raw_postings", rows[::-1]), str(tmp_path), "monday", known=[]
        )

    pushed_payloads = read_json_lines(tmp_path, "*/part-*")
    urls = sorted(
        [int(job["job_url"]) for job in payload["data"]] for payload in pushed_payloads
    )
    assert urls == [list(range(20)), list(range(20, 40)), list(range(40, 45))]
    requests_df = frame(
        spark,
        "push_requests",
        [
            (index, LANDED_AT, json.dumps(body))
            for index, body in enumerate(pushed_payloads)
        ],
    )
    responses_df = payloads.build_responses(payloads.parse_requests(requests_df))
    assert_rows_equal(
        responses_df.drop("request_id"), [("ok", 20, 0), ("ok", 20, 0), ("ok", 5, 0)]
    )


def test_load_quarantines_unreadable_files_and_overwrites_previous_load(
    spark, tmp_path
):
    files = {
        "raw_data/good.json": '{"jobs": [{"team": "a"}]}',
        "raw_data/cut.json": '{"jobs": [{',
        "exports/empty.json": "",
    }
    lake_dir, table_dir, quarantine_dir = (
        str(tmp_path / name) for name in ("lake", "postings", "quarantine")
    )
    lake.restore_lake(
        frame(spark, "object_key string, body string", files.items()), lake_dir
    )
    for _ in range(2):
        loaded_df = lake.load_lake(spark, lake_dir, table_dir, quarantine_dir)
    assert_rows_equal(
        loaded_df.select("object_key", "team"), [("raw_data/good.json", "a")]
    )
    assert_rows_equal(
        lake.file_quarantine_table(spark, quarantine_dir).read(),
        [("raw_data/cut.json",), ("exports/empty.json",)],
    )


def test_expiry_preserves_retained_objects_and_rerun_writes_no_bodies(spark, tmp_path):
    cutoff = LANDED_AT - timedelta(days=30)
    retained_row = ("kept", 4, cutoff, "body")
    expired_row = ("expired", 0, cutoff - timedelta(microseconds=1), "")
    archive = Archive(spark, str(tmp_path))
    objects_df = frame(spark, "lake_objects", [retained_row, expired_row])

    report_df = lake.expire_objects(objects_df, str(tmp_path), LANDED_AT, keep_days=30)
    assert_rows_equal(report_df, [("kept", 4, 30, False), ("expired", 0, 30, True)])
    body_paths = set((tmp_path / "bodies").rglob("*"))
    assert_rows_equal(
        lake.expire_objects(
            archive.read(), str(tmp_path), LANDED_AT, keep_days=30
        ).filter(col("expired")),
        [],
    )
    assert_rows_equal(archive.read(), [retained_row])

    lake.expire_objects(
        objects_df, str(tmp_path), LANDED_AT + timedelta(microseconds=1), keep_days=30
    )
    assert_rows_equal(archive.read(), [])
    assert set((tmp_path / "bodies").rglob("*")) == body_paths


def test_expire_folder_ingests_new_files_and_leaves_source_unchanged(spark, tmp_path):
    lake_dir = tmp_path / "lake"
    archive_dir = str(tmp_path / "archive")
    (lake_dir / "tmp").mkdir(parents=True)
    for name, day in (("tmp/old.txt", 0), ("a.json", 5), ("tmp/empty", 9)):
        (lake_dir / name).write_text("" if "empty" in name else name)
        os.utime(lake_dir / name, (day * 86_400, day * 86_400))
        lake.expire_folder(
            spark,
            str(lake_dir),
            archive_dir,
            at("1970-01-01") + timedelta(days=day),
            keep_days=7,
        )
    assert_rows_equal(
        Archive(spark, archive_dir).read().select("object_key", "body"),
        [("a.json", "a.json"), ("tmp/empty", "")],
    )
    assert (lake_dir / "tmp/old.txt").exists()


def test_replay_with_different_known_companies_leaves_no_stale_output(spark, tmp_path):
    def build_document(*company_names):
        return json.dumps(
            {
                "jobs": [
                    {"company_name": name, "job_url": name} for name in company_names
                ]
            }
        )

    files = {
        "raw_data/a.json": build_document("Globex", "Visa", "Visa"),
        "raw_data/b.json": build_document("Hooli"),
        "raw_data/cut.json": "{",
        "australian_jobs/a.json": build_document("Visa"),
    }
    lake_dir, *output_dirs = (
        str(tmp_path / name) for name in ("lake", "curated", "serving", "quarantine")
    )
    lake.restore_lake(
        frame(spark, "object_key string, body string", files.items()), lake_dir
    )
    for known_companies in (["hooli"], ["globex"]):
        replayed_df = replay.replay_lake(
            spark, lake_dir, known_companies, *output_dirs, LANDED_AT
        )

    assert_rows_equal(
        replayed_df.select("position", "newly_curated"),
        [(0, True), (1, False), (2, False)],
    )
    serving_df = (
        ServingTable(spark, output_dirs[1]).read().select("job_url", "scraped_at")
    )
    assert_rows_equal(
        serving_df, [("Globex", LANDED_AT), ("Visa", LANDED_AT), ("Visa", LANDED_AT)]
    )
    curated_objects = records(
        read_objects(spark, replay.find_latest_replay_dir(spark, output_dirs[0]))
    )
    totals = {
        row["object_key"]: json.loads(row["body"])["total_jobs"]
        for row in curated_objects
    }
    assert totals == {"australian_jobs/a.json": 3}
    assert_rows_equal(
        lake.file_quarantine_table(spark, output_dirs[2]).read(),
        [("raw_data/cut.json",)],
    )
    assert_rows_equal(
        read_objects(spark, lake_dir).select("object_key", "body"), files.items()
    )
