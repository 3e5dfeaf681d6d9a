"""Tests for fetches that arrive after their run was loaded into the serving table. Test pages are synthetic."""

import re
import shutil
from collections import defaultdict

import pytest

from jobwharf import storage
from jobwharf.plans import crawl
from jobwharf.queries import SNAPSHOT_TIME
from jobwharf.queries import crawl as queries
from jobwharf.sinks.serving import ServingTable
from jobwharf.streaming.ingest import get_receipts_table
from tests.naive_crawler import HOST, crawl_naively, serving_rows
from tests.support import (
    Stopped,
    assert_rows_equal,
    at,
    to_row_multiset,
    file_states,
    frame,
    read_json_files,
    stop,
    read_stored_records,
)


def build_board_html(*job_ids):
    return "".join(f'<a href="/visa/job/{job_id}">' for job_id in job_ids)


def page(title, company="Visa"):
    return f'<h1>{title}</h1><div class="company-name">{company}</div>'


def fetches(first_id, *pages):
    """Build fetch records from (run_id, path, body) tuples, using the run ID as the fetch month."""
    return [
        {
            "fetch_id": fetch_id,
            "run_id": run_id,
            "url": HOST + path,
            "status": 200 if body else 503,
            "body": body,
            "fetched_at": at(f"2024-0{run_id}-28T00:00:{fetch_id:02}.000001"),
        }
        for fetch_id, (run_id, path, body) in enumerate(pages, start=first_id)
    ]


HOME_HTML = '<a href="/visa"><a href="/globex">'
INITIAL_FETCHES = fetches(
    0,
    (1, "", HOME_HTML),
    (1, "/visa", build_board_html(1, *[2] * 45, 3, 4, 5)),
    (1, "/globex", '<a href="/globex/job/1">'),
    (1, "/visa/job/1", page("Cook")),
    (1, "/visa/job/2", page("Nurse")),
    (1, "/visa/job/3", None),
    (1, "/visa/job/4", page("Clerk")),
    (1, "/visa/job/5", page("Pilot")),
    (1, "/globex/job/1", page("Baker", "Perth")),
    (2, "", HOME_HTML),
    (2, "/visa", build_board_html(1)),
    (2, "/visa/job/1", page("Cook")),
    (3, "", HOME_HTML),
    (3, "/visa", build_board_html(1)),
    (3, "/visa/job/1", page("Cook")),
)
LATE_FETCHES = fetches(
    20,
    (1, "/visa", build_board_html(1, *[2] * 42, 3, 4, 5)),
    (1, "/visa/job/1", page("Chef 🍜")),
    (1, "/visa/job/3", page("Guard")),
    (1, "/visa/job/4", page("Clerk")),
    (1, "/visa/job/5", None),
    (1, "/globex/job/1", page("Baker", "Oslo")),
    (2, "", '<a href="/globex">'),
)


def compute_expected_changes(before, after):
    """Diff two full crawls and yield the changes the correction job should report."""
    postings_by_key = defaultdict(lambda: ([], []))
    for crawl_index, crawled in enumerate((before, after)):
        for run_id, posting, is_australian in crawled:
            postings_by_key[run_id, posting["company_path"], posting["job_url"]][
                crawl_index
            ].extend([posting] * is_australian)
    for key, (old, new) in postings_by_key.items():
        if old != new:
            action = "replaced" if old and new else "added" if new else "retracted"
            values = (
                rows[0][name] if rows else None
                for name in ("job_title", "scraped_at")
                for rows in (old, new)
            )
            yield *key, action, len(old), len(new), *values


@pytest.fixture
def correct(spark, tmp_path):
    """Load the initial fetches into the serving table and return a function that runs the correction job."""
    paths = [
        str(tmp_path / name) for name in ("lake", "landing", "serving", "quarantine")
    ]
    crawl.crawl_to_serving(
        frame(spark, "crawl_pages", INITIAL_FETCHES), *paths, SNAPSHOT_TIME, []
    )

    def run_correction(late, stored=INITIAL_FETCHES):
        batches = (frame(spark, "crawl_pages", rows) for rows in (late, stored))
        return crawl.correct_late_fetches(*batches, *paths, SNAPSHOT_TIME, [])

    return run_correction


def assert_all_fetches_are_served(table):
    assert_rows_equal(
        table.read().drop("profile_id"),
        serving_rows(crawl_naively(INITIAL_FETCHES + LATE_FETCHES, [])),
    )


def test_corrections_query_matches_full_crawl_diff(spark, data_dir):
    all_fetches = sorted(
        read_stored_records(data_dir, "crawl_pages"),
        key=lambda fetch: -fetch["fetch_id"],
    )
    first_fetches = list(
        {(fetch["run_id"], fetch["url"]): fetch for fetch in all_fetches}.values()
    )
    known_slugs = [
        row["slug"] for row in read_stored_records(data_dir, "known_companies")
    ]
    expected = list(
        compute_expected_changes(
            crawl_naively(first_fetches, known_slugs),
            crawl_naively(all_fetches, known_slugs),
        )
    )
    assert {"added", "replaced"} <= {row[3] for row in expected}
    assert_rows_equal(queries.late_fetch_corrections(spark, data_dir), expected)


def test_correction_rewrites_only_affected_runs_and_partitions(
    spark, tmp_path, correct
):
    table = ServingTable(spark, str(tmp_path / "serving"))
    unaffected_files = file_states(tmp_path / "lake", "*_run3.json")
    serving_files_before = set(table.read().inputFiles())
    assert_rows_equal(
        correct(LATE_FETCHES).select(
            "run_id", "action", "rows_before", "rows_after", "old_title", "new_title"
        ),
        [
            (1, "replaced", 1, 1, "Cook", "Chef 🍜"),
            (1, "replaced", 45, 42, "Nurse", "Nurse"),
            (1, "added", 0, 1, None, "Guard"),
            (1, "replaced", 1, 1, "Clerk", "Clerk"),
            (1, "retracted", 1, 0, "Baker", None),
            (2, "retracted", 1, 0, "Cook", None),
        ],
    )
    assert_all_fetches_are_served(table)
    assert [
        len(doc["jobs"])
        for doc in read_json_files(tmp_path / "lake/australian_jobs").values()
    ] == [46, 0, 1]
    assert (
        len(unaffected_files) == 2
        and file_states(tmp_path / "lake", "*_run3.json") == unaffected_files
    )
    assert re.findall(
        r"month=2024-(\d+)",
        " ".join(serving_files_before & set(table.read().inputFiles())),
    ) == ["03"]


def test_replays_are_idempotent_after_superseded_versions_are_deleted(
    spark, tmp_path, correct
):
    table = ServingTable(spark, str(tmp_path / "serving"))
    correct(LATE_FETCHES, stored=INITIAL_FETCHES + LATE_FETCHES)
    table.replace(table.read())
    for path in table.superseded():
        shutil.rmtree(path)

    states_before = [file_states(tmp_path / name) for name in ("lake", "serving")]
    for batch in (LATE_FETCHES, INITIAL_FETCHES, []):
        assert_rows_equal(correct(batch), [])
    assert [
        file_states(tmp_path / name) for name in ("lake", "serving")
    ] == states_before
    assert_all_fetches_are_served(table)


def test_interrupted_correction_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, correct, monkeypatch
):
    table = ServingTable(spark, str(tmp_path / "serving"))
    for target, step in ((crawl, "push_curated_postings"), (ServingTable, "retract")):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(target, step, stop)
            correct(LATE_FETCHES)
        assert_rows_equal(
            table.read().drop("profile_id"),
            serving_rows(crawl_naively(INITIAL_FETCHES, [])),
        )
    assert_rows_equal(
        correct(LATE_FETCHES),
        compute_expected_changes(
            crawl_naively(INITIAL_FETCHES, []),
            crawl_naively(INITIAL_FETCHES + LATE_FETCHES, []),
        ),
    )
    assert_all_fetches_are_served(table)


def test_pending_corrections_are_each_applied_atomically_in_order(
    spark, tmp_path, correct, monkeypatch
):
    latest_fetches = fetches(40, (1, "/visa/job/1", page("Head chef")))
    landing = str(tmp_path / "landing")
    crawl.crawl_to_lake(
        frame(spark, "crawl_pages", INITIAL_FETCHES + LATE_FETCHES),
        str(tmp_path / "lake"),
        landing,
        [],
    )
    table = ServingTable(spark, str(tmp_path / "serving"))
    original_publish = storage.publish
    snapshots = []

    def publish_and_capture_snapshot(session, folder, write):
        original_publish(session, folder, write)
        if folder.startswith(str(tmp_path / "serving")):
            snapshots.append(to_row_multiset(table.read().drop("profile_id")))

    monkeypatch.setattr(storage, "publish", publish_and_capture_snapshot)
    correct(latest_fetches, stored=INITIAL_FETCHES + LATE_FETCHES)
    assert snapshots == [
        to_row_multiset(serving_rows(crawl_naively(INITIAL_FETCHES + late, [])))
        for late in (LATE_FETCHES, LATE_FETCHES + latest_fetches)
    ]
    assert (
        table.read_with_origin()
        .join(get_receipts_table(spark, landing).read(), "request_id", "left_anti")
        .isEmpty()
    )
