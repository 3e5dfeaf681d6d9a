"""Merging pushes into a table that is far larger than they are. The requests are made up for the tests."""

import json
import random
import re

import pytest

from jobwharf import storage
from jobwharf.operators import grouping
from jobwharf.plans import ingest
from jobwharf.sinks import serving
from jobwharf.sinks.serving import ServingTable
from jobwharf.sources.tables import stream_table
from jobwharf.streaming.ingest import merge_request_stream
from tests.support import (
    Stopped,
    assert_rows_equal,
    at,
    to_row_multiset,
    append_input_file,
    file_states,
    frame,
    stop,
)

NOW = at("2025-01-01T10:00:00")


def profile(profile_id, url, month):
    time = month and at(f"2024-{month:02}-05")
    return {
        "profile_id": profile_id,
        "job_url": url,
        "job_title": f"stored {profile_id}",
        "scraped_at": time,
    }


def build_push_request(request_id, *sightings):
    postings = [
        {
            "job_url": url,
            "job_title": f"pushed {request_id}",
            "scraped_at": f"2024-{month:02}-05" if month else "?",
        }
        for url, month in sightings
    ]
    return request_id, NOW, json.dumps({"table": "jobsprofiles", "data": postings})


def get_partition_months(files):
    return set(re.findall(r"scrape_month=2024-(\d+)", " ".join(files)))


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "serving"), str(tmp_path / "quarantine")


@pytest.fixture
def table(spark, folders):
    """A job in every month, and one that is stored three times."""
    repeats = [
        profile(20, "again", 1),
        profile(21, "again", 2),
        profile(22, "again", None),
    ]
    table = ServingTable(spark, folders[0])
    table.append(
        frame(
            spark,
            "job_profiles",
            [profile(n, f"job-{n}", n) for n in range(1, 13)] + repeats,
        )
    )
    return table


@pytest.fixture
def merge(spark, folders):
    def run(*sightings):
        decisions = ingest.merge_requests(
            frame(spark, "push_requests", [build_push_request(1, *sightings)]), *folders
        )
        return decisions.select("job_url", "action", "stored_rows")

    return run


def test_only_the_months_that_lose_a_row_are_rewritten(table, merge, tmp_path):
    files = set(table.read().inputFiles())
    version = table.version()
    assert_rows_equal(merge(("new", 4)), [("new", "inserted", 0)])
    assert files < set(table.read().inputFiles()) and table.version() == version

    assert_rows_equal(
        merge(("job-3", 9), ("again", 9)),
        [("job-3", "updated", 1), ("again", "updated", 3)],
    )
    assert get_partition_months(files - set(table.read().inputFiles())) == {
        "01",
        "02",
        "03",
    }
    moved = (
        table.read()
        .filter("job_url in ('job-3', 'again')")
        .select("profile_id", "scraped_at")
    )
    assert_rows_equal(moved, [(3, at("2024-09-05")), (21, at("2024-09-05"))])
    assert table.read().count() == 14

    written = file_states(tmp_path / "serving")
    assert_rows_equal(
        merge(("job-3", 9), ("job-5", 5), ("job-6", None)).select("action"),
        [("kept",)] * 3,
    )
    assert file_states(tmp_path / "serving") == written


def test_a_few_urls_are_looked_up_by_the_scan(spark, table, capsys):
    found = table.with_urls(
        frame(spark, "job_url string", [("again",), ("job-7",), ("unknown",)])
    )
    assert_rows_equal(found.select("profile_id"), [(7,), (20,), (21,), (22,)])
    found.explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [In(job_url" in plan and "Exchange" not in plan
    assert_rows_equal(table.with_urls(frame(spark, "job_url string", [])), [])


@pytest.mark.parametrize("by_join", [False, True])
def test_a_stream_in_any_order_and_with_a_stop_equals_one_whole_merge(
    spark, folders, tmp_path, monkeypatch, by_join
):
    draw = random.Random(by_join)

    def sighting(urls):
        return f"job-{draw.randrange(urls)}", draw.choice([None, 1, 2, 2, 3])

    stored = frame(
        spark,
        "job_profiles",
        [profile(n, f"job-{n}", sighting(1)[1]) for n in range(30)],
    )
    requests = [
        build_push_request(n, *(sighting(45) for _ in range(3))) for n in range(30)
    ] + [build_push_request(30, ("", 1)), (31, NOW, "{")]
    whole = [f"{folder}-whole" for folder in folders]
    ingest.upsert_requests(frame(spark, "push_requests", requests), *whole, stored)
    if by_join:
        monkeypatch.setattr(serving, "NAMED_URLS", grouping.Size(0, 0))
        monkeypatch.setattr(grouping, "BROADCAST_ROWS", 0)

    def follow():
        merge_request_stream(
            stream_table(spark, str(tmp_path), "push_requests"),
            *folders,
            str(tmp_path / "state"),
        )

    table = ServingTable(spark, folders[0])
    table.append(stored)
    draw.shuffle(requests)
    append_input_file(tmp_path, "push_requests", requests[:16])
    follow()
    before = to_row_multiset(table.read())
    append_input_file(tmp_path, "push_requests", requests[16:])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match=Stopped.__name__
    ):
        patch.setattr(storage, "write_text", stop)
        follow()
    assert to_row_multiset(table.read()) == before

    follow()
    assert_rows_equal(
        table.read_with_origin(), ServingTable(spark, whole[0]).read_with_origin()
    )
    assert_rows_equal(
        *(
            ingest.quarantine_table(spark, folder).read()
            for folder in (folders[1], whole[1])
        )
    )
