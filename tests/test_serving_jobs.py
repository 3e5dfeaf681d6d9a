"""Tests for loading, querying and maintaining the serving table. The malformed requests are synthetic."""

import json
import random
import re
import shutil

import pyarrow.parquet as pq
import pytest

from jobwharf import storage
from jobwharf.operators import listing
from jobwharf.operators.listing import Search
from jobwharf.plans import ingest, serving
from jobwharf.plans.lake import file_quarantine_table
from jobwharf.queries import serving_sql
from jobwharf.schemas import PROFILE_FIELDS
from jobwharf.sinks.newest import NewestIndex
from jobwharf.sinks.serving import ServingTable
from jobwharf.sinks.tables import Table
from jobwharf.sources.tables import read_table
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    at,
    to_row_multiset,
    file_states,
    frame,
    read_json_lines,
    records,
    stop,
    read_stored_records,
)

NOW = at("2024-05-01T10:00:00")


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "serving"), str(tmp_path / "quarantine")


def build_push_request(request_id, *elements):
    return request_id, NOW, json.dumps({"table": "jobsprofiles", "data": elements})


def test_ingest_appends_and_quarantines(spark, folders):
    rows = [
        build_push_request(1, {"job_title": "T", "location": "PERTH"}, 7),
        build_push_request(2),
        (3, NOW, "{"),
    ]
    requests = frame(spark, "push_requests", rows)
    responses = ingest.ingest_requests(requests, *folders, batch="monday")
    assert_rows_equal(
        responses, [(1, "ok", 1, 1), (2, "ok", 0, 0), (3, "not_json", 0, 0)]
    )

    ingest.ingest_requests(requests, *folders, batch="monday")
    rejected = ingest.quarantine_table(spark, folders[1]).read()
    assert_rows_equal(rejected, [(1, 1, "not_object", "7"), (3, None, "not_json", "{")])

    ingest.ingest_requests(requests, *folders)
    profiles = ServingTable(spark, folders[0]).read()
    expected = [("unknown_T_20240501_100000", "", NOW, "perth")] * 2
    assert_rows_equal(profiles.select("job_id", "team", "scraped_at", "city"), expected)
    assert len(to_row_multiset(profiles.select("profile_id"))) == 2


def test_upsert_is_idempotent(spark, folders):
    def build_posting(url, title, day):
        return {"job_url": url, "job_title": title, "scraped_at": f"2024-04-0{day}"}

    table = ServingTable(spark, folders[0])
    initial = build_push_request(
        1,
        build_posting("a", "stored", 1),
        build_posting("b", "stored", 3),
        build_posting("b", "older", 2),
        {},
    )
    ingest.ingest_requests(frame(spark, "push_requests", [initial]), *folders)
    incoming = build_push_request(
        2, *(build_posting(url, "pushed", 3) for url in "abc"), {}
    )
    requests = frame(spark, "push_requests", [incoming, (3, NOW, None)])

    actions = ingest.upsert_requests(requests, *folders, batch="tuesday")
    merged = table.read()
    assert_rows_equal(
        actions.select("job_url", "action"),
        [("a", "updated"), ("b", "kept"), ("c", "inserted")],
    )
    assert_rows_equal(
        merged.select("job_url", "job_title"),
        [("a", "pushed"), ("b", "stored"), ("c", "pushed")],
    )

    assert_rows_equal(
        ingest.upsert_requests(requests, *folders, batch="tuesday").select("action"),
        [("kept",)] * 3,
    )
    assert_rows_equal(table.read(), merged)
    rejected = ingest.quarantine_table(spark, folders[1]).read()
    assert_rows_equal(
        rejected.select("request_id", "reason"),
        [(None, "no_url"), (2, "no_url"), (3, "not_json")],
    )


def test_single_row_upsert_rewrites_two_partitions_atomically(
    spark, folders, tmp_path, monkeypatch
):
    def build_requests(*url_months):
        postings = (
            {"job_url": url, "scraped_at": f"2024-{month:02}-05"}
            for url, month in url_months
        )
        return frame(spark, "push_requests", [build_push_request(1, *postings)])

    table = ServingTable(spark, folders[0])
    ingest.upsert_requests(
        build_requests(*((f"job-{n}", n % 12 + 1) for n in range(24))), *folders
    )
    rows_before = to_row_multiset(table.read())
    files_before = set(table.read().inputFiles())
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(storage, "write_text", stop)
        ingest.upsert_requests(build_requests(("job-2", 9)), *folders)
    assert to_row_multiset(table.read()) == rows_before

    ingest.upsert_requests(build_requests(("job-2", 9)), *folders)
    changed_paths = " ".join(files_before ^ set(table.read().inputFiles()))
    assert set(re.findall(r"scrape_month=2024-(\d+)", changed_paths)) == {"03", "09"}
    assert_rows_equal(
        table.read().filter("job_url = 'job-2'").select("scraped_at"),
        [(at("2024-09-05"),)],
    )
    assert (
        len(to_row_multiset(table.read()) & rows_before)
        == table.read().count() - 1
        == 23
    )

    file_snapshot = file_states(tmp_path / "serving")
    ingest.upsert_requests(build_requests(("job-2", 9), ("job-3", 1)), *folders)
    assert file_states(tmp_path / "serving") == file_snapshot


def test_partition_level_merge_matches_full_merge(spark, data_dir, folders):
    requests, existing = (
        read_table(spark, data_dir, name) for name in ("push_requests", "job_profiles")
    )
    ingest.upsert_requests(requests, f"{folders[0]}-whole", folders[1], existing)
    ServingTable(spark, folders[0]).append(existing)
    assert_matches_sql(
        ingest.upsert_requests(requests, *folders), serving_sql.SERVING_UPSERT, data_dir
    )
    assert_rows_equal(
        ServingTable(spark, folders[0]).read(),
        ServingTable(spark, f"{folders[0]}-whole").read(),
    )


def test_backfill_appends_each_missing_record_once(spark, folders):
    ingested, missing = (
        {"job_url": url, "scraped_at": "2024-04-01T00:00:00.000001"}
        for url in ("arrived", "lost")
    )
    ingest.ingest_requests(
        frame(spark, "push_requests", [build_push_request(1, ingested)]), *folders
    )
    files = [
        ("australian_jobs/a.json", json.dumps({"jobs": [ingested, missing, missing]})),
        ("australian_jobs/b.json", "{"),
    ]
    objects = frame(spark, "object_key string, body string", files)
    quarantine_dir = f"{folders[1]}-files"

    for expected in ([("lost",)], []):
        assert_rows_equal(
            serving.backfill_from_lake(objects, folders[0], quarantine_dir, NOW).select(
                "job_url"
            ),
            expected,
        )
    profiles = ServingTable(spark, folders[0]).read()
    assert_rows_equal(
        profiles.select("job_url", "status"),
        [("arrived", "active"), ("lost", "active")],
    )
    assert_rows_equal(
        file_quarantine_table(spark, quarantine_dir).read(),
        [("australian_jobs/b.json",)],
    )


def test_rewrite_preserves_rows_and_enables_partition_pruning(
    spark, data_dir, tmp_path, capsys
):
    profiles = read_table(spark, data_dir, "job_profiles")
    table = ServingTable(spark, str(tmp_path))
    for _ in range(2):
        serving.rewrite_table(profiles, str(tmp_path))
    assert_rows_equal(table.read(), profiles)

    since = at("2024-03-15T00:00:00")
    until = at("2024-05-01T00:00:00")
    stored_rows = read_stored_records(data_dir, "job_profiles")
    expected = [
        tuple(row.values())
        for row in stored_rows
        if row["scraped_at"] and since <= row["scraped_at"] < until
    ]
    assert_rows_equal(table.read(since, until), expected)
    table.read(since, until).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*scrape_month#\d+ >= 2024-03-01", capsys.readouterr().out
    )


def build_single_month_profiles(spark):
    """Build profiles for one month where about 10% share a company and, independently, 10% share a location."""
    rng = random.Random(1)

    def sample_value(hot_value):
        return hot_value if rng.random() < 0.1 else str(rng.randrange(300))

    rows = (
        {
            "company_name": sample_value("Big"),
            "location": sample_value("Remote"),
            "scraped_at": NOW,
        }
        for _ in range(6_000)
    )
    return frame(
        spark,
        "job_profiles",
        [{"profile_id": profile_id, **row} for profile_id, row in enumerate(rows)],
    )


def test_rewrite_clusters_rows_by_company_and_location(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    serving.rewrite_table(build_single_month_profiles(session), str(tmp_path))
    files = [
        pq.ParquetFile(path).read(["company_name", "location"])
        for path in tmp_path.rglob("*.parquet")
    ]
    assert len(files) == 32
    for column, value in (("company_name", "Big"), ("location", "Remote")):
        assert sum(value in file[column].to_pylist() for file in files) < len(files) / 2


def test_append_file_count_is_independent_of_input_partition_count(spark, tmp_path):
    for num_partitions in (1, 16):
        table_dir = tmp_path / str(num_partitions)
        ServingTable(spark, str(table_dir)).append(
            build_single_month_profiles(spark).repartition(num_partitions)
        )
        assert len(list(table_dir.rglob("*.parquet"))) == 1


def test_merge_plan_has_one_shuffle_and_no_join(
    spark, data_dir, folders, monkeypatch, capsys
):
    monkeypatch.setattr(Table, "replace", lambda _, df: df.explain("formatted"))
    requests, existing = (
        read_table(spark, data_dir, name) for name in ("push_requests", "job_profiles")
    )
    ingest.upsert_requests(requests, *folders, existing)
    plan = capsys.readouterr().out
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1 and "Join" not in plan


def test_newest_index_appends_are_order_independent_and_idempotent(
    spark, data_dir, tmp_path, capsys
):
    profiles = read_table(spark, data_dir, "job_profiles")
    index = NewestIndex(spark, str(tmp_path), max_batches=2)
    for batch_id in (2, 0, 3, 1, 0):
        index.add(
            profiles.filter(f"pmod(profile_id, 4) = {batch_id}"), f"part-{batch_id}"
        )
        for old_generation in sorted(tmp_path.glob("v*"))[:-1]:
            shutil.rmtree(old_generation)
    assert_matches_sql(index.read(), serving_sql.SERVING_NEWEST_INDEX, data_dir)

    assert_rows_equal(
        index.page("location"),
        index.read().filter("dimension = 'location' and label is null"),
    )
    assert_rows_equal(
        index.page().select("position", "job_url"),
        listing.get_listing_page(profiles).select("position", "job_url"),
    )
    index.page("location", "Remote").explain("formatted")
    assert re.search(
        r"PushedFilters: .*EqualTo\(label,Remote\)", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "search",
    [
        Search(2, 1),
        Search(0, 3, location="SYDNEY"),
        Search(50, 1_380),
        Search(5, 5_000),
        Search(company="école"),
    ],
    ids=str,
)
def test_listing_page(spark, data_dir, search):
    def matches(pattern, value):
        return not pattern or (
            value is not None and re.search(pattern, value, re.IGNORECASE)
        )

    rows = read_stored_records(data_dir, "job_profiles")
    rows = [row for row in rows if matches(search.company, row["company_name"])]
    rows = [row for row in rows if matches(search.location, row["location"])]
    rows.sort(
        key=lambda row: (row["scraped_at"] or at("0001-01-01"), -row["profile_id"]),
        reverse=True,
    )
    page = list(enumerate(rows, start=1))[search.skip :][: search.limit or None]
    expected = [
        (position, *(row[name] for name in PROFILE_FIELDS), len(page), len(rows))
        for position, row in page
    ]
    assert_rows_equal(
        listing.get_listing_page(read_table(spark, data_dir, "job_profiles"), search),
        expected,
    )


@pytest.mark.parametrize("arguments", [{"limit": -1}, {"skip": -1}])
def test_rejects_negative_pagination_arguments(arguments):
    with pytest.raises(ValueError):
        Search(**arguments)


def test_large_request_batch_scans_profiles_only_twice(spark):
    rows = [
        {"profile_id": n, "company_name": f"c{n % 100}", "location": f"l{n % 7}"}
        for n in range(700)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    profiles = frame(spark, "job_profiles", rows)
    requests = frame(
        spark,
        "listing_requests",
        [(n, None, None, f"^C{n // 7}$", f"l{n % 7}") for n in range(5_000)],
    )
    responses = records(
        listing.run_listing_requests(
            profiles.mapInArrow(count_rows, profiles.schema), requests
        )
    )
    expected = dict.fromkeys(range(5_000)) | {
        n % 100 * 7 + n % 7: n for n in range(700)
    }
    assert sorted(
        (row["listing_id"], row["profile_id"]) for row in responses
    ) == sorted(expected.items())
    assert rows_read.value == 2 * len(rows)


def test_batch_with_only_invalid_requests(spark, data_dir):
    requests = frame(spark, "listing_requests", [(1, None, None, "(", None)])
    responses = listing.run_listing_requests(
        read_table(spark, data_dir, "job_profiles"), requests
    )
    assert_rows_equal(responses, [(1, 0, "refused", None, None, None)])


def test_export_includes_all_profiles_and_omits_internal_id(spark, data_dir, tmp_path):
    page_positions = serving.export_pages(
        read_table(spark, data_dir, "job_profiles"), str(tmp_path / "pages")
    )
    exported = read_json_lines(tmp_path, "pages/*.json")
    assert {tuple(row) for row in exported} == {("page", "position", *PROFILE_FIELDS)}
    written_rows = [
        (
            row["position"],
            row["page"],
            row["job_url"],
            row["scraped_at"] and at(row["scraped_at"]),
        )
        for row in exported
    ]
    assert_rows_equal(page_positions.drop("profile_id"), written_rows)
