"""Test that streaming results do not depend on input batching, ordering or job restarts."""

import json
import os
import queue
import re
import threading
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from jobwharf.plans import ingest
from jobwharf.queries import streams_sql
from jobwharf.sinks.serving import ServingTable
from jobwharf.sinks.tables import Table
from jobwharf.sources import payloads
from jobwharf.sources.tables import read_table, stream_table
from jobwharf.streaming import postings
from jobwharf.streaming.batches import run_batches
from jobwharf.streaming.crawl import LinkFetchMatcher
from jobwharf.streaming.history import EventHistory
from jobwharf.streaming.ingest import (
    ingest_landed_payloads,
    ingest_request_stream,
    get_receipts_table,
)
from jobwharf.streaming.lake import IncrementalLoad
from jobwharf.streaming.logs import RunMonitor, maintain_log_windows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    append_input_file,
    frame,
    stop,
    read_stored_records,
)


@pytest.fixture
def interrupted(spark, data_dir, tmp_path, monkeypatch):
    """Run a job on half of a shuffled table, inject a failure after a write of the other half, then restart it."""

    def run_with_restart(table_name, job):
        def run_job():
            return job(
                stream_table(spark, str(tmp_path), table_name), str(tmp_path / "output")
            )

        rows = read_stored_records(data_dir, table_name)
        append_input_file(tmp_path, table_name, rows[0::2])
        run_job()
        append_input_file(tmp_path, table_name, rows[1::2])
        original_append = Table.append
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(Table, "append", lambda *args: stop(original_append(*args)))
            run_job()
        return run_job()

    return run_with_restart


def watch_runs(logs, folder):
    return RunMonitor(logs.sparkSession, folder).follow(logs)


def watch_links(fetches, folder):
    return LinkFetchMatcher(fetches.sparkSession, folder).follow(fetches)


@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        (
            postings.maintain_current_postings,
            "raw_postings",
            streams_sql.STREAM_CURRENT_POSTINGS,
        ),
        (
            postings.maintain_serving_counts,
            "job_profiles",
            streams_sql.STREAM_SERVING_COUNTS,
        ),
        (maintain_log_windows, "crawler_logs", streams_sql.STREAM_LOG_WINDOWS),
        (watch_runs, "crawler_logs", streams_sql.STREAM_RUN_ALERTS),
        (watch_links, "crawl_pages", streams_sql.STREAM_LINK_PAGES),
    ],
    ids=["postings", "counts", "windows", "runs", "links"],
)
def test_maintained_table_matches_sql_after_restart(
    interrupted, data_dir, job, name, sql
):
    assert_matches_sql(interrupted(name, job), sql, data_dir)


def test_notifications_match_sql_after_restart(interrupted, spark, data_dir):
    requests_df = read_table(spark, data_dir, "listing_requests")
    result_df = interrupted(
        "raw_postings",
        lambda df, folder: postings.maintain_notifications(df, requests_df, folder),
    )
    assert_matches_sql(result_df, streams_sql.STREAM_POSTING_ALERTS, data_dir)


def test_ingest_recovers_from_failure_between_writes(interrupted, spark, data_dir):
    def run_ingest(requests_df, folder):
        ingest_request_stream(
            requests_df, f"{folder}/serving", f"{folder}/quarantine", f"{folder}/state"
        )
        return folder

    folder = interrupted("push_requests", run_ingest)
    serving_df = (
        ServingTable(spark, f"{folder}/serving").read_with_origin().drop("profile_id")
    )
    assert_matches_sql(serving_df, streams_sql.STREAM_PUSH_INGEST, data_dir)
    rejected_df = payloads.select_rejected_entries(
        payloads.parse_requests(read_table(spark, data_dir, "push_requests"))
    )
    assert_rows_equal(
        ingest.quarantine_table(spark, f"{folder}/quarantine").read(), rejected_df
    )


def test_late_success_retracts_only_its_own_run_alert(spark, tmp_path):
    def ingest_and_get_alerts(*events):
        append_input_file(
            tmp_path,
            "crawler_logs",
            [(second, "w", second * 1000, 0, message) for second, message in events],
        )
        alerts_df = watch_runs(
            stream_table(spark, str(tmp_path), "crawler_logs"), str(tmp_path / "output")
        )
        return alerts_df.select("start_event_id", "alert")

    initial_alerts_df = ingest_and_get_alerts(
        (0, "开始执行"), (1_500, "开始执行"), (2_300, "Lambda函数执行失败")
    )
    assert_rows_equal(initial_alerts_df, [(0, "timed_out"), (1_500, "failed")])
    assert_rows_equal(ingest_and_get_alerts((900, "爬虫执行成功")), [(1_500, "failed")])


def test_incremental_load_processes_each_file_once_regardless_of_age(spark, tmp_path):
    raw_dir = tmp_path / "lake" / "raw_data"
    raw_dir.parent.mkdir()
    loader = IncrementalLoad(spark, str(tmp_path / "output"))
    loader.load_new_files(str(raw_dir.parent))
    raw_dir.mkdir()
    (raw_dir / "jobs_20240131_100000.json").write_text(
        json.dumps({"jobs": [{"company_name": "a"}] * 2}, indent=2)
    )
    (raw_dir / "empty.json").touch()
    loader.load_new_files(str(raw_dir.parent), split_bytes=20)

    (raw_dir / "late.json").write_text('{"jobs": [{"scraped_at": "2020-01-01"}, 7]}')
    os.utime(raw_dir / "late.json", (0, 0))
    (raw_dir / "array.json").write_text("[{}]")
    loader.load_new_files(str(raw_dir.parent), files_per_batch=1)

    assert_rows_equal(
        loader.file_summary(),
        [
            (
                "raw_data/jobs_20240131_100000.json",
                at("2024-01-31T10:00:00"),
                "loaded",
                2,
                1,
                None,
            ),
            ("raw_data/late.json", None, "loaded", 1, 0, at("2020-01-01")),
            ("raw_data/empty.json", None, "unreadable", 0, 0, None),
            ("raw_data/array.json", None, "unreadable", 0, 0, None),
        ],
    )


def test_log_windows_count_arbitrarily_late_events(spark, tmp_path):
    def ingest_and_count_starts(*days):
        append_input_file(
            tmp_path,
            "crawler_logs",
            [(day, "w", day * 86_400_000, 0, "开始执行") for day in days],
        )
        logs_df = stream_table(spark, str(tmp_path), "crawler_logs")
        return maintain_log_windows(logs_df, str(tmp_path / "output")).count() / 24

    assert ingest_and_count_starts(400) == 1
    assert ingest_and_count_starts(400, 397, 10) == 3


def test_log_windows_deduplicate_year_old_events_without_state_store(
    spark, tmp_path, monkeypatch
):
    def ingest_and_count_starts(*days):
        append_input_file(
            tmp_path,
            "crawler_logs",
            [(day, "w", day * 86_400_000, 0, "开始执行") for day in days],
        )
        windows_df = maintain_log_windows(
            stream_table(spark, str(tmp_path), "crawler_logs"), str(tmp_path / "output")
        )
        return windows_df.groupBy().sum("starts").first()[0] / 24

    assert ingest_and_count_starts(*range(0, 180, 6)) == 30
    assert ingest_and_count_starts(*range(174, 372, 6)) == 62

    days_read = set()
    original_read = EventHistory._read
    monkeypatch.setattr(
        EventHistory,
        "_read",
        lambda history, partitions: days_read.update(partitions)
        or original_read(history, partitions),
    )
    assert ingest_and_count_starts(0, 0, 1, 1, 366) == 63
    assert days_read == {0, 366}
    assert not list(tmp_path.glob("output/_state/*/state"))


EVENT_SCHEMA = "stream string, id int, time timestamp"


def test_history_returns_only_events_within_time_range_after_compaction(
    spark, tmp_path
):
    history = EventHistory(
        spark, str(tmp_path), EVENT_SCHEMA, key="stream", event_id="id", max_batches=1
    )

    def append_and_get_nearby_ids(batch_id, *events):
        rows = [
            (stream, second, at(f"2024-01-01T00:00:{second:02}"))
            for stream, second in events
        ]
        return history.add_and_look_around(
            frame(spark, EVENT_SCHEMA, rows), batch_id, seconds=10
        ).select("id")

    append_and_get_nearby_ids(
        "first", ("a", 9), ("a", 10), ("b", 21), ("a", 30), ("a", 31)
    )
    for _ in range(2):
        assert_rows_equal(
            append_and_get_nearby_ids("second", ("a", 20), ("b", 50)),
            [(10,), (20,), (30,), (50,)],
        )
    assert list(tmp_path.glob("*-second/day=*/is_whole=true"))
    assert_rows_equal(append_and_get_nearby_ids("empty"), [])


def test_history_reads_only_neighbouring_day_partitions_for_late_event(spark, tmp_path):
    history = EventHistory(
        spark, str(tmp_path), EVENT_SCHEMA, key="stream", event_id="id"
    )
    end_of_day_events = [
        ("a", day, at("1970-01-01T23:59:59") + timedelta(days=day))
        for day in (0, 1, 2, 100, 200, 364, 365)
    ]
    history.add_and_look_around(
        frame(spark, EVENT_SCHEMA, end_of_day_events), "year", seconds=10
    )

    late_events = [
        ("a", -1, at("1970-01-02T00:00:05")),
        ("a", -2, at("1971-01-01T12:00:00")),
    ]
    nearby_df = history.add_and_look_around(
        frame(spark, EVENT_SCHEMA, late_events), "late", seconds=10
    )
    assert_rows_equal(nearby_df.select("id"), [(0,), (-1,), (-2,)])
    assert set(re.findall(r"day=(\d+)", " ".join(nearby_df.inputFiles()))) == {
        "0",
        "1",
        "365",
    }


def test_quarantined_payload_is_traceable_to_source_file(spark, tmp_path):
    landing_dir, serving_dir, quarantine_dir = (
        tmp_path / name for name in ("landing", "serving", "quarantine")
    )
    landing_dir.mkdir()
    for name in ("monday.txt", "tuesday.txt"):
        (landing_dir / name).write_text("made-up junk\n")
        ingest_landed_payloads(
            spark,
            str(landing_dir),
            str(serving_dir),
            str(quarantine_dir),
            at("2024-01-01"),
        )
    rejected_df = ingest.quarantine_table(spark, str(quarantine_dir)).read()
    lineage_df = rejected_df.join(
        get_receipts_table(spark, str(landing_dir)).read(), "request_id"
    )
    assert_rows_equal(
        lineage_df.selectExpr("substring_index(file, '/', -1)"),
        [("monday.txt",), ("tuesday.txt",)],
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    batch_sizes = queue.Queue()
    append_input_file(tmp_path, "known_companies", [("a",)])
    slugs_df = stream_table(spark, str(tmp_path), "known_companies")
    args = (
        slugs_df,
        str(tmp_path / "state"),
        lambda batch_df, _: batch_sizes.put(batch_df.count()),
        "1 second",
    )
    stream_thread = threading.Thread(target=run_batches, args=args, daemon=True)
    stream_thread.start()
    try:
        assert batch_sizes.get(timeout=120) == 1
        append_input_file(tmp_path, "known_companies", [("b",), ("c",)])
        assert batch_sizes.get(timeout=120) == 2
        spark.streams.active[0].processAllAvailable()
    finally:
        for query in spark.streams.active:
            query.stop()
    stream_thread.join(timeout=120)
    assert not stream_thread.is_alive()
