"""Tests for the output of the analysis and monitoring jobs."""

from functools import partial

from jobwharf.operators import health, logs
from jobwharf.plans import analysis, monitoring
from jobwharf.sources.tables import read_table
from jobwharf.vocabulary import LogMarkers
from tests.support import assert_rows_equal, at, frame, read_json_lines, records

NOW = at("2024-05-01T10:00:00")


def test_analysis_report_and_chart_data(spark, tmp_path):
    company_locations = [
        ("B *Co*", "North Sydney"),
        ("A\nCo", "sydney"),
        ("B *Co*", " Oslo"),
        (None, None),
    ]
    rows = [
        {"company_name": name, "location": location, "team": ""}
        for name, location in company_locations
    ]
    postings = frame(spark, "raw_postings", rows)
    analysis.analyse_postings(postings, str(tmp_path), NOW)

    assert (tmp_path / "analysis_report_20240501_100000.md").read_text().split(
        "\n\n"
    ) == [
        "# Job postings analysis",
        "## Overview",
        "- Postings: 4\n- Companies: 2",
        "## Companies",
        "1. B \\*Co\\*: 2\n2. A Co: 1",
        "## Job titles",
        "Nothing to report.",
        "## Locations",
        "1. Sydney: 2\n2. Oslo: 1",
        "## Departments",
        "Nothing to report.",
        "## Teams",
        "1. (blank): 4",
        "## Scrape times",
        "Nothing to report.",
        "Report time: 2024-05-01 10:00:00 UTC\n",
    ]
    points = [
        (point["chart"], point["label"], point["pct"])
        for point in read_json_lines(tmp_path, "chart_data_*.json")
    ]
    assert points == [
        ("companies", "B *Co*", None),
        ("companies", "A\nCo", None),
        ("locations", "Sydney", 66.7),
        ("locations", "Oslo", 33.3),
    ]


def test_empty_input_writes_no_report(spark, tmp_path):
    metrics = analysis.analyse_postings(
        frame(spark, "raw_postings", []), str(tmp_path), NOW
    )
    assert_rows_equal(
        metrics,
        [("overview", 1, "total_jobs", 0), ("overview", 2, "unique_companies", 0)],
    )
    assert not list(tmp_path.iterdir())


def test_writes_one_report_per_non_empty_source(spark, tmp_path):
    objects = frame(
        spark,
        "object_key string, body string",
        [("exports/a.json", "[{}]"), ("raw_data/a.json", "")],
    )
    analysis.analyse_sources(
        objects, frame(spark, "kv_records", [(1, "{}"), (2, "{}")]), str(tmp_path), NOW
    )
    reports = {
        path.parent.name: path.read_text()
        for path in tmp_path.glob("*/analysis_report_*.md")
    }
    assert reports.keys() == {"exports", "kv"}
    assert (
        "- Postings: 1\n" in reports["exports"] and "- Postings: 2\n" in reports["kv"]
    )


def test_failing_check_does_not_stop_other_checks(spark, tmp_path):
    # Simulate a corrupt table that opens but cannot be read.
    (tmp_path / "kv_records.parquet").write_text("not Parquet")
    read_missing, read_corrupt = (
        partial(read_table, spark, str(tmp_path), name)
        for name in ("crawler_logs", "kv_records")
    )
    listing = frame(
        spark,
        "lake_objects",
        [("a.json", 131_072, NOW, ""), ("b.json", 2**31, at("2024-01-01"), "")],
    )

    metrics = monitoring.monitor(
        spark, read_missing, lambda: listing, read_corrupt, str(tmp_path), NOW
    )
    assert_rows_equal(
        metrics.filter("metric = 'error'").select("section"),
        [("logs",), ("table",), ("quality",)],
    )
    file_metrics = {
        row["metric"]: row["value"]
        for row in records(metrics.filter("section = 'files'"))
    }
    assert file_metrics == {
        "total_files": "2",
        "total_size_mb": "2048.12",
        "files_last_24h": "1",
        "latest_key": "a.json",
        "latest_size_mb": "0.12",
    }
    report = (tmp_path / "monitoring_report_20240501_100000.md").read_text()
    assert (
        report.count("\n## ") == 4
        and report.count("- error: ") == 3
        and "- latest_key: a.json" in report
    )


def test_health_checks_handle_empty_sources(spark):
    assert_rows_equal(
        logs.compute_log_health(frame(spark, "crawler_logs", []), NOW),
        [(None, 0, 0, 0, 0.0)],
    )
    assert_rows_equal(
        health.file_inventory(frame(spark, "lake_objects", []), NOW),
        [(0, 0.0, 0, None, None, None)],
    )
    assert_rows_equal(
        health.table_recency(frame(spark, "kv_records", []), NOW), [(0, 0, 0)]
    )
    assert_rows_equal(
        health.data_quality(frame(spark, "kv_records", [])), [(0, 0, 0, 0.0, 0)]
    )


def test_log_markers_and_stream_count_are_configurable(spark):
    log_rows = [
        (1, "old", 0, 0, 'done "total_jobs": 9'),
        (2, "new", 1_000, 0, "begin"),
        (3, "new", 2_000, 0, 'done "total_jobs": 3'),
        (4, "new", 3_000, 0, "took (s): 1.5"),
    ]
    events = frame(spark, "crawler_logs", log_rows)
    log_health = logs.compute_log_health(
        events,
        at("1970-01-02"),
        LogMarkers("begin", "done", "broke", "took (s)"),
        streams=1,
    )
    assert_rows_equal(log_health, [(at("1970-01-01T00:00:01"), 1, 0, 3, 1.5)])


def test_daily_alerts_are_written_to_alerts_table(spark, data_dir, tmp_path):
    tables = (
        read_table(spark, data_dir, name)
        for name in ("crawler_logs", "lake_objects", "job_profiles")
    )
    daily_metrics = monitoring.record_daily_alerts(*tables, str(tmp_path))
    assert_rows_equal(
        monitoring.alerts_table(spark, str(tmp_path)).read(),
        daily_metrics.filter("alert is not null"),
    )
