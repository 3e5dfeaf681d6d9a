"""The analysis job: profile postings and write a Markdown report with its chart data."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from jobwharf import storage
from jobwharf.functions.times import as_utc, utc_date
from jobwharf.operators.profiling import (
    PROFILED_COLUMNS,
    chart_frames,
    profile_postings,
)
from jobwharf.sinks.markdown import escape_inline_text, render_report
from jobwharf.sources import lake
from jobwharf.sources.keyvalue import decode_postings

_HEADINGS = {
    "overview": "Overview",
    "companies": "Companies",
    "titles": "Job titles",
    "locations": "Locations",
    "departments": "Departments",
    "teams": "Teams",
    "scrape_times": "Scrape times",
}
_OVERVIEW_LABELS = {"total_jobs": "Postings", "unique_companies": "Companies"}


def _format_report_line(row: Row) -> str:
    if row.section == "overview":
        return f"- {_OVERVIEW_LABELS[row.label]}: {row.cnt}"
    return f"{row.rank}. {escape_inline_text(row.label)}: {row.cnt}"


def _write_reports(
    profile: DataFrame,
    group_cols: Sequence[str],
    output_dir: str,
    report_time: datetime,
) -> None:
    """Write a report for each group with postings. A group's profile is under 60 rows, so it is safe to collect."""
    metrics = sorted(profile.collect(), key=lambda row: row.rank)
    charts = sorted(
        chart_frames(profile, group_cols).collect(),
        key=lambda row: (row.chart, row.rank),
    )
    timestamp = f"{as_utc(report_time):%Y%m%d_%H%M%S}"
    for group in {row[: len(group_cols)] for row in metrics if row.cnt > 0}:
        report_dir = "/".join([output_dir, *group])
        sections = {
            heading: [
                _format_report_line(row)
                for row in metrics
                if row[: len(group_cols)] == group and row.section == section
            ]
            for section, heading in _HEADINGS.items()
        }
        report = render_report(
            " - ".join(["Job postings analysis", *group]), sections, report_time
        )
        chart_lines = [
            json.dumps(row.asDict(), ensure_ascii=False) + "\n"
            for row in charts
            if row[: len(group_cols)] == group
        ]
        storage.write_text(
            profile.sparkSession, f"{report_dir}/analysis_report_{timestamp}.md", report
        )
        storage.write_text(
            profile.sparkSession,
            f"{report_dir}/chart_data_{timestamp}.json",
            "".join(chart_lines),
        )


def analyse_postings(
    postings: DataFrame, output_dir: str, report_time: datetime
) -> DataFrame:
    """Write a report on ``postings`` and return its metrics. Nothing is written for empty input."""
    profile = storage.checkpoint(profile_postings(postings))
    _write_reports(profile, [], output_dir, report_time)
    return profile


def analyse_sources(
    objects: DataFrame, records: DataFrame, output_dir: str, report_time: datetime
) -> DataFrame:
    """Write a report for each lake zone and for the key-value table ('kv'), in one directory per ``source``.

    The sources use different timestamp formats, so scrape times are ranked by UTC date.
    """
    lake_postings = lake.select_postings(
        lake.explode_documents(lake.parse_documents(objects))
    )
    postings = lake_postings.select(
        col("zone").alias("source"), *PROFILED_COLUMNS
    ).union(decode_postings(records).select(lit("kv"), *PROFILED_COLUMNS))
    dated = postings.withColumn("scraped_at", utc_date("scraped_at"))
    profile = storage.checkpoint(profile_postings(dated, ["source"]))
    _write_reports(profile, ["source"], output_dir, report_time)
    return profile
