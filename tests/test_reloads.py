"""Tests for reloading lake files overwritten after ingestion. All files, including the corrupt ones, are synthetic."""

import json
import re

import pytest

from jobwharf import commands
from jobwharf.plans.crawl import crawl_to_lake
from jobwharf.plans.lake import build_dated_entries
from jobwharf.sources import lake
from jobwharf.streaming.lake import IncrementalLoad
from tests.support import Stopped, assert_rows_equal, file_states, frame, stop
from tests.test_corrections import INITIAL_FETCHES, LATE_FETCHES
from tests.test_large_documents import put


def document(*teams):
    return json.dumps({"jobs": [{"team": team} for team in teams]})


def test_reload_replaces_postings_of_changed_files_even_after_interruptions(
    spark, tmp_path, monkeypatch
):
    lake_dir = tmp_path / "lake"
    loader = IncrementalLoad(spark, f"{tmp_path}/load")
    file_versions = {
        "same_size": (document("a", "b"), document("a", "c")),
        "emptied": (document("d"), document()),
        "completed": (document("e", "f")[:-9], document("e", "f")),
        "filled": ("", document("g")),
        "broken": (document("h"), document("i")[:-1]),
        "never_whole": ("{", "{ "),
    }
    put(lake_dir, "raw_data/january.json", document("x"), month=1)
    put(lake_dir, "raw_data/february.json", document("y"), month=2)
    for name, (original_body, _) in file_versions.items():
        put(lake_dir, f"raw_data/{name}.json", original_body, month=2)
    loader.load_new_files(str(lake_dir))
    initial_files = set(loader.postings.read().inputFiles())

    for name, (_, updated_body) in {
        **file_versions,
        "new": (None, document("z")),
    }.items():
        put(lake_dir, f"raw_data/{name}.json", updated_body, month=3)
    for table in (loader.loaded, loader.quarantine):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(table, "replace", stop)
            loader.reload_changed_files(str(lake_dir), split_bytes=16)
    summary_df = commands.reload_changed_files(spark, str(lake_dir), f"{tmp_path}/load")

    teams_by_file = {
        "january": "x",
        "february": "y",
        "new": "z",
        "same_size": "ac",
        "completed": "ef",
        "filled": "g",
    }
    teams_by_file = {
        f"raw_data/{name}.json": teams
        for name, teams in (teams_by_file | {"broken": "h", "emptied": ""}).items()
    }
    expected = [
        (key, *posting)
        for key, teams in teams_by_file.items()
        for posting in enumerate(teams)
    ]
    assert_rows_equal(
        loader.postings.read().select("object_key", "position", "team"), expected
    )
    expected_outcomes = [
        *((key, "loaded") for key in teams_by_file),
        ("raw_data/never_whole.json", "unreadable"),
    ]
    assert_rows_equal(summary_df.select("object_key", "outcome"), expected_outcomes)
    assert re.findall(
        r"month=1970-(\d+)",
        " ".join(initial_files & set(loader.postings.read().inputFiles())),
    ) == ["01"]

    table_dirs = [
        tmp_path / "load" / name for name in ("postings", "loaded", "quarantine")
    ]
    states_before_rerun = list(map(file_states, table_dirs))
    loader.reload_changed_files(str(lake_dir))
    assert list(map(file_states, table_dirs)) == states_before_rerun


def test_incremental_reload_matches_full_load_after_late_fetches(spark, tmp_path):
    lake_dir = f"{tmp_path}/lake"
    loader = IncrementalLoad(spark, f"{tmp_path}/load")
    for fetches in (INITIAL_FETCHES, INITIAL_FETCHES + LATE_FETCHES):
        crawl_to_lake(frame(spark, "crawl_pages", fetches), lake_dir, known=[])
        loader.reload_changed_files(lake_dir)
    entries_df = build_dated_entries(
        lake.read_documents(spark, lake_dir, [lake.RAW_ZONE])
    )
    assert_rows_equal(loader.postings.read(), lake.select_postings(entries_df))
    assert loader.postings.read().filter("job_title like 'Chef%'").count() == 1
