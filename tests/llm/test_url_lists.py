"""Tests for effective-dated URL blocklists and allowlists. All hosts and lists are fictional."""

import random
from datetime import datetime, timedelta

from jobwharf.llm.url_lists import screen_captures, build_validity_intervals
from jobwharf.operators import ordering
from tests.llm.support import plan_matches, add_conflicting_columns
from tests.support import assert_rows_equal, frame

CHANGE_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp"
)
CAPTURE_SCHEMA = "url string, fetched_at timestamp"


def day(offset):
    return None if offset is None else datetime(2024, 1, 1) + timedelta(days=offset)


def make_dated_frame(spark, schema, rows):
    return frame(spark, schema, [(*row[:-1], day(row[-1])) for row in rows])


def test_builds_validity_intervals_from_changes(spark):
    history = [
        ("remove", 0),
        ("block", 1),
        ("BLOCK", 2),
        ("remove", 3),
        ("allow", 5),
        ("block", 7),
        ("remove", 7),
    ]
    invalid_rows = [
        ("a", None, "block", 1),
        ("a", "/x", "block", 1),
        ("a", "b.test", None, 1),
        ("a", "b.test", "block", None),
    ]
    rows = [("a", "HTTPS://*.Ads.Test./x/", *change) for change in history * 2] + [
        (None, "c.test", "block", 4)
    ]
    intervals = [
        ("a", "ads.test/x", "block", 1, 3),
        ("a", "ads.test/x", "allow", 5, 7),
        ("a", "ads.test/x", "block", 7, None),
    ]
    expected = [
        (*entry, day(start), day(end))
        for *entry, start, end in [*intervals, (None, "c.test", "block", 4, None)]
    ]
    assert_rows_equal(
        build_validity_intervals(
            make_dated_frame(spark, CHANGE_SCHEMA, rows + invalid_rows)
        ),
        expected,
    )


def test_applies_most_specific_rule_in_effect_at_fetch_time(spark):
    changes = [
        ("spam", "bad.test", "block", 10),
        ("spam", "bad.test", "remove", 20),
        ("appeals", "bad.test/news", "allow", 12),
        ("adult", "bad.test/news", "block", 18),
        ("spam", "2.3.4", "block", 0),
        ("spam", "[::1]", "block", 0),
    ]
    cases = [
        ("http://bad.test/", 9.999, False, None),
        ("http://bad.test/", 10, True, "spam"),
        ("http://bad.test/", 20, False, None),
        (" HTTPS://me:pw@WWW.Bad.Test.:8080?x=/news ", 15, True, "spam"),
        ("bad.test/news/today#top", 15, False, "appeals"),
        ("http://bad.test/%6Eews", 15, False, "appeals"),
        ("http://bad.test/news/../shop", 15, True, "spam"),
        ("http://bad.test/newsletter", 15, True, "spam"),
        ("http://bad.test/news", 400, True, "adult"),
        ("http://bad.test/" + "deep/" * 50_000, 15, True, "spam"),
        ("http://notbad.test/", 15, False, None),
        ("http://bad.test@good.test/", 15, False, None),
        ("http://1.2.3.4/", 15, False, None),
        ("http://[::1]:80/", 15, True, "spam"),
        ("http://bad.test/", None, False, None),
        *[(url, 15, False, None) for url in (None, None, "", "not a url")],
    ]
    captures_df = add_conflicting_columns(
        make_dated_frame(spark, CAPTURE_SCHEMA, [case[:2] for case in cases]),
        "blocked capture action",
    )
    screened_df = screen_captures(
        captures_df,
        add_conflicting_columns(
            make_dated_frame(spark, CHANGE_SCHEMA, changes), "rule url"
        ),
    )
    expected = [
        (url, day(fetch_day), *outcome, "mine") for url, fetch_day, *outcome in cases
    ]
    assert_rows_equal(
        screened_df.select("url", "fetched_at", "blocked", "list_name", "action"),
        expected,
    )
    assert not plan_matches(
        screened_df, "Python|Pandas|MapInArrow|NestedLoop|Cartesian"
    )


def test_skewed_host_with_long_history_matches_change_log_replay(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SMALL_GROUP_ROWS", 10)
    rng = random.Random(1)
    hosts = ["hot.test"] * 5 + [f"h{i}.test" for i in range(10)]
    changes = [
        ("spam", rng.choice(hosts), rng.choice(["block", "remove"]), effective_day)
        for effective_day in range(0, 900, 2)
    ]
    captures = [
        (f"http://{rng.choice(hosts)}/{i % 50}", rng.randrange(1_000))
        for i in range(3_000)
    ]

    def is_blocked(url, fetch_day):
        actions = [
            action
            for _, host, action, effective_day in changes
            if f"//{host}/" in url and effective_day <= fetch_day
        ]
        return actions[-1:] == ["block"]

    screened_df = screen_captures(
        make_dated_frame(spark, CAPTURE_SCHEMA, captures),
        make_dated_frame(spark, CHANGE_SCHEMA, changes),
    )
    expected = [
        (url, day(fetch_day), is_blocked(url, fetch_day)) for url, fetch_day in captures
    ]
    assert_rows_equal(screened_df.select("url", "fetched_at", "blocked"), expected)


def test_handles_empty_inputs(spark):
    captures_df = make_dated_frame(spark, CAPTURE_SCHEMA, [("a.test", 1)])
    changes_df = make_dated_frame(spark, CHANGE_SCHEMA, [("x", "a.test", "block", 0)])
    assert_rows_equal(
        screen_captures(captures_df, changes_df.limit(0)),
        [("a.test", day(1), False, None, None, None, None)],
    )
    assert_rows_equal(screen_captures(captures_df.limit(0), changes_df), [])
