"""Posting history tests over four crawls of one job board, with hand-computed expected results.

The cook posting is edited, missing from one crawl, then reverted. The baker posting closes and is reposted
under a new URL.
"""

from datetime import date

import pytest

from jobwharf.operators import history, identity, trends
from tests.support import assert_rows_equal, at, frame

CRAWLS = {
    1: {"cook": "Cook", "baker": "Baker"},
    2: {"cook": "Head Cook", "baker": "Baker"},
    4: {"baker-again": " BAKER"},
    8: {"cook": "Cook", "baker-again": " BAKER"},
}


def day(day_of_month):
    return date(2024, 1, day_of_month)


def midnight_on_day(day_of_month):
    return at(day(day_of_month).isoformat())


@pytest.fixture
def postings(spark):
    observations = [
        (crawl_day, url, title)
        for crawl_day, titles_by_url in CRAWLS.items()
        for url, title in titles_by_url.items()
    ]
    common_fields = {
        "company_name": "Oven",
        "company_path": "oven",
        "location": "Perth",
        "description": "Warm work.",
    }
    rows = [
        {
            **common_fields,
            "record_id": index,
            "job_url": url,
            "job_title": title,
            "scraped_at": day(crawl_day).isoformat(),
        }
        for index, (crawl_day, url, title) in enumerate(observations)
    ]
    return frame(spark, "raw_postings", rows + rows[:3])


def test_posting_versions(postings):
    versions_df = history.build_posting_versions(postings).filter(
        "job_url != 'baker-again'"
    )
    assert_rows_equal(
        versions_df.drop("location", "description_length"),
        [
            ("cook", 1, "Cook", 1, midnight_on_day(1), midnight_on_day(2)),
            ("cook", 2, "Head Cook", 1, midnight_on_day(2), midnight_on_day(8)),
            ("cook", 3, "Cook", 1, midnight_on_day(8), None),
            ("baker", 1, "Baker", 2, midnight_on_day(1), None),
        ],
    )


def test_posting_lifetimes(postings):
    assert_rows_equal(
        history.compute_posting_lifetimes(postings).drop("company_path"),
        [
            ("cook", day(1), day(8), 3, 8, 1, None, "active"),
            ("baker", day(1), day(2), 2, 2, 0, day(4), "closed"),
            ("baker-again", day(4), day(8), 2, 5, 0, None, "active"),
        ],
    )


def test_board_changes(postings):
    assert_rows_equal(
        history.board_changes(postings).drop("company_path"),
        [
            (day(1), None, 2, 2, 0),
            (day(2), day(1), 2, 0, 0),
            (day(4), day(2), 1, 1, 2),
            (day(8), day(4), 2, 1, 0),
        ],
    )


def test_board_freshness(spark, postings):
    freshness_df = history.board_freshness(
        postings, frame(spark, "known_companies", [("mill",)]), today=day(10)
    )
    assert_rows_equal(
        freshness_df,
        [("oven", False, 4, day(8), 2, 4), ("mill", True, 0, None, None, None)],
    )


def test_reposts(postings):
    assert_rows_equal(
        identity.find_reposted_jobs(postings),
        [("baker-again", "baker", midnight_on_day(4), 3, 2)],
    )


def test_open_postings(postings):
    expected = [
        (2, 2, 0),
        (2, 0, 1),
        (1, 0, 0),
        (2, 1, 0),
        (2, 0, 0),
        (2, 0, 0),
        (2, 0, 0),
        (2, 0, 2),
    ]
    assert_rows_equal(
        trends.open_postings_daily(postings),
        [
            (day(day_of_month), "Perth", *counts)
            for day_of_month, counts in enumerate(expected, start=1)
        ],
    )
