"""Tests for the selectors that extract each posting field, using synthetic HTML pages."""

import pytest

from jobwharf.operators import extraction
from tests.support import assert_rows_equal, at, frame

PAGES = [
    '<h1> </h1><h2>Cook</h2><div class="location"></div><span class="location">Perth</span>',
    '<h1>Baker</h1><div class="company-name">Oven</div><div class="content">Long</div><div class="description"></div>',
    """<h1>Jobs</h1><h2 class="posting-headline">Miller</h2><a class="company-link">Mill</a>
       <div class="job-description"><div class="section page-centered"></div>
       <div class="section page-centered">One</div><div class="section page-centered"></div>
       <div class="page-centered section">Two</div><div class="section page-centered">Three""",
    None,
]


@pytest.fixture
def fetches(spark):
    url = "https://jobs.example/acme/job/1"
    fetched_at = at("2024-01-01")
    rows = [
        (index, 1, url, 200, None, fetched_at, body) for index, body in enumerate(PAGES)
    ]
    rows += [
        (8, 1, url, 404, None, fetched_at, PAGES[1]),
        (9, 1, "https://jobs.example/acme", 200, None, fetched_at, PAGES[1]),
    ]
    return frame(spark, "crawl_pages", rows)


def test_main_crawler_uses_fallbacks_except_for_empty_description(fetches):
    postings = extraction.extract_main_postings(fetches)
    assert_rows_equal(
        postings.select(
            "fetch_id", "job_title", "company_name", "location", "description"
        ),
        [
            (0, "Cook", "acme", "Perth", ""),
            (1, "Baker", "Oven", "", ""),
            (2, "Jobs", "acme", "", "OneTwoThree"),
            (3, "", "acme", "", ""),
        ],
    )


def test_directory_crawler_requires_title_and_company(fetches):
    postings = extraction.extract_directory_postings(fetches)
    assert_rows_equal(
        postings.select("fetch_id", "job_title", "company_name", "description"),
        [(1, "Baker", "Oven", ""), (2, "Miller", "Mill", "One\n\nThree")],
    )


def test_selector_coverage_counts_only_non_empty_matches(fetches):
    coverage = extraction.selector_coverage(fetches).filter(
        "field in ('job_title', 'description')"
    )
    assert_rows_equal(
        coverage.drop("company_path"),
        [
            ("job_title", "h1", 2, 0.5),
            ("job_title", "h2", 1, 0.25),
            ("job_title", "none", 1, 0.25),
            ("description", "div.job-description", 1, 0.25),
            ("description", "none", 3, 0.75),
        ],
    )
