"""Extract pages and links from stored fetches.

A fetch is one stored HTTP request. Within a crawl run, a URL's page is its last successful fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, posexplode, when

from jobwharf.functions import urls
from jobwharf.functions.html import extract_hrefs
from jobwharf.operators.grouping import last_per_key
from jobwharf.storage import write_and_read
from jobwharf.vocabulary import BOARD_HOST


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.filter("status = 200")


def split_first_and_repeat_fetches(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split fetches into the first per run and URL, regardless of status, and all repeats."""
    first_ids = (
        fetches.groupBy("run_id", "url")
        .agg(F.min("fetch_id").alias("first_id"))
        .select("first_id")
    )
    flagged = write_and_read(
        fetches.join(first_ids, col("fetch_id") == col("first_id"), "left")
    )
    return flagged.filter(isnotnull("first_id")).drop("first_id"), flagged.filter(
        isnull("first_id")
    ).drop("first_id")


def extract_run_pages(fetches: DataFrame, **expressions: Column) -> DataFrame:
    """Return one row per ``run_id`` and ``url`` that has a page, with ``expressions`` evaluated on that page.

    Expressions are evaluated in the scan stage, so only their results are shuffled, not the response bodies.
    """
    columns = (expression.alias(name) for name, expression in expressions.items())
    pages = filter_successful_fetches(fetches).select(
        "run_id", "url", "fetch_id", *columns
    )
    return last_per_key(pages, ["run_id", "url"], ["fetch_id"]).drop("fetch_id")


def page_links(fetches: DataFrame, host: str = BOARD_HOST) -> DataFrame:
    """Return one row per link in each successful fetch, with its position, absolute target URL and kind."""
    links = filter_successful_fetches(fetches).select(
        "fetch_id", posexplode(extract_hrefs("body")).alias("index", "href")
    )
    kind = (
        when(urls.is_job_link("href"), "job")
        .when(urls.is_company_link("href"), "company")
        .otherwise("other")
    )
    return links.select(
        "fetch_id",
        (col("index") + 1).alias("position"),
        "href",
        urls.to_absolute_url("href", host).alias("target"),
        kind.alias("kind"),
    )


def is_board_candidate(companies: DataFrame, host: str = BOARD_HOST) -> Column:
    """Match possible board URLs. Posting pages are most of the data, so skip them unless a ``slug`` could refer to one."""
    no_nested_slugs = companies.filter(col("slug").contains("/")).isEmpty()
    return (
        urls.is_board_url("url", host)
        if no_nested_slugs
        else col("url").startswith(f"{host}/")
    )


def extract_board_pages(fetches: DataFrame, host: str = BOARD_HOST) -> DataFrame:
    """Return ``run_id``, ``slug`` (the URL after the host) and ``job_urls`` (not deduplicated) for each page on the host."""
    host_fetches = fetches.filter(col("url").startswith(f"{host}/"))
    pages = extract_run_pages(
        host_fetches, job_urls=urls.extract_job_urls(extract_hrefs("body"), host)
    )
    return pages.select(
        "run_id", urls.extract_board_slug("url", host).alias("slug"), "job_urls"
    )
