"""Discovery of companies to crawl from the known list, the home page and the company directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from jobwharf.functions import json, urls
from jobwharf.functions.html import extract_hrefs
from jobwharf.functions.text import is_filled
from jobwharf.operators.ordering import chunk_number, with_position
from jobwharf.operators.pages import (
    is_board_candidate,
    extract_run_pages,
    filter_successful_fetches,
)
from jobwharf.vocabulary import BOARD_HOST, COMPANIES_PER_RUN


def company_universe(
    fetches: DataFrame, known: DataFrame, host: str = BOARD_HOST
) -> DataFrame:
    """Return every slug that is known or linked from a home page, with its run count and first and last seen times.

    Any link of the form ``/slug`` is treated as a company, so pages like ``/about`` are false positives.
    """
    slugs = explode(urls.extract_company_slugs(extract_hrefs("body"))).alias("slug")
    linked_slugs = (
        filter_successful_fetches(fetches)
        .filter(col("url") == host)
        .select(slugs, "run_id", "fetched_at")
    )
    all_slugs = linked_slugs.unionByName(known.select("slug"), allowMissingColumns=True)
    return all_slugs.groupBy("slug").agg(
        bool_and(isnotnull("run_id")).alias("is_new"),
        count_distinct("run_id").alias("runs"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def crawl_batches(
    companies: DataFrame, batch_size: int = COMPANIES_PER_RUN
) -> DataFrame:
    """Split distinct slugs, in sorted order, into batches sized for one run so that every company gets crawled."""
    return with_position(companies.select("slug"), ["slug"]).withColumn(
        "batch", chunk_number("position", batch_size)
    )


def discover_boards(
    fetches: DataFrame, known: DataFrame, host: str = BOARD_HOST
) -> DataFrame:
    """Return the companies linked from each run's home page, plus ``known`` companies whose board the run fetched.

    Each row has ``run_id``, ``slug``, ``is_known`` and the board's ``job_urls`` (null if there is no board page).
    Other known companies are excluded, since they would add a row per run with no additional information.
    """
    is_home = col("url") == host
    hrefs = col("hrefs")
    parsed = (
        filter_successful_fetches(fetches)
        .filter(is_home | is_board_candidate(known, host))
        .withColumn("hrefs", extract_hrefs("body"))
    )
    pages = extract_run_pages(
        parsed,
        slugs=when(is_home, urls.extract_company_slugs(hrefs)).otherwise(
            array(urls.extract_board_slug("url", host))
        ),
        job_urls=when(~is_home, urls.extract_job_urls(hrefs, host)),
    )
    page_slugs = pages.select(
        "run_id", explode("slugs").alias("slug"), "job_urls", is_home.alias("is_linked")
    )
    boards = page_slugs.groupBy("run_id", "slug").agg(
        F.max("job_urls").alias("job_urls"), bool_or("is_linked").alias("is_linked")
    )
    flagged = boards.join(
        known.select("slug", lit(True).alias("is_known")).distinct(), "slug", "left"
    )
    return (
        flagged.filter("is_linked or is_known")
        .fillna(False, "is_known")
        .drop("is_linked")
    )


def extract_directory_entries(fetches: DataFrame, host: str = BOARD_HOST) -> DataFrame:
    """Return one row per entry in each run's company directory, with ``run_id``, ``slug`` and ``origin``.

    Falls back to the home page's links if the directory is missing or is not a JSON array of objects.
    """
    is_home = col("url") == host
    is_directory = col("url") == f"{host}/api/companies"
    directory_json = when(is_directory, col("body"))
    sources = json.with_elements(
        fetches.filter(is_home | is_directory), directory_json, lit("$")
    )
    entries = col("elements.value")
    slugs = F.filter(
        transform(entries, lambda entry: json.as_string(json.member(entry, "$.slug"))),
        is_filled,
    )
    pages = extract_run_pages(
        sources,
        listed=when(forall(entries, json.is_object), transform(slugs, json.in_full)),
        linked=when(
            is_home, urls.extract_company_slugs(extract_hrefs("body"), min_length=2)
        ),
    )
    run_slugs = pages.groupBy("run_id").agg(
        F.max("listed").alias("listed"), F.max("linked").alias("linked")
    )
    return run_slugs.select(
        "run_id",
        explode(coalesce("listed", "linked")).alias("slug"),
        when(isnull("listed"), "home").otherwise("directory").alias("origin"),
    )


def directory_slugs(fetches: DataFrame, host: str = BOARD_HOST) -> DataFrame:
    """Return each run's distinct directory slugs, with the occurrence count in ``listed``."""
    return (
        extract_directory_entries(fetches, host)
        .groupBy("run_id", "slug", "origin")
        .agg(count("*").alias("listed"))
    )
