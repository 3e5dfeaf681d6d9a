"""Audit metrics for crawl runs: request rate, missed postings, redirects and crawl depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    isnull,
    lit,
    pmod,
    posexplode,
    size,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

from jobwharf.functions import urls
from jobwharf.functions.html import extract_hrefs
from jobwharf.functions.text import is_filled
from jobwharf.functions.times import seconds_between
from jobwharf.operators.graph import resolve_pointer_chains, shortest_depths
from jobwharf.operators.grouping import salted_lookup_join, last_per_key
from jobwharf.operators.pages import extract_board_pages, extract_run_pages
from jobwharf.storage import checkpoint
from jobwharf.vocabulary import BOARD_HOST, RUN_LIMIT_SECONDS

REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def _count_rate_limit_violations(fetches: DataFrame) -> DataFrame:
    """Count, per run, the posting fetches made less than a second after the previous one.

    Fetches are bucketed by second to avoid sorting each run. Every fetch after the first in a bucket is a violation.
    The first is also a violation if the previous second contains a fetch with a larger sub-second offset.
    """
    second = unix_seconds("fetched_at")
    micros = pmod(unix_micros("fetched_at"), lit(1_000_000))
    bucketed = fetches.filter(urls.is_job_link("url")).select(
        "run_id",
        micros.alias("fraction"),
        posexplode(array(second, second + 1)).alias("age", "second"),
    )
    current_micros, previous_micros = (
        when(col("age") == age, col("fraction")) for age in (0, 1)
    )
    first_is_compliant = (count(current_micros) > 0) & ~coalesce(
        F.max(previous_micros) > F.min(current_micros), lit(False)
    )
    violations = bucketed.groupBy("run_id", "second").agg(
        (count(current_micros) - first_is_compliant.cast("int")).alias("hasty")
    )
    return violations.groupBy("run_id").agg(F.sum("hasty").alias("hasty"))


def compute_run_stats(
    fetches: DataFrame, limit_seconds: int = RUN_LIMIT_SECONDS
) -> DataFrame:
    """Compute each run's duration and its counts of fetches, errors, refetches and rate limit violations.

    Timeouts (null status) count as errors. Crawlers are expected to wait one second between posting fetches.
    """
    duration = seconds_between(F.min("fetched_at"), F.max("fetched_at"))
    run_stats = fetches.groupBy("run_id").agg(
        count("*").alias("fetches"),
        count_if(isnull("status") | (col("status") >= 400)).alias("errors"),
        (count("*") - count_distinct("url")).alias("refetches"),
        duration.alias("seconds"),
        (duration > limit_seconds).alias("over_limit"),
    )
    return run_stats.join(
        _count_rate_limit_violations(fetches), "run_id", "left"
    ).fillna({"hasty": 0})


def job_link_outcomes(fetches: DataFrame, host: str = BOARD_HOST) -> DataFrame:
    """Count linked postings per run and board by outcome: fetched, redirected, failed or never attempted.

    ``links`` includes duplicates. Each distinct target is counted once, under its best outcome within the run.
    """
    boards = checkpoint(
        extract_board_pages(fetches.filter(urls.is_board_url("url", host)), host)
    )
    targets = boards.withColumn("links", size("job_urls").cast("bigint")).select(
        "run_id",
        "slug",
        "links",
        explode_outer(array_distinct("job_urls")).alias("url"),
    )
    best_outcome = (
        when(bool_or(col("status") == 200), "fetched")
        .when(bool_or(col("status").between(300, 399)), "redirected")
        .otherwise("failed")
    )
    url_outcomes = (
        fetches.filter(urls.is_job_link("url"))
        .groupBy("run_id", "url")
        .agg(best_outcome.alias("outcome"))
    )
    joined = salted_lookup_join(
        targets, url_outcomes, ["run_id", "url"], spread_by=["slug"], how="left"
    )
    return joined.groupBy("run_id", "slug", "links").agg(
        count("url").alias("targets"),
        *(
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in ("fetched", "redirected", "failed")
        ),
        (count("url") - count("outcome")).alias("missing"),
    )


def resolve_redirects(
    fetches: DataFrame, host: str = BOARD_HOST, max_redirects: int = 30
) -> DataFrame:
    """Resolve each redirect to its final URL within the same run, using the latest response for each URL.

    The ``outcome`` is 'ok' or 'failed' depending on the final URL's status, 'missing' if the run never fetched it,
    and 'too_many' for a loop or a chain longer than ``max_redirects``.
    """
    responses = fetches.select("run_id", "url", "fetch_id", "status", "redirect_to")
    responses = last_per_key(responses, ["run_id", "url"], ["fetch_id"])
    redirects = responses.filter(
        col("status").isin(*REDIRECT_STATUSES) & is_filled("redirect_to")
    ).select(
        "run_id",
        col("url").alias("node"),
        urls.to_absolute_url("redirect_to", host).alias("target"),
    )
    chains = resolve_pointer_chains(redirects, ["run_id"], max_redirects)
    target_statuses = responses.select(
        "run_id",
        col("url").alias("target"),
        col("status").eqNullSafe(200).alias("is_ok"),
    )
    outcome = (
        when(isnull("target"), "too_many")
        .when(isnull("is_ok"), "missing")
        .when(col("is_ok"), "ok")
        .otherwise("failed")
    )
    return salted_lookup_join(
        chains, target_statuses, ["run_id", "target"], spread_by=["node"], how="left"
    ).select(
        "run_id",
        col("node").alias("url"),
        col("target").alias("final_url"),
        "hops",
        outcome.alias("outcome"),
    )


def compute_page_depths(fetches: DataFrame, host: str = BOARD_HOST) -> DataFrame:
    """Compute each page's minimum link depth from its run's home page. The depth is null for unreachable pages."""
    targets = array_distinct(
        transform(extract_hrefs("body"), lambda href: urls.to_absolute_url(href, host))
    )
    pages = extract_run_pages(fetches, targets=targets).withColumnRenamed("url", "node")
    return shortest_depths(pages, ["run_id"], is_root=col("node") == host).select(
        "run_id",
        col("node").alias("url"),
        "depth",
        urls.is_job_link("node").alias("is_posting"),
    )
