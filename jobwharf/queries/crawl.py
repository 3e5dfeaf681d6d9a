"""Queries over the crawled pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobwharf.operators import crawl_audit, discovery, extraction, pages
from jobwharf.plans import crawl
from jobwharf.queries import SNAPSHOT_TIME
from jobwharf.sources.tables import read_table
from jobwharf.storage import scratch_dir


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's links as absolute URLs and classify them as job, company or other."""
    return pages.page_links(read_table(spark, data_dir, "crawl_pages"))


def company_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of known companies and companies linked from the home page."""
    return discovery.company_universe(
        read_table(spark, data_dir, "crawl_pages"),
        read_table(spark, data_dir, "known_companies"),
    )


def crawl_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all companies into batches sized for a single crawl run."""
    return discovery.crawl_batches(company_universe(spark, data_dir))


def directory_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's company slugs from the directory, falling back to the home page."""
    return discovery.directory_slugs(read_table(spark, data_dir, "crawl_pages"))


def main_crawler_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every posting page using the main crawler's extraction rules."""
    return extraction.extract_main_postings(read_table(spark, data_dir, "crawl_pages"))


def directory_crawler_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse posting pages using the directory crawler's rules, keeping those with a title and a company."""
    return extraction.extract_directory_postings(
        read_table(spark, data_dir, "crawl_pages")
    )


def selector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which selector matched each field on each board, to detect unsupported layouts."""
    return extraction.selector_coverage(read_table(spark, data_dir, "crawl_pages"))


def job_link_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched, redirected, failed and missing job links per run and board."""
    return crawl_audit.job_link_outcomes(read_table(spark, data_dir, "crawl_pages"))


def crawl_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's errors, refetches, duration and crawl delay violations."""
    return crawl_audit.compute_run_stats(read_table(spark, data_dir, "crawl_pages"))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect chain to its final URL."""
    return crawl_audit.resolve_redirects(read_table(spark, data_dir, "crawl_pages"))


def page_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's link depth from the home page."""
    return crawl_audit.compute_page_depths(read_table(spark, data_dir, "crawl_pages"))


def crawl_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's postings as lake documents and push payloads, and return a summary per run."""
    work_dir = scratch_dir(spark, "crawl")
    return crawl.crawl_to_lake(
        read_table(spark, data_dir, "crawl_pages"),
        lake_dir=f"{work_dir}/lake",
        push_dir=f"{work_dir}/landing",
        known=read_table(spark, data_dir, "known_companies"),
    )


def crawl_to_serving(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the crawled pages through the lake and push stages, and return the new serving table."""
    work_dir = scratch_dir(spark, "crawl")
    return crawl.crawl_to_serving(
        read_table(spark, data_dir, "crawl_pages"),
        lake_dir=f"{work_dir}/lake",
        push_dir=f"{work_dir}/landing",
        serving_dir=f"{work_dir}/serving",
        quarantine_dir=f"{work_dir}/quarantine",
        run_time=as_of,
        known=read_table(spark, data_dir, "known_companies"),
    )


def late_fetch_corrections(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load each run's first fetches, apply its refetches as late-arriving data, and return the changed postings."""
    fetches_df, known_companies_df = (
        read_table(spark, data_dir, name) for name in ("crawl_pages", "known_companies")
    )
    first_fetches_df, late_fetches_df = pages.split_first_and_repeat_fetches(fetches_df)
    work_dir = scratch_dir(spark, "corrections")
    output_dirs = [
        f"{work_dir}/{name}" for name in ("lake", "landing", "serving", "quarantine")
    ]
    crawl.crawl_to_serving(first_fetches_df, *output_dirs, as_of, known_companies_df)
    return crawl.correct_late_fetches(
        late_fetches_df, first_fetches_df, *output_dirs, as_of, known_companies_df
    )


def directory_crawl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the directory crawler's Australian postings, and read them back."""
    fetches_df = read_table(spark, data_dir, "crawl_pages")
    return crawl.export_directory_crawl(
        fetches_df, scratch_dir(spark, "export")
    ).postings


def directory_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the directory crawl export and return the extracted and exported posting counts per company."""
    fetches_df = read_table(spark, data_dir, "crawl_pages")
    return crawl.export_directory_crawl(
        fetches_df, scratch_dir(spark, "export")
    ).companies
