"""Queries that classify, normalise and track the crawlers' postings."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from jobwharf.functions.times import as_utc
from jobwharf.operators import classify, history, identity, normalise, roles
from jobwharf.plans import learning
from jobwharf.queries import SNAPSHOT_TIME
from jobwharf.sources.tables import read_table
from jobwharf.storage import scratch_dir

# Labels from this timestamp onwards are held out for model evaluation.
TEST_FROM = datetime(2024, 12, 1, tzinfo=UTC)


def _read_postings_and_known_companies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_postings"), read_table(
        spark, data_dir, "known_companies"
    )


def _read_crawler_postings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_postings"), read_table(
        spark, data_dir, "raw_postings_b"
    )


def australian_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each posting is Australian based on its company, and include the reason."""
    classified_df = classify.classify_by_company(
        *_read_postings_and_known_companies(spark, data_dir)
    )
    return classified_df.select(
        "record_id", "company_name", "company_path", "reason", "is_australian"
    )


def australian_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each directory crawler posting is Australian based on its text."""
    classified_df = classify.classify_by_text(
        read_table(spark, data_dir, "raw_postings_b")
    )
    return classified_df.select(
        "job_url", "company_name", "location", "is_australian", "by_word", "words"
    )


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matches for each known company slug and keyword."""
    return classify.keyword_hits(*_read_postings_and_known_companies(spark, data_dir))


def prose_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report titles, companies, locations, departments and teams found in free text, and how often their field is blank."""
    return classify.find_field_value_mentions(
        read_table(spark, data_dir, "raw_postings")
    )


def classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the three keyword rules."""
    return classify.classifier_agreement(
        *_read_postings_and_known_companies(spark, data_dir)
    )


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each keyword rule against the manual labels."""
    postings_df, known_companies_df = _read_postings_and_known_companies(
        spark, data_dir
    )
    return classify.rule_accuracy(
        postings_df, read_table(spark, data_dir, "region_labels"), known_companies_df
    )


def company_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and Australian postings by run and company, with run subtotals and a grand total."""
    return classify.company_run_counts(
        *_read_postings_and_known_companies(spark, data_dir)
    )


def normalise_postings(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Normalise the raw postings to the serving table schema."""
    return normalise.normalise_raw_postings(
        read_table(spark, data_dir, "raw_postings"), as_of
    )


def unify_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both crawlers' postings under a common schema."""
    return normalise.unify_postings(*_read_crawler_postings(spark, data_dir))


def crawler_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which crawlers scraped each URL and which fields differ between them."""
    return history.crawler_agreement(*_read_crawler_postings(spark, data_dir))


def latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each posting."""
    return history.latest_postings(read_table(spark, data_dir, "raw_postings"))


def posting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each posting."""
    return history.build_posting_versions(read_table(spark, data_dir, "raw_postings"))


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute when each posting opened and closed."""
    return history.compute_posting_lifetimes(
        read_table(spark, data_dir, "raw_postings")
    )


def board_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the opened and closed postings detected by each crawl of a board."""
    return history.board_changes(read_table(spark, data_dir, "raw_postings"))


def board_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the time since each board was last crawled."""
    return history.board_freshness(
        *_read_postings_and_known_companies(spark, data_dir), as_utc(as_of).date()
    )


def reposted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that were reposted under a new URL."""
    return identity.find_reposted_jobs(read_table(spark, data_dir, "raw_postings"))


def company_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group boards that belong to the same company, across renames and board migrations."""
    return identity.company_alias_groups(read_table(spark, data_dir, "raw_postings"))


def role_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group job titles into role families."""
    return roles.group_role_families(read_table(spark, data_dir, "raw_postings"))


def learned_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the region model and score every posting."""
    postings_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("raw_postings", "region_labels")
    )
    return learning.train_region_classifier(
        postings_df, labels_df, f"{scratch_dir(spark, 'region')}/model", TEST_FROM
    )


def learned_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the department model and predict a department for every posting."""
    postings_df = read_table(spark, data_dir, "raw_postings")
    return learning.train_department_classifier(
        postings_df, f"{scratch_dir(spark, 'department')}/model", TEST_FROM
    )
