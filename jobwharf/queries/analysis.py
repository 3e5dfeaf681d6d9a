"""Profiling and trend queries over the postings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobwharf.operators import profiling, sketches, trends
from jobwharf.plans import analysis
from jobwharf.plans.lake import restore_lake
from jobwharf.queries import SNAPSHOT_TIME
from jobwharf.sources.lake import read_documents
from jobwharf.sources.tables import read_table
from jobwharf.storage import scratch_dir


def analysis_report(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write the analysis report for the raw postings and return its metrics."""
    return analysis.analyse_postings(
        read_table(spark, data_dir, "raw_postings"),
        scratch_dir(spark, "analysis"),
        as_of,
    )


def source_analysis_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write an analysis report for each lake zone and for the key-value table."""
    work_dir = scratch_dir(spark, "analysis")
    restore_lake(read_table(spark, data_dir, "lake_objects"), f"{work_dir}/lake")
    files = read_documents(spark, f"{work_dir}/lake")
    return analysis.analyse_sources(
        files, read_table(spark, data_dir, "kv_records"), f"{work_dir}/reports", as_of
    )


def chart_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the report's four charts."""
    return profiling.chart_frames(
        profiling.profile_postings(read_table(spark, data_dir, "raw_postings"))
    )


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's posting volume and most frequent title, department and location."""
    return profiling.company_profiles(read_table(spark, data_dir, "raw_postings"))


def company_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's first two Australian postings."""
    return profiling.company_preview(read_table(spark, data_dir, "raw_postings_b"))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness of each field per day."""
    return profiling.field_completeness(read_table(spark, data_dir, "raw_postings"))


def monthly_city_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most advertised titles per city and month."""
    return trends.monthly_city_titles(read_table(spark, data_dir, "raw_postings"))


def weekly_hiring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new postings per department and week."""
    return trends.weekly_hiring_trend(read_table(spark, data_dir, "raw_postings"))


def open_postings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open postings per city and day."""
    return trends.open_postings_daily(read_table(spark, data_dir, "raw_postings"))


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent titles, companies and locations, with approximate counts."""
    return sketches.approx_top_values(read_table(spark, data_dir, "raw_postings"))


def description_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of description length per month."""
    return sketches.description_length_quantiles(
        read_table(spark, data_dir, "raw_postings")
    )


def rolling_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of postings and boards over a trailing 30-day window."""
    return sketches.rolling_distinct_postings(
        read_table(spark, data_dir, "raw_postings")
    )
