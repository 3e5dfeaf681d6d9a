"""Data profiling for postings: most frequent values, overall and per company, and field completeness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    struct,
    when,
)

from jobwharf.functions.places import normalize_location
from jobwharf.functions.text import is_blank, is_filled
from jobwharf.functions.times import utc_date
from jobwharf.operators.classify import mentions_region
from jobwharf.operators.grouping import unpivot_values, top_k_per_key
from jobwharf.schemas import TEXT_FIELDS

PROFILED_COLUMNS = (
    "company_name",
    "job_title",
    "department",
    "team",
    "location",
    "scraped_at",
)
TOP_VALUES = 10
TOP_SCRAPE_TIMES = 5
PIE_SLICES = 8
PREVIEW_LENGTH = 200


def profile_postings(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the analysis report metrics as ``section``, ``rank``, ``label`` and ``cnt`` for each ``by`` group.

    'overview' counts postings and companies. The other sections rank a column's most frequent
    non-null values. All sections share one scan and one count aggregation.
    """
    sections = {
        "overview": lit("total_jobs"),
        "companies": "company_name",
        "titles": "job_title",
        "departments": "department",
        "teams": "team",
        "locations": normalize_location("location"),
        "scrape_times": col("scraped_at").cast("string"),
    }
    values = postings.select(*by, unpivot_values(sections, "section", "label")).filter(
        isnotnull("label")
    )
    counts = values.groupBy(*by, "section", "label").agg(count("*").alias("cnt"))

    section = col("section")
    max_rank = (
        when(section == "overview", 0)
        .when(section == "scrape_times", TOP_SCRAPE_TIMES)
        .otherwise(TOP_VALUES)
    )
    ranked = top_k_per_key(
        counts, [*by, "section"], [desc("cnt"), "label"], TOP_VALUES
    ).filter(col("rank") <= max_rank)

    totals = counts.groupBy(*by).agg(
        coalesce(F.sum(when(section == "overview", col("cnt"))), lit(0)).alias(
            "total_jobs"
        ),
        count_if(section == "companies").alias("unique_companies"),
    )
    overview = totals.unpivot(list(by), None, "label", "cnt").withColumns(
        {
            "section": lit("overview"),
            "rank": when(col("label") == "total_jobs", 1).otherwise(2),
        }
    )
    return overview.unionByName(ranked).select(*by, "section", "rank", "label", "cnt")


def chart_frames(profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Extract a profile's data for the three bar charts and the location pie chart, whose ``pct`` sums to 100."""
    is_pie_slice = (col("chart") == "locations") & (col("rank") <= PIE_SLICES)
    is_bar = col("chart").isin("companies", "titles", "departments")
    chart_rows = profile.withColumnRenamed("section", "chart").filter(
        is_bar | is_pie_slice
    )
    percentage = 100 * col("cnt") / F.sum("cnt").over(Window.partitionBy(*by, "chart"))
    return chart_rows.withColumn("pct", when(is_pie_slice, F.round(percentage, 1)))


def company_profiles(postings: DataFrame) -> DataFrame:
    """Compute each company's posting count and share, and its most frequent title, department and location.

    Postings are not deduplicated. Top values exclude nulls and empty strings, and ties go to the smallest value.
    """
    with_company = postings.filter(isnotnull("company_name"))
    mode_columns = {
        "top_title": "job_title",
        "top_department": "department",
        "top_location": normalize_location("location"),
    }
    facets = unpivot_values(
        {"row": lit("any"), "url": "job_url", **mode_columns}, "facet", "value"
    )
    values = with_company.select("company_name", facets).filter(is_filled("value"))
    counts = values.groupBy("company_name", "facet", "value").count()

    def when_facet(facet: str, value: Column) -> Column:
        return when(col("facet") == facet, value)

    posting_count = F.sum(when_facet("row", col("count")))
    modes = (
        F.min(when_facet(name, struct(-col("count"), "value")))["value"].alias(name)
        for name in mode_columns
    )
    profiles = counts.groupBy("company_name").agg(
        posting_count.alias("postings"),
        count_if(col("facet") == "url").alias("urls"),
        *modes,
    )
    share = col("postings") / with_company.agg(count("*")).scalar()
    return profiles.select(
        "company_name", "postings", share.alias("share"), "urls", *mode_columns
    )


def company_preview(directory_postings: DataFrame, per_company: int = 2) -> DataFrame:
    """Return each company's earliest postings that mention the region, with descriptions truncated for display."""
    fields = ("job_url", "job_title", "location", "department", "team")
    display_columns = {field: coalesce(field, lit("N/A")) for field in fields}
    display_columns["preview"] = concat(
        left(coalesce("description", lit("N/A")), lit(PREVIEW_LENGTH)), lit("...")
    )
    regional_postings = directory_postings.filter(mentions_region()).withColumns(
        display_columns
    )
    earliest = top_k_per_key(
        regional_postings,
        ["company_name"],
        ["scraped_at", *display_columns],
        per_company,
    )
    return earliest.select("company_name", "rank", *display_columns)


def field_completeness(postings: DataFrame) -> DataFrame:
    """Compute null, blank and populated counts and length statistics per landing date and text field."""
    values = postings.withColumn("day", utc_date("landed_at")).unpivot(
        "day", list(TEXT_FIELDS), "field", "value"
    )
    value_metrics = values.withColumns(
        {"is_blank": is_blank("value"), "length": coalesce(length("value"), lit(0))}
    )
    return value_metrics.groupBy("day", "field").agg(
        count_if(isnull("value")).alias("missing"),
        count_if("is_blank").alias("blank"),
        count_if(~col("is_blank")).alias("filled"),
        avg("length").alias("avg_length"),
        F.max("length").alias("max_length"),
    )
