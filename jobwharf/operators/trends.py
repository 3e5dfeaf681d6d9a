"""Hiring trends, measured in distinct postings so that frequent crawls do not inflate the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    isnotnull,
    lead,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from jobwharf.functions.evaluation import with_columns_no_pushdown
from jobwharf.functions.places import extract_city
from jobwharf.functions.text import normalize_text, is_filled, or_empty
from jobwharf.functions.times import utc_date
from jobwharf.operators.grouping import (
    first_per_key,
    top_k_per_key,
    with_group_aggregates,
)
from jobwharf.operators.history import SIGHTING_ORDER, get_dated_sightings


def monthly_city_titles(postings: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the most advertised titles for each month and Australian city.

    Titles are compared ignoring case and surrounding whitespace. Ties are broken by title.
    """
    sightings = with_columns_no_pushdown(
        get_dated_sightings(postings),
        city=extract_city("location"),
        title=normalize_text("job_title"),
    )
    counts = (
        sightings.filter(isnotnull("city") & is_filled("title"))
        .groupBy(trunc("day", "month").alias("month"), "city", "title")
        .agg(count_distinct("job_url").alias("jobs"))
    )
    ranked = top_k_per_key(counts, ["month", "city"], [desc("jobs"), "title"], top_k)
    return ranked.select("month", "city", "rank", "title", "jobs")


def weekly_hiring_trend(postings: DataFrame) -> DataFrame:
    """Count new postings per week and department, with the week-over-week change and share of the weekly total.

    A posting is assigned to the week (starting Monday) and department of its first sighting, ignoring case and
    surrounding whitespace. A week without postings counts as 0 in the next week's ``change``.
    """
    sightings = get_dated_sightings(postings).select(
        "job_url", *SIGHTING_ORDER, "department"
    )
    week = trunc(utc_date("scraped_at"), "week")
    counts = (
        first_per_key(sightings, ["job_url"], SIGHTING_ORDER)
        .groupBy(
            week.alias("week"),
            normalize_text(or_empty("department")).alias("department"),
        )
        .agg(count("*").alias("new_jobs"))
    )
    previous_week = (
        Window.partitionBy("department").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    return with_group_aggregates(
        counts, ["week"], ["department"], week_total=(F.sum, "new_jobs")
    ).select(
        "week",
        "department",
        "new_jobs",
        (
            col("new_jobs") - coalesce(F.sum("new_jobs").over(previous_week), lit(0))
        ).alias("change"),
        (col("new_jobs") / col("week_total")).alias("share"),
    )


def open_postings_daily(postings: DataFrame) -> DataFrame:
    """Count open postings per day and city. A posting is open from its first sighting to its last.

    To avoid exploding each posting into one row per day, only start and end events are counted.
    A running sum per city fills in the days between them.
    """
    intervals = (
        get_dated_sightings(postings)
        .groupBy("job_url")
        .agg(
            array(F.min("day"), F.max("day")).alias("ends"),
            max_by("location", struct(*SIGHTING_ORDER)).alias("location"),
        )
    )
    changes = (
        intervals.withColumn("city", coalesce(extract_city("location"), lit("Other")))
        .select("city", posexplode("ends").alias("end", "changed_on"))
        .groupBy("city", "changed_on")
        .agg(
            count_if(col("end") == 0).alias("opened"),
            count_if(col("end") == 1).alias("ended"),
        )
    )
    city_window = Window.partitionBy("city").orderBy("changed_on")
    periods = changes.withColumns(
        {
            "still_open": F.sum(col("opened") - col("ended")).over(city_window),
            "until": coalesce(
                date_sub(lead("changed_on").over(city_window), 1), "changed_on"
            ),
        }
    )
    days = periods.withColumn(
        "offset", explode(sequence(lit(0), datediff("until", "changed_on")))
    )
    new_jobs, ending_jobs = (
        when(col("offset") == 0, col(name)).otherwise(0) for name in ("opened", "ended")
    )
    return days.select(
        date_add("changed_on", "offset").alias("day"),
        "city",
        (col("still_open") + ending_jobs).alias("open_jobs"),
        new_jobs.alias("new_jobs"),
        ending_jobs.alias("ending_jobs"),
    ).filter("open_jobs > 0")
