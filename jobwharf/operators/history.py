"""Posting and board history, derived from sightings (individual scrapes of a posting).

Windows and arrays in this module hold distinct days, so their size is bounded by the date range regardless of a key's
row count. Longer sequences use ``OrderedGroups``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from jobwharf.functions.evaluation import with_columns_no_pushdown
from jobwharf.functions.text import is_filled, or_empty, strip
from jobwharf.functions.times import parse_iso, utc_date
from jobwharf.operators.grouping import salted_lookup_join, last_per_key
from jobwharf.operators.ordering import OrderedGroups
from jobwharf.schemas import TEXT_FIELDS
from jobwharf.storage import checkpoint

# Sort order of a posting's sightings. Those without a valid timestamp sort first.
SIGHTING_ORDER = ("scraped_at", "record_id")

_COMPARED_FIELDS = {
    "same_title": "job_title",
    "same_company": "company_name",
    "same_location": "location",
    "same_department": "department",
}


def sightings(postings: DataFrame) -> DataFrame:
    """Return the raw postings that have a URL, with ``scraped_at`` parsed."""
    parsed = with_columns_no_pushdown(
        postings.filter(is_filled("job_url")), scraped_at=parse_iso("scraped_at")
    )
    return parsed.select(
        "job_url",
        "record_id",
        *(name for name in TEXT_FIELDS if name != "job_url"),
        "scraped_at",
    )


def get_dated_sightings(postings: DataFrame) -> DataFrame:
    """Return the sightings that have a valid timestamp, with its UTC date as ``day``."""
    return (
        sightings(postings)
        .filter(isnotnull("scraped_at"))
        .withColumn("day", utc_date("scraped_at"))
    )


def get_latest_sightings(postings: DataFrame) -> DataFrame:
    """Return the full row of the latest sighting of each URL.

    Ties go to the highest ``record_id``. Null fields are not filled in from older sightings.
    """
    return last_per_key(sightings(postings), ["job_url"], SIGHTING_ORDER)


def latest_postings(postings: DataFrame) -> DataFrame:
    """Return the latest sighting of each URL, with its ``first_seen`` timestamp and number of ``sightings``."""
    url_stats = (
        sightings(postings)
        .groupBy("job_url")
        .agg(
            F.min("scraped_at").alias("first_seen"),
            count_distinct("record_id").alias("sightings"),
        )
    )
    # In a single aggregation, the distinct count would shuffle the text columns of every sighting.
    return get_latest_sightings(postings).join(url_stats, "job_url")


def build_posting_versions(postings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each posting, with one row per period of unchanged content.

    Title, location and description are tracked, with null treated as ''. Reverting to earlier content creates a new
    version, and each version is valid until the next begins. Descriptions are compared by SHA-256 digest to avoid
    shuffling them.
    """
    description = or_empty("description")
    content = struct(
        or_empty("job_title").alias("job_title"),
        or_empty("location").alias("location"),
        length(description).alias("description_length"),
        unhex(sha2(description, 256)).alias("digest"),
    )
    snapshots = (
        get_dated_sightings(postings)
        .select("job_url", *SIGHTING_ORDER, content.alias("content"))
        .distinct()
    )
    ordered = OrderedGroups.of(
        snapshots,
        "job_url",
        SIGHTING_ORDER,
        sized_by=postings.filter(is_filled("job_url")),
    )
    versioned = (
        ordered.with_streak("content", "version")
        .with_next("scraped_at", "next_time")
        .rows()
    )
    versions = versioned.groupBy("job_url", "version", "content").agg(
        count("*").alias("sightings"),
        F.min("scraped_at").alias("valid_from"),
        when(count("next_time") == count("*"), F.max("next_time")).alias("valid_to"),
    )
    return versions.select(
        "job_url",
        col("version").cast("int"),
        "content.*",
        "sightings",
        "valid_from",
        "valid_to",
    ).drop("digest")


def _get_daily_listings(postings: DataFrame) -> DataFrame:
    """Return the board, URL and day of each dated sighting that has a board."""
    return (
        get_dated_sightings(postings)
        .filter(is_filled("company_path"))
        .select("company_path", "job_url", "day")
    )


def compute_posting_lifetimes(postings: DataFrame) -> DataFrame:
    """Compute each posting's listing period on its board, the number of crawls that missed it, and its closing date.

    A board counts as crawled on any day when at least one of its postings was seen. A posting is 'active' if it
    appears in its board's latest crawl; otherwise it closes on the first crawl day after it was last seen.
    """
    posting_days = checkpoint(
        _get_daily_listings(postings)
        .groupBy("company_path", "job_url")
        .agg(collect_set("day").alias("days"))
    )
    crawls = posting_days.select("company_path", explode("days").alias("day"))
    boards = crawls.groupBy("company_path").agg(
        sort_array(collect_set("day")).alias("crawl_days")
    )
    date_ranges = posting_days.withColumns(
        {
            "first_day": array_min("days"),
            "last_day": array_max("days"),
            "days_seen": size("days"),
        }
    ).drop("days")
    first_pos, last_pos = (
        array_position("crawl_days", col(day)).cast("int")
        for day in ("first_day", "last_day")
    )
    closed_on = get("crawl_days", last_pos)
    return salted_lookup_join(
        date_ranges, boards, ["company_path"], spread_by=["job_url"]
    ).select(
        *date_ranges.columns,
        (datediff("last_day", "first_day") + 1).alias("days_open"),
        (last_pos - first_pos + 1 - col("days_seen")).alias("missed"),
        closed_on.alias("closed_on"),
        when(closed_on.isNull(), "active").otherwise("closed").alias("status"),
    )


def board_changes(postings: DataFrame) -> DataFrame:
    """Count the postings listed per board and crawl day, and those opened and closed since the previous crawl.

    A URL's previous listing day is never later than its board's previous crawl day. Any retained URLs are therefore
    the ones with the latest previous listing day, which avoids a self-join between crawls.
    """
    last_listed = lag("day").over(
        Window.partitionBy("company_path", "job_url").orderBy("day")
    )
    cohorts = (
        _get_daily_listings(postings).distinct().withColumn("last_listed", last_listed)
    )
    crawls = (
        cohorts.groupBy("company_path", "day", "last_listed")
        .count()
        .groupBy("company_path", "day")
        .agg(
            F.sum("count").alias("listed"),
            F.max(struct("last_listed", "count")).alias("latest"),
        )
        .withColumn("previous_day", lag("day").over(_board_day_window()))
    )
    retained_count = when(
        col("latest.last_listed") == col("previous_day"), col("latest.count")
    ).otherwise(0)
    return crawls.select(
        "company_path",
        "day",
        "previous_day",
        "listed",
        (col("listed") - retained_count).alias("opened"),
        (lag("listed", default=0).over(_board_day_window()) - retained_count).alias(
            "closed"
        ),
    )


def _board_day_window() -> WindowSpec:
    return Window.partitionBy("company_path").orderBy("day")


def board_freshness(
    postings: DataFrame, known_boards: DataFrame, today: date
) -> DataFrame:
    """Return the crawl day count, last crawl day and longest gap between crawls for every known or crawled board."""
    crawled = postings.filter(is_filled("company_path")).select(
        "company_path",
        utc_date(parse_iso("scraped_at")).alias("day"),
        lit(False).alias("is_known"),
    )
    known_rows = known_boards.select("slug", lit(None), lit(True))
    days = (
        crawled.distinct()
        .union(known_rows)
        .withColumn("gap", datediff("day", lag("day").over(_board_day_window())))
    )
    return days.groupBy("company_path").agg(
        bool_or("is_known").alias("is_known"),
        count("day").cast("int").alias("crawl_days"),
        F.max("day").alias("last_day"),
        datediff(lit(today), F.max("day")).alias("days_since"),
        F.max("gap").alias("longest_gap"),
    )


def crawler_agreement(
    main_postings: DataFrame, directory_postings: DataFrame
) -> DataFrame:
    """Report which crawlers saw each URL and which fields match between their latest sightings.

    If several directory sightings tie for the latest timestamp, a field matches if it matches in any of them.
    """
    fields = struct(
        *(strip(or_empty(field)).alias(field) for field in _COMPARED_FIELDS.values())
    )
    main = sightings(main_postings).select(
        "job_url", *SIGHTING_ORDER, fields.alias("main")
    )
    main = last_per_key(main, ["job_url"], SIGHTING_ORDER).select("job_url", "main")
    directory = directory_postings.filter(is_filled("job_url")).select(
        "job_url", "scraped_at", fields.alias("other")
    )

    def compare_latest(field: str) -> Column:
        is_match = col(f"main.{field}") == col(f"other.{field}")
        return F.max(struct("scraped_at", is_match.alias("agrees"))).getField("agrees")

    compared = (
        salted_lookup_join(
            directory.distinct(),
            main,
            ["job_url"],
            spread_by=["scraped_at", "other"],
            how="left",
        )
        .groupBy("job_url")
        .agg(
            lit(True).alias("in_other"),
            *(
                compare_latest(field).alias(name)
                for name, field in _COMPARED_FIELDS.items()
            ),
        )
    )
    seen_by = when(isnull("in_other"), "a").when(isnull("main"), "b").otherwise("both")
    return main.join(compared, "job_url", "full").select(
        "job_url", seen_by.alias("seen_by"), *_COMPARED_FIELDS
    )
