"""Filtered, paginated queries on the serving table, run individually or in batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    isnull,
    least,
    lit,
    nullif,
    row_number,
    struct,
    to_json,
    unix_date,
    unix_micros,
    when,
)

from jobwharf.functions.patterns import PATTERN_FLAGS, is_valid_pattern
from jobwharf.functions.times import timestamp_literal, utc_date
from jobwharf.operators.grouping import Size, salted_lookup_join
from jobwharf.operators.ordering import OrderedGroups, chunk_number, with_position
from jobwharf.operators.searches import match_patterns, searchable_values
from jobwharf.schemas import PROFILE_FIELDS
from jobwharf.storage import write_and_read

PAGE_SIZE = 50

# Pages that end within this many rows use a top-k query, whose final stage runs in a single task.
TOP_K_ROWS = 1_000

_UNLIMITED = 2**61
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Search:
    """A query on the serving table. A ``limit`` of 0 means no limit.

    ``company`` and ``location`` are unanchored, case-insensitive regular expressions. An empty
    pattern disables that filter.
    """

    limit: int = PAGE_SIZE
    skip: int = 0
    company: str = ""
    location: str = ""

    def __post_init__(self) -> None:
        if self.limit < 0 or self.skip < 0:
            raise ValueError(
                f"limit and skip must not be negative: limit={self.limit}, skip={self.skip}"
            )

    @property
    def condition(self) -> Column:
        patterns = {"company_name": self.company, "location": self.location}
        predicates = (
            col(name).rlike(PATTERN_FLAGS + pattern)
            for name, pattern in patterns.items()
            if pattern
        )
        return reduce(and_, predicates, lit(True))

    @property
    def first(self) -> int:
        """The first position on the page."""
        return min(self.skip + 1, _UNLIMITED)

    @property
    def last(self) -> int:
        """The last position on the page."""
        return min(self.skip + (self.limit or _UNLIMITED), _UNLIMITED)


def newest_first() -> list[Column]:
    return [desc_nulls_last("scraped_at"), asc("profile_id")]


def _scrape_day_number() -> Column:
    """Return the scrape date as days since the epoch. Null timestamps get a sentinel below all real dates."""
    return coalesce(unix_date(utc_date("scraped_at")), lit(-_UNLIMITED)).alias("day")


def get_listing_page(
    profiles: DataFrame,
    query: Search = Search(),
    read_since: Callable[[datetime], DataFrame] | None = None,
) -> DataFrame:
    """Return one page of matching profiles, with the page's row count and the ``total`` number of matches.

    Rows are sorted by scrape time descending, nulls last; ``profile_id`` breaks ties but is not returned.
    A first scan reads only the narrow columns to count matches per day. The text columns are then read only for
    the days on the page, using ``read_since`` if the table supports a cheaper read from a given timestamp onwards.
    """
    micros = unix_micros("scraped_at")
    days = (
        profiles.filter(query.condition)
        .groupBy(_scrape_day_number())
        .agg(F.count("*"), F.min(micros), F.max(micros))
        .collect()
    )
    total, offset, time_bounds = 0, 0, []
    for _, count, oldest, newest in sorted(days, reverse=True):
        if total + count < query.first:
            offset += count
        elif total < query.last:
            time_bounds += [newest, oldest]
        total += count

    newest, oldest = (
        (_micros_to_datetime(time_bounds[0]), _micros_to_datetime(time_bounds[-1]))
        if time_bounds
        else (None, None)
    )
    rows = (read_since(oldest) if read_since and oldest else profiles).filter(
        _scraped_between(oldest, newest)
    )
    last = min(query.last, total)
    ranked = _get_latest_rows(rows.filter(query.condition), last - offset).withColumn(
        "position", col("position") + offset
    )
    page = ranked.filter(col("position").between(query.first, last)).select(
        "position", *PROFILE_FIELDS
    )
    sizes = {"page_count": max(last - query.first + 1, 0), "total": total}
    return page.withColumns(
        {name: lit(size).cast("bigint") for name, size in sizes.items()}
    )


def _micros_to_datetime(micros: int | None) -> datetime | None:
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def _scraped_between(oldest: datetime | None, newest: datetime | None) -> Column:
    """Build an inclusive range filter on ``scraped_at``. A None bound represents null timestamps, treated as oldest."""
    up_to_newest = (
        col("scraped_at") <= timestamp_literal(newest) if newest else lit(False)
    )
    return (
        up_to_newest & (col("scraped_at") >= timestamp_literal(oldest))
        if oldest
        else up_to_newest | isnull("scraped_at")
    )


def _get_latest_rows(rows: DataFrame, count: int) -> DataFrame:
    """Return at least the ``count`` latest rows, with their ``position``."""
    if count > TOP_K_ROWS:
        return with_position(rows, newest_first())
    position = row_number().over(Window.orderBy(*newest_first())).cast("bigint")
    return rows.orderBy(*newest_first()).limit(count).withColumn("position", position)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse the raw arguments of saved listing requests. A non-integer limit or skip falls back to its default."""

    def parse_int(argument: str, default: int) -> Column:
        text = col(argument)
        overflow_value = when(text.startswith("-"), -1).otherwise(_UNLIMITED)
        clamped = least(
            coalesce(text.try_cast("bigint"), overflow_value), lit(_UNLIMITED)
        )
        return when(text.rlike(r"^[+-]?\d+\z"), clamped).otherwise(default)

    company, location = (
        coalesce(argument, lit("")) for argument in ("company_arg", "location_arg")
    )
    return requests.select(
        "listing_id",
        parse_int("limit_arg", PAGE_SIZE).alias("limit"),
        parse_int("skip_arg", 0).alias("skip"),
        struct(company.alias("company"), location.alias("location")).alias("patterns"),
        (is_valid_pattern(company) & is_valid_pattern(location)).alias(
            "patterns_valid"
        ),
    )


def run_listing_requests(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Run all saved requests, returning one row per profile on each page, or one row at position 0 for an empty page.

    A request with a negative limit or skip, or an invalid pattern, is marked 'refused' and does not affect the others.
    Profiles are scanned twice regardless of the number of requests: once to count matches per day, and once to sort
    the rows of the days that overlap a requested page.
    """
    is_valid = expr("patterns_valid and limit >= 0 and skip >= 0")
    last = col("skip") + nullif("limit", lit(0))
    bounds = {
        "is_ok": is_valid,
        "first": col("skip") + 1,
        "last": coalesce(last, lit(_UNLIMITED)),
    }
    parsed = parse_requests(requests).withColumns(bounds)
    rows = profiles.select(
        "profile_id", "job_url", "scraped_at", searchable_values(), _scrape_day_number()
    )

    value_counts = write_and_read(rows.groupBy("values", "day").count())
    matches = write_and_read(match_patterns(parsed.filter("is_ok"), value_counts))
    matched_counts = salted_lookup_join(
        value_counts,
        matches,
        ["values"],
        spread_by=["day"],
        lookup_rows=Size.of(matches),
    )
    daily_counts = write_and_read(_count_matches_by_day(matched_counts))

    page_days = (
        parsed.filter("is_ok")
        .join(daily_counts, "patterns")
        .filter("before < last and before + count >= first")
    )
    page_days = write_and_read(
        page_days.select("listing_id", "first", "last", "patterns", "day", "before")
    )
    lookup = write_and_read(
        matched_counts.join(page_days, ["patterns", "day"], "left_semi")
    )
    candidates = salted_lookup_join(
        rows,
        lookup,
        ["values", "day"],
        spread_by=["profile_id"],
        lookup_rows=Size.of(lookup),
    )
    candidates = write_and_read(
        candidates.drop("values").withColumn("list", to_json(struct("patterns", "day")))
    )
    numbered = (
        OrderedGroups.of(candidates, "list", newest_first())
        .with_number("number")
        .rows()
    )
    joined = salted_lookup_join(
        numbered,
        page_days,
        ["patterns", "day"],
        ["profile_id"],
        lookup_rows=Size.of(page_days),
    )
    pages = joined.withColumn("position", col("before") + col("number")).filter(
        "position between first and last"
    )

    totals = daily_counts.groupBy("patterns").agg(F.sum("count").alias("total"))
    total = when(col("is_ok"), coalesce("total", lit(0))).alias("total")
    outcome = when(col("is_ok"), "ok").otherwise("refused").alias("outcome")
    outcomes = write_and_read(
        parsed.join(totals, "patterns", "left").select(
            "listing_id", "skip", outcome, total
        )
    )
    hits = pages.select("listing_id", "position", "profile_id", "job_url")
    non_empty = salted_lookup_join(
        hits,
        outcomes,
        ["listing_id"],
        spread_by=["position"],
        lookup_rows=Size.of(outcomes),
    )
    empty = outcomes.filter("(skip < total) is not true").withColumn("position", lit(0))
    results = non_empty.unionByName(empty, allowMissingColumns=True)
    return results.select(
        "listing_id", "position", "outcome", "profile_id", "job_url", "total"
    )


def _count_matches_by_day(matched_counts: DataFrame) -> DataFrame:
    """Count matches per ``patterns`` and ``day``, and add each day's row offset in the listing as ``before``."""
    daily_counts = matched_counts.groupBy("patterns", "day").agg(
        F.sum("count").alias("count")
    )
    running_total = F.sum("count").over(
        Window.partitionBy("patterns").orderBy(desc("day"))
    )
    return daily_counts.withColumn("before", running_total - col("count"))


def summarise_search_matches(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Return matched profile, company and location counts and the latest scrape time per request with valid patterns."""
    searches = (
        parse_requests(requests)
        .filter("patterns_valid")
        .select("listing_id", "patterns")
    )
    counts = profiles.groupBy(searchable_values()).agg(
        F.count("*").alias("count"), F.max("scraped_at").alias("latest")
    )
    counts = write_and_read(counts)
    matches = write_and_read(match_patterns(searches, counts))
    stats = (
        salted_lookup_join(
            matches, counts, ["values"], ["patterns"], lookup_rows=Size.of(counts)
        )
        .groupBy("patterns")
        .agg(
            F.sum("count").alias("profiles"),
            count_distinct("values.company").alias("companies"),
            count_distinct("values.location").alias("locations"),
            F.max("latest").alias("latest_scrape"),
        )
    )
    return (
        salted_lookup_join(
            searches, stats, ["patterns"], spread_by=["listing_id"], how="left"
        )
        .drop("patterns")
        .fillna(0)
    )


def with_page_numbers(profiles: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add each profile's ``position`` and ``page`` in the unfiltered listing."""
    return with_position(profiles, newest_first()).withColumn(
        "page", chunk_number("position", page_size)
    )
