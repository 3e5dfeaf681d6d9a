"""Entity resolution for companies and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_distinct,
    datediff,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from jobwharf.functions.text import normalize_text, is_filled, null_if_empty, or_empty
from jobwharf.operators.graph import connected_components
from jobwharf.operators.grouping import (
    Size,
    first_per_key,
    salted_lookup_join,
    with_group_aggregates,
)
from jobwharf.operators.history import SIGHTING_ORDER, get_dated_sightings
from jobwharf.storage import checkpoint


def company_alias_groups(postings: DataFrame) -> DataFrame:
    """Group boards that are transitively connected by shared company names.

    Returns each ``company_path`` with its group's minimum path, board count and URL count. Boards that share
    a name are linked only to the one with the minimum path, so each name adds at most one edge per board.
    """
    boards = postings.filter(is_filled("company_path"))
    names = (
        boards.select("company_path", normalize_text("company_name").alias("name"))
        .distinct()
        .filter(is_filled("name"))
    )
    edges = with_group_aggregates(
        names, ["name"], ["company_path"], neighbour=(F.min, "company_path")
    )
    edges = edges.filter("company_path != neighbour").select(
        col("company_path").alias("node"), "neighbour"
    )
    components = checkpoint(connected_components(edges))
    aliases = with_group_aggregates(
        components, ["component"], ["node"], group_path=(F.min, "node")
    )
    aliases = checkpoint(
        aliases.select(col("node").alias("company_path"), "group_path")
    )
    alias_size = Size.of(aliases)

    def with_group_path(df: DataFrame) -> DataFrame:
        joined = salted_lookup_join(
            df, aliases, ["company_path"], df.columns, "left", lookup_rows=alias_size
        )
        return joined.withColumn("group_path", coalesce("group_path", "company_path"))

    listings = with_group_path(
        boards.select(
            "company_path", null_if_empty("job_url").alias("job_url")
        ).distinct()
    )
    group_counts = listings.groupBy("group_path").agg(
        count_distinct("company_path").alias("boards"),
        count_distinct("job_url").alias("urls"),
    )
    members = with_group_path(boards.select("company_path").distinct())
    with_counts = salted_lookup_join(
        members, group_counts, ["group_path"], spread_by=["company_path"]
    )
    return with_counts.select("company_path", "group_path", "boards", "urls")


def find_reposted_jobs(postings: DataFrame) -> DataFrame:
    """Find URLs that advertise the same job as an earlier URL, based on each URL's first sighting.

    Jobs are matched on company, title, location and description, ignoring case and surrounding whitespace.
    """
    company, title, location, description = (
        normalize_text(or_empty(field))
        for field in ("company_name", "job_title", "location", "description")
    )
    normalized = get_dated_sightings(postings).withColumn(
        "texts", array(company, title, description, location)
    )
    has_required_fields = ~array_contains(F.slice("texts", 1, 3), "")
    job_hash = when(has_required_fields, unhex(sha2(to_json("texts"), 256)))
    hashed = normalized.select("job_url", *SIGHTING_ORDER, "day", job_hash.alias("job"))
    first_sightings = first_per_key(hashed, ["job_url"], SIGHTING_ORDER)
    grouped = with_group_aggregates(
        checkpoint(first_sightings.filter(isnotnull("job"))),
        ["job"],
        ["job_url"],
        original=(F.min, struct("scraped_at", "job_url", "day")),
        urls=(F.sum, lit(1)),
    )
    return grouped.filter("job_url != original.job_url").select(
        "job_url",
        col("original.job_url").alias("original_url"),
        col("scraped_at").alias("first_seen"),
        datediff("day", "original.day").alias("days_later"),
        "urls",
    )
