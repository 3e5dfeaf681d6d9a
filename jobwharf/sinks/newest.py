"""A precomputed index of the serving table's newest profiles: overall, per company and per location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from jobwharf.operators.grouping import unpivot_values, top_k_per_key
from jobwharf.operators.listing import PAGE_SIZE, newest_first
from jobwharf.sinks.tables import MAX_BATCHES, Table

_LIST_KEY_COLUMNS = ["dimension", "label"]
_DISPLAY_COLUMNS = [
    "profile_id",
    "job_title",
    "company_name",
    "location",
    "job_url",
    "scraped_at",
]
_INDEX_ENTRY_SCHEMA = (
    "dimension string, label string, position int, profile_id bigint, job_title string, company_name string, "
    "location string, job_url string, scraped_at timestamp, total bigint"
)


class NewestIndex:
    """The newest page and total count of each list, keyed by ``dimension`` ('all', 'company' or 'location') and ``label``.

    Each append stores the pages and totals for its own profiles, sorted by list key. Reads use file statistics to
    find the requested list in each batch and merge those pages, so late-arriving profiles are ranked correctly.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_batches: int = MAX_BATCHES
    ) -> None:
        self._table = Table(spark, path, _INDEX_ENTRY_SCHEMA)
        self._max_batches = max_batches

    def add(self, profiles: DataFrame, batch: str) -> None:
        """Index a batch of appended profiles. Idempotent per batch name."""
        dimensions = {
            "all": lit(None).cast("string"),
            "company": "company_name",
            "location": "location",
        }
        entries = profiles.select(
            unpivot_values(dimensions, *_LIST_KEY_COLUMNS),
            *_DISPLAY_COLUMNS,
            lit(1).alias("profiles"),
        )
        self._table.append(_sort_entries(_build_newest_pages(entries)), batch)
        self._table.compact(
            lambda df: _sort_entries(_merge_pages(df)), self._max_batches
        )

    def read(self) -> DataFrame:
        """Return every list's page, with each profile's 1-based ``position`` and the list's ``total``."""
        return _merge_pages(self._table.read())

    def page(self, dimension: str = "all", label: str | None = None) -> DataFrame:
        """Return the page for one list. Label matching is exact and null-safe."""
        matches_label = isnull("label") if label is None else col("label") == label
        return _merge_pages(
            self._table.read().filter((col("dimension") == dimension) & matches_label)
        )


def _build_newest_pages(entries: DataFrame) -> DataFrame:
    """Compute each list's page and total using map-side top-k and counts, so no list is shuffled whole to one task."""
    counts = entries.groupBy(*_LIST_KEY_COLUMNS).agg(F.sum("profiles").alias("total"))
    pages = top_k_per_key(
        entries, _LIST_KEY_COLUMNS, newest_first(), PAGE_SIZE
    ).unionByName(counts, allowMissingColumns=True)
    with_totals = pages.withColumn(
        "total", F.max("total").over(Window.partitionBy(*_LIST_KEY_COLUMNS))
    ).filter(isnotnull("rank"))
    return with_totals.select(
        *_LIST_KEY_COLUMNS, col("rank").alias("position"), *_DISPLAY_COLUMNS, "total"
    )


def _merge_pages(entries: DataFrame) -> DataFrame:
    return _build_newest_pages(
        entries.select(
            *_LIST_KEY_COLUMNS,
            *_DISPLAY_COLUMNS,
            when(col("position") == 1, col("total")).alias("profiles"),
        )
    )


def _sort_entries(entries: DataFrame) -> DataFrame:
    return entries.orderBy(*_LIST_KEY_COLUMNS, "position")
