"""The serving table, partitioned and clustered for data skipping on common queries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    nvl2,
    pmod,
    xxhash64,
)

from jobwharf.functions.times import as_utc, timestamp_literal, utc_month
from jobwharf.operators.corrections import apply_retractions
from jobwharf.operators.grouping import Size, salted_lookup_join
from jobwharf.schemas import INPUT_TABLES
from jobwharf.sinks.tables import Table

# URL lists up to this size are pushed down to the scan, which checks each row group's Bloom filter before reading it.
NAMED_URLS = Size(rows=1_000, bytes=1_048_576)

# Lineage columns: a pushed row's source request and its position in the request data. Null for other rows.
_ORIGIN = {"request_id": "bigint", "position": "int"}
_SORT_ORDER = ("scrape_month", "cell", "company_name", "location", "scraped_at")
# Narrow columns that identify a row and determine where it is stored.
IDENTITY = ("job_url", "company_name", "location", "scraped_at", "profile_id", *_ORIGIN)
_BLOOM_FILTERS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.enabled#company_name": "true",
    "parquet.bloom.filter.enabled#location": "true",
    "parquet.bloom.filter.enabled#job_title": "true",
    "parquet.bloom.filter.enabled#job_url": "true",
}


class ServingTable:
    """Job profiles, partitioned by scrape month and Z-ordered by company and location.

    Time range filters prune partitions. Any single company or location, however common, spans roughly the square root
    of a month's row group count, and dictionary and Bloom filters skip the remaining row groups.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        origin_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _ORIGIN.items()
        )
        schema = f"{origin_ddl}, {INPUT_TABLES['job_profiles']}, scrape_month date"
        self._table = Table(spark, path, schema, ["scrape_month"], _BLOOM_FILTERS)

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read profiles, optionally filtered by scrape time from ``since`` (inclusive) to ``until`` (exclusive)."""
        profiles = self._table.read()
        scrape_month = col("scrape_month")
        scraped_at = col("scraped_at")
        if since:
            profiles = profiles.filter(
                (scrape_month >= _truncate_to_month(since))
                & (scraped_at >= timestamp_literal(since))
            )
        if until:
            profiles = profiles.filter(
                (scrape_month <= _truncate_to_month(until))
                & (scraped_at < timestamp_literal(until))
            )
        return profiles.drop(*_ORIGIN, "scrape_month")

    def read_with_origin(self) -> DataFrame:
        """Read all profiles, including the ``request_id`` and ``position`` of pushed rows."""
        return self._table.read().drop("scrape_month")

    def with_urls(self, urls: DataFrame) -> DataFrame:
        """Return the ``read_with_origin`` rows whose ``job_url`` is in ``urls``. The URLs must be distinct."""
        profiles, urls = self.read_with_origin(), urls.select("job_url")
        lookup_size = Size.of(urls)
        if (
            lookup_size.rows <= NAMED_URLS.rows
            and lookup_size.bytes <= NAMED_URLS.bytes
        ):
            return profiles.filter(
                col("job_url").isin([url for (url,) in urls.collect()])
            )
        return salted_lookup_join(
            profiles, urls, ["job_url"], ["profile_id"], lookup_rows=lookup_size
        ).select(*profiles.columns)

    def version(self) -> str:
        """Return a version identifier that is stable until a merge, retraction or rewrite changes rows."""
        return self._table.version()

    def follow(self) -> tuple[str, DataFrame]:
        """Return the current ``version`` and a streaming DataFrame of its profiles."""
        version = self._table.version()
        return version, self._table.stream(version).drop(*_ORIGIN)

    def unseen(self, batches: Iterable[str]) -> list[str]:
        return self._table.unseen(batches)

    def superseded(self) -> list[str]:
        return self._table.superseded()

    def append(self, profiles: DataFrame, batch: str | None = None) -> None:
        """Append profiles, rebalanced by month to avoid small files. Idempotent per batch name."""
        rebalanced = _add_storage_columns(profiles).hint("rebalance", "scrape_month")
        self._table.append(rebalanced.sortWithinPartitions(*_SORT_ORDER), batch)

    def replace(self, profiles: DataFrame) -> None:
        """Overwrite the table so each file covers a narrow key range. ``profile_id`` spreads out skewed companies."""
        self._table.replace(_cluster_profiles(profiles))

    def replace_with_chosen(
        self, candidates: DataFrame, selected_keys: DataFrame
    ) -> None:
        """Like ``replace``, but write one of the ``candidates`` per row of ``selected_keys``, with that row's ``new_id``.

        ``selected_keys`` identifies candidates by the ``IDENTITY`` columns.
        """
        self._table.replace(
            _filter_chosen_candidates(
                _add_storage_columns(candidates), _add_storage_columns(selected_keys)
            )
        )

    def merge_chosen(self, incoming: DataFrame, selected_keys: DataFrame) -> None:
        """Like ``replace_with_chosen``, but select from existing rows and ``incoming`` rows with no ``profile_id`` yet.

        Only month partitions with inserts or deletes are rewritten, in a single atomic commit.
        """
        existing, incoming, selected_keys = (
            self._table.read(),
            _add_storage_columns(incoming),
            _add_storage_columns(selected_keys),
        )
        # Count changes per month: unselected existing rows are deletes, and selected incoming rows are inserts.
        changes = existing.select("scrape_month", lit(1).alias("changes")).union(
            selected_keys.select("scrape_month", nvl2("profile_id", lit(-1), lit(1)))
        )
        changed_months = (
            changes.groupBy("scrape_month")
            .agg(F.sum("changes").alias("changes"))
            .filter("changes > 0")
        )
        months = self._table.partitions_of(changed_months)
        existing, incoming, selected_keys = (
            df.filter(self._table.is_in(months))
            for df in (existing, incoming, selected_keys)
        )
        candidates = _add_storage_columns(existing).unionByName(
            incoming, allowMissingColumns=True
        )
        self._table.replace_partitions(
            months, _filter_chosen_candidates(candidates, selected_keys)
        )

    def replace_urls(self, profiles: DataFrame, batch: str | None = None) -> None:
        """Upsert ``profiles``, replacing all existing rows with the same URL. Atomic and idempotent per ``batch``.

        Each profile lists the ``months`` that contain its URL, and only those are rewritten. New URLs are appended.
        """
        months = self._table.partitions_of(
            profiles.select(explode("months").alias("scrape_month"))
        )
        remaining = self._table.read().filter(self._table.is_in(months))
        if months:
            urls = profiles.filter(isnotnull("months")).select(
                "job_url", lit(True).alias("is_replaced")
            )
            joined = salted_lookup_join(
                remaining,
                urls,
                ["job_url"],
                ["profile_id"],
                "left",
                lookup_rows=Size.of(urls),
            )
            remaining = joined.filter(isnull("is_replaced"))
        self._exchange(months, remaining, profiles, batch)

    def retract(
        self, retractions: DataFrame, batch: str, replacements: DataFrame | None = None
    ) -> None:
        """Delete the given number of ``copies`` of each ``digest`` and insert any ``replacements``.

        Atomic and idempotent per ``batch``. Only month partitions with deletes are rewritten.
        """
        months = self._table.partitions_of(
            retractions.select(utc_month("scraped_at").alias("scrape_month"))
        )
        profiles = self._table.read().filter(self._table.is_in(months))
        if months:
            profiles = apply_retractions(profiles, retractions)
        self._exchange(months, profiles, replacements, batch)

    def _exchange(
        self,
        months: list[str],
        remaining: DataFrame,
        inserts: DataFrame | None,
        batch: str | None,
    ) -> None:
        if inserts is None:
            self._table.replace_partitions(months, _cluster_profiles(remaining), batch)
        elif months:
            combined = remaining.unionByName(inserts, allowMissingColumns=True)
            self._table.replace_partitions(months, _cluster_profiles(combined), batch)
        else:
            self.append(inserts, batch)


def _add_storage_columns(profiles: DataFrame) -> DataFrame:
    missing_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in _ORIGIN.items()
        if name not in profiles.columns
    }
    return profiles.withColumns(
        {
            **missing_columns,
            "scrape_month": utc_month("scraped_at"),
            "cell": _z_order_value(),
        }
    )


def _cluster_profiles(profiles: DataFrame) -> DataFrame:
    return (
        _add_storage_columns(profiles)
        .repartitionByRange(*_SORT_ORDER, "profile_id")
        .sortWithinPartitions(*_SORT_ORDER)
    )


def _filter_chosen_candidates(
    candidates: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Keep one candidate per selected key. Sorting each key just before its match avoids joining wide text columns."""
    key_columns = [
        *_SORT_ORDER,
        *(name for name in IDENTITY if name not in _SORT_ORDER),
    ]
    combined = candidates.unionByName(
        selected_keys.select(*key_columns, "new_id"), allowMissingColumns=True
    )
    new_id = lag("new_id").over(
        Window.partitionBy(*key_columns).orderBy(isnull("new_id"))
    )
    matched = (
        combined.repartitionByRange(*key_columns)
        .withColumn("new_id", new_id)
        .filter(isnotnull("new_id"))
    )
    return matched.withColumn("profile_id", col("new_id")).sortWithinPartitions(
        *_SORT_ORDER
    )


def _z_order_value() -> Column:
    """Compute the Z-order value of the location and company hashes. Parsing bits as base 4 spaces them for interleaving."""
    location_bits, company_bits = (
        conv(F.bin(pmod(xxhash64(name), lit(1 << 16))), 4, 10).cast("long")
        for name in ("location", "company_name")
    )
    return 2 * location_bits + company_bits


def _truncate_to_month(timestamp: datetime) -> date:
    return as_utc(timestamp).date().replace(day=1)
