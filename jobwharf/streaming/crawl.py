"""Match job links to fetches incrementally while a crawl is running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)

from jobwharf.functions import urls
from jobwharf.functions.html import extract_hrefs
from jobwharf.functions.times import seconds_between
from jobwharf.operators.grouping import salted_skew_join
from jobwharf.operators.pages import filter_successful_fetches
from jobwharf.sinks.tables import Table
from jobwharf.streaming.batches import run_batches
from jobwharf.streaming.history import EventHistory
from jobwharf.vocabulary import BOARD_HOST, RUN_LIMIT_SECONDS

_MENTION_SCHEMA = "run_id bigint, fetch_id bigint, time timestamp, job_url string, company_path string, arrival string"
_PAIR_SCHEMA = (
    "board_fetch_id bigint, posting_fetch_id bigint, run_id bigint, company_path string, job_url string, "
    "wait_seconds double"
)


class LinkFetchMatcher:
    """Join each board's job links to the fetches of their target URLs, and store the pairs under ``output_dir``.

    A link matches every successful fetch of its target in the same run from 0 to ``max_wait`` seconds
    later. Events may arrive out of order: the pair is written in the batch where its second side arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        host: str = BOARD_HOST,
        max_wait: int = RUN_LIMIT_SECONDS,
    ) -> None:
        self._state_dir = f"{output_dir}/_state"
        self._host = host
        self._max_wait = max_wait
        self._history = EventHistory(
            spark,
            f"{output_dir}/mentions",
            _MENTION_SCHEMA,
            key="run_id",
            event_id="fetch_id",
        )
        self._pairs = Table(spark, f"{output_dir}/pairs", _PAIR_SCHEMA)

    def follow(self, fetches: DataFrame, every: str | None = None) -> DataFrame:
        """Process a stream of fetches and return the matched ``pairs``."""
        run_batches(self._mentions(fetches), self._state_dir, self._take_in, every)
        return self.pairs()

    def pairs(self) -> DataFrame:
        return self._pairs.read()

    def _take_in(self, mentions: DataFrame, batch_name: str) -> None:
        new_mentions = mentions.withColumn("arrival", lit(batch_name))
        candidates = self._history.add_and_look_around(
            new_mentions, batch_name, self._max_wait
        )
        self._pairs.append(
            self._pair(candidates.withColumn("is_new", col("arrival") == batch_name)),
            batch_name,
        )

    def _mentions(self, fetches: DataFrame) -> DataFrame:
        """Return one row per job link on a board, with its ``company_path``, and one per successful posting fetch."""
        is_board = urls.is_board_url("url", self._host)
        job_urls = array_distinct(
            urls.extract_job_urls(
                extract_hrefs(when(is_board, col("body"))), self._host
            )
        )
        return (
            filter_successful_fetches(fetches)
            .filter(is_board | urls.is_job_link("url"))
            .select(
                "run_id",
                "fetch_id",
                col("fetched_at").alias("time"),
                explode(when(is_board, job_urls).otherwise(array("url"))).alias(
                    "job_url"
                ),
                when(is_board, urls.extract_board_slug("url", self._host)).alias(
                    "company_path"
                ),
            )
        )

    def _pair(self, mentions: DataFrame) -> DataFrame:
        """Return pairs where either side is new. The hour join key avoids comparing events far apart in time."""
        hour, last_hour = (
            floor((unix_seconds("time") + wait) / 3_600) for wait in (0, self._max_wait)
        )
        join_keys = ["run_id", "job_url", "hour"]
        event = struct("fetch_id", "time", "is_new")
        links = mentions.filter(isnotnull("company_path")).withColumn(
            "hour", explode(sequence(hour, last_hour))
        )
        links = links.select(*join_keys, "company_path", event.alias("link"))
        pages = (
            mentions.filter(isnull("company_path"))
            .withColumn("hour", hour)
            .select(*join_keys, event.alias("page"))
        )
        joined = salted_skew_join(
            pages, links, join_keys, ["page.fetch_id"], ["link.fetch_id"]
        ).withColumns(
            {
                "board_fetch_id": col("link.fetch_id"),
                "posting_fetch_id": col("page.fetch_id"),
                "wait_seconds": seconds_between("link.time", "page.time"),
            }
        )
        return joined.filter("link.is_new or page.is_new").filter(
            col("wait_seconds").between(0, self._max_wait)
        )
