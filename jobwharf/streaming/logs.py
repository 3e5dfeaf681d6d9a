"""Streaming tables built from the crawl function's log. Processing uses event time and never drops late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from jobwharf.operators.logs import (
    HOURLY_COUNTS_SCHEMA,
    RUN_EVENT_SCHEMA,
    RUN_OUTCOME_SCHEMA,
    compute_hourly_counts,
    extract_run_events,
    compute_run_outcomes,
    summed_by_hour,
    compute_sliding_window_counts,
)
from jobwharf.sinks.tables import KeyedTable, Table
from jobwharf.streaming.batches import run_batches
from jobwharf.streaming.history import EventHistory
from jobwharf.vocabulary import LOG_MARKERS, RUN_LIMIT_SECONDS, LogMarkers


class LogWindows:
    """Counts of run events and scraped jobs in 24-hour windows that slide hourly, stored under ``output_dir``.

    Duplicates can arrive arbitrarily late, so expiring state would miss them and non-expiring state would grow
    without bound. The stream is therefore stateless. Each batch is deduplicated against the stored events for its
    own days, and appends counts for the new events only.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, markers: LogMarkers = LOG_MARKERS
    ) -> None:
        self._state_dir = f"{output_dir}/_state"
        self._markers = markers
        self._history = EventHistory(
            spark,
            f"{output_dir}/events",
            RUN_EVENT_SCHEMA,
            key="log_stream",
            event_id="event_id",
        )
        self._hours = Table(spark, f"{output_dir}/hours", HOURLY_COUNTS_SCHEMA)

    def follow(self, logs: DataFrame, every: str | None = None) -> DataFrame:
        """Process a stream of log rows and return the window counts."""
        run_batches(logs, self._state_dir, self._take_in, every)
        return self.windows()

    def windows(self) -> DataFrame:
        return compute_sliding_window_counts(self._hours.read())

    def _take_in(self, logs: DataFrame, batch_name: str) -> None:
        events = extract_run_events(logs, self._markers)
        self._history.add_unseen(
            events,
            batch_name,
            lambda new_events: self._hours.append(
                compute_hourly_counts(new_events), batch_name
            ),
        )
        self._hours.compact(summed_by_hour)


def maintain_log_windows(
    logs: DataFrame,
    output_dir: str,
    every: str | None = None,
    markers: LogMarkers = LOG_MARKERS,
) -> DataFrame:
    """Update ``LogWindows`` from a stream of log rows and return the window counts."""
    return LogWindows(logs.sparkSession, output_dir, markers).follow(logs, every)


class RunMonitor:
    """Maintains alerts for failed and timed-out runs under ``output_dir``.

    A late event can change an outcome: a run is reported as timed out until its success event arrives.
    Run events are therefore stored, and each batch recomputes the outcomes its events could affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        limit_seconds: int = RUN_LIMIT_SECONDS,
        markers: LogMarkers = LOG_MARKERS,
    ) -> None:
        self._state_dir = f"{output_dir}/_state"
        self._limit_seconds = limit_seconds
        self._markers = markers
        self._history = EventHistory(
            spark,
            f"{output_dir}/events",
            RUN_EVENT_SCHEMA,
            key="log_stream",
            event_id="event_id",
        )
        self._verdicts = KeyedTable(
            spark, f"{output_dir}/verdicts", RUN_OUTCOME_SCHEMA, ["start_event_id"]
        )

    def follow(self, logs: DataFrame, every: str | None = None) -> DataFrame:
        """Process a stream of log rows and return the alerts."""
        run_batches(logs, self._state_dir, self._take_in, every)
        return self.alerts()

    def alerts(self) -> DataFrame:
        return self._verdicts.read().filter(isnotnull("alert"))

    def _take_in(self, logs: DataFrame, batch_name: str) -> None:
        """Upsert run outcomes. An event only affects runs in its log stream started up to one time limit earlier."""
        nearby_events = self._history.add_and_look_around(
            extract_run_events(logs, self._markers), batch_name, self._limit_seconds
        )
        outcomes = compute_run_outcomes(nearby_events.distinct(), self._limit_seconds)
        self._verdicts.upsert(outcomes.filter("started_at <= latest_new"), batch_name)
