"""Timestamp parsing and formatting. All expressions use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from jobwharf.functions.text import as_column

_DATE = r"^(?!0000)\d{4}-\d\d-\d\d"
_DATE_TIME = rf"{_DATE}[T ]\d\d:\d\d:\d\d(?:\.\d+)?"

# Epoch seconds at the start of the years 1 and 10000.
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    return lit(as_utc(dt).isoformat()).cast("timestamp_ltz")


def parse_iso(text: Column | str) -> Column:
    """Parse ISO-8601 text as a timestamp, or null if invalid. The zone defaults to UTC and the time to midnight.

    The format is validated first because Spark's cast also accepts values such as '2024' and '10:00'.
    """
    text = as_column(text)
    zoned = (
        when(text.rlike(rf"{_DATE_TIME}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"{_DATE_TIME}(?:Z|[+-]\d\d:\d\d)\z"), text)
        .when(text.rlike(rf"{_DATE}\z"), concat(text, lit("T00:00:00Z")))
    )
    return zoned.try_cast("timestamp_ltz")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp rounded to microseconds, or null outside the years 1 to 9999."""
    epoch_seconds = as_column(seconds).try_cast("decimal(18,6)")
    return when(
        (epoch_seconds >= _FIRST_SECOND) & (epoch_seconds < _END_SECOND),
        timestamp_seconds(epoch_seconds),
    )


def to_epoch_seconds(time: Column | str) -> Column:
    return unix_micros(time) / 1e6


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / 1e6


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(time) / 86_400).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(time), "month")


def _format_utc(time: Column | str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(time), epoch).cast("string")


def format_iso(time: Column | str) -> Column:
    """Like 2024-01-31T10:00:00.250000, which ``parse_iso`` reads back to the microsecond."""
    micros = pmod(unix_micros(time), lit(1_000_000)).cast("string")
    return concat(
        replace(format_clock(time), lit(" "), lit("T")), lit("."), lpad(micros, 6, "0")
    )


def format_clock(time: Column | str) -> Column:
    """Format as 2024-01-31 10:00:00."""
    return substring_index(_format_utc(time), ".", 1)


def format_compact_timestamp(time: Column | str) -> Column:
    """Format as 20240131_100000, for use in file names and job IDs."""
    return translate(format_clock(time), " -:", "_")


def parse_compact_timestamp(text: Column | str) -> Column:
    """Parse the output of ``format_compact_timestamp``, returning null for an invalid timestamp."""
    return parse_iso(
        regexp_replace(
            text, r"^(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z", "$1-$2-$3T$4:$5:$6"
        )
    )
