"""Point-in-time filtering of captures against URL blocklists and allowlists, implemented entirely in Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    max_by,
    min_by,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    substring_index,
    to_json,
    try_url_decode,
    unix_seconds,
    when,
    xxhash64,
)

from jobwharf.llm.frames import unpack_row, pack_row
from jobwharf.operators.grouping import get_shuffle_partitions
from jobwharf.operators.ordering import OrderedGroups
from jobwharf.storage import write_and_read

# In ascending precedence, to break ties between changes to the same entry with the same timestamp.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"(?is)^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/\\?#]*@)?(\[[^\]]*\]|[^/\\?#:\s]*)[^/\\?#]*([^?#]*)"
_PERIOD_SECONDS = 30 * 86_400


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a changelog of list entries into validity intervals (SCD Type 2).

    Each change has ``list_name``, ``pattern``, ``action`` (one of ``ACTIONS``) and ``effective_at``. A pattern is
    a host with an optional path, and also matches subdomains and subpaths. Returns ``list_name``, ``rule`` (the
    normalized pattern), ``action``, ``valid_from`` and an exclusive ``valid_to``, which is null for entries that
    are still active.

    Repeating an entry's current state or removing an unlisted entry is a no-op. For changes with the same
    timestamp, the strictest action wins. Changes with no host, no timestamp or an unknown action are dropped.
    A null list name is treated as its own list, and other columns are ignored.
    """
    priority = array_position(lit(list(ACTIONS)), lower("action")).cast("int")
    valid = changes.filter(
        (priority > 0) & isnotnull("effective_at") & (size(_host_labels("pattern")) > 0)
    )
    rule = _rule_key(_host_labels("pattern"), _path_segments("pattern"))
    grouped = valid.groupBy(
        "list_name",
        rule.alias("rule"),
        col("effective_at").cast("timestamp").alias("since"),
    )
    states = grouped.agg(
        element_at(lit(list(ACTIONS)), F.max(priority)).alias("action")
    )
    states = write_and_read(
        states.withColumn("entry", to_json(struct("list_name", "rule")))
    )

    history = (
        OrderedGroups.of(states, "entry", ["since"])
        .with_next("since", "until")
        .with_streak("action", "spell")
    )
    action_runs = (
        history.rows()
        .filter("action != 'remove'")
        .groupBy("entry", "spell", "list_name", "rule", "action")
    )
    bounds = F.min("since").alias("valid_from"), max_by("until", "since").alias(
        "valid_to"
    )
    return action_runs.agg(*bounds).drop("entry", "spell")


def screen_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Match each capture's ``url`` against the list entries active as of its ``fetched_at``.

    The most specific entry wins: longest host, then longest path. Ties prefer block over allow, then the list
    name that sorts first. Returns all rows, including duplicates, with ``blocked`` and the winning entry's
    ``list_name``, ``rule``, ``valid_from`` and ``valid_to``. Existing columns with these names are overwritten.

    Unmatched captures are not blocked and have nulls in the entry columns. This includes null or hostless URLs,
    null timestamps and empty lists. Matching ignores the scheme, user, port, query, fragment and host case.
    """
    intervals = write_and_read(build_validity_intervals(changes))
    max_labels, max_segments = intervals.agg(
        F.max(_label_count("rule")), F.max(_segment_count("rule"))
    ).first()
    fetched_at = col("fetched_at").cast("timestamp")
    capture = struct("url", fetched_at.alias("at")).alias("capture")

    distinct_captures = (
        captures.filter(fetched_at.isNotNull()).select(capture).distinct()
    )
    probes = _with_covering_rules(distinct_captures, max_labels or 1, max_segments or 0)
    precedence = struct(
        -_label_count("rule"),
        -_segment_count("rule"),
        col("action") != "block",
        "list_name",
    )
    verdict = struct(
        (col("action") == "block").alias("blocked"),
        "list_name",
        "rule",
        "valid_from",
        "valid_to",
    )
    verdicts = (
        _join_as_of(probes, intervals)
        .groupBy("capture")
        .agg(min_by(verdict, precedence).alias("verdict"))
    )

    screened = (
        captures.select(pack_row(), capture)
        .join(verdicts, "capture", "left")
        .select("row", "verdict.*")
    )
    return unpack_row(screened.fillna(False, "blocked"), screened.columns[1:])


def _join_as_of(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe to the intervals of its rule that contain its timestamp.

    Probes are bucketed by rule, period and salt, and each interval is replicated only to the non-empty buckets it
    overlaps. This spreads skewed hosts across tasks and avoids joining a probe to its rule's full history.
    """
    fetched_at = col("capture.at")
    join_keys = ["rule", "period", "salt"]
    salt = pmod(xxhash64("capture"), lit(get_shuffle_partitions(probes)))
    probes = probes.withColumns({"period": _period(fetched_at), "salt": salt})
    overlaps = col("period").between(
        _period("valid_from"), coalesce(_period("valid_to"), "period")
    )
    bucketed_intervals = (
        probes.select(*join_keys).distinct().join(intervals, "rule").filter(overlaps)
    )
    is_active = (col("valid_from") <= fetched_at) & (
        isnull("valid_to") | (fetched_at < col("valid_to"))
    )
    return probes.join(bucketed_intervals, join_keys).filter(is_active)


def _period(timestamp: Column | str) -> Column:
    return floor(unix_seconds(timestamp) / _PERIOD_SECONDS)


def _with_covering_rules(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each capture into one row per candidate ``rule``, up to the maximum listed host and path depth."""
    url_parts = {
        "labels": _host_labels("capture.url"),
        "segments": _path_segments("capture.url"),
    }
    parsed = captures.withColumns(url_parts).filter(size("labels") > 0)
    hosts = parsed.withColumn(
        "width", explode(sequence(lit(1), least(size("labels"), lit(max_labels))))
    )
    depths = sequence(lit(0), least(size("segments"), lit(max_segments)))
    rule = _rule_key(
        F.slice("labels", -col("width"), col("width")),
        F.slice("segments", 1, col("depth")),
    )
    return hosts.withColumn("depth", explode(depths)).select(
        "capture", rule.alias("rule")
    )


def _host_labels(url_col: str) -> Column:
    """Split the host into labels. An IP address stays a single label, as its suffix does not identify a network."""
    host = lower(regexp_extract(url_col, _URL_PATTERN, 1))
    labels = F.filter(split(host, r"\."), lambda label: ~label.isin("", "*"))
    return when(host.rlike(r"^(\[.*|\d+\.\d+\.\d+\.\d+)$"), array(host)).otherwise(
        labels
    )


def _path_segments(url_col: str) -> Column:
    """Split the percent-decoded path into segments, resolving dot segments."""
    path = rtrim(regexp_extract(url_col, _URL_PATTERN, 2))
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    segments = F.filter(
        split(decoded, r"[/\\]"), lambda segment: ~segment.isin("", ".")
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    resolved = aggregate(segments, array().cast("array<string>"), resolve_segment)
    return when(decoded.contains(".."), resolved).otherwise(segments)


def _rule_key(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _label_count(rule_col: str) -> Column:
    return regexp_count(substring_index(rule_col, "/", 1), lit(r"\.")) + 1


def _segment_count(rule_col: str) -> Column:
    return regexp_count(rule_col, lit("/"))
