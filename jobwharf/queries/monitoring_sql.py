"""DuckDB SQL for the health queries."""

from jobwharf.queries.sql_fragments import (
    AS_OF,
    EVENTS_CTE,
    MONITOR_KEYWORDS,
    WHITESPACE_CHARS,
    json_string,
    kv_postings_cte,
    mentions,
    to_utc,
    try_parse_json,
)

_WINDOW_START = f"{AS_OF} - INTERVAL 24 HOURS"

LOG_HEALTH = rf"""
WITH {EVENTS_CTE}
SELECT max(logged_at) FILTER (kind = 'start') AS last_execution, count(*) FILTER (kind = 'success') AS success_count,
    count(*) FILTER (kind = 'failure') AS error_count, coalesce(sum(total_jobs), 0)::BIGINT AS jobs_scraped,
    coalesce(last(seconds ORDER BY logged_at, event_id) FILTER (kind = 'duration' AND seconds IS NOT NULL), 0)
        AS execution_time
FROM (SELECT *, try_cast(regexp_extract(message, '执行时间:[{WHITESPACE_CHARS}]*(\d+\.?\d*)', 1) AS DOUBLE) AS seconds FROM events)
WHERE logged_at >= {_WINDOW_START} AND logged_at < {AS_OF} AND log_stream IN (
    SELECT log_stream FROM events GROUP BY log_stream ORDER BY max(logged_at) DESC, log_stream LIMIT 5)"""

RUN_OUTCOMES = f"""
WITH {EVENTS_CTE},
numbered AS (
    SELECT *, count(*) FILTER (kind = 'start') OVER (PARTITION BY log_stream ORDER BY logged_at, event_id) AS run
    FROM events),
endings AS (
    FROM numbered WHERE kind IN ('success', 'failure')
    QUALIFY row_number() OVER (PARTITION BY log_stream, run ORDER BY logged_at, event_id) = 1)
SELECT starts.event_id AS start_event_id, log_stream, starts.logged_at AS started_at,
    coalesce(endings.kind, 'unfinished') AS outcome,
    (epoch_ms(endings.logged_at) - epoch_ms(starts.logged_at)) / 1e3 AS seconds, endings.total_jobs
FROM numbered AS starts LEFT JOIN endings USING (log_stream, run) WHERE starts.kind = 'start'"""

CRAWL_ERRORS = f"""
WITH {EVENTS_CTE}
SELECT found.company, found.reason, count(*) AS errors, count(DISTINCT log_stream) AS streams,
    count(DISTINCT logged_at::DATE) AS days, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM (SELECT *, regexp_extract(
          message, 'fetch failed company=([^{WHITESPACE_CHARS}]+) reason=([^{WHITESPACE_CHARS}]+)', ['company', 'reason']) AS found
      FROM events)
WHERE found.company <> '' GROUP BY ALL"""

FILE_INVENTORY = f"""
SELECT count(*) AS total_files, coalesce(sum(size_bytes), 0) / 1048576 AS total_size_mb,
    count(*) FILTER ({to_utc("last_modified")} > {_WINDOW_START}) AS files_last_24h,
    first(object_key ORDER BY last_modified DESC, object_key) AS latest_key,
    first(size_bytes ORDER BY last_modified DESC, object_key) / 1048576 AS latest_size_mb,
    {to_utc("max(last_modified)")} AS latest_modified
FROM lake_objects"""

KV_DECODE = f"""
SELECT item_id, attribute, text_value, CASE WHEN text_value IS NULL THEN try_cast(digits AS DOUBLE) END AS number_value
FROM (
    SELECT item_id, member.key AS attribute, {json_string("member.value", "$.S")} AS text_value,
        {json_string("member.value", "$.N")} AS digits
    FROM (SELECT item_id, {try_parse_json("item")} AS document FROM kv_records), json_each(document) AS member
    WHERE json_type(document) = 'OBJECT'
    QUALIFY member.id = max(member.id) OVER (PARTITION BY item_id, member.key))
WHERE text_value IS NOT NULL OR digits IS NOT NULL"""

TABLE_RECENCY = f"""
WITH {kv_postings_cte()}
SELECT count(*) AS total_items, count(*) FILTER (scraped_at > {_WINDOW_START}) AS items_last_24h,
    count(*) - count(scraped_at) AS without_time
FROM kv_postings"""

_QUALITY_SELECT = f"""
SELECT count(*) AS records,
    count(*) FILTER (list_has_all(json_keys(document), ['job_title', 'company_name', 'description']))
        AS complete_records,
    count(*) FILTER ({mentions("company_name", MONITOR_KEYWORDS)}) AS australian_jobs,
    coalesce(avg(coalesce(length(description), 0)), 0) AS avg_description_length,
    count(DISTINCT company_name) AS companies
FROM kv_postings"""

DATA_QUALITY = f"WITH {kv_postings_cte()} {_QUALITY_SELECT}"

QUALITY_SAMPLE = f"WITH {kv_postings_cte('(FROM kv_records ORDER BY md5(item_id::VARCHAR) LIMIT 100)')} {_QUALITY_SELECT}"


def _report_section(
    section: str, query: str, *columns: str, **formatted_exprs: str
) -> str:
    metric_exprs = {
        **{column: f"{column}::VARCHAR" for column in columns},
        **formatted_exprs,
    }
    return f"""SELECT '{section}' AS section, unnest({list(metric_exprs)}) AS metric,
    unnest([{", ".join(metric_exprs.values())}]) AS value
FROM ({query})"""


MONITORING_REPORT = "\nUNION ALL\n".join(
    [
        _report_section(
            "logs",
            LOG_HEALTH,
            "success_count",
            "error_count",
            "jobs_scraped",
            last_execution="strftime(last_execution, '%Y-%m-%d %H:%M:%S')",
        ),
        _report_section(
            "files",
            FILE_INVENTORY,
            "total_files",
            "files_last_24h",
            "latest_key",
            total_size_mb="printf('%.2f', total_size_mb)",
            latest_size_mb="printf('%.2f', latest_size_mb)",
        ),
        _report_section("table", TABLE_RECENCY, "total_items", "items_last_24h"),
        _report_section(
            "quality",
            DATA_QUALITY,
            "records",
            "complete_records",
            "australian_jobs",
            "companies",
            avg_description_length="round_even(avg_description_length, 0)::BIGINT::VARCHAR",
        ),
    ]
)

DAILY_HEALTH = f"""
WITH {EVENTS_CTE},
activity AS (
    SELECT logged_at::DATE AS day, kind FROM events
    UNION ALL SELECT {to_utc("last_modified")}::DATE, if(prefix(object_key, 'raw_data/'), 'file', NULL) FROM lake_objects
    UNION ALL SELECT {to_utc("processed_at")}::DATE, 'load' FROM job_profiles),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM activity)
SELECT day, count(*) FILTER (kind = 'start') AS starts, count(*) FILTER (kind = 'success') AS successes,
    count(*) FILTER (kind = 'failure') AS failures, count(*) FILTER (kind = 'file') AS raw_files,
    count(*) FILTER (kind = 'load') AS loaded_rows,
    CASE WHEN successes = 0 THEN 'no_success' WHEN raw_files = 0 THEN 'no_file' WHEN loaded_rows = 0 THEN 'no_load'
         WHEN failures > 0 THEN 'failures' END AS alert
FROM calendar LEFT JOIN activity USING (day) GROUP BY day"""
