"""DuckDB SQL for the expected output of each streaming job once all input has been processed."""

from jobwharf.queries.postings_sql import LATEST_POSTINGS
from jobwharf.queries.serving_sql import SERVING_UPSERT
from jobwharf.queries.sql_fragments import (
    EVENTS_CTE,
    LAKE_CTE,
    LINKS_CTE,
    MATCHES_SEARCH,
    PUSHES_CTE,
    SEARCHES_CTE,
    serving_columns,
    to_utc,
)

STREAM_LAKE_LOAD = rf"""
WITH {LAKE_CTE}
SELECT object_key,
    try_strptime(regexp_extract(object_key, '(\d{{8}}_\d{{6}})\.json$', 1), '%Y%m%d_%H%M%S') AS file_time,
    if(jobs IS NULL, 'unreadable', 'loaded') AS outcome, count(position) AS postings,
    count(DISTINCT company_name) AS companies, max(text_time) AS latest_scrape
FROM lake_files LEFT JOIN lake_postings USING (object_key, zone) WHERE zone = 'raw_data' GROUP BY ALL"""

STREAM_PUSH_INGEST = f"WITH {PUSHES_CTE} SELECT request_id, position, {serving_columns('received', 'seen_at')} FROM pushed"

STREAM_SERVING_MERGE = f"SELECT * EXCLUDE (action, profile_id) FROM ({SERVING_UPSERT})"

STREAM_CURRENT_POSTINGS = (
    f"SELECT * EXCLUDE (first_seen, sightings) FROM ({LATEST_POSTINGS})"
)

STREAM_POSTING_ALERTS = f"""
WITH {SEARCHES_CTE}
SELECT listing_id, job_url, {to_utc("min(landed_at)")} AS first_landed_at
FROM searches JOIN raw_postings ON {MATCHES_SEARCH}
WHERE is_valid AND company_pattern || location_pattern <> '' AND job_url <> '' GROUP BY ALL"""

STREAM_SERVING_COUNTS = f"""
SELECT CASE grouping(company_name, location) WHEN 1 THEN 'company' WHEN 2 THEN 'location' ELSE 'all' END AS dimension,
    coalesce(company_name, location) AS label, count(*) AS jobs, {to_utc("max(scraped_at)")} AS latest_scrape
FROM job_profiles GROUP BY GROUPING SETS ((company_name), (location), ())"""

STREAM_LOG_WINDOWS = f"""
WITH {EVENTS_CTE}
SELECT date_trunc('hour', logged_at) - to_hours(back) AS window_start, window_start + INTERVAL 24 HOURS AS window_end,
    count(*) FILTER (kind = 'start') AS starts, count(*) FILTER (kind = 'success') AS successes,
    count(*) FILTER (kind = 'failure') AS failures, coalesce(sum(total_jobs), 0)::BIGINT AS jobs_scraped
FROM (SELECT *, unnest(range(24)) AS back FROM events WHERE kind <> 'duration')
GROUP BY window_start"""

STREAM_RUN_ALERTS = f"""
WITH {EVENTS_CTE},
paired AS (
    SELECT *, logged_at + INTERVAL 900 SECONDS AS deadline, lead(logged_at) OVER log AS next_at,
        CASE WHEN next_at <= deadline THEN lead(kind) OVER log END AS ending
    FROM events WHERE kind <> 'duration' WINDOW log AS (PARTITION BY log_stream ORDER BY logged_at, event_id))
SELECT event_id AS start_event_id, log_stream, logged_at AS started_at,
    if(ending = 'failure', 'failed', 'timed_out') AS alert, if(ending = 'failure', next_at, deadline) AS alert_at
FROM paired WHERE kind = 'start' AND ending IS DISTINCT FROM 'success'"""

STREAM_LINK_PAGES = f"""
WITH {LINKS_CTE}
SELECT DISTINCT links.fetch_id AS board_fetch_id, posting.fetch_id AS posting_fetch_id, links.run_id,
    links.board AS company_path, target AS job_url,
    (epoch_us(posting.fetched_at) - epoch_us(links.fetched_at)) / 1e6 AS wait_seconds
FROM links JOIN fetches AS posting ON posting.run_id = links.run_id AND posting.url = target
WHERE links.board IS NOT NULL AND contains(href, '/job/') AND wait_seconds BETWEEN 0 AND 900"""
