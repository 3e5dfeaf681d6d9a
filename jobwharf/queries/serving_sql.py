"""DuckDB SQL for the queries that load, read and maintain the serving table."""

from jobwharf.queries.sql_fragments import (
    AS_OF,
    LAKE_CTE,
    MATCHES_SEARCH,
    PUSHES_CTE,
    SEARCHES_CTE,
    TEXT_COLUMNS_SQL,
    to_utc,
)

_NEWEST_FIRST = "ORDER BY scraped_at DESC NULLS LAST, profile_id"


def _page_query(condition: str, skip: int) -> str:
    return f"""
SELECT position, job_id, {TEXT_COLUMNS_SQL}, source, {to_utc("scraped_at")} AS scraped_at, {to_utc("processed_at")} AS processed_at,
    country, status, city, count(*) OVER () AS page_count, total
FROM (SELECT *, row_number() OVER ({_NEWEST_FIRST}) AS position, count(*) OVER () AS total
      FROM job_profiles WHERE {condition})
WHERE position BETWEEN {skip} + 1 AND {skip} + 50"""


SERVING_PAGE = _page_query("true", skip=0)

FILTERED_PAGE = _page_query(
    "regexp_matches(company_name, 'group|labs', 'i') AND regexp_matches(location, 'sydney|melbourne', 'i')",
    skip=2,
)

LISTING_BATCH = rf"""
WITH {SEARCHES_CTE},
asked AS (
    SELECT *, if(regexp_full_match(limit_arg, '[+-]?\d+'), limit_arg, '50')::HUGEINT AS page_limit,
        if(regexp_full_match(skip_arg, '[+-]?\d+'), skip_arg, '0')::HUGEINT AS skip,
        is_valid AND page_limit >= 0 AND skip >= 0 AS is_ok
    FROM searches),
matches AS (
    SELECT listing_id, profile_id, job_url, row_number() OVER (PARTITION BY listing_id {_NEWEST_FIRST}) AS position
    FROM asked JOIN job_profiles ON {MATCHES_SEARCH} WHERE is_ok)
SELECT asked.listing_id, coalesce(position, 0) AS position, if(is_ok, 'ok', 'refused') AS outcome, profile_id, job_url,
    CASE WHEN is_ok THEN (SELECT count(*) FROM matches WHERE matches.listing_id = asked.listing_id) END AS total
FROM asked LEFT JOIN matches AS page
    ON page.listing_id = asked.listing_id AND position > skip AND (page_limit = 0 OR position <= skip + page_limit)"""

SEARCH_REACH = f"""
WITH {SEARCHES_CTE},
matches AS (
    SELECT listing_id, profile_id, company_name, location, scraped_at
    FROM searches JOIN job_profiles ON {MATCHES_SEARCH} WHERE is_valid)
SELECT listing_id, count(profile_id) AS profiles, count(DISTINCT company_name) AS companies,
    count(DISTINCT location) AS locations, {to_utc("max(scraped_at)")} AS latest_scrape
FROM searches LEFT JOIN matches USING (listing_id) WHERE is_valid GROUP BY listing_id"""

SERVING_STATS = f"""
WITH counts AS (
    SELECT 'company' AS dimension, company_name AS label, count(*) AS jobs FROM job_profiles GROUP BY company_name
    UNION ALL
    SELECT 'location', location, count(*) FROM job_profiles GROUP BY location)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY jobs DESC, label NULLS LAST)::INTEGER AS rank,
    label, jobs, (SELECT count(*) FROM job_profiles) AS total_jobs,
    (SELECT count(*) FROM counts WHERE dimension = 'company') AS total_companies,
    (SELECT count(*) FROM counts WHERE dimension = 'location') AS total_locations,
    (SELECT {to_utc("max(scraped_at)")} FROM job_profiles) AS latest_scrape
FROM counts QUALIFY rank <= 10"""

JOB_ID_COLLISIONS = """
SELECT job_id, count(*) AS profiles, count(DISTINCT nullif(job_url, '')) AS urls, min(profile_id) AS first_profile_id,
    if(urls > 1, 'different_jobs', 'same_job') AS kind
FROM job_profiles GROUP BY job_id HAVING profiles > 1"""

SERVING_EXPORT_PAGES = f"""
SELECT profile_id, row_number() OVER ({_NEWEST_FIRST}) AS position, (position + 49) // 50 AS page, job_url,
    {to_utc("scraped_at")} AS scraped_at
FROM job_profiles"""

SERVING_TABLE_LAYOUT = f"""
SELECT {to_utc("scraped_at")}::DATE AS scrape_date, count(*) AS jobs, count(DISTINCT company_name) AS companies,
    count(DISTINCT location) AS locations, {to_utc("max(scraped_at)")} AS latest_scrape
FROM job_profiles GROUP BY scrape_date"""

SERVING_NEWEST_INDEX = f"""
WITH members AS (
    SELECT *, CASE dimension WHEN 'company' THEN company_name WHEN 'location' THEN location END AS label
    FROM (SELECT *, unnest(['all', 'company', 'location']) AS dimension FROM job_profiles))
SELECT dimension, label, row_number() OVER (PARTITION BY dimension, label {_NEWEST_FIRST})::INTEGER AS position,
    profile_id, job_title, company_name, location, job_url, {to_utc("scraped_at")} AS scraped_at,
    count(*) OVER (PARTITION BY dimension, label) AS total
FROM members QUALIFY position <= 50"""

PUSH_INGEST = f"""
WITH {PUSHES_CTE}
SELECT request_id, outcome, len([e FOR e IN elements IF json_type(e) = 'OBJECT']) AS inserted,
    len(elements) - inserted AS quarantined
FROM requests"""

PUSH_REJECTIONS = f"""
WITH {PUSHES_CTE}
SELECT request_id, NULL::INTEGER AS position, outcome AS reason, body AS content
FROM requests JOIN push_requests USING (request_id) WHERE outcome <> 'ok'
UNION ALL
SELECT request_id, (place - 1)::INTEGER, 'not_object', coalesce(element::VARCHAR, 'null')
FROM (SELECT request_id, unnest(elements) AS element, generate_subscripts(elements, 1) AS place FROM requests)
WHERE json_type(element) IS DISTINCT FROM 'OBJECT'"""

SERVING_UPSERT = f"""
WITH {PUSHES_CTE},
versions AS (
    SELECT job_url, job_title, company_name, location, {to_utc("scraped_at")} AS seen_at, profile_id,
        NULL::BIGINT AS request_id, 0 AS position
    FROM job_profiles
    UNION ALL
    SELECT job_url, coalesce(job_title, ''), coalesce(company_name, ''), coalesce(location, ''), seen_at, NULL,
        request_id, position
    FROM pushed),
survivors AS (
    FROM versions WHERE job_url <> '' QUALIFY row_number() OVER (
        PARTITION BY job_url
        ORDER BY seen_at DESC NULLS LAST, profile_id DESC NULLS LAST, request_id DESC, position DESC) = 1),
stored_ids AS (
    SELECT job_url, first(profile_id ORDER BY scraped_at DESC NULLS LAST, profile_id DESC) AS stored_id
    FROM job_profiles GROUP BY job_url)
SELECT job_url,
    CASE WHEN stored_id IS NULL THEN 'inserted' WHEN request_id IS NULL THEN 'kept' ELSE 'updated' END AS action,
    job_title, company_name, location, seen_at AS scraped_at, stored_id AS profile_id, request_id
FROM survivors LEFT JOIN stored_ids USING (job_url)"""

SERVING_WEEKLY_MERGE = f"""
WITH {PUSHES_CTE},
versions AS (
    SELECT job_url, {to_utc("scraped_at")} AS seen_at, true AS is_early FROM job_profiles
    UNION ALL
    SELECT job_url, seen_at, received < {AS_OF} - INTERVAL 7 DAYS FROM pushed),
urls AS (
    SELECT bool_or(is_early) AS was_stored, max(seen_at) FILTER (is_early) AS old_time, max(seen_at) AS new_time,
        NOT was_stored OR old_time IS DISTINCT FROM new_time AS changed
    FROM versions WHERE job_url <> '' GROUP BY job_url)
SELECT date_trunc('month', seen_at)::DATE AS scrape_month, count(*) FILTER (is_old) AS rows_before,
    count(*) FILTER (NOT is_old) AS rows_after, bool_or(changed) AS rewritten
FROM (SELECT old_time AS seen_at, true AS is_old, changed FROM urls WHERE was_stored
      UNION ALL
      SELECT new_time, false, changed FROM urls)
GROUP BY scrape_month"""

SERVING_BACKFILL = f"""
WITH {LAKE_CTE}
SELECT job_url, text_time AS scraped_at, min(object_key) AS object_key, count(DISTINCT object_key) AS files,
    first(coalesce(job_title, '') ORDER BY object_key, position) AS job_title,
    first(coalesce(company_name, '') ORDER BY object_key, position) AS company_name
FROM lake_postings
WHERE zone = 'australian_jobs' AND job_url <> '' AND text_time IS NOT NULL AND NOT EXISTS (
    FROM job_profiles AS profile
    WHERE profile.job_url = lake_postings.job_url AND {to_utc("profile.scraped_at")} = text_time)
GROUP BY job_url, text_time"""
