"""DuckDB SQL for the queries that write, read and maintain the lake."""

from jobwharf.queries.sql_fragments import (
    AS_OF,
    CLASSIFIED_CTE,
    LAKE_CTE,
    TEXT_COLUMNS_SQL,
    serving_columns,
    to_utc,
)

LAKE_SPLIT_WRITE = f"""
WITH {CLASSIFIED_CTE},
runs AS (
    SELECT run_id, {to_utc("max(landed_at)")} AS scraped_at, count(*) AS total_jobs,
        count(*) FILTER (reason IN ('known', 'keyword')) AS australian_jobs,
        list_sort(list_distinct(list(company_path))) AS companies_processed
    FROM classified GROUP BY run_id)
SELECT run_id, 'raw_data' AS zone, * EXCLUDE (run_id) FROM runs
UNION ALL
SELECT run_id, 'australian_jobs', scraped_at, australian_jobs, NULL, NULL FROM runs WHERE australian_jobs > 0"""

PUSH_DOCUMENTS = f"""
WITH {CLASSIFIED_CTE}
SELECT run_id, ((place + 19) // 20)::INTEGER AS chunk, 'jobsprofiles' AS table_name, count(*) AS postings,
    min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY record_id) AS place FROM australian)
GROUP BY run_id, chunk"""

LAKE_LOAD = (
    f"WITH {LAKE_CTE} SELECT * EXCLUDE (text_time, is_undated) FROM lake_postings"
)

_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]|\\.)*"?|[^"\[\]{}]+|.'
_OPENS = "token IN ('[', '{')"
_CLOSES = "token IN (']', '}')"

_SALVAGED_CTE = f"""{LAKE_CTE},
refused AS (SELECT object_key, zone, body FROM lake_files JOIN lake_objects USING (object_key) WHERE jobs IS NULL),
tokens AS (
    SELECT *, sum(({_OPENS})::INTEGER - ({_CLOSES})::INTEGER) OVER (PARTITION BY object_key ORDER BY place) AS depth
    FROM (SELECT object_key, zone, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
          FROM (SELECT *, regexp_extract_all(body, '{_JSON_TOKEN_PATTERN}') AS parts FROM refused))),
ends AS (
    SELECT object_key, max(place) FILTER ({_CLOSES} AND depth BETWEEN 1 AND if(zone = 'exports', 1, 2)) AS last_place,
        arg_max(token, place) FILTER ({_OPENS} AND depth = 2) AS opener
    FROM tokens GROUP BY object_key HAVING NOT bool_or({_CLOSES} AND depth = 0)),
mended AS (
    SELECT object_key, string_agg(token, '' ORDER BY place)
        || if(arg_max(depth, place) = 2, if(opener = '[', ']', '}}'), '') || if(zone = 'exports', ']', '}}') AS body
    FROM tokens JOIN ends USING (object_key) WHERE place <= last_place GROUP BY object_key, zone, opener),
recovered AS (WITH lake_objects AS (FROM mended), {LAKE_CTE} SELECT * EXCLUDE (text_time, is_undated) FROM lake_postings),
salvaged AS (
    SELECT *, NOT EXISTS (FROM lake_postings WHERE job_url = recovered.job_url AND job_url <> '') AS is_only_copy
    FROM recovered)"""

LAKE_SALVAGE = f"WITH {_SALVAGED_CTE} FROM salvaged"

LAKE_DAMAGE = f"""
WITH {_SALVAGED_CTE}
SELECT object_key, strlen(body) AS size_bytes,
    CASE WHEN count(position) > 0 THEN 'salvaged' WHEN body = '' THEN 'empty' ELSE 'lost' END AS outcome,
    count(position) AS postings, count(*) FILTER (is_only_copy) AS only_copies
FROM refused LEFT JOIN salvaged USING (object_key) GROUP BY object_key, body"""

LAKE_COMPACTION = f"""
WITH {LAKE_CTE}
SELECT zone, date_trunc('month', {to_utc("last_modified")})::DATE AS month,
    row_number() OVER (PARTITION BY zone, month ORDER BY object_key, lake_postings.position) - 1 AS position,
    object_key AS source_key, lake_postings.position AS source_position, {TEXT_COLUMNS_SQL}, scraped_at
FROM lake_postings JOIN lake_objects USING (object_key)"""

LAKE_REPLAY = f"""
WITH {LAKE_CTE},
raw_postings AS (FROM lake_postings WHERE zone = 'raw_data'),
{CLASSIFIED_CTE}
SELECT object_key, position, {serving_columns(AS_OF, f"if(is_undated, {AS_OF}, scraped_at)")},
    NOT EXISTS (
        FROM lake_postings AS twin
        WHERE twin.object_key = 'australian_jobs' || australian.object_key[9:]
            AND coalesce(twin.job_url, '') = coalesce(australian.job_url, '')) AS newly_curated
FROM australian"""


def _header_count(field: str) -> str:
    is_integer = f"json_type(raw.document, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN raw.jobs IS NOT NULL AND {is_integer} THEN (raw.document ->> '$.{field}')::BIGINT END"


LAKE_HEADER_AUDIT = f"""
WITH {LAKE_CTE}
SELECT *, CASE WHEN jobs IS NULL THEN 'unreadable' WHEN header_jobs IS DISTINCT FROM jobs THEN 'wrong_total'
    WHEN coalesce(header_australian <> curated_jobs, true) THEN 'curated_mismatch' ELSE 'ok' END AS verdict
FROM (
    SELECT raw.object_key, {_header_count("total_jobs")} AS header_jobs, len(raw.jobs) AS jobs,
        {_header_count("australian_jobs")} AS header_australian,
        if(twin.object_key IS NULL, 0, len(twin.jobs)) AS curated_jobs
    FROM lake_files AS raw LEFT JOIN lake_files AS twin ON twin.object_key = 'australian_jobs' || raw.object_key[9:]
    WHERE raw.zone = 'raw_data')"""

LAKE_RETENTION = f"""
SELECT object_key, size_bytes, floor((epoch_us({AS_OF}) - epoch_us(last_modified)) / 86400e6)::INTEGER AS age_days,
    {to_utc("last_modified")} < {AS_OF} - INTERVAL 365 DAYS AS expired
FROM lake_objects"""

LAKE_HOUSEKEEPING = f"""
WITH {LAKE_CTE},
files AS (
    SELECT object_key, if(contains(object_key, '/'), split_part(object_key, '/', 1), '') AS folder,
        date_trunc('month', {to_utc("last_modified")})::DATE AS month, strlen(body) AS bytes,
        {to_utc("last_modified")} < {AS_OF} - INTERVAL 365 DAYS AS expired,
        (SELECT count(*) FROM lake_postings WHERE object_key = lake_objects.object_key) AS postings
    FROM lake_objects),
urls AS (SELECT folder, month, expired, job_url FROM lake_postings JOIN files USING (object_key) WHERE job_url <> ''),
lost AS (
    SELECT folder, month, count(DISTINCT job_url) AS urls FROM urls
    WHERE expired AND job_url NOT IN (SELECT job_url FROM urls WHERE NOT expired) GROUP BY folder, month)
SELECT folder, month, count(*) FILTER (expired) AS deleted_files, sum(if(expired, bytes, 0))::BIGINT AS freed_bytes,
    sum(if(expired, postings, 0))::BIGINT AS purged_postings, coalesce(max(lost.urls), 0) AS lost_urls,
    count(*) FILTER (NOT expired) AS kept_files, sum(if(expired, 0, postings))::BIGINT AS kept_postings
FROM files LEFT JOIN lost USING (folder, month) GROUP BY folder, month"""
