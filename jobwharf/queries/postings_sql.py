"""DuckDB SQL for the queries that classify, transform and track postings."""

from jobwharf.queries.sql_fragments import (
    AS_OF,
    CLASSIFIED_CTE,
    KEYWORDS,
    MONITOR_KEYWORDS,
    SEARCHED_TEXT,
    SIGHTINGS_CTE,
    TEXT_COLUMNS_SQL,
    parse_epoch_time,
    normalise_text,
    parse_iso_time,
    mentions,
    serving_columns,
    strip,
)

AUSTRALIAN_COMPANY = f"""
WITH {CLASSIFIED_CTE}
SELECT record_id, company_name, company_path, reason, reason IN ('known', 'keyword') AS is_australian
FROM classified"""

_MATCHED_KEYWORDS = rf"list_sort(list_intersect(regexp_extract_all(lower({SEARCHED_TEXT}), '[\pL\pN]+'), {KEYWORDS}))"

AUSTRALIAN_JOB = f"""
SELECT job_url, company_name, location, {mentions(SEARCHED_TEXT, KEYWORDS)} AS is_australian,
    len(words) > 0 AS by_word, words
FROM (SELECT *, {_MATCHED_KEYWORDS} AS words FROM raw_postings_b)"""

KEYWORD_HITS = f"""
WITH terms AS (SELECT slug AS term FROM known_companies UNION SELECT unnest({KEYWORDS})),
hits AS (
    SELECT term, company_name, count(*) OVER (PARTITION BY line) AS terms_hit
    FROM (SELECT *, row_number() OVER () AS line FROM raw_postings WHERE company_name <> '')
    JOIN terms ON contains(lower(company_name), term) OR contains(lower(company_path), term))
SELECT term, if(term IN (SELECT slug FROM known_companies), 'known', 'keyword') AS kind,
    count(company_name) AS postings, count(DISTINCT company_name) AS companies, count(*) FILTER (terms_hit = 1) AS sole
FROM terms LEFT JOIN hits USING (term) GROUP BY term"""

PROSE_MENTIONS = f"""
WITH postings AS (SELECT *, row_number() OVER () AS line FROM raw_postings),
cells AS (
    SELECT line, field, coalesce({normalise_text("value")}, '') AS term
    FROM postings UNPIVOT INCLUDE NULLS (value FOR field IN (job_title, company_name, location, department, team))),
vocabulary AS (SELECT field, term, count(*) AS stated FROM cells WHERE term <> '' GROUP BY field, term),
prose AS (SELECT line, lower(unnest([description, requirements, benefits])) AS text FROM postings),
hits AS (SELECT DISTINCT line, field, term FROM prose JOIN vocabulary ON contains(text, term)),
mentions AS (SELECT field, hits.term, cells.term AS own FROM hits JOIN cells USING (line, field))
SELECT field, term, stated, count(own) AS mentioned, count(*) FILTER (own = '') AS fillable
FROM vocabulary LEFT JOIN mentions USING (field, term) GROUP BY field, term, stated"""

CLASSIFIER_AGREEMENT = f"""
WITH {CLASSIFIED_CTE}
SELECT reason IN ('known', 'keyword') AS by_company, {mentions(SEARCHED_TEXT, KEYWORDS)} AS by_text,
    {mentions("company_name", MONITOR_KEYWORDS)} AS by_monitor,
    count(*) AS postings, count(DISTINCT company_path) AS companies
FROM classified GROUP BY ALL"""

RULE_ACCURACY = f"""
WITH {CLASSIFIED_CTE},
last_records AS (FROM classified QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY record_id DESC) = 1),
verdicts AS (
    SELECT is_australian, unnest(['company', 'text', 'word', 'monitor']) AS rule,
        unnest([reason IN ('known', 'keyword'), {mentions(SEARCHED_TEXT, KEYWORDS)}, len({_MATCHED_KEYWORDS}) > 0,
                {mentions("company_name", MONITOR_KEYWORDS)}]) AS verdict
    FROM last_records JOIN region_labels USING (job_url) WHERE is_australian IS NOT NULL)
SELECT rule, count(*) AS urls, count(*) FILTER (verdict AND is_australian) AS hits,
    count(*) FILTER (verdict AND NOT is_australian) AS false_hits,
    count(*) FILTER (is_australian AND NOT verdict) AS misses,
    hits / nullif(hits + false_hits, 0) AS precision, hits / nullif(hits + misses, 0) AS recall
FROM verdicts GROUP BY rule"""

COMPANY_RUN_COUNTS = f"""
WITH {CLASSIFIED_CTE}
SELECT CASE grouping(run_id, company_path) WHEN 0 THEN 'company' WHEN 1 THEN 'run' ELSE 'all' END AS scope,
    run_id, company_path, count(*) AS total_jobs, count(*) FILTER (reason IN ('known', 'keyword')) AS australian_jobs
FROM classified GROUP BY ROLLUP (run_id, company_path)"""

NORMALISE_POSTINGS = f"""
SELECT record_id, {serving_columns(AS_OF, f"if(scraped_at IS NULL, {AS_OF}, {parse_iso_time('scraped_at')})")}
FROM raw_postings"""

UNIFY_POSTINGS = f"""
SELECT 'a' AS crawler, {TEXT_COLUMNS_SQL}, {parse_iso_time("scraped_at")} AS scraped_at FROM raw_postings
UNION ALL
SELECT 'b', {TEXT_COLUMNS_SQL}, {parse_epoch_time("scraped_at")}
FROM (SELECT *, '' AS company_path, '' AS requirements, '' AS benefits FROM raw_postings_b)"""


def _field_matches(field: str) -> str:
    a, b = (strip(f"coalesce({alias}.{field}, '')") for alias in "ab")
    return f"bool_or({a} = {b}) FILTER (a.job_url = b.job_url)"


CRAWLER_AGREEMENT = f"""
WITH {SIGHTINGS_CTE},
a AS (FROM sightings
      QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY seen_at DESC NULLS LAST, record_id DESC) = 1),
b AS (FROM raw_postings_b WHERE job_url <> '' QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY job_url))
SELECT coalesce(a.job_url, b.job_url) AS job_url,
    CASE WHEN b.job_url IS NULL THEN 'a' WHEN a.job_url IS NULL THEN 'b' ELSE 'both' END AS seen_by,
    {_field_matches("job_title")} AS same_title, {_field_matches("company_name")} AS same_company,
    {_field_matches("location")} AS same_location, {_field_matches("department")} AS same_department
FROM a FULL JOIN b ON a.job_url = b.job_url GROUP BY 1, 2"""

LATEST_POSTINGS = f"""
WITH {SIGHTINGS_CTE}
SELECT job_url, record_id, job_title, company_name, company_path, location, department, team, description,
    requirements, benefits, seen_at AS scraped_at,
    min(seen_at) OVER url AS first_seen, count(DISTINCT record_id) OVER url AS sightings
FROM sightings WINDOW url AS (PARTITION BY job_url)
QUALIFY row_number() OVER (url ORDER BY seen_at DESC NULLS LAST, record_id DESC) = 1"""

POSTING_VERSIONS = f"""
WITH {SIGHTINGS_CTE},
seen AS (
    SELECT DISTINCT job_url, record_id, seen_at,
        [coalesce(job_title, ''), coalesce(location, ''), coalesce(description, '')] AS content
    FROM sightings WHERE seen_at IS NOT NULL),
flagged AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY job_url ORDER BY seen_at, record_id) AS changed
    FROM seen),
numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY job_url ORDER BY seen_at, record_id)::INTEGER AS version
    FROM flagged)
SELECT job_url, version, content[1] AS job_title, content[2] AS location,
    length(content[3])::INTEGER AS description_length, count(*) AS sightings, min(seen_at) AS valid_from,
    lead(min(seen_at)) OVER (PARTITION BY job_url ORDER BY version) AS valid_to
FROM numbered GROUP BY job_url, version, content"""

_LISTINGS_CTE = f"""{SIGHTINGS_CTE},
listings AS (SELECT DISTINCT company_path, job_url, day FROM sightings WHERE company_path <> '' AND day IS NOT NULL),
crawls AS (SELECT company_path AS board, day, list(job_url) AS urls FROM listings GROUP BY ALL)"""

POSTING_LIFETIMES = f"""
WITH {_LISTINGS_CTE},
spans AS (
    SELECT company_path, job_url, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days_seen
    FROM listings GROUP BY ALL)
SELECT spans.*, (last_day - first_day + 1)::INTEGER AS days_open,
    count(*) FILTER (day BETWEEN first_day AND last_day AND NOT list_contains(urls, job_url))::INTEGER AS missed,
    min(day) FILTER (day > last_day) AS closed_on, if(closed_on IS NULL, 'active', 'closed') AS status
FROM spans JOIN crawls ON board = company_path
GROUP BY company_path, job_url, first_day, last_day, days_seen"""

BOARD_CHANGES = f"""
WITH {_LISTINGS_CTE}
SELECT board AS company_path, day, previous_day, len(urls) AS listed,
    len(urls) - len(list_intersect(urls, earlier)) AS opened,
    len(earlier) - len(list_intersect(urls, earlier)) AS closed
FROM (SELECT *, lag(day) OVER days AS previous_day, coalesce(lag(urls) OVER days, []) AS earlier
      FROM crawls WINDOW days AS (PARTITION BY board ORDER BY day))"""

BOARD_FRESHNESS = f"""
WITH boards AS (
    SELECT company_path FROM raw_postings WHERE company_path <> '' UNION SELECT slug FROM known_companies),
crawls AS (
    SELECT *, day - lag(day) OVER (PARTITION BY company_path ORDER BY day) AS gap
    FROM (SELECT DISTINCT company_path, {parse_iso_time("scraped_at")}::DATE AS day FROM raw_postings))
SELECT company_path, company_path IN (SELECT slug FROM known_companies) AS is_known,
    count(day)::INTEGER AS crawl_days, max(day) AS last_day, ({AS_OF}::DATE - max(day))::INTEGER AS days_since,
    max(gap)::INTEGER AS longest_gap
FROM boards LEFT JOIN crawls USING (company_path) GROUP BY company_path"""

REPOSTED_JOBS = f"""
WITH {SIGHTINGS_CTE},
adverts AS (
    SELECT job_url, seen_at, day,
        [{normalise_text("coalesce(text, '')")} FOR text IN [company_name, job_title, description, location]] AS job
    FROM sightings WHERE seen_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY seen_at, record_id) = 1)
SELECT job_url, first(job_url) OVER oldest AS original_url, seen_at AS first_seen,
    (day - first(day) OVER oldest)::INTEGER AS days_later, count(*) OVER (PARTITION BY job) AS urls
FROM adverts WHERE NOT list_contains(job[1:3], '')
WINDOW oldest AS (PARTITION BY job ORDER BY seen_at, job_url)
QUALIFY job_url <> original_url"""

COMPANY_ALIAS_GROUPS = f"""
WITH RECURSIVE boards AS (
    SELECT DISTINCT company_path, nullif({normalise_text("company_name")}, '') AS name
    FROM raw_postings WHERE company_path <> ''),
members(company_path, group_path) USING KEY (company_path) AS (
    SELECT DISTINCT company_path, company_path FROM boards
    UNION ALL
    SELECT company_path, min(offer)
    FROM (SELECT name, min(group_path) AS offer FROM members JOIN boards USING (company_path) GROUP BY name)
    JOIN boards USING (name) JOIN recurring.members AS held USING (company_path)
    WHERE offer < held.group_path GROUP BY company_path),
totals AS (
    SELECT group_path, count(DISTINCT company_path) AS boards, count(DISTINCT nullif(job_url, '')) AS urls
    FROM members JOIN raw_postings USING (company_path) GROUP BY group_path)
SELECT company_path, group_path, boards, urls FROM members JOIN totals USING (group_path)"""
