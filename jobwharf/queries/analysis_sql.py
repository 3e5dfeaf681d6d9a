"""DuckDB SQL for the posting profile and trend queries."""

from jobwharf.queries.sql_fragments import (
    KEYWORDS,
    LAKE_CTE,
    LOCATION_LABEL,
    SEARCHED_TEXT,
    SIGHTINGS_CTE,
    TEXT_FIELDS,
    TEXT_COLUMNS_SQL,
    city,
    normalise_text,
    kv_postings_cte,
    mentions,
    strip,
    to_utc,
)


def _profile_sql(table: str, by: str = "") -> str:
    """Build the profiling query for ``table``. ``by`` is empty, or a grouping column followed by a comma."""
    return f"""
SELECT {by} 'overview' AS section, unnest([1, 2]) AS rank, unnest(['total_jobs', 'unique_companies']) AS label,
    unnest(figures) AS cnt
FROM (SELECT {by} [count(*), count(DISTINCT company_name)] AS figures FROM {table} GROUP BY ALL)
UNION ALL
SELECT {by} section, row_number() OVER (PARTITION BY {by} section ORDER BY count(*) DESC, label)::INTEGER AS place,
    label, count(*)
FROM (SELECT {by} unnest(['companies', 'titles', 'departments', 'teams', 'locations', 'scrape_times']) AS section,
          unnest([company_name, job_title, department, team, {LOCATION_LABEL}, scraped_at]) AS label
      FROM {table})
WHERE label IS NOT NULL GROUP BY {by} section, label
QUALIFY place <= if(section = 'scrape_times', 5, 10)"""


ANALYSIS_REPORT = _profile_sql("raw_postings")

_PROFILED_COLUMNS = "company_name, job_title, department, team, location, scraped_at::DATE::VARCHAR AS scraped_at"

SOURCE_ANALYSIS_REPORTS = f"""
WITH {LAKE_CTE}, {kv_postings_cte()},
postings AS (SELECT zone AS source, {_PROFILED_COLUMNS} FROM lake_postings UNION ALL SELECT 'kv', {_PROFILED_COLUMNS} FROM kv_postings)
{_profile_sql("postings", by="source,")}"""

CHART_FRAMES = f"""
SELECT chart, rank, label, cnt, CASE WHEN chart = 'locations' THEN ((2000 * cnt + shown) // (2 * shown)) / 10 END AS pct
FROM (SELECT *, section AS chart, sum(cnt) OVER (PARTITION BY section) AS shown
      FROM ({ANALYSIS_REPORT})
      WHERE section IN ('companies', 'titles', 'departments') OR section = 'locations' AND rank <= 8)"""


def _most_frequent_sql(expr: str) -> str:
    return f"""(SELECT {expr} AS value FROM raw_postings
        WHERE raw_postings.company_name = companies.company_name AND value <> ''
        GROUP BY value ORDER BY count(*) DESC, value LIMIT 1)"""


COMPANY_PROFILES = f"""
SELECT *, {_most_frequent_sql("job_title")} AS top_title, {_most_frequent_sql("department")} AS top_department,
    {_most_frequent_sql(LOCATION_LABEL)} AS top_location
FROM (SELECT company_name, count(*) AS postings, count(*) / sum(count(*)) OVER () AS share,
          count(DISTINCT nullif(job_url, '')) AS urls
      FROM raw_postings WHERE company_name IS NOT NULL GROUP BY company_name) AS companies"""

COMPANY_PREVIEW = f"""
SELECT company_name, row_number() OVER (
        PARTITION BY company_name ORDER BY scraped_at, job_url, job_title, location, department, team, preview
    )::INTEGER AS rank, * EXCLUDE (company_name, scraped_at)
FROM (SELECT company_name, scraped_at, coalesce(COLUMNS('^(job_url|job_title|location|department|team)$'), 'N/A'),
          coalesce(description, 'N/A')[:200] || '...' AS preview
      FROM raw_postings_b WHERE {mentions(SEARCHED_TEXT, KEYWORDS)})
QUALIFY rank <= 2"""

FIELD_COMPLETENESS = f"""
SELECT day, field, count(*) - count(value) AS missing, count(*) FILTER ({strip("value")} = '') AS blank,
    count(*) FILTER ({strip("value")} <> '') AS filled, coalesce(sum(length(value)), 0) / count(*) AS avg_length,
    coalesce(max(length(value)), 0)::INTEGER AS max_length
FROM (SELECT {to_utc("landed_at")}::DATE AS day, unnest({list(TEXT_FIELDS)}) AS field, unnest([{TEXT_COLUMNS_SQL}]) AS value
      FROM raw_postings)
GROUP BY day, field"""

MONTHLY_CITY_TITLES = f"""
WITH {SIGHTINGS_CTE},
counts AS (
    SELECT date_trunc('month', day)::DATE AS month, {city("location")} AS city, {normalise_text("job_title")} AS title,
        count(DISTINCT job_url) AS jobs
    FROM sightings GROUP BY ALL)
SELECT month, city, row_number() OVER (PARTITION BY month, city ORDER BY jobs DESC, title)::INTEGER AS rank, title, jobs
FROM counts WHERE month IS NOT NULL AND city IS NOT NULL AND title <> '' QUALIFY rank <= 10"""

WEEKLY_HIRING_TREND = f"""
WITH {SIGHTINGS_CTE},
firsts AS (
    FROM sightings WHERE seen_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY seen_at, record_id) = 1),
counts AS (
    SELECT date_trunc('week', day)::DATE AS week, {normalise_text("coalesce(department, '')")} AS department, count(*) AS new_jobs
    FROM firsts GROUP BY 1, 2)
SELECT counts.*, counts.new_jobs - coalesce(earlier.new_jobs, 0) AS change,
    counts.new_jobs / sum(counts.new_jobs) OVER (PARTITION BY counts.week) AS share
FROM counts LEFT JOIN counts AS earlier ON earlier.department = counts.department AND earlier.week = counts.week - 7"""

OPEN_POSTINGS_DAILY = f"""
WITH {SIGHTINGS_CTE},
spans AS (
    SELECT min(day) AS first_day, max(day) AS last_day,
        last(coalesce({city("location")}, 'Other') ORDER BY seen_at, record_id) AS city
    FROM sightings WHERE seen_at IS NOT NULL GROUP BY job_url)
SELECT day, city, count(*) AS open_jobs, count(*) FILTER (day = first_day) AS new_jobs,
    count(*) FILTER (day = last_day) AS ending_jobs
FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM spans)
GROUP BY day, city"""
