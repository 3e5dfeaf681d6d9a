"""DuckDB SQL for the crawl queries whose page parsing can be expressed in SQL."""

from jobwharf.queries.sql_fragments import (
    HOST,
    LINKS_CTE,
    json_string,
    to_utc,
    try_parse_json,
)

PAGE_LINKS = f"""
WITH {LINKS_CTE}
SELECT fetch_id, position, href, target,
    CASE WHEN contains(href, '/job/') THEN 'job' WHEN slug IS NOT NULL THEN 'company' ELSE 'other' END AS kind
FROM links"""

COMPANY_UNIVERSE = f"""
WITH {LINKS_CTE},
linked AS (
    SELECT slug, count(DISTINCT run_id) AS runs, min(fetched_at) AS earliest, max(fetched_at) AS latest
    FROM links WHERE url = '{HOST}' AND slug IS NOT NULL GROUP BY slug)
SELECT slug, known.slug IS NULL AS is_new, coalesce(runs, 0) AS runs,
    {to_utc("earliest")} AS first_seen, {to_utc("latest")} AS last_seen
FROM linked FULL JOIN known_companies AS known USING (slug)"""

CRAWL_BATCHES = f"""
SELECT slug, row_number() OVER (ORDER BY slug) AS position, (position + 14) // 15 AS batch
FROM ({COMPANY_UNIVERSE})"""

DIRECTORY_SLUGS = f"""
WITH {LINKS_CTE},
directories AS (
    SELECT run_id, json_extract(document, '$[*]') AS entries
    FROM (SELECT run_id, {try_parse_json("body")} AS document FROM fetches WHERE is_page AND url = '{HOST}/api/companies')
    WHERE json_type(document) = 'ARRAY' AND len([e FOR e IN entries IF json_type(e) = 'OBJECT']) = len(entries))
SELECT run_id, {json_string("entry", "$.slug")} AS slug, 'directory' AS origin, count(*) AS listed
FROM (SELECT run_id, unnest(entries) AS entry FROM directories) WHERE slug <> '' GROUP BY ALL
UNION ALL
SELECT DISTINCT run_id, slug, 'home', 1 FROM links
WHERE is_page AND url = '{HOST}' AND length(slug) > 1 AND run_id NOT IN (SELECT run_id FROM directories)"""

JOB_LINK_OUTCOMES = f"""
WITH {LINKS_CTE},
targets AS (
    SELECT run_id, board, target, count(*) AS repeats,
        (SELECT min(CASE WHEN status = 200 THEN 1 WHEN status BETWEEN 300 AND 399 THEN 2 ELSE 3 END)
         FROM crawl_pages AS tried WHERE tried.run_id = links.run_id AND tried.url = links.target) AS best
    FROM links WHERE is_page AND contains(href, '/job/') GROUP BY run_id, board, target)
SELECT run_id, board AS slug, coalesce(sum(repeats), 0)::BIGINT AS links, count(target) AS targets,
    count(*) FILTER (best = 1) AS fetched, count(*) FILTER (best = 2) AS redirected,
    count(*) FILTER (best = 3) AS failed, count(target) FILTER (best IS NULL) AS missing
FROM fetches LEFT JOIN targets USING (run_id, board)
WHERE is_page AND board IS NOT NULL GROUP BY ALL"""

CRAWL_RUN_STATS = """
SELECT run_id, count(*) AS fetches, count(*) FILTER (status IS NULL OR status >= 400) AS errors,
    count(*) - count(DISTINCT url) AS refetches, (max(micros) - min(micros)) / 1e6 AS seconds,
    seconds > 900 AS over_limit, count(*) FILTER (is_posting AND pause < 1000000) AS hasty
FROM (
    SELECT *, epoch_us(fetched_at) AS micros, contains(url, '/job/') AS is_posting,
        micros - lag(micros) OVER (PARTITION BY run_id, is_posting ORDER BY micros, fetch_id) AS pause
    FROM crawl_pages)
GROUP BY run_id"""

RESOLVE_REDIRECTS = f"""
WITH RECURSIVE answers AS (
    SELECT run_id, url, status, CASE WHEN status IN (301, 302, 303, 307, 308) AND redirect_to <> ''
        THEN if(prefix(redirect_to, '/'), '{HOST}' || redirect_to, redirect_to) END AS next_url
    FROM crawl_pages QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_id, url)),
walks AS (
    SELECT run_id, url, next_url AS at_url, 1 AS hops FROM answers WHERE next_url IS NOT NULL
    UNION ALL
    SELECT walks.run_id, walks.url, next_url, hops + 1
    FROM walks JOIN answers ON answers.run_id = walks.run_id AND answers.url = at_url
    WHERE next_url IS NOT NULL AND hops <= 30)
SELECT walks.run_id, walks.url, if(hops <= 30, at_url, NULL) AS final_url, if(hops <= 30, hops, NULL) AS hops,
    CASE WHEN walks.hops > 30 THEN 'too_many' WHEN answers.url IS NULL THEN 'missing'
         WHEN status = 200 THEN 'ok' ELSE 'failed' END AS outcome
FROM walks LEFT JOIN answers ON answers.run_id = walks.run_id AND answers.url = at_url
QUALIFY walks.hops = max(walks.hops) OVER (PARTITION BY walks.run_id, walks.url)"""

PAGE_DEPTHS = f"""
WITH RECURSIVE {LINKS_CTE},
visits(run_id, url, depth) USING KEY (run_id, url) AS (
    SELECT run_id, url, 0 FROM fetches WHERE is_page AND url = '{HOST}'
    UNION ALL
    SELECT DISTINCT run_id, target, depth + 1 FROM visits JOIN links USING (run_id, url)
    WHERE is_page AND NOT EXISTS (
        FROM recurring.visits AS seen WHERE seen.run_id = links.run_id AND seen.url = links.target))
SELECT run_id, url, depth, contains(url, '/job/') AS is_posting
FROM fetches LEFT JOIN visits USING (run_id, url) WHERE is_page"""
