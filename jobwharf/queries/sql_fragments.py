"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They are written independently of the Spark helpers, so that the two implementations can be cross-checked.
All timestamps are timezone-naive and in UTC.
"""

HOST = "https://jobs.example"
AS_OF = "TIMESTAMP '2025-03-01 00:00:00'"

TEXT_FIELDS = (
    "job_title",
    "company_name",
    "company_path",
    "location",
    "department",
    "team",
    "description",
    "requirements",
    "benefits",
    "job_url",
)
TEXT_COLUMNS_SQL = ", ".join(TEXT_FIELDS)
CITIES = [
    "Sydney",
    "Melbourne",
    "Brisbane",
    "Perth",
    "Adelaide",
    "Canberra",
    "Darwin",
    "Hobart",
]
KEYWORDS = [
    "australia",
    "australian",
    *map(str.lower, CITIES),
    "nsw",
    "vic",
    "qld",
    "wa",
    "sa",
    "tas",
    "nt",
    "act",
]
MONITOR_KEYWORDS = ["australia", "sydney", "melbourne", "brisbane"]

WHITESPACE_CHARS = r"\t-\r\x85\pZ"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def normalise_text(text: str) -> str:
    return f"lower({strip(text)})"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_iso_time(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    local_time = (
        rf"try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    offset_text = rf"ltrim(regexp_extract({text}, '[+-]\d\d:\d\d$'), '+')"
    offset = (
        f"coalesce(try_cast({offset_text} || ':00' AS INTERVAL), INTERVAL 0 SECOND)"
    )
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {local_time} - {offset} END"


def parse_epoch_time(seconds: str) -> str:
    in_range = f"{seconds} >= -62135596800 AND {seconds} < 253402300800"
    return (
        f"CASE WHEN {in_range} THEN make_timestamp(round({seconds} * 1e6)::BIGINT) END"
    )


def parse_json_time(value: str) -> str:
    text = f"({value} ->> '$')"
    number = f"try_cast({value} ->> '$' AS DOUBLE)"
    return f"""CASE WHEN json_type({value}) = 'VARCHAR' THEN {parse_iso_time(text)}
        WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {parse_epoch_time(number)} END"""


def json_string(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN {document} ->> '{path}' END"


def try_parse_json(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text} END::JSON"


def mentions(text: str, terms: list[str]) -> str:
    return f"coalesce(regexp_matches(lower({text}), '{'|'.join(terms)}'), false)"


def city(location: str, cities: list[str] = CITIES) -> str:
    return (
        "CASE "
        + " ".join(
            f"WHEN contains(lower({location}), '{c.lower()}') THEN '{c}'"
            for c in cities
        )
        + " END"
    )


def serving_columns(processed_at: str, scraped_at: str) -> str:
    """Build the SELECT list for a serving row. The source relation must contain the text fields."""
    text_columns = ", ".join(f"coalesce({name}, '') AS {name}" for name in TEXT_FIELDS)
    return f"""concat_ws('_', coalesce(company_name, 'unknown'), coalesce(job_title, 'unknown'),
                  strftime({processed_at}, '%Y%m%d_%H%M%S')) AS job_id,
        {text_columns}, 'job_board' AS source, {scraped_at} AS scraped_at, {processed_at} AS processed_at,
        'Australia' AS country, 'active' AS status, lower({city("location", CITIES[:5])}) AS city"""


LOCATION_LABEL = f"coalesce({city('location')}, nullif({strip('location')}, ''))"
SEARCHED_TEXT = "concat_ws(' ', company_name, location, description)"

# Common table expressions.

SIGHTINGS_CTE = f"""sightings AS (
    SELECT *, {parse_iso_time("scraped_at")} AS seen_at, seen_at::DATE AS day FROM raw_postings WHERE job_url <> '')"""

CLASSIFIED_CTE = f"""classified AS (
    SELECT *, CASE
        WHEN coalesce(company_name, '') = '' THEN 'no_name'
        WHEN EXISTS (FROM known_companies
                     WHERE contains(lower(company_name), slug) OR contains(lower(company_path), slug)) THEN 'known'
        WHEN {mentions("company_name", KEYWORDS)} OR {mentions("company_path", KEYWORDS)} THEN 'keyword'
        ELSE 'none' END AS reason
    FROM raw_postings),
australian AS (FROM classified WHERE reason IN ('known', 'keyword'))"""

EVENTS_CTE = rf"""events AS (
    SELECT DISTINCT event_id, log_stream, message, epoch_ms(ts_ms) AS logged_at,
        CASE WHEN contains(message, '开始执行') THEN 'start'
             WHEN contains(message, '爬虫执行成功') THEN 'success'
             WHEN contains(message, 'Lambda函数执行失败') THEN 'failure'
             WHEN contains(message, '执行时间') THEN 'duration' END AS kind,
        CASE WHEN kind = 'success'
             THEN try_cast(regexp_extract(message, '"total_jobs":[{WHITESPACE_CHARS}]*(\d+)', 1) AS BIGINT) END AS total_jobs
    FROM crawler_logs)"""

_JSON_TEXT_COLUMNS = ", ".join(
    f"element ->> '$.{name}' AS {name}" for name in TEXT_FIELDS
)

LAKE_CTE = f"""lake_files AS (
    SELECT object_key, split_part(object_key, '/', 1) AS zone, {try_parse_json("body")} AS document,
        CASE WHEN zone = 'exports' THEN document ELSE document -> '$.jobs' END AS held,
        CASE WHEN json_type(held) = 'ARRAY' THEN json_extract(held, '$[*]') END AS jobs
    FROM lake_objects
    WHERE regexp_matches(object_key, '^(raw_data|australian_jobs|exports)/') AND suffix(object_key, '.json')),
lake_postings AS (
    SELECT object_key, (place - 1)::INTEGER AS position, zone, {_JSON_TEXT_COLUMNS},
        {parse_json_time("(element -> '$.scraped_at')")} AS scraped_at,
        CASE WHEN json_type(element, '$.scraped_at') = 'VARCHAR' THEN scraped_at END AS text_time,
        (element ->> '$.scraped_at') IS NULL AS is_undated
    FROM (SELECT object_key, zone, unnest(jobs) AS element, generate_subscripts(jobs, 1) AS place FROM lake_files)
    WHERE json_type(element) = 'OBJECT')"""

PUSHES_CTE = f"""requests AS (
    SELECT request_id, {to_utc("received_at")} AS received, {try_parse_json("body")} AS document, CASE
        WHEN document IS NULL THEN 'not_json'
        WHEN NOT (json_exists(document, '$.table') AND json_exists(document, '$.data')) THEN 'missing_field'
        WHEN {json_string("document", "$.table")} IS DISTINCT FROM 'jobsprofiles' THEN 'bad_table'
        WHEN json_type(document, '$.data') <> 'ARRAY' THEN 'not_array'
        ELSE 'ok' END AS outcome,
        CASE WHEN outcome = 'ok' THEN json_extract(document, '$.data[*]') ELSE [] END AS elements
    FROM push_requests),
pushed AS (
    SELECT request_id, received, (place - 1)::INTEGER AS position, {_JSON_TEXT_COLUMNS},
        CASE WHEN (element ->> '$.scraped_at') IS NULL THEN received
             ELSE {parse_json_time("(element -> '$.scraped_at')")} END AS seen_at
    FROM (SELECT request_id, received, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
          FROM requests)
    WHERE json_type(element) = 'OBJECT')"""


def kv_postings_cte(source_table: str = "kv_records") -> str:
    text_columns = ", ".join(
        f"{json_string('document', f'$.{name}.S')} AS {name}" for name in TEXT_FIELDS
    )
    return f"""kv_postings AS (
    SELECT {try_parse_json("item")} AS document, {text_columns},
        {json_string("document", "$.scraped_at.S")} AS time_text,
        try_cast({json_string("document", "$.scraped_at.N")} AS DOUBLE) AS time_number,
        CASE WHEN time_text IS NULL THEN {parse_epoch_time("time_number")} ELSE {parse_iso_time("time_text")} END AS scraped_at
    FROM {source_table})"""


# SQL has no HTML parser. This handles well-formed <a> tags and decodes &amp;, the only entity that URLs need.
_ANCHOR_PATTERN = (
    r"""(?is)<a\s(?:[^>]*\s)?href\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)[^>]*>"""
)
_HIDDEN_HTML_PATTERN = (
    r"(?is)<!--.*?(-->|$)|<script\b.*?(</script>|$)|<style\b.*?(</style>|$)"
)

LINKS_CTE = f"""fetches AS (
    SELECT *, fetch_id = max(fetch_id) OVER (PARTITION BY run_id, url) AS is_page,
        nullif(regexp_extract(url, '^{HOST}/([^/]+)$', 1), '') AS board
    FROM crawl_pages WHERE status = 200),
links AS (
    SELECT * EXCLUDE (quoted), replace(trim(quoted, '"'''), '&amp;', '&') AS href,
        CASE WHEN prefix(href, '/') THEN '{HOST}' || href ELSE href END AS target,
        CASE WHEN regexp_full_match(href, '/[^/]+') THEN href[2:] END AS slug
    FROM (SELECT * EXCLUDE (anchors), unnest(anchors) AS quoted, generate_subscripts(anchors, 1)::INTEGER AS position
          FROM (SELECT * EXCLUDE (body),
                    regexp_extract_all(regexp_replace(body, '{_HIDDEN_HTML_PATTERN}', '', 'g'), '{_ANCHOR_PATTERN}', 1) AS anchors
                FROM fetches)))"""

SEARCHES_CTE = """searches AS (
    SELECT *, coalesce(company_arg, '') AS company_pattern, coalesce(location_arg, '') AS location_pattern,
        try(regexp_matches('', company_pattern)) IS NOT NULL
            AND try(regexp_matches('', location_pattern)) IS NOT NULL AS is_valid
    FROM listing_requests)"""

MATCHES_SEARCH = """(company_pattern = '' OR try(regexp_matches(company_name, company_pattern, 'i')))
    AND (location_pattern = '' OR try(regexp_matches(location, location_pattern, 'i')))"""
