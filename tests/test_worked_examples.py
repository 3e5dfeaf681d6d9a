"""Test queries on small synthetic inputs against hand-computed expected results."""

import hashlib
import json
from datetime import UTC, date

import pytest

from jobwharf.queries.catalogue import all_queries
from tests.support import assert_rows_equal, at, append_input_file

HOST = "https://jobs.example"
START = "开始执行"
SUCCESS = "爬虫执行成功"
FAILURE = "Lambda函数执行失败"
DAY_1, DAY_2, DAY_3 = (at(f"2024-01-0{day}") for day in (1, 2, 3))
RUN_TIME = at("2025-03-01")


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name, **tables):
        for table_name, rows in tables.items():
            append_input_file(tmp_path, table_name, rows)
        return all_queries()[query_name](spark, str(tmp_path))

    return run_query


def fetch(
    fetch_id,
    path,
    status=200,
    links=(),
    run_id=1,
    time="2024-01-01T00:00:00",
    redirect_to=None,
):
    body = "".join(f'<a href="{link}">' for link in links) or None
    return fetch_id, run_id, HOST + path, status, redirect_to, at(time), body


def postings(columns, *rows):
    """Build raw postings from the given columns. Record IDs start at 1 unless record_id is supplied."""
    defaults = {"run_id": 1, "landed_at": DAY_1}
    return [
        {"record_id": n, **defaults, **dict(zip(columns.split(), row))}
        for n, row in enumerate(rows, start=1)
    ]


def build_records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def event(event_id, log_stream, time, message):
    return (
        event_id,
        log_stream,
        round(at(time).replace(tzinfo=UTC).timestamp() * 1000),
        0,
        message,
    )


def items(*values):
    return [
        (n, value if isinstance(value, str) else json.dumps(value))
        for n, value in enumerate(values, start=1)
    ]


def test_company_universe(ask):
    pages = [
        fetch(1, "", links=["/acme", "/acme", "/Acme", "/a/b", "/"]),
        fetch(2, "", links=["/acme"], time="2024-01-02"),
        fetch(3, "", links=["/acme"], run_id=2, time="2024-01-03"),
        fetch(4, "", 500, ["/failed"]),
        fetch(5, "/", links=["/not-home"]),
    ]
    result_df = ask(
        "company_universe", crawl_pages=pages, known_companies=[("acme",), ("unseen",)]
    )
    assert_rows_equal(
        result_df,
        [
            ("acme", False, 2, DAY_1, DAY_3),
            ("Acme", True, 1, DAY_1, DAY_1),
            ("unseen", False, 0, None, None),
        ],
    )


def test_crawl_batches(ask):
    known_slugs = [(letter,) for letter in "abcdefghijklmno"]
    result_df = ask(
        "crawl_batches",
        crawl_pages=[fetch(1, "", links=["/Z", "/a"])],
        known_companies=known_slugs,
    )
    assert_rows_equal(
        result_df.filter("slug in ('Z', 'a', 'n', 'o')"),
        [("Z", 1, 1), ("a", 2, 1), ("n", 15, 1), ("o", 16, 2)],
    )


def test_job_link_outcomes(ask):
    pages = [
        fetch(1, "/acme", links=["/acme/job/stale"]),
        fetch(
            2,
            "/acme",
            links=[
                "/acme/job/1",
                f"{HOST}/acme/job/1",
                *(f"/acme/job/{n}" for n in (2, 3, 4)),
                "/faq",
            ],
        ),
        fetch(3, "/acme/job/1"),
        fetch(4, "/acme/job/1", 302),
        fetch(5, "/acme/job/2", 399),
        fetch(6, "/acme/job/2", 500),
        fetch(7, "/acme/job/3", None),
        fetch(8, "/acme/job/4", run_id=2),
        fetch(9, "/bare"),
    ]
    assert_rows_equal(
        ask("job_link_outcomes", crawl_pages=pages),
        [(1, "acme", 5, 4, 1, 1, 1, 1), (1, "bare", *[0] * 6)],
    )


def test_crawl_run_stats(ask):
    pages = [
        fetch(1, "/a/job/1", 399),
        fetch(2, "/a/job/1", 400),
        fetch(3, "/a/job/2", None, time="2024-01-01T00:00:01"),
        fetch(4, "/a/job/3", time="2024-01-01T00:00:01.999999"),
        fetch(5, "/a", time="2024-01-01T00:15:00"),
        fetch(6, "", run_id=2),
        fetch(7, "/a", run_id=2, time="2024-01-01T00:15:00.5"),
    ]
    expected = [(1, 5, 2, 1, 900.0, False, 2), (2, 2, 0, 0, 900.5, True, 0)]
    assert_rows_equal(ask("crawl_run_stats", crawl_pages=pages), expected)


def test_resolve_redirects(ask):
    redirects = {
        "/a": "/b",
        "/b": f"{HOST}/end",
        "/c": "/gone",
        "/d": "/broken",
        "/loop": "/loop",
        "/broken": "",
    }
    redirects |= {f"/{step}": f"/{step - 1}" for step in range(1, 32)}
    pages = [
        fetch(n, path, 301, redirect_to=target)
        for n, (path, target) in enumerate(redirects.items())
    ]
    pages += [
        fetch(100, "/end", 308, redirect_to="/a"),
        fetch(101, "/end"),
        fetch(102, "/gone", run_id=2),
    ]
    result_df = (
        ask("resolve_redirects", crawl_pages=pages)
        .filter(r"not url rlike '/([12]?\\d)$'")
        .drop("run_id")
    )
    expected = [
        ("/a", "/end", 2, "ok"),
        ("/b", "/end", 1, "ok"),
        ("/c", "/gone", 1, "missing"),
    ]
    expected += [("/d", "/broken", 1, "failed"), ("/30", "/0", 30, "missing")]
    expected += [("/31", None, None, "too_many"), ("/loop", None, None, "too_many")]
    assert_rows_equal(
        result_df,
        [
            (HOST + path, final_path and HOST + final_path, *rest)
            for path, final_path, *rest in expected
        ],
    )


def test_keyword_hits(ask):
    rows = postings(
        "company_name company_path",
        ("Visa", "visa"),
        ("VISA", None),
        ("Zip", "zip-wa"),
        ("", "zip"),
    )
    result_df = ask(
        "keyword_hits", raw_postings=rows, known_companies=[("zip",), ("wa",)]
    )
    assert_rows_equal(
        result_df.filter("postings > 0"),
        [
            ("sa", "keyword", 2, 2, 2),
            ("zip", "known", 1, 1, 0),
            ("wa", "known", 1, 1, 0),
        ],
    )
    assert result_df.count() == 19


def test_classifier_agreement(ask):
    rows = postings(
        "company_name company_path location",
        ("Sydney Co", "x", None),
        ("Globex", "zip", None),
        ("Globex", "ZIP", None),
        (None, "zip", "Perth"),
        (None, None, None),
    )
    expected = [
        (True, True, True, 1, 1),
        (True, False, False, 2, 2),
        (False, True, False, 1, 1),
        (*[False] * 3, 1, 0),
    ]
    assert_rows_equal(
        ask("classifier_agreement", raw_postings=rows, known_companies=[("zip",)]),
        expected,
    )


def test_rule_accuracy(ask):
    rows = postings(
        "job_url company_name location",
        ("a", "Sydney Co", None),
        ("a", "Globex", "Perth"),
        ("b", "Visa", "Oslo"),
        ("c", "Zip", None),
        ("undecided", "Visa", None),
    )
    labels = [
        ("a", True, DAY_1),
        ("b", False, DAY_1),
        ("c", True, DAY_1),
        ("undecided", None, DAY_1),
    ]
    result_df = ask(
        "rule_accuracy",
        raw_postings=rows,
        region_labels=labels,
        known_companies=[("zip",)],
    )
    expected = [
        ("company", 3, 1, 1, 1, 0.5, 0.5),
        ("text", 3, 1, 1, 1, 0.5, 0.5),
        ("word", 3, 1, 0, 1, 1.0, 0.5),
    ]
    assert_rows_equal(result_df, [*expected, ("monitor", 3, 0, 0, 2, None, 0.0)])


def test_company_run_counts(ask):
    rows = postings(
        "run_id company_path company_name",
        (1, "zip", "Z"),
        (1, "zip", ""),
        (1, None, "Visa"),
        (2, "zip", None),
    )
    result_df = ask(
        "company_run_counts", raw_postings=[*rows, rows[0]], known_companies=[("zip",)]
    )
    company_counts = [
        ("company", 1, "zip", 3, 2),
        ("company", 1, None, 1, 1),
        ("company", 2, "zip", 1, 0),
    ]
    assert_rows_equal(
        result_df,
        [
            *company_counts,
            ("run", 1, None, 4, 3),
            ("run", 2, None, 1, 0),
            ("all", None, None, 5, 3),
        ],
    )


def test_normalise_postings(ask):
    rows = postings(
        "company_name job_title location scraped_at",
        (" Acme", "", "Perth or SYDNEY", "2024-01-02T10:00:00+10:00"),
        (None, None, None, None),
        ("Acme", "Cook", "Hobart", ""),
    )
    result_df = ask("normalise_postings", raw_postings=rows)
    assert_rows_equal(
        result_df.select("job_id", "company_name", "scraped_at", "city"),
        [
            (" Acme__20250301_000000", " Acme", DAY_2, "sydney"),
            ("unknown_unknown_20250301_000000", "", RUN_TIME, None),
            ("Acme_Cook_20250301_000000", "Acme", None, None),
        ],
    )
    constants_df = result_df.select(
        "team", "source", "processed_at", "country", "status"
    )
    assert_rows_equal(
        constants_df, [("", "job_board", RUN_TIME, "Australia", "active")] * 3
    )


def test_unify_postings(ask):
    main_rows = postings(
        "job_title scraped_at", ("Cook", "2024-01-01 00:00:00Z"), (None, "unknown")
    )
    directory_rows = build_records(
        "job_title scraped_at",
        ("Cook", 1704067200.25),
        ("Cook", 1704067200.25),
        ("Far", 1e12),
    )
    result_df = ask(
        "unify_postings", raw_postings=main_rows, raw_postings_b=directory_rows
    )
    expected = [
        ("a", "Cook", None, None, DAY_1),
        ("a", None, None, None, None),
        ("b", "Far", "", None, None),
    ]
    expected += [("b", "Cook", "", None, at("2024-01-01T00:00:00.25"))] * 2
    assert_rows_equal(
        result_df.select("crawler", "job_title", "benefits", "team", "scraped_at"),
        expected,
    )


def test_crawler_agreement(ask):
    main_rows = postings(
        "job_url scraped_at job_title company_name location",
        ("both", "2024-01-02", "Loses the tie", "Acme", None),
        ("both", "2024-01-02", " Cook", "ACME", None),
        ("both", None, "Undated", "Acme", "Oslo"),
        ("main", None, None, None, None),
        ("", None, None, None, None),
    )
    directory_rows = build_records(
        "job_url scraped_at job_title company_name location department",
        ("both", 1.0, "Cook", "ACME", "", None),
        ("both", 2.0, "Cook\t", "Acme", "Perth", "Kitchen"),
        ("both", 2.0, "Chef", "Acme", " ", "Kitchen"),
        ("directory", 1.0, "Cook", "Acme", None, None),
    )
    expected = [
        ("both", "both", True, False, True, False),
        ("main", "a", *[None] * 4),
        ("directory", "b", *[None] * 4),
    ]
    assert_rows_equal(
        ask("crawler_agreement", raw_postings=main_rows, raw_postings_b=directory_rows),
        expected,
    )


SIGHTINGS = postings(
    "job_url scraped_at team",
    ("a", "2024-01-01", "first"),
    ("a", "2024-01-03T00:00:00Z", "loses the tie"),
    ("a", "2024-01-02T19:00:00-05:00", None),
    ("a", "unknown", "unreadable"),
    ("b", None, "only"),
    (None, "2024-01-01", "no url"),
)


def test_latest_postings(ask):
    result_df = ask("latest_postings", raw_postings=SIGHTINGS * 2)
    projected_df = result_df.select(
        "job_url", "record_id", "team", "scraped_at", "first_seen", "sightings"
    )
    assert_rows_equal(
        projected_df, [("a", 3, None, DAY_3, DAY_1, 4), ("b", 5, "only", None, None, 1)]
    )


def test_stream_current_postings(ask):
    result_df = ask("stream_current_postings", raw_postings=SIGHTINGS[::-1] * 2)
    assert_rows_equal(
        result_df.select("job_url", "record_id", "team", "scraped_at"),
        [("a", 3, None, DAY_3), ("b", 5, "only", None)],
    )


def test_company_alias_groups(ask):
    rows = postings(
        "company_path company_name job_url",
        ("b", "Acme ", "1"),
        ("c", "ACME", "1"),
        ("c", "Globex", "2"),
        ("Z", "globex", ""),
        ("d", " ", None),
        ("e", " ", "3"),
        ("", "Acme", "4"),
    )
    expected = [
        ("b", "Z", 3, 2),
        ("c", "Z", 3, 2),
        ("Z", "Z", 3, 2),
        ("d", "d", 1, 0),
        ("e", "e", 1, 1),
    ]
    assert_rows_equal(ask("company_alias_groups", raw_postings=rows), expected)


def test_company_profiles(ask):
    rows = postings(
        "company_name job_url job_title department location",
        ("Acme", "1", "cook", "", "perth, WA"),
        ("Acme", "1", "Nurse", "", "Hobart or PERTH"),
        ("Acme", "", None, "Care", " Oslo"),
        ("", None, "", None, " "),
        (None, "2", "Cook", "Care", "Oslo"),
    )
    expected = [
        ("Acme", 3, 0.75, 1, "Nurse", "Care", "Perth"),
        ("", 1, 0.25, 0, None, None, None),
    ]
    assert_rows_equal(ask("company_profiles", raw_postings=rows), expected)


def test_company_preview(ask):
    rows = build_records(
        "company_name scraped_at job_url job_title location description",
        ("Visa", 2.0, "a", "Third", None, None),
        ("Visa", 1.0, "z", "Second", "", "🍜" * 201),
        ("Visa", 1.0, "b", "First", None, None),
        *[("Globex", 5.0, "c", "Twice", "Perth", "")] * 2,
        ("Globex", 1.0, "d", "Abroad", "Oslo", ""),
    )
    expected = [
        ("Visa", 1, "b", "First", "N/A", "N/A..."),
        ("Visa", 2, "z", "Second", "", "🍜" * 200 + "..."),
    ]
    expected += [("Globex", rank, "c", "Twice", "Perth", "...") for rank in (1, 2)]
    assert_rows_equal(
        ask("company_preview", raw_postings_b=rows).drop("department", "team"), expected
    )


def test_field_completeness(ask):
    end_of_day = at("2024-01-01T23:59:59.999999")
    rows = postings(
        "team landed_at",
        ("🍜 x", DAY_1),
        (" ", end_of_day),
        ("", DAY_1),
        (None, DAY_1),
        (None, DAY_3),
    )
    result_df = ask("field_completeness", raw_postings=rows)
    expected = [
        (date(2024, 1, 1), "team", 1, 2, 1, 1.0, 3),
        (date(2024, 1, 3), "team", 1, 0, 0, 0.0, 0),
    ]
    assert_rows_equal(result_df.filter("field = 'team'"), expected)
    assert result_df.count() == 20


def test_monthly_city_titles(ask):
    rows = postings(
        "job_url job_title location scraped_at",
        *((letter, letter, "Perth", "2024-01-15") for letter in "aabcdefghij"),
        ("1", "Zoologist ", "perth", "2024-01-01"),
        ("2", "ZOOLOGIST", "Hobart, Perth", "2024-02-01T09:59:59+10:00"),
        ("3", "Cook", "Perth", "2024-02-01"),
        *[
            ("4", "Cook", "Oslo", "2024-02-01"),
            ("", "Cook", "Perth", "2024-02-01"),
            ("5", " ", "Perth", "2024-02-01"),
        ],
    )
    january_rankings = [
        (1, "zoologist", 2),
        *((rank, letter, 1) for rank, letter in enumerate("abcdefghi", start=2)),
    ]
    expected = [(date(2024, 1, 1), "Perth", *row) for row in january_rankings] + [
        (date(2024, 2, 1), "Perth", 1, "cook", 1)
    ]
    assert_rows_equal(ask("monthly_city_titles", raw_postings=rows), expected)


def test_weekly_hiring_trend(ask):
    rows = postings(
        "job_url scraped_at department",
        ("a", "2024-01-07T23:59:59", " Care"),
        ("a", "2024-01-07T23:59:59", "Loses the tie"),
        ("b", "2024-01-01", "CARE"),
        ("c", "2024-01-08", "Care"),
        ("d", "2024-01-08", None),
        ("e", "2024-01-22", "Care"),
        ("f", "unknown", "Care"),
    )
    expected = [
        (1, "care", 2, 2, 1.0),
        (8, "care", 1, -1, 0.5),
        (8, "", 1, 1, 0.5),
        (22, "care", 1, 1, 1.0),
    ]
    assert_rows_equal(
        ask("weekly_hiring_trend", raw_postings=rows),
        [(date(2024, 1, day), *rest) for day, *rest in expected],
    )


def test_serving_stats(ask):
    names = [None, None, "", "", "b", "B", *"cdefghi"]
    rows = build_records("profile_id company_name", *enumerate(names))
    rows[0] |= {"location": "Perth", "scraped_at": DAY_2}
    company_counts = [("", 2), (None, 2), ("B", 1), *((name, 1) for name in "bcdefgh")]
    expected = [
        ("company", rank, *row) for rank, row in enumerate(company_counts, start=1)
    ]
    expected += [("location", 1, None, 12), ("location", 2, "Perth", 1)]
    assert_rows_equal(
        ask("serving_stats", job_profiles=rows),
        [(*row, 13, 11, 2, DAY_2) for row in expected],
    )


def test_job_id_collisions(ask):
    id_url_pairs = [
        ("x", "1"),
        ("x", "2"),
        ("y", "1"),
        ("y", "1"),
        ("y", ""),
        ("z", None),
        ("z", None),
        ("Z", "1"),
    ]
    rows = build_records(
        "profile_id job_id job_url",
        *((9 - n, *pair) for n, pair in enumerate(id_url_pairs)),
    )
    expected = [
        ("x", 2, 2, 8, "different_jobs"),
        ("y", 3, 1, 5, "same_job"),
        ("z", 2, 0, 3, "same_job"),
    ]
    assert_rows_equal(ask("job_id_collisions", job_profiles=rows), expected)


def test_run_outcomes(ask):
    logs = [
        event(1, "w", "2023-12-31", SUCCESS),
        event(2, "w", "2024-01-01", f"{FAILURE} {START}"),
        event(3, "w", "2024-01-01T00:00:01.5", f'{SUCCESS} {{"total_jobs":  12}}'),
        event(4, "w", "2024-01-01T00:00:02", FAILURE),
        event(5, "w", "2024-01-02", START),
        event(6, "w", "2024-01-03", START),
        event(7, "w", "2024-01-03", f'{FAILURE} "total_jobs": 3'),
        event(8, "other", "2024-01-02T00:00:01", SUCCESS),
        event(9, "w", "2024-01-02T00:00:01", None),
    ]
    expected = [
        (2, DAY_1, "success", 1.5, 12),
        (5, DAY_2, "unfinished", None, None),
        (6, DAY_3, "failure", 0.0, None),
    ]
    assert_rows_equal(
        ask("run_outcomes", crawler_logs=logs * 2).drop("log_stream"), expected
    )


def test_crawl_errors(ask):
    error_message = "fetch failed company=acme reason=timeout"
    logs = [
        event(
            1,
            "w",
            "2024-01-01",
            f"{error_message} and fetch failed company=zip reason=dns",
        ),
        event(2, "w", "2024-01-01T23:59:59.999", error_message),
        event(
            3,
            "v",
            "2024-01-02",
            f"fetch failed company= reason=x, {error_message}\tagain",
        ),
        event(4, "v", "2024-01-03", error_message.replace("acme", "Acme")),
        event(5, "v", "2024-01-03", None),
    ]
    expected = [
        ("acme", "timeout", 3, 2, 2, DAY_1, DAY_2),
        ("Acme", "timeout", 1, 1, 1, DAY_3, DAY_3),
    ]
    assert_rows_equal(ask("crawl_errors", crawler_logs=logs * 2), expected)


def test_kv_decode(ask):
    typed_item = {
        "a": {"S": "", "N": "1"},
        "A": {"N": "1.2E+5"},
        "bad": {"N": "NaN"},
        "raw": {"N": 1},
        "m": {"M": {"S": "x"}},
    }
    duplicate_keys_json = '{"a": {"S": "old"}, "a": {"N": "1", "N": "2"}}'
    result_df = ask(
        "kv_decode",
        kv_records=items(
            typed_item, duplicate_keys_json, [typed_item], '{"a": {"S": "x"}} x'
        ),
    )
    assert_rows_equal(
        result_df,
        [
            (1, "a", "", None),
            (1, "A", None, 120_000.0),
            (1, "bad", None, None),
            (2, "a", None, 2.0),
        ],
    )


def test_table_recency(ask):
    cutoff = at("2025-02-28").replace(tzinfo=UTC).timestamp()
    stale_timestamps = [
        {"S": "2025-02-28T10:00:00+10:00"},
        {"N": f"{cutoff:.0f}.0000004"},
    ]
    recent_timestamps = [
        {"S": "2025-02-28T00:00:00.000001"},
        {"N": f"{cutoff + 0.5}"},
        {"S": "2030-01-01"},
    ]
    invalid_timestamps = [{"S": "soon", "N": "1"}, {"NULL": True}]
    records = [
        {"scraped_at": time}
        for time in stale_timestamps + recent_timestamps + invalid_timestamps
    ]
    assert_rows_equal(
        ask("table_recency", kv_records=items(*records, {}, "[]")), [(9, 3, 4)]
    )


def test_data_quality(ask):
    complete_item = {
        "job_title": {"NULL": True},
        "company_name": {"S": "SYDNEY Co"},
        "description": {"S": "🍜🍜"},
    }
    incomplete_items = [
        {"company_name": {"S": ""}, "description": {"N": "123"}},
        {"company_name": {"S": "Perth Co"}},
        "junk",
    ]
    assert_rows_equal(
        ask(
            "data_quality",
            kv_records=items(complete_item, complete_item, *incomplete_items),
        ),
        [(5, 2, 2, 0.8, 3)],
    )


def test_quality_sample(ask):
    sampled_ids = sorted(
        range(150), key=lambda item_id: hashlib.md5(str(item_id).encode()).hexdigest()
    )[:100]
    rows = [
        (
            n,
            json.dumps(
                {"company_name": {"S": "Sydney" if n in sampled_ids else "Oslo"}}
            ),
        )
        for n in range(150)
    ]
    assert_rows_equal(ask("quality_sample", kv_records=rows), [(100, 0, 100, 0.0, 1)])


def test_daily_health(ask):
    logs = [
        event(day, "w", f"2024-01-0{day}T23:59:59.999", SUCCESS) for day in (1, 2, 3, 4)
    ]
    logs += [
        event(5, "w", "2024-01-02", FAILURE),
        event(6, "w", "2024-01-01", START),
        event(7, "w", "2024-01-06", None),
    ]
    files = [(f"raw_data/{day}", 0, day, "") for day in (DAY_1, DAY_2, DAY_3)] + [
        ("tmp/x", 0, at("2024-01-04"), "")
    ]
    profiles = build_records(
        "profile_id processed_at", (1, DAY_1), (2, DAY_1), (3, DAY_2)
    )
    result_df = ask(
        "daily_health", crawler_logs=logs * 2, lake_objects=files, job_profiles=profiles
    )
    expected = [
        (1, 1, 0, 1, 2, None),
        (0, 1, 1, 1, 1, "failures"),
        (0, 1, 0, 1, 0, "no_load"),
        (0, 1, 0, 0, 0, "no_file"),
    ]
    expected += [(0, 0, 0, 0, 0, "no_success")] * 2
    assert_rows_equal(
        result_df,
        [(date(2024, 1, day), *row) for day, row in enumerate(expected, start=1)],
    )


def test_stream_posting_alerts(ask):
    patterns = [
        ("^école", None),
        ("^école", ""),
        ("école", "perth$"),
        (None, ".*"),
        ("", None),
        ("école", "("),
    ]
    searches = [
        (listing_id, "-1", None, *pair)
        for listing_id, pair in enumerate(patterns, start=1)
    ]
    rows = postings(
        "job_url company_name location landed_at",
        ("a", "ÉCOLE", "Perth", DAY_3),
        ("a", "ÉCOLE", None, DAY_2),
        ("b", None, "", DAY_1),
        ("", "École", "Perth", DAY_1),
    )
    expected = [
        (1, "a", DAY_2),
        (2, "a", DAY_2),
        (3, "a", DAY_3),
        (4, "a", DAY_3),
        (4, "b", DAY_1),
    ]
    assert_rows_equal(
        ask("stream_posting_alerts", raw_postings=rows, listing_requests=searches),
        expected,
    )


def test_stream_link_pages(ask):
    pages = [
        fetch(
            1,
            "/acme",
            links=["/acme/job/1", "/acme/job/1", "/acme/job/2"],
            time="2024-01-01T23:59:00",
        ),
        fetch(2, "/acme/job/1", time="2024-01-01T23:58:59.999999"),
        fetch(3, "/acme/job/1", time="2024-01-01T23:59:00"),
        fetch(4, "/acme/job/1", time="2024-01-02T00:14:00"),
        fetch(5, "/acme/job/1", time="2024-01-02T00:14:00.000001"),
        fetch(6, "/acme/job/2", 404, time="2024-01-02"),
        fetch(7, "/acme/job/2", run_id=2, time="2024-01-02"),
    ]
    expected = [
        (1, fetch_id, 1, "acme", f"{HOST}/acme/job/1", delay_seconds)
        for fetch_id, delay_seconds in ((3, 0.0), (4, 900.0))
    ]
    assert_rows_equal(ask("stream_link_pages", crawl_pages=pages), expected)
