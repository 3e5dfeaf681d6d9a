"""Edge-case rows to add to the sample tables.

All rows are synthetic, including the malformed pages and JSON. IDs are negative to avoid
collisions with the sample data.
"""

import json
import re
from datetime import UTC, timedelta

from tests.support import at

HOST = "https://jobs.example"
NOON = at("2024-10-05T12:00:00")


def _make_fetches() -> list[dict]:
    posting = '<h1>Cook</h1><a class="company-link">Odd Co</a><div class="location">Perth 🍜</div>'
    board = f'<a href="/odd/job/1"></a><A HREF=/odd/job/1></A><a href="{HOST}/odd/job/2"></a><a href="/odd/job/3"></a>'
    home = '<a href="/odd"></a><a href="/x"></a><a href="/visa"></a><a href=""></a><!-- <a href="/gone"></a> -->'
    fetches = [
        (-1, "", 200, None, 0, "<a href='/stale'></a>"),
        (-1, "", 200, None, 0, home),
        (-1, "/api/companies", 200, None, 0, '[{"slug": "odd"}, 7]'),
        (-1, "/odd", 200, None, 1, board),
        (-1, "/visa", 200, None, 1, board),
        (-1, "/x", 200, None, 1, None),
        (-1, "/odd/job/1", 200, None, 1, "<h1>Older</h1>"),
        (-1, "/odd/job/1", 200, None, 901, posting),
        (-1, "/odd/job/1", None, None, 901, None),
        (-1, "/odd/job/2", 200, None, 901.000001, None),
        (-1, "/odd/job/3", 304, None, 902.000001, None),
        (
            -2,
            "/api/companies",
            200,
            None,
            0,
            '[{"slug": "odd"}, {"slug": "odd"}, {"slug": 5}, {"slug": "a/b"}, {}]',
        ),
        (-2, "/odd", 200, None, 0, board),
        (-2, "/a/b", 200, None, 0, board),
        (-2, "/odd/job/1", 200, None, 0, posting),
        (-3, "/self", 301, "/self", 0, None),
        (-3, "/blank", 302, "", 0, None),
        (-3, "/to-blank", 307, f"{HOST}/blank", 0, None),
        *((-3, f"/hop/{hop}", 308, f"/hop/{hop + 1}", 900, None) for hop in range(33)),
    ]
    return [
        {
            "fetch_id": index - 1000,
            "run_id": run_id,
            "url": HOST + path,
            "status": status,
            "redirect_to": target,
            "fetched_at": NOON + timedelta(seconds=seconds),
            "body": body,
        }
        for index, (run_id, path, status, target, seconds, body) in enumerate(fetches)
    ]


def _make_posting(
    record_id: int, job_url: str | None, scraped_at: str | None, **overrides: str | None
) -> dict:
    defaults = {
        "run_id": -1,
        "job_title": "Cook",
        "company_name": "Odd Co",
        "company_path": "odd",
        "location": "Brisbane or Sydney",
        "description": "Stir.",
        "landed_at": NOON,
    }
    return {
        **defaults,
        "record_id": record_id,
        "job_url": job_url,
        "scraped_at": scraped_at,
        **overrides,
    }


_POSTINGS = [
    {"record_id": -1, "run_id": -2, "landed_at": NOON},
    _make_posting(-2, "", "2024-10-05", company_name="", company_path="brindlequay"),
    *[_make_posting(-3, "odd:a", "2024-10-05 12:00:00")] * 3,
    _make_posting(-4, "odd:a", "2024-10-05T23:00:00+11:00", job_title="COOK"),
    _make_posting(-5, "odd:a", "2024-10-06T02:30:00", location=None),
    _make_posting(-6, "odd:a", "2024-10-09T00:00:00.5Z", location=""),
    _make_posting(-7, "odd:a", "2024-10-20T23:30:00-00:45"),
    _make_posting(
        -8,
        "odd:b",
        "2024-10-07T00:00:00",
        job_title="\u00a0cook\t",
        company_name="ODD CO",
        company_path="odd-2",
    ),
    _make_posting(-9, "odd:c", "2024", company_name=" ", company_path=None),
    _make_posting(
        -10, "odd:c", "2024-02-30T00:00:00", company_name="Visa", company_path=""
    ),
    _make_posting(
        -11, "odd:c", "2024-10-05T12:00", company_name="ÉCOLE 𝒳", location="\u3000"
    ),
    _make_posting(
        -12,
        "odd:d",
        "2024-10-07T00:00:00",
        company_name="Odd Two",
        company_path="odd-2",
        description=" ",
    ),
    _make_posting(
        -13,
        "odd:e",
        "2024-10-07T00:00:00",
        company_name="odd two",
        company_path="Odd-3",
        description=" ",
    ),
]

_ELEMENTS = [
    {},
    None,
    "{}",
    [{"job_url": "odd:nested"}],
    {
        "job_url": "odd:a",
        "job_title": 7,
        "team": True,
        "benefits": ["a", "b"],
        "scraped_at": 1728129600.25,
    },
    {
        "job_url": "odd:a",
        "job_title": "Same time, later place",
        "scraped_at": "2024-10-05T12:00:00.250",
    },
    {
        "job_url": "odd:stored",
        "company_name": None,
        "Job_Title": "Wrong case",
        "scraped_at": "2024-10-05T12:00:00Z",
    },
    {"job_url": "odd:timeless", "scraped_at": None},
    {"job_url": "odd:f", "scraped_at": "1728129600"},
    {"job_url": "odd:g", "scraped_at": True},
    {"job_url": "odd:h", "scraped_at": 1e300},
]


def _to_multiline_json(document):
    """Serialize to multiline JSON. The list in a text field stays compact, as SQL can only return it in that form."""
    return re.sub(r'\[\s+"a",\s+"b"\s+]', '["a","b"]', json.dumps(document, indent=1))


def _make_object(
    key: str, body: object, modified_at: str = "2024-10-05T12:00:00"
) -> tuple:
    text = body if isinstance(body, str) else _to_multiline_json(body)
    return key, len(text.encode()), at(modified_at), text


_OBJECTS = [
    _make_object(
        "raw_data/odd/jobs_20241399_000000.json",
        {"total_jobs": 11, "australian_jobs": 11, "jobs": _ELEMENTS},
    ),
    _make_object("australian_jobs/odd/jobs_20241399_000000.json", {"jobs": _ELEMENTS}),
    _make_object("australian_jobs/again.json", {"jobs": _ELEMENTS[::-1] * 2}),
    _make_object(
        "raw_data/_a b:[c]%41.json",
        {"total_jobs": "1", "jobs": [{}]},
        "2024-03-01T00:00:00",
    ),
    _make_object(
        "raw_data/trailing.json",
        '{"total_jobs": 0, "jobs": []} and more',
        "2024-02-29T23:59:59.999999",
    ),
    _make_object(
        "raw_data/none.json",
        {"total_jobs": 0, "australian_jobs": 0, "jobs": []},
        "2025-02-28T00:00:00",
    ),
    _make_object("australian_jobs/none.json", "", "2025-02-28T00:00:00.000001"),
    _make_object("raw_data/bare.json", [{}], "2025-03-03T06:00:00"),
    _make_object("exports/wrapped.json", {"jobs": [{}]}, "2025-03-03T06:00:00"),
    _make_object("exports/odd.json", _ELEMENTS),
    _make_object("raw_data/notes.txt", {"jobs": [{}]}),
]

_REQUEST_BODIES = [
    _to_multiline_json({"table": "jobsprofiles", "data": _ELEMENTS}),
    '{"table": "jobsprofiles", "data": [{}]} trailing',
    '{"table": "jobsprofiles", "data": [{}]}]',
    "{'table': 'jobsprofiles', 'data': []}",
    '{"table": ["jobsprofiles"], "data": []}',
    '{"table": "jobsprofiles", "data": null}',
    '[{"table": "jobsprofiles", "data": []}]',
    "null",
    "1, 2",
    " ",
]

_KV_ITEMS = [
    "",
    "[]",
    '"text"',
    '{"team": {"S": "x"}} trailing',
    '{"note": {"S": "first"}, "note": {"N": "2"}, "Note": {"S": "other"}}',
    '{"a": {"S": "", "N": "1"}, "b": {"S": 5, "N": "-.5e1"}, "c": {"N": "many"}, "d": {"N": 3}, "e": "S", "f": null}',
    '{"job_title": {"NULL": true}, "company_name": {"S": "SYDNEY"}, "description": {"M": {"S": "deep"}}}',
    '{"scraped_at": {"S": "2025-02-28T00:00:00Z"}}',
    '{"scraped_at": {"S": "2025-02-27T23:00:00.000001-01:00"}}',
    '{"scraped_at": {"S": "soon", "N": "1740787200"}}',
    '{"scraped_at": {"N": "1.7407872E+9"}}',
]


def _make_events() -> list[tuple]:
    base_ms = int(at("2025-02-28T00:00:00").replace(tzinfo=UTC).timestamp() * 1000)
    lines = [
        (-1, '爬虫执行成功 {"total_jobs": 1000}'),
        (0, "开始执行"),
        (900_000, '爬虫执行成功 {"total_jobs": null, "total_jobs":\t7}'),
        (1_000_000, "Lambda函数执行失败 开始执行"),
        (1_900_001, "Lambda函数执行失败 执行时间: 99"),
        (2_000_000, "开始执行"),
        (2_000_000, "开始执行"),
        (2_000_000, "Lambda函数执行失败"),
        (86_399_998, "执行时间:3.5"),
        (86_399_998, "执行时间: 4."),
        (86_399_999, "执行时间: n/a"),
        (86_400_000, "开始执行"),
        (
            86_400_000,
            "fetch failed company= reason=x fetch failed company=a=b reason=c\u00a0d",
        ),
        (86_400_000, None),
    ]
    return [
        (index - 1000, "odd", base_ms + offset, 0, message)
        for index, (offset, message) in enumerate(lines)
    ] * 2


def _make_profile(profile_id: int, job_url: str | None, **overrides) -> dict:
    defaults = {
        "job_id": "odd",
        "source": "job_board",
        "processed_at": NOON,
        "country": "Australia",
        "status": "active",
    }
    return {**defaults, "profile_id": profile_id, "job_url": job_url, **overrides}


EDGE_CASE_ROWS = {
    "crawl_pages": _make_fetches(),
    "raw_postings": _POSTINGS,
    "raw_postings_b": [
        (
            "odd:a",
            "Cook ",
            "Other",
            None,
            None,
            None,
            "WA-based, not awa or wa2",
            1728129600.0,
        ),
        (
            "odd:a",
            "Other",
            "Odd Co",
            None,
            "",
            "",
            "🍜" * 300 + " Hobart",
            1728129600.0,
        ),
        ("odd:a", "Cook", "Odd Co", "Brisbane or Sydney", "Old", None, None, -0.5),
        ("", "", "", "éact_nt", None, None, None, 1e18),
    ],
    "lake_objects": _OBJECTS,
    "push_requests": [
        (index - 1000, NOON, body) for index, body in enumerate(_REQUEST_BODIES)
    ],
    "job_profiles": [
        _make_profile(-1, None),
        _make_profile(-2, "", company_name="ÉCOLE", location="", city="other"),
        _make_profile(-3, "odd:timeless"),
        _make_profile(-4, "odd:stored", scraped_at=NOON),
        _make_profile(-5, "odd:stored", scraped_at=NOON, job_title="Lower id"),
    ],
    "kv_records": [(index - 1000, item) for index, item in enumerate(_KV_ITEMS)],
    "crawler_logs": _make_events(),
    "region_labels": [
        ("odd:a", None, NOON),
        ("odd:c", True, NOON),
        ("odd:unseen", False, NOON),
    ],
    "known_companies": [("c++.(x)",), ("wa",)],
    "listing_requests": [
        (-1, "0", "+1300", None, None),
        (-2, "99999999999999999999", "1400", "", ""),
        (-3, "-0", "99999999999999999999", None, None),
        (-4, " 5", "-99999999999999999999", None, None),
        (-5, "5", None, "^$|école", ".*"),
        (-6, "5", None, "*", None),
    ],
}
