"""Synthetic random rows with low-cardinality values, so that every kind of tie and duplicate occurs."""

import json
import random
from datetime import UTC, timedelta

from tests.support import at

HOST = "https://jobs.example"
FIRST_ID = -100_000

_TIMES = [
    at("2024-12-29T23:59:59.5") + timedelta(days=day, seconds=half / 2)
    for day in (0, 2, 9)
    for half in (0, 1)
]
_URLS = [None, "", *(f"tangle:{index}" for index in range(25))]
_TEXTS = {
    "job_title": [None, "", "Cook", "cook ", "￮", "𝒳"],
    "company_name": [None, "", " ", "Knot", "KNOT\t", "Loop Labs"],
    "company_path": [None, "", "knot", "Knot", "loop"],
    "location": [None, "", "perth", "Darwin, Perth"],
    "department": [None, ""],
    "description": [None, "", "Tie.", "tie."],
}
_PATHS = [
    "",
    "/knot",
    "/loop",
    "/knot/page/2",
    *(f"/knot/job/{index}" for index in range(4)),
]
_MESSAGES = [
    "开始执行",
    "开始执行",
    '爬虫执行成功 "total_jobs": 2',
    "Lambda函数执行失败",
    "执行时间: 1",
    None,
]


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    rng = random.Random(seed)

    def make_ids(count: int) -> list[int]:
        return rng.sample(range(FIRST_ID, FIRST_ID + count), count)

    def make_posting() -> dict:
        timestamp = rng.choice(_TIMES)
        scraped_at_values = [
            None,
            "soon",
            timestamp.isoformat(),
            (timestamp + timedelta(hours=10)).isoformat() + "+10:00",
        ]
        text_fields = {field: rng.choice(values) for field, values in _TEXTS.items()}
        return {
            **text_fields,
            "job_url": rng.choice(_URLS),
            "scraped_at": rng.choice(scraped_at_values),
        }

    def make_postings() -> list[dict]:
        return [make_posting() for _ in range(rng.randrange(6))]

    def make_raw_posting(record_id: int) -> dict:
        return {
            **make_posting(),
            "record_id": record_id,
            "run_id": FIRST_ID + record_id % 2,
            "landed_at": _TIMES[0],
        }

    def make_directory_posting() -> dict:
        epoch_seconds = rng.choice(_TIMES[:2]).replace(tzinfo=UTC).timestamp()
        return {name: text or "" for name, text in make_posting().items()} | {
            "scraped_at": epoch_seconds
        }

    def make_profile(profile_id: int) -> dict:
        constants = {
            "source": "job_board",
            "processed_at": _TIMES[0],
            "country": "Australia",
            "status": "active",
        }
        id_fields = {"profile_id": profile_id, "job_id": str(rng.randrange(15))}
        return {
            **make_posting(),
            **constants,
            **id_fields,
            "scraped_at": rng.choice([None, *_TIMES]),
        }

    def make_fetch(fetch_id: int) -> tuple:
        status = rng.choice([200, 200, 200, 301, 302, 404, None])
        redirect_to = rng.choice([None, *_PATHS])
        fetched_at = _TIMES[0] + timedelta(
            seconds=rng.choice([0, 0.4, 0.5, 1, 1.4, 900, 901])
        )
        body = "".join(f'<a href="{path}">' for path in rng.choices(_PATHS, k=4))
        return (
            fetch_id,
            FIRST_ID + rng.randrange(10),
            HOST + rng.choice(_PATHS),
            status,
            redirect_to,
            fetched_at,
            body,
        )

    def make_event(event_id: int) -> tuple:
        ts_ms = 1_735_516_800_000 + 450_000 * rng.randrange(40) + rng.randrange(2)
        return event_id, rng.choice(["knot", "loop"]), ts_ms, 0, rng.choice(_MESSAGES)

    def with_duplicates(rows: list) -> list:
        return rows + rng.choices(rows, k=len(rows) // 3)

    return {
        "raw_postings": with_duplicates([make_raw_posting(i) for i in make_ids(200)]),
        "raw_postings_b": with_duplicates(
            [make_directory_posting() for _ in range(60)]
        ),
        "job_profiles": [make_profile(i) for i in make_ids(40)],
        "crawl_pages": [make_fetch(i) for i in make_ids(180)],
        "crawler_logs": with_duplicates([make_event(i) for i in make_ids(120)]),
        "push_requests": [
            (
                i,
                rng.choice(_TIMES),
                json.dumps({"table": "jobsprofiles", "data": make_postings()}),
            )
            for i in make_ids(30)
        ],
        "lake_objects": [
            (
                f"australian_jobs/tangle{i}.json",
                1,
                _TIMES[0],
                json.dumps({"jobs": make_postings()}),
            )
            for i in make_ids(40)
        ],
    }
