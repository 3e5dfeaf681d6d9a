"""Tests for extraction and crawl jobs, checked against a sequential reference crawler."""

from collections import Counter
from contextlib import suppress
from datetime import UTC
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    raise_error,
    repeat,
    when,
)

from jobwharf.plans import crawl
from jobwharf.plans.landing import run_log_table
from jobwharf.queries import SNAPSHOT_TIME
from jobwharf.queries import crawl as queries
from jobwharf.schemas import POSTING_FIELDS
from jobwharf.sinks.tables import Table
from jobwharf.sources.tables import read_table
from jobwharf.vocabulary import REGION_KEYWORDS
from tests import naive_crawler as naive
from tests.naive_crawler import crawl_naively, posting_to_tuple, serving_rows
from tests.support import (
    Stopped,
    assert_rows_equal,
    at,
    to_row_multiset,
    count_spark_jobs,
    frame,
    read_json_files,
    read_json_lines,
    records,
    stop,
    read_stored_records,
)


@pytest.fixture(scope="module")
def fetches(data_dir):
    return read_stored_records(data_dir, "crawl_pages")


@pytest.fixture(scope="module")
def posting_fetches(fetches):
    return [
        fetch for fetch in fetches if fetch["status"] == 200 and "/job/" in fetch["url"]
    ]


@pytest.fixture(scope="module")
def known(data_dir):
    return [row["slug"] for row in read_stored_records(data_dir, "known_companies")]


@pytest.fixture(scope="module")
def crawled(fetches, known):
    return crawl_naively(fetches, known)


def board_of(fetch):
    return urlsplit(fetch["url"]).path.split("/")[1]


def test_main_crawler_extraction(spark, data_dir, posting_fetches):
    expected = [
        (
            fetch["fetch_id"],
            *posting_to_tuple(naive.build_main_posting(fetch, board_of(fetch))),
        )
        for fetch in posting_fetches
    ]
    assert_rows_equal(queries.main_crawler_postings(spark, data_dir), expected)


def test_directory_crawler_extraction(spark, data_dir, posting_fetches):
    postings = {
        fetch["fetch_id"]: naive.directory_posting(fetch) for fetch in posting_fetches
    }
    expected = [
        (fetch_id, *posting.values())
        for fetch_id, posting in postings.items()
        if posting
    ]
    assert_rows_equal(queries.directory_crawler_postings(spark, data_dir), expected)


def test_selector_coverage(spark, data_dir, posting_fetches):
    page_counts = Counter(map(board_of, posting_fetches))
    selector_counts = Counter(
        (board_of(fetch), field, selector)
        for fetch in posting_fetches
        for field, (selector, _) in naive.parse_main_fields(fetch["body"]).items()
        if field not in ("requirements", "benefits")
    )
    expected = [
        (*key, count, count / page_counts[key[0]])
        for key, count in selector_counts.items()
    ]
    assert_rows_equal(queries.selector_coverage(spark, data_dir), expected)


def test_daily_job_writes_crawled_postings_to_lake_and_landing(
    spark, data_dir, fetches, known, crawled, tmp_path
):
    lake = tmp_path / "lake"
    landing = tmp_path / "landing"
    summary = crawl.crawl_to_lake(
        read_table(spark, data_dir, "crawl_pages"), str(lake), str(landing), known
    )

    total_counts = Counter(run_id for run_id, _, _ in crawled)
    australian_counts = Counter(
        run_id for run_id, _, is_australian in crawled if is_australian
    )
    assert_rows_equal(
        summary,
        [
            (
                run_id,
                run.started_at,
                len(run.home_slugs() | set(known)),
                total_counts[run_id],
                australian_counts[run_id],
            )
            for run_id, run in naive.group_by_run(fetches).items()
        ],
    )

    raw, curated = (
        read_json_files(lake / zone).values()
        for zone in ("raw_data", "australian_jobs")
    )
    payloads = read_json_lines(landing, "id-*/part-*")
    expected_curated = to_row_multiset(
        posting_to_tuple(posting)
        for _, posting, is_australian in crawled
        if is_australian
    )
    assert (len(raw), len(curated)) == (len(total_counts), len(australian_counts))
    assert to_row_multiset(
        posting_to_tuple(job) for doc in raw for job in doc["jobs"]
    ) == to_row_multiset(posting_to_tuple(row[1]) for row in crawled)
    assert (
        to_row_multiset(posting_to_tuple(job) for doc in curated for job in doc["jobs"])
        == expected_curated
    )
    assert (
        to_row_multiset(
            posting_to_tuple(job) for payload in payloads for job in payload["data"]
        )
        == expected_curated
    )
    assert all(
        tuple(job) == POSTING_FIELDS for payload in payloads for job in payload["data"]
    )

    for entry in records(run_log_table(spark, str(lake)).read()):
        for file_column, count_column in (
            ("raw_file", "total_jobs"),
            ("curated_file", "australian_jobs"),
        ):
            pattern = entry[file_column]
            count = entry[count_column]
            assert len(list(lake.glob(pattern))) == 1 if count else pattern is None


def test_crawl_to_serving_matches_reference_crawler(spark, data_dir, crawled):
    assert_rows_equal(queries.crawl_to_serving(spark, data_dir), serving_rows(crawled))


def test_interrupted_crawl_recovers_without_data_loss_or_duplicates(
    spark, data_dir, known, crawled, tmp_path, monkeypatch
):
    pages = read_table(spark, data_dir, "crawl_pages")
    paths = [
        str(tmp_path / name) for name in ("lake", "landing", "serving", "quarantine")
    ]
    for target, step, run_filter in (
        (Table, "append", "run_id % 4 = 1"),
        (crawl, "ingest_landed_payloads", "run_id % 2 = 1"),
    ):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(target, step, stop)
            crawl.crawl_to_serving(
                pages.filter(run_filter), *paths, SNAPSHOT_TIME, known
            )
    assert_rows_equal(
        crawl.crawl_to_serving(pages, *paths, SNAPSHOT_TIME, known),
        serving_rows(crawled),
    )


def test_crawl_handles_thousands_of_known_companies(
    spark, data_dir, fetches, known, tmp_path
):
    boards = sorted({board_of(fetch) for fetch in fetches if "/job/" in fetch["url"]})
    slugs = sorted(
        {*known, *boards[::2], *(f"board-{index}" for index in range(5_000))}
    )
    pages = read_table(spark, data_dir, "crawl_pages")
    known_companies = frame(spark, "known_companies", zip(slugs))
    paths = [
        str(tmp_path / name) for name in ("lake", "landing", "serving", "quarantine")
    ]
    served = crawl.crawl_to_serving(pages, *paths, SNAPSHOT_TIME, known_companies)
    assert_rows_equal(served, serving_rows(crawl_naively(fetches, slugs)))
    expected_counts = [
        (run_id, len(run.home_slugs() | set(slugs)))
        for run_id, run in naive.group_by_run(fetches).items()
    ]
    assert_rows_equal(
        crawl.crawl_to_lake(pages, paths[0], known=known_companies).select(
            "run_id", "companies"
        ),
        expected_counts,
    )


def build_small_crawl(spark, with_late_page):
    """Build two runs of a board that links its second job twice. Run 1's fetch of that job is the late page."""
    pages = {
        "": '<a href="/visa">',
        "/visa": '<a href="/visa/job/1"><a href="/visa/job/2"><a href="/visa/job/2">',
        "/visa/job/2": '<h1>Nurse</h1><div class="company-name">Visa</div>',
        "/visa/job/1": '<h1>Cook</h1><div class="company-name">Visa</div>',
    }
    rows = [
        (
            10 * run_id + index,
            run_id,
            naive.HOST + path,
            200,
            None,
            at(f"2024-01-0{run_id}T00:00:0{9 - index}"),
            body,
        )
        for run_id in (1, 2)
        for index, (path, body) in enumerate(pages.items())
    ]
    return frame(
        spark, "crawl_pages", [row for row in rows if with_late_page or row[0] != 12]
    )


@pytest.mark.parametrize("stops_before_the_log", [False, True])
def test_rerun_with_late_page_matches_full_load(
    spark, tmp_path, monkeypatch, stops_before_the_log
):
    paths = [
        str(tmp_path / name) for name in ("lake", "landing", "serving", "quarantine")
    ]
    with monkeypatch.context() as patch, suppress(Stopped):
        if stops_before_the_log:
            patch.setattr(Table, "append", stop)
        crawl.crawl_to_serving(
            build_small_crawl(spark, False), *paths, SNAPSHOT_TIME, []
        )
    served = crawl.crawl_to_serving(
        build_small_crawl(spark, True), *paths, SNAPSHOT_TIME, []
    )

    assert_rows_equal(
        served.select("job_title"), [("Cook",), ("Nurse",), ("Nurse",)] * 2
    )
    assert_rows_equal(
        run_log_table(spark, paths[0]).read().select("run_id", "total_jobs"),
        [(1, 3), (2, 3)],
    )
    for zone in ("raw_data", "australian_jobs"):
        documents = read_json_files(tmp_path / "lake" / zone).values()
        assert [(doc["total_jobs"], len(doc["jobs"])) for doc in documents] == [
            (3, 3)
        ] * 2


def test_late_page_overwrites_run_export(spark, tmp_path):
    for with_late_page in (False, True):
        export = crawl.export_directory_crawl(
            build_small_crawl(spark, with_late_page), str(tmp_path)
        )
    assert_rows_equal(
        export.postings.select("job_title"), [("Cook",), ("Nurse",), ("Nurse",)] * 2
    )


def test_both_crawlers_preserve_21_million_character_description(spark, tmp_path):
    opening_tags = lit('<div class="description"><div class="section page-centered">')
    closing_tags = lit("</div></div>")
    description = concat(
        opening_tags, repeat(col("run_id").cast("string"), 21_000_000), closing_tags
    )
    pages = build_small_crawl(spark, True).filter("fetch_id in (10, 11, 13)")
    pages = pages.withColumn(
        "body", concat_ws("", "body", when(col("fetch_id") == 13, description))
    )
    paths = [
        str(tmp_path / name) for name in ("lake", "landing", "serving", "quarantine")
    ]
    served = crawl.crawl_to_serving(pages, *paths, SNAPSHOT_TIME, [])
    for postings in (
        served,
        crawl.export_directory_crawl(pages, str(tmp_path)).postings,
    ):
        assert_rows_equal(
            postings.select("job_title", octet_length("description")),
            [("Cook", 21_000_000)],
        )


def test_rerun_does_not_read_page_bodies_of_unchanged_runs(spark, tmp_path):
    def write_to_lake(pages):
        return crawl.crawl_to_lake(pages, str(tmp_path / "lake"), known=[])

    assert (
        count_spark_jobs(spark, lambda: write_to_lake(build_small_crawl(spark, False)))
        <= 25
    )
    build_small_crawl(spark, True).write.parquet(str(tmp_path / "pages"))
    guarded_body = when(
        col("run_id") == 2, raise_error("this page was read")
    ).otherwise(col("body"))
    summary = write_to_lake(
        spark.read.parquet(str(tmp_path / "pages")).withColumn("body", guarded_body)
    )
    assert_rows_equal(summary.select("run_id", "total_jobs"), [(1, 3), (2, 3)])


def test_crawl_without_postings_writes_no_documents(spark, tmp_path):
    pages = frame(
        spark, "crawl_pages", [(1, 1, naive.HOST, 500, None, SNAPSHOT_TIME, None)]
    )
    paths = [
        str(tmp_path / name) for name in ("lake", "landing", "serving", "quarantine")
    ]
    assert_rows_equal(crawl.crawl_to_serving(pages, *paths, SNAPSHOT_TIME), [])
    assert_rows_equal(crawl.export_directory_crawl(pages, str(tmp_path)).postings, [])
    assert not list(tmp_path.rglob("*.json"))


def test_directory_export(spark, data_dir, fetches):
    expected_rows, posting_counts = [], Counter()
    for run_id, run in naive.group_by_run(fetches).items():
        for slug in run.directory_slugs():
            postings = list(
                filter(None, map(naive.directory_posting, run.linked_pages(slug)))
            )
            posting_counts[run_id, slug] += len(postings)
            for posting in postings:
                *text_fields, scraped_at = posting.values()
                search_text = "{company_name} {location} {description}".format(
                    **posting
                ).lower()
                if any(keyword in search_text for keyword in REGION_KEYWORDS):
                    expected_rows.append(
                        (
                            run_id,
                            slug,
                            *text_fields,
                            scraped_at.replace(tzinfo=UTC).timestamp(),
                        )
                    )
    assert_rows_equal(queries.directory_crawl_export(spark, data_dir), expected_rows)

    exported_counts = Counter(row[:2] for row in expected_rows)
    expected_counts = [
        (*key, posting_counts[key], exported_counts[key]) for key in posting_counts
    ]
    assert_rows_equal(
        queries.directory_company_counts(spark, data_dir), expected_counts
    )


def test_directory_export_for_single_company(spark, data_dir, tmp_path):
    pages = read_table(spark, data_dir, "crawl_pages").filter("run_id in (-1, -2, -3)")
    export = crawl.export_directory_crawl(pages, str(tmp_path), company="odd")
    assert_rows_equal(
        export.companies, [(-1, "odd", 2, 2), (-2, "odd", 2, 2), (-3, "odd", 0, 0)]
    )
    assert [
        len(postings) for postings in read_json_files(tmp_path / "exports").values()
    ] == [2, 2]
    assert all(
        "Perth 🍜" in path.read_text(encoding="utf-8")
        for path in tmp_path.rglob("*.json")
    )
