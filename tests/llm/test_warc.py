"""Tests for WARC archive round trips, file contents and crash recovery. Corrupt files are synthetic."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql.functions import col

from jobwharf import storage
from jobwharf.llm import queries, queries_sql
from jobwharf.llm.warc import read_archive, read_files, write_archive
from jobwharf.llm.warc_records import read_records
from tests.llm.support import assert_matches_sql, add_conflicting_columns
from tests.support import Stopped, assert_rows_equal, at, frame, records, stop

PAGE_SCHEMA = "page_id bigint, url string, html string"


def crawl():
    """Generate skewed pages: a third share one URL and another third share one payload."""
    rng = random.Random(1)
    urls = (
        f"https://h{page_id % 7}.test/{page_id}" if page_id % 3 else "https://hot.test/"
        for page_id in range(600)
    )
    return [
        (n, url, "same" * 300 if n % 3 == 1 else rng.randbytes(700).hex())
        for n, url in enumerate(urls)
    ]


def read_archive_bytes(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_archived_pages_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.archived_pages(spark, corpus_dir),
        queries_sql.ARCHIVED_PAGES,
        corpus_dir,
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    responses = [
        (9, "http://b.test/", large),
        (9, "http://b.test/", large),
        (3, None, small),
        (4, "", small),
    ]
    responses += [
        (5, "http://a.test/é b\r\nX: y", warc_like),
        (6, "u", None),
        (None, "u", ""),
        (-7, "u", "y" * 5_000_000),
    ]
    revisits = [
        (1, "http://z.test/", large),
        (1, "http://z.test/", large),
        (None, "http://a.test/", large),
    ]
    pages = add_conflicting_columns(
        frame(spark, PAGE_SCHEMA, responses + revisits), "payload key capture shard"
    )
    write_archive(pages, str(tmp_path))

    actual = read_archive(spark, str(tmp_path))
    expected = [
        (page_id, "response", (html or "").encode(), None)
        for page_id, _, html in responses
    ]
    expected += [(page_id, "revisit", None, 9) for page_id, _, _ in revisits]
    assert_rows_equal(
        actual.select("page_id", "record_type", "payload", "refers_to"), expected
    )
    rows_by_id = {row["record_id"]: row for row in records(actual)}
    assert len(rows_by_id) == len(expected)
    assert {row["url"] for row in rows_by_id.values()} >= {
        "about:blank",
        "http://a.test/%C3%A9%20b%0D%0AX:%20y",
    }
    for revisit in (row for row in rows_by_id.values() if row["refers_to"]):
        payload = rows_by_id[revisit["refers_to_record"]]["payload"]
        assert (revisit["payload_bytes"], revisit["payload_digest"]) == (
            1_000,
            hashlib.sha1(payload).hexdigest(),
        )


def test_files_are_sorted_balanced_size_capped_and_independent_of_partitioning(
    spark, tmp_path
):
    pages = frame(spark, PAGE_SCHEMA, crawl())
    options = {"shards": 6, "max_file_bytes": 40_000}
    manifest = records(write_archive(pages, str(tmp_path / "one"), **options))
    write_archive(pages.repartition(5, "html"), str(tmp_path / "other"), **options)

    files = read_archive_bytes(tmp_path / "one")
    assert files == read_archive_bytes(tmp_path / "other")
    checksums = {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    assert {row["file"]: row["sha256"] for row in manifest} == checksums
    assert len(files) > 12 and max(map(len, files.values())) <= 40_000
    shard_sizes = [
        sum(row["records"] for row in manifest if f"-{shard:05d}-" in row["file"])
        for shard in range(6)
    ]
    assert sum(shard_sizes) == 600 and max(shard_sizes) < 180

    parsed_files = [
        list(read_records(io.BytesIO(gzip.decompress(content))))
        for content in files.values()
    ]
    assert {file_records[0]["record_type"] for file_records in parsed_files} == {
        "warcinfo"
    }
    sort_keys = [
        (record["url"], record["page_id"])
        for file_records in parsed_files
        for record in file_records[1:]
    ]
    assert sort_keys == sorted(sort_keys)


def test_crash_before_manifest_publishes_nothing_and_rerun_completes(
    spark, tmp_path, monkeypatch
):
    pages = frame(spark, PAGE_SCHEMA, crawl())
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            storage,
            "publish",
            lambda _spark, _folder, write: stop(write(str(tmp_path / "_draft"))),
        )
        write_archive(pages, str(tmp_path), shards=4)
    assert read_archive_bytes(tmp_path)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_archive(spark, str(tmp_path))

    write_archive(pages, str(tmp_path), shards=2)
    assert_rows_equal(
        read_archive(spark, str(tmp_path)).select("page_id"), pages.select("page_id")
    )
    with pytest.raises(FileExistsError):
        write_archive(pages, str(tmp_path))


def test_record_dates_are_utc_and_corruption_is_detected(spark, tmp_path):
    pages = frame(
        spark,
        f"{PAGE_SCHEMA}, seen timestamp",
        [(1, "http://a.test/", "hello", at("2024-10-06T02:30:05.9"))],
    )
    write_archive(pages, str(tmp_path), fetched_at=col("seen"))
    [content] = map(gzip.decompress, read_archive_bytes(tmp_path).values())
    assert content.count(b"WARC-Date: 2024-10-06T02:30:05Z\r\n") == 2
    for corrupted in (
        content.replace(b"hello", b"jello"),
        content[:-7],
        content[:-150],
        b"junk" + content,
    ):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(corrupted)))


def test_reads_uncompressed_third_party_warc(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    )
    actual = read_files(frame(spark, "file string", [("a.warc",)]), str(tmp_path))
    assert_rows_equal(
        actual.select("position", "record_type", "payload", "page_id"),
        [(0, "resource", b"hi", None)],
    )


def test_empty_table_round_trips(spark, tmp_path):
    assert_rows_equal(write_archive(frame(spark, PAGE_SCHEMA, []), str(tmp_path)), [])
    assert_rows_equal(read_archive(spark, str(tmp_path)), [])
