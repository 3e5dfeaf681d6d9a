"""Tests for parallel reads of large documents and the compaction that produces them.

All files, including the corrupt ones, are synthetic.
"""

import json
import os
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from jobwharf.plans import compaction
from jobwharf.plans.compaction import CompactedLake
from jobwharf.plans.lake import restore_lake
from jobwharf.queries import lake_sql
from jobwharf.sinks import documents
from jobwharf.sources import lake
from jobwharf.sources.tables import read_table
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    file_states,
    read_json_files,
    records,
    stop,
)

EDGE_CASE_TEXTS = [
    "",
    "\\",
    "\\" * 7 + '"',
    '"},{"',
    "],[",
    "é🍜\n",
    '{"jobs":[1,2]}',
    "\\\\",
]


def put(base_dir, key, text, month=1):
    (base_dir / key).parent.mkdir(parents=True, exist_ok=True)
    (base_dir / key).write_text(text, encoding="utf-8")
    os.utime(base_dir / key, (0, (31 * month - 20) * 86_400))


def read_document_entries(spark, lake_dir, split_bytes):
    return lake.explode_documents(
        lake.parse_documents(
            lake.read_documents(spark, str(lake_dir), split_bytes=split_bytes)
        )
    )


def generate_random_document(rng, is_top_level_array):
    def generate_value(depth):
        if depth == 0 or rng.random() < 0.4:
            return rng.choice([*EDGE_CASE_TEXTS, 1.5, None, True])
        values = [generate_value(depth - 1) for _ in range(rng.randrange(3))]
        return (
            values
            if rng.random() < 0.5
            else dict(zip(rng.sample(EDGE_CASE_TEXTS, 2), values))
        )

    postings = [
        {"team": rng.choice(EDGE_CASE_TEXTS), "jobs": generate_value(2)}
        for _ in range(rng.randrange(6))
    ]
    jobs = [
        posting if rng.random() < 0.8 else [generate_value(1)] for posting in postings
    ]
    document = (
        jobs
        if is_top_level_array
        else {"before": generate_value(3), "jobs": jobs, "after": generate_value(3)}
    )
    text = json.dumps(
        document, indent=rng.choice([None, 0, 2]), ensure_ascii=rng.random() < 0.5
    )
    offset = rng.randrange(len(text))
    corrupted_texts = [
        text[:offset],
        text[:offset] + text[offset + 1 :],
        text[:offset] + rng.choice('[]{},"\\') + text[offset:],
    ]
    return rng.choice([text, f"\n {text}\n", *corrupted_texts])


def parse_expected_entries(key, text):
    """Return the expected loader entries for a file, using the standard library's JSON parser as the reference."""
    try:
        document = json.loads(text)
    except ValueError:
        document = None
    jobs = (
        document
        if key.startswith("exports")
        else document.get("jobs") if isinstance(document, dict) else None
    )
    if not isinstance(jobs, list) or not jobs:
        return [(key, None, None, isinstance(jobs, list))]
    return [
        (key, position, job.get("team") if isinstance(job, dict) else None, True)
        for position, job in enumerate(jobs)
    ]


@pytest.mark.parametrize("split_bytes", [1, 7, 100])
def test_parsing_is_independent_of_split_boundaries(spark, tmp_path, split_bytes):
    envelopes = [
        '{"jobs": [{"team": "old"}], "j\\u006fbs": [{"team": "new"}]}',
        '{"jobs": [{}], "jobs": 5}',
        '{"jobs": {}}',
        '{"jobs": [ ]}',
        '{"jobs": [{},]}',
        '{"jobs": [,{}]}',
        '{"jobs": [{},,{}]}',
        '{"jobs": [{} {}]}',
        '{"jobs": [{}}]',
        '{"jobs": [{"a": [1}]]}',
        '{"a": [], "jobs": [], "b": {}}',
        '{"a": {"jobs": [{}]}}',
        '{"jobs": [{}]} x',
        '{"jobs": []}{"jobs": []}',
        '{"a": {1, 2}, "jobs": [{}]}',
        '{"a": ["b": 1], "jobs": [{}]}',
        '{"a": {"b": 1, }, "jobs": [{}]}',
        '[{"jobs": []}]',
        '}{"jobs": [{}]}{',
        '"text"',
        "   ",
        '{"jobs": [NaN',
    ]
    files = {f"raw_data/{index}.json": text for index, text in enumerate(envelopes)}
    files |= {
        "exports/none.json": "[]",
        "exports/object.json": "{}",
        "exports/number.json": "7 [{}]",
    }
    rng = random.Random(split_bytes)
    for index in range(40 if split_bytes == 1 else 200):
        files[f"{('raw_data', 'exports')[index % 2]}/drawn{index}.json"] = (
            generate_random_document(rng, index % 2)
        )
    for key, text in files.items():
        put(tmp_path, key, text)
    result_df = read_document_entries(spark, tmp_path, split_bytes).select(
        "object_key", "position", "team", "is_readable"
    )
    assert_rows_equal(
        result_df,
        [
            entry
            for key, text in files.items()
            for entry in parse_expected_entries(key, text)
        ],
    )


def test_single_line_document_is_read_in_parallel_and_rejected_if_truncated(
    spark, tmp_path
):
    jobs = [
        {"team": str(index), "description": "\\" * (30_000 if index == 77 else 50)}
        for index in range(5_000)
    ]
    text = json.dumps({"jobs": jobs})
    put(tmp_path, "raw_data/whole.json", text)
    put(tmp_path, "raw_data/cut.json", text[:-1])
    put(
        tmp_path, "raw_data/spoilt.json", text.replace('"team": "4000"', '"team": oops')
    )

    entries_df = read_document_entries(spark, tmp_path, 20_000)
    rows = records(
        lake.select_postings(entries_df).withColumn("task", spark_partition_id())
    )
    assert {row["object_key"] for row in rows} == {"raw_data/whole.json"}
    assert [
        {name: row[name] for name in jobs[0]}
        for row in sorted(rows, key=lambda row: row["position"])
    ] == jobs
    assert len({row["task"] for row in rows}) >= 6
    assert_rows_equal(
        lake.select_unreadable_files(entries_df),
        [("raw_data/cut.json",), ("raw_data/spoilt.json",)],
    )

    put(tmp_path, "raw_data/whole.json", text, month=2)
    with pytest.raises(Exception, match="changed while it was being read"):
        entries_df.count()


def test_compacted_documents_round_trip_through_split_reads(
    spark, data_dir, tmp_path, unmerged_partitions
):
    objects_df = read_table(spark, data_dir, "lake_objects")
    compacted_lake = CompactedLake(spark, f"{tmp_path}/new", 10_000)
    restore_lake(objects_df, f"{tmp_path}/old")
    compacted_lake.update(f"{tmp_path}/old", objects_df)
    assert_matches_sql(compacted_lake.read(), lake_sql.LAKE_COMPACTION, data_dir)
    assert all(
        document["total_jobs"] == len(document["jobs"])
        for document in read_json_files(tmp_path / "new/lake/raw_data").values()
    )


def test_compaction_copies_postings_verbatim_and_records_provenance(spark, tmp_path):
    posting = '{"team": {"a":\n 1e3}, "pay": 0.10000000000000000000001, "x": "\\ud83c"}'
    files = {
        "raw_data/é.json": '{"jobs": [{"team": "last"}]}',
        "raw_data/b.json": f'{{"jobs": [{posting}, {{}}, 7, {{}}]}}',
        "raw_data/cut.json": '{"jobs": [{}',
        "exports/empty.json": "",
        "exports/a.json": "[null, {}]",
        "australian_jobs/none.json": '{"jobs": []}',
    }
    for key, text in files.items():
        put(tmp_path / "old", key, text)
    source_states = file_states(tmp_path / "old")
    compacted_lake = CompactedLake(spark, f"{tmp_path}/new")
    compacted_lake.update(f"{tmp_path}/old")

    raw_key = "raw_data/month_1970-01.json"
    exports_key = "exports/month_1970-01.json"
    assert set(file_states(tmp_path / "new/lake")) == {raw_key, exports_key}
    assert posting in (tmp_path / "new/lake" / raw_key).read_text(encoding="utf-8")
    assert read_json_files(tmp_path / "new/lake/exports") == {
        "month_1970-01.json": [{}]
    }
    expected_spans = [
        (raw_key, 0, 2, "raw_data/b.json", 0),
        (raw_key, 2, 1, "raw_data/b.json", 3),
        (raw_key, 3, 1, "raw_data/é.json", 0),
    ]
    assert_rows_equal(
        compacted_lake.provenance.read(),
        [*expected_spans, (exports_key, 0, 1, "exports/a.json", 1)],
    )
    assert_rows_equal(
        compacted_lake.quarantine.read(),
        [("raw_data/cut.json", raw_key), ("exports/empty.json", exports_key)],
    )
    assert file_states(tmp_path / "old") == source_states


def test_rerun_rewrites_only_changed_months_even_after_interruption(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "old"
    compacted_lake = CompactedLake(spark, f"{tmp_path}/new")
    source_dir.mkdir()
    assert_rows_equal(
        compaction.compact_lake(spark, str(source_dir), f"{tmp_path}/new"), []
    )
    for month in (1, 2, 3):
        put(source_dir, f"exports/{month}.json", f'[{{"team": "{month}"}}]', month)
    compacted_lake.update(str(source_dir))
    january_states = file_states(tmp_path / "new/lake", "*-01.json")

    put(source_dir, "exports/0.json", '[{"team": "late"}]', month=2)
    (source_dir / "exports/3.json").unlink()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            compaction,
            "write_documents",
            lambda *args: stop(documents.write_documents(*args)),
        )
        compacted_lake.update(str(source_dir))
    compacted_lake.update(str(source_dir))
    expected = [
        (0, "exports/1.json", "1"),
        (0, "exports/0.json", "late"),
        (1, "exports/2.json", "2"),
    ]
    assert_rows_equal(
        compacted_lake.read().select("position", "source_key", "team"), expected
    )
    assert (
        january_states
        and file_states(tmp_path / "new/lake", "*-01.json") == january_states
    )

    states_before_rerun = file_states(tmp_path / "new")
    compacted_lake.update(str(source_dir))
    assert file_states(tmp_path / "new") == states_before_rerun
