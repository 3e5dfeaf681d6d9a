"""Tests for tables and files on shared storage."""

import os
import shutil
from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from jobwharf import storage
from jobwharf.sinks.objects import write_objects
from jobwharf.sinks.tables import KeyedTable, Table
from jobwharf.sources.objects import _expand_folders, list_objects, read_objects
from jobwharf.streaming.batches import run_batches
from tests.support import assert_rows_equal, at, frame

SCHEMA = "key string, value int"
MONTHLY = "key string, month date"


def test_session_preserves_explicit_config_and_applies_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "Australia/Sydney"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"


def test_scratch_dirs_are_unique_and_under_configured_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir", None) or storage.shared_dir(
        spark
    )
    first, second = (storage.scratch_dir(spark, "job") for _ in range(2))
    assert configured_dir in first and first != second


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_named_batch_append_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    df = frame(spark, SCHEMA, [("a", 1)])
    assert_rows_equal(table.read(), [])
    for batch_id in ("monday", "monday", None):
        table.append(df, batch_id)
    assert_rows_equal(table.read(), [("a", 1)] * 2)

    table.replace(table.read().distinct())
    table.append(df, "monday")
    assert_rows_equal(table.read(), [("a", 1)])
    with pytest.raises(ValueError):
        table.append(df, "../elsewhere")


def test_latest_generation_stores_full_batch_history_compactly(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", SCHEMA)
    df = frame(spark, SCHEMA, [("a", 1)])
    for batch_ids in (
        ["monday", "part-07", "part-9"],
        *([f"s-{n}" for n in range(k, k + 50)] for k in (0, 50)),
    ):
        for batch_id in batch_ids:
            table.replace_partitions([], df, batch_id)
        table.replace(df)
    shutil.copytree(tmp_path / "table/v000004", tmp_path / "copy/v000004")

    table_copy = Table(spark, f"{tmp_path}/copy", SCHEMA)
    new_ids = ["part-7", "part-8", "part-", "monday0", "s-100", "s-007"]
    assert not table_copy.append(df, "monday")
    assert (
        table_copy.unseen(["part-07", "part-9", "s-0", "s-49", "s-99", *new_ids])
        == new_ids
    )
    assert (tmp_path / "copy/v000004/_earlier_batches").stat().st_size < 100


def monthly(spark, *rows):
    return spark.createDataFrame(
        [(key, month and date(2024, month, 1)) for key, month in rows], MONTHLY
    )


def test_partition_overwrite_supersedes_only_earlier_data_in_those_partitions(
    spark, tmp_path
):
    table = Table(spark, f"{tmp_path}/my table", MONTHLY, ["month"])
    table.append(monthly(spark, ("a", 1), ("b", 2), ("c", None)))
    table.append(monthly(spark, ("d", 1), ("e", 3)))
    snapshot = table.read()
    versions = [table.version()]
    target_partitions = table.partitions_of(monthly(spark, ("", 1), ("", None)))
    assert table.replace_partitions(target_partitions, monthly(spark, ("f", 1)), "fix")
    table.append(monthly(spark, ("g", 1)))
    assert not table.replace_partitions(target_partitions, monthly(spark), "fix")
    versions.append(table.version())
    table.replace_partitions(["2024-03-01"], monthly(spark))
    versions.append(table.version())
    assert_rows_equal(snapshot.select("key"), zip("abcde"))

    for version, expected_keys in zip(versions, ("abcdeg", "befg", "bfg")):
        streamed_rows = []
        run_batches(
            table.stream(version),
            f"{tmp_path}/{version}",
            lambda df, _: streamed_rows.extend(df.collect()),
        )
        assert sorted(row.key for row in streamed_rows) == list(expected_keys)

    for folder in table.superseded():
        shutil.rmtree(folder)
    assert_rows_equal(table.read(), monthly(spark, ("b", 2), ("f", 1), ("g", 1)))
    assert len(list(tmp_path.rglob("*.parquet"))) == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(frame(spark, SCHEMA, [("a", 1)]))
    failing_df = spark.range(0, 2, 1, 2).select(
        lit("b").alias("key"), expr("int(1 div id)").alias("value")
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            write(failing_df)
    assert_rows_equal(table.read(), [("a", 1)])


def test_upsert_is_last_write_wins_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_batches=2)
    batches = [[("a", 9), (None, 1), ("b", 1)], [("a", 8)], [(None, 2)], [("a", 7)]]
    for batch_id in (0, 1, 2, 3, 1):
        table.upsert(frame(spark, SCHEMA, batches[batch_id]), f"batch-{batch_id}")
    assert_rows_equal(table.read(), [("a", 7), ("b", 1), (None, 2)])
    assert (tmp_path / "v000002").is_dir()


def test_object_keys_round_trip_without_path_traversal(spark, tmp_path):
    keys = [
        "a/b.json",
        "a/_c:d%3A.json",
        "../up.json",
        "/root.json",
        "a//é [1]+.json",
        "a/.e.json",
    ]
    keys += ["a/@1/b.json", "@2/a.json"]
    objects = [(key, f'"{key} 🍜"') for key in keys] + [("a/empty.json", "")]
    lake_dir = tmp_path / "my lake"
    write_objects(
        frame(spark, "object_key string, body string", objects), str(lake_dir)
    )

    assert list(tmp_path.iterdir()) == [lake_dir]
    assert (lake_dir / "a/b.json").read_text(encoding="utf-8") == '"a/b.json 🍜"'
    assert_rows_equal(
        read_objects(spark, str(lake_dir)).select("object_key", "body"), objects
    )


def test_sharded_write_preserves_keys_and_limits_files_per_directory(spark, tmp_path):
    objects = [(f"zone/{i}.json", "x" * (i % 3)) for i in range(200)] + [
        ("@3/top.json", "1")
    ]
    lake_dir = tmp_path / "lake [1]"
    for _ in range(2):
        write_objects(
            frame(spark, "object_key string, body string", objects),
            str(lake_dir),
            subfolders=40,
        )
    assert max(len(files) for _, _, files in os.walk(lake_dir)) < 20
    assert_rows_equal(
        read_objects(spark, str(lake_dir)).select("object_key", "body"), objects
    )
    assert len(read_objects(spark, str(lake_dir), ["zone"]).inputFiles()) == 200


def test_existing_file_is_not_overwritten(spark, tmp_path):
    (tmp_path / "a.json").write_text("old")
    write_objects(
        frame(spark, "object_key string, body string", [("a.json", "new")]),
        str(tmp_path),
    )
    assert (tmp_path / "a.json").read_text() == "old"


def test_listing_includes_empty_files_and_skips_hidden_paths(spark, tmp_path):
    for name, text in {
        "a/b/c.txt": "12345",
        "empty": "",
        "_log/part": "x",
        "a/.draft": "x",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (86_400, 86_400))
    modified_at = at("1970-01-02T00:00:00")
    assert_rows_equal(
        list_objects(spark, str(tmp_path)),
        [("a/b/c.txt", 5, modified_at), ("empty", 0, modified_at)],
    )


def test_listing_is_distributed_across_tasks(spark, tmp_path):
    for i in range(200):
        (tmp_path / f"zone/runs_{i % 40}/deeper").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"zone/runs_{i % 40}/deeper/{i}.json").touch()
    files_per_partition = (
        list_objects(spark, str(tmp_path), ["zone"])
        .groupBy(spark_partition_id())
        .count()
    )
    counts = [row["count"] for row in files_per_partition.collect()]
    assert sum(counts) == 200 and max(counts) < 70


def test_flat_directory_metadata_lookup_is_deferred_until_paths_are_distributed(
    tmp_path,
):
    (tmp_path / "a.json").touch()
    path_batches = list(
        _expand_folders(tmp_path.as_uri(), False, [pa.record_batch({"path": [""]})])
    )
    (tmp_path / "a.json").write_text("12345")
    os.utime(tmp_path / "a.json", (1, 1))
    (file_metadata,) = _expand_folders(tmp_path.as_uri(), True, path_batches)
    assert file_metadata.to_pylist() == [
        {"path": "a.json", "size_bytes": 5, "micros": 1_000_000}
    ]


def test_staging_scope_deletes_its_tables_on_exit_and_preserves_config(spark):
    conf_before = spark.conf.getAll
    unscoped_df = storage.write_and_read(spark.range(3))
    with storage.staging_scope(spark):
        scoped_df = storage.write_and_read(spark.range(3))
    assert [
        storage.exists(spark, df.inputFiles()[0]) for df in (unscoped_df, scoped_df)
    ] == [True, False]
    assert spark.conf.getAll == conf_before


def test_missing_subdirectory_reads_as_empty_but_missing_root_raises(spark, tmp_path):
    assert_rows_equal(read_objects(spark, str(tmp_path), ["exports"]), [])
    with pytest.raises(FileNotFoundError):
        read_objects(spark, str(tmp_path / "typo"))
