import json
import os

import pytest

from jobwharf.cli import main
from jobwharf.commands import COMMANDS


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Return a function that runs a CLI command in the test Spark session and parses the printed rows."""
    monkeypatch.setattr("jobwharf.cli.build_session", lambda: spark)

    def run_command(command, **options):
        main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return [
            json.loads(line) for line in capsys.readouterr().out.split("\n") if line
        ]

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--result" in capsys.readouterr().out


def test_pushed_postings_can_be_listed(run, data_dir, tmp_path):
    landing = tmp_path / "landing"
    serving = tmp_path / "serving"
    payloads = run(
        "push-postings", data=data_dir, landing=landing, batch="first", show=10_000
    )
    run(
        "ingest-landing",
        landing=landing,
        serving=serving,
        quarantine=tmp_path / "quarantine",
        as_of="2025-01-01",
    )

    page = run("list-jobs", serving=serving, limit=2, skip=1)
    assert [row["position"] for row in page] == [2, 3]
    assert page[0]["processed_at"] == "2025-01-01T00:00:00.000000Z"
    pushed_count = sum(payload["postings"] for payload in payloads)
    assert (
        page[0]["total"]
        == run("stats", serving=serving)[0]["total_jobs"]
        == pushed_count
    )
    counts = run(
        "follow-counts", serving=serving, output=tmp_path / "counts", show=10_000
    )
    assert [row["jobs"] for row in counts if row["dimension"] == "all"] == [
        pushed_count
    ]
    assert run("list-superseded", serving=serving) == []


def test_expired_files_are_listed_but_not_deleted(run, tmp_path):
    for name in ("old.json", "new.json"):
        (tmp_path / name).touch()
    os.utime(tmp_path / "old.json", (0, 0))
    assert [row["object_key"] for row in run("list-expired", lake=tmp_path)] == [
        "old.json"
    ]
    assert (tmp_path / "old.json").exists()


def test_query_result_can_be_written_to_parquet(run, spark, data_dir, tmp_path):
    assert (
        run("query", name="file_inventory", data=data_dir, result=tmp_path / "result")
        == []
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1


def test_lake_is_compacted_loaded_and_purged(run, tmp_path):
    (tmp_path / "lake/exports").mkdir(parents=True)
    (tmp_path / "lake/exports/a.json").write_text(
        '[{"job_url": "a"}, {"job_url": "b"}]'
    )
    [manifest_entry] = run(
        "compact-files", lake=tmp_path / "lake", output=tmp_path / "monthly"
    )
    assert (manifest_entry["source_key"], manifest_entry["postings"]) == (
        "exports/a.json",
        2,
    )

    lake = tmp_path / "monthly/lake"
    postings = tmp_path / "postings"
    assert (
        len(
            run(
                "load-all-files",
                lake=lake,
                output=postings,
                quarantine=tmp_path / "quarantine",
            )
        )
        == 2
    )
    [report] = run(
        "purge-expired",
        lake=lake,
        postings=postings,
        output=tmp_path / "copies",
        as_of="2999-01-01",
    )
    assert (report["deleted_files"], report["lost_urls"], report["kept_postings"]) == (
        1,
        2,
        0,
    )
    assert (lake / manifest_entry["document"]).exists()


def test_batch_merge_is_noop_after_streaming_merge(run, data_dir, tmp_path):
    paths = {
        "data": data_dir,
        "serving": tmp_path / "serving",
        "quarantine": tmp_path / "quarantine",
    }
    served = run("follow-merges", **paths, state=tmp_path / "state", show=100_000)
    decisions = run("merge-requests", **paths, show=100_000)
    assert served and sorted(row["job_url"] for row in served) == sorted(
        row["job_url"] for row in decisions
    )
    assert {row["action"] for row in decisions} == {"kept"}
