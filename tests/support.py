"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from jobwharf.schemas import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

at = datetime.fromisoformat


def build_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from a DDL string or input table name. Dict rows may omit columns; timestamps are UTC."""
    fields = [field.split() for field in INPUT_TABLES.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(schema, rows))


def append_input_file(
    data_dir: Path, table_name: str, rows: Iterable[dict | tuple]
) -> None:
    """Atomically add a Parquet file to an input table so a running stream never reads a partial file."""
    folder = data_dir / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"part-{len(list(folder.iterdir()))}.parquet"
    pq.write_table(build_arrow_table(table_name, rows), folder / ".draft")
    (folder / ".draft").rename(path)


def _to_nested_tuples(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )


def records(rows: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC and arrays to tuples."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return [
        {name: _to_nested_tuples(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def read_stored_records(data_dir: str, table_name: str) -> list[dict]:
    return records(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def to_row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples."""
    if isinstance(rows, DataFrame):
        return Counter(tuple(row.values()) for row in records(rows))
    return Counter(map(_to_nested_tuples, rows))


def assert_rows_equal(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    extra = list((actual_rows - expected_rows).items())[:3]
    missing = list((expected_rows - actual_rows).items())[:3]
    assert (
        not extra and not missing
    ), f"unexpected rows: {extra}\nmissing rows: {missing}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    with duckdb.connect() as conn:
        for folder in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {folder.stem} AS FROM '{folder}/*.parquet'")
        expected = conn.sql(sql)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Sequence, data_type: str = "string"
) -> list:
    """Evaluate ``expression`` for each item in ``values``, supplied as a column named ``value``."""
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return [row["result"] for row in records(df.select(expression.alias("result")))]


def read_json_files(folder: Path) -> dict[str, object]:
    return {
        path.name: json.loads(path.read_text(encoding="utf-8"))
        for path in sorted(folder.rglob("*.json"))
    }


def read_json_lines(folder: Path, pattern: str) -> list:
    return [
        json.loads(line)
        for path in sorted(folder.glob(pattern))
        for line in path.read_bytes().splitlines()
    ]


def file_states(folder: Path, pattern: str = "*") -> dict[str, tuple[int, int]]:
    """Return the size and modification time of each file under ``folder``, for detecting rewrites."""
    file_stats = (
        (path.relative_to(folder), path.stat())
        for path in folder.rglob(pattern)
        if path.is_file()
    )
    return {
        str(relative_path): (stat.st_size, stat.st_mtime_ns)
        for relative_path, stat in file_stats
    }


def count_spark_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Return the number of Spark jobs triggered by calling ``func``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    func()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


class Stopped(Exception):
    """Raised to simulate the job being killed."""


def stop(*_arguments, **_options):
    raise Stopped
