"""Test helpers for small synthetic corpora and edge-case texts."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal, frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces\tand a tab \n\n  then lines\r\n",
    "it's we'll THEY'RE 'tis ''s rock'n'roll",
    "naïve Straße ΟΔΟΣ Привет, мир! 你好，世界 😀👩\u200d👩\u200d👧 \ufffd",
    "no\u00a0break \u3000 \u2028 \x85 \x1c\x1f x\0y",
    "12345 3.14 ½ x² a1b2",
    "a  <|endoftext|>  b<|endoftext|><|endoftext|> <s> </s> <unk> <0x41>",
    *(f"a{' ' * width}b" for width in (14, 15, 16, 17, 31, 70)),
    "a" * 20_001 + " " + "-" * 333,
    "word " * 60_000,
]


def random_texts(count: int, seed: int = 1) -> list[str]:
    """Generate random strings from characters and fragments that tokenizers handle differently."""
    fragments = [
        *"aaeeinrsttlloABZ0189  \n\t'.,;=-_*#éüßжя漢😀\u00a0",
        "'s",
        "'ll",
        " the",
        "ing",
        "    ",
    ]
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(count)]


def texts_frame(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", enumerate(texts))


def vectors_frame(
    spark: SparkSession, rows: Iterable[tuple], element_type: pa.DataType = pa.float64()
) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses, each set to 'mine'."""
    return df.withColumns({name: lit("mine") for name in column_names.split()})


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())


def plan_matches(df: DataFrame, pattern: str) -> bool:
    return bool(re.search(pattern, df._jdf.queryExecution().executedPlan().toString()))
