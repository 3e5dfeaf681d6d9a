import os
import random
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from jobwharf.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import append_input_file, read_stored_records
from tests.tangled_rows import generate_edge_case_rows


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session in a time zone with daylight saving. Results must not depend on the session time zone."""
    spark_conf = {
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler to speed up the suite's many short queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> str:
    """Return the directory containing the sample tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(sample_root: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of sample tables plus handwritten and generated edge cases, shuffled into two files each."""
    tables_dir = tmp_path_factory.mktemp("tables")
    generated_rows = generate_edge_case_rows(seed=1)
    for table_name, edge_case_rows in EDGE_CASE_ROWS.items():
        rows = (
            read_stored_records(f"{sample_root}/sf0.01", table_name)
            + edge_case_rows
            + generated_rows.get(table_name, [])
        )
        random.Random(table_name).shuffle(rows)
        append_input_file(tables_dir, table_name, rows[0::2])
        append_input_file(tables_dir, table_name, rows[1::2])
    return str(tables_dir)


@pytest.fixture
def unmerged_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small datasets are distributed across tasks like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
