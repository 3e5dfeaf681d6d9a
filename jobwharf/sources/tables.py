"""Read the Parquet input tables. Each is stored in the data folder as ``<name>.parquet``, a file or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobwharf.schemas import INPUT_TABLES

# Maximum files per micro-batch, so an interruption during a backlog loses at most one batch of work.
FILES_PER_BATCH = 20_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table's rows as new files arrive."""
    reader = spark.readStream.schema(INPUT_TABLES[name]).options(
        **file_stream_options(files_per_batch)
    )
    # The streaming file source accepts a single file only if its path is a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def file_stream_options(files_per_batch: int = FILES_PER_BATCH) -> dict[str, str]:
    """Return file stream options that include late files; by default Spark ignores files over a week late."""
    return {"maxFileAge": "36500d", "maxFilesPerTrigger": str(files_per_batch)}
