"""Run a streaming query as a series of named micro-batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from jobwharf import storage


def run_batches(
    stream: DataFrame,
    state_dir: str,
    handle: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``handle(batch_df, batch_name)`` for each batch of new or changed rows, resuming from ``state_dir``.

    By default, this returns once all available input is processed. If ``every`` is a trigger interval
    such as '1 minute', it runs until the query is stopped.

    After a restart, the unfinished batch is replayed with the same rows and name, so a handler that is
    idempotent per batch name writes each row exactly once. Names include a stream ID unique to the checkpoint,
    so streams can share a table and batches from a fresh checkpoint are never mistaken for old ones.
    """
    stream_id = next(
        iter(storage.matching_names(stream.sparkSession, f"{state_dir}/stream-*")), None
    )
    stream_id = stream_id or f"stream-{uuid.uuid4().hex}"

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.staging_scope(batch_df.sparkSession):
            handle(batch_df, f"{stream_id}-{batch_id}")

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{state_dir}/{stream_id}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.foreachBatch(handle_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stateful(
    stream: DataFrame,
    state_dir: str,
    write: Callable[[DataFrame, str], bool],
    every: str | None = None,
    output_mode: str = "update",
) -> None:
    """Run a streaming aggregation or join with ``run_batches``. ``write`` returns whether it wrote the batch.

    Spark commits a batch's state only when its rows are computed, so a replayed batch that the table
    skips is still evaluated using the noop sink.
    """

    def handle_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not write(batch_df, batch_name):
            batch_df.write.format("noop").mode("append").save()

    run_batches(stream, state_dir, handle_batch, every, output_mode)
