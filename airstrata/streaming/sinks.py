"""Exactly-once streaming sinks that are idempotent under micro-batch replay."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from airstrata.sources import storage
from airstrata.sources.tables import Table, WriteRejectedError
from airstrata.sources.upserts import merge_affected_partitions, store_partitions
from airstrata.streaming.settings import start
from airstrata.streaming.source import StreamSource


def validate_checkpoint(source: StreamSource, table: Table) -> None:
    """Reject a new checkpoint for a non-empty table, as the stream would duplicate or overwrite its rows."""
    if table.exists(source.spark) and not source.has_progress():
        raise WriteRejectedError(
            f"{table.path} has rows that the checkpoint {source.checkpoint} knows nothing of."
        )


def start_append(source: StreamSource, rows: DataFrame, table: Table) -> StreamingQuery:
    """Append a stream to a dedicated table using Spark's file sink.

    The table and checkpoint must have been created together. The sink's metadata log would hide rows
    written by batch jobs, a log from an earlier stream would make it silently skip batches, and a log
    that starts midway makes the table unreadable. A rewritten source is detected on the next start.
    """
    spark = source.spark
    checkpoint = source.checkpoint
    validate_checkpoint(source, table)
    if storage.has_data(spark, f"{checkpoint}/commits") and not table.has_stream_log(
        spark
    ):
        raise WriteRejectedError(
            f"{table.path} is not the table that the checkpoint {checkpoint} wrote."
        )
    writer = rows.writeStream.format(
        table.file_format or spark.conf.get("spark.sql.sources.default")
    )
    return start(spark, writer.option("path", table.path), checkpoint, source.pace)


def start_batches(
    source: StreamSource,
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its ID to ``write_batch``.

    The last batch is replayed after a crash, so ``write_batch`` must be idempotent. If the source
    is rewritten while the query is running, the query fails before writing any more data.
    """

    def validate_and_write(batch: DataFrame, batch_id: int) -> None:
        source.check()
        write_batch(batch, batch_id)

    writer = rows.writeStream.outputMode("update").foreachBatch(validate_and_write)
    return start(source.spark, writer, source.checkpoint, source.pace)


def start_upsert(
    source: StreamSource,
    rows: DataFrame,
    table: Table,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] | None = None,
    prefer: Sequence[Column] = (),
) -> StreamingQuery:
    """Upsert each micro-batch into a partitioned table, applying ``transform`` first if given."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(transform(batch) if transform else batch) as changes_df:
            if not overwrite_partitions_idempotently(
                source,
                batch_id,
                table,
                lambda: merge_affected_partitions(table, changes_df, keys, prefer),
            ):
                # A replayed batch must still be evaluated once so that the query's state is committed.
                batch.write.save(format="noop", mode="overwrite")

    return start_batches(source, rows, upsert_batch)


def overwrite_partitions_idempotently(
    source: StreamSource,
    batch_id: int,
    table: Table,
    content: Callable[[], DataFrame],
    name: str = "pending",
) -> bool:
    """Overwrite partitions with a micro-batch's ``content`` and return whether ``content`` was called.

    The output is first staged under ``name`` in the checkpoint directory. If the query fails while
    swapping partitions, the replayed batch completes the swap from the staged data instead of merging
    into a partially updated table.
    """
    staging_path = f"{source.checkpoint}/{name}"
    reader = source.spark.read
    needs_staging = not storage.exists(
        source.spark, f"{staging_path}/_saved_{batch_id}"
    )
    if needs_staging:
        output_df = content()
        output_df.write.parquet(staging_path, "overwrite")
        storage.make_directory(source.spark, f"{staging_path}/_saved_{batch_id}")
        reader = reader.schema(output_df.schema)
    store_partitions(table, reader.parquet(staging_path))
    return needs_staging


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for the duration of the block to avoid recomputing it."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
