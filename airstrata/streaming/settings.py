"""Trigger, state store and checkpoint configuration for streaming queries.

The Spark settings here are defaults, and explicit session settings take precedence. The exception is the
session's shuffle partition count, which is only an upper bound for streams with size-limited micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airstrata.session import at_most_partitions, temporary_defaults
from airstrata.sources import storage

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# State can grow with every report, so store it on executor disks instead of the JVM heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A failure retries one micro-batch, so this limit bounds the amount of reprocessing.
_BATCH_BYTES = 1 << 30

# Minimum input per partition to justify its state commit and file write in every micro-batch.
_PARTITION_BYTES = 2 << 20

# A run that never waits for input does not need no-data batches: its next batch evicts expired state.
_SKIP_EMPTY_BATCH_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# A plain rename is atomic on a local filesystem, and avoids the shell processes that Spark's default
# checkpoint file manager spawns for every file it commits.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and size limit for micro-batches.

    Attributes:
        interval: Time between micro-batches. ``None`` processes all available data and then stops.
        max_bytes: Maximum total size of input files per micro-batch, or ``None`` for no limit.
    """

    interval: str | None = "10 seconds"
    max_bytes: int | None = _BATCH_BYTES


LIVE_TRIGGER = TriggerConfig()
BACKLOG_TRIGGER = TriggerConfig(interval=None)
# For replays, where each delivery must be processed in a single micro-batch as soon as it arrives.
ZERO_INTERVAL_TRIGGER = TriggerConfig(interval="0 seconds", max_bytes=None)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a streaming query with the given trigger, leaving the session's settings unchanged.

    Small micro-batches get one shuffle partition per core. An existing checkpoint keeps its original count.
    """
    trigger_options = (
        {"availableNow": True}
        if trigger.interval is None
        else {"processingTime": trigger.interval}
    )
    defaults = _default_settings(spark, checkpoint, trigger)
    # These settings can only be passed through the session config, which the query copies at startup.
    with temporary_defaults(spark, defaults), at_most_partitions(
        spark, _max_shuffle_partitions(spark, trigger)
    ):
        return writer.trigger(**trigger_options).start(checkpointLocation=checkpoint)


def _max_shuffle_partitions(spark: SparkSession, trigger: TriggerConfig) -> int | None:
    if trigger.max_bytes is None:
        return None
    return max(
        spark.sparkContext.defaultParallelism, trigger.max_bytes // _PARTITION_BYTES
    )


def _default_settings(
    spark: SparkSession, checkpoint: str, trigger: TriggerConfig
) -> dict[str, str]:
    defaults = dict(_ROCKSDB_SETTINGS)
    if trigger.interval in (None, ZERO_INTERVAL_TRIGGER.interval):
        defaults |= _SKIP_EMPTY_BATCH_SETTINGS
    if storage.is_local(spark, checkpoint):
        defaults |= _LOCAL_CHECKPOINT_SETTINGS
    return defaults
