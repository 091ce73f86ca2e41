"""Replay historical data through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstrata.functions.clock import DAY, epoch_seconds
from airstrata.functions.values import floor_div
from airstrata.sources import storage
from airstrata.streaming.progress import Journal, monitor_query
from airstrata.streaming.settings import ZERO_INTERVAL_TRIGGER, TriggerConfig
from airstrata.workspace import new_run_dir

# Any ``start_*`` function: (spark, source_path, table_path, checkpoint, pace, **options).
StreamJob = Callable[..., StreamingQuery]

_UNLIMITED_BACKLOG_TRIGGER = TriggerConfig(interval=None, max_bytes=None)


def bucket_by_equal_periods(
    df: DataFrame, timestamp_col: str, num_buckets: int = 3
) -> Column:
    """Return a bucket index that splits rows into ``num_buckets`` equal periods. Timestamps must be non-null."""
    epoch_time = epoch_seconds(timestamp_col)
    min_time, max_time = df.agg(
        F.zeroifnull(F.min(epoch_time)), F.zeroifnull(F.max(epoch_time))
    ).first()
    return floor_div(epoch_time - min_time, (max_time - min_time) // num_buckets + 1)


def bucket_by_utc_day(timestamp_col: str) -> Column:
    """Return a bucket index for the timestamp's UTC date, as days since the Unix epoch."""
    return floor_div(epoch_seconds(timestamp_col), DAY)


@dataclass(frozen=True)
class Replay:
    """Historical rows staged as ordered input batches (deliveries), plus the paths for the consuming job."""

    spark: SparkSession
    waiting: str
    landing: str
    table: str
    checkpoint: str
    journal: str | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        delivery_id: Column,
        keep_journal: bool = False,
        file_rows: int | None = None,
    ) -> Replay:
        """Stage all rows unchanged, partitioned by an integer ``delivery_id`` that sets their arrival order.

        This takes a single pass regardless of the number of deliveries. Pass only the columns the job
        reads, as writing them dominates the cost of a replay. If set, ``file_rows`` caps the rows per file.
        """
        spark = df.sparkSession
        run_dir = new_run_dir(spark, "replay")
        staging_path = f"{run_dir}/waiting"
        write_options = {} if file_rows is None else {"maxRecordsPerFile": file_rows}
        df.withColumn("delivery", delivery_id).write.save(
            staging_path, partitionBy="delivery", **write_options
        )
        return cls(
            spark,
            staging_path,
            landing=f"{run_dir}/landing",
            table=f"{run_dir}/table",
            checkpoint=f"{run_dir}/checkpoint",
            journal=f"{run_dir}/journal" if keep_journal else None,
        )

    def deliveries(self) -> Iterator[int]:
        """Move each staged delivery to ``landing`` in order and yield its ID."""
        storage.make_directory(self.spark, self.landing)
        partition_dirs = storage.list_data_names(self.spark, self.waiting)
        for delivery_id, name in sorted(
            (int(name.removeprefix("delivery=")), name) for name in partition_dirs
        ):
            storage.move(self.spark, f"{self.waiting}/{name}", f"{self.landing}/{name}")
            yield delivery_id

    def deliver_all(self) -> None:
        """Move all staged data to ``landing`` at once, as a backlog."""
        storage.move(self.spark, self.waiting, self.landing)

    def resume(
        self,
        job: StreamJob,
        pace: TriggerConfig = _UNLIMITED_BACKLOG_TRIGGER,
        **options: object,
    ) -> None:
        """Start the job from its checkpoint and block until it has processed all available data.

        By default this runs as a single micro-batch. Files within a delivery are unordered, so
        splitting it across micro-batches can make on-time rows appear late.
        """
        monitor_query(self.spark, self._start(job, pace, options), self.journal)

    def run(self, job: StreamJob, **options: object) -> str:
        """Run the job with one micro-batch per delivery and return its output table path.

        The job is restarted after the first delivery so that checkpoint recovery errors surface early
        rather than near the end of a long replay. It then keeps running, unless the storage lacks
        atomic moves and could expose a partial delivery.
        """
        deliveries = self.deliveries()
        has_atomic_moves = storage.moves_atomically(self.spark, self.landing)
        for index, _ in enumerate(deliveries):
            if index > 0 and has_atomic_moves:
                self._stay_up(
                    self._start(job, ZERO_INTERVAL_TRIGGER, options), deliveries
                )
            else:
                self.resume(job, **options)
        return self.table

    def _stay_up(
        self, query: StreamingQuery, remaining_deliveries: Iterator[int]
    ) -> None:
        """Process the available data and each remaining delivery with a running query, then stop it."""
        with closing(Journal(self.spark, query, self.journal)) as journal:
            query.processAllAvailable()
            for _ in remaining_deliveries:
                query.processAllAvailable()
                journal.note_batches()

    def _start(
        self, job: StreamJob, pace: TriggerConfig, options: dict[str, object]
    ) -> StreamingQuery:
        return job(
            self.spark, self.landing, self.table, self.checkpoint, pace, **options
        )
