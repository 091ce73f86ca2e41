"""Read a stored table as a streaming source."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airstrata.sources import storage
from airstrata.sources.tables import Table
from airstrata.streaming.settings import TriggerConfig


class SourceRewrittenError(RuntimeError):
    """The table that a stream follows was rewritten, so its rows would be taken a second time."""


@dataclass(frozen=True)
class StreamSource:
    """The source table, checkpoint location and trigger configuration of one streaming query."""

    spark: SparkSession
    table: Table
    checkpoint: str
    pace: TriggerConfig

    def rows(self) -> DataFrame:
        """Return a streaming DataFrame of all unprocessed rows and future appends."""
        self.check()
        return self.table.read_stream(self.spark, self.pace.max_bytes)

    def has_progress(self) -> bool:
        """Return whether the stream has ever started a micro-batch."""
        return storage.has_data(self.spark, f"{self.checkpoint}/offsets")

    def check(self) -> None:
        """Raise :class:`SourceRewrittenError` unless the table has been append-only since the stream first read it."""
        version_path = f"{self.checkpoint}/source-version"
        version = self.table.version(self.spark)
        if (
            storage.read_label(self.spark, version_path) not in (None, version)
            and self.has_progress()
        ):
            raise SourceRewrittenError(
                f"{self.table.path} was rewritten after the stream at {self.checkpoint} read it."
            )
        storage.write_label(self.spark, version_path, version)

    def start_over(self) -> None:
        """Reset all progress and state, keeping the old checkpoint under a new name for rollback."""
        if storage.exists(self.spark, self.checkpoint):
            storage.move(
                self.spark,
                self.checkpoint,
                f"{self.checkpoint.rstrip('/')}-before-{uuid.uuid4().hex[:12]}",
            )
